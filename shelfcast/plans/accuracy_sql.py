"""DuckDB reference queries for the accuracy jobs that do not fit a model."""

from shelfcast.plans.common_sql import (
    ERROR_AGGREGATES,
    LATEST_PER_DAY_CTE,
    MEAN_HALF_EVEN,
    SCORED_FORECASTS_CTE,
    SPLIT_EXAMPLES_CTE,
)

SEASONAL_NAIVE_MAE = f"""
WITH {SPLIT_EXAMPLES_CTE}
SELECT count(*) AS validation_rows, avg(abs(units_sold - lag_7)) AS mae FROM split WHERE split_name = 'validation'
"""

BEST_BASELINE_PER_SERIES = f"""
WITH {SPLIT_EXAMPLES_CTE},
errors AS (
    SELECT store_id, product_id, split_name, unnest([1, 2, 3]) AS preference,
           unnest(['lag_7', 'lag_14', 'rolling_7']) AS predictor,
           abs(7 * units_sold - unnest([7 * lag_7::HUGEINT, 7 * lag_14::HUGEINT, sum_7])) AS sevenths
    FROM split
)
SELECT store_id, product_id, predictor, avg(sevenths) FILTER (split_name = 'validation') / 7 AS validation_mae,
       count(*) FILTER (split_name = 'test') AS test_rows, avg(sevenths) FILTER (split_name = 'test') / 7 AS test_mae
FROM errors
GROUP BY store_id, product_id, predictor, preference
HAVING validation_mae IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY store_id, product_id ORDER BY sum(sevenths) FILTER (split_name = 'validation'), preference) = 1
"""

ROLLING_ORIGIN_BACKTEST = f"""
WITH {LATEST_PER_DAY_CTE},
origins AS (
    SELECT store_id, product_id, sale_date AS origin_date,
           list(units_sold) OVER (PARTITION BY store_id, product_id ORDER BY sale_date
                                  RANGE BETWEEN INTERVAL 13 DAYS PRECEDING AND CURRENT ROW) AS past
    FROM days QUALIFY len(past) = 14
), errors AS (
    SELECT origin_date, horizon, unnest(['last_week', 'two_week_mean', 'recent_mean']) AS method,
           units_sold - unnest([past[7 + horizon], (past[7 + horizon] + past[horizon]) / 2,
                                list_avg(past[8:14])]) AS error
    FROM (SELECT *, isodow(sale_date)::INT AS horizon, sale_date - horizon AS origin_date FROM days)
    JOIN origins USING (store_id, product_id, origin_date)
)
SELECT origin_date, horizon, method, {ERROR_AGGREGATES} FROM errors GROUP BY ALL
"""

FORECAST_ACCURACY = f"""
WITH {SCORED_FORECASTS_CTE},
scopes AS (
    SELECT unnest(['chain', 'category', 'product', 'store']) AS scope,
           unnest(['all', category, product_name, store_name]) AS member, error
    FROM scored
)
SELECT scope, member, {ERROR_AGGREGATES}, avg(error) AS bias FROM scopes GROUP BY ALL
"""

ERROR_TERMS = f"""
WITH {SCORED_FORECASTS_CTE}
SELECT store_id, product_id, forecast_date AS sale_date, units_sold, predicted_units,
       error, abs(error) AS absolute_error, error * error AS squared_error
FROM scored
"""

ERROR_METRICS = f"WITH {SCORED_FORECASTS_CTE} SELECT {ERROR_AGGREGATES} FROM scored"

ROUND_METRICS = f"""
WITH {SCORED_FORECASTS_CTE},
missed AS (SELECT forecast_date AS sale_date, abs(units_sold - predicted_units) AS units_sold, error FROM scored)
SELECT sale_date, {MEAN_HALF_EVEN} AS mae, round_even(sqrt(avg(error * error)), 2) AS rmse FROM missed GROUP BY 1
"""
