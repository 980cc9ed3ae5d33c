"""DuckDB SQL reference queries for the forecast jobs that do not fit a model."""

from shelfcast.plans.common_sql import FUTURE_FEATURES_CTE, RECENT_LEVELS_CTE

_NAMED_FUTURE_CTE = f"""{FUTURE_FEATURES_CTE},
named AS (
    SELECT store_id, product_id, forecast_date, s.name AS store_name, p.name AS product_name, lag_7, rolling_7
    FROM future LEFT JOIN stores s ON s.id = store_id LEFT JOIN products p ON p.id = product_id
)"""

SEASONAL_NAIVE_FORECAST = f"""
WITH {_NAMED_FUTURE_CTE} SELECT * EXCLUDE (lag_7, rolling_7), round_even(lag_7, 0)::BIGINT AS predicted_units FROM named
"""

PUBLISH_FORECASTS = f"""
WITH {_NAMED_FUTURE_CTE} SELECT * EXCLUDE (lag_7, rolling_7), round_even(rolling_7, 0)::BIGINT AS predicted_units FROM named
"""

ROUND_UNITS = f"WITH {RECENT_LEVELS_CTE} SELECT *, round_even(recent_level, 0)::BIGINT AS predicted_units FROM levels"

HIERARCHICAL_FORECAST = """
WITH recent AS (
    SELECT store_id, product_id, category, isodow(sale_date) AS weekday, greatest(units_sold, 0) AS units
    FROM daily_sales JOIN products p ON p.id = product_id
    WHERE sale_date > (SELECT max(sale_date) FROM daily_sales) - 28
), shares AS (
    SELECT store_id, product_id, category,
           coalesce(sum(units) / nullif(sum(sum(units)) OVER (PARTITION BY category), 0), 0) AS share
    FROM recent GROUP BY store_id, product_id, category
), usual AS (SELECT category, weekday, sum(units) / 4 AS units FROM recent GROUP BY ALL),
coming AS (
    SELECT *, (SELECT max(sale_date) FROM daily_sales) + unnest(range(1, 8))::INT AS forecast_date FROM shares
)
SELECT store_id, product_id, forecast_date, c.category, coalesce(units, 0) AS category_units,
       sum(coalesce(units, 0) * share) OVER (PARTITION BY product_id, forecast_date) AS product_units,
       coalesce(units, 0) * share AS predicted_units
FROM coming c LEFT JOIN usual u ON u.category = c.category AND u.weekday = isodow(forecast_date)
"""
