"""DuckDB SQL reference queries for the feature engineering jobs."""

from shelfcast.plans.common_sql import (
    EXAMPLES_CTE,
    FUTURE_FEATURES_CTE,
    LATEST_PER_DAY_CTE,
    RECENT_LEVELS_CTE,
    SALES_WITH_LAGS_CTE,
    SPLIT_EXAMPLES_CTE,
    VALID_UPLOADS_CTE,
)

_FEATURE_ARRAY = "[store_id, product_id, dayofweek, month, dayofmonth, promo, lag_7, lag_14, rolling_7]::DOUBLE[]"

TRAINING_FEATURES = f"WITH {EXAMPLES_CTE} SELECT * EXCLUDE (place, sum_7) FROM examples"

CHRONOLOGICAL_SPLIT = f"""
WITH {SPLIT_EXAMPLES_CTE}
SELECT id, sale_date, row_no, split_name, {_FEATURE_ARRAY} AS features, units_sold FROM split
"""

APPROX_SPLIT_DATES = """
WITH numbered AS (
    SELECT sale_date AS cut_date, count(*) OVER (ORDER BY sale_date) AS rows_through, count(*) OVER () AS total_rows,
           row_number() OVER (ORDER BY sale_date) AS place
    FROM daily_sales
)
SELECT 'train_end' AS boundary, * EXCLUDE (place) FROM numbered WHERE place = ceil(total_rows * 0.70::DOUBLE)
UNION ALL SELECT 'validation_end', * EXCLUDE (place) FROM numbered WHERE place = ceil(total_rows * 0.85::DOUBLE)
"""

FEATURE_DRIFT = f"""
WITH {SPLIT_EXAMPLES_CTE},
measured AS (
    SELECT split_name, unnest(['units_sold', 'promo', 'lag_7', 'lag_14', 'rolling_7']) AS measure,
           unnest([units_sold, promo, lag_7, lag_14, rolling_7]::DOUBLE[]) AS value
    FROM split
), train AS (SELECT measure, min(value) AS low, max(value) AS high FROM measured WHERE split_name = 'train' GROUP BY 1)
SELECT split_name, measure, count(*) AS examples, avg(value) AS mean_value, stddev_pop(value) AS std_value,
       min(value) AS min_value, max(value) AS max_value,
       sum((value < low OR value > high)::INT)::BIGINT AS outside_train
FROM measured LEFT JOIN train USING (measure) GROUP BY ALL
"""

FUTURE_FEATURES = f"WITH {FUTURE_FEATURES_CTE} SELECT * FROM future"

DATED_LAG_FEATURES = f"""
WITH {LATEST_PER_DAY_CTE},
earlier AS (
    SELECT store_id, product_id, sale_date AS day, units_sold AS units, unnest(range(1, 15))::INT AS age FROM days
)
SELECT d.store_id, d.product_id, sale_date, units_sold,
       (max(units) FILTER (age = 7))::DOUBLE AS lag_7, (max(units) FILTER (age = 14))::DOUBLE AS lag_14,
       CASE WHEN count(*) FILTER (age <= 7) = 7 THEN avg(units) FILTER (age <= 7) END AS rolling_7,
       (count(*) FILTER (age <= 7))::INT AS days_seen
FROM days d LEFT JOIN earlier e ON e.store_id = d.store_id AND e.product_id = d.product_id AND day + age = sale_date
GROUP BY d.store_id, d.product_id, sale_date, units_sold
"""

INCREMENTAL_FEATURES = f"""
WITH {VALID_UPLOADS_CTE}, {EXAMPLES_CTE},
entries AS (
    SELECT 'history' AS origin, id AS row_id, store_id, product_id, sale_date, units_sold FROM daily_sales
    UNION ALL SELECT 'upload', upload_id, store_id, product_id, sale_date, units_sold FROM valid
), rebuilt AS (
    SELECT origin, row_id, store_id, product_id, sale_date,
           (lag(units_sold, 7) OVER series)::DOUBLE AS lag_7, (lag(units_sold, 14) OVER series)::DOUBLE AS lag_14,
           sum(units_sold) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) / 7 AS rolling_7
    FROM entries
    WINDOW series AS (PARTITION BY store_id, product_id ORDER BY sale_date, origin = 'upload', row_id)
    QUALIFY row_number() OVER series > 14
)
SELECT * FROM rebuilt
EXCEPT SELECT 'history', id, store_id, product_id, sale_date, lag_7, lag_14, rolling_7 FROM examples
"""

CALENDAR_FEATURES = f"WITH {SALES_WITH_LAGS_CTE} SELECT id, sale_date, dayofweek, month, dayofmonth FROM with_past"

LAG_FEATURES = f"""
WITH {SALES_WITH_LAGS_CTE} SELECT id, store_id, product_id, sale_date, units_sold, lag_7, lag_14 FROM with_past
"""

ROLLING_MEAN = f"""
WITH {SALES_WITH_LAGS_CTE} SELECT id, store_id, product_id, sale_date, units_sold, rolling_7 FROM with_past
"""

DROP_INCOMPLETE = f"WITH {EXAMPLES_CTE} SELECT id, store_id, product_id, sale_date, units_sold, promo FROM examples"

FEATURE_VECTOR = f"WITH {EXAMPLES_CTE} SELECT id, {_FEATURE_ARRAY} AS features, units_sold FROM examples"

RECENT_LEVEL = f"WITH {RECENT_LEVELS_CTE} SELECT * FROM levels"

FUTURE_GRID = f"WITH {FUTURE_FEATURES_CTE} SELECT * FROM coming"

LAG_LOOKUP = f"""
WITH {FUTURE_FEATURES_CTE} SELECT store_id, product_id, forecast_date, lag_7, lag_14 FROM future WHERE rolling_7 IS NOT NULL
"""
