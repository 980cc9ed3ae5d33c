"""Common table expressions shared by the DuckDB reference queries."""

# Parse each upload's sale date, accepting only the strict yyyy-MM-dd format.
PARSED_UPLOADS_CTE = """
parsed AS (
    SELECT *, CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND sale_date >= '0001'
                   THEN TRY_CAST(sale_date AS DATE) END AS day
    FROM sales_uploads
)"""

VALID_UPLOADS_CTE = f"""{PARSED_UPLOADS_CTE},
valid AS (
    SELECT DISTINCT upload_id, received_at, store_id, product_id, day AS sale_date, units_sold, promo
    FROM parsed
    WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND day IS NOT NULL
      AND units_sold IS NOT NULL AND promo IS NOT NULL
)"""

LATEST_UPLOADS_CTE = f"""{VALID_UPLOADS_CTE},
winners AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY store_id, product_id, sale_date ORDER BY received_at DESC, upload_id DESC) = 1
)"""

LATEST_PER_DAY_CTE = """
days AS (
    SELECT * FROM daily_sales
    QUALIFY row_number() OVER (PARTITION BY store_id, product_id, sale_date ORDER BY id DESC) = 1
)"""

SALES_WITH_LAGS_CTE = """
with_past AS (
    SELECT *, row_number() OVER series AS place,
           (isodow(sale_date) - 1)::INT AS dayofweek, month(sale_date)::INT AS month,
           day(sale_date)::INT AS dayofmonth,
           (lag(units_sold, 7) OVER series)::DOUBLE AS lag_7, (lag(units_sold, 14) OVER series)::DOUBLE AS lag_14,
           CASE WHEN row_number() OVER series > 7
                THEN sum(units_sold) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS sum_7,
           sum_7 / 7 AS rolling_7
    FROM daily_sales
    WINDOW series AS (PARTITION BY store_id, product_id ORDER BY sale_date, id)
)"""

EXAMPLES_CTE = (
    f"{SALES_WITH_LAGS_CTE}, examples AS (SELECT * FROM with_past WHERE place > 14)"
)

SPLIT_EXAMPLES_CTE = f"""{EXAMPLES_CTE},
split AS (
    SELECT *, row_number() OVER (ORDER BY sale_date, store_id, product_id, id) AS row_no,
           CASE WHEN row_no <= floor(count(*) OVER () * 0.70::DOUBLE) THEN 'train'
                WHEN row_no <= floor(count(*) OVER () * 0.85::DOUBLE) THEN 'validation'
                ELSE 'test' END AS split_name
    FROM examples
)"""

RECENT_LEVELS_CTE = f"""{EXAMPLES_CTE},
levels AS (
    SELECT store_id, product_id, avg(units_sold) AS recent_level
    FROM (SELECT * FROM examples QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY place DESC) <= 7)
    GROUP BY ALL
)"""

FUTURE_FEATURES_CTE = f"""{RECENT_LEVELS_CTE},
example_days AS (
    SELECT store_id, product_id, sale_date, arg_max(units_sold, id) AS units FROM examples GROUP BY ALL
), coming AS (
    SELECT store_id, product_id, (SELECT max(sale_date) FROM examples) + unnest(range(1, 8))::INT AS forecast_date
    FROM (SELECT store_id, unnest((SELECT list(DISTINCT product_id) FROM levels)) AS product_id
          FROM (SELECT DISTINCT store_id FROM levels))
), future AS (
    SELECT c.*, (isodow(forecast_date) - 1)::INT AS dayofweek, month(forecast_date)::INT AS month,
           day(forecast_date)::INT AS dayofmonth, 0 AS promo,
           coalesce(a.units, recent_level) AS lag_7, coalesce(b.units, recent_level) AS lag_14,
           recent_level AS rolling_7
    FROM coming c
    LEFT JOIN levels USING (store_id, product_id)
    LEFT JOIN example_days a
           ON a.store_id = c.store_id AND a.product_id = c.product_id AND a.sale_date = forecast_date - 7
    LEFT JOIN example_days b
           ON b.store_id = c.store_id AND b.product_id = c.product_id AND b.sale_date = forecast_date - 14
)"""

RESOLVED_FORECASTS_CTE = """
resolved AS (
    SELECT s.id AS store_id, p.id AS product_id, f.*, p.category, p.warehouse_stock
    FROM planner_forecasts f
    JOIN (SELECT * FROM stores QUALIFY count(*) OVER (PARTITION BY name) = 1) s ON s.name = f.store_name
    JOIN (SELECT * FROM products QUALIFY count(*) OVER (PARTITION BY name) = 1) p ON p.name = f.product_name
)"""

PAIRS_CTE = f"""{RESOLVED_FORECASTS_CTE},
pairs AS (
    SELECT store_id, product_id, store_name, product_name,
           greatest(coalesce(sum(predicted_units), 0), 0)::BIGINT AS demand,
           greatest(max(warehouse_stock), 0) AS stock,
           greatest(max(warehouse_stock), 0) // (SELECT count(DISTINCT store_id) FROM resolved) AS naive_units
    FROM resolved
    GROUP BY store_id, product_id, store_name, product_name
)"""

SCORED_FORECASTS_CTE = f"""{RESOLVED_FORECASTS_CTE}, {LATEST_PER_DAY_CTE},
scored AS (
    SELECT r.*, d.units_sold, (d.units_sold - r.predicted_units)::DOUBLE AS error
    FROM resolved r
    JOIN days d ON d.store_id = r.store_id AND d.product_id = r.product_id AND d.sale_date = r.forecast_date
    WHERE r.predicted_units IS NOT NULL
)"""

ERROR_AGGREGATES = (
    "count(*) AS scored_rows, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse"
)

# Mean of units_sold rounded to two decimal places, using integer arithmetic so that the rounding is exact.
MEAN_HALF_UP = "sign(sum(units_sold)) * ((200 * abs(sum(units_sold)) + count(*)) // (2 * count(*))) / 100"
MEAN_HALF_EVEN = """
    sign(sum(units_sold)) * ((200 * abs(sum(units_sold)) + count(*)) // (2 * count(*))
                             - (200 * abs(sum(units_sold)) % (4 * count(*)) = count(*))::INT) / 100"""
