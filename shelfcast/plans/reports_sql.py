"""DuckDB SQL reference queries for the reporting jobs."""

from shelfcast.plans.common_sql import MEAN_HALF_EVEN, MEAN_HALF_UP

SALES_TOTALS = """
SELECT count(*) AS sale_rows, sum(units_sold)::BIGINT AS total_units,
       min(sale_date) AS first_date, max(sale_date) AS last_date
FROM daily_sales
"""

WEEKDAY_PROFILE = f"""
SELECT dayofweek(sale_date)::VARCHAR AS weekday, {MEAN_HALF_UP} AS avg_units FROM daily_sales GROUP BY 1 ORDER BY 1
"""

SALES_DASHBOARD = f"""
WITH totals AS ({SALES_TOTALS}), profile AS ({WEEKDAY_PROFILE})
SELECT weekday, avg_units, figures.*,
       format('{{:,}}', figures.sale_rows) AS sale_rows_text, format('{{:,}}', figures.total_units) AS total_units_text
FROM (SELECT *, (SELECT totals FROM totals) AS figures FROM profile)
ORDER BY weekday
"""

FORECAST_REPORT = """
SELECT row_number() OVER (ORDER BY store_name NULLS FIRST, product_name NULLS FIRST,
                                   forecast_date NULLS FIRST, predicted_units NULLS FIRST) AS row_no, *
FROM planner_forecasts ORDER BY row_no
"""

REPLACE_RESULTS = """
SELECT (SELECT CASE count(*) WHEN 1 THEN min(id) END FROM stores WHERE name = store_name) AS store_id,
       (SELECT CASE count(*) WHEN 1 THEN min(id) END FROM products WHERE name = product_name) AS product_id,
       forecast_date, store_name, product_name, predicted_units
FROM planner_forecasts
"""

QUERY_OR_EMPTY = """
SELECT 'after' AS phase, true AS published, count(*) AS matched_rows,
       coalesce(sum(predicted_units), 0)::BIGINT AS predicted_units
FROM planner_forecasts WHERE forecast_date = (SELECT max(forecast_date) FROM planner_forecasts)
UNION ALL SELECT 'before', false, 0, 0
"""

WEEKDAY_NAME_PROFILE = f"""
SELECT dayname(sale_date) AS weekday, count(*) AS sale_rows, {MEAN_HALF_EVEN} AS avg_units,
       (SELECT count(*) FROM daily_sales) AS total_rows
FROM daily_sales GROUP BY 1
"""

WEEKDAY_LABELS = """
SELECT sale_date, sum(units_sold)::BIGINT AS total_units,
       dayofweek(sale_date)::VARCHAR AS weekday, dayname(sale_date) AS day_name
FROM daily_sales GROUP BY sale_date
"""

FORMAT_NUMBERS = f"""
SELECT store_id, format('{{:,}}', count(*)) AS sale_rows_text,
       format('{{:,}}', sum(units_sold)::BIGINT) AS total_units_text, printf('%.2f', {MEAN_HALF_UP}) AS avg_units_text
FROM daily_sales GROUP BY store_id
"""

ATTACH_NAMES = """
SELECT d.*, s.name AS store_name, p.name AS product_name
FROM daily_sales d LEFT JOIN stores s ON s.id = store_id LEFT JOIN products p ON p.id = product_id
"""
