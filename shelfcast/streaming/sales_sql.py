"""DuckDB reference queries for the final output of the sales streams."""

from shelfcast.plans.common_sql import MEAN_HALF_UP, LATEST_UPLOADS_CTE

STREAM_SALES_UPSERT = f"""
WITH {LATEST_UPLOADS_CTE} SELECT store_id, product_id, sale_date, upload_id, units_sold, promo FROM winners
"""

STREAM_DAILY_TOTALS = """
SELECT store_id, product_id, sold_at::DATE AS sale_date, count(*) AS line_count, sum(quantity)::BIGINT AS units_sold,
       coalesce(bool_or(on_promo), false)::INT AS promo,
       count(*) FILTER (received_at::DATE > sold_at::DATE) AS late_lines
FROM (SELECT DISTINCT * FROM till_lines)
WHERE product_id IS NOT NULL AND sold_at IS NOT NULL AND quantity IS NOT NULL
GROUP BY ALL
"""

STREAM_DASHBOARD = f"""
SELECT store_id, dayofweek(sale_date)::VARCHAR AS weekday,
       count(*) AS sale_rows, sum(units_sold)::BIGINT AS total_units,
       min(sale_date) AS first_date, max(sale_date) AS last_date, {MEAN_HALF_UP} AS avg_units
FROM daily_sales GROUP BY 1, 2
"""

STREAM_RECENT_LEVEL = """
WITH series AS (
    SELECT store_id, product_id, count(*) AS sale_rows, max(sale_date) AS last_date,
           list(units_sold ORDER BY sale_date DESC, id DESC) AS newest_first
    FROM daily_sales GROUP BY ALL
)
SELECT * EXCLUDE (newest_first), list_avg(newest_first[1:7]) AS recent_level,
       newest_first[7] AS next_lag_7, newest_first[14] AS next_lag_14
FROM series
"""
