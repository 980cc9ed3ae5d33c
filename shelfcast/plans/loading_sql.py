"""DuckDB SQL reference queries for the loading jobs."""

from shelfcast.plans.common_sql import (
    LATEST_PER_DAY_CTE,
    MEAN_HALF_EVEN,
    PARSED_UPLOADS_CTE,
    VALID_UPLOADS_CTE,
    LATEST_UPLOADS_CTE,
)

CREATE_TABLES = """
SELECT 'stores' AS table_name, count(*) AS stored_rows, min(id) AS first_id, max(id) AS last_id FROM stores
UNION ALL SELECT 'products', count(*), min(id), max(id) FROM products
UNION ALL SELECT 'sales', count(*), min(id), max(id) FROM daily_sales
"""

LOAD_SALES_TABLES = f"""
WITH {VALID_UPLOADS_CTE}
SELECT dayname(sale_date) AS weekday, count(*) AS sale_rows, {MEAN_HALF_EVEN} AS avg_units,
       (SELECT count(*) FROM valid) AS total_rows
FROM valid GROUP BY 1
"""

QUARANTINE_UPLOADS = f"""
WITH {PARSED_UPLOADS_CTE}
SELECT upload_id, store_id, product_id, sale_date, note,
       concat_ws(',', CASE WHEN store_id IS NULL THEN 'no_store' END,
                      CASE WHEN product_id IS NULL THEN 'no_product' END,
                      CASE WHEN sale_date IS NULL THEN 'no_date' WHEN day IS NULL THEN 'bad_date' END,
                      CASE WHEN units_sold IS NULL THEN 'no_units' END,
                      CASE WHEN promo IS NULL THEN 'no_promo' END) AS reasons,
       count(*) AS deliveries
FROM parsed WHERE reasons <> '' GROUP BY ALL
"""

APPEND_SALES = f"""
WITH {VALID_UPLOADS_CTE}
SELECT (SELECT coalesce(max(id), 0) FROM daily_sales) + row_number() OVER (ORDER BY upload_id) AS id,
       store_id, product_id, sale_date, units_sold, promo,
       (SELECT count(*) FROM daily_sales) + count(*) OVER () AS table_rows
FROM valid
"""

UPSERT_SALES = f"""
WITH {LATEST_UPLOADS_CTE}, {LATEST_PER_DAY_CTE}
SELECT store_id, product_id, sale_date,
       coalesce(w.units_sold, d.units_sold) AS units_sold, coalesce(w.promo, d.promo) AS promo,
       CASE WHEN d.id IS NULL THEN 'inserted'
            WHEN w.units_sold <> d.units_sold OR w.promo <> d.promo THEN 'updated'
            ELSE 'kept' END AS outcome
FROM days d FULL JOIN winners w USING (store_id, product_id, sale_date)
"""

MERGE_STORE_UPDATES = """
WITH accepted AS (SELECT DISTINCT * FROM store_updates WHERE name IS NOT NULL),
newest AS (SELECT store_id AS id, arg_max(name, update_id) AS name FROM accepted WHERE store_id IS NOT NULL GROUP BY 1),
merged AS (
    SELECT id, coalesce(n.name, s.name) AS name,
           CASE WHEN s.name IS NULL THEN 'added' WHEN n.name <> s.name THEN 'renamed' ELSE 'kept' END AS outcome
    FROM stores s FULL JOIN newest n USING (id)
)
SELECT * FROM merged
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM merged) + row_number() OVER (ORDER BY update_id), name, 'added'
FROM accepted WHERE store_id IS NULL
"""

IMPORT_SALES_CSV = """
WITH split AS (
    SELECT file_name, line_no, [trim(field, ' ' || chr(9) || chr(13)) FOR field IN string_split(line_text, ',')] AS f
    FROM sales_csv_lines
    WHERE line_no <> 1 AND trim(line_text, ' ' || chr(9) || chr(13)) <> ''
), judged AS (
    SELECT file_name, line_no,
           CASE WHEN len(f) <> 5 THEN 'field_count'
                WHEN NOT regexp_full_match(concat(f[1], ',', f[2], ',', f[4], ','), '(-?[0-9]{1,18},){3}')
                THEN 'bad_number'
                WHEN NOT regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR f[3] < '0001'
                     OR TRY_CAST(f[3] AS DATE) IS NULL THEN 'bad_date'
                WHEN f[5] NOT IN ('0', '1') THEN 'bad_promo'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN f END AS good
    FROM split
)
SELECT file_name, line_no, status, good[1]::BIGINT AS store_id, good[2]::BIGINT AS product_id,
       good[3]::DATE AS sale_date, good[4]::BIGINT AS units_sold, good[5]::INT AS promo
FROM judged
"""

CONSOLIDATE_SALES = f"""
WITH {LATEST_UPLOADS_CTE}, {LATEST_PER_DAY_CTE},
archived AS (
    SELECT * FROM ({IMPORT_SALES_CSV}) WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY store_id, product_id, sale_date ORDER BY file_name DESC, line_no DESC) = 1
), offered AS (
    SELECT store_id, product_id, sale_date, 'upload' AS origin, units_sold, promo, 1 AS choice FROM winners
    UNION ALL SELECT store_id, product_id, sale_date, 'history', units_sold, promo, 2 FROM days
    UNION ALL SELECT store_id, product_id, sale_date, 'archive', units_sold, promo, 3 FROM archived
), merged AS (
    SELECT * EXCLUDE choice FROM offered
    QUALIFY choice = min(choice) OVER (PARTITION BY store_id, product_id, sale_date)
)
SELECT *,
       CASE WHEN row_number() OVER series > 14 THEN lag(units_sold, 7) OVER series END::DOUBLE AS lag_7,
       (lag(units_sold, 14) OVER series)::DOUBLE AS lag_14,
       CASE WHEN row_number() OVER series > 14
            THEN avg(units_sold) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS rolling_7
FROM merged
WINDOW series AS (PARTITION BY store_id, product_id ORDER BY sale_date)
"""

DENSE_PANEL = """
WITH sold AS (
    SELECT store_id, product_id, sold_at::DATE AS sale_date, sum(quantity) AS units, bool_or(on_promo) AS promoted
    FROM (SELECT DISTINCT * FROM till_lines)
    WHERE sold_at IS NOT NULL AND quantity IS NOT NULL
      AND store_id IN (SELECT id FROM stores) AND product_id IN (SELECT id FROM products)
    GROUP BY ALL
), cells AS (
    SELECT *, unnest((SELECT generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY) FROM sold))::DATE
              AS sale_date
    FROM (SELECT id AS store_id, unnest((SELECT list(id) FROM products)) AS product_id FROM stores)
)
SELECT cells.*, coalesce(units, 0)::BIGINT AS units_sold, coalesce(promoted, false)::INT AS promo
FROM cells LEFT JOIN sold USING (store_id, product_id, sale_date)
"""

EXPORT_ORDERED_SALES = """
SELECT row_number() OVER (ORDER BY store_id, product_id, sale_date, id) AS row_no,
       store_id, product_id, sale_date, units_sold, promo
FROM daily_sales
"""

SCAN_SALES = (
    "SELECT store_id, product_id, sale_date, units_sold, promo FROM daily_sales"
)

ORDERED_SALES = "SELECT * FROM daily_sales ORDER BY store_id, product_id, sale_date, id"

SCAN_DIMENSIONS = """
SELECT 'product' AS kind, id, name, category, warehouse_stock FROM products
UNION ALL SELECT 'store', id, name, NULL, NULL FROM stores
"""
