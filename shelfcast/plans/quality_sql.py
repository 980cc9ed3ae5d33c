"""DuckDB SQL reference queries for the data quality jobs."""

from shelfcast.plans.common_sql import (
    LATEST_PER_DAY_CTE,
    PARSED_UPLOADS_CTE,
    SALES_WITH_LAGS_CTE,
)

# The required columns of each table. The first is its primary key.
_REQUIRED_COLUMNS = {
    "stores": ["id", "name"],
    "products": ["id", "name", "category", "warehouse_stock"],
    "daily_sales": ["id", "store_id", "product_id", "sale_date", "units_sold", "promo"],
    "sales_uploads": [
        "upload_id",
        "received_at",
        "store_id",
        "product_id",
        "sale_date",
        "units_sold",
        "promo",
    ],
}

CHECK_CONSTRAINTS = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,"
    f" {violations} AS violations, count(*) AS checked_rows FROM {table}"
    for table, columns in _REQUIRED_COLUMNS.items()
    for column, rule, violations in [
        (
            columns[0],
            "primary_key",
            f"count({columns[0]}) - count(DISTINCT {columns[0]})",
        ),
        *((name, "not_null", f"count(*) FILTER ({name} IS NULL)") for name in columns),
    ]
)

REFERENCE_AUDIT = """
WITH listed AS (SELECT 'store' AS kind, id, name FROM stores UNION ALL SELECT 'product', id, name FROM products),
sold AS (
    SELECT 'store' AS kind, store_id AS id, count(*) AS sale_rows, sum(units_sold) AS units FROM daily_sales GROUP BY 2
    UNION ALL SELECT 'product', product_id, count(*), sum(units_sold) FROM daily_sales GROUP BY 2
), problems AS (
    SELECT kind, id, 'unknown' AS problem, NULL::VARCHAR AS name FROM sold ANTI JOIN listed USING (kind, id)
    UNION ALL SELECT kind, id, 'unsold', name FROM listed ANTI JOIN sold USING (kind, id)
    UNION ALL (SELECT kind, id, 'shared_name', name FROM listed QUALIFY count(*) OVER (PARTITION BY kind, name) > 1)
)
SELECT problems.*, coalesce(sale_rows, 0) AS sale_rows, coalesce(units, 0)::BIGINT AS units
FROM problems LEFT JOIN sold USING (kind, id)
"""

SERIES_COVERAGE = """
WITH marked AS (
    SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY store_id, product_id ORDER BY sale_date) - 1 AS gap,
           max(sale_date) OVER (PARTITION BY store_id, product_id ORDER BY id) > sale_date AS late
    FROM daily_sales
)
SELECT store_id, product_id, min(sale_date) AS first_date, max(sale_date) AS last_date, count(*) AS sale_rows,
       count(*) - count(DISTINCT sale_date) AS repeated_rows,
       max(sale_date) - min(sale_date) + 1 - count(DISTINCT sale_date) AS missing_days,
       greatest(max(gap), 0) AS longest_gap, count(*) FILTER (late) AS late_rows,
       (SELECT max(sale_date) FROM daily_sales) - max(sale_date) AS stale_days, count(*) > 14 AS forecastable
FROM marked GROUP BY store_id, product_id
"""

FILL_SERIES_GAPS = f"""
WITH {LATEST_PER_DAY_CTE},
calendar AS (
    SELECT store_id, product_id,
           unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM days GROUP BY store_id, product_id
)
SELECT calendar.*, coalesce(units_sold, 0) AS units_sold, coalesce(promo, 0) AS promo, id IS NULL AS filled
FROM calendar LEFT JOIN days USING (store_id, product_id, sale_date)
"""

PANEL_EXTENT = """
SELECT count(DISTINCT store_id) AS n_stores, count(DISTINCT product_id) AS n_products,
       count(DISTINCT (store_id, product_id)) AS n_series, count(DISTINCT (store_id, product_id, sale_date)) AS n_cells,
       min(sale_date) AS first_date, max(sale_date) AS last_date,
       n_stores * n_products * coalesce(last_date - first_date + 1, 0) AS grid_cells,
       n_cells / nullif(grid_cells, 0) AS fill_rate
FROM daily_sales
"""

SALES_ANOMALIES = f"""
WITH {SALES_WITH_LAGS_CTE}
SELECT id, store_id, product_id, sale_date, units_sold, rolling_7,
       CASE WHEN units_sold < 0 THEN 'negative' ELSE 'spike' END AS reason
FROM with_past
WHERE units_sold < 0 OR (promo = 0 AND sum_7 >= 35 AND 7 * units_sold > 3 * sum_7)
"""

SUSPECTED_STOCKOUTS = f"""
WITH {LATEST_PER_DAY_CTE},
usual AS (SELECT store_id, product_id, avg(units_sold) AS usual_units FROM days WHERE units_sold > 0 GROUP BY ALL),
zeros AS (
    SELECT *, sale_date - (row_number() OVER (PARTITION BY store_id, product_id ORDER BY sale_date))::INT AS run
    FROM days WHERE units_sold = 0
)
SELECT store_id, product_id, min(sale_date) AS start_date, max(sale_date) AS end_date, count(*) AS run_days,
       usual_units, count(*) * usual_units AS lost_units
FROM zeros JOIN usual USING (store_id, product_id)
WHERE usual_units >= 5
GROUP BY store_id, product_id, run, usual_units HAVING count(*) >= 3
"""

ISO_DATES = f"""
WITH {PARSED_UPLOADS_CTE}
SELECT parsed.sale_date AS written, count(*) AS upload_rows, day AS sale_date, day::VARCHAR AS iso_text
FROM parsed GROUP BY parsed.sale_date, day
"""

DATE_RANGES = """
WITH calendar AS (
    SELECT store_id, unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM daily_sales GROUP BY store_id
)
SELECT store_id, sale_date, count(id) AS sale_rows
FROM calendar LEFT JOIN daily_sales USING (store_id, sale_date) GROUP BY ALL
"""
