"""DuckDB SQL reference queries for the demand jobs that have exact results."""

from shelfcast.plans.common_sql import LATEST_PER_DAY_CTE

DEMAND_UPLIFT = """
WITH lifted AS (
    SELECT *, ([0.85, 0.95, 1.0, 1.0, 1.1, 1.4, 1.15][isodow(sale_date)]
               * CASE WHEN day(sale_date) BETWEEN 2 AND 24 THEN 1.0 ELSE 1.3 END
               * CASE month(sale_date) WHEN 12 THEN 1.5 WHEN 1 THEN 0.85 ELSE 1.0 END
               * CASE promo WHEN 0 THEN 1.0 ELSE 1.6 END)::DOUBLE AS uplift
    FROM daily_sales
)
SELECT id, uplift, sum(units_sold) OVER series / sum(uplift) OVER series AS base_rate,
       base_rate * uplift AS expected_units, units_sold / uplift AS adjusted_units
FROM lifted WINDOW series AS (PARTITION BY store_id, product_id)
"""

CALENDAR_EFFECTS = """
WITH bucketed AS (
    SELECT category, units_sold, unnest(['weekday', 'month', 'payday', 'promo']) AS effect,
           unnest([isodow(sale_date) - 1, month(sale_date), (day(sale_date) NOT BETWEEN 2 AND 24)::INT,
                   (promo <> 0)::INT])::INT AS bucket
    FROM daily_sales JOIN products p ON p.id = product_id
), usual AS (SELECT category, avg(units_sold) AS overall FROM bucketed GROUP BY 1)
SELECT category, effect, bucket, count(*) AS sale_rows, avg(units_sold) AS avg_units,
       avg(units_sold) / nullif(max(overall), 0) AS ratio
FROM bucketed JOIN usual USING (category) GROUP BY ALL
"""

PROMO_LIFT = f"""
WITH {LATEST_PER_DAY_CTE},
compared AS (
    SELECT *, avg(units_sold) FILTER (promo = 0) OVER (PARTITION BY store_id, product_id, isodow(sale_date)) AS usual
    FROM days
)
SELECT product_id, count(*) AS promo_days, sum(units_sold)::BIGINT AS promo_units, sum(usual) AS baseline_units,
       CASE WHEN baseline_units > 0 THEN promo_units / baseline_units END AS lift
FROM compared WHERE promo <> 0 AND usual IS NOT NULL GROUP BY 1
"""

WEEKLY_SALES_ROLLUP = """
WITH scopes AS (
    SELECT date_trunc('week', sale_date)::DATE AS week_start, units_sold, promo,
           unnest(['chain', 'category', 'product', 'store']) AS scope,
           unnest(['all', category, product_id::VARCHAR, store_id::VARCHAR]) AS member
    FROM daily_sales LEFT JOIN products p ON p.id = product_id
), weeks AS (
    SELECT week_start, scope, member, count(*) AS sale_rows, sum(units_sold)::BIGINT AS units,
           coalesce(sum(units_sold) FILTER (promo <> 0), 0)::BIGINT AS promo_units
    FROM scopes WHERE member IS NOT NULL GROUP BY ALL
)
SELECT w.*, w.units - b.units AS units_change
FROM weeks w LEFT JOIN weeks b ON b.scope = w.scope AND b.member = w.member AND b.week_start = w.week_start - 7
"""

STOCK_COVER = """
WITH week AS (
    SELECT store_id, product_id, sum(units_sold) AS units FROM daily_sales
    WHERE sale_date > (SELECT max(sale_date) FROM daily_sales) - 7 GROUP BY ALL
)
SELECT id AS product_id, warehouse_stock, coalesce(sum(units), 0)::BIGINT AS week_units,
       count(*) FILTER (units > 0) AS selling_stores,
       CASE WHEN week_units > 0 THEN 7 * greatest(warehouse_stock, 0)::DOUBLE / week_units END AS days_of_cover,
       greatest(week_units::HUGEINT - greatest(warehouse_stock, 0), 0)::BIGINT AS shortfall
FROM products LEFT JOIN week ON week.product_id = id GROUP BY id, warehouse_stock
"""
