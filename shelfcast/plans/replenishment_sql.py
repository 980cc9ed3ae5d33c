"""DuckDB SQL reference query for the allocation rule backtest."""

ALLOCATION_RULE_BACKTEST = """
WITH weeks AS (
    SELECT date_trunc('week', sale_date)::DATE AS week_start, store_id, product_id,
           greatest(warehouse_stock, 0) AS stock, greatest(sum(units_sold), 0) AS units
    FROM daily_sales JOIN products p ON p.id = product_id GROUP BY ALL
), plans AS (
    SELECT weeks.week_start + 7 AS week_start, store_id, product_id,
           stock // count(DISTINCT store_id) OVER (PARTITION BY weeks.week_start) AS even,
           sum(units) OVER (PARTITION BY weeks.week_start, product_id) AS wanted,
           CASE WHEN wanted > stock THEN units * stock // wanted ELSE units END AS proportional
    FROM weeks
)
SELECT week_start, sum(units)::BIGINT AS sold, sum(least(units, coalesce(even, 0)))::BIGINT AS even_fulfilled,
       sum(least(units, coalesce(proportional, 0)))::BIGINT AS proportional_fulfilled
FROM weeks LEFT JOIN plans USING (week_start, store_id, product_id)
WHERE week_start IN (SELECT week_start FROM plans)
GROUP BY week_start
"""
