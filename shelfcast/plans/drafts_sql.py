"""DuckDB SQL reference queries for the draft plan jobs that do not require an optimiser."""

from shelfcast.plans.common_sql import PAIRS_CTE

_SHIPMENTS_CTE = """
shipments AS (
    SELECT plan_name, store_id, product_id, sum(units)::BIGINT AS units FROM draft_plans
    WHERE units > 0 AND store_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
)"""

_UNNEST_PLAN_NAMES = (
    "unnest((SELECT list(DISTINCT plan_name) FROM draft_plans)) AS plan_name"
)

_COMPARED_CTE = f"""{PAIRS_CTE}, {_SHIPMENTS_CTE},
compared AS (
    SELECT *, coalesce(units, 0) AS plan_units,
           least(coalesce(units, 0), demand) AS plan_met, least(naive_units, demand) AS naive_met
    FROM (SELECT *, {_UNNEST_PLAN_NAMES} FROM pairs) LEFT JOIN shipments USING (plan_name, store_id, product_id)
), totals AS (
    SELECT plan_name, sum(plan_met)::BIGINT AS plan_fulfilled, sum(naive_met)::BIGINT AS naive_fulfilled
    FROM compared GROUP BY 1
)"""

PLAN_VS_ACTUAL = f"""
WITH {_SHIPMENTS_CTE},
week AS (
    SELECT store_id, product_id, greatest(sum(units_sold), 0) AS actual FROM daily_sales
    WHERE sale_date > (SELECT max(sale_date) FROM daily_sales) - 7 GROUP BY ALL
)
SELECT plan_name, store_id, sum(coalesce(units, 0))::BIGINT AS shipped, sum(coalesce(actual, 0))::BIGINT AS sold,
       sum(least(coalesce(units, 0), coalesce(actual, 0)))::BIGINT AS covered,
       shipped - covered AS left_over, sold - covered AS missed, covered / nullif(sold, 0) AS fill_rate
FROM (SELECT *, {_UNNEST_PLAN_NAMES} FROM week) FULL JOIN shipments USING (plan_name, store_id, product_id)
GROUP BY 1, 2 HAVING shipped > 0 OR sold > 0
"""

FULFILLED_UNITS = f"""
WITH {_COMPARED_CTE}
SELECT plan_name, store_id, product_id, demand, plan_met AS plan_fulfilled, naive_met AS naive_fulfilled FROM compared
"""

PUBLISH_ALLOCATIONS = f"WITH {_COMPARED_CTE} SELECT * FROM totals"

ALLOCATION_REPORT = f"""
WITH {_COMPARED_CTE}
SELECT plan_name, row_number() OVER (PARTITION BY plan_name ORDER BY store_name, product_name) AS row_no,
       store_name, product_name, plan_units, naive_units, plan_fulfilled, naive_fulfilled,
       format('{{:,}}', plan_fulfilled - naive_fulfilled) AS gain_text
FROM compared JOIN totals USING (plan_name)
ORDER BY plan_name, row_no
"""
