"""DuckDB reference queries for the allocation jobs that do not use the optimiser."""

from shelfcast.plans.common_sql import PAIRS_CTE, RESOLVED_FORECASTS_CTE

WEEKLY_DEMAND = f"""
WITH {RESOLVED_FORECASTS_CTE}
SELECT store_id, product_id, store_name, product_name, count(*) AS forecast_rows,
       coalesce(sum(predicted_units), 0)::BIGINT AS demand, warehouse_stock
FROM resolved GROUP BY ALL
"""

RESOLVE_IDS = f"WITH {RESOLVED_FORECASTS_CTE} SELECT * EXCLUDE (category, warehouse_stock) FROM resolved"

ATTACH_STOCK = f"WITH {PAIRS_CTE} SELECT store_id, product_id, demand, stock FROM pairs"

EVEN_SPLIT = f"""
WITH {PAIRS_CTE}
SELECT store_id, product_id, demand, naive_units, least(demand, naive_units) AS fulfilled,
       naive_units - fulfilled AS surplus, demand - fulfilled AS unmet,
       (sum(naive_units) OVER (PARTITION BY store_id))::BIGINT AS store_units, store_units > 4500 AS over_shelf
FROM pairs
"""

INTEGER_MATH = f"""
WITH {PAIRS_CTE}
SELECT product_id, stock, naive_units, stock - naive_units * count(*) AS left_in_warehouse,
       count(*) FILTER (demand > naive_units) AS short_stores
FROM pairs GROUP BY product_id, stock, naive_units
"""

TOP_SHORTFALLS = f"""
WITH {PAIRS_CTE}
SELECT store_id,
       (row_number() OVER (PARTITION BY store_id ORDER BY demand - naive_units DESC, product_id))::INT AS place,
       product_id, product_name, demand, naive_units, demand - naive_units AS unmet
FROM pairs WHERE demand > naive_units QUALIFY place <= 3
"""

PROPORTIONAL_SPLIT = f"""
WITH {PAIRS_CTE},
by_product AS (
    SELECT *, sum(demand) OVER (PARTITION BY product_id) AS weights, least(stock, weights) AS target,
           demand * target // greatest(weights, 1) AS base, demand * target % greatest(weights, 1) AS remainder
    FROM pairs
), shared AS (
    SELECT store_id, product_id, demand,
           (base + (row_number() OVER (PARTITION BY product_id ORDER BY remainder DESC, store_id)
                    <= target - sum(base) OVER (PARTITION BY product_id))::INT)::BIGINT AS share_units
    FROM by_product
), by_store AS (
    SELECT *, sum(share_units) OVER (PARTITION BY store_id) AS weights, least(4500, weights) AS target,
           share_units * target // greatest(weights, 1) AS base,
           share_units * target % greatest(weights, 1) AS remainder
    FROM shared
)
SELECT store_id, product_id, demand, share_units,
       (base + (row_number() OVER (PARTITION BY store_id ORDER BY remainder DESC, product_id)
                <= target - sum(base) OVER (PARTITION BY store_id))::INT)::BIGINT AS shelf_units
FROM by_store
"""
