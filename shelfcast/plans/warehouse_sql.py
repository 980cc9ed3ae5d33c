"""DuckDB SQL equivalents of the jobs that run on catalog tables."""

from shelfcast.plans.common_sql import RESOLVED_FORECASTS_CTE
from shelfcast.plans.features_sql import TRAINING_FEATURES

BUCKETED_TRAINING_FEATURES = TRAINING_FEATURES

FORECASTS_BESIDE_HISTORY = f"""
WITH {RESOLVED_FORECASTS_CTE},
planned AS (
    SELECT store_id, product_id, count(predicted_units) AS forecast_rows, avg(predicted_units) AS avg_forecast
    FROM resolved GROUP BY ALL
)
SELECT planned.*, count(id) AS sale_rows, avg(units_sold) AS avg_sold, avg_forecast / nullif(avg_sold, 0) AS ratio
FROM planned LEFT JOIN daily_sales USING (store_id, product_id)
GROUP BY store_id, product_id, forecast_rows, avg_forecast
"""
