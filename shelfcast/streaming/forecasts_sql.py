"""DuckDB reference query for the final output of the forecast error stream."""

from shelfcast.plans.common_sql import ERROR_AGGREGATES, SCORED_FORECASTS_CTE

STREAM_FORECAST_ERRORS = f"""
WITH {SCORED_FORECASTS_CTE} SELECT product_id, forecast_date, {ERROR_AGGREGATES}, avg(error) AS bias FROM scored GROUP BY ALL
"""
