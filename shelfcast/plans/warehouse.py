"""Jobs that run on an output folder's catalog tables, which are bucketed by series to avoid shuffles.

If the folder has no stored tables, they are loaded from the source first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.defaults import SERIES_KEYS
from shelfcast.operators import features
from shelfcast.plans.cataloguing import register_catalog
from shelfcast.plans.loading import load_missing_tables
from shelfcast.plans.reports import replace_results
from shelfcast.plans.stored import TrackedInputs
from shelfcast.sources import catalog
from shelfcast.sources.published import OutputStore
from shelfcast.sources.tables import FORECASTS


def sync_catalog_tables(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    database: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Sync the catalog without running any planning, and return sales totals for each month that was copied.

    Unchanged months are neither read nor written, so this is cheap enough to run after every merge.
    """
    output_store = OutputStore(spark, output)
    load_missing_tables(output_store, source)
    previous_snapshot = output_store.snapshot()
    register_catalog(output_store, database, buckets)
    by_series = catalog.read_sales_synced_since(
        output_store.snapshot(), previous_snapshot
    ).groupBy(catalog.MONTH_COLUMN, *SERIES_KEYS)
    series_totals_df = by_series.agg(
        F.count("*").alias("sale_rows"), F.sum("units_sold").alias("units_sold")
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("sale_rows", "units_sold"))
    return series_totals_df.groupBy(catalog.MONTH_COLUMN).agg(
        F.count("*").alias("series"), *sum_exprs
    )


def bucketed_training_features(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    database: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Build training examples from the bucketed sales without a shuffle, as forecasts do once a catalog exists."""
    output_store = OutputStore(spark, output)
    load_missing_tables(output_store, source)
    register_catalog(output_store, database, buckets)
    return features.examples(TrackedInputs(output_store.snapshot()).sales())


def forecasts_beside_history(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    database: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Compare each series' mean published forecast with its mean sales to spot outliers, using SQL on the catalog.

    If no forecasts are published yet, the planners' forecasts are published first.
    """
    output_store = OutputStore(spark, output)
    load_missing_tables(output_store, source)
    if not output_store.snapshot().has(FORECASTS):
        replace_results(spark, source, output_store.root)
    database = register_catalog(output_store, database, buckets)
    return spark.sql(
        """
        WITH planned AS (
            SELECT store_id, product_id, count(predicted_units) AS forecast_rows, avg(predicted_units) AS avg_forecast
            FROM IDENTIFIER(:forecasts) WHERE store_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
        ), sold AS (
            SELECT store_id, product_id, count(*) AS sale_rows, avg(units_sold) AS avg_sold
            FROM IDENTIFIER(:sales) GROUP BY ALL
        )
        SELECT store_id, product_id, forecast_rows, avg_forecast, coalesce(sale_rows, 0) AS sale_rows, avg_sold,
               try_divide(avg_forecast, avg_sold) AS ratio
        FROM planned LEFT JOIN sold USING (store_id, product_id)
        """,
        {name: f"`{database}`.{name}" for name in ("forecasts", "sales")},
    )
