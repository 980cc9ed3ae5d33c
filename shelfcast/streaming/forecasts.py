"""Streaming jobs that compare forecasts with incoming sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.defaults import SERIES_DAY_KEYS
from shelfcast.functions.dates import calendar_parts, parse_iso_date
from shelfcast.operators import accuracy, horizon
from shelfcast.operators.ridge import Ridge
from shelfcast.operators.series import latest_per_day, merge_in_date_partitions
from shelfcast.plans.common import read_catalogue, read_examples
from shelfcast.sources import tables
from shelfcast.sources.inputs import read, read_stream
from shelfcast.sources.models import has_model, load_model, save_model
from shelfcast.sources.published import OutputStore, Publication, get_partition_values
from shelfcast.sources.scratch import pin
from shelfcast.sources.tables import (
    FORECAST_ACTUALS,
    FORECAST_ERRORS,
    SCORED_UPLOADS,
    SCORING_INPUTS,
    TRACKED_FORECASTS,
)
from shelfcast.streaming.runner import FILES_PER_BATCH, catch_up

SCORING_MODEL = "upload_scoring"


def stream_forecast_errors(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track planner forecast error per product and day as sales arrive. Corrected sales trigger a rescore of their day.

    All sales are stored, whether or not they have a forecast. Each run first rescores the days whose forecasts were
    added, updated or deleted since the previous run, so a resumed stream gives the same result as a fresh one.
    """
    output_store = OutputStore(spark, output)
    scorable_df = accuracy.select_scorable_forecasts(
        read(spark, source, tables.PLANNER_FORECASTS), *read_catalogue(spark, source)
    )
    forecasts_df = pin(TRACKED_FORECASTS.conform(scorable_df))
    tracked_df = output_store.read(TRACKED_FORECASTS)
    if changed_days := get_partition_values(
        TRACKED_FORECASTS,
        forecasts_df.exceptAll(tracked_df).union(tracked_df.exceptAll(forecasts_df)),
    ):
        with output_store.publish() as publication:
            revised_df = forecasts_df.filter(
                F.col("sale_date").cast("string").isin(changed_days)
            )
            publication.rewrite(TRACKED_FORECASTS, changed_days, lambda _: revised_df)
            _recompute_forecast_errors(publication, changed_days)

    def process_batch(publication: Publication, sales_df: DataFrame) -> None:
        def upsert_actuals(actuals_df: DataFrame) -> DataFrame:
            return merge_in_date_partitions(
                actuals_df.unionByName(sales_df), latest_per_day
            )

        days = get_partition_values(FORECAST_ACTUALS, sales_df)
        publication.rewrite(FORECAST_ACTUALS, days, upsert_actuals, clustered=True)
        _recompute_forecast_errors(
            publication, sorted({*days} & {*publication.parts(TRACKED_FORECASTS)})
        )

    stream_df = read_stream(spark, source, tables.DAILY_SALES, files_per_batch)
    return catch_up(stream_df, output_store, "forecast_errors", process_batch).read(
        FORECAST_ERRORS
    )


def _recompute_forecast_errors(publication: Publication, days: list[str]) -> None:
    errors_df = (
        publication.read(TRACKED_FORECASTS, days)
        .join(publication.read(FORECAST_ACTUALS, days), list(SERIES_DAY_KEYS))
        .groupBy("product_id", F.col("sale_date").alias("forecast_date"))
        .agg(*accuracy.forecast_metrics())
    )
    publication.rewrite(FORECAST_ERRORS, days, lambda _: errors_df)


def stream_model_scoring(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score uploads for the week following the sales history, returning predicted and reported units.

    The first run publishes a linear model trained on all examples, along with that week's features, before
    starting the stream. Later runs load them instead of retraining.
    """
    output_store = OutputStore(spark, output)
    if not has_model(output_store.snapshot(), SCORING_MODEL):
        examples_df = pin(read_examples(spark, source))
        future_features_df = horizon.build_future_features(
            horizon.build_state_from_examples(examples_df)
        )
        with output_store.publish() as publication:
            save_model(publication, SCORING_MODEL, Ridge().fit(examples_df))
            publication.replace(
                SCORING_INPUTS,
                future_features_df.withColumnRenamed("forecast_date", "sale_date"),
            )
    model = load_model(output_store.snapshot(), SCORING_MODEL)

    def process_batch(publication: Publication, uploads_df: DataFrame) -> None:
        # Duplicates of an upload share its sale date, so deduplication only needs to read these partitions.
        days = get_partition_values(SCORED_UPLOADS, uploads_df)
        new_uploads_df = uploads_df.distinct().join(
            publication.read(SCORED_UPLOADS, days), "upload_id", "anti"
        )
        features_df = new_uploads_df.join(
            publication.read(SCORING_INPUTS, days), list(SERIES_DAY_KEYS)
        )
        publication.append(
            SCORED_UPLOADS,
            model.transform(features_df.withColumns(calendar_parts("sale_date"))),
        )

    stream_df = (
        read_stream(spark, source, tables.SALES_UPLOADS, files_per_batch)
        .drop("received_at", "note")
        .withColumn("sale_date", parse_iso_date(F.col("sale_date")))
        .dropna(subset=[*SERIES_DAY_KEYS, "promo"])
    )
    return (
        catch_up(stream_df, output_store, "model_scoring", process_batch)
        .read(SCORED_UPLOADS)
        .drop("sale_date")
    )
