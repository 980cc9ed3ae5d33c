"""Reporting jobs. Reports on published tables return no rows, instead of failing, until their stage has run."""

from __future__ import annotations

from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import weekday_digit, weekday_name
from shelfcast.functions.numbers import (
    mean_half_up,
    format_thousands,
    total,
    format_two_decimals,
)
from shelfcast.operators import catalogue, reports
from shelfcast.operators.allocation import with_optimisation_gain
from shelfcast.operators.joins import with_global_stats
from shelfcast.plans.cataloguing import register_catalog, sync_catalog
from shelfcast.plans.common import read_catalogue
from shelfcast.plans.forecasting import publish_forecast
from shelfcast.plans.stored import TrackedInputs
from shelfcast.sources import provenance, stages, tables
from shelfcast.sources.inputs import (
    create_local_df,
    read,
    read_source_table,
    read_published_table,
)
from shelfcast.sources.published import OutputStore, Snapshot
from shelfcast.sources.tables import DAILY_SALES, FORECASTS, METRICS, PLANNER_FORECASTS

# The tables of one report page, keyed by section name and built from a single snapshot.
ReportTables = dict[str, DataFrame]


def overview_page(published: Snapshot) -> ReportTables:
    stage_statuses = [
        (stage, stages.status(published, stage)) for stage in stages.STAGES
    ]
    return {
        "stages": create_local_df(
            published.spark, stage_statuses, "stage STRING, status STRING"
        ),
        "sales": reports.overview(published.read(tables.SALES)),
    }


def forecasts_page(published: Snapshot) -> ReportTables:
    return {
        "stale": _get_stale_results(
            published, *stages.RESULTS_BY_STAGE[stages.FORECAST]
        ),
        "metrics": published.read(METRICS),
        "candidates": published.read(tables.LEADERBOARD).orderBy("validation_mae"),
        "forecasts": reports.build_forecast_report(published.read(FORECASTS)),
    }


def allocation_page(published: Snapshot) -> ReportTables:
    drafts = published.read(tables.PLAN_ALLOCATIONS), published.read(
        tables.PLAN_SUMMARY
    )
    return {
        "stale": _get_stale_results(
            published, *stages.RESULTS_BY_STAGE[stages.ALLOCATE], *stages.DRAFT_RESULTS
        ),
        "summary": with_optimisation_gain(published.read(tables.SUMMARY)),
        "allocations": reports.build_allocation_report(
            published.read(tables.ALLOCATIONS)
        ),
        "drafts": reports.build_plan_report(*drafts),
    }


def scorecard_page(published: Snapshot) -> ReportTables:
    return {"scorecard": scorecard(published)}


def lineage_page(published: Snapshot) -> ReportTables:
    """List each published result with its upstream tables, to show why it is current or stale."""
    results = filter(
        published.has, chain(*stages.RESULTS_BY_STAGE.values(), stages.DRAFT_RESULTS)
    )
    rows = [
        (*edge, stages.get_result_state(published, t))
        for t in results
        for edge in provenance.links(published, t.name)
    ]
    schema = "result STRING, depends_on STRING, role STRING, was_stored BOOLEAN, standing STRING, result_state STRING"
    return {"lineage": create_local_df(published.spark, rows, schema)}


def scorecard(published: Snapshot) -> DataFrame:
    """Return one row with the published metrics and summary, and whether each is missing, current or stale."""
    states = [
        (
            stages.get_result_state(published, METRICS),
            stages.get_result_state(published, tables.SUMMARY),
        )
    ]
    scorecard_df = create_local_df(
        published.spark, states, "metrics_state STRING, summary_state STRING"
    )
    metric_columns = ["mae", "rmse"]
    summary_columns = ["optimal_fulfilled", "naive_fulfilled"]
    scorecard_df = with_global_stats(
        scorecard_df, published.read(METRICS).select(*metric_columns)
    )
    scorecard_df = with_global_stats(
        scorecard_df, published.read(tables.SUMMARY).select(*summary_columns)
    )
    return scorecard_df.select(
        "metrics_state", *metric_columns, "summary_state", *summary_columns
    )


def _get_stale_results(published: Snapshot, *results: tables.Table) -> DataFrame:
    stale = [
        (table.name,)
        for table in results
        if stages.get_result_state(published, table) == provenance.STALE
    ]
    return create_local_df(published.spark, stale, "stale_table STRING")


def read_forecasts_for_date(published: Snapshot, day: date | None) -> DataFrame:
    return published.query(
        "SELECT * FROM {forecasts} WHERE forecast_date = :day", [FORECASTS], day=day
    )


def sales_dashboard(spark: SparkSession, source: str) -> DataFrame:
    """Return the sales overview: totals, the date range and average units per weekday, starting with Sunday."""
    return reports.overview(read(spark, source, DAILY_SALES, missing_ok=True))


def forecast_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the planners' forecasts, and return the stored rows sorted by store, product and date."""
    return forecasts_page(
        _publish_planner_forecasts(OutputStore(spark, output), source)
    )["forecasts"]


def replace_results(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Overwrite the published forecasts with the planners' forecasts, resolving unambiguous names to ids.

    The allocate stage can then use them as input. Their catalog table is also replaced, in ``database`` if given.
    """
    outputs = OutputStore(spark, output)
    _publish_planner_forecasts(outputs, source)
    if database:
        register_catalog(outputs, database)
    else:
        sync_catalog(outputs)
    return read_published_table(outputs.snapshot(), FORECASTS)


def query_or_empty(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Query the forecasts for the planners' latest forecast date, before and after publishing their forecasts."""
    outputs = OutputStore(spark, output)
    (latest_date,) = (
        read(spark, source, PLANNER_FORECASTS).agg(F.max("forecast_date")).first()
    )

    def summarise(phase: str, published: Snapshot) -> DataFrame:
        return read_forecasts_for_date(published, latest_date).agg(
            F.lit(phase).alias("phase"),
            F.lit(published.has(FORECASTS)).alias("published"),
            F.count("*").alias("matched_rows"),
            total("predicted_units").alias("predicted_units"),
        )

    return summarise("before", outputs.snapshot()).union(
        summarise("after", _publish_planner_forecasts(outputs, source))
    )


def _publish_planner_forecasts(outputs: OutputStore, source: str) -> Snapshot:
    """Publish the planners' forecasts, resolving store and product names to ids.

    Names are looked up in the loaded stores and products, falling back to those in ``source`` if it has any.
    """
    planner_forecasts = read_source_table(outputs.spark, source, PLANNER_FORECASTS)
    with outputs.publish() as publication:
        inputs = TrackedInputs(publication, source, missing_ok=True)
        inputs.depend_on(tables.SALES.name)
        publish_forecast(
            publication,
            inputs,
            catalogue.with_resolved_ids(planner_forecasts, *inputs.names()),
        )
    return publication


def run_scorecard(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return the metrics and summary published in ``output`` (default: ``source``), or no rows if neither exists."""
    df = scorecard(OutputStore(spark, output or source).snapshot())
    return df.filter(
        (F.col("metrics_state") != provenance.MISSING)
        | (F.col("summary_state") != provenance.MISSING)
    )


def sales_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return the history's row count, total units, and first and last date."""
    return read(spark, source, DAILY_SALES).agg(*reports.summary_aggregates())


def weekday_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return mean units per sales row by weekday, starting with Sunday ('0')."""
    return (
        reports.by_weekday(read(spark, source, DAILY_SALES))
        .select("weekday", "avg_units")
        .orderBy("weekday")
    )


def weekday_name_profile(spark: SparkSession, source: str) -> DataFrame:
    """Run the post-load check on the history: row count and mean units by weekday name."""
    return reports.summarise_load_by_weekday(read(spark, source, DAILY_SALES))


def weekday_labels(spark: SparkSession, source: str) -> DataFrame:
    """Return total units per date across all stores, labelled with the weekday digit and name used in reports."""
    totals = (
        read(spark, source, DAILY_SALES)
        .groupBy("sale_date")
        .agg(F.sum("units_sold").alias("total_units"))
    )
    return totals.withColumns(
        {"weekday": weekday_digit("sale_date"), "day_name": weekday_name("sale_date")}
    )


def format_numbers(spark: SparkSession, source: str) -> DataFrame:
    """Format each store's summary metrics for display: totals with thousands separators, means to two decimals."""
    store_totals = (
        read(spark, source, DAILY_SALES)
        .groupBy("store_id")
        .agg(*reports.summary_aggregates())
    )
    return store_totals.select(
        "store_id",
        format_thousands("sale_rows").alias("sale_rows_text"),
        format_thousands("total_units").alias("total_units_text"),
        format_two_decimals(
            mean_half_up(F.col("total_units"), F.col("sale_rows"))
        ).alias("avg_units_text"),
    )


def attach_names(spark: SparkSession, source: str) -> DataFrame:
    """Left-join store and product names onto the history. Rows of a deleted store or product get a null name."""
    return catalogue.with_names(
        read(spark, source, DAILY_SALES), *read_catalogue(spark, source)
    )
