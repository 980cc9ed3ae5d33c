"""Data quality checks and repair jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import date_range, iso_text, parse_iso_date
from shelfcast.operators import catalogue, patterns, series
from shelfcast.operators.constraints import count_violations
from shelfcast.plans.common import read_catalogue
from shelfcast.sources.inputs import read
from shelfcast.sources.tables import DAILY_SALES, PRODUCTS, SALES_UPLOADS, STORES


def check_constraints(spark: SparkSession, source: str) -> DataFrame:
    """Count primary-key and not-null violations in the stores, products, history and uploads."""
    tables_to_check = (STORES, PRODUCTS, DAILY_SALES, SALES_UPLOADS)
    return count_violations(
        {table: read(spark, source, table) for table in tables_to_check}
    )


def reference_audit(spark: SparkSession, source: str) -> DataFrame:
    """Check referential integrity: find stores and products that would be dropped or ambiguous between stages."""
    return catalogue.find_reference_issues(
        read(spark, source, DAILY_SALES), *read_catalogue(spark, source)
    )


def series_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Report each series' gaps, duplicates and late-arriving rows, all of which shift row-based lags."""
    return series.compute_series_coverage(read(spark, source, DAILY_SALES))


def fill_series_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate and gap-fill each series to one row per day, so that row-based and date-based lags agree."""
    return series.fill_date_gaps(
        series.deduplicate_daily_series(read(spark, source, DAILY_SALES))
    )


def panel_extent(spark: SparkSession, source: str) -> DataFrame:
    """Return exact counts of stores, products, series and days, for sizing a run before it starts."""
    return series.compute_panel_extent(read(spark, source, DAILY_SALES))


def sales_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Flag returns and sudden spikes, which would distort the lags and the forecast."""
    return patterns.detect_anomalies(read(spark, source, DAILY_SALES))


def suspected_stockouts(spark: SparkSession, source: str) -> DataFrame:
    """Find runs of zero sales in series that normally sell, where the history understates demand."""
    return patterns.find_zero_sales_runs(read(spark, source, DAILY_SALES))


def iso_dates(spark: SparkSession, source: str) -> DataFrame:
    """List each distinct raw date string in the uploads with its parsed date, or null if it cannot be parsed."""
    by_raw_date = read(spark, source, SALES_UPLOADS).groupBy(
        F.col("sale_date").alias("written")
    )
    day = parse_iso_date(F.col("written"))
    return by_raw_date.agg(F.count("*").alias("upload_rows")).withColumns(
        {"sale_date": day, "iso_text": iso_text(day)}
    )


def date_ranges(spark: SparkSession, source: str) -> DataFrame:
    """Count each store's rows for every date from its first to its last sale, to show the days it did not report."""
    counts = (
        read(spark, source, DAILY_SALES)
        .groupBy("store_id", "sale_date")
        .agg(F.count("*").alias("sale_rows"))
    )
    store_ranges = counts.groupBy("store_id").agg(
        date_range(F.min("sale_date"), F.max("sale_date")).alias("span")
    )
    date_spine = store_ranges.select("store_id", F.explode("span").alias("sale_date"))
    return date_spine.join(counts, ["store_id", "sale_date"], "left").fillna(
        0, ["sale_rows"]
    )
