"""Sales history as daily time series: deduplicating to one row per day, and measuring and filling gaps.

A deduplicated series has at most one row per calendar day, so it always fits in a single window partition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.defaults import LAGS, SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.functions.dates import date_range
from shelfcast.functions.numbers import (
    non_negative,
    bitmap_bucket,
    bitmap_distinct_count,
    total,
)
from shelfcast.operators.groups import MAX, Grouping
from shelfcast.operators.joins import scalar_aggregate
from shelfcast.operators.sizes import (
    count_and_detect_skew,
    repartition_by_keys,
    has_hot_key,
    num_sort_partitions,
)
from shelfcast.sources.scratch import pin


def by_day() -> WindowSpec:
    """Return a window partitioned by series and ordered by date. Its range frames are measured in days."""
    return Window.partitionBy(*SERIES_KEYS).orderBy(F.unix_date("sale_date"))


def latest_per_day(sales: DataFrame) -> DataFrame:
    """Deduplicate to one row per store, product and day, keeping the latest record by ``id``."""
    latest_values = (
        F.max_by(name, "id").alias(name) for name in ("units_sold", "promo")
    )
    return sales.groupBy(*SERIES_DAY_KEYS).agg(F.max("id").alias("id"), *latest_values)


def deduplicate_daily_series(sales: DataFrame) -> DataFrame:
    """Apply ``latest_per_day`` so that it shares one shuffle with a ``by_day`` window, unless a series is a hot key."""
    return latest_per_day(
        sales if has_hot_key(sales, SERIES_KEYS) else sales.repartition(*SERIES_KEYS)
    )


def merge_in_date_partitions(
    sales: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``deduplicate`` to ``sales`` and range-partition the result by date, with bounded partition sizes.

    One shuffle serves both the deduplication and a write by date. Duplicates are rare, so deduplicating before the
    shuffle would only add a sort or hash table over each input split. That is done only if a series-day key is hot.
    """
    row_count, is_skewed = count_and_detect_skew(sales, SERIES_DAY_KEYS)

    def repartition_by_date(df: DataFrame) -> DataFrame:
        return df.repartitionByRange(
            num_sort_partitions(df, row_count), "sale_date", *SERIES_KEYS
        )

    return (
        repartition_by_date(deduplicate(sales))
        if is_skewed
        else deduplicate(repartition_by_date(sales))
    )


def range_partition_by_date(sales: DataFrame) -> tuple[DataFrame, Column | None]:
    """Range-partition ``sales`` by date, with bounded partition sizes, and return it with a flag for superseded rows.

    The flag is a window expression that needs no extra shuffle or sort. It is None if the data is too skewed for a window.
    """
    row_count, is_skewed = count_and_detect_skew(sales, SERIES_DAY_KEYS)
    num_partitions = num_sort_partitions(sales, row_count)
    day_keys = ("sale_date", *SERIES_KEYS)
    if is_skewed:
        return sales.repartitionByRange(num_partitions, *day_keys, "id"), None
    sorted_sales = sales.repartitionByRange(
        num_partitions, *day_keys
    ).sortWithinPartitions(*day_keys, "id")
    return (
        sorted_sales,
        F.lead("id").over(Window.partitionBy(*day_keys).orderBy("id")).isNotNull(),
    )


def filter_last_days(sales: DataFrame, days: int) -> DataFrame:
    """Keep the last ``days`` days up to the table's latest date, and add that date as ``last_day``.

    The date is collected first, so that the filter compares with a literal and can prune files and partitions.
    """
    last_day = F.lit(sales.agg(F.max("sale_date")).first()[0]).cast("date")
    return sales.filter(F.col("sale_date") > F.date_sub(last_day, days)).withColumn(
        "last_day", last_day
    )


def fill_date_gaps(days: DataFrame) -> DataFrame:
    """Add zero-sales rows for missing dates between each series' first and last day. Input must be deduplicated."""
    fill_until = F.coalesce(
        F.date_sub(F.lead("sale_date").over(by_day()), 1), "sale_date"
    )
    is_filled = F.col("day") != F.col("sale_date")
    return (
        days.withColumn("until", fill_until)
        .withColumn("day", F.explode(date_range("sale_date", "until")))
        .select(
            *SERIES_KEYS,
            F.col("day").alias("sale_date"),
            *(
                F.when(is_filled, 0).otherwise(F.col(name)).alias(name)
                for name in ("units_sold", "promo")
            ),
            is_filled.alias("filled"),
        )
    )


def compute_series_coverage(sales: DataFrame, warm_up: int = max(LAGS)) -> DataFrame:
    """Report each series' date range, duplicate and late rows, missing days, and whether it has over ``warm_up`` rows."""
    grouping = Grouping.of(sales, SERIES_KEYS)
    records = sales.select("id", *SERIES_DAY_KEYS)
    records = records if grouping.hot else repartition_by_keys(records, SERIES_KEYS)
    daily_stats = (
        grouping.with_running(records, ["id"], MAX, latest_entered=F.col("sale_date"))
        .groupBy(*SERIES_DAY_KEYS)
        .agg(
            F.count("*").alias("entries"),
            F.count_if(F.col("latest_entered") > F.col("sale_date")).alias("late"),
        )
        .withColumn(
            "gap",
            non_negative(
                F.datediff("sale_date", F.lag("sale_date").over(by_day())) - 1
            ),
        )
    )
    series_stats = pin(
        daily_stats.groupBy(*SERIES_KEYS).agg(
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
            F.sum("entries").alias("sale_rows"),
            F.sum(F.col("entries") - 1).alias("repeated_rows"),
            F.sum("gap").alias("missing_days"),
            F.max("gap").cast("bigint").alias("longest_gap"),
            F.sum("late").alias("late_rows"),
        )
    )
    return series_stats.withColumns(
        {
            "stale_days": F.datediff(
                scalar_aggregate(series_stats, F.max("last_date")), "last_date"
            ).cast("bigint"),
            "forecastable": F.col("sale_rows") > warm_up,
        }
    )


def compute_panel_extent(sales: DataFrame) -> DataFrame:
    """Compute exact distinct counts of stores, products, series and series-days, and the fill rate of the full grid."""
    epoch_day = F.unix_date("sale_date")
    bucket_stats = sales.groupBy(*SERIES_KEYS, bitmap_bucket(epoch_day)).agg(
        bitmap_distinct_count(epoch_day).alias("days"),
        F.min("sale_date").alias("first"),
        F.max("sale_date").alias("last"),
    )
    num_days = F.coalesce(F.datediff("last_date", "first_date") + 1, F.lit(0))
    return (
        bucket_stats.agg(
            F.count_distinct("store_id").alias("n_stores"),
            F.count_distinct("product_id").alias("n_products"),
            F.count_distinct(*SERIES_KEYS).alias("n_series"),
            total("days").alias("n_cells"),
            F.min("first").alias("first_date"),
            F.max("last").alias("last_date"),
        )
        .withColumn("grid_cells", F.col("n_stores") * F.col("n_products") * num_days)
        .withColumn("fill_rate", F.try_divide("n_cells", "grid_cells"))
    )
