"""Aggregate point-of-sale (till) lines into daily sales. Rows that share a ``line_id`` are duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.defaults import SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.functions.numbers import indicator
from shelfcast.functions.rows import reasons
from shelfcast.operators.catalogue import select_dimension, filter_known_ids, with_names
from shelfcast.operators.joins import expand_grid, scalar_aggregate
from shelfcast.operators.series import fill_date_gaps
from shelfcast.operators.sizes import get_shuffle_partitions
from shelfcast.sources.scratch import pin


def filter_complete_lines(lines: DataFrame) -> DataFrame:
    """Drop rows with a null store, product, sale time or quantity, and add ``sale_date``. Duplicates are kept."""
    return lines.dropna(subset=[*SERIES_KEYS, "sold_at", "quantity"]).withColumn(
        "sale_date", F.col("sold_at").cast("date")
    )


def aggregate_daily_totals(complete_lines: DataFrame) -> DataFrame:
    """Aggregate complete, deduplicated lines per store, product and day. Lines received on a later day count as late."""
    return complete_lines.groupBy(*SERIES_DAY_KEYS).agg(
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("units_sold"),
        F.max(indicator(F.col("on_promo"))).alias("promo"),
        F.count_if(F.col("received_at").cast("date") > F.col("sale_date")).alias(
            "late_lines"
        ),
    )


def merge_daily_totals(totals: DataFrame, new_totals: DataFrame) -> DataFrame:
    """Merge the ``aggregate_daily_totals`` results of two disjoint sets of lines."""
    agg_funcs = {
        "line_count": F.sum,
        "units_sold": F.sum,
        "promo": F.max,
        "late_lines": F.sum,
    }
    return (
        totals.unionByName(new_totals)
        .groupBy(*SERIES_DAY_KEYS)
        .agg(*(func(name).alias(name) for name, func in agg_funcs.items()))
    )


def find_rejected_lines(
    lines: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the distinct lines that ``build_daily_panel`` rejects, with their rejection ``reasons``."""
    rejection_reasons = reasons(
        {
            "unknown_store": F.isnull("store_name"),
            "unknown_product": F.isnull("product_name"),
            "no_time": F.isnull("sold_at"),
            "no_quantity": F.isnull("quantity"),
        }
    )
    checked_lines = with_names(lines, stores, products).select(
        *lines.columns, rejection_reasons.alias("reasons")
    )
    return checked_lines.filter(F.col("reasons") != "").distinct()


def build_daily_panel(
    lines: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Build a dense panel with a row for every known store and product on every day from the first sale to the last.

    Each pair is padded with zero-sales rows on the first and last date, and gaps are filled after the final shuffle.
    """
    valid_lines = filter_complete_lines(
        filter_known_ids(lines, stores, products)
    ).dropDuplicates(["line_id"])
    daily_sales = pin(
        aggregate_daily_totals(valid_lines).select(
            *SERIES_DAY_KEYS, "units_sold", "promo"
        )
    )
    date_bounds = scalar_aggregate(
        daily_sales, F.array_compact(F.array(F.min("sale_date"), F.max("sale_date")))
    )
    padding_rows = (
        expand_grid(
            select_dimension(stores, "store"), select_dimension(products, "product")
        )
        .withColumn("ends", date_bounds)
        .select(
            *SERIES_KEYS,
            F.explode("ends").alias("sale_date"),
            F.lit(0).alias("units_sold"),
            F.lit(0).alias("promo"),
        )
    )
    padded_sales = (
        daily_sales.unionByName(padding_rows)
        .repartition(get_shuffle_partitions(lines), *SERIES_KEYS)
        .groupBy(*SERIES_DAY_KEYS)
        .agg(F.sum("units_sold").alias("units_sold"), F.max("promo").alias("promo"))
    )
    return fill_date_gaps(padded_sales).drop("filled")
