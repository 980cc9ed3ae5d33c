"""Conform sales rows from every origin to one schema and deduplicate them per store, product and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.defaults import SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.sources.tables import SALES_ENTRIES

# Origins in ascending order of precedence, which is also their alphabetical order.
ARCHIVE = "archive"
HISTORY = "history"
UPLOAD = "upload"

# Within an origin, ties go to the most recently received row, the later archive line or the later history entry.
_PRECEDENCE = ("origin", "received_at", "upload_id", "file_name", "line_no", "id")


def to_sales_entries(df: DataFrame, origin: str) -> DataFrame:
    """Conform ``df`` to the stored history schema, filling the columns its origin lacks with nulls."""
    added_cols = {
        name: F.lit(None) for name in SALES_ENTRIES.columns if name not in df.columns
    }
    if origin == HISTORY:
        added_cols |= {
            "loaded_units": F.col("units_sold"),
            "loaded_promo": F.col("promo"),
        }
    return SALES_ENTRIES.conform(df.withColumns(added_cols | {"origin": F.lit(origin)}))


def one_per_day(entries: DataFrame) -> DataFrame:
    """Deduplicate to the highest-precedence entry per store, product and day, assigning it the group's highest id.

    The precedence columns are retained, so merging in more entries is order-independent and idempotent.
    """
    loaded_values = F.when(
        F.col("loaded_units").isNotNull(),
        F.struct("id", "loaded_units", "loaded_promo"),
    )
    # Group by date first so that a write partitioned by day can reuse this aggregation's sort.
    deduplicated_df = entries.groupBy("sale_date", *SERIES_KEYS).agg(
        F.max(F.struct(*_PRECEDENCE, "units_sold", "promo"))
        .dropFields("id")
        .alias("winner"),
        F.max(loaded_values).dropFields("id").alias("loaded"),
        F.max("id").alias("id"),
    )
    return SALES_ENTRIES.conform(
        deduplicated_df.select("id", *SERIES_DAY_KEYS, "winner.*", "loaded.*")
    )


def merge_outcome() -> Column:
    """Classify a merged row as inserted, updated or kept, relative to the loaded history."""
    is_changed = (F.col("units_sold") != F.col("loaded_units")) | (
        F.col("promo") != F.col("loaded_promo")
    )
    return (
        F.when(F.isnull("loaded_units"), "inserted")
        .when(is_changed, "updated")
        .otherwise("kept")
    )
