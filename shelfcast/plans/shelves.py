"""Per-store shelf capacity overrides. Every published plan respects them, and becomes stale when one changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import shelves
from shelfcast.plans.stored import TrackedInputs
from shelfcast.sources.inputs import read
from shelfcast.sources.published import OutputStore
from shelfcast.sources.scratch import pin, temporary
from shelfcast.sources.tables import (
    APPLIED_SHELF_UPDATES,
    REFUSED_SHELF_UPDATES,
    SHELF_UPDATES,
    SHELVES,
)


def merge_shelf_updates(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge the shelf capacities reported by stores, and return the stores whose capacity has changed."""
    return apply_shelf_updates(
        OutputStore(spark, output), read(spark, source, SHELF_UPDATES), source
    )


def apply_shelf_updates(
    outputs: OutputStore, updates: DataFrame, source: str | None = None
) -> DataFrame:
    """Set each store's capacity from its latest update, or reset it to the default if that capacity is null.

    Updates with a negative capacity or an unknown store are quarantined. Stores are looked up in the stored table,
    falling back to ``source``. The latest update ids are stored separately from the capacities, so an out-of-order
    update has no effect, and one that leaves a capacity unchanged keeps the plan current. Capacities are not part of
    a full load, so they persist across loads.
    """
    with outputs.publish() as publication, temporary(outputs.spark):
        checked = pin(
            shelves.with_update_faults(
                updates.distinct(), TrackedInputs(publication, source).stores()
            )
        )
        is_valid = F.col("reasons") == ""
        publication.upsert(
            REFUSED_SHELF_UPDATES, checked.filter(~is_valid), ["update_id"]
        )
        combined = publication.read(APPLIED_SHELF_UPDATES).unionByName(
            checked.filter(is_valid).drop("reasons")
        )
        overrides = publication.replace(
            APPLIED_SHELF_UPDATES, shelves.newest_updates(combined)
        ).dropna(subset="capacity")
        changes = shelves.changed_capacities(publication.read(SHELVES), overrides)
        if not changes.isEmpty():
            publication.replace(SHELVES, overrides)
    return changes
