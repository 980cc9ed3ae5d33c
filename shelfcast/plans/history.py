"""Write operations for the sales history table shared by loads, appends, imports and uploads.

A load stores rows as they are, including duplicates. The first merge deduplicates by store, product and
date. After that, every change is upserted, reading and rewriting only the affected date partitions.

Loading a history writes superseded rows to a separate folder. The first merge can then drop that
folder without reading the partitions that receive no new entries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.entries import HISTORY, to_sales_entries, one_per_day
from shelfcast.operators.series import range_partition_by_date, merge_in_date_partitions
from shelfcast.sources.inputs import read
from shelfcast.sources.published import Publication, get_partition_values
from shelfcast.sources.tables import DAILY_SALES, SALES, SALES_ENTRIES

_IS_LOADED = "sales_loaded"
_IS_MERGED = "sales_merged"
# Metadata key for the folders holding the load's current and superseded rows. Removed by the first merge.
_LOADED_FOLDERS = "sales_loaded_folders"


def claim_initial_history(publication: Publication, source: str) -> DataFrame:
    """Mark the history as loaded and return ``daily_sales`` entries for the caller to store; empty if already loaded."""
    if publication.notes.get(_IS_LOADED):
        return SALES_ENTRIES.empty(publication.spark)
    publication.notes[_IS_LOADED] = True
    return to_sales_entries(read(publication.spark, source, DAILY_SALES), HISTORY)


def replace_sales(publication: Publication, sales: DataFrame, origin: str) -> None:
    """Overwrite the history with complete, uniquely keyed ``sales`` rows, adding entry columns after the shuffle."""
    partitioned_sales, is_superseded = range_partition_by_date(sales)
    # Ids alone determine which duplicate takes precedence only when the origin is HISTORY.
    can_deduplicate = origin == HISTORY and is_superseded is not None
    split_condition = is_superseded if can_deduplicate else F.lit(False)
    folders = publication.replace_apart(
        SALES_ENTRIES, to_sales_entries(partitioned_sales, origin), split_condition
    )
    publication.notes |= {
        _IS_LOADED: True,
        _IS_MERGED: False,
        _LOADED_FOLDERS: folders if can_deduplicate else [],
    }


def add_sales(publication: Publication, *entries: DataFrame) -> None:
    """Append entries, or upsert them if the history has already been deduplicated by a merge."""
    if publication.notes.get(_IS_MERGED):
        merge_sales(publication, *entries)
    elif not (new_entries := reduce(DataFrame.union, entries)).isEmpty():
        publication.append(SALES_ENTRIES, new_entries)


def merge_sales(publication: Publication, *entries: DataFrame) -> None:
    new_entries = reduce(DataFrame.union, entries)
    affected_dates = get_partition_values(SALES, new_entries)
    if not publication.notes.get(_IS_MERGED):
        if loaded_folders := publication.notes.pop(_LOADED_FOLDERS, []):
            publication.withdraw_folder(SALES, loaded_folders[-1])
        affected_dates = sorted(
            {*affected_dates, *publication.parts_outside(SALES, loaded_folders)}
        )
        publication.notes[_IS_MERGED] = True
    if affected_dates:
        publication.rewrite(
            SALES_ENTRIES,
            affected_dates,
            lambda existing: merge_in_date_partitions(
                existing.union(new_entries), one_per_day
            ),
            clustered=True,
        )
