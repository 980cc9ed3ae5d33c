"""Synchronise an output directory's catalog tables with its published data."""

from __future__ import annotations

from uuid import uuid4

from shelfcast.sources import catalog
from shelfcast.sources.inputs import read_published_table
from shelfcast.sources.published import OutputStore


def register_catalog(
    output_store: OutputStore,
    database: str | None = None,
    num_buckets: int | None = None,
) -> str:
    """Register the output tables in ``database``, persist that setting and return the database name.

    Omitted arguments keep their previous values. The initial defaults are a generated database name and one bucket
    per shuffle partition.
    """
    published = output_store.snapshot()
    previous_config = catalog.get_database(published), catalog.get_num_buckets(
        published
    )
    database = database or previous_config[0] or f"shelfcast_{uuid4().hex[:8]}"
    num_buckets = (
        num_buckets
        or previous_config[1]
        or int(output_store.spark.conf.get("spark.sql.shuffle.partitions"))
    )
    if (database, num_buckets) != previous_config:
        with output_store.publish() as publication:
            catalog.configure_catalog(publication, database, num_buckets)
    sync_catalog(output_store)
    return database


def sync_catalog(output_store: OutputStore) -> list[str]:
    """Refresh stale bucketed copies and the views, and return the updated table names. No-op without a catalog."""
    published = output_store.snapshot()
    if not catalog.get_database(published):
        return []
    existing_tables = filter(published.has, catalog.BUCKETED_TABLE_SORT_COLUMNS)
    if stale_tables := [
        table
        for table in existing_tables
        if not catalog.has_current_bucketed_copy(published, table)
    ]:
        with output_store.publish() as published:
            for table in stale_tables:
                catalog.write_bucketed_copy(
                    published,
                    table,
                    read_published_table(
                        published, table, catalog.get_stale_partitions(published, table)
                    ),
                )
    catalog.attach(published)
    return [table.name for table in stale_tables]
