"""Register published tables in the Spark catalog, for SQL users and for shuffle-free query plans.

Store- and product-level tables are registered in place. Series-level tables get a copy that is bucketed and sorted by
series, all with the same bucketing, so windows, aggregations and joins by series need no shuffle. Like any other
result, a bucketed copy is published with its provenance and is only used while it is current.

The sales copy is also partitioned by month and records a version of each month's daily partitions. A change rewrites
only the affected months, and the next table version reuses the files of all other months.

Each version is a separate external table, exposed through a view with the unversioned name. Replacing the view is
atomic and deletes no data. The catalog need not be persistent, because any session can re-register the published files.
"""

from __future__ import annotations

import re
from itertools import groupby
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from shelfcast.defaults import SERIES_KEYS, SERIES_ORDER_COLUMNS
from shelfcast.sources import files, provenance
from shelfcast.sources.published import Publication, Snapshot
from shelfcast.sources.tables import (
    ALLOCATIONS,
    FORECASTS,
    METRICS,
    PRODUCTS,
    SALES,
    STORES,
    SUMMARY,
    Table,
)

# Tables that get a bucketed copy, with the sort order within each bucket, and tables that are registered in place.
BUCKETED_TABLE_SORT_COLUMNS = {
    SALES: (*SERIES_KEYS, *SERIES_ORDER_COLUMNS),
    FORECASTS: (*SERIES_KEYS, "forecast_date"),
    ALLOCATIONS: SERIES_KEYS,
}
UNBUCKETED_TABLES = (STORES, PRODUCTS, METRICS, SUMMARY)

MONTH_COLUMN = "sale_month"

_CATALOG_KEY = "catalog"
_DAY_SUFFIX_PATTERN = r"-\d\d$"
_MANAGE_PARTITIONS_CONF = "spark.sql.hive.manageFilesourcePartitions"


def configure_catalog(
    publication: Publication, database: str, num_buckets: int
) -> None:
    """Persist the catalog database and bucket count to use for this output folder's tables."""
    if not re.fullmatch(r"\w+", database, re.ASCII) or num_buckets < 1:
        raise ValueError(
            "a database is named with letters, digits and underscores, and needs a bucket"
        )
    publication.notes[_CATALOG_KEY] = {"database": database, "buckets": num_buckets}


def get_database(snapshot: Snapshot) -> str | None:
    return snapshot.notes.get(_CATALOG_KEY, {}).get("database")


def get_num_buckets(snapshot: Snapshot) -> int | None:
    return snapshot.notes.get(_CATALOG_KEY, {}).get("buckets")


def has_current_bucketed_copy(snapshot: Snapshot, table: Table) -> bool:
    state = provenance.get_state(
        snapshot, _bucketed_copy_name(table), through_inputs=False
    )
    return state == provenance.CURRENT and _has_expected_layout(snapshot, table)


def get_stale_partitions(snapshot: Snapshot, table: Table) -> list[str]:
    """Return the partitions of ``table`` that need to be copied. For sales, these are the days of changed months."""
    up_to_date_months = (
        set(_get_up_to_date_months(snapshot)) if table == SALES else set()
    )
    return [
        partition
        for partition in snapshot.parts(table)
        if _extract_month(partition) not in up_to_date_months
    ]


def write_bucketed_copy(publication: Publication, table: Table, df: DataFrame) -> None:
    """Write ``df``, the stale partitions of ``table``, as one sorted file per bucket (and per month for sales)."""
    num_buckets, df, month_versions = (
        get_num_buckets(publication),
        table.conform(df),
        {},
    )

    def build_bucketed_writer(df: DataFrame) -> DataFrameWriter:
        return (
            df.repartition(num_buckets, *SERIES_KEYS)
            .write.bucketBy(num_buckets, *SERIES_KEYS)
            .sortBy(*BUCKETED_TABLE_SORT_COLUMNS[table])
        )

    if table == SALES:
        month_versions = _get_month_versions(publication)
        with_month_df = df.withColumn(
            MONTH_COLUMN,
            F.regexp_replace(
                F.col("sale_date").cast("string"), _DAY_SUFFIX_PATTERN, ""
            ),
        )
        with publication.replace_parts(
            _bucketed_copy_name(table),
            MONTH_COLUMN,
            _get_up_to_date_months(publication),
        ) as folder:
            _write(
                publication,
                build_bucketed_writer(with_month_df).partitionBy(MONTH_COLUMN),
                folder,
            )
    else:
        _write(
            publication,
            build_bucketed_writer(df),
            publication.replace_files(_bucketed_copy_name(table)),
        )
    input_versions = {table.name: provenance.get_version(publication, table.name)}
    provenance.record(
        publication,
        _bucketed_copy_name(table),
        input_versions,
        buckets=num_buckets,
        months=month_versions,
    )


def read_bucketed_copy(snapshot: Snapshot, table: Table) -> DataFrame:
    return snapshot.spark.table(_listed(snapshot, table)).select(*table.columns)


def read_sales_synced_since(
    snapshot: Snapshot, previous_snapshot: Snapshot
) -> DataFrame:
    """Read the sales copied since ``previous_snapshot``, including the month column. Other months are pruned."""
    current_folders = snapshot.folders[_bucketed_copy_name(SALES)]
    previous_folders = previous_snapshot.folders.get(_bucketed_copy_name(SALES), {})
    changed_months = [
        month
        for month in current_folders
        if current_folders[month] != previous_folders.get(month)
    ]
    return snapshot.spark.table(_listed(snapshot, SALES)).filter(
        F.col(MONTH_COLUMN).isin(changed_months)
    )


def attach(snapshot: Snapshot) -> None:
    """Point this session's catalog views at the snapshot's tables. Unpublished tables get an empty view."""
    for table in (*BUCKETED_TABLE_SORT_COLUMNS, *UNBUCKETED_TABLES):
        null_columns = ", ".join(
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in table.types.items()
        )
        columns = ", ".join(table.columns)
        select_body = (
            f"{columns} FROM {_listed(snapshot, table)}"
            if snapshot.has(table)
            else f"{null_columns} WHERE false"
        )
        snapshot.spark.sql(
            f"CREATE OR REPLACE VIEW {_require_database(snapshot)}.{table.name} AS SELECT {select_body}"
        )


def _bucketed_copy_name(table: Table) -> str:
    return f"bucketed/{table.name}"


def _has_expected_layout(snapshot: Snapshot, table: Table) -> bool:
    """Check that the copy has the configured bucket count and recorded month versions. If not, it is fully rebuilt."""
    settings = provenance.get_settings(snapshot, _bucketed_copy_name(table))
    return "months" in settings and settings["buckets"] == get_num_buckets(snapshot)


def _extract_month(day: str) -> str:
    return re.sub(_DAY_SUFFIX_PATTERN, "", day)


def _get_month_versions(snapshot: Snapshot) -> dict[str, str]:
    days_by_month = groupby(snapshot.parts(SALES), _extract_month)
    return {
        month: provenance.get_partitions_version(snapshot, SALES.name, days)
        for month, days in days_by_month
    }


def _get_up_to_date_months(snapshot: Snapshot) -> list[str]:
    """Return the months whose bucketed copy was built from the current daily partitions."""
    copied_versions = (
        provenance.get_settings(snapshot, _bucketed_copy_name(SALES))["months"]
        if _has_expected_layout(snapshot, SALES)
        else {}
    )
    return [
        month
        for month, version in _get_month_versions(snapshot).items()
        if copied_versions.get(month) == version
    ]


def _write(publication: Publication, writer: DataFrameWriter, folder: str) -> None:
    """Write via a temporary external table, since bucketing requires ``saveAsTable``. Dropping it keeps the files."""
    spark = publication.spark
    temp_table = f"{_require_database(publication)}.writing_{uuid4().hex}"
    writer.saveAsTable(temp_table, "parquet", path=files.qualify_path(spark, folder))
    spark.sql(f"DROP TABLE {temp_table}")


def _require_database(snapshot: Snapshot) -> str:
    database = f"`{get_database(snapshot)}`"
    snapshot.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} {_location_clause(snapshot, f'{snapshot.root}/catalog')}"
    )
    return database


def _listed(snapshot: Snapshot, table: Table) -> str:
    """Return the table's versioned catalog name, registering its files and layout in this session if needed."""
    storage_name, bucket_clause = table.name, ""
    if table in BUCKETED_TABLE_SORT_COLUMNS:
        if not has_current_bucketed_copy(snapshot, table):
            raise RuntimeError(
                f"the bucketed copy of {table.name} in {snapshot.root} is out of date"
            )
        bucket_columns = ", ".join(SERIES_KEYS)
        sort_columns = ", ".join(BUCKETED_TABLE_SORT_COLUMNS[table])
        storage_name = _bucketed_copy_name(table)
        bucket_clause = f"CLUSTERED BY ({bucket_columns}) SORTED BY ({sort_columns}) INTO {get_num_buckets(snapshot)} BUCKETS"
    qualified_name = f"{_require_database(snapshot)}.{table.name}_{provenance.get_version(snapshot, storage_name)}"
    if table == SALES:
        _register_month_partitions(snapshot, qualified_name, bucket_clause)
    else:
        location = _location_clause(snapshot, *snapshot.paths(storage_name))
        snapshot.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified_name} ({table.schema}) USING parquet {bucket_clause} {location}"
        )
    return qualified_name


def _register_month_partitions(
    snapshot: Snapshot, qualified_name: str, layout: str
) -> None:
    """Create the sales table and add each month's folder as a partition, regardless of which version wrote it."""
    spark = snapshot.spark
    storage_name = _bucketed_copy_name(SALES)
    if spark.conf.get(_MANAGE_PARTITIONS_CONF).lower() != "true":
        raise RuntimeError(
            f"without {_MANAGE_PARTITIONS_CONF}, Spark would read the superseded months too"
        )
    layout = f"PARTITIONED BY ({MONTH_COLUMN}) {layout} {_location_clause(snapshot, f'{snapshot.root}/{storage_name}')}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified_name} ({SALES.schema}, {MONTH_COLUMN} STRING) USING parquet {layout}"
    )
    locations = {
        month: _location_clause(snapshot, *snapshot.paths(storage_name, [month]))
        for month in snapshot.folders[storage_name]
    }
    if partition_specs := " ".join(
        f"PARTITION ({MONTH_COLUMN} = '{month}') {location}"
        for month, location in locations.items()
    ):
        spark.sql(f"ALTER TABLE {qualified_name} ADD IF NOT EXISTS {partition_specs}")


def _location_clause(snapshot: Snapshot, folder: str) -> str:
    escaped = re.sub(r"(['\\])", r"\\\1", files.qualify_path(snapshot.spark, folder))
    return f"LOCATION '{escaped}'"
