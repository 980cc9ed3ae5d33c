"""Jobs that load sales, stores and products into published tables, and export them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.defaults import SERIES_KEYS, SERIES_DAY_KEYS, SERIES_ORDER_COLUMNS
from shelfcast.operators import archives, catalogue, features, tills, uploads
from shelfcast.operators.constraints import enforced
from shelfcast.operators.entries import (
    ARCHIVE,
    HISTORY,
    UPLOAD,
    to_sales_entries,
    merge_outcome,
)
from shelfcast.operators.joins import scalar_aggregate
from shelfcast.operators.ordering import with_global_row_number
from shelfcast.operators.reports import summarise_load_by_weekday
from shelfcast.operators.series import by_day
from shelfcast.operators.sizes import repartition_by_keys, get_shuffle_partitions
from shelfcast.plans.cataloguing import register_catalog, sync_catalog
from shelfcast.plans.common import read_catalogue
from shelfcast.plans.history import (
    add_sales,
    merge_sales,
    replace_sales,
    claim_initial_history,
)
from shelfcast.sources import csv_files, provenance, stages, tables
from shelfcast.sources.inputs import read
from shelfcast.sources.published import OutputStore, Publication
from shelfcast.sources.scratch import pin
from shelfcast.sources.tables import (
    DAILY_SALES,
    PRODUCTS,
    SALES,
    SALES_ENTRIES,
    SALES_UPLOADS,
    STORES,
    Table,
)

_CSV_LINE = ["file_name", "line_no"]
# The ledger of changes applied to each table. A full load overwrites the table, so it also resets the ledger.
_LEDGERS = {
    STORES: tables.APPLIED_STORE_UPDATES,
    PRODUCTS: tables.APPLIED_PRODUCT_UPDATES,
    SALES: tables.LOADED_UPLOADS,
}


def load(
    publication: Publication,
    stores: DataFrame,
    products: DataFrame,
    sales: DataFrame,
    origin: str = HISTORY,
) -> None:
    """Validate and overwrite the three base tables that all other tables are derived from."""
    _write_tables(
        publication, {STORES: stores, PRODUCTS: products, SALES: sales}, origin
    )


def load_missing_tables(outputs: OutputStore, source: str) -> None:
    """Load any base tables that are not stored yet, leaving existing ones unchanged."""
    missing = [
        table for table in stages.LOAD_STAGE_TABLES if not outputs.snapshot().has(table)
    ]
    if dfs := {
        table: read(outputs.spark, source, DAILY_SALES if table == SALES else table)
        for table in missing
    }:
        with outputs.publish() as publication:
            _write_tables(publication, dfs, HISTORY)


def _write_tables(
    publication: Publication, dfs: Mapping[Table, DataFrame], origin: str
) -> None:
    with enforced(dfs) as validated_dfs:
        for table, df in validated_dfs.items():
            if table == SALES:
                replace_sales(publication, df, origin)
            else:
                publication.replace(table, df)
            publication.withdraw(_LEDGERS[table])


def create_tables(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    database: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Load the stores, products and sales history, and return each stored table's row count and id range.

    If ``database`` is given, also register them as catalog tables, with sales split by series into ``buckets`` buckets.
    """
    outputs = OutputStore(spark, output)
    with outputs.publish() as publication:
        load(
            publication,
            *read_catalogue(spark, source),
            read(spark, source, DAILY_SALES),
        )
    if database:
        register_catalog(outputs, database, buckets)
    else:
        sync_catalog(outputs)
    store_stats, product_stats, sales_stats = (
        publication.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("stored_rows"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        for table in (STORES, PRODUCTS, SALES)
    )
    return store_stats.union(product_stats).union(sales_stats)


def load_sales_tables(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Overwrite the stored stores, products and sales from an upload, and return a load summary by weekday.

    Valid uploads become sales rows with ids starting at 1; invalid ones are quarantined. Existing forecasts and
    allocations are marked as stale.
    """
    raw_uploads = read(spark, source, SALES_UPLOADS)
    sales = uploads.with_sale_ids(uploads.valid_uploads(raw_uploads))
    with OutputStore(spark, output).publish() as publication:
        load(publication, *read_catalogue(spark, source), sales, UPLOAD)
        publication.replace(tables.LOADED_UPLOADS, sales)
        publication.replace(
            tables.REFUSED_UPLOADS, uploads.refused_uploads(raw_uploads)
        )
    return summarise_load_by_weekday(publication.read(SALES))


def quarantine_uploads(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stage valid uploads, and return invalid ones with all rejection reasons so that stores can resubmit them."""
    raw_uploads = read(spark, source, SALES_UPLOADS)
    with OutputStore(spark, output).publish() as publication:
        publication.replace(tables.STAGED_UPLOADS, uploads.valid_uploads(raw_uploads))
        return publication.replace(
            tables.REFUSED_UPLOADS, uploads.refused_uploads(raw_uploads)
        ).drop("received_at")


def append_sales(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Append valid uploads to the stored sales with new ids, and return their stored rows.

    The stored table is initialised from the history. A ledger of loaded uploads is published with the rows, so
    retries and overlapping batches do not create duplicates. Once the history has been merged to one row per day,
    an upload for an existing day updates that row instead of adding another.
    """
    raw_uploads = read(spark, source, SALES_UPLOADS)
    valid_df = uploads.valid_uploads(raw_uploads)
    with OutputStore(spark, output).publish() as publication:
        history = claim_initial_history(publication, source)
        new_uploads = valid_df.join(
            publication.read(tables.LOADED_UPLOADS), "upload_id", "anti"
        )
        new_sales = uploads.with_sale_ids(
            new_uploads, uploads.next_id(publication.read(SALES_ENTRIES).union(history))
        )
        add_sales(publication, history, to_sales_entries(new_sales, UPLOAD))
        if not new_sales.isEmpty():
            publication.append(tables.LOADED_UPLOADS, new_sales)
        _quarantine_invalid_uploads(publication, raw_uploads)

    sales = publication.read(SALES)
    ledger = publication.read(tables.LOADED_UPLOADS)
    return (
        sales.filter(F.col("id") >= scalar_aggregate(ledger, F.min("id")))
        .join(ledger.join(valid_df, "upload_id", "semi"), "id", "semi")
        .withColumn("table_rows", scalar_aggregate(sales, F.count("*")))
    )


def upsert_sales(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert new, late-arriving and corrected sales into the history, leaving one row per store, product and day.

    Only days that have uploads are rewritten, and the merge is idempotent.
    """
    with OutputStore(spark, output).publish() as publication:
        merge_sales(
            publication,
            claim_initial_history(publication, source),
            _validate_uploads(publication, source),
        )
    return publication.read(SALES_ENTRIES).select(
        *SERIES_DAY_KEYS, "units_sold", "promo", merge_outcome().alias("outcome")
    )


def consolidate_sales(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run the full ingestion: merge the history, CSV archive and uploads into the sales table used for forecasting.

    Uploads take precedence over the history, which takes precedence over the archive. Each day is returned with its
    origin and the model's lag features, which are null during the series' warm-up period.
    """
    parsed_lines = pin(
        archives.parse_sales_lines(read(spark, source, tables.SALES_CSV_LINES))
    )
    with OutputStore(spark, output).publish() as publication:
        batches = _validate_csv_lines(publication, parsed_lines), _validate_uploads(
            publication, source
        )
        merge_sales(publication, claim_initial_history(publication, source), *batches)
    past_warm_up = F.row_number().over(by_day()) > features.WARM_UP_ROWS
    lags = (
        F.when(past_warm_up, col).alias(name)
        for name, col in features.history_feature_columns(by_day()).items()
    )
    daily_sales = publication.read(SALES_ENTRIES).select(
        *SERIES_DAY_KEYS, "origin", "units_sold", "promo"
    )
    return repartition_by_keys(daily_sales, SERIES_KEYS).select("*", *lags)


def _validate_uploads(publication: Publication, source: str) -> DataFrame:
    """Quarantine invalid uploads, and return the valid ones as sales entries."""
    raw_uploads = read(publication.spark, source, SALES_UPLOADS)
    _quarantine_invalid_uploads(publication, raw_uploads)
    return to_sales_entries(uploads.valid_deliveries(raw_uploads), UPLOAD)


def _validate_csv_lines(publication: Publication, parsed_lines: DataFrame) -> DataFrame:
    """Upsert invalid CSV lines into the quarantine table, and return the valid ones as sales entries."""
    is_valid = F.col("status") == "ok"
    publication.upsert(
        tables.REFUSED_CSV_LINES, parsed_lines.filter(~is_valid), _CSV_LINE
    )
    return to_sales_entries(parsed_lines.filter(is_valid), ARCHIVE)


def _quarantine_invalid_uploads(
    publication: Publication, raw_uploads: DataFrame
) -> None:
    publication.upsert(
        tables.REFUSED_UPLOADS, uploads.refused_uploads(raw_uploads), ["upload_id"]
    )


def merge_store_updates(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge updates into the store dimension: apply renames, and assign the next available ids to new stores.

    Updates without a name are quarantined. A ledger of applied updates prevents a retry from inserting a
    store twice, and an out-of-order update from overwriting a newer one.
    """
    source_stores = read(spark, source, STORES)
    updates = read(spark, source, tables.STORE_UPDATES).distinct()
    ledger = tables.APPLIED_STORE_UPDATES
    with OutputStore(spark, output).publish() as publication:
        stores = publication.read(STORES) if publication.has(STORES) else source_stores
        new_updates = updates.dropna(subset="name").join(
            publication.read(ledger), "update_id", "anti"
        )
        applied = publication.append(
            ledger, catalogue.assign_new_ids(new_updates, stores, "store")
        )
        if not (publication.has(STORES) and applied.isEmpty()):
            publication.replace(
                STORES, catalogue.apply_store_updates(stores, publication.read(ledger))
            )
        publication.upsert(
            tables.REFUSED_STORE_UPDATES,
            updates.filter(F.isnull("name")),
            ["update_id"],
        )
    return catalogue.diff_stores(source_stores, publication.read(STORES))


def merge_product_updates(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Update the product dimension incrementally: set stock levels, and assign new products the next available ids."""
    source_products = read(spark, source, PRODUCTS)
    updates = read(spark, source, tables.PRODUCT_UPDATES)
    return update_products(OutputStore(spark, output), source_products, updates)


def update_products(
    outputs: OutputStore, listed: DataFrame, updates: DataFrame
) -> DataFrame:
    """Apply ``updates`` to the stored products (initialised from ``listed``), and mark the allocation as stale.

    An update with a ``product_id`` sets that product's stock; one without inserts a new product. Incomplete updates
    are quarantined. As with stores, a ledger makes retries and out-of-order updates safe. The forecast stays
    current, unless a new product is assigned an id that already appears in the stored sales.
    """
    ledger = tables.APPLIED_PRODUCT_UPDATES
    with outputs.publish() as publication:
        products = publication.read(PRODUCTS) if publication.has(PRODUCTS) else listed
        new_updates = updates.distinct().join(
            publication.read(ledger), "update_id", "anti"
        )
        checked = pin(catalogue.with_update_faults(new_updates, products))
        is_valid = F.col("reasons") == ""
        applied = publication.append(
            ledger,
            catalogue.assign_new_ids(checked.filter(is_valid), products, "product"),
        )
        publication.upsert(
            tables.REFUSED_PRODUCT_UPDATES, checked.filter(~is_valid), ["update_id"]
        )
        updated_products = catalogue.apply_product_updates(
            products, publication.read(ledger)
        )
        new_products = applied.join(
            catalogue.select_dimension(products, "product"), "product_id", "anti"
        )
        if not publication.has(PRODUCTS) or _may_have_sales(publication, new_products):
            publication.replace(PRODUCTS, updated_products)
        elif not applied.isEmpty():
            provenance.update_product_stock(publication, updated_products)
    return catalogue.diff_products(listed, publication.read(PRODUCTS))


def _may_have_sales(publication: Publication, new_products: DataFrame) -> bool:
    """Return whether any of the new products may already have sales.

    Their ids are consecutive and above all existing ids, so file statistics can answer this without scanning sales.
    """
    min_id, max_id = new_products.agg(F.min("product_id"), F.max("product_id")).first()
    if min_id is None:
        return False
    matching_sales = publication.read(SALES).filter(
        F.col("product_id").between(min_id, max_id)
    )
    return not (publication.has(SALES) and matching_sales.isEmpty())


def import_sales_csv(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Import archived CSV lines into the stored sales, and report why each invalid line was quarantined.

    Lines are read from their input table, or from the files in ``source`` that match ``pattern``. They backfill
    days missing from both the history and the uploads. Rows from earlier imports are retained.
    """
    if pattern:
        lines = archives.with_line_numbers(
            csv_files.read_lines(spark, f"{source}/{pattern}")
        )
    else:
        lines = read(spark, source, tables.SALES_CSV_LINES)
    parsed_lines = pin(archives.parse_sales_lines(lines))
    with OutputStore(spark, output).publish() as publication:
        merge_sales(publication, _validate_csv_lines(publication, parsed_lines))
    return parsed_lines.select(*_CSV_LINE, "status", *archives.CSV_FIELD_TYPES)


def dense_panel(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Aggregate point-of-sale lines into the dense store, product and day panel that forecasting expects."""
    inputs = read(spark, source, tables.TILL_LINES), *read_catalogue(spark, source)
    with OutputStore(spark, output).publish() as publication:
        publication.replace(
            tables.REFUSED_TILL_LINES, tills.find_rejected_lines(*inputs)
        )
        return publication.replace(tables.SALES_PANEL, tills.build_daily_panel(*inputs))


def export_ordered_sales(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the history as CSV files sorted by store, product and date, and read them back with their schema."""
    sales = read(spark, source, DAILY_SALES)
    file_count = min(get_shuffle_partitions(sales), csv_files.MAX_ORDERED_FILES)
    with OutputStore(spark, output).publish() as publication:
        sorted_sales = with_global_row_number(
            sales, [*SERIES_KEYS, *SERIES_ORDER_COLUMNS], partitions=file_count
        )
        csv_files.write_csv(publication, tables.SALES_EXPORT, sorted_sales)
    return csv_files.read_csv(publication, tables.SALES_EXPORT)


def scan_sales(spark: SparkSession, source: str) -> DataFrame:
    """Return the history columns used for forecasting, with their declared types."""
    return read(spark, source, DAILY_SALES).drop("id")


def ordered_sales(spark: SparkSession, source: str) -> DataFrame:
    """Return the history sorted by store, product and date, with duplicate days in insertion order."""
    return read(spark, source, DAILY_SALES).orderBy(*SERIES_KEYS, *SERIES_ORDER_COLUMNS)


def scan_dimensions(spark: SparkSession, source: str) -> DataFrame:
    """Return the union of store and product ids and names, with each product's category and stock."""
    return catalogue.entries(*read_catalogue(spark, source))
