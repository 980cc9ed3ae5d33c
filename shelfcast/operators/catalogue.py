"""Lookups, upserts and data quality checks for the store and product dimensions.

No join here forces a broadcast. Spark broadcasts a dimension table when its measured size allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numbers import non_negative
from shelfcast.functions.rows import reasons
from shelfcast.operators.joins import prepare_for_skew_join
from shelfcast.operators.ordering import with_global_row_number
from shelfcast.operators.uploads import next_id


def select_dimension(
    dimension: DataFrame, entity_type: str, *columns: str
) -> DataFrame:
    """Select ``id`` and the given columns from a dimension, prefixing ``id`` and ``name`` with ``<entity_type>_``."""
    return dimension.select("id", *columns).withColumnsRenamed(
        {"id": f"{entity_type}_id", "name": f"{entity_type}_name"}
    )


def filter_known_ids(
    df: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Keep the rows whose store and product ids both exist in the dimension tables."""
    matched_df = df.join(
        select_dimension(products, "product"), "product_id", "semi"
    ).join(select_dimension(stores, "store"), "store_id", "semi")
    return matched_df.select(*df.columns)


def with_names(df: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``store_name`` and ``product_name``. Rows with an unknown id are kept, with a null name."""
    return (
        df.join(select_dimension(stores, "store", "name"), "store_id", "left")
        .join(select_dimension(products, "product", "name"), "product_id", "left")
        .select(*df.columns, "store_name", "product_name")
    )


def with_warehouse_stock(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add each product's ``warehouse_stock``. Evaluating it for an unknown product raises an error."""
    missing_stock_error = F.raise_error(
        F.concat(F.lit("no stock is recorded for product "), F.col("product_id"))
    )
    return df.join(
        select_dimension(products, "product", "warehouse_stock"), "product_id", "left"
    ).select(
        *df.columns,
        F.coalesce("warehouse_stock", missing_stock_error).alias("warehouse_stock"),
    )


def with_available_stock(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add the ``stock`` available to ship: the warehouse stock, with negative values clamped to 0."""
    return with_warehouse_stock(df, products).select(
        *df.columns, non_negative("warehouse_stock").alias("stock")
    )


def build_name_lookup(dimension: DataFrame, entity_type: str) -> DataFrame:
    """Return one row per exact name, with its record count and, if the name is unique, its id."""
    name_count = F.count("*")
    lookup_df = dimension.groupBy(F.col("name").alias(f"{entity_type}_name")).agg(
        name_count.alias(f"{entity_type}_bearers"),
        F.when(name_count == 1, F.min("id")).alias(f"{entity_type}_id"),
    )
    return prepare_for_skew_join(lookup_df)


def with_resolved_ids(
    df: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Resolve ``store_name`` and ``product_name`` to ids, adding ``reasons`` for unknown or ambiguous names.

    An ambiguous name gets a null id, because joining on it would duplicate the row for every match.
    """
    failure_reasons = reasons(
        {
            "unknown_store": F.isnull("store_bearers"),
            "shared_store_name": F.col("store_bearers") > 1,
            "unknown_product": F.isnull("product_bearers"),
            "shared_product_name": F.col("product_bearers") > 1,
        }
    )
    return (
        df.join(build_name_lookup(stores, "store"), "store_name", "left")
        .join(build_name_lookup(products, "product"), "product_name", "left")
        .select("store_id", "product_id", *df.columns, failure_reasons.alias("reasons"))
    )


def resolved(df: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Return the rows whose store and product names each match exactly one record, with the ids added."""
    return (
        with_resolved_ids(df, stores, products)
        .filter("store_id IS NOT NULL AND product_id IS NOT NULL")
        .drop("reasons")
    )


def find_unresolved_rows(
    df: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the rows that ``resolved`` filters out, with the reasons."""
    return (
        with_resolved_ids(df, stores, products)
        .filter(F.col("reasons") != "")
        .drop("store_id", "product_id")
    )


def assign_new_ids(
    updates: DataFrame, dimension: DataFrame, entity_type: str
) -> DataFrame:
    """Assign the next available ids to updates that insert a new store or product, in update order."""
    id_col = f"{entity_type}_id"
    updates_with_id = updates.filter(F.col(id_col).isNotNull())
    start_id = next_id(dimension.select("id").union(updates_with_id.select(id_col)))
    updates_without_id = updates.filter(F.isnull(id_col)).drop(id_col)
    return updates_with_id.unionByName(
        with_global_row_number(
            updates_without_id, ["update_id"], id_col, start=start_id
        )
    )


def apply_store_updates(stores: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``stores``, using the latest name for each store."""
    latest_updates = updates.groupBy(F.col("store_id").alias("id")).agg(
        F.max_by("name", "update_id").alias("new_name")
    )
    return stores.join(latest_updates, "id", "full").select(
        "id", F.coalesce("new_name", "name").alias("name")
    )


def diff_stores(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each store in ``after`` as added, renamed or kept."""
    return _classify_changes(before, after, "name", "renamed")


def with_update_faults(updates: DataFrame, products: DataFrame) -> DataFrame:
    """Validate product updates, adding the ``reasons`` why an update cannot be applied."""
    is_new = F.isnull("product_id")
    failure_reasons = reasons(
        {
            "unknown_product": ~is_new & F.isnull("is_listed"),
            "no_name": is_new & F.isnull("name"),
            "no_category": is_new & F.isnull("category"),
            "no_stock": F.isnull("warehouse_stock"),
        }
    )
    known_products = select_dimension(products, "product").withColumn(
        "is_listed", F.lit(True)
    )
    return updates.join(known_products, "product_id", "left").select(
        *updates.columns, failure_reasons.alias("reasons")
    )


def apply_product_updates(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert each product's latest stock into ``products``. Name and category are set only for new products."""
    latest_updates = updates.groupBy(F.col("product_id").alias("id")).agg(
        F.max_by(F.struct("name", "category", "warehouse_stock"), "update_id").alias(
            "newest"
        )
    )
    attribute_cols = (
        F.coalesce(name, f"newest.{name}").alias(name) for name in ("name", "category")
    )
    stock = F.coalesce("newest.warehouse_stock", "warehouse_stock").alias(
        "warehouse_stock"
    )
    return products.join(latest_updates, "id", "full").select(
        "id", *attribute_cols, stock
    )


def diff_products(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each product in ``after`` as added, restocked or kept."""
    return _classify_changes(before, after, "warehouse_stock", "restocked")


def _classify_changes(
    before: DataFrame, after: DataFrame, column: str, changed_label: str
) -> DataFrame:
    old_value = F.col("old_value")
    outcome = (
        F.when(old_value.isNull(), "added")
        .when(old_value != F.col(column), changed_label)
        .otherwise("kept")
    )
    joined_df = after.join(
        before.select("id", F.col(column).alias("old_value")), "id", "left"
    )
    return joined_df.select(*after.columns, outcome.alias("outcome"))


def entries(stores: DataFrame, products: DataFrame) -> DataFrame:
    """Union stores and products, with ``kind`` as the discriminator column."""
    return stores.select(F.lit("store").alias("kind"), "*").unionByName(
        products.select(F.lit("product").alias("kind"), "*"), allowMissingColumns=True
    )


def find_reference_issues(
    sales: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Find ids that have sales but no dimension record, have no sales, or have a duplicate name."""
    store_id = F.col("store_id")
    product_id = F.col("product_id")
    sales_totals = (
        sales.groupingSets([[store_id], [product_id]], store_id, product_id)
        .agg(F.count("*").alias("sale_rows"), F.sum("units_sold").alias("units"))
        .select(
            F.when(product_id.isNull(), "store").otherwise("product").alias("kind"),
            F.coalesce(store_id, product_id).alias("id"),
            "sale_rows",
            "units",
        )
    )
    dimensions = entries(stores, products)
    name_counts = prepare_for_skew_join(
        dimensions.groupBy("kind", "name").agg(F.count("*").alias("bearers"))
    )
    issues = F.array(
        F.when(F.isnull("bearers"), "unknown"),
        F.when(F.isnull("sale_rows"), "unsold"),
        F.when(F.col("bearers") > 1, "shared_name"),
    )
    return (
        dimensions.join(name_counts, ["kind", "name"])
        .join(sales_totals, ["kind", "id"], "full")
        .select(
            "kind",
            "id",
            F.explode(F.array_compact(issues)).alias("problem"),
            "name",
            "sale_rows",
            "units",
        )
        .fillna(0, ["sale_rows", "units"])
    )
