"""Definitions and schemas of all tables that the jobs read or publish."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """A table's name, schema, constraints and storage layout.

    ``primary_key`` and ``required`` are validated by ``operators.constraints``, since files enforce
    neither. ``part`` is a low-cardinality SQL partition expression. A partitioned table is stored in one
    folder per value, and a merge rewrites only the affected partitions. If ``part`` is a plain column,
    filters on that column also get partition pruning. In a table with a ``key`` instead, appends are
    upserts: a new row replaces the existing row with the same key.
    """

    name: str
    schema: str
    primary_key: str | None = None
    optional: tuple[str, ...] = ()
    part: str | None = None
    key: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def required(self) -> list[str]:
        return [column for column in self.types if column not in self.optional]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the schema's columns from ``df`` in order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in self.types.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in self.types.items()
        )
        return spark.range(0).selectExpr(*null_exprs).filter("false")


BY_SALE_DAY = "sale_date"
BY_SALE_WEEK = "trunc(sale_date, 'week')"
BY_SALE_MONTH = "trunc(sale_date, 'month')"

# Boosted trees serialized as one row: each feature's bin edges, and each tree's splits and leaf values.
FOREST_COLUMNS = "inputs ARRAY<STRING>, thresholds ARRAY<ARRAY<DOUBLE>>, cuts ARRAY<ARRAY<INT>>, leaves ARRAY<ARRAY<DOUBLE>>"

_SERIES_KEY_COLUMNS = "store_id BIGINT, product_id BIGINT"
_NAME_COLUMNS = "store_name STRING, product_name STRING"
_DAILY_SALES_COLUMNS = (
    f"{_SERIES_KEY_COLUMNS}, sale_date DATE, units_sold BIGINT, promo INT"
)
_ENTRY_COLUMNS = f"origin STRING, row_id BIGINT, {_SERIES_KEY_COLUMNS}, sale_date DATE"
_UPLOAD_METADATA_COLUMNS = "upload_id BIGINT, received_at TIMESTAMP_NTZ"

# Inputs.
STORES = Table("stores", "id BIGINT, name STRING", "id")
PRODUCTS = Table(
    "products", "id BIGINT, name STRING, category STRING, warehouse_stock BIGINT", "id"
)
PRODUCT_PRICES = Table(
    "product_prices",
    "product_id BIGINT, price_cents BIGINT",
    "product_id",
    ("price_cents",),
)
DAILY_SALES = Table("daily_sales", f"id BIGINT, {_DAILY_SALES_COLUMNS}", "id")
SALES_UPLOADS = Table(
    "sales_uploads",
    f"{_UPLOAD_METADATA_COLUMNS}, {_SERIES_KEY_COLUMNS}, sale_date STRING, units_sold BIGINT, promo INT, note STRING",
    "upload_id",
    ("note",),
)
SHIFTED_UPLOADS = replace(SALES_UPLOADS, name="shifted_uploads")
SALES_CSV_LINES = Table(
    "sales_csv_lines", "file_name STRING, line_no BIGINT, line_text STRING"
)
TILL_LINES = Table(
    "till_lines",
    f"line_id BIGINT, received_at TIMESTAMP_NTZ, {_SERIES_KEY_COLUMNS}, sold_at TIMESTAMP_NTZ, quantity BIGINT, on_promo BOOLEAN",
)
STORE_UPDATES = Table("store_updates", "update_id BIGINT, store_id BIGINT, name STRING")
PRODUCT_UPDATES = Table(
    "product_updates",
    "update_id BIGINT, product_id BIGINT, name STRING, category STRING, warehouse_stock BIGINT",
)
SHELF_UPDATES = Table(
    "shelf_updates", "update_id BIGINT, store_id BIGINT, capacity BIGINT"
)
PLANNER_FORECASTS = Table(
    "planner_forecasts", f"{_NAME_COLUMNS}, forecast_date DATE, predicted_units BIGINT"
)
DRAFT_PLANS = Table(
    "draft_plans", f"plan_name STRING, {_SERIES_KEY_COLUMNS}, units BIGINT"
)
INPUT_TABLES = (
    STORES,
    PRODUCTS,
    PRODUCT_PRICES,
    DAILY_SALES,
    SALES_UPLOADS,
    SHIFTED_UPLOADS,
    SALES_CSV_LINES,
    TILL_LINES,
    STORE_UPDATES,
    PRODUCT_UPDATES,
    SHELF_UPDATES,
    PLANNER_FORECASTS,
    DRAFT_PLANS,
)

# The canonical sales history. It is written with the SALES_ENTRIES schema, which adds each row's lineage
# and the originally loaded values for its day.
SALES = replace(DAILY_SALES, name="sales", part=BY_SALE_DAY)
SALES_ENTRIES = replace(
    SALES,
    schema=f"{SALES.schema}, origin STRING, {_UPLOAD_METADATA_COLUMNS}, file_name STRING, line_no BIGINT, "
    "loaded_units BIGINT, loaded_promo INT",
)

# Derived sales tables, and the tracking tables that make loads idempotent.
STAGED_UPLOADS = Table(
    "staged_uploads", f"{_UPLOAD_METADATA_COLUMNS}, {_DAILY_SALES_COLUMNS}"
)
SALES_PANEL = Table("sales_panel", _DAILY_SALES_COLUMNS)
SALES_EXPORT = Table("sales_export", f"row_no BIGINT, {_DAILY_SALES_COLUMNS}")
LOADED_UPLOADS = Table("loaded_uploads", "upload_id BIGINT, id BIGINT")
FEATURED_UPLOADS = Table("featured_uploads", f"{_ENTRY_COLUMNS}, units_sold BIGINT")
APPLIED_STORE_UPDATES = replace(STORE_UPDATES, name="applied_store_updates")
APPLIED_PRODUCT_UPDATES = replace(PRODUCT_UPDATES, name="applied_product_updates")
APPLIED_SHELF_UPDATES = replace(SHELF_UPDATES, name="applied_shelf_updates")

# Per-store shelf capacity overrides.
SHELVES = Table("shelves", "store_id BIGINT, capacity BIGINT")

# Rejected rows, with the rejection reason.
REFUSED_UPLOADS = Table(
    "refused_uploads",
    f"{_UPLOAD_METADATA_COLUMNS}, {_SERIES_KEY_COLUMNS}, sale_date STRING, note STRING, reasons STRING, deliveries BIGINT",
    part="CAST(received_at AS DATE)",
)
REFUSED_CSV_LINES = Table(
    "refused_csv_lines", f"{SALES_CSV_LINES.schema}, status STRING"
)
REFUSED_TILL_LINES = Table("refused_till_lines", f"{TILL_LINES.schema}, reasons STRING")
REFUSED_STORE_UPDATES = replace(STORE_UPDATES, name="refused_store_updates")
REFUSED_PRODUCT_UPDATES = Table(
    "refused_product_updates", f"{PRODUCT_UPDATES.schema}, reasons STRING"
)
REFUSED_SHELF_UPDATES = Table(
    "refused_shelf_updates", f"{SHELF_UPDATES.schema}, reasons STRING"
)
REFUSED_FORECASTS = Table(
    "refused_forecasts", f"{PLANNER_FORECASTS.schema}, reasons STRING"
)

# Results.
LAG_FEATURES = Table(
    "lag_features",
    f"{_ENTRY_COLUMNS}, lag_7 DOUBLE, lag_14 DOUBLE, rolling_7 DOUBLE",
    part=BY_SALE_MONTH,
)
FORECASTS = Table(
    "forecasts",
    f"{_SERIES_KEY_COLUMNS}, forecast_date DATE, {_NAME_COLUMNS}, predicted_units BIGINT",
)
METRICS = Table(
    "metrics",
    "champion STRING, test_rows BIGINT, mae DOUBLE, rmse DOUBLE, naive_mae DOUBLE",
)
LEADERBOARD = Table(
    "leaderboard",
    "model STRING, validation_mae DOUBLE, is_champion BOOLEAN, validation_rows BIGINT, naive_mae DOUBLE",
)
MODEL_VINTAGES = Table(
    "model_vintages",
    f"fitted_through DATE, model STRING, terms ARRAY<DOUBLE>, {FOREST_COLUMNS}",
)
ALLOCATIONS = Table(
    "allocations",
    f"{_SERIES_KEY_COLUMNS}, {_NAME_COLUMNS}, demand BIGINT, optimal_units BIGINT, naive_units BIGINT",
)
SUMMARY = Table(
    "summary",
    "total_demand BIGINT, optimal_fulfilled BIGINT, naive_fulfilled BIGINT, upper_bound BIGINT, status STRING",
)
PLAN_ALLOCATIONS = Table(
    "plan_allocations",
    f"plan_name STRING, row_no BIGINT, {_NAME_COLUMNS}, demand BIGINT, plan_units BIGINT, naive_units BIGINT",
)
PLAN_SUMMARY = Table(
    "plan_summary", "plan_name STRING, plan_fulfilled BIGINT, naive_fulfilled BIGINT"
)

# Maps an input table to the published table that supersedes it once stored.
INPUT_TO_STORED_TABLE = {
    STORES: STORES,
    PRODUCTS: PRODUCTS,
    SHELVES: SHELVES,
    DAILY_SALES: SALES,
    PLANNER_FORECASTS: FORECASTS,
}

# Tables maintained by the streaming jobs.
SEEN_TILL_LINES = Table(
    "seen_till_lines", "line_id BIGINT, sale_date DATE", part=BY_SALE_WEEK
)
TILL_TOTALS = Table(
    "till_totals",
    f"{_SERIES_KEY_COLUMNS}, sale_date DATE, line_count BIGINT, units_sold BIGINT, promo INT, late_lines BIGINT",
    part=BY_SALE_WEEK,
)
STORE_DASHBOARD = Table(
    "store_dashboard",
    "store_id BIGINT, weekday STRING, sale_rows BIGINT, total_units BIGINT, "
    "first_date DATE, last_date DATE, avg_units DOUBLE",
    key=("store_id", "weekday"),
)
RECENT_LEVELS = Table(
    "recent_levels",
    f"{_SERIES_KEY_COLUMNS}, sale_rows BIGINT, last_date DATE, recent_level DOUBLE, next_lag_7 BIGINT, next_lag_14 BIGINT",
    key=("store_id", "product_id"),
)
FORECAST_ACTUALS = replace(DAILY_SALES, name="forecast_actuals", part=BY_SALE_DAY)
TRACKED_FORECASTS = Table(
    "tracked_forecasts",
    f"{_SERIES_KEY_COLUMNS}, sale_date DATE, predicted_units BIGINT",
    part=BY_SALE_DAY,
)
FORECAST_ERRORS = Table(
    "forecast_errors",
    "product_id BIGINT, forecast_date DATE, scored_rows BIGINT, mae DOUBLE, rmse DOUBLE, bias DOUBLE",
    part="forecast_date",
)
LATEST_WEEK = replace(STAGED_UPLOADS, name="latest_week")
SCORING_INPUTS = Table(
    "scoring_inputs",
    f"{_SERIES_KEY_COLUMNS}, sale_date DATE, lag_7 DOUBLE, lag_14 DOUBLE, rolling_7 DOUBLE",
    part=BY_SALE_DAY,
)
SCORED_UPLOADS = Table(
    "scored_uploads",
    "upload_id BIGINT, sale_date DATE, units_sold BIGINT, prediction DOUBLE",
    part=BY_SALE_DAY,
)
WATCHED_SALES = replace(STAGED_UPLOADS, name="watched_sales", part=BY_SALE_WEEK)
MODEL_CHECKS = Table(
    "model_checks",
    "week_start DATE, model_version INT, champion STRING, validation_mae DOUBLE, scored_rows BIGINT, "
    "live_mae DOUBLE, naive_mae DOUBLE, retrained BOOLEAN",
)
