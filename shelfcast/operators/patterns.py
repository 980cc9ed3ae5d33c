"""Sales history analytics: demand drivers, rollups and anomaly detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.defaults import (
    HORIZON_DAYS,
    ROLLING_WINDOW_SIZE,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    SERIES_ORDER_COLUMNS,
)
from shelfcast.functions.dates import is_payday, week_start
from shelfcast.functions.numbers import non_negative, indicator, total, to_wide_decimal
from shelfcast.functions.rows import each_of
from shelfcast.functions.uplift import DemandFactors
from shelfcast.operators.catalogue import select_dimension
from shelfcast.operators.joins import look_up
from shelfcast.operators.ordering import with_lookback_window
from shelfcast.operators.series import (
    by_day,
    deduplicate_daily_series,
    filter_last_days,
)

# A HyperLogLog sketch with 2 ** 14 buckets estimates distinct counts with a standard error of 0.8%.
SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def with_expected_units(
    sales: DataFrame, factors: DemandFactors = DemandFactors()
) -> DataFrame:
    """Add expected and uplift-adjusted units, derived from the series' ``base_rate`` and the day's ``uplift``."""
    uplift_df = sales.withColumn(
        "uplift", factors.uplift(F.col("sale_date"), F.col("promo"))
    )
    base_rates_df = uplift_df.groupBy(*SERIES_KEYS).agg(
        (F.sum("units_sold") / F.sum("uplift")).alias("base_rate")
    )
    uplift = F.col("uplift")
    return look_up(uplift_df, base_rates_df, SERIES_KEYS).withColumns(
        {
            "expected_units": F.col("base_rate") * uplift,
            "adjusted_units": F.col("units_sold") / uplift,
        }
    )


def compute_calendar_effects(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute mean units per category by weekday, month, payday and promotion, and the ratio to the category mean."""
    buckets = {
        "weekday": F.weekday("sale_date"),
        "month": F.month("sale_date"),
        "payday": indicator(is_payday("sale_date")),
        "promo": F.col("promoted"),
    }
    effect_window = Window.partitionBy("category", "effect")
    category_mean = F.sum("units").over(effect_window) / F.sum("sale_rows").over(
        effect_window
    )
    return (
        sales.groupBy(
            "product_id", "sale_date", indicator(F.col("promo") != 0).alias("promoted")
        )
        .agg(F.count("*").alias("sale_rows"), F.sum("units_sold").alias("units"))
        .join(select_dimension(products, "product", "category"), "product_id")
        .select("category", "sale_rows", "units", each_of(buckets, "effect", "bucket"))
        .groupBy("category", "effect", "bucket")
        .agg(F.sum("sale_rows").alias("sale_rows"), F.sum("units").alias("units"))
        .withColumn("avg_units", F.col("units") / F.col("sale_rows"))
        .withColumn("ratio", F.try_divide("avg_units", category_mean))
        .drop("units")
    )


def compute_promo_lift(sales: DataFrame) -> DataFrame:
    """Compute each product's promotion lift over non-promoted sales in the same store on the same weekday."""
    is_promoted = F.col("promo") != 0
    return (
        deduplicate_daily_series(sales)
        .groupBy(*SERIES_KEYS, F.weekday("sale_date"))
        .agg(
            F.count_if(is_promoted).alias("days"),
            F.sum(F.when(is_promoted, F.col("units_sold"))).alias("units"),
            F.avg(F.when(~is_promoted, F.col("units_sold"))).alias("usual"),
        )
        .dropna(subset=["units", "usual"])
        .groupBy("product_id")
        .agg(
            F.sum("days").alias("promo_days"),
            F.sum("units").alias("promo_units"),
            F.sum(F.col("days") * F.col("usual")).alias("baseline_units"),
        )
        .withColumn(
            "lift",
            F.when(
                F.col("baseline_units") > 0,
                F.col("promo_units") / F.col("baseline_units"),
            ),
        )
    )


def build_weekly_rollup(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate weekly totals per store and per product in one scan, then roll products up to category and chain."""
    week = F.col("week_start")
    store = F.col("store_id")
    product = F.col("product_id")
    members_by_scope = {
        "chain": F.when(product.isNotNull(), "all"),
        "category": F.col("category"),
        "product": product.cast("string"),
        "store": store.cast("string"),
    }
    previous_week_window = (
        Window.partitionBy("scope", "member")
        .orderBy(F.unix_date(week))
        .rangeBetween(-7, -7)
    )
    return (
        sales.withColumn("week_start", week_start("sale_date"))
        .groupingSets([[week, store], [week, product]], week, store, product)
        .agg(
            F.count("*").alias("sale_rows"),
            F.sum("units_sold").alias("units"),
            total(F.when(F.col("promo") != 0, F.col("units_sold"))).alias(
                "promo_units"
            ),
        )
        .join(select_dimension(products, "product", "category"), "product_id", "left")
        .select("*", each_of(members_by_scope, "scope", "member"))
        .filter(F.col("member").isNotNull())
        .groupBy(week, "scope", "member")
        .agg(
            *(F.sum(name).alias(name) for name in ("sale_rows", "units", "promo_units"))
        )
        .withColumn(
            "units_change", F.col("units") - F.max("units").over(previous_week_window)
        )
    )


def detect_anomalies(
    sales: DataFrame, spike_factor: int = 3, min_avg_units: int = 5
) -> DataFrame:
    """Return rows with negative units (product returns) or a sales spike.

    A spike is a non-promoted row above ``spike_factor`` times a trailing mean of at least ``min_avg_units``.
    """
    units = F.col("units_sold")
    window_size = ROLLING_WINDOW_SIZE

    def add_trailing_sum(df: DataFrame, window: WindowSpec) -> DataFrame:
        has_full_window = F.lag(units, window_size).over(window).isNotNull()
        return df.withColumn(
            "before",
            F.when(
                has_full_window, F.sum(units).over(window.rowsBetween(-window_size, -1))
            ),
        )

    # Compare sums instead of means to avoid rounding errors for rows exactly on the threshold.
    trailing_sum = F.col("before")
    exceeds_threshold = (
        to_wide_decimal(units) * window_size
        > to_wide_decimal(trailing_sum) * spike_factor
    )
    is_spike = (
        (F.col("promo") == 0)
        & (trailing_sum >= min_avg_units * window_size)
        & exceeds_threshold
    )
    reason = F.when(units < 0, "negative").when(is_spike, "spike")
    return (
        with_lookback_window(
            sales, SERIES_KEYS, SERIES_ORDER_COLUMNS, window_size, add_trailing_sum
        )
        .filter(reason.isNotNull())
        .select(
            "id",
            *SERIES_DAY_KEYS,
            units,
            (trailing_sum / window_size).alias(f"rolling_{window_size}"),
            reason.alias("reason"),
        )
    )


def find_zero_sales_runs(
    sales: DataFrame, min_days: int = 3, min_avg_units: int = 5
) -> DataFrame:
    """Find runs of consecutive zero-sales days in series that average at least ``min_avg_units`` on days with sales."""
    units = F.col("units_sold")
    series_window = by_day().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        deduplicate_daily_series(sales)
        .withColumn("usual_units", F.avg(F.when(units > 0, units)).over(series_window))
        .filter((units == 0) & (F.col("usual_units") >= min_avg_units))
        .withColumn("run", F.unix_date("sale_date") - F.row_number().over(by_day()))
        .groupBy(*SERIES_KEYS, "run")
        .agg(
            F.min("sale_date").alias("start_date"),
            F.max("sale_date").alias("end_date"),
            F.count("*").alias("run_days"),
            F.max("usual_units").alias("usual_units"),
        )
        .filter(F.col("run_days") >= min_days)
        .withColumn("lost_units", F.col("run_days") * F.col("usual_units"))
        .drop("run")
    )


def compute_stock_cover(
    sales: DataFrame, products: DataFrame, days: int = HORIZON_DAYS
) -> DataFrame:
    """Compute each product's days of warehouse stock cover at the sales rate of the last ``days`` days."""
    recent_sales_df = (
        filter_last_days(sales, days)
        .groupBy(*SERIES_KEYS)
        .agg(F.sum("units_sold").alias("units"))
        .groupBy("product_id")
        .agg(
            F.sum("units").alias("week_units"),
            F.count_if(F.col("units") > 0).alias("selling_stores"),
        )
    )
    stock = non_negative("warehouse_stock")
    week_units = F.col("week_units")
    return (
        select_dimension(products, "product", "warehouse_stock")
        .join(recent_sales_df, "product_id", "left")
        .fillna(0, ["week_units", "selling_stores"])
        .withColumn(
            "days_of_cover", F.when(week_units > 0, float(days) * stock / week_units)
        )
        .withColumn("shortfall", non_negative(non_negative(week_units) - stock))
    )


def estimate_monthly_activity(sales: DataFrame) -> DataFrame:
    """Estimate distinct stores and series with sales per month. The period 'all' merges the monthly HLL sketches."""
    keys = {
        "active_stores": F.col("store_id"),
        "active_series": F.xxhash64(*SERIES_KEYS),
    }
    return (
        sales.filter(F.col("units_sold") > 0)
        .groupBy(F.trunc("sale_date", "month").alias("month"))
        .agg(
            F.count("*").alias("sale_rows"),
            *(F.hll_sketch_agg(keys[name], SKETCH_BITS).alias(name) for name in keys),
        )
        .withColumn(
            "period",
            F.explode(F.array(F.date_format("month", "yyyy-MM"), F.lit("all"))),
        )
        .groupBy("period")
        .agg(
            F.sum("sale_rows").alias("sale_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in keys
            ),
        )
    )


def estimate_weekday_quantiles(
    sales: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate quantiles of store-level daily units, per product and weekday."""
    quantiles = F.percentile_approx(
        "units_sold",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    return sales.groupBy("product_id", F.weekday("sale_date").alias("dayofweek")).agg(
        F.count("*").alias("sale_rows"),
        *(
            quantiles[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
    )
