"""Feature engineering jobs, covering the full pipeline and its individual steps for inspection."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from shelfcast.defaults import LABEL_COLUMN, SERIES_DAY_KEYS
from shelfcast.functions.dates import calendar_parts
from shelfcast.operators import features, horizon, splitting
from shelfcast.operators.regressors import FEATURES_COL, build_assembler
from shelfcast.operators.uploads import valid_uploads
from shelfcast.plans.common import read_examples, read_series_state, read_split
from shelfcast.sources.inputs import read
from shelfcast.sources.published import OutputStore, get_partition_values
from shelfcast.sources.scratch import pin
from shelfcast.sources.tables import (
    DAILY_SALES,
    FEATURED_UPLOADS,
    LAG_FEATURES,
    SALES_UPLOADS,
)


def training_features(spark: SparkSession, source: str) -> DataFrame:
    """Build training examples: calendar features, two lags and a rolling mean per sales row after the warm-up."""
    return read_examples(spark, source)


def chronological_split(spark: SparkSession, source: str) -> DataFrame:
    """Split the examples chronologically into train, validation and test sets, with an ordered feature array per row."""
    return splitting.assign_time_splits(read_examples(spark, source)).select(
        "id",
        "sale_date",
        "row_no",
        "split_name",
        features.feature_array().alias("features"),
        LABEL_COLUMN,
    )


def approx_split_dates(spark: SparkSession, source: str) -> DataFrame:
    """Find the earliest cutoff dates that cover 70% and 85% of the sales rows, without splitting a day."""
    return splitting.find_split_dates(read(spark, source, DAILY_SALES))


def feature_drift(spark: SparkSession, source: str) -> DataFrame:
    """Compare feature and label distributions across the train, validation and test sets to detect drift."""
    return splitting.compute_drift(
        read_split(spark, source, features.HISTORY_FEATURES),
        [LABEL_COLUMN, "promo", *features.HISTORY_FEATURES],
    )


def future_features(spark: SparkSession, source: str) -> DataFrame:
    """Build next week's features for every store and product."""
    state = read_series_state(spark, source)
    return horizon.build_future_features(horizon.expand_to_all_pairs(state))


def dated_lag_features(spark: SparkSession, source: str) -> DataFrame:
    """Build lags and rolling means by calendar date, so that missing and duplicate dates do not shift them."""
    return features.with_date_based_lags(read(spark, source, DAILY_SALES))


def incremental_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Update the stored lag features with new and late-arriving uploads, and return the changed rows.

    The table is initialised from the sales history. Only series with unprocessed uploads are recomputed,
    from their earliest upload onwards, and the result matches a full rebuild.
    """
    history = features.to_feature_entries(
        read(spark, source, DAILY_SALES), "history", "id"
    )
    uploads = features.to_feature_entries(
        valid_uploads(read(spark, source, SALES_UPLOADS)), "upload", "upload_id"
    )
    with OutputStore(spark, output).publish() as publication:
        if not publication.has(LAG_FEATURES):
            publication.replace(LAG_FEATURES, features.build_entry_features(history))
        processed_uploads = publication.read(FEATURED_UPLOADS)
        new_uploads = publication.append(
            FEATURED_UPLOADS, uploads.join(processed_uploads, "row_id", "anti")
        )

        affected_rows = features.get_rows_to_recompute(
            history.union(processed_uploads).union(new_uploads),
            new_uploads,
            features.ENTRY_ORDER,
        )
        recomputed_features = pin(features.build_entry_features(pin(affected_rows)))
        stored_features = publication.read(
            LAG_FEATURES, get_partition_values(LAG_FEATURES, recomputed_features)
        )
        changed_features = pin(
            recomputed_features.join(stored_features, LAG_FEATURES.columns, "anti")
        )
        publication.upsert(LAG_FEATURES, changed_features, features.ENTRY_KEY)
    return changed_features


def calendar_features(spark: SparkSession, source: str) -> DataFrame:
    """Return the day of week (Monday is 0), month and day of month for each sales row."""
    return (
        read(spark, source, DAILY_SALES)
        .select("id", "sale_date")
        .withColumns(calendar_parts("sale_date"))
    )


def lag_features(spark: SparkSession, source: str) -> DataFrame:
    """Return each sales row with units sold lagged by 7 and 14 rows within its series; null during the warm-up."""
    return features.with_past(read(spark, source, DAILY_SALES)).select(
        "id", *SERIES_DAY_KEYS, LABEL_COLUMN, "lag_7", "lag_14"
    )


def rolling_mean(spark: SparkSession, source: str) -> DataFrame:
    """Return each sales row with the mean of the seven preceding rows; null unless all seven exist."""
    return features.with_past(read(spark, source, DAILY_SALES)).select(
        "id", *SERIES_DAY_KEYS, LABEL_COLUMN, "rolling_7"
    )


def drop_incomplete(spark: SparkSession, source: str) -> DataFrame:
    """Return the sales rows that have enough history to be used as training examples."""
    return read_examples(spark, source).select(*DAILY_SALES.columns)


def feature_vector(
    spark: SparkSession, source: str, as_array: bool = True
) -> DataFrame:
    """Return each example's feature vector and label, exactly as they are passed to MLlib regressors.

    The vector is converted to an array by default. With ``as_array=False`` it stays an MLlib vector, ready for fitting.
    """
    examples = (
        build_assembler()
        .transform(read_examples(spark, source))
        .select("id", FEATURES_COL, LABEL_COLUMN)
    )
    return (
        examples.withColumn(FEATURES_COL, vector_to_array(FEATURES_COL))
        if as_array
        else examples
    )


def recent_level(spark: SparkSession, source: str) -> DataFrame:
    """Return the mean of each series' last seven examples, which forecasts use as the rolling mean feature."""
    return horizon.recent_levels(read(spark, source, DAILY_SALES)).drop("last_date")


def future_grid(spark: SparkSession, source: str) -> DataFrame:
    """Return the store, product and date combinations that the next forecast must cover."""
    return future_features(spark, source).select(*horizon.FORECAST_KEY)


def lag_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Return each series' 7- and 14-day lags per forecast date, falling back to its recent level for missing dates."""
    return horizon.build_future_features(read_series_state(spark, source)).select(
        *horizon.FORECAST_KEY, "lag_7", "lag_14"
    )
