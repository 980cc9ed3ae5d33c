"""Tests for MLlib regressors as candidate models and as challengers to the saved model."""

import pytest
from pyspark.ml import Estimator, Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.ml.tuning import TrainValidationSplit
from pyspark.sql import functions as F

from shelfcast.defaults import LABEL_COLUMN, FEATURE_COLUMNS
from shelfcast.operators.boosting import FEWEST_TASK_ROWS
from shelfcast.operators.ridge import Ridge
from shelfcast.operators.selection import fit_candidates, fit_one
from shelfcast.plans import features, forecasting
from shelfcast.plans.common import read_split
from shelfcast.plans.common_sql import SPLIT_EXAMPLES_CTE
from shelfcast.sources.published import OutputStore
from shelfcast.sources.tables import LEADERBOARD
from tests.brute_force import ReferenceRidge
from tests.compare import run_sql_to_pandas, to_pandas, to_sorted_tuples
from tests.made_up import make_linear_series


@pytest.fixture(scope="module")
def sets(sample):
    return dict(
        list(
            run_sql_to_pandas(
                sample, f"WITH {SPLIT_EXAMPLES_CTE} SELECT * FROM split"
            ).groupby("split_name")
        )
    )


def test_features_column_is_mllib_vector(spark, source):
    features_df = features.feature_vector(
        spark, source(daily_sales=make_linear_series(range(1, 16))), as_array=False
    )
    assert features_df.schema["features"].dataType == VectorUDT()
    assert list(features_df.first().features) == [1, 1, 0, 7, 15, 0, 8, 1, 11]


def test_fit_one_supports_regressors_pipelines_and_tuners(spark, sample, sets):
    linear_regression = LinearRegression()
    scaler = StandardScaler(inputCol="features", outputCol="scaled")
    regressors = [
        (linear_regression, FEATURE_COLUMNS),
        (
            LinearRegression(featuresCol="x", labelCol="y", predictionCol="guess"),
            FEATURE_COLUMNS,
        ),
        (
            Pipeline(stages=[scaler, LinearRegression(featuresCol="scaled")]),
            FEATURE_COLUMNS,
        ),
        (
            Pipeline(
                stages=[
                    VectorAssembler(inputCols=["lag_7"], outputCol="features"),
                    linear_regression,
                ]
            ),
            ["lag_7"],
        ),
        (
            TrainValidationSplit(
                estimator=linear_regression,
                estimatorParamMaps=[{}],
                evaluator=RegressionEvaluator(),
            ),
            FEATURE_COLUMNS,
        ),
    ]
    split = read_split(spark, sample)
    test_pdf = sets["test"].sort_values("id")
    for regressor, feature_columns in regressors:
        model = fit_one(regressor, split.train)
        scored_pdf = to_pandas(model.transform(split.test).orderBy("id"))
        assert list(scored_pdf.columns) == [*split.test.columns, "prediction"]
        assert list(scored_pdf.prediction) == pytest.approx(
            ReferenceRidge(sets["train"], feature_columns, 1e-9).predict(test_pdf),
            abs=1e-5,
        )
    null_promo_df = split.test.replace(0, None, "promo")
    assert (
        model.transform(null_promo_df)
        .where("(prediction IS NULL) != (promo IS NULL)")
        .isEmpty()
    )


def test_forecast_job_accepts_mllib_regressors_as_candidates(
    spark, sample, sets, output
):
    candidates = {
        "line": LinearRegression(labelCol="units_sold"),
        "promo": GBTRegressor(maxIter=2),
        "ridge": Ridge(),
    }
    forecast_df = forecasting.forecast_next_week(spark, sample, output, candidates)
    leaderboard = to_pandas(OutputStore(spark, output).read(LEADERBOARD)).set_index(
        "model"
    )
    least_squares = ReferenceRidge(sets["train"], penalty=1e-9)
    assert leaderboard.validation_mae["line"] == pytest.approx(
        least_squares.errors(sets["validation"])[0]
    )
    assert (
        leaderboard.validation_mae < leaderboard.naive_mae
    ).all() and leaderboard.is_champion[leaderboard.validation_mae.idxmin()]
    assert forecast_df.where("predicted_units > 0").count() > 0


class SpyRegressor(Estimator):
    """Linear regression that logs to ``diary`` when fitting starts and, once done, the training row count."""

    def __init__(self, fit_events):
        super().__init__()
        self.diary = fit_events

    def _fit(self, dataset):
        self.diary.append((self, "starts"))
        model = LinearRegression().fit(dataset)
        self.diary.append((self, model.summary.numInstances))
        return model


def test_regressors_fit_sequentially_on_all_rows_of_large_training_set(spark):
    num_rows = spark.sparkContext.defaultParallelism * FEWEST_TASK_ROWS + 1
    fit_events = []
    feature_exprs = {
        name: F.pmod(F.xxhash64("id", F.lit(name)), F.lit(30))
        for name in FEATURE_COLUMNS
    }
    base_df = spark.range(num_rows).withColumn(
        "sale_date", F.lit("2024-07-01").cast("date")
    )
    train_df = base_df.withColumns(feature_exprs).withColumn(
        LABEL_COLUMN, 2 * F.col("lag_7") + 3
    )
    first = SpyRegressor(fit_events)
    second = SpyRegressor(fit_events)
    models = fit_candidates(
        {"first": first, "ridge": Ridge(), "second": second}, train_df
    )
    assert fit_events == [
        (first, "starts"),
        (first, num_rows),
        (second, "starts"),
        (second, num_rows),
    ]
    assert list(models) == ["first", "ridge", "second"]
    for model in models.values():
        scored_pdf = to_pandas(model.transform(train_df.limit(50)))
        assert list(scored_pdf.prediction) == pytest.approx(
            list(scored_pdf[LABEL_COLUMN]), abs=1e-3
        )
