"""Adapter for training any ``pyspark.ml`` regressor with the same prediction interface as the built-in models.

MLlib regressors expect a single feature vector column and a label column. Both are supplied under the column names
that the regressor is configured with, so it can be used unmodified. The fitted model is a pipeline of standard MLlib
stages: it assembles its own feature vector, can be saved and loaded, and supports streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.param import Params
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.defaults import LABEL_COLUMN, FEATURE_COLUMNS
from shelfcast.operators.ridge import Ridge

FEATURES_COL = "features"


def build_assembler(
    inputs: Sequence[str] = FEATURE_COLUMNS, output_col: str = FEATURES_COL
) -> VectorAssembler:
    """Build an assembler that combines ``inputs``, in order, into a feature vector. Nulls become NaN."""
    return VectorAssembler(
        inputCols=list(inputs), outputCol=output_col, handleInvalid="keep"
    )


def fit_regressor(
    regressor: Estimator, train: DataFrame, inputs: Sequence[str] = FEATURE_COLUMNS
) -> Transformer:
    """Fit a regressor, a pipeline that ends in one, or a hyperparameter search, without mutating it.

    The fitted model adds only a ``prediction`` column, which is null where any feature is null. Rows with a null
    feature or label are excluded from training. No assembler is added if the pipeline builds its own feature vector.
    """
    if isinstance(regressor, Ridge):
        return regressor.fit(train)
    leaf_stages = list(_iter_leaf_stages(regressor))
    required_cols = _get_param_values(leaf_stages, "inputCol", "featuresCol")
    available_cols = {*train.columns, *_get_param_values(leaf_stages, "outputCol")}
    assemblers = [
        build_assembler(inputs, name)
        for name in dict.fromkeys(required_cols or [FEATURES_COL])
        if name not in available_cols
    ]
    label_cols = {
        name: F.col(LABEL_COLUMN)
        for name in ["label", *_get_param_values(leaf_stages, "labelCol")]
        if name not in available_cols
    }
    assembled_df = PipelineModel(assemblers).transform(
        train.dropna(subset=[*inputs, LABEL_COLUMN]).withColumns(label_cols)
    )
    stages = [*assemblers, regressor.fit(assembled_df)]

    added_cols = [
        name
        for name in PipelineModel(stages).transform(train).columns
        if name not in train.columns
    ]
    *_, prediction_col = [
        "prediction",
        *_get_param_values(leaf_stages, "predictionCol"),
    ]
    has_all_features = " AND ".join(f"`{name}` IS NOT NULL" for name in inputs)
    select_clause = f"""SELECT * EXCEPT (`{"`, `".join(added_cols)}`), IF({has_all_features}, `{prediction_col}`, NULL) AS prediction"""
    return PipelineModel(
        [*stages, SQLTransformer(statement=f"{select_clause} FROM __THIS__")]
    )


def _iter_leaf_stages(stage: Params) -> Iterator[Params]:
    """Yield the leaf stages in order, recursing into pipelines and hyperparameter searches."""
    if isinstance(stage, Pipeline):
        for child in stage.getStages():
            yield from _iter_leaf_stages(child)
    elif stage.hasParam("estimator"):
        yield from _iter_leaf_stages(stage.getOrDefault("estimator"))
    else:
        yield stage


def _get_param_values(stages: Sequence[Params], *names: str) -> list[str]:
    return [
        stage.getOrDefault(name)
        for stage in stages
        for name in names
        if stage.hasParam(name) and stage.isDefined(name)
    ]
