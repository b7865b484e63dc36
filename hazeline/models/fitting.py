"""Helpers to fit, save and apply Spark ML models whose features are named column expressions."""

import warnings
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, lit, when, zeroifnull

from hazeline.parallel import repartition_for_compute
from hazeline.scratch import materialize_with_metrics

Features = Mapping[str, Column]


def clip(value: Column, low: float, high: float) -> Column:
    """Clip `value` to [low, high] so that sentinel values and outliers cannot skew a fit. Nulls are preserved."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def ridge_regression() -> LinearRegression:
    """Return a single-pass least squares estimator with a small L2 penalty to handle collinear features."""
    return LinearRegression(solver="normal", regParam=1e-4)


def _with_feature_vector(df: DataFrame, features: Features) -> DataFrame:
    """Add the `features` vector, filling nulls with zero. Features are defined so that zero is neutral."""
    values = array(*(zeroifnull(value.cast("double")) for value in features.values()))
    return df.withColumn("features", array_to_vector(values))


def order_deterministically(df: DataFrame, *key: str) -> DataFrame:
    """Repartition and sort within partitions by `key` so that seeded sampling is reproducible."""
    return repartition_for_compute(df, *key).sortWithinPartitions(*key)


def fit_and_save(
    estimator: Estimator,
    df: DataFrame,
    features: Features,
    label: Column,
    path: str,
    key: Sequence[str] = (),
) -> None:
    """Fit on rows with a non-null `label` and save the model to `path`, which must not already exist.

    If there are no labelled rows, warn and save a model that always predicts zero. Estimators that sample
    rows need a `key` for reproducible results.
    """
    labelled = _with_feature_vector(df, features).select(
        *key, "features", label.cast("double").alias("label")
    )
    materialized = materialize_with_metrics(
        labelled.filter(col("label").isNotNull()), "examples"
    )
    if materialized.count:
        train_df = (
            order_deterministically(materialized.rows, *key)
            if key
            else materialized.rows
        )
    else:
        warnings.warn(
            f"There are no labelled rows, so the model at {path} always predicts zero.",
            stacklevel=2,
        )
        zeros = array_to_vector(lit([0.0] * len(features)))
        train_df = df.sparkSession.range(1).select(
            zeros.alias("features"), lit(0.0).alias("label")
        )
    estimator.fit(train_df).save(path)
    materialized.release()


def predict(model: Model, df: DataFrame, features: Features) -> DataFrame:
    """Add `prediction`: the regression estimate, or a classifier's positive-class probability."""
    scored = model.transform(_with_feature_vector(df, features))
    if isinstance(model, ProbabilisticClassificationModel):
        scored = scored.withColumn(
            "prediction", zeroifnull(get(vector_to_array(col("probability")), 1))
        )
    return scored.select(*df.columns, "prediction")
