"""Linear models fitted with Spark ML and applied as plain column expressions.

Unlike tree ensembles, these models do not sample rows, so the same data produces the same model
regardless of partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, exp, lit

from stationflow.storage import materialize

# A small ridge penalty keeps constant or duplicate features from making the fit singular.
_RIDGE_PENALTY = 1e-3
# Round weights so that floating-point summation order across tasks does not affect the result.
_WEIGHT_DECIMALS = 6


def fit_linear(
    train_df: DataFrame, features: Sequence[Column], target: Column
) -> Column:
    """Fit least squares in one pass and return the prediction for ``target``, or 0 if there is no training data."""
    examples = _build_training_data(train_df, features, target)
    if examples.isEmpty():
        return lit(0.0)
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(examples)
    return _weighted_sum(features, model.coefficients, model.intercept)


def fit_logistic(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return the probability that ``label`` is true, or 0.5 without training data.

    Identical examples are first aggregated into weighted rows. With low-cardinality features, the data
    is scanned once and the solver iterates over a small table of counts.
    """
    feature_cols = [
        _fill_missing(feature).alias(f"x{i}") for i, feature in enumerate(features)
    ]
    counts = materialize(
        train_df.groupBy(*feature_cols, label.alias("label")).count(), "examples"
    )
    examples = _build_training_data(
        counts,
        [col(name) for name in counts.columns[: len(features)]],
        col("label"),
        "count",
    )
    if examples.isEmpty():
        return lit(0.5)
    model = LogisticRegression(
        family="binomial", weightCol="count", regParam=_RIDGE_PENALTY, maxIter=20
    ).fit(examples)
    return 1 / (1 + exp(-_weighted_sum(features, model.coefficients, model.intercept)))


def _build_training_data(
    df: DataFrame, features: Sequence[Column], label: Column, *extra_cols: str
) -> DataFrame:
    vector = array_to_vector(array(*map(_fill_missing, features)))
    return df.filter(label.isNotNull()).select(
        vector.alias("features"), label.cast("double").alias("label"), *extra_cols
    )


def _weighted_sum(
    features: Sequence[Column], weights: Sequence[float], intercept: float
) -> Column:
    terms = (
        _fill_missing(feature) * round(float(weight), _WEIGHT_DECIMALS)
        for feature, weight in zip(features, weights)
    )
    return sum(terms, lit(round(intercept, _WEIGHT_DECIMALS)))


def _fill_missing(feature: Column) -> Column:
    """Cast to double and fill nulls with 0, which is neutral because features are deviations from a baseline."""
    return coalesce(feature.cast("double"), lit(0.0))
