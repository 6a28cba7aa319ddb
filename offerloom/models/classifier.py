"""Logistic regression over features defined as SQL expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ITERATIONS = 40


def _assemble_features(features: Sequence[str]) -> Column:
    values = ", ".join(f"coalesce(double({feature}), 0D)" for feature in features)
    return array_to_vector(F.expr(f"array({values})"))


def fit_classifier(
    rows: DataFrame, features: Sequence[str], label: str, classes: int, penalty: float
) -> LogisticRegressionModel:
    """Fit a logistic regression on `label`, a zero-based class index, with an L2 `penalty`.

    One all-zero row is added per class so that classes missing from the training data still get a probability.
    """
    examples = rows.select(
        _assemble_features(features).alias("features"),
        F.col(label).cast("double").alias("label"),
    )
    placeholders = rows.sparkSession.range(classes, numPartitions=1).select(
        _assemble_features(["0"] * len(features)).alias("features"),
        F.col("id").cast("double").alias("label"),
    )
    return LogisticRegression(regParam=penalty, maxIter=MAX_ITERATIONS).fit(
        examples.unionByName(placeholders)
    )


def with_probabilities(
    rows: DataFrame,
    features: Sequence[str],
    model: LogisticRegressionModel,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, an array of predicted class probabilities."""
    scored = model.transform(rows.withColumn("features", _assemble_features(features)))
    return scored.select(
        *rows.columns, vector_to_array("probability").alias(output_col)
    )
