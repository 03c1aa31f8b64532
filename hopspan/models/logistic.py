"""Train, save and apply logistic regression models on numeric feature columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_repeat, col, lit, zeroifnull

REGULARIZATION = 0.01


def feature_array(features: Sequence[Column]) -> Column:
    """Assemble the columns into a ``features`` array of doubles, replacing nulls with 0."""
    return array(*[zeroifnull(feature.cast("double")) for feature in features]).alias(
        "features"
    )


def train_logistic(examples: DataFrame, num_features: int, path: str) -> None:
    """Train a model that predicts the boolean ``label`` from ``features`` and save it to ``path``.

    One all-zero example of length ``num_features`` is added per class as a prior, so the fit is
    defined even if the training data is empty or contains only one class.
    """
    class_labels = examples.sparkSession.range(2, numPartitions=1).toDF("label")
    prior = class_labels.withColumn("features", array_repeat(lit(0.0), num_features))
    train_df = examples.select("features", col("label").cast("double")).unionByName(
        prior
    )
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=REGULARIZATION, tol=1e-3
    )
    regression.fit(train_df.withColumn("features", array_to_vector("features"))).save(
        path
    )


def score_logistic(df: DataFrame, path: str) -> DataFrame:
    """Score ``df`` with the model saved at ``path``, replacing ``features`` with ``probability``."""
    model = GeneralizedLinearRegressionModel.load(path).setPredictionCol("probability")
    vectorized = df.withColumn("features", array_to_vector("features"))
    return model.transform(vectorized).drop("features")
