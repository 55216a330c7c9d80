"""Classifiers on array features: linear models, a decision tree and a random forest.

All of them give the same model however the training rows are partitioned, and
every task reads one partition.  So the rows are first dealt out by their key
over as many partitions as their number asks for.
"""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.linear import LinearModel, fit_linear
from tessera.operators.trees import TreeModel, fit_trees

#: Least number of partitions of the training rows, and the rows that one of them takes.
TRAIN_PARTITIONS = 4
TRAIN_ROWS = 50_000

#: Features with more distinct values than this are searched for thresholds in sorted order instead of counted by value.
MAX_BINS = 1024

#: Trees of the random forest.
FOREST_TREES = 1000

#: Loss of each linear model.
LINEAR = {"logistic_regression": "logistic", "linear_svm": "hinge"}

MODEL_NAMES = ["logistic_regression", "decision_tree", "random_forest", "linear_svm"]


def canonical_layout(df: DataFrame, key: str, partitions: int = TRAIN_PARTITIONS) -> DataFrame:
    return df.repartition(partitions, key).sortWithinPartitions(key)


def with_vector(df: DataFrame, col: str = "features") -> DataFrame:
    """Add the features as the vector ``vec`` that MLlib's estimators take."""
    return df.withColumn("vec", array_to_vector(F.col(col)))


def fit(name: str, train: DataFrame, max_bins: int = MAX_BINS, seed: int = 99):
    """Fit one named classifier on rows with standardised ``features`` and ``label``.

    Linear models have C = 1: they minimise sum(loss) + ||w||^2 / 2.  Trees
    have depth 4 and exact thresholds for any ``max_bins``, which only decides
    how a feature is searched; a forest tries the square root of the features at each node.
    """
    row = train.select(F.size("features")).first()
    size = row[0] if row else 0
    if name in LINEAR:
        return fit_linear(train, size, LINEAR[name])
    if name == "decision_tree":
        return fit_trees(train, size, seed=seed, most_values=max_bins)
    if name == "random_forest":
        return fit_trees(train, size, FOREST_TREES, n_tried=math.ceil(math.sqrt(size)), seed=seed, most_values=max_bins)
    raise ValueError(f"unknown model {name!r}")


def importances(name: str, model) -> list[float]:
    """Signed weights of linear models, normalised impurity importances of trees."""
    if name in LINEAR:
        return list(model.weights)
    return list(model.importances)


def save(spark: SparkSession, model: LinearModel | TreeModel, path: str) -> None:
    """Write a fitted model as a table: one row for a linear one, one row per tree for the others."""
    if isinstance(model, LinearModel):
        rows, schema = [(list(model.weights), model.intercept, model.gap)], "weights array<double>, intercept double, gap double"
    else:
        rows = [(t, *(part[t].tolist() for part in (model.features, model.thresholds, model.leaves))) for t in range(len(model.leaves))]
        schema = "tree int, features array<int>, thresholds array<double>, leaves array<double>"
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(path)


def predict(model: LinearModel | TreeModel, df: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    one = model.score() > 0 if isinstance(model, LinearModel) else model.probability() > 0.5
    return df.select(*keep, one.cast("int").alias("prediction"))
