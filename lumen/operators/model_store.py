"""Save fitted classifiers with their labels and version, and load any of them again.

A saved model is a folder: ``model``, the table ``labels`` (``class_id``, ``label``) and ``meta``, which tells what
kind of model it is and which class ids stand behind the numbers that it predicts.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.operators.models import LinearHead, TreeClassifier, collect_head, forest_hard_vote, linear_scores, predict_class, tree_predict


@dataclass
class StoredModel:
    """What :func:`save_model` wrote."""

    model: Any
    labels: DataFrame
    version: str


def save_model(spark: SparkSession, model: Any, labels: DataFrame, root: str, version: str) -> None:
    """Save a :class:`LinearHead`, a :class:`TreeClassifier` or any ``pyspark.ml`` model in the new folder ``root``."""
    classes = None
    if isinstance(model, LinearHead):
        classes = [int(c) for c in model.classes]
        rows = [(c, float(b), [float(v) for v in w]) for c, b, w in zip(classes, model.bias, model.weights, strict=True)]
        spark.createDataFrame(rows, "class_id bigint, bias double, weights array<double>").write.parquet(f"{root}/model")
    else:
        fitted = model
        if isinstance(model, TreeClassifier):
            fitted, classes = model.model, model.classes
        fitted.save(f"{root}/model")
    labels.select("class_id", "label").write.parquet(f"{root}/labels")
    meta = [(version, type(model).__name__, classes)]
    spark.createDataFrame(meta, "version string, kind string, classes array<bigint>").write.json(f"{root}/meta")


def load_model(spark: SparkSession, root: str) -> StoredModel:
    """The model in ``root``; a ``pyspark.ml`` model names its own class in what it saved."""
    meta = spark.read.schema("version string, kind string, classes array<bigint>").json(f"{root}/meta").first()
    if meta["kind"] == LinearHead.__name__:
        model = collect_head(spark.read.parquet(f"{root}/model"), "class_id", "bias", "weights")
    else:
        model = DefaultParamsReader.loadParamsInstance(f"{root}/model", spark)
        if meta["kind"] == TreeClassifier.__name__:
            model = TreeClassifier(model, meta["classes"])
    return StoredModel(model, spark.read.parquet(f"{root}/labels"), meta["version"])


def classify(model: LinearHead | TreeClassifier, rows: DataFrame, keep: list[str], features: str = "features") -> DataFrame:
    """``*keep, prediction``: the class id that the model gives each row.  The trees of a forest vote."""
    if isinstance(model, LinearHead):
        return rows.select(*keep, predict_class(model, linear_scores(model, F.col(features))).cast("int").alias("prediction"))
    vote = forest_hard_vote if hasattr(model.model, "trees") else tree_predict
    return vote(model, rows, keep, features).withColumn("prediction", F.col("prediction").cast("int"))
