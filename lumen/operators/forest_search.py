"""Test errors of many forest settings from a few fits.

A tree that was grown to some depth holds the shallower ones: they end earlier on the same paths.  A forest holds
the smaller ones: they have fewer of its trees.  So one fit with the most trees and the greatest depth is enough for
all settings that share their feature subset and impurity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumen.operators.models import TreeClassifier
from lumen.operators.slices import slices
from lumen.session import fresh_dir


class GrownTrees:
    """The nodes of all trees of a saved forest as arrays; a leaf is its own child."""

    def __init__(self, nodes: pd.DataFrame):
        self.trees = []
        for _, rows in nodes.sort_values(["tree", "id"]).groupby("tree"):
            own = rows["id"].to_numpy()
            child = lambda name, rows=rows, own=own: np.where(rows[name] < 0, own, rows[name])
            stats = np.stack(rows["stats"].to_numpy()).astype(np.float64)
            shares = stats / stats.sum(axis=1, keepdims=True)
            self.trees.append((child("left"), child("right"), np.maximum(rows["feature"], 0).to_numpy(), rows["threshold"].to_numpy(), shares))

    def predictions(self, x: np.ndarray, max_depth: int) -> np.ndarray:
        """The class number for each count of trees, each depth from 0 on and each row of ``x``."""
        each_row = np.arange(len(x))
        shares = np.zeros((max_depth + 1, len(x), self.trees[0][-1].shape[1]))
        found = []
        for left, right, feature, threshold, share in self.trees:
            at = np.zeros(len(x), np.int64)
            for depth in range(max_depth + 1):
                shares[depth] += share[at]
                at = np.where(x[each_row, feature[at]] <= threshold[at], left[at], right[at])
            found.append(shares.argmax(axis=2))
        return np.stack(found)


def _saved_nodes(fitted: TreeClassifier, rows: DataFrame) -> pd.DataFrame:
    spark = rows.sparkSession
    path = fresh_dir(spark, "forest")
    fitted.model.save(path)
    node = F.col("nodeData")
    return (
        spark.read.parquet(f"{path}/data")
        .select(
            F.col("treeID").alias("tree"),
            node["id"].alias("id"),
            node["leftChild"].alias("left"),
            node["rightChild"].alias("right"),
            node["split"]["featureIndex"].alias("feature"),
            F.coalesce(F.get(node["split"]["leftCategoriesOrThreshold"], F.lit(0)), F.lit(0.0)).alias("threshold"),
            node["impurityStats"].alias("stats"),
        )
        .toPandas()
    )


def errors_by_size(fitted: TreeClassifier, test: DataFrame, max_depth: int, label: str = "label_id", features: str = "features") -> np.ndarray | None:
    """Share of ``test`` rows that the first ``n`` trees get wrong when cut at depth ``d``, as ``errors[n - 1, d]``.

    Null without test rows.  One pass over the rows scores all sizes.
    """
    grown = GrownTrees(_saved_nodes(fitted, test))
    classes = np.asarray(fitted.classes)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in (part for batch in batches for part in slices(batch, 1024)):
            if len(rows):
                chosen = classes[grown.predictions(np.stack(rows["x"].to_numpy()), max_depth)]
                wrong = (chosen != rows["y"].to_numpy()).sum(axis=2).reshape(-1)
                yield pd.DataFrame({"size": np.arange(len(wrong)), "wrong": wrong, "n": len(rows)})

    rows = test.select(F.col(label).alias("y"), F.col(features).cast("array<double>").alias("x"))
    sums = rows.mapInPandas(count, "size int, wrong bigint, n bigint").groupBy("size").agg((F.sum("wrong") / F.sum("n")).alias("error")).toPandas()
    return sums.sort_values("size")["error"].to_numpy().reshape(len(grown.trees), max_depth + 1) if len(sums) else None
