"""Per-group voting over row predictions: counts, shares and the winner.

Votes of a group are counted in a single grouped aggregate: one conditional
count per class (the class list is the model's, so it is bounded).  Spark
combines these counts inside each task before the shuffle, so a group with a
huge number of rows still sends one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def vote_counts(
    predictions: DataFrame,
    group: str,
    classes: Sequence[int],
    label: str | None = "label_id",
    prediction: str = "prediction",
) -> DataFrame:
    """``group, label_id (smallest), n, votes array<bigint>`` (votes in ``classes`` order)."""
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.count_if(F.col(prediction) == F.lit(int(c))) for c in classes]).alias("votes"),
    ]
    if label:
        aggs.insert(0, F.min(label).alias("label_id"))
    return predictions.groupBy(group).agg(*aggs)


def majority(votes: Column, classes: Sequence[int]) -> Column:
    """The class with the most votes; the **highest** class id on a tie."""
    order = sorted(range(len(classes)), key=lambda i: classes[i], reverse=True)
    desc_votes = F.array(*[votes.getItem(i) for i in order])
    desc_ids = F.array(*[F.lit(int(classes[i])) for i in order])
    return F.element_at(desc_ids, F.array_position(desc_votes, F.array_max(votes)).cast("int"))


def vote_shares(counted: DataFrame, group: str, classes: Sequence[int]) -> DataFrame:
    """One row per (group, class), zero classes included: ``votes`` and
    ``pct = votes * 100 / n``."""
    ids = F.array(*[F.lit(int(c)) for c in classes])
    return counted.select(
        group, "n", F.posexplode("votes").alias("pos", "votes"), ids.alias("_ids")
    ).select(
        group,
        F.element_at("_ids", F.col("pos") + 1).alias("class_id"),
        F.col("votes").cast("bigint").alias("votes"),
        (F.col("votes") * F.lit(100.0) / F.col("n")).alias("pct"),
    )
