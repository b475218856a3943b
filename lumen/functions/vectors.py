"""Array expressions: absolute values, one-hot targets, argmax and top-k.

All are built-in Spark expressions (no Python per row).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def abs_elements(arr: Column) -> Column:
    """Absolute value of every element; -0.0 becomes 0.0."""
    return F.transform(arr, lambda x: F.abs(x) + F.lit(0.0))


def one_hot(label: Column, k: int) -> Column:
    """``k`` doubles with 1.0 at ``label``; null when ``label`` is outside 0..k-1."""
    vec = F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda i: F.when(i == label, 1.0).otherwise(0.0))
    return F.when((label >= 0) & (label < k), vec)


def argmax(scores: Column) -> Column:
    """0-based position of the largest score; the first (lowest) on a tie."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def ranked(scores: Column) -> Column:
    """``array<struct<class_id, score>>`` sorted by score descending, id ascending."""
    pairs = F.transform(scores, lambda s, i: F.struct(i.alias("class_id"), s.alias("score")))
    return F.array_sort(
        pairs,
        lambda a, b: F.when(a["score"] > b["score"], -1)
        .when(a["score"] < b["score"], 1)
        .when(a["class_id"] < b["class_id"], -1)
        .when(a["class_id"] > b["class_id"], 1)
        .otherwise(0),
    )


def top_k(scores: Column, k: int | Column) -> Column:
    """The ``k`` best ``(class_id, score)`` pairs, ties to the lower id."""
    return F.slice(ranked(scores), 1, k)


def dequantize(data: Column) -> Column:
    """Unsigned bytes of a binary value as probabilities ``byte / 255``."""
    n = F.length(data)
    return F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.conv(F.hex(F.substring(data, i, 1)), 16, 10).cast("int") / F.lit(255.0),
    )
