"""Keyed counts, previews, accuracy, confusion matrices and tensor summaries.

All of these are plain aggregates: Spark plans a partial (map-side) aggregate
before the shuffle, so a key holding a large share of the rows costs one
combined row per task, not one row per input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, key: str, out: str = "n") -> DataFrame:
    """Rows per key: ``key, n bigint``."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def frequent_keys(df: DataFrame, key: str, more_than: int = 25, out: str = "n") -> DataFrame:
    """Keys with strictly more than ``more_than`` rows."""
    return count_by_key(df, key, out).where(F.col(out) > F.lit(more_than))


def preview(df: DataFrame, order_by: Sequence[str | Column], n: int = 4) -> DataFrame:
    """The first ``n`` rows in a stated order (planned as a distributed top-k)."""
    return df.orderBy(*order_by).limit(n)


def accuracy(
    predictions: DataFrame,
    label: str = "label_id",
    prediction: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """``n``, ``accuracy`` and ``error``; both rates are null when n = 0."""
    hit = (F.col(prediction) == F.col(label)).cast("double")
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.avg(hit).alias("accuracy"),
    ]
    grouped = predictions.groupBy(*by) if by else predictions
    res = grouped.agg(*aggs) if by else predictions.agg(*aggs)
    return res.withColumn("error", F.lit(1.0) - F.col("accuracy"))


def confusion_matrix(
    predictions: DataFrame,
    classes: DataFrame,
    label: str = "label_id",
    prediction: str = "prediction",
) -> DataFrame:
    """Counts by actual class (rows) and predicted class (columns), zeros included.

    ``classes`` holds one column ``class_id``.  The class list is gathered
    into one sorted array (its size is the number of classes) and the grid is
    generated from it, so no join of two copies is needed.
    """
    counts = predictions.groupBy(
        F.col(label).alias("label_id"), F.col(prediction).alias("prediction")
    ).agg(F.count(F.lit(1)).alias("n"))
    grid = class_grid(classes)
    return (
        grid.join(counts, ["label_id", "prediction"], "left")
        .select("label_id", "prediction", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    )


def class_grid(classes: DataFrame) -> DataFrame:
    """Every ``(label_id, prediction)`` pair over the distinct ``class_id`` values."""
    arr = classes.agg(F.sort_array(F.collect_set("class_id")).alias("c"))
    return arr.select(F.explode("c").alias("label_id"), "c").select(
        "label_id", F.explode("c").alias("prediction")
    )


def tensor_summary(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Mean, population standard deviation, min and max of all array elements."""
    x = F.col("_v")
    exploded = df.select(*by, F.explode(col).alias("_v"))
    aggs = [
        F.count(x).alias("n_values"),
        F.avg(x).alias("mean"),
        F.stddev_pop(x).alias("std"),
        F.min(x).cast("double").alias("min"),
        F.max(x).cast("double").alias("max"),
    ]
    return exploded.groupBy(*by).agg(*aggs)


def tensor_histogram(
    df: DataFrame, col: str, lo: float, hi: float, bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Counts of array elements over ``bins`` equal-width bins on [lo, hi).

    Values below ``lo`` fall in bin 0 and values at or above ``hi`` in the
    last bin.  Every bin appears, empty ones with n = 0.
    """
    width = (hi - lo) / bins
    v = F.col("_v").cast("double")
    b = F.floor((v - F.lit(lo)) / F.lit(width))
    b = F.least(F.greatest(b, F.lit(0)), F.lit(bins - 1)).cast("int")
    counts = (
        df.select(*by, F.explode(col).alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy(*by, b.alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spark = df.sparkSession
    if by:
        all_bins = df.select(*by).distinct().select(
            *by, F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")
        )
    else:
        all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        all_bins.join(counts, [*by, "bin"], "left")
        .select(
            *by,
            "bin",
            (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
            F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        )
    )
