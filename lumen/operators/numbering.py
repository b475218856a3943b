"""Row numbers and running counts that stay balanced when one group holds much of the data.

``Window.partitionBy(group).orderBy(key)`` sends a whole group to one task.
Here rows are sorted into ranges of ``(group, order)`` and saved with their
place: the number of the range and the position in it.  What is left is one
offset for each group and range, from a small table of counts.  As the ranges
are saved, both sides read the same ones however often Spark computes them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumen.session import fresh_dir

#: ``monotonically_increasing_id`` keeps the partition above these bits.
PLACE_BITS = 33


def number_rows(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    out: str = "seq",
    size_col: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` (0-based position within ``group`` by ``order``) and,
    optionally, ``size_col`` (the group's row count).

    Rows that are equal in ``order`` get different positions in any order.
    The sorted rows are saved in the shared folder, so select what is needed.
    """
    spark = df.sparkSession
    keys = [*group, *order]
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = fresh_dir(spark, "numbered")
    placed = df.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id())
    placed.write.parquet(path)
    ranged = spark.read.schema(placed.schema).parquet(path).withColumn("_range", F.shiftright("_at", PLACE_BITS))

    own = [F.col(name).alias(f"_g{k}") for k, name in enumerate(group)]
    names = [f"_g{k}" for k in range(len(own))]
    counts = ranged.groupBy(F.col("_range").alias("_r"), *own).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*names).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0))).withColumn(
        "_size", F.sum("_cnt").over(Window.partitionBy(*names))
    )
    same = [F.col(name).eqNullSafe(F.col(g)) for name, g in zip(group, names, strict=True)]
    res = ranged.join(offsets, reduce(Column.__and__, same, F.col("_range") == F.col("_r")))
    res = res.withColumn(out, (F.col("_off") + F.col("_at") - F.col("_first")).cast("bigint"))
    if size_col:
        res = res.withColumn(size_col, F.col("_size").cast("bigint"))
    return res.drop("_at", "_range", "_r", *names, "_first", "_cnt", "_off", "_size")


def running_count(df: DataFrame, group: Sequence[str], order: str, counted: Column, out: str, bucket: int = 4096) -> DataFrame:
    """Add ``out``: how many rows of ``group`` up to this one, by the whole number ``order``, are ``counted``.

    Rows are counted inside buckets of ``order``, and what earlier buckets hold is added from a table with one row
    for each, so a group is spread over many tasks.
    """
    group = list(group)
    rows = df.withColumn("_bucket", F.floor(F.col(order) / bucket)).withColumn("_one", F.coalesce(counted.cast("int"), F.lit(0)))
    inside = F.sum("_one").over(Window.partitionBy(*group, "_bucket").orderBy(order))
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = rows.groupBy(*group, "_bucket").agg(F.sum("_one").alias("_in")).withColumn("_before", F.coalesce(F.sum("_in").over(earlier), F.lit(0)))
    joined = rows.withColumn("_inside", inside).join(buckets.drop("_in"), [*group, "_bucket"])
    return joined.withColumn(out, F.col("_before") + F.col("_inside")).drop("_bucket", "_one", "_inside", "_before")
