"""Mix document sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumen.session import read_table

WORD = r"[^\x20\x09-\x0D]+"
SALTS = 64


def source_targets(cells: DataFrame, weights: Sequence[float], cap: float) -> DataFrame:
    """One row for each source with ``source_size``, ``target`` and ``rate`` (copies expected of each document).

    ``cells`` holds partial sums (``_source``, ``_no_source``, ``size``). Sources get ``weights`` in turn, by code
    point with the null source last, and share the size of all documents. A share above ``cap`` times the
    source's size stops there, and the excess goes to the others by weight.

    In order of size over weight, the sources that stop come first: a source stops if what is left for it and
    those behind it would give it more than its cap.
    """
    order = Window.orderBy("_no_source", "_source")
    tight = Window.orderBy(F.col("_most") / F.col("_weight"), "_no_source", "_source")
    before, rest, whole = (
        tight.rowsBetween(Window.unboundedPreceding, -1),
        tight.rowsBetween(0, Window.unboundedFollowing),
        Window.partitionBy(),
    )
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), F.pmod(F.row_number().over(order) - 1, len(weights)) + 1)
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("_most").over(before), F.lit(0.0))
    share = lambda kept, value: F.coalesce(F.sum(F.when(kept, value)).over(whole), F.lit(0.0))
    return (
        cells.groupBy("_source", "_no_source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("_weight", weight)
        .withColumn("_most", cap * F.col("source_size"))
        .withColumn("_stops", F.col("_most") * F.sum("_weight").over(rest) <= left * F.col("_weight"))
        .withColumn("_level", (F.sum("source_size").over(whole) - share(F.col("_stops"), F.col("_most"))) / share(~F.col("_stops"), F.col("_weight")))
        .withColumn("target", F.when(F.col("_stops"), F.col("_most")).otherwise(F.least("_most", F.col("_level") * F.col("_weight"))))
        .withColumn("rate", F.when(F.col("source_size") > 0, F.least(F.lit(float(cap)), F.col("target") / F.col("source_size"))).otherwise(0.0))
        .select("_source", "_no_source", "source_size", "target", "rate")
    )


def sampled_copies(
    docs: DataFrame,
    *,
    row: Column,
    text: str = "text",
    source: str = "source",
    key: str = "doc_id",
    weights: Sequence[float] = (5, 2, 1),
    cap: float = 3.0,
    seed: int = 11,
) -> DataFrame:
    """How often the mix takes each document: ``row`` with ``size``, ``source_size``, ``target`` and ``copies``.

    The documents of a source stand in a line by size, and each adds its expected copies to a running sum that
    begins at a random offset of the source. A document is taken once for each whole number that the sum passes,
    which is the expected copies rounded up or down. The line by size keeps the words taken near the target.

    A source may hold most rows, so the running sum is formed in cells of similar size and equal hash, and a
    small table says how many documents stand before each cell.

    A null text has size 0; a null source is a source of its own; equal rows are drawn like any others. No rows
    give no rows. The same rows give the same mix.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    cell = ["_source", "_no_source", "_class", "_salt"]
    slim = docs.select(
        row.alias("row"),
        F.coalesce(F.col(source).cast("string"), F.lit("")).alias("_source"),
        F.col(source).isNull().alias("_no_source"),
        F.regexp_count(body, F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64(F.col(key), F.lit(seed)).alias("_draw"),
        F.xxhash64(body).alias("_tie"),
    ).withColumns({"_class": F.floor(F.log2(F.col("size") + 1.0) * 8), "_salt": F.pmod("_draw", F.lit(SALTS))})
    cells = slim.groupBy(*cell).agg(F.count(F.lit(1)).alias("_many"), F.sum("size").alias("size"))
    line = Window.partitionBy("_source", "_no_source").orderBy("_class", "_salt").rowsBetween(Window.unboundedPreceding, -1)
    known = (
        cells.withColumn("_before", F.coalesce(F.sum("_many").over(line), F.lit(0)))
        .drop("size", "_many")
        .join(source_targets(cells, weights, cap), ["_source", "_no_source"])
        .withColumn("_offset", F.pmod(F.xxhash64("_source", "_no_source", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40))
    )
    rank = F.col("_before") + F.row_number().over(Window.partitionBy(*cell).orderBy("_draw", "size", "_tie"))
    passed = lambda n: F.floor(n * F.col("rate") + F.col("_offset"))
    return (
        slim.join(known, cell)
        .withColumn("_rank", rank)
        .select("row", "size", "source_size", "target", F.least(passed(F.col("_rank")) - passed(F.col("_rank") - 1), F.ceil("rate")).alias("copies"))
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as :func:`sampled_copies` takes it."""
    drawn = sampled_copies(docs, row=F.struct("*"), **options).where("copies > 0")
    return drawn.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all documents takes of each: its size in words, its source's size and target, words taken."""
    drawn = sampled_copies(read_table(spark, data_dir, "documents"), row=F.col("doc_id"))
    return drawn.select(F.col("row").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
