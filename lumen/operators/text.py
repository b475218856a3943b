"""Word splitting and grouping by initial.

Words are pieces of a line split on the single space character; empty pieces
are dropped and nothing else is changed.  The initial is the first Unicode code
point (Spark strings index by code point) and grouping is case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tokenize(df: DataFrame, col: str = "line", keep: tuple[str, ...] = ("source",)) -> DataFrame:
    """One row per word occurrence: ``*keep, word``."""
    return (
        df.select(*keep, F.explode(F.split(F.col(col), " ", -1)).alias("word"))
        .where(F.col("word") != "")
    )


def initial(word: Column) -> Column:
    return F.substring(word, 1, 1)


def word_counts_by_initial(words: DataFrame) -> DataFrame:
    """Occurrences of each distinct word with its initial: ``initial, word, n``.

    A partial aggregate runs before the shuffle, so a very common word or
    initial is combined inside each task first.
    """
    return (
        words.groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(initial(F.col("word")).alias("initial"), "word", "n")
    )


def group_by_initial(words: DataFrame) -> DataFrame:
    """Every word occurrence under its initial, sorted by code point.

    Words are first counted per distinct word, so the shuffle carries one row
    per distinct word; the sorted occurrence list of each initial is then
    rebuilt from ``(word, n)`` pairs with ``array_repeat``.
    """
    counts = word_counts_by_initial(words)
    pairs = F.sort_array(F.collect_list(F.struct("word", "n")))
    return counts.groupBy("initial").agg(
        F.flatten(F.transform(pairs, lambda p: F.array_repeat(p["word"], p["n"].cast("int")))).alias("words"),
        F.sum("n").alias("n"),
    )
