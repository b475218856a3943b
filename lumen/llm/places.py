"""Places in documents that share content, found without comparing documents with each other."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumen.llm.text import mix

TAG_BITS = 24
LAST_ID = (1 << 63) - 1


def placed_texts(docs: DataFrame) -> DataFrame:
    """``id`` (null comes last), ``tag`` and ``text`` of each document. The tag tells texts that share an id apart.

    A place is written as a position followed by the tag's bits, so places in one text are in order of position.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    tag = F.xxhash64(text).bitwiseAND(F.lit((1 << TAG_BITS) - 1))
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("id"), tag.alias("tag"), text.alias("text"))


def original_id() -> Column:
    """The ``doc_id`` behind ``id``."""
    return F.when(F.col("id") != LAST_ID, F.col("id"))


def mark_copies(texts: DataFrame) -> DataFrame:
    """``texts`` with ``copy``: whether a smaller id has the very same text.

    All of a copy stands earlier, and whatever else repeats it repeats the first text too. So copies can stay out of
    the search for shared content.
    """
    digests = texts.select(F.unhex(F.sha2("text", 256)).alias("digest"), "id", "tag")
    first = digests.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last")
    later = digests.join(first, "digest").where("id > first").groupBy("id").agg(F.collect_set("tag").alias("tags"))
    copy = F.coalesce(F.array_contains("tags", F.col("tag")), F.lit(False))
    return texts.join(later, "id", "left").select("id", "tag", "text", copy.alias("copy"))


def with_shared_keys(texts: DataFrame, rows: DataFrame, other_id: bool) -> DataFrame:
    """The ``texts`` that have a key which ``rows`` (``key``, ``id``) hold again, with the array ``keys`` of these.

    The other row may belong to the same text, unless it has to have an ``other_id``.
    """
    over = Window.partitionBy("key")
    again = F.min("id").over(over) != F.max("id").over(over) if other_id else F.count("*").over(over) > 1
    shared = rows.withColumn("_again", again).where("_again")
    return texts.join(shared.groupBy("id").agg(F.collect_set("key").alias("keys")), "id")


def enough_to_share(keys: np.ndarray, text: np.ndarray, needed: int) -> np.ndarray:
    """The first ``needed`` rows of each key in each text: more of them can't change whether the key is shared."""
    pair = keys ^ mix(text.astype(np.uint64) + np.uint64(1))
    left, use = np.arange(len(pair)), []
    for _ in range(needed):
        first = np.unique(pair[left], return_index=True)[1]
        use.append(left[first])
        left = np.delete(left, first)
    return np.sort(np.concatenate(use))


def among_shared(batch: pa.RecordBatch, keys: np.ndarray) -> np.ndarray:
    """Which of ``keys`` are shared, by the ``keys`` of all rows in the batch."""
    return np.isin(keys.view(np.int64), batch.column("keys").flatten().to_numpy())


def with_places(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """``texts`` with the array ``places`` of each one's rows (``id``, ``place``), or null."""
    return texts.join(rows.groupBy("id").agg(F.collect_list("place").alias("places")), "id", "left")
