"""Score the quality of texts by how much better they compress with a dictionary of good text than with one of bad."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.llm.text import answer_texts, bounded_sample, bucket
from lumen.session import read_table

BLOCK = 4096
DICTIONARY_BYTES = 64 << 10
SAMPLE_ROWS = 3_000
SAMPLE_BLOCKS = 2_000


class CompressedSizes:
    """How small texts get with a dictionary of good and with one of bad text.

    Texts are compressed in blocks, so that a dictionary counts as much at the end of a long text as at its
    beginning. The answer holds the difference of the two sizes over the plain size, the smaller size over the
    plain size, and the logarithm of the latter: text that repeats itself shrinks much further than prose.
    """

    def __init__(self, good: bytes, bad: bytes):
        self.dictionaries, self._tools = (good, bad), None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_tools": None}

    def features(self, texts: pa.Array) -> np.ndarray:
        if self._tools is None:
            given = [zstandard.ZstdCompressionDict(d) for d in self.dictionaries]
            self._tools = [zstandard.ZstdCompressor(level=3, dict_data=d, write_content_size=False, write_dict_id=False) for d in given]
        sizes = []
        for text in texts.cast(pa.binary()).to_pylist():
            view = memoryview(text or b"")
            cuts = [view[k : k + BLOCK] for k in range(0, len(view), BLOCK)]
            sizes.append([len(view), *(sum(len(t.compress(x)) for x in cuts) for t in self._tools)])
        plain, good, bad = np.array(sizes, float).reshape(-1, 3).T
        plain = np.maximum(plain, 1)
        least = np.maximum(np.minimum(good, bad), 1) / plain
        return np.column_stack(((bad - good) / plain, least, np.log(least)))

    def answer(self, texts: pa.Array) -> pa.Array:
        found = self.features(texts)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * 3, pa.int32()), pa.array(found.ravel()))


class CompressionModel:
    """Turns compressed sizes into a score by logistic regression."""

    def __init__(self, sizes: CompressedSizes, features: np.ndarray, good: np.ndarray):
        self.sizes, self.mean, self.scale = sizes, features.mean(0), np.maximum(features.std(0), 1e-9)
        self.weights = np.zeros(features.shape[1] + 1)
        design = self._design(features)
        for _ in range(30):  # Newton's method with a light penalty
            p = self._score(design)
            gradient = design.T @ (good - p) - 0.1 * self.weights
            self.weights += np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(len(self.weights)), gradient)

    def _design(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack((np.clip((features - self.mean) / self.scale, -8, 8), np.ones(len(features))))

    def _score(self, design: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(design @ self.weights, -30, 30)))

    def answer(self, texts: pa.Array) -> pa.Array:
        return pa.array(self._score(self._design(self.sizes.features(texts))))


class Undecided:
    """Scores every text one half."""

    def answer(self, texts: pa.Array) -> pa.Array:
        return pa.array(np.full(len(texts), 0.5))


def fit_compression_model(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> CompressionModel | Undecided:
    """Learn from ``labels`` (``doc_id`` and ``label``, 1 good or 0 bad) of ``docs``.

    At most about ``sample_rows`` labelled documents of each kind are read. Half of them give blocks for the
    dictionaries, the other half fits the regression. Other labels than 0 and 1 are left out. Without documents
    of both kinds, every text scores one half.
    """
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label")).distinct()
    some = [bounded_sample(known.where(F.col("label") == k), sample_rows, "doc_id") for k in (0, 1)]
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("text is not null").join(some[0].union(some[1]), "doc_id").withColumn("half", F.pmod(F.xxhash64("doc_id", F.lit(31)), F.lit(2))).persist()
    try:
        cut = F.expr(f"transform(sequence(0, greatest(0, cast((length(text) - 1) / {BLOCK} as int))), i -> substr(text, i * {BLOCK} + 1, {BLOCK}))")
        blocks = rows.where("half = 0").select("doc_id", "label", F.posexplode(cut).alias("place", "block"))
        dictionaries = []
        for k in (1, 0):
            own = bounded_sample(blocks.where(F.col("label") == k), SAMPLE_BLOCKS, "doc_id", "place").orderBy(F.xxhash64("doc_id", "place"), "block")
            dictionaries.append(_dictionary([r.block.encode() for r in own.select("block").collect()]))
        if not all(dictionaries):
            return Undecided()
        sizes = CompressedSizes(*dictionaries)
        judged = rows.where("half = 1").select("label", answer_texts(docs.sparkSession, sizes, F.col("text"), "array<double>").alias("x")).orderBy("label", "x").collect()
        if len({r.label for r in judged}) < 2:
            return Undecided()
        return CompressionModel(sizes, np.array([r.x for r in judged]), np.array([r.label for r in judged], float))
    finally:
        rows.unpersist()


def _dictionary(blocks: list[bytes]) -> bytes:
    """The most useful parts of the blocks, or all of them if they fit."""
    if sum(map(len, blocks)) <= DICTIONARY_BYTES:
        return b"".join(blocks)
    samples = [b[k : k + BLOCK] for b in blocks for k in range(0, len(b), BLOCK)]
    return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()


def quality_score(model: CompressionModel | Undecided, spark: SparkSession, text: Column) -> Column:
    """How likely ``text`` is good, from 0 to 1. A null text counts as an empty one."""
    return answer_texts(spark, model, text.cast("string"), "double")


def is_held_out(key: Column) -> Column:
    """The third of all documents that the model never learns from."""
    return bucket(key) % 3 == 1


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of each document by its text alone."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    model = fit_compression_model(docs, labels.where(~is_held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), quality_score(model, spark, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
