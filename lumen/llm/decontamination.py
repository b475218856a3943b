"""Find benchmark passages in training documents with an FM-index over each shard of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.llm.fm_index import GAP, FMIndex
from lumen.llm.text import NOT_ALPHANUMERIC, Words, answer_texts
from lumen.session import read_table

WINDOW = 13
BLOCK_ITEMS = 20_000
SHARD_BYTES = 8 << 20

FOUND = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("items", pa.list_(pa.string()))])
FOUND_SQL = "struct<n_words: bigint, spans: array<struct<start: bigint, end: bigint>>, items: array<string>>"


class Phrases:
    """The windows of a block of benchmark items, as numbers of the words they hold."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        words = Words(pa.array([text for _, text in items], pa.string()), NOT_ALPHANUMERIC, lower=True)
        self.vocabulary = np.unique(words.keys)
        numbers = np.searchsorted(self.vocabulary, words.keys) + 1
        rows, self.names = [], sorted({name for name, _ in items})
        name_of = {name: k for k, name in enumerate(self.names)}
        for k, (name, _) in enumerate(items):
            own = numbers[words.first[k] : words.first[k + 1]]
            many = max(1, len(own) - window + 1) if len(own) else 0
            rows += [(tuple(own[i : i + window]), name_of[name]) for i in range(many)]
        rows = sorted(set(rows))
        phrases = list(dict.fromkeys(row[0] for row in rows))
        self.lengths = np.array([len(p) for p in phrases], np.int64)
        self.patterns = np.zeros((len(phrases), window), np.int64)
        for k, p in enumerate(phrases):
            self.patterns[k, : len(p)] = p
        at = {p: k for k, p in enumerate(phrases)}
        self.item = np.array([i for _, i in rows], np.int64)
        self.first = np.searchsorted([at[p] for p, _ in rows], np.arange(len(phrases) + 1))

    def answer(self, texts: pa.Array) -> pa.Array:
        """Word count, merged spans of hit words and items found, for each text."""
        words = Words(texts, NOT_ALPHANUMERIC, lower=True)
        counts = words.counts
        if not len(self.patterns) or not len(words):
            return _answer(counts, np.zeros((0, 3), np.int64), np.zeros((0, 2), np.int64), self.names)
        at = np.minimum(np.searchsorted(self.vocabulary, words.keys), len(self.vocabulary) - 1)
        number = np.where(self.vocabulary[at] == words.keys, at + 1, GAP)
        # A phrase lies within a run of known words of one text; shorter runs than any phrase can't hold one.
        cut = np.flatnonzero(np.concatenate(([True], (np.diff(words.text_of) > 0) | (number[1:] == GAP) | (number[:-1] == GAP))))
        size = np.diff(np.append(cut, len(number)))
        use = (number[cut] != GAP) & (size >= self.lengths.min())
        cut, size = cut[use], size[use]
        if not len(cut):
            return _answer(counts, np.zeros((0, 3), np.int64), np.zeros((0, 2), np.int64), self.names)
        start = np.cumsum(size + 1) - size  # a gap stands before each run
        sequence = np.zeros(int((size + 1).sum()), np.int64)
        origin = np.zeros(len(sequence), np.int64)
        inside = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
        origin[inside] = np.repeat(cut - np.cumsum(size) + size, size) + np.arange(size.sum())
        sequence[inside] = number[origin[inside]]
        index = FMIndex(sequence)
        phrase, position = index.locate(*index.search(self.patterns, self.lengths))
        begin = origin[position]
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, begin, 1)
        np.add.at(edges, begin + self.lengths[phrase], -1)
        # Two texts may touch in the array of all words, so a span also ends where its text ends.
        hit = np.cumsum(edges[:-1]) > 0
        text = words.text_of
        parted = np.concatenate(([True], np.diff(text) > 0, [True]))
        opens = np.flatnonzero(hit & (parted[:-1] | ~np.concatenate(([False], hit[:-1]))))
        closes = np.flatnonzero(hit & (parted[1:] | ~np.concatenate((hit[1:], [False])))) + 1
        spans = np.stack((text[opens], opens - words.first[text[opens]], closes - words.first[text[opens]]), 1)
        pairs = np.unique(np.stack((text[begin], phrase), 1), axis=0)
        many = self.first[pairs[:, 1] + 1] - self.first[pairs[:, 1]]
        inner = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(self.first[pairs[:, 1]], many)
        return _answer(counts, spans, np.unique(np.stack((np.repeat(pairs[:, 0], many), self.item[inner]), 1), axis=0), self.names)


def _answer(counts: np.ndarray, spans: np.ndarray, items: np.ndarray, names: list[str]) -> pa.Array:
    texts = np.arange(len(counts) + 1)
    lists = lambda rows, values: pa.ListArray.from_arrays(pa.array(np.searchsorted(rows[:, 0], texts), pa.int32()), values)
    bounds = pa.StructArray.from_arrays([pa.array(spans[:, 1]), pa.array(spans[:, 2])], fields=list(FOUND.field("spans").type.value_type))
    named = pa.array(names, pa.string()).take(pa.array(items[:, 1])) if len(items) else pa.array([], pa.string())
    return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), lists(spans, bounds), lists(items, named)], fields=list(FOUND))


def benchmark_blocks(benchmark: DataFrame, window: int, size: int = BLOCK_ITEMS) -> Iterator[Phrases]:
    """The benchmark in blocks of at most ``size`` items; each goes to the tasks by itself."""
    block: list[tuple[str, str]] = []
    for row in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("i"), F.col("text").cast("string").alias("t")).where("t is not null").toLocalIterator():
        block.append((row.i, row.t))
        if len(block) == size:
            yield Phrases(block, window)
            block = []
    yield Phrases(block, window)


def found_passages(benchmark: DataFrame, text: Column, window: int = WINDOW, block_items: int = BLOCK_ITEMS) -> Column:
    """What ``text`` holds of ``benchmark``: ``n_words``, merged ``spans`` of hit words and sorted ``items``.

    Words are runs of letters, digits and non-ASCII characters, without case in A-Z. A window is ``window``
    words of one item; a shorter item is one window. Texts that reach a task together form a shard with an
    index of its own. Null and wordless texts hold nothing; neither do items without words. Items that share an
    id count once, and a null id counts as an empty one.
    """
    parts = [answer_texts(benchmark.sparkSession, phrases, text, FOUND_SQL, SHARD_BYTES) for phrases in benchmark_blocks(benchmark, window, block_items)]
    return F.struct(
        parts[0]["n_words"].alias("n_words"),
        F.array_sort(F.flatten(F.array(*(p["spans"] for p in parts)))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*(p["items"] for p in parts))))).alias("items"),
    )


def covered(spans: Column) -> Column:
    """Words under sorted spans, which may overlap when they come from several blocks."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("many"))
    step = lambda sofar, span: F.struct(
        F.greatest(sofar["end"], span["end"]).alias("end"),
        (sofar["many"] + F.greatest(F.lit(0).cast("long"), span["end"] - F.greatest(sofar["end"], span["start"]))).alias("many"),
    )
    return F.aggregate(spans, start, step, lambda x: x["many"])


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least a twentieth of the words are benchmark passages."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text isn't contaminated by ``benchmark``."""
    found = docs.select(F.struct("*").alias("row")).withColumn("found", found_passages(benchmark, F.col("row")["text"].cast("string")))
    return found.where(~is_contaminated(covered(F.col("found.spans")), F.col("found.n_words"))).select("row.*")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, how many words stand in benchmark passages and which items they come from."""
    docs, benchmark = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    found = docs.select("doc_id", found_passages(benchmark, F.col("text")).alias("found"))
    n_hit = covered(F.col("found.spans"))
    return found.select("doc_id", "found.n_words", n_hit.alias("n_hit"), F.col("found.items").alias("items")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )
