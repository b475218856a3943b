"""Rank documents for many queries at once; sums of terms that several queries share are made once."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumen.llm.places import LAST_ID
from lumen.llm.text import NOT_ALPHANUMERIC, Words, pieces
from lumen.session import read_table, ship_package

BEST = 10
BLOCK_ITEMS = 1000
BLOCK_CHARS = 1 << 20
SUMS_AT_ONCE = 4 << 20
SHARING_ROUNDS = 8
MERGED_TASKS = 256


def shared_sums(sets: list[list[int]], first: int) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """How to add up all ``sets`` of terms with fewer additions.

    Returns pairs of numbers whose sum gets the next number from ``first`` on, and for each set the numbers that are
    left to add. In each round the sets, commonest terms first, go into a prefix tree. What two sets or more begin
    with becomes a sum of its own; the rest takes part in the next round.
    """
    numbered: dict[tuple[int, int], int] = {}
    rest, parts = [list(s) for s in sets], [[] for _ in sets]
    for _ in range(SHARING_ROUNDS):
        often = Counter(chain.from_iterable(rest))
        tree: dict[tuple[int, int], int] = {}
        uses: Counter[int] = Counter()
        for terms in rest:
            terms.sort(key=lambda t: (-often[t], t))
            node = -1
            for term in terms:
                node = tree.setdefault((node, term), len(tree))
                uses[node] += 1
        for k, terms in enumerate(rest):
            node, total, many = -1, -1, 0
            for term in terms:
                node = tree[node, term]
                if many and uses[node] < 2:
                    break
                total = term if not many else numbered.setdefault((total, term), first + len(numbered))
                many += 1
            if many:
                parts[k].append(total)
                rest[k] = terms[many:]
    return list(numbered), [own + left for own, left in zip(parts, rest, strict=True)]


class Queries:
    """A block of items, the weight of their terms and the sums that they share."""

    def __init__(self, ids: pa.Array, texts: pa.Array):
        words = Words(texts, NOT_ALPHANUMERIC, lower=True)
        self.ids = ids
        self.vocabulary, term = np.unique(words.keys, return_inverse=True)
        sets = [np.unique(term[low:high]).tolist() for low, high in zip(words.first[:-1], words.first[1:], strict=True)]
        self.pairs, self.items = shared_sums(sets, len(self.vocabulary))

    def weigh(self, holding: np.ndarray, documents: int, words: int) -> None:
        """Set the weights by how many of ``documents`` hold each term; ``words`` counts those of all documents."""
        self.weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)
        self.documents, self.words = documents, words

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, term and how often one holds the other."""
        if not len(self.vocabulary) or not len(words):
            return (np.zeros(0, np.int64),) * 3
        term = np.minimum(np.searchsorted(self.vocabulary, words.keys), len(self.vocabulary) - 1)
        known = self.vocabulary[term] == words.keys
        pairs, many = np.unique(words.text_of[known] * len(self.vocabulary) + term[known], return_counts=True)
        return *np.divmod(pairs, len(self.vocabulary)), many

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents that hold each term, then those that hold any word, then all words."""
        size = len(self.vocabulary)
        many = np.zeros(size + 2, np.int64)
        for batch in batches:
            for _, texts in pieces(batch.column("text")):
                words = Words(texts, NOT_ALPHANUMERIC, lower=True)
                many[:size] += np.bincount(self.occurrences(words)[1], minlength=size)
                many[size:] += np.count_nonzero(words.counts), len(words)
        term = np.flatnonzero(many)
        yield pa.record_batch([pa.array(term), pa.array(many[term])], ["term", "many"])

    def scores(self, words: Words) -> Iterator[tuple[int, np.ndarray]]:
        """Scores of all items (rows) for runs of texts (columns), with the first text of each run."""
        text, term, many = self.occurrences(words)
        length = np.array([10 + 90 * n * self.documents // self.words for n in words.counts.tolist()], np.int64)
        gain = self.weights[term] * (1_000_000_000 * many // (1000 * many + 8 * length[text]))
        size = len(self.vocabulary)
        step = max(1, SUMS_AT_ONCE // (size + len(self.pairs) + 1))
        for low in range(0, len(length), step):
            use = slice(*np.searchsorted(text, [low, low + step]))
            sums = np.zeros((size + len(self.pairs), min(step, len(length) - low)), np.int64)
            sums[term[use], text[use] - low] = gain[use]
            for k, (one, other) in enumerate(self.pairs, size):
                np.add(sums[one], sums[other], out=sums[k])
            yield low, np.stack([sums[parts].sum(axis=0) for parts in self.items])

    def best(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best documents of a task for each item."""
        found = np.zeros((3, 0), np.int64)  # item, score, document
        least = np.ones(len(self.items), np.int64)
        for batch in batches:
            for first, texts in pieces(batch.column("text")):
                words = Words(texts, NOT_ALPHANUMERIC, lower=True)
                if not len(words) or not len(self.items):
                    continue
                ids = batch.column("id").to_numpy()[first : first + len(texts)]
                for low, scores in self.scores(words):
                    item, text = np.nonzero(scores >= least[:, None])
                    found = np.concatenate((found, [item, scores[item, text], ids[low + text]]), axis=1)
                    found = found[:, np.lexsort((found[2], -found[1], found[0]))]
                    start = np.searchsorted(found[0], np.arange(len(self.items)))
                    found = found[:, np.arange(found.shape[1]) - start[found[0]] < BEST]
                    start = np.searchsorted(found[0], np.arange(len(self.items) + 1))
                    full = np.flatnonzero(np.diff(start) == BEST)
                    least[full] = found[1, start[full] + BEST - 1]
        yield pa.record_batch([self.ids.take(pa.array(found[0])), pa.array(found[1]), pa.array(found[2])], ["item_id", "score", "id"])


def query_blocks(items: DataFrame) -> Iterator[Queries]:
    """``items`` in blocks of bounded size; each goes to the tasks by itself. Texts under one id are one item."""
    texts = items.groupBy("item_id").agg(F.concat_ws("\n", F.collect_set(F.col("text").cast("string"))).alias("text"))
    kind = items.select("item_id").limit(0).toArrow().schema.field(0).type
    ids, block, size = [], [], 0
    for row in texts.toLocalIterator():
        if block and (len(block) == BLOCK_ITEMS or size + len(row.text) > BLOCK_CHARS):
            yield Queries(pa.array(ids, kind), pa.array(block, pa.string()))
            ids, block, size = [], [], 0
        ids.append(row.item_id)
        block.append(row.text)
        size += len(row.text)
    yield Queries(pa.array(ids, kind), pa.array(block, pa.string()))


def rank_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The ten best of ``docs`` (``doc_id``, ``text``) for each of ``items`` (``item_id``, ``text``).

    Terms are runs of letters, digits and non-ASCII characters, without case in A-Z. A document scores for each term of
    an item that it holds: more for rare terms, for repeated ones and for short documents. Equal scores are in order of
    ``doc_id``, null last. Documents without any of the terms, and items without terms, have no rows.

    A block of items goes to all tasks. Each task keeps its best documents, so few rows are shuffled.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("id"), F.col("text").cast("string").alias("text"))
    item_id = items.schema["item_id"].dataType.simpleString()
    order = F.desc("score"), F.asc("id")
    ranked = []
    for queries in query_blocks(items):
        shared = spark.sparkContext.broadcast(queries)
        counts = texts.select("text").mapInArrow(lambda batches, shared=shared: shared.value.count(batches), "term bigint, many bigint")
        many = np.zeros(len(queries.vocabulary) + 2, np.int64)
        for row in counts.groupBy("term").agg(F.sum("many").alias("many")).collect():
            many[row.term] = row.many
        queries.weigh(many[:-2], *many[-2:].tolist())
        weighed = spark.sparkContext.broadcast(queries)
        best = texts.mapInArrow(lambda batches, shared=weighed: shared.value.best(batches), f"item_id {item_id}, score bigint, id bigint")
        # The best of some tasks first, so that no item's rows of all tasks meet in one.
        best = best.withColumn("tasks", (F.spark_partition_id() / MERGED_TASKS).cast("int"))
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy("item_id", "tasks").orderBy(*order))).where(F.col("rank") <= BEST)
        ranked.append(best.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))).where(F.col("rank") <= BEST))
    found = ranked[0]
    for other in ranked[1:]:
        found = found.unionByName(other)
    return found.select("item_id", "rank", F.when(F.col("id") != LAST_ID, F.col("id")).alias("doc_id"), "score")


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents most like each benchmark item in their words."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
