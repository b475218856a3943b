"""Score texts by a hidden Markov language model of the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.llm.markov import HiddenMarkov
from lumen.llm.text import Words, answer_texts, bucket, pieces, saved, sums
from lumen.session import read_table, ship_package

STATES = 6
ROUNDS = 6
OWN_CLASS = 4_000
FREQUENT = 1 << 18
PIECE_BYTES = 6 << 20

END_KEY = np.uint64(0x2545F4914F6CDD1D)
LENGTHS = np.array([3, 6, 9])
MARKS = np.zeros(256, np.int64)
MARKS[[ord(c) for c in ",;:"]] = 1
MARKS[[ord(c) for c in ".!?"]] = 2
SHAPES = (len(LENGTHS) + 1) * 3 + 1

PART = "struct<n_tokens: bigint, n_known: bigint, base: double, rest: double, keys: array<bigint>>"
PART_ARROW = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()), ("rest", pa.float64()), ("keys", pa.list_(pa.int64()))])


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys and shapes of all tokens, and where each text's begin. An end token follows the words of every text.

    A word's shape is its length class and the mark that it ends in.
    """
    words = Words(texts, lower=True)
    shapes = np.searchsorted(LENGTHS, words.end - words.start) * 3 + MARKS[words.data[words.end - 1]] if len(words) else np.zeros(0, np.int64)
    ends = words.first[1:]
    return np.insert(words.keys, ends, END_KEY), np.insert(shapes, ends, SHAPES - 1), words.first + np.arange(len(words.first))


def count_tokens(texts: DataFrame) -> DataFrame:
    """How often each token stands in ``texts`` (one column): ``key``, ``shape`` and ``many``. Tasks add up their own first."""
    ship_package(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, piece in pieces(batch.column(0), PIECE_BYTES):
                keys, shapes, _ = tokens(piece)
                found.append((*np.unique(keys, return_index=True, return_counts=True), shapes))
            if found:
                keys = np.concatenate([f[0] for f in found])
                unique, at, back = np.unique(keys, return_index=True, return_inverse=True)
                many = np.bincount(back, np.concatenate([f[2] for f in found])).astype(np.int64)
                shape = np.concatenate([f[3][f[1]] for f in found])[at]
                yield pa.record_batch([pa.array(unique.view(np.int64)), pa.array(shape), pa.array(many)], ["key", "shape", "many"])

    return texts.mapInArrow(count, "key bigint, shape bigint, many bigint").groupBy("key").agg(F.min("shape").alias("shape"), F.sum("many").alias("many"))


class Classes:
    """Deals tokens to classes: the commonest have one each, the others share one for each shape.

    ``log_share`` is the base probability of each class, in decimal logarithms. All but the shared classes hold one
    token; a shared one also holds a token that was never seen.
    """

    def __init__(self, keys: np.ndarray, many: np.ndarray, total: float, shape_mass: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.many, self.total = keys[order], many[order], total
        own = min(OWN_CLASS, len(keys))
        classes = np.where(np.arange(len(keys)) < own, np.arange(len(keys)) + SHAPES, -1)
        self.classes = classes[order]
        mass = np.concatenate((shape_mass, many[:own] + 0.5))
        self.log_share = np.log10(mass / total)

    def __len__(self) -> int:
        return len(self.log_share)

    def of(self, keys: np.ndarray, shapes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class of each token, and how often it was seen, if it is a frequent one (else -1)."""
        if not len(self.keys):
            return shapes, np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        frequent = self.keys[at] == keys
        return np.where(frequent & (self.classes[at] >= 0), self.classes[at], shapes), np.where(frequent, self.many[at], -1)


class TextScorer:
    """Scores the part of a text that needs no rare token's count, and lists the rare tokens."""

    def __init__(self, classes: Classes, model: HiddenMarkov):
        self.classes, self.model = classes, model

    def answer(self, texts: pa.Array) -> pa.Array:
        keys, shapes, first = tokens(texts)
        classes, many = self.classes.of(keys, shapes)
        common = many >= 0
        base = sums(np.where(common, np.log10((np.maximum(many, 0) + 0.5) / self.classes.total), 0.0), first)
        rest = self.model.log_likelihoods(classes, first) / np.log(10) - sums(self.classes.log_share[classes], first)
        rare = np.flatnonzero(~common)
        lists = lambda values: pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, first), pa.int32()), pa.array(values))
        columns = [pa.array(np.diff(first)), pa.array(sums(common, first)), pa.array(base), pa.array(rest), lists(keys[rare].view(np.int64))]
        return pa.StructArray.from_arrays(columns, fields=list(PART_ARROW))


def fit_states(texts: DataFrame, classes: Classes, states: int = STATES, rounds: int = ROUNDS) -> HiddenMarkov:
    """Train on all ``texts`` (one column). Each round, tasks send their expected counts, whose sum gives the next model."""
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast(classes)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, piece in pieces(batch.column(0), PIECE_BYTES):
                keys, shapes, first = tokens(piece)
                found = shared.value.of(keys, shapes)[0].astype(np.uint16)
                yield pa.record_batch([pa.array([found.tobytes()], pa.binary()), pa.array([first.astype(np.int64).tobytes()], pa.binary())], ["classes", "first"])

    sequences = saved(texts.mapInArrow(classify, "classes binary, first binary"), "token-classes")
    model = HiddenMarkov.drawn(10**classes.log_share, states)
    for _ in range(rounds):

        def expect(batches: Iterator[pa.RecordBatch], model=model) -> Iterator[pa.RecordBatch]:
            total = 0.0
            for batch in batches:
                for symbols, first in zip(batch.column("classes"), batch.column("first"), strict=True):
                    total = total + model.expect(np.frombuffer(symbols.as_buffer(), np.uint16), np.frombuffer(first.as_buffer(), np.int64))
            if isinstance(total, np.ndarray):
                yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["counts"])

        if not (found := sequences.mapInArrow(expect, "counts binary").collect()):
            break
        model = HiddenMarkov.counted(np.sum([np.frombuffer(r.counts) for r in found], 0), states)
    return model


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Log-probabilities of all ``docs`` (``doc_id``, ``text``) under a model of those that ``training`` marks.

    Tokens are words without case in A-Z, and an end. ``base_score`` sums the decimal logarithms of their smoothed
    frequencies. ``score`` is that of the hidden Markov model: states emit classes of tokens, and a class emits its
    tokens by their smoothed frequencies. With one state, both would be equal. ``n_known`` tokens were seen in
    training; ``train_tokens`` is their number there.

    Counts of all tokens stay in a table. The ``FREQUENT`` commonest go to every task; each text's other tokens are
    joined to the table. A null text is empty and has the end alone. Without training texts, every token is unknown.
    """
    spark = docs.sparkSession
    text = F.col("text").cast("string")
    learned = docs.where(training).select(text.alias("text"))
    counts = saved(count_tokens(learned), "token-counts")
    n, v = counts.agg(F.coalesce(F.sum("many"), F.lit(0)), F.count(F.lit(1))).first()
    total = n + 0.5 * (v + 1)
    top = counts.orderBy(F.desc("many"), "key").limit(FREQUENT).toArrow()
    keys, many, shapes = (top.column(c).to_numpy() for c in ("key", "many", "shape"))
    mass = np.full(SHAPES, 0.5)
    for r in counts.groupBy("shape").agg(F.sum(F.col("many") + 0.5).alias("mass")).collect():
        mass[r["shape"]] += float(r["mass"])
    np.subtract.at(mass, shapes[:OWN_CLASS], many[:OWN_CLASS] + 0.5)
    classes = Classes(keys.view(np.uint64), many, total, np.maximum(mass, 0.5))
    scorer = TextScorer(classes, fit_states(learned, classes))

    part = docs.select("doc_id", training.alias("trained"), answer_texts(spark, scorer, text, PART, PIECE_BYTES).alias("p"))
    parts = saved(part.select("doc_id", "trained", "p.*", F.monotonically_increasing_id().alias("row")), "text-scores")
    rare = parts.select("row", F.explode("keys").alias("key")).join(counts.select("key", "many"), "key", "left")
    unseen = F.log10((F.coalesce("many", F.lit(0)) + 0.5) / F.lit(total))
    added = rare.groupBy("row").agg(F.sum(unseen).alias("more"), F.count("many").alias("known"))
    base = F.col("base") + F.coalesce("more", F.lit(0.0))
    return parts.drop("keys").join(added, "row", "left").select(
        "doc_id",
        (~F.col("trained")).alias("held_out"),
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (base + F.col("rest")).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of each document; a fifth of them is held out from training."""
    return score_texts(read_table(spark, data_dir, "documents"), bucket(F.col("doc_id")) % 5 != 1)
