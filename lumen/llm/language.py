"""Tell the language of texts by sparse logistic regression on character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.llm.text import LOWER, answer_texts, bucket, pieces, sums, utf8
from lumen.session import read_table, ship_package

BITS = 16
ORDERS = (1, 2, 3)
SCALE = 100.0
SAMPLE_ROWS = 6_000
LEAST_ROWS = 20
TASKS = 4
ROUNDS = 3
MIN_SCORE = 0.4
UNDETERMINED = "und"
#: N-grams take some fifty times the memory of their text, so few texts are worked on at once.
PIECE_BYTES = 1 << 18

GUESS = pa.struct([("lang", pa.string()), ("score", pa.float64())])


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


class Grams:
    """Hashed n-grams of the code points of a run of texts, whatever is no letter read as a space."""

    def __init__(self, texts: pa.Array):
        data, offsets = utf8(texts)
        chars = np.frombuffer(LOWER[data].tobytes().decode().encode("utf-32-le"), np.uint32)
        first = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
        letter = _letters()[chars]
        self.has_letter = sums(letter, first) > 0
        chars = np.where(letter, chars, np.uint32(32))
        self.slots, self.bounds = [], []
        code = np.zeros(len(chars), np.uint32)
        for n in ORDERS:
            code = code[: len(chars) - n + 1] * np.uint32(0x01000193) + chars[n - 1 :]
            self.slots.append((code * np.uint32(0x9E3779B1) + np.uint32(n)) >> np.uint32(32 - BITS))
            self.bounds.append((first[:-1], np.maximum(first[:-1], first[1:] - n + 1)))
        self.total = np.maximum(1, sum(high - low for low, high in self.bounds))

    def counts(self, text: int) -> tuple[np.ndarray, np.ndarray]:
        """Different slots of one text and their shares."""
        own = np.concatenate([slots[low[text] : high[text]] for slots, (low, high) in zip(self.slots, self.bounds, strict=True)])
        slots, many = np.unique(own, return_counts=True)
        return slots, many / self.total[text]

    def weigh(self, weights: np.ndarray) -> np.ndarray:
        """Sum of the weights of each text's n-grams, over their number."""
        total = 0.0
        for slots, (low, high) in zip(self.slots, self.bounds, strict=True):
            upto = np.concatenate(([0.0], np.cumsum(weights[slots])))
            total = total + upto[high] - upto[low]
        return total / self.total


class Leader:
    """Follow-the-regularised-leader with an elastic-net penalty, one weight for each language and slot."""

    def __init__(self, n_langs: int, idf: np.ndarray, rate: float = 0.5, l1: float = 0.01, l2: float = 0.01):
        self.idf, self.rate, self.l1, self.l2 = idf, rate, l1, l2
        self.z = np.zeros((n_langs, len(idf) + 1))
        self.n = np.zeros_like(self.z)

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[:, at], self.n[:, at]
        return np.where(np.abs(z) > self.l1, (np.sign(z) * self.l1 - z) / ((1 + np.sqrt(n)) / self.rate + self.l2), 0.0)

    def learn(self, slots: np.ndarray, shares: np.ndarray, lang: int) -> None:
        at = np.append(slots, len(self.idf))
        x = np.append(shares * self.idf[slots] * SCALE, 1.0)
        w = self.weights(at)
        p = _softmax((w @ x)[None])[0]
        p[lang] -= 1
        g = p[:, None] * x
        n = self.n[:, at]
        self.z[:, at] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.rate * w
        self.n[:, at] = n + g * g


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


class LanguageModel:
    """Weights of each language's n-grams and a temperature for its scores."""

    def __init__(self, langs: list[str], weights: np.ndarray, bias: np.ndarray, temperature: float = 1.0):
        self.langs, self.weights, self.bias, self.temperature = langs, weights.astype(np.float32), bias, temperature

    def logits(self, grams: Grams) -> np.ndarray:
        return np.stack([grams.weigh(w) for w in self.weights], 1) + self.bias

    def answer(self, texts: pa.Array) -> pa.Array:
        grams = Grams(texts)
        known = grams.has_letter & (len(self.langs) > 0)
        if not len(texts) or not len(self.langs):
            return pa.StructArray.from_arrays([pa.array([UNDETERMINED] * len(texts), pa.string()), pa.array(np.zeros(len(texts)))], fields=list(GUESS))
        p = _softmax(self.logits(grams) / self.temperature)
        best = p.argmax(1)
        names = np.where(known, np.array(self.langs, object)[best], UNDETERMINED)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.where(known, p[np.arange(len(p)), best], 0.0))], fields=list(GUESS))


def sample_languages(rows: DataFrame, limit: int) -> DataFrame:
    """About ``limit`` of the rows (``doc_id``, ``text``, ``lang``), as evenly over the languages as their numbers allow.

    Rare languages give all their rows before common ones give more. No language gets fewer than about
    ``LEAST_ROWS``, if it has them.
    """
    many = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("many"))
    left, quota = limit, 0.0
    counts = sorted(r.many for r in many.collect())
    for k, n in enumerate(counts):
        quota = left / (len(counts) - k)
        if n > quota:
            break
        left, quota = left - n, n
    share = F.lit(float(max(quota, LEAST_ROWS))) / F.col("many")
    chosen = F.pmod(F.xxhash64("doc_id", "text", F.lit(5)), F.lit(1 << 30)) < share * (1 << 30)
    return rows.join(F.broadcast(many), "lang").where(chosen).drop("many")


def count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts (the first column) have an n-gram in each slot, and behind all slots the number of texts."""
    found = np.zeros((1 << BITS) + 1, np.int64)
    for batch in batches:
        for _, piece in pieces(batch.column(0), PIECE_BYTES):
            grams = Grams(piece)
            for k in range(len(piece)):
                found[grams.counts(k)[0]] += 1
            found[-1] += len(piece)
    slots = np.flatnonzero(found)
    yield pa.record_batch([pa.array(slots), pa.array(found[slots])], ["slot", "many"])


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """How many of ``texts`` (one column) have an n-gram in each slot, and last the number of texts."""
    ship_package(texts.sparkSession)
    total = np.zeros((1 << BITS) + 1)
    found = texts.mapInArrow(count_slots, "slot bigint, many bigint").groupBy("slot").agg(F.sum("many").alias("many")).toArrow()
    total[found.column("slot").to_numpy()] = found.column("many").to_numpy()
    return total


def fit_language_model(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from ``labelled`` (``doc_id``, ``text``, ``lang``).

    Document frequencies come from all rows, weights from a sample of about ``sample_rows`` that has every language.
    Each round, a few tasks go on from the same state over their own rows, and the states' mean begins the next
    round. A fifth of the sample sets the temperature instead. Rows without text or language are left out; with no
    rows at all, every text is undetermined.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    rows = labelled.where("text is not null and lang is not null").select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    draw = lambda seed, many: F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(many)).cast("int")
    sample = sample_languages(rows, sample_rows).withColumns({"task": draw(9, TASKS), "fifth": draw(10, 5)})
    sample = sample.repartition(TASKS, "task").sortWithinPartitions("task", "doc_id", "text").persist()
    try:
        langs = sorted(r.lang for r in sample.select("lang").distinct().collect())
        if not langs:
            return LanguageModel([], np.zeros((0, 1 << BITS)), np.zeros(0))
        number = {lang: k for k, lang in enumerate(langs)}
        training = sample.where("fifth > 0")

        def run(frame: DataFrame, function) -> list[np.ndarray]:
            """What ``function`` gives for each task's grams and languages, added up within the task."""

            def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                found = None
                for batch in batches:
                    for low, texts in pieces(batch.column("text"), PIECE_BYTES):
                        found = function(Grams(texts), [number[x] for x in batch.column("lang").slice(low, len(texts)).to_pylist()], found)
                if found is not None:
                    yield pa.record_batch([pa.array([found.astype(np.float32).tobytes()], pa.binary())], ["found"])

            return [np.frombuffer(r.found, np.float32) for r in frame.select("text", "lang").mapInArrow(task, "found binary").collect()]

        documents = document_frequencies(rows.select("text"))
        leader = Leader(len(langs), np.log((1 + documents[-1]) / (1 + documents[:-1])) + 0.1)

        def learn(grams: Grams, known: list[int], found) -> np.ndarray:
            own = learn.leader
            if found is None:
                own.z, own.n = own.z.copy(), own.n.copy()
            for k, lang in enumerate(known):
                own.learn(*grams.counts(k), lang)
            return np.stack((own.z, own.n))

        learn.leader = leader
        for _ in range(ROUNDS):
            if states := run(training, learn):
                leader.z, leader.n = np.mean(states, 0, np.float64).reshape(2, *leader.z.shape)
        weights = leader.weights()
        model = LanguageModel(langs, weights[:, :-1] * leader.idf * SCALE, weights[:, -1])

        def judge(grams: Grams, known: list[int], found) -> np.ndarray:
            new = np.column_stack((model.logits(grams), known))
            return new if found is None else np.concatenate((found, new))

        if judged := run(sample.where("fifth = 0"), judge):
            table = np.concatenate(judged).reshape(-1, len(langs) + 1)
            logits, own = table[:, :-1], table[:, -1].astype(int)
            loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(own)), own] + 1e-12).mean()
            model.temperature = float(min(np.geomspace(0.05, 20, 121), key=loss))
        return model
    finally:
        sample.unpersist()


def guess_language(model: LanguageModel, spark: SparkSession, text: Column) -> Column:
    """``lang`` and ``score`` (its probability) of ``text``; ``und`` and 0 if the text is null or has no letter."""
    return answer_texts(spark, model, text.cast("string"), "struct<lang: string, score: double>", PIECE_BYTES)


def is_held_out(key: Column) -> Column:
    """The fifth of all documents that the model never learns from."""
    return bucket(key) % 5 == 0


def keep_known_languages(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs`` in one of the languages of its ``lang`` column, told from the text with some certainty."""
    model = fit_language_model(docs.where(~is_held_out(F.col("doc_id"))))
    found = docs.select(F.struct("*").alias("row")).withColumn("guess", guess_language(model, docs.sparkSession, F.col("row")["text"]))
    return found.where((F.col("guess.lang") != UNDETERMINED) & (F.col("guess.score") >= min_score)).select("row.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document by its text alone."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.where(~is_held_out(F.col("doc_id"))))
    found = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), guess_language(model, spark, F.col("text")).alias("guess"))
    return found.select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), F.col("guess.score").alias("score"))
