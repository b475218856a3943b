"""Reject texts by simple rules and by how well an n-gram model of the corpus foretells them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumen.llm.text import LOWER, SPACES, Words, answer_texts, mix, pieces, sums, utf8
from lumen.session import fresh_dir, read_table, ship_package

ORDER = 4
UNIT_BITS = 16
UNITS = 1 << UNIT_BITS
BUFFERED_GRAMS = 1 << 21
FIRST_STEP, LAST_STEP, STEPS = 4, 32, 4
USUAL_WIDTH = 4.0
USUAL_SPREAD = 0.1
PRIOR = 20
GOOD_LOST = 2.0

#: Capitals of A-Z are read as small letters, any digit as 0 and any white space as a space, as is usual before a model
#: of language: names, numbers and layout say little about how well a text is written.
PLAIN = LOWER.copy()
PLAIN[0x30:0x3A] = 0x30
PLAIN[SPACES] = 0x20

SYMBOLS = np.zeros(256, bool)
SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES = pa.struct([(name, pa.int64()) for name in COUNTS] + [("surprise", pa.float64())])


def gram_codes(texts: pa.Array, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all n-grams of characters, each text led in by spaces, and where each text's begin.

    Characters are UTF-16 units, so that four of any alphabet fit into a code. Those outside the basic plane are two.
    """
    data, offsets = utf8(texts)
    data = PLAIN[data]
    units = np.frombuffer(data.tobytes().decode().encode("utf-16-le"), "<u2")
    many = ((data & 0xC0) != 0x80).astype(np.int64) + (data >= 0xF0)
    offsets = np.append(0, np.cumsum(many))[offsets]
    lead = order - 1
    first = offsets + lead * np.arange(len(offsets))
    led = np.full(first[-1], 0x20, np.uint64)
    place = np.arange(len(units)) + np.repeat(first[:-1] + lead - offsets[:-1], np.diff(offsets))
    led[place] = units
    codes = np.zeros(len(led), np.uint64)
    for k in range(order):
        codes[k:] |= led[: len(led) - k] << np.uint64(UNIT_BITS * k)
    return codes[place], offsets


def _last(codes: np.ndarray, n: int) -> np.ndarray:
    """The last ``n`` characters of each code."""
    return codes & np.uint64((1 << (UNIT_BITS * n)) - 1)


class KneserNey:
    """An interpolated n-gram model with modified Kneser-Ney discounts, kept in sorted arrays.

    ``grams[n]`` holds the seen n-grams of length ``n + 1`` in order, ``logs[n]`` their log-probabilities and
    ``backoffs[n]`` what their use as a context leaves to the next shorter one.
    """

    def __init__(self, codes: np.ndarray, counts: np.ndarray, order: int = ORDER):
        order_of = np.argsort(codes)
        grams, counts = [codes[order_of]], [counts[order_of].astype(float)]
        for n in range(order - 1, 0, -1):  # a shorter n-gram counts once for each character seen before it
            shorter, many = np.unique(_last(grams[0], n), return_counts=True)
            grams.insert(0, shorter)
            counts.insert(0, many.astype(float))
        self.grams, self.logs, self.backoffs = grams, [], []
        lower = np.full(len(grams[0]), 1.0 / UNITS)
        for n in range(order):
            c = counts[n]
            discount = _discounts(c)[np.minimum(c, 3).astype(int)]
            context, at = np.unique(grams[n] >> np.uint64(UNIT_BITS), return_inverse=True)
            total = np.bincount(at, c)
            left = np.bincount(at, discount) / total
            if n:
                lower = np.exp(self._lookup(_last(grams[n], n), n - 1))
            self.logs.append(np.log((c - discount) / total[at] + left[at] * lower).astype(np.float32))
            self.backoffs.append((context, np.log(left).astype(np.float32)))

    def _lookup(self, codes: np.ndarray, n: int) -> np.ndarray:
        """Log-probabilities of the last character of each code after the ``n`` characters before it."""
        if n < 0:
            return np.full(len(codes), -np.log(UNITS))
        found, known = _find(self.grams[n], codes)
        result = np.empty(len(codes))
        result[known] = self.logs[n][found[known]]
        rest = codes[~known]
        if len(rest):
            contexts, left = self.backoffs[n]
            at, seen = _find(contexts, rest >> np.uint64(UNIT_BITS))
            result[~known] = np.where(seen, left[at], 0.0) + self._lookup(_last(rest, n), n - 1)
        return result

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Natural log-probability of each n-gram's last character; each different n-gram is looked up once."""
        different, at = np.unique(codes, return_inverse=True)
        return self._lookup(different, len(self.grams) - 1)[at]


def _find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values


def _discounts(counts: np.ndarray) -> np.ndarray:
    """Discounts of n-grams seen once, twice and more often, from the counts of counts."""
    n1, n2, n3, n4 = (max(1.0, float((counts == k).sum())) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.1, 0.1, 0.1], [0, 0.9, 1.8, 2.7])


def fit_gram_model(texts: DataFrame) -> KneserNey | None:
    """Count the n-grams of all texts and fit the model, which grows with the number of different ones."""
    ship_package(texts.sparkSession)

    def added(runs: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        grams, many = (np.concatenate(part) for part in zip(*runs, strict=True))
        grams, at = np.unique(grams, return_inverse=True)
        return pa.record_batch([pa.array(grams.view(np.int64)), pa.array(np.bincount(at, many, len(grams)).astype(np.int64))], ["gram", "many"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, size = [], 0
        for batch in batches:
            for _, piece in pieces(batch.column(0)):
                runs.append(np.unique(gram_codes(piece)[0], return_counts=True))
                size += len(runs[-1][0])
                if size > BUFFERED_GRAMS:
                    yield added(runs)
                    runs, size = [], 0
        if size:
            yield added(runs)

    found = texts.mapInArrow(count, "gram bigint, many bigint").groupBy("gram").agg(F.sum("many").alias("many")).toArrow()
    return KneserNey(found.column("gram").to_numpy().view(np.uint64), found.column("many").to_numpy()) if len(found) else None


class TextMeasures:
    """Counts behind the rules, and the mean surprise of a text's characters under the model."""

    def __init__(self, model: KneserNey | None):
        self.model = model

    def answer(self, texts: pa.Array) -> pa.Array:
        words = Words(texts)
        data, offsets = words.data, words.offsets
        leads = sums(((data & 0xC0) != 0x80) & ~SPACES[data], offsets)
        codes, starts = gram_codes(texts)
        surprise = -sums(self.model.log_probabilities(codes), starts) / np.maximum(1, np.diff(starts)) if self.model else np.zeros(len(texts))
        columns = [words.counts, leads, sums(SYMBOLS[data], offsets), _repeated_lines(words), _repeated_words(words), surprise]
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, MEASURES, strict=True)], fields=list(MEASURES))


def _repeated_lines(words: Words) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    cuts = np.flatnonzero(words.data == 0x0A)
    start = np.sort(np.concatenate((words.offsets[:-1], cuts + 1)))
    end = np.sort(np.concatenate((cuts, words.offsets[1:])))
    full = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[full], end[full]
    text = np.searchsorted(words.offsets, start, "right") - 1
    keys = words.span_keys(start, end) ^ mix(text.astype(np.uint64))
    order = np.argsort(keys)
    again = order[1:][keys[order][1:] == keys[order][:-1]]
    return np.bincount(text[again], minlength=len(words.counts))


def _repeated_words(words: Words, length: int = 3) -> np.ndarray:
    """Words in windows of three that stand twice or more in their text."""
    keys, at = words.windows(length)
    keys = keys ^ mix(words.text_of[at].astype(np.uint64))
    ordered = np.sort(keys)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    covered = np.zeros(len(words), bool)
    if len(repeated):
        hit = at[_find(repeated, keys)[1]]
        for k in range(length):
            covered[hit + k] = True
    return sums(covered, words.first)


def fails_rules(measures: Column) -> Column:
    """Too short, or more than half of it repeats itself."""
    return (measures["n_words"] < 50) | (100 * measures["n_repeat_words"] > 50 * measures["n_words"])


LANGUAGE = ["_lang", "_none"]


def usual_bands(passing: DataFrame, labels: DataFrame | None = None, label: str = "quality") -> DataFrame:
    """The ``lowest`` and ``highest`` usual surprise in each language (``_lang``, ``_none``).

    Both lie some spreads from the language's median. The spread is the median distance from it, where repeated texts
    count once. It is mixed with the spread in all languages, which weighs as much as ``PRIOR`` texts, so that a
    language with few texts has a band too. That one is mixed with ``USUAL_SPREAD`` in the same way, for small tables. See :func:`_widths` for how many spreads each limit lies away.
    """
    half = lambda x: F.percentile_approx(x, F.lit(0.5), F.lit(10_000))
    texts = passing.select(*LANGUAGE, "m.n_words", F.round("m.surprise", 9).alias("surprise")).distinct()
    middle = texts.groupBy(LANGUAGE).agg(half("surprise").alias("middle"))
    away = texts.join(F.broadcast(middle), LANGUAGE).withColumn("away", F.abs(F.col("surprise") - F.col("middle")))
    own = away.groupBy(LANGUAGE).agg(F.first("middle").alias("middle"), half("away").alias("own"), F.count(F.lit(1)).alias("n"))
    spread = ((F.col("n") * F.col("own") + PRIOR * F.col("all")) / (F.col("n") + PRIOR)).alias("spread")
    overall = away.agg(F.coalesce((F.count(F.lit(1)) * half("away") + PRIOR * USUAL_SPREAD) / (F.count(F.lit(1)) + PRIOR), F.lit(USUAL_SPREAD)).alias("all"))
    bands = own.join(F.broadcast(overall), F.lit(True)).select(*LANGUAGE, "middle", spread)
    below = above = F.lit(USUAL_WIDTH)
    if labels is not None:
        known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("good")).distinct()
        bands = bands.join(_widths(passing.join(known, "doc_id"), bands), LANGUAGE, "left")
        below, above = F.coalesce("below", below), F.coalesce("above", above)
    return bands.select(*LANGUAGE, (F.col("middle") - below * F.col("spread")).alias("lowest"), (F.col("middle") + above * F.col("spread")).alias("highest"))


def _widths(judged: DataFrame, bands: DataFrame) -> DataFrame:
    """How many spreads each language's band reaches ``below`` and ``above`` its middle; null without labels.

    On each side, the share of bad texts outside, less ``GOOD_LOST`` times that of good ones, is largest. A language's
    shares are mixed with those in all languages, which weigh as much as ``PRIOR`` texts of either kind.
    """
    off = F.col("m.surprise") - F.col("middle")
    passed = F.least(F.ceil(F.try_divide(F.abs(off) * STEPS, "spread")), F.lit(LAST_STEP + 1)).alias("passed")
    bad, good = (F.sum((F.col("good") == k).cast("bigint")) for k in (0, 1))
    placed = judged.join(F.broadcast(bands), LANGUAGE).groupBy(*LANGUAGE, (off > 0).alias("up"), passed).agg(bad.alias("bad"), good.alias("good"))
    total = placed.groupBy(LANGUAGE).agg(F.sum("bad").alias("n_bad"), F.sum("good").alias("n_good"))
    outside = placed.where(F.col("passed") > FIRST_STEP).withColumn("step", F.explode(F.sequence(F.lit(FIRST_STEP), F.col("passed").cast("int") - 1)))
    outside = outside.groupBy(*LANGUAGE, "up", "step").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    steps = F.explode(F.sequence(F.lit(FIRST_STEP), F.lit(LAST_STEP))).alias("step")
    grid = bands.select(*LANGUAGE, steps).withColumn("up", F.explode(F.array(F.lit(False), F.lit(True))))
    rows = grid.join(total, LANGUAGE, "left").join(outside, [*LANGUAGE, "up", "step"], "left").fillna(0, ["n_bad", "n_good", "bad", "good"])
    everywhere = Window.partitionBy("up", "step")

    def share(kind: str) -> Column:
        pooled = F.try_divide(F.sum(kind).over(everywhere), F.sum(f"n_{kind}").over(everywhere))
        return (F.col(kind) + PRIOR * pooled) / (F.col(f"n_{kind}") + PRIOR)

    gains = rows.select(*LANGUAGE, "up", "step", (share("bad") - GOOD_LOST * share("good")).alias("gain")).where("gain is not null")
    best = lambda up: (F.max(F.when(F.col("up") == up, F.struct("gain", "step")))["step"] / STEPS)
    return gains.groupBy(LANGUAGE).agg(best(False).alias("below"), best(True).alias("above"))


def judge_texts(docs: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Judge all ``docs`` (``doc_id``, ``text``, ``lang``): the counts, ``base_failed``, ``surprise`` and ``kept``.

    The model learns from all texts. In each language, the texts that pass the rules give limits of usual
    surprise, the logarithm of perplexity (see :func:`usual_bands`, which also takes the ``labels``). What lies
    outside isn't kept. A null language is one of its own. A null text has no words and fails.

    The measures of each document are written to the shared folder, as they are needed for the bands and again
    for the verdicts.
    """
    spark = docs.sparkSession
    model = fit_gram_model(docs.select(F.col("text").cast("string")))
    path = fresh_dir(spark, "text-measures")
    returns = "struct<" + ", ".join(f"{name}: bigint" for name in COUNTS) + ", surprise: double>"
    measured = answer_texts(spark, TextMeasures(model), F.col("text").cast("string"), returns)
    docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("_lang"), F.col("lang").isNull().alias("_none"), measured.alias("m")).write.parquet(path)
    rows = spark.read.parquet(path).withColumn("base_failed", fails_rules(F.col("m")))
    bands = usual_bands(rows.where("not base_failed"), labels)
    usual = F.col("m.surprise").between(F.col("lowest"), F.col("highest"))
    return rows.join(F.broadcast(bands), LANGUAGE, "left").select("doc_id", "m.*", "base_failed", (~F.col("base_failed") & F.coalesce(usual, F.lit(False))).alias("kept"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on each document, with the counts that led to it."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    return judge_texts(docs, labels).select("doc_id", *COUNTS, "base_failed", "kept", "surprise")
