"""Find phrases whose words keep together, by mining shards of the corpus for frequent phrases."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumen.llm.text import Words, mix, pieces, saved, sequence_keys, utf8
from lumen.session import read_table, ship_package

SUPPORT = 30
LONGEST = 4
BEST = 2000
SHARDS = 4

BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
GAPS = BREAKS.copy()
GAPS[[0x20, 0x09]] = True

FILTER_BITS = 1 << 27
PIECE_BYTES = 1 << 19
BUFFERED_KEYS = 1 << 20
FEWEST_BITS = 10
BUCKET_KEYS = 1 << 20
COUNTS = "bucket bigint, keys binary, many binary, seen binary"
WORDS = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("key", pa.int64()), ("many", pa.int64())])


class Phrases:
    """All runs of words in a run of texts that no punctuation or line end breaks.

    ``lang`` tells the texts' languages apart by a number; phrases of different languages have different keys.
    ``name`` is a number for each text.
    """

    def __init__(self, texts: pa.Array, lang: np.ndarray, name: np.ndarray):
        self.words = words = Words(texts, GAPS, lower=True)
        broken = np.zeros(len(words.data) + 1, np.int32)
        np.cumsum(BREAKS[words.data], out=broken[1:])
        apart = (broken[words.start[1:]] > broken[words.end[:-1]]) | (np.diff(words.text_of) > 0)
        self.part = np.cumsum(np.concatenate(([False], apart))) if len(words) else np.zeros(0, np.int64)
        self.lang, self.name = lang[words.text_of], name[words.text_of]

    def keys(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys of all phrases of ``length`` words, and the word that each begins with."""
        keys = sequence_keys(self.words.keys, length)
        at = np.flatnonzero(self.part[: len(keys)] == self.part[len(self.part) - len(keys) :])
        return mix(keys[at] ^ self.lang[at]), at


class KeyFilter:
    """A Bloom filter of fixed size: it holds every key that was put in, and a few others."""

    def __init__(self, keys: DataFrame):
        places = keys.select(F.explode(F.array(F.col("key"), F.shiftright("key", 32))).alias("bit")).select(F.col("bit").bitwiseAND(F.lit(FILTER_BITS - 1)).alias("bit"))
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit").bitwiseAND(F.lit(63)).cast("int"))
        table = places.groupBy(F.shiftright("bit", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
        self.bits = np.zeros(FILTER_BITS >> 6, np.int64)
        self.bits[table.column("at").to_numpy()] = table.column("bits").to_numpy()

    def holds(self, keys: np.ndarray) -> np.ndarray:
        held = np.ones(len(keys), bool)
        for shift in (0, 32):
            bit = (keys.view(np.int64) >> shift) & (FILTER_BITS - 1)
            held &= ((self.bits[bit >> 6] >> (bit & 63)) & 1).astype(bool)
        return held


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Phrases]]:
    for batch in batches:
        for low, texts in pieces(batch.column("text"), PIECE_BYTES):
            own = batch.slice(low, len(texts))
            yield own, Phrases(texts, own.column("lang_key").to_numpy().view(np.uint64), own.column("name").to_numpy().astype("<u4"))


def _in_text(keys: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Keys of phrases as they stand in the texts with these names."""
    names = names.astype(np.uint64)
    return keys ^ names ^ (names << np.uint64(32))


def _counted(runs: Iterator[tuple[np.ndarray, np.ndarray]], bits: int) -> Iterator[pa.RecordBatch]:
    """How often each key occurs, added up over many runs of keys, and the name of one text where it was ``seen``.

    A run has the keys and their texts' names. Keys that agree in their first ``bits`` form a row.
    """
    waiting, size = [], 0

    def packed() -> pa.RecordBatch:
        keys, names = map(np.concatenate, zip(*waiting, strict=True))
        waiting.clear()
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))[: len(keys)])
        many = np.diff(first, append=len(keys)).astype("<u4")
        keys, seen = keys[first], names[order[first]]
        bucket = (keys >> np.uint64(64 - bits)).astype(np.int64)
        start = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1]))[: len(keys)])
        ends = np.append(start, len(keys))
        binary = lambda values: pa.BinaryArray.from_buffers(pa.binary(), len(start), [None, pa.py_buffer((ends * values.itemsize).astype(np.int32)), pa.py_buffer(values)])
        return pa.record_batch([pa.array(bucket[start]), binary(keys), binary(many), binary(seen)], ["bucket", "keys", "many", "seen"])

    for keys, names in runs:
        waiting.append((keys, names))
        size += len(keys)
        if size > BUFFERED_KEYS:
            yield packed()
            size = 0
    if size:
        yield packed()


def _frequent(bucket: pa.Table, support: int) -> pa.Table:
    """The keys of a bucket that reach their part of ``support`` in a shard, and all of it over all shards."""
    keys, many, seen = (utf8(bucket.column(name).combine_chunks())[0].view(kind) for name, kind in (("keys", np.uint64), ("many", "<u4"), ("seen", "<u4")))
    shard = np.repeat(bucket.column("shard").to_numpy(), [len(k.as_buffer()) // 8 for k in bucket.column("keys")])
    found = []
    for own in (np.flatnonzero(shard == s) for s in np.unique(shard)):
        own = own[np.argsort(keys[own])]
        first = np.flatnonzero(np.concatenate(([True], np.diff(keys[own]) > 0)))
        found.append(keys[own[first]][np.add.reduceat(many[own].astype(np.int64), first) * SHARDS >= support])
    candidates = np.unique(np.concatenate(found))
    total, name = np.zeros(len(candidates), np.int64), np.zeros(len(candidates), np.int64)
    if len(candidates):
        at = np.minimum(np.searchsorted(candidates, keys), len(candidates) - 1)
        own = candidates[at] == keys
        np.add.at(total, at[own], many[own].astype(np.int64))
        name[at[own]] = seen[own]
    often = total >= support
    return pa.table({"key": candidates[often].view(np.int64), "many": total[often], "name": name[often]})


def short_phrases(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Counts of all words and pairs."""

    def runs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _, phrases in _phrases(batches):
            for length in (1, 2):
                keys, at = phrases.keys(length)
                yield keys, phrases.name[at]

    return _counted(runs(), bits)


def long_phrases(batches: Iterator[pa.RecordBatch], pairs: KeyFilter, bits: int) -> Iterator[pa.RecordBatch]:
    """Counts of all longer phrases that consist of frequent ``pairs``."""

    def runs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _, phrases in _phrases(batches):
            keys, at = phrases.keys(2)
            frequent = np.zeros(len(phrases.words) + LONGEST, np.int64)
            frequent[at] = pairs.holds(keys)
            for length in range(3, LONGEST + 1):
                keys, at = phrases.keys(length)
                use = sum(frequent[at + k] for k in range(length - 1)) == length - 1
                yield keys[use], phrases.name[at[use]]

    return _counted(runs(), bits)


def phrase_words(batches: Iterator[pa.RecordBatch], wanted: KeyFilter) -> Iterator[pa.RecordBatch]:
    """The words of each phrase that is ``wanted`` from its text, and the number of all words under an empty phrase."""
    total: dict[str, int] = {}
    for batch, phrases in _phrases(batches):
        words, langs = phrases.words, batch.column("lang").to_pylist()
        data = words.data.tobytes()
        for lang, many in zip(langs, words.counts.tolist(), strict=True):
            total[lang] = total.get(lang, 0) + many
        rows = []
        for length in range(1, LONGEST + 1):
            keys, at = phrases.keys(length)
            use = wanted.holds(_in_text(keys, phrases.name[at]))
            keys, first = np.unique(keys[use], return_index=True)
            for key, word in zip(keys.view(np.int64).tolist(), at[use][first].tolist(), strict=True):
                parts = (data[words.start[k] : words.end[k]] for k in range(word, word + length))
                rows.append((langs[int(words.text_of[word])], b" ".join(parts).decode(), key, None))
        if rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), WORDS.types, strict=True)], schema=WORDS)
    yield pa.RecordBatch.from_pylist([{"lang": lang, "phrase": "", "many": many} for lang, many in total.items()], WORDS)


def frequent_keys(counts: DataFrame, support: int) -> DataFrame:
    """Keys with ``support``: ``key``, ``many`` and the ``name`` of one text that has the phrase.

    They are found among those that reach their part of the support in one of ``SHARDS`` groups of tasks. What occurs
    ``support`` times in all does so in at least one shard. A bucket holds the counts of all shards, so its candidates
    are counted over the whole corpus there.
    """
    sharded = counts.withColumn("shard", F.pmod(F.spark_partition_id(), F.lit(SHARDS)))
    return sharded.groupBy("bucket").applyInArrow(lambda bucket: _frequent(bucket, support), "key bigint, many bigint, name bigint")


def frequent_phrases(docs: DataFrame, support: int = SUPPORT) -> DataFrame:
    """``lang``, ``phrase`` and ``many``, its occurrences, for all phrases of up to four words with ``support``.

    The row with an empty phrase holds the number of all words in the language. Shards of the corpus are mined for
    phrases that reach their part of the support: words and pairs first, then what consists of frequent pairs. What is
    frequent in one shard is a candidate, and all candidates are counted over all texts. Phrases are counted by 64-bit
    keys. Each key comes with the name of one text that has the phrase, and only that text gives the words, however
    many others have them too. A ``doc_id``, if there is one, tells copies of a text apart.
    """
    spark = docs.sparkSession
    ship_package(spark)
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    name = F.xxhash64(*(c for c in ("doc_id", "text") if c in docs.columns)).bitwiseAND(F.lit((1 << 32) - 1))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_key"), name.alias("name"), F.col("text").cast("string").alias("text"))
    share = spark.sparkContext.broadcast
    # Texts have about one word or pair for every four bytes; buckets keep their size as the texts grow.
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(FEWEST_BITS, (size // 4 // BUCKET_KEYS).bit_length())
    short = saved(frequent_keys(texts.mapInArrow(lambda batches: short_phrases(batches, bits), COUNTS), support), "short-phrases")
    pairs = share(KeyFilter(short))
    long = saved(frequent_keys(texts.mapInArrow(lambda batches: long_phrases(batches, pairs.value, bits), COUNTS), support), "long-phrases")
    counts = short.union(long)
    wanted = share(KeyFilter(counts.select(F.col("key").bitwiseXOR(F.col("name")).bitwiseXOR(F.shiftleft("name", 32)).alias("key"))))
    words = saved(texts.mapInArrow(lambda batches: phrase_words(batches, wanted.value), "lang string, phrase string, key bigint, many bigint"), "words")
    total = words.where("phrase = ''").groupBy("lang", "phrase").agg(F.sum("many").alias("many"))
    return words.where("phrase != ''").select("lang", "phrase", "key").distinct().join(counts.select("key", "many"), "key").select("lang", "phrase", "many").union(total)


def _joined(words: Column, start: int, length: int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, support: int = SUPPORT, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of two to four words in each language of ``docs`` (``lang``, ``text``).

    Words are cut at spaces and tabs, without case in A-Z; phrases don't go past punctuation or line ends. A phrase is
    as good as its weakest cut in two: twice its occurrences ``a`` over those of both parts, ``l`` and ``r``, in
    millionths. Phrases that mostly (80 percent) occur inside one longer phrase are left out. A null ``lang`` is
    ``und``; a null text is empty.
    """
    counts = saved(frequent_phrases(docs, support), "phrases")
    words = F.split("phrase", " ")
    phrases = counts.where("phrase != ''").select("lang", "phrase", F.col("many").alias("a"), F.size(words).alias("size"), words.alias("words"))
    longer = phrases.where("size > 1")
    cuts = F.array(*(F.when(F.col("size") > k, F.struct(F.lit(k).alias("k"), _joined(F.col("words"), 1, k).alias("first"), F.array_join(F.expr(f"slice(words, {k + 1}, {LONGEST})"), " ").alias("rest"))) for k in range(1, LONGEST)))
    parted = longer.select("lang", "phrase", "a", F.explode(F.filter(cuts, F.isnotnull)).alias("cut")).select("lang", "phrase", "a", "cut.*")
    part = lambda side, name: phrases.select("lang", F.col("phrase").alias(side), F.col("a").alias(name))
    scored = parted.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    score = F.expr("cast(2000000 as decimal(20, 0)) * a div (l + r)")
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inside = F.array(*(F.when(F.col("size") >= start + length - 1, _joined(F.col("words"), start, length)) for length in range(2, LONGEST) for start in range(1, LONGEST - length + 2)))
    inner = longer.select("lang", "a", "phrase", F.explode(F.filter(inside, F.isnotnull)).alias("inner")).where("inner != phrase")
    around = inner.groupBy("lang", F.col("inner").alias("phrase")).agg(F.max("a").alias("around"))
    kept = weakest.join(around, ["lang", "phrase"], "left").where("around is null or 5 * around < 4 * a")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    ranked = kept.withColumn("rank", rank.cast("long")).where(F.col("rank") <= best)
    total = counts.where("phrase = ''").select("lang", F.col("many").alias("n"))
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of the documents in each language."""
    return collocations(read_table(spark, data_dir, "documents"))
