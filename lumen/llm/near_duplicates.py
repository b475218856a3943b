"""Find near-duplicate documents by the registers of set sketches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.llm.components import connected_components
from lumen.llm.text import Words, mix, pieces, saved, sequence_keys, sums, utf8
from lumen.session import read_table, ship_package

SHINGLE = 5
REGISTERS = 120
MISSED = 1e-6
BASE = 1.001
RATE = 20.0
DOUBT = 12.5
GUIDED_TURNS = 3
BLOCK = 256
PIECE_BYTES = 1 << 18

_random = np.random.default_rng(7)
_FLIP = _random.integers(0, 1 << 32, REGISTERS, dtype=np.uint32)
_TURN = _random.integers(0, 1 << 31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

SKETCH = "doc_id bigint, row_key bigint, n_shingles bigint, set_key binary, registers binary"


def shingle_sets(texts: pa.Array, shingle: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each text's shingles, with repeats, and where each text's begin. A shorter text is one shingle."""
    words = Words(texts, lower=True)
    counts = words.counts
    many = np.where(counts >= shingle, counts - shingle + 1, np.minimum(counts, 1))
    first = np.concatenate(([0], np.cumsum(many)))
    keys = np.empty(first[-1], np.uint64)
    full = np.repeat(counts >= shingle, many)
    keys[full] = words.windows(shingle)[0]
    short = np.flatnonzero((counts > 0) & (counts < shingle))
    keys[first[short]] = [sequence_keys(words.keys[words.first[k] : words.first[k + 1]], counts[k])[0] ^ np.uint64(counts[k]) for k in short]
    return keys, first


def registers(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A set sketch for each run of keys: exponentially spaced minima, cut to two bytes.

    Each register takes the least of exponential draws, one for each element, and keeps its place on a
    logarithmic scale. The scale is so fine that registers of unrelated sets are hardly ever equal: on a coarse one
    such sets meet in buckets by chance, and the more of them the larger the corpus. The registers of a union are the
    larger ones of its parts. Runs may not be empty.
    """
    short = (keys >> np.uint64(32)).astype(np.uint32)
    least = np.stack([np.minimum.reduceat((short ^ f) * t, first[:-1]) for f, t in zip(_FLIP, _TURN, strict=True)], 1)
    drawn = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(drawn) / np.log(BASE)), 0, 65535).astype("<u2")


def _registers_of(column: pa.Array) -> np.ndarray:
    return utf8(column)[0].view("<u2").reshape(-1, REGISTERS)


def may_reach(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether pairs of sketches leave it possible that the sets are so similar.

    How many registers are larger on either side, or equal, has a known likelihood for each similarity and the
    two set sizes. A pair is ruled out if ``percent`` is far less likely than the best lower similarity.
    """
    up, down = (a > b).sum(1), (a < b).sum(1)
    u, v = n_a / (n_a + n_b), n_b / (n_a + n_b)

    def likelihood(similar: np.ndarray) -> np.ndarray:
        above = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)
        p, q = above(u[:, None] - v[:, None] * similar), above(v[:, None] - u[:, None] * similar)
        return up[:, None] * np.log(p) + down[:, None] * np.log(q) + (REGISTERS - up - down)[:, None] * np.log(np.maximum(1 - p - q, 1e-9))

    lower = likelihood(np.arange(0, percent, 2) / 100)
    upper = likelihood(np.arange(percent, 101, 1) / 100)
    return upper.max(1) > lower.max(1) - DOUBT


def sketch_documents(docs: DataFrame) -> DataFrame:
    """The sketch of each document: its set's size, a key of the set itself and the registers.

    ``row_key`` is made of the document's id and text. Texts without words have size 0 and no key.
    """
    ship_package(docs.sparkSession)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, texts in pieces(batch.column("text"), PIECE_BYTES):
                keys, first = shingle_sets(texts)
                size, names = np.zeros(len(texts), np.int64), [None] * len(texts)
                for k in np.flatnonzero(np.diff(first)):
                    own = np.unique(keys[first[k] : first[k + 1]])
                    size[k], names[k] = len(own), np.array([own.sum(), mix(own).sum()], np.uint64).tobytes()
                sketches = [None] * len(texts)
                if full := np.flatnonzero(size).tolist():
                    for k, row in zip(full, registers(keys, np.append(first[:-1][full], first[-1])), strict=True):
                        sketches[k] = row.tobytes()
                own = batch.slice(low, len(texts))
                yield pa.record_batch([own.column("doc_id"), own.column("row_key"), pa.array(size), pa.array(names, pa.binary()), pa.array(sketches, pa.binary())], ["doc_id", "row_key", "n_shingles", "set_key", "registers"])

    return _keyed(docs).mapInArrow(sketch, SKETCH)


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.col("text").cast("string").alias("text")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("row_key"), text)


def _shingle_table(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Whole shingle sets, sorted, of the documents in ``wanted`` (``row_key``, ``set_key``)."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, texts in pieces(batch.column("text"), PIECE_BYTES):
                keys, first = shingle_sets(texts)
                sets = [np.unique(keys[a:b]).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.record_batch([batch.column("set_key").slice(low, len(texts)), pa.array(sets, pa.binary())], ["set_key", "shingles"])

    rows = _keyed(docs).select("row_key", "text").join(wanted, "row_key").select("set_key", "text")
    return rows.mapInArrow(collect, "set_key binary, shingles binary").dropDuplicates(["set_key"])


def band_rows(percent: int) -> int:
    """Registers that make a bucket together: as many as let two sets at ``percent`` miss each other in all buckets
    at most ``MISSED`` of the time."""
    missed = lambda rows: (1 - (percent / 100) ** rows) ** (REGISTERS // rows)
    return max((rows for rows in range(1, REGISTERS + 1) if REGISTERS % rows == 0 and missed(rows) <= MISSED), default=1)


def fewest_equal(percent: int) -> int:
    """Equal registers that two sketches have at least, unless ``percent`` is ruled out with twice the usual margin."""
    equal = np.arange(REGISTERS * percent // 100 + 1)
    seen = np.clip(equal / REGISTERS, 1e-9, 1 - 1e-9)
    surprise = equal * np.log(seen * 100 / percent) + (REGISTERS - equal) * np.log((1 - seen) / max(1 - percent / 100, 1e-9))
    return int(np.argmax(surprise <= 2 * DOUBT))


def _possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of sets that may be similar by their sketches."""

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (_registers_of(batch.column(c)) for c in ("ra", "rb"))
                n_a, n_b = (batch.column(c).to_numpy().astype(float) for c in ("na", "nb"))
                yield batch.select(["a", "b"]).filter(pa.array(may_reach(a, b, n_a, n_b, percent)))

    of = lambda side: sets.select(F.col("set_key").alias(side), F.col("registers").alias(f"r{side}"), F.col("n_shingles").alias(f"n{side}"))
    sized = pairs.join(of("a"), "a").join(of("b"), "b").where(100 * F.least("na", "nb") >= percent * F.greatest("na", "nb"))
    return sized.mapInArrow(possible, "a binary, b binary")


def _possible_in_buckets(outside: DataFrame, named: DataFrame, sets: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of a set in ``outside`` and one of another root in its bucket that may be similar.

    Both sides travel in blocks of about ``BLOCK`` sets, and any task may compare two blocks. So a large bucket
    is spread over the cluster, and only pairs that the sketches leave possible become rows, each from the first
    bucket that both sets are in.

    Edited copies of one text have shingles that no other set has. Two sets can't have these in common, which
    sorts out most pairs of a large family. Many others lie so close below the limit that sketches can't tell; these
    are ruled out by short marks of all shingles, so that hardly any pair is left but the links.
    """
    least, rows_each = fewest_equal(percent), band_rows(percent)
    named = named.join(outside.select("bucket").distinct(), "bucket", "left_semi")
    common = saved(_shared_shingles(named.select("set_key").distinct(), shingles), "common")
    sets = sets.select("set_key", "n_shingles", "registers").join(common, "set_key")

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        parts = rows.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
        one = F.struct("set_key", F.xxhash64("root").alias("root"), F.col("n_shingles").cast("double").alias("n"), "common", "marks", "registers")
        part = F.pmod(F.xxhash64("set_key"), F.col("parts")).alias("part")
        return rows.join(sets, "set_key").join(parts, "bucket").groupBy("bucket", part).agg(F.first("band").alias("band"), F.collect_list(one).alias(name)).drop("part")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for band, x, y in zip(*batch.columns, strict=True):
                (key_a, root_a, n_a, c_a, marks_a, a), (key_b, root_b, n_b, c_b, marks_b, b) = x.values.flatten(), y.values.flatten()
                a, b = (_registers_of(r) for r in (a, b))
                root_a, root_b, n_a, n_b, c_a, c_b = (c.to_numpy() for c in (root_a, root_b, n_a, n_b, c_a, c_b))
                most = np.minimum.outer(c_a, c_b)
                i, j = np.nonzero((100 * most >= percent * (np.add.outer(n_a, n_b) - most)) & (root_a[:, None] != root_b))
                equal = a[i] == b[j]
                near = equal.sum(1) >= least
                i, j, alike = i[near], j[near], equal[near].reshape(-1, REGISTERS // rows_each, rows_each).all(2)
                first = alike.argmax(1) == band.as_py()
                i, j = i[first], j[first]
                if len(i):
                    left = may_reach(a[i], b[j], n_a[i], n_b[j], percent)
                    i, j = i[left], j[left]
                    most = most_in_common(marks_a, marks_b, i, j)
                    left = 100 * most >= percent * (n_a[i] + n_b[j] - most)
                    yield pa.record_batch([key_a.take(pa.array(i[left])), key_b.take(pa.array(j[left]))], ["a", "b"])

    met = blocks(outside, "x").join(blocks(named, "y").drop("band"), "bucket").select("band", "x", "y")
    found = met.repartition(F.xxhash64("x", "y")).mapInArrow(compare, "a binary, b binary")
    return found.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def shingle_marks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Two bytes of each shingle's key in whole sets."""
    for sets in batches:
        data, first = utf8(sets)
        marks = np.ascontiguousarray(data.view("<u2")[::4])
        yield pa.BinaryArray.from_buffers(pa.binary(), len(sets), [None, pa.py_buffer((first // 4).astype(np.int32)), pa.py_buffer(marks)])


def most_in_common(x: pa.Array, y: pa.Array, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many shingles the sets ``i`` of ``x`` and ``j`` of ``y`` have in common at most, by their marks.

    Equal shingles have equal marks, so it is never less than their true number; ``i`` has to be in order.
    """
    (a, first_a), (b, first_b) = ((data.view("<u2"), first // 2) for data, first in map(utf8, (x, y)))
    held, most = np.zeros(1 << 16, bool), np.zeros(len(i), np.int64)
    own, start = np.unique(i, return_index=True)
    ends = np.append(start, len(i))
    for k, low, high in zip(own, ends[:-1], ends[1:], strict=True):
        marks = a[first_a[k] : first_a[k + 1]]
        held[marks] = True
        most[low:high] = sums(held[b], first_b)[j[low:high]]
        held[marks] = False
    return most


def _shared_shingles(met: DataFrame, shingles: DataFrame) -> DataFrame:
    """How many shingles (``common``) of each set in ``met`` (``set_key``) another of these sets has too, and the
    ``marks`` of all."""
    hold = shingles.join(met, "set_key").mapInArrow(_one_by_one, "set_key binary, shingle bigint")
    own = hold.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets"), F.min("set_key").alias("set_key")).where("sets = 1").groupBy("set_key").agg(F.count(F.lit(1)).alias("own"))
    size = (F.length("shingles") / 8).cast("double")
    marks = F.arrow_udf(shingle_marks, "binary")("shingles")
    return shingles.select("set_key", size.alias("n"), marks.alias("marks")).join(met, "set_key").join(own, "set_key", "left").select("set_key", (F.col("n") - F.coalesce("own", F.lit(0))).alias("common"), "marks")


def _one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, sets in pieces(batch.column("shingles"), PIECE_BYTES):
            data, first = utf8(sets)
            row = pa.array(np.repeat(np.arange(len(sets)), np.diff(first) // 8))
            yield pa.record_batch([batch.column("set_key").slice(low, len(sets)).take(row), pa.array(data.view(np.int64))], ["set_key", "shingle"])


def _similar(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole sets are similar."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("sa"), batch.column("sb"), strict=True):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    whole = lambda side: shingles.select(F.col("set_key").alias(side), F.col("shingles").alias(f"s{side}"))
    return pairs.join(whole("a"), "a").join(whole("b"), "b").mapInArrow(similar, "a binary, b binary")


def group_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) that a chain of links joins: ``doc_id``, ``row_key``, ``n_shingles``,
    ``component_id`` and ``kept``.

    Two documents are linked if their sets of five-word shingles, without case in A-Z, have ``percent`` or more
    of their union in common. ``component_id`` is the smallest id in the group; ``kept`` marks the documents with
    that id. Texts without words are linked with nothing. A null id comes after all others.

    Equal sets become one at once, however many documents have them. The others meet in buckets of equal register
    values; two sets at the limit miss each other in all buckets less than once in a million times. In a bucket all
    are compared with one hub. Where some stay outside the hub's component, the bucket's members are compared with
    another one, drawn by hash, in each of the next rounds: as a set is in many buckets, it meets many others, which
    joins nearly every group. Sets that are still outside then meet every member of their buckets that has another
    root. So large groups need few comparisons for each member, and no link between components is missed.
    """
    sketches = saved(sketch_documents(docs), "sketches")
    sets = saved(sketches.where("n_shingles > 0").groupBy("set_key").agg(F.min("row_key").alias("row_key"), F.min("n_shingles").alias("n_shingles"), F.min("registers").alias("registers")), "sets")
    rows = band_rows(percent)
    band = F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // rows - 1)), lambda k: F.xxhash64(k, F.substring(F.col("registers"), 2 * k * rows + 1, F.lit(2 * rows))))
    placed = sets.select("set_key", F.posexplode(band).alias("band", "bucket"))
    shared = placed.groupBy("bucket").agg(F.min("set_key").alias("hub"), F.max("set_key").alias("last")).where("hub <> last").drop("last")
    members = saved(placed.join(shared, "bucket"), "buckets")
    shingles = saved(_shingle_table(docs, sets.join(members.select("set_key").distinct(), "set_key").select("row_key", "set_key")), "shingles")

    pairs = members.where("set_key <> hub").select(F.col("set_key").alias("a"), F.col("hub").alias("b")).distinct()
    possible, roots = _possible(pairs, sets, percent), None
    for turn in range(GUIDED_TURNS + 2):
        found = saved(_similar(possible, shingles, percent), "similar")
        if roots is None:
            roots = connected_components(found)
        elif not found.isEmpty():
            roots = connected_components(roots.toDF("a", "b").union(found))
        if turn > GUIDED_TURNS:
            break
        named = members.join(roots.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
        named = saved(named, "named")
        main = named.where("set_key = hub").select("bucket", F.col("root").alias("main"))
        outside = named.join(main, "bucket").where("root <> main")
        if turn == GUIDED_TURNS:
            possible = _possible_in_buckets(outside, named, sets, shingles, percent)
        else:
            lucky = F.min_by(F.struct("set_key", "root"), F.xxhash64("set_key", "bucket", F.lit(turn))).alias("h")
            drawn = named.join(outside.select("bucket").distinct(), "bucket", "left_semi").groupBy("bucket").agg(lucky).select("bucket", F.col("h.set_key").alias("b"), F.col("h.root").alias("_root"))
            pairs = named.join(drawn, "bucket").where("root <> _root").select(F.greatest("set_key", "b").alias("a"), F.least("set_key", "b").alias("b")).distinct()
            possible = _possible(pairs, sets, percent)

    least = sketches.where("set_key is not null").select("set_key", "doc_id").join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
    grouped = least.withColumn("root", F.coalesce("root", "set_key"))
    first = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    component = grouped.select("set_key", "root").distinct().join(first, "root").select("set_key", "component_id")
    return sketches.join(component, "set_key", "left").select(
        "doc_id",
        "row_key",
        "n_shingles",
        F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates; of equal rows one stays."""
    kept = group_near_duplicates(docs, percent).where("kept").select(F.col("row_key").alias("_row_key")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", F.col("text")).alias("_row_key"))
    return rows.join(kept, "_row_key").dropDuplicates(["_row_key"]).select("row.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document, and whether it is the one to keep."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"), 85).select("doc_id", "n_shingles", "component_id", "kept")
