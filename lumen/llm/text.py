"""Words of Arrow text columns as NumPy arrays.

UTF-8 never uses ASCII bytes inside other characters, so words that are cut at ASCII characters can be cut in
the raw bytes of a whole column at once. A word is then known by a 64-bit key.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.session import fresh_dir, ship_package

PIECE_BYTES = 2 << 20

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

#: Everything in ASCII but digits and small letters.
NOT_ALPHANUMERIC = np.zeros(256, bool)
NOT_ALPHANUMERIC[:0x80] = True
NOT_ALPHANUMERIC[0x30:0x3A] = NOT_ALPHANUMERIC[0x61:0x7B] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < size:
        table = np.full(max(size, PIECE_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = np.cumprod(table, dtype=np.uint64)
    return _powers[base]


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit keys over all their bits."""
    keys = (keys ^ (keys >> np.uint64(32))) * _STEP
    keys ^= keys >> np.uint64(29)
    keys *= _STEP
    return keys ^ (keys >> np.uint64(32))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts together, and where each one begins (with the end of the last). Null is empty."""
    texts = texts.fill_null("" if not pa.types.is_binary(texts.type) else b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(texts: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Runs of whole texts of about ``size`` bytes (one text may be longer), each with its first position."""
    _, offsets = utf8(texts)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
        yield low, texts.slice(low, high - low)
        low = high


class Words:
    """All words of a run of texts.

    ``start`` and ``end`` are byte positions in ``data``; the words of text ``i`` are ``first[i]:first[i + 1]``.
    """

    def __init__(self, texts: pa.Array, gaps: np.ndarray = SPACES, lower: bool = False):
        data, self.offsets = utf8(texts)
        self.data = LOWER[data] if lower else data
        inside = ~gaps[self.data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        full = self.offsets[1:] > self.offsets[:-1]
        edge = self.offsets[:-1][full]
        begins[edge] = inside[edge]
        edge = self.offsets[1:][full] - 1
        ends[edge] = inside[edge]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, self.offsets)

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.first)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    @cached_property
    def keys(self) -> np.ndarray:
        """One 64-bit key for each word; equal words have equal keys in every text."""
        return self.span_keys(self.start, self.end)

    def span_keys(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit keys of the bytes between ``start`` and ``end``."""
        sums = self._byte_sums
        return mix((sums[end] - sums[start]) * _power_table(_INVERSE, len(sums))[start])

    @cached_property
    def _byte_sums(self) -> np.ndarray:
        size = len(self.data)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_CODES[self.data] * _power_table(_BASE, size)[:size], out=sums[1:])
        return sums

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys of all runs of ``length`` words in one text, and the word that each begins with."""
        keys = sequence_keys(self.keys, length)
        at = np.flatnonzero(self.text_of[: len(keys)] == self.text_of[len(self) - len(keys) :])
        return keys[at], at


def sequence_keys(keys: np.ndarray, length: int) -> np.ndarray:
    """Keys of all runs of ``length`` neighbours."""
    many = max(0, len(keys) - length + 1)
    total = keys[:many].copy()
    for k in range(1, length):
        total *= _STEP
        total += keys[k : k + many]
    return mix(total)


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums over the runs ``first[i]:first[i + 1]``, some of which may be empty."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def answer_texts(spark: SparkSession, model, text: Column, returns: str, size: int = PIECE_BYTES) -> Column:
    """``model.answer`` of each text, which gets pieces of the column and gives an Arrow array of type ``returns``.

    The model goes to each executor once; it has to be of bounded size.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def answer(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays([shared.value.answer(piece) for _, piece in pieces(texts, size)] or [shared.value.answer(texts)])

    return F.arrow_udf(answer, returns)(text)


def bucket(key: Column) -> Column:
    """CRC-32 of a key as text, which deals rows to folds; a null key counts as an empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")))


def bounded_sample(rows: DataFrame, limit: int, *keys: str, seed: int = 5) -> DataFrame:
    """About ``limit`` of the rows, or all if there are fewer, chosen by a hash of ``keys``."""
    share = min(1.0, limit / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(*keys, F.lit(seed)), F.lit(1 << 30)) < int(share * (1 << 30)))


def saved(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written to a new table in the shared folder and read from there, which ends their lineage."""
    path = fresh_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
