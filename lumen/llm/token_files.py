"""Write documents as compressed token ids, and read them back."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lumen.llm import rans
from lumen.llm.text import LOWER, SPACES, pieces, utf8
from lumen.session import fresh_dir, read_table, ship_package

END = 2
PAGE_IDS = 1 << 19
CACHED_UNITS = 800_000
PIECE_BYTES = 2 << 20

_LETTER = np.zeros(256, bool)
_LETTER[0x41:0x5B] = _LETTER[0x61:0x7B] = True

#: Byte-level tokenizers write printable Latin-1 bytes as they are, and the others from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SHOWN = {b: b for b in _PRINTABLE} | {b: 0x100 + k for k, b in enumerate(sorted({*range(256)} - {*_PRINTABLE}))}

PAGES = "shard int, page int, doc_ids array<bigint>, lengths array<bigint>, n_ids bigint, ids binary"
PAGES_ARROW = pa.schema([("shard", pa.int32()), ("page", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("n_ids", pa.int64()), ("ids", pa.binary())])


class Encoder:
    """Token ids of texts by a tokenizer that drops white space and ignores case.

    Such a tokenizer never joins characters across white space, nor an ASCII letter with a following ASCII
    character that is no letter. Texts are cut there, and each different unit is encoded once. Texts that may hold
    the name of a special token (``<|``) are encoded in one go.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        self.known: dict[bytes, int] = {}
        self._empty()

    def _empty(self) -> None:
        self.known.clear()
        self.ids, self.first = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_units(self, units: list[str]) -> list[list[int]]:
        """Small-letter words are single pieces for the tokenizer's model; the rest takes the usual way."""
        plain = [u.isalpha() and u.islower() and (u.isascii() or is_normalized("NFC", u)) for u in units]
        rest = iter(self._encode([u for u, p in zip(units, plain, strict=True) if not p]))
        shown = lambda u: u if u.isascii() else u.encode().decode("latin-1").translate(_SHOWN)
        return [[t.id for t in self.model.tokenize(shown(u))] if p else next(rest) for u, p in zip(units, plain, strict=True)]

    def _numbers(self, units: list[bytes]) -> np.ndarray:
        """Where each unit's ids are kept; new units are encoded first."""
        if len(self.known) + len(units) > CACHED_UNITS:
            self._empty()
        if new := [u for u in dict.fromkeys(units) if u not in self.known]:
            found = self._encode_units([u.decode() for u in new])
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            sizes = np.cumsum([len(x) for x in found])
            self.first = np.concatenate((self.first, self.first[-1] + sizes))
            self.ids = np.concatenate((self.ids, np.array([i for x in found for i in x], np.uint32)))
        return np.fromiter(map(self.known.__getitem__, units), np.int64, len(units))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, an end id behind each text, and how many ids each text has."""
        data, offsets = utf8(texts)
        lower = LOWER[data]
        gap, letter = SPACES[data], _LETTER[data]
        begins = np.ones(len(data), bool)
        begins[1:] = (~gap[1:] & gap[:-1]) | (letter[:-1] & ~letter[1:] & ~gap[1:] & (data[1:] < 0x80))
        begins[offsets[:-1][offsets[1:] > offsets[:-1]]] = True
        start = np.flatnonzero(begins)
        first = np.searchsorted(start, offsets)
        units = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(np.append(start, len(data))), pa.py_buffer(lower)]).dictionary_encode()
        at = self._numbers([u.rstrip(b" \t\n\v\f\r") for u in units.dictionary.to_pylist()])[units.indices.to_numpy()]
        size = self.first[at + 1] - self.first[at]
        total = np.concatenate(([0], np.cumsum(size)))
        many = total[first[1:]] - total[first[:-1]]
        ids = self.ids[np.repeat(self.first[at] - total[:-1], size) + np.arange(total[-1])]
        special = np.unique(np.searchsorted(offsets, np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|"))), "right") - 1)
        if len(special):
            runs = np.split(ids, np.cumsum(many)[:-1])
            for k, found in zip(special, self._encode([data[offsets[k] : offsets[k + 1]].tobytes().decode() for k in special]), strict=True):
                runs[k], many[k] = np.array(found, np.uint32), len(found)
            ids = np.concatenate(runs)
        return np.insert(ids, np.cumsum(many), END), many + 1


_encoders: dict[int, Encoder] = {}


def _encoder(tokenizer: str) -> Encoder:
    """The encoder of this worker, which keeps what it has encoded from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    key = zlib.crc32(tokenizer.encode())
    if key not in _encoders:
        _encoders[key] = Encoder(tokenizer)
    return _encoders[key]


def write_token_pages(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Write the ids of all ``docs`` (``doc_id``, ``text``) to ``path``, in ascending order of ``doc_id``.

    ``tokenizer`` is the text of a tokenizer file. The output is a Parquet table of pages (see
    :mod:`lumen.llm.rans`), numbered by shard and page, with the documents in each page. A document lies in one
    page. Spark commits the files of a task when it has ended, so a lost executor leaves none behind.

    A null text is empty and has the end id alone. Null ids come last; rows that share an id all appear.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, page = _encoder(shared.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for low, texts in pieces(batch.column("text"), PIECE_BYTES):
                ids, lengths = encoder.encode(texts)
                ends = np.cumsum(lengths)
                at = 0
                while at < len(lengths):
                    begin = int(ends[at - 1]) if at else 0
                    to = max(at + 1, int(np.searchsorted(ends, begin + PAGE_IDS, "right")))
                    own = ids[begin : int(ends[to - 1])]
                    names = batch.column("doc_id").slice(low + at, to - at).to_pylist()
                    yield pa.RecordBatch.from_pylist([{"shard": shard, "page": page, "doc_ids": names, "lengths": lengths[at:to].tolist(), "n_ids": len(own), "ids": rans.encode(own)}], PAGES_ARROW)
                    at, page = to, page + 1

    order = [F.col("doc_id").asc_nulls_last()]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order, F.xxhash64("text"))
    rows.mapInArrow(encode, PAGES).write.parquet(path)


def _placed_pages(spark: SparkSession, path: str) -> DataFrame:
    """The pages in ``path`` with ``start``, the ids before each in the whole set."""
    ship_package(spark)
    pages = spark.read.parquet(path)
    before = lambda over: F.coalesce(F.sum("n_ids").over(over.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = pages.select("shard", "page", "n_ids")
    shards = sizes.groupBy("shard").agg(F.sum("n_ids").alias("n_ids")).select("shard", before(Window.orderBy("shard")).alias("_shard_start"))
    starts = sizes.withColumn("_page_start", before(Window.partitionBy("shard").orderBy("page"))).join(shards, "shard")
    placed = pages.join(starts.select("shard", "page", (F.col("_shard_start") + F.col("_page_start")).alias("start")), ["shard", "page"])
    return placed.select("doc_ids", "lengths", "ids", "start")


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """For each page the document ids, where each document begins in the set and ends in the page, and the token ids."""
    for batch in batches:
        for row in range(batch.num_rows):
            names, lengths, page, start = (batch.column(c)[row] for c in range(4))
            ends = np.cumsum(lengths.values.to_numpy())
            yield names.values, start.as_py() + ends - lengths.values.to_numpy(), ends, rans.decode(page.as_py())


def read_token_pages(spark: SparkSession, path: str) -> DataFrame:
    """The documents in ``path``: ``doc_id``, ``start`` (ids before it in the whole set) and ``ids``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, start, ends, ids in _decoded(batches):
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.record_batch([names, pa.array(start), lists], ["doc_id", "start", "ids"])

    return _placed_pages(spark, path).mapInArrow(read, "doc_id bigint, start bigint, ids array<int>")


def documents_in_pages(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document in ``path``: its place, and length and CRC-32 of the ids that were read back."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, start, ends, ids in _decoded(batches):
            own = np.split(ids.astype("<u4"), ends[:-1])
            columns = [names, pa.array(start), pa.array([len(x) for x in own], pa.int64()), pa.array([zlib.crc32(x.tobytes()) for x in own], pa.int64())]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return _placed_pages(spark, path).mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def tokenizer_text(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file of ``folder``, by default that in ``TOKENIZER_DIR``, read by the driver."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def tokenize_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write ``docs`` to a new folder of token pages and list the documents found there."""
    path = fresh_dir(docs.sparkSession, "token-pages")
    write_token_pages(docs, path, tokenizer or tokenizer_text())
    return documents_in_pages(docs.sparkSession, path)


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pages, read back: where each one begins, its ids and their checksum."""
    return tokenize_documents(read_table(spark, data_dir, "documents"))
