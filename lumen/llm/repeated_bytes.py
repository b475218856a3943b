"""Remove byte strings that also stand in an earlier document, found by sorting suffixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumen.llm.places import TAG_BITS, among_shared, enough_to_share, mark_copies, original_id, placed_texts, with_places, with_shared_keys
from lumen.llm.repeated_passages import KEYS, PLACES, own_places
from lumen.llm.suffixes import group_prefixes
from lumen.llm.text import Words, pieces, utf8
from lumen.session import read_table, ship_package

LENGTH = 50
GRAM = 16
SORTED_BYTES = 4 << 20
KEY_BITS = np.uint64(0xFFFFFFFFFF000000)


def gram_keys(words: Words, at: np.ndarray) -> np.ndarray:
    """Keys of the grams that begin at ``at``.

    Their low bits are 0, which makes shuffled rows smaller. Different grams may share a key: it only brings together
    strings that are then compared byte by byte.
    """
    return words.span_keys(at, at + GRAM) & KEY_BITS


def _leaders(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """For every string of ``LENGTH`` bytes in one text, its begin and the begin of its leading gram.

    The leading gram has the smallest key in the string, so equal strings have the same one at the same distance.
    """
    words = Words(texts)
    size = len(words.data)
    if size < LENGTH:
        return words, np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = np.arange(size - GRAM + 1)
    least = (words.span_keys(grams, grams + GRAM) & np.uint64(0xFFFFFFFF00000000)) | grams.astype(np.uint64)
    reach, span = 1, LENGTH - GRAM + 1
    while reach * 2 <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    rest = span - reach
    least = np.minimum(least[: len(least) - rest], least[rest:])
    many = np.maximum(0, np.diff(words.offsets) - LENGTH + 1)
    begin = np.arange(many.sum()) + np.repeat(words.offsets[:-1] - np.cumsum(many) + many, many)
    return words, begin, (least[begin] & np.uint64(0xFFFFFFFF)).astype(np.int64)


def leading_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of all leading grams."""
    for batch in batches:
        for low, texts in pieces(batch.column("text")):
            words, _, lead = _leaders(texts)
            at = np.unique(lead[np.concatenate(([True], lead[1:] != lead[:-1]))[: len(lead)]])
            text = np.searchsorted(words.offsets, at, "right") - 1
            keys = gram_keys(words, at)
            use = enough_to_share(keys, text, 1)
            ids = batch.column("id").to_numpy()[low + text[use]]
            yield pa.record_batch([pa.array(keys[use].view(np.int64)), pa.array(ids)], ["key", "id"])


def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretch of text around each shared gram that holds all strings it leads."""
    for batch in batches:
        for low, texts in pieces(batch.column("text")):
            own = batch.slice(low, len(texts))
            words, begin, lead = _leaders(texts)
            opens = np.flatnonzero(np.concatenate(([True], (lead[1:] != lead[:-1]) | (begin[1:] != begin[:-1] + 1)))[: len(lead)])
            closes = np.append(opens[1:], len(lead)) - 1
            use = among_shared(own, gram_keys(words, lead[opens]))
            start, end, lead = begin[opens[use]], begin[closes[use]] + LENGTH, lead[opens[use]]
            text = np.searchsorted(words.offsets, start, "right") - 1
            ids, tags = (own.column(c).to_numpy()[text] for c in ("id", "tag"))
            data = words.data.tobytes()
            parts = [data[a:b] for a, b in zip(start.tolist(), end.tolist(), strict=True)]
            yield pa.record_batch([pa.array(gram_keys(words, lead).view(np.int64)), pa.array(ids), pa.array(((start - words.offsets[text]) << TAG_BITS) | tags), pa.array(parts, pa.binary())], ["key", "id", "place", "part"])


def earlier_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of strings that an earlier document has too, from stretches in order of their key."""

    def found(rows: pa.Table) -> pa.RecordBatch:
        data, offsets = utf8(rows.column("part").combine_chunks())
        many = np.diff(offsets) - LENGTH + 1
        inner = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        group = group_prefixes(data, np.repeat(offsets[:-1], many) + inner, LENGTH)
        ids, places = (np.repeat(rows.column(c).to_numpy(), many) for c in ("id", "place"))
        first = np.full(len(group), np.iinfo(np.int64).max)
        np.minimum.at(first, group, ids)
        later = ids > first[group]
        return pa.record_batch([pa.array(ids[later]), pa.array(places[later] + (inner[later] << TAG_BITS)), pa.array(np.ones(later.sum(), np.int64))], ["id", "place", "many"])

    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        if held.nbytes > SORTED_BYTES:
            keys = held.column("key").to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield found(held.slice(0, cut))
                held = held.slice(cut)
    if held is not None:
        yield found(held)


def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text; a place's upper bits hold how many strings in a row begin there.

    A copy loses all of its strings.
    """
    for batch in batches:
        rows = []
        for row, text in enumerate(batch.column("text")):
            data = np.frombuffer(text.as_py().encode(), np.uint8)
            edges = np.zeros(len(data) + 1, np.int64)
            begin = own_places(batch, row)
            begin, many = begin >> 8, (begin & 0xFF) - 1
            if batch.column("copy")[row].as_py() and len(data) >= LENGTH:
                begin, many = np.array([0]), np.array([len(data) - LENGTH])
            np.add.at(edges, begin, 1)
            np.add.at(edges, begin + many + LENGTH, -1)
            gone = np.cumsum(edges[:-1]) > 0
            runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((len(data), int(gone.sum()), runs, data[~gone].tobytes()))
        columns = [pa.array([r[k] for r in rows], pa.int64()) for k in range(3)]
        yield pa.record_batch([batch.column("id"), *columns, pa.array([r[3] for r in rows], pa.binary())], ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without bytes in 50-byte strings that also begin in a document of smaller id.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and ``kept``, the bytes left, which
    may cut characters. A null text is empty. A null id comes last. Documents that share an id spare each other.

    Each string is known by the gram in it with the smallest key. Stretches of text around grams that stand in
    several places go to the task of their gram. Where whole stretches are equal, all but the first document lose
    theirs. The others' suffixes are sorted, which brings equal strings together. Exact copies of a text are known by
    a digest and skip the search.
    """
    ship_package(docs.sparkSession)
    texts = mark_copies(placed_texts(docs))
    firsts = texts.where("not copy")
    near = with_shared_keys(firsts, firsts.mapInArrow(leading_grams, KEYS), other_id=True)
    first = F.min("id").over(Window.partitionBy("key", "part"))
    parts = near.mapInArrow(stretches, f"{PLACES}, part binary").repartition("key").withColumn("first", first)
    copies = parts.where("id > first").select("id", "place", (F.length("part") - LENGTH + 1).cast("long").alias("many"))
    sole = parts.where("id = first").drop("first").repartition("key").sortWithinPartitions("key")
    again = copies.union(sole.mapInArrow(earlier_strings, "id bigint, place bigint, many bigint"))
    tag = F.lit((1 << TAG_BITS) - 1)
    packed = F.shiftleft(F.shiftleft(F.shiftright("place", TAG_BITS), 8) + F.col("many"), TAG_BITS) + F.col("place").bitwiseAND(tag)
    rows = with_places(texts, again.select("id", packed.alias("place"))).mapInArrow(cut, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    return rows.select(original_id().alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")


def byte_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document repeat earlier documents, and a digest of the rest."""
    found = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
