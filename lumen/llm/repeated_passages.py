"""Remove word passages that stand earlier in the corpus, found by anchors on a difference cover."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumen.llm.places import TAG_BITS, among_shared, enough_to_share, mark_copies, original_id, placed_texts, with_places, with_shared_keys
from lumen.llm.text import Words, pieces
from lumen.session import read_table, ship_package

WINDOW = 20
PERIOD = 13
COVER = (0, 1, 3, 9)  # any difference modulo 13 is one of two of these
ANCHOR = WINDOW - PERIOD + 1

KEYS = "key bigint, id bigint"
PLACES = f"{KEYS}, place bigint"


def own_places(batch: pa.RecordBatch, row: int) -> np.ndarray:
    """Positions of the places that belong to this row's text."""
    places = batch.column("places")[row]
    if not places.is_valid:
        return np.zeros(0, np.int64)
    places = places.values.to_numpy()
    return places[(places & ((1 << TAG_BITS) - 1)) == batch.column("tag")[row].as_py()] >> TAG_BITS


def _anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the short windows that begin at cover positions, and the word that each begins with."""
    keys, at = words.windows(ANCHOR)
    use = np.isin(np.arange(PERIOD), COVER)[(at - words.first[words.text_of[at]]) % PERIOD]
    return keys[use], at[use]


def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of each text."""
    for batch in batches:
        for low, texts in pieces(batch.column("text")):
            words = Words(texts)
            keys, at = _anchors(words)
            text = words.text_of[at]
            use = enough_to_share(keys, text, 2)
            ids = batch.column("id").to_numpy()[low + text[use]]
            yield pa.record_batch([pa.array(keys[use].view(np.int64)), pa.array(ids)], ["key", "id"])


def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole windows around the anchors that are shared."""
    for batch in batches:
        for low, texts in pieces(batch.column("text")):
            own = batch.slice(low, len(texts))
            words = Words(texts)
            keys, at = _anchors(words)
            marked = np.zeros(len(words) + PERIOD + 1, np.int64)
            marked[at[among_shared(own, keys)] + 1] = 1
            upto = np.cumsum(marked)
            keys, at = words.windows(WINDOW)
            use = upto[at + PERIOD] > upto[at]
            text = words.text_of[at[use]]
            ids, tags = (own.column(c).to_numpy()[text] for c in ("id", "tag"))
            place = ((at[use] - words.first[text]) << TAG_BITS) | tags
            yield pa.record_batch([pa.array(keys[use].view(np.int64)), pa.array(ids), pa.array(place)], ["key", "id", "place"])


def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text without the windows in ``places``; of a copy, all windows go."""
    for batch in batches:
        kept, total, removed = [], [], []
        for row, text in enumerate(batch.column("text")):
            words = text.as_py().encode().split()
            edges = np.zeros(len(words) + 1, np.int64)
            begin = own_places(batch, row)
            if batch.column("copy")[row].as_py():
                begin = np.arange(len(words) - WINDOW + 1)
            np.add.at(edges, begin, 1)
            np.add.at(edges, begin + WINDOW, -1)
            keep = np.cumsum(edges[:-1]) == 0
            kept.append(b" ".join(compress(words, keep.tolist())).decode())
            total.append(len(words))
            removed.append(len(words) - int(keep.sum()))
        yield pa.record_batch([batch.column("id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["id", "n_words", "n_removed", "kept"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without words in windows of 20 that begin earlier in the corpus.

    Earlier is a smaller id, or the same document further up. Returns ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept``, the words left with one space between them. A null text has no words; a null id comes last.

    Only windows of eight words at cover positions are looked up: for any two places with 20 words in common, one
    such window lies at the same distance from both. Where one is shared, whole windows around it are compared.
    Exact copies of a text are known by a digest and skip the search.
    """
    ship_package(docs.sparkSession)
    texts = mark_copies(placed_texts(docs))
    firsts = texts.where("not copy")
    near = with_shared_keys(firsts, firsts.mapInArrow(anchors, KEYS), other_id=False)
    windows = near.mapInArrow(extended, PLACES)
    first = F.min(F.struct("id", "place")).over(Window.partitionBy("key"))
    again = windows.withColumn("first", first).where(F.struct("id", "place") > F.col("first"))
    rows = with_places(texts, again).mapInArrow(cut, "id bigint, n_words bigint, n_removed bigint, kept string")
    return rows.select(original_id().alias("doc_id"), "n_words", "n_removed", "kept")


def passage_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a digest of the rest."""
    found = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
