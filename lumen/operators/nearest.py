"""Nearest visual word for every descriptor.

Tasks read the vocabulary in blocks from a file that each executor has (see
:mod:`lumen.operators.shared_rows`) and score whole Arrow batches of
descriptors against it with NumPy.  The descriptor table is never shuffled:
this is a narrow map over the scan.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumen.operators.partitioning import spread
from lumen.operators.shared_rows import SharedRows, share_rows
from lumen.operators.slices import slices

_CHUNK = 64
_BLOCK = 4096


def share_centers(vocab: DataFrame, k_col: str = "word", c_col: str = "center") -> SharedRows:
    """The vocabulary for use in tasks; row i is word i."""
    words = vocab.agg(F.count(F.lit(1)).alias("n"), F.countDistinct(k_col).alias("k"), F.min(k_col).alias("low"), F.max(k_col).alias("high")).first()
    if words.n and (words.k, words.low, words.high) != (words.n, 0, words.n - 1):
        raise ValueError("vocabulary words must be 0..k-1")
    return share_rows(vocab, c_col, [k_col])


def _exact_dist2(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    out = np.empty((x.shape[0], centers.shape[0]), dtype=np.float64)
    for s in range(0, x.shape[0], _CHUNK):
        diff = x[s : s + _CHUNK, None, :] - centers[None, :, :]
        out[s : s + _CHUNK] = np.einsum("ijk,ijk->ij", diff, diff)
    return out


def nearest_exact(x: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest centre (lowest index on a tie) and its squared distance."""
    d2 = _exact_dist2(x, centers)
    idx = np.argmin(d2, axis=1)
    return idx, d2[np.arange(len(idx)), idx]


def nearest_approx(x: np.ndarray, centers: np.ndarray, candidates: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Approximate search: a single-precision matrix product shortlists
    ``candidates`` centres, which are then re-ranked by exact distance."""
    c32 = centers.astype(np.float32)
    x32 = x.astype(np.float32)
    approx = (x32 * x32).sum(1)[:, None] + (c32 * c32).sum(1)[None, :] - 2.0 * (x32 @ c32.T)
    m = min(candidates, centers.shape[0])
    short = np.argpartition(approx, m - 1, axis=1)[:, :m]
    cand = centers[short]
    diff = x[:, None, :] - cand
    d2 = np.einsum("ijk,ijk->ij", diff, diff)
    best = np.argmin(d2, axis=1)
    return short[np.arange(len(best)), best], d2[np.arange(len(best)), best]


def nearest_in_blocks(x: np.ndarray, centers: np.ndarray, search=nearest_exact) -> tuple[np.ndarray, np.ndarray]:
    """What ``search`` finds among all ``centers``, of which only one block is in memory at a time."""
    nearest, best = np.zeros(len(x), np.int64), np.full(len(x), np.inf)
    for start in range(0, len(centers), _BLOCK):
        idx, d2 = search(x, np.asarray(centers[start : start + _BLOCK]))
        closer = d2 < best
        nearest[closer], best[closer] = start + idx[closer], d2[closer]
    return nearest, best


def assign_words(
    df: DataFrame,
    centers: SharedRows,
    keep: Sequence[str],
    features: str = "features",
    approximate: bool = False,
) -> DataFrame:
    """``*keep, word int, dist2 double`` for each row of ``df``."""
    fields = [df.schema[c] for c in keep]
    schema = T.StructType(
        [*fields, T.StructField("word", T.IntegerType()), T.StructField("dist2", T.DoubleType())]
    )
    keep = list(keep)
    search = nearest_approx if approximate else nearest_exact

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        values = centers.values
        for pdf in (part for batch in batches for part in slices(batch, 1024)):
            x = np.stack(pdf[features].to_numpy()).astype(np.float64)
            idx, d2 = nearest_in_blocks(x, values, search)
            out = pdf[keep].copy()
            out["word"] = idx.astype(np.int32)
            out["dist2"] = d2
            yield out

    return spread(df.select(*keep, features)).mapInPandas(score, schema)
