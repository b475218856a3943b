"""Keypoint extraction over an image table.

An extractor is a function from one gray image (``h x w`` float array) to
``(points, descriptors)``: ``n x 2`` positions (x, y) and ``n x 128`` values.
The default, :func:`gradient_histogram_keypoints`, finds corner peaks of the
gradient structure tensor and describes a 16 x 16 window around each with
4 x 4 cells of 8-bin gradient-orientation histograms (after Lowe, 2004); it
is not scale- or rotation-invariant.  Callers with a SIFT implementation pass
it instead; everything downstream only sees the keypoint table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lumen.operators.images import gray_of
from lumen.operators.slices import slices

Extractor = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

KEYPOINTS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("kp_id", T.IntegerType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("descriptor", T.ArrayType(T.FloatType())),
    ]
)


def _box3(a: np.ndarray) -> np.ndarray:
    p = np.pad(a, 1, mode="edge")
    return sum(p[i : i + a.shape[0], j : j + a.shape[1]] for i in range(3) for j in range(3)) / 9.0


def gradient_histogram_keypoints(
    gray: np.ndarray, border: int = 4, rel_threshold: float = 0.01, window: int = 16
) -> tuple[np.ndarray, np.ndarray]:
    """Corner peaks and 128-value orientation-histogram descriptors (0–255)."""
    g = gray.astype(np.float64)
    h, w = g.shape
    if h < 2 * border + 3 or w < 2 * border + 3:
        return np.zeros((0, 2)), np.zeros((0, 128))
    gy, gx = np.gradient(_box3(g))
    sxx, syy, sxy = _box3(gx * gx), _box3(gy * gy), _box3(gx * gy)
    resp = sxx * syy - sxy * sxy - 0.04 * (sxx + syy) ** 2
    peak = resp.max()
    if peak <= 0:
        return np.zeros((0, 2)), np.zeros((0, 128))
    padded = np.pad(resp, 1, mode="constant", constant_values=-np.inf)
    neighbours = np.stack(
        [padded[1 + di : 1 + di + h, 1 + dj : 1 + dj + w] for di in (-1, 0, 1) for dj in (-1, 0, 1) if di or dj]
    )
    is_peak = (resp > neighbours.max(axis=0)) & (resp > rel_threshold * peak)
    is_peak[:border] = is_peak[-border:] = False
    is_peak[:, :border] = is_peak[:, -border:] = False
    ys, xs = np.nonzero(is_peak)
    return np.stack([xs, ys], axis=1).astype(np.float64), describe(gx, gy, ys, xs, window)


def describe(gx: np.ndarray, gy: np.ndarray, ys: np.ndarray, xs: np.ndarray, window: int = 16) -> np.ndarray:
    """4 x 4 cells x 8 orientation bins of gradient magnitude around each
    point, normalised, clipped at 0.2, renormalised and scaled to 0–255."""
    mag = np.hypot(gx, gy)
    ang = np.mod(np.arctan2(gy, gx), 2 * np.pi)
    bins = np.minimum((ang / (2 * np.pi) * 8).astype(int), 7)
    half = window // 2
    mag_p = np.pad(mag, half, mode="constant")
    bin_p = np.pad(bins, half, mode="constant")
    cell = window // 4
    desc = np.zeros((len(ys), 128))
    for n, (y, x) in enumerate(zip(ys, xs)):
        m = mag_p[y : y + window, x : x + window]
        b = bin_p[y : y + window, x : x + window]
        hist = np.zeros((4, 4, 8))
        for cy in range(4):
            for cx in range(4):
                mm = m[cy * cell : (cy + 1) * cell, cx * cell : (cx + 1) * cell].reshape(-1)
                bb = b[cy * cell : (cy + 1) * cell, cx * cell : (cx + 1) * cell].reshape(-1)
                hist[cy, cx] = np.bincount(bb, weights=mm, minlength=8)
        v = hist.reshape(-1)
        norm = np.linalg.norm(v)
        if norm > 0:
            v = np.minimum(v / norm, 0.2)
            v = v / np.linalg.norm(v)
        desc[n] = np.minimum(np.floor(v * 512), 255)
    return desc


def dense_keypoints(gray: np.ndarray, step: int = 4, window: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Descriptors on a regular grid (every ``step`` pixels), for small images."""
    g = gray.astype(np.float64)
    h, w = g.shape
    if h < 3 or w < 3:
        return np.zeros((0, 2)), np.zeros((0, 128))
    gy, gx = np.gradient(g)
    yy, xx = np.meshgrid(np.arange(step // 2, h, step), np.arange(step // 2, w, step), indexing="ij")
    ys, xs = yy.reshape(-1), xx.reshape(-1)
    return np.stack([xs, ys], axis=1).astype(np.float64), describe(gx, gy, ys, xs, window)


def extract(images: DataFrame, extractor: Extractor = gradient_histogram_keypoints) -> DataFrame:
    """Keypoint table ``path, kp_id, x, y, descriptor`` of decoded images
    (``path, height, width, n_channels, data``)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in (part for batch in batches for part in slices(batch)):
            out = []
            for path, h, w, c, data in zip(pdf["path"], pdf["height"], pdf["width"], pdf["n_channels"], pdf["data"]):
                px = np.frombuffer(data, dtype=np.uint8).reshape(int(h), int(w), int(c))
                pts, desc = extractor(gray_of(px))
                for i in range(len(pts)):
                    out.append((path, i, float(pts[i, 0]), float(pts[i, 1]), desc[i].astype(np.float32)))
            if out:
                yield pd.DataFrame(out, columns=[f.name for f in KEYPOINTS.fields])

    return images.select("path", "height", "width", "n_channels", "data").mapInPandas(run, KEYPOINTS)
