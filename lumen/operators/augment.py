"""Training-image augmentation: random scale, crop, flip and brightness.

Each (image, copy) draws its parameters from a generator seeded by a hash of
(seed, path, copy), so the copies do not depend on partitioning.  For an output
side ``size``: the scale is ``s = (1 + crop/100) · U(1, 1 + scale/100)``; the
image is resized bilinearly to a square of side ``int(size · s)``, a
``size x size`` window is cropped at a random offset, half of the copies are
mirrored left to right, and the samples are multiplied by
``U(1 − brightness/100, 1 + brightness/100)`` without clipping.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumen.operators.images import resize_array
from lumen.operators.slices import sliced_udf


def distort(px: np.ndarray, rng: np.random.Generator, size: int, crop: float, scale: float,
            brightness: float, flip: bool) -> np.ndarray:
    s = (1 + crop / 100.0) * rng.uniform(1.0, 1.0 + scale / 100.0)
    side = max(size, int(size * s))
    big = resize_array(px, side, side)
    oy = int(rng.integers(0, side - size + 1))
    ox = int(rng.integers(0, side - size + 1))
    out = big[oy : oy + size, ox : ox + size]
    if flip and rng.random() < 0.5:
        out = out[:, ::-1]
    factor = rng.uniform(1.0 - brightness / 100.0, 1.0 + brightness / 100.0)
    return out * factor


AUGMENTED = T.StructType(
    [
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("n_channels", T.IntegerType()),
        T.StructField("pixels", T.ArrayType(T.DoubleType())),
    ]
)


def augment(
    images: DataFrame,
    copies: int = 2,
    size: int = 32,
    crop: float = 10.0,
    scale: float = 10.0,
    brightness: float = 10.0,
    flip: bool = True,
    seed: int = 17,
) -> DataFrame:
    """``copies`` distorted versions of every decoded image: ``path, copy_no,
    height, width, n_channels, pixels`` (floats, not clipped)."""

    @sliced_udf(AUGMENTED)
    def run(path: pd.Series, copy_no: pd.Series, h: pd.Series, w: pd.Series, c: pd.Series, data: pd.Series) -> pd.DataFrame:
        rows = []
        for p, k, hh, ww, cc, dd in zip(path, copy_no, h, w, c, data):
            px = np.frombuffer(dd, dtype=np.uint8).reshape(int(hh), int(ww), int(cc))
            rng = np.random.default_rng(zlib.crc32(f"{seed}|{p}|{k}".encode()))
            out = distort(px, rng, size, crop, scale, brightness, flip)
            rows.append((size, size, int(cc), out.reshape(-1)))
        return pd.DataFrame(rows, columns=["height", "width", "n_channels", "pixels"])

    expanded = images.select(
        "path", "height", "width", "n_channels", "data", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy_no")
    )
    return expanded.select(
        "path", "copy_no", run("path", "copy_no", "height", "width", "n_channels", "data").alias("_a")
    ).select("path", "copy_no", "_a.*")
