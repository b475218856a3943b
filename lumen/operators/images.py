"""Image table operators: decode, gray, resize, tensors.

Each operator is a pandas UDF: NumPy works on the pixels of each image, and a
few images at a time are held in a task (see :mod:`lumen.operators.slices`).  The image table is never shuffled;
these are narrow maps over the scan.  A decoded image is a struct
``(is_valid, height, width, n_channels, data)`` with 8-bit samples row-major,
channels interleaved blue, green, red, alpha -- the layout of Spark's image
source.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumen.functions.png import decode_png
from lumen.operators.partitioning import spread
from lumen.operators.slices import sliced_udf

DECODED = T.StructType(
    [
        T.StructField("is_valid", T.BooleanType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("n_channels", T.IntegerType()),
        T.StructField("data", T.BinaryType()),
    ]
)

LUMA = (0.299, 0.587, 0.114)  # weights of red, green and blue in gray


@sliced_udf(DECODED)
def decode_image(content: pd.Series) -> pd.DataFrame:
    """Decode image bytes; undecodable content gives ``is_valid = false`` and nulls."""
    rows = []
    for data in content:
        got = decode_png(data) if data is not None else None
        if got is None:
            rows.append((False, None, None, None, None))
        else:
            rows.append((True, *got))
    return pd.DataFrame(rows, columns=[f.name for f in DECODED.fields])


def decoded(df: DataFrame, content: str = "content", keep: tuple[str, ...] = ("path",)) -> DataFrame:
    """``*keep, is_valid, height, width, n_channels, data``."""
    rows = spread(df.select(*dict.fromkeys([*keep, content])))
    return rows.select(*keep, decode_image(F.col(content)).alias("_img")).select(*keep, "_img.*")


def _pixels(h, w, c, data) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8).reshape(int(h), int(w), int(c))


def gray_of(px: np.ndarray) -> np.ndarray:
    """Luma of a BGR(A) image (alpha ignored), or the samples of a gray one."""
    if px.shape[2] == 1:
        return px[:, :, 0].astype(np.float64)
    b, g, r = px[:, :, 0].astype(np.float64), px[:, :, 1].astype(np.float64), px[:, :, 2].astype(np.float64)
    return LUMA[0] * r + LUMA[1] * g + LUMA[2] * b


@sliced_udf(T.ArrayType(T.DoubleType()))
def gray_pixels(h: pd.Series, w: pd.Series, c: pd.Series, data: pd.Series) -> pd.Series:
    """One gray value per pixel, row-major, not rounded."""
    out = []
    for hh, ww, cc, dd in zip(h, w, c, data):
        out.append(None if dd is None else gray_of(_pixels(hh, ww, cc, dd)).reshape(-1))
    return pd.Series(out, dtype=object)


def resize_array(px: np.ndarray, oh: int, ow: int) -> np.ndarray:
    """Bilinear resize to ``oh x ow`` with pixel-centre sampling."""
    h, w = px.shape[:2]
    rows = np.clip((np.arange(oh) + 0.5) * h / oh - 0.5, 0, h - 1)
    cols = np.clip((np.arange(ow) + 0.5) * w / ow - 0.5, 0, w - 1)
    r0 = np.floor(rows).astype(int)
    c0 = np.floor(cols).astype(int)
    r1 = np.minimum(r0 + 1, h - 1)
    c1 = np.minimum(c0 + 1, w - 1)
    fr = (rows - r0)[:, None, None]
    fc = (cols - c0)[None, :, None]
    a = px.astype(np.float64)
    top = a[r0][:, c0] * (1 - fc) + a[r0][:, c1] * fc
    bottom = a[r1][:, c0] * (1 - fc) + a[r1][:, c1] * fc
    return top * (1 - fr) + bottom * fr


def halve_array(px: np.ndarray) -> np.ndarray:
    """Bilinear resize to ``floor(h/2) x floor(w/2)``."""
    return resize_array(px, px.shape[0] // 2, px.shape[1] // 2)


RESIZED = T.StructType(
    [
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("n_channels", T.IntegerType()),
        T.StructField("pixels", T.ArrayType(T.DoubleType())),
    ]
)


@sliced_udf(RESIZED)
def halve_pixels(h: pd.Series, w: pd.Series, c: pd.Series, data: pd.Series) -> pd.DataFrame:
    """Half-size image; images under 2 pixels on a side give a null height."""
    rows = []
    for hh, ww, cc, dd in zip(h, w, c, data):
        if dd is None or hh < 2 or ww < 2:
            rows.append((None, None, None, None))
            continue
        out = halve_array(_pixels(hh, ww, cc, dd))
        rows.append((out.shape[0], out.shape[1], int(cc), out.reshape(-1)))
    return pd.DataFrame(rows, columns=[f.name for f in RESIZED.fields])


def resize_pixels(height: int, width: int, image: list[Column]) -> Column:
    """Images stretched to ``height x width``."""

    @sliced_udf(RESIZED)
    def resize(h: pd.Series, w: pd.Series, c: pd.Series, data: pd.Series) -> pd.DataFrame:
        rows = [
            (None,) * 4 if dd is None else (height, width, int(cc), resize_array(_pixels(hh, ww, cc, dd), height, width).reshape(-1))
            for hh, ww, cc, dd in zip(h, w, c, data)
        ]
        return pd.DataFrame(rows, columns=[f.name for f in RESIZED.fields])

    return resize(*image)


TENSOR = T.StructType(
    [
        T.StructField("shape", T.ArrayType(T.IntegerType())),
        T.StructField("values", T.ArrayType(T.FloatType())),
    ]
)


@sliced_udf(TENSOR)
def tensor_of(h: pd.Series, w: pd.Series, c: pd.Series, data: pd.Series) -> pd.DataFrame:
    """Row-major gray ``[h, w, 1]`` or interleaved red, green, blue ``[h, w, 3]``."""
    rows = []
    for hh, ww, cc, dd in zip(h, w, c, data):
        if dd is None:
            rows.append((None, None))
            continue
        px = _pixels(hh, ww, cc, dd)
        if cc == 1:
            rows.append(([int(hh), int(ww), 1], px.reshape(-1).astype(np.float32)))
        else:
            rgb = px[:, :, [2, 1, 0]]
            rows.append(([int(hh), int(ww), 3], rgb.reshape(-1).astype(np.float32)))
    return pd.DataFrame(rows, columns=["shape", "values"])


def image_cols(prefix: str = "") -> list[Column]:
    return [F.col(prefix + n) for n in ("height", "width", "n_channels", "data")]


@sliced_udf(T.ArrayType(T.FloatType()))
def scaled_gray(h: pd.Series, w: pd.Series, c: pd.Series, data: pd.Series) -> pd.Series:
    """Gray samples of one-channel images divided by 255 (null for colour)."""
    out = []
    for hh, ww, cc, dd in zip(h, w, c, data):
        if dd is None or cc != 1:
            out.append(None)
        else:
            out.append(np.frombuffer(dd, dtype=np.uint8).astype(np.float32) / np.float32(255.0))
    return pd.Series(out, dtype=object)


@sliced_udf(T.BinaryType())
def gray_bytes(h: pd.Series, w: pd.Series, c: pd.Series, data: pd.Series) -> pd.Series:
    """8-bit gray samples: gray images unchanged, colour by luma truncated toward zero."""
    out = []
    for hh, ww, cc, dd in zip(h, w, c, data):
        if dd is None:
            out.append(None)
        else:
            g = gray_of(_pixels(hh, ww, cc, dd))
            out.append(np.trunc(g).astype(np.uint8).tobytes())
    return pd.Series(out, dtype=object)
