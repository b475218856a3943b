import os
import struct
import zlib

import numpy as np
from pyspark.sql import Row
from pyspark.sql import functions as F

from lumen.functions.png import SIGNATURE, decode_png, encode_png
from lumen.operators.images import decoded, halve_array
from lumen.plans.serving import decode_payloads


def test_png_round_trip_all_kinds():
    rng = np.random.default_rng(0)
    for shape in [(5, 7), (4, 3, 3), (6, 2, 4), (1, 1)]:
        px = rng.integers(0, 256, size=shape, dtype=np.uint8)
        h, w, c, data = decode_png(encode_png(px))
        got = np.frombuffer(data, dtype=np.uint8).reshape(h, w, c)
        want = px if px.ndim == 3 else px[:, :, None]
        if want.shape[2] >= 3:
            want = want[:, :, [2, 1, 0] + ([3] if want.shape[2] == 4 else [])]
        assert np.array_equal(got, want)
    good = encode_png(np.zeros((3, 3), dtype=np.uint8))
    assert decode_png(good[:-5]) is None
    assert decode_png(b"") is None
    assert decode_png(b"not an image") is None


def test_halve_example_even_sides():
    px = np.arange(16, dtype=np.uint8).reshape(4, 4, 1)
    out = halve_array(px)
    assert out.shape == (2, 2, 1)
    assert out[0, 0, 0] == np.mean([0, 1, 4, 5])
    odd = halve_array(np.arange(15, dtype=np.uint8).reshape(3, 5, 1))
    assert odd.shape == (1, 2, 1)


def test_gray_and_tensors(spark):
    rgb = np.array([[[10, 20, 30], [255, 0, 0]]], dtype=np.uint8)
    df = spark.createDataFrame([Row(path="a", content=bytearray(encode_png(rgb)))])
    from lumen.operators.images import gray_pixels, image_cols, tensor_of
    dec = decoded(df)
    g = dec.select(gray_pixels(*image_cols()).alias("g")).first().g
    assert np.allclose(g, [0.299 * 10 + 0.587 * 20 + 0.114 * 30, 0.299 * 255])
    t = dec.select(tensor_of(*image_cols()).alias("t")).first().t
    assert t.shape == [1, 2, 3] and list(t.values) == [10, 20, 30, 255, 0, 0]


def test_request_of_any_length_is_read(spark):
    body = F.concat(F.lit('{"imageBase64":"'), F.repeat(F.lit("QUJD"), 6_000_000), F.lit('"}'))
    row = decode_payloads(spark.range(1).select("id", body.alias("body")), keep=("id",)).select("is_valid", F.length("content").alias("n")).first()
    assert row.is_valid and row.n == 18_000_000


def test_paeth_rows_decode():
    px = np.random.default_rng(3).integers(0, 256, (400, 400, 3)).astype(np.int32)
    left, up, diag = (np.pad(px, ((1, 0), (1, 0), (0, 0)))[a, b] for a, b in ((slice(1, None), slice(-1)), (slice(-1), slice(1, None)), (slice(-1), slice(-1))))
    kinds = np.arange(400) % 5
    paeth = np.stack([abs(up - diag), abs(left - diag), abs(left + up - 2 * diag)]).argmin(0)
    guess = np.choose(kinds[:, None, None], [0 * px, left, up, (left + up) // 2, np.choose(paeth, [left, up, diag])])
    raw = np.concatenate([kinds[:, None], ((px - guess) & 255).reshape(400, -1)], 1).astype(np.uint8).tobytes()
    chunk = lambda kind, data: struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))
    png = SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", 400, 400, 8, 2, 0, 0, 0)) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")
    assert decode_png(png) == (400, 400, 3, px[:, :, ::-1].astype(np.uint8).tobytes())
