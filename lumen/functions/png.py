"""A small PNG codec for image bytes held in a table column.

Spark's ``image`` source decodes files, not binary columns, so image tables
read with ``binaryFile`` (or stored in Parquet) are decoded inside tasks with
this helper.  It covers non-interlaced 8-bit PNG (gray, gray+alpha, RGB,
RGBA, palette); anything else -- other formats, truncated or corrupt data,
bad checksums -- decodes to ``None``.  Samples are returned the way Spark's
image source lays them out: row-major, channels interleaved blue, green, red
(alpha last), gray as one channel.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
_SAMPLES = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


def _chunks(data: bytes):
    pos = 8
    while pos + 8 <= len(data):
        length, kind = struct.unpack(">I4s", data[pos : pos + 8])
        end = pos + 12 + length
        if end > len(data):
            return
        body = data[pos + 8 : pos + 8 + length]
        (crc,) = struct.unpack(">I", data[pos + 8 + length : end])
        if zlib.crc32(kind + body) & 0xFFFFFFFF != crc:
            return
        yield kind, body
        if kind == b"IEND":
            return
        pos = end


def _paeth(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    p = a + b - c
    pa, pb, pc = np.abs(p - a), np.abs(p - b), np.abs(p - c)
    return np.where((pa <= pb) & (pa <= pc), a, np.where(pb <= pc, b, c))


def _unfilter(rows: np.ndarray, bpp: int) -> np.ndarray:
    """Samples of filtered rows, each led by its filter type.

    A sample depends on those to the left, above and diagonally above, so all samples of one falling diagonal can
    be restored at once. Rows that only look left or up are restored whole.
    """
    kinds, h = rows[:, 0], len(rows)
    if kinds.max() > 4:
        raise ValueError("bad filter")
    line = rows[:, 1:].reshape(h, -1, bpp).astype(np.int32)
    w = line.shape[1]
    out = np.zeros((h + 1, w + 1, bpp), dtype=np.int32)
    if kinds.max() < 3:
        for y, kind in enumerate(kinds):
            cur = np.cumsum(line[y], axis=0) if kind == 1 else line[y] + out[y, 1:] if kind == 2 else line[y]
            out[y + 1, 1:] = cur & 255
    else:
        for step in range(h + w - 1):
            y = np.arange(max(0, step - w + 1), min(h, step + 1))
            x = step - y
            left, up, diag = out[y + 1, x], out[y, x + 1], out[y, x]
            guess = np.choose(kinds[y, None], [np.zeros_like(left), left, up, (left + up) >> 1, _paeth(left, up, diag)])
            out[y + 1, x + 1] = (line[y, x] + guess) & 255
    return out[1:, 1:].astype(np.uint8)


def decode_png(data: bytes | None) -> tuple[int, int, int, bytes] | None:
    """``(height, width, n_channels, samples)`` or ``None`` when not decodable."""
    if not data or len(data) < 8 or bytes(data[:8]) != SIGNATURE:
        return None
    data = bytes(data)
    header = palette = transparency = None
    idat = []
    ended = False
    for kind, body in _chunks(data):
        if kind == b"IHDR" and len(body) == 13:
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            palette = body
        elif kind == b"tRNS":
            transparency = body
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            ended = True
    if not ended or header is None or not idat:
        return None
    width, height, depth, ctype, _, _, interlace = header
    if depth != 8 or interlace != 0 or ctype not in _SAMPLES or width == 0 or height == 0:
        return None
    spp = _SAMPLES[ctype]
    try:
        inflater = zlib.decompressobj()
        raw = inflater.decompress(b"".join(idat))
        if not inflater.eof:
            return None
    except zlib.error:
        return None
    stride = width * spp
    if len(raw) < height * (stride + 1):
        return None
    rows = np.frombuffer(raw, dtype=np.uint8, count=height * (stride + 1)).reshape(height, stride + 1)
    try:
        px = _unfilter(rows, spp).reshape(height, width, spp)
    except ValueError:
        return None
    if ctype == 0:
        return height, width, 1, px.tobytes()
    if ctype == 3:
        if palette is None or len(palette) % 3:
            return None
        pal = np.frombuffer(palette, dtype=np.uint8).reshape(-1, 3)
        idx = px[:, :, 0]
        if idx.max(initial=0) >= len(pal):
            return None
        rgb = pal[idx]
        if transparency:
            alpha = np.full(len(pal), 255, dtype=np.uint8)
            t = np.frombuffer(transparency, dtype=np.uint8)[: len(pal)]
            alpha[: len(t)] = t
            bgra = np.dstack([rgb[:, :, ::-1], alpha[idx]])
            return height, width, 4, bgra.tobytes()
        return height, width, 3, rgb[:, :, ::-1].tobytes()
    if ctype == 4:
        g, a = px[:, :, 0], px[:, :, 1]
        return height, width, 4, np.dstack([g, g, g, a]).tobytes()
    if ctype == 2:
        return height, width, 3, px[:, :, ::-1].tobytes()
    bgra = np.dstack([px[:, :, 2], px[:, :, 1], px[:, :, 0], px[:, :, 3]])
    return height, width, 4, bgra.tobytes()


def encode_png(pixels: np.ndarray) -> bytes:
    """PNG bytes of an ``h x w`` (gray) or ``h x w x c`` uint8 array.

    Channels are taken as gray (1), RGB (3) or RGBA (4), in that order.
    """
    px = np.asarray(pixels, dtype=np.uint8)
    if px.ndim == 2:
        px = px[:, :, None]
    h, w, c = px.shape
    ctype = {1: 0, 3: 2, 4: 6}[c]
    raw = b"".join(b"\x00" + px[y].tobytes() for y in range(h))

    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    header = struct.pack(">IIBBBBB", w, h, 8, ctype, 0, 0, 0)
    return SIGNATURE + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")
