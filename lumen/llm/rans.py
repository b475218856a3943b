"""Static range asymmetric numeral system over whole arrays.

A page holds one frequency table and independent blocks of symbols. A block is written in interleaved lanes: lane
``j`` has the symbols ``j``, ``j + LANES`` and so on, and all lanes share one stream of 32-bit words. All blocks of
a page are coded side by side; any one of them can be decoded alone from its checkpoint.

Page layout (little-endian): ``MAGIC``, number of ids, of symbols in the table and of blocks (u32 each); the
symbols (u32) and their frequencies (u32); for each block where its words begin (u32, the checkpoint) and the CRC-32
of its ids (u32); the lanes' final states (u64); the words (u32).
"""

from __future__ import annotations

import zlib

import numpy as np

MAGIC = 0x314E4152
BITS = 18
LANES = 32
BLOCK = 1 << 14
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_BITS = np.uint64(BITS)


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale positive counts to sum to ``2**BITS``, each at least 1."""
    room = (1 << BITS) - len(counts)
    if room < 0:
        raise ValueError(f"more than {1 << BITS} different symbols in one page")
    scaled = counts * room // counts.sum() + 1
    scaled[np.argmax(scaled)] += (1 << BITS) - scaled.sum()
    return scaled


def encode(ids: np.ndarray) -> bytes:
    """One page with all ``ids`` (unsigned 32-bit). Memory follows the largest id, as token ids are small."""
    ids = np.asarray(ids, np.uint32)
    blocks = -(-len(ids) // BLOCK)
    head = lambda symbols: np.array([MAGIC, len(ids), symbols, blocks], "<u4").tobytes()
    if not len(ids):
        return head(0)
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    freq = frequencies(counts[symbols])
    number = np.zeros(len(counts), np.int32)
    number[symbols] = np.arange(len(symbols))
    begin = np.cumsum(freq) - freq
    full = np.full(blocks * BLOCK, np.argmax(freq), np.int32)
    full[: len(ids)] = number[ids]
    steps = full.reshape(blocks, BLOCK // LANES, LANES).transpose(1, 0, 2).reshape(BLOCK // LANES, -1)
    freq64, begin64 = freq.astype(np.uint64), begin.astype(np.uint64)
    state = np.full(steps.shape[1], _LOW)
    words = np.zeros(steps.shape, np.uint32)
    sent = np.zeros(steps.shape, bool)
    for t in range(len(steps) - 1, -1, -1):
        f = freq64[steps[t]]
        sent[t] = over = state >= (f << np.uint64(63 - BITS))
        words[t] = state & np.uint64(0xFFFFFFFF)
        state = np.where(over, state >> _WORD, state)
        whole = state // f
        state = (whole << _BITS) + (state - whole * f) + begin64[steps[t]]
    by_block = lambda x: x.reshape(-1, blocks, LANES).transpose(1, 0, 2).reshape(blocks, -1)
    sent, words = by_block(sent), by_block(words)
    check = [zlib.crc32(ids[k * BLOCK : (k + 1) * BLOCK].astype("<u4").tobytes()) for k in range(blocks)]
    checkpoint = np.cumsum(sent.sum(1)) - sent.sum(1)
    parts = [(symbols, "<u4"), (freq, "<u4"), (checkpoint, "<u4"), (np.array(check), "<u4"), (state, "<u8"), (words[sent], "<u4")]
    return head(len(symbols)) + b"".join(x.astype(kind).tobytes() for x, kind in parts)


def decode(page: bytes) -> np.ndarray:
    """The ids of a page. A damaged page raises ``ValueError``."""
    magic, total, n_symbols, blocks = np.frombuffer(page, "<u4", 4).tolist()
    if magic != MAGIC:
        raise ValueError("not a page of token ids")
    if not total:
        return np.zeros(0, np.uint32)
    at = 16

    def take(count: int, kind: str = "<u4") -> np.ndarray:
        nonlocal at
        found = np.frombuffer(page, kind, count, at)
        at += found.nbytes
        return found

    symbols, freq, pointer, check = take(n_symbols), take(n_symbols), take(blocks).astype(np.int64), take(blocks)
    state = take(blocks * LANES, "<u8").copy()
    words = np.append(take((len(page) - at) // 4), np.uint32(0)).astype(np.uint64)
    slots = np.repeat(np.arange(n_symbols, dtype=np.uint32), freq)
    if len(slots) != 1 << BITS:
        raise ValueError("damaged frequency table")
    freq64 = freq.astype(np.uint64)
    bias = np.arange(1 << BITS, dtype=np.uint64) - np.repeat(np.cumsum(freq64) - freq64, freq)
    out = np.empty((BLOCK // LANES, blocks * LANES), np.uint32)
    for t in range(len(out)):
        slot = (state & np.uint64((1 << BITS) - 1)).astype(np.int64)
        out[t] = found = slots[slot]
        state = freq64[found] * (state >> _BITS) + bias[slot]
        low = (state < _LOW).reshape(blocks, LANES)
        place = np.cumsum(low, 1)
        source = np.minimum(pointer[:, None] + place - 1, len(words) - 1).ravel()
        state = np.where(low.ravel(), (state << _WORD) | words[source], state)
        pointer = pointer + place[:, -1]
    ids = symbols[out.reshape(-1, blocks, LANES).transpose(1, 0, 2).ravel()[:total]]
    for k in range(blocks):
        if zlib.crc32(ids[k * BLOCK : (k + 1) * BLOCK].astype("<u4").tobytes()) != check[k]:
            raise ValueError(f"checksum of block {k} doesn't match")
    return ids
