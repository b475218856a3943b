"""Order suffixes of a byte array by their first bytes."""

from __future__ import annotations

import numpy as np

DIGIT = 8


def digits(data: np.ndarray, at: np.ndarray, size: int = DIGIT) -> np.ndarray:
    """``size`` bytes from each position as one number, the first byte the highest."""
    value = np.zeros(len(at), np.uint64)
    for k in range(size):
        value = (value << np.uint64(8)) | data[at + k]
    return value


def group_prefixes(data: np.ndarray, at: np.ndarray, length: int, shallow: int = 16) -> np.ndarray:
    """Number the suffixes at ``at`` by their first ``length`` bytes, in order; equal prefixes share a number.

    The sort goes digit by digit of eight bytes, as multikey quicksort goes character by character. Past the
    ``shallow`` depth only suffixes that are still tied go on, and those that agree with all of their group on the
    next digit pass it without being sorted.
    """
    group = np.zeros(len(at), np.int64)
    live = np.arange(len(at))
    for depth in range(0, length, DIGIT):
        if not len(live):
            break
        value = digits(data, at[live] + depth, min(DIGIT, length - depth))
        own = group[live]
        if depth >= shallow:
            lead = np.zeros(len(at), np.uint64)
            lead[own] = value
            mixed = np.zeros(len(at), bool)
            mixed[own[value != lead[own]]] = True
            sort = np.flatnonzero(mixed[own])
        else:
            sort = np.arange(len(live))
        order = sort[np.lexsort((value[sort], own[sort]))]
        v, g = value[order], own[order]
        new = np.concatenate(([True], (v[1:] != v[:-1]) | (g[1:] != g[:-1])))[: len(order)]
        begins = np.concatenate(([True], g[1:] != g[:-1]))[: len(order)]
        place = np.arange(len(order))
        # A group's number is the count of smaller suffixes, so its parts can be numbered without moving the others.
        part = np.maximum.accumulate(np.where(new, place, 0)) - np.maximum.accumulate(np.where(begins, place, 0))
        group[live[order]] = g + part
        if depth + DIGIT >= shallow:
            many = np.bincount(group[live], minlength=len(at))
            live = live[many[group[live]] > 1]
    return group
