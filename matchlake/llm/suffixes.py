"""Suffix arrays of byte strings in numpy."""

from __future__ import annotations

import numpy as np

_LANE = 64


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order (Larsson and Sadakane).

    The first sort takes eight bytes.  Each round then sorts the groups that are still tied by the rank of
    what follows, which doubles the depth; positions that are alone in their group are left alone.
    """
    n = len(data)
    padded = np.zeros(n + 8, dtype=np.uint64)
    padded[:n] = data
    key = np.zeros(n, dtype=np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i : i + n]
    order = np.argsort(key, kind="stable")
    key = key[order]
    head = np.concatenate([[True], key[1:] != key[:-1]])
    slots = np.arange(n)
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(head, slots, 0))
    length = 8
    while length < 2 * n:
        tied = ~head
        tied[:-1] |= ~head[1:]
        slots = slots[tied]
        if not len(slots):
            break
        own = order[slots]
        # of tied suffixes that end here, the shorter one comes first
        follows = np.where(own + length < n, n + rank[np.minimum(own + length, n - 1)], n - own)
        key = rank[own] * (2 * n + 1) + follows
        sorting = np.argsort(key, kind="stable")
        key, own = key[sorting], own[sorting]
        order[slots] = own
        head = np.concatenate([[True], key[1:] != key[:-1]])
        rank[own] = np.maximum.accumulate(np.where(head, slots, 0))
        length *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """For each place of a suffix array, the bytes its suffix shares with the one before, at most ``limit`` (Kasai).

    The suffix one byte further on shares at most one byte less.  The text is cut into lanes that
    use this from their second position on and advance together.
    """
    n = len(data)
    before = np.full(n, -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, dtype=np.int64)
    starts = np.arange(0, n, _LANE)
    count = np.zeros(len(starts), dtype=np.int64)
    for step in range(min(_LANE, n)):
        at = starts + step
        if at[-1] >= n:
            at = at[:-1]
        other, count = before[at], np.maximum(count[: len(at)] - 1, 0)
        count[other < 0] = 0
        room = np.minimum(limit, n - np.maximum(at, other))
        going = np.flatnonzero((other >= 0) & (count < room))
        while len(going):
            here = count[going]
            going = going[data[at[going] + here] == data[other[going] + here]]
            count[going] += 1
            going = going[count[going] < room[going]]
        shared[at] = count
    return shared[order]
