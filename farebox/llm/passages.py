"""Repeated substrings of a few texts, by interval expansion on a
Burrows-Wheeler transform.

Suffixes are sorted as far as the length asked for. Backward extension then
goes breadth-first over the transform: all strings of one byte, of two bytes,
and so on. Where an interval of a string of n bytes ends, the two suffixes on
either side share n-1 bytes; each boundary is settled by the first interval
that ends there, so common prefixes come out by increasing length, and the
search stops at the length asked for. Boundaries still open then lie between
suffixes that share at least that many bytes.
"""

from __future__ import annotations

import numpy as np


def _suffixes(codes: np.ndarray, symbols: int, length: int) -> np.ndarray:
    """Suffix starts, sorted by their first ``length`` symbols at least."""
    bits = max(int(symbols - 1).bit_length(), 1)
    known = 62 // bits
    padded = np.concatenate([codes.astype(np.int64), np.zeros(known, np.int64)])
    key = np.zeros(len(codes), np.int64)
    for i in range(known):
        key = key << bits | padded[i:i + len(codes)]
    while True:
        order = np.argsort(key)
        if known >= length:
            return order
        ranked = key[order]
        rank = np.empty(len(codes) + known, np.int64)
        rank[len(codes):] = 0
        rank[order] = np.cumsum(np.append(1, ranked[1:] != ranked[:-1]))
        key = rank[:len(codes)] << 31 | rank[known:known + len(codes)]
        known *= 2


def repeated_starts(texts: list[bytes], weights: list[int], length: int) -> list[np.ndarray]:
    """For each text, at which places a string of ``length`` bytes starts that
    also starts elsewhere in the texts. ``weights`` says how often each text
    counts: strings of a text with weight 2 are repeated in any case."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes + 1)
    present = np.flatnonzero(np.bincount(data, minlength=256))
    code = np.zeros(256, np.int64)
    code[present] = np.arange(1, len(present) + 1)
    # Symbol 0 closes each text; no string is extended by it.
    n, symbols = int(ends[-1]), len(present) + 1
    codes = np.zeros(n, np.int64)
    inside = np.ones(n, bool)
    inside[ends - 1] = False
    codes[inside] = code[data]
    order = _suffixes(codes, symbols, length)
    before = codes[order - 1]
    # seen[i, c]: where the suffixes that start with c and go on like one of the first i suffixes end.
    seen = np.zeros((n + 1, symbols), np.int32)
    seen[np.arange(1, n + 1), before] = 1
    np.cumsum(seen, axis=0, out=seen)
    seen += np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=symbols))[:-1]]).astype(np.int32)
    open_boundary = np.ones(n + 1, bool)
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        lows, highs = seen[low, 1:].ravel(), seen[high, 1:].ravel()
        new = np.flatnonzero(highs > lows)
        new = new[open_boundary[highs[new]]]
        # Of intervals with one end, the first stays; any is as good.
        highs, at = np.unique(highs[new], return_index=True)
        low, high = lows[new][at], highs
        open_boundary[high] = False
        if not len(high):
            break
    text_of = np.searchsorted(ends, order, side="right")
    long_enough = order + length < ends[text_of]
    joined = open_boundary[:n] & long_enough & np.append(False, long_enough[:-1])
    run = np.cumsum(~joined) - 1
    often = np.bincount(run, weights=np.asarray(weights)[text_of])[run] >= 2
    repeated = np.zeros(n, bool)
    repeated[order] = often & long_enough
    return [repeated[end - size - 1:max(end - length, end - size - 1)] for end, size in zip(ends, sizes)]
