"""Suffix arrays by the difference-cover algorithm, on numpy arrays."""

from __future__ import annotations

import numpy as np

#: Symbols and ranks take 21 bits each, so that three fit one sort key.
_BITS = 21
MOST_SYMBOLS = (1 << _BITS) - 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Where each suffix starts, in sorted order. Symbols are positive and below 2**21.

    The suffixes at positions 1 and 2 modulo 3 are sampled: their leading triples are sorted
    and named, and the string of names is sorted by recursion unless all names differ. The
    remaining suffixes are sorted by one symbol and the rank behind it, then merged in.
    """
    n = len(symbols)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), np.int64)
    text = np.zeros(n + 4, np.int64)
    text[:n] = symbols
    sampled = np.r_[np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)]
    triples = (text[sampled] << 2 * _BITS) | (text[sampled + 1] << _BITS) | text[sampled + 2]
    different, names = np.unique(triples, return_inverse=True)
    order = np.argsort(names) if len(different) == len(sampled) else suffix_array(names + 1)
    rank = np.zeros(n + 4, np.int64)
    rank[sampled[order]] = np.arange(1, len(sampled) + 1)
    known = sampled[order]
    known = known[known < n]

    rest = np.arange(0, n, 3)
    rest = rest[np.argsort((text[rest] << _BITS) | rank[rest + 1])]
    ones, twos = known[known % 3 == 1], known[known % 3 == 2]

    def pair(i: np.ndarray) -> np.ndarray:
        return (text[i] << _BITS) | rank[i + 1]

    def triple(i: np.ndarray) -> np.ndarray:
        return (text[i] << 2 * _BITS) | (text[i + 1] << _BITS) | rank[i + 2]

    before = np.searchsorted(pair(ones), pair(rest)) + np.searchsorted(triple(twos), triple(rest))
    merged = np.zeros(n, np.int64)
    at = before + np.arange(len(rest))
    merged[at] = rest
    others = np.ones(n, bool)
    others[at] = False
    merged[others] = known
    return merged


def prefix_classes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A class number for each of these starts, equal where the next ``length`` bytes are equal.

    Equal prefixes stand side by side in the suffix array, so each is compared with the next.
    """
    wanted = np.full(len(data), -1, np.int64)
    wanted[starts] = np.arange(len(starts))
    order = wanted[suffix_array(data.astype(np.int64) + 1)]
    order = order[order >= 0]
    new = np.ones(len(order), np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(data, length)
    for low in range(1, len(order), 1 << 16):
        part = starts[order[low - 1 : low + (1 << 16)]]
        held = windows[part]
        new[low : low + (1 << 16)] = (held[1:] != held[:-1]).any(1)
    classes = np.zeros(len(starts), np.int64)
    classes[order] = np.cumsum(new)
    return classes
