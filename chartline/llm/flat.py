"""Whole batches of texts as flat byte arrays, hashed with numpy.

Texts stay in one contiguous UTF-8 buffer, so hashing words and shingles costs a few array
passes per byte and no Python object per word. Batches are cut into pieces of about a
megabyte, which bounds the memory of a task by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORD_CODES = _BYTE_CODES.copy()
_WORD_CODES[:33] = 0


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest array seen."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, n: int) -> None:
        if len(cls.up) < n:
            size = max(n, 2 * PIECE_BYTES)
            cls.up = np.cumprod(np.r_[np.uint64(1), np.full(size, _BASE, np.uint64)], dtype=np.uint64)
            cls.down = np.cumprod(np.r_[np.uint64(1), np.full(size, _INVERSE, np.uint64)], dtype=np.uint64)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts (nulls are empty)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    starts = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[starts[0] : starts[-1]], starts - starts[0]


def pieces(batches: Iterable[pa.RecordBatch], column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // limit
        cuts = np.r_[0, np.flatnonzero(np.diff(part)) + 1, len(part)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b > a:
                yield batch.slice(a, b - a)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every lower-cased word (run without white space) and each text's first word."""
    data, starts = flat_bytes(pc.utf8_lower(texts))
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    _Powers.to(n)
    solid = data > 32
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    inner = starts[:-1][starts[:-1] < n]
    begins[inner] = solid[inner]
    first = np.flatnonzero(begins)
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    sums = np.add.reduceat(_WORD_CODES[data] * _Powers.up[:n], first)
    return mix(sums * _Powers.down[first]), np.searchsorted(first, starts)


def shingles(texts: pa.Array, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``words`` words, text after text, and where each text's begin.

    A text with fewer words has one shingle made of all of them; a text without words has none.
    """
    hashed, starts = word_hashes(texts)
    counts = np.diff(starts)
    if not len(hashed):
        return hashed, np.zeros(len(starts), np.int64)
    owner = np.repeat(np.arange(len(counts)), counts)
    left = starts[1:][owner] - np.arange(len(hashed))
    total = np.zeros(len(hashed), np.uint64)
    for k in range(words):
        part = np.zeros(len(hashed), np.uint64)
        part[: max(0, len(hashed) - k)] = hashed[k:]
        total = total * np.uint64(_BASE) + np.where(left > k, part, np.uint64(0))
    whole = (left >= words) | ((counts[owner] < words) & (left == counts[owner]))
    return mix(total[whole]), np.r_[0, np.cumsum(np.where(counts >= words, counts - words + 1, np.minimum(counts, 1)))]


def unique_by_text(values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values in ascending order, and where each text's begin."""
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.searchsorted(owner[new], np.arange(len(starts)))


def binaries(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """One binary value per text holding its slice of ``values``."""
    data = np.ascontiguousarray(values)
    offsets = (starts * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Consecutive rows with equal integer keys, from batches sorted by these keys."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys], 1)
        cuts = np.r_[0, np.flatnonzero((values[1:] != values[:-1]).any(1)) + 1, len(values)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if held and (values[a] != last).any():
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = values[a]
    if held:
        yield pa.Table.from_batches(held)
