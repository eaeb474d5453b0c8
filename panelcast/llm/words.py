"""Vectorised splitting and hashing of the texts in an Arrow batch.

A task works through its batches in slices of bounded size, so its memory follows the
longest single text and not the batch or the table. Words are found and hashed on the
UTF-8 bytes of all texts of a slice at once.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """Boolean table over the 256 byte values; true inside the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


# Words are runs of anything but ASCII white space.
BLANKS = ~byte_table((0x20, 0x20), (0x09, 0x0D))
# Words are runs of ASCII letters and digits and everything beyond ASCII.
ALPHANUMERIC = byte_table((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
# Maps A-Z to a-z and leaves the other bytes alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def give_back() -> None:
    """Return freed memory to the system: a Python worker lives on after its task, beside the next one's."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def slices(batches: Iterable[pa.RecordBatch], column: str | int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into row ranges whose ``column`` holds about ``limit`` bytes; a longer text stands alone."""
    try:
        yield from _slices(batches, column, limit)
    finally:
        give_back()


def _slices(batches: Iterable[pa.RecordBatch], column: str | int, limit: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.diff(_offsets(batch.column(column)))
        first, total = 0, 0
        for row, size in enumerate(sizes.tolist()):
            if total and total + size > limit:
                yield batch.slice(first, row - first)
                first, total = row, 0
            total += size
        yield batch.slice(first)


def _offsets(column: pa.Array) -> np.ndarray:
    wide = pa.types.is_large_string(column.type)
    raw = column.buffers()[1]
    if raw is None or not raw.size:
        return np.zeros(len(column) + 1, np.int64)
    kind = np.int64 if wide else np.int32
    return np.frombuffer(raw, kind, len(column) + 1, column.offset * kind().itemsize).astype(np.int64)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts (one more entry for the end). Null is empty."""
    if column.null_count:
        column = column.fill_null("")
    offsets = _offsets(column)
    raw = column.buffers()[2]
    if raw is None or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(raw, np.uint8, int(offsets[-1] - offsets[0]), int(offsets[0])), offsets - offsets[0]


class Words:
    """Words of the texts of one slice: byte spans, hashes, and the words of each text as a range."""

    def __init__(self, data: np.ndarray, texts: np.ndarray, kind: np.ndarray = BLANKS):
        self.data, self.texts = data, texts
        inside = np.zeros(len(data) + 1, bool)
        np.take(kind, data, out=inside[:-1])
        before = np.empty_like(inside)
        before[0], before[1:] = False, inside[:-1]
        before[texts[:-1]] = False
        self.starts = np.flatnonzero(inside & ~before)
        after = np.zeros(len(data) + 2, bool)
        after[:-1] = inside
        after[texts] = False
        self.ends = np.flatnonzero(inside[:-1] & ~after[1:-1]) + 1
        #: word number at which each text starts, one more entry for the end
        self.first = np.searchsorted(self.starts, texts)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return span_hashes(self.data, self.starts, self.ends, seed)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the finaliser of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@cache
def _byte_values(seed: int) -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed * 7919))


_BASE = 0xD1342543DE82EF95


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    out = np.ones(max(1, n), np.uint64)
    done = 1
    while done < n:
        step = np.uint64(pow(base, done, 1 << 64))
        out[done : 2 * done] = out[: min(done, n - done)] * step
        done *= 2
    return out


@cache
def _kept_powers(inverse: bool) -> np.ndarray:
    return _powers(pow(_BASE, -1, 1 << 64) if inverse else _BASE, SLICE_BYTES + (SLICE_BYTES >> 1))


def powers(n: int, inverse: bool = False) -> np.ndarray:
    kept = _kept_powers(inverse)
    return kept[:n] if n <= len(kept) else _powers(pow(_BASE, -1, 1 << 64) if inverse else _BASE, n)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit polynomial hash of each byte span, from one running sum over the data."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values(seed)[data] * powers(len(data)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(len(data) + 1, inverse=True)[starts] + np.uint64(seed))


def window_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every ``length`` consecutive values, by position of the first."""
    n = len(values) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = values[length - 1 :].copy()
    for j in range(length - 2, -1, -1):
        out *= np.uint64(_BASE)
        out += values[j : j + n]
    return mix(out)


def window_starts(words: Words, length: int) -> np.ndarray:
    """Numbers of the words at which a window of ``length`` words lies within one text."""
    ok = np.zeros(len(words) + 1, np.int32)
    full = words.counts >= length
    np.add.at(ok, words.first[:-1][full], 1)
    np.add.at(ok, words.first[1:][full] - length + 1, -1)
    return np.flatnonzero(np.cumsum(ok[:-1]) > 0)


def signed(values: np.ndarray) -> pa.Array:
    """64-bit hashes as an Arrow long column."""
    return pa.array(values.view(np.int64))


def cut(data: np.ndarray, texts: np.ndarray, keep: np.ndarray, like: pa.Array) -> pa.Array:
    """The texts made of the bytes to keep; null where ``like`` is null."""
    ends = np.concatenate([[0], np.cumsum(keep)])[texts]
    raw = pa.py_buffer(np.ascontiguousarray(data[keep]))
    made = pa.LargeStringArray.from_buffers(len(texts) - 1, pa.py_buffer(ends.astype(np.int64)), raw).cast(pa.string())
    return pc.if_else(like.is_null(), pa.scalar(None, pa.string()), made) if like.null_count else made


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in any of the ranges."""
    change = np.zeros(n + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0


def repeated(values: np.ndarray) -> np.ndarray:
    """Which values occur twice or more."""
    order = np.argsort(values)
    same = values[order][1:] == values[order][:-1]
    out = np.zeros(len(values), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out
