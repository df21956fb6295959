"""Whole texts of an Arrow column as flat numpy arrays.

The trained scorers and the signature builder read every byte of a corpus.
They do so on the column's own buffers, a few megabytes of rows at a time, so
a task's memory depends on its longest text and not on its partition. A word
is a maximal run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; ``A-Z`` hash like ``a-z``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

IS_WORD = np.ones(256, dtype=bool)
IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

_random = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_CASED_BYTE_VALUE = _BYTE_VALUE.copy()
_BYTE_VALUE[ord("A"):ord("Z") + 1] = _BYTE_VALUE[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets into the bytes) over all rows.

    A chunk holds whole rows: up to ``max_bytes``, or one longer row. NULL
    counts as the empty text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    if not n:
        return
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(ends, ends[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, data[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and each row's first word (plus the total)."""
    return runs(IS_WORD[data], offsets)


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of set flags, and each row's first run (plus the total)."""
    bounds = offsets[:-1][offsets[:-1] < len(inside)]
    before = np.empty_like(inside)
    before[1:] = inside[:-1]
    before[bounds] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros_like(inside)
    after[:-1] = inside[1:]
    after[bounds[bounds > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64-bit result."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        base = _BASE if kind == "up" else pow(_BASE, -1, 2**64)
        row = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        row[0] = 1
        _powers[kind] = np.multiply.accumulate(row)
    return _powers[kind][:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, cased: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte span, from one running polynomial sum; ``cased`` tells ``A`` from ``a``."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_CASED_BYTE_VALUE if cased else _BYTE_VALUE)[data] * _power("up", len(data)), out=total[1:])
    return mix((total[ends] - total[starts]) * _power("down", len(data) + 1)[starts])


def row_shingles(hashes: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's ``width``-word shingles, and where each row's begin.

    A row of fewer words has one shingle, its whole sequence; a row without
    words has none.
    """
    counts = np.diff(rows)
    step = np.uint64(0xA24BAED4963EE407)
    joined = np.zeros(len(hashes), np.uint64)
    n = len(hashes) - width + 1
    if n > 0:
        for k in range(width):
            joined[:n] = joined[:n] * step + hashes[k:k + n]
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    for k in range(1, width):
        first = rows[:-1][counts == k]
        short = np.full(len(first), k, np.uint64)
        for i in range(k):
            short = short * step + hashes[first + i]
        joined[first] = short
    starts = np.concatenate([[0], np.cumsum(sizes)])
    take = np.arange(starts[-1]) + np.repeat(rows[:-1] - starts[:-1], sizes)
    return mix(joined[take]), starts


def as_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow column of the UTF-8 texts between neighbouring offsets."""
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, [
        None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])
