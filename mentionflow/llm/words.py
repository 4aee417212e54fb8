"""Vectorised word splitting and hashing over whole Arrow columns of text."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Space and the control characters tab to carriage return.
BLANKS = bytes([0x20, *range(0x09, 0x0E)])
#: All ASCII characters but digits and letters.
PUNCTUATION = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

#: Bytes hashed at once, which bounds the working memory; only a longer single word exceeds it.
CHUNK = 1 << 19
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


@lru_cache(maxsize=1)
def _usual_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(BASE, 2 * CHUNK), _powers(INVERSE, 2 * CHUNK)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2^64. Only the usual number of them is kept."""
    if n <= 2 * CHUNK:
        return tuple(x[:n] for x in _usual_powers())
    return _powers(BASE, n), _powers(INVERSE, n)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all 64 bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random-looking value for each byte, so that short words hash far apart.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@dataclass
class Words:
    """Words of a column of texts in order: their hashes, and where each text's words begin (one entry more than texts)."""

    hashes: np.ndarray
    bounds: np.ndarray


def release_memory() -> None:
    """Give freed memory back to the system. Python workers live on after a task and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that arrays with a value for each byte or word stay small."""
    for batch in batches:
        for low in range(0, len(batch), rows):
            yield batch.slice(low, rows)
        del batch
        release_memory()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after another, and the bounds of each text. Null texts are empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any stretch of `data` follows; one entry more than bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(len(data))[0], out=sums[1:])
    return sums


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of the `width` bytes from every position on."""
    n = max(0, len(data) + 1 - width)
    sums = prefix_sums(data)
    return mix((sums[len(sums) - n :] - sums[:n]) * powers(n)[1])


def _chunks(data: np.ndarray, bounds: np.ndarray, inner: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about CHUNK bytes that end at a separator or between two texts."""
    low = 0
    while low < len(data):
        high = low + CHUNK
        if high < len(data):
            limit = int(bounds[np.searchsorted(bounds, high)])
            while high < limit:
                gap = np.flatnonzero(~inner[data[high : min(limit, high + 4096)]])
                if len(gap):
                    high += int(gap[0])
                    break
                high = min(limit, high + 4096)
        high = min(high, len(data))
        yield low, high
        low = high


def split_words(column: pa.Array, separators: bytes) -> Words:
    """Split texts at separator bytes, lower-case A to Z and hash each word with 64 bits."""
    data, bounds = text_bytes(column)
    inner = np.ones(256, bool)
    inner[list(separators)] = False
    hashes, starts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for low, high in _chunks(data, bounds, inner):
        part = data[low:high]
        word = inner[part]
        edge = np.ones(len(part) + 1, bool)
        edge[1:-1] = word[1:] != word[:-1]
        edge[bounds[slice(*np.searchsorted(bounds, [low, high]))] - low] = True
        cuts = np.flatnonzero(edge)
        keep = word[cuts[:-1]]
        begin, end = cuts[:-1][keep], cuts[1:][keep]
        sums = prefix_sums(LOWER[part])
        hashes.append(mix((sums[end] - sums[begin]) * powers(len(part))[1][begin]))
        starts.append(begin + low)
    return Words(np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds))


def shingle_hashes(words: Words, width: int) -> Words:
    """Hashes of every run of `width` words within a text; a shorter text that has words is one run."""
    counts = np.diff(words.bounds)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    begin = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], runs)
    length = np.repeat(np.minimum(counts, width), runs)
    out = length.astype(np.uint64)
    for k in range(width):
        has = k < length
        step = words.hashes[np.minimum(begin + k, len(words.hashes) - 1)] if len(begin) else words.hashes[:0]
        out = np.where(has, mix(out * np.uint64(BASE) + step), out)
    return Words(out, bounds)
