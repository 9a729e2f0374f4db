"""Texts of an Arrow batch as flat numpy arrays: bytes, words and word hashes.

Tasks work on whole slices of a batch at once, so no step runs per word in Python.
A word is a maximal run of bytes other than space and the control characters
9 to 13; those bytes never occur inside a multi-byte UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def mixed(h: np.ndarray) -> np.ndarray:
    """64-bit hashes with every input bit spread over all output bits."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES // 4), base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if len(have) <= 2 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each range, equal for equal contents wherever they lie."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * powers(_BASE, n), out=sums[1:])
    back = powers(pow(_BASE, -1, 1 << 64), n + 1)
    return mixed((sums[ends] - sums[starts]) * back[starts])


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, offsets)`` for runs of rows of about ``most`` bytes.

    Rows are never divided: a longer text makes a slice of its own.  Null counts as empty.
    """
    if column.null_count:
        column = column.fill_null("")
    if pa.types.is_large_string(column.type):
        kind = np.int64
    else:
        kind = np.int32
    offsets = np.frombuffer(column.buffers()[1], kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and where each text's words begin among them."""
    gap = np.ones(len(data) + 1, bool)
    gap[:-1] = SEPARATOR[data]
    head = np.zeros(len(data) + 1, bool)
    head[offsets] = True
    before = np.ones(len(data), bool)
    before[1:] = gap[:-2]
    starts = np.flatnonzero(~gap[:-1] & (before | head[:-1]))
    ends = np.flatnonzero(~gap[:-1] & (gap[1:] | head[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """64-bit hash of each word; ``lower`` first turns A-Z into a-z."""
    values = (LOWER[data] if lower else data).astype(np.uint64)
    values += np.uint64(1)
    return range_hashes(values, starts, ends)


def shingles(words: np.ndarray, word_offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and each text's offsets among them.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    counts = np.diff(word_offsets)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(n)])
    text = np.repeat(np.arange(len(n)), n)
    starts = np.arange(out[-1]) - out[text] + word_offsets[text]
    return range_hashes(words, starts, np.minimum(starts + size, word_offsets[text + 1])), out


def text_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive offsets; 0 for an empty range."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]
