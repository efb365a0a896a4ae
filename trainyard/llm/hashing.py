"""Vectorised word hashes over Arrow text columns.

Every operator that compares word sequences uses these helpers inside its tasks.
A text column is cut into slices of about ``SLICE_BYTES`` (a longer text is a slice of
its own), so the arrays below stay small however many rows a batch holds. Hashes have
64 bits. Up to ``PIECE`` bytes are hashed as one polynomial; longer parts as the sum of their
scrambled pieces, since long repetitive strings can have equal polynomials.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18

#: Bytes hashed as one polynomial, at most.
PIECE = 32

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Words are runs of anything but the six ASCII white-space characters.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

#: Words are runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_RANDOM = np.random.default_rng(20240607)
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACE_VALUES = _RANDOM.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.ones(count, dtype=np.uint64)
    out[1:] = np.uint64(base)
    return np.multiply.accumulate(out)


_POWERS = {"up": _powers(_BASE, SLICE_BYTES + 1), "down": _powers(_BASE_INVERSE, SLICE_BYTES + 1)}


def _power_tables(count: int) -> tuple[np.ndarray, np.ndarray]:
    if count <= SLICE_BYTES + 1:
        return _POWERS["up"], _POWERS["down"]
    return _powers(_BASE, count), _powers(_BASE_INVERSE, count)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_slices(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of texts; a null text is an empty one."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, dtype=np.int64, count=column.offset + n + 1)[column.offset:]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield first, whole[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


class Sums:
    """Running sums over bytes, which give the hash of any part at once."""

    def __init__(self, data: np.ndarray, fold: bool = False):
        """``fold``: A-Z count as a-z."""
        up, self.down = _power_tables(len(data) + 1)
        self.total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((_BYTE_VALUES[LOWER] if fold else _BYTE_VALUES)[data] * up[:len(data)], out=self.total[1:])

    def hash(self, start: np.ndarray, end: np.ndarray, extra: int | np.ndarray = 0) -> np.ndarray:
        """Hash of bytes start to end; ``extra`` (a number or one for each) sets kinds apart."""
        size = end - start
        value = self._polynomial(start, np.minimum(end, start + PIECE))
        long = np.flatnonzero(size > PIECE)
        if len(long):
            count = -(-size[long] // PIECE)
            first = np.cumsum(count) - count
            number = np.arange(int(count.sum())) - np.repeat(first, count)
            begin = np.repeat(start[long], count) + number * PIECE
            pieces = self._polynomial(begin, np.minimum(begin + PIECE, np.repeat(end[long], count)))
            value[long] = np.add.reduceat(mix(pieces + number.astype(np.uint64) * np.uint64(_BASE)), first)
        return mix(value + size.astype(np.uint64) + np.asarray(extra, dtype=np.uint64) * np.uint64(0x9FB21C651E98DF25))

    def _polynomial(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.total[end] - self.total[start]) * self.down[start]


class Words(NamedTuple):
    """The words of one slice of texts, in order."""

    first_row: int
    n_texts: int
    data: np.ndarray      # bytes of the slice
    start: np.ndarray     # first byte of each word
    end: np.ndarray       # byte after each word
    text: np.ndarray      # index of each word's text within the slice
    value: np.ndarray     # 64-bit hash of each word, A-Z lower-cased
    bounds: np.ndarray    # words of text i: bounds[i] to bounds[i + 1]
    sums: Sums            # for hashes of parts of words


def words(first_row: int, data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> Words:
    """Find and hash the words of a slice; ``kind`` says which bytes belong to words."""
    n = len(offsets) - 1
    inside = kind[data]
    before = np.empty_like(inside)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    start = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    sums = Sums(data, fold=True)
    value = sums.hash(start, end)
    bounds = np.searchsorted(start, offsets)
    text = np.repeat(np.arange(n), np.diff(bounds))
    return Words(first_row, n, data, start, end, text, value, bounds, sums)


def word_runs(found: Words, length: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of every run of ``length`` words within one text.

    With ``short``, a text of fewer words, but not none, counts as one run.
    """
    n = len(found.value)
    total = np.zeros(max(0, n - length + 1), dtype=np.uint64)
    for k in range(length):
        total += found.value[k:n - length + 1 + k] * _PLACE_VALUES[k] if len(total) else 0
    whole = np.flatnonzero(found.text[:len(total)] == found.text[length - 1:]) if len(total) else np.zeros(0, np.int64)
    first, value = whole, mix(total[whole] + np.uint64(length))
    sizes = np.diff(found.bounds)
    few = np.flatnonzero((sizes > 0) & (sizes < length)) if short else []
    if len(few):
        extra = np.array([run_hash(found.value[found.bounds[i]:found.bounds[i + 1]]) for i in few], dtype=np.uint64)
        first = np.concatenate([first, found.bounds[few]])
        value = np.concatenate([value, extra])
        order = np.argsort(first, kind="stable")
        first, value = first[order], value[order]
    return first, value


def run_hash(values: np.ndarray) -> np.uint64:
    """Hash of one run of word hashes; equals what ``word_runs`` gives for the same words."""
    total = (values * _PLACE_VALUES[:len(values)]).sum(dtype=np.uint64)
    return mix(np.array([total + np.uint64(len(values))]))[0]
