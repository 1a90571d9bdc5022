"""Words of whole text columns as positions and hashes in numpy arrays.

An Arrow text column is one run of UTF-8 bytes. Words are found and hashed on
those bytes, a slice of rows at a time, so no Python string is made per word
and memory stays a small multiple of the slice (or of one longer text).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
#: Everything but white space: ``[^\x20\x09-\x0D]+``.
SPACED = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: ASCII letters and digits, and every character beyond ASCII.
ALPHANUMERIC = ((_BYTES >= 48) & (_BYTES <= 57)) | _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FOLDED = np.where(_UPPER, np.roll(_CODES, -32), _CODES)
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {base: np.ones(1, np.uint64) for base in (_BASE, _INVERSE)}


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2 ** 64."""
    if len(_powers[base]) < n:
        factors = np.full(max(n, SLICE_BYTES + 1, 2 * len(_powers[base])), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors)
    return _powers[base][:n]


def span_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each run ``codes[start:end]`` that depends on its contents alone."""
    n = len(codes)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(codes * _power(_BASE, n), out=total[1:])
    return mix((total[end] - total[start]) * _power(_INVERSE, n + 1)[start] + (end - start).astype(np.uint64))


class Slice(NamedTuple):
    """Rows ``first`` to ``last`` of a column: their bytes, and where each row begins."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte positions and hashes of all words; ``bounds[r]`` is the first word of row ``r``."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    hash: np.ndarray

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into runs of whole rows of about ``limit`` bytes; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, at, held = column.buffers()
    offsets = np.frombuffer(at, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield Slice(row, last, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row])
        row = last


def find_words(piece: Slice, letters: np.ndarray = SPACED, fold_case: bool = False) -> Words:
    """All words of a slice: longest runs of ``letters`` that don't cross a row."""
    data, offsets = piece.data, piece.offsets
    inside = letters[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = offsets[:-1][np.diff(offsets) > 0]
    begins[edge] = inside[edge]
    edge = offsets[1:][np.diff(offsets) > 0] - 1
    ends[edge] = inside[edge]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    codes = (_FOLDED if fold_case else _CODES)[data]
    return Words(start, end, np.searchsorted(start, offsets), span_hashes(codes, start, end))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start (as a word's index) and hash of every run of ``size`` consecutive words of one row."""
    n = len(words.hash)
    if n < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    room = np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(n)
    start = np.flatnonzero(room >= size)
    return start, span_hashes(words.hash, start, start + size)


def word_hash(word: str) -> int:
    """The hash that ``find_words(..., fold_case=True)`` gives a word."""
    piece = next(slices(pa.array([word])))
    return int(find_words(piece, np.ones(256, bool), True).hash[0])


def per_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between successive ``bounds``."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[bounds])
