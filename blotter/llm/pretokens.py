"""Split whole text columns into the pre-tokens of byte-level BPE and look up their token ids.

Byte-level BPE merges inside pre-tokens only, which this pattern cuts:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

The same cuts follow from where the class of the characters changes, which
numpy finds for a slice of rows at once. Each distinct pre-token of a slice is
then encoded once, and repeated ones are looked up by a 64-bit hash.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

from blotter.llm.words import _CODES, Slice, slices, span_hashes

OTHER, LETTER, NUMBER, SPACE = range(4)
#: Characters with the Unicode property White_Space.
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Entries that a worker keeps before it starts its table anew.
TABLE_ENTRIES = 250_000
#: Bytes of text whose distinct pre-tokens are looked up together.
SLICE_BYTES = 1 << 20


@functools.cache
def character_classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    table[WHITE_SPACE] = SPACE
    return table


def pretokens(piece: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where pre-tokens begin, with the end of the slice last, and the first one of each row."""
    data, offsets = piece.data, piece.offsets
    if not len(data):
        return np.zeros(1, np.int64), np.zeros(len(offsets), np.int64)
    chars = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    n = len(chars)
    kind = character_classes()[chars]
    row = np.zeros(n + 3, bool)  # where a row begins; the end counts as one
    row[np.searchsorted(at, offsets)] = True
    row[n:] = True
    begins = row[:n].copy()
    begins[1:] |= kind[1:] != kind[:-1]
    # The last of some white space before a word stands alone; a plain space joins the word.
    after = np.flatnonzero(begins & ~row[:n] & (kind != SPACE))
    after = after[kind[after - 1] == SPACE]
    begins[after - 1] = True
    begins[after[chars[after - 1] == 32]] = False
    # An apostrophe that nothing precedes in its pre-token takes the letters of a contraction.
    mark = np.flatnonzero((chars == ord("'")) & begins)
    if len(mark):
        ahead = np.append(chars, [0, 0, 0])
        first = np.where(row[mark + 1], 0, ahead[mark + 1])
        second = np.where(row[mark + 1] | row[mark + 2], 0, ahead[mark + 2])
        one = np.isin(first, [ord(c) for c in "stmd"])
        two = np.zeros(len(mark), bool)
        for a, b in ("re", "ve", "ll"):
            two |= (first == ord(a)) & (second == ord(b))
        for found, size in ((mark[one], 2), (mark[two], 3)):
            begins[found + 1] = False
            rest = found + size
            begins[rest[rest < n]] = True
    start = at[begins]
    return np.append(start, len(data)), np.searchsorted(start, offsets)


def _put(array: np.ndarray, at: int, values: np.ndarray) -> np.ndarray:
    """``array`` with ``values`` from ``at`` on, in a larger copy if they don't fit."""
    if at + len(values) > len(array):
        array = np.concatenate([array, np.zeros(max(len(array), len(values)), array.dtype)])
    array[at : at + len(values)] = values
    return array


class PieceTable:
    """Token ids by pre-token, of about ``entries`` at most. ``encode`` gives those of a list of new ones."""

    def __init__(self, encode: Callable[[list[bytes]], list[list[int]]], entries: int | None = None):
        self.encode = encode
        self.entries = entries
        self.clear()

    def clear(self) -> None:
        self.place: dict[int, int] = {}
        self.ids = np.zeros(1 << 16, np.int32)
        self.ends = np.zeros(1 << 16, np.int64)  # those of entry i begin at ends[i] and end before ends[i + 1]

    def add(self, hashes: list[int], pieces: list[bytes]) -> None:
        encoded = self.encode(pieces)
        known = len(self.place)
        ends = self.ends[known] + np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded)))
        self.ends = _put(self.ends, known + 1, ends)
        self.ids = _put(self.ids, self.ends[known], np.fromiter(chain.from_iterable(encoded), np.int32))
        self.place.update(zip(hashes, range(known, known + len(hashes)), strict=True))

    def column(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each slice of rows: all their token ids, and how many each row has."""
        for piece in slices(texts, SLICE_BYTES):
            start, bounds = pretokens(piece)
            begin, end = start[:-1], start[1:]
            keys, first, which = np.unique(span_hashes(_CODES[piece.data], begin, end), return_index=True, return_inverse=True)
            if len(self.place) > (self.entries or TABLE_ENTRIES):
                self.clear()
            keys = keys.tolist()
            new = [i for i, key in enumerate(keys) if key not in self.place]
            data = piece.data.tobytes()
            self.add([keys[i] for i in new], [data[begin[first[i]] : end[first[i]]] for i in new])
            place = np.fromiter(map(self.place.__getitem__, keys), np.int64, len(keys))
            low, size = self.ends[place][which], (self.ends[place + 1] - self.ends[place])[which]
            total = np.zeros(len(size) + 1, np.int64)
            np.cumsum(size, out=total[1:])
            yield self.ids[np.repeat(low - total[:-1], size) + np.arange(total[-1])], np.diff(total[bounds])
