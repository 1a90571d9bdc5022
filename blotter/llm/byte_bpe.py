"""Byte-level BPE encoding and decoding by the last token of every prefix.

A byte string has one BPE encoding, and so has each of its prefixes. For each
prefix it is enough to store the last token of its encoding: the whole encoding
follows backwards from the end. A token may end a prefix if it may stand behind
the last token before it, which depends on those two tokens alone. So bytes can
be appended, and an encoding taken up again near an edit, without looking at
what lies further back.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.batches import bound_batches
from blotter.llm.pretokens import PieceTable, pretokens
from blotter.llm.words import slices

RANKS = "byte_bpe_multi_50k.tiktoken"
_NEVER = 1 << 60


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a ``.tiktoken`` file: a token in base64 and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PrefixEncoder:
    """Encodes the bytes of a pre-token; ``ranks`` orders the merges and gives the ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.parts = functools.cache(self._parts)
        self.fits: dict[int, bool] = {}
        self.sizes = {token: len(data) for token, data in self.tokens.items()}
        self.matches = ahocorasick.Automaton()
        for token, data in self.tokens.items():
            if self.parts(token):
                self.matches.add_word(data.decode("latin-1"), token)
        self.matches.make_automaton()

    def _parts(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes a token: (-1, -1) for a single byte, None if merging never makes it."""
        data = self.tokens[token]
        if len(data) == 1:
            return -1, -1
        for cut in range(1, len(data)):
            left, right = self.ranks.get(data[:cut], _NEVER), self.ranks.get(data[cut:], _NEVER)
            if left < token and right < token and self.parts(left) and self.parts(right) and self._apart(left, right, token):
                return left, right
        return None

    def _apart(self, left: int, right: int, until: int = _NEVER) -> bool:
        """Whether no merge of rank below ``until`` joins two neighbouring tokens while they are built.

        Merges happen by rank. The part of ``left`` that touches the border lasts
        from its own merge to that of the part which takes it up, and likewise in
        ``right``. A merge across the border would come first if its rank is lower
        than both of those; of equal merges the leftmost comes first.
        """
        upper_left = until
        while left >= 0:
            upper_right, right_part = until, right
            while right_part >= 0:
                if max(left, right_part) < min(upper_left, upper_right):
                    joined = self.ranks.get(self.tokens[left] + self.tokens[right_part], _NEVER)
                    if joined < upper_left and (joined <= upper_right if upper_right < until else joined < until):
                        return False
                upper_right, right_part = right_part, self.parts(right_part)[0]
            upper_left, left = left, self.parts(left)[1]
        return True

    def may_follow(self, left: int, right: int) -> bool:
        """Whether two tokens may stand side by side in an encoding."""
        if len(self.fits) > 300_000:
            self.fits.clear()
        fits = self.fits[left << 32 | right] = self._apart(left, right)
        return fits

    def last_tokens(self, data: bytes, known: Iterable[int] = ()) -> list[int]:
        """The last token of each prefix of ``data``; ``known`` has those of its first prefixes."""
        last = list(known)
        done, sizes, checked = len(last), self.sizes, self.fits.get
        for at, token in self.matches.iter(data.decode("latin-1"), max(0, done - self.longest)):
            if at == done:  # the first token that fits is the only one
                begin = at + 1 - sizes[token]
                if begin:
                    fits = checked(last[begin - 1] << 32 | token)
                    if not (self.may_follow(last[begin - 1], token) if fits is None else fits):
                        continue
                last.append(token)
                done += 1
        return last

    def from_last(self, last: list[int]) -> list[int]:
        """The encoding that the last tokens of all prefixes describe."""
        ids, end = [], len(last)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def encode(self, pieces: list[bytes]) -> list[list[int]]:
        return [
            [token] if (token := self.ranks.get(piece)) is not None and self.parts(token) else self.from_last(self.last_tokens(piece))
            for piece in pieces
        ]


class TextEncoding:
    """An encoded text that can grow and change: pre-tokens with the last tokens of their prefixes."""

    def __init__(self, encoder: PrefixEncoder, text: str = ""):
        self.encoder = encoder
        self.pieces: list[tuple[bytes, list[int]]] = []
        self.replace(0, 0, text)

    @property
    def data(self) -> bytes:
        return b"".join(piece for piece, _ in self.pieces)

    @property
    def ids(self) -> list[int]:
        return [token for _, last in self.pieces for token in self.encoder.from_last(last)]

    def append(self, text: str) -> None:
        size = len(self.data)
        self.replace(size, size, text)

    def replace(self, begin: int, end: int, text: str) -> None:
        """Put ``text`` in place of bytes ``begin`` to ``end``, encoding anew only what the edit touches.

        Where a pre-token ends depends on at most two characters behind it, so the
        pre-tokens before the last few in front of the edit stay, and so do those
        behind it once a cut falls where one was.
        """
        cuts = np.cumsum([0, *(len(piece) for piece, _ in self.pieces)]).tolist()
        keep = max(0, next((i for i, cut in enumerate(cuts) if cut >= begin), len(self.pieces)) - 3)
        whole = self.data
        rest = whole[cuts[keep] : begin] + text.encode() + whole[end:]
        known = {piece: last for piece, last in self.pieces[keep:]}
        starts = next((pretokens(part)[0] for part in slices(pa.array([rest.decode()]), _NEVER)), [0])
        made = []
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            piece = rest[a:b]
            if piece not in known:
                near = next((old for old in known if piece.startswith(old) and old), b"")
                known[piece] = self.encoder.last_tokens(piece, known.get(near, ()))
            made.append((piece, known[piece]))
        self.pieces[keep:] = made


@functools.cache
def _table(path: str) -> tuple[PieceTable, PrefixEncoder]:
    """One for each worker process and file of ranks."""
    encoder = PrefixEncoder(read_ranks(path))
    return PieceTable(encoder.encode), encoder


def encode(text: Column | str, ranks_path: str) -> Column:
    """The token ids of a text; none for an empty or null one. Every executor must be able to open the file."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return _lists(_table(ranks_path)[0].column(texts), len(texts))

    return ids(text)


def _lists(found: Iterator[tuple[np.ndarray, np.ndarray]], rows: int) -> pa.Array:
    parts = list(found)
    sizes = np.concatenate([np.zeros(1, np.int64), *(size for _, size in parts)])
    values = np.concatenate([np.zeros(0, np.int32), *(ids for ids, _ in parts)])
    assert len(sizes) == rows + 1
    return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes).astype(np.int32)), pa.array(values))


def decode(ids: Column | str, ranks_path: str) -> Column:
    """The bytes that token ids stand for; null ids count as none. An unknown id fails."""

    @F.arrow_udf("binary")
    def data(lists: pa.Array) -> pa.Array:
        lists = lists.fill_null([])
        tokens = _table(ranks_path)[1].tokens
        flat, ends = lists.flatten().to_numpy(zero_copy_only=False), np.cumsum(pa.compute.list_value_length(lists).to_numpy(zero_copy_only=False))
        begin, out = 0, []
        for end in ends.tolist():
            out.append(b"".join(map(tokens.__getitem__, flat[begin:end].tolist())))
            begin = end
        return pa.array(out, pa.binary())

    return data(ids)


def encode_documents(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Every document with its token ids and their number, in place of columns ``ids`` and ``n_tokens`` if it has them."""
    bound_batches(documents.sparkSession)
    return documents.withColumn("ids", encode("text", ranks_path)).withColumn("n_tokens", F.size("ids").cast("long"))


def encode_corpus(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document: token count, and digests of the ids and of the decoded bytes."""
    ranks_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS)
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return encode_documents(documents, ranks_path).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(decode("ids", ranks_path), 256).alias("decoded_sha256"),
    )
