"""Ranked lexical search: an inverted index in shards, searched by block-max MaxScore.

Every task of ``build_index`` turns its documents into shards.  A shard has one
posting list for each of its terms, cut into compressed blocks with what bounds
the scores inside.  A query takes the lists of a shard by falling bounds.  Once
the lists left can't lift a new document into the best k, only documents found so
far go on, and most of these are rejected by the bound of their block, before it
is decompressed.  The best of all shards are then merged.

A score is the sum over a query's terms, repeats included, of
``w * ((1000000000 * tf) div (1000 * tf + 8 * m))`` with
``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` and
``m = 25 + (75 * n * N) div L``: N documents with L terms in total, n of them in
this one, df documents with the term, and tf its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.batches import bound_batches
from blotter.llm.components import stored
from blotter.llm.words import ALPHANUMERIC, find_words, slices

K = 10
#: Postings in a block.
BLOCK = 128
#: Bytes of text in a shard, about.
SHARD_BYTES = 16 << 20
#: Queries that a task searches together.
QUERIES = 512

INDEX = "shard long, term long, n long, total long, last binary, most binary, shortest binary, begin binary, data binary"


def _count_terms(piece) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Term, row and number of occurrences of each term of each row; and the rows' lengths."""
    words = find_words(piece, ALPHANUMERIC, True)
    row = words.row
    order = np.lexsort([row, words.hash])
    term, row = words.hash[order], row[order]
    first = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (row[1:] != row[:-1]))[: len(term)])
    return term[first], row[first], np.diff(np.append(first, len(term))), np.diff(words.bounds)


def _encode(documents: np.ndarray, times: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks that start at ``first`` as bytes, and where each one begins.

    A block is one byte with the width of its numbers, then the steps between
    its documents, then the occurrences.
    """
    size = np.diff(np.append(first, len(documents)))
    steps = np.diff(documents, prepend=0)
    steps[first] = documents[first]
    largest = np.maximum.reduceat(np.maximum(steps, times), first)
    width = np.where(largest < 1 << 8, 1, np.where(largest < 1 << 16, 2, 4))
    begin = np.append(0, np.cumsum(1 + 2 * size * width))
    data = np.zeros(begin[-1], np.uint8)
    data[begin[:-1]] = width
    place = np.arange(len(documents)) - np.repeat(first, size)
    at, each = np.repeat(begin[:-1] + 1, size), np.repeat(width, size)
    for byte in range(4):
        some = each > byte
        data[(at + place * each + byte)[some]] = (steps[some] >> (8 * byte)) & 255
        data[(at + (np.repeat(size, size) + place) * each + byte)[some]] = (times[some] >> (8 * byte)) & 255
    return data, begin


def _decode(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = np.frombuffer(data[1:].tobytes(), f"<u{data[0]}").astype(np.int64).reshape(2, -1)
    return np.cumsum(values[0]), values[1]


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of ``values`` between successive ``bounds``, as a binary column."""
    values = np.ascontiguousarray(values)
    offsets = (bounds * values.itemsize).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]).cast(pa.binary())


def _shard(number: int, ids: np.ndarray, parts: list) -> Iterator[pa.RecordBatch]:
    """The rows of one shard: its documents (with a null term), then its posting lists."""
    term, document, times, length = (np.concatenate(column) for column in zip(*parts, strict=True))
    filled = int((length > 0).sum())
    yield pa.RecordBatch.from_pydict({
        "shard": [number], "term": pa.array([None], pa.int64()), "n": [filled], "total": [int(length.sum())], "last": [ids.tobytes()],
        "most": [length.astype(np.int64).tobytes()], "shortest": [b""], "begin": [b""], "data": [b""]})
    if not len(term):
        return
    order = np.argsort(term, kind="stable")  # documents of a term stay in order
    term, document, times = term[order], document[order], times[order]
    start = np.flatnonzero(np.append(True, term[1:] != term[:-1]))
    size = np.diff(np.append(start, len(term)))
    n_blocks = -(-size // BLOCK)
    bounds = np.append(0, np.cumsum(n_blocks))
    first = np.repeat(start, n_blocks) + (np.arange(bounds[-1]) - np.repeat(bounds[:-1], n_blocks)) * BLOCK
    data, begin = _encode(document, times, first)
    ends = np.append(first[1:], len(term)) - 1
    yield from pa.Table.from_pydict({
        "shard": pa.array(np.full(len(start), number)), "term": pa.array(term[start].view(np.int64)), "n": pa.array(size), "total": pa.array(np.add.reduceat(times, start)),
        "last": _lists(document[ends].astype(np.int64), bounds), "most": _lists(np.maximum.reduceat(times, first).astype(np.int64), bounds),
        "shortest": _lists(np.minimum.reduceat(length[document], first).astype(np.int64), bounds),
        "begin": _lists((begin[:-1] - np.repeat(begin[bounds[:-1]], n_blocks)).astype(np.int64), bounds), "data": _lists(data, begin[bounds]),
    }).to_batches(8192)


def _index(shard_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, parts, held, rows = TaskContext.get().partitionId() << 32, [], [], 0, 0
        for batch in batches:
            own = batch["doc_id"].to_numpy()
            for piece in slices(batch["text"]):
                term, row, times, length = _count_terms(piece)
                parts.append((term, row + rows, times, length))
                ids.append(own[piece.first : piece.last])
                rows += len(length)
                held += len(piece.data)
                if held >= shard_bytes:
                    yield from _shard(number, np.concatenate(ids), parts)
                    number, ids, parts, held, rows = number + 1, [], [], 0, 0
        if parts:
            yield from _shard(number, np.concatenate(ids), parts)

    return run


def build_index(documents: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The index of ``doc_id`` and ``text``, stored in the shared folder.

    Terms are runs of ASCII letters and digits and of all characters beyond
    ASCII, with A-Z in lower case, and are kept as 64-bit hashes.  Null texts have
    no terms; rows without an id can't be found and are left out.
    """
    bound_batches(documents.sparkSession)
    rows = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return stored(rows.mapInArrow(_index(shard_bytes), INDEX), "search-index")


@F.arrow_udf(T.ArrayType(T.LongType()))
def _terms(texts: pa.Array) -> pa.Array:
    found = []
    for piece in slices(texts):
        words = find_words(piece, ALPHANUMERIC, True)
        found.extend(words.hash[a:b].view(np.int64) for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True))
    return pa.array(found, pa.list_(pa.int64()))


class _Postings:
    """One posting list: bounds of its blocks at once, their contents when first needed."""

    def __init__(self, row: dict, norms: np.ndarray, norm_of) -> None:
        self.last, most, shortest, self.begin = (np.frombuffer(row[name], np.int64) for name in ("last", "most", "shortest", "begin"))
        self.data = np.frombuffer(row["data"], np.uint8)
        self.weight, self.norms = row["weight"], norms
        self.bound = self._score(most, norm_of(shortest))
        self.blocks: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _score(self, times: np.ndarray, norm: np.ndarray) -> np.ndarray:
        return self.weight * ((1_000_000_000 * times) // (1000 * times + 8 * norm))

    def block(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a block and what the term adds to their scores."""
        if i not in self.blocks:
            end = self.begin[i + 1] if i + 1 < len(self.begin) else len(self.data)
            documents, times = _decode(self.data[self.begin[i] : end])
            self.blocks[i] = documents, self._score(times, self.norms[documents])
        return self.blocks[i]


def _best(lists: list[tuple[_Postings, int]], n_documents: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """All documents that can be among the best ``k``, and their scores."""
    lists = sorted(lists, key=lambda item: -int(item[0].bound.max()) * item[1])
    rest = np.append(np.cumsum([int(p.bound.max()) * times for p, times in lists][::-1])[::-1], 0)
    scores, limit, used = np.zeros(n_documents, np.int64), 1, 0

    def raised(values: np.ndarray) -> int:
        return max(limit, int(np.partition(values, len(values) - k)[len(values) - k])) if len(values) >= k else limit

    while used < len(lists) and rest[used] >= limit:
        postings, times = lists[used]
        for i in range(len(postings.last)):
            documents, added = postings.block(i)
            scores[documents] += times * added
        limit = raised(scores)
        used += 1
    found = np.flatnonzero((scores > 0) & (scores + rest[used] >= limit))
    for (postings, times), after in zip(lists[used:], rest[used + 1 :], strict=True):
        block = np.searchsorted(postings.last, found)
        inside = block < len(postings.last)
        most = np.where(inside, postings.bound[np.minimum(block, len(postings.last) - 1)], 0) * times
        able = scores[found] + most + after >= limit
        found, block = found[able], block[able]
        for i in np.unique(block[block < len(postings.last)]).tolist():
            documents, added = postings.block(i)
            wanted = found[block == i]
            place = np.minimum(np.searchsorted(documents, wanted), len(documents) - 1)
            hit = documents[place] == wanted
            scores[wanted[hit]] += times * added[place[hit]]
        limit = raised(scores[found])
    return found, scores[found]


def _search(k: int, n_documents: int, n_terms: int):
    def norm_of(length: np.ndarray) -> np.ndarray:
        return 25 + (75 * length * n_documents) // max(n_terms, 1)

    def search(lists: pa.Table, shard: pa.Table) -> pa.Table:
        ids = np.frombuffer(shard["ids"][0].as_py(), np.int64) if len(shard) else np.zeros(0, np.int64)
        norms = norm_of(np.frombuffer(shard["lengths"][0].as_py(), np.int64)) if len(shard) else ids
        queries: dict[int, list] = {}
        for batch in lists.to_batches(256):
            for row in batch.to_pylist():
                postings = _Postings(row, norms, norm_of)
                for item in row["queries"]:
                    queries.setdefault(item["query"], []).append((postings, item["times"]))
        out = []
        for query, own in queries.items():
            found, scores = _best(own, len(ids), k)
            best = np.lexsort([ids[found], -scores])[:k]
            out += [(query, doc, score) for doc, score in zip(ids[found][best].tolist(), scores[best].tolist(), strict=True) if score > 0]
        columns = list(zip(*out, strict=True)) or [[], [], []]
        return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(("query", "doc_id", "score"), columns, strict=True)})

    return search


def search(index: DataFrame, items: DataFrame, k: int = K) -> DataFrame:
    """The ``k`` best documents of each item: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Only documents with a score above 0 are ranked; equal scores by ascending
    ``doc_id``.  Repeated rows of ``items`` are one item; different texts of one
    ``item_id`` are ranked on their own.  Items without terms have no rows.
    """
    queries = items.select("item_id", "text").distinct().select(F.xxhash64("item_id", "text").alias("query"), "item_id", _terms("text").alias("terms"))
    queries = stored(queries, "queries")
    parts = max(1, -(-queries.count() // QUERIES))
    documents = index.where("term is null")
    n, total = documents.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()
    terms = queries.select("query", F.explode("terms").alias("term")).groupBy("query", "term").agg(F.count("*").alias("times"))
    terms = terms.groupBy("term", F.pmod("query", F.lit(parts)).alias("part")).agg(F.collect_list(F.struct("query", "times")).alias("queries"))
    terms = stored(terms, "query-terms")
    lists = index.where("term is not null")
    known = lists.select("term", "n").join(terms.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("n").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(n) + 2) / (2 * F.col("df") + 1))).cast("long")
    lists = lists.join(terms.join(known.select("term", weight.alias("weight")), "term"), "term")
    lists = lists.select("shard", "part", "weight", "queries", "last", "most", "shortest", "begin", "data")
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    documents = documents.select(F.col("shard").alias("of"), every_part.alias("for"), F.col("last").alias("ids"), F.col("most").alias("lengths"))
    found = lists.groupBy("shard", "part").cogroup(documents.groupBy("of", "for")).applyInArrow(_search(k, int(n), int(total)), "query long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    found = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return found.join(queries.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")


def search_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    index = build_index(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return search(index, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
