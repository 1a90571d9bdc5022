"""Remove passages that earlier documents have already: a de Bruijn graph of words.

Every run of 13 words is an edge of the graph. An edge is repeated if it occurs
in several documents, and repeated edges that follow one another form a path, of
which only the document with the least ``doc_id`` keeps its copy.

Documents are dealt into groups by ranges of ``doc_id``. A group sends each of
its edges once, however many of its documents have it, to where all groups' equal
edges meet; of those the first group owns it, and the others are told. So a
passage that very many documents share costs one entry for each group. Edges
travel as sorted hashes, which pack well.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.words import find_words, slices, windows

WINDOW = 13
#: Bytes of text in a group of documents, at least.
GROUP_BYTES = 8 << 20
#: Bytes of text behind each entry that a group sends, at least.
ENTRY_BYTES = 1 << 10
#: Bytes of text that make a document count once more when groups are cut.
WEIGHT_BYTES = 1 << 12


def _pack(ordered: np.ndarray) -> bytes:
    """Sorted hashes as differences, first all lowest bytes and last all highest, which are mostly zero."""
    steps = np.diff(ordered, prepend=np.zeros(1, np.uint64))
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()
    return np.cumsum(steps, dtype=np.uint64)


def _edges(texts: pa.ChunkedArray, size: int):
    """Words of each slice of rows; hash, row and first word of all edges."""
    parts, keys, rows = [], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for piece in slices(texts):
        words = find_words(piece)
        start, key = windows(words, size)
        parts.append((piece, words, start))
        keys.append(key)
        rows.append(words.row[start] + piece.first)
    return parts, np.concatenate(keys), np.concatenate(rows)


def _send(size: int, bits: int):
    def send(rows: pa.Table) -> pa.Table:
        keys = np.unique(_edges(rows["text"], size)[1])
        bucket = (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)
        found, first = np.unique(bucket, return_index=True)
        data = [_pack(part) for part in np.split(keys, first[1:])] if len(found) else []
        group = np.full(len(found), rows["part"][0].as_py(), np.int32)
        return pa.table({"bucket": found.astype(np.int32), "part": group, "edges": pa.array(data, pa.binary())})

    return send


def _resolve(rows: pa.Table) -> pa.Table:
    """Tell each group which of its edges a group before it has."""
    edges = [_unpack(data.as_py()) for data in rows["edges"]]
    group = np.repeat(rows["part"].to_numpy(), list(map(len, edges)))
    keys = np.concatenate(edges)
    order = np.lexsort([group, keys])
    keys, group = keys[order], group[order]
    later = np.append(False, keys[1:] == keys[:-1])
    keys, group = keys[later], group[later]
    found = np.unique(group)
    data = [_pack(keys[group == one]) for one in found.tolist()]
    return pa.table({"part": found.astype(np.int32), "edges": pa.array(data, pa.binary())})


def _keep_first(size: int):
    def keep(rows: pa.Table, told: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")  # nulls last
        parts, keys, row = _edges(rows["text"], size)
        ids = rows["id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        _, first, which = np.unique(keys, return_index=True, return_inverse=True)
        repeated = ids[row] > ids[row[first[which]]] if len(keys) else np.zeros(0, bool)
        if len(told) and len(keys):
            # Each entry holds sorted edges from a range of its own, so in order of the ranges all are sorted.
            others = sorted((_unpack(data.as_py()) for data in told["edges"]), key=lambda edges: edges[0])
            others = np.concatenate(others)
            place = np.minimum(np.searchsorted(others, keys[first]), len(others) - 1)
            repeated |= (others[place] == keys[first])[which]
        n_words, n_removed, texts, runs, used = [], [], [], [], 0
        for piece, words, start in parts:
            own = start[repeated[used : used + len(start)]]
            used += len(start)
            change = np.zeros(len(words.hash) + 1, np.int64)
            np.add.at(change, own, 1)
            np.add.at(change, own + size, -1)
            removed = np.cumsum(change[:-1]) > 0
            total = np.append(0, np.cumsum(removed))[words.bounds]
            n_words.append(np.diff(words.bounds))
            n_removed.append(np.diff(total))
            texts.extend(_join(piece.data, words, ~removed))
            runs.extend(_runs(removed, words.bounds))
        counts = [np.concatenate([np.zeros(0, np.int64), *part]) for part in (n_words, n_removed)]
        return pa.table({"doc_id": rows["id"], "n_words": counts[0], "n_removed": counts[1], "removed": pa.array(runs, _RUNS), "text": pa.array(texts, pa.binary()).cast(pa.string())})

    return keep


_RUNS = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))


def _runs(removed: np.ndarray, bounds: np.ndarray) -> list[list[dict]]:
    """Removed words of each row as paths from ``begin`` to ``end``."""
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        edge = np.flatnonzero(np.diff(removed[a:b].astype(np.int8), prepend=0, append=0)) if removed[a:b].any() else np.zeros(0, int)
        out.append([{"begin": begin, "end": end} for begin, end in edge.reshape(-1, 2).tolist()])
    return out


def _join(data: np.ndarray, words, kept: np.ndarray) -> list[bytes]:
    """The kept words of each row with one space between them."""
    start, size = words.start[kept], (words.end - words.start)[kept] + 1
    end = np.cumsum(size)
    at = np.repeat(start - end + size, size) + np.arange(end[-1] if len(end) else 0)
    joined = np.append(data, np.uint8(32))[at]
    joined[end - 1] = 32
    joined = joined.tobytes()
    places = np.append(0, end)[np.append(0, np.cumsum(kept))[words.bounds]].tolist()
    return [joined[a : max(a, b - 1)] for a, b in zip(places[:-1], places[1:], strict=True)]


def remove_repeated(documents: DataFrame, size: int = WINDOW, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Every document without the passages that a document of smaller ``doc_id`` has.

    A word goes if it lies in a run of ``size`` words that also starts in such a
    document, judged on the texts as given. Returns ``doc_id``, ``n_words``,
    ``n_removed``, the ``removed`` runs of words, and the ``text`` of the words
    left, with one space between them. A null text counts as empty; rows without
    an id come last; rows of equal id don't take words from each other.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    total = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    # Every group sends an entry to every range of edges, so groups grow with the root of the input: entries keep a
    # useful size, and their number grows no faster than the texts.
    n_groups = math.ceil(total / max(group_bytes, math.isqrt(total * ENTRY_BYTES)))
    bits = max(0, n_groups - 1).bit_length()
    if n_groups > 1:
        shares = [i / n_groups for i in range(1, n_groups)]
        weighed = rows.select(F.explode(F.array_repeat("id", (F.coalesce(F.octet_length("text"), F.lit(0)) / WEIGHT_BYTES).cast("int") + 1)).alias("id"))
        limits = weighed.agg(F.percentile_approx("id", shares, max(10_000, 10 * n_groups))).first()[0] or []
        splits = [-math.inf, *sorted({float(limit) for limit in limits}), math.inf]
    else:
        splits = [-math.inf, math.inf]
    if len(splits) > 2:
        parts = Bucketizer(splits=splits, inputCol="id", outputCol="part", handleInvalid="keep").transform(rows).withColumn("part", F.col("part").cast("int"))
    else:
        parts = rows.withColumn("part", F.lit(0))
    sent = parts.groupBy("part").applyInArrow(_send(size, bits), "bucket int, part int, edges binary")
    told = sent.groupBy("bucket").applyInArrow(_resolve, "part int, edges binary")
    schema = "doc_id long, n_words long, n_removed long, removed array<struct<begin:long, end:long>>, text string"
    return parts.groupBy("part").cogroup(told.groupBy("part")).applyInArrow(_keep_first(size), schema)


def deduplicate_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of what is left."""
    found = remove_repeated(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
