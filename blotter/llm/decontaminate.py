"""Find benchmark passages in training documents with suffix arrays.

Each slice of the training documents gets a suffix array: the positions of its
words, sorted by the words that follow. All occurrences of a benchmark passage
are then neighbours there, and a binary search finds them. Sorting leaves out
positions whose first words occur nowhere in the benchmark, as no passage can
match there. The suffixes are sorted to the length of a window, and windows
that match one after another give the longer verbatim passages.

The benchmark is the query set: it is read in blocks of bounded size, which are
sent to all tasks one after another, each for a pass of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.batches import bound_batches
from blotter.llm.components import stored
from blotter.llm.words import ALPHANUMERIC, find_words, slices, span_hashes, windows

WINDOW = 13
#: A document is contaminated if a passage covers at least this share of its words.
MIN_SHARE = 20
#: Bytes of benchmark text in a block. Its index, which every Python worker holds, takes about 20 times as much.
BLOCK_BYTES = 8 << 20
#: Leading words by which positions are left out before sorting.
LEAD = 3


class Passages(NamedTuple):
    """The windows of a block of benchmark items."""

    vocabulary: np.ndarray  # sorted hashes of all words
    leads: np.ndarray  # sorted hashes of the first words of all windows
    lead: int
    low: np.ndarray  # each distinct window, and the least key behind it, as in a suffix array
    high: np.ndarray
    size: np.ndarray
    first_item: np.ndarray  # items of window w: items[first_item[w] : first_item[w + 1]]
    items: np.ndarray


def _keys(ids: np.ndarray, start: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Up to ``size`` word numbers from each start as bytes that sort like the words do."""
    at = start[:, None] + np.arange(size)
    values = np.where(at < end[:, None], ids[np.minimum(at, len(ids) - 1)], 0).astype(">u4")
    return np.ascontiguousarray(values).view(f"S{4 * size}").ravel()


def index_passages(texts: list[str | None], items: list[str], size: int = WINDOW) -> Passages | None:
    """Windows of ``size`` words of all texts; a shorter text is one window. None if there are no words."""
    found = [(piece, find_words(piece, ALPHANUMERIC, True)) for piece in slices(pa.array(texts, pa.string()), 1 << 40)]
    if not found or not len(found[0][1].hash):
        return None
    words = found[0][1]
    vocabulary, ids = np.unique(words.hash, return_inverse=True)
    ids = ids + 1  # 0 stands for any other word
    start, end, row = [], [], []
    for r, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
        starts = np.arange(a, max(a + 1, b - size + 1)) if b > a else np.zeros(0, np.int64)
        start.append(starts)
        end.append(np.minimum(starts + size, b))
        row.append(np.full(len(starts), r))
    start, end, row = map(np.concatenate, (start, end, row))
    lead = min(LEAD, int((end - start).min()))
    keys = _keys(ids, start, end, size)
    low, which = np.unique(keys, return_inverse=True)
    length = np.zeros(len(low), np.int64)
    length[which] = end - start
    pairs = np.unique(np.stack([which, row]), axis=1)
    filled = np.frombuffer(low.tobytes(), ">u4").reshape(-1, size).copy()
    filled[np.arange(size) >= length[:, None]] = 0xFFFFFFFF
    return Passages(
        vocabulary,
        np.unique(span_hashes(words.hash, start, start + lead)),
        lead,
        low,
        np.ascontiguousarray(filled).view(f"S{4 * size}").ravel(),
        length,
        np.searchsorted(pairs[0], np.arange(len(low) + 1)),
        np.array(items, object)[pairs[1]],
    )


def _member(values: np.ndarray, ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return place, ordered[place] == values


def search(texts: pa.Array, passages: Passages | None, size: int = WINDOW) -> Iterator[dict]:
    """For each text: its number of words, the runs of words that passages cover, and the items found."""
    for piece in slices(texts):
        words = find_words(piece, ALPHANUMERIC, True)
        rows = len(piece.offsets) - 1
        found: list[dict] = [{"n_words": int(n), "runs": [], "items": []} for n in np.diff(words.bounds)]
        if passages is not None and len(words.hash):
            start, leads = windows(words, passages.lead)
            start = start[_member(leads, passages.leads)[1]]
            if len(start):
                place, known = _member(words.hash, passages.vocabulary)
                ids = np.where(known, place + 1, 0)
                row_of = words.row
                suffixes = _keys(ids, start, words.bounds[1:][row_of[start]], size)
                order = np.argsort(suffixes, kind="stable")
                suffixes, start = suffixes[order], start[order]
                first = np.searchsorted(suffixes, passages.low, "left")
                count = np.searchsorted(suffixes, passages.high, "right") - first
                hit = np.repeat(np.arange(len(count)), count)
                at = start[np.repeat(first - np.cumsum(count) + count, count) + np.arange(len(hit))]
                edges = np.zeros(len(ids) + 1, np.int64)
                np.add.at(edges, at, 1)
                np.add.at(edges, at + passages.size[hit], -1)
                covered = np.cumsum(edges[:-1]) > 0
                change = covered.copy()
                change[1:] &= ~covered[:-1]
                inner = words.bounds[:-1][np.diff(words.bounds) > 0]
                change[inner] = covered[inner]
                begin = np.flatnonzero(change)
                stop = covered.copy()
                stop[:-1] &= ~covered[1:]
                stop[inner[1:] - 1] = covered[inner[1:] - 1]
                for a, b in zip(begin.tolist(), (np.flatnonzero(stop) + 1).tolist(), strict=True):
                    r = int(row_of[a])
                    found[r]["runs"].append({"begin": a - int(words.bounds[r]), "end": b - int(words.bounds[r])})
                pairs = np.unique(np.stack([row_of[at], hit]), axis=1)
                for r, w in pairs.T.tolist():
                    found[r]["items"].extend(passages.items[passages.first_item[w] : passages.first_item[w + 1]])
        for r in range(rows):
            found[r]["items"] = sorted(set(found[r]["items"]))
            yield found[r]


def _blocks(benchmark: DataFrame, limit: int) -> Iterator[tuple[list[str | None], list[str]]]:
    """Texts and item ids of the benchmark, about ``limit`` bytes at a time; one row at a time reaches the driver."""
    texts: list[str | None] = []
    items: list[str] = []
    held = 0
    rows = benchmark.select("text", F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item")).where("text is not null")
    for row in rows.toLocalIterator():
        texts.append(row.text)
        items.append(row.item)
        held += len(row.text)
        if held >= limit:
            yield texts, items
            texts, items, held = [], [], 0
    if texts:
        yield texts, items


FOUND = "struct<n_words:bigint, runs:array<struct<begin:bigint, end:bigint>>, items:array<string>>"


def _search_in(passages: Broadcast, size: int):
    @F.arrow_udf(FOUND)
    def look(texts: pa.Array) -> pa.Array:
        return pa.array(search(texts, passages.value, size), _ARROW)

    return look.asNondeterministic()  # or a filter on the result would search every text twice


def find_passages(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every document with what it shares with the benchmark.

    Adds ``n_words``, ``n_hit`` (words inside a passage), ``passages`` (runs of
    such words), ``longest_passage``, ``items`` (item ids found, sorted as
    strings) and ``contaminated``. Null texts have no words; benchmark rows
    without text are left out, and a null item id is named by an empty string.
    Repeated items and documents each count as given.
    """
    bound_batches(documents.sparkSession)
    result = _searched(documents, benchmark, size, block_bytes)
    result = result.withColumns({"n_words": F.col("_found.n_words"), "passages": F.col("_found.runs"), "items": F.col("_found.items")})
    lengths = F.transform("passages", lambda run: run["end"] - run["begin"])
    result = result.withColumns(
        {
            "n_hit": F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n),
            "longest_passage": F.coalesce(F.array_max(lengths), F.lit(0).cast("long")),
        }
    )
    contaminated = (F.col("n_hit") > 0) & (F.col("n_hit") * MIN_SHARE >= F.col("n_words"))
    return result.withColumn("contaminated", contaminated).drop("_found")


def _searched(documents: DataFrame, benchmark: DataFrame, size: int, block_bytes: int) -> DataFrame:
    """The documents with what ``search`` finds in them, in ``_found``.

    A benchmark of one block takes one pass over the documents. A larger one takes
    a pass for each block, which stores the hits alone and then lets go of the
    block, so that no worker ever holds more than one.
    """
    sc = documents.sparkSession.sparkContext
    blocks = _blocks(benchmark, block_bytes)
    begun = [block for block in (next(blocks, None), next(blocks, None)) if block is not None]
    if len(begun) < 2:
        passages = sc.broadcast(index_passages(*begun[0], size) if begun else None)
        return documents.withColumn("_found", _search_in(passages, size)("text"))
    rows = stored(documents.select(F.monotonically_increasing_id().alias("row"), F.struct(*documents.columns).alias("document")), "documents")
    parts = []
    for block in chain(begun, blocks):
        passages = sc.broadcast(index_passages(*block, size))
        found = rows.select("row", _search_in(passages, size)("document.text").alias("found"))
        parts.append(stored(found.where(F.size("found.runs") > 0), "passages"))
        passages.destroy()
    hits = reduce(DataFrame.union, parts).groupBy("row").agg(
        _merged(F.flatten(F.collect_list("found.runs"))).alias("runs"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("found.items")))).alias("items"),
    )
    counted = rows.withColumn("none", _search_in(sc.broadcast(None), size)("document.text")).join(hits, "row", "left")
    found = F.struct("none.n_words", *[F.coalesce(name, F.col("none")[name]).alias(name) for name in ("runs", "items")])
    return counted.select("document.*", found.alias("_found"))


def _merged(runs):
    """Overlapping or touching runs as one, in order."""
    start = F.expr("cast(array() as array<struct<begin:bigint, end:bigint>>)")

    def add(done, run):
        last = F.element_at(done, -1)
        longer = F.struct(last["begin"].alias("begin"), F.greatest(last["end"], run["end"]).alias("end"))
        joins = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= run["begin"])
        return F.when(joins, F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer))).otherwise(F.concat(done, F.array(run)))

    return F.aggregate(F.array_sort(runs), start, add)


_ARROW = pa.struct(
    [
        ("n_words", pa.int64()),
        ("runs", pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))),
        ("items", pa.list_(pa.string())),
    ]
)


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with their own columns, of which benchmark passages make up less than a twentieth."""
    text = documents.select(F.struct(*documents.columns).alias("document"), "text")
    return find_passages(text, benchmark).where(~F.col("contaminated")).select("document.*")


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far each document consists of benchmark passages, and of which items."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_passages(documents, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_passage",
    )
