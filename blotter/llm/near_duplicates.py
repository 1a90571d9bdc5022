"""Near-duplicate documents: a join on the similarity of their word shingles.

The similarity of two texts is the Jaccard similarity of their sets of five
consecutive words. Candidates come from a MinHash LSH forest. In each tree a
document is a path of MinHash values; documents that share a prefix of the path
are neighbours in the sorted tree. Long prefixes match only near copies, so they
are shortened step by step until a pair right at the threshold is found in some
tree with the target recall. Neighbours are connected into groups, and within a
group every pair of texts is compared exactly, so whatever lies in one group
counts, whether or not the trees paired it.

Equal texts are one node throughout. Large groups are compared in blocks, and a
block returns a count and one link per text, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.batches import bound_batches
from blotter.llm.components import components, stored
from blotter.llm.words import Slice, find_words, mix, slices, span_hashes, windows

SHINGLE = 5
THRESHOLD = 0.8
TREES = 28
LONGEST_PREFIX = 12
RECALL = 0.998
#: Texts in a block of a group.
BLOCK = 512
#: Shingles whose presence is compared at once.
COLUMNS = 2048
#: Bits of the filter for documents to compare; as a table it has at most 16 MB.
FILTER_BITS = 1 << 27


def recall(similarity: float, trees: int, prefix: int) -> float:
    """How likely two texts share a prefix of this length in at least one tree."""
    return 1 - (1 - similarity**prefix) ** trees


def prefix_length(similarity: float = THRESHOLD, trees: int = TREES, target: float = RECALL, longest: int = LONGEST_PREFIX) -> int:
    """The longest prefix that reaches the target recall, shortened from ``longest``."""
    prefix = longest
    while prefix > 1 and recall(similarity, trees, prefix) < target:
        prefix -= 1
    return prefix


def _shingles(piece: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all shingles, where each row's begin, and a hash of each row's words (0 without words).

    A text of fewer words than a shingle has is one shingle.
    """
    words = find_words(piece)
    count = np.diff(words.bounds)
    content = np.where(count > 0, span_hashes(words.hash, words.bounds[:-1], words.bounds[1:]), 0)
    start, values = windows(words, SHINGLE)
    short = np.flatnonzero((count > 0) & (count < SHINGLE))
    start, values = np.append(start, words.bounds[short]), np.append(values, content[short])
    order = np.argsort(start, kind="stable")
    return values[order], np.searchsorted(start[order], words.bounds), content


def _paths(values: np.ndarray, bounds: np.ndarray, trees: int, prefix: int) -> np.ndarray:
    """For rows with shingles, the hash of their path's prefix in each tree."""
    full = np.flatnonzero(np.diff(bounds) > 0)
    keys = np.zeros((len(full), trees), np.uint64)
    if len(full):
        short = (values >> np.uint64(32)).astype(np.uint32)
        seeds = mix(np.arange(1, 2 * trees * prefix + 1, dtype=np.uint64)).astype(np.uint32)
        for tree in range(trees):
            key = np.full(len(full), tree, np.uint64)
            for step in range(tree * prefix, (tree + 1) * prefix):
                least = np.minimum.reduceat(short * (seeds[2 * step] | np.uint32(1)) + seeds[2 * step + 1], bounds[full])
                key = mix(key + np.uint64(0x9E3779B97F4A7C15)) ^ least
            keys[:, tree] = mix(key)
    return keys


def _place_in_forest(trees: int, prefix: int):
    fields = [T.StructField("content", T.LongType()), T.StructField("paths", T.ArrayType(T.LongType()))]

    @F.arrow_udf(T.StructType(fields))
    def place(texts: pa.Array) -> pa.Array:
        contents, paths, ends = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        for piece in slices(texts):
            values, bounds, content = _shingles(piece)
            contents.append(content)
            paths.append(_paths(values, bounds, trees, prefix).ravel())
            ends.append(np.where(np.diff(bounds) > 0, trees, 0))
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(ends)).astype(np.int32)), pa.array(np.concatenate(paths).view(np.int64)))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(contents).view(np.int64)), lists], ["content", "paths"])

    return place


@F.arrow_udf(T.StructType([T.StructField("content", T.LongType()), T.StructField("shingles", T.BinaryType())]))
def _shingle_sets(texts: pa.Array) -> pa.Array:
    def sets() -> Iterator[dict]:
        for piece in slices(texts):
            values, bounds, content = _shingles(piece)
            for key, a, b in zip(content.view(np.int64).tolist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                yield {"content": key, "shingles": np.unique(values[a:b]).tobytes()}

    return pa.array(sets(), pa.struct([("content", pa.int64()), ("shingles", pa.binary())]))


def common_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each text on the left shares with each on the right."""
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    counts = np.zeros((len(left), len(right)), np.float32)
    for begin in range(0, len(shared), COLUMNS):
        part = shared[begin : begin + COLUMNS]
        sides = []
        for side in (left, right):
            present = np.zeros((len(side), len(part)), np.float32)
            for row, values in zip(present, side, strict=True):
                own = values[np.searchsorted(values, part[0]) : np.searchsorted(values, part[-1], "right")]
                place = np.searchsorted(part, own)
                row[place[part[place] == own]] = 1
            sides.append(present)
        counts += sides[0] @ sides[1].T
    return counts


def _least_linked(links: np.ndarray) -> np.ndarray:
    """For each node of a symmetric matrix of links, the least node of its component."""
    label = np.arange(len(links))
    while True:
        new = np.minimum(label, np.where(links, label, len(links)).min(axis=1, initial=len(links)))
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(threshold: float):
    def compare(rows: pa.Table) -> pa.Table:
        content = rows["content"].to_numpy()
        _, first = np.unique(content, return_index=True)  # a repeated row is one text
        content, side = content[first], rows["block"].to_numpy()[first]
        copies = rows["copies"].to_numpy()[first]
        sets = [np.frombuffer(rows["shingles"][i].as_py(), np.uint64) for i in first.tolist()]
        low, high = rows["low"][0].as_py(), rows["high"][0].as_py()
        left, right = np.flatnonzero(side == low), np.flatnonzero(side == high)
        links = np.zeros((len(content), len(content)), bool)
        if len(left) and len(right):
            common = common_shingles([sets[i] for i in left], [sets[i] for i in right]).astype(np.float64)
            size = np.array(list(map(len, sets)))
            similar = common >= threshold * (size[left][:, None] + size[right] - common) - 1e-9
            links[np.ix_(left, right)] = similar
            links[np.ix_(right, left)] = similar.T
            np.fill_diagonal(links, False)
        return pa.table({"content": content, "links": links @ copies, "root": content[_least_linked(links)]})

    return compare


def _among(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in ``wanted``, and a few others whose key has the same hash.

    The hashes are a bitmap of a fixed size, so it is broadcast however many keys are wanted.
    """
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    bits = wanted.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit"))
    bits = bits.groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.expr("substring(bits, cast(bit div 8 as int) + 1, 1)")), 16, 10).cast("int")
    found = rows.withColumn("bucket", F.bitmap_bucket_number(place)).withColumn("bit", bit).join(F.broadcast(bits), "bucket")
    return found.where(F.getbit(byte, F.expr("cast(bit % 8 as int)")) == 1).select(*rows.columns)


def group_duplicates(
    documents: DataFrame, threshold: float = THRESHOLD, trees: int = TREES, target_recall: float = RECALL, block: int = BLOCK
) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``n_links``.

    Documents of a class are connected by links, which join texts of a similarity
    of at least ``threshold``; ``class_id`` is the least ``doc_id`` among them.
    ``n_links`` counts the documents linked to this one, equal texts included. A
    text without words has no links. A document without an id belongs to the
    class of its text, but only texts that some document with an id has are compared.
    """
    bound_batches(documents.sparkSession)
    place = _place_in_forest(trees, prefix_length(threshold, trees, target_recall))
    placed = documents.select("doc_id", place("text").alias("at")).select("doc_id", "at.*")
    placed = stored(placed, "forest")
    texts = placed.where("content != 0").groupBy("content").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))

    paths = placed.select("content", F.explode("paths").alias("path"))
    shared = paths.groupBy("path").agg(F.min("content").alias("b"), F.max("content").alias("last")).where("b != last")
    near = components(paths.join(shared, "path").select(F.col("content").alias("a"), "b"))
    near = stored(near.join(texts, near["node"] == texts["content"]).select("content", "doc_id", "copies", "component"), "near")

    blocks = near.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias("n_blocks"))
    # As a nondeterministic function it stays behind the join, where only texts to compare are left.
    sets = _among(documents.select("doc_id", "text"), near, "doc_id").join(near.hint("merge"), "doc_id")
    sets = sets.withColumn("own", _shingle_sets.asNondeterministic()("text")).where("own.content = content")
    sets = sets.select("content", "copies", "component", "own.shingles").join(blocks, "component")
    own = F.pmod(F.xxhash64("content"), "n_blocks").cast("int")
    sets = sets.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    sets = sets.select("*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    compared = sets.groupBy("component", "low", "high").applyInArrow(_compare(threshold), "content long, links long, root long")
    compared = stored(compared, "links")

    links = compared.groupBy("content").agg(F.sum("links").alias("links"))
    classes = components(compared.select(F.col("content").alias("a"), F.col("root").alias("b")))
    classes = texts.join(classes.withColumnRenamed("node", "content"), "content", "left").withColumn("component", F.coalesce("component", "content"))
    first = classes.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    classes = classes.join(first, "component").join(links, "content", "left").select("content", "class_id", "copies", "links")
    return placed.select("doc_id", "content").join(classes, "content", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
    )


def keep_one_of_each(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents without near-duplicates: of each class the one with the least ``doc_id`` stays.

    Of rows that repeat a ``doc_id`` one stays. Rows without an id can't be told apart and all stay.
    """
    classes = group_duplicates(documents, threshold)
    first = classes.where("doc_id = class_id").select("doc_id").distinct()
    kept = documents.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(documents.where("doc_id is null"))


def link_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class of near-duplicates and number of links of every document."""
    return group_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
