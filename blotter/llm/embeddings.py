"""Near-duplicate embeddings: cells of a spherical k-means, compared block by block.

Every vector is at home in the cell of its nearest centre and also visits cells
that are almost as near, since a neighbour may have its home there.  Vectors of a
cell are compared with its residents by blocked matrix products.  A block returns
a number of links and one link per vector, never its pairs.  Of each group of
linked vectors one is kept.  Equal vectors are one node throughout.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.batches import bound_batches
from blotter.llm.components import components, stored

THRESHOLD = 0.95
#: Cells, at most; their centres are sent to every task.
MAX_CELLS = 4096
#: Vectors per cell from which the centres are learned. All vectors are then assigned.
SAMPLE_PER_CELL = 16
#: How far behind the nearest centre a visited one may be, in standard deviations of what moves a vector at the threshold.
REACH = 2.0
#: Vectors in a block of a cell.
BLOCK = 1024


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Distinct vectors that can link: ``node``, ``vector`` of length 1, ``copies``.

    Null and zero vectors, those with null or non-finite components, and those of
    another length than most have no direction to compare.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    norm = F.sqrt(F.aggregate(x, F.lit(0.0), lambda total, v: total + v * v))
    rows = vectors.where(x.isNotNull()).where(finite).select(node_of(), "embedding", x.alias("x"), norm.alias("norm")).where("norm > 0 and norm < double('Infinity')")
    sizes = rows.groupBy(F.size("x").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    rows = rows.where(F.size("x") == (sizes["size"] if sizes else 0))
    rows = rows.groupBy("node").agg(F.first("x").alias("x"), F.first("norm").alias("norm"), F.count("*").alias("copies"))
    return rows.select("node", F.transform("x", lambda v: v / F.col("norm")).alias("vector"), "copies")


def node_of() -> F.Column:
    """A hash of the vector, equal for equal ones."""
    return F.xxhash64("embedding").alias("node")


def learn_centres(nodes: DataFrame, cells: int, seed: int = 42) -> np.ndarray:
    """Centres of a spherical k-means, from a sample of ``SAMPLE_PER_CELL`` vectors for each cell."""
    sample = nodes.orderBy(F.xxhash64("node"), "node").limit(cells * SAMPLE_PER_CELL).select(array_to_vector("vector").alias("features"))
    sample = stored(sample, "centre-sample")
    centres = np.array(KMeans(k=cells, distanceMeasure="cosine", maxIter=8, seed=seed).fit(sample).clusterCenters())
    return centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-300)


def _near_cells(centres: np.ndarray, slack: float):
    """Cells of each vector, its home first."""

    @F.arrow_udf("array<int>")
    def cells(vectors: pa.Array) -> pa.Array:
        x = vectors.flatten().to_numpy(False).reshape(len(vectors), -1)
        values, ends = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
        for begin in range(0, len(x), BLOCK):
            near = x[begin : begin + BLOCK] @ centres.T
            home = near.argmax(1)
            near[np.arange(len(near)), home] += 1  # so that it comes first
            row, cell = np.nonzero(near >= near.max(1, keepdims=True) - 1 - slack)
            order = np.lexsort([-near[row, cell], row])
            values.append(cell[order])
            ends.append(np.bincount(row, minlength=len(near)))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(ends)).astype(np.int32)), pa.array(np.concatenate(values).astype(np.int32)))

    return cells


def _least_linked(links: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spread the least label among linked rows and columns until nothing changes."""
    most = np.iinfo(np.int64).max
    while True:
        new_right = np.minimum(right, np.where(links, left[:, None], most).min(0, initial=most))
        new_left = np.minimum(left, np.where(links, new_right, most).min(1, initial=most))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def _compare(threshold: float):
    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        cell, low, high = (rows[name][0].as_py() for name in ("cell", "low", "high"))
        node, copies, block = (rows[name].to_numpy() for name in ("node", "copies", "block"))
        x = rows["vector"].combine_chunks().flatten().to_numpy(False).reshape(len(node), -1)
        cells = rows["cells"].combine_chunks()
        count = np.diff(cells.offsets.to_numpy())
        visited = cells.flatten().to_numpy(False)
        home = visited[np.cumsum(count) - count]
        homes = np.unique(np.append(home, cell))
        of = np.searchsorted(homes, home)
        at = np.minimum(np.searchsorted(homes, visited), len(homes) - 1)
        visits = np.zeros((len(node), len(homes)), bool)
        known = homes[at] == visited
        visits[np.repeat(np.arange(len(node)), count)[known], at[known]] = True

        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        links = x[left] @ x[right].T >= threshold
        # A pair counts in the first cell where one is at home and the other is, too, or visits.
        first = np.full(links.shape, len(homes))
        np.minimum(first, of[right], out=first, where=visits[left][:, of[right]])
        np.minimum(first, of[left][:, None], out=first, where=visits[right][:, of[left]].T)
        links &= first == np.searchsorted(homes, cell)
        links &= node[left][:, None] != node[right]
        counts = np.zeros(len(node), np.int64)
        counts[left] += links @ copies[right]
        if low != high:
            counts[right] += copies[left] @ links
        root = node.copy()
        least, other = _least_linked(links, node[left], node[right])
        root[left], root[right] = least, np.minimum(other, least) if low == high else other
        linked = counts > 0
        return pa.table({"node": node[linked], "links": counts[linked], "root": root[linked]})

    return compare


def link_vectors(vectors: DataFrame, threshold: float = THRESHOLD, block: int = BLOCK, reach: float = REACH) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors whose cosine is at least ``threshold`` link. ``n_links`` counts the
    other vectors linked to this one, equal ones included; ``component_id`` is the
    least ``vec_id`` that links lead to, and that vector is kept.  Vectors that
    can't be compared link with nothing and are kept.  Every link is right; one
    is missed only if neither vector visits the other's home.
    """
    bound_batches(vectors.sparkSession)
    nodes = stored(usable_vectors(vectors), "vectors")
    total = nodes.count()
    if total:
        size = len(nodes.first()["vector"])
        # With about the root of all vectors as cells, finding cells and comparing in them cost alike.
        centres = learn_centres(nodes, max(1, min(MAX_CELLS, math.isqrt(total)))) if total > 3 else np.eye(1, size)
        slack = reach * math.sqrt((2 - 2 * threshold) / size)
        placed = nodes.withColumn("cells", _near_cells(centres, slack)("vector"))
        placed = stored(placed, "cells")
        entries = placed.select("node", "copies", "vector", "cells", F.explode("cells").alias("cell"))
        blocks = placed.select(F.explode("cells").alias("cell")).groupBy("cell").agg(F.ceil(F.count("*") / block).cast("int").alias("n_blocks"))
        # A row for each cell at most.
        entries = entries.join(F.broadcast(blocks), "cell").withColumn("block", F.pmod(F.xxhash64("node", "cell"), "n_blocks").cast("int"))
        entries = entries.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        entries = entries.select("*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        compared = entries.groupBy("cell", "low", "high").applyInArrow(_compare(threshold), "node long, links long, root long")
        compared = stored(compared, "vector-links")
    else:
        compared = vectors.sparkSession.createDataFrame([], "node long, links long, root long")

    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(compared.select(F.col("node").alias("a"), F.col("root").alias("b")))
    rows = vectors.select("vec_id", node_of()).join(nodes.select("node", "copies"), "node", "left")
    rows = rows.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = rows.where("copies is not null").groupBy("component").agg(F.min("vec_id").alias("least"))
    rows = rows.join(first, "component", "left").join(links, "node", "left")
    component = F.when(F.col("copies").isNull(), F.col("vec_id")).otherwise(F.coalesce("least", "vec_id"))
    return rows.select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def link_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return link_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
