"""Connected components of large graphs, by joins and aggregates alone."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import scratch_path


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows as a table in the shared folder: later steps read it and don't repeat what made it."""
    path = f"{scratch_path(rows.sparkSession, name)}-{uuid.uuid4().hex[:8]}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _pull(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Connect the neighbours of each node with the least of them instead."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = edges.join(least, "a")
    moved = joined.where("b > a" if larger_only else "b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger_only:
        moved = moved.union(least.where("a != least"))
    return moved.distinct()


def components(edges: DataFrame) -> DataFrame:
    """The least node of the component of each node (``node``, ``component``); ``edges`` has columns a and b.

    Edges move towards the least node of their neighbourhood, in turn over all
    neighbours and over the smaller ones, until nothing changes; that takes a
    number of rounds that grows with the logarithm of the longest path. A node
    with very many neighbours is aggregated before the shuffle. Nodes without an
    edge to another one aren't in the result; null nodes are ignored.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = stored(_pull(stored(_pull(both, True), "edges"), False), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
