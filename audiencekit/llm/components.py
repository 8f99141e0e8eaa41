"""Connected components of links between nodes, as joins and aggregations."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekit.llm.staging import stage


def components(links: DataFrame, links_per_task: int = 1_000_000) -> DataFrame:
    """node and root, the least node that links lead to, for all nodes that have a link.

    ``links`` has a and b (binary). First each task joins up its own links,
    ``links_per_task`` or fewer, which leaves one link per node and task. If
    there were several tasks, rounds follow in which every node is linked to
    the least of its neighbours, first for the greater and then for the lesser
    ones, until each component is a star around its root. Their number grows
    with the logarithm of the number of nodes.
    """
    edges = stage(_ordered(links.select("a", "b")))
    tasks = -(-edges.count() // links_per_task)
    edges = stage(edges.coalesce(max(1, tasks)).mapInArrow(_joined_up, edges.schema))
    state = _state(edges) if tasks > 1 else None
    while state:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = stage(_ordered(large))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stage(_ordered(small.unionByName(least.select("a", F.col("least").alias("b")))))
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _joined_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from each node to the least node that it reaches by the links of this task."""
    parent: dict[bytes, bytes] = {}

    def root(x: bytes) -> bytes:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    pairs = [(x, r) for x in list(parent) if (r := root(x)) != x]
    columns = [pa.array([p[i] for p in pairs], pa.binary()) for i in range(2)]
    yield pa.RecordBatch.from_arrays(columns, ["a", "b"])


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, with the greater node first."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    """Changes if the set of links does."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
