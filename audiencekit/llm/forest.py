"""Search for near neighbours with a forest of random-projection trees.

A tree halves the rows again and again by their projection on the line
between two groups of them. A query opens the leaves of all trees in one
common order, the least distance to a dividing plane first, until they hold a
given share of the rows. These rows are then ranked by their exact score.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekit.llm.staging import stage
from audiencekit.llm.vectors import best_rows, block_of, distinct_vectors, matrix, ranked_neighbours


@dataclass
class Tree:
    """A full binary tree: node i has the children 2i + 1 and 2i + 2; the leaves follow the nodes."""

    planes: np.ndarray
    offsets: np.ndarray
    members: list[int]  # of each leaf, which rows of the sample it holds, as a bit set

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        at = np.zeros(len(rows), np.int64)
        for _ in range(int(math.log2(len(self.planes) + 1))):
            at = 2 * at + 1 + (np.einsum("ij,ij->i", rows, self.planes[at]) > self.offsets[at])
        return at - len(self.planes)


def grow_tree(sample: np.ndarray, depth: int, seed: int) -> Tree:
    """Fit a tree with ``2 ** depth`` leaves to the sample."""
    rng, nodes = np.random.default_rng(seed), 2**depth - 1
    planes, offsets = np.zeros((nodes, sample.shape[1])), np.zeros(nodes)
    inside = [np.arange(len(sample))] + [np.zeros(0, np.int64)] * (2 * nodes)
    for i in range(nodes):
        own = sample[inside[i]]
        plane = rng.normal(size=sample.shape[1])
        for _ in range(3 if len(own) > 1 else 0):  # from a random line to the one between two halves
            high = own @ plane > np.median(own @ plane)
            if not high.any():
                break
            plane = own[high].mean(axis=0) - own[~high].mean(axis=0)
        planes[i] = plane / (np.linalg.norm(plane) or 1.0)
        offsets[i] = np.median(own @ planes[i]) if len(own) else 0.0
        high = own @ planes[i] > offsets[i]
        inside[2 * i + 1], inside[2 * i + 2] = inside[i][~high], inside[i][high]
    return Tree(planes, offsets, [sum(1 << int(x) for x in rows) for rows in inside[nodes:]])


def open_leaves(trees: list[Tree], query: np.ndarray, enough: int) -> Iterator[tuple[int, int]]:
    """Trees and leaves in the order in which the query opens them, until they hold ``enough`` sampled rows."""
    sides = [t.planes @ query - t.offsets for t in trees]
    queue, held = [(0.0, t, 0) for t in range(len(trees))], 0
    while queue and held.bit_count() < enough:
        far, t, i = heapq.heappop(queue)
        if i >= len(sides[t]):
            leaf = i - len(sides[t])
            held |= trees[t].members[leaf]
            yield t, leaf
            continue
        side = float(sides[t][i])
        heapq.heappush(queue, (max(far, side), t, 2 * i + 1))
        heapq.heappush(queue, (max(far, -side), t, 2 * i + 2))


def near_neighbours(
    rows: DataFrame, queries: DataFrame, k: int = 20, trees: int = 4, depth: int = 4, share: float = 0.8,
    sample_rows: int = 4096, block_rows: int = 16384, block_queries: int = 4096,
) -> DataFrame:
    """The ``k`` rows with the highest inner product among those that the forest finds for each query.

    The trees are fitted to ``sample_rows`` rows at most; every row is in a
    leaf of every tree. ``share`` of the rows is searched: more finds more of
    the true neighbours. Small tables are searched until ``k`` other rows are
    found, or all rows. Rows and queries have vec_id and vector (doubles of
    one length). Returns query_id, rank, vec_id and score; an empty table
    gives no rows. A leaf or a set of queries of any size is split into blocks.
    """
    candidates = stage(distinct_vectors(rows, k))
    own = stage(queries.select("vec_id", "vector"))
    picked = candidates.select("vector").orderBy(F.xxhash64("vector")).limit(sample_rows).toPandas()
    schema = "query long, ids array<long>, score double"
    if picked.empty:
        return own.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = matrix(picked["vector"])
    forest = [grow_tree(sample, depth, seed) for seed in range(trees)]
    enough = max(math.ceil(share * len(sample)), min(k + 1, len(sample)))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in (f for f in frames if len(f)):
            vectors = matrix(frame["vector"])
            for t, tree in enumerate(forest):
                yield frame.assign(tree=t, leaf=tree.leaves(vectors))

    def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in (f for f in frames if len(f)):
            visits = [list(open_leaves(forest, v, enough)) for v in matrix(frame["vector"])]
            out = frame.loc[frame.index.repeat([len(v) for v in visits])]
            flat = np.array([x for v in visits for x in v])
            yield out.assign(tree=flat[:, 0], leaf=flat[:, 1])

    def search(some: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(some) and len(wanted):
            vectors, ids = matrix(some["vector"]), some["ids"].to_numpy()
            first = np.array([i[0] for i in ids])
            for query, vector in zip(wanted["query"], matrix(wanted["vector"]), strict=True):
                scores = vectors @ vector
                found += [(query, ids[at], scores[at]) for at in best_rows(scores, first, k + 1)]
        return pd.DataFrame(found, columns=["query", "ids", "score"])

    asked = own.groupBy("vector").agg(F.min("vec_id").alias("query"))
    # A leaf has about its part of the rows; blocks are set for the whole table, and rows of a leaf spread over them.
    row_blocks = max(1, math.ceil(candidates.count() / 2**depth / block_rows))
    query_blocks = max(1, math.ceil(own.count() / block_queries))
    left = candidates.mapInPandas(place, "vector array<double>, ids array<long>, tree int, leaf int").select(
        "*", block_of("vector", row_blocks).alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("block"),
    )
    right = asked.mapInPandas(route, "vector array<double>, query long, tree int, leaf int").select(
        "*", block_of("vector", query_blocks).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))).alias("part"),
    )
    keys = ["tree", "leaf", "part", "block"]
    found = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(search, schema)
    same = own.join(asked, "vector").select("query", F.col("vec_id").alias("query_id"))
    return ranked_neighbours(found, same, k)
