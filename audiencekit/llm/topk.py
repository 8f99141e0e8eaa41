"""Exact search for the highest inner products with the threshold algorithm.

Each component has a list of the rows in the order of their value. A query
reads all lists from the end that suits it, scores the rows it meets, and
stops when no row further down can reach the score of its kth best.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekit.llm.staging import stage
from audiencekit.llm.vectors import best_rows, block_of, distinct_vectors, matrix, ranked_neighbours


class SortedLists:
    """The lists over one block of rows."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray):
        self.rows, self.ids = rows, ids
        self.order = np.argsort(rows, axis=0)

    def search(self, query: np.ndarray, k: int, depth: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """Indexes and scores of the ``k`` best rows, ties to the smaller id."""
        count = len(self.rows)
        up, down = np.flatnonzero(query < 0), np.flatnonzero(query > 0)
        scores = np.zeros(count, self.rows.dtype)
        met, scored, read = np.zeros(count, bool), np.zeros(count, bool), 0
        while True:
            stop = min(count, read + depth)
            met[self.order[read:stop, up]] = True
            met[self.order[count - stop : count - read, down]] = True
            if not len(up) + len(down):
                met[:] = True
            new = np.flatnonzero(met & ~scored)
            scores[new] = self.rows[new] @ query
            scored[new] = True
            read, depth = stop, depth * 2
            if read == count or met.all():
                break
            if (seen := scores[scored]).size >= k:
                bound = query[up] @ self.rows[self.order[read - 1, up], up]
                bound += query[down] @ self.rows[self.order[count - read, down], down]
                # A tie could still go to a row with a smaller id.
                if np.partition(seen, -k)[-k] > bound:
                    break
        at = np.flatnonzero(scored)
        best = at[best_rows(scores[at], self.ids[at], k)]
        return best, scores[best]


def top_products(
    rows: DataFrame, queries: DataFrame, k: int = 10, block_rows: int = 32768, block_queries: int = 4096
) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query, by exact whole numbers.

    ``rows`` and ``queries`` have vec_id and vector (whole numbers); vectors
    of another length than the query's are no candidates. A query finds
    neither its own id nor more rows than there are. Returns query_id, rank,
    vec_id and score. Every block of queries meets every block of rows, so the
    work of one task is bounded by the two block sizes.
    """
    candidates = stage(distinct_vectors(rows, k))
    own = stage(queries.select("vec_id", "vector"))
    asked = own.groupBy("vector").agg(F.min("vec_id").alias("query"))
    row_blocks = max(1, math.ceil(candidates.count() / block_rows))
    query_blocks = max(1, math.ceil(own.count() / block_queries))
    left = candidates.select(
        "ids", "vector", F.size("vector").alias("dims"), block_of("vector", row_blocks).alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("block"),
    )
    right = asked.select(
        "query", "vector", F.size("vector").alias("dims"), block_of("vector", query_blocks).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))).alias("part"),
    )

    def search(some: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_search(some, wanted, k), columns=["query", "ids", "score"])

    keys = ["dims", "part", "block"]
    found = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(search, "query long, ids array<long>, score long")
    same = own.join(asked, "vector").select("query", F.col("vec_id").alias("query_id"))
    return ranked_neighbours(found, same, k)


def _search(some: pd.DataFrame, wanted: pd.DataFrame, k: int) -> Iterator[tuple]:
    if some.empty or wanted.empty:
        return
    rows, asked = matrix(some["vector"], np.int64), matrix(wanted["vector"], np.int64)
    if float(np.abs(rows).max()) * float(np.abs(asked).max()) * rows.shape[1] < 2**53:
        rows, asked = rows.astype(np.float64), asked.astype(np.float64)  # still exact, and faster
    ids = some["ids"].to_numpy()
    lists = SortedLists(rows, np.array([i[0] for i in ids]))
    for query, vector in zip(wanted["query"], asked, strict=True):
        for at, score in zip(*lists.search(vector, k + 1), strict=True):
            yield query, ids[at], int(score)
