"""Shared steps of the vector searches: equal vectors, blocks of work, and ranked results.

Equal vectors score alike, and ties go to smaller ids. So of any number of
equal vectors only the ``k + 1`` smallest ids can be among the best ``k`` (one
more, as a query doesn't find itself). A search therefore handles each
distinct vector once, which keeps a very common vector from filling one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame, vector_column: str = "embedding", *others: str) -> DataFrame:
    """vec_id, vector (doubles) and the ``others`` of the rows that can take part, repeated rows once.

    Left out are rows whose vec_id or vector is null, and vectors that are
    empty or hold a null, NaN or infinite component.
    """
    vector = F.col(vector_column).cast("array<double>")
    # Adding zero turns -0.0 into 0.0.
    clean = F.transform(vector, lambda x: x + F.lit(0.0))
    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    rows = vectors.where(F.col("vec_id").isNotNull() & vector.isNotNull() & (F.size(vector) > 0) & fits)
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), clean.alias("vector"), *others).distinct()


def distinct_vectors(rows: DataFrame, k: int) -> DataFrame:
    """One row per distinct vector with its ``k + 1`` smallest ids in order."""
    nth = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    few = rows.withColumn("nth", nth).where(F.col("nth") <= k + 1)
    return few.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))


def block_of(key: str, blocks: int | Column) -> Column:
    """A block number from 0 to ``blocks`` - 1 by the hash of a column."""
    return F.pmod(F.xxhash64(key), blocks).cast("int")


def best_rows(scores: np.ndarray, first_ids: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, -k)[-k]
        among = np.flatnonzero(scores >= least)
    else:
        among = np.arange(len(scores))
    return among[np.lexsort((first_ids[among], -scores[among]))[:k]]


def matrix(column: pd.Series, dtype=np.float64) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(dtype)


def ranked_neighbours(found: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query from the best distinct vectors of each distinct query vector.

    ``found`` has query (the smallest id of a query vector), ids and score,
    and can hold an entry twice; ``queries`` has query and query_id.
    """
    one = found.groupBy("query", F.col("ids")[0].alias("first")).agg(F.max("score").alias("score"), F.first("ids").alias("ids"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "first")
    best = one.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= k + 1)
    ids = best.select("query", "score", F.explode("ids").alias("vec_id"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    ids = ids.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= k + 1)
    lists = ids.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("nth", "vec_id", "score"))).alias("all"))
    others = F.filter("all", lambda x: x["vec_id"] != F.col("query_id"))
    rows = queries.join(lists, "query").select("query_id", F.posexplode(F.slice(others, 1, k)).alias("at", "hit"))
    return rows.select("query_id", (F.col("at") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"), "hit.score")
