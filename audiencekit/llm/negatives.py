"""Hard negatives: rows of another label that score nearly as high for an anchor as its positives.

Each row's angles to a few reference directions are stored. For two rows, the
angles to the same direction bound the angle between them from both sides, by
the triangle inequality. Its cosine, times both norms, bounds their score. Only
rows whose bounds overlap a wanted window of scores are scored, in whole
numbers, so the result is exact.

Rows lie in cells of like direction that are never copied; an anchor is sent to
the cells whose bounds overlap its window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audiencekit.llm.staging import stage
from audiencekit.llm.vectors import best_rows, matrix

_ROUNDING = 1e-6  # more than the error of a stored angle
_ROW = "label long, vector array<long>, ids array<long>, norm double, angles array<double>"


def hard_negatives(
    rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
    references: int = 16, cell_rows: int = 16384,
) -> DataFrame:
    """For each anchor and each of its positives, the highest-scoring rows of other labels that stay below the positive.

    ``rows`` has vec_id, label and vector (whole numbers); ``anchors`` is a
    condition on vec_id. Scores are inner products with the anchor; ties go to
    the smaller vec_id. An anchor's positives are the first ``positives`` other
    rows of its label. The negatives are the first ``negatives`` rows of other
    labels whose score is at most the positive's and ``percent`` of it or more.
    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score.

    Rows with a null in any of the three columns take no part. Repeated rows
    count once; of different rows with one vec_id, the one with the smallest
    label and vector counts. Shorter vectors are filled up with zeros. Other
    columns are ignored, and no rows give none.
    """
    used = rows.where("vec_id is not null and label is not null and vector is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector"))
    used = stage(used.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"))
    width = used.agg(F.max(F.size("vector"))).first()[0] or 1
    filled = F.slice(F.concat("vector", F.array_repeat(F.lit(0).cast("long"), width)), 1, width)
    used = used.select("vec_id", "label", filled.alias("vector"))

    # Of equal rows, only the smallest ids can be among the best.
    most = max(positives + 1, negatives)
    nth = F.row_number().over(Window.partitionBy("label", "vector").orderBy("vec_id"))
    distinct = used.withColumn("nth", nth).where(F.col("nth") <= most).groupBy("label", "vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    cells, n_cells = _cells(stage(distinct), references, cell_rows)
    bounds = stage(_bounds(cells))

    own = used.where(anchors).select(F.col("vec_id").alias("anchor_id"), "label", "vector")
    asked = cells.join(own.groupBy("label", "vector").agg(F.min("anchor_id").alias("query")), ["label", "vector"])
    asked = stage(asked.select("query", "cell", "label", "vector", "norm", "angles"))
    own = own.join(asked.select("query", "label", "vector"), ["label", "vector"]).select("anchor_id", "query")

    # The best rows of the anchor's own cell tell what the others have to reach.
    open_window = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    home = _search(cells, n_cells, asked.withColumn("windows", open_window), True, positives + 1)
    reached = home.groupBy("query").agg(F.slice(F.sort_array(F.collect_list("score"), False), positives + 1, 1).alias("kth"))
    low = F.coalesce(F.get("kth", F.lit(0)).cast("double"), F.lit(float("-inf")))
    windows = F.array(F.struct(low.alias("low"), F.lit(float("inf")).alias("high")))
    wanted = _overlapping(asked.join(reached, "query", "left").withColumn("windows", windows).drop("kth"), bounds, n_cells, True)
    same = _ranked(_search(cells, n_cells, wanted, True, positives + 1), ["query"], positives + 1)
    others = own.join(same, "query").where("vec_id != anchor_id")
    order = Window.partitionBy("anchor_id").orderBy("nth")
    chosen = stage(others.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= positives).select(
        "anchor_id", "query", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))

    least = F.ceil(F.col("positive_score") * percent / F.lit(100).cast("decimal(3,0)")).cast("double")
    window = F.struct(least.alias("low"), F.col("positive_score").cast("double").alias("high"))
    windows = chosen.where("positive_score >= 0").groupBy("query").agg(F.collect_set(window).alias("windows"))
    wanted = _overlapping(asked.join(windows, "query"), bounds, n_cells, False)
    below = _ranked(_search(cells, n_cells, wanted, False, negatives), ["query", "high"], negatives)
    below = below.select("query", F.col("high").alias("positive_score"), F.col("nth").alias("rank"),
                         F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return chosen.join(below, ["query", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _cells(rows: DataFrame, references: int, cell_rows: int) -> tuple[DataFrame, int]:
    """The rows with norm, angles and cell, and the number of cells.

    The reference directions are ``references`` rows picked by hash. Cells are
    ranges by label, nearest direction and the angle to it, so a common label
    has many.
    """
    some = rows.where(F.exists("vector", lambda x: x != 0)).orderBy(F.xxhash64("vector"), "vector", "label").limit(references).collect()
    length = len(some[0]["vector"]) if some else 1
    directions = np.array([r["vector"] for r in some] or [[1] * length], np.float64)
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)

    def measure(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                vectors = matrix(part["vector"])
                norms = np.linalg.norm(vectors, axis=1)
                cosines = vectors @ directions.T / np.maximum(norms, 1e-300)[:, None]
                yield part.assign(norm=norms, angles=list(np.arccos(np.clip(cosines, -1, 1))))

    measured = rows.select("label", "vector", "ids").mapInPandas(measure, _ROW)
    nearest = F.array_min("angles")
    n_cells = max(1, math.ceil(rows.count() / cell_rows))
    ranged = stage(measured).repartitionByRange(n_cells, "label", F.array_position("angles", nearest), nearest, F.col("ids")[0])
    return stage(ranged.withColumn("cell", F.spark_partition_id())), n_cells


def _bounds(cells: DataFrame) -> DataFrame:
    """The smallest and largest norm and angles of the rows of each label in each cell."""
    angle = cells.select("cell", "label", "norm", F.posexplode("angles").alias("reference", "angle"))
    each = angle.groupBy("cell", "label", "reference").agg(
        F.min("norm").alias("short"), F.max("norm").alias("long"), F.min("angle").alias("near"), F.max("angle").alias("far"))
    ranges = F.sort_array(F.collect_list(F.struct("reference", "near", "far")))
    return each.groupBy("cell", "label").agg(F.min("short").alias("short"), F.max("long").alias("long"), ranges.alias("ranges"))


def _overlapping(asked: DataFrame, bounds: DataFrame, n_cells: int, same_label: bool) -> DataFrame:
    """The anchors for each cell that may hold rows with a score in one of their windows."""
    b = bounds.select("cell", F.col("label").alias("other"), "short", "long", "ranges")
    each = asked.withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(n_cells - 1)))).join(b, "cell")
    each = each.where((F.col("label") == F.col("other")) if same_label else (F.col("label") != F.col("other")))
    apart = F.zip_with("angles", "ranges", lambda a, r: F.greatest(a - r["far"], r["near"] - a, F.lit(0.0)))
    across = F.zip_with("angles", "ranges", lambda a, r: F.least(a + r["far"], 2 * math.pi - a - r["near"]))
    highest = F.cos(F.greatest(F.array_max(apart) - _ROUNDING, F.lit(0.0)))
    lowest = F.cos(F.least(F.array_min(across) + _ROUNDING, F.lit(math.pi)))
    high = F.col("norm") * F.when(highest > 0, F.col("long")).otherwise(F.col("short")) * highest
    low = F.col("norm") * F.when(lowest > 0, F.col("short")).otherwise(F.col("long")) * lowest
    slack = _ROUNDING * (1 + F.col("norm") * F.col("long"))
    fits = F.exists("windows", lambda w: (w["low"] <= F.col("high") + F.col("slack")) & (w["high"] >= F.col("low") - F.col("slack")))
    kept = each.withColumns({"high": high, "low": low, "slack": slack}).where(fits)
    return kept.select("query", "cell", "label", "vector", "norm", "angles", "windows").dropDuplicates(["query", "cell"])


def _search(cells: DataFrame, n_cells: int, asked: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best distinct rows of each cell for each window of the anchors sent there: query, high, ids and score."""
    rows = cells.select("cell", "label", "vector", "norm", "angles", "ids")
    asked = asked.select("cell", "label", "vector", "norm", "angles", "query", "windows")
    # One task has one cell: first its rows, then the anchors one batch at a time.
    placed = rows.unionByName(asked, allowMissingColumns=True).repartitionById(n_cells, F.col("cell").cast("int")).sortWithinPartitions(F.col("query").isNotNull())

    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, cell = [], None
        for part in parts:
            is_row = part["query"].isna()
            if is_row.any():
                held.append(part[is_row])
            if is_row.all() or not held:
                continue
            cell = cell or _Cell(pd.concat(held))
            found = [hit for anchor in part[~is_row].itertuples() for hit in cell.search(anchor, same_label, k)]
            yield pd.DataFrame(found, columns=["query", "high", "ids", "score"])

    return placed.mapInPandas(search, "query long, high double, ids array<long>, score long")


class _Cell:
    """The rows of one cell, with what bounds their scores."""

    def __init__(self, rows: pd.DataFrame):
        self.vectors, self.ids = matrix(rows["vector"], np.int64), rows["ids"].to_numpy()
        self.first = np.array([ids[0] for ids in self.ids])
        self.labels, self.norms, self.angles = rows["label"].to_numpy(), rows["norm"].to_numpy(), matrix(rows["angles"])
        self.largest = float(np.abs(self.vectors).max(initial=0))

    def search(self, anchor, same_label: bool, k: int) -> Iterator[tuple]:
        at = np.flatnonzero((self.labels == anchor.label) == same_label)
        angles, norms = self.angles[at], self.norms[at] * anchor.norm
        apart = np.abs(angles - anchor.angles).max(axis=1) - _ROUNDING
        across = angles + anchor.angles
        across = np.minimum(across, 2 * np.pi - across).min(axis=1) + _ROUNDING
        slack = _ROUNDING * (1 + norms)
        high = norms * np.cos(np.maximum(apart, 0)) + slack
        low = norms * np.cos(np.minimum(across, np.pi)) - slack
        fits = np.zeros(len(at), bool)
        for window in anchor.windows:
            fits |= (high >= window["low"]) & (low <= window["high"])
        at = at[fits]
        rows, vector = self.vectors[at], np.asarray(anchor.vector, np.int64)
        if self.largest * float(np.abs(vector).max(initial=0)) * max(1, len(vector)) < 2**53:
            rows, vector = rows.astype(np.float64), vector.astype(np.float64)  # still exact, and faster
        scores = rows @ vector
        for window in anchor.windows:
            inside = np.flatnonzero((scores >= window["low"]) & (scores <= window["high"]))
            for i in inside[best_rows(scores[inside], self.first[at[inside]], k)]:
                yield anchor.query, window["high"], self.ids[at[i]], int(scores[i])


def _ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` best ids for the keys, with nth from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    ids = found.select(*keys, "score", F.explode("ids").alias("vec_id"))
    return ids.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= k)
