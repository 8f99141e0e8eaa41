"""Hard negatives against scoring every pair. All rows are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from audiencekit.llm.negatives import hard_negatives

ROWS = "vec_id int, label int, vector array<int>, score int, cell string"


def _expected(rows):
    rows = sorted({(i, label, tuple(v)) for i, label, v, *_ in rows if None not in (i, label, v)})
    out = []
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            low = [s for s in scored if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score][:5]
            out += [(anchor, positive, n, i, -score, -s) for n, (s, i, _) in enumerate(low, 1)]
    return sorted(out)


@pytest.mark.parametrize("cell_rows", [100_000, 40])
def test_negatives_equal_scoring_every_pair(spark, cell_rows):
    rng = random.Random(2)
    vectors = [[rng.randint(-40, 40) for _ in range(6)] for _ in range(150)] + [[0] * 6, [1, 2, 3, 4, 5, 6], [3] * 6]
    # Half of the rows have the same vector, and most of these the same label.
    rows = [(i, min(rng.randint(0, 9), 3), [9, 9, 1, 0, 0, 2] if i % 2 else rng.choice(vectors), 1, "c") for i in range(400)]
    rows += [(1000, 1, None, 1, "c"), (1010, None, [1] * 6, 1, "c"), (None, 1, [1] * 6, 1, "c"), rows[10], (1020, 77, [2, 2, 2], None, None)]
    found = hard_negatives(spark.createDataFrame(rows, ROWS), F.col("vec_id") % 10 == 0, cell_rows=cell_rows)
    assert sorted(map(tuple, found.collect())) == _expected(rows)


def test_few_rows(spark):
    assert hard_negatives(spark.createDataFrame([], ROWS), F.lit(True)).collect() == []
    alone = [(1, 1, [1, 1], 1, "c"), (2, 2, [1, 1], 1, "c"), (3, 1, [0, 0], 1, "c")]
    found = hard_negatives(spark.createDataFrame(alone, ROWS), F.lit(True)).collect()
    assert sorted(map(tuple, found)) == [(3, 1, 1, 2, 0, 0)]
