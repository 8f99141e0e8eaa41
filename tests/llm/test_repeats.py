"""Runs of repeated words against trying every period. All rows are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from audiencekit.llm.repeats import collapse_repeats, find_runs


def _every_run(words, least=24):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(least, 3 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((a, b, p) for (a, b), p in found.items())


def _some_words(rng):
    """Texts with few different words, and periodic parts within periodic parts."""
    words = []
    while len(words) < rng.choice([30, 100, 400]):
        part = [rng.randint(0, rng.choice([1, 2, 50])) for _ in range(rng.choice([1, 2, 5, 9, 20, 33, 64]))]
        if rng.random() < 0.5:
            part = (part * rng.randint(2, 5) + [rng.randint(0, 3)]) * rng.randint(1, 4)
        words += part * rng.randint(1, 5) + part[: rng.randint(0, len(part))]
    return words


def test_runs_equal_trying_every_period():
    rng = random.Random(5)
    for _ in range(150):
        words = _some_words(rng)
        runs = find_runs(np.array(words), len(words))
        assert sorted(map(tuple, runs.tolist())) == _every_run(words)


def test_collapsed_texts(spark):
    rng = random.Random(6)
    texts = [None, "", " \n ", "a b c", "same " * 23, "same " * 24, "\x0bone\xa0two\tthree\n" * 12 + "one\xa0two four"]
    texts += [" ".join(map(str, _some_words(rng))) for _ in range(60)] + [" ".join(["long", *map(str, [*range(9000)] * 4)])]
    rows = [(i, text, "r", 1) for i, text in enumerate(texts)] + [(None, "x " * 30, None, None), (3, "a b c", "r", 1)]
    found = collapse_repeats(spark.createDataFrame(rows, "doc_id int, text string, runs string, period int")).collect()
    assert len(found) == len(rows)
    for row in found:
        if row["doc_id"] is None:
            assert (row["collapsed"], row["n_words"], len(row["runs"])) == ("x", 30, 1)
            continue
        words = (texts[row["doc_id"]] or "").encode().split()
        runs = _every_run(words) if len(words) < 5000 else [(1, 36_001, 9000)]
        assert sorted((r["start"], r["start"] + r["length"], r["period"]) for r in row["runs"]) == runs
        dropped = {i for r in row["runs"] for i in range(r["start"] + r["period"], r["start"] + r["length"])}
        assert row["collapsed"].encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)
        assert row["n_words"] == len(words)


def test_no_rows_give_none(spark):
    assert collapse_repeats(spark.createDataFrame([], "doc_id int, text string")).collect() == []
