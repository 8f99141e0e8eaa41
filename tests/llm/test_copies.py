"""Groups of equal texts against grouping by the text itself. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from audiencekit.llm.copies import TextTable, equal_texts

DOCS = "doc_id int, text string, part string, keep_id string, at int"


def _expected(rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(text or "", []).append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        left = 1
        for i in ids:
            out.append((i, keep, len(ids), left == 1 and i == keep, hashlib.sha256(text.encode()).hexdigest()))
            left -= i == keep
    return sorted(out, key=str)


@pytest.mark.parametrize("table_bytes", [32 << 20, 3000])
def test_equal_texts_equal_grouping_by_text(spark, table_bytes):
    rng = random.Random(3)
    texts = [None, "", " ", "a", "A", "a ", "é", "é", "x" * 5000] + [f"text {i}" * rng.randint(1, 30) for i in range(60)]
    rows = [(i, "copied everywhere" if i % 3 == 0 else rng.choice(texts), "p", "k", 1) for i in range(900)]
    rows += [(None, "only without an id", "p", "k", 1)] * 2 + [(None, "a", None, None, None), (7, "twice", "p", "k", 1), (7, "twice", "p", "k", 1)]
    found = equal_texts(spark.createDataFrame(rows, DOCS).repartition(5), table_bytes)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, found.collect()), key=str) == _expected(rows)


def test_no_rows_give_no_groups(spark):
    assert equal_texts(spark.createDataFrame([], DOCS)).collect() == []


def test_full_table_finds_its_texts_but_takes_no_new_ones():
    table = TextTable(2000)
    numbers = [table.place(b"%d" % i) for i in range(20)]
    taken = numbers.index(None)
    assert numbers[:taken] == list(range(taken)) and set(numbers[taken:]) == {None}
    assert [table.place(b"%d" % i) for i in range(taken)] == list(range(taken))
    assert TextTable(1).place(b"x" * 10_000) == 0
