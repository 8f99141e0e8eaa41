"""Groups of rows whose whole texts are equal, by Grace hash partitioning.

Each task first groups its own rows, so a text reaches the shuffle once per
task, however many copies there are. These groups are partitioned by a hash of
the text into buckets, and each bucket is read through a table of bounded size
that compares complete texts. Texts that no longer fit the table are written to
spill files, which are partitioned again by another hash until none is left.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekit.llm.staging import stage

_ENTRY_BYTES = 200  # about what an entry takes beside its text
_OUT_BYTES = 8 << 20


class TextTable:
    """Numbers distinct texts from 0, by open addressing with linear probing.

    Once ``most_bytes`` are reached, it is full: it still finds its texts, but
    takes no new one. An empty table takes a text of any length.
    """

    def __init__(self, most_bytes: int):
        self.most_bytes, self.bytes = most_bytes, 0
        self.texts: list[bytes] = []
        self.slots = [-1] * 1024

    def place(self, text: bytes) -> int | None:
        """The number of the text, or None if it is new and the table is full."""
        mask = len(self.slots) - 1
        at = hash(text) & mask
        while (number := self.slots[at]) >= 0:
            if self.texts[number] == text:
                return number
            at = (at + 1) & mask
        if self.bytes >= self.most_bytes:
            return None
        self.slots[at] = number = len(self.texts)
        self.texts.append(text)
        self.bytes += len(text) + _ENTRY_BYTES
        if 2 * len(self.texts) > len(self.slots):
            self._grow()
        return number

    def _grow(self) -> None:
        self.slots = [-1] * (4 * len(self.slots))
        mask = len(self.slots) - 1
        for number, text in enumerate(self.texts):
            at = hash(text) & mask
            while self.slots[at] >= 0:
                at = (at + 1) & mask
            self.slots[at] = number


def equal_texts(documents: DataFrame, table_bytes: int = 32 << 20) -> DataFrame:
    """For each row, the group of rows with exactly the same text and the one that stays.

    Returns doc_id, keep_id (the largest doc_id of the group), group_size,
    kept (true for one row of each group) and text_sha256. A null text counts
    as empty. Null ids come before all others, so they are kept only where a
    group has no other; of rows with the same text and id, one is kept. Other
    columns are ignored; an empty table gives no rows. A task holds texts of
    about ``table_bytes``.
    """
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    )
    own = stage(rows.mapInArrow(_grouped(table_bytes), "part long, text binary, last_id long, doc_ids array<long>"))
    left = own.select("part", "text", "last_id", F.size("doc_ids").cast("long").alias("n"))
    found, turn = None, 0
    while size := left.agg(F.sum(F.length("text") + _ENTRY_BYTES)).first()[0]:
        buckets = math.ceil(2 * size / table_bytes)
        spread = left.repartition(buckets, F.xxhash64("text", F.lit(turn)))
        read = stage(spread.mapInArrow(
            _joined(table_bytes),
            "part long, text binary, last_id long, n long, keep_id long, keep_part long, group_size long, text_sha256 string",
        ))
        done = read.where("text is null").select("part", "keep_id", "keep_part", "group_size", "text_sha256")
        found = done if found is None else found.unionByName(done)
        left, turn = read.where("text is not null").select("part", "text", "last_id", "n"), turn + 1
    if found is None:
        found = own.select("part", F.lit(0).cast("long").alias("keep_id"), F.col("part").alias("keep_part"),
                           F.lit(0).cast("long").alias("group_size"), F.lit("").alias("text_sha256"))
    each = own.select("part", F.posexplode("doc_ids").alias("at", "doc_id")).join(found, "part")
    kept = (F.col("part") == F.col("keep_part")) & (F.col("at") == 0)
    return each.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def _grouped(table_bytes: int):
    """The distinct texts of a task, or of as many rows as the table takes, each with its ids from the largest down."""

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, table, ids = TaskContext.get().partitionId() << 40, TextTable(table_bytes), []

        def written() -> Iterator[pa.RecordBatch]:
            for a, b in _ranges(table.texts):
                lists = [sorted(own, key=lambda i: (i is not None, i or 0), reverse=True) for own in ids[a:b]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(first + a, first + b), pa.int64()), pa.array(table.texts[a:b], pa.binary()),
                     pa.array([own[0] for own in lists], pa.int64()), pa.array(lists, pa.list_(pa.int64()))],
                    ["part", "text", "last_id", "doc_ids"])

        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                if (number := table.place(text)) is None or held >= table_bytes // 40:
                    yield from written()
                    first, table, ids, held = first + len(ids), TextTable(table_bytes), [], 0
                    number = table.place(text)
                if number == len(ids):
                    ids.append([])
                ids[number].append(doc_id)
                held += 1
        yield from written()

    return group


def _ranges(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of the list with about ``_OUT_BYTES`` of text each."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text) + _ENTRY_BYTES
        if size >= _OUT_BYTES:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def _joined(table_bytes: int):
    """The row that stays and the size for each part of a group in this bucket; parts that don't fit are passed on."""
    kinds = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
    names = ["part", "text", "last_id", "n", "keep_id", "keep_part", "group_size", "text_sha256"]

    def out(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, parts = TextTable(table_bytes), []
        for batch in batches:
            spilled = []
            for row in zip(*(batch.column(c).to_pylist() for c in names[:4]), strict=True):
                part, text, last_id, n = row
                if (number := table.place(text)) is None:
                    spilled.append((*row, None, None, None, None))
                    continue
                if number == len(parts):
                    parts.append([])
                parts[number].append((last_id is not None, last_id or 0, -part, n))
            if spilled:
                yield out(spilled)
        rows = []
        for text, own in zip(table.texts, parts, strict=True):
            known, last_id, part, _ = max(own)
            keep = (last_id if known else None, -part, sum(p[3] for p in own), hashlib.sha256(text).hexdigest())
            rows += [(-p[2], None, None, None, *keep) for p in own]
            if len(rows) > 50_000:
                yield out(rows)
                rows = []
        if rows:
            yield out(rows)

    return join
