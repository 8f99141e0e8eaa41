"""Packing of documents into training sequences of a fixed number of tokens.

All documents are one long stream of tokens, cut every ``length`` tokens.
Two passes give each document its place in the stream without moving a token:
each partition adds up its own documents, and a prefix sum over the totals of
the partitions shifts them to their global place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiencekit.llm.encoding import binary_column, slices, with_end, word_encoder
from audiencekit.llm.staging import stage


def encode_documents(documents: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Token ids of each document with their place within the partition.

    Returns doc_id, part, place, n_tokens and ids (little-endian 32-bit). A
    null text counts as empty and has the end id only. Repeated rows stay.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, place = word_encoder(tokenizer_path, 600_000), TaskContext.get().partitionId(), 0
        for batch in batches:
            for a, b in slices(batch.column("text"), 1 << 20):
                rows = batch.slice(a, b - a)
                ids, bounds = with_end(*encoder.encode(rows.column("text")), end_id)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        pa.array(np.full(len(rows), part, np.int32)),
                        pa.array(place + bounds[:-1]),
                        pa.array(np.diff(bounds)),
                        binary_column(ids.astype("<u4"), bounds),
                    ],
                    ["doc_id", "part", "place", "n_tokens", "ids"],
                )
                place += int(bounds[-1])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, part int, place long, n_tokens long, ids binary")


def add_starts(encoded: DataFrame) -> DataFrame:
    """Add ``start``, the number of tokens before a document in the whole stream, from its part and place.

    There is one total per partition of the input, so the table of totals is
    small however many documents there are, and is broadcast.
    """
    totals = encoded.groupBy("part").agg(F.max(F.col("place") + F.col("n_tokens")).alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    return encoded.join(F.broadcast(bases), "part").withColumn("start", F.col("base") + F.col("place"))


def pack(documents: DataFrame, tokenizer_path: str, end_id: int = 1, length: int = 2048) -> DataFrame:
    """Cut the stream of all documents into sequences of ``length`` tokens.

    Returns one row per piece of a document: doc_id, start (its tokens before
    the piece), ids (little-endian 32-bit), doc_tokens, sequence_id and offset
    (place in the sequence). Only the last sequence can be shorter. An empty
    table gives no rows.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, sizes = batch.column("start").to_numpy(), batch.column("n_tokens").to_numpy()
            first = starts // length
            counts = (starts + sizes - 1) // length - first + 1
            row = np.repeat(np.arange(len(batch)), counts)
            sequence = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            begins = np.maximum(starts[row], sequence * length)
            ends = np.minimum((starts + sizes)[row], (sequence + 1) * length)
            ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), "<u4")
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(row)),
                    pa.array(begins - starts[row]),
                    binary_column(ids, np.concatenate([[0], np.cumsum(ends - begins)])),
                    pa.array(sizes[row]),
                    pa.array(sequence),
                    pa.array(begins - sequence * length),
                ],
                ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"],
            )

    placed = add_starts(stage(encode_documents(documents, tokenizer_path, end_id)))
    return placed.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        cut, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
