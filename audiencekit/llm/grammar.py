"""Compressed files of token ids, in which frequent pairs of ids become rules.

Each block of documents has a grammar of its own: pairs of neighbouring ids
that are frequent in the block are replaced by new symbols, again and again,
so that a symbol comes to stand for a whole phrase. A block keeps its rules,
the number of ids that each symbol expands to, and the shortened sequence.
With the numbers, any range of ids is decoded without the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.llm.encoding import binary_column, slices, with_end, word_encoder
from audiencekit.llm.packing import add_starts

_HASH_BITS = 18
_FILE_COLUMNS = (
    "part int, place long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "first_symbol long, rules binary, lengths binary, symbols binary"
)


@dataclass
class Grammar:
    """Symbols from ``first`` on stand for pairs: ``rules[symbol - first]``."""

    first: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids from ``start`` up to ``stop``; only symbols that overlap this range are expanded."""
        ends = np.cumsum(self._sizes(self.symbols))
        total = int(ends[-1]) if len(ends) else 0
        stop = total if stop is None else min(stop, total)
        if start >= stop:
            return np.zeros(0, np.uint32)
        a, b = np.searchsorted(ends, [start, stop - 1], side="right")
        begin = int(ends[a - 1]) if a else 0
        ids = self.symbols[a : b + 1].astype(np.int64)
        while len(at := np.flatnonzero(ids >= self.first)):
            pairs = self.rules[ids[at] - self.first]
            ids = np.insert(ids, at + 1, pairs[:, 1])
            ids[at + np.arange(len(at))] = pairs[:, 0]
        return ids[start - begin : stop - begin].astype(np.uint32)

    def _sizes(self, symbols: np.ndarray) -> np.ndarray:
        sizes = np.ones(len(symbols), np.int64)
        long = symbols >= self.first
        sizes[long] = self.lengths[symbols[long].astype(np.int64) - self.first]
        return sizes


def _distinct(pairs: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs in ascending order, which of them each pair is, and how often each occurs.

    One pair of each hash is found without sorting; only the others, which share its hash, are sorted.
    """
    one = np.full(1 << _HASH_BITS, -1, np.int64)
    one[hashes] = pairs
    used = np.flatnonzero(one >= 0)
    others = np.flatnonzero(one[hashes] != pairs)
    more, code = np.unique(pairs[others], return_inverse=True)
    found = np.concatenate([one[used], more])
    order = np.argsort(found)
    rank = np.empty(len(found), np.int64)
    rank[order] = np.arange(len(found))
    one[used] = rank[: len(used)]
    which = one[hashes]
    which[others] = rank[len(used) :][code]
    return found[order], which, np.bincount(which, minlength=len(found))


def compress(ids: np.ndarray, least: int = 32) -> Grammar:
    """Replace pairs that occur ``least`` times or more, all of a round at once, until there are none.

    Where two such pairs overlap, the left one is replaced. A rarer pair would
    take more room as a rule than it saves.
    """
    first = int(ids.max()) + 1 if len(ids) else 0
    seq, rules, sizes = ids.astype(np.int64), [np.zeros((0, 2), np.int64)], np.zeros(0, np.int64)
    while True:
        pairs = (seq[:-1] << 32) | seq[1:]
        # Counts by hash are never too low, so they single out all frequent pairs for the exact count.
        hashes = ((pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _HASH_BITS)).astype(np.int64)
        at = np.flatnonzero(np.bincount(hashes, minlength=1 << _HASH_BITS)[hashes] >= least)
        found, which, counts = _distinct(pairs[at], hashes[at])
        often = counts[which] >= least
        at, which = at[often], which[often]
        if not len(at):
            break
        run = np.concatenate([[True], np.diff(at) > 1])
        left = (np.arange(len(at)) - np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))) % 2 == 0
        at, which = at[left], which[left]
        is_used = np.bincount(which, minlength=len(found)) > 0
        used, which = found[is_used], (np.cumsum(is_used) - 1)[which]
        new = np.stack([used >> 32, used & 0xFFFFFFFF], axis=1)
        known = first + len(sizes)
        size = np.ones(new.shape, np.int64)
        size[new >= first] = sizes[new[new >= first] - first]
        seq[at] = known + which
        stays = np.ones(len(seq), bool)
        stays[at + 1] = False
        seq = seq[stays]
        rules.append(new)
        sizes = np.concatenate([sizes, size.sum(axis=1)])
    return Grammar(first, np.concatenate(rules), sizes, seq)


def write_token_files(
    documents: DataFrame, path: str, tokenizer_path: str, end_id: int = 0, block_tokens: int = 1 << 20
) -> None:
    """Encode all documents and write their ids to ``path`` in ascending doc_id order.

    The files are Parquet with one row per block of documents, of about
    ``block_tokens`` ids. Each document's ids end with ``end_id``. A null text
    counts as empty; null doc_ids come first; repeated rows stay.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, place = word_encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        doc_ids, doc_tokens, ids, waiting = [], [], [], 0

        def block() -> pa.RecordBatch:
            grammar = compress(np.concatenate(ids))
            cells = [
                part, place, waiting, doc_ids, doc_tokens, grammar.first, grammar.rules.astype("<u4").tobytes(),
                grammar.lengths.astype("<u4").tobytes(), grammar.symbols.astype("<u4").tobytes(),
            ]
            kinds = [
                pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(),
                pa.binary(), pa.binary(), pa.binary(),
            ]
            names = [c.split()[0] for c in _FILE_COLUMNS.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(cells, kinds, strict=True)], names)

        for batch in batches:
            for a, b in slices(batch.column("text"), 4 << 20):
                rows = batch.slice(a, b - a)
                own, bounds = with_end(*encoder.encode(rows.column("text")), end_id)
                doc_ids += rows.column("doc_id").to_pylist()
                doc_tokens += np.diff(bounds).tolist()
                ids.append(own)
                waiting += len(own)
                if waiting >= block_tokens:
                    yield block()
                    place += waiting
                    doc_ids, doc_tokens, ids, waiting = [], [], [], 0
        if doc_ids:
            yield block()

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, _FILE_COLUMNS).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document in the files: doc_id, start (ids of all documents before it), n_tokens and ids (32-bit)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                bounds = np.concatenate([[0], np.cumsum(row["doc_tokens"])]).astype(np.int64)
                grammar = Grammar(
                    row["first_symbol"],
                    np.frombuffer(row["rules"], "<u4").reshape(-1, 2),
                    np.frombuffer(row["lengths"], "<u4"),
                    np.frombuffer(row["symbols"], "<u4"),
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["start"] + bounds[:-1]),
                        pa.array(np.diff(bounds)),
                        binary_column(grammar.decode().astype("<u4"), bounds),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    blocks = add_starts(spark.read.schema(_FILE_COLUMNS).parquet(path))
    wanted = ["start", "doc_ids", "doc_tokens", "first_symbol", "rules", "lengths", "symbols"]
    return blocks.select(wanted).mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
