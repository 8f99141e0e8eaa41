"""Joins of texts whose sets of word sequences overlap, by exact Jaccard similarity.

All sequences have one common order, rare ones first. Texts that are similar
enough share one of their first sequences, which gives the pairs to look at.
The order is cut into fragments; the overlap of a pair is counted in each
fragment by itself and summed.

Texts with the same set are one node. Of the nodes that share a sequence, all
are first compared with the one least changed, and only those that this leaves
in different components are compared with each other. So a large group of
near copies doesn't give rise to all its pairs, and no link is lost that
would join two components.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencekit.llm.components import components
from audiencekit.llm.counters import counter_rows, summed
from audiencekit.llm.encoding import forget_words, slices
from audiencekit.llm.shingles import distinct_shingles, mix
from audiencekit.llm.staging import stage

_COUNTERS = 1 << 22  # of sequences by hash, for their order
_FILTER_BITS = 1 << 27  # of the filter for shared sequences
_FILTER_HASHES = 3
_FRAGMENTS = 4
_BUCKETS = 128  # of a set's sequences by hash; their sizes bound its overlap with other sets


def similar_documents(documents: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """Group documents whose sets of ``width``-word sequences have a Jaccard similarity of ``percent`` or more.

    Returns doc_id, n_shingles (the size of the set) and component_id, the
    smallest doc_id that links lead to. A text with fewer words is one
    sequence; one without words has none and links with nothing. Repeated rows
    stay.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    read = stage(rows.mapInArrow(_describe(width), "doc_id long, size long, node binary, block int, counts binary"))
    sets = read.where("block is null").select("doc_id", "size", "node")
    levels = _levels(read.where("block is not null").select("block", "counts"))
    spark = documents.sparkSession
    order = spark.sparkContext.broadcast(levels)
    first = rows.select("text").mapInArrow(_first_sequences(width, percent, order), "sequence long")
    shared = first.groupBy("sequence").count().where("count > 1").select("sequence")
    known = spark.sparkContext.broadcast(_filter_of(shared))
    nodes = rows.select("text").mapInArrow(
        _nodes(width, percent, order, known), "node binary, size int, sizes array<int>, firsts array<struct<sequence: long, place: int>>"
    )
    nodes = stage(nodes.dropDuplicates(["node"]))

    def fragments(pairs: DataFrame) -> DataFrame:
        """The sets in the pairs, cut into fragments. The texts are read again, as most sets are in no pair."""
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).mapInArrow(_prefixes, "sequence long")
        wanted = spark.sparkContext.broadcast(_filter_of(wanted))
        cut = rows.select("text").mapInArrow(_fragments(width, order, wanted), "node binary, fragment int, part array<long>")
        return cut.dropDuplicates(["node", "fragment"])

    links = _links(nodes, fragments, percent)
    return _labelled(sets, components(links))


def _links(nodes: DataFrame, fragments: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Links that join all nodes which belong together, though not each pair of them."""
    entries = nodes.select("node", "size", F.explode("firsts").alias("first")).select("node", "size", "first.*")
    least = entries.groupBy("sequence").agg(F.min(F.struct("place", "size", "node")).alias("hub"), F.count("*").alias("n"))
    entries = stage(entries.join(least.where("n > 1"), "sequence"))
    near = _may_link(F.col("hub.size"), F.col("hub.place"), F.col("size"), F.col("place"), percent)
    stars = entries.where((F.col("hub.node") != F.col("node")) & near).select(
        F.col("hub.node").alias("a"), F.col("node").alias("b"), (F.col("hub.size") + F.col("size")).alias("sizes"))
    found = stage(_confirmed(_possible(stars.distinct(), nodes, percent), fragments, percent))
    roots = components(found)
    # Only whether two nodes have the same root counts here, so a number stands for it.
    joined = stage(entries.join(roots, "node", "left").select(
        "sequence", "node", "size", "place", F.xxhash64(F.coalesce("root", "node")).alias("root")))
    split = joined.groupBy("sequence").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    rest = stage(joined.join(split.select("sequence"), "sequence"))
    a, b = rest.alias("a"), rest.alias("b")
    near = _may_link(F.col("a.size"), F.col("a.place"), F.col("b.size"), F.col("b.place"), percent)
    pairs = a.join(b, (F.col("a.sequence") == F.col("b.sequence")) & (F.col("a.root") < F.col("b.root")) & near)
    pairs = pairs.select(F.col("a.node").alias("a"), F.col("b.node").alias("b"), (F.col("a.size") + F.col("b.size")).alias("sizes"))
    more = _confirmed(_possible(pairs.distinct(), nodes, percent), fragments, percent)
    return found.unionByName(more)


def _may_link(size: Column, place: Column, other: Column, other_place: Column, percent: int) -> Column:
    """Whether two sets can be similar enough if the first sequence that they share has these places."""
    most = F.least(size - place, other - other_place)
    return (100 + percent) * most >= percent * (size + other)


def _possible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs whose overlap can be large enough by the sizes of their buckets: in each, the smaller one bounds it.

    Most pairs that only share a passage end here, before their sets are sent anywhere.
    """
    left = pairs.join(nodes.select(F.col("node").alias("a"), F.col("sizes").alias("own")), "a")
    both = left.join(nodes.select(F.col("node").alias("b"), F.col("sizes").alias("other")), "b")
    most = F.aggregate(F.zip_with("own", "other", lambda x, y: F.least(x, y)), F.lit(0), lambda total, x: total + x)
    return both.where((100 + percent) * most >= percent * F.col("sizes")).select("a", "b", "sizes")


def _confirmed(pairs: DataFrame, fragments: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """The pairs whose overlap, counted in each fragment by itself and summed, is large enough."""
    pairs = stage(pairs)
    if pairs.isEmpty():
        return pairs.select("a", "b")
    # Both joins use the fragments as they were dealt out to drop repeated ones, so these are sent once.
    parts = fragments(pairs)
    each = pairs.withColumn("fragment", F.explode(F.sequence(F.lit(0), F.lit(_FRAGMENTS - 1))))
    left = each.join(parts.withColumnRenamed("node", "a"), ["a", "fragment"])
    both = left.join(parts.select(F.col("node").alias("b"), "fragment", F.col("part").alias("other")), ["b", "fragment"])
    summed = both.groupBy("a", "b").agg(F.sum(F.size(F.array_intersect("part", "other"))).alias("common"), F.first("sizes").alias("sizes"))
    return summed.where((100 + percent) * F.col("common") >= percent * F.col("sizes")).select("a", "b")


def _labelled(sets: DataFrame, roots: DataFrame) -> DataFrame:
    # An empty set is no node: its documents stay apart.
    full = sets.where("size > 0").join(roots, "node", "left").select("doc_id", "size", F.coalesce("root", "node").alias("root"))
    smallest = full.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    full = full.join(smallest, "root").select("doc_id", F.col("size").alias("n_shingles"), "component_id")
    empty = sets.where("size = 0").select("doc_id", F.col("size").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return full.unionByName(empty)


def _node(hashes: np.ndarray) -> bytes:
    """128 bits that stand for a set."""
    sums = [int(mix(hashes + np.uint64(salt)).sum(dtype=np.uint64)) for salt in (1, 2)]
    return b"".join(s.to_bytes(8, "big") for s in sums)


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    forget_words()
    for batch in batches:
        for a, b in slices(batch.column("text"), 1 << 20):
            rows = batch.slice(a, b - a)
            yield rows, *distinct_shingles(rows.column("text"), width)


def _describe(width: int):
    """Each document's set by size and node; then how often sequences occur in the partition, by hash."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(_COUNTERS, np.uint32)
        names = ["doc_id", "size", "node", "block", "counts"]
        for rows, hashes, bounds in _sets(batches, width):
            counters += np.bincount((hashes & np.uint64(_COUNTERS - 1)).astype(np.int64), minlength=_COUNTERS).astype(np.uint32)
            n = len(rows)
            nodes = [_node(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(bounds)), pa.array(nodes, pa.binary()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], names)
        blocks = counter_rows(counters)
        n = len(blocks)
        yield pa.RecordBatch.from_arrays([pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary()), *blocks.columns], names)

    return describe


def _levels(blocks: DataFrame) -> np.ndarray:
    """How frequent sequences are, by hash, from 0 to 255 on a logarithmic scale.

    The table has a fixed size. Where it is crowded it tells less, which makes
    the search slower but changes no result.
    """
    return np.minimum(8 * np.log2(1.0 + summed(blocks, _COUNTERS)), 255).astype(np.uint8)


def _ranked(hashes: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """A set in the common order: by frequency, then by hash."""
    return hashes[np.argsort(levels[(hashes & np.uint64(_COUNTERS - 1)).astype(np.int64)], kind="stable")]


def _first_count(size: int, percent: int) -> int:
    """Any similar set shares one of this many first sequences."""
    return size - -(-percent * size // 100) + 1


def _new_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[bytes, np.ndarray]]:
    """Each distinct set of a partition once, so that copies don't pile up behind a shuffle."""
    seen: set[bytes] = set()
    for _, hashes, bounds in _sets(batches, width):
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if a < b and (node := _node(hashes[a:b])) not in seen:
                seen.add(node)
                yield node, hashes[a:b]


def _first_sequences(width: int, percent: int, order):
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, n = [], 0
        for _, hashes in _new_sets(batches, width):
            out.append(_ranked(hashes, order.value)[: _first_count(len(hashes), percent)])
            n += len(out[-1])
            if n > 500_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(out).view(np.int64))], ["sequence"])
                out, n = [], 0
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(out).view(np.int64))], ["sequence"])

    return first


def _filter_places(sequences: np.ndarray) -> Iterator[np.ndarray]:
    for i in range(_FILTER_HASHES):
        yield (mix(sequences + np.uint64(11 + i)) & np.uint64(_FILTER_BITS - 1)).astype(np.int64)


def _filter_of(sequences: DataFrame) -> np.ndarray:
    """A Bloom filter of fixed size that holds the sequences; when crowded it lets more through, which is only slower."""
    block = 1 << 20

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = np.zeros(_FILTER_BITS // 8, np.uint8)
        for batch in batches:
            for at in _filter_places(batch.column("sequence").to_numpy().view(np.uint64)):
                np.bitwise_or.at(packed, at >> 3, (128 >> (at & 7)).astype(np.uint8))
        packed = packed.reshape(-1, block // 8)
        used = np.flatnonzero(packed.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array([zlib.compress(packed[i].tobytes(), 1) for i in used], pa.binary())], ["block", "bits"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, packed in zip(batch.column("block").to_pylist(), batch.column("bits").to_pylist(), strict=True):
                sums[i] = sums.get(i, 0) | np.frombuffer(zlib.decompress(packed), np.uint8)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["block", "bits"])

    bits = np.zeros((_FILTER_BITS // block, block // 8), np.uint8)
    schema = "block int, bits binary"
    for row in sequences.mapInArrow(fill, schema).repartition(16, "block").mapInArrow(merge, schema).collect():
        bits[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(-1)


def _in_filter(sequences: np.ndarray, bits: np.ndarray) -> np.ndarray:
    hit = np.ones(len(sequences), bool)
    for at in _filter_places(sequences):
        hit &= (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1
    return hit


def _batches(rows: Iterator[tuple[int, tuple]], kinds: dict[str, pa.DataType]) -> Iterator[pa.RecordBatch]:
    """Batches of rows, each given with its number of values."""
    out, n = [], 0
    for size, row in rows:
        out.append(row)
        n += size
        if n > 100_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds.values(), strict=True)], list(kinds))
            out, n = [], 0
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds.values(), strict=True)], list(kinds))


def _nodes(width: int, percent: int, order, known):
    """The distinct sets that may share a first sequence with another, with these sequences."""
    first_kind = pa.list_(pa.struct([("sequence", pa.int64()), ("place", pa.int32())]))

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, tuple]]:
        for node, hashes in _new_sets(batches, width):
            first = _ranked(hashes, order.value)[: _first_count(len(hashes), percent)]
            hit = _in_filter(first, known.value)
            if hit.any():
                places = zip(first[hit].view(np.int64).tolist(), np.flatnonzero(hit).tolist(), strict=True)
                sizes = np.bincount((hashes >> np.uint64(57)).astype(np.int64), minlength=_BUCKETS).astype(np.int32)
                yield int(hit.sum()) + _BUCKETS, (node, len(hashes), sizes, [{"sequence": s, "place": p} for s, p in places])

    kinds = {"node": pa.binary(), "size": pa.int32(), "sizes": pa.list_(pa.int32()), "firsts": first_kind}
    return lambda batches: _batches(nodes(batches), kinds)


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first half of each node, as a number."""
    for batch in batches:
        halves = np.frombuffer(b"".join(batch.column("node").to_pylist()), ">i8")[::2]
        yield pa.RecordBatch.from_arrays([pa.array(halves.astype(np.int64))], ["sequence"])


def _edges(levels: np.ndarray) -> np.ndarray:
    """Where to cut the common order so that the fragments have about the same number of sequences."""
    weights = np.bincount(levels, minlength=256) * (2.0 ** (np.arange(256) / 8) - 1)
    ends = np.cumsum(weights) / max(weights.sum(), 1)
    cuts = np.arange(1, _FRAGMENTS) / _FRAGMENTS
    at = np.searchsorted(ends, cuts)
    within = (cuts - (ends - weights / max(weights.sum(), 1))[at]) / np.maximum(weights[at] / max(weights.sum(), 1), 1e-12)
    return (at.astype(np.uint64) << np.uint64(56)) + (np.clip(within, 0, 0.999) * 2.0**56).astype(np.uint64)


def _fragments(width: int, order, wanted):
    """The wanted sets, cut at the same places of the common order."""

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, tuple]]:
        edges = _edges(order.value)
        for node, hashes in _new_sets(batches, width):
            if _in_filter(np.frombuffer(node[:8], ">i8").astype(np.int64).view(np.uint64), wanted.value)[0]:
                level = order.value[(hashes & np.uint64(_COUNTERS - 1)).astype(np.int64)].astype(np.uint64)
                fragment = np.searchsorted(edges, (level << np.uint64(56)) | (hashes >> np.uint64(8)))
                for i in np.unique(fragment).tolist():
                    part = hashes[fragment == i].view(np.int64)
                    yield len(part), (node, i, part)

    return lambda batches: _batches(fragments(batches), {"node": pa.binary(), "fragment": pa.int32(), "part": pa.list_(pa.int64())})
