"""Selection of good documents by importance resampling.

Two models give the probability of a text from its hashed n-grams: one of
documents like those wanted, one of raw text. The log of their ratio is a
document's weight. Adding Gumbel noise to the weights and taking the highest
draws documents without replacement in proportion to their ratio.

A few insults hardly change the mean over a long text. So toxic documents are
told by single words that occur in toxic documents and hardly in others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencekit.llm import counters
from audiencekit.llm.encoding import forget_words, slices
from audiencekit.llm.shingles import mix, word_hashes
from audiencekit.llm.staging import stage

_BUCKETS = 1 << 16


def _ngrams(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the pairs of words and of the triples of bytes, each with the texts' bounds.

    All repetitions of one word are the same pair.
    """
    words, bounds = word_hashes(texts)
    inner = np.ones(len(words), bool)
    inner[bounds[:-1][np.diff(bounds) > 0]] = False
    after = np.flatnonzero(inner)
    pairs = mix(words[after - 1] * np.uint64(3) + words[after])
    pairs[words[after - 1] == words[after]] = 0
    pair_bounds = np.concatenate([[0], np.cumsum(inner)])[bounds]
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if offsets[-1] == offsets[0]:
        return [((pairs >> np.uint64(48)).astype(np.int64), pair_bounds), (np.zeros(0, np.int64), np.zeros(len(offsets), np.int64))]
    raw = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].astype(np.uint32)
    raw = np.append(raw, np.zeros(2, np.uint32))
    triples = ((raw[:-2] | raw[1:-1] << 8 | raw[2:] << 16) * np.uint32(2654435761)) >> 16
    return [((pairs >> np.uint64(48)).astype(np.int64), pair_bounds), (triples.astype(np.int64), offsets - offsets[0])]


def fit_ratios(documents: DataFrame, labels: DataFrame, labelled_rows: int = 20_000, smoothing: float = 1e4) -> np.ndarray:
    """Log ratio of target to raw text for each bucket of both kinds of n-grams.

    ``labels`` has doc_id and good (1 or 0). At most ``labelled_rows`` labels
    are used, picked by hash. The good documents shape the target model, the
    others the raw one; the n-grams of all documents smooth both, with the
    weight of ``smoothing`` n-grams.
    """
    labels = labels.where("doc_id is not null and good is not null").groupBy("doc_id").agg(F.max("good").alias("good"))
    some = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows)
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(some), "doc_id", "left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        counts = np.zeros((3, 2, _BUCKETS), np.int64)
        for batch in batches:
            for a, b in slices(batch.column("text"), 1 << 20):
                part = batch.slice(a, b - a)
                good = part.column("good").fill_null(-1).to_numpy()
                for kind, (buckets, bounds) in enumerate(_ngrams(part.column("text"))):
                    which = np.repeat(good, np.diff(bounds))
                    counts[2, kind] += np.bincount(buckets, minlength=_BUCKETS)
                    for label in (0, 1):
                        counts[label, kind] += np.bincount(buckets[which == label], minlength=_BUCKETS)
        yield counters.counter_rows(counts)

    counts = counters.summed(rows.select("text", "good").mapInArrow(count, counters.SCHEMA), 6 * _BUCKETS).reshape(3, 2, _BUCKETS)
    prior = (counts[2] + 0.1) / (counts[2] + 0.1).sum(axis=1, keepdims=True)
    models = (counts[:2] + smoothing * prior) / (counts[:2].sum(axis=2, keepdims=True) + smoothing)
    return np.log(models[1] / models[0])


def log_weights(documents: DataFrame, ratios: np.ndarray) -> DataFrame:
    """doc_id and log_weight: how much more the target model expects the document than the raw one.

    This is the mean over the pairs of words and that over the triples of
    bytes, times the number of words. It is null for texts without words.
    """

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        for batch in batches:
            for a, b in slices(batch.column("text"), 1 << 20):
                part = batch.slice(a, b - a)
                (pairs, ends), triples = _ngrams(part.column("text"))
                total = np.zeros(len(part))
                for ratio, (buckets, bounds) in zip(ratios, ((pairs, ends), triples), strict=True):
                    sums = np.concatenate([[0.0], np.cumsum(ratio[buckets])])
                    total += (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)
                wordless = pc.invert(pc.match_substring_regex(pc.fill_null(part.column("text"), ""), r"[^ \t-\r]"))
                weights = pa.array(total * (np.diff(ends) + 1), mask=wordless.to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), weights], ["doc_id", "log_weight"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(weigh, "doc_id long, log_weight double")


def kth_highest(values: DataFrame, k: int, few: int = 100_000) -> float:
    """The ``k``th highest of a column named key, found by counts over ever finer ranges."""
    low, high = values.agg(F.min("key"), F.max("key")).first()
    while high > low:
        step = (high - low) / 4096
        nth = F.least(F.floor((F.col("key") - low) / step), F.lit(4095))
        inside = values.where(F.col("key").between(low, high))
        counts = sorted(inside.groupBy(nth.alias("nth")).count().collect(), reverse=True)
        for row in counts:
            if row["count"] >= k:
                break
            k -= row["count"]
        if row["count"] <= few or step < 1e-9:
            return inside.where(nth == row["nth"]).orderBy(F.desc("key")).limit(k).agg(F.min("key")).first()[0]
        low, high = low + row["nth"] * step, low + (row["nth"] + 1) * step
    return low


def resample(documents: DataFrame, labels: DataFrame, keep: int | None = None, seed: int = 1) -> DataFrame:
    """Draw ``keep`` documents like the good ones; by default, as many as are more like them than like raw text.

    Returns doc_id, log_weight and selected for every row. Texts without words
    are never selected. Rows that tie with the last one drawn are drawn too.
    Without good or other labels, all weights are near 0 and the draw is even.
    Repeated rows stay and are drawn together; no documents give no rows.
    """
    weights = log_weights(documents, fit_ratios(documents, labels))
    # A uniform number from 0 to 1 that depends on the document alone, so that a repeated run draws the same ones.
    even = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    drawn = stage(weights.withColumn("key", F.col("log_weight") - F.log(-F.log(even))))
    usable = drawn.where("key is not null")
    if keep is None:
        keep = usable.where("log_weight > 0").count()
    keep = min(keep, usable.count())
    least = kth_highest(usable, keep) if keep else float("inf")
    return drawn.select("doc_id", "log_weight", F.coalesce(F.col("key") >= least, F.lit(False)).alias("selected"))


def _distinct_words() -> Column:
    return F.array_distinct(F.split(F.lower(F.coalesce(F.col("text").cast("string"), F.lit(""))), r"[^\p{L}]+"))


def toxic_words(documents: DataFrame, labels: DataFrame, labelled_rows: int = 20_000, least: int = 5, share: float = 0.9) -> list[str]:
    """Words in ``least`` toxic documents or more that make up ``share`` of all labelled documents with the word.

    ``labels`` has doc_id and toxic (1 or 0). At most ``labelled_rows`` labels are used, picked by hash. Documents that are there twice count twice; without
    documents or toxic labels, there are no such words.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    some = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows)
    words = documents.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("toxic", F.explode(_distinct_words()).alias("word")).where("word != ''")
    counts = words.groupBy("word").agg(F.count("*").alias("all"), F.sum("toxic").alias("toxic"))
    return sorted(r["word"] for r in counts.where((F.col("toxic") >= least) & (F.col("toxic") >= share * F.col("all"))).collect())


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents without those labelled toxic and those with a word that tells toxic ones.

    All columns and repeated rows stay. Null and empty texts have no such word.
    """
    words = toxic_words(documents, labels)
    known = labels.where("toxic = 1").select("doc_id").distinct()
    others = documents.join(known, "doc_id", "left_anti")
    return others.where(~F.arrays_overlap(_distinct_words(), F.array(*map(F.lit, words)))) if words else others
