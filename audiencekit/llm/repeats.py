"""Stretches of a text that repeat with a fixed period, found with string synchronising sets.

A synchronising set of scale t holds places picked by hash so that equal
stretches of 2t words have the same places in it. A run with a period from 2t
to 4t repeats its places one period later. So pairs of places with equal words
after them, at such a distance, propose all of these periods, and there are only about n / t places to pair.
Places in stretches with a period of t / 3 or less are left out, as these runs
are known from smaller scales; periods below 8 are found by direct comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekit.llm.encoding import slices
from audiencekit.llm.shingles import mix

_DIRECT = 8  # periods below this are compared word by word
_NEVER = np.uint64(2**64 - 1)


def collapse_repeats(documents: DataFrame, least_words: int = 24) -> DataFrame:
    """The runs of each text, and the text with each run cut down to its first period.

    Words are what stands between ASCII white space, numbered from 0. A run is
    a stretch of ``least_words`` or more that repeats its smallest period three times or
    more and can't be extended. Returns doc_id, n_words, runs (start, length
    and period, by start and period) and collapsed, the words that are left,
    joined by single spaces. Null and empty texts have no words and no runs.
    Repeated rows stay, other columns are ignored, and no rows give none.
    """
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("text"), 2 << 20):
                part = batch.slice(a, b - a)
                texts = pc.fill_null(part.column("text"), "").cast(pa.binary()).to_pylist()
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *_collapsed(texts, least_words)], ["doc_id", "n_words", "runs", "collapsed"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return rows.mapInArrow(collapse, schema)


def _collapsed(texts: list[bytes], least_words: int) -> list[pa.Array]:
    words = [text.split() for text in texts]
    counts = np.array([len(w) for w in words])
    ids = pa.array([word for own in words for word in own], pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    begins = np.cumsum(counts) - counts
    runs: list[list[tuple]] = [[] for _ in texts]
    # Texts of like length are searched together, as long ones need more scales.
    sizes = np.frexp(counts)[1]
    for size in np.unique(sizes[counts >= least_words]):
        some = np.flatnonzero((sizes == size) & (counts >= least_words))
        # A number of its own after each text keeps runs within texts.
        joined = np.concatenate([part for i in some for part in (ids[begins[i] : begins[i] + counts[i]], [-1 - i])])
        edges = np.cumsum(counts[some] + 1) - counts[some] - 1
        for start, end, period in find_runs(joined, int(counts[some].max()), least_words).tolist():
            at = int(np.searchsorted(edges, start, side="right")) - 1
            runs[some[at]].append((start - int(edges[at]), end - start, period))
    left = [b" ".join(_without(own, found)) for own, found in zip(words, runs, strict=True)]
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    named = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in own] for own in runs]
    return [pa.array(counts, pa.int64()), pa.array(named, kind), pa.array(left, pa.binary()).cast(pa.string())]


def _without(words: list[bytes], runs: list[tuple]) -> list[bytes]:
    """The words that no run holds after its first period."""
    if not runs:
        return words
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(keep)]


def find_runs(words: np.ndarray, longest: int, least_words: int = 24) -> np.ndarray:
    """Start, end and period of all runs, by start and period.

    No run has over ``longest`` words.
    """
    runs = [_runs_of(words, period) for period in range(1, _DIRECT)]
    names, width = mix(words.astype(np.uint64)), 1  # names of all stretches of ``width`` words
    while 3 * _DIRECT <= longest and 6 * width <= longest:
        wider = mix(names[:-width] + mix(names[width:] + np.uint64(width))) if len(names) > width else names[:0]
        if 2 * width >= _DIRECT:
            runs.append(_proposed(words, names, wider, width, np.concatenate(runs)))
        names, width = wider, 2 * width
    found = np.concatenate(runs)
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    # A run also repeats with multiples of its period; the smallest one counts.
    first = np.ones(len(found), bool)
    first[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[first & (found[:, 1] - found[:, 0] >= least_words)]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _runs_of(words: np.ndarray, period: int) -> np.ndarray:
    """All stretches that repeat three times or more with this period."""
    same = np.concatenate([[False], words[period:] == words[:-period], [False]])
    edges = np.flatnonzero(same[1:] != same[:-1])
    starts, ends = edges[::2], edges[1::2] + period
    runs = np.stack([starts, ends, np.full(len(starts), period)], axis=1)
    return runs[ends - starts >= 3 * period]


def _proposed(words: np.ndarray, names: np.ndarray, wider: np.ndarray, scale: int, known: np.ndarray) -> np.ndarray:
    """Runs with periods from 2 to 4 times ``scale``, proposed by pairs of synchronising places."""
    places = _synchronising(names, scale, known)
    found, step = [], 1
    while len(places) > step:
        gap = places[step:] - places[:-step]
        near = gap < 4 * scale
        if not near.any():
            break
        hit = near & (gap >= 2 * scale) & (wider[places[step:]] == wider[places[:-step]])
        found.append(np.stack([gap[hit], places[:-step][hit]], axis=1))
        step += 1
    if not found:
        return known[:0]
    pairs = np.concatenate(found)
    runs, last, until = [], 0, 0
    for period, at in pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))].tolist():
        if period == last and at < until:
            continue  # within the stretch just looked at
        until = at + _agree(words[at:-period], words[at + period :])
        start = at - _agree(words[:at][::-1], words[period : at + period][::-1])
        last = period
        if until - start >= 2 * period:
            runs.append((start, until + period, period))
    return np.array(runs, np.int64).reshape(-1, 3)


def _synchronising(names: np.ndarray, scale: int, known: np.ndarray) -> np.ndarray:
    """Places where the smallest name of the next ``scale`` + 1 stretches is the first or the last one.

    Stretches with a period of a third of ``scale`` or less have no name.
    """
    small = known[(known[:, 2] <= scale // 3) & (known[:, 1] - known[:, 0] >= scale)]
    if len(small):
        inside = np.zeros(len(names) + 1, np.int64)
        np.add.at(inside, small[:, 0], 1)
        np.add.at(inside, small[:, 1] - scale + 1, -1)
        names = np.where(np.cumsum(inside)[:-1] > 0, _NEVER, names)
    if len(names) <= scale:
        return np.zeros(0, np.int64)
    least, width = names, 1
    while width < scale:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:-1], least[1:])
    return np.flatnonzero(((least == names[:-scale]) | (least == names[scale:])) & (least != _NEVER))


def _agree(a: np.ndarray, b: np.ndarray) -> int:
    """How many words from the start on are the same."""
    done, step, most = 0, 64, min(len(a), len(b))
    while done < most:
        differs = a[done : done + step][: most - done] != b[done : done + step][: most - done]
        if differs.any():
            return done + int(differs.argmax())
        done, step = done + step, 2 * step
    return most
