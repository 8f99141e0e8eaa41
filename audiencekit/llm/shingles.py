"""Hashes of words and word sequences, computed for whole batches of texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RANDOM = np.random.default_rng(7)
_LETTER = _RANDOM.integers(0, 2**64, 256, np.uint64)
_LETTER[65:91] = _LETTER[97:123]  # A-Z count as a-z
_PLACE = _RANDOM.integers(0, 2**64, 64, np.uint64) | np.uint64(1)
_IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of all texts, and where each text's words begin (one more entry than texts).

    Words are what stands between ASCII white space; null texts have none.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    edges = offsets - offsets[0]
    inside = ~_IS_SPACE[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    at_edge = edges[:-1][edges[:-1] < len(raw)]
    begins[at_edge] = inside[at_edge]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(edges), np.int64)
    letters = np.where(inside, _LETTER[raw], np.uint64(0))
    place = np.arange(len(raw)) - np.repeat(starts, np.diff(np.append(starts, len(raw)))) if starts[0] == 0 else None
    if place is None:
        letters, shift = letters[starts[0] :], starts[0]
        place = np.arange(len(letters)) - np.repeat(starts - shift, np.diff(np.append(starts, len(raw))))
        sums = np.add.reduceat(_placed(letters, place), starts - shift)
    else:
        sums = np.add.reduceat(_placed(letters, place), starts)
    return mix(sums), np.searchsorted(starts, edges)


def _placed(letters: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Letters weighted by their place in the word; spaces, which are 0, stay so."""
    weighted = letters * _PLACE[place & 63]
    if (far := place > 63).any():
        weighted[far] *= mix((place[far] >> 6).astype(np.uint64)) | np.uint64(1)
    return weighted


def distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct sequences of ``width`` words of each text, as hashes in ascending order, and the texts' bounds.

    A text with fewer words has one sequence of all its words; without words it has none.
    """
    words, bounds = word_hashes(texts)
    counts = np.diff(bounds)
    sums = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for i in range(width):
        sums = sums * _STEP + words[i : i + len(sums)]
    first = np.ones(len(words) + 1, bool)
    last = np.minimum(bounds[1:, None] - np.arange(1, width)[None, :], len(words))
    first[np.maximum(last, bounds[:-1, None])[last >= bounds[:-1, None]]] = False
    hashes = mix(sums[first[: len(sums)]])
    each = np.maximum(counts - width + 1, 0)
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        whole = []
        for i in short:
            total = np.uint64(counts[i])
            for word in words[bounds[i] : bounds[i + 1]]:
                total = np.uint64((int(total) * int(_STEP) + int(word)) & (2**64 - 1))
            whole.append(total)
        hashes = np.insert(hashes, np.cumsum(each)[short], mix(np.array(whole, np.uint64)))
        each[short] = 1
    edges = np.concatenate([[0], np.cumsum(each)])
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[edges[:-1][each > 0]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[edges]
