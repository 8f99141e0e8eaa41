"""Token ids of whole texts, put together from the ids of their words.

Texts repeat their words, and encoding is by far the slowest step of all jobs
on tokens. So each distinct word is encoded once and its ids are copied to all
places where it stands. This gives the ids of the whole text because both
kinds of vocabulary used here split texts before a single space first.
"""

from __future__ import annotations

import gc
import os
import re
from array import array
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import lru_cache
from itertools import accumulate, chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Letters whose class, case and composed form are the same in every Unicode version.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
# ASCII marks without those that begin a contraction or a special token.
_MARKS = r'!-&(-/:;=-@\[-`{}~'


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write each byte of UTF-8 as one printable letter."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    letters = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
    return {c: "".join(letters[b] for b in chr(c).encode()) for c in range(256)}


@contextmanager
def _no_search_for_cycles() -> Iterator[None]:
    """Many small lists make Python look for reference cycles again and again, where there are none."""
    was_on = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was_on:
            gc.enable()


class WordStore:
    """Encodes texts from the stored ids of their words; subclasses encode the words.

    ``max_words`` bounds the memory: with more distinct words, the store
    starts anew, which changes no result.
    """

    #: What stands before the first word of a text, and before each later one.
    first_space, later_space = "", " "
    #: Texts that match hold runs of white space, and ``split`` cuts them instead.
    wide_space: str | None = None

    def __init__(self, max_words: int = 1_000_000):
        self.max_words = max_words
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.parts: dict[str, list[int]] = {}
        self.starts, self.lengths, self.pool = array("q"), array("q"), array("I")

    def encode_words(self, words: list[str]) -> Iterator[Sequence[int]]:
        """The ids of each word."""
        raise NotImplementedError

    def split(self, text: str) -> list[str]:
        """Parts of a text that can be encoded separately."""
        raise NotImplementedError

    def _places(self, words: list[str]) -> np.ndarray:
        """Where the store has each word, after adding the new ones."""
        known = self.known
        places = np.fromiter(map(known.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(places < 0).tolist()
        new = list(dict.fromkeys([words[i] for i in missing]))
        with _no_search_for_cycles():
            ids = list(self.encode_words(new))
        known.update(zip(new, range(len(self.starts), len(self.starts) + len(new)), strict=True))
        lengths = list(map(len, ids))
        self.starts.extend(accumulate(lengths[:-1], initial=len(self.pool)) if new else ())
        self.lengths.extend(lengths)
        self.pool.extend(chain.from_iterable(ids))
        places[missing] = [known[words[i]] for i in missing]
        return places

    def _ids(self, place: int) -> Sequence[int]:
        return self.pool[self.starts[place] : self.starts[place] + self.lengths[place]]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids begin (one more entry than texts)."""
        if len(self.known) > self.max_words:
            self._forget()
        texts = pc.fill_null(texts, "")
        if len(texts) == 0:
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        wide = np.zeros(len(texts), bool)
        if self.wide_space:
            wide = pc.match_substring_regex(texts, self.wide_space).to_numpy(zero_copy_only=False)
        pieces = pc.split_pattern(pc.if_else(pa.array(~wide), texts, ""), " ")
        bounds = pieces.offsets.to_numpy().astype(np.int64)
        bounds = bounds - bounds[0]
        coded = pieces.flatten().dictionary_encode()
        words, codes = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        places = self._places([self.later_space + w for w in words] if self.later_space else words)[codes]
        if self.first_space != self.later_space:
            places[bounds[:-1]] = self._places([self.first_space + words[c] for c in codes[bounds[:-1]]])
        if wide.any():
            parts, at, counts = [], 0, np.diff(bounds)
            for i in np.flatnonzero(wide):
                parts += [places[at : bounds[i]], own := self._places(self.split(texts[int(i)].as_py()))]
                at, counts[i] = bounds[i + 1], len(own)
            places = np.concatenate([*parts, places[at:]])
            bounds = np.concatenate([[0], np.cumsum(counts)])
        starts, lengths = np.array(self.starts)[places], np.array(self.lengths)[places]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = np.array(self.pool, np.uint32)[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])]
        return ids, ends[bounds]


class WordEncoder(WordStore):
    """Encodes texts with a vocabulary file of the tokenizers library."""

    def __init__(self, path: str, max_words: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        super().__init__(max_words)
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = _byte_letters()
        one, two = self._whole("a"), self._whole("a a")
        self.lowers = self._whole("A") == one
        # Both kinds of vocabulary encode letters, digits and marks apart, one of them digit by digit.
        digits = "[0-9]" if len(self._whole("12")) == len(self._whole("11")) == 2 * len(self._whole("1")) else "[0-9]+"
        self.cut = re.compile(rf" ?[{_LETTERS}]+| ?{digits}| ?[{_MARKS}]+|\n(?!\n)").findall
        if two == one + one:  # the space between words has no part in their ids
            self.later_space = ""
        else:
            self.wide_space = r" ([\s\x0b\x1c-\x1f\x{85}\p{Z}]|$)"
        self.split = re.compile(r"(?= \S)").split

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode_words(self, words: list[str]) -> Iterator[Sequence[int]]:
        cut, known, parts = self.cut, self.known, self.parts
        for word in words:
            own = cut(word)
            if len(own) == 1 and own[0] == word:
                # A word in other case may have the ids of one that is known.
                yield self._ids(known[low]) if self.lowers and (low := word.lower()) in known else self._part(word)
            elif sum(map(len, own)) == len(word):
                ids = []
                for part in own:
                    if (some := parts.get(part)) is None:
                        parts[part] = some = self._part(part)
                    ids += some
                yield ids
            else:
                yield self._whole(word)

    def _part(self, part: str) -> list[int]:
        """The ids of letters, digits or marks alone."""
        if self.lowers:
            part = part.lower().strip("\n")
        return [t.id for t in self.tokenizer.model.tokenize(part.translate(self.letters))]


@lru_cache(maxsize=2)
def word_encoder(path: str, max_words: int = 1_000_000) -> WordEncoder:
    """One encoder per Python worker and vocabulary file."""
    return WordEncoder(path, max_words)


def forget_words() -> None:
    """Free the words that this Python worker keeps for the next texts to encode.

    Spark reuses its workers, so without this a later job would run beside them.
    """
    word_encoder.cache_clear()


def slices(texts: pa.Array, most_bytes: int = 8 << 20):
    """Row ranges of about ``most_bytes`` of text each; a longer text is a range of its own."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes) // most_bytes if len(sizes) else np.zeros(0, np.int64)
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    return [(a, b) for a, b in zip(edges, edges[1:], strict=False) if b > a]


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with ``end_id`` after each text's own, and the new bounds."""
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


def binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose cells are consecutive parts of one array."""
    offsets = (bounds * values.itemsize).astype(np.int64)
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    ).cast(pa.binary())
