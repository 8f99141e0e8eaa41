"""Finds e-mail addresses, IP addresses, card and phone numbers in texts.

Strict patterns find the usual forms. A linear-chain conditional random field
adds numbers that the patterns miss, such as a phone number without country
code or a card number with a wrong digit. It sees only the shapes of words and
signs, and is trained from a small table of labelled lines beside this module.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

# Possessive quantifiers keep these linear in the length of the text; they match the same as greedy ones here.
_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]*+")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){11,}+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile("[^0-9]")

# A number that may identify someone: groups of digits with at most three signs or spaces between them.
_NUMBER = re.compile(r"[+(]*[0-9]++(?:[^0-9A-Za-z\n]{1,3}[0-9]++)*+")
_LEAST_DIGITS = 7
_TOKEN = re.compile(r"[0-9]+|[^\W0-9]+|[^\w\s]|_")
_MARKED = re.compile(r"\[(\w+) ([^\]]*)\]")


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        # The local part is all that fits before the sign and isn't part of the last match.
        start = at - len(_LOCAL_PART.match(text[done:at][::-1])[0])
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield "email", start, domain.end()
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)


def base_spans(text: str) -> list[Span]:
    """Kind, start and end of what the strict patterns find, by start and kind."""
    found = list(_emails(text))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _shape(token: str) -> str:
    if token[0].isdigit():
        return f"d{min(len(token), 20)}"
    return "w" if token[0].isalpha() else token


class NumberTagger:
    """A linear-chain conditional random field that labels each token with a kind of number or none."""

    labels = ("", "ip", "card", "phone")

    def __init__(self, lines: list[str], rounds: int = 300, rate: float = 0.1, decay: float = 1e-3):
        """Each line has its numbers marked as [kind number]."""
        tokens, wanted = [], []
        for line in lines:
            own, kinds, at = [], [], 0
            for m in [*_MARKED.finditer(line), None]:
                for text, kind in ((line[at : m.start() if m else None], ""), (m[2] if m else "", m[1] if m else "")):
                    found = _TOKEN.findall(text)
                    own += found
                    kinds += [self.labels.index(kind)] * len(found)
                at = m.end() if m else at
            tokens.append(own)
            wanted.append(kinds)
        self.features = {"": 0}
        for own in tokens:
            for names in self._names(own):
                for name in names:
                    self.features.setdefault(name, len(self.features))
        count = len(self.labels)
        self.emit, self.move = np.zeros((len(self.features), count)), np.zeros((count, count))
        self._fit(*self._padded(tokens), wanted, rounds, rate, decay)

    @staticmethod
    def _names(tokens: list[str]) -> list[list[str]]:
        """Shapes of the token and its neighbours, alone and in pairs."""
        s = ["^", "^", *map(_shape, tokens), "$", "$"]
        return [
            [f"0{s[i]}", f"-1{s[i - 1]}", f"+1{s[i + 1]}", f"-2{s[i - 2]} {s[i - 1]} {s[i]}", f"+2{s[i]} {s[i + 1]} {s[i + 2]}"]
            for i in range(2, len(s) - 2)
        ]

    def _padded(self, sequences: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Feature numbers of all tokens (0: unknown), and the lengths."""
        lengths = np.array([len(s) for s in sequences])
        out = np.zeros((len(sequences), max(lengths.max(), 1), 5), np.int64)
        for i, own in enumerate(sequences):
            for j, names in enumerate(self._names(own)):
                out[i, j] = [self.features.get(n, 0) for n in names]
        return out, lengths

    def _fit(self, features, lengths, wanted, rounds, rate, decay) -> None:
        """Raise the likelihood of the wanted labels by gradient steps (Adagrad), with forward and backward sums."""
        n, width, count = *features.shape[:2], len(self.labels)
        inside = np.arange(width) < lengths[:, None]
        truth = np.zeros((n, width), np.int64)
        for i, kinds in enumerate(wanted):
            truth[i, : len(kinds)] = kinds
        one = np.eye(count)[truth] * inside[..., None]
        seen_moves = np.einsum("nti,ntj->ij", one[:, :-1], one[:, 1:])
        squares = [np.full(self.emit.shape, 1e-6), np.full(self.move.shape, 1e-6)]
        for _ in range(rounds):
            scores = self.emit[features].sum(axis=2)
            forward, backward = np.zeros((n, width, count)), np.zeros((n, width, count))
            forward[:, 0] = scores[:, 0]
            for t in range(1, width):
                new = np.logaddexp.reduce(forward[:, t - 1, :, None] + self.move, axis=1) + scores[:, t]
                forward[:, t] = np.where(inside[:, t, None], new, forward[:, t - 1])
            for t in range(width - 2, -1, -1):
                new = np.logaddexp.reduce(self.move + (scores + backward)[:, t + 1, None, :], axis=2)
                backward[:, t] = np.where(inside[:, t + 1, None], new, 0)
            total = np.logaddexp.reduce(forward[:, -1], axis=1)[:, None, None]
            chance = np.exp(forward + backward - total) * inside[..., None]
            pairs = forward[:, :-1, :, None] + self.move + (scores + backward)[:, 1:, None, :] - total[..., None]
            moves = (np.exp(np.minimum(pairs, 0)) * inside[:, 1:, None, None]).sum(axis=(0, 1))
            slope = np.zeros_like(self.emit)
            np.add.at(slope, features, np.repeat((one - chance)[:, :, None], 5, axis=2))
            slope[0] = 0
            for weights, up, square in zip((self.emit, self.move), (slope, seen_moves - moves), squares, strict=True):
                up = up - decay * weights
                square += up**2
                weights += rate * up / np.sqrt(square)

    def decode(self, sequences: list[list[str]], window: int = 64, margin: int = 16, at_once: int = 4096) -> list[np.ndarray]:
        """The most likely labels of each sequence of tokens.

        Sequences of more than ``window`` tokens are decoded in windows that
        overlap by two margins; each label comes from a window that shows at
        least ``margin`` tokens on both sides of it, where there are as many.
        """
        out = [np.zeros(len(s), np.int64) for s in sequences]
        windows = [(i, a) for i, s in enumerate(sequences) for a in range(0, max(len(s) - 2 * margin, 1), window - 2 * margin)]
        for start in range(0, len(windows), at_once):
            part = windows[start : start + at_once]
            for (i, a), labels in zip(part, self._best([sequences[i][a : a + window] for i, a in part]), strict=True):
                skip = margin if a else 0
                out[i][a + skip : a + window] = labels[skip:]  # the next window replaces the last labels
        return out

    def _best(self, sequences: list[list[str]]) -> list[np.ndarray]:
        """The most likely labels of each sequence (Viterbi), for all sequences at once."""
        features, lengths = self._padded(sequences)
        scores = self.emit[features].sum(axis=2)
        best, back = scores[:, 0], np.zeros(scores.shape, np.int64)
        for t in range(1, scores.shape[1]):
            ways = best[:, :, None] + self.move
            inside = (t < lengths)[:, None]
            back[:, t] = np.where(inside, ways.argmax(axis=1), np.arange(len(self.labels)))
            best = np.where(inside, ways.max(axis=1) + scores[:, t], best)
        path = np.zeros(scores.shape[:2], np.int64)
        path[:, -1] = best.argmax(axis=1)
        for t in range(scores.shape[1] - 1, 0, -1):
            path[:, t - 1] = back[np.arange(len(path)), t, path[:, t]]
        return [p[:n] for p, n in zip(path, lengths, strict=True)]


@lru_cache(maxsize=1)
def number_tagger() -> NumberTagger:
    """The field trained from the labelled lines, once per Python worker."""
    return NumberTagger((Path(__file__).parent / "labelled_numbers.txt").read_text().splitlines())


def _as_words(text: str, spans: list[Span]) -> str:
    """The text with each span overwritten by as many letters."""
    out, done = [], 0
    for _, start, end in spans:
        if end > done:
            out += [text[done:start], "x" * (end - max(start, done))]
            done = end
    return "".join([*out, text[done:]])


def find_spans(texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
    """For each text, the spans of the patterns, and these with the added ones.

    Candidates for the field are numbers of seven digits or more with two words
    on each side.
    What the patterns found counts as a word, so an added span never overlaps it,
    and the numbers beside it are candidates too.
    """
    base = [base_spans(t) for t in texts]
    where, sequences = [], []
    for i, text in enumerate(texts):
        text = _as_words(text, base[i])
        for m in _NUMBER.finditer(text):
            if m.end() - m.start() < _LEAST_DIGITS or len(_NOT_DIGIT.sub("", m[0])) < _LEAST_DIGITS:
                continue
            inside = list(_TOKEN.finditer(text, *m.span()))
            before = _TOKEN.findall(text[max(0, m.start() - 40) : m.start()])[-2:]
            after = _TOKEN.findall(text[m.end() : m.end() + 40])[:2]
            where.append((i, len(before), inside))
            sequences.append([*before, *(t[0] for t in inside), *after])
    every = [list(b) for b in base]
    for (i, skip, inside), labels in zip(where, number_tagger().decode(sequences) if sequences else (), strict=True):
        labels = labels[skip : skip + len(inside)]
        new = np.diff(labels) != 0
        # Two long numbers side by side are two spans.
        sizes = np.array([len(t[0]) * t[0].isdigit() for t in inside])
        new |= (sizes[1:] >= 12) | (sizes[:-1] >= 12)
        edges = [0, *(np.flatnonzero(new) + 1).tolist(), len(labels)]
        for a, b in zip(edges, edges[1:], strict=False):
            if labels[a] and sum(len(t[0]) for t in inside[a:b] if t[0].isdigit()) >= _LEAST_DIGITS:
                every[i].append((NumberTagger.labels[labels[a]], inside[a].start(), inside[b - 1].end()))
    for spans in every:
        spans.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return list(zip(base, every, strict=True))


def personal_data(documents: DataFrame) -> DataFrame:
    """doc_id, and the spans of each whole text: those of the patterns (base) and all (spans).

    A span has kind, start and end in code points. A null text counts as empty.
    Other columns are ignored, repeated rows stay, and no rows give none.
    """

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = find_spans(frame["text"].fillna("").tolist())
            as_rows = lambda spans: [dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "base": [as_rows(b) for b, _ in found], "spans": [as_rows(s) for _, s in found]})

    span = "array<struct<kind: string, start: long, end: long>>"
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInPandas(find, f"doc_id long, base {span}, spans {span}")


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    out, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            out += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with personal data in ``text`` masked; all other columns stay, and so does a null text."""

    def mask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].tolist()
            found = find_spans([t or "" for t in texts])
            yield frame.assign(text=[t and masked(t, spans) for t, (_, spans) in zip(texts, found, strict=True)])

    return documents.mapInPandas(mask, documents.schema)
