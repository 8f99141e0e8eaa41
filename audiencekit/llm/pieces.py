"""Encoding and decoding with a SentencePiece model, in merge rounds over whole batches.

The pairs of neighbouring pieces merge in the order of their score. Words never
merge with each other, so all new words of a batch lie in one flat array, and
each round merges the best pair of every word at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekit.llm.encoding import WordStore, binary_column, slices

_SPACE = "▁"
_UNKNOWN = 1 << 21  # plus the code point: a letter that the model has no piece for
_NONE = np.iinfo(np.int32).max


class PieceEncoder(WordStore):
    """Encodes texts as the sentencepiece library does with a pair-merging model.

    The model must have a piece for each byte, put a space before the text and
    keep the text as it is; others raise ValueError.
    """

    first_space = later_space = " "
    wide_space = r"^$|^ |  | $"

    def __init__(self, path: str, max_words: int = 1_000_000):
        from sentencepiece import SentencePieceProcessor

        super().__init__(max_words)
        self.model = model = SentencePieceProcessor(model_file=path)
        self.split = lambda text: re.findall(" +[^ ]*", f" {text}") if text else []
        size = model.get_piece_size()
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        pieces = {
            model.id_to_piece(i): i
            for i in range(size)
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
        }
        probe = model.encode("ﬁ  a")
        if model.unk_id() in self.bytes or model.decode(probe) != "ﬁ  a" or model.id_to_piece(probe[0])[0] != _SPACE:
            raise ValueError(f"{path}: only models with byte pieces that keep the text as it is are supported")
        if any(_SPACE in p.lstrip(_SPACE) for p in pieces):
            raise ValueError(f"{path}: pieces that hold several words aren't supported")
        self.letters = np.arange(0x110000, dtype=np.int64) + _UNKNOWN
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.letters[ord(piece)] = i
        self.letters[ord(" ")] = self.letters[ord(_SPACE)]
        order = {s: r for r, s in enumerate(sorted({model.get_score(i) for i in pieces.values()}, reverse=True))}
        rank = {p: order[model.get_score(i)] for p, i in pieces.items()}
        pairs = sorted(
            (pieces[p[:k]] * size + pieces[p[k:]], rank[p], i, p, k)
            for p, i in pieces.items()
            for k in range(1, len(p))
            if p[:k] in pieces and p[k:] in pieces
        )
        self.size = size
        self.keys, self.ranks, self.merged = (np.array([x[j] for x in pairs], np.int64) for j in range(3))
        # A merged piece may form a pair that goes before its own; then only one place can merge at a time.
        first = {pieces[x] for _, r, _, p, k in pairs for x in (p[:k], p[k:]) if rank[x] >= r}
        self.alone = np.isin(self.merged, list(first))

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Index of each pair in the table of merges, or the table's length."""
        keys = np.where((left < self.size) & (right < self.size), left * self.size + right, -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, len(self.keys))

    def encode_words(self, words: list[str]) -> Iterator[np.ndarray]:
        if not words:
            return
        ranks, merged = np.append(self.ranks, _NONE), np.append(self.merged, -1)
        symbols = self.letters[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        pair = np.append(self._pairs(symbols[:-1], symbols[1:]), len(self.keys))
        pair[:-1][word[:-1] != word[1:]] = len(self.keys)
        while len(symbols):
            rank = ranks[pair]
            begins = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            sizes = np.diff(np.append(begins, len(word)))
            best = np.repeat(np.minimum.reduceat(rank, begins), sizes)
            if (ended := best == _NONE).any():
                done.append((word[ended], symbols[ended]))
                symbols, word, pair, rank, best = (x[~ended] for x in (symbols, word, pair, rank, best))
                if not len(symbols):
                    break
            hits = np.flatnonzero(rank == best)
            runs = np.concatenate([[True], np.diff(hits) > 1])
            nth = np.arange(len(hits))
            # Of overlapping places, every second from the left merges.
            chosen = (nth - np.maximum.accumulate(np.where(runs, nth, 0))) % 2 == 0
            leftmost = np.concatenate([[True], np.diff(word[hits]) > 0])
            hits = hits[np.where(self.alone[pair[hits]], leftmost, chosen)]
            symbols[hits] = merged[pair[hits]]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            symbols, word, pair = symbols[keep], word[keep], pair[keep]
            hits = hits - np.arange(len(hits))
            near = np.unique(np.concatenate([hits, hits[hits > 0] - 1]))
            after = np.minimum(near + 1, len(symbols) - 1)
            fresh = self._pairs(symbols[near], symbols[after])
            fresh[(after == near) | (word[near] != word[after])] = len(self.keys)
            pair[near] = fresh
        word, symbols = (np.concatenate([d[i] for d in done]) for i in range(2))
        order = np.argsort(word, kind="stable")
        word, symbols = word[order], symbols[order]
        bounds = np.searchsorted(word, np.arange(len(words) + 1)).tolist()
        unknown = set(word[symbols >= _UNKNOWN].tolist())
        symbols = symbols.tolist()
        for i in range(len(words)):
            own = symbols[bounds[i] : bounds[i + 1]]
            if i in unknown:
                own = [x for s in own for x in ([s] if s < _UNKNOWN else [self.bytes[b] for b in chr(s - _UNKNOWN).encode()])]
            yield own


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder per Python worker and model file."""
    return PieceEncoder(path)


def encode_pieces(documents: DataFrame, model_path: str) -> DataFrame:
    """Ids of every text with begin and end ids, and the text that they decode to.

    Returns doc_id, n_tokens, ids (little-endian 32-bit) and decoded. A null
    text counts as empty; repeated rows stay; an empty table gives no rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_path)
        begin, end = encoder.model.bos_id(), encoder.model.eos_id()
        for batch in batches:
            for a, b in slices(batch.column("text")):
                rows = batch.slice(a, b - a)
                ids, bounds = encoder.encode(pc.replace_substring(rows.column("text"), _SPACE, " "))
                ids = np.insert(np.insert(ids, bounds[1:], end), bounds[:-1] + np.arange(len(rows)), begin)
                bounds = bounds + 2 * np.arange(len(bounds))
                each = np.split(ids, bounds[1:-1])
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        pa.array(np.diff(bounds)),
                        binary_column(ids.astype("<u4"), bounds),
                        pa.array([encoder.model.decode(x.tolist()) for x in each], pa.string()),
                    ],
                    ["doc_id", "n_tokens", "ids", "decoded"],
                )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, n_tokens long, ids binary, decoded string")
