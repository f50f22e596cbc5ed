"""Subword encoding and decoding with a SentencePiece byte-pair model.

Encoding merges the symbols of a word pair by pair, best-scored pair first and
leftmost among equals, exactly as the ``sentencepiece`` library does. Here all
new words of a batch are merged together: their symbols lie in one flat array,
each round finds the best pair of every word at once, merges it and closes the
gaps, and words without a pair left drop out. Each distinct word is merged once
per task, and texts are then put together from the results.

The model is read once by the caller; tasks receive its tables with the job.
"""

from __future__ import annotations

import codecs
import heapq
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from marketstar.llm.words import chunks

#: Unicode code points; a character that is no piece has the symbol ``number of pieces + code point``.
_POINTS = 0x110000
_NONE = np.iinfo(np.int64).max
#: Words with more symbols are merged one by one with a queue, since each round merges one pair per word.
LONG_WORD = 400
#: Distinct words whose pieces a task remembers before it starts afresh.
REMEMBERED = 200_000

NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


@dataclass(frozen=True)
class Model:
    """A vocabulary: the text, score and kind of each piece."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]


def read_model(path: str) -> Model:
    """Read a SentencePiece file; only byte-pair models without text normalisation are supported."""
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        proto.ParseFromString(file.read())
    rule, trainer = proto.normalizer_spec, proto.trainer_spec
    plain = (rule.add_dummy_prefix and rule.escape_whitespaces and not rule.remove_extra_whitespaces
             and not rule.precompiled_charsmap and not trainer.treat_whitespace_as_suffix)
    kinds = [p.type for p in proto.pieces]
    if trainer.model_type != trainer.BPE or not plain or not trainer.byte_fallback or not set(kinds) <= {NORMAL, UNKNOWN, CONTROL, BYTE}:
        raise ValueError(f"{path} is not a plain byte-pair model with byte fallback")
    return Model([p.piece for p in proto.pieces], [p.score for p in proto.pieces], kinds)


class Merger:
    """Merges the symbols of words by the pairs of a model."""

    def __init__(self, model: Model):
        self.size = len(model.pieces)
        known = {p: i for i, (p, kind) in enumerate(zip(model.pieces, model.kinds)) if kind == NORMAL}
        self.symbol = np.arange(self.size, self.size + _POINTS)
        for piece, i in known.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
        of = lambda part: known.get(part, int(self.symbol[ord(part)]) if len(part) == 1 else None)
        order = {score: rank for rank, score in enumerate(sorted({model.scores[i] for i in known.values()}, reverse=True))}
        pairs = sorted((of(p[:k]) * (self.size + _POINTS) + of(p[k:]), order[model.scores[i]], i)
                       for p, i in known.items() for k in range(1, len(p)) if of(p[:k]) is not None and of(p[k:]) is not None)
        self.pair, self.rank, self.merged = (np.array(x, np.int64) for x in zip(*pairs))
        byte = {int(p[3:5], 16): i for i, (p, kind) in enumerate(zip(model.pieces, model.kinds)) if kind == BYTE}
        self.byte = [byte[b] for b in range(256)]
        # A word starts with its blanks or a line feed. Where a piece reaches over these bounds, a text is one word.
        self.splits = not any(re.search("[^▁]▁|\n", p) for p in known if len(p) > 1)

    @cached_property
    def table(self) -> dict[int, tuple[int, int]]:
        """Rank and result of each pair; only very long words need it."""
        return {p: (r, m) for p, r, m in zip(self.pair.tolist(), self.rank.tolist(), self.merged.tolist())}

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = left * (self.size + _POINTS) + right
        at = np.minimum(np.searchsorted(self.pair, key), len(self.pair) - 1)
        found = self.pair[at] == key
        return np.where(found, self.rank[at], _NONE), self.merged[at]

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of all words in one array, and how many each word has."""
        size = np.array([len(w) for w in words])
        symbols = self.symbol[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)]
        owner = np.repeat(np.arange(len(words)), size)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        long = size > LONG_WORD
        if long.any():
            for w in np.flatnonzero(long):
                ids = self._merge_long(symbols[owner == w].tolist())
                done.append((np.full(len(ids), w), np.array(ids)))
            symbols, owner = symbols[~long[owner]], owner[~long[owner]]
        rank, merged = self._pairs(symbols, owner)
        while len(symbols):
            first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            count = np.diff(np.append(first, len(owner)))
            best = np.repeat(np.minimum.reduceat(rank, first), count)
            over = best == _NONE
            if over.any():
                done.append((owner[over], symbols[over]))
                symbols, owner, rank, merged, best = (x[~over] for x in (symbols, owner, rank, merged, best))
                if not len(symbols):
                    break
            hit = np.flatnonzero(rank == best)
            hit = hit[np.concatenate(([True], owner[hit[1:]] != owner[hit[:-1]]))]  # leftmost of each word
            symbols[hit] = merged[hit]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            symbols, owner, rank, merged = symbols[keep], owner[keep], rank[keep], merged[keep]
            hit -= np.arange(len(hit))
            near = np.concatenate((hit, hit[hit > 0] - 1))
            rank[near], merged[near] = self._pairs(symbols, owner, near)
        owner, symbols = (np.concatenate([d[k] for d in done]) if done else np.zeros(0, np.int64) for k in (0, 1))
        order = np.argsort(owner, kind="stable")
        return self._spell(owner[order], symbols[order], len(words))

    def _pairs(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging each symbol (or those ``at`` some places) with the next one of its word."""
        at = np.arange(len(symbols)) if at is None else at
        follower = np.minimum(at + 1, len(symbols) - 1)
        rank, merged = self._look_up(symbols[at], symbols[follower])
        rank[(follower == at) | (owner[at] != owner[follower])] = _NONE
        return rank, merged

    def _spell(self, owner: np.ndarray, symbols: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters that are no pieces by the pieces of their bytes."""
        strange = np.flatnonzero(symbols >= self.size)
        if len(strange):
            spelt = [[self.byte[b] for b in chr(int(symbols[i]) - self.size).encode("utf-8", "surrogatepass")] for i in strange]
            times = np.ones(len(symbols), np.int64)
            times[strange] = [len(x) for x in spelt]
            owner, symbols = np.repeat(owner, times), np.repeat(symbols, times)
            symbols[symbols >= self.size] = [i for x in spelt for i in x]
        return symbols, np.bincount(owner, minlength=n)

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """The same merges for one very long word, with a queue of its pairs."""
        base, n = self.size + _POINTS, len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(*self.table[key], i, key) for i in range(n - 1) if (key := symbols[i] * base + symbols[i + 1]) in self.table]
        queue = [(rank, i, merged, key) for rank, merged, i, key in queue]
        heapq.heapify(queue)
        while queue:
            _, i, merged, key = heapq.heappop(queue)
            j = after[i] if symbols[i] >= 0 else n
            if j >= n or symbols[i] * base + symbols[j] != key:
                continue
            symbols[i], symbols[j], after[i] = merged, -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < n and (key := symbols[left] * base + symbols[after[left]]) in self.table:
                    rank, merged = self.table[key]
                    heapq.heappush(queue, (rank, left, merged, key))
        return [s for s in symbols if s >= 0]


def _gather(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The indices of all spans, one after another."""
    at = np.cumsum(size) - size
    return np.arange(int(size.sum())) + np.repeat(start - at, size)


class _Places(dict):
    """Numbers words in the order in which they are first asked for, and keeps the new ones."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = place = len(self)
        return place


class Encoder:
    """Encodes texts, remembering the pieces of words it has met."""

    def __init__(self, model: Model):
        self.merger = Merger(model)
        self._forget()

    def _forget(self) -> None:
        self.place = _Places()
        self.ids, self.start, self.size = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _words(self, text: str) -> list[str]:
        """The words of a text: one that starts with a line feed is whole, the others lack their first blank."""
        if not text:
            return []
        spaced = text.replace("\n", " \n")
        if self.merger.splits and "  " not in spaced and "▁" not in spaced and text[0] != " ":
            return spaced.split(" ")
        whole = "▁" + text.replace(" ", "▁")
        found = re.findall("▁+[^▁\n]*|\n[^▁\n]*", whole) if self.merger.splits else [whole]
        return [w.removeprefix("▁") for w in found]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has."""
        if len(self.place) > REMEMBERED:
            self._forget()
        split = [self._words(t) for t in texts]
        n_words = np.array([len(words) for words in split], np.int64)
        at = np.fromiter(map(self.place.__getitem__, chain.from_iterable(split)), np.int64, int(n_words.sum()))
        if new := self.place.new:
            ids, size = self.merger.merge([w if w[:1] == "\n" else "▁" + w for w in new])
            self.start = np.concatenate((self.start, len(self.ids) + np.cumsum(size) - size))
            self.size = np.concatenate((self.size, size))
            self.ids = np.concatenate((self.ids, ids.astype(np.int32)))
            self.place.new = []
        size = self.size[at]
        of = np.repeat(np.arange(len(texts)), n_words)
        return self.ids[_gather(self.start[at], size)], np.bincount(of, weights=size, minlength=len(texts)).astype(np.int64)


class Decoder:
    """Turns ids back into text."""

    def __init__(self, model: Model):
        codecs.register_error("each_byte", _each_byte)
        text = []
        for piece, kind in zip(model.pieces, model.kinds):
            if kind == BYTE:
                text.append(bytes([int(piece[3:5], 16)]))
            else:
                text.append({CONTROL: "", UNKNOWN: " ⁇ "}.get(kind, piece.replace("▁", " ")).encode())
        self.size = np.array([len(t) for t in text])
        self.start = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(text), np.uint8)
        # Encoding puts a blank before a text, which is taken away again. Control pieces leave no trace.
        self.blank = np.array([t[:1] == b" " and kind == NORMAL for t, kind in zip(text, model.kinds)])
        self.control = np.array(model.kinds) == CONTROL

    def decode(self, ids: np.ndarray, count: np.ndarray) -> list[str]:
        shown = ~self.control[ids]
        if not shown.all():
            count = np.bincount(np.repeat(np.arange(len(count)), count)[shown], minlength=len(count))
            ids = ids[shown]
        size, start = self.size[ids], self.start[ids]
        first = (np.cumsum(count) - count)[count > 0]
        lead = first[self.blank[ids[first]]]
        start[lead] += 1
        size[lead] -= 1
        data = self.data[_gather(start, size)].tobytes()
        ends = np.concatenate(([0], np.cumsum(size)))[np.cumsum(count)].tolist()
        out, at = [], 0
        for end in ends:
            out.append(data[at:end].decode("utf-8", "each_byte"))
            at = end
        return out


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    """Every byte that is part of no character becomes one replacement character."""
    return "�", error.start + 1


def encode_texts(model: Model) -> Callable[[Column | str], Column]:
    """A column function: text to its array of piece ids, without begin or end ids.

    Null and empty texts have no ids.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(model)
        for texts in batches:
            parts = [pa.array([], pa.list_(pa.int32()))]
            for part in chunks(texts):
                parts.append(_lists(*encoder.encode(part.to_pylist())))
            yield pa.concat_arrays(parts)

    return encode


def _lists(ids: np.ndarray, count: np.ndarray) -> pa.Array:
    ends = np.concatenate(([0], np.cumsum(count))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(ids, pa.int32()))


def round_trip(model: Model) -> Callable[[Column | str], Column]:
    """A column function: text to its ``ids`` and the text ``decoded`` from them.

    The same as ``decode_ids`` after ``encode_texts``, in one Python worker for each task instead of two.
    """
    kind = pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.string())])

    @F.arrow_udf("ids array<int>, decoded string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = Encoder(model), Decoder(model)
        for texts in batches:
            parts = [pa.array([], kind)]
            for part in chunks(texts):
                ids, count = encoder.encode(part.to_pylist())
                decoded = pa.array(decoder.decode(ids, count), pa.string())
                parts.append(pa.StructArray.from_arrays([_lists(ids, count), decoded], fields=list(kind)))
            yield pa.concat_arrays(parts)

    return both


def decode_ids(model: Model) -> Callable[[Column | str], Column]:
    """A column function: array of piece ids to text. Null and empty arrays give an empty text."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(model)
        for lists in batches:
            out = []
            for at in range(0, len(lists), 500):
                part = lists.slice(at, 500)
                count = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                out += decoder.decode(part.flatten().to_numpy(zero_copy_only=False), count)
            yield pa.array(out, pa.string())

    return decode
