"""Flat numpy views of text columns: words, their hashes and word windows.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Everything works on one array per batch instead of
one Python object per word, so a batch costs a few passes over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Most bytes of text handled at once; a single longer text is handled alone.
CHUNK_BYTES = 2_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

# One random 64-bit number per byte value, and an odd multiplier per position of a word.
_RANDOM = np.random.default_rng(20240205)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """The words of a batch of texts: ``row`` names the text, ``start``/``end`` the bytes of ``data``."""

    data: np.ndarray
    text_start: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @property
    def count(self) -> np.ndarray:
        """Words of each text."""
        return np.bincount(self.row, minlength=len(self.text_start) - 1)


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Split a string array into slices of about ``limit`` bytes; nulls become empty texts."""
    texts = texts.cast(pa.large_string()).fill_null("")
    sizes = np.cumsum(np.diff(_offsets(texts)))
    at = 0
    while at < len(texts):
        base = sizes[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(sizes, base + limit, "right")))
        yield texts.slice(at, upto - at)
        at = upto


def _offsets(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts (and the last ends)."""
    offsets = _offsets(texts)
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def find_words(texts: pa.Array, lower: bool = False) -> Words:
    """All words of a string array without nulls; ``lower`` maps A-Z to a-z first."""
    data, text_start = flat_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[text_start] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | first))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | first))
    row = np.searchsorted(text_start, start, "right") - 1
    return Words(data, text_start, row, start, end)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; one-to-one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same in every process."""
    size = words.end - words.start
    if not len(size):
        return np.zeros(0, np.uint64)
    at = np.cumsum(size) - size
    place = np.arange(at[-1] + size[-1]) - np.repeat(at, size)
    power = np.cumprod(np.full(size.max(), _STEP))
    value = _BYTE[words.data[np.repeat(words.start, size) + place]] * power[place]
    return mix(np.add.reduceat(value, at) + size.astype(np.uint64))


def window_hashes(hashes: np.ndarray, row: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``width`` words within one text, and the first word of each."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(row[: len(row) - width + 1] == row[width - 1 :])
    value = np.zeros(len(first), np.uint64)
    for k in range(width):
        value = mix(value * _STEP + hashes[first + k])
    return value, first
