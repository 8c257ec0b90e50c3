"""Vectorised word hashing over Arrow text columns.

A task hashes the words of thousands of texts with a few numpy passes over their
UTF-8 bytes, without a Python object per word. Hashes are 64-bit, the same in every
process and on every machine, and depend on nothing but the word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_LETTERS = np.random.default_rng(20_240_601).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Bytes of text hashed at once; a longer text is hashed alone.
SLICE_BYTES = 1 << 20


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 booleans, true within the given inclusive byte ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: ASCII white space: words are what stands between.
WHITE_SPACE = byte_class((0x20, 0x20), (0x09, 0x0D))
#: ASCII other than letters and digits (after lower-casing A-Z).
PUNCTUATION = byte_class((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """Words of several texts in reading order; text i has words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every run of n words within one text, and the index of its first word."""
        total = len(self.hashes) - n + 1
        if total <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        h = np.zeros(total, np.uint64)
        for j in range(n):
            h = h * _MULTIPLIER + self.hashes[j:j + total]
        inside = np.ones(total, bool)
        for back in range(1, n):
            last = self.first[1:-1] - back
            inside[last[(last >= 0) & (last < total)]] = False
        at = np.flatnonzero(inside)
        # A text shorter than n words has no window, also where the marks above overlap.
        text = np.searchsorted(self.first, at, side="right") - 1
        whole = at + n <= self.first[text + 1]
        at = at[whole]
        return mix(h[at] + np.uint64(n)), at

    def text_of(self, word: np.ndarray) -> np.ndarray:
        """Index of the text that holds each given word."""
        return np.searchsorted(self.first, word, side="right") - 1


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts one after another, and where each begins and the last ends; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[bounds[0]:bounds[-1]] if raw is not None else np.empty(0, np.uint8)
    return data, bounds - bounds[0]


def hash_words(texts: pa.Array, separators: np.ndarray, lower: bool) -> Words:
    """Split texts at separator bytes and hash each word; null counts as empty.

    With ``lower``, A-Z hash as a-z. Texts never run into each other.
    """
    data, bounds = text_bytes(texts)
    letter = _LETTERS.copy()
    if lower:
        letter[0x41:0x5B] = letter[0x61:0x7B]
        separators = separators.copy()
        separators[0x41:0x5B] = separators[0x61:0x7B]
    inside = ~separators[data]
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    edge = bounds[(bounds > 0) & (bounds < len(data))]
    start[edge] = inside[edge]
    end[edge - 1] = inside[edge - 1]
    start, end = np.flatnonzero(start), np.flatnonzero(end) + 1
    power = np.full(len(data) + 1, _MULTIPLIER, np.uint64)
    power[0] = 1
    np.multiply.accumulate(power, out=power)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(letter[data] * power[:-1], out=total[1:])
    back = np.full(len(data) + 1, _INVERSE, np.uint64)
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    hashes = mix((total[end] - total[start]) * back[start])
    return Words(hashes, np.searchsorted(start, bounds), start, end, data)


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of each part hold few bytes, or are one text."""
    _, bounds = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to
