"""Words of many texts at once, as numpy arrays over an Arrow batch.

Unless a job says otherwise, a word is a run of characters other than space,
tab, line feed, vertical tab, form feed and carriage return. Every word gets a 64-bit hash of its bytes,
the same in every process, so that jobs can count, compare and join words
without creating a Python string for each. Two different words share a hash
with a chance of about 1 in 2**64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are handled in slices of about this many bytes, which bounds memory;
#: a single longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = np.ones((2, 1), np.uint64)

#: Tells which bytes of a text belong to words.
WordBytes = Callable[[np.ndarray], np.ndarray]
_IS_ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_IS_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])


def not_white_space(data: np.ndarray) -> np.ndarray:
    return ~_IS_SPACE[data]


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """ASCII letters and digits, and every character beyond ASCII."""
    return _IS_ALPHANUMERIC[data]


def latin_letters(data: np.ndarray) -> np.ndarray:
    """A-Z, a-z and the characters U+00C0 to U+00FF, whose first byte in UTF-8 is always 0xC3."""
    first = data == 0xC3
    inside = _IS_LETTER[data] | first
    inside[1:] |= first[:-1]
    return inside


def _powers_up_to(n: int) -> np.ndarray:
    """Powers of the step and of its inverse, 0 to n."""
    global _powers
    if _powers.shape[1] <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        grown = np.ones((2, size), np.uint64)
        grown[0, 1:] = _STEP
        grown[1, 1:] = _STEP_INVERSE
        _powers = np.cumprod(grown, axis=1, dtype=np.uint64)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly; equal values stay equal, different ones different."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0xC2B2AE3D27D4EB4F)
    return h ^ (h >> np.uint64(32))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each data[start:end]; lower takes A-Z as a-z."""
    powers = _powers_up_to(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_CODES if lower else _BYTE_CODES)[data] * powers[0, : len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers[1, starts])


@dataclass
class Words:
    """The words of consecutive texts.

    data: the texts' bytes. starts, ends: each word's place in data.
    first: for text i its words are first[i] to first[i + 1].
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self, lower: bool = False) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends, lower)

    def lower_strings(self, chosen: np.ndarray) -> pa.Array:
        """The chosen words as strings, with A-Z as a-z."""
        starts, lengths = self.starts[chosen], (self.ends - self.starts)[chosen]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        data = _LOWER[self.data[np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])]]
        return strings(data, offsets)


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The UTF-8 texts data[offsets[i]:offsets[i + 1]] as a column."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers).cast(pa.string())


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins (one more entry than texts); a null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold at most limit bytes each, or a single longer text."""
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield at, min(to, n)
        at = to


def split_words(data: np.ndarray, offsets: np.ndarray, word_bytes: WordBytes = not_white_space) -> Words:
    """The words of the texts data[offsets[i]:offsets[i + 1]]: the longest runs of word bytes."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes(data)
    starts_here, ends_here = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]  # a word ends where its text does
    edges = edges[inside[edges] & inside[edges + 1]]
    starts_here[edges] = ends_here[edges] = True
    starts, ends = np.flatnonzero(starts_here), np.flatnonzero(ends_here)
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def word_slices(column: pa.Array, word_bytes: WordBytes = not_white_space) -> Iterator[tuple[int, int, Words]]:
    """(from, to, words) for consecutive ranges of the column's texts, bounded in bytes."""
    data, offsets = text_bytes(column)
    for a, b in slices(offsets):
        yield a, b, split_words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], word_bytes)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of `size` consecutive values; empty if there are fewer."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out *= _STEP
        out += words[k : k + n]
    return mix(out)
