"""Text columns as flat numpy arrays: words, word hashes and shingles without a Python
object per word.

A word is a run of bytes outside a separator table. Its hash is a 64-bit polynomial of
its bytes, A-Z lower-cased, then mixed; two of n distinct words share a hash with a
probability of about n * n / 2**65.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
_WINDOW = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Every ASCII character but letters: words are runs of letters of any script.
NON_LETTERS = np.array([c < 128 and not chr(c).isalpha() for c in range(256)])
#: Every ASCII character but letters and digits.
NON_WORDS = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])

_EXACT = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER = _EXACT.copy()
_LOWER[65:91] += np.uint64(32)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """Words of several texts: text i has the words offsets[i] to offsets[i + 1]."""

    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    def text_of(self) -> np.ndarray:
        """The index of the text of each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The texts in order, NULL as empty, in runs of about ``size`` bytes, at least one
    text each."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        end = int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1
        end = min(max(end, at + 1), len(texts))
        yield texts[at:end]
        at = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a slice, and the offset of each text in them."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE, fold: bool = True) -> Words:
    """The words of a slice of texts; unless ``fold``, hashes tell A-Z from a-z."""
    data, bounds = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    first = inside[1:] & ~inside[:-1]
    last = inside[:-1] & ~inside[1:]
    cut = bounds[1:-1]
    cut = cut[inside[cut] & inside[cut + 1]]
    first[cut] = True
    last[cut] = True
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    return Words(np.searchsorted(starts, bounds), starts, ends, _hashes(data, starts, ends, _LOWER if fold else _EXACT))


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), np.uint64)
    at, powers, inverses = 0, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    while at < len(starts):
        low = starts[at]
        to = max(int(np.searchsorted(ends, low + _WINDOW, "right")), at + 1)
        size = int(ends[to - 1] - low)
        if len(powers) < size:
            powers, inverses = (np.cumprod(np.full(size, b, np.uint64)) for b in (_BASE, _INVERSE))
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[low : low + size]] * powers[:size], out=total[1:])
        begin = starts[at:to] - low
        out[at:to] = (total[ends[at:to] - low] - total[begin]) * inverses[begin]
        at = to
    return mix(out)


def shingles(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of ``width`` words, and the offsets of each text's runs. A
    text of fewer words, but at least one, has a single run: all of it."""
    count = np.diff(found.offsets)
    runs = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    offsets = np.concatenate(([0], np.cumsum(runs)))
    h = np.concatenate((found.hashes, np.zeros(width, np.uint64)))
    factor, total = np.uint64(1), np.zeros(len(found.hashes), np.uint64)
    for k in range(width):
        total += h[k : k + len(total)] * factor
        factor = factor * _BASE
    begin = np.repeat(found.offsets[:-1], runs) + np.arange(offsets[-1]) - np.repeat(offsets[:-1], runs)
    out = total[begin]
    for i in np.flatnonzero((count > 0) & (count < width)):  # shorter than a run
        own = found.hashes[found.offsets[i] : found.offsets[i + 1]]
        out[offsets[i]] = sum((int(x) * pow(int(_BASE), k, 1 << 64) for k, x in enumerate(own)), len(own)) % (1 << 64)
    return mix(out), offsets


def gather(offsets: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all members of the chosen runs of a flat array, in order, and the
    offset of each chosen run in them."""
    size = offsets[chosen + 1] - offsets[chosen]
    out = np.concatenate(([0], np.cumsum(size)))
    return np.arange(out[-1]) + np.repeat(offsets[chosen] - out[:-1], size), out
