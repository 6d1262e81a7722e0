"""Byte-pair merges of many words at once.

The symbols of all words lie in one flat array. In each round, every word merges the pair
of its symbols that has the best rank, the leftmost of equals; then the array is
compacted. Words without a pair leave it.
"""

from __future__ import annotations

import heapq

import numpy as np

from ledgerwerk.llm.flat import gather

#: A pair's value is its rank above these bits and the merged symbol's id below.
_ID_BITS = 22
_ID = (1 << _ID_BITS) - 1
_NONE = np.int64(1) << 60
_SLOT_BITS = 18
#: Words with more symbols are merged one by one; rounds would each pass over them.
LONG_WORD = 400


class PairTable:
    """Pairs that merge: ``keys`` (left id * size + right id, ascending, no repeats) with
    the rank and the id of what each becomes. Negative ids never merge."""

    def __init__(self, size: int, keys: np.ndarray, ranks: np.ndarray, merged: np.ndarray):
        self.size, self.keys, self.values = size, keys, ranks << _ID_BITS | merged
        slots = self._slots(keys)
        self.slot = np.full(1 << _SLOT_BITS, -1, np.int32)
        self.slot[slots] = np.arange(len(keys))
        self.slot[np.bincount(slots, minlength=len(self.slot)) > 1] = -2

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)

    def pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The value of each pair; _NONE where it can't merge."""
        key = left * self.size + right
        at = self.slot[self._slots(key)]
        crowded = np.flatnonzero(at == -2)
        at[crowded] = np.minimum(np.searchsorted(self.keys, key[crowded]), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.values[at], _NONE)


def merge_rounds(table: PairTable, symbols: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge the symbols of every word until no pair remains; the symbols left, and
    the offsets of each word's."""
    word = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    done: list[tuple[np.ndarray, np.ndarray]] = []
    pairs = np.full(len(symbols), _NONE)
    if len(symbols) > 1:
        pairs[:-1] = np.where(word[:-1] == word[1:], table.pair(symbols[:-1], symbols[1:]), _NONE)
    symbols = symbols.copy()
    while len(symbols):
        first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
        count = np.diff(np.concatenate((first, [len(symbols)])))
        place = np.arange(len(symbols)) - np.repeat(first, count)
        best = np.minimum.reduceat(pairs >> _ID_BITS << _ID_BITS | place, first)
        merges = best < _NONE
        if not merges.all():
            stay = np.repeat(merges, count)
            done.append((word[~stay], symbols[~stay]))
            symbols, word, pairs = symbols[stay], word[stay], pairs[stay]
            best, count = best[merges], count[merges]
            first = np.cumsum(count) - count
            if not len(symbols):
                break
        at = first + (best & _ID)
        symbols[at] = pairs[at] & _ID
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        at -= np.arange(len(at))  # each word before has lost one symbol
        symbols, word, pairs = symbols[keep], word[keep], pairs[keep]
        for left in (at - 1, at):
            left = left[(left >= 0) & (left < len(symbols))]
            right = np.minimum(left + 1, len(symbols) - 1)
            joined = (word[left] == word[right]) & (left != right)
            pairs[left] = np.where(joined, table.pair(symbols[left], symbols[right]), _NONE)
    if not done:
        return symbols, offsets
    word, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
    order = np.argsort(word, kind="stable")
    return symbols[order], np.concatenate(([0], np.cumsum(np.bincount(word, minlength=len(offsets) - 1))))


def merge_long(table: PairTable, symbols: np.ndarray) -> np.ndarray:
    """The same merges for one long word, by a queue of its pairs."""
    ids, after = symbols.tolist(), list(range(1, len(symbols) + 1))
    before, version = list(range(-1, len(symbols) - 1)), [0] * len(symbols)
    found = table.pair(symbols[:-1], symbols[1:]).tolist()
    queue = [(v >> _ID_BITS, i, v & _ID, 0, 0) for i, v in enumerate(found) if v < _NONE]
    heapq.heapify(queue)
    values = dict(zip(table.keys.tolist(), table.values.tolist(), strict=True))
    while queue:
        _, i, merged, mine, its = heapq.heappop(queue)
        j = after[i]
        if version[i] != mine or j >= len(ids) or version[j] != its:
            continue
        ids[i], after[i] = merged, after[j]
        version[i] += 1
        version[j] = -1
        if after[j] < len(ids):
            before[after[j]] = i
        for left in (before[i], i):
            right = after[left] if left >= 0 else len(ids)
            if right < len(ids) and ids[left] >= 0 and ids[right] >= 0:
                value = values.get(ids[left] * table.size + ids[right])
                if value is not None:
                    heapq.heappush(queue, (value >> _ID_BITS, left, value & _ID, version[left], version[right]))
    return np.array([x for x, v in zip(ids, version, strict=True) if v >= 0], np.int64)


def merge(table: PairTable, symbols: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols left of each word, and the offsets of each word's."""
    long = np.flatnonzero(np.diff(offsets) > LONG_WORD)
    if not len(long):
        return merge_rounds(table, symbols, offsets)
    short = np.flatnonzero(np.diff(offsets) <= LONG_WORD)
    at, bounds = gather(offsets, short)
    merged, ends = merge_rounds(table, symbols[at], bounds)
    words, parts = [np.repeat(short, np.diff(ends))], [merged]
    for i in long:
        parts.append(merge_long(table, symbols[offsets[i] : offsets[i + 1]]))
        words.append(np.full(len(parts[-1]), i))
    word = np.concatenate(words)
    order = np.argsort(word, kind="stable")
    return np.concatenate(parts)[order], np.concatenate(([0], np.cumsum(np.bincount(word, minlength=len(offsets) - 1))))
