"""Stretches of a text that repeat with a period of some words, and the text without the
repeats.

A run is a stretch of consecutive words in which words ``period`` apart are identical, for
no smaller period, at least twice the period and ``SHORTEST`` words long, and which no
neighbouring word extends. Words are runs of characters other than ASCII white space and
are compared exactly. NULL and empty texts have no words and no runs.

Runs are found by internal pattern matching. A run holds a block of ``2**k`` words that
occurs again one period later, within a window next to it whose size is a multiple of the
block's. Blocks start at even distances, so each size has few. Equal blocks lie side by side
in the suffix array, and a wavelet matrix over it gives the next occurrence from any word
on. A block that is itself periodic occurs in arithmetic progressions, one for each run of
that period, which smaller blocks have found already; these are taken as a whole. Every
distance found is a candidate period. Neighbouring blocks with the same one are joined and
extended word by word, which takes less than a block at each end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwerk.llm.flat import gather, slices, text_bytes, words

SHORTEST = 12
#: The smallest blocks: their words, their distance, and the longest period that they find.
#: A run longer than its period by SMALL + STEP - 1 words holds one with its next occurrence.
SMALL, STEP, REACH = 4, 3, 14
#: Words that are compared at once when runs are extended.
COMPARED = 2_000_000
RUNS = "array<struct<start: long, length: long, period: long>>"
FOUND = f"struct<runs: {RUNS}, collapsed: string>"


class WaveletMatrix:
    """The smallest value from a bound on within any range of an array."""

    def __init__(self, values: np.ndarray):
        self.size, self.levels = len(values), []
        for bit in range(int(values.max(initial=0)).bit_length() - 1, -1, -1):
            low = (values >> bit) & 1 == 0
            zeros = np.concatenate(([0], np.cumsum(low, dtype=np.int32)))
            self.levels.append((bit, zeros, int(zeros[-1])))
            values = np.concatenate((values[low], values[~low]))

    def successor(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """For each range ``low`` to ``high``, its smallest value >= ``bound``, or -1."""
        below, a, b = np.zeros(len(low), np.int64), low, high
        for bit, zeros, total in self.levels:
            za, zb = zeros[a], zeros[b]
            one = (bound >> bit) & 1 == 1
            below += np.where(one, zb - za, 0)
            a, b = np.where(one, a - za + total, za), np.where(one, b - zb + total, zb)
        top = self.levels[0][0] + 1 if self.levels else 0
        found = (below < high - low) & (bound >> top == 0)
        value, a, b = np.zeros(len(low), np.int64), low, high
        for bit, zeros, total in self.levels:
            za, zb = zeros[a], zeros[b]
            one = below >= zb - za
            below = np.where(one, below - (zb - za), below)
            value |= one.astype(np.int64) << bit
            a, b = np.where(one, a - za + total, za), np.where(one, b - zb + total, zb)
        return np.where(found, value, -1)


@dataclass
class Blocks:
    """Repeated blocks of one size: where they start, and their range of the suffix array."""

    size: int
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray


class Repeats:
    """Suffix array of several texts, as far as their blocks of words repeat within one."""

    def __init__(self, hashes: np.ndarray, offsets: np.ndarray):
        size = len(hashes)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        self.first, self.end = offsets[text], offsets[text + 1]
        # Words of different texts count as different. A class is named by its first place.
        key = hashes + text.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)
        order = np.argsort(key)
        self.classes = np.empty(size, np.int64)
        suffixes, active, begins = order.copy(), order, _begins(key[order])
        place = np.arange(size)
        self.classes[order] = place[begins]
        self.words = self.classes.copy()
        self.blocks: list[Blocks] = []
        length, slots = 1, None
        while True:
            # Keep the classes of several members.
            counts = np.bincount(begins, minlength=len(active))[begins]
            stay = counts > 1
            active, place, counts = active[stay], place[stay], counts[stay]
            if length >= SMALL:
                slots = place if slots is None else slots
                step = STEP if length == SMALL else length
                own = np.flatnonzero((active - self.first[active]) % step == 0)
                low = self.classes[active[own]]
                self.blocks.append(Blocks(length, active[own], low, low + counts[own]))
            if not len(active):
                break
            after = active + length
            beyond = after >= self.end[active]
            following = np.where(beyond, 0, self.classes[np.where(beyond, 0, after)] + 1)
            key = self.classes[active] * (size + 1) + following
            order = np.argsort(key, kind="stable")
            active, begins = active[order], _begins(key[order])
            suffixes[place] = active
            self.classes[active] = place[begins]
            length *= 2
        # Only places within classes of repeated blocks are ever searched.
        slots = place if slots is None else slots
        self.matrix = WaveletMatrix(suffixes[slots] - self.first[suffixes[slots]])
        for blocks in self.blocks:
            blocks.low, blocks.high = np.searchsorted(slots, blocks.low), np.searchsorted(slots, blocks.high)

    def next(self, blocks: Blocks, chosen: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The next place from ``bound`` on where each chosen block occurs, or -1."""
        first = self.first[blocks.starts[chosen]]
        found = self.matrix.successor(blocks.low[chosen], blocks.high[chosen], bound - first)
        return np.where(found < 0, -1, found + first)

    def runs(self) -> np.ndarray:
        """All runs as rows of start, end and period, by start and period."""
        found = np.zeros((0, 3), np.int64)
        for blocks in self.blocks:
            if len(blocks.starts):
                start, period = self._candidates(blocks, found)
                found = _smallest(np.concatenate((found, self._extended(blocks.size, start, period))))
        found = found[found[:, 1] - found[:, 0] >= SHORTEST]
        return found[np.lexsort((found[:, 2], found[:, 0]))]

    def _candidates(self, blocks: Blocks, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Blocks and the distances at which they occur again: candidate periods."""
        size, starts = blocks.size, blocks.starts
        least, most = (1, REACH) if size == SMALL else (2 * size - 1, 4 * size - 2)
        chosen, bound = np.arange(len(starts)), starts + least
        # A block that overlaps its next occurrence by half has that distance as its period.
        step = self.next(blocks, chosen, starts + 1) - starts
        step[(step < 0) | (2 * step > size)] = 0
        runs = runs[np.lexsort((runs[:, 0], runs[:, 2]))]
        keys, width = runs[:, 2] * (len(self.words) + 1) + runs[:, 0], len(self.words) + 1

        def last(block: np.ndarray, at: np.ndarray) -> np.ndarray:
            """Where the block's last occurrence in the run of its own period around ``at``
            starts; ``at`` itself where there is no such run."""
            if not len(runs):
                return at
            run = runs[np.maximum(np.searchsorted(keys, step[block] * width + at, "right") - 1, 0)]
            inside = (step[block] > 0) & (run[:, 2] == step[block]) & (run[:, 0] <= at) & (run[:, 1] >= at + size)
            return np.where(inside, at + (run[:, 1] - size - at) // np.maximum(step[block], 1) * step[block], at)

        # Distances within a block's own run are multiples of its period: none is smallest.
        bound = np.maximum(bound, last(chosen, starts) + 1)
        out = []
        while len(chosen):
            at = self.next(blocks, chosen, bound)
            stay = (at >= 0) & (at <= starts[chosen] + most)
            chosen, at = chosen[stay], at[stay]
            end = last(chosen, at)
            count = (np.minimum(end, starts[chosen] + most) - at) // np.maximum(step[chosen], 1) + 1
            block = np.repeat(chosen, count)
            turn = np.arange(len(block)) - np.repeat(np.cumsum(count) - count, count)
            out.append((starts[block], np.repeat(at, count) + turn * step[block] - starts[block]))
            bound = end + 1
        return tuple(np.concatenate(x) for x in zip(*out, strict=True))

    def _extended(self, size: int, start: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Runs of the candidates: neighbouring blocks joined, both ends extended."""
        step = STEP if size == SMALL else size
        order = np.lexsort((start, period))
        start, period = start[order], period[order]
        new = np.flatnonzero(np.concatenate(([True], (np.diff(period) != 0) | (np.diff(start) > size)))) if len(start) else order
        low, period = start[new], period[new]
        high = start[np.concatenate((new[1:], [len(start)])) - 1] + size + period if len(new) else low
        able = high - low + 2 * (step - 1) >= 2 * period
        low, high, period = low[able], high[able], period[able]
        low = low - self._equal(low - 1, period, -1, low - self.first[low], step)
        high = high + self._equal(high, -period, 1, self.end[low] - high, step)
        return np.stack((low, high, period), 1)[high - low >= 2 * period]

    def _equal(self, at: np.ndarray, shift: np.ndarray, way: int, room: np.ndarray, step: int) -> np.ndarray:
        """How many words from ``at`` on, in one direction, equal those ``shift`` away."""
        out, open_ = np.zeros(len(at), np.int64), np.flatnonzero(room > 0)
        share = max(COMPARED // step, 1)
        while len(open_):
            later = [open_[share:]]
            own = open_[:share]
            count = np.minimum(room[own] - out[own], step)
            begin = np.cumsum(count) - count
            turn = np.arange(int(count.sum())) - np.repeat(begin, count)
            place = np.repeat(at[own] + way * out[own], count) + way * turn
            differs = self.words[place] != self.words[place + np.repeat(shift[own], count)]
            equal = np.minimum(np.minimum.reduceat(np.where(differs, turn, step), begin), count)
            out[own] += equal
            later.append(own[(equal == step) & (room[own] > out[own])])
            open_ = np.concatenate(later)
        return out


def _begins(key: np.ndarray) -> np.ndarray:
    """For each member of a sorted array, the index of the first equal one."""
    if not len(key):
        return np.zeros(0, np.int64)
    new = np.concatenate(([True], key[1:] != key[:-1]))
    return np.flatnonzero(new)[np.cumsum(new) - 1]


def _smallest(runs: np.ndarray) -> np.ndarray:
    """Each stretch once, with its smallest period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    return runs[np.concatenate(([True], (np.diff(runs[:, :2], axis=0) != 0).any(1)))[: len(runs)]]


def find_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The runs of a slice of texts: rows of start, length and period in word numbers, and
    the offset of each text's rows."""
    found = words(texts, fold=False)
    runs = Repeats(found.hashes, found.offsets).runs()
    text = np.searchsorted(found.offsets, runs[:, 0], "right") - 1
    rows = np.stack((runs[:, 0] - found.offsets[text], runs[:, 1] - runs[:, 0], runs[:, 2]), 1)
    return rows, np.searchsorted(text, np.arange(len(texts) + 1))


def _collapsed(data: bytes, runs: np.ndarray) -> bytes:
    """A text's words joined by single spaces, without what runs repeat."""
    own = data.split()
    if len(runs):
        edge = np.zeros(len(own) + 1, np.int64)
        np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
        own = [own[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0).tolist()]
    return b" ".join(own)


def _answers(texts: pa.Array) -> pa.Array:
    rows, offsets = find_runs(texts)
    data, bounds = text_bytes(texts)
    data = data.tobytes()
    collapsed = [_collapsed(data[a:b], rows[low:high]) for a, b, low, high in zip(bounds[:-1], bounds[1:], offsets[:-1], offsets[1:], strict=True)]
    runs = pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(3)], ["start", "length", "period"])
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs)
    return pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])


def periodic_runs(text: Column) -> Column:
    """A text's ``runs``, by start and period, and ``collapsed``: its words joined by single
    spaces, each run reduced to its first period."""

    @F.arrow_udf(FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.concat_arrays([_answers(part) for part in slices(batch)])

    return find(text)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest one (of equal ones the first, then that
    of the smallest period) and digests of all runs and of the collapsed text."""
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))), "")
    found = found.withColumn("longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
