"""Benchmark items inside training documents, found by a BM25 search with early stops.

The test items, cut into parts of up to 32 words, form an inverted index. Every passage
of every document (64 words, one each 32) is a query. A part's score is its share of the
score that its own text would get. Upper bounds come first, one for each block of parts:
the block's highest weights of its parts' leading terms, plus the most that other terms
can add. Only where a bound reaches the threshold are postings read, so no part from the
threshold on is missed. A hit counts if the passage's
surroundings hold both the item's question and its answer, word run by word run.

An item's answer is its last quarter. NULL and empty texts, and items without a word,
match nothing. Repeated items are reported each; repeated documents are searched each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwerk.llm.flat import NON_WORDS, gather, shingles, slices, words
from ledgerwerk.plans.scratch import new_run_folder

PART, PASSAGE = 32, 64
#: Share of a part's own score from which a passage is a hit.
THRESHOLD = 0.7
#: Share of the question's and of the answer's runs of three words that must occur.
OVERLAP = 0.8
#: Parts in a block of the index, and words of items in one index. More items are searched
#: index by index, so what tasks hold stays bounded.
BLOCK, INDEX_WORDS = 64, 2_000_000
K1, B = 1.2, 0.75
FOUND = "array<struct<item: int, question: double, answer: double>>"


def _parts(count: int) -> list[tuple[int, int]]:
    """Even cuts of an item's words into parts of up to PART words."""
    cuts = np.linspace(0, count, math.ceil(count / PART) + 1).astype(int)
    return list(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True))


def _cut(texts: pa.Array) -> tuple[list[np.ndarray], list[tuple[int, np.ndarray]]]:
    """The word hashes of each item, and of each part with its item."""
    found = words(texts, NON_WORDS)
    runs = [found.hashes[a:b] for a, b in zip(found.offsets[:-1], found.offsets[1:], strict=True)]
    return runs, [(i, x[a:b]) for i, x in enumerate(runs) if len(x) for a, b in _parts(len(x))]


class ItemIndex:
    """Postings of item parts, sorted by term and part, and the highest weight of each
    leading term in each block of parts. Term rarities are those of the whole benchmark."""

    def __init__(self, texts: list[str | None]):
        runs, parts = _cut(next(slices(pa.array(texts or [None], pa.string()), 1 << 62)))
        self.sizes, self.overlap = [len(x) for x in runs], [self._halves(x) for x in runs]
        self.item = np.array([i for i, _ in parts], np.int64)
        flat = np.concatenate([x for _, x in parts] or [np.zeros(0, np.uint64)])
        self.terms, term = np.unique(flat, return_inverse=True)
        self.parts = max(len(parts), 1)
        self.keys, self.times = np.unique(term * self.parts + np.repeat(np.arange(len(parts)), [len(x) for _, x in parts]), return_counts=True)

    def weigh(self, frequency: np.ndarray, parts: int, size: float) -> "ItemIndex":
        """Set the weights, from the parts that hold each term, all parts and their mean size."""
        term, part = self.keys // self.parts, self.keys % self.parts
        length = np.bincount(part, self.times, self.parts)
        rarity = np.log(1 + (parts - frequency + 0.5) / (frequency + 0.5))
        weight = rarity[term] * self.times * (K1 + 1) / (self.times + K1 * (1 - B + B * length[part] / size))
        self.weights = weight / np.bincount(part, weight, self.parts)[part]
        # Leading terms: the heaviest of each part, up to half of its score.
        order = np.lexsort((-self.weights, part))
        own, weight = part[order], self.weights[order]
        before = np.cumsum(weight) - weight
        lead = np.zeros(len(order), bool)
        lead[order] = before - before[np.searchsorted(own, own)] < 0.5
        rest = 1 - np.bincount(part, self.weights * lead, self.parts)
        self.blocks = -(-self.parts // BLOCK)
        self.rest = np.maximum.reduceat(rest, np.arange(0, self.parts, BLOCK))
        cells, place = np.unique(term[lead] * self.blocks + part[lead] // BLOCK, return_inverse=True)
        self.best = np.zeros(len(cells))
        np.maximum.at(self.best, place, self.weights[lead])
        self.block = cells % self.blocks
        self.leads = np.searchsorted(cells // self.blocks, np.arange(len(self.terms) + 1))
        return self

    @staticmethod
    def _halves(run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = max(len(run) - max(len(run) // 4, 3), 0)
        return tuple(_runs(x) if len(x) else _runs(run) for x in (run[:cut], run[cut:]))

    def search(self, term: np.ndarray, passage: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (passage, part) with a score from the threshold on, for queries given as
        pairs of term and passage. Only blocks that share a leading term with a passage are
        visited, and only where their bound reaches the threshold are postings read."""
        at, ends = gather(self.leads, term)
        cell = np.repeat(passage, np.diff(ends)) * self.blocks + self.block[at]
        cells, place = np.unique(cell, return_inverse=True)
        cells = cells[np.bincount(place, self.best[at], len(cells)) + self.rest[cells % self.blocks] >= THRESHOLD - 1e-9]
        own, block = cells // self.blocks, cells % self.blocks
        # The distinct terms of the passages that are left, for each of their blocks.
        asked = np.unique(own)
        stay = np.isin(passage, asked)
        pairs = np.unique(passage[stay] * len(self.terms) + term[stay])
        offsets = np.searchsorted(pairs // max(len(self.terms), 1), np.append(asked, asked[-1:] + 1))
        at, ends = gather(offsets, np.searchsorted(asked, own))
        count = np.diff(ends)
        first = pairs[at] % max(len(self.terms), 1) * self.parts + np.repeat(block, count) * BLOCK
        low = np.searchsorted(self.keys, first)
        high = np.searchsorted(self.keys, first + np.minimum(BLOCK, self.parts - np.repeat(block, count) * BLOCK))
        at = np.arange(int((high - low).sum())) + np.repeat(low - np.cumsum(high - low) + (high - low), high - low)
        slot = np.repeat(np.repeat(own, count), high - low) * self.parts + self.keys[at] % self.parts
        slots, place = np.unique(slot, return_inverse=True)
        slots = slots[np.bincount(place, self.weights[at], len(slots)) >= THRESHOLD]
        return slots // self.parts, slots % self.parts

    def contained(self, item: int, near: np.ndarray) -> tuple[float, float]:
        """Shares of an item's question and answer that a run of words holds."""
        own = _runs(near)
        return tuple(float(np.isin(x, own).mean()) for x in self.overlap[item])

    def find(self, texts: pa.Array) -> list[list[tuple[int, float, float]]]:
        """Per text: the items that it holds, with both shares."""
        out: list[list[tuple[int, float, float]]] = [[] for _ in range(len(texts))]
        found = words(texts, NON_WORDS)
        if not len(self.terms) or not len(found.hashes):
            return out
        # Half-passages: passage p of a text covers its half-passages p and p + 1.
        halves = np.maximum(-(-np.diff(found.offsets) // PART), 1)
        first = np.concatenate(([0], np.cumsum(halves)))
        at = np.minimum(np.searchsorted(self.terms, found.hashes), len(self.terms) - 1)
        known = np.flatnonzero(self.terms[at] == found.hashes)
        text = found.text_of()[known]
        half = first[text] + (known - found.offsets[text]) // PART
        before = half > first[text]
        passage, part = self.search(np.concatenate((at[known], at[known][before])), np.concatenate((half, half[before] - 1)))
        text = np.searchsorted(first, passage, "right") - 1
        best: dict[tuple[int, int], tuple[float, float]] = {}
        for t, p, i in zip(text.tolist(), passage.tolist(), self.item[part].tolist(), strict=True):
            if min(best.get((t, i), (0, 0))) >= 1:
                continue
            low = found.offsets[t] + (p - first[t]) * PART
            near = found.hashes[max(low - self.sizes[i], found.offsets[t]) : min(low + PASSAGE + self.sizes[i], found.offsets[t + 1])]
            best[t, i] = max(best.get((t, i), (0, 0)), self.contained(i, near), key=min)
        for (t, i), shares in sorted(best.items()):
            if min(shares) >= OVERLAP:
                out[t].append((i, *shares))
        return out


def _runs(run: np.ndarray) -> np.ndarray:
    from ledgerwerk.llm.flat import Words

    return shingles(Words(np.array([0, len(run)]), run, run, run), 3)[0]


def found_items(text: Column, index) -> Column:
    """Items of a broadcast index that each text holds."""

    @F.arrow_udf(FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("item", pa.int32()), ("question", pa.float64()), ("answer", pa.float64())]))
        for batch in batches:
            rows = [row for part in slices(batch) for row in index.value.find(part)]
            yield pa.array([[dict(zip(("item", "question", "answer"), x, strict=True)) for x in row] for row in rows], kind)

    return find(text)


def _term_counts(benchmark: DataFrame) -> DataFrame:
    """Per term, the parts of items that hold it and its occurrences. Every part also counts
    once for the NULL term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(0)):
                parts = [x for _, x in _cut(texts)[1]]
                held = np.concatenate([np.unique(x) for x in parts] or [np.zeros(0, np.uint64)])
                term, times = np.unique(held, return_counts=True)
                yield pa.record_batch([pa.array(term.view(np.int64)), pa.array(times), pa.array([0] * len(term), pa.int64())], ["term", "parts", "size"])
                yield pa.record_batch([pa.array([None], pa.int64()), pa.array([len(parts)]), pa.array([sum(map(len, parts))])], ["term", "parts", "size"])

    return benchmark.select("text").mapInArrow(count, "term long, parts long, size long").groupBy("term").agg(F.sum("parts").alias("parts"), F.sum("size").alias("size"))


def indexes(benchmark: DataFrame) -> Iterator[tuple[list[int | None], ItemIndex]]:
    """Item ids and index of each share of the items; shares hold about INDEX_WORDS. All
    weigh terms by the whole benchmark, so what is found doesn't depend on the shares."""
    spark = benchmark.sparkSession
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shares = math.ceil(size / 4 / INDEX_WORDS) or 1
    folder = f"{new_run_folder(spark, 'contamination')}/terms"
    _term_counts(benchmark).write.parquet(folder)
    counts = spark.read.schema("term long, parts long, size long").parquet(folder)
    total = counts.where(F.col("term").isNull()).first() or (None, 0, 0)
    for share in range(shares):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shares)) == share).select("item_id", "text").collect()
        index = ItemIndex([r["text"] for r in rows])
        own = spark.createDataFrame(pa.table({"term": index.terms.view(np.int64)}))
        held = counts.join(own, "term").toArrow()
        frequency = np.zeros(len(index.terms))
        frequency[np.searchsorted(index.terms, held["term"].to_numpy().view(np.uint64))] = held["parts"].to_numpy()
        yield [r["item_id"] for r in rows], index.weigh(frequency, total[1], max(total[2] / max(total[1], 1), 1))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and item that it holds: ``doc_id``, ``item_id``, and the
    shares of question and answer found."""
    spark, out = docs.sparkSession, None
    for ids, index in indexes(benchmark):
        found = docs.select("doc_id", F.explode(found_items(F.col("text"), spark.sparkContext.broadcast(index))).alias("hit"))
        names = F.array(*map(F.lit, ids)) if ids else F.array(F.lit(None)).cast("array<long>")
        part = found.select(
            "doc_id", F.get(names, F.col("hit.item")).cast("long").alias("item_id"),
            F.col("hit.question").alias("question_share"), F.col("hit.answer").alias("answer_share"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def without_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no item, with all their columns."""
    spark = docs.sparkSession
    for _, index in indexes(benchmark):
        docs = docs.where(F.size(found_items(docs["text"], spark.sparkContext.broadcast(index))) == 0)
    return docs
