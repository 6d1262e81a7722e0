"""Toxicity by two class-conditional Kneser-Ney models of how words are written.

One model learns from toxic documents, one from ordinary ones. Each predicts the bytes of
a word from up to four before them. Counts are discounted and back off to shorter runs,
which count by the number of different bytes before them; the shortest runs share these
continuation counts of both classes, so an expression that is
rare, or common in one language only, isn't taken for a sign of a class, while unseen
forms of a known word still are. The difference of the log-likelihoods, divided by the
number of words, becomes a probability by a logistic curve fitted on documents that the
counts haven't seen.

Words are runs of letters, A-Z in lower case. NULL, empty and wordless texts differ in
nothing and get the curve's value at 0. Rows are scored on their own. Labels are joined
by id; documents with an id of NULL have none. Without labels of both classes, every text
scores 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwerk.llm.flat import NON_LETTERS, slices, text_bytes, words

#: Labelled documents of each class that the models learn from, at most.
SAMPLE = 3000
#: The share of toxic documents for which a score of 0.5 is an even chance.
TOXIC = 0.2
#: Taken off each class's count of a run and left to shorter ones.
DISCOUNT = 0.5
#: Bytes of the longest runs that are counted, and of those that both classes share.
LONGEST, SHARED = 5, 2


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, other: float = 0.0) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), other)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], other)


class Spelling:
    """The distinct words of some texts as runs of bytes: for each byte, with a space
    before and after each word, the run up to it packed in one integer."""

    def __init__(self, texts: pa.Array):
        found = words(texts, NON_LETTERS)
        data, _ = text_bytes(texts)
        _, first, self.word = np.unique(found.hashes, return_index=True, return_inverse=True)
        self.text, self.counts = found.text_of(), np.diff(found.offsets)
        size = (found.ends - found.starts)[first]
        ends = np.cumsum(size + 2)
        self.owner = np.repeat(np.arange(len(first)), size + 2)
        self.place = np.arange(len(self.owner)) - np.repeat(ends - size - 2, size + 2)
        letters = np.full(len(self.owner), 32, np.uint64)
        inside = (self.place > 0) & (self.place <= np.repeat(size, size + 2))
        at = np.repeat(found.starts[first], size) + self.place[inside] - 1
        letters[inside] = _LOWERED[data[at]]
        self.packed = np.zeros(len(letters), np.uint64)
        for back in range(min(LONGEST, len(letters))):
            self.packed[back:] |= letters[: len(letters) - back] << np.uint64(8 * back)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions with ``length`` bytes of their word up to them, and those bytes."""
        at = np.flatnonzero(self.place >= length - 1)
        return at, self.packed[at] & np.uint64((1 << 8 * length) - 1)


_LOWERED = np.arange(256, dtype=np.uint64)
_LOWERED[65:91] += np.uint64(32)
_BYTE = np.uint64(8)


class ToxicityModel:
    def __init__(self, texts: list[str], toxic: np.ndarray):
        toxic = np.asarray(toxic, bool)
        self.slope, self.shift = 0.0, -np.inf
        #: By length: runs and their log ratio, contexts and the log ratio of backing off.
        self.tables: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        if not toxic.any() or toxic.all():
            return
        for_curve = np.zeros(len(toxic), bool)
        for label in (False, True):
            for_curve[np.flatnonzero(toxic == label)[::4]] = True
        texts = pa.array(texts, pa.large_string())
        self._count(texts.filter(pa.array(~for_curve)), toxic[~for_curve])
        self._fit_curve(np.concatenate([self.ratios(x) for x in slices(texts.filter(pa.array(for_curve)))]), toxic[for_curve])

    def _count(self, texts: pa.Array, toxic: np.ndarray) -> None:
        spelling = Spelling(next(slices(texts, 1 << 62)))
        times = [np.bincount(spelling.word, toxic[spelling.text] == label, spelling.owner[-1] + 1 if len(spelling.owner) else 0) for label in (True, False)]
        # Shared: how many different bytes come before a run, given its start.
        _, longer = spelling.runs(SHARED + 1)
        before = np.unique(longer) & np.uint64((1 << 8 * SHARED) - 1)
        lower, kinds = np.unique(before, return_counts=True)
        _, context = np.unique(lower >> _BYTE, return_inverse=True)
        rates = [kinds / np.bincount(context, kinds)[context]] * 2
        for length in range(SHARED + 1, LONGEST + 1):
            at, run = spelling.runs(length)
            run, place = np.unique(run, return_inverse=True)
            contexts, context = np.unique(run >> _BYTE, return_inverse=True)
            under = np.searchsorted(lower, run & np.uint64((1 << 8 * (length - 1)) - 1))
            own, rests = [], []
            met = self._kinds(spelling, length, run, times)
            for count, kinds, rate in zip(times, met, rates, strict=True):
                count = np.bincount(place, count[spelling.owner[at]], len(run))
                count = count if kinds is None else np.where(run >> np.uint64(8 * (length - 1)) == 32, count, kinds)
                begun = np.maximum(np.bincount(context, count), 1)
                kept = np.maximum(count - DISCOUNT, 0) / begun[context]
                rest = np.maximum(1 - np.bincount(context, kept), 1e-6)
                own.append(kept + rest[context] * rate[under])
                rests.append(rest)
            told = np.log(own[0] / own[1])
            backed = np.log(rests[0] / rests[1])
            self.tables.append((run, told, contexts[backed != 0], backed[backed != 0]))
            lower, rates = run, own

    @staticmethod
    def _kinds(spelling: Spelling, length: int, run: np.ndarray, times: list[np.ndarray]) -> list[np.ndarray | None]:
        """For each class, how many different bytes come before each run: what runs shorter
        than the longest count by, unless they begin a word and nothing comes before them."""
        if length == LONGEST:
            return [None] * len(times)
        at, longer = spelling.runs(length + 1)
        longer, place = np.unique(longer, return_inverse=True)
        under = np.searchsorted(run, longer & np.uint64((1 << 8 * length) - 1))
        return [np.bincount(under, np.bincount(place, count[spelling.owner[at]], len(longer)) > 0, len(run)) for count in times]

    def ratios(self, texts: pa.Array) -> np.ndarray:
        """Toxic over ordinary log-likelihood of each text of a slice, per word."""
        spelling = Spelling(texts)
        ratio = np.zeros(len(spelling.owner))
        for length, (runs, told, contexts, backed) in enumerate(self.tables, SHARED + 1):
            at, run = spelling.runs(length)
            known = _look_up(runs, told, run, np.nan)
            new = np.flatnonzero(np.isnan(known))
            known[new] = ratio[at[new]] + _look_up(contexts, backed, run[new] >> _BYTE)
            ratio[at] = known
        by_word = np.bincount(spelling.owner, ratio)
        return np.bincount(spelling.text, by_word[spelling.word], len(texts)) / np.maximum(spelling.counts, 1)

    def _fit_curve(self, ratio: np.ndarray, toxic: np.ndarray) -> None:
        """Logistic regression on one input, by Newton's steps with a slight ridge. Classes
        weigh as if TOXIC of all documents were toxic, whatever the sample holds."""
        scale = max(ratio.std(), 1e-9)
        weight = np.where(toxic, TOXIC / toxic.mean(), (1 - TOXIC) / (1 - toxic.mean()))
        x, at = np.stack((ratio / scale, np.ones(len(ratio)))), np.zeros(2)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(at @ x, -30, 30)))
            at += np.linalg.solve((x * (weight * p * (1 - p))) @ x.T + 1e-2 * np.eye(2), x @ (weight * (toxic - p)) - 1e-2 * at)
        self.slope, self.shift = at[0] / scale, at[1]

    def scores(self, texts: pa.Array) -> np.ndarray:
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-(self.slope * self.ratios(texts) + self.shift)))


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are for testing only; a NULL id is never one."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn from up to ``sample`` labelled documents of each class, those whose ids hash
    lowest, none of them held out."""
    known = labels.where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    picked = known.where("toxic = 1").orderBy(*order).limit(sample).union(known.where("toxic = 0").orderBy(*order).limit(sample))
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic", "doc_id").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return ToxicityModel([x or "" for x in rows["text"].to_pylist()], np.array(rows["toxic"].to_pylist(), np.int64))


def toxicity(text: Column, model) -> Column:
    """The score of each text under a broadcast model: 0 to 1, higher for toxic ones."""

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(np.concatenate([np.zeros(0), *map(model.value.scores, slices(batch))]))

    return scored(text)


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and decision of every document."""
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, labels))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that aren't toxic, with all their columns."""
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, labels))
    return docs.where(toxicity(docs["text"], model) < 0.5)
