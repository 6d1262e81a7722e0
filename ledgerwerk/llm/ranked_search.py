"""The documents that answer each query text best, by a weighted count of shared terms.

A term is a run of characters outside ASCII or of ASCII letters and digits, A-Z
lower-cased. With N documents that hold a term, L terms in all of them, n in one, df
documents holding a term and tf its occurrences in the document, whole numbers throughout:

    weight = floor(1000 * ln((2N + 2) / (2df + 1)))
    length = 25 + 75 * n * N div L
    score  = sum over the query's terms, repeats included, of
             weight * (10**9 * tf div (1000 * tf + 8 * length))

Each task turns its documents into inverted lists, segment by segment, and answers every
query from them. A query's short lists are summed into accumulators term by term. These
then act as one bounded list beside the long ones, and documents are visited in ascending
order: blocks, and single documents, that can't reach the best scores so far are skipped
without reading the long lists.

NULL texts hold no term: such documents are never found and such queries find nothing.
Repeated queries are each answered, repeated documents each ranked. Equal scores go by
ascending ``doc_id``, NULL ids last.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwerk.llm.flat import NON_WORDS, gather, slices, words
from ledgerwerk.plans.scratch import new_run_folder

#: Documents in a segment of the index, and in a block that is skipped as a whole.
SEGMENT, BLOCK = 32_768, 1024
#: Lists that hold at most this share of a segment's documents are summed beforehand.
SHORT = 1 / 16
#: Bytes of queries that are answered together. More queries are answered share by share,
#: so what tasks hold stays bounded.
QUERY_BYTES = 8_000_000
POSTINGS = "struct<size: long, terms: array<int>, times: array<int>>"


class Queries:
    """Query texts as term numbers with their repeats."""

    def __init__(self, texts: list[str | None]):
        found = words(next(slices(pa.array(texts or [None], pa.string()), 1 << 62)), NON_WORDS)
        self.terms, number = np.unique(found.hashes, return_inverse=True)
        bounds = zip(found.offsets[:-1], found.offsets[1:], strict=True)
        self.queries = [np.unique(number[a:b], return_counts=True) for a, b in bounds]
        self.weights = np.zeros(len(self.terms), np.int64)

    def weigh(self, documents: int, holding: dict[int, int]) -> None:
        """Set the terms' weights from the number of documents that hold each."""
        for term in range(len(self.terms)):
            self.weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(term, 0) + 1)))

    def postings(self, texts: pa.Array) -> pa.Array:
        """Per text: its terms with repeats, and the query terms in it with their counts."""
        found = words(texts, NON_WORDS)
        at = np.minimum(np.searchsorted(self.terms, found.hashes), max(len(self.terms) - 1, 0))
        known = np.flatnonzero(self.terms[at] == found.hashes) if len(self.terms) else at[:0]
        width = max(len(self.terms), 1)
        key, times = np.unique(found.text_of()[known] * width + at[known], return_counts=True)
        offsets = pa.array(np.searchsorted(key // width, np.arange(len(texts) + 1)), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (key % width, times)]
        return pa.StructArray.from_arrays([pa.array(np.diff(found.offsets), pa.int64()), *lists], ["size", "terms", "times"])


class Segment:
    """Inverted lists of some documents: per term, ascending documents and what each adds
    to a score."""

    def __init__(self, queries: Queries, length: np.ndarray, offsets: np.ndarray, terms: np.ndarray, times: np.ndarray):
        self.size = len(length)
        doc = np.repeat(np.arange(self.size), np.diff(offsets))
        order = np.argsort(terms, kind="stable")
        term, self.docs, times = terms[order], doc[order], times[order].astype(np.int64)
        self.gain = queries.weights[term] * (10**9 * times // (1000 * times + 8 * length[self.docs]))
        self.offsets = np.searchsorted(term, np.arange(len(queries.terms) + 1))
        # The highest gain of each block of documents, for long lists only.
        self.blocks = -(-self.size // BLOCK)
        self.best = {}
        for t in np.flatnonzero(np.diff(self.offsets) > self.size * SHORT).tolist():
            low, high = self.offsets[t], self.offsets[t + 1]
            self.best[t] = np.zeros(self.blocks, np.int64)
            np.maximum.at(self.best[t], self.docs[low:high] // BLOCK, self.gain[low:high])

    def search(self, terms: np.ndarray, repeats: np.ndarray, limit: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the ``limit`` best from a score of ``floor`` on."""
        long = np.array([t in self.best for t in terms.tolist()], bool)
        at, ends = gather(self.offsets, terms[~long])
        summed = np.zeros(self.size, np.int64)
        np.add.at(summed, self.docs[at], self.gain[at] * np.repeat(repeats[~long], np.diff(ends)))
        # What is summed is a lower bound of the score, so its best raise the floor at once.
        if self.size > limit:
            floor = max(floor, int(np.partition(summed, -limit)[-limit]))
        lists = [(self.offsets[t], self.offsets[t + 1], k, self.best[t] * k) for t, k in zip(terms[long].tolist(), repeats[long].tolist(), strict=True)]
        lists.sort(key=lambda x: -int(x[3].max()))
        # Per block, what this and all later long lists can still add.
        left = np.cumsum([b for *_, b in lists][::-1], axis=0)[::-1] if lists else np.zeros((1, self.blocks), np.int64)
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for block in range(self.blocks):
            start = block * BLOCK
            own = summed[start : start + BLOCK]
            stay = np.flatnonzero(own + left[0, block] >= floor)
            score = own[stay]
            for i, (low, high, k, best) in enumerate(lists):
                if not len(stay):
                    break
                if best[block]:
                    run = self.docs[low:high]
                    place = np.minimum(np.searchsorted(run, stay + start), len(run) - 1)
                    score = score + np.where(run[place] == stay + start, self.gain[low:high][place] * k, 0)
                able = score + (left[i + 1, block] if i + 1 < len(lists) else 0) >= floor
                stay, score = stay[able], score[able]
            if len(stay):
                docs, scores = np.concatenate((docs, stay + start)), np.concatenate((scores, score))
                if len(docs) > limit:
                    first = np.lexsort((docs, -scores))[:limit]
                    docs, scores = docs[first], scores[first]
                    floor = max(floor, int(scores[-1]))
        return docs, scores


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The documents in runs of about SEGMENT, each in ascending order of ids."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= SEGMENT:
            yield pa.Table.from_batches(held).sort_by("doc_id").combine_chunks()
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held).sort_by("doc_id").combine_chunks()


def _column(table: pa.Table, name: str) -> pa.Array:
    column = table[name]
    return column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)


def _best(batches: Iterator[pa.RecordBatch], queries: Queries, limit: int) -> Iterator[pa.RecordBatch]:
    """Each query's best documents among those of one task."""
    best: list[list[tuple[int, bool, int]]] = [[] for _ in queries.queries]
    for table in _segments(batches):
        ids = _column(table, "doc_id").to_pylist()
        terms, times = _column(table, "terms"), _column(table, "times")
        segment = Segment(
            queries, _column(table, "length").to_numpy(), terms.offsets.to_numpy() - terms.offsets[0].as_py(),
            terms.flatten().to_numpy(), times.flatten().to_numpy(),
        )
        for own, (asked, repeats) in zip(best, queries.queries, strict=True):
            if not len(asked):
                continue
            docs, scores = segment.search(asked, repeats, limit, -own[-1][0] if len(own) == limit else 1)
            own += [(-s, ids[d] is None, ids[d] or 0) for d, s in zip(docs.tolist(), scores.tolist(), strict=True)]
            own.sort()
            del own[limit:]
    rows = [(q, None if missing else doc, -score) for q, own in enumerate(best) for score, missing, doc in own]
    columns = list(zip(*rows, strict=True)) or [[], [], []]
    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["query", "doc_id", "score"])


def _shares(items: DataFrame) -> Iterator[list]:
    """The queries in shares of about QUERY_BYTES."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shares = math.ceil(size / QUERY_BYTES) or 1
    for share in range(shares):
        yield items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shares)) == share).select("item_id", "text").collect()


def _answers(docs: DataFrame, rows: list, limit: int) -> DataFrame:
    """The best documents of one share of the queries: ``item_id, rank, doc_id, score``."""
    spark = docs.sparkSession
    queries = Queries([r["text"] for r in rows])
    held = spark.sparkContext.broadcast(queries)

    @F.arrow_udf(POSTINGS)
    def postings(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.concat_arrays([held.value.postings(part) for part in slices(batch)])

    folder = f"{new_run_folder(spark, 'ranked-search')}/postings"
    docs.select(F.col("doc_id").cast("long"), postings("text").alias("p")).select("doc_id", "p.*").write.parquet(folder)
    stored = spark.read.parquet(folder)
    documents, total = stored.agg(F.count_if(F.col("size") > 0), F.sum("size")).first()
    # One row for each term of the queries in this share.
    holding = dict(stored.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    queries.weigh(documents, holding)
    weighed = spark.sparkContext.broadcast(queries)
    share = F.expr(f"(75 * cast(size as decimal(20, 0)) * {documents}BD) div {max(total or 0, 1)}BD")
    asked = stored.where(F.size("terms") > 0).select("doc_id", (25 + share).cast("long").alias("length"), "terms", "times")
    best = asked.mapInArrow(lambda batches: _best(batches, weighed.value, limit), "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = best.select("query", F.row_number().over(order).alias("rank"), "doc_id", "score").where(F.col("rank") <= limit)
    ids = F.array(*[F.lit(r["item_id"]) for r in rows]) if rows else F.array(F.lit(None))
    return ranked.select(F.get(ids, F.col("query").cast("int")).cast("long").alias("item_id"), "rank", "doc_id", "score")


def ranked_documents(docs: DataFrame, items: DataFrame, limit: int = 10) -> DataFrame:
    """Each item's ``limit`` best documents with a score above 0: ``item_id``, ``rank``
    from 1, ``doc_id`` and ``score``."""
    out = None
    for rows in _shares(items):
        part = _answers(docs, rows, limit)
        out = part if out is None else out.unionByName(part)
    return out
