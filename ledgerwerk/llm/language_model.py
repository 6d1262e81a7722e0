"""Log-likelihood of whole documents under a gated recurrent network.

Word counts come from all training documents. The most frequent words are the network's
vocabulary, which grows with the corpus; all others share one class, within which the count decides. The weights learn
from all training texts, by truncated backpropagation: in each round, tasks learn from
their share of the texts, and their weights are averaged by the tokens they have read,
added up in a tree.
Scores cover every word and the end of every text, and the state is carried through it.

Beside the score stands the base: the same text under add-one smoothed counts alone. In
both, all words never seen in training share one place. Counts of frequent words and of
the end are shipped to the tasks; those of the others are joined.

Words are runs without white space, A-Z in lower case. NULL texts count as empty and have
one token, their end. A NULL id belongs to training. Rows are scored on their own, so
repeated ids stay repeated. Without training documents every probability is that of one
unseen word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwerk.llm.flat import slices, words
from ledgerwerk.llm.gated_network import Network, new_weights
from ledgerwerk.plans.scratch import new_run_folder

#: Fewest and most words of the network; between them, their number grows with the square
#: root of the corpus. Words whose counts are shipped.
FEWEST, MOST, SHIPPED = 1024, 16_384, 200_000
#: Rounds between which weights are averaged; each text is learnt from in one of them.
RATE, ROUNDS = 0.03, 4
#: Sums of weights that one task, or at last the driver, adds up.
_ADDED = 16
#: The token after the last word of a text.
END = np.uint64(0)


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(7)) == 2, F.lit(False))


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an END after each text, and the offsets of each text's."""
    found = words(texts)
    offsets = found.offsets + np.arange(len(found.offsets))
    out = np.full(offsets[-1], END)
    inner = np.ones(len(out), bool)
    inner[offsets[1:] - 1] = False
    out[inner] = found.hashes
    return out, offsets


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (hash) and ``times`` over all texts, counted by batch before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0), 16 << 20):
                word, times = np.unique(tokens(part)[0], return_counts=True)
                yield pa.record_batch([pa.array(word.view(np.int64)), pa.array(times)], ["word", "times"])

    return docs.select("text").mapInArrow(count, "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))


class LanguageModel:
    """Counts of frequent words and the network over the first of them."""

    def __init__(self, word: np.ndarray, times: np.ndarray, total: int, types: int):
        front = np.flatnonzero(word == END)
        order = np.concatenate((front, np.flatnonzero(word != END)))  # the END comes first
        word, times = (word[order], times[order]) if len(front) else (np.append(END, word), np.append(0, times))
        sort = np.argsort(word)
        own = times[: min(max(FEWEST, math.isqrt(total) // 4), MOST)]
        self.other = len(own)
        self.words, self.times, self.ids = word[sort], times[sort], np.minimum(sort, self.other)
        self.total, self.types = total, types
        self.rare, self.rare_types = total - int(own.sum()), types - int((own > 0).sum())
        self.weights = new_weights(np.append(own, self.rare))
        self.squares = Network(self.weights, 0).squares

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which words are shipped, their counts, and all words' ids in the network."""
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[at] == hashes
        return known, np.where(known, self.times[at], 0), np.where(known, self.ids[at], self.other)

    def learn(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What one task learns from its texts: the sum over tokens of weights and squares."""
        network, read = Network(dict(self.weights), 0), 0
        network.squares = {k: v.copy() for k, v in self.squares.items()}
        for batch in batches:
            for part in slices(batch.column(0)):
                hashes, offsets = tokens(part)
                network.run(self.find(hashes)[2], offsets, RATE)
                read += len(hashes)
        if read:
            flat = np.concatenate([x.ravel() for x in (*network.w.values(), *network.squares.values())])
            yield _sum_row(flat.astype(np.float64) * read, read)

    def take(self, sums: pa.RecordBatch) -> None:
        """Go on from the average of what the tasks learnt."""
        mean, at = np.frombuffer(sums["flat"][0].as_buffer(), np.float64) / sums["read"][0].as_py(), 0
        for held in (self.weights, self.squares):
            for k, v in held.items():
                held[k] = mean[at : at + v.size].reshape(v.shape).astype(np.float32)
                at += v.size

    def score(self, texts: pa.Array) -> pa.Array:
        """Per text, what is known before the counts of words not shipped are joined."""
        hashes, offsets = tokens(texts)
        known, times, ids = self.find(hashes)
        own = np.log10(times + 1.0)
        network = Network(self.weights, 0).run(ids, offsets) / np.log(10)
        rare = ids == self.other
        network[rare] += own[rare] - np.log10(self.rare + self.rare_types + 1)
        sums = lambda x: np.add.reduceat(x, offsets[:-1])
        joined = np.flatnonzero(~known)
        columns = {
            "n_tokens": pa.array(np.diff(offsets)),
            "n_known": pa.array(sums((times > 0).astype(np.int64))),
            "base": pa.array(sums(own - np.log10(self.total + self.types + 1))),
            "score": pa.array(sums(network)),
            "others": pa.ListArray.from_arrays(pa.array(np.searchsorted(joined, offsets).astype(np.int32)), pa.array(hashes[joined].view(np.int64))),
        }
        return pa.StructArray.from_arrays([*columns.values()], [*columns])


def _sum_row(flat: np.ndarray, read: int) -> pa.RecordBatch:
    return pa.record_batch([pa.array([flat.tobytes()], pa.binary()), pa.array([read], pa.int64())], ["flat", "read"])


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, read = None, 0
    for batch in batches:
        for flat, own in zip(batch.column("flat"), batch.column("read").to_pylist(), strict=True):
            values = np.frombuffer(flat.as_buffer(), np.float64)
            total, read = values if total is None else total + values, read + own
    if read:
        yield _sum_row(total, read)


def fit(docs: DataFrame, counts: DataFrame) -> LanguageModel:
    """The model of a corpus. The driver gets SHIPPED counts and, each round, a few sums of
    weights."""
    total, types = counts.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    head = counts.orderBy(F.col("word") != int(END), F.desc("times"), "word").limit(SHIPPED).toArrow().sort_by([("times", "descending"), ("word", "ascending")])
    model = LanguageModel(head["word"].to_numpy().view(np.uint64), head["times"].to_numpy(), total, types)
    spark = docs.sparkSession
    for part in range(ROUNDS):
        texts = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(ROUNDS)) == part).select("text")
        shared = spark.sparkContext.broadcast(model)
        learnt = texts.mapInArrow(lambda batches, shared=shared: shared.value.learn(batches), "flat binary, read long")
        tasks = texts.rdd.getNumPartitions()
        while tasks > _ADDED:
            tasks = math.ceil(tasks / _ADDED)
            learnt = learnt.repartition(tasks).mapInArrow(_added, "flat binary, read long")
        sums = next(_added(learnt.toArrow().to_batches()), None)
        if sums is not None:
            model.take(sums)
    return model


def document_scores(docs: DataFrame) -> DataFrame:
    """Per document: tokens, known tokens, the base score and the model's, in log10."""
    spark = docs.sparkSession
    folder = new_run_folder(spark, "language-model")
    training = docs.where(~held_out(F.col("doc_id")))
    word_counts(training).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    model = fit(training, counts)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<n_tokens: long, n_known: long, base: double, score: double, others: array<long>>")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [shared.value.score(part) for part in slices(batch)]
            yield pa.concat_arrays(parts) if parts else shared.value.score(pa.array([""], pa.large_string()))[:0]

    docs.select("doc_id", F.monotonically_increasing_id().alias("row"), scored(F.col("text")).alias("s")).select("doc_id", "row", "s.*").write.parquet(f"{folder}/scored")
    rows = spark.read.parquet(f"{folder}/scored")
    others = rows.select("row", F.explode("others").alias("word")).join(counts, "word")
    more = others.groupBy("row").agg(F.count("*").alias("known"), F.sum(F.log10(F.col("times") + 1)).alias("log"))
    log = F.coalesce("log", F.lit(0.0))
    return rows.join(more, "row", "left").select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("base") + log).alias("base_score"),
        (F.col("score") + log).alias("score"),
    )
