"""Near duplicates by a chosen-path join on runs of five words.

Each document is its set of runs. A set samples a few of its own tokens by a shared random
hash and goes to the bucket of each, so similar sets tend to meet. A bucket with very many
members is split: they sample again, to deeper buckets. Independent runs repeat this until
the target recall at the deepest level. All members of a bucket are compared by sketches;
what stays large at the deepest level is compared block against block, over many tasks.

Sets whose sketches are alike, over any number of others, form a group. Within a group all
whole sets are compared, block against block again, so every link in it is found and
counted. Comparing takes time by the square of a group's size, but makes rows only by its
size times its blocks. Linked sets form classes.

Equal sets are one member from the start. NULL and wordless texts are equal to each
other; a text of fewer than five words is one run. Words are told apart by case and
punctuation. Sets are known by a 64-bit hash: two of n different sets share one with a
probability of about n * n / 2**65.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwerk.llm.components import components
from ledgerwerk.llm.flat import mix, shingles, slices, words
from ledgerwerk.llm.places import new_name, with_places, without
from ledgerwerk.plans.scratch import new_run_folder

WIDTH, SIMILARITY, RECALL = 5, 0.8, 0.995
#: Tokens that a set samples from a bucket, on average, and how often it does at most.
SAMPLED, DEPTHS = 2.0, 3
#: Members over which a bucket is split, and members and tokens of a block, on average.
LARGE, BLOCK, BLOCK_TOKENS = 4096, 1024, 1 << 20
#: Bits in which the sketches of two sets of the wanted similarity differ at most (one in
#: 10,000 such pairs differs in more).
SKETCH_BITS = 30
#: Tokens that are compared at once.
_COLUMNS = 4096
_TOKEN_BITS = np.uint64(44)
SET = "struct<key: long, size: int, sketch: long, sketch2: long, buckets: array<long>>"
MEMBER = ["key", "size", "sketch", "sketch2"]


def runs_for(recall: float, similarity: float = SIMILARITY) -> int:
    """Runs after which two sets of the similarity have met at the deepest level with the
    wanted probability. Of a larger set, at least ``similarity`` is shared."""
    met = 1.0
    for _ in range(DEPTHS):
        met = 1 - math.exp(-SAMPLED * similarity * met)
    return math.ceil(math.log(1 - recall) / math.log(1 - met))


def _distinct(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of words of each text, as 44-bit tokens, and their offsets."""
    tokens, offsets = shingles(words(texts), WIDTH)
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(offsets))
    both = np.sort((text << _TOKEN_BITS) | (tokens >> (np.uint64(64) - _TOKEN_BITS)))
    both = both[np.concatenate(([True], both[1:] != both[:-1]))] if len(both) else both
    bounds = np.searchsorted(both, np.arange(len(texts) + 1, dtype=np.uint64) << _TOKEN_BITS)
    return both & ((np.uint64(1) << _TOKEN_BITS) - np.uint64(1)), bounds


def _sketch(tokens: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two bits of each of 64 minimum hashes."""
    short = mix(tokens).astype(np.uint32)
    one, two = np.zeros(len(starts), np.uint64), np.zeros(len(starts), np.uint64)
    for k in range(64):
        factor = np.uint32(int(mix(np.array([k + 1], np.uint64))[0]) & 0xFFFFFFFF | 1)
        low = mix(np.minimum.reduceat((short ^ (factor >> np.uint32(7))) * factor, starts).astype(np.uint64))
        one |= (low & np.uint64(1)) << np.uint64(k)
        two |= (low >> np.uint64(1) & np.uint64(1)) << np.uint64(k)
    return one, two


def _sampled(tokens: np.ndarray, offsets: np.ndarray, owner: np.ndarray, path: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that sets (``owner``, none of them empty) go to from the ends of their
    paths: index of the set, and bucket."""
    count = np.diff(offsets)[owner]
    ends = np.cumsum(count)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(offsets[owner] - (ends - count), count)
    value = mix(tokens[at] ^ np.repeat(path, count))
    # A token is sampled with a probability of SAMPLED / size.
    limit = np.minimum(SAMPLED / count * 2.0**64, 2.0**64 - 2048).astype(np.uint64)
    chosen = np.flatnonzero(value <= np.repeat(limit, count))
    return np.repeat(owner, count)[chosen], mix(value[chosen])


def _listed(owner: np.ndarray, bucket: np.ndarray, size: int) -> pa.Array:
    order = np.argsort(owner, kind="stable")
    ends = np.searchsorted(owner[order], np.arange(size + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(bucket[order].view(np.int64)))


def describe(texts: pa.Array, runs: int) -> pa.Array:
    """Key, size, sketches and first buckets of each text's set."""
    tokens, offsets = _distinct(texts)
    filled = np.flatnonzero(np.diff(offsets))
    key, sketch, sketch2 = (np.zeros(len(texts), np.uint64) for _ in range(3))
    if len(filled):
        starts = offsets[filled]
        key[filled] = mix(np.add.reduceat(mix(tokens), starts) + np.diff(offsets)[filled].astype(np.uint64))
        sketch[filled], sketch2[filled] = _sketch(tokens, starts)
    found = [_sampled(tokens, offsets, filled, np.full(len(filled), mix(np.array([run + 1], np.uint64))[0])) for run in range(runs)]
    columns = {
        "key": pa.array(key.view(np.int64)),
        "size": pa.array(np.diff(offsets).astype(np.int32)),
        "sketch": pa.array(sketch.view(np.int64)),
        "sketch2": pa.array(sketch2.view(np.int64)),
        "buckets": _listed(*(np.concatenate(x) for x in zip(*found, strict=True)), len(texts)),
    }
    return pa.StructArray.from_arrays([*columns.values()], [*columns])


def word_sets(text: Column, runs: int) -> Column:
    @F.arrow_udf(SET)
    def described(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [describe(part, runs) for part in slices(batch)]
            yield pa.concat_arrays(parts) if parts else describe(pa.array([], pa.large_string()), runs)

    return described(text)


def deeper(text: Column, buckets: Column) -> Column:
    """The buckets that each text's set goes to from those given."""

    @F.arrow_udf("array<long>")
    def sampled(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch, paths in batches:
            parts, at = [pa.array([], pa.list_(pa.int64()))], 0
            for part in slices(batch):
                own = paths[at : at + len(part)]
                at += len(part)
                owner = np.repeat(np.arange(len(part)), own.value_lengths().to_numpy())
                parts.append(_listed(*_sampled(*_distinct(part), owner, own.flatten().to_numpy().view(np.uint64)), len(part)))
            yield pa.concat_arrays(parts)

    return sampled(text, buckets)


def tokens_of(text: Column) -> Column:
    """The set of each text, as 32-bit tokens."""

    @F.arrow_udf("array<int>")
    def listed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = []
            for part in slices(batch):
                tokens, offsets = _distinct(part)
                parts.append(pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(tokens.astype(np.uint32).view(np.int32))))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return listed(text)


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``meeting``, with all rows of a meeting in one table."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            meeting = batch.column("meeting").to_numpy()
            cut = int(np.searchsorted(meeting, meeting[-1]))
            if cut:
                yield pa.Table.from_batches([*rest, batch.slice(0, cut)])
                rest = []
            rest.append(batch.slice(cut))
    if rest:
        yield pa.Table.from_batches(rest)


def _joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member linked to each, after links between ``a`` and ``b``."""
    while True:
        apart = root[a] != root[b]
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]


def alike(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Compares all members of each meeting by size and sketches. Each member that is like
    others is linked to one member of theirs."""
    for rows in _whole(batches):
        meeting, key, size, one, two = (rows[c].to_numpy() for c in ("meeting", *MEMBER))
        place = np.arange(len(key))
        left, root = np.searchsorted(meeting, meeting, "right") - place, place.copy()
        step, at = 1, np.flatnonzero(left > 1)
        while len(at):
            to = at + step
            near = np.bitwise_count((one[at] ^ one[to]).view(np.uint64)) + np.bitwise_count((two[at] ^ two[to]).view(np.uint64)) <= SKETCH_BITS
            near &= np.minimum(size[at], size[to]) >= similarity * np.maximum(size[at], size[to])
            root = _joined(root, at[near], to[near])
            step += 1
            at = at[left[at] > step]
        moved = np.flatnonzero(root != place)
        yield pa.record_batch([pa.array(key[root[moved]]), pa.array(key[moved])], ["low", "high"])


def _linked(tokens: np.ndarray, size: np.ndarray, a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether each set of ``a`` is as similar as asked to each of ``b``."""
    owner = np.repeat(np.arange(len(size)), size)
    _, column, times = np.unique(tokens, return_inverse=True, return_counts=True)
    common = times > 1  # others are in one set only
    owner, column = owner[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared, count = np.zeros((len(a), len(b))), int(common.sum())
    for low in range(0, count, _COLUMNS):
        start, end = np.searchsorted(column, (low, low + _COLUMNS))
        held = np.zeros((len(size), min(_COLUMNS, count - low)), np.float32)
        held[owner[start:end], column[start:end] - low] = 1
        shared += held[a] @ held[b].T
    return shared >= similarity * (size[a][:, None] + size[b] - shared)


def count_links(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Compares whole sets: those of a block with each other (``side`` 0), or those of two
    blocks (1 and 2). Each set gets its links in the meeting and one set that it is linked
    to over any number of them, or itself."""
    for rows in _whole(batches):
        meeting, key, side = (rows[c].to_numpy() for c in ("meeting", "key", "side"))
        lists = pa.concat_arrays(rows["tokens"].chunks)
        tokens, size = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        ends = np.concatenate(([0], np.cumsum(size)))
        root, links = np.arange(len(key)), np.zeros(len(key), np.int64)
        bounds = np.append(np.flatnonzero(np.diff(meeting, prepend=meeting[0] - 1)), len(key))
        for low, high in zip(bounds[:-1], bounds[1:], strict=True):
            own = side[low:high]
            a, b = np.flatnonzero(own < 2), np.flatnonzero(own != 1)
            linked = _linked(tokens[ends[low] : ends[high]], size[low:high], a, b, similarity)
            linked &= a[:, None] != b
            links[low + a] = linked.sum(axis=1)
            links[low + b] = linked.sum(axis=0)
            x, y = np.nonzero(linked)
            root[low:high] = low + _joined(np.arange(high - low), a[x], b[y])
        yield pa.record_batch([pa.array(key[root]), pa.array(key), pa.array(links)], ["low", "high", "links"])


def _texts(placed: DataFrame, sets: DataFrame, keys: DataFrame) -> DataFrame:
    """``keys`` with a text of each: sets are made again from texts, not stored."""
    sources = sets.select("key", "place").join(keys.select("key"), "key", "left_semi").groupBy("key").agg(F.min("place").alias("place"))
    return placed.select("place", "text").join(sources, "place").drop("place").join(keys, "key")


def _meetings(rows: DataFrame, by: str, within: bool) -> DataFrame:
    """Rows dealt to meetings of two blocks each, so that all members of the same ``by``
    meet; ``blocks`` is how many it has. Members of one block meet apart if ``within``,
    else along with those of other blocks."""
    own = F.pmod(F.xxhash64("key", by), F.col("blocks"))
    dealt = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    if not within:
        dealt = dealt.where("blocks = 1 or own <> other")
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    meeting = F.xxhash64(by, F.least("own", "other"), F.greatest("own", "other"))
    return dealt.withColumns({"side": side, "meeting": meeting}).drop(by, "blocks", "own", "other")


def _candidates(placed: DataFrame, sets: DataFrame, similarity: float, folder: str) -> DataFrame:
    """Links, ``low`` and ``high``, that join all sets that met and whose sizes and sketches
    allow the similarity."""
    spark = placed.sparkSession
    sets.select(*MEMBER, "buckets").dropDuplicates(["key"]).write.parquet(f"{folder}/members")
    rows, met = spark.read.parquet(f"{folder}/members").select(*MEMBER, F.explode("buckets").alias("bucket")), []
    for depth in range(1, DEPTHS + 1):
        counts = rows.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1").checkpoint()
        large = counts.where(F.col("members") > LARGE).select("bucket")
        if depth == DEPTHS or large.isEmpty():
            met.append(rows.join(counts, "bucket"))
            break
        met.append(rows.join(counts.where(F.col("members") <= LARGE), "bucket"))
        split = rows.join(large, "bucket", "left_semi").groupBy(*MEMBER).agg(F.collect_list("bucket").alias("buckets"))
        further = _texts(placed, sets, split).select(*MEMBER, deeper(F.col("text"), F.col("buckets")).alias("buckets"))
        further.write.parquet(f"{folder}/depth={depth + 1}")
        rows = spark.read.parquet(f"{folder}/depth={depth + 1}").select(*MEMBER, F.explode("buckets").alias("bucket"))
    together = reduce(DataFrame.unionByName, met).withColumn("blocks", F.ceil(F.col("members") / BLOCK)).drop("members")
    dealt = _meetings(together, "bucket", within=False).select("meeting", *MEMBER)
    compare = partial(alike, similarity=similarity)
    return dealt.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(compare, "low long, high long").distinct()


def near_links(placed: DataFrame, sets: DataFrame, similarity: float, folder: str) -> DataFrame:
    """Per set and meeting of its group: ``high``, the set; ``links``, the different sets
    there that are at least as similar as asked; and ``low``, a set that it is linked to
    over any number of links, or itself."""
    groups = components(_candidates(placed, sets, similarity, folder).checkpoint()).withColumnRenamed("node", "key")
    sized = groups.join(placed.sparkSession.read.parquet(f"{folder}/members").select("key", "size"), "key")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("size") / BLOCK_TOKENS)).alias("blocks")
    members = groups.join(sized.groupBy("root").agg(blocks), "root")
    tokens = _texts(placed, sets, members).select("key", "root", "blocks", tokens_of(F.col("text")).alias("tokens"))
    dealt = _meetings(tokens, "root", within=True).select("meeting", "key", "side", "tokens")
    compare = partial(count_links, similarity=similarity)
    return dealt.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(compare, "low long, high long, links long")


def _classes(placed: DataFrame, folder: str, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """The classes of documents with a ``place``."""
    spark = placed.sparkSession
    described = placed.select("doc_id", "place", word_sets(F.col("text"), runs_for(recall, similarity)).alias("set"))
    described.select("doc_id", "place", "set.*").write.parquet(f"{folder}/sets")
    documents = spark.read.parquet(f"{folder}/sets")
    links = near_links(placed, documents, similarity, folder).checkpoint()
    degree = links.groupBy(F.col("high").alias("key")).agg(F.sum("links").alias("n_links"))
    joined = components(links.where("low <> high").select("low", "high")).withColumnRenamed("node", "key").join(degree, "key")
    rows = documents.select("doc_id", "place", "key").join(joined, "key", "left").select(
        "doc_id", "place", F.coalesce("root", "key").alias("class"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "place")
    kept = rows.groupBy("class").agg(F.min(order).alias("keep"), F.count("*").alias("class_size"))
    return rows.join(kept, "class").select("doc_id", "place", "keep", "class_size", "n_links")


def near_classes(docs: DataFrame, stored: bool = False, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Each document with its class: ``doc_id``, ``place``, ``keep`` (smallest id of the
    class, NULL last, and its place), ``class_size`` and ``n_links``, the number of
    different sets of words that it is linked to. ``stored`` is true for rows read from
    Parquet files with no join, union or explode since; others are written out."""
    folder = new_run_folder(docs.sparkSession, "near-join")
    return _classes(with_places(docs.select("doc_id", "text"), folder, stored), folder, similarity, recall)


def near_report(docs: DataFrame, stored: bool = False) -> DataFrame:
    """One row per document: the smallest id of its class of near duplicates, the class's
    documents, and its links to different texts."""
    return near_classes(docs, stored).select("doc_id", F.col("keep.doc_id").alias("class_id"), "class_size", "n_links")


def without_near_copies(docs: DataFrame, stored: bool = False) -> DataFrame:
    """The documents, with all their columns, less those of which a near copy stays."""
    folder, name = new_run_folder(docs.sparkSession, "near-join"), new_name(docs)
    rows = with_places(docs, folder, stored, name)
    classes = _classes(rows.select("doc_id", "text", F.col(name).alias("place")), folder)
    return without(rows, classes.where(F.col("place") != F.col("keep.place")).select(F.col("place").alias(name)), name)
