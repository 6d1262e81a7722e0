"""Exact deduplication by a stream whose keyed state stays on disk.

Documents arrive as digests with an identifier and a locator of their content. The
stream keeps, for each digest, the largest identifier, its locator and the number of
texts. The state has no expiry and lies in RocksDB, so it may outgrow memory. A call can
go on from the state of earlier ones, so that documents that arrive later are compared
with all before them. Equal digests are only a hit: the whole texts of such groups are
then compared, and a group that holds different texts is split by text.

NULL texts count as empty. Of equal texts, the row with the largest id stays (NULL is
the smallest); among rows that share id and text, exactly one stays.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwerk.llm.places import PLACE, new_name, with_places, without
from ledgerwerk.plans.scratch import new_run_folder

#: State on disk; without preallocated files, as each of many partitions has its own.
STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
ARRIVALS = f"doc_id long, digest string, place {PLACE}, delivery string"


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def keep_newest(arrivals: DataFrame) -> DataFrame:
    """Keyed state over a stream of arrivals: per digest, what stays and the count."""
    return arrivals.groupBy("digest").agg(F.max(F.struct("doc_id", "place")).alias("keep"), F.count("*").alias("group_size"))


def run_stream(spark: SparkSession, arrivals: str, folder: str, files_per_batch: int) -> DataFrame:
    """Feed all waiting arrival files through the state; the latest row per digest.
    Each batch writes the digests that it changed to a folder of its own, which a
    repeated batch replaces."""

    def store(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{folder}/groups/batch={batch}")

    before = {key: spark.conf.get(key, None) for key in STATE}
    for key, value in STATE.items():
        spark.conf.set(key, value)
    try:
        stream = spark.readStream.schema(ARRIVALS).option("maxFilesPerTrigger", files_per_batch).parquet(arrivals)
        query = (
            keep_newest(stream).writeStream.outputMode("update").foreachBatch(store)
            .option("checkpointLocation", f"{folder}/state").trigger(availableNow=True).start()
        )
        query.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    changes = spark.read.schema(f"digest string, keep struct<doc_id: long, place: {PLACE}>, group_size long, batch int").parquet(f"{folder}/groups")
    latest = F.max_by(F.struct("keep", "group_size"), "batch").alias("latest")
    return changes.groupBy("digest").agg(latest).select("digest", "latest.*")


def _groups(
    placed: DataFrame, folder: str, digest: Callable[[Column], Column] = sha256, files_per_batch: int = 1000, earlier: DataFrame | None = None
) -> DataFrame:
    """Adds ``placed`` (``doc_id``, ``text``, ``place``) to the state in the folder, and
    tells the group of each. ``earlier`` holds the documents that the state knows, these
    included, if there are others."""
    spark, delivery, texts = placed.sparkSession, uuid.uuid4().hex, placed if earlier is None else earlier
    arrivals, results = f"{folder}/arrivals", f"{folder}/results/{delivery}"
    sums = placed.select("doc_id", digest(F.coalesce("text", F.lit(""))).alias("digest"), "place", F.lit(delivery).alias("delivery"))
    sums.write.mode("append").parquet(arrivals)
    groups = run_stream(spark, arrivals, folder, files_per_batch)
    known = spark.read.schema(ARRIVALS).parquet(arrivals)
    known.where(F.col("delivery") == delivery).drop("delivery").join(groups, "digest").write.parquet(f"{results}/found")
    found = spark.read.parquet(f"{results}/found")
    # Hits: compare whole texts.
    again = found.where("group_size > 1").select("place", "digest")
    if earlier is not None:
        again = known.select("place", "digest").join(again.select("digest"), "digest", "left_semi")
    hits = texts.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "place").join(again, "place")
    mixed = hits.groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high")).where("low <> high").select("digest")
    mixed.write.parquet(f"{results}/mixed")
    mixed = spark.read.parquet(f"{results}/mixed")
    if mixed.isEmpty():
        return found
    split = hits.join(mixed, "digest", "left_semi")
    equal = split.groupBy("digest", "text").agg(F.max(F.struct("doc_id", "place")).alias("keep"), F.count("*").alias("group_size"))
    parted = split.join(equal, ["digest", "text"]).select("digest", "doc_id", "place", "keep", "group_size")
    return found.join(mixed, "digest", "left_anti").unionByName(parted.join(found.select("place"), "place", "left_semi"))


def exact_groups(docs: DataFrame, digest: Callable[[Column], Column] = sha256, files_per_batch: int = 1000, stored: bool = False) -> DataFrame:
    """Each document with the group of its text: ``doc_id``, ``place``, ``keep`` (id and
    place of the row that stays), ``group_size``, ``digest``. ``stored`` is true for rows
    read from Parquet files with no join, union or explode since; others are written out."""
    folder = new_run_folder(docs.sparkSession, "exact-dedup")
    return _groups(with_places(docs.select("doc_id", "text"), folder, stored), folder, digest, files_per_batch)


def add_to_groups(docs: DataFrame, state: str) -> DataFrame:
    """The groups of further documents, as ``exact_groups`` tells them, among all that were
    added to the shared folder ``state`` before. Rows that stay may be earlier ones, and an
    earlier one no longer stays if its equal with a larger id arrives. Texts are kept in
    the folder too. One call at a time may add to it; documents that are added twice, as
    after a failure, count twice."""
    spark, rows = docs.sparkSession, f"{state}/rows/delivery={uuid.uuid4().hex}"
    docs.select(F.col("doc_id").cast("long"), "text").write.parquet(rows)
    new, known = (with_places(spark.read.parquet(path), state, stored=True) for path in (rows, f"{state}/rows"))
    return _groups(new, state, earlier=known)


def dedup_report(docs: DataFrame, stored: bool = False) -> DataFrame:
    """One row per document, dropped ones too, with the id that stays for its text."""
    return exact_groups(docs, stored=stored).select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("place") == F.col("keep.place")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def without_copies(docs: DataFrame, stored: bool = False) -> DataFrame:
    """The documents, with all their columns, less those of which an equal text stays."""
    folder, name = new_run_folder(docs.sparkSession, "exact-dedup"), new_name(docs)
    rows = with_places(docs, folder, stored, name)
    groups = _groups(rows.select("doc_id", "text", F.col(name).alias("place")), folder)
    return without(rows, groups.where(F.col("place") != F.col("keep.place")).select(F.col("place").alias(name)), name)
