"""Streaming ingest of delivered feed files.

Delivered files land in a folder as Parquet files of raw lines (``feed, file_name,
line_no, line``), one file per delivery.  A file-source stream picks them up in arrival
order; each micro-batch is applied with ``foreachBatch`` to the ledger store.

Exactly-once: each file's rows are written to a slice of their own, named after the file,
and the file is then recorded in the load log under the query's name.  Recorded files are
skipped.  A file whose batch stopped between the two steps is written again, over its own
slice, so no file is lost or applied twice, with or without the old checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.constants import MART_HI, MART_LO, TURNOVER_TABLE
from ..operators.turnover import account_turnover
from ..plans import marts
from ..plans.loads import check_lines, typed_feed
from ..plans.store import LedgerStore
from ..sources.detail import Detail
from ..sources.feeds import FEEDS, records
from .keyed import merge_tables

RECEIVED = "ds.ft_posting_received"
FEED_LINE_SCHEMA = "feed string, file_name string, line_no bigint, line binary"
# Size of the files that make up a batch.
BATCH_BYTES = 256 * 1024**2


def landing_stream(spark: SparkSession, landing: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Raw lines of files arriving in ``landing``.

    Batches are limited by the size of their files, not by their number.  Each batch ships
    rates, headers and applied file names to all tasks, so many small files must share one.
    """
    return (
        spark.readStream.schema(FEED_LINE_SCHEMA)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(landing)
    )


def _new_files(store: LedgerStore, query_name: str, batch: DataFrame) -> DataFrame:
    """The lines of files that the query hasn't applied yet. Files are told by name, not by
    batch number, which starts again with each new checkpoint."""
    applied = store.log_rows().where((F.col("table_name") == query_name) & (F.col("event_type") == "FILE_APPLIED"))
    return store.stage(batch.join(applied.select(F.col("details").alias("file_name")).distinct(), "file_name", "left_anti"))


def _lines_per_file(lines: DataFrame) -> dict[str, int]:
    """Lines of each file of a batch, one small row per file."""
    return {r.file_name: r["count"] for r in lines.groupBy("file_name").count().collect()}


def _run(stream: DataFrame, checkpoint: str, apply_batch) -> None:
    query = stream.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()
    query.awaitTermination()


def ingest_postings(store: LedgerStore, landing: str, checkpoint: str) -> DataFrame:
    """Add the postings of every arriving posting file to those stored; log rows per file.
    Returns the stored postings and all received ones."""
    spec = FEEDS["ft_posting_f"]
    name = "STREAM.FT_POSTING_F"

    def apply(batch: DataFrame, batch_id: int) -> None:
        fresh = _new_files(store, name, batch)
        files = _lines_per_file(fresh)
        if not files:
            return
        typed = store.stage(typed_feed(fresh, spec))
        check_lines(typed, spec)
        store.replace_present(RECEIVED, typed)
        store.log(name, "FILE_APPLIED", files=files)
        store.log(spec.log_name, "APPEND_FINISH", files=dict.fromkeys(files, 0) | _lines_per_file(typed))

    _run(landing_stream(store.spark, landing).where(F.col("feed") == spec.feed), checkpoint, apply)
    return store.read(spec.table).unionByName(store.read(RECEIVED).drop("file_name"))


def maintain_turnover(
    store: LedgerStore, detail: Detail, landing: str, checkpoint: str,
    lo: dt.date = MART_LO, hi: dt.date = MART_HI,
) -> DataFrame:
    """Keep the turnover mart current from arriving posting files.

    Each batch adds its postings to those received, then recomputes
    exactly the days its rows touch (late rows included) from all postings received,
    and replaces those day slices.  ``detail`` supplies accounts and rates.
    """
    spec = FEEDS["ft_posting_f"]
    name = "STREAM.DM_ACCOUNT_TURNOVER_F"

    def apply(batch: DataFrame, batch_id: int) -> None:
        fresh = _new_files(store, name, batch)
        files = _lines_per_file(fresh)
        if not files:
            return
        typed = store.stage(typed_feed(fresh, spec))
        check_lines(typed, spec)
        store.replace_present(RECEIVED, typed)
        touched = sorted(
            r.oper_date for r in typed.where(F.col("oper_date").isNotNull()).select("oper_date").distinct().collect()
        )
        if touched:
            received = store.read(RECEIVED).where(F.col("oper_date").isin(touched))
            rows = account_turnover(received, detail.accounts, detail.rates, touched[0], touched[-1])
            marts._logged_slices(store, TURNOVER_TABLE, marts.TURNOVER, rows, touched)
        store.log(name, "FILE_APPLIED", files=files)

    _run(landing_stream(store.spark, landing).where(F.col("feed") == spec.feed), checkpoint, apply)
    return store.read(marts.TURNOVER)


AUDIT_COLUMNS = "feed string, file_name string, data_lines bigint, null_dates bigint, late_rows bigint, max_days_late int"


def file_audit(batch: DataFrame) -> DataFrame:
    """Per file: data lines, and for posting files unreadable dates and late rows."""
    recs = records(batch)
    from ..functions.dates import parse_date
    from ..sources.feeds import field

    delivery = F.try_to_timestamp(F.regexp_extract(F.col("file_name"), r"(\d{8})", 1), F.lit("yyyyMMdd")).cast("date")
    is_posting = F.col("feed") == "ft_posting_f"
    oper = parse_date(field("oper_date"))
    late_days = F.datediff(delivery, oper)
    rows = recs.select(
        "feed", "file_name",
        F.when(is_posting & oper.isNull(), 1).otherwise(0).alias("null_date"),
        F.when(is_posting & (late_days > 0), 1).otherwise(0).alias("late"),
        F.when(is_posting & (late_days > 0), late_days).otherwise(0).alias("days_late"),
    )
    files = batch.select("feed", "file_name").distinct()
    per_file = rows.groupBy("feed", "file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.sum("null_date").alias("null_dates"),
        F.sum("late").alias("late_rows"),
        F.max("days_late").alias("max_days_late"),
    )
    return files.join(per_file, ["feed", "file_name"], "left").select(
        "feed", "file_name",
        F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
        F.coalesce("null_dates", F.lit(0)).cast("bigint").alias("null_dates"),
        F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"),
        F.coalesce("max_days_late", F.lit(0)).cast("int").alias("max_days_late"),
    )


def audit_files(store: LedgerStore, landing: str, checkpoint: str, audit_path: str) -> DataFrame:
    """Write one audit row per arriving file to the Parquet table at ``audit_path``."""
    name = "STREAM.FILE_AUDIT"
    spark = store.spark

    def apply(batch: DataFrame, batch_id: int) -> None:
        fresh = _new_files(store, name, batch)
        files = _lines_per_file(fresh)
        if not files:
            return
        rows = file_audit(fresh).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        rows.partitionBy("file_name").parquet(audit_path)
        store.log(name, "FILE_APPLIED", files=files)

    _run(landing_stream(spark, landing), checkpoint, apply)
    columns = [c.split(" ")[0] for c in AUDIT_COLUMNS.split(", ")]
    return spark.read.schema(AUDIT_COLUMNS).parquet(audit_path).select(*columns)


def apply_account_files(store: LedgerStore, landing: str, checkpoint: str) -> DataFrame:
    """Upsert arriving account files into the account table.

    For each key and column, the value of the newest file among all received wins, in
    whatever order files arrive.
    """
    spec = FEEDS["md_account_d"]
    name = "STREAM.MD_ACCOUNT_D"

    def apply(batch: DataFrame, batch_id: int) -> None:
        fresh = _new_files(store, name, batch)
        files = _lines_per_file(fresh)
        if not files:
            return
        typed = store.stage(typed_feed(fresh, spec))
        check_lines(typed, spec)
        merge_tables(store, {spec.feed: typed})
        store.log(name, "FILE_APPLIED", files=files)

    _run(landing_stream(store.spark, landing).where(F.col("feed") == spec.feed), checkpoint, apply)
    return store.read(spec.table)
