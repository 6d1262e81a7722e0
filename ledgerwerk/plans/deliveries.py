"""Load whatever a delivery holds: bad lines are set aside, the rest loads.

The loads of :mod:`ledgerwerk.plans.loads` stop at the first bad line of a feed.  This job
takes every line that types, keeps the others with their original bytes in
``ds.rejected_lines``, and tells what became of each line.  The tables end up as if rejected
lines had never been delivered.  Feeds without a file keep their table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.upsert import upsert
from ..sources.feeds import FEEDS, LOAD_ORDER, FeedSpec, records, typed_records
from .store import LedgerStore

REPORTS = "f101_report"
PLACE = ("file_name", "line_no")


def bad_columns(spec: FeedSpec) -> F.Column:
    """Names of a line's columns that don't type, NULL keys included; NULL if there are none."""
    failing = {c: F.col(f"{c}__bad") | F.col(c).isNull() if c in spec.keys else F.col(f"{c}__bad") for c in sorted(spec.names)}
    found = F.concat_ws(",", *[F.when(bad, c) for c, bad in failing.items()])
    return F.when(found != "", found)


def _superseded(accepted: DataFrame, spec: FeedSpec) -> DataFrame:
    """Accepted lines of a keyed feed, each with whether a later one has the same key."""
    last = accepted.groupBy(*spec.keys).agg(F.max(F.struct(*PLACE)).alias("last"))
    return accepted.join(last, list(spec.keys)).withColumn("superseded", F.struct(*PLACE) < F.col("last"))


def load_delivery(store: LedgerStore, feed_lines: DataFrame) -> DataFrame:
    """Load the lines of delivered files into the six detail tables and the last report file
    into the report copy.  Returns each data line's ``feed, file_name, line_no``, ``outcome``
    (``loaded``, ``superseded`` by a later line or report, ``rejected``) and ``bad_columns``."""
    outcomes = None
    for spec in (FEEDS[feed] for feed in (*LOAD_ORDER, REPORTS)):
        delivered = feed_lines.where(F.col("feed") == spec.feed)
        if delivered.isEmpty():
            continue
        store.log(spec.log_name, "START", 0)
        try:
            typed = typed_records(records(delivered), spec, "line").withColumn("bad_columns", bad_columns(spec))
            typed = store.stage(typed.withColumn("line", F.when(F.col("bad_columns").isNotNull(), F.col("line"))))
            accepted = typed.where(F.col("bad_columns").isNull())
            if spec.keys:
                store.overwrite(spec.table, store.stage(upsert(store.read(spec.table), accepted, list(spec.keys), spec.names)))
                told = _superseded(accepted, spec)
            else:
                last = delivered.agg(F.max("file_name")).first()[0] if spec.feed == REPORTS else None
                older = F.lit(False) if last is None else F.col("file_name") < last
                store.overwrite(spec.table, accepted.where(~older).select(*spec.names))
                told = accepted.withColumn("superseded", older)
            rejected = typed.where(F.col("bad_columns").isNotNull())
            store.append("ds.rejected_lines", rejected.withColumn("run_id", F.lit(store.run_id)))
        except Exception as err:
            store.log(spec.log_name, "ERROR", 0, details=str(err)[:1000])
            raise
        store.log(spec.log_name, "FINISH", typed.count())
        told = told.select("feed", *PLACE, F.when(F.col("superseded"), "superseded").otherwise("loaded").alias("outcome"), "bad_columns")
        told = told.unionByName(rejected.select("feed", *PLACE, F.lit("rejected").alias("outcome"), "bad_columns"))
        outcomes = told if outcomes is None else outcomes.unionByName(told)
    return outcomes if outcomes is not None else store.spark.createDataFrame(
        [], "feed string, file_name string, line_no bigint, outcome string, bad_columns string"
    )
