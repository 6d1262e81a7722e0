"""Load jobs: delivered feed files into the detail tables.

Keyed feeds are upserted (last line wins); postings are fully reloaded or appended.
Every load types its lines first and stages them; a NULL key or a number that does not
type fails the load *before* the table is touched, so a failed load leaves the table as
it was.  Each load logs ``START``, then ``FINISH`` with the number of data lines read
(repeats and bad lines included) or ``ERROR``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.upsert import upsert, value_changes
from ..sources.detail import DETAIL_TABLES, read_table
from ..sources.feeds import FEEDS, LOAD_ORDER, FeedSpec, records, typed_records
from .store import LedgerStore


class LoadError(RuntimeError):
    """A feed could not be loaded; the target table is unchanged."""


def typed_feed(feed_lines: DataFrame, spec: FeedSpec, file_name: str | None = None) -> DataFrame:
    lines = feed_lines.where(F.col("feed") == spec.feed)
    if file_name is not None:
        lines = lines.where(F.col("file_name") == file_name)
    return typed_records(records(lines, (spec.feed,)), spec)


def bad_line(spec: FeedSpec) -> F.Column:
    """True for a line with a NULL key or a number that does not type."""
    problems = [F.col(f"{c}__bad") for c in spec.names] + [F.col(k).isNull() for k in spec.keys]
    flag = problems[0]
    for p in problems[1:]:
        flag = flag | p
    return flag


def check_lines(typed: DataFrame, spec: FeedSpec) -> int:
    """Number of data lines; raises :class:`LoadError` if any line is bad.

    One aggregation counts the lines and the bad ones; only a failing load looks up
    where the bad lines are.
    """
    flag = bad_line(spec)
    stats = typed.agg(F.count(F.lit(1)).alias("lines"), F.count_if(flag).alias("bad")).first()
    if stats["bad"]:
        bad = typed.where(flag).select("file_name", "line_no").limit(5).collect()
        where = ", ".join(f"{r.file_name}:{r.line_no}" for r in bad)
        raise LoadError(f"{spec.log_name}: NULL key or value that is not a number at {where}")
    return stats["lines"]


def require_delivery(feed_lines: DataFrame, what: str) -> None:
    """Raise :class:`LoadError` if no file was delivered; a file with only its header is
    an empty delivery and no error."""
    if feed_lines.isEmpty():
        raise LoadError(f"{what}: no file was delivered")


def _changes(store: LedgerStore, spec: FeedSpec, typed: DataFrame) -> DataFrame:
    """Change log rows of what the typed lines will change in a keyed table."""
    day, number = sorted(spec.keys, key=lambda k: k.endswith("_date"), reverse=True)
    changes = value_changes(store.read(spec.table), typed, list(spec.keys), spec.names)
    return changes.select(
        F.lit(spec.feed).alias("table_name"), F.col(number).alias("key_id"), F.col(day).alias("key_day"),
        "change", "column_name", "old_value", "new_value", F.lit(store.run_id).alias("run_id"),
    )


def load_feed(store: LedgerStore, feed_lines: DataFrame, feed: str, record_changes: bool = False) -> int:
    """Load one feed into its detail table; returns the number of data lines read.

    With ``record_changes``, a keyed load also logs every value that it inserts or
    overwrites, in ``logs.value_changes``.
    """
    spec = FEEDS[feed]
    store.log(spec.log_name, "START", 0)
    try:
        require_delivery(feed_lines.where(F.col("feed") == feed), spec.log_name)
        typed = store.stage(typed_feed(feed_lines, spec))
        lines = check_lines(typed, spec)
        changes = store.stage(_changes(store, spec, typed)) if spec.keys and record_changes else None
        if spec.keys:
            result = store.stage(upsert(store.read(spec.table), typed, list(spec.keys), spec.names))
        else:
            result = typed.select(*spec.names)
        store.overwrite(spec.table, result)
        if changes is not None:
            store.append("logs.value_changes", changes)
    except Exception as err:
        store.log(spec.log_name, "ERROR", 0, details=str(err)[:1000])
        raise
    store.log(spec.log_name, "FINISH", lines)
    return lines


def append_postings(store: LedgerStore, feed_lines: DataFrame) -> int:
    """Append every delivered posting file to the postings table, repeats kept."""
    spec = FEEDS["ft_posting_f"]
    store.log(spec.log_name, "APPEND_START", 0)
    try:
        typed = store.stage(typed_feed(feed_lines, spec))
        lines = check_lines(typed, spec)
        store.append(spec.table, typed.select(*spec.names))
    except Exception as err:
        store.log(spec.log_name, "APPEND_ERROR", 0, details=str(err)[:1000])
        raise
    store.log(spec.log_name, "APPEND_FINISH", lines)
    return lines


def load_all(store: LedgerStore, feed_lines: DataFrame) -> DataFrame:
    """Load the six detail feeds in order, stopping at the first failure.

    Returns this run's log rows: ``table_name, event_type, rows_processed``.
    """
    run = store.new_run()
    for feed in LOAD_ORDER:
        try:
            load_feed(store, feed_lines, feed)
        except Exception:
            break
    return store.log_rows(run).select("table_name", "event_type", "rows_processed")


def load_outcomes(store: LedgerStore) -> DataFrame:
    """How the store's latest run left each detail table: ``outcome`` (``FINISH``,
    ``ERROR``, or NULL if the run stopped before it), lines read and rows now stored."""
    ended = store.log_rows(store.run_id).where(F.col("event_type").isin("FINISH", "ERROR"))
    by_table = {r.table_name: r for r in ended.collect()}  # one row per feed
    rows = []
    for spec in (FEEDS[feed] for feed in LOAD_ORDER):
        end = by_table.get(spec.log_name)
        rows.append((spec.log_name, end and end.event_type, end and end.rows_processed, store.read(spec.table).count()))
    return store.spark.createDataFrame(rows, "table_name string, outcome string, rows_processed bigint, table_rows bigint")


def init_detail(store: LedgerStore, folder: str, replaced: tuple[str, ...] = ()) -> None:
    """Copy the detail tables of ``folder`` into the store's ``ds`` tables, but for those
    whose content is about to be ``replaced``."""
    spark = store.spark
    for name in [t for t in DETAIL_TABLES if t not in replaced]:
        store.overwrite(f"ds.{name}", read_table(spark, folder, name))


def stored_detail(store: LedgerStore):
    """The store's detail tables as a :class:`Detail`."""
    from ..sources.detail import Detail

    return Detail(
        postings=store.read("ds.ft_posting_f"),
        accounts=store.read("ds.md_account_d"),
        balances=store.read("ds.ft_balance_f"),
        rates=store.read("ds.md_exchange_rate_d"),
        ledger=store.read("ds.md_ledger_account_s"),
    )
