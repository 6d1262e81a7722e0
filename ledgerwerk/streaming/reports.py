"""Continuous ingest: delivered text files of all feeds keep the ledger and Form 101 current.

A text-file stream picks up arriving files; each micro-batch is applied to the ledger store.
Neither the order in which files arrive nor their grouping matters:

* keyed tables keep, for every key and column, the value of the latest file and line that
  carried it together with that place, so an older file that arrives late changes only what
  no newer one has set;
* postings are kept by day and file, so a repeated file replaces itself.

Exactly once: a file is logged when everything it changes is stored, and logged files are
skipped.  A batch that stopped before that is applied again with the same result.  Merged
keyed tables are written to new folders, which one log entry makes current together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.constants import MART_HI, MART_LO
from ..functions.dates import days, month_periods
from ..plans import marts, refresh
from ..plans.loads import check_lines, stored_detail, typed_feed
from ..plans.store import LedgerStore
from ..sources.feeds import FEEDS, LOAD_ORDER
from ..sources.files import numbered_lines, raw_lines
from .feeds import RECEIVED, _lines_per_file, _new_files, _run
from .keyed import merge_tables

NAME = "STREAM.DM_F101_ROUND_F"
POSTINGS = "ft_posting_f"


def _add_postings(store: LedgerStore, typed: DataFrame, lo: dt.date, hi: dt.date) -> list[dt.date]:
    """Store new posting files and bring the postings table up to date on their days;
    returns the touched days of the marts (one small row per day)."""
    store.replace_present(RECEIVED, typed)
    touched = [r.oper_date for r in typed.select("oper_date").distinct().collect()]
    dated = [d for d in touched if d is not None]
    rows = store.read(RECEIVED).where(F.col("oper_date").isin(dated) | (F.col("oper_date").isNull() if None in touched else F.lit(False)))
    store.replace_present(f"ds.{POSTINGS}", store.stage(rows))
    return sorted(d for d in dated if lo <= d <= hi)


def _refresh_marts(store: LedgerStore, feeds: set[str], touched: list[dt.date], lo: dt.date, hi: dt.date) -> None:
    """Recompute the slices that the arrived feeds can have changed: all after accounts or
    rates, all balances after openings, else from the first touched day on."""
    detail = stored_detail(store)
    first = store.read(marts.REPORT).isEmpty()
    converted = first or bool(feeds & {"md_account_d", "md_exchange_rate_d"})
    start = lo if converted or "ft_balance_f" in feeds else min(touched, default=None)
    refresh.rerun_turnover_days(store, detail, days(lo, hi) if converted else touched)
    if start == lo:
        marts.fill_seed(store, detail, lo - dt.timedelta(days=1))
    if start is not None:
        marts.fill_balances(store, detail, start, hi)
    changed = lo if "md_ledger_account_s" in feeds else start
    if changed is not None:
        marts.fill_form101(store, detail, [p for p in month_periods(lo, hi) if p[1] >= changed])


def keep_report_current(
    store: LedgerStore, landing: str, checkpoint: str, lo: dt.date = MART_LO, hi: dt.date = MART_HI, files_per_batch: int = 1000
) -> DataFrame:
    """Apply the text files that arrived in ``landing`` and return Form 101 of all months.

    Files belong to feeds by name; others, such as edited reports, are left alone.  A value
    that its feed's load doesn't take stops the stream with that error, before the batch has
    changed any table."""
    text = store.spark.readStream.format("text").option("lineSep", "\n").option("maxFilesPerTrigger", files_per_batch)

    def apply(batch: DataFrame, batch_id: int) -> None:
        lines = _new_files(store, NAME, numbered_lines(batch).where(F.col("feed").isin(*LOAD_ORDER)))
        files = {feed: _lines_per_file(lines.where(F.col("feed") == feed)) for feed in LOAD_ORDER}
        typed = {}
        for feed in (f for f in LOAD_ORDER if files[f]):
            spec = FEEDS[feed]
            store.log(spec.log_name, "START", files=dict.fromkeys(files[feed], 0))
            typed[feed] = store.stage(typed_feed(lines, spec))
            try:
                check_lines(typed[feed], spec)
            except Exception as err:
                store.log(spec.log_name, "ERROR", details=str(err)[:1000])
                raise
        if not typed:
            return
        merge_tables(store, {feed: rows for feed, rows in typed.items() if feed != POSTINGS})
        touched = _add_postings(store, typed[POSTINGS], lo, hi) if POSTINGS in typed else []
        _refresh_marts(store, set(typed), touched, lo, hi)
        for feed in typed:
            store.log(FEEDS[feed].log_name, "FINISH", files=dict.fromkeys(files[feed], 0) | _lines_per_file(typed[feed]))
        store.log(NAME, "FILE_APPLIED", files={name: n for own in files.values() for name, n in own.items()})

    _run(raw_lines(text.load(landing)), checkpoint, apply)
    return store.read(marts.REPORT)
