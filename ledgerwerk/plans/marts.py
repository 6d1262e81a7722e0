"""Mart jobs: seed, turnover backfill, balance backfill, Form 101 and the month close.

Each job computes its slices in one Spark plan, replaces exactly those slices in its
table and logs ``START`` and ``FINISH`` per slice with the rows written.  Reruns with
the same inputs rewrite the same slices with the same rows, so they change nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.constants import BALANCE_TABLE, MART_HI, MART_LO, REPORT_TABLE, SEED_DAY, TURNOVER_TABLE
from ..functions.dates import days, month_periods, previous_month
from ..operators.balances import balance_backfill, seed_balances, seed_balances_valid
from ..operators.report import form101
from ..operators.turnover import account_turnover
from ..sources.detail import Detail
from .store import LedgerStore

TURNOVER = "dm.dm_account_turnover_f"
BALANCE = "dm.dm_account_balance_f"
REPORT = "dm.dm_f101_round_f"


def _logged_slices(store: LedgerStore, log_name: str, table: str, df: DataFrame, slices, laid_out: bool = False) -> dict:
    slices = sorted(set(slices))
    store.log(log_name, "START", slices={s: 0 for s in slices})
    try:
        counts = store.replace_slices(table, df, slices, laid_out)
    except Exception as err:
        store.log(log_name, "ERROR", details=str(err)[:1000])
        raise
    store.log(log_name, "FINISH", slices=counts)
    return counts


def fill_turnover(
    store: LedgerStore, detail: Detail, lo: dt.date = MART_LO, hi: dt.date = MART_HI,
    match: str = "exact_start",
) -> DataFrame:
    """Replace every day of ``[lo, hi]`` in the turnover mart; empty days are cleared."""
    rows = account_turnover(detail.postings, detail.accounts, detail.rates, lo, hi, match)
    _logged_slices(store, TURNOVER_TABLE, TURNOVER, rows, days(lo, hi))
    return store.read(TURNOVER).where(F.col("on_date").between(lo, hi))


def fill_seed(store: LedgerStore, detail: Detail, day: dt.date = SEED_DAY, mode: str = "valid") -> DataFrame:
    """Replace the seed day of the balance mart from the opening snapshot.

    ``mode="valid"`` converts with the version and rate in force; ``mode="started"``
    pairs every begun version and every begun rate (end dates ignored).
    """
    seed = seed_balances_valid if mode == "valid" else seed_balances
    rows = seed(detail.balances, detail.accounts, detail.rates, day)
    _logged_slices(store, BALANCE_TABLE, BALANCE, rows, [day])
    return store.read(BALANCE).where(F.col("on_date") == day)


def fill_balances(
    store: LedgerStore, detail: Detail, lo: dt.date = MART_LO, hi: dt.date = MART_HI
) -> DataFrame:
    """Replace every day of ``[lo, hi]`` in the balance mart.

    Reads the balance mart's day ``lo - 1`` as the opening and the turnover mart for
    the movements, so the seed (or an earlier run) and the turnover job come first.
    """
    before = lo - dt.timedelta(days=1)
    # The opening day is one slice of the target table itself: stage it first.
    opening = store.stage(store.read(BALANCE).where(F.col("on_date") == before))
    turnover = store.read(TURNOVER).where(F.col("on_date").between(lo, hi))
    rows = balance_backfill(detail.accounts, opening, turnover, lo, hi)
    _logged_slices(store, BALANCE_TABLE, BALANCE, rows, days(lo, hi), laid_out=True)
    return store.read(BALANCE).where(F.col("on_date").between(lo, hi))


def fill_form101(store: LedgerStore, detail: Detail, periods: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Replace the given report periods in the Form 101 table from the stored marts."""
    rows = form101(detail.accounts, detail.ledger, store.read(BALANCE), store.read(TURNOVER), periods)
    _logged_slices(store, REPORT_TABLE, REPORT, rows, [lo for lo, _ in periods])
    return store.read(REPORT).where(F.col("from_date").isin([lo for lo, _ in periods]))


def build_marts(store: LedgerStore, detail: Detail, lo: dt.date = MART_LO, hi: dt.date = MART_HI) -> None:
    """Seed from the snapshot of ``lo - 1``, then backfill turnover and balances."""
    fill_seed(store, detail, lo - dt.timedelta(days=1), "valid")
    fill_turnover(store, detail, lo, hi)
    fill_balances(store, detail, lo, hi)


def month_close(
    store: LedgerStore,
    detail: Detail,
    report_date: dt.date = dt.date(2018, 2, 1),
    lo: dt.date = MART_LO,
    hi: dt.date = MART_HI,
    export_path: str | None = None,
) -> DataFrame:
    """Build the marts, the Form 101 period before ``report_date`` and export it."""
    from ..sources.report_csv import export_form101

    build_marts(store, detail, lo, hi)
    period = previous_month(report_date)
    report = fill_form101(store, detail, [period])
    if export_path is not None:
        export_form101(store, export_path)
    return report


def all_months(store: LedgerStore, detail: Detail, lo: dt.date = MART_LO, hi: dt.date = MART_HI) -> DataFrame:
    """Form 101 for every month of ``[lo, hi]`` from freshly built marts."""
    build_marts(store, detail, lo, hi)
    return fill_form101(store, detail, month_periods(lo, hi))
