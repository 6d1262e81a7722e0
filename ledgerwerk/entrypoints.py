"""Runnable queries: each takes a Spark session and the folder of the ledger tables.

Queries that are jobs (marts, loads, report round trip) run against a fresh
:class:`~ledgerwerk.plans.store.LedgerStore` in the session's checkpoint folder, write
and log their tables there, and return what they wrote.  Analytical queries return
their result DataFrame directly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.constants import MART_HI, MART_LO, SEED_DAY
from .operators import analytics, approx, quality
from .operators import checks as report_checks
from .operators.balances import account_day_spine as _account_day_spine
from .operators.report import period_accounts as _period_accounts
from .sources.feeds import headers as _headers
from .sources.feeds import split_lines as _split_lines
from .sources.feeds import LOAD_ORDER
from .functions.dates import month_periods, previous_month
from .operators.history import HISTORY_COLUMNS, repaired_history
from .operators.money_trail import money_trail
from .operators.revaluation import ENTRY_COLUMNS, revaluation_entries
from .plans.published import publish_marts
from .plans.restatement import restate_reports
from .operators.marts import balance_mart_days, opening_balances, turnover_mart
from .operators.report import REPORT_COLUMNS, chart_totals, report_accounts
from .operators.turnover import TURNOVER_COLUMNS
from .plans import loads, marts, refresh
from .plans.scratch import new_run_folder
from .plans.store import LedgerStore
from .sources import report_csv
from .sources.detail import FEED_LINES, read_detail, read_table
from .sources.feeds import parse_feed_lines as _parse_feed_lines

BALANCE_COLUMNS = ("on_date", "account_rk", "balance_out", "balance_out_rub")
EDITED_REPORT = "f101_report_modified_1.csv"


def _store(spark: SparkSession) -> LedgerStore:
    return LedgerStore.scratch(spark)


# -- daily marts -------------------------------------------------------------------

def account_turnover_day(spark: SparkSession, folder: str, day: dt.date = dt.date(2018, 1, 15)) -> DataFrame:
    """Turnover of one day, written to a fresh turnover mart."""
    out = marts.fill_turnover(_store(spark), read_detail(spark, folder), day, day)
    return out.select(*TURNOVER_COLUMNS)


def turnover_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Turnover mart for every day of January to March 2018."""
    return marts.fill_turnover(_store(spark), read_detail(spark, folder)).select(*TURNOVER_COLUMNS)


def account_turnover_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Turnover converting with every account version valid on the posting day."""
    return turnover_mart(read_detail(spark, folder), MART_LO, MART_HI, "valid").select(*TURNOVER_COLUMNS)


def seed_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Seed day of the balance mart, paired with every begun version and rate."""
    return marts.fill_seed(_store(spark), read_detail(spark, folder), SEED_DAY, "started").select(*BALANCE_COLUMNS)


def seed_balances_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Seed day of the balance mart, converted with the version and rate in force."""
    return marts.fill_seed(_store(spark), read_detail(spark, folder), SEED_DAY, "valid").select(*BALANCE_COLUMNS)


def balance_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Balance mart for every day of January to March 2018."""
    store = _store(spark)
    marts.build_marts(store, read_detail(spark, folder))
    return store.read(marts.BALANCE).where(F.col("on_date").between(MART_LO, MART_HI)).select(*BALANCE_COLUMNS)


def account_balance_day(spark: SparkSession, folder: str, day: dt.date = dt.date(2018, 1, 31)) -> DataFrame:
    """One day of the balance mart, computed from the stored previous day."""
    store = _store(spark)
    detail = read_detail(spark, folder)
    marts.fill_seed(store, detail, MART_LO - dt.timedelta(days=1))
    marts.fill_turnover(store, detail, MART_LO, MART_HI)
    if day > MART_LO:
        marts.fill_balances(store, detail, MART_LO, day - dt.timedelta(days=1))
    return marts.fill_balances(store, detail, day, day).select(*BALANCE_COLUMNS)


def form101_report(spark: SparkSession, folder: str, report_date: dt.date = dt.date(2018, 2, 1)) -> DataFrame:
    """Form 101 for the month before ``report_date``."""
    store = _store(spark)
    detail = read_detail(spark, folder)
    marts.build_marts(store, detail)
    return marts.fill_form101(store, detail, [previous_month(report_date)]).select(*REPORT_COLUMNS)


def form101_all_months(spark: SparkSession, folder: str) -> DataFrame:
    """Form 101 for January, February and March 2018."""
    return marts.all_months(_store(spark), read_detail(spark, folder)).select(*REPORT_COLUMNS)


def month_close(spark: SparkSession, folder: str, report_date: dt.date = dt.date(2018, 2, 1)) -> DataFrame:
    """Seed, backfill both marts, build the report period and export it."""
    store = _store(spark)
    path = new_run_folder(spark, "f101-export")
    out = marts.month_close(store, read_detail(spark, folder), report_date, export_path=path)
    return out.select(*REPORT_COLUMNS)


# -- report round trip ------------------------------------------------------------

def export_form101(spark: SparkSession, folder: str) -> DataFrame:
    """Every period of Form 101 exported as one sorted file; returns its lines."""
    store = _store(spark)
    marts.all_months(store, read_detail(spark, folder))
    return report_csv.export_form101(store, new_run_folder(spark, "f101-export"))


def import_form101(spark: SparkSession, folder: str, file_name: str = EDITED_REPORT,
                   on_error: str = "fail") -> DataFrame:
    """Import a spreadsheet-edited report file into the report copy table."""
    return report_csv.import_form101(_store(spark), read_table(spark, folder, FEED_LINES), file_name, on_error)


# -- loads ---------------------------------------------------------------------------

def parse_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered lines as named, blank-cleaned values."""
    return _parse_feed_lines(read_table(spark, folder, FEED_LINES))


def _load_one(spark: SparkSession, folder: str, feed: str, init: bool = True) -> DataFrame:
    store = _store(spark)
    if init:
        store.overwrite(f"ds.{feed}", read_table(spark, folder, feed))
    loads.load_feed(store, read_table(spark, folder, FEED_LINES), feed)
    return store.read(f"ds.{feed}")


def load_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Full reload of postings from the delivered posting files."""
    return _load_one(spark, folder, "ft_posting_f", init=False).select(
        "oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount"
    )


def load_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert of delivered account files into the account versions."""
    return _load_one(spark, folder, "md_account_d")


def load_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert of delivered balance files into the opening snapshots."""
    return _load_one(spark, folder, "ft_balance_f")


def load_exchange_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert of delivered rate files into the rate versions."""
    return _load_one(spark, folder, "md_exchange_rate_d")


def load_ledger_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert of delivered ledger chart files."""
    return _load_one(spark, folder, "md_ledger_account_s")


def load_currencies(spark: SparkSession, folder: str) -> DataFrame:
    """The windows-1251 currency directory loaded into an empty currency table."""
    return _load_one(spark, folder, "md_currency_d", init=False)


def load_all_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """The six feeds loaded in order; returns this run's load log."""
    store = _store(spark)
    loads.init_detail(store, folder, replaced=("ft_posting_f",))
    return loads.load_all(store, read_table(spark, folder, FEED_LINES))


def feeds_to_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load every feed, then build the marts and all monthly reports from the loaded tables."""
    store = _store(spark)
    loads.init_detail(store, folder, replaced=("ft_posting_f",))
    loads.load_all(store, read_table(spark, folder, FEED_LINES))
    failed = store.log_rows(store.run_id).where(F.col("event_type") == "ERROR").first()
    if failed:
        raise loads.LoadError(f"{failed.table_name} failed to load: {failed.details}")
    return marts.all_months(store, loads.stored_detail(store)).select(*REPORT_COLUMNS)


def master_data_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every value that the delivered files insert or overwrite in the keyed tables."""
    store = _store(spark)
    lines = read_table(spark, folder, FEED_LINES)
    for feed in ("md_account_d", "ft_balance_f", "md_exchange_rate_d", "md_ledger_account_s"):
        store.overwrite(f"ds.{feed}", read_table(spark, folder, feed))
        loads.load_feed(store, lines, feed, record_changes=True)
    return store.read("logs.value_changes").drop("run_id")


# -- analytics over the marts --------------------------------------------------------


def _turnover(spark: SparkSession, folder: str):
    detail = read_detail(spark, folder)
    return detail, turnover_mart(detail, MART_LO, MART_HI)


def _balance_days(spark: SparkSession, folder: str):
    detail = read_detail(spark, folder)
    return detail, balance_mart_days(detail, MART_LO, MART_HI)


def daily_ledger_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rouble turnover by ledger prefix and currency code."""
    detail, turnover = _turnover(spark, folder)
    return analytics.daily_ledger_turnover(turnover, detail.accounts)


def monthly_account_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Per account and month: active days, postings and turnover sums."""
    detail, turnover = _turnover(spark, folder)
    return analytics.monthly_account_turnover(turnover, detail.postings)


def top_accounts_by_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """The ten accounts with the largest rouble turnover in each month."""
    _, turnover = _turnover(spark, folder)
    return analytics.top_accounts_by_turnover(turnover)


def counterparty_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly flows from each debit account to each credit account."""
    return analytics.counterparty_flows(read_detail(spark, folder).postings)


def daily_balance_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Per account and month: lowest, highest and last rouble balance."""
    _, days = _balance_days(spark, folder)
    return analytics.daily_balance_extremes(days)


def dormant_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts valid a whole month without any posting in it."""
    d = read_detail(spark, folder)
    return analytics.dormant_accounts(d.accounts, d.postings, d.balances, MART_LO, MART_HI)


def account_daily_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Statement lines per account and valid day: carried in, debit, credit, closing."""
    from .operators.balances import daily_statement

    d = read_detail(spark, folder)
    return daily_statement(d.accounts, opening_balances(d, MART_LO), turnover_mart(d, MART_LO, MART_HI), MART_LO, MART_HI)


def negative_balance_days(spark: SparkSession, folder: str) -> DataFrame:
    """Account-days with a closing balance below zero."""
    _, days = _balance_days(spark, folder)
    return analytics.negative_balance_days(days)


def currency_exposure_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily balances per currency code, nominal and in roubles."""
    _, days = _balance_days(spark, folder)
    return analytics.currency_exposure_daily(days)


def fx_revaluation_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Carried rouble balances of foreign accounts against revaluation at the day's rate."""
    detail, days = _balance_days(spark, folder)
    return analytics.fx_revaluation_gap(days, detail.rates)


def daily_posting_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per posting day: postings, distinct accounts and side totals."""
    return analytics.daily_posting_stats(read_detail(spark, folder).postings)


def daily_rate_series(spark: SparkSession, folder: str) -> DataFrame:
    """The rate in force per currency and day of the mart range."""
    return analytics.daily_rate_series(read_detail(spark, folder).rates, MART_LO, MART_HI)


def accounts_valid_on_day(spark: SparkSession, folder: str, day: dt.date = dt.date(2018, 1, 15)) -> DataFrame:
    """Account versions in force on one day."""
    return analytics.accounts_valid_on_day(read_detail(spark, folder).accounts, day)


def accounts_valid_in_period(spark: SparkSession, folder: str, report_date: dt.date = dt.date(2018, 2, 1)) -> DataFrame:
    """Account versions in force during the month before ``report_date``."""
    return analytics.accounts_valid_in_period(read_detail(spark, folder).accounts, report_date)


def postings_in_period(spark: SparkSession, folder: str, report_date: dt.date = dt.date(2018, 3, 15)) -> DataFrame:
    """Postings of the month before ``report_date``."""
    return analytics.postings_in_period(read_detail(spark, folder).postings, report_date)


def account_history_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Changes between consecutive versions of each account."""
    return analytics.account_history_changes(read_detail(spark, folder).accounts)


def ledger_chart_as_of(spark: SparkSession, folder: str, day: dt.date = dt.date(2018, 2, 15)) -> DataFrame:
    """The ledger chart in force on a day."""
    return analytics.ledger_chart_as_of(read_detail(spark, folder).ledger, day)


def ledger_flow_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly rouble flows between ledger prefixes."""
    d = read_detail(spark, folder)
    return analytics.ledger_flow_matrix(d.postings, d.accounts, d.rates)


def form101_chart_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Form 101 subtotals by first-order account, section and chapter."""
    return chart_totals(form101_all_months(spark, folder), read_detail(spark, folder).ledger)


def form101_account_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """The accounts behind every Form 101 row, with the part of each closing balance that
    opening and turnover don't explain."""
    store = _store(spark)
    detail = read_detail(spark, folder)
    marts.build_marts(store, detail)
    rows = report_accounts(detail.accounts, detail.ledger, store.read(marts.BALANCE), store.read(marts.TURNOVER), month_periods(MART_LO, MART_HI))
    return report_checks.account_breakdown(rows)


def repair_account_history(spark: SparkSession, folder: str) -> DataFrame:
    """The account history with one version a day and none without a change."""
    store = _store(spark)
    store.overwrite("ds.md_account_history", repaired_history(read_detail(spark, folder).accounts))
    return store.read("ds.md_account_history").select(*HISTORY_COLUMNS)


def currency_revaluation_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Entries that bring foreign-currency accounts to each month end's rate."""
    detail, days = _balance_days(spark, folder)
    return revaluation_entries(days, detail.rates, [hi for _, hi in month_periods(MART_LO, MART_HI)]).select(*ENTRY_COLUMNS)


def trace_money_trail(
    spark: SparkSession, folder: str, start_account: int = 1000017, start_day: dt.date = dt.date(2018, 1, 1)
) -> DataFrame:
    """The accounts that money from ``start_account`` can have reached, how soon and how directly."""
    return money_trail(read_detail(spark, folder).postings, start_account, start_day)


def enriched_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Postings with both accounts' attributes and rouble amounts."""
    d = read_detail(spark, folder)
    return analytics.enriched_postings(d.postings, d.accounts, d.rates)


def period_accounts(spark: SparkSession, folder: str, report_date: dt.date = dt.date(2018, 2, 1)) -> DataFrame:
    """Distinct account, side, currency, ledger and chapter combinations of a month."""
    d = read_detail(spark, folder)
    lo, hi = previous_month(report_date)
    return _period_accounts(d.accounts, d.ledger, lo, hi)


def account_day_spine(spark: SparkSession, folder: str) -> DataFrame:
    """One row per account and valid day of the mart range."""
    spine = _account_day_spine(read_detail(spark, folder).accounts, MART_LO, MART_HI)
    return spine.select("account_rk", "on_date", "versions", "char_type", "currency_code")


def load_audit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows written per day by the turnover and balance backfills, from the load log."""
    store = _store(spark)
    marts.build_marts(store, read_detail(spark, folder))
    logs = store.log_rows().where(
        (F.col("event_type") == "FINISH") & F.col("slice_date").between(MART_LO, MART_HI)
        & F.col("table_name").isin("DM.DM_ACCOUNT_TURNOVER_F", "DM.DM_ACCOUNT_BALANCE_F")
    )
    return logs.select("table_name", "slice_date", "event_type", "rows_processed")


# -- data quality --------------------------------------------------------------------

def posting_quality_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine list of postings breaking double-entry or completeness rules."""
    store = _store(spark)
    issues = quality.posting_quality_issues(read_detail(spark, folder).postings)
    store.overwrite("ds.ft_posting_quarantine", issues)
    return store.read("ds.ft_posting_quarantine").select(*quality.POSTING_COLUMNS, "issue")


def postings_unknown_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts referenced on days without a valid version."""
    d = read_detail(spark, folder)
    return quality.postings_unknown_accounts(d.postings, d.accounts)


def duplicate_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Postings repeated with identical values, with their copy counts."""
    return quality.duplicate_postings(read_detail(spark, folder).postings)


def account_version_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Overlapping version pairs of one account."""
    return quality.account_version_overlaps(read_detail(spark, folder).accounts)


def account_version_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Uncovered periods between an account's versions."""
    return quality.account_version_gaps(read_detail(spark, folder).accounts)


def exchange_rate_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of days with overlapping or missing rate versions."""
    return quality.exchange_rate_overlaps(read_detail(spark, folder).rates, MART_HI)


def missing_rate_days(spark: SparkSession, folder: str) -> DataFrame:
    """Foreign posting sides that would convert at rate 1."""
    d = read_detail(spark, folder)
    return quality.missing_rate_days(d.postings, d.accounts, d.rates)


def opening_balance_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Opening snapshot rows without a valid account or with another currency."""
    d = read_detail(spark, folder)
    return quality.opening_balance_orphans(d.balances, d.accounts)


def account_number_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Account versions breaking the chart's numbering and side rules."""
    d = read_detail(spark, folder)
    return quality.account_number_checks(d.accounts, d.ledger)


def feed_bad_values(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered values that do not survive typing."""
    return quality.feed_bad_values(_parse_feed_lines(read_table(spark, folder, FEED_LINES)))


def feed_line_shape_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered lines with extra or missing fields, or repeated exactly."""
    lines = _split_lines(read_table(spark, folder, FEED_LINES))
    return quality.feed_line_shape_issues(lines, _headers(lines))


# -- approximate ---------------------------------------------------------------------

def approx_daily_active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct accounts per posting day."""
    return approx.approx_daily_active_accounts(read_detail(spark, folder).postings)


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 99th percentile of credit amounts per month and ledger."""
    d = read_detail(spark, folder)
    return approx.approx_amount_quantiles(d.postings, d.accounts)


def approx_distinct_counterparties(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct counterparties per account and month."""
    return approx.approx_distinct_counterparties(read_detail(spark, folder).postings)


# -- report checks and incremental jobs -----------------------------------------------



def form101_roll_forward_check(spark: SparkSession, folder: str) -> DataFrame:
    """Form 101 rows whose closing total does not roll forward from the opening."""
    return report_checks.form101_roll_forward_check(form101_all_months(spark, folder))


def report_vs_import_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Cells where the computed Form 101 and the imported edited copy differ."""
    store = _store(spark)
    computed = marts.all_months(store, read_detail(spark, folder))
    imported = report_csv.import_form101(store, read_table(spark, folder, FEED_LINES), EDITED_REPORT)
    return report_checks.report_diff(computed, imported)


def replace_turnover_day(spark: SparkSession, folder: str, day: dt.date = dt.date(2018, 3, 5)) -> DataFrame:
    """Rerun one turnover day after the postings were reloaded from the delivered files."""
    store = _store(spark)
    detail = read_detail(spark, folder)
    marts.fill_turnover(store, detail)
    loads.load_feed(store, read_table(spark, folder, FEED_LINES), "ft_posting_f")
    reloaded = detail.replace(postings=store.read("ds.ft_posting_f"))
    refresh.rerun_turnover_days(store, reloaded, [day])
    return store.read(marts.TURNOVER).select(*TURNOVER_COLUMNS)


def append_posting_files(spark: SparkSession, folder: str) -> DataFrame:
    """The postings table with every delivered posting file appended."""
    store = _store(spark)
    store.overwrite("ds.ft_posting_f", read_table(spark, folder, "ft_posting_f"))
    loads.append_postings(store, read_table(spark, folder, FEED_LINES))
    return store.read("ds.ft_posting_f").select(
        "oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount"
    )


def late_postings_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Balance mart after absorbing the delivered (partly late) posting files."""
    store = _store(spark)
    store.overwrite("ds.ft_posting_f", read_table(spark, folder, "ft_posting_f"))
    detail = read_detail(spark, folder).replace(postings=store.read("ds.ft_posting_f"))
    marts.build_marts(store, detail)
    out = refresh.absorb_late_postings(store, detail, read_table(spark, folder, FEED_LINES))
    return out.select(*BALANCE_COLUMNS)


def form101_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Report figures that change when the delivered postings are added to reported months."""
    store = _store(spark)
    store.overwrite("ds.ft_posting_f", read_table(spark, folder, "ft_posting_f"))
    detail = read_detail(spark, folder).replace(postings=store.read("ds.ft_posting_f"))
    marts.all_months(store, detail)
    return restate_reports(store, detail, read_table(spark, folder, FEED_LINES), month_periods(MART_LO, MART_HI))


def stale_slices(spark: SparkSession, folder: str) -> DataFrame:
    """The mart and report slices that a delivery of all feeds leaves out of date; they are
    rebuilt and published together."""
    store = _store(spark)
    loads.init_detail(store, folder)
    publish_marts(store, read_detail(spark, folder))
    lines = read_table(spark, folder, FEED_LINES)
    loads.append_postings(store, lines)
    for feed in ("md_account_d", "ft_balance_f", "md_exchange_rate_d", "md_ledger_account_s"):
        loads.load_feed(store, lines, feed)
    return publish_marts(store, loads.stored_detail(store))


def _table_digest(df: DataFrame) -> DataFrame:
    """Row count and an order-independent checksum of a table's rows."""
    h = F.xxhash64(*[F.col(c) for c in df.columns])
    return df.agg(F.count(F.lit(1)).alias("rows"), F.sum(h.cast("decimal(38,0)")).alias("checksum"))


def rerun_loads_idempotent(spark: SparkSession, folder: str) -> DataFrame:
    """Compare one clean feed load with a load stopped after three feeds and restarted,
    and with a second full rerun: per detail table, rows and checksums of each."""
    feed_lines = read_table(spark, folder, FEED_LINES)
    clean = _store(spark)
    loads.init_detail(clean, folder)
    loads.load_all(clean, feed_lines)
    resumed = _store(spark)
    loads.init_detail(resumed, folder)
    for feed in LOAD_ORDER[:3]:
        loads.load_feed(resumed, feed_lines, feed)
    loads.load_all(resumed, feed_lines)
    loads.load_all(resumed, feed_lines)
    out = None
    for feed in LOAD_ORDER:
        a = _table_digest(clean.read(f"ds.{feed}")).select(
            F.lit(feed).alias("table_name"), F.col("rows").alias("rows_clean"), F.col("checksum").alias("checksum_clean")
        )
        b = _table_digest(resumed.read(f"ds.{feed}")).select(
            F.col("rows").alias("rows_rerun"), F.col("checksum").alias("checksum_rerun")
        )
        row = a.crossJoin(b).select(
            "*", (F.col("rows_clean") == F.col("rows_rerun")) & F.col("checksum_clean").eqNullSafe(F.col("checksum_rerun")).alias("same")
        )
        out = row if out is None else out.unionByName(row)
    return out
