"""Ledger flows, chart totals, load outcomes, export format and interrupted streams."""

import pytest
from pyspark.sql import functions as F

from ledgerwerk.operators.analytics import ledger_flow_matrix
from ledgerwerk.operators.report import REPORT_COLUMNS, chart_totals
from ledgerwerk.plans import loads
from ledgerwerk.plans.scratch import new_run_folder
from ledgerwerk.plans.store import LedgerStore
from ledgerwerk.sources.detail import FEED_LINES, read_table
from ledgerwerk.sources.feeds import FEEDS
from ledgerwerk.sources.report_csv import report_lines
from ledgerwerk.streaming import feeds as streams

from .builders import A, LEDGER, P, D, detail, ledger_row, money, number
from .helpers import bag

JAN = (D(2018, 1, 1), D(2018, 1, 31))


def _report(spark, rows):
    """Report rows of January: chapter, ledger account, side and one amount for all measures."""
    data = [(*JAN, chapter, account, side, *[money(x)] * 12) for chapter, account, side, x in rows]
    types = ["date", "date", "string", "string", "string"] + ["decimal(23,8)"] * 12
    return spark.createDataFrame(data, ", ".join(f"{c} {t}" for c, t in zip(REPORT_COLUMNS, types, strict=True)))


def test_flows_between_ledgers(spark):
    d = detail(
        spark,
        postings=[
            (D(2018, 1, 5), 1, 2, 10, 3), (D(2018, 1, 5), 1, 2, 10, 3), (D(2018, 1, 9), 1, 9, 1, None),
            (D(2018, 2, 1), 2, 2, 1, 1), (None, 1, 2, 5, 5),
        ],
        accounts=[
            (D(2017, 1, 1), None, 1, number(40701, "810", 1), P, 10, "810"),
            (D(2017, 1, 1), None, 2, number(30102, "840", 2), A, 20, "840"),
        ],
        rates=[(D(2017, 1, 1), None, 20, 60)],
    )
    got = ledger_flow_matrix(d.postings, d.accounts, d.rates).collect()
    want = [
        (D(2018, 1, 1), "30102", "40701", 2, money(360), money(20)),
        (D(2018, 1, 1), None, "40701", 1, None, money(1)),
        (D(2018, 2, 1), "30102", "30102", 1, money(60), money(60)),
    ]
    assert bag(got) == bag(want)


def test_chart_totals_take_the_latest_entry_and_add_up(spark):
    def entry(account, section, group, start, end=None):
        row = list(ledger_row(account, A, start, end))
        row[2], row[5] = section, group
        return tuple(row)

    ledger = spark.createDataFrame(
        [
            entry(10201, 1, 102, D(2000, 1, 1)), entry(10201, 7, 702, D(2018, 1, 20)), entry(10201, 9, 902, D(2018, 2, 1)),
            entry(10207, 7, 702, D(2000, 1, 1)), entry(20202, None, None, D(2000, 1, 1)),
        ],
        LEDGER,
    )
    report = _report(spark, [(A, "10201", A, 1), (A, "10207", A, 2), (A, "10207", P, 4), (A, "20202", A, 8)])
    rows = chart_totals(report, ledger).select("level", "section_number", "ledger1_account", "characteristic", "turn_deb_val")
    want = [
        ("account", 7, 702, A, 3), ("account", 7, 702, P, 4), ("account", None, None, A, 8),
        ("section", 7, None, A, 3), ("section", 7, None, P, 4), ("section", None, None, A, 8),
        ("chapter", None, None, A, 11), ("chapter", None, None, P, 4),
    ]
    assert bag(rows.collect()) == bag([(*r[:4], money(r[4])) for r in want])


def test_exported_amounts_have_no_exponent(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        lines = [r.line for r in report_lines(_report(spark, [(A, "1", A, 0), (A, "2", A, "0.00000001"), (A, "3", A, None)])).orderBy("line_no").collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert [x.split(";")[5] for x in lines[1:]] == ["0.00000000", "0.00000001", ""]


def test_outcomes_of_a_load_that_stops(spark, tiny):
    store = LedgerStore.scratch(spark)
    loads.init_detail(store, tiny)
    lines = read_table(spark, tiny, FEED_LINES)
    loads.load_all(store, lines.where(F.col("feed") != "ft_posting_f"))
    got = loads.load_outcomes(store).collect()
    assert [r.outcome for r in got] == ["FINISH", "ERROR", None, None, None, None]
    assert got[1].rows_processed == 0 and got[2].rows_processed is None
    assert got[1].table_rows == read_table(spark, tiny, "ft_posting_f").count()
    assert got[3].table_rows == read_table(spark, tiny, "md_account_d").count()


@pytest.mark.parametrize("same_checkpoint", [True, False])
def test_a_stream_that_stops_before_its_log_repeats_no_posting(spark, tiny, monkeypatch, same_checkpoint):
    lines = read_table(spark, tiny, FEED_LINES).where(F.col("feed") == "ft_posting_f")
    landing, checkpoint = new_run_folder(spark, "landing"), new_run_folder(spark, "ckpt")
    lines.write.parquet(landing)
    store = LedgerStore.scratch(spark)
    with monkeypatch.context() as broken:
        broken.setattr(store, "log", lambda *a, **b: 1 / 0)
        with pytest.raises(Exception):
            streams.ingest_postings(store, landing, checkpoint)
    assert store.read(streams.RECEIVED).count() > 0
    got = streams.ingest_postings(store, landing, checkpoint if same_checkpoint else new_run_folder(spark, "ckpt"))
    spec = FEEDS["ft_posting_f"]
    assert bag(got.collect(), spec.names) == bag(loads.typed_feed(lines, spec).collect(), spec.names)
