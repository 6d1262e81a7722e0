"""Delivered text files: line numbers over splits, and loads that set bad lines aside."""

from pyspark.sql import functions as F

from ledgerwerk.plans import loads
from ledgerwerk.plans.deliveries import load_delivery
from ledgerwerk.plans.store import LedgerStore
from ledgerwerk.sources.detail import FEED_LINES, read_table
from ledgerwerk.sources.feeds import FEEDS, LOAD_ORDER
from ledgerwerk.sources.files import read_feed_files

from .helpers import bag


def test_line_numbers_count_blank_lines_over_many_splits(spark, tmp_path):
    lines = [b"OPER_DATE;CREDIT_ACCOUNT_RK", b"", b"01.02.2018;1"] + [b"" if i % 7 == 0 else b"x" * (i % 90) + b"\xcf;%d\r" % i for i in range(4000)]
    (tmp_path / "ft_posting_f_1.csv").write_bytes(b"\n".join(lines) + b"\n")
    (tmp_path / "md_currency_d_2.csv").write_bytes(b"a;b\n\n\xcf\xf0\x98")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        got = {(r.feed, r.line_no): bytes(r.line) for r in read_feed_files(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = {("ft_posting_f", i): line for i, line in enumerate(lines, 1)}
    assert got == want | {("md_currency_d", 1): b"a;b", ("md_currency_d", 2): b"", ("md_currency_d", 3): b"\xcf\xf0\x98"}


def test_rejected_lines_leave_the_tables_as_if_never_delivered(spark, tiny):
    lines = read_table(spark, tiny, FEED_LINES)
    # Made-up bad lines: a NULL key, numbers that aren't, a blank line.
    bad = spark.createDataFrame(
        [("md_account_d", 900, "x;y;z;1;2;3;4"), ("ft_posting_f", 901, "a;b;c;d;e"), ("ft_balance_f", 902, "")], "feed string, line_no long, text string"
    )
    names = lines.groupBy("feed").agg(F.min("file_name").alias("file_name"))
    added = bad.join(names, "feed").select("feed", "file_name", "line_no", F.col("text").cast("binary").alias("line"))
    store, clean = LedgerStore.scratch(spark), LedgerStore.scratch(spark)
    loads.init_detail(store, tiny, replaced=("ft_posting_f",))
    loads.init_detail(clean, tiny, replaced=("ft_posting_f",))
    told = load_delivery(store, lines.unionByName(added)).collect()
    loads.load_all(clean, lines)
    for feed in LOAD_ORDER:
        table = FEEDS[feed].table
        assert bag(store.read(table).collect()) == bag(clean.read(table).collect())

    assert bag([(r.feed, r.file_name, r.line_no) for r in told]) == bag(
        [tuple(r) for r in lines.unionByName(added).where("line_no > 1").select("feed", "file_name", "line_no").collect()]
    )
    rejected = {(r.feed, r.line_no): r.bad_columns for r in told if r.outcome == "rejected" and r.feed != "f101_report"}
    assert rejected.keys() == {("md_account_d", 900), ("ft_posting_f", 901), ("ft_balance_f", 902)}
    assert rejected["ft_balance_f", 902] == "account_rk,on_date"
    kept = {(r.feed, r.line_no): bytes(r.line) for r in store.read("ds.rejected_lines").collect()}
    assert kept["ft_posting_f", 901] == b"a;b;c;d;e"
    reports = {(r.file_name, r.outcome) for r in told if r.feed == "f101_report" and r.outcome != "rejected"}
    assert {outcome for name, outcome in reports if name == max(n for n, _ in reports)} == {"loaded"}
    assert not any(r.outcome == "superseded" for r in told if r.feed == "ft_posting_f")
