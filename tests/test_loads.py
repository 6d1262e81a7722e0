"""Feed parsing, typed loads, upserts, slice replacement and the report round trip.

All feed lines here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerwerk.functions.constants import MART_HI, MART_LO
from ledgerwerk.plans import loads, marts
from ledgerwerk.plans.store import LedgerStore
from ledgerwerk.sources import report_csv
from ledgerwerk.sources.feeds import parse_feed_lines

from .builders import D, money

SCHEMA = "feed string, file_name string, line_no bigint, line binary"


def feed(spark, files):
    """``files``: {file_name: (feed, [line bytes or text, ...])}."""
    rows = []
    for name, (kind, lines) in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((kind, name, i, line if isinstance(line, bytes) else line.encode("utf-8")))
    return spark.createDataFrame(rows, SCHEMA)


def test_values_bind_by_header_name(spark):
    lines = feed(spark, {
        "p_1.csv": ("ft_posting_f", [" CREDIT_ACCOUNT_RK ;Oper_Date;debet_account_rk", "1;01.01.2018;2;extra", "3"]),
    })
    got = {(r.line_no, r.column_name): r.value for r in parse_feed_lines(lines).collect()}
    assert got[(2, "credit_account_rk")] == "1"
    assert got[(2, "oper_date")] == "01.01.2018"
    assert got[(3, "oper_date")] is None
    assert (2, "extra") not in got and len(got) == 6


def test_windows_1251_and_byte_order_mark(spark):
    # A made-up currency name in windows-1251 with the undefined byte 0x98.
    name = "Рубль".encode("cp1251") + b" \x98"
    lines = feed(spark, {
        "c.csv": ("md_currency_d", [b"CURRENCY_RK;CURRENCY_NAME", b"51;" + name]),
        "r.csv": ("f101_report", [b"\xef\xbb\xbffrom_date;chapter", b"01.01.2018;x"]),
    })
    got = {(r.file_name, r.column_name): r.value for r in parse_feed_lines(lines).collect()}
    assert got[("c.csv", "currency_name")] == "Рубль �"
    assert ("r.csv", "from_date") in got


def test_upsert_last_line_wins_and_absent_columns_keep_old_values(spark):
    store = LedgerStore.scratch(spark)
    store.overwrite("ds.ft_balance_f", spark.createDataFrame(
        [(D(2017, 12, 31), 1, 51, money(5)), (D(2017, 12, 31), 2, 52, money(6))],
        "on_date date, account_rk bigint, currency_rk bigint, balance_out decimal(23,8)"))
    lines = feed(spark, {
        "b_1.csv": ("ft_balance_f", ["ON_DATE;ACCOUNT_RK;BALANCE_OUT", "31.12.2017;1;7", "31.12.2017;1;8", "31.12.2017;3; "]),
    })
    assert loads.load_feed(store, lines, "ft_balance_f") == 3
    got = {r.account_rk: (r.currency_rk, r.balance_out) for r in store.read("ds.ft_balance_f").collect()}
    assert got == {1: (51, money(8)), 2: (52, money(6)), 3: (None, None)}


def test_bad_number_fails_the_load_and_leaves_the_table(spark):
    store = LedgerStore.scratch(spark)
    store.overwrite("ds.ft_balance_f", spark.createDataFrame(
        [(D(2017, 12, 31), 1, 51, money(5))], "on_date date, account_rk bigint, currency_rk bigint, balance_out decimal(23,8)"))
    lines = feed(spark, {"b.csv": ("ft_balance_f", ["ON_DATE;ACCOUNT_RK;BALANCE_OUT", "31.12.2017;1;abc"])})
    with pytest.raises(loads.LoadError):
        loads.load_feed(store, lines, "ft_balance_f")
    assert [r.balance_out for r in store.read("ds.ft_balance_f").collect()] == [money(5)]
    events = [r.event_type for r in store.log_rows().orderBy("event_timestamp").collect()]
    assert events[-1] == "ERROR"


def test_load_all_stops_at_the_first_failed_feed(spark):
    store = LedgerStore.scratch(spark)
    lines = feed(spark, {
        "b.csv": ("ft_balance_f", ["ON_DATE;ACCOUNT_RK;BALANCE_OUT", "31.12.2017;1;1", "31.12.2017;1;2", "31.12.2017;2;3"]),
        "p.csv": ("ft_posting_f", ["OPER_DATE;CREDIT_ACCOUNT_RK", "01.01.2018;x"]),
    })
    log = [(r.table_name, r.event_type, r.rows_processed) for r in loads.load_all(store, lines).collect()]
    assert ("DS.FT_BALANCE_F", "FINISH", 3) in log
    assert ("DS.FT_POSTING_F", "ERROR", 0) in log
    assert not any(t == "DS.MD_CURRENCY_D" for t, _, _ in log)


def test_replacing_a_slice_leaves_other_slices_and_clears_empty_ones(spark):
    store = LedgerStore.scratch(spark)
    schema = "on_date date, account_rk bigint, balance_out decimal(23,8), balance_out_rub decimal(23,8)"
    first = spark.createDataFrame([(D(2018, 1, 1), 1, money(1), money(1)), (D(2018, 1, 2), 1, money(2), money(2))], schema)
    store.replace_slices("dm.dm_account_balance_f", first, [D(2018, 1, 1), D(2018, 1, 2)])
    counts = store.replace_slices("dm.dm_account_balance_f", first.limit(0), [D(2018, 1, 2)])
    assert counts == {D(2018, 1, 2): 0}
    # A mistyped year is a slice like any other, also next to a stored one that empties.
    store.replace_slices("dm.dm_account_balance_f", first.where("on_date = '2018-01-02'"), [D(2018, 1, 2)])
    odd = first.limit(1).withColumn("on_date", F.lit(D(2108, 1, 2)))
    assert store.replace_slices("dm.dm_account_balance_f", odd, [D(2108, 1, 2), D(2018, 1, 2)]) == {D(2108, 1, 2): 1, D(2018, 1, 2): 0}
    store.replace_slices("dm.dm_account_balance_f", odd.limit(0), [D(2108, 1, 2)])
    assert [r.on_date for r in store.read("dm.dm_account_balance_f").collect()] == [D(2018, 1, 1)]


def test_export_then_import_gives_the_same_report(spark, tiny):
    from ledgerwerk.sources.detail import read_detail

    store = LedgerStore.scratch(spark)
    report = marts.all_months(store, read_detail(spark, tiny))
    path = f"{store.root}/export"
    lines = report_csv.export_form101(store, path)
    assert lines.where(F.col("line_no") == 1).collect()[0].line.startswith("from_date;to_date;chapter")
    raw = lines.select(F.lit("f101_report").alias("feed"), F.lit("f.csv").alias("file_name"), "line_no",
                       F.encode("line", "utf-8").alias("line"))
    back = report_csv.import_form101(store, raw, "f.csv")
    cols = report.columns
    assert sorted(map(tuple, back.select(*cols).collect())) == sorted(map(tuple, report.select(*cols).collect()))


def test_a_rerun_of_the_marts_changes_nothing(spark, tiny):
    from ledgerwerk.sources.detail import read_detail

    store = LedgerStore.scratch(spark)
    detail = read_detail(spark, tiny)
    marts.build_marts(store, detail)
    before = sorted(map(tuple, store.read(marts.BALANCE).collect()))
    marts.build_marts(store, detail)
    assert sorted(map(tuple, store.read(marts.BALANCE).collect())) == before
    assert store.read(marts.BALANCE).where(F.col("on_date") == MART_LO - dt.timedelta(days=1)).count() > 0
    assert store.read(marts.TURNOVER).where(~F.col("on_date").between(MART_LO, MART_HI)).count() == 0


def test_delivered_files_are_read_as_numbered_lines_across_splits(spark, tmp_path):
    from ledgerwerk.sources.files import read_feed_files

    # A made-up balance file, large enough to be split into several parts.
    body = "".join(f"31.12.2017;{i};51;{i}.5\n" for i in range(1, 200))
    (tmp_path / "ft_balance_f_1.csv").write_bytes(("ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT\n" + body).encode())
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "512")
    try:
        lines = read_feed_files(spark, str(tmp_path), "ft_balance_f")
        numbers = sorted(r.line_no for r in lines.collect())
    finally:
        spark.conf.set(key, before)
    assert numbers == list(range(1, 201))
    store = LedgerStore.scratch(spark)
    assert loads.load_feed(store, lines, "ft_balance_f") == 199
    assert store.read("ds.ft_balance_f").where(F.col("account_rk") == 7).first().balance_out == money(7.5)


def test_exported_file_imports_from_storage(spark, tiny):
    from ledgerwerk.sources.detail import read_detail

    store = LedgerStore.scratch(spark)
    report = marts.all_months(store, read_detail(spark, tiny))
    path = f"{store.root}/export"
    report_csv.export_form101(store, path)
    back = report_csv.import_form101_file(store, path)
    cols = report.columns
    assert sorted(map(str, back.select(*cols).collect())) == sorted(map(str, report.select(*cols).collect()))
