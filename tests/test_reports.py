"""Report export format, the report-against-import diff and the audit counts."""

import collections

from pyspark.sql import functions as F

from ledgerwerk import entrypoints as q
from ledgerwerk.functions.constants import MART_HI, MART_LO
from ledgerwerk.functions.dates import days
from ledgerwerk.operators.report import REPORT_COLUMNS


def test_export_lines_are_sorted_plain_and_complete(spark, tiny):
    lines = sorted((r.line_no, r.line) for r in q.export_form101(spark, tiny).collect())
    assert lines[0] == (1, ";".join(REPORT_COLUMNS))
    assert [n for n, _ in lines] == list(range(1, len(lines) + 1))
    rows = [line.split(";") for _, line in lines[1:]]
    assert all(len(r) == 17 for r in rows)
    assert rows == sorted(rows, key=lambda r: (r[0], r[2], r[3], r[4]))
    measures = [v for r in rows for v in r[5:]]
    assert "0.00000000" in measures
    assert all("E" not in v and len(v.split(".")[1]) == 8 for v in measures)


def test_audit_counts_match_the_marts_day_by_day(spark, tiny):
    audit = {(r.table_name, r.slice_date): r.rows_processed for r in q.load_audit_counts(spark, tiny).collect()}
    turnover = collections.Counter(r.on_date for r in q.turnover_backfill(spark, tiny).select("on_date").collect())
    balance = collections.Counter(r.on_date for r in q.balance_backfill(spark, tiny).select("on_date").collect())
    for d in days(MART_LO, MART_HI):
        assert audit[("DM.DM_ACCOUNT_TURNOVER_F", d)] == turnover.get(d, 0)
        assert audit[("DM.DM_ACCOUNT_BALANCE_F", d)] == balance.get(d, 0)
    assert all(k[1] is not None for k in audit) and len(audit) == 2 * len(days(MART_LO, MART_HI))


def test_replacing_one_day_keeps_the_others(spark, tiny):
    import datetime as dt

    before = q.turnover_backfill(spark, tiny)
    after = q.replace_turnover_day(spark, tiny, dt.date(2018, 3, 5))
    key = F.col("on_date") != F.lit(dt.date(2018, 3, 5))
    assert sorted(map(str, before.where(key).collect())) == sorted(map(str, after.where(key).collect()))


def test_import_with_junk_fails_cleanly_or_nulls_it(spark, tiny):
    import pytest

    from ledgerwerk.plans.loads import LoadError
    from ledgerwerk.plans.store import LedgerStore
    from ledgerwerk.sources import report_csv
    from ledgerwerk.sources.detail import read_table

    lines = read_table(spark, tiny, "feed_lines")
    junk_files = [r.file_name for r in lines.where(F.col("feed") == "f101_report")
                  .where(F.decode("line", "utf-8").contains("none")).select("file_name").distinct().collect()]
    if not junk_files:
        pytest.skip("no edited report with junk values")
    name = junk_files[0]
    store = LedgerStore.scratch(spark)
    good = report_csv.import_form101(store, lines, "f101_report_modified_1.csv")
    before = sorted(map(str, good.collect()))
    with pytest.raises(LoadError):
        report_csv.import_form101(store, lines, name)
    assert sorted(map(str, store.read("dm.dm_f101_round_f_v2").select(*REPORT_COLUMNS).collect())) == before
    assert store.log_rows().where(F.col("event_type") == "IMPORT_ERROR").count() == 1
    nulled = report_csv.import_form101(store, lines, name, on_error="null")
    data_lines = lines.where((F.col("file_name") == name) & (F.col("line_no") > 1)).count()
    assert nulled.count() == data_lines
    assert nulled.where(F.col("balance_out_total").isNull()).count() >= 1
