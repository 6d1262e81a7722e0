"""The report stream gives the batch result for any order and grouping of files, repeated
deliveries and restarts."""


import pytest

from ledgerwerk import entrypoints as q
from ledgerwerk.operators.report import REPORT_COLUMNS
from ledgerwerk.plans import loads
from ledgerwerk.plans.store import LedgerStore
from ledgerwerk.sources.detail import FEED_LINES, read_table
from ledgerwerk.sources.feeds import FEEDS, LOAD_ORDER
from ledgerwerk.streaming import reports

from .helpers import bag


def test_shuffled_repeated_and_interrupted_deliveries(spark, tiny, tmp_path, monkeypatch):
    rows = read_table(spark, tiny, FEED_LINES).orderBy("file_name", "line_no").collect()
    files = {r.file_name: [] for r in rows if r.feed in LOAD_ORDER}
    for r in rows:
        if r.feed in LOAD_ORDER:
            files[r.file_name].append(bytes(r.line) + b"\n")
    landing = tmp_path / "landing"
    landing.mkdir()
    store = LedgerStore.scratch(spark)
    loads.init_detail(store, tiny, replaced=("ft_posting_f",))

    def deliver(names):
        for name in names:
            (landing / name).write_bytes(b"".join(files[name]))

    # The newest files come first; the run stops before its files are logged.
    names = sorted(files, reverse=True)
    deliver(names[::2])
    with monkeypatch.context() as patch:
        patch.setattr(reports, "_refresh_marts", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(Exception, match="stopped"):
            reports.keep_report_current(store, str(landing), str(tmp_path / "a"))
    reports.keep_report_current(store, str(landing), str(tmp_path / "a"))
    deliver(names[1::2])
    # Without its checkpoint, the stream sees every file again.
    got = reports.keep_report_current(store, str(landing), str(tmp_path / "b"))
    assert bag(got.collect(), REPORT_COLUMNS) == bag(q.feeds_to_report(spark, tiny).collect(), REPORT_COLUMNS)

    plain = LedgerStore.scratch(spark)
    loads.init_detail(plain, tiny, replaced=("ft_posting_f",))
    loads.load_all(plain, read_table(spark, tiny, FEED_LINES))
    for feed in LOAD_ORDER:
        columns = FEEDS[feed].names
        assert bag(store.read(FEEDS[feed].table).collect(), columns) == bag(plain.read(FEEDS[feed].table).collect(), columns)

    (landing / "ft_balance_f_99999999.csv").write_bytes(b"ON_DATE;ACCOUNT_RK\n01.01.2018;none\n")  # a made-up bad value
    with pytest.raises(Exception, match="not a number"):
        reports.keep_report_current(store, str(landing), str(tmp_path / "b"))
