"""What late postings and delivered master data change equals a full comparison."""

from pyspark.sql import functions as F
from ledgerwerk.plans import loads
from ledgerwerk.plans.store import LedgerStore
from ledgerwerk.sources.detail import FEED_LINES, read_table

from .helpers import bag


def test_changed_values_equal_comparing_the_tables(spark, tiny):
    lines = read_table(spark, tiny, FEED_LINES)
    for feed, day, number in (("md_account_d", "data_actual_date", "account_rk"), ("ft_balance_f", "on_date", "account_rk")):
        store = LedgerStore.scratch(spark)
        store.overwrite(f"ds.{feed}", read_table(spark, tiny, feed))
        before = {(r[number], r[day]): r.asDict() for r in store.read(f"ds.{feed}").collect()}
        loads.load_feed(store, lines, feed, record_changes=True)
        text = lambda v: None if v is None else f"{v:.8f}" if hasattr(v, "quantize") else str(v)
        want = []
        for r in store.read(f"ds.{feed}").collect():
            old = before.get((r[number], r[day]))
            want += [
                (feed, r[number], r[day], "update" if old else "insert", c, text(old and old[c]), text(r[c]))
                for c in r.asDict() if c not in (day, number) and (old or {}).get(c) != r[c]
            ]
        changes = store.read("logs.value_changes")
        assert want and bag(changes.drop("run_id").collect()) == bag(want)
        again = store.new_run()
        loads.load_feed(store, lines, feed, record_changes=True)
        assert changes.sparkSession.table(store.name("logs.value_changes")).where(F.col("run_id") == again).isEmpty()
