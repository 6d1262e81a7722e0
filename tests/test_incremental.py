"""Incremental jobs equal a full recomputation; streams equal their batch versions."""

import datetime as dt
from urllib.parse import urlparse

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerwerk.functions.constants import MART_LO
from ledgerwerk.plans import marts
from ledgerwerk.plans.loads import typed_feed
from ledgerwerk.plans.scratch import new_run_folder
from ledgerwerk.plans.store import LedgerStore
from ledgerwerk.sources.detail import FEED_LINES, read_detail, read_table
from ledgerwerk.streaming import feeds as streams

from .helpers import bag

BAL = ("on_date", "account_rk", "balance_out", "balance_out_rub")
TURN = ("on_date", "account_rk", "credit_amount", "credit_amount_rub", "debet_amount", "debet_amount_rub")


def test_single_days_chain_to_the_backfill(spark, tiny):
    detail = read_detail(spark, tiny)
    whole = LedgerStore.scratch(spark)
    marts.build_marts(whole, detail, MART_LO, MART_LO + dt.timedelta(days=5))
    daily = LedgerStore.scratch(spark)
    marts.fill_seed(daily, detail, MART_LO - dt.timedelta(days=1))
    marts.fill_turnover(daily, detail, MART_LO, MART_LO + dt.timedelta(days=5))
    for i in range(6):
        day = MART_LO + dt.timedelta(days=i)
        marts.fill_balances(daily, detail, day, day)
    assert bag(whole.read(marts.BALANCE).collect(), BAL) == bag(daily.read(marts.BALANCE).collect(), BAL)


def test_stored_slices_are_compressed_with_zstd(spark, tiny):
    store = LedgerStore.scratch(spark)
    files = marts.fill_seed(store, read_detail(spark, tiny)).inputFiles()
    codecs = {pq.ParquetFile(urlparse(f).path).metadata.row_group(0).column(0).compression for f in files}
    assert codecs == {"ZSTD"}


def _land(spark, lines, feed):
    landing = new_run_folder(spark, "landing")
    for name in sorted(r.file_name for r in lines.where(F.col("feed") == feed).select("file_name").distinct().collect()):
        lines.where(F.col("file_name") == name).coalesce(1).write.mode("append").parquet(landing)
    return landing


def test_account_stream_restarted_without_checkpoint_keeps_newer_files(spark, tiny):
    from ledgerwerk import entrypoints as q

    lines = read_table(spark, tiny, FEED_LINES)
    landing = _land(spark, lines, "md_account_d")
    store = LedgerStore.scratch(spark)
    store.overwrite("ds.md_account_d", read_table(spark, tiny, "md_account_d"))
    streams.apply_account_files(store, landing, new_run_folder(spark, "ckpt"))
    # A restart that lost its checkpoint sees every file again; older files must not be
    # applied over newer ones.
    again = streams.apply_account_files(store, landing, new_run_folder(spark, "ckpt"))
    batch = q.load_accounts(spark, tiny)
    cols = batch.columns
    assert bag(again.select(*cols).collect(), cols) == bag(batch.collect(), cols)


def test_account_files_in_reverse_order_and_a_second_landing_folder_lose_nothing(spark, tiny):
    from ledgerwerk import entrypoints as q

    lines = read_table(spark, tiny, FEED_LINES).where(F.col("feed") == "md_account_d")
    store = LedgerStore.scratch(spark)
    store.overwrite("ds.md_account_d", read_table(spark, tiny, "md_account_d"))
    names = sorted((r.file_name for r in lines.select("file_name").distinct().collect()), reverse=True)
    for part in (names[: len(names) // 2], names[len(names) // 2 :]):  # each with a new checkpoint
        landing = new_run_folder(spark, "landing")
        lines.where(F.col("file_name").isin(part)).write.parquet(landing)
        got = streams.apply_account_files(store, landing, new_run_folder(spark, "ckpt"))
    batch = q.load_accounts(spark, tiny)
    assert bag(got.select(*batch.columns).collect(), batch.columns) == bag(batch.collect(), batch.columns)


def test_accounts_that_another_load_added_outlive_later_files(spark, tiny):
    lines = read_table(spark, tiny, FEED_LINES).where(F.col("feed") == "md_account_d")
    first, *_, last = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    store = LedgerStore.scratch(spark)
    for name in (first, last):
        landing = new_run_folder(spark, "landing")
        lines.where(F.col("file_name") == name).write.parquet(landing)
        got = streams.apply_account_files(store, landing, new_run_folder(spark, "ckpt"))
        if name == first:
            added = got.limit(1).withColumn("account_rk", F.lit(-5).cast("bigint"))
            store.append("ds.md_account_d", store.stage(added))
    keys = [r.account_rk for r in got.where("account_rk = -5").collect()]
    assert first != last and keys == [-5]


def test_only_local_sessions_make_their_own_shared_folder():
    from types import SimpleNamespace

    import pytest

    from ledgerwerk.plans.scratch import checkpoint_root

    context = SimpleNamespace(getCheckpointDir=lambda: None, master="spark://host:7077")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def test_a_missing_delivery_is_an_error_and_keeps_the_table(spark, tiny):
    import pytest

    from ledgerwerk.plans import loads

    store = LedgerStore.scratch(spark)
    store.overwrite("ds.ft_posting_f", read_table(spark, tiny, "ft_posting_f"))
    lines = read_table(spark, tiny, FEED_LINES).where(F.col("feed") != "ft_posting_f")
    with pytest.raises(loads.LoadError):
        loads.load_feed(store, lines, "ft_posting_f")
    assert store.read("ds.ft_posting_f").count() == read_table(spark, tiny, "ft_posting_f").count()
    assert [r.event_type for r in store.log_rows().orderBy("event_timestamp").collect()] == ["START", "ERROR"]
