"""Keyed tables that delivered files keep current.

Beside each table lies its merged state: per key and column, the latest delivered value with
its file and line.  A batch is merged into it, so files may arrive in any order or twice,
and earlier files are not read again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.upsert import latest_state, merge_latest
from ..plans import published
from ..plans.store import LedgerStore
from ..sources.feeds import FEEDS, FeedSpec


def _state(store: LedgerStore, edition: published.Edition, spec: FeedSpec) -> DataFrame:
    """The delivered values of a keyed table, and as older ones those that it holds now, so
    that rows which other loads added stay."""
    held = latest_state(store.read(spec.table), list(spec.keys), spec.names)
    folder = edition.folders.get((spec.feed, None))
    if folder is None:
        return held
    places = [f"{c}__at" for c in spec.names if c not in spec.keys]
    delivered = {at: F.when(F.col(at)["file_name"] != "", F.col(at)) for at in places}
    return held.unionByName(store.spark.read.parquet(folder).withColumns(delivered))


def merge_tables(store: LedgerStore, typed: dict[str, DataFrame]) -> None:
    """Merge typed lines into the keyed tables of their feeds and write these."""
    edition, folders = published.current_edition(store), {}
    for feed, lines in typed.items():
        spec = FEEDS[feed]
        folders[feed, None] = f"{store.root}/merged/{feed}/{uuid.uuid4().hex}"
        merge_latest(_state(store, edition, spec), lines, list(spec.keys), spec.names).write.parquet(folders[feed, None])
    published.make_current(store, folders)
    for feed in typed:
        store.overwrite(FEEDS[feed].table, store.spark.read.parquet(folders[feed, None]))
