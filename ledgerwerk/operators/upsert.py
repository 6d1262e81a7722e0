"""Keyed upsert: apply delivered lines to a keyed table, the last line winning.

Lines apply in delivery order (``file_name``, then ``line_no``).  For every key and
column, the value comes from the latest line whose file *has* that column in its header
(a NULL there does overwrite); columns no file of the key carries keep the table's old
value, or NULL for a new key.  The latest-line pick is an aggregation per key, so the
work is one shuffle of the updates and one join to the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import plain_amount


def latest_per_key(updates: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Per key: for each column, the value of the latest line carrying it, and whether
    any line carried it (``<c>__in``)."""
    order = F.struct("file_name", "line_no")
    aggs = []
    for c in columns:
        if c in keys:
            continue
        aggs += [
            F.max_by(F.col(c), F.when(F.col(f"{c}__in"), order)).alias(c),
            F.max(F.col(f"{c}__in").cast("int")).alias(f"{c}__in"),
        ]
    return updates.groupBy(*keys).agg(*aggs)


def upsert(target: DataFrame, updates: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """The table after applying ``updates`` (typed lines with ``<c>__in`` flags)."""
    latest = latest_per_key(updates, keys, columns).withColumn("__new", F.lit(True))
    old = target.select(*keys, *[F.col(c).alias(f"{c}__old") for c in columns if c not in keys])
    merged = old.join(latest, keys, "full")
    out = []
    for c in columns:
        if c in keys:
            out.append(F.col(c))
        else:
            carried = F.coalesce(F.col(f"{c}__in"), F.lit(0)) == 1
            out.append(F.when(carried, F.col(c)).otherwise(F.col(f"{c}__old")).alias(c))
    return merged.select(*out)


def value_changes(target: DataFrame, updates: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """What :func:`upsert` would change: one row per key and column whose value differs.

    Output: the keys, ``change`` (``insert`` for a new key, else ``update``), ``column_name``
    and ``old_value``, ``new_value`` as text.  Values overwritten within the delivery or
    rewritten unchanged don't appear, so applying the same delivery again gives no rows."""
    latest = latest_per_key(updates, keys, columns)
    others = [c for c in columns if c not in keys]
    old = target.select(*keys, *[F.col(c).alias(f"{c}__old") for c in others], F.lit(True).alias("__stored"))
    types = dict(target.dtypes)
    text = lambda c, kind: plain_amount(c) if kind.startswith("decimal") else F.col(c).cast("string")
    cells = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), text(f"{c}__old", types[c]).alias("old_value"), text(c, types[c]).alias("new_value"),
            ((F.col(f"{c}__in") == 1) & ~F.col(c).eqNullSafe(F.col(f"{c}__old"))).alias("differs"),
        )
        for c in others
    ])
    change = F.when(F.col("__stored"), "update").otherwise("insert").alias("change")
    rows = latest.join(old, keys, "left").select(*keys, change, F.inline(F.filter(cells, lambda c: c["differs"])))
    return rows.drop("differs")


def latest_state(table: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """A table's values as older than any delivered line: each column with its place
    (``<c>__at``), for :func:`merge_latest`."""
    oldest = F.struct(F.lit("").alias("file_name"), F.lit(0).cast("bigint").alias("line_no"))
    return table.select(*keys, *[x for c in columns if c not in keys for x in (F.col(c), oldest.alias(f"{c}__at"))])


def merge_latest(state: DataFrame, updates: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Per key and column, the value of the latest place in ``state`` or typed ``updates``.

    Merging the same lines again, or in another order, gives the same result."""
    others = [c for c in columns if c not in keys]
    place = F.struct("file_name", "line_no")
    new = updates.select(*keys, *[x for c in others for x in (F.col(c), F.when(F.col(f"{c}__in"), place).alias(f"{c}__at"))])
    latest = [x for c in others for x in (F.max_by(c, f"{c}__at").alias(c), F.max(f"{c}__at").alias(f"{c}__at"))]
    return state.unionByName(new).groupBy(*keys).agg(*latest)
