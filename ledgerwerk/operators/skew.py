"""Joins of a large, skewed fact table to a lookup with one row per key.

A clearing account can sit on a third of all postings, so a plain shuffle join on the
account would send a third of the rows to one task.  Hot keys are found in one pass with
``DataFrame.stat.freqItems`` (no false negatives, at most ``1 / support`` values), rows of
hot keys are spread over ``salts`` buckets, and only the lookup rows of hot keys are
replicated once per bucket.  Cold keys join as usual.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is hot when it may hold at least this share of the rows.
HOT_SUPPORT = 0.01
# Buckets a hot key's rows are spread over.
SALTS = 64


def hot_values(df: DataFrame, columns: list[str], support: float = HOT_SUPPORT) -> dict[str, list]:
    """Per column, the values that may hold at least ``support`` of the rows.

    Bounded: at most ``1 / support`` values per column reach the driver.
    """
    row = df.stat.freqItems(columns, support).first()
    return {c: [v for v in (row[f"{c}_freqItems"] or []) if v is not None] for c in columns}


def salted_left_join(
    big: DataFrame,
    lookup: DataFrame,
    on: list[tuple[str, str]],
    hot: list,
    salts: int = SALTS,
) -> DataFrame:
    """``big`` left-joined to ``lookup`` on column pairs ``on``; the first pair's column
    carries the hot values.  Each row of ``big`` matches at most one lookup row per key.
    """
    big_key, lookup_key = on[0]
    if not hot:
        cond = None
        for b, lk in on:
            part = F.col(b) == F.col(lk)
            cond = part if cond is None else cond & part
        return big.join(lookup, cond, "left")
    salt_name = f"__salt_{big_key}"
    # Round-robin over a stable row position: copies of one row are spread too, and a
    # recomputed task assigns the same buckets.
    row_salt = F.when(F.col(big_key).isin(hot), F.pmod(F.monotonically_increasing_id(), F.lit(salts))).otherwise(
        F.lit(0)
    )
    lookup_salts: Column = F.when(
        F.col(lookup_key).isin(hot), F.sequence(F.lit(0), F.lit(salts - 1))
    ).otherwise(F.array(F.lit(0)))
    salted_big = big.withColumn(salt_name, row_salt.cast("int"))
    salted_lookup = lookup.withColumn(f"{salt_name}_l", F.explode(lookup_salts))
    cond = F.col(salt_name) == F.col(f"{salt_name}_l")
    for b, lk in on:
        cond = cond & (F.col(b) == F.col(lk))
    return salted_big.join(salted_lookup, cond, "left").drop(salt_name, f"{salt_name}_l")
