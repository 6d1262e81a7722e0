"""Where money can have gone from one account: trails of postings in order of time.

A posting moves money from its debit to its credit account.  A trail leaves an account on
the day it arrived there or later.  The search goes by number of postings: each round
extends the trails that last reached an account earlier than any before them, since a later
arrival by no fewer postings opens no new way.  The round in which an account is first
reached is the length of its shortest trail; its earliest arrival may come rounds later.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.scratch import checkpoint_root
from .sizing import broadcast_if_small


def money_moves(postings: DataFrame, start_day: dt.date) -> DataFrame:
    """Distinct ``sender, receiver, day`` of postings that move money from ``start_day`` on."""
    return postings.where(
        (F.col("oper_date") >= F.lit(start_day)) & (F.col("credit_amount") > 0)
        & F.col("debet_account_rk").isNotNull() & F.col("credit_account_rk").isNotNull()
        & (F.col("debet_account_rk") != F.col("credit_account_rk"))
    ).select(
        F.col("debet_account_rk").alias("sender"), F.col("credit_account_rk").alias("receiver"), F.col("oper_date").alias("day")
    ).distinct()


def money_trail(postings: DataFrame, start_account: int, start_day: dt.date) -> DataFrame:
    """Every account that money from ``start_account`` can have reached: ``first_day`` and
    ``fewest_postings``.  Each round's result is staged in the checkpoint folder."""
    checkpoint_root(postings.sparkSession)
    moves = money_moves(postings, start_day).checkpoint()
    reached = postings.sparkSession.createDataFrame(
        [(start_account, start_day, 0, 0)], "account_rk bigint, first_day date, fewest_postings int, improved int"
    )
    length = 0
    while True:
        latest = reached.where(F.col("improved") == length).select("account_rk", "first_day")
        if latest.isEmpty():
            return reached.where(F.col("account_rk") != start_account).drop("improved")
        length += 1
        onward = (
            moves.join(broadcast_if_small(latest), (F.col("sender") == F.col("account_rk")) & (F.col("day") >= F.col("first_day")))
            .groupBy(F.col("receiver").alias("account_rk"))
            .agg(F.min("day").alias("day"))
        )
        earlier = F.col("first_day").isNull() | (F.col("day") < F.col("first_day"))
        reached = reached.join(onward, "account_rk", "full").select(
            "account_rk",
            F.least("first_day", "day").alias("first_day"),
            F.coalesce("fewest_postings", F.lit(length)).alias("fewest_postings"),
            F.when(F.col("day").isNotNull() & earlier, length).otherwise(F.col("improved")).alias("improved"),
        ).checkpoint()
