"""The hot-key salted join returns exactly what a plain left join returns."""

from pyspark.sql import functions as F

from ledgerwerk.operators.skew import hot_values, salted_left_join

from .helpers import bag


def test_salted_join_equals_plain_join_with_a_hot_key_and_copies(spark):
    # Made-up facts: key 1 holds a third of the rows, and many rows are exact copies.
    facts = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 50 + 2).cast("bigint").alias("k"),
        (F.col("id") % 7).cast("int").alias("d"),
        F.lit("x").alias("payload"),
    )
    lookup = spark.range(0, 60).select(
        F.col("id").cast("bigint").alias("lk"), F.lit(3).cast("int").alias("ld"), (F.col("id") * 10).alias("value")
    )
    hot = hot_values(facts, ["k"])["k"]
    assert 1 in hot
    salted = salted_left_join(facts, lookup, [("k", "lk"), ("d", "ld")], hot, salts=8)
    plain = facts.join(lookup, (F.col("k") == F.col("lk")) & (F.col("d") == F.col("ld")), "left")
    cols = ["k", "d", "payload", "lk", "ld", "value"]
    assert bag(salted.select(*cols).collect(), cols) == bag(plain.select(*cols).collect(), cols)
