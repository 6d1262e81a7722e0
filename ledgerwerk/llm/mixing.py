"""A training mix of several sources by weighted fair queueing.

Every source sends its documents in shuffled order, up to ``repeats`` times over. A
document's virtual finish time is the number of words that its source has sent by its end,
divided by the source's weight. All documents are sorted by that time over the whole
cluster, and the line is cut where the budget of words is reached. A source that has sent
everything leaves its share of the budget to the others, by weight. That gives each
source's target; where the target falls inside a document, the document is divided there,
so long documents don't push a source off its target.

Words are runs of characters other than ASCII white space. NULL and empty texts have none
and are never taken. A NULL source is a source of its own, ranked last. Repeated rows are
documents like any other. The order depends on the rows alone, so reruns agree.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwerk.plans.scratch import new_run_folder

#: Rows of a source that are put in order within one task.
BUCKET_ROWS = 50_000
WORD = r"[^\x20\x09-\x0D]+"
#: The order of the line; ties of finish times go by the shuffled order.
ORDER = ("finish", "shuffled", "row")


def _weights(sizes: DataFrame, cycle: tuple[int, ...], share: float, repeats: int) -> DataFrame:
    """Per source, from its size: ``weight``, ``target`` and its whole words, ``quota``.

    One narrow row for each source meets in a task. Sources run dry in the order of size by
    weight; the budget that is left then, by the weight that is left, is the time at which
    the next source would stop."""
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, cycle)), (rank % len(cycle) + 1).cast("int"))
    dry = repeats * F.col("source_size") / F.col("weight")
    earlier = Window.orderBy("dry", F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    sent = F.coalesce(repeats * F.sum("source_size").over(earlier), F.lit(0))
    left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    stop = (share * F.sum("source_size").over(everything) - sent) / left
    timed = sizes.withColumn("weight", weight).withColumn("dry", dry).withColumn("stop", stop)
    timed = timed.withColumn("stop", F.max(F.when(F.col("stop") <= F.col("dry"), F.col("stop"))).over(everything))
    most = (repeats * F.col("source_size")).cast("double")
    timed = timed.withColumn("target", F.least(most, F.coalesce(F.col("weight") * F.col("stop"), most)))
    return timed.select("source", "source_size", "weight", "target", F.floor("target").alias("quota"))


def _pieces(repeats: int) -> Column:
    """A document's parts in the line: one each time that it is sent, two where its
    source's quota divides it."""

    def sent(turn: Column) -> Column:
        start = F.col("before") + turn * F.col("source_size")
        end = start + F.col("size")
        cut = F.least(end, F.greatest(start, F.col("quota")))
        return F.array(*[
            F.struct((high - low).alias("words"), (high / F.col("weight")).alias("finish")) for low, high in ((start, cut), (cut, end))
        ])

    parts = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), sent))
    return F.filter(parts, lambda part: part["words"] > 0)


def mixed_line(docs: DataFrame, cycle: tuple[int, ...] = (5, 2, 1), share: float = 1.5, repeats: int = 2) -> tuple[DataFrame, Column]:
    """All documents' parts, stored in the order of their finish times, and the condition
    that a part lies within the budget.

    The sources' weights are the numbers of ``cycle`` over and over, by source. The budget is
    ``share`` times all words. ``row`` tells the documents apart."""
    spark = docs.sparkSession
    folder = new_run_folder(spark, "mix")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    docs.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id", "text").alias("shuffled")).write.parquet(f"{folder}/sizes")
    sized = spark.read.parquet(f"{folder}/sizes")

    # A source's documents are put in order bucket by bucket, so none meets in one task.
    bits = max(math.ceil(math.log2(sized.count() / BUCKET_ROWS + 1)), 1)
    sized = sized.withColumn("bucket", F.shiftrightunsigned("shuffled", 64 - bits)).withColumn("row", F.monotonically_increasing_id())
    buckets = sized.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("earlier", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    weights = _weights(buckets.groupBy("source").agg(F.sum("words").alias("source_size")), cycle, share, repeats)
    weights.write.parquet(f"{folder}/weights")
    weights = spark.read.parquet(f"{folder}/weights")
    told = buckets.join(weights.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).select(
        F.col("source").alias("s"), F.col("bucket").alias("b"), "earlier", "source_size", "weight", "target", "quota"
    )
    own = Window.partitionBy("source", "bucket").orderBy("shuffled", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.join(told, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b"))).withColumn(
        "before", F.col("earlier") + F.sum("size").over(own) - F.col("size")
    )
    parts = placed.select("row", "doc_id", "size", "source_size", "target", "shuffled", F.explode_outer(_pieces(repeats)).alias("part"))
    flat = parts.select("*", F.coalesce("part.words", F.lit(0)).alias("words"), F.coalesce("part.finish", F.lit(0.0)).alias("finish")).drop("part")
    flat.orderBy(*ORDER).write.parquet(f"{folder}/line")
    line = spark.read.parquet(f"{folder}/line")
    return line, _within(line, weights.agg(F.sum("quota")).first()[0] or 0)


def _within(line: DataFrame, budget: int) -> Column:
    """The condition that the line's words up to and with a row are within the budget.

    Files follow each other in the line's order. Their totals lead to the file in which the
    budget ends; only its rows are counted one by one, to find the first that is beyond."""
    file = F.col("_metadata.file_name")
    files = line.groupBy(file.alias("file")).agg(F.min(F.struct(*ORDER)).alias("first"), F.sum("words").alias("words"))
    files = files.select("file", "words", F.sum("words").over(Window.orderBy("first")).alias("total"))
    end = files.where(F.col("total") > budget).orderBy("total").first()
    if end is None:
        return F.lit(True)
    running = F.sum("words").over(Window.orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0))
    inside = line.where(file == end["file"]).select(*ORDER, (running + end["total"] - end["words"]).alias("total"))
    finish, shuffled, row = inside.where(F.col("total") > budget).orderBy(*ORDER).first()[:3]
    same = F.col("finish") == F.lit(finish)
    after = (F.col("shuffled") > shuffled) | ((F.col("shuffled") == shuffled) & (F.col("row") >= row))
    return ~((F.col("finish") > F.lit(finish)) | (same & after))


def mixture(docs: DataFrame, cycle: tuple[int, ...] = (5, 2, 1), share: float = 1.5, repeats: int = 2) -> DataFrame:
    """The mix in training order: ``doc_id``, the ``words`` taken of it and ``finish``. A
    document occurs once for each time that it is sent."""
    line, within = mixed_line(docs, cycle, share, repeats)
    return line.where(within & (F.col("words") > 0)).select("doc_id", "words", "finish").orderBy("finish")


def mix_report(docs: DataFrame, cycle: tuple[int, ...] = (5, 2, 1), share: float = 1.5, repeats: int = 2) -> DataFrame:
    """Per document: ``doc_id``, ``size``, its source's ``source_size`` and ``target``, and
    ``taken``, the words that the mix takes of it, repeats counted."""
    line, within = mixed_line(docs, cycle, share, repeats)
    taken = F.sum(F.when(within, F.col("words")).otherwise(0))
    return line.groupBy("row", "doc_id", "size", "source_size", "target").agg(taken.alias("taken")).drop("row")
