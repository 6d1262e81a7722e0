"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwerk.plans.scratch import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is linked to over any number of
    ``links`` (columns ``low`` and ``high``). Every round takes over the smallest root
    among neighbours, then that root's own root, so rounds grow with the logarithm of a
    component's width. Rounds are cut by checkpoints in the shared folder."""
    checkpoint_root(links.sparkSession)
    both = links.select(F.col("low").alias("node"), F.col("high").alias("other")).union(links.select("high", "low")).checkpoint()
    roots = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root")).checkpoint()
    while True:
        near = both.join(roots.select(F.col("node").alias("other"), "root"), "other").groupBy("node").agg(F.min("root").alias("near"))
        nearer = roots.join(near, "node").select("node", F.least("root", "near").alias("root"), F.col("root").alias("before"))
        own = nearer.select(F.col("node").alias("root"), F.col("root").alias("next"))
        stepped = nearer.join(own, "root").select("node", F.least("root", "next").alias("root"), "before").checkpoint()
        if stepped.where("root <> before").isEmpty():
            return stepped.select("node", "root")
        roots = stepped.select("node", "root")
