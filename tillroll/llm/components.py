"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources import storage


def connected_components(edges: DataFrame) -> DataFrame:
    """Each linked node's ``component``: the smallest node it is connected to.

    ``edges`` has long columns ``a`` and ``b``; loops, repeats and nulls are
    ignored. Alternates large-star and small-star steps, which point every
    neighbour of a node at the smallest one, until only stars are left. Both
    steps aggregate before they shuffle, and each pass ends in a reliable
    checkpoint in the cluster's shared folder.
    """
    spark = edges.sparkSession
    stars = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct()
    stars, before = storage.cut_lineage(spark, stars), None
    while True:
        total = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if total == before or total[0] == 0:
            return stars.select("node", F.col("low").alias("component")).unionByName(
                stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        before = total
        both = stars.unionByName(stars.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.min("low").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = both.where("low > node").join(least, "node").select(F.col("low").alias("node"), F.col("least").alias("low"))
        large = large.unionByName(stars.join(least, "node").select("node", F.col("least").alias("low"))).distinct()
        least = large.groupBy("node").agg(F.min("low").alias("least"))
        small = large.join(least, "node").where("low <> least").select(F.col("low").alias("node"), F.col("least").alias("low"))
        small = small.unionByName(least.select("node", F.col("least").alias("low"))).where("node <> low").distinct()
        stars = storage.cut_lineage(spark, small)
