"""Connected components of a link table, by alternating large-star and small-star rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwatch.llm.texts import saved


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, root) for every node with a link, root being the smallest node reachable; roots of
    their own component are left out.

    Each round points all neighbours of a node to the smallest of them. Work per round follows the
    number of links, and the number of rounds the logarithm of the longest chain.
    """
    stars = saved(links.where(F.col(a) != F.col(b))
                  .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct())
    before = None
    while True:
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return stars
        before = now
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = (both.where("root > node").join(least, "node")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node")
        stars = saved(small.select("node", F.col("least").alias("root"))
                      .unionByName(small.where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root")))
                      .distinct())
