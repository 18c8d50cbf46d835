"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.session import shared_root


def connected_components(links: DataFrame) -> DataFrame:
    """id and component (the smallest id reachable) of every node of links (a, b).

    Alternates two steps that replace the links of a node by links to its
    smallest neighbour: first for its larger neighbours, then for its smaller
    ones. The number of rounds grows with the logarithm of the longest chain.
    Each round is checkpointed; only a count and a checksum reach the driver.
    """
    shared_root(links.sparkSession)  # names the checkpoint folder of a local session
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        ends = F.explode(F.array("a", "b")).alias("end")
        stars = (
            larger.join(lowest, "a").select(ends, "low").where("end <> low").distinct()
            .select(F.col("end").alias("a"), F.col("low").alias("b")).checkpoint()
        )
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
