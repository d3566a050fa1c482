"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from chronoflow.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (a, b) with the smallest node of its component: (node, root).

    Alternates the large-star and small-star steps, which link every node to the smallest known
    neighbour, until no edge changes.  Hot nodes are pre-aggregated and their joins can be split;
    no neighbour list is gathered anywhere.
    """
    down = lambda df: df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links, before = stored(down(edges), "links"), None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = down(large.union(lowest.where("low < a").select("a", "low")))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest)
        seen = Observation()
        links = stored(down(small).observe(seen, F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")), "links")
        if seen.get == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = seen.get
