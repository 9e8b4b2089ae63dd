"""Connected components of links that stay spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node, as (node, component).

    links has columns a and b. Each turn hangs every node's neighbours below the smallest of
    them, first the larger neighbours and then the smaller ones, so that long chains shorten
    and hubs never gather their links in one task. Nodes without links are not in the result.
    """
    pairs = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).where("node > to")
    pairs, seen = materialize(pairs.distinct()), None
    while True:
        both = pairs.unionByName(pairs.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least(F.col("node"), F.min("to")).alias("least"))
        large = both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        large = large.unionByName(least.where("least < node").select("node", F.col("least").alias("to"))).where("node > to").distinct()
        least = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(least, "node").where("to > least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        pairs = materialize(small.unionByName(least.select("node", F.col("least").alias("to"))).distinct())
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == seen:
            return pairs.select("node", F.col("to").alias("component"))
        seen = state
