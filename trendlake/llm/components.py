"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.running import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node it can reach) for every node of ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: link all larger neighbours of
    a node to its least neighbour, then all smaller ones.  The links end as one
    star per component.  Each step aggregates to one row per node before it
    joins, so a node with very many links needs no large group; the number of
    turns grows with the logarithm of a component's size.  Self-links and
    repeated links are allowed.
    """
    ends = F.array(F.least("a", "b"), F.greatest("a", "b"))
    links = links.select(ends[0].alias("low"), ends[1].alias("high")).where("low < high").distinct()
    links, before = checkpointed(links), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("low", "high"))).first()
        if state == before:
            break
        before = state
        both = links.union(links.select(F.col("high").alias("low"), F.col("low").alias("high"))).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
        larger = both.join(least, "node").where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        larger = larger.distinct()
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high").select(
            F.inline(
                F.array(
                    F.struct(F.col("least").alias("low"), F.col("high").alias("high")),
                    F.struct(F.col("least").alias("low"), F.col("low").alias("high")),
                )
            )
        )
        links = checkpointed(smaller.where("low < high").distinct())
    members = links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("component"))
    return members.union(links.select("low", F.col("low").alias("component")).distinct())
