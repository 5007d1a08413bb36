"""Connected components of a link table, by alternating large-star and small-star steps.

Each step hangs the neighbours of a node from the smallest node it knows. The links end as stars
around the smallest node of every component, after a number of rounds that grows with the
logarithm of the component size. Every round is a few joins and aggregations over the links, and
its result is checkpointed, so neither the plan nor the work lost with an executor grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.runtime import cut_lineage


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node from the smallest of the node and its neighbours."""
    both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.filter("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.least("node", "least").alias("low")))


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours from the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node: the smallest node that its links lead to.

    ``links`` has two columns of one orderable type. Roots have no row of their own; links of a
    node to itself, repeated links and links with a null end add nothing.
    """
    first, second = links.columns
    current = cut_lineage(links.filter(F.col(first) != F.col(second))
                          .select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low"))
                          .distinct())
    mark = None
    while True:
        # order-free summary of the link set; it stays the same once all components are stars
        now = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == mark or now[0] == 0:
            return current.toDF("node", "root")
        mark = now
        current = cut_lineage(_small_star(_large_star(current).distinct()).distinct())
