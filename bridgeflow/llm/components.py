"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgeflow.llm.tables import written


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the smallest node around it."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return (both.where(F.col("b") > F.col("a")).join(least, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """Link a node and its neighbours below it to the smallest of these."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    below = links.join(least, "a").where(F.col("b") > F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return below.union(least.select("a", F.col("least").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """The component of every node with a link: node and component, its smallest node.

    ``links`` has two columns of ids.  Nodes are moved to ever smaller neighbours until
    each has one link, to its component's smallest node; that takes about as many rounds
    as the logarithm of the largest component's size.  Each round is a written table.
    """
    a, b = links.columns
    links = written(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                    .where(F.col("a") > F.col("b")).distinct(), "links")
    state = None
    while True:
        links = written(_smaller_to_smallest(_larger_to_smallest(links)), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))
