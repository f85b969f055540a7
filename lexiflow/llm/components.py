"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from lexiflow.llm.common import discard, stored


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours on the smallest node it knows."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hang every node and its smaller neighbours on the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b"))
    return links.join(least, "a").select(moved.alias("a"), F.col("m").alias("b")).distinct()


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has a link.

    ``links`` has two bigint columns, the ends of undirected links; direction,
    repeats, self-links and rows with a null end do not matter.  Returns
    ``node`` and ``component``.  Links stay distributed: the driver sees only a
    row count and a checksum per step, and steps grow with the logarithm of the
    longest chain.  No links give an empty table.
    """
    spark = links.sparkSession
    x, y = (F.col(name) for name in links.columns)
    ends = links.where(x != y).select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct()
    current = stored(ends, "links")
    before = _signature(current)
    while before[0]:
        following = stored(_small_star(_large_star(current)), "links")
        after = _signature(following)
        discard(spark, current)
        current = following
        if after == before:
            break
        before = after
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select(F.col("component").alias("node"), "component").distinct())
