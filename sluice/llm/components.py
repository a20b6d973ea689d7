"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.store import discard, stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node next to it."""
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    Returns ``node, component`` with one row for each node that has a link to
    another node. Links to null or to the node itself count as none. Every
    round is written to the shared scratch folder; the number of rounds grows
    with the logarithm of the longest chain.
    """
    edges = stored(links.where(F.col(left) != F.col(right))
                   .select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
                   .distinct(), "links")
    marks = (F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")))
    before = edges.agg(*marks).first()
    while before[0]:
        earlier, edges = edges, stored(_small_star(_large_star(edges)), "stars")
        discard(earlier)
        after = edges.agg(*marks).first()
        if after == before:
            break
        before = after
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(edges.select("v", "v")).distinct())
