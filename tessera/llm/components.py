"""Connected components of links between rows, kept as tables throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every linked node.

    ``links`` has long columns ``a`` and ``b``.  Each pass hangs the larger
    neighbours of every node, and then the node itself, on the smallest node
    around; it ends when only stars are left.  Minima are combined before
    they are shuffled, so a node with very many links is no hot spot.
    """
    tidy = lambda rows: rows.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    found = materialize(tidy(links))
    state = None
    while True:
        both = found.union(found.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("top"))
        hung = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("top").alias("b")).where("a != b").distinct()
        smallest = hung.groupBy("a").agg(F.min("b").alias("top"))
        rest = hung.join(smallest, "a").where("b != top").select(F.col("b").alias("a"), F.col("top").alias("b"))
        found = materialize(rest.union(smallest.select("a", "top")).distinct())
        now = found.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return found.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        found.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
