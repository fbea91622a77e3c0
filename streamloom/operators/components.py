"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from streamloom.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component, the smallest node that edges lead to, for all nodes of ``edges`` (a, b).

    Alternates two steps until nothing changes: each node hangs its larger
    neighbours, then its smaller ones, below its smallest neighbour.  The number
    of edges never grows, and the steps needed grow with the logarithm of the
    graph's size.  Edges that lead to the smallest nodes already take one step.
    """
    pairs = checkpointed(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    lowest = F.min("b").over(Window.partitionBy("a"))
    now, seen = _content(pairs), None
    while now != seen:
        both = pairs.union(pairs.select("b", "a")).select("a", "b", F.least("a", lowest).alias("m"))
        larger = both.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).select("a", "b", lowest.alias("m"))
        pairs = checkpointed(larger.select(F.when(F.col("b") > F.col("m"), F.col("b")).otherwise(F.col("a")).alias("a"),
                                           F.col("m").alias("b")).distinct())
        now, seen = _content(pairs), now
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(pairs.select("b", "b").distinct())


def _content(pairs: DataFrame) -> Row:
    """The number of pairs and a sum of their hashes, which stay the same only if the pairs do."""
    return pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
