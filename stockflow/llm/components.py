"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.session import stage


def _point_to_least(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the least of it and its neighbours."""
    both = stage(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    # Written on its own, so that the join below has two plain shuffles and a node with very many links can be split.
    least = stage(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "least")
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _join_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the least of them."""
    least = stage(links.groupBy("a").agg(F.min("b").alias("least")), "least")
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)`` that is not the least of its component.

    ``component`` is the least node that can be reached.  Links are replaced
    round by round by links to smaller nodes until every node hangs directly on
    the least one; the rounds grow with the logarithm of the longest chain.
    Links of a node to itself and repeated links change nothing.
    """
    current = stage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "links")
    while True:
        following = stage(_join_smaller(stage(_point_to_least(current).distinct(), "links")), "links")
        # Every node has one link and no node is both an end and a start: all stars.
        loose = following.groupBy("a").count().where("count > 1").limit(1).count()
        if not loose and not following.join(following.select(F.col("a").alias("b")), "b", "left_semi").limit(1).count():
            return following.select(F.col("a").alias("node"), F.col("b").alias("component"))
        current = following
