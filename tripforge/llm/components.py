"""Connected components of a link table, by alternating star contractions.

Every step is a grouped minimum and a join, so a node with very many links
costs a partial aggregate per task, and no task or driver ever holds a whole
component.  The number of steps grows with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.llm.scratch import Scratch


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours, and itself, to its smallest neighbour."""
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if large:
        both = both.union(links.select("b", "a"))
    low = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
    moved = both.join(low, "node")
    if large:
        return moved.where("other > node").select(F.col("other").alias("a"), F.col("low").alias("b"))
    own = low.select(F.col("node").alias("a"), F.col("low").alias("b"))
    return moved.select(F.col("other").alias("a"), F.col("low").alias("b")).union(own).where("a <> b").distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node either has one link down or is only linked to."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).union(
        links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up")).where("down + up > 1").isEmpty()


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The component of every linked node.

    ``links`` has long columns ``a`` and ``b``; direction, repeats and links of
    a node to itself do not matter, rows with a null end are ignored.  Returns
    one row per node that is linked to a smaller one, directly or not: ``node``
    and ``component``, the smallest node of its component.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = scratch.keep(links.distinct())
    while not _settled(links):
        links = scratch.keep(_star(_star(links, large=True), large=False))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
