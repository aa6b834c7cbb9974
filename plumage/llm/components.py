"""Groups of nodes that links join, by turning the links into stars.

Two steps take turns.  In the first every node points its larger neighbours to the least
node it knows, in the second it points its smaller neighbours and itself there.  Chains get shorter
by a constant factor each time, until every node points straight to the least one of its group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumage.llm.frames import Workspace


def _pointed_up(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _pointed_down(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    neighbours = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return neighbours.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def linked_groups(work: Workspace, links: DataFrame, name: str = "links") -> DataFrame:
    """``(node, component)``: the least node that each node of ``links`` (``a``, ``b``) is joined with.

    Links from a node to itself or without one end say nothing.  Each round is saved
    under ``name`` and a number, and the one before it removed.
    """
    links = work.save(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{name}-0")
    state, n = None, 0
    while True:
        new = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if new == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state, n = new, n + 1
        links = work.save(_pointed_down(_pointed_up(links)), f"{name}-{n}")
        work.drop(f"{name}-{n - 1}")
