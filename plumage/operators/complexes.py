"""Hybrid complexes: connected components of the parent graph.

Each parent species is a node and each hybrid joins its two parents.  A
complex is a connected component, named by its binary-least member.  Components
are found by merging: in each round every node goes into one of its neighbours or stays, by an
order that is drawn anew, and links within a merged node go.  At least a quarter of the linked nodes
disappears per round on average, whatever the shape of the graph, so a long chain or a wide net takes few
rounds and all of them together cost little more than the first.  Every step is a join or an
aggregation keyed by node, so no node's neighbourhood is ever gathered into one place, and each round is
saved in the shared folder so the plan does not grow with the rounds.  A checkpoint would not
do: it keeps the size that Spark estimated for its joins, a product of the sizes joined, so that
number itself gets three times as long with every round until the driver does little else.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.session import shared_folder
from plumage.sources.sinks import delete_folder, save_table


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)``: the least node name reachable from each node.

    ``nodes`` has column ``node``; ``edges`` has ``a`` and ``b`` (undirected).
    A link to a node that is not listed joins nothing.
    """
    folder = os.path.join(shared_folder(spark), "plumage", "components", uuid.uuid4().hex)

    def saved(df: DataFrame, name: str) -> DataFrame:
        save_table(df, f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    def renamed(links: DataFrame, names: DataFrame) -> DataFrame:
        """``links`` with both ends replaced by what ``names`` (``old``, ``new``) has for them."""
        for end in ("a", "b"):
            links = links.join(names.select(F.col("old").alias(end), "new"), end).drop(end).withColumnRenamed("new", end)
        return links.where(F.col("a") != F.col("b"))

    # The rounds carry short numbers, not names.
    numbered = saved(nodes.select("node").distinct().withColumn("number", F.monotonically_increasing_id()), "nodes")
    one_way = renamed(edges.select("a", "b"), numbered.select(F.col("node").alias("old"), F.col("number").alias("new")))
    both_ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    links = saved(one_way.select(F.inline(both_ways)).distinct(), "links0")
    merges = []
    while not links.isEmpty():
        done = len(merges)
        own, other = (F.xxhash64(F.lit(done), F.col(end)) for end in ("a", "b"))
        into = F.when(own < F.min(other), F.col("a")).otherwise(F.min_by("b", other))
        merges.append(saved(links.groupBy("a").agg(into.alias("new")).withColumnRenamed("a", "old"), f"merges{done}"))
        links = saved(renamed(links, merges[-1]).distinct(), f"links{done + 1}")
        delete_folder(spark, f"{folder}/links{done}")

    # From the last round to the first, since the later ones have few nodes.
    ends = spark.createDataFrame([], "old long, new long")
    for merge in reversed(merges):
        later = ends.select(F.col("old").alias("new"), F.col("new").alias("end"))
        ends = merge.join(later, "new", "left").select("old", F.coalesce("end", "new").alias("new"))
    found = numbered.join(ends.withColumnRenamed("old", "number"), "number", "left")
    found = saved(found.select("node", F.coalesce("new", "number").alias("end")), "found")
    least = found.groupBy("end").agg(F.min("node").alias("component"))
    components = saved(found.join(least, "end").select("node", "component"), "components")
    for name in ("nodes", f"links{len(merges)}", *(f"merges{n}" for n in range(len(merges))), "found"):
        delete_folder(spark, f"{folder}/{name}")
    return components


def hybrid_complexes(spark: SparkSession, parents: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(species, complex, size)`` for every listed parent.

    ``parents`` is the parent list (column ``species``); ``pairs`` holds
    ``parent_1`` and ``parent_2`` of hybrids whose parents are both listed.
    """
    comp = connected_components(
        spark,
        parents.select(F.col("species").alias("node")),
        pairs.select(F.col("parent_1").alias("a"), F.col("parent_2").alias("b")),
    )
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("species"), F.col("component").alias("complex"), F.col("size").cast("bigint")
    )
