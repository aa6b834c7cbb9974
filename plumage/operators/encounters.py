"""Hybrids beside their parents: who meets whom, how near and how recently.

All functions work on distinct facts (a name at a site, on a day, on a visit), so rows that the
tables repeat change nothing.  Parents are read off the hybrid's name by word position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumage.functions.names import parent_1, parent_2
from plumage.operators.counts import is_hybrid
from plumage.operators.nearest import is_place, nearest_km
from plumage.plans.scope import SITE, TAXON, VISIT

NAME = "SCIENTIFIC_NAME"


def hybrids_and_parents(species: DataFrame) -> DataFrame:
    """``(TAXONOMIC_ORDER, SCIENTIFIC_NAME, is_hybrid)`` of every hybrid taxon and every taxon named as a parent of one."""
    hybrid = F.coalesce(is_hybrid(), F.lit(False))
    both = F.explode(F.array(parent_1(NAME), parent_2(NAME)))
    parents = species.where(is_hybrid()).select(both.alias(NAME)).where(F.col(NAME).isNotNull()).distinct()
    named = species.join(parents.withColumn("is_parent", F.lit(True)), NAME, "left")
    return named.where(hybrid | F.col("is_parent")).select(TAXON, NAME, hybrid.alias("is_hybrid"))


def _with_parents(hybrids: DataFrame) -> DataFrame:
    return hybrids.withColumns({"parent_1": parent_1(NAME), "parent_2": parent_2(NAME)})


def parent_distances(found: DataFrame) -> DataFrame:
    """Per hybrid and site, the kilometres to the nearest site of each parent.

    ``found`` has ``LOCALITY_ID``, ``LATITUDE``, ``LONGITUDE``, ``SCIENTIFIC_NAME`` and ``is_hybrid``
    for the records of hybrids and their parents.  Sites without possible coordinates are left out.
    """
    at = found.where(is_place())
    places = at.select(F.col(NAME).alias("kind"), F.col("LATITUDE").alias("lat"), F.col("LONGITUDE").alias("lon"))
    hybrids = _with_parents(at.where("is_hybrid").select(SITE, NAME, "LATITUDE", "LONGITUDE").dropDuplicates([SITE, NAME]))
    both = F.explode(F.array("parent_1", "parent_2")).alias("kind")
    searches = hybrids.select(both, F.col("LATITUDE").alias("lat"), F.col("LONGITUDE").alias("lon")).where("kind is not null")
    near = nearest_km(searches, places)
    for n in (1, 2):
        own = near.select(
            F.col("kind").alias(f"parent_{n}"), F.col("lat").alias("LATITUDE"), F.col("lon").alias("LONGITUDE"), F.col("km").alias(f"distance_{n}_km")
        )
        hybrids = hybrids.join(own, [f"parent_{n}", "LATITUDE", "LONGITUDE"], "left")
    return hybrids.select(SITE, NAME, "parent_1", "parent_2", "distance_1_km", "distance_2_km")


def parent_recency(found: DataFrame) -> DataFrame:
    """Per hybrid, site and day, how many days ago each parent was last recorded there.

    ``found`` has ``LOCALITY_ID``, ``OBSERVATION_DATE``, ``SCIENTIFIC_NAME`` and ``is_hybrid``.  Hybrids' days
    and the parent's days are put into one order per site and parent.  Each holds a day once, so even the busiest
    site has no more rows there than there are days.
    """
    days = found.select(SITE, "OBSERVATION_DATE", NAME).distinct()
    hybrids = _with_parents(found.where("is_hybrid").select(SITE, "OBSERVATION_DATE", NAME).distinct())
    key = [SITE, "OBSERVATION_DATE", NAME]
    asked = hybrids.select(*key, F.explode(F.array("parent_1", "parent_2")).alias("parent")).where("parent is not null")
    rows = (
        asked.select(SITE, "parent", "OBSERVATION_DATE")
        .distinct()
        .withColumn("seen", F.lit(None).cast("date"))
        .unionByName(days.select(SITE, F.col(NAME).alias("parent"), "OBSERVATION_DATE", F.col("OBSERVATION_DATE").alias("seen")))
    )
    # By date, not by row: a parent's record of the same day counts.
    until = Window.partitionBy(SITE, "parent").orderBy("OBSERVATION_DATE").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = rows.withColumn("last", F.max("seen").over(until)).where("seen is null and last is not null")
    for n in (1, 2):
        since = F.datediff("OBSERVATION_DATE", "last").alias(f"days_since_{n}")
        own = last.select(SITE, "OBSERVATION_DATE", F.col("parent").alias(f"parent_{n}"), since)
        hybrids = hybrids.join(own, [SITE, "OBSERVATION_DATE", f"parent_{n}"], "left")
    return hybrids.select(*key, "parent_1", "parent_2", "days_since_1", "days_since_2")


def congener_rates(species_visits: DataFrame, hybrid_visits: DataFrame) -> DataFrame:
    """For species of one genus that share visits: how many, and how many report their hybrid.

    Both tables have ``SAMPLING_EVENT_IDENTIFIER`` and ``SCIENTIFIC_NAME``.  A visit's species of one genus form
    a set, no larger than the genus.  Equal sets are counted first and only then taken apart into pairs, so visits are never
    joined with each other and a long visit costs one row per genus.
    """
    genus = F.split(NAME, " ", -1).getItem(0)
    sets = species_visits.groupBy(VISIT, genus.alias("genus")).agg(F.sort_array(F.collect_set(NAME)).alias("names"))
    counted = sets.where(F.size("names") > 1).groupBy("names").agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        counted.select("names", "n", F.posexplode("names").alias("at", "species_a"))
        .select("species_a", "n", F.explode(F.expr("slice(names, at + 2, size(names))")).alias("species_b"))
        .groupBy("species_a", "species_b")
        .agg(F.sum("n").alias("shared_visits"))
    )
    parents = hybrid_visits.select(VISIT, parent_1(NAME).alias("p"), parent_2(NAME).alias("q")).where("p is not null and q is not null")
    reported = (
        parents.select(VISIT, F.least("p", "q").alias("species_a"), F.greatest("p", "q").alias("species_b"))
        .distinct()
        .groupBy("species_a", "species_b")
        .agg(F.count(F.lit(1)).alias("hybrid_visits"))
    )
    both = pairs.join(reported, ["species_a", "species_b"], "left").withColumn("hybrid_visits", F.coalesce("hybrid_visits", F.lit(0).cast("long")))
    return both.select("species_a", "species_b", "shared_visits", "hybrid_visits", (F.col("hybrid_visits") / F.col("shared_visits")).alias("rate"))
