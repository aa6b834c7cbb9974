"""Outings: visits that a party shared, counted once.

Birders who go out together file a copy of their visit each; the copies carry one group id.
An outing is that group, or the visit itself when it has none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumage.functions.names import parent_1, parent_2
from plumage.plans.scope import SITE, VISIT

NAME = "SCIENTIFIC_NAME"
OUTING_COLUMNS = (
    VISIT,
    SITE,
    "STATE_PROVINCE",
    "LATITUDE",
    "LONGITUDE",
    "OBSERVATION_DATE",
    "TIME_OBSERVATIONS_STARTED",
    "OBSERVER_ID",
    "PROTOCOL_TYPE",
    "DURATION_MINUTES",
    "EFFORT_DISTANCE_KM",
    "NUMBER_OBSERVERS",
)


def outing() -> Column:
    return F.coalesce("GROUP_IDENTIFIER", VISIT)


def rates_per_parent_outing(found: DataFrame) -> DataFrame:
    """Per hybrid, the outings that found it over those that found a parent.

    ``found`` has ``outing``, ``SCIENTIFIC_NAME`` and ``is_hybrid`` for the records of hybrids and their
    parents.  An outing with both parents counts once.  To that end each name brings the
    hybrids it is a parent of, and every outing gathers these into one set.
    """
    hybrids = found.where("is_hybrid").groupBy(NAME).agg(F.countDistinct("outing").alias("outings"))
    hybrids = hybrids.withColumns({"parent_1": parent_1(NAME), "parent_2": parent_2(NAME)})
    children = (
        hybrids.select(F.col(NAME).alias("hybrid"), F.explode(F.array("parent_1", "parent_2")).alias(NAME))
        .where(F.col(NAME).isNotNull())
        .groupBy(NAME)
        .agg(F.sort_array(F.collect_set("hybrid")).alias("hybrids"))
    )
    related = found.join(children, NAME).groupBy("outing").agg(F.array_distinct(F.flatten(F.collect_set("hybrids"))).alias("hybrids"))
    totals = related.select(F.explode("hybrids").alias(NAME)).groupBy(NAME).agg(F.count(F.lit(1)).alias("parent_outings"))
    both = hybrids.join(totals, NAME, "left").withColumn("parent_outings", F.coalesce("parent_outings", F.lit(0).cast("long")))
    rate = F.col("outings") / F.nullif("parent_outings", F.lit(0))
    return both.select(NAME, "parent_1", "parent_2", "outings", "parent_outings", rate.alias("rate"))


def detections(visits: DataFrame, hybrid_records: DataFrame) -> DataFrame:
    """One row per outing with its effort and the hybrids it found, none included.

    ``visits`` has one row per visit with ``GROUP_IDENTIFIER`` and :data:`OUTING_COLUMNS`; the visit with the least id
    stands for the outing.  ``hybrid_records`` has ``SAMPLING_EVENT_IDENTIFIER`` and ``SCIENTIFIC_NAME``.
    """
    visits = visits.withColumn("outing", outing())
    outings = visits.groupBy("outing").agg(F.count(F.lit(1)).alias("visits"), F.min_by(F.struct(*OUTING_COLUMNS), VISIT).alias("first"))
    found = visits.select(VISIT, "outing").join(hybrid_records, VISIT).groupBy("outing").agg(F.sort_array(F.collect_set(NAME)).alias("hybrids"))
    none = F.array().cast("array<string>")
    return outings.join(found, "outing", "left").select("outing", "visits", "first.*", F.coalesce("hybrids", none).alias("hybrids"))
