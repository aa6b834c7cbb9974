"""Data-quality checks, deduplication and audits of the source tables.

Revisions of a record share its ``GLOBAL_UNIQUE_IDENTIFIER`` and carry a later
``LAST_EDITED_DATE``; rows equal in both are exact copies.  The latest version
of each record is the first row of its id ordered by edit time, newest first.
Spark plans that filter on ``row_number() = 1`` as a group limit that already
keeps one row per id in each task before the shuffle, so an id with very many
versions sends one row per task, and the sort after the shuffle spills to disk
rather than running out of memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumage.functions.counts import is_valid_count
from plumage.functions.names import regular_shape, word_count, x_position

RECORD_ID = "GLOBAL_UNIQUE_IDENTIFIER"
EDITED = "LAST_EDITED_DATE"

# A start time is HH:MM:SS on a 24-hour clock.
CLOCK_TIME = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def latest_versions(df: DataFrame, key, version: str = EDITED) -> DataFrame:
    """One row per ``key`` (a column name or a list of them): the latest ``version``.

    Rows equal in key and version must be identical (they are copies), so the
    choice among them does not matter.  A null key is a key like any other.
    """
    keys = [key] if isinstance(key, str) else list(key)
    newest_first = Window.partitionBy(*keys).orderBy(F.col(version).desc_nulls_last())
    return df.withColumn("_rank", F.row_number().over(newest_first)).where(F.col("_rank") == 1).drop("_rank")


def latest_samples(samples: DataFrame) -> DataFrame:
    """The latest version of each sample record."""
    return latest_versions(samples, RECORD_ID)


def latest_checklists(checklists: DataFrame) -> DataFrame:
    """One row per visit (its latest edit)."""
    return latest_versions(checklists, "SAMPLING_EVENT_IDENTIFIER")


def validate_samples(samples: DataFrame, checklists: DataFrame, species: DataFrame) -> DataFrame:
    """Every sample row failing a check, with the first failing check as ``reason``.

    Checks in order: ``null_taxon``, ``unknown_taxon``, ``orphan_visit``,
    ``bad_count`` (a count must be ASCII digits or exactly ``X``).  The key lists
    are joined as distinct keys, so their sizes are those of the dimensions.
    """
    taxa = species.select(F.col("TAXONOMIC_ORDER").alias("_t")).distinct().withColumn("_known_taxon", F.lit(True))
    visits = checklists.select(F.col("SAMPLING_EVENT_IDENTIFIER").alias("_v")).distinct().withColumn("_known_visit", F.lit(True))
    j = samples.join(taxa, samples["TAXONOMIC_ORDER"] == taxa["_t"], "left").join(
        visits, samples["SAMPLING_EVENT_IDENTIFIER"] == visits["_v"], "left"
    )
    reason = (
        F.when(F.col("TAXONOMIC_ORDER").isNull(), "null_taxon")
        .when(F.col("_known_taxon").isNull(), "unknown_taxon")
        .when(F.col("_known_visit").isNull(), "orphan_visit")
        .when(~is_valid_count("OBSERVATION_COUNT"), "bad_count")
    )
    return j.withColumn("reason", reason).drop("_t", "_v", "_known_taxon", "_known_visit")


OUTCOME = "outcome"
QUARANTINE = "quarantine"
CLEAN = "clean"


def quarantine_split(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(failed, passed)`` rows of a checked table; ``passed`` drops ``reason``.

    A table saved by :func:`with_outcome` splits by its partition column, so
    each side reads only its own files.
    """
    if OUTCOME in checked.columns:
        failed = checked.where(F.col(OUTCOME) == QUARANTINE).drop(OUTCOME)
        passed = checked.where(F.col(OUTCOME) == CLEAN).drop(OUTCOME, "reason")
        return failed, passed
    return checked.where(F.col("reason").isNotNull()), checked.where(F.col("reason").isNull()).drop("reason")


def with_outcome(checked: DataFrame) -> DataFrame:
    """Checked rows with ``outcome`` (``quarantine`` or ``clean``), the partition
    column under which both tables are written in one pass over the rows."""
    return checked.withColumn(OUTCOME, F.when(F.col("reason").isNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE)))


def validate_checklists(checklists: DataFrame, sites: DataFrame) -> DataFrame:
    """Every visit row failing a check: ``null_date``, ``orphan_site`` or ``bad_time``."""
    known = sites.select(F.col("LOCALITY_ID").alias("_s")).distinct().withColumn("_known_site", F.lit(True))
    j = checklists.join(known, checklists["LOCALITY_ID"] == known["_s"], "left")
    t = F.col("TIME_OBSERVATIONS_STARTED")
    reason = (
        F.when(F.col("OBSERVATION_DATE").isNull(), "null_date")
        .when(F.col("_known_site").isNull(), "orphan_site")
        .when(t.isNotNull() & ~t.rlike(CLOCK_TIME), "bad_time")
    )
    return j.withColumn("reason", reason).drop("_s", "_known_site")


def repeated_taxon_on_visit(latest: DataFrame) -> DataFrame:
    """(visit, taxon) pairs listed by two or more distinct records."""
    return (
        latest.where(F.col("TAXONOMIC_ORDER").isNotNull())
        .groupBy("SAMPLING_EVENT_IDENTIFIER", "TAXONOMIC_ORDER")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def shared_group_consistency(checklists: DataFrame) -> DataFrame:
    """Per party outing: visits, distinct sites and dates, and whether they agree."""
    visits = latest_checklists(checklists.where(F.col("GROUP_IDENTIFIER").isNotNull()))
    return (
        visits.groupBy("GROUP_IDENTIFIER")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count_distinct("LOCALITY_ID").alias("sites"),
            F.count_distinct("OBSERVATION_DATE").alias("dates"),
        )
        .withColumn("consistent", (F.col("sites") <= 1) & (F.col("dates") <= 1))
    )


def country_scope_audit(sites: DataFrame, checklists: DataFrame, samples: DataFrame) -> DataFrame:
    """Per raw country text: site rows, visit rows and record rows under it.

    Records are counted per visit and visits per site before the joins, so each
    join sees one row per key.
    """
    per_visit = samples.groupBy("SAMPLING_EVENT_IDENTIFIER").agg(F.count(F.lit(1)).alias("_r"))
    v = checklists.select("SAMPLING_EVENT_IDENTIFIER", "LOCALITY_ID").join(per_visit, "SAMPLING_EVENT_IDENTIFIER", "left")
    per_site = v.groupBy("LOCALITY_ID").agg(
        F.count(F.lit(1)).alias("_v"), F.coalesce(F.sum("_r"), F.lit(0)).alias("_r")
    )
    s = sites.select("LOCALITY_ID", "Country").join(per_site, "LOCALITY_ID", "left")
    return s.groupBy("Country").agg(
        F.count(F.lit(1)).alias("sites"),
        F.coalesce(F.sum("_v"), F.lit(0)).cast("bigint").alias("visits"),
        F.coalesce(F.sum("_r"), F.lit(0)).cast("bigint").alias("records"),
    )


def hybrid_name_shape_audit(species: DataFrame) -> DataFrame:
    """Each hybrid taxon's word count, position of ``x`` and whether its shape is regular."""
    n = F.col("SCIENTIFIC_NAME")
    return species.where(F.col("CATEGORY") == "hybrid").select(
        "TAXONOMIC_ORDER",
        "SCIENTIFIC_NAME",
        word_count(n).cast("int").alias("words"),
        x_position(n).alias("x_position"),
        regular_shape(n).alias("regular"),
    )
