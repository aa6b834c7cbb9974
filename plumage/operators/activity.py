"""Where, when and by whom hybrids are recorded.

Inputs are weighted record or visit DataFrames from :mod:`plumage.plans.scope`:
each row carries ``weight``, the number of scoped copies it stands for, so
counts of records are sums of weights while counts of distinct visits, sites or
observers ignore it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumage.operators.counts import is_countable, is_hybrid
from plumage.plans.scope import VISIT, WEIGHT


def _year():
    return F.year("OBSERVATION_DATE").cast("int").alias("year")


def hybrid_counts_by_state_year(hybrid_records: DataFrame) -> DataFrame:
    """Hybrid records per (state, calendar year, scientific name)."""
    return hybrid_records.groupBy("STATE_PROVINCE", _year(), "SCIENTIFIC_NAME").agg(
        F.sum(WEIGHT).cast("bigint").alias("obs")
    )


def hybrid_reporting_frequency(visits: DataFrame, hybrid_records: DataFrame) -> DataFrame:
    """Per (state, year): complete checklists, those reporting a hybrid, and the share."""
    complete = visits.where(F.col("ALL_SPECIES_REPORTED") == 1).select(VISIT, "STATE_PROVINCE", "OBSERVATION_DATE")
    with_hybrid = hybrid_records.select(VISIT).distinct().withColumn("_h", F.lit(1))
    flagged = complete.join(with_hybrid, VISIT, "left")
    return (
        flagged.groupBy("STATE_PROVINCE", _year())
        .agg(F.count(F.lit(1)).alias("checklists"), F.count("_h").alias("with_hybrid"))
        .withColumn("frequency", F.col("with_hybrid") / F.col("checklists"))
    )


def hybrid_first_last_seen(hybrid_records: DataFrame) -> DataFrame:
    """Per hybrid: first and last date, records, and distinct visits, sites and observers."""
    return hybrid_records.groupBy("SCIENTIFIC_NAME").agg(
        F.min("OBSERVATION_DATE").alias("first_date"),
        F.max("OBSERVATION_DATE").alias("last_date"),
        F.sum(WEIGHT).cast("bigint").alias("records"),
        F.count_distinct(VISIT).alias("checklists"),
        F.count_distinct("LOCALITY_ID").alias("sites"),
        F.count_distinct("OBSERVER_ID").alias("observers"),
    )


def top_hybrids_per_state(hybrid_records: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most recorded hybrids of each state, ties by name.

    The window is partitioned by state and holds one row per hybrid recorded
    there, so its size is bounded by the number of hybrid taxa.
    """
    per = hybrid_records.groupBy("STATE_PROVINCE", "SCIENTIFIC_NAME").agg(F.sum(WEIGHT).cast("bigint").alias("obs"))
    w = Window.partitionBy("STATE_PROVINCE").orderBy(F.col("obs").desc(), F.col("SCIENTIFIC_NAME").asc_nulls_first())
    return (
        per.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("STATE_PROVINCE", "rank", "SCIENTIFIC_NAME", "obs")
    )


def hybrid_hotspots(hybrid_records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sites with the most hybrid records, ranked, ties by site id.

    ``orderBy`` plus ``limit`` plans as a distributed top-k (each task keeps its
    best ``k``), so no task sees more than the per-site aggregate of its share.
    """
    per = hybrid_records.groupBy("LOCALITY_ID").agg(
        F.sum(WEIGHT).cast("bigint").alias("obs"), F.count_distinct("SCIENTIFIC_NAME").alias("hybrids")
    )
    top = per.orderBy(F.col("obs").desc(), F.col("LOCALITY_ID").asc_nulls_first()).limit(k)
    w = Window.orderBy(F.col("obs").desc(), F.col("LOCALITY_ID").asc_nulls_first())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "LOCALITY_ID", "obs", "hybrids")


def shared_checklist_dedup_counts(hybrid_records: DataFrame) -> DataFrame:
    """Hybrid records counted once per party outing (shared checklists collapse)."""
    outing = F.coalesce(F.col("GROUP_IDENTIFIER"), F.col(VISIT))
    return hybrid_records.groupBy("COMMON_NAME", "SCIENTIFIC_NAME").agg(F.count_distinct(outing).alias("obs"))


def monthly_hybrid_series(month_counts: DataFrame) -> DataFrame:
    """Monthly countable and hybrid records with a running hybrid total.

    ``month_counts`` is ``(month, records, hybrid_records)``, one row per month;
    the running total's window spans months only.
    """
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return month_counts.select(
        "month",
        "records",
        "hybrid_records",
        F.sum("hybrid_records").over(w).cast("bigint").alias("cumulative_hybrid"),
    )


def month_counts(records_by_month_taxon: DataFrame) -> DataFrame:
    """``(month, records, hybrid_records)`` from per-(month, taxon) counts with names."""
    countable = records_by_month_taxon.where(is_countable())
    return countable.groupBy("month").agg(
        F.sum("N").cast("bigint").alias("records"),
        F.coalesce(F.sum(F.when(is_hybrid(), F.col("N"))), F.lit(0)).cast("bigint").alias("hybrid_records"),
    )


def checklist_effort_summary(visits: DataFrame) -> DataFrame:
    """Per (state, year): visit rows, complete ones, distinct observers and minutes."""
    w = F.col(WEIGHT)
    return visits.groupBy("STATE_PROVINCE", _year()).agg(
        F.sum(w).cast("bigint").alias("visits"),
        F.coalesce(F.sum(F.when(F.col("ALL_SPECIES_REPORTED") == 1, w)), F.lit(0)).cast("bigint").alias("complete"),
        F.count_distinct("OBSERVER_ID").alias("observers"),
        F.coalesce(F.sum(F.col("DURATION_MINUTES").cast("bigint") * w), F.lit(0)).cast("bigint").alias("minutes"),
    )


def observer_hybrid_activity(visit_records: DataFrame, hybrid_records: DataFrame) -> DataFrame:
    """Per observer with a hybrid record: all records, hybrid records, distinct hybrids.

    ``visit_records`` is ``(OBSERVER_ID, records)`` per scoped visit, counting an
    empty visit as one record.
    """
    allrec = visit_records.groupBy("OBSERVER_ID").agg(F.sum("records").cast("bigint").alias("records"))
    hy = hybrid_records.groupBy("OBSERVER_ID").agg(
        F.sum(WEIGHT).cast("bigint").alias("hybrid_records"),
        F.count_distinct("SCIENTIFIC_NAME").alias("hybrids"),
    )
    return hy.join(allrec, "OBSERVER_ID", "inner").select("OBSERVER_ID", "records", "hybrid_records", "hybrids")


def bird_count_totals(per_taxon: DataFrame) -> DataFrame:
    """Per (common, scientific name): records, summed bird numbers, presence-only records."""
    return per_taxon.groupBy("COMMON_NAME", "SCIENTIFIC_NAME").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.coalesce(F.sum("birds"), F.lit(0)).cast("bigint").alias("birds"),
        F.coalesce(F.sum("present_only"), F.lit(0)).cast("bigint").alias("present_only"),
    )
