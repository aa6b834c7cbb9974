"""Hybrid rates: hybrid records relative to all countable records."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumage.operators.counts import is_countable, is_hybrid


def hybrid_rate_overall(taxa: DataFrame) -> DataFrame:
    """One row: hybrid records, countable records and their ratio (null when none)."""
    return taxa.agg(
        F.coalesce(F.sum(F.when(is_hybrid(), F.col("N"))), F.lit(0)).cast("bigint").alias("hybrid_records"),
        F.coalesce(F.sum(F.when(is_countable(), F.col("N"))), F.lit(0)).cast("bigint").alias("total"),
    ).withColumn("rate", F.when(F.col("total") > 0, F.col("hybrid_records") / F.col("total")))


def yearly_rates(per_state_year_taxon: DataFrame) -> DataFrame:
    """``(STATE_PROVINCE, year, hybrid, countable, rate)`` for years with countable records."""
    agg = per_state_year_taxon.where(is_countable()).groupBy("STATE_PROVINCE", "year").agg(
        F.coalesce(F.sum(F.when(is_hybrid(), F.col("N"))), F.lit(0)).alias("hybrid"),
        F.sum("N").alias("countable"),
    )
    return agg.withColumn("rate", F.col("hybrid") / F.col("countable"))


def linear_trend(points: DataFrame, group: str, x: str, y: str, min_points: int = 3) -> DataFrame:
    """Ordinary least-squares line of ``y`` on ``x`` per ``group``.

    Computed from sums in one aggregation, with ``x`` centred on the group mean
    through a second pass over the (small) per-group points to keep the normal
    equations well conditioned.
    """
    stats = points.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.avg(x).alias("mx"), F.avg(y).alias("my"))
    j = points.join(stats, group)
    dx = F.col(x) - F.col("mx")
    dy = F.col(y) - F.col("my")
    fit = j.groupBy(group, "n", "mx", "my").agg(F.sum(dx * dy).alias("sxy"), F.sum(dx * dx).alias("sxx"))
    slope = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx"))
    return (
        fit.where(F.col("n") >= min_points)
        .select(group, F.col("n").cast("bigint").alias("years"), slope.alias("slope"), "mx", "my")
        .select(group, "years", "slope", (F.col("my") - F.col("slope") * F.col("mx")).alias("intercept"))
    )


def hybrid_rate_trend(per_state_year_taxon: DataFrame, min_years: int = 3) -> DataFrame:
    """Per non-null state with ``min_years`` or more years: OLS slope and intercept of the yearly rate."""
    rates = yearly_rates(per_state_year_taxon).where(F.col("STATE_PROVINCE").isNotNull())
    return linear_trend(rates.withColumn("year", F.col("year").cast("double")), "STATE_PROVINCE", "year", "rate", min_years)


def sample_visits(visits: DataFrame, fraction: float, seed: int = 42, key: str = "SAMPLING_EVENT_IDENTIFIER") -> DataFrame:
    """Keep each distinct visit with probability ``fraction``.

    The choice is a hash of the visit id and the seed, so it is the same for
    every copy of a visit, for every rerun and for every recomputed task after an
    executor is lost; the filter runs on the checklists before any join.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    buckets = 1 << 30
    threshold = int(math.floor(fraction * buckets))
    h = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(buckets))
    return visits.where(h < threshold)


def sampled_rate(sampled_taxa: DataFrame, sampled_visits: DataFrame) -> DataFrame:
    """One row: kept visits and the hybrid rate among their records.

    The two one-row results are stacked and folded by one aggregate, which
    needs no join between them.
    """
    rate = hybrid_rate_overall(sampled_taxa).select(F.lit(None).cast("bigint").alias("sampled_visits"), "rate")
    kept = sampled_visits.agg(F.count(F.lit(1)).alias("sampled_visits"), F.lit(None).cast("double").alias("rate"))
    return kept.unionByName(rate).agg(F.max("sampled_visits").alias("sampled_visits"), F.max("rate").alias("rate"))


def hybrid_rate_by_group(per_group_taxon: DataFrame, group: str) -> DataFrame:
    """Per ``group``: hybrid records, countable records and their ratio."""
    agg = per_group_taxon.where(is_countable()).groupBy(group).agg(
        F.coalesce(F.sum(F.when(is_hybrid(), F.col("N"))), F.lit(0)).cast("bigint").alias("hybrid_records"),
        F.sum("N").cast("bigint").alias("total"),
    )
    return agg.withColumn("rate", F.col("hybrid_records") / F.col("total"))
