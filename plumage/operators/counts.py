"""Record counts derived from the taxon-level aggregate.

Each function takes the aggregate ``(COMMON_NAME, SCIENTIFIC_NAME, CATEGORY, N)``
(see :mod:`plumage.plans.taxa`) and returns a small DataFrame.  Null names and
categories form their own groups; text compares exactly, so ``Species`` and
``species `` are not ``species``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from plumage.schema import COUNTABLE_CATEGORIES, HYBRID


def is_countable(categories=COUNTABLE_CATEGORIES):
    """Category is exactly one of ``categories``; null for a null category, which
    filters like false and stays pushable into Parquet scans."""
    return F.col("CATEGORY").isin(*categories)


def is_hybrid():
    """Category is exactly ``hybrid`` (null for a null category)."""
    return F.col("CATEGORY") == F.lit(HYBRID)


def counts_by_name_category(taxa: DataFrame) -> DataFrame:
    """Records per (common name, category), the all-null group included."""
    return taxa.groupBy("COMMON_NAME", "CATEGORY").agg(F.sum("N").alias("N"))


def counts_by_common_name(taxa: DataFrame, categories=COUNTABLE_CATEGORIES) -> DataFrame:
    """Records of countable categories per common name.

    A species and its subspecies groups share a common name, so they merge.
    """
    return taxa.where(is_countable(categories)).groupBy("COMMON_NAME").agg(F.sum("N").alias("N"))


def total_observations(taxa: DataFrame, categories=COUNTABLE_CATEGORIES) -> DataFrame:
    """One row: the number of countable records, 0 when there are none."""
    return taxa.where(is_countable(categories)).agg(
        F.coalesce(F.sum("N"), F.lit(0)).cast("bigint").alias("total")
    )


def distinct_categories(taxa: DataFrame) -> DataFrame:
    """Categories that occur among the records, null included."""
    return taxa.select("CATEGORY").distinct()


def hybrid_counts(taxa: DataFrame, obs_type: str = "int") -> DataFrame:
    """``(COMMON_NAME, SCIENTIFIC_NAME, obs)`` per hybrid; the exported reports use 32-bit counts."""
    return (
        taxa.where(is_hybrid())
        .groupBy("COMMON_NAME", "SCIENTIFIC_NAME")
        .agg(F.sum("N").cast(obs_type).alias("obs"))
    )


HYBRID_SUMMARY_ORDER = ("obs", "COMMON_NAME", "SCIENTIFIC_NAME")


def hybrid_summary(taxa: DataFrame) -> DataFrame:
    """The hybrid summary, rarest first, ties by name (binary, nulls first)."""
    return hybrid_counts(taxa).orderBy(*[F.col(c).asc_nulls_first() for c in HYBRID_SUMMARY_ORDER])


def hybrid_type_count(taxa: DataFrame) -> DataFrame:
    """One row: distinct hybrid common names, a null name counting as one."""
    return (
        taxa.where(is_hybrid())
        .select("COMMON_NAME")
        .distinct()
        .agg(F.count(F.lit(1)).alias("hybrid_types"))
    )


def distinct_hybrid_names(taxa: DataFrame) -> DataFrame:
    """Distinct scientific names of hybrids among the records."""
    return taxa.where(is_hybrid()).select("SCIENTIFIC_NAME").distinct()


def taxon_counts(taxa: DataFrame) -> DataFrame:
    """Records per (common name, scientific name) over all categories."""
    return taxa.groupBy("COMMON_NAME", "SCIENTIFIC_NAME").agg(F.sum("N").alias("N"))


def hybrid_chart_data(hybrids: DataFrame) -> DataFrame:
    """Bars of the hybrid chart: one per common name, in order of first appearance.

    ``hybrids`` is the hybrid summary ``(COMMON_NAME, SCIENTIFIC_NAME, obs)``.  In
    summary order a name first appears at its least ``obs``, and two names with
    the same least ``obs`` appear in name order, so names are numbered by
    ``(least obs, name)``.  The window has no partition key, which is safe: it
    runs over one row per hybrid name, a set bounded by the species table.
    """
    per_name = hybrids.groupBy("COMMON_NAME").agg(
        F.sum("obs").cast("bigint").alias("obs"),
        F.min("obs").alias("_first_obs"),
    )
    order = Window.orderBy(F.col("_first_obs").asc(), F.col("COMMON_NAME").asc_nulls_first())
    return per_name.select(
        F.row_number().over(order).cast("int").alias("position"), "COMMON_NAME", "obs"
    )
