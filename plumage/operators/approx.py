"""Approximate distinct counts and quantiles that stay cheap at any scale.

Distinct counts use HyperLogLog sketches (Apache DataSketches, built into Spark).
A sketch is a few kilobytes whatever the number of values, sketches of
different groups merge exactly, and below a few hundred values the sketch is
still an exact list, so small counts come out exact.  At ``lg_k = 14`` the
relative standard error is about 0.8%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumage.functions.counts import bird_number
from plumage.plans.scope import TAXON, WEIGHT

LG_K = 14


def approx_distinct(col: str, lg_k: int = LG_K):
    """Estimated number of distinct non-null values of ``col``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))


def approx_hybrid_observers(hybrid_records: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Per hybrid: estimated distinct observers and the exact record count."""
    return hybrid_records.groupBy("SCIENTIFIC_NAME").agg(
        approx_distinct("OBSERVER_ID", lg_k).alias("observers"),
        F.sum(WEIGHT).cast("bigint").alias("records"),
    )


def approx_checklists_per_taxon(records: DataFrame, species: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Per (common, scientific name): estimated distinct visits and exact records.

    One sketch is built per taxon key, then the sketches of taxa sharing both
    names are merged after the names are attached.
    """
    per_key = records.groupBy(TAXON).agg(
        F.hll_sketch_agg(F.col("SAMPLING_EVENT_IDENTIFIER"), lg_k).alias("_sk"),
        F.sum(WEIGHT).alias("_n"),
    )
    named = per_key.join(species.select(TAXON, "COMMON_NAME", "SCIENTIFIC_NAME"), TAXON, "left")
    return named.groupBy("COMMON_NAME", "SCIENTIFIC_NAME").agg(
        F.hll_sketch_estimate(F.hll_union_agg("_sk", True)).alias("checklists"),
        F.sum("_n").cast("bigint").alias("records"),
    )


def approx_flock_size_quantiles(hybrid_records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per hybrid with counted records: n, approximate median and 90th percentile.

    Only whole-number counts take part.  ``percentile_approx`` keeps a bounded
    summary per group; its rank error is at most ``n / accuracy``.  Record
    copies (``weight`` above 1) are expanded so each copy is one value.
    """
    counted = hybrid_records.select(
        "SCIENTIFIC_NAME", bird_number("OBSERVATION_COUNT").alias("birds"), WEIGHT
    ).where(F.col("birds").isNotNull())
    copies = counted.withColumn("_c", F.explode(F.sequence(F.lit(1), F.col(WEIGHT).cast("int"))))
    return copies.groupBy("SCIENTIFIC_NAME").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("birds", 0.5, accuracy).cast("bigint").alias("median"),
        F.percentile_approx("birds", 0.9, accuracy).cast("bigint").alias("p90"),
    )
