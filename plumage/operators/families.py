"""Family totals: match taxon names to the taxonomy checklist.

The taxonomy is a reference table of a few thousand rows, fixed in size no matter
how many records there are, so its join runs after the records are aggregated
per taxon and Spark broadcasts it by its measured size.  Hybrids are never in
the checklist; they reach a family only through their parents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumage.operators.counts import is_hybrid
from plumage.operators.parents import species_key
from plumage.schema import PARENT_BLOCKLIST


def family_summary(name_counts: DataFrame, taxonomy: DataFrame, measure: str = "N") -> DataFrame:
    """``(family, total_obs)``: matched records per family, in family order.

    ``name_counts`` carries ``SCIENTIFIC_NAME`` and ``measure``; ``taxonomy`` is
    the cleaned ``(SCIENTIFIC_NAME, family)`` table.  Every matching taxonomy row
    counts, so a name listed twice counts twice; null names never match and
    unmatched names drop.
    """
    tx = taxonomy.select("SCIENTIFIC_NAME", "family").where(F.col("SCIENTIFIC_NAME").isNotNull())
    joined = name_counts.join(tx, "SCIENTIFIC_NAME", "inner")
    return (
        joined.groupBy("family")
        .agg(F.sum(measure).cast("bigint").alias("total_obs"))
        .orderBy(F.col("family").asc_nulls_first())
    )


def unmatched_names(taxa: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Taxon count rows whose scientific name has no taxonomy row."""
    names = taxonomy.select("SCIENTIFIC_NAME").where(F.col("SCIENTIFIC_NAME").isNotNull()).distinct()
    return taxa.join(names, "SCIENTIFIC_NAME", "left_anti").select("COMMON_NAME", "SCIENTIFIC_NAME", "N")


def species_taxonomy_reconciliation(species: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Per species category: taxa, and how many find their name in the taxonomy."""
    names = taxonomy.select(F.col("SCIENTIFIC_NAME").alias("_n")).where(F.col("_n").isNotNull()).distinct()
    flagged = species.join(names, F.col("SCIENTIFIC_NAME") == F.col("_n"), "left").select(
        "CATEGORY", F.col("_n").isNotNull().alias("_matched")
    )
    return flagged.groupBy("CATEGORY").agg(
        F.count(F.lit(1)).alias("taxa"),
        F.sum(F.col("_matched").cast("bigint")).alias("matched"),
    )


def hybrid_rate_per_family(taxa: DataFrame, taxonomy: DataFrame, blocklist=PARENT_BLOCKLIST) -> DataFrame:
    """Per family: hybrid records, the family's own records and their ratio.

    A hybrid counts once for each distinct family among its parents' families, so
    an intergeneric cross within one family counts once there and a cross between
    families counts in both.  Parents are split by word position and blocked
    strings drop; hybrids with no parent in the checklist reach no family.
    """
    tx = taxonomy.select("SCIENTIFIC_NAME", "family").where(F.col("SCIENTIFIC_NAME").isNotNull())
    own = family_summary(taxa, taxonomy).withColumnRenamed("total_obs", "family_records")
    hybrids = taxa.where(is_hybrid()).groupBy("SCIENTIFIC_NAME").agg(F.sum("N").alias("obs"))
    key = species_key(hybrids.select("SCIENTIFIC_NAME")).join(hybrids, "SCIENTIFIC_NAME")
    parents = key.select(
        "SCIENTIFIC_NAME", "obs", F.explode(F.array("parent_1", "parent_2")).alias("parent")
    ).where(F.col("parent").isNotNull() & ~F.col("parent").isin(*blocklist))
    fam = parents.join(tx.withColumnRenamed("SCIENTIFIC_NAME", "parent"), "parent", "inner")
    credited = fam.select("SCIENTIFIC_NAME", "obs", "family").distinct()
    per_family = credited.groupBy("family").agg(F.sum("obs").cast("bigint").alias("hybrid_records"))
    per_family = per_family.withColumnRenamed("family", "_family")
    # Null-safe: hybrids credited through parents without a family count in the null group.
    return (
        own.join(per_family, own["family"].eqNullSafe(per_family["_family"]), "left")
        .select(
            "family",
            F.coalesce("hybrid_records", F.lit(0)).cast("bigint").alias("hybrid_records"),
            "family_records",
        )
        .withColumn(
            "rate",
            F.when(F.col("family_records") > 0, F.col("hybrid_records") / F.col("family_records")),
        )
        .orderBy(F.col("family").asc_nulls_first())
    )
