"""How records change between their versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumage.operators.counts import is_hybrid
from plumage.operators.quality import EDITED, RECORD_ID, latest_versions
from plumage.plans.scope import TAXON


def versions_of_hybrids(samples: DataFrame, species: DataFrame) -> DataFrame:
    """All versions of the records of which at least one names a hybrid.

    Hybrids are rare, so their ids are few beside the records; the others are dropped before anything is sorted.
    """
    ids = samples.join(species.where(is_hybrid()).select(TAXON), TAXON, "left_semi").select(RECORD_ID).distinct()
    return samples.join(ids, RECORD_ID, "left_semi")


def latest_hybrid_records(samples: DataFrame, species: DataFrame) -> DataFrame:
    """The latest version of each record that is a hybrid in it, with its species columns."""
    latest = latest_versions(versions_of_hybrids(samples, species), RECORD_ID)
    return latest.join(species.where(is_hybrid()), TAXON)


def reidentifications(samples: DataFrame, species: DataFrame) -> DataFrame:
    """Changes of taxon from one version of a record to the next that lead to or away from a hybrid.

    Returns ``from_name``, ``to_name``, ``changes`` and ``records``.  A missing or unknown taxon has no
    name; repeated rows are one version.
    """
    versions = versions_of_hybrids(samples, species).select(RECORD_ID, EDITED, TAXON).distinct()
    # In a struct, so that a missing taxon differs from a missing version.
    before = F.lag(F.struct(TAXON)).over(Window.partitionBy(RECORD_ID).orderBy(EDITED))
    changes = versions.withColumn("before", before).where(F.col("before").isNotNull() & ~F.col(f"before.{TAXON}").eqNullSafe(F.col(TAXON)))
    names = species.select(TAXON, "SCIENTIFIC_NAME", F.coalesce(is_hybrid(), F.lit(False)).alias("hybrid"))
    old, new = (names.toDF(f"{side}_taxon", f"{side}_name", f"{side}_hybrid") for side in ("from", "to"))
    named = (
        changes.select(RECORD_ID, F.col(f"before.{TAXON}").alias("from_taxon"), F.col(TAXON).alias("to_taxon"))
        .join(old, "from_taxon", "left")
        .join(new, "to_taxon", "left")
        .where("from_hybrid or to_hybrid")
    )
    return named.groupBy("from_name", "to_name").agg(F.count(F.lit(1)).alias("changes"), F.countDistinct(RECORD_ID).alias("records"))
