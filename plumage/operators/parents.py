"""Parents of hybrids: the species key, the parent list and per-parent measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumage.functions.names import parent_1, parent_2, split_on_x
from plumage.schema import PARENT_BLOCKLIST


def species_key(hybrid_names: DataFrame) -> DataFrame:
    """``(SCIENTIFIC_NAME, parent_1, parent_2)`` by word position; no blocklist."""
    n = F.col("SCIENTIFIC_NAME")
    return hybrid_names.select(n, parent_1(n).alias("parent_1"), parent_2(n).alias("parent_2"))


def species_key_split_on_x(hybrid_names: DataFrame) -> DataFrame:
    """``(SCIENTIFIC_NAME, parent_1, parent_2)`` split at the `` x `` sign."""
    p1, p2 = split_on_x("SCIENTIFIC_NAME")
    return hybrid_names.select("SCIENTIFIC_NAME", p1.alias("parent_1"), p2.alias("parent_2"))


def _kept(col, blocklist):
    return col.isNotNull() & ~col.isin(*blocklist) if blocklist else col.isNotNull()


def parent_list(key: DataFrame, blocklist=PARENT_BLOCKLIST) -> DataFrame:
    """Distinct non-null parent names of a species key, minus ``blocklist``."""
    both = key.select(F.explode(F.array("parent_1", "parent_2")).alias("species"))
    return both.where(_kept(F.col("species"), blocklist)).distinct()


def parent_pairs(key: DataFrame, blocklist=PARENT_BLOCKLIST) -> DataFrame:
    """Key rows whose two parents both survive the blocklist."""
    return key.where(_kept(F.col("parent_1"), blocklist) & _kept(F.col("parent_2"), blocklist))


def parent_counts(taxa: DataFrame, parents: DataFrame) -> DataFrame:
    """Records per (common name, scientific name) of taxa named in ``parents``.

    Any category counts; parents with no records give no row.  ``taxa`` is a
    taxon-level aggregate with column ``N``.
    """
    named = taxa.join(parents, F.col("SCIENTIFIC_NAME") == F.col("species"), "left_semi")
    return named.groupBy("COMMON_NAME", "SCIENTIFIC_NAME").agg(F.sum("N").alias("N"))


def records_by_name(taxa: DataFrame) -> DataFrame:
    """``(SCIENTIFIC_NAME, N)``: records per scientific name over all categories."""
    return taxa.where(F.col("SCIENTIFIC_NAME").isNotNull()).groupBy("SCIENTIFIC_NAME").agg(
        F.sum("N").alias("N")
    )


def hybrid_with_parent_counts(hybrid_obs: DataFrame, name_counts: DataFrame) -> DataFrame:
    """Each hybrid's records beside its two parents' record counts (0 when none).

    ``hybrid_obs`` is ``(SCIENTIFIC_NAME, obs)``; ``name_counts`` is
    ``(SCIENTIFIC_NAME, N)``, taxon-sized.
    """
    key = species_key(hybrid_obs.select("SCIENTIFIC_NAME")).join(hybrid_obs, "SCIENTIFIC_NAME")
    c1 = name_counts.select(F.col("SCIENTIFIC_NAME").alias("parent_1"), F.col("N").alias("parent_1_records"))
    c2 = name_counts.select(F.col("SCIENTIFIC_NAME").alias("parent_2"), F.col("N").alias("parent_2_records"))
    out = key.join(c1, "parent_1", "left").join(c2, "parent_2", "left")
    return out.select(
        "SCIENTIFIC_NAME",
        F.col("obs").cast("bigint").alias("obs"),
        "parent_1",
        "parent_2",
        F.coalesce("parent_1_records", F.lit(0)).cast("bigint").alias("parent_1_records"),
        F.coalesce("parent_2_records", F.lit(0)).cast("bigint").alias("parent_2_records"),
    )


def hybrid_rate_per_parent(
    hybrid_obs: DataFrame, name_counts: DataFrame, blocklist=PARENT_BLOCKLIST
) -> DataFrame:
    """Per parent: hybrid records naming it, its own records and their ratio.

    A hybrid whose two parents are the same name counts once for it.  Parents
    without records of their own give no row.
    """
    key = species_key(hybrid_obs.select("SCIENTIFIC_NAME")).join(hybrid_obs, "SCIENTIFIC_NAME")
    credited = key.select(
        F.explode(F.array_distinct(F.array("parent_1", "parent_2"))).alias("parent"), "obs"
    ).where(_kept(F.col("parent"), blocklist))
    per_parent = credited.groupBy("parent").agg(F.sum("obs").cast("bigint").alias("hybrid_records"))
    own = name_counts.select(F.col("SCIENTIFIC_NAME").alias("parent"), "N").where(F.col("N") > 0)
    return per_parent.join(own, "parent", "inner").select(
        "parent",
        "hybrid_records",
        F.col("N").cast("bigint").alias("N"),
        (F.col("hybrid_records") / F.col("N")).alias("rate"),
    )


def hybrid_partner_degree(hybrid_obs: DataFrame, blocklist=PARENT_BLOCKLIST) -> DataFrame:
    """Per parent: distinct other parents it is paired with, and those pairs' records."""
    key = species_key(hybrid_obs.select("SCIENTIFIC_NAME")).join(hybrid_obs, "SCIENTIFIC_NAME")
    pairs = parent_pairs(key, blocklist).where(F.col("parent_1") != F.col("parent_2"))
    edges = pairs.select(
        F.col("parent_1").alias("species"), F.col("parent_2").alias("other"), "obs"
    ).unionByName(pairs.select(F.col("parent_2").alias("species"), F.col("parent_1").alias("other"), "obs"))
    return edges.groupBy("species").agg(
        F.count_distinct("other").alias("partners"),
        F.sum("obs").cast("bigint").alias("hybrid_records"),
    )


def hybrid_pair_summary(hybrid_obs: DataFrame) -> DataFrame:
    """``(parent_a, parent_b, names, obs)``: hybrid records per unordered parent pair.

    One cross can be listed under several names (parents in either order, an
    ``(F1 hybrid)`` or ``(Domestic type)`` qualifier), so the names are split at
    the `` x `` sign (see :func:`species_key_split_on_x`), the two parents are put
    in binary order, and records and names are summed per pair.  A name without
    an `` x `` keeps its cleaned name as ``parent_a`` and a null ``parent_b``.
    ``hybrid_obs`` holds ``SCIENTIFIC_NAME`` and its record count ``obs``.
    """
    p1, p2 = split_on_x("SCIENTIFIC_NAME")
    split = hybrid_obs.select(p1.alias("p1"), p2.alias("p2"), "obs")
    a = F.when(F.col("p2").isNull(), F.col("p1")).otherwise(F.least("p1", "p2"))
    b = F.when(F.col("p2").isNotNull(), F.greatest("p1", "p2"))
    return split.groupBy(a.alias("parent_a"), b.alias("parent_b")).agg(
        F.count(F.lit(1)).alias("names"), F.sum("obs").cast("bigint").alias("obs")
    )
