"""The taxon-level aggregate every count is derived from.

Scanning and joining the records is the only expensive step of the analysis; the
counts by name, category, hybrid, parent and family all need no more than the
number of scoped records per taxon.  So the records are counted once per
``TAXONOMIC_ORDER`` (partial aggregation runs before the shuffle, so a taxon
with a large share of the records costs nothing extra), species names are
attached after that aggregate, and the result is a table of at most one row per
taxon that can be saved and reused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumage.plans.scope import TAXON, WEIGHT, Scope, Tables, scoped_records

NAMES = ("COMMON_NAME", "SCIENTIFIC_NAME", "CATEGORY")


def taxon_order_counts(
    tables: Tables, scope: Scope = Scope(), taxa: DataFrame | None = None, keep_empty_visits: bool = True
) -> DataFrame:
    """``(TAXONOMIC_ORDER, N)``: scoped records per taxon key.

    Without ``taxa`` the null key holds records with a null taxon and the empty
    visits, if they are kept, which takes a second look at the samples.  With
    ``taxa`` only those taxa are counted.
    """
    recs = scoped_records(
        tables,
        scope,
        taxa=None if taxa is None else taxa.select(TAXON),
        visit_columns=[],
        sample_columns=[TAXON],
        keep_empty_visits=keep_empty_visits,
    )
    return recs.groupBy(TAXON).agg(F.sum(WEIGHT).alias("N"))


def attach_names(order_counts: DataFrame, species: DataFrame, measures=("N",)) -> DataFrame:
    """Join species names to per-key measures and sum them per (names, category).

    The join is a left join: an unknown taxon key, and the null key, land in the
    all-null group.
    """
    sp = species.select(TAXON, *NAMES)
    joined = order_counts.join(sp, TAXON, "left")
    return joined.groupBy(*NAMES).agg(*[F.sum(m).alias(m) for m in measures])


def taxon_category_counts(
    tables: Tables, scope: Scope = Scope(), taxa: DataFrame | None = None, keep_empty_visits: bool = True
) -> DataFrame:
    """``(COMMON_NAME, SCIENTIFIC_NAME, CATEGORY, N)`` over scoped records."""
    return attach_names(taxon_order_counts(tables, scope, taxa, keep_empty_visits), tables.species)
