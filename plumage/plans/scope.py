"""The scoped observation record: sites, visits, records and taxa joined.

A record is in scope when its site lies in the chosen country (exact text) and
its visit is dated strictly after the cutoff (optionally up to an inclusive end
date).  Joins follow the sighting schema::

    sites --LOCALITY_ID--< checklists --SAMPLING_EVENT_IDENTIFIER--< samples
    samples >--TAXONOMIC_ORDER-- species

Repeated site or visit rows multiply records, a visit with no samples still
yields one record with a null taxon, and an unknown taxon yields null names.

Plan shape, chosen for very large inputs:

* Country and date filters sit on the sites and checklists scans, where Parquet
  pushdown applies them.
* Scoped visits are collapsed to one row per visit with a ``weight`` (the number
  of site-times-visit row pairs), so duplicate rows multiply counts without
  multiplying rows.  That aggregate is hash-partitioned on the visit id, which
  is also the partitioning the samples join needs.
* The samples join is an inner join, so adaptive execution can split a visit that
  holds a huge share of the records, which it cannot do on the non-preserved side
  of an outer join.  Empty visits are found by an outer join that carries only ids.
* When a query needs only some taxa (hybrids, parents), the taxa are joined to
  samples before the visit join, so the large join sees only those records.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.schema import DEFAULT_COUNTRY, DEFAULT_CUTOFF, OBSERVATION_COLUMNS
from plumage.sources.tables import read_table, table_path

VISIT = "SAMPLING_EVENT_IDENTIFIER"
SITE = "LOCALITY_ID"
TAXON = "TAXONOMIC_ORDER"
WEIGHT = "weight"

SITE_COLUMNS = ("STATE_PROVINCE", "LOCALITY_TYPE", "LATITUDE", "LONGITUDE")
VISIT_COLUMNS = (
    "OBSERVATION_DATE",
    "TIME_OBSERVATIONS_STARTED",
    "OBSERVER_ID",
    "PROTOCOL_TYPE",
    "DURATION_MINUTES",
    "EFFORT_DISTANCE_KM",
    "EFFORT_AREA_HA",
    "NUMBER_OBSERVERS",
    "ALL_SPECIES_REPORTED",
    "GROUP_IDENTIFIER",
)


@dataclass(frozen=True)
class Scope:
    """Which records an analysis covers.

    ``country`` is compared exactly (``None`` keeps every site); ``after`` is a
    strict lower date bound and ``until`` an inclusive upper one (``None`` for
    open).
    """

    country: str | None = DEFAULT_COUNTRY
    after: str | _dt.date | None = DEFAULT_CUTOFF
    until: str | _dt.date | None = None


@dataclass(frozen=True)
class Tables:
    """The four record tables of the normalised layout."""

    sites: DataFrame
    checklists: DataFrame
    samples: DataFrame
    species: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, base: str, fmt: str = "parquet") -> "Tables":
        """Read ``<base>/<name>.<fmt>`` for each table, conformed and checked."""
        return cls(
            *(read_table(spark, table_path(base, n, fmt), n, fmt) for n in ("sites", "checklists", "samples", "species"))
        )

    def with_samples(self, samples: DataFrame) -> "Tables":
        return Tables(self.sites, self.checklists, samples, self.species)


def _date(value) -> F.Column:
    return F.lit(value).cast("date") if isinstance(value, str) else F.lit(value)


def scoped_visit_rows(tables: Tables, scope: Scope = Scope()) -> DataFrame:
    """Every (site row, checklist row) pair in scope, duplicates kept."""
    sites = tables.sites
    if scope.country is not None:
        sites = sites.where(F.col("Country") == F.lit(scope.country))
    visits = tables.checklists
    if scope.after is not None:
        visits = visits.where(F.col("OBSERVATION_DATE") > _date(scope.after))
    if scope.until is not None:
        visits = visits.where(F.col("OBSERVATION_DATE") <= _date(scope.until))
    sites = sites.select(SITE, *SITE_COLUMNS)
    return visits.join(sites, SITE, "inner")


def scoped_visits(tables: Tables, scope: Scope = Scope(), columns=None) -> DataFrame:
    """One row per scoped visit with its attributes and ``weight``.

    ``weight`` counts the scoped (site row, checklist row) pairs of the visit:
    1 normally, more when the site or the visit is listed twice.  Copies are
    identical, so the attributes are those of any copy.  ``columns`` limits the
    carried attributes (default: all site and visit columns).
    """
    cols = list(columns) if columns is not None else [SITE, *SITE_COLUMNS, *VISIT_COLUMNS]
    cols = [c for c in cols if c != VISIT]
    rows = scoped_visit_rows(tables, scope)
    return rows.groupBy(VISIT).agg(
        F.count(F.lit(1)).alias(WEIGHT), *[F.first(c).alias(c) for c in cols]
    )


def scoped_records(
    tables: Tables,
    scope: Scope = Scope(),
    taxa: DataFrame | None = None,
    visit_columns=None,
    sample_columns=None,
    keep_empty_visits: bool = True,
) -> DataFrame:
    """Scoped records, each with the ``weight`` of its visit.

    Without ``taxa`` every samples row of a scoped visit is a record, plus one
    record with null sample columns for each scoped visit without samples (when
    ``keep_empty_visits``); species are not joined, so callers aggregate per
    ``TAXONOMIC_ORDER`` first and attach names after.

    With ``taxa`` (a subset of species rows) only records of those taxa are kept
    and their species columns are attached; the taxa join runs before the visit
    join so the large join sees only matching records.
    """
    visits = scoped_visits(tables, scope, visit_columns)
    scols = list(sample_columns) if sample_columns is not None else [c for c in tables.samples.columns]
    if VISIT not in scols:
        scols.insert(0, VISIT)
    if TAXON not in scols:
        scols.append(TAXON)
    samples = tables.samples.select(*scols)
    if taxa is not None:
        matched = samples.join(taxa, TAXON, "inner")
        return visits.join(matched, VISIT, "inner")
    # A task holds its visits, one row each, and lets the samples pass; a merge join would sort all samples first.
    matched = visits.hint("shuffle_hash").join(samples, VISIT, "inner")
    if not keep_empty_visits:
        return matched
    return matched.unionByName(visits_without_samples(visits, tables.samples), allowMissingColumns=True)


def visits_without_samples(visits: DataFrame, samples: DataFrame) -> DataFrame:
    """The rows of ``visits`` (one per visit, with ``weight``) that no sample names.

    A task holds its visits and lets the sample ids pass, as in the join for the records.  An anti
    join, or an aggregate over both, would hold the visit ids of all samples, in scope or not.
    """
    # Ids alone compress so well that adaptive execution would put millions of visits in one task; a given number stays.
    parts = int(visits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sampled = samples.select(VISIT, F.lit(True).alias("_sampled")).repartition(parts, VISIT)
    return visits.hint("shuffle_hash").join(sampled, VISIT, "left").where(F.col("_sampled").isNull()).drop("_sampled")


def expand_weights(records: DataFrame) -> DataFrame:
    """One row per record copy: a record of weight 3 becomes three rows."""
    return records.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(WEIGHT).cast("int")))).drop(
        "_copy", WEIGHT
    )


def observation_records(tables: Tables, scope: Scope = Scope()) -> DataFrame:
    """The 20-column observation record, one row per scoped record copy.

    Visits without an id have no samples and are added apart.  Without them, the records and the empty visits
    come from the same visits, so these are joined to their sites and shuffled once.
    """
    known = F.col(VISIT).isNotNull()
    with_id, without_id = (replace(tables, checklists=tables.checklists.where(c)) for c in (known, ~known))
    recs = scoped_records(with_id, scope, sample_columns=[VISIT, TAXON, "OBSERVATION_COUNT"])
    recs = recs.unionByName(scoped_visits(without_id, scope), allowMissingColumns=True)
    species = tables.species.select(TAXON, "COMMON_NAME", "SCIENTIFIC_NAME", "CATEGORY")
    recs = recs.join(species, TAXON, "left")
    return expand_weights(recs).select(*OBSERVATION_COLUMNS)


def taxa_where(tables: Tables, condition) -> DataFrame:
    """Species rows meeting ``condition``, for :func:`scoped_records`'s ``taxa``."""
    return tables.species.where(condition)


def taxa_named(tables: Tables, names: DataFrame, name_column: str = "species") -> DataFrame:
    """Species rows whose scientific name appears in ``names``."""
    return tables.species.join(
        names.select(F.col(name_column).alias("_name")),
        F.col("SCIENTIFIC_NAME") == F.col("_name"),
        "left_semi",
    )
