"""Runnable jobs: each takes a session and the folder holding the tables.

The folder holds ``sites``, ``checklists``, ``samples``, ``species``,
``taxonomy`` and ``flat_records`` as ``<name>.parquet``.  Every job uses the
default analysis parameters (records in the United States dated after
2010-01-01, the default parent blocklist) and returns a DataFrame; jobs that
export reports write them under the session's shared folder (see
:func:`saved_folder`) and return a description of what they wrote.
"""

from __future__ import annotations

import dataclasses
import functools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.functions.counts import bird_number, is_present_only
from plumage.functions.names import parent_1, parent_2
from plumage.operators import activity, approx, bursts, clusters, complexes, counts, encounters, families, occupancy, outings, parents, quality, rates, resampling, revisions, surface
from plumage.plans import reports
from plumage.plans.scope import (
    TAXON,
    VISIT,
    WEIGHT,
    Scope,
    Tables,
    observation_records,
    scoped_records,
    scoped_visit_rows,
    scoped_visits,
    taxa_named,
    taxa_where,
)
from plumage.plans.taxa import taxon_category_counts
from plumage.session import code_fingerprint, inputs_fingerprint, work_folder
from plumage.sources.jdbc import connection_properties, read_jdbc_table, table_ranges
from plumage.sources.sinks import claim_folder, read_csv_report, reuse_or_save, save_table, write_csv_report, write_once
from plumage.sources.tables import RECORD_TABLES, copy_tables, read_flat_records, read_table, read_taxonomy, table_path


# Tables whose contents key the saved results of the jobs below.
SOURCE_TABLES = ("sites", "checklists", "samples", "species", "taxonomy", "flat_records")


def saved_folder(spark: SparkSession, job: str, tables_dir: str, *params) -> str:
    """Where ``job`` saves its results for these tables and parameters.

    The folder is keyed by the input folder, a fingerprint of the source tables
    in it, the library's code and the parameters: a rerun over unchanged tables
    resumes from what is saved, and a run over changed tables or by a changed
    library starts afresh in a new folder.
    """
    inputs = inputs_fingerprint(spark, tables_dir, SOURCE_TABLES)
    return work_folder(spark, job, tables_dir, inputs, code_fingerprint(), *params)


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables.read(spark, tables_dir)


def _taxonomy(spark: SparkSession, tables_dir: str, na_is_null: bool = True) -> DataFrame:
    return read_taxonomy(spark, table_path(tables_dir, "taxonomy"), na_is_null=na_is_null)


def _taxa(spark: SparkSession, tables_dir: str, scope: Scope = Scope()) -> DataFrame:
    return taxon_category_counts(_tables(spark, tables_dir), scope)


def _hybrid_taxa(spark: SparkSession, tables_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Taxon aggregate restricted to hybrid taxa (filtered before the big join)."""
    t = _tables(spark, tables_dir)
    return taxon_category_counts(t, scope, taxa_where(t, counts.is_hybrid()))


# ---- counts ---------------------------------------------------------------


def counts_by_name_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoped records per (common name, category), the all-null group included."""
    return counts.counts_by_name_category(_taxa(spark, tables_dir))


def counts_by_common_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countable scoped records per common name."""
    t = _tables(spark, tables_dir)
    return counts.counts_by_common_name(taxon_category_counts(t, Scope(), taxa_where(t, counts.is_countable())))


def total_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of countable scoped records: the hybrid-rate denominator."""
    t = _tables(spark, tables_dir)
    return counts.total_observations(taxon_category_counts(t, Scope(), taxa_where(t, counts.is_countable())))


def distinct_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories occurring among scoped records, null included."""
    return counts.distinct_categories(_taxa(spark, tables_dir))


def hybrid_type_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct hybrid common names among scoped records."""
    return counts.hybrid_type_count(_hybrid_taxa(spark, tables_dir))


def distinct_hybrid_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct scientific names of scoped hybrids."""
    return counts.distinct_hybrid_names(_hybrid_taxa(spark, tables_dir))


def taxon_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoped records per (common name, scientific name)."""
    return counts.taxon_counts(_taxa(spark, tables_dir))


def hybrid_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoped records per hybrid, rarest first."""
    return counts.hybrid_summary(_hybrid_taxa(spark, tables_dir))


def hybrid_chart_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar order and heights of the hybrid chart."""
    return counts.hybrid_chart_data(counts.hybrid_counts(_hybrid_taxa(spark, tables_dir), "bigint"))


# ---- parents --------------------------------------------------------------


def _species_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parents.species_key(counts.distinct_hybrid_names(_hybrid_taxa(spark, tables_dir)))


def species_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scoped hybrid with its two parents by word position."""
    return _species_key(spark, tables_dir)


def parent_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct parent names of scoped hybrids, blocked strings removed."""
    return parents.parent_list(_species_key(spark, tables_dir))


def parent_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoped records of every listed parent species."""
    t = _tables(spark, tables_dir)
    plist = parents.parent_list(_species_key(spark, tables_dir))
    taxa = taxon_category_counts(t, Scope(), taxa_named(t, plist))
    return parents.parent_counts(taxa, plist)


def hybrid_parents_split_on_x(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoped hybrids split into parents at the `` x `` sign."""
    return parents.species_key_split_on_x(counts.distinct_hybrid_names(_hybrid_taxa(spark, tables_dir)))


def _hybrid_obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    taxa = _hybrid_taxa(spark, tables_dir)
    return taxa.groupBy("SCIENTIFIC_NAME").agg(F.sum("N").alias("obs"))


def _parent_name_counts(spark: SparkSession, tables_dir: str, hybrid_obs: DataFrame) -> DataFrame:
    """Records per scientific name for every parent name, blocked or not."""
    t = _tables(spark, tables_dir)
    key = parents.species_key(hybrid_obs.select("SCIENTIFIC_NAME"))
    names = parents.parent_list(key, blocklist=())
    return parents.records_by_name(taxon_category_counts(t, Scope(), taxa_named(t, names)))


def hybrid_with_parent_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hybrid's records beside its parents' record counts."""
    hy = _hybrid_obs(spark, tables_dir)
    return parents.hybrid_with_parent_counts(hy, _parent_name_counts(spark, tables_dir, hy))


def hybrid_rate_per_parent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hybrid records per parent relative to the parent's own records."""
    hy = _hybrid_obs(spark, tables_dir)
    return parents.hybrid_rate_per_parent(hy, _parent_name_counts(spark, tables_dir, hy))


def hybrid_pair_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoped hybrid records per unordered parent pair, merging names of one cross."""
    return parents.hybrid_pair_summary(_hybrid_obs(spark, tables_dir))


def hybrid_partner_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct hybridisation partners and pair records per parent species."""
    return parents.hybrid_partner_degree(_hybrid_obs(spark, tables_dir))


# ---- families -------------------------------------------------------------


def taxonomy_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The taxonomy checklist, cleaned, with its name column renamed to the join key."""
    return _taxonomy(spark, tables_dir)


def family_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoped records per taxonomic family."""
    # Empty visits have no name to find in the taxonomy.
    taxa = taxon_category_counts(_tables(spark, tables_dir), keep_empty_visits=False)
    return families.family_summary(taxa, _taxonomy(spark, tables_dir))


def unmatched_taxonomy_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoped taxa whose scientific name has no taxonomy row."""
    taxa = counts.taxon_counts(_taxa(spark, tables_dir))
    return families.unmatched_names(taxa, _taxonomy(spark, tables_dir, na_is_null=False))


def species_taxonomy_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per taxon category, how many taxa find their name in the taxonomy."""
    return families.species_taxonomy_reconciliation(
        _tables(spark, tables_dir).species, _taxonomy(spark, tables_dir, na_is_null=False)
    )


def hybrid_rate_per_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hybrid records per family, through the hybrids' parents, relative to the family's records."""
    taxa = taxon_category_counts(_tables(spark, tables_dir), keep_empty_visits=False)
    return families.hybrid_rate_per_family(taxa, _taxonomy(spark, tables_dir, na_is_null=False))


# ---- scope and saved tables ----------------------------------------------


def scoped_checklists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits at sites in the chosen country dated after the cutoff."""
    rows = scoped_visit_rows(_tables(spark, tables_dir))
    return rows.select(
        "SAMPLING_EVENT_IDENTIFIER", "LOCALITY_ID", "STATE_PROVINCE", "OBSERVATION_DATE", "OBSERVER_ID", "GROUP_IDENTIFIER"
    )


def observation_table_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of the observation table, with ``year``, ready for a write partitioned by it.

    They are rebalanced by year first: adaptive execution then splits a busy
    year into several tasks and merges small ones, so each task writes files of
    about the advisory size for one year, rather than every join task writing a
    small file for every year.
    """
    recs = observation_records(_tables(spark, tables_dir)).withColumn("year", F.year("OBSERVATION_DATE"))
    return recs.hint("rebalance", "year")


def scoped_observations_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the 20-column scoped observation record, partitioned by year, and read it back."""
    path = os.path.join(saved_folder(spark, "scoped_observations", tables_dir), "observations")
    saved = reuse_or_save(spark, observation_table_rows(spark, tables_dir), path, partition_by=["year"])
    return saved.drop("year")


def taxon_count_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save scoped record counts per taxon and category; reuse them when present."""
    path = os.path.join(saved_folder(spark, "taxon_counts", tables_dir), "taxon_category_counts")
    return reuse_or_save(spark, _taxa(spark, tables_dir), path)


# ---- exported reports -----------------------------------------------------


def _report_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    return saved_folder(spark, job, tables_dir, reports.PARENT_BLOCKLIST)


def _written(spark, out_dir, name, schema, df, order):
    """Write a report as one CSV file and return its rows.

    The rows come from a copy saved first: CSV writes null as ``NA``, so a family
    or name with that very text could not be told from a missing one.
    """
    columns = [f.name for f in schema.fields]
    in_order = df.repartition(1).sortWithinPartitions(*order).select(*columns)
    rows = reuse_or_save(spark, in_order, os.path.join(out_dir, f"{name}_rows"))
    write_once(spark, os.path.join(out_dir, name), lambda p: write_csv_report(rows, p))
    return rows


def _written_summary(spark, out_dir, taxa):
    order = [F.col(c).asc_nulls_first() for c in counts.HYBRID_SUMMARY_ORDER]
    return _written(spark, out_dir, "summary", reports.SUMMARY_SCHEMA, counts.hybrid_counts(taxa), order)


def _written_species_key(spark, out_dir, taxa):
    key, order = reports.ordered_species_key(counts.hybrid_counts(taxa))
    return _written(spark, out_dir, "species_key", reports.SPECIES_KEY_SCHEMA, key, order)


def _written_parent_counts(spark, out_dir, found):
    order = [F.col("COMMON_NAME").asc_nulls_first(), F.col("SCIENTIFIC_NAME").asc_nulls_first()]
    return _written(spark, out_dir, "number_obs_species", reports.PARENT_COUNTS_SCHEMA, found, order)


def _written_families(spark, out_dir, found):
    return _written(spark, out_dir, "family_summary", reports.FAMILY_SCHEMA, found, [F.col("family").asc_nulls_first()])


def hybrid_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the hybrid summary as CSV and return the written rows."""
    out = _report_dir(spark, "hybrid_summary_report", tables_dir)
    return _written_summary(spark, out, _hybrid_taxa(spark, tables_dir))


def species_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the species key as CSV, in hybrid summary order, and return its rows."""
    out = _report_dir(spark, "species_key_report", tables_dir)
    return _written_species_key(spark, out, _hybrid_taxa(spark, tables_dir))


def parent_counts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the parent counts as CSV and return its rows."""
    out = _report_dir(spark, "parent_counts_report", tables_dir)
    return _written_parent_counts(spark, out, parent_counts(spark, tables_dir))


def family_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the family summary as CSV and return its rows."""
    out = _report_dir(spark, "family_summary_report", tables_dir)
    return _written_families(spark, out, family_summary(spark, tables_dir))


def csv_report_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the hybrid summary as one CSV file and read it back with the same dialect."""
    summary = counts.hybrid_counts(_hybrid_taxa(spark, tables_dir))
    path = os.path.join(_report_dir(spark, "csv_report_round_trip", tables_dir), "summary")
    order = [F.col(c).asc_nulls_first() for c in counts.HYBRID_SUMMARY_ORDER]
    columns = [f.name for f in reports.SUMMARY_SCHEMA.fields]
    done = write_once(spark, path, lambda p: reports.write_sorted_csv(summary, order, columns, p))
    return read_csv_report(spark, done, reports.SUMMARY_SCHEMA)


def full_hybrid_report_run(
    spark: SparkSession,
    tables_dir: str,
    scope: Scope = Scope(),
    blocklist=reports.PARENT_BLOCKLIST,
    out_dir: str | None = None,
) -> DataFrame:
    """Write all four reports from one pass over the records; resumes after a stop.

    ``scope`` sets the country and dates, ``blocklist`` the parent strings to
    drop; the output folder defaults to one keyed by the inputs and parameters
    under the shared folder, so a rerun with the same ones resumes.  A folder of
    your own that holds the reports of other tables or parameters is refused.
    """
    own = saved_folder(spark, "full_hybrid_report_run", tables_dir, scope, tuple(blocklist))
    if out_dir:
        claim_folder(spark, out_dir, os.path.basename(own))
    out = out_dir or own
    # No report counts visits without records.
    taxa = taxon_category_counts(_tables(spark, tables_dir), scope, keep_empty_visits=False)
    return reports.write_reports(spark, taxa, _taxonomy(spark, tables_dir), out, blocklist)


# ---- flat export ----------------------------------------------------------


def flat_taxa(flat: DataFrame) -> DataFrame:
    """The flat export as a taxon-level aggregate: one record per row, no scope."""
    return flat.groupBy("COMMON_NAME", "SCIENTIFIC_NAME", "CATEGORY").agg(F.count(F.lit(1)).alias("N"))


def _flat(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    return flat_taxa(read_flat_records(spark, table_path(tables_dir, "flat_records", fmt), fmt))


def flat_counts_by_name_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat-export records per (common name, category)."""
    return counts.counts_by_name_category(_flat(spark, tables_dir))


def flat_total_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countable records in the flat export."""
    return counts.total_observations(_flat(spark, tables_dir))


def flat_hybrid_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the hybrid summary of the flat export as CSV, rarest first, and return its rows."""
    return _written_summary(spark, _report_dir(spark, "flat_hybrid_summary", tables_dir), _flat(spark, tables_dir))


def flat_species_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the species key of the flat export's hybrids as CSV and return its rows."""
    return _written_species_key(spark, _report_dir(spark, "flat_species_key", tables_dir), _flat(spark, tables_dir))


def flat_parent_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the flat export's records of every parent of its hybrids as CSV and return the rows."""
    taxa = _flat(spark, tables_dir)
    plist = parents.parent_list(parents.species_key(counts.distinct_hybrid_names(taxa)))
    out = _report_dir(spark, "flat_parent_counts", tables_dir)
    return _written_parent_counts(spark, out, parents.parent_counts(taxa, plist))


def flat_family_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the flat export's records per taxonomic family as CSV and return the rows."""
    found = families.family_summary(_flat(spark, tables_dir), _taxonomy(spark, tables_dir, na_is_null=False))
    return _written_families(spark, _report_dir(spark, "flat_family_summary", tables_dir), found)


def flat_report_run(spark: SparkSession, flat: DataFrame, taxonomy: DataFrame, out_dir: str) -> DataFrame:
    """Write the four reports from a flat export read in any format."""
    return reports.write_reports(spark, flat_taxa(flat), taxonomy, out_dir)


def flat_full_report_run(
    spark: SparkSession, tables_dir: str, fmt: str = "parquet", options: dict | None = None, out_dir: str | None = None
) -> DataFrame:
    """Write the four reports from the flat export, read in ``fmt``, instead of the normalised tables.

    For ``out_dir`` see :func:`full_hybrid_report_run`.
    """
    flat = read_flat_records(spark, table_path(tables_dir, "flat_records", fmt), fmt, options)
    own = saved_folder(spark, "flat_full_report_run", tables_dir, fmt, sorted((options or {}).items()))
    if out_dir:
        claim_folder(spark, out_dir, os.path.basename(own))
    return flat_report_run(spark, flat, _taxonomy(spark, tables_dir, na_is_null=False), out_dir or own)


# ---- where, when and by whom ----------------------------------------------



def _hybrid_records(tables: Tables, scope: Scope = Scope(), visit_columns=(), sample_columns=()) -> DataFrame:
    """Weighted hybrid records with their names and the requested columns."""
    taxa = taxa_where(tables, counts.is_hybrid()).select(TAXON, "COMMON_NAME", "SCIENTIFIC_NAME")
    return scoped_records(
        tables, scope, taxa=taxa, visit_columns=list(visit_columns), sample_columns=[VISIT, TAXON, *sample_columns]
    )


def hybrid_counts_by_state_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hybrid records per state, calendar year and hybrid."""
    recs = _hybrid_records(_tables(spark, tables_dir), visit_columns=["STATE_PROVINCE", "OBSERVATION_DATE"])
    return activity.hybrid_counts_by_state_year(recs)


def hybrid_reporting_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state and year, the share of complete checklists reporting a hybrid."""
    t = _tables(spark, tables_dir)
    visits = scoped_visits(t, Scope(), ["STATE_PROVINCE", "OBSERVATION_DATE", "ALL_SPECIES_REPORTED"])
    return activity.hybrid_reporting_frequency(visits, _hybrid_records(t))


def hybrid_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hybrid: first and last date, records, visits, sites and observers."""
    recs = _hybrid_records(_tables(spark, tables_dir), visit_columns=["OBSERVATION_DATE", "LOCALITY_ID", "OBSERVER_ID"])
    return activity.hybrid_first_last_seen(recs)


def top_hybrids_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most recorded hybrids of each state or province."""
    return activity.top_hybrids_per_state(_hybrid_records(_tables(spark, tables_dir), visit_columns=["STATE_PROVINCE"]))


def hybrid_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten sites with the most hybrid records."""
    return activity.hybrid_hotspots(_hybrid_records(_tables(spark, tables_dir), visit_columns=["LOCALITY_ID"]))


def shared_checklist_dedup_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hybrid records counted once per party outing."""
    recs = _hybrid_records(_tables(spark, tables_dir), visit_columns=["GROUP_IDENTIFIER"])
    return activity.shared_checklist_dedup_counts(recs)


def hybrid_summary_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hybrid summary for visits after 2010-01-01 up to 2018-12-31 inclusive."""
    t = _tables(spark, tables_dir)
    scope = Scope(until="2018-12-31")
    taxa = taxon_category_counts(t, scope, taxa_where(t, counts.is_hybrid()))
    return counts.hybrid_counts(taxa, "bigint")


def approved_hybrid_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hybrid summary over the latest, review-approved version of each record."""
    t = _tables(spark, tables_dir)
    latest = approved_latest_samples(t.samples)
    taxa = taxon_category_counts(t.with_samples(latest), Scope(), taxa_where(t, counts.is_hybrid()))
    return counts.hybrid_counts(taxa, "bigint")


def approved_latest_samples(samples: DataFrame) -> DataFrame:
    """Approved rows that are the latest version of their record, one per record.

    Only the id and edit time of every row are shuffled to find each record's
    latest edit; full rows are kept only for approved candidates.
    """
    rid, ed = quality.RECORD_ID, quality.EDITED
    newest = samples.groupBy(rid).agg(F.max(ed).alias(ed))
    cand = samples.where(F.col("APPROVED") == 1).select(rid, ed, VISIT, TAXON).dropDuplicates([rid, ed])
    return cand.join(newest, [rid, ed], "left_semi")


def bird_count_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per taxon: records, summed bird numbers and presence-only records."""
    t = _tables(spark, tables_dir)
    recs = scoped_records(t, Scope(), visit_columns=[], sample_columns=[VISIT, TAXON, "OBSERVATION_COUNT"])
    w = F.col(WEIGHT)
    per_key = recs.groupBy(TAXON).agg(
        F.sum(w).alias("records"),
        F.sum(bird_number("OBSERVATION_COUNT") * w).alias("birds"),
        F.sum(F.when(is_present_only("OBSERVATION_COUNT"), w)).alias("present_only"),
    )
    named = per_key.join(t.species.select(TAXON, "COMMON_NAME", "SCIENTIFIC_NAME"), TAXON, "left")
    return activity.bird_count_totals(named)


def monthly_hybrid_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly countable and hybrid records with a running hybrid total."""
    t = _tables(spark, tables_dir)
    recs = scoped_records(t, Scope(), taxa_where(t, counts.is_countable()).select(TAXON), ["OBSERVATION_DATE"], [VISIT, TAXON])
    per = recs.groupBy(F.trunc("OBSERVATION_DATE", "month").alias("month"), TAXON).agg(F.sum(WEIGHT).alias("N"))
    named = per.join(t.species.select(TAXON, "CATEGORY"), TAXON, "left")
    return activity.monthly_hybrid_series(activity.month_counts(named))


def checklist_effort_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state and year: visits, complete lists, observers and minutes."""
    visits = scoped_visits(
        _tables(spark, tables_dir),
        Scope(),
        ["STATE_PROVINCE", "OBSERVATION_DATE", "ALL_SPECIES_REPORTED", "OBSERVER_ID", "DURATION_MINUTES"],
    )
    return activity.checklist_effort_summary(visits)


def family_counts_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoped records per taxonomic family within each state or province."""
    t = _tables(spark, tables_dir)
    recs = scoped_records(t, Scope(), visit_columns=["STATE_PROVINCE"], sample_columns=[VISIT, TAXON], keep_empty_visits=False)
    per = recs.groupBy("STATE_PROVINCE", TAXON).agg(F.sum(WEIGHT).alias("N"))
    named = per.join(t.species.select(TAXON, "SCIENTIFIC_NAME"), TAXON, "inner")
    tx = _taxonomy(spark, tables_dir, na_is_null=False).where(F.col("SCIENTIFIC_NAME").isNotNull())
    return named.join(tx, "SCIENTIFIC_NAME").groupBy("STATE_PROVINCE", "family").agg(
        F.sum("N").cast("bigint").alias("total_obs")
    )


def observer_hybrid_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per observer with a hybrid record: records, hybrid records and distinct hybrids."""
    t = _tables(spark, tables_dir)
    visits = scoped_visits(t, Scope(), ["OBSERVER_ID"])
    per_visit = t.samples.groupBy(VISIT).agg(F.count(F.lit(1)).alias("_n"))
    visit_records = visits.join(per_visit, VISIT, "left").select(
        "OBSERVER_ID", (F.col(WEIGHT) * F.coalesce(F.col("_n"), F.lit(1))).alias("records")
    )
    return activity.observer_hybrid_activity(visit_records, _hybrid_records(t, visit_columns=["OBSERVER_ID"]))


def hybrid_parent_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hybrid: visits reporting it, and how many also report each parent.

    A visit with a hybrid record is in scope already, so parent records are
    needed only at those visits.  The parent taxa are the species rows named as
    a parent by any hybrid species row (a set bounded by the species table, so
    no records are needed to find it); their samples are cut to the hybrid
    visits and reduced to distinct (visit, parent) pairs.  Each hybrid visit then
    looks up its two parents in one equi-join on (visit, parent name).
    """
    t = _tables(spark, tables_dir)
    hy = _hybrid_records(t).select(VISIT, "SCIENTIFIC_NAME").distinct()
    hybrid_species = t.species.where(counts.is_hybrid()).select("SCIENTIFIC_NAME")
    parent_taxa = taxa_named(t, parents.parent_list(parents.species_key(hybrid_species), blocklist=()))
    seen = (
        t.samples.select(VISIT, TAXON)
        .join(parent_taxa.select(TAXON, F.col("SCIENTIFIC_NAME").alias("parent")), TAXON)
        .join(hy.select(VISIT), VISIT, "left_semi")
        .select(VISIT, "parent")
        .distinct()
        .withColumn("found", F.lit(1))
    )
    name = F.col("SCIENTIFIC_NAME")
    key = hy.select(VISIT, name, parent_1(name).alias("parent_1"), parent_2(name).alias("parent_2"))
    per_parent = key.select(
        VISIT,
        "SCIENTIFIC_NAME",
        "parent_1",
        "parent_2",
        F.inline(
            F.array(
                F.struct(F.lit(1).alias("which"), F.col("parent_1").alias("parent")),
                F.struct(F.lit(2).alias("which"), F.col("parent_2").alias("parent")),
            )
        ),
    )
    j = per_parent.join(seen, [VISIT, "parent"], "left")
    return j.groupBy("SCIENTIFIC_NAME", "parent_1", "parent_2").agg(
        F.count(F.when(F.col("which") == 1, 1)).alias("checklists"),
        F.count(F.when((F.col("which") == 1) & F.col("found").isNotNull(), 1)).alias("with_parent_1"),
        F.count(F.when((F.col("which") == 2) & F.col("found").isNotNull(), 1)).alias("with_parent_2"),
    )


def hybrid_rate_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of countable scoped records that are hybrids."""
    t = _tables(spark, tables_dir)
    return rates.hybrid_rate_overall(taxon_category_counts(t, Scope(), taxa_where(t, counts.is_countable())))


def hybrid_rate_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state, the least-squares trend of the yearly hybrid rate."""
    t = _tables(spark, tables_dir)
    recs = scoped_records(
        t, Scope(), taxa_where(t, counts.is_countable()).select(TAXON), ["STATE_PROVINCE", "OBSERVATION_DATE"], [VISIT, TAXON]
    )
    per = recs.groupBy("STATE_PROVINCE", F.year("OBSERVATION_DATE").alias("year"), TAXON).agg(F.sum(WEIGHT).alias("N"))
    named = per.join(t.species.select(TAXON, "CATEGORY"), TAXON, "left")
    return rates.hybrid_rate_trend(named)


def sampled_hybrid_rate(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Hybrid rate estimated from a seeded sample of visits."""
    t = _tables(spark, tables_dir)
    st = Tables(t.sites, rates.sample_visits(t.checklists, fraction, seed), t.samples, t.species)
    visits = scoped_visits(st, Scope(), [])
    taxa = taxon_category_counts(st, Scope(), taxa_where(st, counts.is_countable()))
    return rates.sampled_rate(taxa, visits)


def approx_hybrid_observers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hybrid: estimated distinct observers and exact records."""
    return approx.approx_hybrid_observers(_hybrid_records(_tables(spark, tables_dir), visit_columns=["OBSERVER_ID"]))


def approx_checklists_per_taxon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per taxon: estimated distinct visits and exact records."""
    t = _tables(spark, tables_dir)
    recs = scoped_records(t, Scope(), visit_columns=[], sample_columns=[VISIT, TAXON])
    return approx.approx_checklists_per_taxon(recs, t.species)


def approx_flock_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hybrid: approximate median and 90th percentile of birds per record."""
    return approx.approx_flock_size_quantiles(
        _hybrid_records(_tables(spark, tables_dir), sample_columns=["OBSERVATION_COUNT"])
    )


def hybrid_complexes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parent species grouped into complexes linked through hybrids."""
    key = _species_key(spark, tables_dir)
    return complexes.hybrid_complexes(spark, parents.parent_list(key), parents.parent_pairs(key))


# ---- data quality ---------------------------------------------------------


def _checked_tables(spark: SparkSession, job: str, tables_dir: str, checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Save checked rows as the quarantine and clean tables, in one pass.

    Both live under ``<shared folder>/.../checked``, partitioned by ``outcome``:
    ``outcome=quarantine`` holds the failing rows with their reason and
    ``outcome=clean`` the passing rows.  A rerun reuses a completed save.
    """
    path = os.path.join(saved_folder(spark, job, tables_dir), "checked")
    saved = reuse_or_save(spark, quality.with_outcome(checked), path, partition_by=[quality.OUTCOME])
    return quality.quarantine_split(saved)


def validate_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine sample rows that fail a check, keep the rest as a clean table,
    and return the quarantined rows with their reason."""
    t = _tables(spark, tables_dir)
    checked = quality.validate_samples(t.samples, t.checklists, t.species)
    failed, _ = _checked_tables(spark, "validate_samples", tables_dir, checked)
    return failed.select(
        "GLOBAL_UNIQUE_IDENTIFIER", VISIT, TAXON, "OBSERVATION_COUNT", "LAST_EDITED_DATE", "reason"
    )


def validate_checklists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine visit rows with a missing date, an unknown site or a malformed
    start time (the rest form the clean table), and return the quarantined rows."""
    t = _tables(spark, tables_dir)
    checked = quality.validate_checklists(t.checklists, t.sites)
    failed, _ = _checked_tables(spark, "validate_checklists", tables_dir, checked)
    return failed.select(VISIT, "LOCALITY_ID", "OBSERVATION_DATE", "reason")


def latest_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the latest version of each sample record as a table and read it back."""
    path = os.path.join(saved_folder(spark, "latest_samples", tables_dir), "samples")
    return reuse_or_save(spark, quality.latest_samples(_tables(spark, tables_dir).samples), path)


def latest_checklists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save one row per visit as a table and read it back."""
    path = os.path.join(saved_folder(spark, "latest_checklists", tables_dir), "checklists")
    return reuse_or_save(spark, quality.latest_checklists(_tables(spark, tables_dir).checklists), path)


def repeated_taxon_on_visit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits that list one taxon in two or more records."""
    return quality.repeated_taxon_on_visit(quality.latest_samples(_tables(spark, tables_dir).samples))


def shared_group_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the visits of each shared outing agree on site and date."""
    return quality.shared_group_consistency(_tables(spark, tables_dir).checklists)


def country_scope_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites, visits and records under each raw country text."""
    t = _tables(spark, tables_dir)
    return quality.country_scope_audit(t.sites, t.checklists, t.samples)


def hybrid_name_shape_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count and position of ``x`` of every hybrid name."""
    return quality.hybrid_name_shape_audit(_tables(spark, tables_dir).species)


def load_source_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the four record tables, with declared schemas, into columnar tables."""
    out = saved_folder(spark, "load_source_tables", tables_dir)
    return copy_tables(spark, {n: read_table(spark, table_path(tables_dir, n), n) for n in RECORD_TABLES}, out)


def load_database(spark: SparkSession, out_dir: str, connection: dict[str, str] | None = None, read=read_jdbc_table) -> DataFrame:
    """Copy the four record tables from the database to ``<out_dir>/<table>.parquet`` and count the rows written.

    Each large table is read in parallel ranges of its key.  The connection comes
    from the environment unless given.  An existing table is never replaced.
    """
    connection = connection or connection_properties()
    written = []
    for name in RECORD_TABLES:
        path = table_path(out_dir, name)
        save_table(read(spark, name, connection, predicates=table_ranges(name)), path)
        written.append(spark.read.parquet(path).agg(F.lit(name).alias("table"), F.count(F.lit(1)).alias("rows")))
    return functools.reduce(DataFrame.unionByName, written)


# ---- models and review candidates -----------------------------------------


def _review_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    from plumage import models

    t = _tables(spark, tables_dir)
    latest = quality.latest_samples(t.samples)
    recs = scoped_records(
        t.with_samples(latest),
        Scope(),
        visit_columns=["OBSERVATION_DATE", "OBSERVER_ID", "PROTOCOL_TYPE", "DURATION_MINUTES", "NUMBER_OBSERVERS", "ALL_SPECIES_REPORTED"],
        sample_columns=[VISIT, TAXON, "GLOBAL_UNIQUE_IDENTIFIER", "OBSERVATION_COUNT", "APPROVED", "REVIEWED"],
        keep_empty_visits=False,
    )
    # The records are counted by taxon and by observer and then joined with both counts.
    recs = reuse_or_save(spark, recs, os.path.join(saved_folder(spark, "record_review_model", tables_dir), "records"))
    taxon_n = recs.groupBy(TAXON).agg(F.sum(WEIGHT).alias("taxon_records"))
    observer_n = recs.groupBy("OBSERVER_ID").agg(F.sum(WEIGHT).alias("observer_records"))
    named = (
        recs.join(t.species.select(TAXON, "CATEGORY", "SCIENTIFIC_NAME"), TAXON, "left")
        .join(taxon_n, TAXON, "left")
        .join(observer_n, "OBSERVER_ID", "left")
    )
    return models.review_features(named)


def record_review_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each unreviewed hybrid report is rejected, from a model of reviewed records."""
    from plumage import models

    # Fitting, testing and scoring all read the features, so they are saved once.
    features = models.review_rows(_review_features(spark, tables_dir))
    path = os.path.join(saved_folder(spark, "record_review_model", tables_dir), "features")
    out, _ = models.review_model(reuse_or_save(spark, features, path))
    return out


def hybrid_reporting_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed, modelled and effort-corrected rates of complete checklists reporting a hybrid."""
    from plumage import models

    t = _tables(spark, tables_dir)
    visits = scoped_visits(
        t,
        Scope(),
        [
            "STATE_PROVINCE",
            "LATITUDE",
            "LONGITUDE",
            "OBSERVATION_DATE",
            "ALL_SPECIES_REPORTED",
            "DURATION_MINUTES",
            "EFFORT_DISTANCE_KM",
            "NUMBER_OBSERVERS",
            "PROTOCOL_TYPE",
        ],
    ).where(F.col("ALL_SPECIES_REPORTED") == 1)
    with_hybrid = _hybrid_records(t).select(VISIT).distinct().withColumn("has_hybrid", F.lit(1))
    flagged = visits.join(with_hybrid, VISIT, "left").withColumn("has_hybrid", F.coalesce("has_hybrid", F.lit(0)))
    path = os.path.join(saved_folder(spark, "hybrid_reporting_model", tables_dir), "features")
    out, _ = models.reporting_model(reuse_or_save(spark, models.reporting_features(flagged), path))
    return out


def hybrid_anomaly_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hybrid records rare for their state or season there, as review candidates."""
    from plumage.operators import anomalies

    recs = _hybrid_records(
        _tables(spark, tables_dir),
        visit_columns=["STATE_PROVINCE", "OBSERVATION_DATE"],
        sample_columns=["GLOBAL_UNIQUE_IDENTIFIER"],
    )
    return anomalies.hybrid_anomaly_flags(recs)


def _hybrid_rate_by(spark: SparkSession, tables_dir: str, group: str) -> DataFrame:
    """Hybrid rate per value of one site or visit column (null is a group).

    Countable records are counted per (group, taxon) with partial aggregation, so
    a group or taxon holding a large share of the records costs no more than a
    small one; categories are attached to that taxon-sized aggregate.
    """
    t = _tables(spark, tables_dir)
    recs = scoped_records(t, Scope(), taxa_where(t, counts.is_countable()).select(TAXON), [group], [VISIT, TAXON])
    per = recs.groupBy(group, TAXON).agg(F.sum(WEIGHT).alias("N"))
    named = per.join(t.species.select(TAXON, "CATEGORY"), TAXON, "left")
    return rates.hybrid_rate_by_group(named, group)


def hybrid_rate_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state or province: hybrid records, countable records and their ratio."""
    return _hybrid_rate_by(spark, tables_dir, "STATE_PROVINCE")


def hybrid_rate_by_protocol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per survey protocol: hybrid records, countable records and their ratio.

    Incidental and historical lists record what struck the observer, so a
    hybrid rate far above that of complete traveling or stationary counts
    points at reporting bias rather than at more hybrids.
    """
    return _hybrid_rate_by(spark, tables_dir, "PROTOCOL_TYPE")


def hybrid_rate_by_locality_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per kind of site (hotspot, personal, town, ...): hybrid records, countable
    records and their ratio; busy public hotspots draw birders looking for rarities."""
    return _hybrid_rate_by(spark, tables_dir, "LOCALITY_TYPE")


def unmatched_parent_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed parents of scoped hybrids that have no taxonomy row, so no family."""
    plist = parents.parent_list(_species_key(spark, tables_dir))
    names = _taxonomy(spark, tables_dir, na_is_null=False).select(F.col("SCIENTIFIC_NAME").alias("species"))
    return plist.join(names.where(F.col("species").isNotNull()).distinct(), "species", "left_anti")


# ---- hybrids beside their parents -------------------------------------------


def _encounters(spark: SparkSession, tables_dir: str, visit_columns: list[str]) -> DataFrame:
    """Scoped records of hybrids and their parents, with their name and ``is_hybrid``."""
    t = _tables(spark, tables_dir)
    return scoped_records(t, Scope(), encounters.hybrids_and_parents(t.species), visit_columns, [VISIT, TAXON])


def hybrid_parent_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hybrid and site, the distance to the nearest site of each parent, to find strays and doubtful reports.

    The places of all names are saved first: the search goes through them several times.
    """
    columns = ["LOCALITY_ID", "LATITUDE", "LONGITUDE"]
    found = _encounters(spark, tables_dir, columns).select(*columns, "SCIENTIFIC_NAME", "is_hybrid").distinct()
    path = os.path.join(saved_folder(spark, "hybrid_parent_distance", tables_dir), "places")
    return encounters.parent_distances(reuse_or_save(spark, found, path))


def hybrid_parent_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hybrid, site and day, how many days earlier each parent was last recorded there."""
    columns = ["LOCALITY_ID", "OBSERVATION_DATE"]
    found = _encounters(spark, tables_dir, columns).select(*columns, "SCIENTIFIC_NAME", "is_hybrid").distinct()
    path = os.path.join(saved_folder(spark, "hybrid_parent_recency", tables_dir), "days")
    return encounters.parent_recency(reuse_or_save(spark, found, path))


def congener_hybridisation_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For species of one genus found together: shared visits, and visits that report their hybrid."""
    t = _tables(spark, tables_dir)

    def names(condition) -> DataFrame:
        taxa = taxa_where(t, condition).select(TAXON, "SCIENTIFIC_NAME")
        return scoped_records(t, Scope(), taxa, [], [VISIT, TAXON]).select(VISIT, "SCIENTIFIC_NAME")

    return encounters.congener_rates(names(F.col("CATEGORY") == "species"), names(counts.is_hybrid()))


def clean_hybrid_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each hybrid's rate per outing with a parent as CSV, from approved latest records, and return the rows."""
    t = _tables(spark, tables_dir)
    clean = t.with_samples(approved_latest_samples(t.samples))
    found = scoped_records(clean, Scope(), encounters.hybrids_and_parents(t.species), ["GROUP_IDENTIFIER"], [VISIT, TAXON])
    rows = outings.rates_per_parent_outing(found.select(outings.outing().alias("outing"), "SCIENTIFIC_NAME", "is_hybrid"))
    out = saved_folder(spark, "clean_hybrid_rates", tables_dir)
    return _written(spark, out, "clean_hybrid_rates", rows.schema, rows, [F.col("SCIENTIFIC_NAME")])


def hybrid_detection_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save every complete outing with its effort and the hybrids it found, for occurrence models, and read it back."""
    t = _tables(spark, tables_dir)
    complete = dataclasses.replace(t, checklists=t.checklists.where("ALL_SPECIES_REPORTED = 1"))
    visits = scoped_visits(complete, Scope(), [*outings.OUTING_COLUMNS, "GROUP_IDENTIFIER"])
    rows = outings.detections(visits, revisions.latest_hybrid_records(t.samples, t.species))
    return reuse_or_save(spark, rows, os.path.join(saved_folder(spark, "hybrid_detection_table", tables_dir), "outings"))


def hybrid_reidentifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How records move into and out of hybrid taxa when they are revised."""
    t = _tables(spark, tables_dir)
    return revisions.reidentifications(t.samples, t.species)


def hybrid_rate_surface(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often complete outings find a hybrid, per half-degree cell, smoothed over the cells around it."""
    return surface.smoothed_rates(hybrid_detection_table(spark, tables_dir))


def hybrid_occupancy_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hybrid, the share of sites where it occurs and the chance that an outing there finds it."""
    return occupancy.occupancy_rates(hybrid_detection_table(spark, tables_dir))


def hybrid_rate_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each state's hybrid rate with a 95% interval over resampled observers."""
    t = _tables(spark, tables_dir)
    taxa = taxa_where(t, counts.is_countable()).select(TAXON, counts.is_hybrid().alias("hybrid"))
    recs = scoped_records(t, Scope(), taxa, ["STATE_PROVINCE", "OBSERVER_ID"], [VISIT, TAXON])
    hybrids = F.sum(F.when(F.col("hybrid"), F.col(WEIGHT)).otherwise(0)).alias("hybrid_records")
    per_observer = recs.groupBy("STATE_PROVINCE", "OBSERVER_ID").agg(F.sum(WEIGHT).alias("records"), hybrids)
    return resampling.rate_intervals(per_observer, "STATE_PROVINCE")


def hybrid_individuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hybrid birds instead of reports: reports close together in place and time are one bird that stayed."""
    columns = ["LOCALITY_ID", "LATITUDE", "LONGITUDE", "OBSERVATION_DATE", "OBSERVER_ID"]
    reports = _hybrid_records(_tables(spark, tables_dir), visit_columns=columns)
    return clusters.individual_birds(spark, reports.select("SCIENTIFIC_NAME", VISIT, *columns))


def hybrid_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regions where the sites of a hybrid lie close together, apart from scattered strays."""
    columns = ["LOCALITY_ID", "LATITUDE", "LONGITUDE"]
    sites = _hybrid_records(_tables(spark, tables_dir), visit_columns=columns)
    return clusters.hybrid_zones(spark, sites.select("SCIENTIFIC_NAME", *columns))


def hybrid_report_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hybrid's strongest burst of reports in place and time, and how often chance brings one as strong."""
    columns = ["LATITUDE", "LONGITUDE", "OBSERVATION_DATE", "GROUP_IDENTIFIER"]
    found = _hybrid_records(_tables(spark, tables_dir), visit_columns=columns)
    cases = found.select("SCIENTIFIC_NAME", outings.outing().alias("outing"), *columns[:3])
    path = os.path.join(saved_folder(spark, "hybrid_report_bursts", tables_dir), "cases_per_day")
    return bursts.strongest_bursts(reuse_or_save(spark, bursts.cases_per_day(cases), path))
