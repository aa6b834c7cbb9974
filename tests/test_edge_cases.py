"""Hand-sized cases: cutoff day, Canada, null date and country, empty visits, unknown taxa."""

import datetime as dt

from pyspark.sql import functions as F

from plumage.operators import counts, families, parents
from plumage.plans.scope import Scope, observation_records
from plumage.plans.taxa import taxon_category_counts
from tests.fixtures import CHECKLIST_ROWS, SPECIES_ROWS, TAXONOMY_ROWS, edge_tables, edge_taxonomy


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_observations_drop_out_of_scope_visits(spark):
    obs = observation_records(edge_tables(spark))
    assert obs.count() == 10
    assert {r[0] for r in obs.select("SAMPLING_EVENT_IDENTIFIER").distinct().collect()} == {"S2", "S3", "S4", "S5"}


def test_visits_without_an_id_are_empty_observations(spark):
    unnamed = {"SAMPLING_EVENT_IDENTIFIER": None, "LOCALITY_ID": "L1", "OBSERVATION_DATE": dt.date(2012, 1, 1)}
    obs = observation_records(edge_tables(spark, checklists=[*CHECKLIST_ROWS, unnamed, unnamed]))
    assert obs.count() == 12
    added = obs.where("SAMPLING_EVENT_IDENTIFIER IS NULL").select("LOCALITY_ID", "SCIENTIFIC_NAME", "OBSERVATION_COUNT")
    assert [tuple(r) for r in added.collect()] == [("L1", None, None)] * 2


def test_counts_keep_the_null_group(spark):
    taxa = taxon_category_counts(edge_tables(spark))
    a1 = counts.counts_by_name_category(taxa).collect()
    assert len(a1) == 7
    null_group = [r.N for r in a1 if r.COMMON_NAME is None and r.CATEGORY is None]
    assert null_group == [2]
    assert sum(r.N for r in a1) == 10


def test_countable_totals(spark):
    taxa = taxon_category_counts(edge_tables(spark))
    assert as_dict(counts.counts_by_common_name(taxa), "COMMON_NAME", "N") == {
        "Alpha": 3,
        "Beta": 1,
        "Alpha x Beta": 2,
        "Alpha x Delta": 1,
    }
    assert counts.total_observations(taxa).first().total == 7


def test_hybrid_summary_order(spark):
    summary = counts.hybrid_summary(taxon_category_counts(edge_tables(spark))).collect()
    assert [(r.COMMON_NAME, r.obs) for r in summary] == [("Alpha x Delta", 1), ("Alpha x Beta", 2)]
    assert isinstance(summary[0].obs, int)


def test_parents_and_their_counts(spark):
    taxa = taxon_category_counts(edge_tables(spark))
    key = parents.species_key(counts.distinct_hybrid_names(taxa))
    plist = parents.parent_list(key)
    assert {r.species for r in plist.collect()} == {"Aus bus", "Aus cus", "Dus eus"}
    assert as_dict(parents.parent_counts(taxa, plist), "COMMON_NAME", "N") == {"Alpha": 3, "Beta": 1}


def test_family_summary_drops_unmatched_and_counts_repeats(spark):
    taxa = taxon_category_counts(edge_tables(spark))
    assert as_dict(families.family_summary(taxa, edge_taxonomy(spark)), "family", "total_obs") == {"Auidae": 6}
    doubled = edge_taxonomy(spark, TAXONOMY_ROWS + [("Aus cus", "Auidae"), (None, "Nullidae")])
    assert as_dict(families.family_summary(taxa, doubled), "family", "total_obs") == {"Auidae": 7}


def test_empty_tables_give_zero_total(spark):
    t = edge_tables(spark, sites=[], checklists=[], samples=[])
    taxa = taxon_category_counts(t)
    assert counts.total_observations(taxa).first().total == 0
    assert counts.hybrid_type_count(taxa).first().hybrid_types == 0
    assert counts.hybrid_summary(taxa).count() == 0


def test_a_nameless_hybrid_counts_as_one_type(spark):
    species = SPECIES_ROWS + [{"TAXONOMIC_ORDER": 7, "COMMON_NAME": None, "SCIENTIFIC_NAME": "Aus cus x dus", "CATEGORY": "hybrid"}]
    from tests.fixtures import SAMPLE_ROWS

    samples = SAMPLE_ROWS + [{"SAMPLING_EVENT_IDENTIFIER": "S5", "TAXONOMIC_ORDER": 7, "GLOBAL_UNIQUE_IDENTIFIER": "OBSX"}]
    taxa = taxon_category_counts(edge_tables(spark, samples=samples, species=species))
    assert counts.hybrid_type_count(taxa).first().hybrid_types == 3


def test_repeated_site_and_visit_rows_multiply(spark):
    from tests.fixtures import CHECKLIST_ROWS, SITE_ROWS

    t = edge_tables(spark, sites=SITE_ROWS + [SITE_ROWS[0]], checklists=CHECKLIST_ROWS + [CHECKLIST_ROWS[4]])
    taxa = taxon_category_counts(t)
    # every L1 record doubles; S5 (empty) counts 2 x 2
    total = taxa.agg(F.sum("N")).first()[0]
    assert total == 2 * 10 + 2


def test_closed_date_window(spark):
    taxa = taxon_category_counts(edge_tables(spark), Scope(until="2018-12-31"))
    assert counts.hybrid_counts(taxa).count() == 1
