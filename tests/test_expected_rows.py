"""Jobs over a few made-up records, with the rows they return written out by hand."""

import datetime as dt

import pytest

from plumage import jobs
from plumage.schema import CHECKLISTS, SAMPLES, SITES, SPECIES
from tests.fixtures import _rows

D = dt.date
HYBRID = "Aus bus x cus"
SITES_ = [("L1", "United States", "US-NY", "H"), ("L2", "United States", None, "P"), ("L3", "Canada", "CA-ON", "H"), ("L4", "united states", "US-NY", "P")]
# visit, site, date, observer, protocol, minutes, complete, group
VISITS = [
    ("S1", "L1", D(2011, 3, 1), "o1", "Traveling", 60, 1, "G1"),
    ("S2", "L1", D(2011, 3, 1), "o2", "Traveling", 60, 1, "G1"),
    ("S3", "L1", D(2012, 3, 9), "o1", "Incidental", None, 0, None),
    ("S4", "L2", D(2012, 4, 1), "o2", None, 30, 1, None),
    ("S5", "L1", D(2010, 1, 1), "o1", "Traveling", 10, 1, None),
    ("S6", "L3", D(2012, 4, 1), "o3", "Traveling", 10, 1, None),
    ("S7", "L2", D(2012, 4, 2), "o2", None, 15, 1, None),
]
TAXA = [
    (1, "species", "Alpha", "Aus bus"),
    (2, "issf", "Alpha", "Aus bus minor"),
    (3, "species", "Beta", "Aus cus"),
    (4, "hybrid", "Alpha x Beta", "Aus bus x cus"),
    (5, "spuh", "Aus sp.", "Aus sp."),
    (6, None, "Odd", "Oddus us"),
]
# visit, taxon, count; the id is the place in this list
RECORDS = [
    ("S1", 1, "2"),
    ("S1", 4, "1"),
    ("S2", 1, "2"),
    ("S2", 4, "X"),
    ("S3", 4, "3"),
    ("S3", 3, "X"),
    ("S4", 2, "1,200"),
    ("S4", 5, "4"),
    ("S4", 6, "1"),
    ("S5", 4, "9"),
    ("S6", 4, "9"),
    ("S4", 99, "1"),
    ("S1", 1, "5"),
]
TAXONOMY = [("Aus bus", " Auidae "), ("Aus cus", " NA "), ("Aus bus x cus", None), ("Aus sp.", "")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("tables"))
    tables = {
        "sites": (SITES, [dict(zip(("LOCALITY_ID", "Country", "STATE_PROVINCE", "LOCALITY_TYPE"), r, strict=True), LOCALITY="x") for r in SITES_]),
        "checklists": (
            CHECKLISTS,
            [
                dict(
                    zip(
                        ("SAMPLING_EVENT_IDENTIFIER", "LOCALITY_ID", "OBSERVATION_DATE", "OBSERVER_ID", "PROTOCOL_TYPE", "DURATION_MINUTES")
                        + ("ALL_SPECIES_REPORTED", "GROUP_IDENTIFIER"),
                        r,
                        strict=True,
                    )
                )
                for r in VISITS
            ],
        ),
        "samples": (
            SAMPLES,
            [
                {"GLOBAL_UNIQUE_IDENTIFIER": f"R{i}", "SAMPLING_EVENT_IDENTIFIER": v, "TAXONOMIC_ORDER": t, "OBSERVATION_COUNT": c, "APPROVED": i % 2}
                | {"LAST_EDITED_DATE": dt.datetime(2015, 1, 1)}
                for i, (v, t, c) in enumerate(RECORDS)
            ],
        ),
        "species": (SPECIES, [dict(zip(("TAXONOMIC_ORDER", "CATEGORY", "COMMON_NAME", "SCIENTIFIC_NAME"), r, strict=True)) for r in TAXA]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(_rows(schema, rows), schema).write.parquet(f"{out}/{name}.parquet")
    fields = "sort_order long, taxon_category string, english_name string, latin_name string, order_name string, family string, extinct int"
    rows = [(i, "species", None, latin, "order", family, None) for i, (latin, family) in enumerate(TAXONOMY)]
    spark.createDataFrame(rows, fields).write.parquet(f"{out}/taxonomy.parquet")
    return out


# Scoped are the records of S1 to S4, and S7, a visit without records.
EXPECTED = {
    "distinct_categories": [("hybrid",), ("issf",), ("species",), ("spuh",), (None,)],
    "taxon_counts": [
        ("Alpha", "Aus bus", 3),
        ("Alpha", "Aus bus minor", 1),
        ("Alpha x Beta", "Aus bus x cus", 3),
        ("Aus sp.", "Aus sp.", 1),
        ("Beta", "Aus cus", 1),
        ("Odd", "Oddus us", 1),
        (None, None, 2),
    ],
    "family_summary": [("Auidae", 3), (None, 5)],
    "hybrid_chart_data": [(1, "Alpha x Beta", 3)],
    "observer_hybrid_activity": [("o1", 5, 2, 1), ("o2", 7, 1, 1)],
    "hybrid_parent_cooccurrence": [(HYBRID, "Aus bus", "Aus cus", 3, 2, 1)],
    "bird_count_totals": [
        ("Alpha", "Aus bus", 3, 9, 0),
        ("Alpha", "Aus bus minor", 1, 0, 0),
        ("Alpha x Beta", HYBRID, 3, 4, 1),
        ("Aus sp.", "Aus sp.", 1, 4, 0),
        ("Beta", "Aus cus", 1, 0, 1),
        ("Odd", "Oddus us", 1, 1, 0),
        (None, None, 2, 1, 0),
    ],
    "country_scope_audit": [("United States", 2, 6, 12), ("Canada", 1, 1, 1), ("united states", 1, 0, 0)],
    "hybrid_first_last_seen": [(HYBRID, D(2011, 3, 1), D(2012, 3, 9), 3, 3, 1, 2)],
    "hybrid_hotspots": [(1, "L1", 3, 1)],
    "shared_checklist_dedup_counts": [("Alpha x Beta", HYBRID, 2)],
    "checklist_effort_summary": [("US-NY", 2011, 2, 2, 2, 120), ("US-NY", 2012, 1, 0, 1, 0), (None, 2012, 2, 2, 1, 45)],
    "hybrid_counts_by_state_year": [("US-NY", 2011, HYBRID, 2), ("US-NY", 2012, HYBRID, 1)],
    "hybrid_reporting_frequency": [("US-NY", 2011, 2, 2, 1.0), (None, 2012, 2, 0, 0.0)],
    "hybrid_rate_by_state": [("US-NY", 3, 7, 3 / 7), (None, 0, 1, 0.0)],
    "hybrid_rate_by_protocol": [("Traveling", 2, 5, 0.4), ("Incidental", 1, 2, 0.5), (None, 0, 1, 0.0)],
    "hybrid_rate_by_locality_type": [("H", 3, 7, 3 / 7), ("P", 0, 1, 0.0)],
    "approved_hybrid_summary": [("Alpha x Beta", HYBRID, 2)],
    "hybrid_with_parent_counts": [(HYBRID, 3, "Aus bus", "Aus cus", 3, 1)],
    "top_hybrids_per_state": [("US-NY", 1, HYBRID, 3)],
    "monthly_hybrid_series": [(D(2011, 3, 1), 5, 2, 2), (D(2012, 3, 1), 2, 1, 3), (D(2012, 4, 1), 1, 0, 3)],
    "family_counts_by_state": [("US-NY", "Auidae", 3), ("US-NY", "NA", 1), ("US-NY", None, 3), (None, None, 1)],
    "hybrid_rate_per_parent": [("Aus bus", 3, 3, 1.0), ("Aus cus", 3, 1, 3.0)],
    "hybrid_partner_degree": [("Aus bus", 1, 3), ("Aus cus", 1, 3)],
    "repeated_taxon_on_visit": [("S1", 1, 2)],
    "shared_group_consistency": [("G1", 2, 1, 1, True)],
    "species_taxonomy_reconciliation": [("hybrid", 1, 1), ("issf", 1, 0), ("species", 2, 2), ("spuh", 1, 1), (None, 1, 0)],
    "unmatched_taxonomy_names": [("Alpha", "Aus bus minor", 1), ("Odd", "Oddus us", 1), (None, None, 2)],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_rows_are_those_written_by_hand(spark, folder, job):
    got = [tuple(r) for r in getattr(jobs, job)(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(EXPECTED[job], key=str)


def test_flat_reports_keep_the_text_na(spark, folder):
    flat = spark.createDataFrame([("Aus cus",)], "SCIENTIFIC_NAME string").selectExpr("'Beta' COMMON_NAME", "*", "'species' CATEGORY")
    taxonomy = jobs._taxonomy(spark, folder, na_is_null=False)
    assert [tuple(r) for r in jobs.families.family_summary(jobs.flat_taxa(flat), taxonomy).collect()] == [("NA", 1)]


def test_the_report_run_agrees_with_the_family_report(spark, folder):
    got = {r.report: (r.rows, r.total) for r in jobs.full_hybrid_report_run(spark, folder).collect()}
    assert got["family_summary"] == (2, 8) and got["summary"] == (1, 3)
