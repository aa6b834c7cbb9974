"""CSV dialect round trips and the resumable four-report run."""

import glob
import os

from pyspark.sql import functions as F

from plumage.plans import reports
from plumage.plans.taxa import taxon_category_counts
from plumage.sources.sinks import read_csv_report, write_csv_report
from tests.conftest import tables_dir
from tests.fixtures import edge_tables, edge_taxonomy

AWKWARD = [
    ("Trailing space ", "Aus bus x cus", 1),
    ('Quoted "name", with comma', "Aus, bus", 2),
    (None, "Bus cus", 3),
    ("Ñandú × Emú", "Rhea americana x Dromaius", 4),
    ("", "Empty common name", 5),
]


def test_round_trip_keeps_spaces_quotes_commas_nulls(spark, scratch):
    df = spark.createDataFrame(AWKWARD, reports.SUMMARY_SCHEMA)
    path = os.path.join(scratch, "summary")
    write_csv_report(df, path)
    files = glob.glob(os.path.join(path, "part-*.csv"))
    assert len(files) == 1
    text = open(files[0], encoding="utf-8").read()
    assert text.splitlines()[0] == "COMMON_NAME,SCIENTIFIC_NAME,obs"
    assert '"Quoted ""name"", with comma"' in text
    assert "NA,Bus cus,3" in text
    back = read_csv_report(spark, path, reports.SUMMARY_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[2]) == AWKWARD


def test_report_run_writes_resumes_and_matches(spark, scratch):
    t = edge_tables(spark)
    taxa = taxon_category_counts(t)
    first = {r.report: (r.rows, r.total) for r in reports.write_reports(spark, taxa, edge_taxonomy(spark), scratch).collect()}
    assert first == {
        "summary": (2, 3),
        "species_key": (2, None),
        "number_obs_species": (2, 4),
        "family_summary": (1, 6),
    }
    before = {p: open(p, "rb").read() for p in glob.glob(os.path.join(scratch, "*", "part-*"))}
    # A second run must reuse the saved aggregate, even when given a failing plan.
    broken = taxa.withColumn("N", F.expr("raise_error('records were rescanned')"))
    again = reports.write_reports(spark, broken, edge_taxonomy(spark), scratch).collect()
    assert {r.report: (r.rows, r.total) for r in again} == first
    after = {p: open(p, "rb").read() for p in glob.glob(os.path.join(scratch, "*", "part-*"))}
    assert before == after


def test_summary_file_order(spark, scratch):
    taxa = taxon_category_counts(edge_tables(spark))
    reports.write_reports(spark, taxa, edge_taxonomy(spark), scratch)
    lines = open(glob.glob(os.path.join(scratch, "summary", "part-*.csv"))[0]).read().splitlines()
    assert lines == ["COMMON_NAME,SCIENTIFIC_NAME,obs", "Alpha x Delta,Aus bus x Dus eus,1", "Alpha x Beta,Aus bus x cus,2"]
    key = open(glob.glob(os.path.join(scratch, "species_key", "part-*.csv"))[0]).read().splitlines()
    assert key == [
        "SCIENTIFIC_NAME,parent_1,parent_2",
        "Aus bus x Dus eus,Aus bus,Dus eus",
        "Aus bus x cus,Aus bus,Aus cus",
    ]


def test_saves_never_overwrite_what_a_path_holds(spark, scratch):
    from plumage.sources.sinks import completed_copy, reuse_or_save

    df = spark.createDataFrame(AWKWARD, reports.SUMMARY_SCHEMA)
    path = os.path.join(scratch, "saved")
    # A folder as a stopped run leaves it: files but no completion marker.
    os.makedirs(path)
    with open(os.path.join(path, "left-behind.txt"), "w") as f:
        f.write("partial")
    first = reuse_or_save(spark, df, path)
    assert first.count() == len(AWKWARD)
    assert open(os.path.join(path, "left-behind.txt")).read() == "partial"
    assert completed_copy(spark, path).endswith("saved.retry1")
    # A rerun reuses the completed copy and writes nothing new.
    reuse_or_save(spark, df.limit(1), path)
    assert not os.path.exists(path + ".retry2")
    assert reuse_or_save(spark, df, path).count() == len(AWKWARD)


def test_command_line_writes_the_four_reports(spark, scratch, capsys):
    from plumage.__main__ import main

    out = os.path.join(scratch, "reports")
    main(["--tables", tables_dir("sf0.001"), "--out", out])
    lines = capsys.readouterr().out.strip().splitlines()
    assert [ln.split("\t")[0] for ln in lines] == ["summary", "species_key", "number_obs_species", "family_summary"]
    for name in ("summary", "species_key", "number_obs_species", "family_summary"):
        assert glob.glob(os.path.join(out, name, "part-*.csv"))


def test_a_report_folder_is_never_reused_for_other_parameters(spark, scratch):
    import pytest

    from plumage import jobs
    from plumage.plans.scope import Scope

    out = os.path.join(scratch, "reports")
    first = jobs.full_hybrid_report_run(spark, tables_dir("sf0.001"), out_dir=out).collect()
    assert jobs.full_hybrid_report_run(spark, tables_dir("sf0.001"), out_dir=out).collect() == first
    with pytest.raises(ValueError, match="other tables, parameters"):
        jobs.full_hybrid_report_run(spark, tables_dir("sf0.001"), Scope("Canada"), out_dir=out)


def test_flat_reports_write_one_csv_and_keep_the_text_na(spark, scratch):
    from plumage import jobs

    columns = spark.read.parquet(os.path.join(tables_dir("sf0.001"), "flat_records.parquet")).limit(0)
    # Made-up records and taxonomy; one family is named NA.
    names = [("Alpha x Beta", "Aus bus x cus", "hybrid")] * 2 + [("Alpha", "Aus bus", "species"), ("NA", "Aus cus", "species")]
    flat = spark.createDataFrame(names, "COMMON_NAME string, SCIENTIFIC_NAME string, CATEGORY string")
    columns.unionByName(flat, allowMissingColumns=True).write.parquet(os.path.join(scratch, "flat_records.parquet"))
    taxonomy = spark.read.parquet(os.path.join(tables_dir("sf0.001"), "taxonomy.parquet")).limit(0)
    rows = spark.createDataFrame([("Aus bus", "NA"), ("Aus cus", "Cidae")], "latin_name string, family string")
    taxonomy.unionByName(rows, allowMissingColumns=True).write.parquet(os.path.join(scratch, "taxonomy.parquet"))
    expected = {
        jobs.flat_hybrid_summary: ("summary", [("Alpha x Beta", "Aus bus x cus", 2)]),
        jobs.flat_species_key: ("species_key", [("Aus bus x cus", "Aus bus", "Aus cus")]),
        jobs.flat_parent_counts: ("number_obs_species", [("Alpha", "Aus bus", 1), ("NA", "Aus cus", 1)]),
        jobs.flat_family_summary: ("family_summary", [("Cidae", 1), ("NA", 1)]),
    }
    for job, (name, want) in expected.items():
        found = job(spark, scratch)
        assert [tuple(r) for r in found.collect()] == want
        folder = os.path.join(os.path.dirname(os.path.dirname(found.inputFiles()[0])).removeprefix("file:").replace("///", "/"), name)
        [path] = glob.glob(os.path.join(folder, "part-*.csv"))
        lines = open(path, encoding="utf-8").read().splitlines()
        assert lines == [",".join(found.columns), *(",".join(map(str, r)) for r in want)]
