"""Validation writes a quarantine and a clean table; deduplication writes its table."""

import os

from pyspark.sql import functions as F

from plumage import jobs
from plumage.operators import quality
from plumage.plans.scope import Tables
from tests.conftest import tables_dir


def _sorted_rows(df, cols):
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


def test_validate_samples_splits_every_row_into_two_tables(spark):
    d = tables_dir("odd")
    failed = jobs.validate_samples(spark, d)
    saved = spark.read.parquet(os.path.join(jobs.saved_folder(spark, "validate_samples", d), "checked"))
    quarantine, clean = quality.quarantine_split(saved)
    samples = Tables.read(spark, d).samples
    assert quarantine.count() + clean.count() == samples.count()
    assert "reason" not in clean.columns
    assert failed.count() == quarantine.count() > 0
    assert clean.where("TAXONOMIC_ORDER IS NULL").count() == 0
    assert {r[0] for r in failed.select("reason").distinct().collect()} <= {
        "null_taxon",
        "unknown_taxon",
        "orphan_visit",
        "bad_count",
    }


def test_validate_checklists_keeps_repeated_failing_rows(spark):
    d = tables_dir("odd")
    failed = jobs.validate_checklists(spark, d)
    t = Tables.read(spark, d)
    direct, passed = quality.quarantine_split(quality.validate_checklists(t.checklists, t.sites))
    cols = ["SAMPLING_EVENT_IDENTIFIER", "LOCALITY_ID", "OBSERVATION_DATE", "reason"]
    assert _sorted_rows(failed, cols) == _sorted_rows(direct, cols)
    saved = spark.read.parquet(os.path.join(jobs.saved_folder(spark, "validate_checklists", d), "checked"))
    assert saved.count() == t.checklists.count() == direct.count() + passed.count()


def test_latest_samples_is_saved_once_and_reused(spark):
    d = tables_dir("odd")
    first = jobs.latest_samples(spark, d)
    path = os.path.join(jobs.saved_folder(spark, "latest_samples", d), "samples")
    assert os.path.exists(os.path.join(path.replace("file:", ""), "_SUCCESS"))
    cols = first.columns
    direct = quality.latest_samples(Tables.read(spark, d).samples)
    assert _sorted_rows(first, cols) == _sorted_rows(direct, cols)
    again = jobs.latest_samples(spark, d)
    assert again.count() == first.select("GLOBAL_UNIQUE_IDENTIFIER").distinct().count()


def test_saved_results_follow_the_input_tables(spark, scratch):
    d = os.path.join(scratch, "tables")
    src = Tables.read(spark, tables_dir("sf0.001"))
    for name in ("sites", "checklists", "samples", "species"):
        getattr(src, name).write.parquet(os.path.join(d, f"{name}.parquet"))
    first = jobs.saved_folder(spark, "taxon_counts", d)
    assert jobs.saved_folder(spark, "taxon_counts", d) == first
    before = jobs.taxon_count_checkpoint(spark, d).agg({"N": "sum"}).first()[0]

    # Rewrite samples with every row twice: the saved counts must not be reused.
    doubled = spark.read.parquet(os.path.join(d, "samples.parquet"))
    doubled.unionByName(doubled).write.mode("overwrite").parquet(os.path.join(scratch, "samples2.parquet"))
    spark.read.parquet(os.path.join(scratch, "samples2.parquet")).write.mode("overwrite").parquet(
        os.path.join(d, "samples.parquet")
    )
    assert jobs.saved_folder(spark, "taxon_counts", d) != first
    after = jobs.taxon_count_checkpoint(spark, d).agg({"N": "sum"}).first()[0]
    assert after > before


def test_counts_and_times_before_a_line_break_are_not_valid(spark):
    import pytest

    from plumage.functions.counts import bird_number, is_valid_count
    from plumage.operators.quality import CLOCK_TIME

    df = spark.createDataFrame([("12",), ("12\n",), ("X",), ("07:30:00",), ("07:30:00\n",)], "c string")
    found = df.select(is_valid_count("c"), bird_number("c"), F.col("c").rlike(CLOCK_TIME)).collect()
    assert [tuple(r) for r in found] == [(True, 12, False), (False, None, False), (True, None, False), (False, None, True), (False, None, False)]
    with pytest.raises(Exception, match="beyond 64 bits"):
        spark.createDataFrame([("9" * 20,)], "c string").select(bird_number("c")).collect()
