"""Streaming jobs reach the batch answers across stops, restarts and out-of-order arrival."""

import os

from pyspark.sql import functions as F

from plumage.operators import counts
from plumage.operators.merge import read_latest
from plumage.operators.quality import latest_samples
from plumage.plans.scope import Tables, taxa_where
from plumage.plans.taxa import taxon_category_counts
from plumage.streaming import records
from tests.conftest import tables_dir


def _stage(samples, landing, parts, stage_parts):
    shuffled = samples.withColumn("_p", F.pmod(F.xxhash64("GLOBAL_UNIQUE_IDENTIFIER", "LAST_EDITED_DATE"), F.lit(parts)))
    for p in stage_parts:
        shuffled.where(F.col("_p") == p).drop("_p").write.parquet(os.path.join(landing, f"p{p}"))


def test_latest_records_survive_restarts(spark, scratch):
    t = Tables.read(spark, tables_dir("sf0.001"))
    landing, target, ckpt = (os.path.join(scratch, x) for x in ("in", "out", "ckpt"))
    for stage in ([3, 0], [2], [1]):
        _stage(t.samples, landing, 4, stage)
        records.run_latest_records(records.sample_stream(spark, os.path.join(landing, "*"), 1), target, ckpt)
    # A restart with nothing new changes nothing.
    records.run_latest_records(records.sample_stream(spark, os.path.join(landing, "*"), 1), target, ckpt)
    cols = ["GLOBAL_UNIQUE_IDENTIFIER", "TAXONOMIC_ORDER", "OBSERVATION_COUNT", "LAST_EDITED_DATE"]
    got = sorted(map(tuple, read_latest(spark, target, *records.RECORDS).select(*cols).collect()))
    want = sorted(map(tuple, latest_samples(t.samples).select(*cols).collect()))
    assert got == want


def test_streaming_hybrid_counts_equal_batch_summary(spark, scratch):
    t = Tables.read(spark, tables_dir("sf0.001"))
    landing, target, ckpt = (os.path.join(scratch, x) for x in ("in", "out", "ckpt"))
    for stage in ([1], [0, 2]):
        _stage(t.samples, landing, 3, stage)
        records.run_hybrid_counts(spark, records.sample_stream(spark, os.path.join(landing, "*"), 1), t, target, ckpt)
    got = {(r.COMMON_NAME, r.SCIENTIFIC_NAME): r.obs for r in read_latest(spark, target, *records.HYBRID_COUNTS).collect()}
    batch = counts.hybrid_counts(taxon_category_counts(t, taxa=taxa_where(t, counts.is_hybrid())))
    assert got == {(r.COMMON_NAME, r.SCIENTIFIC_NAME): r.obs for r in batch.collect()}


def test_daily_counts_equal_batch(spark, scratch):
    t = Tables.read(spark, tables_dir("sf0.001"))
    landing, target, ckpt = (os.path.join(scratch, x) for x in ("in", "out", "ckpt"))
    for stage in ([0], [1]):
        _stage(t.samples, landing, 2, stage)
        records.run_daily_hybrid_counts(spark, records.sample_stream(spark, os.path.join(landing, "*")), t, target, ckpt)
    got = {r.OBSERVATION_DATE: (r.hybrid_records, r.checklists) for r in records.daily_hybrid_counts(spark, target).collect()}
    hyb = t.species.where(F.col("CATEGORY") == "hybrid").select("TAXONOMIC_ORDER")
    j = (
        t.sites.where(F.col("Country") == "United States")
        .join(t.checklists, "LOCALITY_ID")
        .where(F.col("OBSERVATION_DATE") > F.lit("2010-01-01").cast("date"))
        .join(t.samples, "SAMPLING_EVENT_IDENTIFIER")
        .join(hyb, "TAXONOMIC_ORDER")
    )
    want = {
        r[0]: (r[1], r[2])
        for r in j.groupBy("OBSERVATION_DATE").agg(F.count("*"), F.count_distinct("SAMPLING_EVENT_IDENTIFIER")).collect()
    }
    assert got == want


def test_a_restart_knows_the_visits_added_since(spark, scratch):
    t = Tables.read(spark, tables_dir("sf0.001"))
    landing, target, ckpt = (os.path.join(scratch, x) for x in ("in", "out", "ckpt"))
    early = F.pmod(F.xxhash64("SAMPLING_EVENT_IDENTIFIER"), F.lit(2)) == 0
    before = Tables(**{**t.__dict__, "checklists": t.checklists.where(early)})
    t.samples.where(early).write.parquet(os.path.join(landing, "a"))
    records.run_hybrid_counts(spark, records.sample_stream(spark, os.path.join(landing, "*")), before, target, ckpt)
    t.samples.where(~early).write.parquet(os.path.join(landing, "b"))
    records.run_hybrid_counts(spark, records.sample_stream(spark, os.path.join(landing, "*")), t, target, ckpt)
    got = {(r.COMMON_NAME, r.SCIENTIFIC_NAME): r.obs for r in read_latest(spark, target, *records.HYBRID_COUNTS).collect()}
    batch = counts.hybrid_counts(taxon_category_counts(t, taxa=taxa_where(t, counts.is_hybrid())))
    assert got == {(r.COMMON_NAME, r.SCIENTIFIC_NAME): r.obs for r in batch.collect()}
    assert not [p for p in os.listdir(scratch) if "__visits" in p]
