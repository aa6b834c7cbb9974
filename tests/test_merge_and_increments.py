"""Upserts keep the latest version, are idempotent and survive a stop between writes."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from plumage.operators import increments, merge
from plumage.plans.scope import Tables
from tests.conftest import tables_dir
from tests.fixtures import edge_tables

SCHEMA = "id string, v string, ts timestamp"
T = dt.datetime


def rows(df):
    return sorted(map(tuple, df.select("id", "v", "ts").collect()), key=lambda r: (r[0] is None, r[0] or ""))


OLD = [("a", "a1", T(2014, 1, 1)), ("b", "b1", T(2014, 1, 1)), ("a", "a0", T(2013, 1, 1))]
BATCH = [("a", "a2", T(2016, 1, 1)), ("b", "b0", T(2012, 1, 1)), ("c", "c1", T(2016, 1, 1)), ("c", "c1", T(2016, 1, 1))]
MERGED = [("a", "a2", T(2016, 1, 1)), ("b", "b1", T(2014, 1, 1)), ("c", "c1", T(2016, 1, 1))]


def upsert(spark, target, values):
    merge.upsert_latest(target, spark.createDataFrame(values, SCHEMA), ["id"], "ts")


def read(spark, target):
    return merge.read_latest(spark, target, ["id"], "ts")


def test_upsert_keeps_latest_and_is_idempotent(spark, scratch):
    target = os.path.join(scratch, "t")
    upsert(spark, target, OLD)
    for _ in range(2):
        upsert(spark, target, BATCH)
        assert rows(read(spark, target)) == MERGED


def test_an_empty_first_batch_makes_an_empty_table(spark, scratch):
    target = os.path.join(scratch, "t")
    upsert(spark, target, [])
    assert rows(read(spark, target)) == []
    upsert(spark, target, BATCH[:1])
    assert rows(read(spark, target)) == BATCH[:1]


def test_an_append_that_stopped_halfway_is_repeated(spark, scratch):
    target = os.path.join(scratch, "t")
    upsert(spark, target, OLD)
    # Some of the batch's files arrived, then the run stopped.
    spark.createDataFrame(BATCH[2:3], SCHEMA).write.mode("append").parquet(target)
    upsert(spark, target, BATCH)
    assert rows(read(spark, target)) == MERGED


def _direct_counts(t):
    """Brute force: the job's joins written out, samples required."""
    j = (
        t.sites.where(F.col("Country") == "United States")
        .join(t.checklists, "LOCALITY_ID")
        .where(F.col("OBSERVATION_DATE") > F.lit("2010-01-01").cast("date"))
        .join(t.samples, "SAMPLING_EVENT_IDENTIFIER")
        .join(t.species, "TAXONOMIC_ORDER", "left")
    )
    return {(r[0], r[1]): r[2] for r in j.groupBy("COMMON_NAME", "SCIENTIFIC_NAME").count().collect()}


def test_increments_sum_to_totals_and_reapply_is_a_no_op(spark, scratch):
    t = Tables.read(spark, tables_dir("sf0.001"))
    labelled = t.samples.withColumn("batch", F.to_date("LAST_EDITED_DATE").cast("string"))
    year = F.year(F.to_date("LAST_EDITED_DATE"))
    increments.apply_batches(spark, t, labelled.where(year < 2014), scratch)
    increments.apply_batches(spark, t, labelled.where(year >= 2014), scratch)
    out = increments.apply_batches(spark, t, labelled.where(year.between(2013, 2016)), scratch)
    got = {(r.COMMON_NAME, r.SCIENTIFIC_NAME): r.N for r in out.collect()}
    assert got == _direct_counts(t)


def test_increment_totals_equal_direct_counts(spark, scratch):
    t = edge_tables(spark)
    labelled = t.samples.withColumn("batch", F.col("GLOBAL_UNIQUE_IDENTIFIER"))
    for i in range(3):
        part = labelled.where(F.pmod(F.xxhash64("batch"), F.lit(3)) == i)
        increments.apply_batches(spark, t, part, scratch)
    out = increments.apply_batches(spark, t, labelled, scratch)
    got = {(r.COMMON_NAME, r.SCIENTIFIC_NAME): r.N for r in out.collect()}
    assert got == {
        ("Alpha", "Aus bus"): 3,
        ("Alpha x Beta", "Aus bus x cus"): 2,
        ("Beta", "Aus cus"): 1,
        ("Aus sp.", "Aus sp."): 1,
        ("Alpha x Delta", "Aus bus x Dus eus"): 1,
        (None, None): 1,
    }
    assert got == _direct_counts(t)


def test_days_without_scoped_records_count_as_applied_and_null_keys_are_refused(spark, scratch):
    t = edge_tables(spark)
    labelled = t.samples.withColumn("batch", F.lit("2015-01-01"))
    increments.apply_batches(spark, t.with_samples(labelled), labelled, scratch)
    beyond = labelled.withColumn("batch", F.lit("2015-01-02")).withColumn("SAMPLING_EVENT_IDENTIFIER", F.lit("S-unknown"))
    increments.apply_batches(spark, t, beyond, scratch)
    assert {r.batch for r in increments.applied_batches(spark, scratch).collect()} == {"2015-01-01", "2015-01-02"}
    with pytest.raises(ValueError):
        increments.apply_batches(spark, t, labelled.withColumn("batch", F.lit(None).cast("string")), scratch)
