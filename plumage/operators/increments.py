"""Running taxon totals maintained from batches of new records.

Each batch is a set of samples labelled by a batch key (for example the day
they were edited).  One call of :func:`apply_batches` takes any number of
batches, skips those already applied, counts the scoped records of the rest per
(batch, taxon) and writes those counts as one increment folder.  The totals are
then rebuilt from all increments, which are taxon-sized per batch, never
record-sized.

An increment also holds one row per batch key without names and count, which
records the batch as applied even if none of its records is in scope.  Only
increments whose write completed (a ``_SUCCESS`` marker) count, so a call that
stopped halfway can be run again, and applying a batch again changes nothing.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.plans.scope import TAXON, VISIT, WEIGHT, Scope, Tables, scoped_records
from plumage.sources.sinks import completed_copy, list_folder, save_table, table_exists, write_once

BATCH = "batch"
INCREMENT_SCHEMA = f"{BATCH} string, COMMON_NAME string, SCIENTIFIC_NAME string, N bigint"


def _completed_increments(spark: SparkSession, state_dir: str) -> list[str]:
    return [p for p in list_folder(spark, os.path.join(state_dir, "increments")) if table_exists(spark, p)]


def increments_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """All completed increments ``(batch, COMMON_NAME, SCIENTIFIC_NAME, N)``; ``N`` is null in the rows that record batches."""
    done = _completed_increments(spark, state_dir)
    if not done:
        return spark.createDataFrame([], INCREMENT_SCHEMA)
    return spark.read.schema(INCREMENT_SCHEMA).parquet(*done)


def applied_batches(spark: SparkSession, state_dir: str) -> DataFrame:
    """The batch keys already applied (one row each)."""
    return increments_table(spark, state_dir).select(BATCH).distinct()


def _totals_path(spark: SparkSession, state_dir: str) -> str:
    """Where the totals over the increments completed so far are saved."""
    names = [p.rsplit("/", 1)[-1] for p in _completed_increments(spark, state_dir)]
    return os.path.join(state_dir, "totals", hashlib.sha1("\n".join(names).encode()).hexdigest()[:20])


def totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """``(COMMON_NAME, SCIENTIFIC_NAME, N)`` over all applied batches."""
    done = completed_copy(spark, _totals_path(spark, state_dir))
    if done is None:
        raise FileNotFoundError(f"no totals of all increments under {state_dir}; apply the last batches again")
    return spark.read.parquet(done)


def apply_batches(
    spark: SparkSession, tables: Tables, batch_samples: DataFrame, state_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Add the scoped records of every not-yet-applied batch to the totals.

    ``batch_samples`` holds sample rows with a ``batch`` column; a null there is
    an error, since such rows could not be told apart from applied ones.  Returns
    the totals ``(COMMON_NAME, SCIENTIFIC_NAME, N)`` after the merge.
    """
    pending = batch_samples.withColumn(BATCH, F.col(BATCH).cast("string")).join(
        applied_batches(spark, state_dir), BATCH, "left_anti"
    )
    keys = pending.select(BATCH).distinct()
    # The keys are hashed where they are; only their digest comes to the driver.
    found = keys.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(BATCH).alias("named"),
        F.bit_xor(F.xxhash64(BATCH)).alias("a"),
        F.bit_xor(F.xxhash64(F.lit(1), BATCH)).alias("b"),
    ).first()
    if found["named"] < found["n"]:
        raise ValueError("some sample rows have no batch key")
    if found["n"]:
        name = f"{found['n']}-{found['a'] % 2**64:016x}{found['b'] % 2**64:016x}"
        recs = scoped_records(
            tables.with_samples(pending),
            scope,
            visit_columns=[],
            sample_columns=[VISIT, TAXON, BATCH],
            keep_empty_visits=False,
        )
        per_key = recs.groupBy(BATCH, TAXON).agg(F.sum(WEIGHT).alias("N"))
        named = per_key.join(tables.species.select(TAXON, "COMMON_NAME", "SCIENTIFIC_NAME"), TAXON, "left")
        increment = named.groupBy(BATCH, "COMMON_NAME", "SCIENTIFIC_NAME").agg(F.sum("N").cast("bigint").alias("N"))
        nothing = [F.lit(None).cast(t).alias(c) for c, t in increment.dtypes if c != BATCH]
        increment = increment.unionByName(keys.select(BATCH, *nothing))
        write_once(spark, os.path.join(state_dir, "increments", f"inc-{name}"), lambda p: save_table(increment, p))
    # Kept by the increments they cover, so a call that stopped after writing its
    # increment but before the totals leaves nothing stale.
    counted = increments_table(spark, state_dir).where("N is not null")
    merged = counted.groupBy("COMMON_NAME", "SCIENTIFIC_NAME").agg(F.sum("N").cast("bigint").alias("N"))
    write_once(spark, _totals_path(spark, state_dir), lambda p: save_table(merged, p))
    return totals(spark, state_dir)
