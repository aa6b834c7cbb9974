"""Streaming jobs: keep record tables and hybrid counts current as samples arrive.

Each job reads samples as a stream, joins it to the static site, visit and
species tables where it needs them, and writes through ``foreachBatch`` into a
Parquet table with an idempotent upsert (see
:mod:`plumage.operators.merge`).  Progress lives in the checkpoint folder, so a
stopped query restarts where it left off; a micro-batch replayed after a crash
is merged a second time without effect, so nothing is lost or counted twice.

Running counts are kept in Spark's state store and emitted in update mode; the
sink keeps, per key, the row with the greatest running count, which is the
newest one because counts never decrease.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.operators.counts import is_hybrid
from plumage.operators.merge import read_latest, upsert_latest
from plumage.plans.scope import TAXON, VISIT, WEIGHT, Scope, Tables, scoped_visits
from plumage.schema import SAMPLES
from plumage.sources.sinks import delete_folder, save_table

# Key and version columns of the tables that the jobs keep.
RECORDS = (["GLOBAL_UNIQUE_IDENTIFIER"], "LAST_EDITED_DATE")
HYBRID_COUNTS = (["COMMON_NAME", "SCIENTIFIC_NAME"], "obs")
VISIT_COUNTS = (["OBSERVATION_DATE", VISIT], "records")


def sample_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Samples arriving as Parquet files in ``folder``, with the declared schema."""
    reader = spark.readStream.schema(SAMPLES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(rows: DataFrame, checkpoint: str, sink, mode: str = "append") -> None:
    q = (
        rows.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def run_latest_records(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Upsert every arriving record into ``target``, keeping its latest version.

    Runs until the data present at start are processed, then stops; run it
    again to pick up later arrivals.
    """
    cols = ["GLOBAL_UNIQUE_IDENTIFIER", "TAXONOMIC_ORDER", "OBSERVATION_COUNT", "LAST_EDITED_DATE"]

    def sink(batch: DataFrame, epoch_id: int) -> None:
        upsert_latest(target, batch.select(*cols), *RECORDS)

    _run(stream, checkpoint, sink)


@contextmanager
def current_visits(
    spark: SparkSession, tables: Tables, checkpoint: str, scope: Scope = Scope(), visit_columns=()
) -> Iterator[DataFrame]:
    """Scoped visits as they are when a run starts, saved beside the checkpoint while it lasts.

    A stream-static join evaluates its static side again for every micro-batch;
    reading a saved table saves it from re-joining sites and checklists.  Each
    micro-batch still passes over all scoped visits, so a large backlog is best
    taken in few micro-batches (no ``max_files_per_trigger``).  Every run saves
    the visits anew, so a restart knows those added since; a record counts if its
    visit is there when the run that reads the record starts.
    """
    visits = scoped_visits(tables, scope, list(visit_columns))
    path = f"{checkpoint.rstrip('/')}__visits-{uuid.uuid4().hex}"
    save_table(visits, path)
    try:
        yield spark.read.schema(visits.schema).parquet(path)
    finally:
        delete_folder(spark, path)


def hybrid_record_stream(stream: DataFrame, tables: Tables, visits: DataFrame) -> DataFrame:
    """Arriving samples of hybrid taxa at scoped visits, with names and visit weight.

    The hybrid taxa are a few hundred rows; ``visits`` holds one row per scoped
    visit with its ``weight`` (see :func:`current_visits`).
    """
    hybrids = tables.species.where(is_hybrid()).select(TAXON, "COMMON_NAME", "SCIENTIFIC_NAME")
    return stream.select(VISIT, TAXON).join(hybrids, TAXON).join(visits, VISIT)


def run_hybrid_counts(
    spark: SparkSession, stream: DataFrame, tables: Tables, target: str, checkpoint: str, scope: Scope = Scope()
) -> None:
    """Keep ``(COMMON_NAME, SCIENTIFIC_NAME, obs)`` current in ``target``."""
    def sink(batch: DataFrame, epoch_id: int) -> None:
        upsert_latest(target, batch, *HYBRID_COUNTS)

    with current_visits(spark, tables, checkpoint, scope) as visits:
        counts = (
            hybrid_record_stream(stream, tables, visits)
            .groupBy("COMMON_NAME", "SCIENTIFIC_NAME")
            .agg(F.sum(WEIGHT).cast("bigint").alias("obs"))
        )
        _run(counts, checkpoint, sink, "update")


def run_daily_hybrid_counts(
    spark: SparkSession, stream: DataFrame, tables: Tables, target: str, checkpoint: str, scope: Scope = Scope()
) -> None:
    """Keep running hybrid records per (observation day, visit) in ``target``.

    The state is keyed by visit day and visit, not by arrival time, so a record
    edited long after its visit still updates its day.  Distinct visits per day
    come from the table by counting its keys; see :func:`daily_hybrid_counts`.
    """
    def sink(batch: DataFrame, epoch_id: int) -> None:
        upsert_latest(target, batch, *VISIT_COUNTS)

    with current_visits(spark, tables, checkpoint, scope, ["OBSERVATION_DATE"]) as visits:
        per_visit = (
            hybrid_record_stream(stream, tables, visits)
            .groupBy("OBSERVATION_DATE", VISIT)
            .agg(F.sum(WEIGHT).cast("bigint").alias("records"))
        )
        _run(per_visit, checkpoint, sink, "update")


def daily_hybrid_counts(spark: SparkSession, target: str) -> DataFrame:
    """``(OBSERVATION_DATE, hybrid_records, checklists)`` from the per-visit table."""
    return read_latest(spark, target, *VISIT_COUNTS).groupBy("OBSERVATION_DATE").agg(
        F.sum("records").cast("bigint").alias("hybrid_records"),
        F.count(F.lit(1)).alias("checklists"),
    )
