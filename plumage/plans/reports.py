"""The four CSV reports of the hybrid analysis, written from one pass over the records.

``summary``            hybrids and their record counts, rarest first
``species_key``        each hybrid's two parent names, in summary order
``number_obs_species`` records of each parent species
``family_summary``     records per taxonomic family

:func:`write_reports` saves the taxon-level aggregate once, derives every report
from it and writes each report as one CSV file.  Saved parts are reused when the
run is repeated after a stop, so a resumed run recomputes nothing already saved
and writes identical files.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plumage.operators import counts, families, parents
from plumage.schema import PARENT_BLOCKLIST
from plumage.sources.sinks import completed_copy, read_csv_report, reuse_or_save, write_once

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("COMMON_NAME", T.StringType()),
        T.StructField("SCIENTIFIC_NAME", T.StringType()),
        T.StructField("obs", T.IntegerType()),
    ]
)
SPECIES_KEY_SCHEMA = T.StructType(
    [
        T.StructField("SCIENTIFIC_NAME", T.StringType()),
        T.StructField("parent_1", T.StringType()),
        T.StructField("parent_2", T.StringType()),
    ]
)
PARENT_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("COMMON_NAME", T.StringType()),
        T.StructField("SCIENTIFIC_NAME", T.StringType()),
        T.StructField("N", T.LongType()),
    ]
)
FAMILY_SCHEMA = T.StructType([T.StructField("family", T.StringType()), T.StructField("total_obs", T.LongType())])

REPORTS = {
    "summary": (SUMMARY_SCHEMA, "obs"),
    "species_key": (SPECIES_KEY_SCHEMA, None),
    "number_obs_species": (PARENT_COUNTS_SCHEMA, "N"),
    "family_summary": (FAMILY_SCHEMA, "total_obs"),
}


def ordered_species_key(summary: DataFrame):
    """The species key sorted as its hybrids first appear in the hybrid summary."""
    first = summary.groupBy("SCIENTIFIC_NAME").agg(
        F.min(F.struct(F.col("obs").alias("o"), F.col("COMMON_NAME").alias("c"))).alias("_first")
    )
    key = parents.species_key(first.select("SCIENTIFIC_NAME")).join(first, "SCIENTIFIC_NAME")
    return key, [F.col("_first.o"), F.col("_first.c").asc_nulls_first(), F.col("SCIENTIFIC_NAME").asc_nulls_first()]


def build_reports(taxa: DataFrame, taxonomy: DataFrame, blocklist=PARENT_BLOCKLIST) -> dict:
    """Each report as ``(DataFrame, sort columns)``, all from the taxon aggregate."""
    summary = counts.hybrid_counts(taxa)
    key, key_order = ordered_species_key(summary)
    plist = parents.parent_list(key, blocklist)
    return {
        "summary": (summary, [F.col(c).asc_nulls_first() for c in counts.HYBRID_SUMMARY_ORDER]),
        "species_key": (key, key_order),
        "number_obs_species": (
            parents.parent_counts(taxa, plist),
            [F.col("COMMON_NAME").asc_nulls_first(), F.col("SCIENTIFIC_NAME").asc_nulls_first()],
        ),
        "family_summary": (
            families.family_summary(taxa, taxonomy),
            [F.col("family").asc_nulls_first()],
        ),
    }


def write_sorted_csv(df: DataFrame, order, columns, path: str) -> None:
    """Write a small report as one CSV file, rows in ``order``."""
    from plumage.sources.sinks import write_csv_report

    write_csv_report(df.repartition(1).sortWithinPartitions(*order).select(*columns), path)


def write_reports(
    spark: SparkSession,
    taxa: DataFrame,
    taxonomy: DataFrame,
    out_dir: str,
    blocklist=PARENT_BLOCKLIST,
) -> DataFrame:
    """Save the aggregate, write the four reports and describe what was written.

    ``taxa`` is the taxon-level aggregate; it is saved under ``out_dir`` once and
    read back, so the records are scanned at most once even across restarts.
    Returns ``(report, rows, total)`` read back from the written files.
    """
    saved = reuse_or_save(spark, taxa, os.path.join(out_dir, "_taxon_counts"))
    reports = build_reports(saved, taxonomy, blocklist)

    def write(name: str) -> str:
        df, order = reports[name]
        columns = [f.name for f in REPORTS[name][0].fields]
        return write_once(spark, os.path.join(out_dir, name), lambda p: write_sorted_csv(df, order, columns, p))

    # The four reports are small and independent once the aggregate is saved, so
    # their Spark jobs run side by side rather than one after another.
    with ThreadPoolExecutor(max_workers=len(reports)) as pool:
        list(pool.map(write, reports))
    return describe_reports(spark, out_dir)


def describe_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(report, rows, total)`` of the reports under ``out_dir``."""
    parts = []
    for name, (schema, measure) in REPORTS.items():
        done = completed_copy(spark, os.path.join(out_dir, name))
        if done is None:
            raise FileNotFoundError(f"report {name} is not completely written under {out_dir}")
        df = read_csv_report(spark, done, schema)
        total = F.coalesce(F.sum(measure).cast("bigint"), F.lit(0)) if measure else F.lit(None).cast("bigint")
        parts.append(df.agg(F.lit(name).alias("report"), F.count(F.lit(1)).alias("rows"), total.alias("total")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
