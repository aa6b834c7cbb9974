"""Read the sighting tables from any Spark source with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.schema import REQUIRED, SCHEMAS, conform, require_columns

# The tables of the normalised layout, in join order.
RECORD_TABLES = ("sites", "checklists", "samples", "species")


def table_path(base: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` under ``base``: ``<base>/<name>.<fmt>``."""
    return os.path.join(base, f"{name}.{fmt}")


def read_table(
    spark: SparkSession,
    path: str,
    name: str,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Read one table, conform its declared columns and check the required ones.

    Text formats get the declared schema up front, so nothing is inferred and
    every type is the declared one; columnar formats keep their own schema and are
    cast where it differs.  Large CSV files are read by several tasks; a file whose
    fields hold line breaks needs the option ``multiLine``, which takes one task per
    file.
    """
    schema = SCHEMAS[name]
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.schema(schema).options(**csv_options())
    if options:
        reader = reader.options(**options)
    df = reader.load(path)
    require_columns(df, REQUIRED[name], name)
    return conform(df, schema)


def csv_options() -> dict[str, str]:
    """The CSV dialect shared by the readers and the report writer."""
    return {
        "header": "true",
        "quote": '"',
        "escape": '"',
        "nullValue": "NA",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "encoding": "UTF-8",
    }


def clean_text(col):
    """Trim surrounding white space; empty text becomes null."""
    trimmed = F.regexp_replace(col, r"^\s+|\s+$", "")
    return F.when(trimmed != "", trimmed)


def taxonomy_names(taxonomy: DataFrame, na_is_null: bool = True) -> DataFrame:
    """Taxonomy rows as ``(sort_order, SCIENTIFIC_NAME, family)``, text cleaned.

    ``latin_name`` becomes the join key ``SCIENTIFIC_NAME``.  Surrounding white
    space is removed and empty text is null; with ``na_is_null`` the text ``NA``
    is null too, as CSV exports write missing values that way.  Case is kept and
    repeated rows stay, so a listed-twice name matches twice.
    """
    require_columns(taxonomy, REQUIRED["taxonomy"], "taxonomy")

    def clean(name: str):
        c = clean_text(F.col(name))
        return F.when(c != "NA", c) if na_is_null else c

    sort_order = F.col("sort_order") if "sort_order" in taxonomy.columns else F.lit(None).cast("bigint")
    return taxonomy.select(
        sort_order.alias("sort_order"),
        clean("latin_name").alias("SCIENTIFIC_NAME"),
        clean("family").alias("family"),
    )


def read_taxonomy(
    spark: SparkSession, path: str, fmt: str = "parquet", na_is_null: bool = True
) -> DataFrame:
    """Read the taxonomy checklist and return its cleaned, renamed name columns."""
    if fmt == "csv":
        # Checklist CSVs carry headers such as "scientific name"; map them by name.
        raw = spark.read.options(**csv_options(), multiLine="true").csv(path)
        renames = {"scientific name": "latin_name", "sort v2018": "sort_order"}
        for old, new in renames.items():
            if old in raw.columns and new not in raw.columns:
                raw = raw.withColumnRenamed(old, new)
        if "sort_order" in raw.columns:
            raw = raw.withColumn("sort_order", F.col("sort_order").cast("bigint"))
    else:
        raw = read_table(spark, path, "taxonomy", fmt)
    return taxonomy_names(raw, na_is_null=na_is_null)


def read_flat_records(
    spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """Read the flat pre-joined export; all 20 observation columns must exist."""
    return read_table(spark, path, "flat_records", fmt, options)


def copy_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table as Parquet under ``out_dir`` and count the rows written.

    The counts are read back from the written files (Parquet footers), so they
    describe what landed, not what was meant to.
    """
    from plumage.sources.sinks import save_table, write_once

    counts = []
    for name, df in tables.items():
        path = write_once(spark, os.path.join(out_dir, name), lambda p, df=df: save_table(df, p))
        counts.append(spark.read.parquet(path).agg(F.lit(name).alias("table"), F.count(F.lit(1)).alias("rows")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
