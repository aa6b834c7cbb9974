"""Upserts into a plain Parquet table: versions are appended, the latest one is read.

An upsert costs as much as its batch, however large the table is.  Since the latest version of a
key is a maximum, a batch that is appended twice, or one that is older than what the
table holds, changes nothing, and a run that stopped halfway can simply be repeated.
To drop outdated versions, write what :func:`read_latest` returns to a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumage.operators.quality import latest_versions


def upsert_latest(target: str, batch: DataFrame, keys: list[str], version: str) -> None:
    """Append the latest version of each key in ``batch`` to the table at ``target``."""
    latest_versions(batch, keys, version).write.mode("append").parquet(target)


def read_latest(spark: SparkSession, target: str, keys: list[str], version: str) -> DataFrame:
    """The latest version of each key in the table at ``target``."""
    return latest_versions(spark.read.parquet(target), keys, version)
