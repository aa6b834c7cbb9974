"""Parallel JDBC reads of the record tables, with credentials from the environment."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from plumage.schema import REQUIRED, SCHEMAS, conform, require_columns

# Environment variables that hold the connection settings; never put them in code.
URL_VARIABLE = "PLUMAGE_JDBC_URL"
USER_VARIABLE = "PLUMAGE_JDBC_USER"
PASSWORD_VARIABLE = "PLUMAGE_JDBC_PASSWORD"


def connection_properties(environ=None) -> dict[str, str]:
    """JDBC url, user and password read from the environment."""
    env = os.environ if environ is None else environ
    url = env.get(URL_VARIABLE)
    if not url:
        raise RuntimeError(f"set {URL_VARIABLE} to the JDBC url of the sightings database")
    props = {"url": url}
    if env.get(USER_VARIABLE):
        props["user"] = env[USER_VARIABLE]
    if env.get(PASSWORD_VARIABLE):
        props["password"] = env[PASSWORD_VARIABLE]
    return props


# The column each large table is split on, and the letter its ids start with.
RANGE_KEYS = {
    "sites": ("LOCALITY_ID", "L"),
    "checklists": ("SAMPLING_EVENT_IDENTIFIER", "S"),
    "samples": ("SAMPLING_EVENT_IDENTIFIER", "S"),
}


def key_ranges(column: str, bounds: list[str]) -> list[str]:
    """WHERE clauses that split a table at ``bounds``, given in order; every row is in exactly one.

    They compare the column itself with plain texts, which an index on it
    serves.  Null keys are in the first range.
    """
    if not bounds:
        raise ValueError("need at least one bound")
    inner = [f"{column} >= '{a}' AND {column} < '{b}'" for a, b in zip(bounds, bounds[1:], strict=False)]
    return [f"{column} < '{bounds[0]}' OR {column} IS NULL", *inner, f"{column} >= '{bounds[-1]}'"]


def table_ranges(table: str, digits: int = 2) -> list[str] | None:
    """Ranges of a table's ids by their first ``digits`` digits; ``None`` for a table read in one piece."""
    if table not in RANGE_KEYS:
        return None
    column, letter = RANGE_KEYS[table]
    return key_ranges(column, [f"{letter}{n}" for n in range(10 ** (digits - 1) + 1, 10**digits)])


def read_jdbc_table(
    spark: SparkSession,
    table: str,
    properties: dict[str, str],
    *,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    predicates: list[str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a record table over JDBC in parallel key ranges.

    A numeric key uses Spark's ``partitionColumn`` with bounds; text keys pass
    ``predicates`` (see :func:`key_ranges`).  Each range is one task,
    so the copy scales with the number of executors rather than one connection.
    """
    props = dict(properties)
    url = props.pop("url")
    props["fetchsize"] = str(fetch_size)
    if predicates:
        df = spark.read.jdbc(url, table, predicates=predicates, properties=props)
    elif partition_column:
        df = spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    else:
        df = spark.read.jdbc(url, table, properties=props)
    require_columns(df, REQUIRED[table], table)
    return conform(df, SCHEMAS[table])
