"""Compare a Spark DataFrame with the rows of a reference SQL statement."""

from __future__ import annotations

import math
import os
from collections import Counter

from pyspark.sql import DataFrame

SOURCE_TABLES = ("sites", "checklists", "samples", "species", "taxonomy", "flat_records")


def duckdb_connection(tables_dir: str):
    """An in-process DuckDB connection with one view per source table."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, list):
        return tuple(map(_norm, v))
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def sql_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def multiset_diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    """Empty when ``a`` and ``b`` hold the same rows; else a short description."""
    ca, cb = Counter(a), Counter(b)
    if ca == cb:
        return ""
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"{len(a)} vs {len(b)} rows; only left: {only_a}; only right: {only_b}"
