"""Which labelled rows a classifier may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id, parts: int, part: int) -> Column:
    """True for documents kept for testing: crc32 of the id's text, modulo ``parts``, is ``part``.

    A null id counts as not held out.
    """
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part, F.lit(False))


def agreed_labels(labels: DataFrame, label: str) -> DataFrame:
    """``(doc_id, label)`` as 0 or 1, one row per document.

    Rows with a null id or label are left out, and so are documents whose rows
    disagree.
    """
    value = F.col(label).cast("int")
    rows = labels.select(F.col("doc_id").cast("long").alias("doc_id"), value.alias("label")).where(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    return (
        rows.groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("most"))
        .where(F.col("label") == F.col("most"))
        .drop("most")
    )
