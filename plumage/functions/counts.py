"""Parse the text OBSERVATION_COUNT column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A count is a whole number written with ASCII digits only; `X` means present, uncounted.
WHOLE_NUMBER = r"\A[0-9]+\z"
PRESENT = "X"


def is_whole_number(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(WHOLE_NUMBER), F.lit(False))


def bird_number(col) -> Column:
    """The number of birds as a long, or null when the text is not a whole number.

    A whole number beyond 64 bits fails the job, rather than leaving its record
    out of every sum.
    """
    c = F.col(col) if isinstance(col, str) else col
    too_large = F.raise_error(F.concat(F.lit("bird count beyond 64 bits: "), c)).cast("bigint")
    return F.when(is_whole_number(c), F.coalesce(c.try_cast("bigint"), too_large))


def is_present_only(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c == F.lit(PRESENT), F.lit(False))


def is_valid_count(col) -> Column:
    """True for a whole number or exactly ``X``; null, `` 2`` and ``1,200`` fail."""
    return is_whole_number(col) | is_present_only(col)
