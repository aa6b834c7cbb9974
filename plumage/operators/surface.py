"""A smoothed map of how often outings find a hybrid.

Outings are counted per cell of half a degree first.  There are at most 259,200 cells, however many outings,
so what follows stays small: each cell lends its counts to the cells around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumage.operators.nearest import EARTH_KM, great_circle_km, is_place

PER_DEGREE = 2
ROWS, COLUMNS = 180 * PER_DEGREE, 360 * PER_DEGREE
REACH_KM = 150.0
WIDTH_KM = 50.0
ROW_KM = EARTH_KM * 3.141592653589793 / ROWS


def _latitude(row) -> Column:
    return (F.col(row) + 0.5) / PER_DEGREE - 90


def _longitude(column) -> Column:
    return (F.col(column) + 0.5) / PER_DEGREE - 180


def smoothed_rates(outings: DataFrame) -> DataFrame:
    """``(latitude, longitude, outings, with_hybrid, smoothed_rate)`` per cell with outings.

    ``outings`` has ``LATITUDE``, ``LONGITUDE`` and the list ``hybrids``.  Weights fall with the distance
    between cell centres like a normal curve and end at 150 km.
    """
    known = outings.where(is_place() & ~((F.col("LATITUDE") == 0) & (F.col("LONGITUDE") == 0)))
    row = F.least(F.floor((F.col("LATITUDE") + 90) * PER_DEGREE), F.lit(ROWS - 1))
    column = F.floor((F.col("LONGITUDE") + 180) * PER_DEGREE) % COLUMNS
    cells = known.groupBy(row.alias("row"), column.alias("column")).agg(
        F.count(F.lit(1)).alias("outings"), F.count_if(F.size("hybrids") > 0).alias("with_hybrid")
    )
    # Columns get narrower towards the poles; next to them every column is near.
    rows = int(REACH_KM // ROW_KM)
    edge = F.least(F.abs(_latitude("row")) + (rows + 1) / PER_DEGREE, F.lit(90.0))
    columns = F.least(F.ceil(REACH_KM / F.greatest(ROW_KM * F.cos(F.radians(edge)), F.lit(1e-6))), F.lit(COLUMNS // 2)).cast("int")
    lent = (
        cells.withColumn("to_row", F.explode(F.sequence(F.col("row") - rows, F.col("row") + rows)))
        .where(F.col("to_row").between(0, ROWS - 1))
        .withColumn("step", F.explode(F.sequence(-columns, F.least(columns, F.lit(COLUMNS // 2 - 1)))))
        .withColumn("to_column", F.pmod(F.col("column") + F.col("step"), F.lit(COLUMNS)))
        .withColumn("km", great_circle_km(_latitude("row"), _longitude("column"), _latitude("to_row"), _longitude("to_column")))
        .where(F.col("km") <= REACH_KM)
        .withColumn("weight", F.exp(-F.pow(F.col("km") / WIDTH_KM, 2) / 2))
        .groupBy(F.col("to_row").alias("row"), F.col("to_column").alias("column"))
        .agg((F.sum(F.col("weight") * F.col("with_hybrid")) / F.sum(F.col("weight") * F.col("outings"))).alias("smoothed_rate"))
    )
    return cells.join(lent, ["row", "column"]).select(
        _latitude("row").alias("latitude"), _longitude("column").alias("longitude"), "outings", "with_hybrid", "smoothed_rate"
    )
