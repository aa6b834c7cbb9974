"""Records of one kind that lie close together, in place and, where asked, in time.

Space is cut into cubes so small that everything within one is close by definition, whatever it holds.
Only neighbouring cubes need a look.  Each is cut into 64 smaller ones: two of these are surely close,
surely apart or in between, by their position alone.  Single places are compared only where no
two small cubes of a pair of cubes are surely close.  So a crowded area costs no more pairs than a
thinly settled one, and nothing is left out.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumage.operators.complexes import connected_components
from plumage.operators.nearest import EARTH_KM, great_circle_km, is_place, on_sphere
from plumage.session import ensure_checkpoint_dir

NAME, SITE, VISIT = "SCIENTIFIC_NAME", "LOCALITY_ID", "SAMPLING_EVENT_IDENTIFIER"
SPLIT = 4
# A cube's diagonal is the reach, so with small cubes as the unit the reach squared is this.
REACH = 3 * SPLIT**2
ROW = 1 << 20
SMALL = ("x", "y", "z")
# Cubes are close if no axis sets them more than this many apart.
AROUND = 2


def is_known_place() -> Column:
    """Whether a site has coordinates that can be true; zero and zero stand for none."""
    return is_place() & ~((F.col("LATITUDE") == 0) & (F.col("LONGITUDE") == 0))


def _in_cubes(points: DataFrame, km: float) -> DataFrame:
    """``points`` (``lat``, ``lon``) with their small cube ``x``, ``y``, ``z`` and the ``cube`` around it."""
    side = math.sin(km / EARTH_KM / 2) / math.sqrt(REACH) * (1 - 1e-9)
    points = on_sphere(points).withColumns({c: F.floor(F.col(c) / side) for c in SMALL})
    return points.withColumn("cube", _packed(*(F.floor(F.col(c) / SPLIT) for c in SMALL)))


def _packed(x: Column, y: Column, z: Column) -> Column:
    return (x * ROW + y) * ROW + z


def _axes(cube: str) -> list[Column]:
    """Where a cube lies on each axis."""
    bits = ROW.bit_length() - 1
    return [F.shiftright(cube, 2 * bits), F.shiftright(cube, bits) % ROW, F.col(cube) % ROW]


def _with_close_cubes(rows: DataFrame, others: DataFrame) -> DataFrame:
    """Each of ``rows`` with those of ``others`` (from :func:`_other`) of its kind in the cubes around its own.

    Cubes are gathered in blocks as wide as the way from the first to the last cube around.  So these always lie
    in eight blocks, and a row is copied eight times rather than once for each of 125 cubes.
    """
    wide = 2 * AROUND
    corners = itertools.product((-AROUND, AROUND), repeat=3)
    blocks = [_packed(*(F.floor((at + step) / wide) for at, step in zip(_axes("cube"), corner))) for corner in corners]
    others = others.withColumn("block", _packed(*(F.floor(at / wide) for at in _axes("to_cube"))))
    close = [F.abs(at - to) <= AROUND for at, to in zip(_axes("cube"), _axes("to_cube"))]
    met = rows.withColumn("block", F.explode(F.array(*blocks))).join(others, ["kind", "block"])
    return met.where(close[0] & close[1] & close[2]).drop("block")


def _runs(points: DataFrame, place: list[str], days: int) -> DataFrame:
    """Each ``day`` of each place once, with the ``first`` day of its run; longer gaps than ``days`` end a run.

    A place has no more rows than the calendar has days.
    """
    by_day = Window.partitionBy(*place).orderBy("day")
    begins = F.coalesce(F.col("day") - F.lag("day").over(by_day) > days, F.lit(True))
    seen = points.select(*place, "day").distinct().withColumn("begins", F.when(begins, F.col("day")))
    return seen.withColumn("first", F.max("begins").over(by_day)).drop("begins")


def _spans(points: DataFrame, place: list[str], days: int) -> DataFrame:
    return _runs(points, place, days).groupBy(*place, "first").agg(F.max("day").alias("last"))


def _other(df: DataFrame) -> DataFrame:
    return df.select("kind", *(F.col(c).alias(f"to_{c}") for c in df.columns if c != "kind"))


def chained(spark: SparkSession, points: DataFrame, km: float, days: int = 0) -> DataFrame:
    """``points`` with ``group``: equal for points of a kind linked directly or through others.

    Two points are linked if they lie at most ``km`` and ``days`` apart.  ``points`` has ``kind``, ``lat``, ``lon``
    and ``day`` (a whole number), and any other columns except those named in this module.
    """
    ensure_checkpoint_dir(spark)
    placed = _in_cubes(points, km)
    stays = _runs(placed, ["kind", "cube"], days).withColumnRenamed("first", "stay")
    placed = placed.join(stays, ["kind", "cube", "day"]).checkpoint()
    stay = ["cube", "stay"]
    small = _spans(placed, ["kind", *stay, *SMALL], days)
    cubes = placed.select("kind", "cube").distinct()
    pairs = _with_close_cubes(cubes, _other(cubes)).where(F.col("cube") < F.col("to_cube"))

    in_time = (F.col("first") - days <= F.col("to_last")) & (F.col("to_first") - days <= F.col("last"))
    steps = [F.abs(F.col(c) - F.col(f"to_{c}")) for c in SMALL]
    least = sum((F.greatest(s - 1, F.lit(0)) * F.greatest(s - 1, F.lit(0)) for s in steps), F.lit(0))
    most = sum(((s + 1) * (s + 1) for s in steps), F.lit(0))
    both = ["kind", *stay, *(f"to_{c}" for c in stay)]
    met = pairs.join(small, ["kind", "cube"]).join(_other(small), ["kind", "to_cube"]).where(in_time & (least <= REACH))
    # One row for a pair of stays, however many small cubes meet.
    judged = met.groupBy(*both).agg(F.max(most <= REACH).alias("sure")).checkpoint()
    sure = judged.where("sure").select(*both)
    places = _spans(placed, ["kind", *stay, *SMALL, "lat", "lon"], days)
    close = great_circle_km(F.col("lat"), F.col("lon"), F.col("to_lat"), F.col("to_lon")) <= km
    to_small = [f"to_{c}" for c in SMALL]
    looked_at = (
        judged.where("not sure")
        .select(*both)
        .join(small, ["kind", *stay])
        .join(_other(small), ["kind", "to_cube", "to_stay"])
        .where(in_time & (least <= REACH))
        .select(*both, *SMALL, *to_small)
        .distinct()
        .join(places, ["kind", *stay, *SMALL])
        .join(_other(places), ["kind", "to_cube", "to_stay", *to_small])
        .where(in_time & close)
        .select(*both)
        .distinct()
    )
    other = F.struct("kind", F.col("to_cube").alias("cube"), F.col("to_stay").alias("stay"))
    links = sure.unionByName(looked_at).select(F.struct("kind", *stay).alias("a"), other.alias("b"))
    found = connected_components(spark, placed.select(F.struct("kind", *stay).alias("node")), links)
    placed = placed.withColumn("node", F.struct("kind", *stay)).join(found.withColumnRenamed("component", "group"), "node")
    return placed.drop("node", "x", "y", "z", *stay)


def individual_birds(spark: SparkSession, reports: DataFrame) -> DataFrame:
    """Reports of one hybrid at most 10 km and 14 days apart, directly or through others, as one bird.

    ``reports`` has the hybrid's name, visit, site, coordinates, date and observer.  A site without known
    place is close to itself only.  A bird carries the least id of its visits.
    """
    known = is_known_place()
    points = reports.distinct().withColumns(
        {
            "kind": F.struct(NAME, F.when(known, "").otherwise(F.col(SITE)).alias("alone")),
            "lat": F.when(known, F.col("LATITUDE")).otherwise(0.0),
            "lon": F.when(known, F.col("LONGITUDE")).otherwise(0.0),
            "day": F.unix_date("OBSERVATION_DATE"),
        }
    )
    return (
        chained(spark, points, km=10, days=14)
        .groupBy(NAME, "group")
        .agg(
            F.min(VISIT).alias("bird"),
            F.min("OBSERVATION_DATE").alias("first_date"),
            F.max("OBSERVATION_DATE").alias("last_date"),
            F.countDistinct(VISIT).alias("reports"),
            F.countDistinct(SITE).alias("sites"),
            F.countDistinct("OBSERVER_ID").alias("observers"),
        )
        .drop("group")
    )


def hybrid_zones(spark: SparkSession, sites: DataFrame, km: float = 100, least_sites: int = 4) -> DataFrame:
    """``(SCIENTIFIC_NAME, LOCALITY_ID, core, zone)``: regions where a hybrid's sites lie close together.

    A site is core if ``least_sites`` sites of the hybrid, itself included, lie within ``km``.  Core sites
    chained by that distance make a zone, named after the least of them; other sites join the zone of the nearest
    core site within reach, or none.  Sites without known place are left out.  ``sites`` has the hybrid's
    name, site and coordinates.

    All sites of a well-filled cube are core without a comparison.  The others, at most three
    a cube, are compared with the sites around them.
    """
    ensure_checkpoint_dir(spark)
    known = sites.where(is_known_place()).distinct()
    placed = _in_cubes(known.select(F.col(NAME).alias("kind"), SITE, F.col("LATITUDE").alias("lat"), F.col("LONGITUDE").alias("lon")), km)
    filled = placed.groupBy("kind", "cube").agg((F.count(F.lit(1)) >= least_sites).alias("filled"))
    placed = placed.join(filled, ["kind", "cube"]).select("kind", "cube", SITE, "lat", "lon", "filled").checkpoint()
    away = great_circle_km(F.col("lat"), F.col("lon"), F.col("to_lat"), F.col("to_lon"))
    near = (
        _with_close_cubes(placed.where("not filled"), _other(placed))
        .select("kind", SITE, F.col(f"to_{SITE}").alias("other"), away.alias("km"))
        .where(F.col("km") <= km)
        .checkpoint()
    )
    enough = near.groupBy("kind", SITE).agg((F.count(F.lit(1)) >= least_sites).alias("enough"))
    judged = placed.join(enough, ["kind", SITE], "left").withColumn("core", F.col("filled") | F.coalesce("enough", F.lit(False)))
    judged = judged.select("kind", SITE, "lat", "lon", "core").checkpoint()
    cores = chained(spark, judged.where("core").select("kind", SITE, "lat", "lon", F.lit(0).alias("day")), km)
    zones = cores.groupBy("group").agg(F.min(SITE).alias("zone"))
    cores = cores.join(zones, "group").select("kind", SITE, "zone").checkpoint()
    joined = (
        near.join(judged.where("not core").select("kind", SITE), ["kind", SITE])
        .join(cores.withColumnRenamed(SITE, "other"), ["kind", "other"])
        .groupBy("kind", SITE)
        .agg(F.min_by("zone", F.struct("km", "other")).alias("zone"))
    )
    out = judged.join(cores.unionByName(joined), ["kind", SITE], "left")
    return out.select(F.col("kind").alias(NAME), SITE, "core", "zone")
