"""Distance to the nearest point of a kind, on a sphere.

Points become positions in space, where the straight distance grows with the distance along the
surface.  That way the date line and the poles are places like any other.  Space is cut into
cubes, each into 64 smaller ones, and so on.  A search starts with the few large
cubes that hold points of its kind and goes down: one known point in each cube gives a distance
that the nearest point cannot exceed, and cubes that begin beyond it are dropped
before the others are opened.  Every step is a join on kind and cube, so a search looks at a handful of
cubes per level however many points there are, and no points are paired at large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_KM = 6371.0
LEVELS = 6  # the smallest cubes are about 3 km wide
SPLIT = 4


def is_place(lat: str = "LATITUDE", lon: str = "LONGITUDE") -> Column:
    """Whether the coordinates are known and possible."""
    return F.coalesce(F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180), F.lit(False))


def great_circle_km(lat_1, lon_1, lat_2, lon_2) -> Column:
    """Kilometres along the surface between two points in degrees."""
    a, b = F.radians(lat_1), F.radians(lat_2)
    half = F.pow(F.sin((a - b) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(lon_1) - F.radians(lon_2)) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def on_sphere(points: DataFrame) -> DataFrame:
    """Points with one longitude per place and ``x``, ``y``, ``z`` from 0 to 1."""
    lon = F.when(F.abs("lat") == 90, 0.0).when(F.col("lon") == -180, 180.0).otherwise(F.col("lon"))
    lat, rad = F.radians("lat"), F.radians("lon")
    axes = {"x": F.cos(lat) * F.cos(rad), "y": F.cos(lat) * F.sin(rad), "z": F.sin(lat)}
    return points.withColumn("lon", lon).withColumns({c: (v + 1) / 2 for c, v in axes.items()})


def _cube(level: int) -> Column:
    """The number of the cube that holds the point."""
    side = SPLIT**level
    x, y, z = (F.least(F.floor(F.col(c) * side), F.lit(side - 1)) for c in "xyz")
    return ((x * side + y) * side + z).cast("long")


def _gap(level: int) -> Column:
    """How far the point ``x``, ``y``, ``z`` lies from the cube ``cube``, squared."""
    side = SPLIT**level
    cube = F.col("cube")
    corner = {"x": F.floor(cube / side**2), "y": F.floor(cube / side) % side, "z": cube % side}
    out = F.lit(0.0)
    for c, low in corner.items():
        out += F.pow(F.greatest(low / side - F.col(c), F.col(c) - (low + 1) / side, F.lit(0.0)), 2)
    return out


def nearest_km(searches: DataFrame, points: DataFrame) -> DataFrame:
    """``(kind, lat, lon, km)``: how far it is from each place searched from to the nearest point of its kind.

    Both tables have ``kind``, ``lat`` and ``lon``.  Repeated rows change nothing.  Without
    points of the kind there is no row.  Coordinates must be possible ones.
    """
    asked = searches.select("kind", "lat", "lon").distinct()
    own = on_sphere(asked.select("kind", "lat", "lon", F.col("lon").alias("given")))
    points = on_sphere(points.select("kind", "lat", "lon")).distinct()
    same = own.join(points.select("kind", "lat", "lon"), ["kind", "lat", "lon"], "left_semi")
    left = own.join(points.select("kind", "lat", "lon"), ["kind", "lat", "lon"], "left_anti").withColumn("above", F.lit(0).cast("long"))
    search = Window.partitionBy("kind", "lat", "lon", "given")
    for level in range(1, LEVELS + 1):
        cubes = points.groupBy("kind", _cube(level - 1).alias("above"), _cube(level).alias("cube")).agg(
            F.min(F.struct("x", "y", "z")).alias("known")
        )
        reach = sum((F.pow(F.col(c) - F.col(f"known.{c}"), 2) for c in "xyz"), F.lit(0.0))
        left = (
            left.join(cubes, ["kind", "above"])
            .withColumn("reach", F.min(reach).over(search))
            .where(_gap(level) <= F.col("reach") * (1 + 1e-9) + 1e-18)
            .select("kind", "lat", "lon", "given", "x", "y", "z", F.col("cube").alias("above"))
        )
    last = points.select("kind", F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"), _cube(LEVELS).alias("above"))
    far = (
        left.join(last, ["kind", "above"])
        .groupBy("kind", "lat", "given")
        .agg(F.min(great_circle_km(F.col("lat"), F.col("lon"), F.col("to_lat"), F.col("to_lon"))).alias("km"))
    )
    found = same.select("kind", "lat", "given", F.lit(0.0).alias("km")).unionByName(far)
    return found.select("kind", "lat", F.col("given").alias("lon"), "km")
