"""Nearest stations on the sphere, without comparing all stations with each other.

Stations are points in space on a ball of radius 1, so neither the date line nor the poles need care. Space is cut
into cubes as wide as the reach of a round; all stations within reach of another lie in its cube or the 26 around
it. Who finds enough of them is done, the others look further in the next round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airpanel.session import ensure_checkpoint_dir

EARTH_KM = 6371.0088
#: How far the first round looks, and how many times further each next one does.
FIRST_KM, FURTHER = 1.0, 4.0


def placed_stations(sites: DataFrame) -> DataFrame:
    """Stations with a place: both coordinates are there and on the globe. Adds the point in space."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    on_globe = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    return sites.where(F.col("stationid").isNotNull() & on_globe).select(
        "stationid", "latitude", "longitude", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))


def _km(lat, lon, other_lat, other_lon):
    """Great-circle distance by the haversine formula."""
    half = lambda a, b: F.pow(F.sin((F.radians(b) - F.radians(a)) / 2), 2)
    h = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def nearest_stations(sites: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest other stations of each: ``stationid``, ``rank`` from 1, ``neighbour``, ``distance_km``.

    ``sites`` has ``stationid``, ``latitude`` and ``longitude`` in degrees. Stations without a place are left out.
    Equally distant neighbours rank by id; stations may share a place. With fewer than ``k`` others, all are listed.
    """
    ensure_checkpoint_dir(sites.sparkSession)
    placed = placed_stations(sites).checkpoint()
    waiting, found, km = placed, [], FIRST_KM
    while True:
        last = km >= 2 * EARTH_KM
        width = min(km / EARTH_KM, 2.0)
        cube = lambda c, shift=0: (F.floor(F.col(c) / width) + shift).alias(f"c{c}")
        around = F.explode(F.array(*[F.struct(*[cube(c, s) for c, s in zip("xyz", (i, j, l))]) for i in (-1, 0, 1) for j in (-1, 0, 1) for l in (-1, 0, 1)]))
        there = placed.select(*[F.col(c).alias(f"n_{c}") for c in ("stationid", "latitude", "longitude")], *[cube(c) for c in "xyz"])
        pairs = waiting.select("stationid", "latitude", "longitude", around.alias("at")).select("*", "at.*").join(there, ["cx", "cy", "cz"]).where("stationid <> n_stationid")
        pairs = pairs.select("stationid", F.col("n_stationid").alias("neighbour"), _km(F.col("latitude"), F.col("longitude"), F.col("n_latitude"), F.col("n_longitude")).alias("distance_km"))
        # a chord is shorter than its arc, so whoever is this near on the globe is within the cubes
        near = pairs if last else pairs.where(F.col("distance_km") <= km)
        closest = Window.partitionBy("stationid").orderBy("distance_km", "neighbour")
        ranked = near.withColumn("rank", F.row_number().over(closest).cast("int")).where(F.col("rank") <= k).checkpoint()
        full = ranked.where(F.col("rank") == k).select("stationid")
        found.append(ranked if last else ranked.join(full, "stationid", "left_semi"))
        if last:
            break
        waiting = waiting.join(full, "stationid", "left_anti").checkpoint()
        if waiting.isEmpty():
            break
        km *= FURTHER
    return reduce(DataFrame.unionAll, found).select("stationid", "rank", "neighbour", "distance_km")
