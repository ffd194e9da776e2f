"""Finding towns by position."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6_371.0


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance on a sphere; exactly 0 for equal positions."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    h = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def towns_by_cell(cities: DataFrame, within_km: float) -> DataFrame:
    """For each cell of a grid the ``towns`` that may lie within the distance of a place in it.

    A cell is as high as the distance and as many degrees wide.  Towards the poles the same
    distance spans more degrees of longitude, in the end all of them.
    """
    angle = within_km / EARTH_KM
    size = math.degrees(angle)
    columns = math.ceil(360 / size)
    lat = F.radians("lat")
    # The furthest a circle around the town reaches east or west; beyond a pole, everywhere.
    reach = F.when(F.abs(lat) + angle < math.pi / 2 - 1e-9, F.degrees(F.asin(F.sin(F.lit(angle)) / F.cos(lat)))).otherwise(180.0)
    margin = 1e-6
    cell = lambda degrees: F.floor(degrees / size)
    rows = F.sequence(cell(F.col("lat") - size - margin + 90), cell(F.col("lat") + size + margin + 90))
    first, last = cell(F.col("lon") - reach - margin + 180), cell(F.col("lon") + reach + margin + 180)
    # One more column than needed: the last one before the 180th meridian may be narrower.
    across = F.array_distinct(F.transform(F.sequence(first - 1, F.least(last + 1, first + columns)), lambda c: F.pmod(c, F.lit(columns))))
    town = F.struct("lat", "lon", "city_id", "city_name")
    cells = cities.select(town.alias("town"), F.explode(rows).alias("row"), across.alias("across"))
    cells = cells.select("town", "row", F.explode("across").alias("column"))
    return cells.groupBy("row", "column").agg(F.collect_list("town").alias("towns"))


def nearest_town(docs: DataFrame, cities: DataFrame, within_km: float = 50) -> DataFrame:
    """The nearest town of every reading whose town id is missing or unknown, if one is near enough.

    Of equally near towns the smallest id wins.  Readings without a valid position, or with no
    town within ``within_km``, stay with NULLs.
    """
    size = math.degrees(within_km / EARTH_KM)
    columns = math.ceil(360 / size)
    lost = docs.join(cities.select("city_id"), "city_id", "left_anti").select("_id", "lat", "lon")
    valid = F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180) & ~F.isnan("lat") & ~F.isnan("lon")
    placed = lost.withColumn("row", F.when(valid, F.floor((F.col("lat") + 90) / size))).withColumn(
        "column", F.when(valid, F.pmod(F.floor((F.col("lon") + 180) / size), F.lit(columns)))
    )
    found = placed.join(towns_by_cell(cities, within_km), ["row", "column"], "left")
    near = F.transform(
        "towns",
        lambda t: F.struct(distance_km(F.col("lat"), F.col("lon"), t["lat"], t["lon"]).alias("km"), t["city_id"].alias("id"), t["city_name"].alias("name")),
    )
    nearest = found.select("_id", F.array_min(F.filter(near, lambda t: t["km"] <= within_km)).alias("town"))
    return nearest.select("_id", F.col("town.id").alias("city_id"), F.col("town.name").alias("city"), F.col("town.km").alias("distance_km"))
