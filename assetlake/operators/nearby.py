"""The nearest place on the globe, found through a grid that widens as needed."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetlake.session import checkpoint_dir, warehouse_dir

EARTH_KM = 6_371.0
#: Edge of the first cells, as a share of the earth's radius (about 3 km), for so
#: many spots with targets.
FIRST_EDGE = 2.0**-11
FIRST_SPOTS = 10_000


def valid_place(latitude: Column, longitude: Column) -> Column:
    """Whether both are known degrees on the globe (NaN compares as greatest)."""
    return F.coalesce(latitude.between(-90, 90) & longitude.between(-180, 180), F.lit(False))


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance by the haversine formula."""
    half = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    half = half + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def first_edge(spots: int) -> float:
    """Edge of the first cells: a quarter for every 16 times as many spots, so that
    a cell holds about as many however dense they lie."""
    return FIRST_EDGE / 4 ** max(0, math.ceil(math.log(max(spots, 1) / FIRST_SPOTS, 16)))


def _cells(places: DataFrame, edge: float, reach: int) -> DataFrame:
    """Places with the cubes that hold them, and those up to ``reach`` cubes away.
    Cubes in space have no seam at the date line and the poles."""
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = [F.floor(axis / edge) for axis in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]
    for name, axis in zip("xyz", axes):
        places = places.withColumn(name, F.explode(F.sequence(axis - reach, axis + reach)))
    return places


def nearest_place(places: DataFrame, targets: DataFrame) -> DataFrame:
    """``(id, nearest_id, distance_km)`` for every row of ``places``; ties go to the
    smaller id.  Both tables have valid columns ``id``, ``lat`` and ``lon``.

    A spot is compared with those in its cube and the 26 around it.  What it finds
    is the nearest if it lies within the edge of a cube; spots that found nothing
    as near are asked again with cubes four times as large.  Places that share a
    spot are searched for once, and only the smallest id of a spot can be found.
    """
    spark = places.sparkSession
    checkpoint_dir(spark, f"{warehouse_dir(spark)}/checkpoints")
    places = places.select("id", "lat", "lon").checkpoint()
    targets = targets.groupBy("lat", "lon").agg(F.min("id").alias("id")).checkpoint()
    spots = targets.count()
    if not spots:
        return places.select("id", F.lit(None).cast(targets.schema["id"].dataType).alias("nearest_id"), F.lit(None).cast("double").alias("distance_km"))
    open_spots, edge, found = places.select("lat", "lon").distinct().checkpoint(), first_edge(spots), None
    while True:
        other = _cells(targets, edge, 0).withColumnsRenamed({"id": "nearest_id", "lat": "lat_b", "lon": "lon_b"})
        near = _cells(open_spots, edge, 1).join(other, ["x", "y", "z"])
        km = distance_km(F.col("lat"), F.col("lon"), F.col("lat_b"), F.col("lon_b"))
        best = near.groupBy("lat", "lon").agg(F.min(F.struct(km.alias("distance_km"), "nearest_id")).alias("best"))
        # An arc is longer than its chord, so whatever is this near was in reach.
        best = best.where(F.col("best.distance_km") <= edge * EARTH_KM) if edge < 2 else best
        best = best.checkpoint()
        found = best if found is None else found.unionByName(best)
        open_spots = open_spots.join(best, ["lat", "lon"], "left_anti").checkpoint()
        if edge >= 2 or open_spots.isEmpty():
            nearest = places.join(found, ["lat", "lon"]).groupBy("id").agg(F.min("best").alias("best"))
            return nearest.select("id", "best.nearest_id", "best.distance_km")
        edge *= 4
