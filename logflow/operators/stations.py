"""The nearest listed station of each observation, on the sphere."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.tables import stage

EARTH_KM = 6371.0
# Edges of the grid's cells, in radii of the earth. The last covers the whole sphere.
EDGES = (1 / 32, 1 / 8, 1 / 2, 2.0)


def _usable(lat: str, lon: str) -> Column:
    return F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180)


def _cell(lat: Column, lon: Column, edge: float) -> list[Column]:
    """The cell of a point on the unit sphere. In space there is no date line and there are no poles."""
    lat, lon = F.radians(lat), F.radians(lon)
    return [F.floor(x / edge) for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance on a sphere, precise for near and for opposite points."""
    lat1, lat2, turn = F.radians(lat1), F.radians(lat2), F.radians(lon2 - lon1)
    across = F.hypot(F.cos(lat2) * F.sin(turn),
                     F.cos(lat1) * F.sin(lat2) - F.sin(lat1) * F.cos(lat2) * F.cos(turn))
    along = F.sin(lat1) * F.sin(lat2) + F.cos(lat1) * F.cos(lat2) * F.cos(turn)
    return EARTH_KM * F.atan2(across, along)


def nearest_stations(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """``record_id, station, nearest_station, distance_km`` of observations whose station is not listed.

    Distances are rounded to metres; of equally near stations the one with the smaller key is taken.
    Observations and stations without a possible position are left out.

    Each distinct position is compared with the stations in its own and the neighbouring cells of a grid.
    A station found within a cell's edge is the nearest. Positions without one go on to a wider grid.
    """
    listed = stations.where(_usable("lat", "lon")).select("station_key", F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"))
    unlisted = observations.join(stations.select(F.col("station_key").alias("station")), "station", "left_anti") \
        .where(_usable("latitude", "longitude")).select("record_id", "station", "latitude", "longitude")
    unlisted = stage(unlisted, "unlisted-stations")
    near = F.array(*(F.lit(i) for i in (-1, 0, 1)))
    left, found = unlisted.select("latitude", "longitude").distinct(), []
    for edge in EDGES:
        x, y, z = _cell(F.col("latitude"), F.col("longitude"), edge)
        cells = left.withColumn("x", F.explode(F.transform(near, lambda i: x + i))) \
            .withColumn("y", F.explode(F.transform(near, lambda i: y + i))) \
            .withColumn("z", F.explode(F.transform(near, lambda i: z + i)))
        x, y, z = _cell(F.col("s_lat"), F.col("s_lon"), edge)
        km = F.round(great_circle_km(F.col("latitude"), F.col("longitude"), F.col("s_lat"), F.col("s_lon")), 3)
        best = cells.join(listed.select("*", x.alias("x"), y.alias("y"), z.alias("z")), ["x", "y", "z"]) \
            .groupBy("latitude", "longitude").agg(F.min(F.struct(km.alias("km"), "station_key")).alias("best"))
        # The straight line to a station a metre further away must also fit into the edge.
        sure = (edge >= 2) | (2 * F.sin((F.col("best.km") + 0.001) / (2 * EARTH_KM)) <= edge)
        best = stage(best.where(sure), "nearest-stations")
        found.append(best)
        left = stage(left.join(best, ["latitude", "longitude"], "left_anti"), "positions-left")
        if left.isEmpty():
            break
    nearest = found[0]
    for more in found[1:]:
        nearest = nearest.unionByName(more)
    return unlisted.join(nearest, ["latitude", "longitude"]).select(
        "record_id", "station", F.col("best.station_key").alias("nearest_station"), F.col("best.km").alias("distance_km"))
