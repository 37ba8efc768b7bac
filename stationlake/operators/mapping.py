"""Monthly temperature on a regular grid, from the stations around each point."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.cleaning import measured
from stationlake.functions.geo import haversine_km
from stationlake.operators.joins import bounded_broadcast
from stationlake.schemas import EARTH_RADIUS_KM


def sea_level_months(obs: DataFrame, stations: DataFrame, min_days: int = 20, lapse: float = 0.0065, max_stations: int = 100_000) -> DataFrame:
    """(sid, year, month, value): monthly mean temperature, reduced to sea level by ``lapse``
    degrees a metre, of months with a value on at least ``min_days`` days."""
    values = obs.select("sid", "date", measured("tmk").alias("tmk")).where(F.col("tmk").isNotNull())
    values = values.join(bounded_broadcast(stations.select("sid", "height"), max_stations), "sid")
    days = values.groupBy("sid", "date", "height").agg(F.avg("tmk").alias("tmk"))
    months = days.groupBy("sid", "height", F.year("date").alias("year"), F.month("date").alias("month"))
    months = months.agg(F.avg("tmk").alias("tmk"), F.count("*").alias("days")).where(F.col("days") >= min_days)
    return months.select("sid", "year", "month", (F.col("tmk") + lapse * F.col("height")).alias("value"))


def points_around(stations: DataFrame, radius_km: float = 100.0, per_degree: int = 2) -> DataFrame:
    """(sid, lat, lon, km) for the grid points within the radius of each station.

    Each station lists the points of the latitudes and longitudes that its circle touches:
    a number set by the radius, not by how many stations or points there are. Longitudes run
    from -180 to below 180.
    """
    angle = radius_km / EARTH_RADIUS_KM
    high = math.degrees(angle)
    # where the circle holds a pole it touches every longitude
    spread = F.try_divide(F.lit(math.sin(angle)), F.cos(F.radians("lat")))
    wide = F.when(F.abs("lat") + high < 90, F.least(F.degrees(F.asin(F.least(spread, F.lit(1.0)))) + 1e-9, F.lit(180.0))).otherwise(180.0)
    steps = lambda low, top: F.explode(F.sequence(F.ceil(low * per_degree), F.floor(top * per_degree)))
    rows = stations.select("sid", F.col("lat").alias("at"), F.col("lon").alias("along"), wide.alias("wide"),
                           steps(F.greatest(F.col("lat") - high - 1e-9, F.lit(-90.0)), F.least(F.col("lat") + high + 1e-9, F.lit(90.0))).alias("row"))
    cells = rows.select("sid", "at", "along", "row", steps(F.col("along") - F.col("wide"), F.col("along") + F.col("wide")).alias("column"))
    turn = 360 * per_degree
    lon = F.pmod(F.col("column") + turn // 2, F.lit(turn)) - turn // 2
    cells = cells.select("sid", "at", "along", (F.col("row") / per_degree).alias("lat"), (lon / per_degree).alias("lon")).distinct()
    return cells.select("sid", "lat", "lon", haversine_km("at", "along", "lat", "lon").alias("km")).where(F.col("km") <= radius_km)


def temperature_grid(months: DataFrame, points: DataFrame, max_points: int = 2_000_000) -> DataFrame:
    """Per year, month and grid point the mean of the stations in reach, weighted by the
    inverse square of their distance (1 km at least), their number and the nearest one's distance."""
    sent = months.join(bounded_broadcast(points, max_points), "sid")
    weight = 1 / F.pow(F.greatest("km", F.lit(1.0)), 2)
    cells = sent.groupBy("year", "month", "lat", "lon").agg(
        (F.sum(F.col("value") * weight) / F.sum(weight)).alias("mean"), F.min("value").alias("least"), F.max("value").alias("most"),
        F.count("*").alias("stations"), F.min("km").alias("nearest_km"))
    # rounding may carry a mean of equal values past them
    mean = F.least(F.greatest("mean", "least"), "most")
    return cells.select("year", "month", "lat", "lon", mean.alias("tmk_sea_level"), "stations", "nearest_km")
