"""Interpolate station values onto a regular grid."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    avg,
    col,
    cos,
    count,
    degrees,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    struct,
    when,
)

from stationflow.functions.times import utc_date
from stationflow.operators.curate import has_key
from stationflow.schemas import OBS_DATE
from stationflow.spatial.places import EARTH_RADIUS_KM, great_circle_km


def map_daily_temperature(
    observations: DataFrame,
    locations: DataFrame,
    radius_km: float = 50.0,
    steps_per_deg: int = 4,
) -> DataFrame:
    """Return the station count and weighted mean of daily mean temperatures per UTC day and grid point.

    ``grid_x`` and ``grid_y`` are grid indices with ``steps_per_deg`` steps per degree. Stations are weighted by
    inverse squared distance, with distance clamped to at least 1 km. Each station is expanded once to the grid
    points within ``radius_km``, so the full grid is never built and points with no station in range are omitted.
    """
    station_days = observations.filter(has_key()).groupBy(
        "stationId", utc_date("observationTime").alias(OBS_DATE)
    )
    daily_means = station_days.agg(avg("tempInDegC").alias("mean")).filter(
        col("mean").isNotNull()
    )
    weighted = daily_means.join(
        _grid_weights(locations, radius_km, steps_per_deg), "stationId"
    )
    return weighted.groupBy(OBS_DATE, "grid_x", "grid_y").agg(
        count("*").alias("stations"),
        (F.sum(col("mean") * col("weight")) / F.sum("weight")).alias("mean_temp"),
    )


def _grid_weights(
    locations: DataFrame, radius_km: float, steps_per_deg: int
) -> DataFrame:
    lon = col("spot.lon")
    lat = col("spot.lat")
    steps_per_180 = 180 * steps_per_deg
    arc = radius_km / EARTH_RADIUS_KM
    # A search circle that contains a pole spans all longitudes.
    dlon = when(
        F.abs(lat) + math.degrees(arc) < 89.999,
        degrees(asin(math.sin(arc) / cos(radians(lat)))),
    )
    west, east = (
        floor((lon + sign * dlon.otherwise(180)) * steps_per_deg).cast("int")
        for sign in (-1, 1)
    )
    south, north = (
        floor((lat + sign * math.degrees(arc)) * steps_per_deg).cast("int")
        for sign in (-1, 1)
    )
    candidates = (
        locations.withColumn("grid_y", explode(sequence(south, north + 1)))
        .withColumn(
            "grid_x",
            explode(sequence(west, least(east + 1, west + 2 * steps_per_180 - 1))),
        )
        .withColumn(
            "grid_x",
            pmod(col("grid_x") + steps_per_180, 2 * steps_per_180) - steps_per_180,
        )
    )
    point = struct(
        (col("grid_x") / steps_per_deg).alias("lon"),
        (col("grid_y") / steps_per_deg).alias("lat"),
    )
    distances = candidates.filter(2 * F.abs("grid_y") <= steps_per_180).withColumn(
        "km", great_circle_km(col("spot"), point)
    )
    weight = (1 / greatest("km", lit(1.0)) ** 2).alias("weight")
    return distances.filter(col("km") <= radius_km).select(
        "stationId", "grid_x", "grid_y", weight
    )
