"""Look up each station's county, state and forecast office.

Landed dimension tables may contain duplicate ids with conflicting values. They are deduplicated by taking
each attribute's minimum non-null value, so every lookup has one row per id and joins do not fan out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from stationflow.functions.links import id_from_url
from stationflow.functions.times import utc_hour
from stationflow.operators.curate import has_key
from stationflow.operators.joins import join_lookup
from stationflow.schemas import COUNTY, OFFICE


def station_directory(
    stations: DataFrame,
    counties: DataFrame | None = None,
    offices: DataFrame | None = None,
) -> DataFrame:
    """Build a lookup table of ``stationName`` and ``countyId`` with one row per ``stationId``.

    Passing landed ``counties`` adds ``countyName, state, forecastOfficeId``; also passing ``offices``
    adds ``officeName``. If a foreign key has no match, the columns that depend on it are null.
    """
    directory = stations.groupBy(col("stationIdentifier").alias("stationId")).agg(
        F.min("name").alias("stationName"),
        F.min(id_from_url("county", COUNTY.id_width)).alias("countyId"),
    )
    if counties is not None:
        lookup = counties.groupBy(col("id").alias("countyId")).agg(
            F.min("name").alias("countyName"),
            F.min("state").alias("state"),
            F.min(id_from_url("forecastOffice", OFFICE.id_width)).alias(
                "forecastOfficeId"
            ),
        )
        directory = join_lookup(directory, lookup, "countyId", "left")
    if offices is not None:
        lookup = offices.groupBy(col("id").alias("forecastOfficeId")).agg(
            F.min("name").alias("officeName")
        )
        directory = join_lookup(directory, lookup, "forecastOfficeId", "left")
    return directory


def join_station_attribute(
    df: DataFrame, directory: DataFrame, attribute: str
) -> DataFrame:
    """Join one directory attribute on ``stationId``, dropping rows for stations where it is missing."""
    return join_lookup(
        df, directory.select("stationId", attribute).dropna(), "stationId"
    )


def hourly_station_means(observations: DataFrame, directory: DataFrame) -> DataFrame:
    """Return hourly mean temperatures as ``stationId, hour_start, station_temp, countyId`` to compare within a county."""
    station_hours = observations.filter(has_key()).groupBy(
        "stationId", utc_hour("observationTime").alias("hour_start")
    )
    means = station_hours.agg(avg("tempInDegC").alias("station_temp")).filter(
        col("station_temp").isNotNull()
    )
    return join_station_attribute(means, directory, "countyId")
