"""Extract the ids for downstream requests as distinct ``run_ts, request_key`` pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from stationflow.functions.links import id_from_url
from stationflow.schemas import COUNTY, OFFICE

REQUEST_KEY = ["run_ts", "request_key"]


class NoStationIds(ValueError):
    """Raised when observations are requested but no station has an id."""


def distinct_station_ids(stations: DataFrame) -> DataFrame:
    """Return the distinct station ids for each run."""
    return _distinct_keys(stations, col("stationIdentifier"))


def distinct_county_ids(stations: DataFrame) -> DataFrame:
    """Return the distinct county ids referenced by each run's stations."""
    return _distinct_keys(stations, id_from_url("county", COUNTY.id_width))


def distinct_office_ids(counties: DataFrame) -> DataFrame:
    """Return the distinct forecast office ids referenced by each run's counties."""
    return _distinct_keys(counties, id_from_url("forecastOffice", OFFICE.id_width))


def require_station_ids(station_ids: DataFrame) -> None:
    """Raise ``NoStationIds`` if ``station_ids`` is empty."""
    if station_ids.isEmpty():
        raise NoStationIds("There is no station id to request observations for.")


def _distinct_keys(df: DataFrame, key: Column) -> DataFrame:
    return (
        df.select("run_ts", key.alias("request_key"))
        .filter(col("request_key") != "")
        .distinct()
    )
