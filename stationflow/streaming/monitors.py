"""Streaming aggregations that upsert their results into a table.

There is no watermark, so late rows are always included. State stays manageable because it has one
entry per time window, county hour or station, regardless of input volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, struct, when, window

from stationflow.functions.times import utc_date, utc_hour
from stationflow.operators.curate import has_key
from stationflow.operators.joins import join_stream
from stationflow.operators.records import is_accepted
from stationflow.schemas import OBS_DATE, INGESTION_TIME
from stationflow.sinks.warehouse import Warehouse
from stationflow.storage import materialize
from stationflow.streaming.runner import upsert_streaming_aggregates

FAILURE_TABLE = "fetch_failure_rate"
COUNTY_WEATHER_TABLE = "hourly_county_weather"
CONDITIONS_TABLE = "latest_conditions"

_READING_TIME_COLUMNS = {
    "tempInDegC": "temp_time",
    "windSpeedInKmpH": "wind_time",
    "relHumidityInPct": "humidity_time",
}


def track_failures(responses: DataFrame, warehouse: Warehouse, checkpoint: str) -> None:
    """Update ``fetch_failure_rate``: crawl attempts and failures in ten-minute windows sliding every five minutes."""
    status = col("status")
    windows = responses.groupBy(
        window("fetched_at", "10 minutes", "5 minutes")["start"].alias("window_start")
    )
    counts = windows.agg(
        count("*").alias("attempts"),
        count_if(~is_accepted()).alias("failures"),
        count_if(status == 429).alias("throttled"),
        count_if(status.isNull()).alias("timeouts"),
    )
    rates = counts.withColumn("failure_rate", col("failures") / col("attempts"))
    upsert_streaming_aggregates(
        rates, checkpoint, warehouse, FAILURE_TABLE, ["window_start"]
    )


def track_county_weather(
    observations: DataFrame, stations: DataFrame, warehouse: Warehouse, checkpoint: str
) -> None:
    """Update ``hourly_county_weather``: row count, temperature statistics and maximum wind per county and UTC hour."""
    counties = materialize(
        stations.select("stationId", "countyId").dropna(), "station-counties"
    )
    enriched = join_stream(observations.filter(has_key()), counties, "stationId")
    hourly = enriched.groupBy(
        "countyId", utc_hour("observationTime").alias("hour_start")
    ).agg(
        count("*").alias("observations"),
        F.min("tempInDegC").alias("min_temp"),
        F.max("tempInDegC").alias("max_temp"),
        avg("tempInDegC").alias("mean_temp"),
        F.max("windSpeedInKmpH").alias("max_wind"),
    )
    with_date = hourly.withColumn(OBS_DATE, utc_date("hour_start"))
    upsert_streaming_aggregates(
        with_date,
        checkpoint,
        warehouse,
        COUNTY_WEATHER_TABLE,
        ["countyId", "hour_start"],
        OBS_DATE,
    )


def track_latest_conditions(
    observations: DataFrame, warehouse: Warehouse, checkpoint: str
) -> None:
    """Update ``latest_conditions``: each station's last report time and latest non-null value and time per quantity."""
    aggregations = [F.max("observationTime").alias("last_report")]
    for column, time_column in _READING_TIME_COLUMNS.items():
        latest = F.max(
            when(
                col(column).isNotNull(),
                struct("observationTime", INGESTION_TIME, column),
            )
        )
        aggregations += [
            latest[column].alias(column),
            latest["observationTime"].alias(time_column),
        ]
    conditions = observations.filter(has_key()).groupBy("stationId").agg(*aggregations)
    upsert_streaming_aggregates(
        conditions, checkpoint, warehouse, CONDITIONS_TABLE, ["stationId"]
    )
