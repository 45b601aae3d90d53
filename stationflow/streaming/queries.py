"""Run the streaming jobs over the feed export in ``data_dir`` until all available data is processed.

Each query writes to a temporary warehouse and returns its output table. To resume a stream later,
call the underlying job with your own warehouse and checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.dataset import FeedExport
from stationflow.operators.curate import OBSERVATION_KEY
from stationflow.operators.geography import station_directory
from stationflow.schemas import (
    HUMIDITY,
    OBS_DATE,
    OBSERVATION,
    QUANTITIES,
    STATION,
    TEMPERATURE,
    WEATHER_QUANTITIES,
    WIND,
)
from stationflow.sinks.warehouse import Warehouse
from stationflow.storage import create_work_folder
from stationflow.streaming import loads, monitors
from stationflow.streaming.episodes import DryWindTracker


def stream_response_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the records in incoming observation responses and store each exactly once."""
    source, warehouse, checkpoint = _create_stream_context(spark, data_dir)
    loads.ingest_responses(source.responses(OBSERVATION), warehouse, checkpoint)
    return warehouse.table(loads.RECORD_TABLE).drop("batch_id")


def stream_dedupe_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming observations, keeping corrections alongside the original reports."""
    source, warehouse, checkpoint = _create_stream_context(spark, data_dir)
    loads.append_distinct_reports(
        source.observations(*QUANTITIES), warehouse, checkpoint
    )
    return warehouse.table(loads.DISTINCT_TABLE).select(
        *OBSERVATION_KEY, *(quantity.column for quantity in QUANTITIES)
    )


def stream_fetch_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crawl attempts, failures, throttled requests and timeouts in sliding ten-minute windows."""
    source, warehouse, checkpoint = _create_stream_context(spark, data_dir)
    monitors.track_failures(source.responses(OBSERVATION), warehouse, checkpoint)
    return warehouse.table(monitors.FAILURE_TABLE)


def stream_hourly_county_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly weather per county, including arbitrarily late observations."""
    source, warehouse, checkpoint = _create_stream_context(spark, data_dir)
    stations = station_directory(FeedExport(spark, data_dir).landed(STATION))
    monitors.track_county_weather(
        source.observations(TEMPERATURE, WIND), stations, warehouse, checkpoint
    )
    return warehouse.table(monitors.COUNTY_WEATHER_TABLE).drop(OBS_DATE)


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest known temperature, wind and humidity, with their observation times."""
    source, warehouse, checkpoint = _create_stream_context(spark, data_dir)
    monitors.track_latest_conditions(
        source.observations(*WEATHER_QUANTITIES), warehouse, checkpoint
    )
    return warehouse.table(monitors.CONDITIONS_TABLE)


def stream_dry_wind_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's fire weather episodes: humidity of at most 20% with wind of at least 25 km/h."""
    source, warehouse, checkpoint = _create_stream_context(spark, data_dir)
    tracker = DryWindTracker(warehouse)
    tracker.update(source.observations(WIND, HUMIDITY), checkpoint)
    return tracker.episodes()


def _create_stream_context(
    spark: SparkSession, data_dir: str
) -> tuple[FeedExport, Warehouse, str]:
    return (
        FeedExport(spark, data_dir, streaming=True),
        Warehouse.disposable(spark),
        create_work_folder(spark, "stream"),
    )
