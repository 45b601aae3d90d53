"""Queries that train and apply the models on the feed export in ``data_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stationflow.dataset import FeedExport
from stationflow.models.climates import cluster_stations
from stationflow.models.forecast import forecast_highs
from stationflow.models.humidity import impute_humidity
from stationflow.models.suspects import score_temperatures
from stationflow.schemas import HUMIDITY, OBSERVATION, TEMPERATURE, WEATHER_QUANTITIES

# Models are trained on data before this UTC date; the rest is held out for evaluation.
FIRST_HELD_OUT_DAY = date(2025, 7, 8)


def station_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into five climate types by mean temperature, wind speed and humidity."""
    return cluster_stations(
        FeedExport(spark, data_dir).observations(*WEATHER_QUANTITIES)
    )


def next_day_high_forecast(
    spark: SparkSession, data_dir: str, held_out_from: date = FIRST_HELD_OUT_DAY
) -> DataFrame:
    """Return each station's predicted, previous and actual high for the held-out days."""
    return forecast_highs(
        FeedExport(spark, data_dir).observations(TEMPERATURE), held_out_from
    )


def humidity_imputation(
    spark: SparkSession, data_dir: str, held_out_from: date = FIRST_HELD_OUT_DAY
) -> DataFrame:
    """Predict humidity for reports where it is missing and for all held-out reports."""
    return impute_humidity(
        FeedExport(spark, data_dir).observations(TEMPERATURE, HUMIDITY),
        held_out_from.isoformat(),
    )


def suspect_temperature_classifier(
    spark: SparkSession, data_dir: str, held_out_from: date = FIRST_HELD_OUT_DAY
) -> DataFrame:
    """Return the probability that each held-out temperature report is suspect, and whether the feed flagged it."""
    return score_temperatures(
        FeedExport(spark, data_dir).landed(OBSERVATION), held_out_from.isoformat()
    )
