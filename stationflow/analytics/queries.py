"""Weather analytics queries over the feed export in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.analytics import areas, sketches, stations
from stationflow.analytics.baselines import compute_clipped_baselines
from stationflow.analytics.offsets import estimate_offsets
from stationflow.dataset import FeedExport
from stationflow.operators.geography import station_directory
from stationflow.operators.series import temperature_series
from stationflow.schemas import (
    COUNTY,
    DIMENSIONS,
    OBSERVATION,
    OFFICE,
    STATION,
    TEMPERATURE,
    WEATHER_QUANTITIES,
)


def station_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily min, max and mean temperature, max wind speed and min humidity."""
    return stations.summarize_days(
        FeedExport(spark, data_dir).observations(*WEATHER_QUANTITIES)
    )


def newest_observations_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the per-station limit to stored rows, keeping the latest 100 observations per station and day."""
    return stations.get_latest_per_day(
        FeedExport(spark, data_dir).observations(TEMPERATURE)
    )


def station_balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 24 temperature readings per station, so that high-frequency feeds do not dominate a manual review."""
    return stations.sample_per_station(_load_temperature_series(spark, data_dir))


def hourly_temperature_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's temperature to an hourly grid, interpolating gaps of up to six hours."""
    return stations.resample(_load_temperature_series(spark, data_dir))


def rolling_day_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each temperature reading with its station's trailing 24-hour min, max and mean."""
    return stations.rolling_day(_load_temperature_series(spark, data_dir))


def heat_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of three or more consecutive days on which a station reached 35 degrees Celsius."""
    return stations.find_heat_spells(_load_temperature_series(spark, data_dir))


def clipped_temperature_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's temperature mean and standard deviation after iterative three-sigma clipping."""
    return compute_clipped_baselines(_load_temperature_series(spark, data_dir))


def station_temperature_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's temperature offset relative to its county over the same hours."""
    export = FeedExport(spark, data_dir)
    return estimate_offsets(
        export.observations(TEMPERATURE), station_directory(export.landed(STATION))
    )


def observations_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize observations with their station, county and forecast office into one wide table."""
    export = FeedExport(spark, data_dir)
    return areas.enrich_observations(
        export.observations(*WEATHER_QUANTITIES),
        station_directory(*map(export.landed, DIMENSIONS)),
    )


def area_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily temperatures to county, state and network level, weighting all stations equally."""
    export = FeedExport(spark, data_dir)
    return areas.roll_up_temperatures(
        export.observations(TEMPERATURE), _load_county_directory(export)
    )


def office_hottest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three hottest stations per forecast office and day."""
    export = FeedExport(spark, data_dir)
    return areas.rank_hottest_stations(
        export.observations(TEMPERATURE), _load_county_directory(export)
    )


def office_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the counties, stations and observations covered by each forecast office."""
    export = FeedExport(spark, data_dir)
    return areas.compute_office_coverage(
        *map(export.landed, (OFFICE, COUNTY, STATION)), export.observations()
    )


def lapse_rate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress temperature on elevation for each state and day."""
    export = FeedExport(spark, data_dir)
    return areas.fit_lapse_rates(
        export.landed(OBSERVATION), _load_county_directory(export)
    )


def approx_reporting_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reporting stations per day and trailing seven-day window."""
    return sketches.estimate_reporting_stations(
        FeedExport(spark, data_dir).observations()
    )


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of temperature, wind speed and humidity across the network."""
    return sketches.estimate_quantiles(
        FeedExport(spark, data_dir).observations(*WEATHER_QUANTITIES)
    )


def approx_busiest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: stations that account for at least one percent of a day's landed rows."""
    return sketches.estimate_busiest_stations(
        FeedExport(spark, data_dir).landed(OBSERVATION)
    )


def _load_temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return temperature_series(FeedExport(spark, data_dir).observations(TEMPERATURE))


def _load_county_directory(export: FeedExport) -> DataFrame:
    return station_directory(export.landed(STATION), export.landed(COUNTY))
