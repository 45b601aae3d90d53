"""Per-station time series analytics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
    xxhash64,
)

from stationflow.functions.times import to_microseconds, utc_date
from stationflow.operators.curate import OBSERVATION_KEY, has_key
from stationflow.operators.limits import top_n_per_group
from stationflow.operators.series import (
    SLOT_DURATION,
    latest_reading,
    aggregate_per_report,
    with_neighbours,
    with_trailing_statistics,
)
from stationflow.schemas import OBS_DATE, INGESTION_TIME, WEATHER_QUANTITIES


def summarize_days(observations: DataFrame) -> DataFrame:
    """Compute min, max and mean temperature, max wind speed and min humidity per station and UTC day.

    Reports are deduplicated by station and observation time, keeping each quantity's latest reading.
    """
    reports = aggregate_per_report(
        observations,
        *(latest_reading(quantity.column) for quantity in WEATHER_QUANTITIES),
    )
    return reports.groupBy(
        "stationId", utc_date("observationTime").alias(OBS_DATE)
    ).agg(
        count("*").alias("reports"),
        count("tempInDegC").alias("temp_reports"),
        F.min("tempInDegC").alias("min_temp"),
        F.max("tempInDegC").alias("max_temp"),
        avg("tempInDegC").alias("mean_temp"),
        F.max("windSpeedInKmpH").alias("max_wind"),
        F.min("relHumidityInPct").alias("min_humidity"),
    )


def get_latest_per_day(observations: DataFrame, limit: int = 100) -> DataFrame:
    """Return the latest ``limit`` rows per station and UTC day, with a ``recency`` rank and the group's row count."""
    group_keys = ["stationId", OBS_DATE]
    valid_rows = observations.filter(has_key()).withColumn(
        OBS_DATE, utc_date("observationTime")
    )
    sort_order = [desc("observationTime"), desc(INGESTION_TIME), desc("tempInDegC")]
    latest = top_n_per_group(valid_rows, group_keys, sort_order, limit, place="recency")
    row_counts = valid_rows.groupBy(*group_keys).agg(count("*").alias("day_rows"))
    return latest.join(row_counts, group_keys).select(
        *group_keys,
        "recency",
        "observationTime",
        "tempInDegC",
        INGESTION_TIME,
        "day_rows",
    )


def sample_per_station(
    series: DataFrame, sample_size: int = 24, seed: int = 0
) -> DataFrame:
    """Uniformly sample ``sample_size`` points per station and add the station's total point count.

    Points are selected by a hash of station and time, so the sample is stable across row order and retries.
    """
    hash_order = [xxhash64(lit(seed), *OBSERVATION_KEY), "observationTime"]
    point_counts = series.groupBy("stationId").agg(count("*").alias("station_points"))
    return top_n_per_group(series, ["stationId"], hash_order, sample_size).join(
        point_counts, "stationId"
    )


def resample(
    series: DataFrame,
    step: timedelta = timedelta(hours=1),
    max_gap: timedelta = timedelta(hours=6),
    slot: timedelta = SLOT_DURATION,
) -> DataFrame:
    """Resample temperatures to multiples of ``step``, linearly interpolating gaps of up to ``max_gap``."""
    points = with_neighbours(series, "tempInDegC", {"next": 1}, max_gap, slot)
    start = unix_micros("observationTime")
    value = col("tempInDegC")
    # Each point generates the grid timestamps from its own time (inclusive) to the next point's (exclusive).
    first = start + pmod(-start, to_microseconds(step))
    last = start + coalesce("next.distance", lit(1)) - 1
    grid = points.filter(first <= last).withColumn(
        "at", explode(sequence(first, last, lit(to_microseconds(step))))
    )
    is_interpolated = col("at") > start
    interpolated_value = value + (col("next.value") - value) * (
        col("at") - start
    ) / col("next.distance")
    return grid.select(
        "stationId",
        timestamp_micros("at").alias("grid_time"),
        when(is_interpolated, interpolated_value).otherwise(value).alias("tempInDegC"),
        is_interpolated.alias("interpolated"),
    )


def rolling_day(series: DataFrame, slot: timedelta = SLOT_DURATION) -> DataFrame:
    """Add the station's trailing 24-hour count, min, max and mean to each point."""
    aliases = {
        "count": "points_24h",
        "min": "min_24h",
        "max": "max_24h",
        "mean": "mean_24h",
    }
    windowed = with_trailing_statistics(series, "tempInDegC", timedelta(hours=24), slot)
    return windowed.select(
        *series.columns,
        *(col("trailing")[field].alias(name) for field, name in aliases.items()),
    )


def find_heat_spells(
    series: DataFrame, threshold: float = 35.0, min_days: int = 3
) -> DataFrame:
    """Find periods of at least ``min_days`` consecutive UTC days on which a station reached ``threshold``."""
    days = series.filter(col("tempInDegC") >= threshold).groupBy(
        "stationId", utc_date("observationTime").alias("day")
    )
    hot_days = days.agg(F.max("tempInDegC").alias("high"))
    # Gaps and islands: date minus row number stays constant only across consecutive days.
    spell_id = unix_date("day") - row_number().over(
        Window.partitionBy("stationId").orderBy("day")
    )
    spells = hot_days.withColumn("spell", spell_id).groupBy("stationId", "spell")
    spell_stats = spells.agg(
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        count("*").cast("int").alias("spell_days"),
        F.max("high").alias("peak_temp"),
    )
    return spell_stats.filter(col("spell_days") >= min_days).drop("spell")
