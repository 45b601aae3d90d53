"""Sensor anomaly detection: reporting gaps, stuck sensors, spikes and outliers within a county."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    last,
    lead,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from stationflow.functions.times import to_microseconds, time_bucket
from stationflow.operators.curate import OBSERVATION_KEY, has_key
from stationflow.operators.geography import hourly_station_means
from stationflow.operators.joins import join_lookup
from stationflow.operators.medians import compute_group_medians
from stationflow.operators.series import SLOT_DURATION, slot_window, with_neighbours
from stationflow.storage import materialize

# Differences are rounded to this many decimals, so that floating-point error cannot push them over a threshold.
_DECIMALS = 6


def find_gaps(
    observations: DataFrame,
    median_multiplier: int = 3,
    min_gap: timedelta = timedelta(hours=1),
    slot: timedelta = SLOT_DURATION,
) -> DataFrame:
    """Find reporting gaps longer than both ``min_gap`` and ``median_multiplier`` times the station's median interval.

    Intervals are computed within time slots. Short ones are aggregated to a count per duration; only long
    ones and slot boundaries keep their timestamp. The input to the per-station window is therefore
    bounded by the length of the period, regardless of how often the station reports.
    """
    observation_keys = (
        observations.filter(has_key()).select(*OBSERVATION_KEY).distinct()
    )
    time_micros = unix_micros("observationTime")
    interval = col("pause")
    end = col("end")
    intervals = observation_keys.withColumn(
        "slot", time_bucket("observationTime", slot)
    ).withColumns(
        {
            "pause": time_micros - lag(time_micros).over(slot_window()),
            "ends_slot": lead(time_micros).over(slot_window()).isNull(),
        }
    )
    needs_timestamp = (
        interval.isNull() | col("ends_slot") | (interval > to_microseconds(min_gap))
    )
    interval_counts = intervals.groupBy(
        "stationId", "pause", when(needs_timestamp, time_micros).alias("end")
    ).count()

    station_window = Window.partitionBy("stationId")
    all_intervals = interval_counts.withColumn(
        "pause", coalesce(interval, end - lag(end).over(station_window.orderBy(end)))
    )
    at_or_above_median = 2 * F.sum("count").over(
        station_window.orderBy(interval)
    ) >= F.sum("count").over(station_window)
    ranked = all_intervals.filter(interval.isNotNull()).withColumn(
        "upper_half", when(at_or_above_median, interval)
    )
    with_median = ranked.withColumn("usual", F.min("upper_half").over(station_window))
    return with_median.filter(
        interval
        > greatest(median_multiplier * col("usual"), lit(to_microseconds(min_gap)))
    ).select(
        "stationId",
        timestamp_micros(end - interval).alias("gap_start"),
        timestamp_micros(end).alias("gap_end"),
        (interval / 1e6).alias("gap_seconds"),
        (col("usual") / 1e6).alias("usual_seconds"),
    )


def find_stuck_runs(
    series: DataFrame,
    min_points: int = 6,
    min_duration: timedelta = timedelta(hours=3),
    slot: timedelta = SLOT_DURATION,
) -> DataFrame:
    """Find runs of at least ``min_points`` consecutive identical temperatures lasting ``min_duration`` or more.

    Runs are first detected within time slots. Only those that meet the thresholds, plus the first and
    last of each slot, which may cross a slot boundary, are then merged per station.
    """
    temperature = col("tempInDegC")
    window = slot_window()
    points = series.withColumn(
        "slot", time_bucket("observationTime", slot)
    ).withColumns(
        {
            **dict.fromkeys(("run_start", "run_end"), col("observationTime")),
            "points": lit(1),
            "opens_slot": lag(temperature).over(window).isNull(),
            "ends_slot": lead(temperature).over(window).isNull(),
        }
    )
    slot_runs = _merge_consecutive_intervals(
        points, window, temperature.eqNullSafe(lag(temperature).over(window))
    )
    meets_min_duration = unix_micros("run_end") - unix_micros(
        "run_start"
    ) >= to_microseconds(min_duration)
    is_stuck = (col("points") >= min_points) & meets_min_duration

    station_window = Window.partitionBy("stationId").orderBy("run_start")
    continues_previous = col("opens_slot") & temperature.eqNullSafe(
        lag(temperature).over(station_window)
    )
    runs = _merge_consecutive_intervals(
        slot_runs.filter(is_stuck | col("opens_slot") | col("ends_slot")),
        station_window,
        continues_previous,
    )
    # Adding zero normalizes -0.0 to 0.0, so a run containing both reports the same value whichever comes last.
    return runs.filter(is_stuck).select(
        "stationId",
        "run_start",
        "run_end",
        "points",
        (temperature + 0).alias("tempInDegC"),
    )


def find_spikes(
    series: DataFrame,
    jump: float = 8.0,
    reach: timedelta = timedelta(hours=3),
    slot: timedelta = SLOT_DURATION,
) -> DataFrame:
    """Find readings more than ``jump`` degrees above, or below, both adjacent readings, each within ``reach``."""
    points = with_neighbours(
        series, "tempInDegC", {"previous": -1, "next": 1}, reach, slot
    ).select(
        *series.columns,
        col("previous.value").alias("previous_temp"),
        col("next.value").alias("next_temp"),
    )
    prev_diff, next_diff = (
        F.round(col("tempInDegC") - col(column), _DECIMALS)
        for column in ("previous_temp", "next_temp")
    )
    return points.filter(
        ((prev_diff > jump) & (next_diff > jump))
        | ((prev_diff < -jump) & (next_diff < -jump))
    )


def find_county_outliers(
    observations: DataFrame,
    station_lookup: DataFrame,
    min_peers: int = 3,
    tolerance: float = 10.0,
) -> DataFrame:
    """Find hours in which a station's mean temperature is more than ``tolerance`` from its county's median."""
    group_keys = ["countyId", "hour_start"]
    means = materialize(
        hourly_station_means(observations, station_lookup), "hourly-means"
    )
    medians = compute_group_medians(
        means, group_keys, "station_temp", band_width=0.1
    ).filter(col("size") >= min_peers)
    joined = join_lookup(means, medians, group_keys)
    return joined.filter(
        F.round(F.abs(col("station_temp") - col("median")), _DECIMALS) > tolerance
    ).select(
        "stationId",
        "hour_start",
        "countyId",
        "station_temp",
        col("median").alias("county_median"),
        col("size").alias("peers"),
    )


def _merge_consecutive_intervals(
    intervals: DataFrame, window: WindowSpec, continues_previous: Column
) -> DataFrame:
    """Merge each interval with the preceding one where ``continues_previous`` is true, summing their ``points``.

    Most intervals are not merged, so a ``groupBy`` would hold nearly every row in a hash table. Instead,
    window functions forward-fill the start of each run over the sorted rows, and only its last row is kept.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative_points = col("points_so_far")

    def fill_from_run_start(value: Column) -> Column:
        return last(when(~col("continues"), value), ignorenulls=True).over(
            running_window
        )

    flagged = intervals.withColumns(
        {
            "continues": continues_previous,
            "points_so_far": F.sum("points").over(running_window),
        }
    )
    merged = flagged.withColumns(
        {
            "run_start": fill_from_run_start(col("run_start")),
            "opens_slot": fill_from_run_start(col("opens_slot")),
            "points": cumulative_points
            - fill_from_run_start(cumulative_points - col("points")),
            "goes_on": lead("continues", 1, False).over(window),
        }
    )
    return merged.filter(~col("goes_on")).select(*intervals.columns)
