"""Impute missing humidity from temperature, time of day and station history."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    lit,
    pmod,
    regr_slope,
    sin,
    stddev_pop,
    try_divide,
    unix_seconds,
    when,
)

from stationflow.functions.times import TimestampLike, to_instant
from stationflow.models.features import clamp, is_possible_temperature
from stationflow.models.linear import fit_linear
from stationflow.operators.joins import join_lookup
from stationflow.operators.series import aggregate_per_report
from stationflow.session import small_scan_partitions
from stationflow.storage import materialize

_MAX_DEVIATIONS = 3.0
_DEFAULT_HUMIDITY = 50.0


def impute_humidity(observations: DataFrame, train_before: TimestampLike) -> DataFrame:
    """Return a ``predicted_humidity`` for each report that has a temperature and is not in the training set.

    The model is trained on reports before ``train_before`` that have a humidity. Each prediction is
    the station's mean humidity, adjusted for its humidity-temperature relationship and the time of
    day. Stations with no history fall back to the network mean as their baseline.
    """
    temperature = col("tempInDegC")
    humidity = col("actual_humidity")
    aggregations = F.max(temperature).alias("tempInDegC"), F.max(
        "relHumidityInPct"
    ).alias("actual_humidity")
    # Keep partitions small: map-side deduplication holds every distinct report that a task reads in memory.
    with small_scan_partitions(observations.sparkSession):
        reports = materialize(
            aggregate_per_report(observations, *aggregations).filter(
                temperature.isNotNull()
            ),
            "reports",
        )

    is_training = humidity.isNotNull() & (
        col("observationTime") < to_instant(train_before)
    )
    is_valid_training = (
        is_training & humidity.between(0, 100) & is_possible_temperature(temperature)
    )
    station_stats = reports.filter(is_valid_training).groupBy("stationId")
    station_stats = station_stats.agg(
        avg(humidity).alias("usual_humidity"),
        stddev_pop(humidity).alias("humidity_spread"),
        avg(temperature).alias("usual_temperature"),
        stddev_pop(temperature).alias("temperature_spread"),
        regr_slope(humidity, temperature).alias("slope"),
    )
    station_stats = materialize(station_stats, "habits")
    network_mean = station_stats.agg(
        coalesce(avg("usual_humidity"), lit(_DEFAULT_HUMIDITY))
    ).first()[0]

    raw_anomaly = temperature - col("usual_temperature")
    temperature_stddev = col("temperature_spread")
    # Spikes do not reflect actual conditions, so treat them as zero anomaly.
    temperature_anomaly = when(
        F.abs(raw_anomaly) <= _MAX_DEVIATIONS * temperature_stddev, raw_anomaly
    )
    phase = pmod(unix_seconds("observationTime"), 86_400) * (2 * math.pi / 86_400)
    features = [
        temperature_anomaly,
        temperature_anomaly * col("slope"),
        try_divide(temperature_anomaly, temperature_stddev) * col("humidity_spread"),
        sin(phase),
        cos(phase),
    ]
    enriched = join_lookup(reports, station_stats, "stationId", "left")
    baseline = coalesce("usual_humidity", lit(network_mean))
    prediction = baseline + fit_linear(
        enriched.filter(is_valid_training), features, humidity - baseline
    )
    estimates = enriched.filter(~is_training).withColumn(
        "estimate", F.round(prediction, 4)
    )
    return estimates.select(
        *reports.columns, clamp(col("estimate"), 0.0, 100.0).alias("predicted_humidity")
    )
