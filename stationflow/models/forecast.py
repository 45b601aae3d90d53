"""Forecast each station's next-day high temperature."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, date_add, lit, percentile, unix_date, when

from stationflow.functions.times import utc_date
from stationflow.models.features import clamp
from stationflow.models.linear import fit_linear
from stationflow.operators.curate import has_key
from stationflow.storage import materialize

_USUAL_DAYS, _RECENT_DAYS = 14, 3
# An anomaly of more than this many degrees is more likely a sensor fault than real weather.
_MAX_ANOMALY = 8.0


def forecast_highs(observations: DataFrame, forecast_start: date) -> DataFrame:
    """Return a ``predicted_high`` for each day from ``forecast_start`` onward whose previous day has a high.

    The forecast is a baseline (the station's two-week rolling median high) plus a predicted anomaly.
    The anomaly is regressed on recent anomalies, using the days before ``forecast_start`` for training.
    No forecast uses data observed on or after its own date.
    """
    station_days = observations.filter(has_key()).groupBy(
        "stationId", utc_date("observationTime").alias("day")
    )
    daily_stats = station_days.agg(
        F.max("tempInDegC").alias("high"), avg("tempInDegC").alias("mean")
    ).dropna()
    station_window = Window.partitionBy("stationId").orderBy(unix_date("day"))

    def rolling_median(window_size: int, column: str) -> Column:
        return percentile(column, 0.5).over(
            station_window.rowsBetween(1 - window_size, 0)
        )

    history = daily_stats.select(
        "stationId",
        date_add("day", 1).alias("forecast_date"),
        col("high").alias("previous_high"),
        F.max("high").over(station_window.rangeBetween(1, 1)).alias("actual_high"),
        rolling_median(_USUAL_DAYS, "high").alias("usual_high"),
        rolling_median(_RECENT_DAYS, "high").alias("recent_high"),
        (col("mean") - rolling_median(_USUAL_DAYS, "mean")).alias("mean_departure"),
    )
    history = materialize(history, "daily-highs")

    def clamp_anomaly(anomaly: Column) -> Column:
        return clamp(anomaly, -_MAX_ANOMALY, _MAX_ANOMALY)

    baseline = col("usual_high")
    is_forecast = col("forecast_date") >= lit(forecast_start)
    latest_anomaly = col("previous_high") - baseline
    features = [
        when(F.abs(latest_anomaly) < _MAX_ANOMALY, latest_anomaly),
        clamp_anomaly(col("recent_high") - baseline),
        clamp_anomaly(col("mean_departure")),
    ]
    predicted_anomaly = fit_linear(
        history.filter(~is_forecast),
        features,
        clamp_anomaly(col("actual_high") - baseline),
    )
    prediction = F.round(baseline + predicted_anomaly, 4).alias("predicted_high")
    return history.filter(is_forecast).select(
        "stationId", "forecast_date", "previous_high", "actual_high", prediction
    )
