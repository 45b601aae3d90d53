"""Estimate each station's temperature offset relative to its county.

Stations report at different hours, so simple means would be biased by time of day. Hourly values are
instead modelled as a county-hour level plus a station offset, and the two effects are estimated by
alternating least squares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count, lit

from stationflow.operators.geography import hourly_station_means
from stationflow.storage import cached, materialize, temporary_folder

_COUNTY_HOUR_KEY = ["countyId", "hour_start"]


def estimate_offsets(
    observations: DataFrame, directory: DataFrame, iterations: int = 10
) -> DataFrame:
    """Return ``countyId``, ``station_hours`` and ``temp_offset`` for each station that has a county.

    The hourly means (at most one per station and hour) are shuffled once, by station. Each iteration
    then exchanges only the county-hour levels, whose count does not grow with the number of stations.
    Levels are materialized between iterations, which truncates the lineage and lets Spark check their
    size before broadcasting them.
    """
    value = col("station_temp")
    offset = avg(value - col("level"))
    hourly = (
        hourly_station_means(observations, directory)
        .repartition("stationId")
        .sortWithinPartitions("stationId")
    )
    with cached(hourly), temporary_folder(hourly.sparkSession, "levels") as temp_dir:

        def with_levels(adjusted: DataFrame) -> DataFrame:
            levels = adjusted.groupBy(*_COUNTY_HOUR_KEY).agg(
                avg(value - col("offset")).alias("level")
            )
            return hourly.join(
                materialize(levels, "levels", temp_dir), _COUNTY_HOUR_KEY, "left"
            )

        fitted = with_levels(hourly.withColumn("offset", lit(0.0)))
        for _ in range(iterations - 1):
            fitted = with_levels(
                fitted.withColumn(
                    "offset", offset.over(Window.partitionBy("stationId"))
                )
            )
        by_station = fitted.groupBy("stationId", "countyId")
        return materialize(
            by_station.agg(
                count("*").alias("station_hours"), offset.alias("temp_offset")
            ),
            "offsets",
        )
