"""Track fire weather episodes: periods of low humidity and strong wind at each station.

A late row can merge two episodes of any age, so an episode can never be finalized. The stream therefore
only appends fragments: partial aggregates of a station's qualifying rows per batch and time bucket. The
bucket width equals the maximum gap within an episode, so a fragment never spans two episodes, and
sessionization needs at most a few rows per station and day.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lit, unix_micros

from stationflow.functions.times import to_microseconds, time_bucket
from stationflow.operators.curate import has_key
from stationflow.sinks.warehouse import Warehouse
from stationflow.streaming.runner import process_available_batches

FRAGMENT_TABLE = "dry_wind_fragment"


@dataclass(frozen=True)
class DryWindTracker:
    """Tracks episodes in ``warehouse``. The thresholds must not change for the lifetime of the fragment table."""

    warehouse: Warehouse
    max_humidity: float = 20.0
    min_wind: float = 25.0
    max_pause: timedelta = timedelta(hours=3)

    def update(self, observations: DataFrame, checkpoint: str) -> None:
        """Process the observations that have arrived since the last update."""
        process_available_batches(observations, checkpoint, self._store_fragments)

    def episodes(self) -> DataFrame:
        """Return all episodes so far, including ongoing ones."""
        buckets = self._by_slot(self.warehouse.table(FRAGMENT_TABLE))
        station_window = Window.partitionBy("stationId").orderBy("episode_start")
        gap = unix_micros("episode_start") - unix_micros(
            lag("episode_end").over(station_window)
        )
        flagged = buckets.withColumn("starts", gap > to_microseconds(self.max_pause))
        sessionized = flagged.withColumn(
            "episode", count_if("starts").over(station_window)
        )
        return _aggregate_fragments(sessionized.groupBy("stationId", "episode")).drop(
            "episode"
        )

    def _store_fragments(self, batch: DataFrame, batch_id: int) -> None:
        wind = col("windSpeedInKmpH")
        humidity = col("relHumidityInPct")
        time = col("observationTime")
        qualifying = batch.filter(
            has_key() & (humidity <= self.max_humidity) & (wind >= self.min_wind)
        )
        row_fragments = qualifying.select(
            "stationId", time, time, lit(1), wind, humidity
        ).toDF(
            "stationId",
            "episode_start",
            "episode_end",
            "observations",
            "max_wind",
            "min_humidity",
        )
        fragments = self._by_slot(row_fragments).withColumn(
            "batch_id", lit(batch_id).cast("bigint")
        )
        self.warehouse.replace_partitions(fragments, FRAGMENT_TABLE, "batch_id")

    def _by_slot(self, fragments: DataFrame) -> DataFrame:
        bucket = time_bucket("episode_start", self.max_pause).alias("slot")
        return _aggregate_fragments(fragments.groupBy("stationId", bucket)).drop("slot")


def _aggregate_fragments(fragments: GroupedData) -> DataFrame:
    return fragments.agg(
        F.min("episode_start").alias("episode_start"),
        F.max("episode_end").alias("episode_end"),
        F.sum("observations").alias("observations"),
        F.max("max_wind").alias("max_wind"),
        F.min("min_humidity").alias("min_humidity"),
    )
