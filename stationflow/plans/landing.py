"""The landing area: CSV folders written by ingestion and read by processing."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stationflow.schemas import FILE_DAY, OBSERVATION, Entity
from stationflow.sinks.csv_folder import csv_daily_sink, csv_snapshot_sink
from stationflow.sinks.warehouse import Warehouse
from stationflow.sources.csv_folder import csv_dir_scan
from stationflow.storage import create_work_folder


@dataclass(frozen=True)
class LandingArea:
    """Stores one snapshot per dimension, daily observation partitions and rejects under ``root``.

    With ``compress``, ``write`` produces ``.csv.gz`` files. Reads support both plain and compressed files.
    """

    spark: SparkSession
    root: str
    compress: bool = False

    @classmethod
    def disposable(cls, spark: SparkSession) -> LandingArea:
        """Create an empty, compressed landing area on shared storage that lasts until the application ends."""
        return cls(spark, create_work_folder(spark, "landing"), compress=True)

    @property
    def rejects(self) -> Warehouse:
        """The warehouse of rejected responses and records, with one table per entity."""
        return Warehouse(self.spark, f"{self.root}/rejects")

    def path(self, entity: Entity, day: str | None = None) -> str:
        """Return the path of an entity's folder, or of its partition for ``day``."""
        return f"{self.root}/{entity.folder}" + (f"/{FILE_DAY}={day}" if day else "")

    def write(self, entity: Entity, df: DataFrame) -> None:
        """Overwrite a snapshot, or the observation ``file_day`` partitions in ``df``. Empty input is a no-op."""
        columns = entity.landing_schema.names
        if entity is OBSERVATION:
            csv_daily_sink(
                df.select(*columns, FILE_DAY), self.path(entity), compress=self.compress
            )
        else:
            csv_snapshot_sink(df.select(*columns), self.path(entity), self.compress)

    def scan(
        self, entity: Entity, days: Collection[str | None] | None = None
    ) -> DataFrame | None:
        """Read an entity with its declared schema, optionally limited to ``days``; return ``None`` if nothing has landed."""
        return csv_dir_scan(
            self.spark,
            self.path(entity),
            entity.landing_schema,
            entity is OBSERVATION,
            days,
        )

    def read(self, entity: Entity) -> DataFrame:
        """Like ``scan``, but return an empty DataFrame if nothing has landed."""
        landed_df = self.scan(entity)
        if landed_df is not None:
            return landed_df
        empty_df = self.spark.createDataFrame([], entity.landing_schema)
        return (
            empty_df.withColumn(FILE_DAY, lit(None).cast("string"))
            if entity is OBSERVATION
            else empty_df
        )
