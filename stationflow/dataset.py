"""Reader for a feed export, the directory of Parquet tables used by the built-in queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stationflow.operators.curate import curate_observation
from stationflow.operators.records import union_batches
from stationflow.schemas import (
    OBSERVATION,
    RESPONSE_SCHEMA,
    INGESTION_TIME,
    Entity,
    Quantity,
)
from stationflow.storage import Location

TABLE_SCHEMAS = {
    "station_responses": RESPONSE_SCHEMA,
    "county_responses": RESPONSE_SCHEMA,
    "office_responses": RESPONSE_SCHEMA,
    "observation_responses": RESPONSE_SCHEMA,
    "earlier_station_responses": RESPONSE_SCHEMA,
    "landed_stations": (
        "station_identifier string, name string, county string, elevation string, time_zone string, "
        "ingestion_datetime timestamp"
    ),
    "landed_counties": "id string, name string, state string, forecast_office string, ingestion_datetime timestamp",
    "landed_offices": "id string, name string, address string, ingestion_datetime timestamp",
    "landed_observations": (
        "station string, obs_timestamp timestamp, elevation string, temperature string, wind_speed string, "
        "relative_humidity string, text_description string, file_day string, ingestion_datetime timestamp"
    ),
    "observation_files": "file_path string, file_text string",
}

# Maps export column names to the source field names used by landing files and operators.
FIELD_NAMES = {
    "station_identifier": "stationIdentifier",
    "time_zone": "timeZone",
    "forecast_office": "forecastOffice",
    "obs_timestamp": "timestamp",
    "wind_speed": "windSpeed",
    "relative_humidity": "relativeHumidity",
    "text_description": "textDescription",
    "ingestion_datetime": INGESTION_TIME,
}

# Split a large backlog into micro-batches so that a restart reprocesses at most one batch.
_BYTES_PER_BATCH = 256 << 30


@dataclass(frozen=True)
class FeedExport:
    """Batch or streaming reader for the tables in ``folder``, each a file or directory named ``<name>.parquet``.

    Also reads a crawl's response store, whose tables are directories named ``<name>``.
    """

    spark: SparkSession
    folder: str
    streaming: bool = False

    def table(self, name: str) -> DataFrame:
        """Read a table without renaming its columns."""
        suffix = (
            "" if Location(self.spark, f"{self.folder}/{name}").exists() else ".parquet"
        )
        reader = self.spark.readStream if self.streaming else self.spark.read
        reader = reader.schema(TABLE_SCHEMAS[name]).option(
            "recursiveFileLookup", not suffix
        )
        if self.streaming:
            # A streaming file source requires a directory or glob, and the table may be a single file.
            return reader.option("maxBytesPerTrigger", _BYTES_PER_BATCH).parquet(
                f"{self.folder}/{{{name}}}{suffix}"
            )
        return reader.parquet(f"{self.folder}/{name}{suffix}")

    def landed(self, entity: Entity) -> DataFrame:
        """Read an entity's landed rows, renaming columns to the source field names."""
        return self.table(f"landed_{entity.folder}").withColumnsRenamed(FIELD_NAMES)

    def observations(self, *quantities: Quantity) -> DataFrame:
        """Read and curate all landed observations, with untruncated station ids and readings for ``quantities``."""
        return curate_observation(self.landed(OBSERVATION), quantities)

    def responses(self, entity: Entity) -> DataFrame:
        """Read the stored responses for an entity's endpoint."""
        responses = self.table(f"{entity.name}_responses")
        return (
            self._on_all_cores(responses, "response_id")
            if entity is OBSERVATION
            else responses
        )

    def responses_by_endpoint(self, *entities: Entity) -> DataFrame:
        """Union the stored responses of several endpoints, adding an ``endpoint`` column to identify the source."""
        return union_batches(
            *(
                self.responses(entity).withColumn("endpoint", lit(entity.name))
                for entity in entities
            )
        )

    def archive(self) -> DataFrame:
        """Read the archived daily CSV files as ``file_path`` and ``file_text`` columns."""
        return self._on_all_cores(self.table("observation_files"), "file_path")

    def _on_all_cores(self, df: DataFrame, partition_key: str) -> DataFrame:
        """Repartition large text payloads before parsing, but only if the scan would use at most half the cores."""
        parallelism = self.spark.sparkContext.defaultParallelism
        if self.streaming or 2 * df.rdd.getNumPartitions() > parallelism:
            return df
        return df.repartition(parallelism, partition_key)
