"""Track stations across listings, preserving the history that is lost when each run overwrites the snapshot.

These jobs operate on sightings: ``id, seen_at, name, countyId``, one row per listed station and run.
Conflicting records for a station within a listing are resolved by taking the smallest name, then the
smallest county, with nulls last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lag, lead, struct, unix_micros, when

from stationflow.functions.columns import empty_to_null
from stationflow.functions.json_text import json_boolean
from stationflow.functions.links import id_from_url
from stationflow.functions.times import utc_date
from stationflow.operators.headers import conform_to_header, with_ingestion_timestamp
from stationflow.operators.records import read_records, union_batches
from stationflow.schemas import COUNTY, INGESTION_TIME, STATION
from stationflow.session import run_concurrently
from stationflow.sinks.warehouse import Warehouse
from stationflow.storage import cached, materialize

REGISTRY_TABLE = "station_registry"
MISSING_ID_TABLE = "station_without_id"
SIGHTING_TABLE = "station_sighting"
HISTORY_TABLE = "station_history"

_ATTRIBUTES = ("name", "countyId")


def parse_station_listings(responses: DataFrame) -> DataFrame:
    """Parse the station records of all runs into the landing schema, plus ``run_ts``."""
    records = read_records(responses).select("run_ts", "record")
    return with_ingestion_timestamp(
        conform_to_header(records, STATION.header), col("run_ts")
    )


def to_sightings(stations: DataFrame) -> DataFrame:
    """Convert landed or listed stations to sightings, treating empty strings as null."""
    return stations.select(
        empty_to_null("stationIdentifier").alias("id"),
        col(INGESTION_TIME).alias("seen_at"),
        empty_to_null("name").alias("name"),
        id_from_url(empty_to_null("county"), COUNTY.id_width).alias("countyId"),
    )


def union_landed_and_listed_stations(
    landed_df: DataFrame, responses: DataFrame
) -> DataFrame:
    """Union a landed snapshot with every run's station records by column name.

    Newer listings also include ``provider`` and ``automated``, which are null in the other rows.
    """
    common_columns = ["stationIdentifier", "name", "county", "timeZone"]
    string_columns = [*common_columns, "provider"]
    fields = from_json(
        "record",
        ", ".join(
            [*(f"{name} string" for name in string_columns), "automated variant"]
        ),
    )
    records = with_ingestion_timestamp(
        read_records(responses, as_json=True), col("run_ts")
    )
    listings = records.select(fields.alias("fields"), INGESTION_TIME).select(
        *(f"fields.{name}" for name in string_columns),
        json_boolean(col("fields.automated")).alias("automated"),
        INGESTION_TIME,
    )
    return union_batches(listings, landed_df.select(*common_columns, INGESTION_TIME))


def upsert_stations(sightings: DataFrame, warehouse: Warehouse) -> None:
    """Upsert sightings into ``station_registry``. Stations are never deleted.

    Each station has the name and county of its latest sighting, plus ``first_seen`` and ``last_seen``.
    Sightings without an id go to ``station_without_id``. The upsert is idempotent and order-independent.
    """

    def merge_stations(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        latest_attributes = _preferred_attribute_aggregates(-unix_micros("last_seen"))
        return (
            existing_df.unionByName(batch_df)
            .groupBy("id")
            .agg(
                *latest_attributes,
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
            )
        )

    with cached(sightings):
        missing_id_df = sightings.filter(col("id").isNull())
        updates_df = sightings.withColumns(
            {"first_seen": col("seen_at"), "last_seen": col("seen_at")}
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.merge(
                missing_id_df,
                MISSING_ID_TABLE,
                lambda existing_df, batch_df: existing_df.exceptAll(batch_df).union(
                    batch_df
                ),
            ),
            lambda: warehouse.merge(
                updates_df.drop("seen_at").dropna(subset="id"),
                REGISTRY_TABLE,
                merge_stations,
            ),
        )


def build_station_versions(sightings: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions of each station's name and county: ``id, valid_from, valid_to, name, countyId``."""
    # After deduplicating by timestamp, each station's window partition has at most one row per run.
    station_window = Window.partitionBy("id").orderBy("seen_at")
    attributes = struct(*_ATTRIBUTES)
    changes = (
        _deduplicate_sightings(sightings, "id", "seen_at")
        .withColumn(
            "changed", ~attributes.eqNullSafe(lag(attributes).over(station_window))
        )
        .filter("changed")
    )
    valid_to = lead("seen_at").over(station_window).alias("valid_to")
    return changes.select(
        "id", col("seen_at").alias("valid_from"), valid_to, *_ATTRIBUTES
    )


def update_station_history(sightings: DataFrame, warehouse: Warehouse) -> None:
    """Merge sightings into ``station_sighting`` and rebuild ``station_history`` from it.

    Retaining the sightings keeps the history correct when a run is applied late or more than once.
    """

    def merge_sightings(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        return _deduplicate_sightings(
            existing_df.unionByName(batch_df), "id", "seen_at", "seen_on"
        )

    warehouse.merge(
        sightings.withColumn("seen_on", utc_date("seen_at")),
        SIGHTING_TABLE,
        merge_sightings,
        "seen_on",
    )
    warehouse.overwrite(
        build_station_versions(warehouse.table(SIGHTING_TABLE)), HISTORY_TABLE
    )


def get_latest_listing(listings: DataFrame) -> DataFrame:
    """Return the stations listed by the latest non-empty run."""
    listings = materialize(listings, "listings")
    return listings.filter(col("run_ts") == listings.select(F.max("run_ts")).scalar())


def diff_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the stations added, removed or changed between the sightings in ``old_df`` and ``new_df``."""

    def pack_attributes(sightings: DataFrame, alias: str) -> DataFrame:
        return _deduplicate_sightings(sightings, "id").select(
            "id", struct(*_ATTRIBUTES).alias(alias)
        )

    before, after = col("old"), col("new")
    change_kind = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    changes = (
        pack_attributes(old_df, "old")
        .join(pack_attributes(new_df, "new"), "id", "full")
        .filter(~before.eqNullSafe(after))
    )
    return changes.select(
        "id",
        change_kind.alias("change_kind"),
        *(
            col(version)[attribute].alias(f"{version}_{attribute}")
            for attribute in _ATTRIBUTES
            for version in ("old", "new")
        ),
    )


def _deduplicate_sightings(sightings: DataFrame, *keys: str) -> DataFrame:
    return (
        sightings.dropna(subset="id")
        .groupBy(*keys)
        .agg(*_preferred_attribute_aggregates())
    )


def _preferred_attribute_aggregates(*leading_sort_keys: Column) -> list[Column]:
    """Return aggregate expressions that take both name and county from the row that sorts first."""
    nulls_last_keys = (
        sort_key for name in _ATTRIBUTES for sort_key in (col(name).isNull(), col(name))
    )
    first_row = F.min(struct(*leading_sort_keys, *nulls_last_keys))
    return [first_row[name].alias(name) for name in _ATTRIBUTES]
