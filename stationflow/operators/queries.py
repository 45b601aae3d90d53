"""Run individual ingestion and processing steps on the feed export in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    from_json,
    get,
    json_object_keys,
    posexplode,
)

from stationflow.dataset import FeedExport
from stationflow.operators import curate, headers, records
from stationflow.operators.measurements import standardize_measurements
from stationflow.schemas import ENTITIES, OBSERVATION, STATION


def response_status_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the HTTP 200 responses from all endpoints."""
    responses = FeedExport(spark, data_dir).responses_by_endpoint(*ENTITIES)
    return records.filter_accepted_responses(responses).select(
        "endpoint", "response_id", "run_ts", "request_key", "url"
    )


def feature_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per raw element of the station listings, with numeric coordinates from its geometry."""
    elements = records.explode_features(FeedExport(spark, data_dir).responses(STATION))
    feature = from_json(
        "element",
        "properties struct<stationIdentifier: string>, geometry struct<coordinates: array<double>>",
    )
    return elements.withColumn("feature", feature).select(
        "response_id",
        "pos",
        "feature.properties.stationIdentifier",
        get("feature.geometry.coordinates", 0).alias("longitude"),
        get("feature.geometry.coordinates", 1).alias("latitude"),
    )


def response_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from all stored responses as JSON strings, regardless of body structure."""
    responses = FeedExport(spark, data_dir).responses_by_endpoint(*ENTITIES)
    return records.read_records(responses, as_json=True).select(
        "endpoint",
        "response_id",
        "pos",
        "request_key",
        "unwrapped",
        array_join(json_object_keys("record"), ",").alias("field_names"),
        "record",
    )


def header_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing columns per run and endpoint: the first record's fields, then the ingestion timestamp."""
    json_records = records.read_records(
        FeedExport(spark, data_dir).responses_by_endpoint(*ENTITIES), as_json=True
    )
    columns = posexplode(headers.stamped_header("header")).alias(
        "column_pos", "column_name"
    )
    return headers.discover_headers(json_records, ["endpoint", "run_ts"]).select(
        "endpoint", "run_ts", columns
    )


def curate_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all landed observations in the warehouse schema, with untruncated station ids."""
    return curate.curate_observation(FeedExport(spark, data_dir).landed(OBSERVATION))


def measurements_in_standard_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per reading with its quality flag and its value in the warehouse column's standard unit."""
    return standardize_measurements(FeedExport(spark, data_dir).landed(OBSERVATION))
