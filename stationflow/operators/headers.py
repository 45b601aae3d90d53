"""Infer CSV headers from record fields and append the ingestion timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_remove,
    col,
    explode,
    from_json,
    json_object_keys,
    map_from_arrays,
    min_by,
    struct,
    transform,
    when,
)

from stationflow.functions.columns import bind, make_names_unique
from stationflow.functions.json_text import json_kind
from stationflow.functions.times import TimestampLike, to_instant, truncate_to_seconds
from stationflow.operators.joins import join_lookup
from stationflow.schemas import INGESTION_TIME


def arrival_order() -> Column:
    """Return a deterministic sort key for a run's records, independent of task scheduling."""
    return struct("request_key", "response_id", "pos")


def discover_headers(
    json_records: DataFrame, keys: Sequence[str] = ("run_ts",)
) -> DataFrame:
    """Infer each group's ``header`` from the field names of its first record, in document order."""
    first_records = json_records.groupBy(*keys).agg(
        min_by("record", arrival_order()).alias("record")
    )
    return first_records.select(
        *keys, array_distinct(json_object_keys("record")).alias("header")
    )


def stamped_header(header: Column | str) -> Column:
    """Return the header with the ingestion timestamp included exactly once, as the last column."""
    return array_append(array_remove(header, INGESTION_TIME), INGESTION_TIME)


def conform_to_header(
    records: DataFrame, header: Sequence[str], keep_record: bool = False
) -> DataFrame:
    """Expand ``record`` into one column per header field, using null for missing fields.

    The ``record`` column is dropped unless ``keep_record`` is set.
    """
    passthrough_cols = [
        name for name in records.columns if keep_record or name != "record"
    ]
    aliases = make_names_unique([*passthrough_cols, *header])[len(passthrough_cols) :]
    return records.select(
        *passthrough_cols,
        *(col("record")[field].alias(name) for field, name in zip(header, aliases)),
    )


def with_ingestion_timestamp(df: DataFrame, run_ts: TimestampLike) -> DataFrame:
    """Append ``run_ts``, truncated to seconds, as the ingestion timestamp, replacing any existing one."""
    ingestion_ts = truncate_to_seconds(to_instant(run_ts))
    return (
        df.withColumn("_stamp", ingestion_ts)
        .drop(INGESTION_TIME)
        .withColumnRenamed("_stamp", INGESTION_TIME)
    )


def parse_record_fields(json_records: DataFrame) -> DataFrame:
    """Parse each JSON record into a map from field name to string value."""
    return json_records.withColumn("record", from_json("record", "map<string, string>"))


def header_cells(json_records: DataFrame, headers: DataFrame) -> DataFrame:
    """Return one row per record and column in its run's header, with the JSON type and, for strings, the value."""
    values = bind(
        from_json("record", "map<string, variant>"),
        lambda fields: map_from_arrays(
            "header", transform("header", lambda name: fields[name])
        ),
    )
    cells = join_lookup(json_records, headers, "run_ts").select(
        "response_id", "pos", explode(values).alias("column_name", "value")
    )
    text_value = when(col("kind") == "string", col("value").cast("string"))
    return (
        cells.withColumn("kind", json_kind(col("value")))
        .withColumn("text_value", text_value)
        .drop("value")
    )
