"""Build small feeds for the tests. All stations, addresses and malformed payloads are synthetic."""

from __future__ import annotations

import csv
import io
import itertools
import json
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stationflow.dataset import FIELD_NAMES, TABLE_SCHEMAS
from stationflow.schemas import RESPONSE_SCHEMA

BASE_URL = "https://api.example.test/"
RUN_TS = datetime(2025, 7, 14, 0, 30, 4, 218377)
CURATED_SCHEMA = (
    "observationTime timestamp, stationId string, elevationInMeter double, tempInDegC double, "
    "windSpeedInKmpH double, relHumidityInPct double, ingestionDatetime timestamp"
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_response_ids = itertools.count(1)

at = datetime.fromisoformat


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from rows. Naive timestamps are treated as UTC."""
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[type_name])
            for name, type_name in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_responses_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, rows, RESPONSE_SCHEMA)


def make_landed_df(
    spark: SparkSession, rows: Iterable[Sequence], table: str = "landed_observations"
) -> DataFrame:
    return make_df(spark, rows, TABLE_SCHEMAS[table]).withColumnsRenamed(FIELD_NAMES)


def write_export(folder: Path, **tables: Iterable[Sequence]) -> Path:
    """Write a feed export as Parquet files. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return folder


def make_feature_collection(*records: dict, next_page: str | None = None) -> dict:
    body = {
        "features": [{"type": "Feature", "properties": record} for record in records]
    }
    return {**body, "pagination": {"next": next_page}} if next_page else body


def response(
    key: str,
    body,
    status: int | None = 200,
    run: datetime = RUN_TS,
    url: str | None = None,
    fetched_at=None,
):
    """Build a response table row, serializing ``body`` as JSON unless it is a string or None."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return (
        next(_response_ids),
        run,
        fetched_at or run,
        key,
        url or BASE_URL + key,
        status,
        f"reason {status}",
        text,
    )


def quantity(value, unit: str = "unit:degC", flag: str | None = "V") -> dict:
    return {"unitCode": unit, "value": value, "qualityControl": flag}


def station(
    station_id: str | None, county: str | None = "CAC001", name: str | None = "Mast"
) -> dict:
    return {
        "stationIdentifier": station_id,
        "name": name,
        "county": county and f"{BASE_URL}zones/county/{county}",
    }


def observation(station_id: str, observed_at: str, temperature=20.0) -> dict:
    return {
        "station": f"{BASE_URL}stations/{station_id}",
        "timestamp": observed_at,
        "temperature": quantity(temperature),
    }


def make_landed_row(
    station_id: str | None,
    observed_at: datetime | None,
    temperature=20.0,
    wind_speed=5.0,
    humidity=50.0,
    flag: str = "V",
    day: str = "20250701",
    stamp: datetime = datetime(2025, 7, 2, 0, 30),
) -> tuple:
    """Build a ``landed_observations`` row with measurements serialized using ``repr``."""
    return (
        None if station_id is None else f"{BASE_URL}stations/{station_id}",
        observed_at,
        repr({"unitCode": "unit:m", "value": 100}),
        repr(quantity(temperature, flag=flag)),
        repr(quantity(wind_speed, "unit:km_h")),
        repr(quantity(humidity, "unit:percent")),
        "Clear",
        day,
        stamp,
    )


def csv_text(rows: Iterable[Sequence], line_end: str = "\r\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(rows)
    return buffer.getvalue()
