"""Transform landed data to the schemas of the four warehouse tables without dropping any rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct

from stationflow.functions.cells import parse_address, parse_quantity, reading
from stationflow.functions.links import id_from_url
from stationflow.functions.times import parse_instant
from stationflow.operators.headers import conform_to_header, with_ingestion_timestamp
from stationflow.schemas import (
    ADDRESS_PARTS,
    OBSERVATION,
    OFFICE,
    QUANTITIES,
    INGESTION_TIME,
    Quantity,
)

OBSERVATION_KEY = ["stationId", "observationTime"]


def curate_station(landed: DataFrame) -> DataFrame:
    """Select ``id, name, ingestionDatetime`` from landed stations."""
    return landed.select(col("stationIdentifier").alias("id"), "name", INGESTION_TIME)


def curate_county(landed: DataFrame) -> DataFrame:
    """Select ``id, name, state, forecastOfficeId, ingestionDatetime`` from landed counties."""
    office_id = id_from_url("forecastOffice", OFFICE.id_width).alias("forecastOfficeId")
    return landed.select("id", "name", "state", office_id, INGESTION_TIME)


def curate_office(landed: DataFrame) -> DataFrame:
    """Select ``id, name``, the four parsed address fields and ``ingestionDatetime`` from landed offices."""
    parsed = landed.withColumn("address", parse_address("address"))
    return parsed.select(
        "id", "name", *(f"address.{part}" for part in ADDRESS_PARTS), INGESTION_TIME
    )


def curate_observation(
    landed: DataFrame,
    quantities: Sequence[Quantity] = QUANTITIES,
    station_id_width: int | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select ``observationTime, stationId``, one reading per quantity, ``ingestionDatetime`` and the ``keep`` columns.

    Readings are passed through regardless of unit or quality flag. The full station id is used unless
    ``station_id_width`` limits it to that many trailing characters of the station URL.
    """
    return landed.select(
        col("timestamp").alias("observationTime"),
        id_from_url("station", station_id_width).alias("stationId"),
        *(
            _quantity_reading(quantity).alias(quantity.column)
            for quantity in quantities
        ),
        INGESTION_TIME,
        *keep,
    )


def parse_observation(landed: DataFrame, quantities: Sequence[Quantity]) -> DataFrame:
    """Return the observation key and a struct of unit, value and flag per quantity, named ``quantity.name``.

    The structs are emitted by a generator expression to block predicate pushdown. Spark would otherwise
    push filters on their fields below the projection and parse every cell twice.
    """
    parsed = struct(
        *(parsed_cell(quantity).alias(quantity.name) for quantity in quantities)
    )
    key_cols = [
        col("timestamp").alias("observationTime"),
        id_from_url("station").alias("stationId"),
    ]
    return (
        landed.select(*key_cols, parsed.alias("cells"))
        .select("*", inline(array("cells")))
        .drop("cells")
    )


def as_landed_observations(records: DataFrame) -> DataFrame:
    """Conform observation records to the landed schema, as if they had been written and read back."""
    conformed = conform_to_header(records, OBSERVATION.header)
    return with_ingestion_timestamp(
        conformed.withColumn("timestamp", parse_instant("timestamp")), col("run_ts")
    )


def has_key() -> Column:
    """Check that a curated observation has a non-null station id and observation time."""
    return col("stationId").isNotNull() & col("observationTime").isNotNull()


@cache
def parsed_cell(quantity: Quantity) -> Column:
    """Parse the quantity's landed column into a struct. Cached because the expression is slow to build."""
    return parse_quantity(quantity.field, quantity)


@cache
def _quantity_reading(quantity: Quantity) -> Column:
    return reading(quantity.field, quantity)
