"""Validate landed observations: keep valid rows and quarantine invalid ones with a failure reason."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from stationflow.functions.cells import cell_to_json
from stationflow.operators.curate import curate_observation
from stationflow.schemas import HUMIDITY, QUANTITIES, TEMPERATURE, WIND
from stationflow.session import run_concurrently
from stationflow.sinks.warehouse import Warehouse
from stationflow.storage import cached

CLEAN_TABLE = "clean_observation"
QUARANTINE_TABLE = "quarantined_observation"

# Maps each out-of-range verdict to its quantity and physically plausible bounds (inclusive).
PLAUSIBLE_RANGES = {
    "temperature_range": (TEMPERATURE, -90, 60),
    "wind_range": (WIND, 0, 400),
    "humidity_range": (HUMIDITY, 0, 100),
}


def with_verdicts(landed_df: DataFrame) -> DataFrame:
    """Return curated rows with a ``verdict``: ``ok`` or the first failed check. Invalid rows keep their ``raw_cells``."""
    raw_columns = ["station", *(quantity.field for quantity in QUANTITIES)]
    # Only a cell with a null reading can be malformed, so few cells are parsed a second time.
    malformed_checks = (
        when(
            col(quantity.column).isNull() & (col(quantity.field) != ""),
            cell_to_json(quantity.field).isNull(),
        )
        for quantity in QUANTITIES
    )
    verdict = (
        when(col("stationId").isNull() | (col("stationId") == ""), "no_station")
        .when(col("observationTime").isNull(), "no_time")
        .when(reduce(or_, malformed_checks), "bad_cell")
    )
    for reason, (quantity, lower_bound, upper_bound) in PLAUSIBLE_RANGES.items():
        verdict = verdict.when(
            ~col(quantity.column).between(lower_bound, upper_bound), reason
        )
    validated_df = curate_observation(landed_df, keep=raw_columns).withColumn(
        "verdict", verdict.otherwise("ok")
    )
    return validated_df.withColumn(
        "raw_cells", when(col("verdict") != "ok", struct(*raw_columns))
    ).drop(*raw_columns)


def validate_observations(landed_df: DataFrame, warehouse: Warehouse) -> dict[str, int]:
    """Overwrite ``clean_observation`` and ``quarantined_observation``, and return the row count of each.

    Raises ``RuntimeError`` if the two tables' row counts do not add up to the input row count.
    """
    with cached(with_verdicts(landed_df)) as validated_df:
        rows_read = validated_df.count()
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.overwrite(
                validated_df.filter("verdict = 'ok'").drop("raw_cells"), CLEAN_TABLE
            ),
            lambda: warehouse.overwrite(
                validated_df.filter("verdict != 'ok'"), QUARANTINE_TABLE
            ),
        )
    rows_written = {
        name: warehouse.table(name).count() for name in (CLEAN_TABLE, QUARANTINE_TABLE)
    }
    if sum(rows_written.values()) != rows_read:
        raise RuntimeError(
            f"{rows_read} rows were read, but the tables hold {rows_written}."
        )
    return rows_written
