"""Unpivot observations to one row per measurement, keeping the unit and quality flag that the curated table drops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from stationflow.functions.links import id_from_url
from stationflow.operators.curate import OBSERVATION_KEY, parsed_cell
from stationflow.schemas import ELEVATION, QUANTITIES, TEMPERATURE, WIND

# Conversions to each quantity's standard unit, keyed by (quantity, source unit).
_UNIT_CONVERSIONS = {
    (ELEVATION, "unit:ft"): lambda feet: feet * 0.3048,
    (TEMPERATURE, "unit:degF"): lambda fahrenheit: (fahrenheit - 32) / 1.8,
    (WIND, "unit:m_s"): lambda metres_per_second: metres_per_second * 3.6,
}


def unpivot_cells(landed: DataFrame) -> DataFrame:
    """Return one row per well-formed cell: ``stationId, observationTime, quantity, unitCode, value, qualityControl``."""
    quantity_names = [quantity.name for quantity in QUANTITIES]
    parsed = landed.select(
        id_from_url("station").alias("stationId"),
        col("timestamp").alias("observationTime"),
        *(parsed_cell(quantity).alias(quantity.name) for quantity in QUANTITIES),
    )
    cell_structs = array(
        *(
            struct(lit(name).alias("quantity"), col(name).alias("cell"))
            for name in quantity_names
        )
    )
    cells = parsed.select(*OBSERVATION_KEY, inline(cell_structs))
    return cells.filter(col("cell").isNotNull()).select(
        *OBSERVATION_KEY, "quantity", "cell.*"
    )


def standardize_measurements(landed: DataFrame) -> DataFrame:
    """Return one row per reading with its ``raw_value`` and ``standard_value`` (null for unknown units)."""
    value = col("value")
    conversions = {(quantity, quantity.standard_unit): value for quantity in QUANTITIES}
    conversions |= {key: convert(value) for key, convert in _UNIT_CONVERSIONS.items()}
    standard_value = coalesce(
        *(
            when(
                (col("quantity") == quantity.name) & (col("unitCode") == unit),
                converted,
            )
            for (quantity, unit), converted in conversions.items()
        )
    )
    readings = unpivot_cells(landed).filter(value.isNotNull())
    return readings.withColumns(
        {"raw_value": value, "standard_value": standard_value}
    ).drop("value")
