"""Outlier handling that keeps faulty readings from dominating a model fit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp ``value`` to ``[lower, upper]``, preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def is_possible_temperature(value: Column) -> Column:
    """Check whether ``value`` is a plausible air temperature in Celsius or Fahrenheit; the models ignore units."""
    return value.between(-130, 140)
