"""Small helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, col, lit, nullif, transform


def as_column(column: Column | str) -> Column:
    """Return a Column unchanged, or resolve a column name literally, even if it contains dots."""
    return (
        col("`" + column.replace("`", "``") + "`")
        if isinstance(column, str)
        else column
    )


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, regardless of how often ``body`` references it.

    Spark does not eliminate common subexpressions across conditional branches, so a parse expression
    used in both a condition and its result would otherwise run twice.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null, matching how they are read back from CSV."""
    return nullif(as_column(text), lit(""))


def make_names_unique(names: Sequence[str]) -> list[str]:
    """Append underscores to duplicate column names, comparing case-insensitively as Spark does."""
    seen: dict[str, str] = {}
    for name in names:
        while name.lower() in seen:
            name += "_"
        seen[name.lower()] = name
    return list(seen.values())
