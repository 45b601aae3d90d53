"""Convert nested cells from Python literals to standard JSON."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    from_json,
    map_values,
)

from stationflow.functions.cells import cell_to_json


def literal_cells_to_json(landed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert the nested cells in ``columns`` to strict JSON, leaving malformed cells unchanged."""
    return landed.withColumns(
        {name: coalesce(cell_to_json(name), col(name)) for name in columns}
    )


def count_distinct_cells(landed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count occurrences of each distinct nested cell in ``columns``, including its JSON if well-formed."""
    cells = landed.unpivot([], list(columns), "source_column", "cell").dropna()
    cell_counts = cells.groupBy("source_column", "cell").agg(
        count("*").alias("occurrences")
    )
    converted = cell_counts.withColumn("json_text", cell_to_json("cell"))
    parsed = converted.withColumn(
        "values", map_values(from_json("json_text", "map<string, string>"))
    )
    return parsed.select(
        *cell_counts.columns,
        col("json_text").isNotNull().alias("well_formed"),
        "json_text",
        array_size("values").alias("entries"),
        (array_size("values") - array_size(array_compact("values"))).alias(
            "null_entries"
        ),
    )
