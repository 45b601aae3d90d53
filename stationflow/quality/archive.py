"""Data quality checks for archived CSV files before they are loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrays_zip,
    bit_and,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    lower,
    octet_length,
    substring,
    when,
)

from stationflow.functions.times import is_date_time
from stationflow.schemas import QUANTITIES, INGESTION_TIME
from stationflow.sources.archive import (
    GOOD,
    RAGGED,
    REPEATED_HEADER,
    parse_archive_rows,
)
from stationflow.storage import materialize

REQUIRED_COLUMNS = [
    "timestamp",
    "station",
    *(quantity.field for quantity in QUANTITIES),
    INGESTION_TIME,
]

# Candidate column types, narrowest first, each with the bit flag that marks a cell as compatible.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "timestamp": 8, "boolean": 16}
_INTEGER_PATTERN = r"\A[+-]?+[0-9]++\z"
_DECIMAL_PATTERN = (
    r"\A[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
)


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's header, missing required columns and counts of valid, repeated-header and ragged rows.

    A file is flagged as ``drifted`` unless its header is the most common one in the archive.
    """
    row_kind = col("kind")
    row_counts = (
        parse_archive_rows(files)
        .groupBy("file_path", "header")
        .agg(
            count_if(row_kind == GOOD).alias("good_rows"),
            count_if(row_kind == REPEATED_HEADER).alias("repeated_headers"),
            count_if(row_kind == RAGGED).alias("ragged_rows"),
        )
    )
    missing_columns = array_except(lit(REQUIRED_COLUMNS), coalesce("header", array()))
    audit = row_counts.withColumns(
        {
            "header": array_join("header", ","),
            "missing_columns": array_join(missing_columns, ","),
        }
    )
    audit = materialize(audit, "file-audit")
    most_common_header = (
        audit.dropna(subset="header")
        .groupBy("header")
        .count()
        .orderBy(desc("count"), "header")
        .limit(1)
    )
    return audit.withColumn(
        "drifted",
        ~coalesce(
            col("header") == most_common_header.select("header").scalar(), lit(False)
        ),
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer each column's narrowest compatible type, and count its files and non-empty cells."""
    rows = parse_archive_rows(files).withColumn(
        "cells", when(col("kind") == GOOD, col("cells")).otherwise(array())
    )
    cells = rows.select(
        "file_path", inline(arrays_zip("header", "cells")).alias("column_name", "cell")
    )
    typed_cells = cells.withColumn("fits", _compatible_type_mask(col("cell")))
    file_stats = typed_cells.groupBy("column_name", "file_path").agg(
        count("fits").alias("filled"), bit_and("fits").alias("fits")
    )
    compatible_types = (
        when(bit_and("fits").bitwiseAND(bit) != 0, name)
        for name, bit in _TYPE_BITS.items()
    )
    return file_stats.groupBy("column_name").agg(
        count("*").alias("files"),
        F.sum("filled").alias("filled_cells"),
        coalesce(*compatible_types, lit("string")).alias("inferred_type"),
    )


def _compatible_type_mask(cell: Column) -> Column:
    """Return a bitmask of the types compatible with a cell, or null if the cell is empty."""

    def build_mask(*types: str) -> int:
        return sum(_TYPE_BITS[name] for name in types)

    bigint_value = cell.try_cast("bigint")
    integer_mask = (
        when(
            bigint_value.between(-(2**31), 2**31 - 1),
            build_mask("int", "bigint", "double"),
        )
        .when(bigint_value.isNotNull(), build_mask("bigint", "double"))
        .otherwise(build_mask("double"))
    )
    numeric_or_timestamp_mask = (
        when(cell.rlike(_INTEGER_PATTERN), integer_mask)
        .when(cell.rlike(_DECIMAL_PATTERN), build_mask("double"))
        .when(is_date_time(cell), build_mask("timestamp"))
        .otherwise(0)
    )
    return (
        when(substring(cell, 1, 1).between("+", "9"), numeric_or_timestamp_mask)
        .when(
            (octet_length(cell) <= 5) & lower(cell).isin("true", "false"),
            build_mask("boolean"),
        )
        .when(cell != "", 0)
    )
