"""Read an archive of CSV files in which every file may have its own header.

Cells may contain line breaks, so each file is split into rows by the task that reads it. The file's
header is attached to each row, and only rows from very large files are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode_outer,
    get,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode_outer,
    size,
    substr,
    when,
)

from stationflow.functions.columns import empty_to_null
from stationflow.functions.csv_text import csv_cells, split_csv_rows
from stationflow.storage import Location

GOOD = "good"
REPEATED_HEADER = "repeated_header"
RAGGED = "ragged"
LARGE_FILE_BYTES = 4 << 20
FILE_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.csv"}


def read_archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read each CSV file under ``folder`` as ``file_path`` (relative to it), ``file_bytes`` and ``file_text``."""
    return to_archive_files(
        spark.read.load(folder, "binaryFile", **FILE_OPTIONS), folder
    )


def to_archive_files(files: DataFrame, folder: str) -> DataFrame:
    """Convert ``binaryFile`` rows read from ``folder`` to the archive schema."""
    prefix = Location(files.sparkSession, folder).qualified() + "/"
    return files.select(
        substr("path", lit(len(prefix) + 1)).alias("file_path"),
        col("length").alias("file_bytes"),
        make_valid_utf8(col("content").cast("string")).alias("file_text"),
    )


def parse_archive_rows(
    files: DataFrame, large_file_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Parse the CSV rows after each file's header. A file with none yields a single row with a null ``kind``.

    ``file_text`` is replaced by ``header`` (the column names), ``row_number`` (the header is 0), ``row_text``,
    ``cells`` and ``kind``. A row whose first cell matches the header's is a repeated header. Any other row
    is ragged if its cell count differs from the header's, and good otherwise.
    """
    passthrough_cols = [name for name in files.columns if name != "file_text"]
    # Prefer sizes from the directory listing, so each file is opened only once despite the two branches.
    file_size = (
        col("file_bytes")
        if "file_bytes" in passthrough_cols
        else octet_length("file_text")
    )
    large_file_rows = _explode_row_texts(
        files.filter(file_size > large_file_bytes), passthrough_cols
    ).hint("rebalance")
    rows = _explode_row_texts(
        files.filter(file_size <= large_file_bytes), passthrough_cols
    ).union(large_file_rows)
    # Emit the cells from a generator so that a downstream filter on kind does not parse them again.
    parsed = rows.withColumn("cells", explode_outer(array(csv_cells(col("row_text")))))
    kind = (
        when(col("row_text").isNull(), None)
        .when(get("cells", 0) == get("header", 0), REPEATED_HEADER)
        .when(size("cells") != size("header"), RAGGED)
        .otherwise(GOOD)
    )
    row_number = (col("position") + 1).alias("row_number")
    return parsed.select(
        *passthrough_cols, "header", row_number, "row_text", "cells", kind.alias("kind")
    )


def with_named_cells(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Add a column to archive rows for each given header name. Missing or empty cells become null."""
    indices = {
        name: (array_position("header", name) - 1).cast("int") for name in column_names
    }
    return df.withColumns(
        {name: empty_to_null(get("cells", index)) for name, index in indices.items()}
    )


def _explode_row_texts(files: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    lines = files.select(
        *passthrough_cols, split_csv_rows(col("file_text")).alias("lines")
    )
    with_header = lines.select(
        *passthrough_cols,
        csv_cells(get("lines", 0)).alias("header"),
        F.slice("lines", 2, size("lines")).alias("lines"),
    )
    return with_header.select(
        *passthrough_cols,
        "header",
        posexplode_outer("lines").alias("position", "row_text"),
    )
