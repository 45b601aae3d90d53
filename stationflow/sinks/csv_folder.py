"""Sinks for CSV landing folders: full overwrite, append and daily partition overwrite.

Every file has a header. Quotes are escaped by doubling, strings are never trimmed, nested values are serialized as JSON,
timestamps are written in UTC, and nulls and empty strings both become an empty cell. With ``compress``, the files
are ``.csv.gz``: feed text repeats its keys and units in every cell, so it compresses more than 10x.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import to_json
from pyspark.sql.types import ArrayType, MapType, StructField, StructType, TimestampType

from stationflow.functions.columns import as_column, make_names_unique
from stationflow.functions.times import format_timestamp
from stationflow.schemas import FILE_DAY, INGESTION_TIME
from stationflow.session import small_scan_partitions
from stationflow.sinks.swap import FolderSwap
from stationflow.storage import Location, configure_append

# Multiline CSV files are not splittable on read, so limit their size.
ROWS_PER_FILE = 400_000

_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": ROWS_PER_FILE,
}
# Gzip needs no native library and is widely supported. A low compression level keeps writes fast.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}


def csv_snapshot_sink(df: DataFrame, path: str, compress: bool = False) -> bool:
    """Overwrite the folder with ``df``, or return False if ``df`` is empty. Empty input or a failed write keeps existing data."""
    if not _has_data(df):
        return False
    FolderSwap(Location(df.sparkSession, path)).replace(
        lambda folder: _build_csv_writer(df, compress).csv(folder.path)
    )
    return True


def csv_append_sink(df: DataFrame, path: str, compress: bool = True) -> bool:
    """Append ``df`` to the folder as new files. If ``df`` is empty, write nothing and return False.

    The folder is append-only, so files are compressed by default. It may also contain uncompressed files.
    """
    if not _has_data(df):
        return False
    configure_append(_build_csv_writer(df, compress)).csv(path)
    return True


def csv_daily_sink(
    df: DataFrame, path: str, partition_column: str = FILE_DAY, compress: bool = False
) -> None:
    """Write ``df`` partitioned by ``partition_column``, overwriting only the partitions present in ``df``."""
    writer = _build_csv_writer(df, compress).option("partitionOverwriteMode", "dynamic")
    # Each task sorts its rows by the partition column, so keep tasks small to avoid spilling to disk.
    with small_scan_partitions(df.sparkSession):
        writer.partitionBy(partition_column).csv(path, mode="overwrite")


def _has_data(df: DataFrame) -> bool:
    return bool(df.columns) and not df.isEmpty()


def _build_csv_writer(df: DataFrame, compress: bool) -> DataFrameWriter:
    renamed_df = df.toDF(*make_names_unique(df.columns))
    csv_df = renamed_df.select(
        *(_to_csv_cell(field).alias(field.name) for field in renamed_df.schema)
    )
    if csv_df.columns != df.columns:
        csv_df = _in_case_sensitive_session(csv_df).toDF(*df.columns)
    return csv_df.write.options(**_WRITE_OPTIONS, **(_GZIP_OPTIONS if compress else {}))


def _in_case_sensitive_session(df: DataFrame) -> DataFrame:
    """Return ``df`` in a new case-sensitive session, which can write column names that differ only in case."""
    session = df.sparkSession.newSession()
    view_name = f"rows_{uuid.uuid4().hex}"
    session.conf.set("spark.sql.caseSensitive", "true")
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def _to_csv_cell(field: StructField) -> Column:
    value = as_column(field.name)
    if isinstance(field.dataType, TimestampType):
        return format_timestamp(
            value, "stamp" if field.name == INGESTION_TIME else "iso"
        )
    if isinstance(field.dataType, (StructType, ArrayType, MapType)):
        return to_json(value, {"ignoreNullFields": "false", "timeZone": "UTC"})
    return value
