"""Read a directory of CSV files whose headers may differ, matching columns by name."""

from __future__ import annotations

import csv
import logging
import re
from collections import defaultdict
from collections.abc import Collection, Sequence
from contextlib import closing
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, substring_index, when
from pyspark.sql.types import StringType, StructField, StructType

from stationflow.functions.columns import as_column, make_names_unique, empty_to_null
from stationflow.operators.records import union_batches
from stationflow.schemas import FILE_DAY
from stationflow.session import run_concurrently
from stationflow.storage import Location

log = logging.getLogger(__name__)

Header = tuple[str, ...]

CSV_FILE_GLOB = "*.{csv,csv.gz}"

_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "timeZone": "UTC",
    "recursiveFileLookup": True,
}
_DAY_PATTERN = rf"[0-9]{{8}}(?=_observations\.csv(?:\.gz)?$)|(?<=/{FILE_DAY}=)[^/]+"
# Spark part file names contain a write id, and all files from the same write share a header.
_WRITE_ID = re.compile(r"/part-\d+-([0-9a-f-]{36})[^/]*$")


def csv_dir_scan(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    with_day: bool = False,
    days: Collection[str | None] | None = None,
) -> DataFrame | None:
    """Read a CSV directory into one DataFrame, or return ``None`` if it is missing or no file has a header.

    With a ``schema``, its columns are selected from each file by name: extra columns are ignored and
    missing ones are null. Without one, types are inferred in an extra pass, which also turns an id
    such as ``00123`` into a number. ``with_day`` adds ``file_day``, taken from subdirectories named
    ``file_day=yyyyMMdd`` or from files named ``yyyyMMdd_observations.csv``. With ``days``, other days
    are pruned before Spark lists their files.
    """

    def read_group(header: Header, paths: list[str]) -> DataFrame:
        day_cols = (
            [extract_file_day(col("_metadata.file_path")).alias(FILE_DAY)]
            if with_day
            else []
        )
        if schema is None:
            return (
                spark.read.options(**_READ_OPTIONS)
                .csv(paths, inferSchema=True)
                .select("*", *day_cols)
            )
        if missing_cols := [name for name in schema.names if name not in header]:
            log.warning(
                "Files in %s lack the columns %s, which are read as null.",
                path,
                missing_cols,
            )
        df = read_csv_with_header(spark, header, paths, schema)
        column_mapping = dict(zip(header, df.columns))
        columns = (
            (
                lit(None).cast(field.dataType)
                if field.name in missing_cols
                else as_column(column_mapping[field.name])
            )
            for field in schema
        )
        return df.select(
            *(column.alias(name) for column, name in zip(columns, schema.names)),
            *day_cols,
        )

    groups = group_files_by_header(spark, path, days)
    return (
        union_batches(*(read_group(header, paths) for header, paths in groups.items()))
        if groups
        else None
    )


def group_files_by_header(
    spark: SparkSession, path: str, days: Collection[str | None] | None = None
) -> dict[Header, list[str]]:
    """Map each distinct header in a directory to the paths to read. Files without a header are skipped.

    Only header lines are read, and only one header per Spark write.
    """
    names = [
        name
        for name in Location(spark, path).visible_names()
        if days is None or _parse_file_day(name) in days
    ]
    if not names:
        return {}
    roots = (
        [_escape_glob(path)]
        if days is None
        else [_escape_glob(f"{path}/{name}") for name in names]
    )
    files_by_write = defaultdict(list)
    for file in sorted(
        map(
            unquote,
            spark.read.load(roots, "binaryFile", recursiveFileLookup=True).inputFiles(),
        )
    ):
        files_by_write[match[1] if (match := _WRITE_ID.search(file)) else file].append(
            file
        )

    paths_by_header = defaultdict(list)
    headers = run_concurrently(
        spark,
        *(
            partial(_read_first_header, spark, files)
            for files in files_by_write.values()
        ),
    )
    for header, files in zip(headers, files_by_write.values()):
        if header:
            paths_by_header[header] += map(_escape_glob, files)
    return (
        dict.fromkeys(paths_by_header, roots)
        if len(paths_by_header) == 1
        else dict(paths_by_header)
    )


def read_csv_with_header(
    spark: SparkSession,
    header: Header,
    paths: list[str],
    schema: StructType = StructType(),
) -> DataFrame:
    """Read files that share ``header``, preserving column order. Columns not in ``schema`` are read as strings."""
    fields = [
        StructField(
            unique_name, schema[name].dataType if name in schema.names else StringType()
        )
        for name, unique_name in zip(
            header, make_names_unique(["", "_metadata", *header])[2:]
        )
    ]
    return spark.read.options(**_READ_OPTIONS).schema(StructType(fields)).csv(paths)


def extract_file_day(path: Column) -> Column:
    """Extract the day from a daily file's name or its partition directory; null if there is none."""
    # This runs for every row, so apply the regex only to the short part of the path that can contain the day.
    partition_day = substring_index(substring_index(path, f"/{FILE_DAY}=", -1), "/", 1)
    filename_day = regexp_extract(substring_index(path, "/", -1), _DAY_PATTERN, 0)
    return empty_to_null(
        when(path.contains(f"/{FILE_DAY}="), partition_day).otherwise(filename_day)
    )


def _parse_file_day(name: str) -> str | None:
    return match[0] if (match := re.search(_DAY_PATTERN, f"/{name}")) else None


def _read_first_header(spark: SparkSession, files: Sequence[str]) -> Header | None:
    for file in files:
        with closing(Location(spark, file).lines()) as lines:
            if header := next(
                filter(None, csv.reader(line.removeprefix("\ufeff") for line in lines)),
                None,
            ):
                return tuple(header)
    return None


def _escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
