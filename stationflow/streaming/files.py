"""Detect new and modified CSV files in a directory."""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    coalesce,
    col,
    collect_set,
    lit,
    regexp_replace,
    replace,
    struct,
    timestamp_micros,
    unix_micros,
    url_decode,
    when,
)

from stationflow.operators.records import union_batches
from stationflow.session import cap_setting
from stationflow.sources.archive import FILE_OPTIONS
from stationflow.storage import Location, configure_append, cached
from stationflow.streaming.runner import process_available_batches

_VERSION_COLUMNS = ["path", "modificationTime", "length"]
_VERSION_SCHEMA = "path string, modificationTime timestamp, length long"
_VERSIONS_PER_FILE = 100_000

# By default, Spark runs one task per listed directory and one per 32 files read, however small they
# are, and each task sends several kilobytes back to the driver.
_LISTING_TASKS = 64
_OPEN_COST_BYTES = 128 << 10


def process_changed_files(
    spark: SparkSession,
    folder: str,
    checkpoint: str,
    handler: Callable[[DataFrame], None],
    with_content: bool = False,
    files_per_batch: int | None = None,
    names: str = FILE_OPTIONS["pathGlobFilter"],
) -> None:
    """Pass files added or modified since the last run to ``handler``, which must be idempotent.

    Batches contain ``path, modificationTime, length`` and optionally ``content``. Spark's file stream source
    emits each path only once and lists every file several times per run. Instead, this lists the directory
    once, appends unseen file versions to a journal in the checkpoint directory, and streams from that
    journal. A missing directory is treated as empty.
    """
    if not Location(spark, folder).exists():
        return
    journal = Location(spark, f"{checkpoint}/arrivals")
    journal.make_folder()
    options = {**FILE_OPTIONS, "pathGlobFilter": names, "ignoreMissingFiles": True}
    reader = spark.readStream.schema(_VERSION_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", 1)

    with (
        cap_setting(
            spark,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            _LISTING_TASKS,
        ),
        cap_setting(spark, "spark.sql.files.openCostInBytes", _OPEN_COST_BYTES),
    ):
        current_files = spark.read.load(folder, "binaryFile", **options)

        def handle_batch(versions: DataFrame, _: int) -> None:
            with cached(
                _with_content(versions, current_files) if with_content else versions
            ) as files:
                handler(files)

        _journal_new_versions(
            current_files, journal, files_per_batch or _VERSIONS_PER_FILE
        )
        process_available_batches(
            reader.parquet(journal.path), checkpoint, handle_batch
        )


def _journal_new_versions(
    current_files: DataFrame, journal: Location, rows_per_file: int
) -> None:
    """Append unseen file versions to the journal, range-partitioned by path."""
    spark = journal.spark
    versions = current_files.select(*_VERSION_COLUMNS)
    if journal.visible_names():
        versions = _find_unprocessed_versions(
            current_files, spark.read.schema(_VERSION_SCHEMA).parquet(journal.path)
        )
    with cached(versions):
        if count := versions.count():
            ordered = versions.repartitionByRange(
                math.ceil(count / rows_per_file), "path"
            ).sortWithinPartitions("path")
            configure_append(ordered.write).option(
                "maxRecordsPerFile", rows_per_file
            ).parquet(journal.path)


def _with_content(versions: DataFrame, current_files: DataFrame) -> DataFrame:
    """Read the current content of a batch's files. Emptied files have null content; deleted files are omitted."""
    non_empty = versions.filter(col("length") > 0)
    min_path, max_path, min_mtime = non_empty.agg(
        F.min("path"), F.max("path"), F.min(unix_micros("modificationTime"))
    ).first()
    # These filters avoid opening older files and files from other batches.
    recent = current_files.filter(
        col("modificationTime") >= timestamp_micros(lit(min_mtime).cast("long"))
    )
    in_range = recent.filter(
        _uri_to_path("_metadata.file_path").between(min_path, max_path)
    )
    # A semi-join ensures that only the paths can be broadcast, never the file contents.
    contents = in_range.select(*_VERSION_COLUMNS, "content").join(
        non_empty.select("path"), "path", "left_semi"
    )
    return contents.unionByName(
        versions.filter(col("length") == 0), allowMissingColumns=True
    )


def _uri_to_path(uri: str) -> Column:
    """Convert a listed file's URI to the format of the ``path`` column."""
    return regexp_replace(url_decode(replace(uri, lit("+"), lit("%2B"))), ":///", ":/")


def _find_unprocessed_versions(
    current_files: DataFrame, processed: DataFrame
) -> DataFrame:
    """Return the current file versions that have not been processed.

    Spark lists zero-byte files but returns no rows for them. An emptied file gets its last known mtime and length 0.
    """
    listed = current_files.sparkSession.createDataFrame(
        pa.table({"uri": pa.array(current_files.inputFiles(), pa.string())})
    )
    version = struct("modificationTime", "length")
    file_states = union_batches(
        listed.select(_uri_to_path("uri").alias("path"), lit(True).alias("listed")),
        current_files.select("path", version.alias("current")),
        processed.select("path", version.alias("handled")),
    )
    files = file_states.groupBy("path").agg(
        F.max("listed").alias("listed"),
        F.max("current").alias("current"),
        collect_set("handled").alias("handled"),
    )
    empty_version = array_max("handled").withField("length", lit(0).cast("long"))
    files = files.withColumn(
        "current", coalesce("current", when(col("listed"), empty_version))
    )
    return files.filter(~array_contains("handled", col("current"))).select(
        "path", "current.*"
    )
