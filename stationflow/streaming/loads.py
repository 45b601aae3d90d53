"""Streaming table loads with exactly-once semantics.

These jobs use neither Spark's state store nor watermarks. The target table serves as the state, so
rows are never dropped for arriving late.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lit,
    map_from_arrays,
    struct,
    to_json,
    unix_micros,
)

from stationflow.operators.curate import (
    as_landed_observations,
    curate_observation,
    has_key,
)
from stationflow.operators.records import (
    REJECT_COLUMNS,
    select_records,
    select_rejects,
    unpack_responses,
)
from stationflow.plans.archive import load_archive
from stationflow.plans.landing import LandingArea
from stationflow.plans.observations import (
    CURATED_COLUMNS,
    REPORT_COLUMNS,
    replace_days,
    with_obs_date,
)
from stationflow.schemas import FILE_DAY, OBS_DATE, OBSERVATION, INGESTION_TIME
from stationflow.sinks.load_log import log_rows_read
from stationflow.sinks.warehouse import Warehouse, cluster_for_write
from stationflow.sources.archive import to_archive_files
from stationflow.sources.csv_folder import CSV_FILE_GLOB, extract_file_day
from stationflow.streaming.files import process_changed_files
from stationflow.streaming.runner import with_batch_cache, process_available_batches

RECORD_TABLE = "observation_record"
REJECT_TABLE = "observation_reject"
DISTINCT_TABLE = "distinct_observation"


def load_new_days(
    landing: LandingArea,
    warehouse: Warehouse,
    checkpoint: str,
    station_id_width: int | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Incrementally load daily files that have landed since the last run into the ``observation`` table.

    The names of new or modified files, in daily directories or a flat layout, determine which days to load.
    Each day is read with the declared schema and overwritten by its rows with the latest ingestion time,
    unless the table already has a later one. The load is therefore idempotent and independent of how a
    landing's files are split across batches. A day with no rows is left unchanged.
    """

    def load_batch(files: DataFrame) -> None:
        days = [
            day
            for (day,) in files.select(extract_file_day(col("path")))
            .distinct()
            .collect()
        ]
        if (landed := landing.scan(OBSERVATION, days)) is not None:
            curated = curate_observation(
                landed, station_id_width=station_id_width, keep=[FILE_DAY]
            )
            log_rows_read(
                warehouse,
                {OBSERVATION.name: _load_latest_landings(curated, warehouse, days)},
            )

    folder = landing.path(OBSERVATION)
    process_changed_files(
        landing.spark,
        folder,
        checkpoint,
        load_batch,
        files_per_batch=files_per_batch,
        names=CSV_FILE_GLOB,
    )


def load_daily_files(
    folder: str,
    warehouse: Warehouse,
    checkpoint: str,
    table: str = OBSERVATION.name,
    station_id_width: int | None = None,
    files_per_batch: int | None = 100_000,
) -> None:
    """Incrementally load ``table`` from the flat daily files that any number of sites deliver under ``folder``.

    Each file has its own header and replaces only its own previously loaded rows, even if it is now empty.
    Rows retain their ``file_path``, and ragged rows go to ``<table>_ragged_row``.
    """

    def load_batch(files: DataFrame) -> None:
        load_archive(
            to_archive_files(files, folder),
            warehouse,
            table,
            f"{table}_ragged_row",
            station_id_width,
        )

    process_changed_files(
        warehouse.spark,
        folder,
        checkpoint,
        load_batch,
        with_content=True,
        files_per_batch=files_per_batch,
    )


def ingest_responses(
    responses: DataFrame, warehouse: Warehouse, checkpoint: str
) -> None:
    """Append curated records from incoming observation responses to ``observation_record``.

    Failed responses, malformed bodies and invalid elements go to ``observation_reject``. Bodies are
    parsed once for both tables. Each batch writes its own partition, which is overwritten on retry.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        records = select_records(batch).select("response_id", "pos", *CURATED_COLUMNS)
        for table, df in (
            (RECORD_TABLE, records),
            (REJECT_TABLE, select_rejects(batch)),
        ):
            warehouse.replace_partitions(
                df.withColumn("batch_id", lit(batch_id).cast("bigint")),
                table,
                "batch_id",
            )

    curated = curate_observation(
        as_landed_observations(unpack_responses(responses)), keep=REJECT_COLUMNS
    )
    process_available_batches(curated, checkpoint, with_batch_cache(write_batch))


def append_distinct_reports(
    observations: DataFrame, warehouse: Warehouse, checkpoint: str
) -> None:
    """Append new reports to ``distinct_observation``, deduplicated by station, time and readings.

    Duplicates can arrive days apart, so Spark's state store would have to retain every report
    indefinitely. Instead, each batch is anti-joined against the matching date partitions of the table.
    """

    def append_new(batch: DataFrame, _: int) -> None:
        reports = batch.distinct()
        if warehouse.exists(DISTINCT_TABLE):
            stored = warehouse.matching_partitions(DISTINCT_TABLE, batch)
            reports = reports.join(
                stored,
                [reports[name].eqNullSafe(stored[name]) for name in batch.columns],
                "anti",
            )
        warehouse.append(cluster_for_write(reports, OBS_DATE), DISTINCT_TABLE, OBS_DATE)

    process_available_batches(
        with_obs_date(observations.filter(has_key()).select(*REPORT_COLUMNS)),
        checkpoint,
        with_batch_cache(append_new),
    )


class _StaleRowsError(Exception):
    """Raised when a load contains rows older than the latest ingestion time for their day."""


def _load_latest_landings(
    curated: DataFrame, warehouse: Warehouse, days: list[str | None]
) -> int:
    """Overwrite each day with its rows at the latest known ingestion time, and return the number of rows read.

    Stale rows are rare, so ingestion times are collected as observed metrics during the staging write. Only
    if stale rows are found is that write discarded and the files read a second time.
    """
    latest_by_day = _get_latest_ingestion_times(warehouse, days)
    metrics = Observation()

    def check_no_stale_rows() -> None:
        landings = [
            (entry["day"], entry["stamp"])
            for entry in json.loads(metrics.get["landings"])
        ]
        for day, ingestion_time in landings:
            latest_by_day[day] = max(
                ingestion_time, latest_by_day.get(day, ingestion_time)
            )
        if any(ingestion_time < latest_by_day[day] for day, ingestion_time in landings):
            raise _StaleRowsError

    landings_json = to_json(
        collect_set(struct(_file_day_key().alias("day"), _stamp().alias("stamp")))
    ).alias("landings")
    try:
        replace_days(
            curated.observe(metrics, landings_json, count("*").alias("rows")),
            warehouse,
            check_no_stale_rows,
        )
    except _StaleRowsError:
        latest_times = map_from_arrays(
            lit(list(latest_by_day)), lit(list(latest_by_day.values()))
        )
        replace_days(
            curated.filter(_stamp() == latest_times[_file_day_key()]), warehouse
        )
    return metrics.get["rows"]


def _get_latest_ingestion_times(
    warehouse: Warehouse, days: list[str | None]
) -> dict[str, int]:
    """Return the latest ingestion time in the table for each of ``days``."""
    if not warehouse.exists(OBSERVATION.name) or FILE_DAY not in warehouse.columns(
        OBSERVATION.name
    ):
        return {}
    stored = warehouse.table(OBSERVATION.name).filter(
        _file_day_key().isin([day or "" for day in days])
    )
    return dict(stored.groupBy(_file_day_key()).agg(F.max(_stamp())).collect())


def _file_day_key() -> Column:
    """Return the file day as a grouping key. Files with no date in their name share one key."""
    return coalesce(FILE_DAY, lit(""))


def _stamp() -> Column:
    """Return the ingestion time in microseconds, treating null as the oldest."""
    return coalesce(unix_micros(INGESTION_TIME), lit(-(2**62)))
