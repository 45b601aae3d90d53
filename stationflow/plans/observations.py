"""Load, compact and read the observation table.

Every load aligns its rows to the table's current layout, so loads and compactions can run in any
order. A table created by ``replace_days`` stays partitioned by ``file_day``, the requested date. A table
created by plain loads is partitioned by ``obs_date``, the UTC observation date, once it is compacted.
Upserts use a separate table because they maintain one row per station and observation time.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from stationflow.functions.times import TimestampLike, to_instant, utc_date
from stationflow.operators.curate import OBSERVATION_KEY, has_key
from stationflow.operators.limits import filter_by_time_range
from stationflow.operators.series import aggregate_per_report
from stationflow.schemas import (
    ELEVATION,
    FILE_DAY,
    OBS_DATE,
    OBSERVATION,
    QUANTITIES,
    INGESTION_TIME,
    WEATHER_QUANTITIES,
)
from stationflow.session import small_scan_partitions
from stationflow.sinks.warehouse import Check, Warehouse, cluster_for_write
from stationflow.storage import cached, materialize, temporary_folder

log = logging.getLogger(__name__)

OBSERVATION_TABLE = OBSERVATION.name
CURRENT_TABLE = "current_observation"
MISSING_KEY_TABLE = "observation_without_key"

REPORT_COLUMNS = [
    "observationTime",
    "stationId",
    *(quantity.column for quantity in QUANTITIES),
]
CURATED_COLUMNS = [*REPORT_COLUMNS, INGESTION_TIME]


def with_obs_date(observations: DataFrame) -> DataFrame:
    """Add ``obs_date``, the UTC observation date."""
    return observations.withColumn(OBS_DATE, utc_date("observationTime"))


def load_observations(
    curated: DataFrame, warehouse: Warehouse, mode: str = "append"
) -> None:
    """Load all rows using the given warehouse write mode, without deduplicating."""
    preserve_schema = mode != "overwrite" and warehouse.exists(OBSERVATION_TABLE)
    warehouse.load(
        _align_columns(
            curated,
            (
                warehouse.columns(OBSERVATION_TABLE)
                if preserve_schema
                else CURATED_COLUMNS
            ),
        ),
        OBSERVATION_TABLE,
        mode,
    )


def replace_days(
    curated: DataFrame, warehouse: Warehouse, check: Check | None = None
) -> None:
    """Overwrite only the ``file_day`` partitions present in ``curated``.

    If the table has no ``file_day`` column, a day's existing rows cannot be removed. Only missing reports
    are appended in that case, which keeps the load idempotent.
    """
    columns = (
        warehouse.columns(OBSERVATION_TABLE)
        if warehouse.exists(OBSERVATION_TABLE)
        else [*CURATED_COLUMNS, FILE_DAY]
    )
    if FILE_DAY in columns:
        warehouse.replace_partitions(
            _align_columns(curated, columns), OBSERVATION_TABLE, FILE_DAY, check=check
        )
        return
    log.warning(
        "The table %s does not know the days of its files, so rows withdrawn from a day stay.",
        OBSERVATION_TABLE,
    )
    with temporary_folder(warehouse.spark, "days") as temp_dir:
        batch_df = materialize(_align_columns(curated, columns), "rows", temp_dir)
        if check:
            check()
        existing_df = (
            warehouse.matching_partitions(OBSERVATION_TABLE, batch_df)
            .select(*REPORT_COLUMNS)
            .distinct()
        )
        join_condition = [
            batch_df[name].eqNullSafe(existing_df[name]) for name in REPORT_COLUMNS
        ]
        warehouse.append(
            batch_df.join(existing_df, join_condition, "anti"), OBSERVATION_TABLE
        )


def write_partitioned_by_obs_date(curated: DataFrame, warehouse: Warehouse) -> None:
    """Create or replace the table, partitioned by ``obs_date`` so that time range reads can prune partitions."""
    df = with_obs_date(curated.select(*CURATED_COLUMNS))
    warehouse.overwrite(cluster_for_write(df, OBS_DATE), OBSERVATION_TABLE, OBS_DATE)


def upsert_observations(
    curated: DataFrame, warehouse: Warehouse, batch_name: str
) -> None:
    """Upsert a batch into ``current_observation`` by station and time, so corrections replace earlier reports.

    The entire row with the latest ingestion timestamp is kept, with ties broken by the highest readings.
    The merge is idempotent and independent of how rows are batched. Only the date partitions in the batch
    are rewritten. Rows missing a station or time go to ``observation_without_key`` under ``batch_name``.
    """
    precedence = struct(
        INGESTION_TIME,
        *(quantity.column for quantity in (*WEATHER_QUANTITIES, ELEVATION)),
    )

    def merge_latest_records(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        latest_df = aggregate_per_report(
            existing_df.unionByName(batch_df), F.max(precedence).alias("winner")
        )
        return with_obs_date(
            latest_df.select(*OBSERVATION_KEY, "winner.*").select(*CURATED_COLUMNS)
        )

    with cached(curated.select(*CURATED_COLUMNS)) as df:
        missing_key_df = df.filter(~has_key()).withColumn("batch", lit(batch_name))
        warehouse.replace_partitions(missing_key_df, MISSING_KEY_TABLE, "batch")
        warehouse.merge(
            with_obs_date(df.filter(has_key())),
            CURRENT_TABLE,
            merge_latest_records,
            OBS_DATE,
        )


def compact_observations(warehouse: Warehouse) -> None:
    """Deduplicate rows, ignoring the ingestion timestamp, and rewrite the table partitioned by observation date.

    Each row keeps its earliest ingestion timestamp and a ``copies`` count that accumulates across compactions.
    A table with a ``file_day`` or ``file_path`` column keeps that layout and is deduplicated only within
    each day or file, so that each can still be replaced.
    """
    columns = warehouse.columns(OBSERVATION_TABLE)
    lineage_columns = [name for name in (FILE_DAY, "file_path") if name in columns]
    copy_count = F.sum("copies") if "copies" in columns else count("*")
    grouped_reports = warehouse.table(OBSERVATION_TABLE).groupBy(
        *REPORT_COLUMNS, *lineage_columns
    )
    deduplicated_df = with_obs_date(
        grouped_reports.agg(
            F.min(INGESTION_TIME).alias(INGESTION_TIME), copy_count.alias("copies")
        )
    )
    partition_by, *extra_columns = lineage_columns or [OBS_DATE]
    output_df = deduplicated_df.select(
        *CURATED_COLUMNS, "copies", *extra_columns, partition_by
    )
    # Keep scan partitions small: partial aggregation before the shuffle holds every distinct row that a task reads.
    with small_scan_partitions(warehouse.spark):
        warehouse.overwrite(
            cluster_for_write(output_df, partition_by), OBSERVATION_TABLE, partition_by
        )


def read_time_range(
    warehouse: Warehouse,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
    table: str = OBSERVATION_TABLE,
) -> DataFrame:
    """Read observations between optional, inclusive UTC bounds, or the whole table if neither is given."""
    df = warehouse.table(table)
    if OBS_DATE in df.columns:
        if start is not None:
            df = df.filter(col(OBS_DATE) >= utc_date(to_instant(start)))
        if end is not None:
            df = df.filter(col(OBS_DATE) <= utc_date(to_instant(end)))
    return filter_by_time_range(df, start, end).select(*CURATED_COLUMNS)


def _align_columns(curated: DataFrame, columns: list[str]) -> DataFrame:
    """Select the target columns, deriving ``obs_date``, setting ``copies`` to 1 and filling missing columns with null."""
    df = with_obs_date(curated).withColumn("copies", lit(1))
    return df.select(
        *(
            name if name in df.columns else lit(None).cast("string").alias(name)
            for name in columns
        )
    )
