"""Backfill late-arriving reports that missed their day's run and were dropped by the daily window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from stationflow.functions.times import utc_date
from stationflow.operators.curate import (
    OBSERVATION_KEY,
    as_landed_observations,
    curate_observation,
    has_key,
)
from stationflow.operators.limits import filter_by_time_range
from stationflow.operators.records import read_records
from stationflow.plans.observations import with_obs_date
from stationflow.schemas import OBS_DATE, QUANTITIES, INGESTION_TIME
from stationflow.sinks.warehouse import Warehouse, cluster_for_write
from stationflow.storage import materialize, temporary_folder

LATE_OBSERVATION_TABLE = "late_observation"


def backfill_late_observations(
    responses: DataFrame, observations: DataFrame, warehouse: Warehouse
) -> None:
    """Append late reports to ``late_observation`` unless they also arrived on time or exist in ``observations``.

    Late duplicates are resolved by keeping the most recently fetched copy. ``days_late`` is the delay
    relative to the report's expected run. The backfill is idempotent and never updates existing rows.
    """
    days_late = datediff(utc_date("run_ts"), utc_date("timestamp")) - 1
    landed = as_landed_observations(read_records(responses)).withColumn(
        "days_late", days_late
    )
    is_late = col("days_late") > 0
    # Only the keys of on-time reports are needed, so skip parsing their cells.
    landed = landed.withColumns(
        {quantity.field: when(is_late, col(quantity.field)) for quantity in QUANTITIES}
    )
    reports = curate_observation(
        landed, keep=["days_late", "run_ts", "response_id", "pos"]
    )
    value_cols = [
        *(quantity.column for quantity in QUANTITIES),
        "days_late",
        INGESTION_TIME,
    ]

    with temporary_folder(warehouse.spark, "backfill") as temp_dir:
        reports = materialize(reports, "reports", temp_dir).filter(has_key())
        latest_report = max_by(
            struct(*value_cols), struct("run_ts", "response_id", "pos")
        ).alias("last")
        late_reports = (
            reports.filter(is_late)
            .groupBy(*OBSERVATION_KEY)
            .agg(latest_report)
            .select(*OBSERVATION_KEY, "last.*")
        )
        late_reports = materialize(with_obs_date(late_reports), "late", temp_dir)

        # Collect the earliest late timestamp as a literal so predicate pushdown can skip older history.
        earliest_ts = timestamp_micros(
            lit(late_reports.agg(F.min(unix_micros("observationTime"))).first()[0])
        )
        recent = filter_by_time_range(observations, start=earliest_ts)
        known_keys = (
            reports.filter("days_late = 0")
            .select(*OBSERVATION_KEY)
            .union(recent.select(*OBSERVATION_KEY))
        )
        if warehouse.exists(LATE_OBSERVATION_TABLE):
            known_keys = known_keys.union(
                warehouse.matching_partitions(
                    LATE_OBSERVATION_TABLE, late_reports
                ).select(*OBSERVATION_KEY)
            )
        # There are usually few late reports, so Spark can apply the semi-join first and avoid shuffling every known key.
        duplicate_keys = known_keys.distinct().join(
            late_reports, OBSERVATION_KEY, "left_semi"
        )
        new_reports = late_reports.join(duplicate_keys, OBSERVATION_KEY, "left_anti")
        warehouse.append(
            cluster_for_write(new_reports, OBS_DATE), LATE_OBSERVATION_TABLE, OBS_DATE
        )
