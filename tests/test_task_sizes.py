"""Tests that operations that buffer a task's rows in memory read small input partitions."""

from __future__ import annotations

import uuid

import pyarrow.parquet as pq
import pytest

from stationflow.models.humidity import impute_humidity
from stationflow.plans.observations import (
    OBSERVATION_TABLE,
    compact_observations,
    load_observations,
)
from stationflow.session import cap_setting
from stationflow.sinks.csv_folder import csv_daily_sink
from stationflow.sinks.warehouse import Warehouse

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def session(spark, monkeypatch):
    """Return a session that reads a small table in one task by default, with capped scans set to 8 KiB per partition."""
    monkeypatch.setattr("stationflow.session.SCAN_BYTES", 8 << 10)
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    return session


def reports(session):
    """Return 8,000 distinct observations for a single day, in eight partitions."""
    return session.range(8_000, numPartitions=8).selectExpr(
        "timestamp_seconds(id) observationTime",
        "concat('S', id % 5) stationId",
        "1D elevationInMeter",
        "rand(1) * 30 tempInDegC",
        "2D windSpeedInKmpH",
        "rand(2) * 100 relHumidityInPct",
        "timestamp_seconds(0) ingestionDatetime",
    )


def get_max_tasks_per_stage(session, action) -> int:
    """Run an action and return the highest task count among its stages."""
    sc = session.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = (
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    return max(
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    )


@pytest.mark.parametrize(
    ("before", "within"),
    [("1g", "2048"), ("3KB", "2048"), ("2049b", "2048"), ("1k", "1k")],
)
def test_cap_setting_only_lowers_value_and_restores_it_on_exit(session, before, within):
    session.conf.set(MAX_PARTITION_BYTES_KEY, before)
    with cap_setting(session, MAX_PARTITION_BYTES_KEY, 2048):
        assert session.conf.get(MAX_PARTITION_BYTES_KEY) == within
    assert session.conf.get(MAX_PARTITION_BYTES_KEY) == before


def test_csv_daily_sink_sorts_in_small_partitions(session, tmp_path):
    reports(session).selectExpr("*", "'19700101' file_day").write.parquet(
        str(tmp_path / "rows")
    )
    csv_daily_sink(session.read.parquet(str(tmp_path / "rows")), str(tmp_path / "days"))
    rows_per_task = [
        len(file.read_text().splitlines()) - 1 for file in tmp_path.glob("days/*/*.csv")
    ]
    assert rows_per_task == [1_000] * 8


def test_compaction_reads_small_partitions_and_writes_one_file_per_day(
    session, tmp_path
):
    warehouse = Warehouse(session, str(tmp_path))
    load_observations(reports(session), warehouse)
    assert (
        get_max_tasks_per_stage(session, lambda: compact_observations(warehouse)) >= 8
    )
    assert (
        warehouse.table(OBSERVATION_TABLE).count() == 8_000
        and len(warehouse.table(OBSERVATION_TABLE).inputFiles()) == 1
    )


def test_large_parquet_file_is_splittable_by_row_group(spark, tmp_path):
    df = spark.range(400_000, numPartitions=1).selectExpr(
        *(f"xxhash64(id, {seed}) x{seed}" for seed in range(4))
    )
    Warehouse(spark, str(tmp_path)).overwrite(df, "noise")
    (file,) = tmp_path.glob("noise/*.parquet")
    assert pq.ParquetFile(file).num_row_groups > 1


def test_impute_humidity_deduplicates_in_small_partitions(session, tmp_path):
    reports(session).write.parquet(str(tmp_path / "rows"))
    observations = session.read.parquet(str(tmp_path / "rows"))
    imputed_dfs = []
    assert (
        get_max_tasks_per_stage(
            session,
            lambda: imputed_dfs.append(
                impute_humidity(observations, "1970-01-01T01:00:00Z")
            ),
        )
        >= 8
    )
    assert (
        imputed_dfs[0].filter("predicted_humidity between 0 and 100").count()
        == 8_000 - 3_600
    )
