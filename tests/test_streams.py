"""Tests that streaming results match batch results regardless of micro-batch boundaries, crashes and restarts."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count, spark_partition_id

from stationflow.dataset import FeedExport
from stationflow.operators.geography import station_directory
from stationflow.operators.joins import join_stream
from stationflow.operators.records import union_batches
from stationflow.schemas import OBSERVATION, QUANTITIES, STATION
from stationflow.specs import load_query_sql
from stationflow.streaming import loads, monitors, queries
from stationflow.streaming.episodes import DryWindTracker
from stationflow.streaming.files import process_changed_files
from stationflow.streaming.runner import upsert_streaming_aggregates
from tests.comparing import assert_matches_sql, collect_sorted_rows, run_sql
from tests.feeds import at, make_landed_df, make_landed_row

RESPONSE_STREAMS = {
    queries.stream_response_ingest: (loads.ingest_responses, loads.RECORD_TABLE),
    queries.stream_fetch_failure_rate: (
        monitors.track_failures,
        monitors.FAILURE_TABLE,
    ),
}
OBSERVATION_STREAMS = {
    queries.stream_dedupe_observations: (
        loads.append_distinct_reports,
        loads.DISTINCT_TABLE,
    ),
    queries.stream_latest_conditions: (
        monitors.track_latest_conditions,
        monitors.CONDITIONS_TABLE,
    ),
}


class StreamBatchFeeder:
    """Replays a feed export table into a stream in randomized batches, one per stream start."""

    def __init__(self, spark, export_dir: Path, work_dir: Path):
        self.export = export_dir
        self.inbox = work_dir / "inbox"
        self.arriving = FeedExport(spark, str(self.inbox), streaming=True)
        self.checkpoint = str(work_dir / "checkpoint")

    def run(self, table: str, start_stream) -> None:
        arrow_table = pq.read_table(self.export / f"{table}.parquet")
        shuffled_indices = random.Random(0).sample(
            range(arrow_table.num_rows), arrow_table.num_rows
        )
        (self.inbox / f"{table}.parquet").mkdir(parents=True)
        for batch_id in range(3):
            pq.write_table(
                arrow_table.take(shuffled_indices[batch_id::3]),
                self.inbox / f"{table}.parquet" / f"{batch_id}.parquet",
            )
            start_stream()
            if batch_id == 1:
                delete_checkpoint_commit(self.checkpoint, batch_id)

    def check(self, result_df, query) -> None:
        sql = load_query_sql(query)
        assert_matches_sql(
            result_df.select(run_sql(sql, self.export).column_names), sql, self.export
        )


def delete_checkpoint_commit(checkpoint, batch_id: int) -> None:
    """Delete a batch's commit log entry to simulate a crash between the sink write and the checkpoint commit."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        Path(checkpoint, "commits", name).unlink()


@pytest.fixture
def deliveries(spark, exports, tmp_path):
    return StreamBatchFeeder(spark, exports["awkward"], tmp_path)


@pytest.mark.parametrize("query", RESPONSE_STREAMS)
def test_response_streams_match_batch_results(deliveries, warehouse, query):
    job, table = RESPONSE_STREAMS[query]
    deliveries.run(
        "observation_responses",
        lambda: job(
            deliveries.arriving.responses(OBSERVATION), warehouse, deliveries.checkpoint
        ),
    )
    deliveries.check(warehouse.table(table), query)
    if job is loads.ingest_responses:
        responses = FeedExport(warehouse.spark, str(deliveries.export)).responses(
            OBSERVATION
        )
        failed_responses = responses.filter("status is distinct from 200")
        rejects = warehouse.table(loads.REJECT_TABLE).filter("cause = 'status'")
        assert collect_sorted_rows(
            rejects, "response_id", "rejected_text"
        ) == collect_sorted_rows(failed_responses, "response_id", "body")


@pytest.mark.parametrize("query", OBSERVATION_STREAMS)
def test_observation_streams_match_batch_results(deliveries, warehouse, query):
    job, table = OBSERVATION_STREAMS[query]
    deliveries.run(
        "landed_observations",
        lambda: job(
            deliveries.arriving.observations(*QUANTITIES),
            warehouse,
            deliveries.checkpoint,
        ),
    )
    deliveries.check(warehouse.table(table), query)


def test_late_rows_update_hourly_county_aggregates(spark, deliveries, warehouse):
    station_lookup = station_directory(
        FeedExport(spark, str(deliveries.export)).landed(STATION)
    )

    def start_stream():
        observations = deliveries.arriving.observations(*QUANTITIES)
        monitors.track_county_weather(
            observations, station_lookup, warehouse, deliveries.checkpoint
        )

    deliveries.run("landed_observations", start_stream)
    deliveries.check(
        warehouse.table(monitors.COUNTY_WEATHER_TABLE),
        queries.stream_hourly_county_weather,
    )


def test_late_rows_are_merged_into_dry_wind_episodes(deliveries, warehouse):
    tracker = DryWindTracker(warehouse)
    deliveries.run(
        "landed_observations",
        lambda: tracker.update(
            deliveries.arriving.observations(*QUANTITIES), deliveries.checkpoint
        ),
    )
    deliveries.check(tracker.episodes(), queries.stream_dry_wind_episodes)


def test_join_stream_without_broadcast_matches_batch_join(
    spark, exports, warehouse, tmp_path
):
    export = FeedExport(spark, str(exports["awkward"]))
    counties = (
        station_directory(export.landed(STATION))
        .select("stationId", "countyId")
        .dropna()
    )
    observation_stream = FeedExport(spark, export.folder, streaming=True).observations()
    counts = (
        join_stream(observation_stream, counties, "stationId", max_broadcast_bytes=0)
        .groupBy("countyId")
        .count()
    )
    upsert_streaming_aggregates(
        counts, str(tmp_path / "checkpoint"), warehouse, "counts", ["countyId"]
    )
    expected_df = (
        export.observations()
        .join(counties, "stationId")
        .groupBy("countyId")
        .agg(count("*"))
    )
    assert collect_sorted_rows(warehouse.table("counts")) == collect_sorted_rows(
        expected_df
    )


def test_daily_load_is_idempotent_and_newer_ingestion_overwrites_partition(
    spark, landing, warehouse, tmp_path
):
    checkpoint = str(tmp_path / "checkpoint")

    def write_landing_partition(day, ingestion_ts, *temperatures):
        """Write one day's partition to the landing zone, with one file per row."""
        rows = [
            make_landed_row(
                "A", at("2025-07-01"), value, day=day, stamp=at(ingestion_ts)
            )
            for value in temperatures
        ]
        landing.write(
            OBSERVATION, union_batches(*(make_landed_df(spark, [row]) for row in rows))
        )
        assert len(
            list(Path(landing.path(OBSERVATION)).glob(f"file_day={day}/*.csv"))
        ) == len(rows)

    def load_and_collect(**options):
        loads.load_new_days(landing, warehouse, checkpoint, **options)
        return [
            value
            for (value,) in collect_sorted_rows(
                warehouse.table("observation"), "tempInDegC"
            )
        ]

    def list_data_files(day="*"):
        return sorted(
            Path(warehouse.root.path, "observation").glob(f"file_day={day}/*.parquet")
        )

    loads.load_new_days(landing, warehouse, checkpoint)
    assert not warehouse.exists("observation")

    write_landing_partition("20250701", "2025-07-02", 1, 1)
    assert load_and_collect(files_per_batch=1) == [1, 1]
    first_day_files = list_data_files("20250701")
    write_landing_partition("20250702", "2025-07-03", 2, 3)
    assert load_and_collect() == [1, 1, 2, 3]

    files_before_rerun = list_data_files()
    assert (
        load_and_collect() == [1, 1, 2, 3] and list_data_files() == files_before_rerun
    )

    delete_checkpoint_commit(checkpoint, 2)
    write_landing_partition("20250702", "2025-07-03 09:00", 4)
    assert load_and_collect() == [1, 1, 4]
    write_landing_partition("20250702", "2025-07-03 09:00", 4)
    assert load_and_collect() == [1, 1, 4]
    write_landing_partition("20250702", "2025-07-03", 2, 3)
    assert load_and_collect() == [1, 1, 4]
    assert list_data_files("20250701") == first_day_files


def test_many_small_files_are_read_in_few_tasks(spark, tmp_path):
    session, partition_ids = spark.newSession(), []
    session.conf.set("spark.sql.files.openCostInBytes", "4m")
    session.conf.set("spark.sql.files.maxPartitionBytes", "16m")
    for site in range(100):
        (tmp_path / f"sites/{site}").mkdir(parents=True)
        (tmp_path / f"sites/{site}/rows.csv").write_text("station")

    def record_partition_ids(files):
        partition_ids.extend(
            collect_sorted_rows(
                files.filter("content is not null").select(spark_partition_id())
            )
        )

    process_changed_files(
        session,
        str(tmp_path / "sites"),
        str(tmp_path / "checkpoint"),
        record_partition_ids,
        with_content=True,
    )
    assert len(partition_ids) == 100 and len(set(partition_ids)) <= 5


def test_modified_files_are_processed_in_bounded_batches_and_failed_batch_is_retried(
    spark, tmp_path
):
    source_dir = tmp_path / "sites"
    names = ["a b", "a!b", "a%20b", "a+b", "\xe9"]
    batches = []
    source_dir.mkdir()

    def start_stream(batch_handler):
        process_changed_files(
            spark,
            str(source_dir),
            str(tmp_path / "checkpoint"),
            batch_handler,
            with_content=True,
            files_per_batch=2,
        )

    def fail_batch(_):
        raise RuntimeError("power cut")

    for version in ("first", "and second"):
        for name in names:
            (source_dir / f"{name}.csv").write_text(
                f"{version} {name}", encoding="utf-8"
            )
        with pytest.raises(Exception, match="power cut"):
            start_stream(fail_batch)
        batches.clear()
        start_stream(
            lambda files: batches.append(
                collect_sorted_rows(files.select(col("content").cast("string")))
            )
        )
        assert sorted(text for batch in batches for (text,) in batch) == [
            f"{version} {name}" for name in names
        ]
        assert max(map(len, batches)) == 2
