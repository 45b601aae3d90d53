from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path

import pytest

from stationflow.plans import backfill, observations
from stationflow.plans.process import process
from stationflow.schemas import OBSERVATION
from stationflow.streaming.loads import load_new_days
from tests.comparing import collect_sorted_rows
from tests.feeds import (
    CURATED_SCHEMA,
    RUN_TS,
    at,
    make_feature_collection,
    make_df,
    make_landed_df,
    make_landed_row,
    observation,
    response,
    make_responses_df,
)

NOON = at("2025-07-01 12:00")
NEXT_NOON = at("2025-07-02 12:00")
EARLY = at("2025-07-03 00:30")
LATE = at("2025-07-04 00:30")


def make_observation_row(
    temperature, ingestion_ts=EARLY, time=NOON, station="A", wind=5.0
):
    return time, station, 100.0, temperature, wind, 50.0, ingestion_ts


@pytest.mark.parametrize(
    "batches", [[[0, 1, 2, 3, 4]], [[1, 2], [0, 3, 4], [1, 2]], [[4], [3, 0], [2, 1]]]
)
def test_upsert_is_independent_of_batching(spark, warehouse, batches):
    rows = [
        make_observation_row(30.0),
        make_observation_row(None, LATE),
        make_observation_row(1.0, time=NEXT_NOON, wind=None),
        make_observation_row(1.0, time=NEXT_NOON),
    ]
    rows.append(make_observation_row(9.0, station=None))
    for batch in batches:
        observations.upsert_observations(
            make_df(spark, [rows[i] for i in batch], CURATED_SCHEMA),
            warehouse,
            f"from-{batch[0]}",
        )
    assert collect_sorted_rows(
        observations.read_time_range(warehouse, table=observations.CURRENT_TABLE)
    ) == [rows[1], rows[3]]
    assert collect_sorted_rows(
        warehouse.table(observations.MISSING_KEY_TABLE).drop("batch")
    ) == [rows[4]]


def test_compaction_counts_duplicates_across_appends_and_writes_one_file_per_day(
    spark, warehouse
):
    rows = [
        make_observation_row(1.0, LATE),
        make_observation_row(1.0),
        make_observation_row(2.0),
        make_observation_row(3.0, time=None),
    ]
    for _ in range(2):
        observations.load_observations(
            make_df(spark, rows, CURATED_SCHEMA).repartition(3), warehouse
        )
        observations.compact_observations(warehouse)
    assert collect_sorted_rows(
        warehouse.table("observation"), "tempInDegC", "ingestionDatetime", "copies"
    ) == [
        (1.0, EARLY, 4),
        (2.0, EARLY, 2),
        (3.0, EARLY, 2),
    ]
    assert len(list(Path(warehouse.root.path, "observation").rglob("*.parquet"))) == 2


@pytest.mark.parametrize("first_mode", ["replace_days", "append"])
def test_all_observation_jobs_share_one_warehouse(
    spark, landing, warehouse, tmp_path, first_mode
):
    def land_observations(day, time, *temperatures):
        landing.write(
            OBSERVATION,
            make_landed_df(
                spark,
                [make_landed_row("A", time, value, day=day) for value in temperatures],
            ),
        )

    def read_temperatures(**options):
        return [
            value
            for (value,) in collect_sorted_rows(
                observations.read_time_range(warehouse, **options), "tempInDegC"
            )
        ]

    land_observations("20250701", NOON, 1, 1)
    process(landing, warehouse, [OBSERVATION], {"observation": first_mode})
    assert read_temperatures() == [1, 1]
    observations.compact_observations(warehouse)
    assert read_temperatures() == [1]

    land_observations("20250701", NOON, 1, 2)
    land_observations("20250702", NEXT_NOON, 3)
    load_new_days(landing, warehouse, str(tmp_path / "checkpoint"))
    assert read_temperatures() == [1, 2, 3]
    process(landing, warehouse, [OBSERVATION])
    assert read_temperatures() == [1, 2, 3]

    observations.upsert_observations(warehouse.table("observation"), warehouse, "all")
    assert read_temperatures(table=observations.CURRENT_TABLE) == [2, 3]
    assert read_temperatures(start="2025-07-02") == [3]


def test_read_time_range_prunes_partitions(spark, warehouse):
    observations.write_partitioned_by_obs_date(
        make_df(
            spark,
            [make_observation_row(1.0), make_observation_row(2.0, time=NEXT_NOON)],
            CURATED_SCHEMA,
        ),
        warehouse,
    )
    for file in Path(warehouse.root.path, "observation", "obs_date=2025-07-01").glob(
        "*.parquet"
    ):
        file.write_text("damaged for the test, so that opening it would fail")
    assert collect_sorted_rows(
        observations.read_time_range(warehouse, start="2025-07-02")
    ) == [make_observation_row(2.0, time=NEXT_NOON)]


def test_backfill_inserts_late_observations_once_and_never_updates_them(
    spark, warehouse
):
    def make_observation_response(run_ts, temperature, *times):
        records = (observation("A", f"2025-07-{time}Z", temperature) for time in times)
        return response("A", make_feature_collection(*records), run=run_ts)

    late_ts = "11T10:00:00"
    landed_ts = "01T12:00:00"
    on_time_ts = "13T10:00:00"
    responses = [
        make_observation_response(RUN_TS, 1, late_ts, landed_ts, on_time_ts),
        make_observation_response(RUN_TS + timedelta(days=1), 2, late_ts, on_time_ts),
    ]
    for extra_responses in (
        [],
        [make_observation_response(RUN_TS + timedelta(days=2), 3, late_ts)],
    ):
        existing_df = make_df(spark, [make_observation_row(0.0)], CURATED_SCHEMA)
        backfill.backfill_late_observations(
            make_responses_df(spark, responses + extra_responses),
            existing_df,
            warehouse,
        )
        backfilled_rows = collect_sorted_rows(
            warehouse.table(backfill.LATE_OBSERVATION_TABLE),
            "observationTime",
            "tempInDegC",
            "days_late",
            "obs_date",
        )
        assert backfilled_rows == [(at("2025-07-11 10:00"), 2.0, 3, date(2025, 7, 11))]
