from __future__ import annotations

import json
from datetime import timedelta
from pathlib import Path

import pytest

from stationflow.dataset import FeedExport
from stationflow.plans import queries
from stationflow.plans.ingest import ingest
from stationflow.plans.landing import LandingArea
from stationflow.plans.process import process
from stationflow.quality.runs import summarize_runs
from stationflow.schemas import COUNTY, ENTITIES, OBSERVATION, OFFICE, STATION
from stationflow.sources.feeds import StoredFeed
from stationflow.specs import load_query_sql
from tests.comparing import assert_same_rows, collect_sorted_rows, sql_rows
from tests.feeds import (
    BASE_URL,
    RUN_TS,
    at,
    make_feature_collection,
    observation,
    response,
    make_responses_df,
    station,
    write_export,
)

RERUN = RUN_TS + timedelta(hours=9)
NEXT_DAY = RUN_TS + timedelta(days=1)
FAILED = RUN_TS + timedelta(days=1, hours=5)


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    def make_observations(station_id, day, *hours):
        return make_feature_collection(
            *(
                observation(station_id, f"2025-07-{day}T{hour:02}:00:00Z")
                for hour in hours
            )
        )

    folder = write_export(
        tmp_path_factory.mktemp("feed"),
        station_responses=[
            response(
                "CA",
                make_feature_collection(
                    station("B", "CAC002"), station("A"), station("C", None)
                ),
            ),
            response("NV", make_feature_collection(station("0"))),
            response("CA", make_feature_collection(station("A")), run=RERUN),
            response(
                "CA", make_feature_collection(station("B", "CAC002")), run=NEXT_DAY
            ),
            response("CA", None, status=503, run=FAILED),
        ],
        county_responses=[
            response(
                "CAC001",
                {
                    "properties": {
                        "id": "CAC001",
                        "forecastOffice": f"{BASE_URL}offices/QAA",
                    }
                },
            ),
            response("CAC002", None, status=500),
            response(
                "CAC999",
                {
                    "properties": {
                        "id": "CAC999",
                        "forecastOffice": f"{BASE_URL}offices/QZZ",
                    }
                },
            ),
        ],
        office_responses=[
            response("QAA", {"id": "QAA", "address": {"postalCode": None}}),
            response("QZZ", {"id": "QZZ"}),
        ],
        observation_responses=[
            response("A", make_observations("A", 13, 1, 3, 2)),
            response("A", make_observations("A", 12, 23)),
            response("C", make_observations("C", 13, 4)),
            response("A", make_observations("A", 13, 9), run=RERUN),
            response("B", make_observations("B", 14, 7), run=NEXT_DAY),
        ],
    )
    return StoredFeed(FeedExport(spark, str(folder)).responses)


def test_single_run_lands_linked_records_and_reports_rejects(feed, landing, caplog):
    for _ in range(2):
        ingest(
            feed,
            landing,
            RUN_TS.replace(microsecond=0),
            station_limit=2,
            observation_limit=2,
        )
    assert collect_sorted_rows(landing.read(STATION), "stationIdentifier") == [
        ("A",),
        ("B",),
    ]
    assert collect_sorted_rows(landing.read(COUNTY), "id") == [("CAC001",)]
    assert collect_sorted_rows(landing.read(OBSERVATION), "timestamp") == [
        (at("2025-07-13 02:00"),),
        (at("2025-07-13 03:00"),),
    ]
    assert [file.read_text() for file in Path(landing.path(OFFICE)).glob("*.csv")] == [
        'id,name,address,ingestionDatetime\nQAA,,"{""postalCode"":null}",2025-07-14 00:30:04\n'
    ]
    rejects_df = landing.rejects.table("county")
    assert collect_sorted_rows(rejects_df, "request_key", "status", "reason") == [
        ("CAC002", 500, "reason 500")
    ]
    assert "status 500, reason 500" in caplog.text


def test_bulk_replay_matches_sequential_runs(spark, feed, landing, tmp_path):
    bulk_landing = LandingArea(spark, str(tmp_path / "at-once"))
    result = ingest(feed, bulk_landing)
    for run_ts in (RUN_TS, RERUN, NEXT_DAY, FAILED):
        ingest(feed, landing, run_ts)
    for entity in ENTITIES:
        assert collect_sorted_rows(bulk_landing.read(entity)) == collect_sorted_rows(
            landing.read(entity)
        )
    assert collect_sorted_rows(landing.read(OBSERVATION), "file_day", "timestamp") == [
        ("20250713", at("2025-07-13 09:00")),
        ("20250714", at("2025-07-14 07:00")),
    ]
    assert collect_sorted_rows(landing.read(STATION), "stationIdentifier") == [("B",)]
    assert collect_sorted_rows(landing.read(COUNTY), "id") == [("CAC001",)]
    assert result.runs_without_stations == ["2025-07-15T05:30:04.218377Z"]


def test_runs_are_summarized_by_endpoint(feed):
    # Counts per endpoint: requests, retries, rejects (by status, body and record), records, and landed records.
    assert [
        row[1:]
        for row in collect_sorted_rows(summarize_runs(feed.responses))
        if row[0] in (RUN_TS, FAILED)
    ] == [
        ("county", 3, 0, 1, 0, 0, 2, 1),
        ("observation", 2, 1, 0, 0, 0, 5, 4),
        ("office", 2, 0, 0, 0, 0, 2, 1),
        ("station", 2, 0, 0, 0, 0, 4, 4),
        ("station", 1, 0, 1, 0, 0, 0, 0),
    ]


def test_successful_rerun_clears_rejects_and_reports_empty_listing(spark, landing):
    def ingest_listing(listing):
        feed = StoredFeed(
            lambda entity: make_responses_df(
                spark, [listing] if entity is STATION else []
            )
        )
        result = ingest(feed, landing, entities=[STATION])
        return result.runs_without_stations, landing.rejects.table("station").count()

    assert ingest_listing(response("CA", None, status=503)) == (
        ["2025-07-14T00:30:04.218377Z"],
        1,
    )
    assert ingest_listing(response("CA", make_feature_collection())) == (
        ["2025-07-14T00:30:04.218377Z"],
        0,
    )


def test_all_fields_are_landed_and_processed_despite_schema_drift(
    spark, landing, warehouse
):
    extended_record = {
        "provider": "P",
        **observation("A", "2025-07-13T10:00:00Z", 1),
        "Provider": [1],
        "file_day": "x",
    }
    responses_by_entity = {
        STATION: [
            response("CA", make_feature_collection(station("A")), run=run_ts)
            for run_ts in (RUN_TS, NEXT_DAY)
        ],
        OBSERVATION: [
            response("A", make_feature_collection(extended_record)),
            response(
                "A",
                make_feature_collection(observation("A", "2025-07-14T10:00:00Z", 2)),
                run=NEXT_DAY,
            ),
        ],
    }
    feed = StoredFeed(
        lambda entity: make_responses_df(spark, responses_by_entity[entity])
    )
    ingest(feed, landing, entities=[OBSERVATION], all_fields=True)
    headers = {
        file.read_text().splitlines()[0]
        for file in Path(landing.path(OBSERVATION, "20250713")).glob("*.csv")
    }
    assert headers == {",".join([*extended_record, "ingestionDatetime"])}
    process(landing, warehouse)
    assert collect_sorted_rows(
        warehouse.table("observation"), "file_day", "tempInDegC"
    ) == [("20250713", 1), ("20250714", 2)]


@pytest.mark.parametrize("name", ["sample", "awkward"])
def test_office_snapshot_contains_latest_linked_records(spark, exports, name):
    expected = []
    for record_json, ingestion_ts in sql_rows(
        load_query_sql(queries.ingest_offices, "latest_office_records"), exports[name]
    ):
        record = json.loads(record_json)
        address = record.get("address")
        street = (address or {}).get("streetAddress")
        expected.append(
            (
                record.get("id") or None,
                record.get("name") or None,
                address,
                street or None,
                ingestion_ts,
            )
        )
    landed_rows = collect_sorted_rows(queries.ingest_offices(spark, str(exports[name])))
    assert expected
    assert_same_rows(
        [(*row[:2], row[2] and json.loads(row[2]), *row[3:]) for row in landed_rows],
        expected,
    )
