from __future__ import annotations

import gzip
from pathlib import Path

import pytest

from stationflow.plans.process import process
from stationflow.quality.warehouse import STATE_LOG, log_table_states, profile_tables
from stationflow.schemas import OBSERVATION, STATION
from stationflow.streaming.loads import load_new_days
from tests.comparing import collect_sorted_rows
from tests.feeds import BASE_URL, at, csv_text, make_df, quantity

RUN_TIMESTAMP = "2025-07-02 00:30:00"


def write_landing_file(landing, path, *rows):
    """Write a landing CSV that mimics a simple crawler's output: arbitrary columns, CRLF, and str()-formatted values."""
    file = Path(landing.root, path)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text(csv_text(rows), newline="", encoding="utf-8")


def write_daily_observations(landing, day, *temperatures):
    header = ["@id", "temperature", "timestamp", "station", "ingestionDatetime"]
    timestamp = f"{day[:4]}-{day[4:6]}-{day[6:]}T04:00:00-08:00"
    rows = (
        [
            "x",
            quantity(value, "unit:degF", None),
            timestamp,
            f"{BASE_URL}stations/KAB1",
            RUN_TIMESTAMP,
        ]
        for value in temperatures
    )
    write_landing_file(landing, f"observations/{day}_observations.csv", header, *rows)


def test_single_files_with_extra_columns_load_into_all_tables(landing, warehouse):
    address = {
        "@type": "PostalAddress",
        "streetAddress": "1 O'Hara Rd, Unit 2",
        "postalCode": "00100",
    }
    snapshots = {
        "stations": {"name": "a\nb", "stationIdentifier": "00123"},
        "counties": {
            "id": "CAC001",
            "type": "zone",
            "name": "",
            "state": "CA",
            "forecastOffice": f"{BASE_URL}offices/QAA",
        },
        "offices": {"id": "QAA", "name": "N", "address": address},
    }
    for folder, record in snapshots.items():
        write_landing_file(
            landing,
            f"{folder}/{folder}.csv",
            [*record, "ingestionDatetime"],
            [*record.values(), RUN_TIMESTAMP],
        )
    write_daily_observations(landing, "20250701", 70)

    assert process(landing, warehouse) == {
        "station": 1,
        "county": 1,
        "office": 1,
        "observation": 1,
    }
    assert collect_sorted_rows(warehouse.table("station")) == [
        ("00123", "a\nb", at(RUN_TIMESTAMP))
    ]
    assert collect_sorted_rows(warehouse.table("county")) == [
        ("CAC001", None, "CA", "QAA", at(RUN_TIMESTAMP))
    ]
    assert collect_sorted_rows(warehouse.table("office")) == [
        ("QAA", "N", "1 O'Hara Rd, Unit 2", None, None, "00100", at(RUN_TIMESTAMP))
    ]
    assert collect_sorted_rows(warehouse.table("observation")) == [
        (
            at("2025-07-01 12:00"),
            "KAB1",
            None,
            70.0,
            None,
            None,
            at(RUN_TIMESTAMP),
            "20250701",
        )
    ]


@pytest.mark.parametrize(
    ("mode", "expected"),
    [("replace_days", [1, 3, 4]), ("append", [1, 1, 2, 3, 4]), ("truncate", [1, 3, 4])],
)
def test_reload_overwrites_or_appends_according_to_mode(
    landing, warehouse, mode, expected
):
    write_daily_observations(landing, "20250701", 1)
    write_daily_observations(landing, "20250702", 2)
    process(
        landing, warehouse, [OBSERVATION], {"observation": mode}, station_id_width=5
    )
    write_daily_observations(landing, "20250702", 3, 4)
    process(
        landing, warehouse, [OBSERVATION], {"observation": mode}, station_id_width=5
    )
    loaded_rows = collect_sorted_rows(
        warehouse.table("observation"), "stationId", "tempInDegC"
    )
    assert loaded_rows == [("/KAB1", value) for value in expected]
    assert collect_sorted_rows(warehouse.table("load_log"), "rows_read") == [(2,), (3,)]


def test_missing_folder_preserves_table_and_header_only_file_truncates_it(
    spark, landing, warehouse, caplog
):
    for name in ("station", "county"):
        warehouse.overwrite(spark.range(1), name)
    write_landing_file(landing, "counties/counties.csv", ["id", "name"])
    assert process(landing, warehouse) == {
        "station": None,
        "county": 0,
        "office": None,
        "observation": None,
    }
    assert (warehouse.table("station").count(), warehouse.table("county").count()) == (
        1,
        0,
    )
    assert "the table station stays as it is" in caplog.text


@pytest.mark.parametrize(
    ("mode", "first_column", "ids"),
    [
        ("append", "code", ["A", "old"]),
        ("truncate", "code", ["A"]),
        ("overwrite", "id", ["A"]),
    ],
)
def test_dimension_uses_configured_load_mode(
    spark, landing, warehouse, mode, first_column, ids
):
    warehouse.overwrite(
        make_df(
            spark, [("old", None, None)], "code string, label string, loaded timestamp"
        ),
        "station",
    )
    write_landing_file(landing, "stations/stations.csv", ["stationIdentifier"], ["A"])
    process(landing, warehouse, [STATION], {"station": mode})
    assert collect_sorted_rows(warehouse.table("station"), first_column) == [
        (station_id,) for station_id in ids
    ]


@pytest.mark.parametrize(
    "modes",
    [{"observation": "merge"}, {"station": "replace_days"}, {"stations": "append"}],
)
def test_invalid_mode_raises_before_loading(landing, warehouse, modes):
    write_daily_observations(landing, "20250701", 1)
    with pytest.raises(ValueError, match="mode"):
        process(landing, warehouse, modes=modes)
    assert warehouse.names() == []


@pytest.mark.parametrize("job", ["process", "load_new_days"])
def test_older_partitions_load_when_newer_partitions_are_empty(
    landing, warehouse, tmp_path, job
):
    write_landing_file(
        landing,
        "observations/file_day=20250701/rows.csv",
        ["station", "ingestionDatetime"],
        ["x/A", RUN_TIMESTAMP],
    )
    write_landing_file(landing, "observations/file_day=20250702/empty.csv")
    write_landing_file(landing, "observations/file_day=20250703/blank.csv", [])
    Path(landing.path(OBSERVATION, "20250704")).mkdir()
    (
        process(landing, warehouse)
        if job == "process"
        else load_new_days(landing, warehouse, str(tmp_path / "checkpoint"))
    )
    assert collect_sorted_rows(
        warehouse.table("observation"), "stationId", "file_day"
    ) == [("A", "20250701")]


def test_flat_daily_files_are_loaded_when_they_arrive_or_change(
    landing, warehouse, tmp_path
):
    batches = [
        ("20250701", [1], [1]),
        ("20250702", [2], [1, 2]),
        ("20250701", [3, 4], [2, 3, 4]),
    ]
    batches.append(("20250703", [], [2, 3, 4]))
    for day, temperatures, expected in batches:
        write_daily_observations(landing, day, *temperatures)
        load_new_days(landing, warehouse, str(tmp_path / "checkpoint"))
        assert collect_sorted_rows(warehouse.table("observation"), "tempInDegC") == [
            (value,) for value in expected
        ]


def test_only_latest_ingestion_in_file_is_loaded(landing, warehouse, tmp_path):
    rows = [["x/A", "2025-07-02 09:00:00"], ["x/B", RUN_TIMESTAMP], ["x/C", ""]]
    write_landing_file(
        landing,
        "observations/20250701_observations.csv",
        ["station", "ingestionDatetime"],
        *rows,
    )
    load_new_days(landing, warehouse, str(tmp_path / "checkpoint"))
    assert collect_sorted_rows(warehouse.table("observation"), "stationId") == [("A",)]


def test_loaded_tables_are_profiled_and_their_states_logged(landing, warehouse):
    write_daily_observations(landing, "20250701", 1, 1, None)
    process(landing, warehouse)
    assert ("observation", "tempInDegC", 3, 2, 1) in collect_sorted_rows(
        profile_tables(warehouse, ["observation"])
    )
    for _ in range(2):
        log_table_states(warehouse, 7)
    assert collect_sorted_rows(warehouse.table(STATE_LOG)) == [
        (7, "observation", 3, 1, 2)
    ]


def test_gzipped_files_are_discovered_and_loaded_into_daily_partitions(
    landing, warehouse, tmp_path
):
    write_landing_file(
        landing, "observations/file_day=20250701/plain.csv", ["station"], ["x/A"]
    )
    for name, station in {
        "file_day=20250701/packed.csv.gz": "x/B",
        "20250702_observations.csv.gz": "x/C",
    }.items():
        Path(landing.path(OBSERVATION), name).write_bytes(
            gzip.compress(csv_text([["station"], [station]]).encode())
        )
    load_new_days(landing, warehouse, str(tmp_path / "checkpoint"))
    loaded_rows = collect_sorted_rows(
        warehouse.table("observation"), "stationId", "file_day"
    )
    assert loaded_rows == [("A", "20250701"), ("B", "20250701"), ("C", "20250702")]
