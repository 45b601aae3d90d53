"""Tests for loading archived CSV files. The malformed files are synthetic."""

from __future__ import annotations

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from stationflow.functions.csv_text import csv_cells, split_csv_rows
from stationflow.plans.archive import RAGGED_TABLE, ARCHIVE_TABLE, load_archive
from stationflow.sources.archive import read_archive_folder
from stationflow.streaming.loads import load_daily_files
from tests.comparing import collect_sorted_rows
from tests.feeds import at, csv_text, make_df, quantity
from tests.test_streams import delete_checkpoint_commit

tables = st.lists(st.lists(st.text('aé ,"\\\r\n', max_size=6), max_size=4), max_size=5)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(tables.map(csv_text), min_size=30, max_size=30))
def test_csv_parsing_matches_python_csv_reader(spark, texts):
    texts = [*texts, 'a 5" pipe,b\nc,d', 'a,"cut\noff', '"closed"late,b', "a,b\n\n,\n"]
    parsed_col = transform(split_csv_rows(col("text")), csv_cells)
    for text, rows in (
        make_df(spark, [(text,) for text in texts], "text string")
        .select("text", parsed_col)
        .collect()
    ):
        assert rows == [
            row for row in csv.reader(io.StringIO(text, newline="")) if row
        ], text


def test_load_archive_maps_columns_by_header_and_overwrites_per_file(
    spark, warehouse, tmp_path
):
    def write_and_load(folder, files):
        for path, rows in files.items():
            (tmp_path / folder / path).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / folder / path).write_text(csv_text(rows), newline="")
        return load_archive(
            read_archive_folder(spark, str(tmp_path / folder)), warehouse
        )

    north_path = "north site/20250608_observations.csv"
    south_path = "south/20250608_observations.csv"
    header = ["station", "temperature", "timestamp"]
    files = {
        north_path: [
            header,
            ["x/A", quantity(1.5), "2025-06-08T01:00:00Z"],
            [*header, "more"],
            ["x/B", "too few"],
        ],
        south_path: [
            ["note", "temperature", "station"],
            ["two\nlines", quantity(2), "x/C"],
        ],
    }
    for _ in range(2):
        assert write_and_load("all sites", files) == 4
        archive_df = warehouse.table(ARCHIVE_TABLE)
        assert collect_sorted_rows(
            archive_df,
            "file_path",
            "file_day",
            "stationId",
            "tempInDegC",
            "observationTime",
        ) == [
            (north_path, "20250608", "A", 1.5, at("2025-06-08 01:00")),
            (south_path, "20250608", "C", 2.0, None),
        ]
        assert collect_sorted_rows(warehouse.table(RAGGED_TABLE)) == [
            (north_path, "20250608", 3, "x/B,too few")
        ]

    write_and_load("corrections", {north_path: [header, ["x/B", quantity(3), ""]]})
    assert collect_sorted_rows(warehouse.table(ARCHIVE_TABLE), "stationId") == [
        ("B",),
        ("C",),
    ]
    assert warehouse.table(RAGGED_TABLE).isEmpty()
    assert collect_sorted_rows(
        warehouse.table("load_log"), "rows_read", "rows_left_out"
    ) == [(1, 0), (4, 2), (4, 2)]

    write_and_load(
        "damage", {north_path: [header, ["x/B", "too few"]], south_path: [header]}
    )
    assert (
        warehouse.table(ARCHIVE_TABLE).isEmpty()
        and warehouse.table(RAGGED_TABLE).count() == 1
    )


def test_daily_load_processes_new_and_modified_files(warehouse, tmp_path):
    folder = tmp_path / "a site+1"
    checkpoint = str(tmp_path / "checkpoint")

    def write_and_load(**rows_by_site):
        for site, rows in rows_by_site.items():
            (folder / site).mkdir(parents=True, exist_ok=True)
            (folder / site / "20250608_observations.csv").write_text(
                csv_text(rows), newline=""
            )
        load_daily_files(str(folder), warehouse, checkpoint)
        return "".join(
            station_id
            for (station_id,) in collect_sorted_rows(
                warehouse.table("observation"), "stationId"
            )
        )

    assert write_and_load(north=[["station"], ["A"]], south=[]) == "A"
    delete_checkpoint_commit(checkpoint, 0)
    assert (
        write_and_load(
            south=[["note", "station"], ["", "B"]], west=[["station"], ["C"]]
        )
        == "ABC"
    )
    assert write_and_load(north=[["station"], ["D"], ["D"]], west=[]) == "BDD"
    load_count = warehouse.table("load_log").count()
    assert (
        write_and_load() == "BDD" and warehouse.table("load_log").count() == load_count
    )
