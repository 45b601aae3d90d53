from __future__ import annotations

import csv
import gzip

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, raise_error, struct, when

from stationflow.sinks.csv_folder import (
    csv_append_sink,
    csv_daily_sink,
    csv_snapshot_sink,
)
from stationflow.sources.csv_folder import csv_dir_scan
from tests.comparing import collect_sorted_rows
from tests.feeds import at, make_df, quantity

SCHEMA = "id int, text string, last string"
EDGE_CASE_STRINGS = [
    "00123",
    "12E34",
    "NULL",
    " a ",
    " ",
    'a "b", c',
    '"',
    '""',
    "\\",
    '\\"',
    "#a",
    "",
]
EDGE_CASE_STRINGS += ["a\nb", "a\r\nb", "a\rb", "\n"]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text("a\"\\,'\r\n\t "), min_size=60, max_size=60))
def test_text_round_trips_through_spark_and_python_csv_readers(
    spark, tmp_path_factory, texts
):
    folder = tmp_path_factory.mktemp("trip")
    rows = [
        (row_id, text, text) for row_id, text in enumerate(EDGE_CASE_STRINGS + texts)
    ]
    input_df = make_df(spark, rows, SCHEMA)
    csv_snapshot_sink(input_df.coalesce(1), str(folder))
    result_df = csv_dir_scan(spark, str(folder), input_df.schema)
    assert collect_sorted_rows(result_df) == [
        (row_id, text or None, text or None) for row_id, text, _ in rows
    ]
    with next(folder.glob("*.csv")).open(newline="", encoding="utf-8") as file:
        assert list(csv.reader(file)) == [
            ["id", "text", "last"],
            *([str(row_id), text, last] for row_id, text, last in rows),
        ]


def test_writes_timestamps_and_structs_in_standard_formats(spark, tmp_path):
    timestamps = (at("2025-07-01 12:00:00.25"), at("2025-07-02"))
    df = make_df(spark, [timestamps], "seen timestamp, ingestionDatetime timestamp")
    csv_snapshot_sink(
        df.withColumn("cell", struct(lit(None).cast("double").alias("value"))),
        str(tmp_path),
    )
    assert next(tmp_path.glob("*.csv")).read_text().splitlines() == [
        "seen,ingestionDatetime,cell",
        '2025-07-01T12:00:00.25Z,2025-07-02 00:00:00,"{""value"":null}"',
    ]


def test_snapshot_sink_overwrites_unless_input_is_empty(spark, tmp_path):
    old_df = make_df(spark, [(1, "old", None)], SCHEMA)
    new_df = make_df(spark, [(2, "new", None)], SCHEMA)
    write_results = [
        csv_snapshot_sink(df, str(tmp_path / "made"))
        for df in (old_df, new_df, new_df.limit(0), new_df.select())
    ]
    assert write_results == [True, True, False, False]
    assert collect_sorted_rows(
        csv_dir_scan(spark, str(tmp_path / "made"), new_df.schema)
    ) == [(2, "new", None)]


def test_append_sink_adds_rows_without_extra_headers_or_empty_files(spark, tmp_path):
    df = make_df(spark, [(1, "a", "b")], SCHEMA)
    folder = tmp_path / "made"
    assert not csv_append_sink(df.limit(0), str(folder)) and not folder.exists()
    assert csv_append_sink(df, str(folder)) and csv_append_sink(df, str(folder))
    assert (
        collect_sorted_rows(csv_dir_scan(spark, str(folder), df.schema))
        == [(1, "a", "b")] * 2
    )


def test_daily_sink_overwrites_only_matching_partitions(spark, tmp_path):
    for batch in ([("a", "20250701"), ("b", "20250702")], [("c", "20250702")], []):
        batch_df = make_df(spark, batch, "text string, file_day string")
        csv_daily_sink(batch_df, str(tmp_path))
    result_df = csv_dir_scan(
        spark, str(tmp_path), batch_df.select("text").schema, with_day=True
    )
    assert collect_sorted_rows(result_df) == [("a", "20250701"), ("c", "20250702")]


def test_scan_returns_none_for_missing_or_empty_folder(spark, tmp_path):
    assert csv_dir_scan(spark, str(tmp_path)) is None
    assert csv_dir_scan(spark, str(tmp_path / "missing")) is None
    (tmp_path / "blank.csv").touch()
    assert csv_dir_scan(spark, str(tmp_path), make_df(spark, [], SCHEMA).schema) is None


def test_types_are_inferred_only_without_a_schema(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("extra,text,id\n2025-07-01 00:30:00,00123,7\n")
    assert collect_sorted_rows(csv_dir_scan(spark, str(tmp_path))) == [
        (at("2025-07-01 00:30"), 123, 7)
    ]
    assert collect_sorted_rows(
        csv_dir_scan(spark, str(tmp_path), make_df(spark, [], SCHEMA).schema)
    ) == [(7, "00123", None)]


def test_scan_maps_columns_by_header_per_file(spark, tmp_path):
    (tmp_path / "first [1].csv").write_text("id,text,last\n1,a,b\n")
    (tmp_path / "second 5%.csv").write_text(
        '\nid,"new\nfield",last,Text,text\n2,x,b,X,a\n'
    )
    (tmp_path / "third.csv").touch()
    result_df = csv_dir_scan(spark, str(tmp_path), make_df(spark, [], SCHEMA).schema)
    assert collect_sorted_rows(result_df) == [(1, "a", "b"), (2, "a", "b")]


def test_failed_write_preserves_existing_snapshot(spark, tmp_path):
    old_df = make_df(spark, [(1, "old", None)], SCHEMA)
    folder = str(tmp_path / "made")
    csv_snapshot_sink(old_df, folder)
    failing_df = spark.range(8).withColumn(
        "text", when(col("id") == 7, raise_error("bad input")).otherwise("new")
    )
    with pytest.raises(Exception, match="bad input"):
        csv_snapshot_sink(failing_df, folder)
    assert collect_sorted_rows(csv_dir_scan(spark, folder, old_df.schema)) == [
        (1, "old", None)
    ]


def test_appended_files_are_gzipped_and_readable_alongside_uncompressed_files(
    spark, tmp_path
):
    rows = [
        (row_id, text, str(quantity(row_id % 9)))
        for row_id, text in enumerate([*EDGE_CASE_STRINGS, "\xe9\U0001f321"] * 60)
    ]
    input_df = make_df(spark, rows, SCHEMA).coalesce(1)
    csv_append_sink(input_df, str(tmp_path))
    (compressed_path,) = tmp_path.glob("*.csv.gz")
    csv_append_sink(input_df, str(tmp_path), compress=False)
    (uncompressed_path,) = tmp_path.glob("*.csv")
    assert (
        gzip.decompress(compressed_path.read_bytes()) == uncompressed_path.read_bytes()
    )
    assert 5 * compressed_path.stat().st_size < uncompressed_path.stat().st_size
    csv_append_sink(input_df.select("last", "id", "text"), str(tmp_path))
    expected = [
        (row_id, text or None, last) for row_id, text, last in rows for _ in range(3)
    ]
    assert (
        collect_sorted_rows(csv_dir_scan(spark, str(tmp_path), input_df.schema))
        == expected
    )
