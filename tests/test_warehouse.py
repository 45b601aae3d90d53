from __future__ import annotations

import itertools
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, raise_error, when

from stationflow.sinks.warehouse import MissingTable, UnfinishedLoad, Warehouse
from stationflow.storage import Location
from tests.comparing import collect_sorted_rows
from tests.feeds import make_df

DAILY_SCHEMA = "value int, day string"


def test_overwrite_replaces_rows_and_schema(spark, warehouse):
    warehouse.load(make_df(spark, [("a", 1)], "x string, y int"), "t", "overwrite")
    warehouse.load(make_df(spark, [(2.5,)], "z double"), "t", "overwrite")
    assert (
        warehouse.table("t").columns,
        collect_sorted_rows(warehouse.table("t")),
    ) == (["z"], [(2.5,)])
    warehouse.overwrite(warehouse.table("t").limit(0), "t")
    assert warehouse.table("t").isEmpty()


def test_append_matches_columns_by_position_and_keeps_duplicates(spark, warehouse):
    for schema in ("x string, y string", "y string, x string"):
        warehouse.load(make_df(spark, [("first", "second")], schema), "t", "append")
    assert (
        collect_sorted_rows(warehouse.table("t"), "x", "y") == [("first", "second")] * 2
    )


def test_truncate_preserves_schema(spark, warehouse):
    warehouse.load(make_df(spark, [("a", 1.5)], "x string, y double"), "t", "truncate")
    warehouse.load(make_df(spark, [(7, "2")], "p int, q string"), "t", "truncate")
    assert (
        warehouse.table("t").columns,
        collect_sorted_rows(warehouse.table("t")),
    ) == (["x", "y"], [("7", 2.0)])
    warehouse.load(make_df(spark, [], "p int, q string"), "t", "truncate")
    assert (warehouse.table("t").dtypes, warehouse.table("t").count()) == (
        [("x", "string"), ("y", "double")],
        0,
    )


@pytest.mark.parametrize(
    ("mode", "name", "complaint"),
    [
        ("append", "t", "columns"),
        ("truncate", "t", "columns"),
        ("w", "t", "mode"),
        ("overwrite", "../t", "name"),
    ],
)
def test_invalid_load_leaves_table_unchanged(spark, warehouse, mode, name, complaint):
    warehouse.append(spark.range(1), "t")
    with pytest.raises(ValueError, match=complaint):
        warehouse.load(make_df(spark, [(1, "a")], DAILY_SCHEMA), name, mode)
    assert collect_sorted_rows(warehouse.table("t")) == [(0,)]


@pytest.mark.parametrize("mode", ["overwrite", "append", "truncate"])
def test_job_failure_during_load_leaves_table_unchanged(spark, warehouse, mode):
    warehouse.append(spark.range(1), "t")
    failing_df = spark.range(8).select(
        when(col("id") == 7, raise_error("bad input")).otherwise(col("id"))
    )
    with pytest.raises(Exception, match="bad input"):
        warehouse.load(failing_df.toDF("id"), "t", mode)
    assert collect_sorted_rows(warehouse.table("t")) == [(0,)]


@pytest.mark.parametrize("mode", ["overwrite", "append", "truncate"])
def test_failed_initial_load_does_not_create_table(spark, warehouse, mode):
    with pytest.raises(Exception, match="bad input"):
        warehouse.load(
            spark.range(1).select(raise_error("bad input").cast("int")), "t", mode
        )
    assert not warehouse.exists("t") and warehouse.names() == []


@pytest.mark.parametrize("partition_by", ["day", None])
@pytest.mark.parametrize("renames", [1, 2, 3])
def test_next_load_completes_interrupted_swap(
    spark, warehouse, monkeypatch, partition_by, renames
):
    warehouse.append(
        make_df(spark, [(1, "a"), (2, "b")], DAILY_SCHEMA), "t", partition_by
    )
    original_move_to = Location.move_to
    call_counter = itertools.count()

    def failing_move_to(source, target):
        if next(call_counter) == renames:
            raise OSError("stopped")
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Location, "move_to", failing_move_to)
        warehouse.upsert(
            make_df(spark, [(3, "a")], DAILY_SCHEMA), "t", ["value"], partition_by
        )
    with pytest.raises(UnfinishedLoad):
        warehouse.table("t")
    warehouse.upsert(
        make_df(spark, [(4, "a")], DAILY_SCHEMA), "t", ["value"], partition_by
    )
    assert collect_sorted_rows(warehouse.table("t")) == [
        (1, "a"),
        (2, "b"),
        (3, "a"),
        (4, "a"),
    ]


def test_overwrite_writes_once_and_backs_up_replaced_data(
    spark, warehouse, monkeypatch
):
    warehouse.append(spark.range(3), "t")
    write, paths = DataFrameWriter.parquet, []
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: paths.append(path) or write(writer, path),
    )
    warehouse.overwrite(warehouse.table("t").filter("id > 1"), "t")
    assert len(paths) == 1 and collect_sorted_rows(warehouse.table("t")) == [(2,)]
    (backup_path,) = Path(warehouse.root.path).glob("_replaced/t/*/old")
    assert spark.read.parquet(str(backup_path)).count() == 3


def test_replace_partitions_clears_listed_partitions_on_empty_input(spark, warehouse):
    warehouse.append(
        make_df(spark, [(1, "a b:c"), (2, None), (3, "kept")], DAILY_SCHEMA), "t", "day"
    )
    warehouse.replace_partitions(
        make_df(spark, [], DAILY_SCHEMA), "t", "day", also=["a b:c", None, "absent"]
    )
    assert collect_sorted_rows(warehouse.table("t")) == [(3, "kept")]


def test_append_does_not_commit_stale_temporary_files(spark, warehouse):
    warehouse.append(spark.range(1), "t")
    spark.range(100, 101).write.parquet(
        f"{warehouse.root.path}/t/_temporary/0/task_202507010000_0001_m_000000"
    )
    warehouse.append(spark.range(1, 2), "t")
    assert collect_sorted_rows(warehouse.table("t")) == [(0,), (1,)]


def test_replace_partitions_and_upsert_only_rewrite_affected_partitions(
    spark, warehouse
):
    warehouse.replace_partitions(
        make_df(spark, [(1, "007"), (2, "b"), (3, None)], DAILY_SCHEMA), "t", "day"
    )
    original_files = sorted(Path(warehouse.root.path, "t", "day=007").iterdir())
    warehouse.replace_partitions(make_df(spark, [(4, "b")], DAILY_SCHEMA), "t", "day")
    warehouse.upsert(
        make_df(spark, [(5, None), (3, None)], DAILY_SCHEMA), "t", ["value"], "day"
    )
    assert collect_sorted_rows(warehouse.table("t")) == [
        (1, "007"),
        (3, None),
        (4, "b"),
        (5, None),
    ]
    assert sorted(Path(warehouse.root.path, "t", "day=007").iterdir()) == original_files
    with pytest.raises(ValueError, match="partitioned by day"):
        warehouse.replace_partitions(make_df(spark, [], DAILY_SCHEMA), "t", "value")


def test_unmanaged_files_are_not_overwritten(spark, warehouse):
    unmanaged_file = Path(warehouse.root.path, "t", "notes.txt")
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("keep")
    with pytest.raises(FileExistsError):
        warehouse.overwrite(spark.range(1), "t")
    assert unmanaged_file.read_text() == "keep"


def test_create_views_exposes_tables_in_new_session(spark, warehouse):
    warehouse.append(make_df(spark, [(1, "20250701")], DAILY_SCHEMA), "readings", "day")
    reopened_warehouse = Warehouse(spark.newSession(), warehouse.root.path)
    reopened_warehouse.create_views()
    assert collect_sorted_rows(
        reopened_warehouse.spark.sql("SELECT * FROM readings")
    ) == [(1, "20250701")]
    with pytest.raises(MissingTable):
        reopened_warehouse.table("other")


def test_register_refreshes_catalog_partitions_and_schemas(spark, warehouse):
    warehouse.append(make_df(spark, [(1, "a")], DAILY_SCHEMA), "readings", "day")
    warehouse.overwrite(spark.range(1), "places")
    warehouse.register("weather")
    assert collect_sorted_rows(spark.table("weather.readings")) == [(1, "a")]

    warehouse.append(make_df(spark, [(2, "b")], DAILY_SCHEMA), "readings")
    warehouse.overwrite(make_df(spark, [("Mesa",)], "name string"), "places")
    warehouse.register("weather")
    assert collect_sorted_rows(spark.table("weather.readings")) == [(1, "a"), (2, "b")]
    assert collect_sorted_rows(spark.table("weather.places")) == [("Mesa",)]


def test_register_does_not_replace_unrelated_catalog_table(spark, warehouse, tmp_path):
    spark.sql("CREATE DATABASE shared")
    spark.range(5, 6).write.saveAsTable("shared.places", path=str(tmp_path / "theirs"))
    warehouse.overwrite(spark.range(1), "places")
    with pytest.raises(Exception, match="ALREADY_EXISTS"):
        warehouse.register("shared")
    assert collect_sorted_rows(spark.table("shared.places")) == [(5,)]
