from __future__ import annotations

from stationflow.cli import main
from tests.comparing import collect_sorted_rows
from tests.feeds import (
    make_feature_collection,
    observation,
    response,
    station,
    write_export,
)


def test_ingest_process_and_sql_commands_end_to_end(
    spark, landing, warehouse, tmp_path
):
    export_dir = write_export(
        tmp_path / "export",
        station_responses=[
            response("AZ", make_feature_collection(station("KAB1", name="Mesa")))
        ],
        observation_responses=[
            response(
                "KAB1",
                make_feature_collection(
                    observation("KAB1", "2025-07-13T10:00:00Z", 41.5)
                ),
            )
        ],
    )
    ingest_args = ["ingest", "--replay", str(export_dir), "--landing", landing.root]
    assert main(ingest_args) == 1
    assert main([*ingest_args, "--states", "CA,AZ", "--station-limit", "all"]) == 0
    assert (
        main(["process", "--landing", landing.root, "--warehouse", warehouse.root.path])
        == 0
    )

    statement = (
        "SELECT name, tempInDegC FROM observation JOIN station ON id = stationId"
    )
    assert (
        main(
            [
                "sql",
                statement,
                "--warehouse",
                warehouse.root.path,
                "--output",
                str(tmp_path / "answer"),
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "answer"))) == [
        ("Mesa", 41.5)
    ]


def test_query_command_prints_results(spark, exports, capsys):
    assert main(["query", "orphan_links", "--data", str(exports["awkward"])]) == 0
    assert "LONGID7" in capsys.readouterr().out


def test_missing_table_is_reported_without_traceback(warehouse, caplog):
    assert main(["compact", "--warehouse", warehouse.root.path]) == 1
    assert "There is no table 'observation'" in caplog.text
