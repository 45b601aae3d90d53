"""Tests for response unpacking and header discovery. The malformed response bodies are synthetic."""

from __future__ import annotations

import csv
import json

import pytest
from pyspark.sql.functions import lit

from stationflow.dataset import FeedExport
from stationflow.operators import queries
from stationflow.operators.curate import as_landed_observations, curate_observation
from stationflow.operators.headers import (
    conform_to_header,
    discover_headers,
    with_ingestion_timestamp,
)
from stationflow.operators.records import (
    read_records,
    select_rejects,
    union_batches,
    unpack_responses,
)
from stationflow.plans.discovered import write_runs_with_headers
from stationflow.schemas import ENTITIES
from tests.comparing import collect_sorted_rows
from tests.feeds import (
    at,
    make_feature_collection,
    make_df,
    response,
    make_responses_df,
)


def compute_expected_records(status, body):
    """Return (position, unwrapped from properties, record) tuples using a plain Python reference implementation."""
    try:
        document = json.loads(body)
    except (TypeError, ValueError):
        return []
    if status != 200 or not isinstance(document, dict):
        return []
    elements = document.get("features", [document])
    if not isinstance(elements, list) or not elements:
        return []
    properties = [
        element.get("properties") if isinstance(element, dict) else None
        for element in elements
    ]
    unwrapped = isinstance(properties[0], dict) and len(properties[0]) > 0
    candidates = enumerate(properties if unwrapped else elements)
    return [
        (pos, unwrapped, record)
        for pos, record in candidates
        if isinstance(record, dict)
    ]


@pytest.mark.parametrize("feed", ["sample", "awkward"])
def test_response_records_match_python_reference(spark, exports, feed):
    expected = {
        (row.endpoint, row.response_id, pos): (
            row.request_key,
            unwrapped,
            ",".join(record),
            record,
        )
        for row in FeedExport(spark, str(exports[feed]))
        .responses_by_endpoint(*ENTITIES)
        .collect()
        for pos, unwrapped, record in compute_expected_records(row.status, row.body)
    }
    actual = queries.response_records(spark, str(exports[feed])).collect()
    assert len(actual) == len(expected)
    assert {row[:3]: (*row[3:6], json.loads(row.record)) for row in actual} == expected


def test_rejects_include_cause_and_rejected_text(spark):
    rows = [
        response("a", "{}", status=206),
        response("b", None, status=None),
        response("c", "{'single': 'quotes'}"),
        response(
            "d", {"features": [{"properties": {"x": 1}}, {"id": 2}, None, "text"]}
        ),
        response("e", {"features": None}),
        response("f", {"features": []}),
    ]
    rejects = select_rejects(unpack_responses(make_responses_df(spark, rows)))
    assert collect_sorted_rows(
        rejects, "request_key", "pos", "cause", "rejected_text"
    ) == [
        ("a", -1, "status", "{}"),
        ("b", -1, "status", None),
        ("c", -1, "body", "{'single': 'quotes'}"),
        ("d", 1, "record", '{"id":2}'),
        ("d", 2, "record", "null"),
        ("d", 3, "record", '"text"'),
    ]


def test_records_conform_to_header_inferred_from_first_record(spark):
    responses = make_responses_df(
        spark,
        [response("B", {"b": 3, "c": 4}), response("A", {"b": {"n": None}, "a": None})],
    )
    assert collect_sorted_rows(
        discover_headers(read_records(responses, as_json=True)), "header"
    ) == [(["b", "a"],)]
    conformed_df = conform_to_header(
        read_records(responses).select("record"), ["b", "a"]
    )
    assert collect_sorted_rows(conformed_df) == [("3", None), ('{"n":null}', None)]


def test_each_run_is_written_with_its_own_header(spark, tmp_path):
    rows = [
        response(
            "A",
            make_feature_collection(
                {"a.b": [1], "Run": "x", "ingestionDatetime": 0}, {"other": 1}
            ),
            run=at("2025-07-01"),
        ),
        response("A", {"z": True, "Z": "big"}, run=at("2025-07-02")),
    ]
    records = read_records(make_responses_df(spark, rows), as_json=True)
    write_runs_with_headers(records, discover_headers(records), str(tmp_path))
    first_run_rows, second_run_rows = (
        list(csv.reader(file.read_text().splitlines()))
        for file in sorted(tmp_path.glob("*/*.csv"))
    )
    assert first_run_rows == [
        ["a.b", "Run", "ingestionDatetime"],
        ["[1]", "x", "2025-07-01 00:00:00"],
        ["", "", "2025-07-01 00:00:00"],
    ]
    assert second_run_rows == [
        ["z", "Z_", "ingestionDatetime"],
        ["true", "big", "2025-07-02 00:00:00"],
    ]


def test_ingestion_timestamp_is_replaced_moved_last_and_truncated_to_seconds(spark):
    timestamped_df = with_ingestion_timestamp(
        spark.range(1), "2025-01-01T00:00:00Z"
    ).withColumn("later", lit(1))
    updated_df = with_ingestion_timestamp(timestamped_df, "2025-07-14T02:30:04.9+02:00")
    assert updated_df.columns == ["id", "later", "ingestionDatetime"]
    assert collect_sorted_rows(updated_df) == [(0, 1, at("2025-07-14 00:30:04"))]


def test_union_batches_matches_columns_by_name_and_keeps_duplicates(spark):
    first_df = make_df(spark, [("a", 1)], "x string, y int")
    second_df = make_df(spark, [(2, 3)], "z int, y int")
    assert collect_sorted_rows(union_batches(first_df, second_df, first_df)) == [
        (None, 3, 2),
        ("a", 1, None),
        ("a", 1, None),
    ]


def test_strings_resembling_quantity_objects_yield_null_readings(spark):
    raw_values = [{"value": 4}, "{'value': 5}", '{"value": 6}', " {'value': 7}"]
    responses = make_responses_df(
        spark,
        [
            response("A", make_feature_collection({"temperature": value}))
            for value in raw_values
        ],
    )
    curated_df = curate_observation(as_landed_observations(read_records(responses)))
    assert collect_sorted_rows(curated_df, "tempInDegC") == [
        (None,),
        (None,),
        (None,),
        (4,),
    ]
