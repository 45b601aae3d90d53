from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col

from stationflow.functions import times
from stationflow.functions.links import id_from_url
from tests.comparing import collect_sorted_rows
from tests.feeds import at, make_df


def values(spark, inputs, data_type, expression):
    df = make_df(spark, enumerate(inputs), f"place int, value {data_type}").select(
        "place", expression.alias("result")
    )
    return [result for _, result in collect_sorted_rows(df)]


def test_id_from_url_returns_last_segment_or_fixed_width_suffix(spark):
    urls = ["x/ABCD", "x/ABCDE", "x/ABCDEFG", "AB", "x/", None]
    assert values(spark, urls, "string", id_from_url("value")) == [
        "ABCD",
        "ABCDE",
        "ABCDEFG",
        "AB",
        "",
        None,
    ]
    assert values(spark, urls, "string", id_from_url("value", 5)) == [
        "/ABCD",
        "ABCDE",
        "CDEFG",
        "AB",
        "x/",
        None,
    ]


def test_parse_instant_requires_valid_date_time_and_utc_offset(spark):
    valid = [
        "2025-07-01T12:00:00.5Z",
        "2025-07-01T04:00:00.500-08:00",
        "2025-07-01T17:30:00.5+0530",
    ]
    invalid = [
        "2025-07-01T12:00:00",
        "2025-02-30T00:00:00Z",
        "2025",
        "unknown",
        " 2025-07-01T12:00:00Z",
        "",
        None,
    ]
    parsed = values(spark, valid + invalid, "string", times.parse_instant("value"))
    assert parsed == [at("2025-07-01 12:00:00.5")] * len(valid) + [None] * len(invalid)
    assert values(
        spark, ["2025-07-01T04:00-08"], "string", times.parse_instant("value")
    ) == [at("2025-07-01 12:00")]


def test_previous_day_bounds_cover_previous_utc_day(spark):
    start, end = times.previous_day_bounds(col("value"))
    run_timestamps = [at("2024-03-01 00:00"), at("2024-03-01 23:59:59.9")]
    assert values(spark, run_timestamps, "timestamp", start) == [at("2024-02-29")] * 2
    assert (
        values(spark, run_timestamps, "timestamp", end)
        == [at("2024-02-29 23:59:59")] * 2
    )


@pytest.mark.parametrize(
    ("style", "expected"),
    [
        ("iso", ["2025-10-05T02:30:00Z", "1969-12-31T23:59:59.5Z", None]),
        ("stamp", ["2025-10-05 02:30:00", "1969-12-31 23:59:59.5", None]),
        ("day", ["20251005", "19691231", None]),
    ],
)
def test_timestamps_are_formatted_in_utc(spark, style, expected):
    # The first wall-clock time does not exist in the session time zone because it falls in the DST gap.
    timestamps = [at("2025-10-05 02:30"), at("1969-12-31 23:59:59.5"), None]
    assert (
        values(spark, timestamps, "timestamp", times.format_timestamp("value", style))
        == expected
    )


def test_pre_epoch_timestamps_are_floored(spark):
    timestamps = [at("1969-12-31 23:59:59.5")]
    assert values(spark, timestamps, "timestamp", times.utc_date("value")) == [
        date(1969, 12, 31)
    ]
    assert values(spark, timestamps, "timestamp", times.utc_hour("value")) == [
        at("1969-12-31 23:00")
    ]
    assert values(
        spark, timestamps, "timestamp", times.truncate_to_seconds("value")
    ) == [at("1969-12-31 23:59:59")]


def test_is_date_time_does_not_require_seconds(spark):
    inputs = [
        "2025-06-08T10:30Z",
        "2025-06-08 10:30",
        "2025-06-08T25:30Z",
        "2025-06-08T10",
    ]
    assert values(spark, inputs, "string", times.is_date_time(col("value"))) == [
        True,
        True,
        False,
        False,
    ]
