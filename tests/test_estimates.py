"""Tests that sketches and samples stay within their error bounds relative to exact results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from stationflow.analytics import queries
from stationflow.analytics.sketches import (
    estimate_busiest_stations,
    estimate_reporting_stations,
)
from stationflow.analytics.stations import sample_per_station
from stationflow.specs import prepend_definitions
from tests.comparing import collect_sorted_rows, sql_rows
from tests.feeds import make_df


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request, exports):
    return exports[request.param]


def query_exact_rows(folder, definition, columns):
    return sql_rows(
        prepend_definitions(
            f"-- uses: {definition}\nSELECT {columns} FROM {definition}"
        ),
        folder,
    )


def test_approx_reporting_stations_within_error_bounds(spark, folder):
    stations_by_day = defaultdict(list)
    for day, station in query_exact_rows(folder, "reports", "obs_date, stationId"):
        stations_by_day[day].append(station)
    estimates = collect_sorted_rows(
        queries.approx_reporting_stations(spark, str(folder))
    )
    assert [row[:2] for row in estimates] == [
        (day, len(ids)) for day, ids in stations_by_day.items()
    ]
    for day, _, daily_estimate, weekly_estimate in estimates:
        weekly_stations = {
            station
            for offset in range(7)
            for station in stations_by_day.get(day - timedelta(days=offset), [])
        }
        assert daily_estimate == pytest.approx(len(set(stations_by_day[day])), rel=0.05)
        assert weekly_estimate == pytest.approx(len(weekly_stations), rel=0.05)


def test_approx_quantiles_within_error_bounds(spark, folder):
    readings = defaultdict(list)
    for day, quantity, value in query_exact_rows(
        folder, "measurements", "observationTime::DATE, quantity, reading"
    ):
        if None not in (day, value) and quantity != "elevation":
            readings[day, quantity].append(value)
    estimates = collect_sorted_rows(
        queries.approx_reading_quantiles(spark, str(folder))
    )
    assert [row[:3] for row in estimates] == [
        (*key, len(values)) for key, values in readings.items()
    ]
    for day, quantity, count, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.05, 0.5, 0.95), quantiles):
            assert (
                sum(value < estimate for value in readings[day, quantity])
                <= (probability + 0.01) * count + 1
            )
            assert (
                sum(value <= estimate for value in readings[day, quantity])
                >= (probability - 0.01) * count - 1
            )


def test_approx_busiest_stations_within_error_bounds(spark, folder):
    rows = [
        row
        for row in query_exact_rows(folder, "observations", "file_day, stationId")
        if row[1] is not None
    ]
    exact_counts = Counter(rows)
    daily_totals = Counter(day for day, _ in rows)
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            queries.approx_busiest_stations(spark, str(folder))
        )
    }
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * daily_totals[key[0]]
    } <= heavy_hitters.keys()
    for key, (day_rows, estimate) in heavy_hitters.items():
        assert day_rows == daily_totals[key[0]]
        assert (
            exact_counts[key] >= 0.005 * day_rows >= abs(estimate - exact_counts[key])
        )


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    row_id = col("id")
    station = (
        when(row_id % 3 == 0, "hot")
        .when(row_id % 99 == 1, "busy")
        .otherwise(row_id.cast("string"))
    )
    time_columns = {
        "file_day": lit("20250701"),
        "observationTime": timestamp_seconds(lit(0)),
    }
    df = spark.range(0, 297_000, numPartitions=5).withColumns(
        {"station": station, "stationId": station, **time_columns}
    )
    heavy_hitters = dict(
        collect_sorted_rows(
            estimate_busiest_stations(df), "stationId", "estimated_rows"
        )
    )
    assert heavy_hitters == pytest.approx({"hot": 99_000, "busy": 3_000}, abs=297)
    assert estimate_reporting_stations(df).first().day_stations == pytest.approx(
        195_002, rel=0.03
    )


def test_station_sample_is_balanced_uniform_and_deterministic(spark, folder):
    points = query_exact_rows(folder, "series", "*")
    series = defaultdict(list)
    for station, *point in points:
        series[station].append(point)
    sample = collect_sorted_rows(queries.station_balanced_sample(spark, str(folder)))
    assert len(set(sample)) == len(sample)
    assert Counter(row[0] for row in sample) == {
        station: min(24, len(readings)) for station, readings in series.items()
    }
    assert all(size == len(series[station]) for station, _, _, size in sample)

    relative_ranks = [
        (series[station].index([time, value]) + 0.5) / size
        for station, time, value, size in sample
    ]
    assert abs(sum(relative_ranks) - 0.5 * len(relative_ranks)) <= 1.5 * math.sqrt(
        len(relative_ranks)
    )
    reversed_df = make_df(
        spark,
        points[::-1],
        "stationId string, observationTime timestamp, tempInDegC double",
    )
    assert collect_sorted_rows(sample_per_station(reversed_df.repartition(5))) == sample
