"""Tests that results do not depend on how large groups are partitioned."""

from __future__ import annotations

import bisect
import random
import statistics
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id, timestamp_seconds, unix_seconds

from stationflow.analytics import queries as analytics
from stationflow.analytics.baselines import compute_clipped_baselines
from stationflow.analytics.stations import resample, rolling_day
from stationflow.dataset import FeedExport
from stationflow.operators.medians import compute_group_medians
from stationflow.operators.series import temperature_series
from stationflow.quality import queries as quality
from stationflow.quality.sensors import find_gaps, find_spikes, find_stuck_runs
from stationflow.schemas import TEMPERATURE
from stationflow.sources.archive import parse_archive_rows
from stationflow.specs import load_query_sql
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.feeds import at, make_df


@pytest.mark.parametrize(
    "slot", [timedelta(minutes=50), timedelta(hours=7), timedelta(days=400)], ids=str
)
def test_results_are_independent_of_time_bucket_size(spark, exports, slot):
    observations = FeedExport(spark, str(exports["awkward"])).observations(TEMPERATURE)
    series = temperature_series(observations)
    results = {
        quality.reporting_gaps: find_gaps(observations, slot=slot),
        quality.stuck_sensor_runs: find_stuck_runs(series, slot=slot),
        quality.temperature_spikes: find_spikes(series, slot=slot),
        analytics.hourly_temperature_grid: resample(series, slot=slot),
    }
    for query, result_df in results.items():
        assert not result_df.isEmpty()
        assert_matches_sql(result_df, load_query_sql(query), exports["awkward"])


@pytest.mark.parametrize(
    "slot", [timedelta(minutes=20), timedelta(hours=12), timedelta(days=1)], ids=str
)
def test_rolling_day_is_independent_of_time_bucket_size(spark, exports, slot):
    series = temperature_series(
        FeedExport(spark, str(exports["awkward"])).observations(TEMPERATURE)
    )
    assert_matches_sql(
        rolling_day(series, slot),
        load_query_sql(analytics.rolling_day_temperature),
        exports["awkward"],
    )


def test_rolling_day_window_spans_sparse_and_dense_periods(spark):
    rng, day_seconds = random.Random(1), 86_400
    base_timestamps = range(-40 * day_seconds, 40 * day_seconds, 7_200)
    # Epoch second 0 is a period boundary, so one burst makes the earlier period dense and the other the later one.
    timestamps_by_station = {
        "steady": base_timestamps,
        "before": {*base_timestamps, *range(-day_seconds, 0, 8)},
        "after": {*base_timestamps, *range(0, day_seconds, 8)},
    }
    expected = []
    for station_id, timestamps in timestamps_by_station.items():
        timestamps, values = sorted(timestamps), np.array(
            [rng.uniform(-9, 30) for _ in timestamps]
        )
        for end, ts in enumerate(timestamps):
            window = values[bisect.bisect(timestamps, ts - day_seconds) : end + 1]
            expected.append(
                (
                    station_id,
                    ts,
                    values[end],
                    len(window),
                    window.min(),
                    window.max(),
                    window.mean(),
                )
            )
    series = make_df(
        spark,
        [row[:3] for row in expected],
        "stationId string, observationTime bigint, tempInDegC double",
    )
    rolling_df = rolling_day(
        series.withColumn("observationTime", timestamp_seconds("observationTime"))
    )
    assert_same_rows(
        collect_sorted_rows(
            rolling_df.withColumn("observationTime", unix_seconds("observationTime"))
        ),
        expected,
    )


def test_rolling_day_keeps_null_station_ids_null_readings_and_duplicates(spark):
    noon = at("2025-07-01 12:00")
    afternoon = at("2025-07-01 15:00")
    expected = [
        (None, noon, 1.0, 1, 1.0, 1.0, 1.0),
        (None, afternoon, 3.0, 2, 1.0, 3.0, 2.0),
        ("", noon, None, 1, None, None, None),
        ("A", noon, 5.0, 1, 5.0, 5.0, 5.0),
        ("A", noon, 5.0, 2, 5.0, 5.0, 5.0),
    ]
    schema = "stationId string, observationTime timestamp, tempInDegC double"
    assert (
        collect_sorted_rows(
            rolling_day(make_df(spark, [row[:3] for row in expected], schema))
        )
        == expected
    )
    assert collect_sorted_rows(
        rolling_day(make_df(spark, [("A", None, 5.0)], schema)), "stationId"
    ) == [("A",)]
    assert collect_sorted_rows(rolling_day(make_df(spark, [], schema))) == []


@pytest.mark.parametrize("job", [rolling_day, find_spikes])
def test_dense_day_is_distributed_across_partitions(spark, job):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    series = session.range(20_000).selectExpr(
        "concat('A', id div 20000) stationId",
        "timestamp_seconds(4 * id) observationTime",
        "id % 2 * 9D tempInDegC",
    )
    rows_per_partition = Counter(
        collect_sorted_rows(
            job(series).withColumn("task", spark_partition_id()).filter("hash(*) != 0"),
            "task",
        )
    )
    assert (
        rows_per_partition.total() >= 19_998
        and max(rows_per_partition.values()) < 4_000
    )


def test_archive_rows_are_independent_of_large_file_threshold(spark, exports):
    files = FeedExport(spark, str(exports["awkward"])).archive()
    assert collect_sorted_rows(
        parse_archive_rows(files, large_file_bytes=1_000)
    ) == collect_sorted_rows(parse_archive_rows(files))


@pytest.mark.parametrize("band_width", [0.01, 1.0, 1000.0])
def test_group_medians_are_independent_of_band_width(spark, band_width):
    rng = random.Random(1)
    groups = {
        size: [rng.choice([rng.uniform(-5, 5), 0.0, 2.0]) for _ in range(size)]
        for size in range(1, 40)
    }
    df = make_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key int, value double",
    )
    expected = [
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    ]
    assert_same_rows(
        collect_sorted_rows(compute_group_medians(df, ["key"], "value", band_width)),
        expected,
    )


@pytest.mark.parametrize("max_array_size", [2, 1000])
def test_array_and_table_based_sigma_clipping_match_python_reference(
    spark, max_array_size
):
    readings_by_station = {
        "constant": [0.1] * 30,
        "single": [5.0],
        "one spike": [20.0, 21.0] * 15 + [1e12],
        "more outliers than passes": [0.0, 1.0] * 15
        + [10.0**power for power in range(1, 14)],
    }
    expected = []
    for station_id, readings in readings_by_station.items():
        inliers, passes = readings, 0
        for _ in range(10):
            mean, threshold = (
                statistics.fmean(inliers),
                3 * statistics.pstdev(inliers) + 1e-6,
            )
            next_inliers = [
                reading for reading in inliers if abs(reading - mean) <= threshold
            ]
            inliers, passes = next_inliers, passes + (len(next_inliers) < len(inliers))
        expected.append(
            (
                station_id,
                len(readings),
                len(inliers),
                passes,
                statistics.fmean(inliers),
                statistics.pstdev(inliers),
            )
        )

    rows = [
        (station_id, reading)
        for station_id, readings in readings_by_station.items()
        for reading in readings
    ]
    series = make_df(spark, rows, "stationId string, tempInDegC double")
    assert_same_rows(
        collect_sorted_rows(
            compute_clipped_baselines(series, max_array_size=max_array_size)
        ),
        expected,
    )
