from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from stationflow.operators.limits import (
    top_n_per_group,
    filter_by_state,
    station_limit,
    filter_by_time_range,
)
from tests.comparing import collect_sorted_rows
from tests.feeds import RUN_TS, at, make_df


def test_states_are_matched_exactly(spark):
    listings_df = make_df(
        spark, [("CA",), ("AZ",), ("ca",), ("NV",)], "request_key string"
    )
    assert collect_sorted_rows(filter_by_state(listings_df, "CA, AZ")) == [("CA",)]
    assert collect_sorted_rows(filter_by_state(listings_df, ["CA", "AZ"])) == [
        ("AZ",),
        ("CA",),
    ]
    assert filter_by_state(listings_df, None).count() == 4


def test_time_range_includes_entire_last_second(spark):
    in_range_rows = [
        (at("2025-07-01 00:00"),),
        (at("2025-07-01 23:59:59"),),
        (at("2025-07-01 23:59:59.5"),),
    ]
    out_of_range_rows = [
        (at("2025-06-30 23:59:59.9"),),
        (at("2025-07-02 00:00"),),
        (None,),
    ]
    df = make_df(spark, in_range_rows + out_of_range_rows, "observationTime timestamp")
    assert (
        collect_sorted_rows(
            filter_by_time_range(df, "2025-07-01T00:00:00Z", at("2025-07-01 23:59:59"))
        )
        == in_range_rows
    )
    assert filter_by_time_range(df, start="2025-07-01").count() == 4
    assert filter_by_time_range(df).count() == 6


def test_station_limit_orders_by_id_ascending_with_nulls_last(spark):
    rows = [
        (RUN_TS, None, 1, 0),
        (RUN_TS, "B", 1, 1),
        (RUN_TS, "A", 2, 0),
        (RUN_TS, "B", 0, 5),
    ]
    stations_df = make_df(
        spark,
        rows,
        "run_ts timestamp, stationIdentifier string, response_id bigint, pos int",
    )
    assert collect_sorted_rows(station_limit(stations_df, 2)) == [
        (RUN_TS, "A", 2, 0),
        (RUN_TS, "B", 0, 5),
    ]


@pytest.mark.parametrize("limit", [0, 3, 1500])
def test_top_n_per_group_below_and_above_window_group_limit_threshold(spark, limit):
    df = spark.range(0, 12_000, numPartitions=3).withColumn("key", col("id") % 2)
    top_n_df = top_n_per_group(df, ["key"], ["id"], limit, place="place")
    assert collect_sorted_rows(top_n_df) == [
        (row_id, row_id % 2, row_id // 2 + 1) for row_id in range(2 * limit)
    ]
