"""Tests for the physical plan properties that determine whether jobs scale."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, when

from stationflow.analytics.stations import rolling_day
from stationflow.cli import discover_queries
from stationflow.dataset import FeedExport
from stationflow.operators.joins import join_lookup
from stationflow.operators.keys import distinct_station_ids
from stationflow.operators.records import unpack_responses
from stationflow.quality.sensors import find_stuck_runs
from stationflow.quality.warehouse import log_table_states, profile_tables
from stationflow.schemas import OBSERVATION
from stationflow.sources.feeds import StoredFeed
from stationflow.sources.lookups import station_listing
from tests.comparing import collect_sorted_rows
from tests.feeds import RUN_TS, make_df

# Expected JSON parses per row. These queries have no intermediate writes, so a single plan shows all their work.
EXPECTED_PARSE_COUNTS = {
    "curate_observation": 4,
    "measurements_in_standard_units": 4,
    "unit_and_flag_profile": 4,
    "conflicting_observations": 4,
    "observations_enriched": 3,
    "station_daily_summary": 3,
    "approx_reading_quantiles": 3,
    "lapse_rate_fit": 2,
    "area_daily_rollup": 1,
    "office_hottest_stations": 1,
    "newest_observations_per_station": 1,
    "hourly_temperature_grid": 1,
    "temperature_spikes": 1,
    "stuck_sensor_runs": 1,
    "heat_spells": 1,
    "reporting_gaps": 0,
    "station_daily_completeness": 0,
    "landing_load_audit": 0,
    "office_coverage": 0,
    "orphan_links": 0,
    "response_records": 0,
    "csv_type_inference": 0,
}


def get_plan_string(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_plan_nodes(df) -> list:
    """Return all nodes of the initial physical plan, before execution."""
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    for node in nodes:
        nodes += (node.children().apply(i) for i in range(node.children().size()))
    return nodes


def count_shuffled_rows(df) -> int:
    """Run a query and return the total number of shuffle records written."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    for node in nodes:
        nodes += (node.children().apply(i) for i in range(node.children().size()))
        nodes += [node.plan()] if node.nodeName().endswith("QueryStage") else []
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in nodes
        if node.nodeName() == "Exchange"
    )


@pytest.fixture
def plan_of(spark, exports):
    return lambda name: get_plan_string(
        discover_queries()[name](spark, str(exports["sample"]))
    )


@pytest.mark.parametrize("name", EXPECTED_PARSE_COUNTS)
def test_plan_has_no_python_udfs_cross_joins_or_redundant_json_parsing(plan_of, name):
    plan = plan_of(name)
    assert not any(
        operator in plan
        for operator in (
            "Python",
            "Arrow",
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
        )
    )
    assert plan.count("(allowSingleQuotes,true)") == EXPECTED_PARSE_COUNTS[name]


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    assert "ReadSchema: struct<station:string,obs_timestamp:timestamp>" in plan_of(
        "reporting_gaps"
    )
    assert "EqualNullSafe(status,200)" in plan_of("response_records")


def test_single_run_replay_pushes_down_run_timestamp_filter(spark, exports):
    feed = StoredFeed(FeedExport(spark, str(exports["sample"])).responses).for_run(
        RUN_TS
    )
    keys = make_df(spark, [(RUN_TS, "KAB1")], "run_ts timestamp, request_key string")
    assert "GreaterThanOrEqual(run_ts," in get_plan_string(
        feed.lookup(OBSERVATION, keys, {}, unpack_responses)
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 64 << 20])
@pytest.mark.parametrize("limit", [None, 30])
def test_lookup_does_not_shuffle_response_bodies(
    spark, exports, max_broadcast_bytes, limit
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    export = FeedExport(session, str(exports["awkward"]))
    feed = StoredFeed(
        lambda entity: export.table(f"{entity.name}_responses"),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    keys = distinct_station_ids(station_listing(feed, limit=limit).records)
    actual_df = feed.lookup(OBSERVATION, keys, {}, unpack_responses)
    assert not any(
        "body#" in node.output().toString()
        for node in get_plan_nodes(actual_df)
        if node.nodeName() == "Exchange"
    )
    expected_df = unpack_responses(feed.responses(OBSERVATION).join(keys, keys.columns))
    assert (
        collect_sorted_rows(actual_df, "response_id", "pos")
        == collect_sorted_rows(expected_df, "response_id", "pos")
        != []
    )


def test_rolling_day_reuses_exchange_for_deduplicated_series(spark, exports):
    rolling_df = discover_queries()["rolling_day_temperature"](
        spark, str(exports["awkward"])
    )
    rolling_df.collect()
    assert "ReusedExchange" in get_plan_string(rolling_df)


@pytest.mark.parametrize("stations", [1, 100])
def test_rolling_day_shuffles_hourly_rows_once_regardless_of_history_length(
    spark, stations
):
    series = spark.range(20_000).selectExpr(
        f"concat('A', id % {stations}) stationId",
        f"timestamp_seconds(3600 * (id div {stations})) observationTime",
        "id % 7 * 3D tempInDegC",
    )
    assert 20_000 <= count_shuffled_rows(rolling_day(series)) < 22_000


@pytest.mark.parametrize(
    "name",
    [
        "newest_observations_per_station",
        "station_balanced_sample",
        "office_hottest_stations",
    ],
)
def test_window_group_limit_applies_before_shuffle(plan_of, name):
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in plan_of(name).splitlines()
    )


def test_join_lookup_splits_skewed_partition_when_not_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "32k"
    )
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5_000)
    facts = session.range(0, 150_000, numPartitions=8).withColumn("key", skewed_key)
    joined_df = join_lookup(facts, facts.groupBy("key").count(), "key", "left")
    assert len(joined_df.collect()) == 150_000
    assert "skew=true" in get_plan_string(joined_df)


def test_find_stuck_runs_uses_two_sorts_and_no_aggregation(spark):
    series = spark.range(60).selectExpr(
        "concat('A', id div 60) stationId",
        "timestamp_seconds(600 * id) observationTime",
        "case when id < 4 or id > 31 then double(id) when id < 9 then 0D else double('-0.0') end tempInDegC",
    )
    runs = find_stuck_runs(series)
    node_names = [node.nodeName() for node in get_plan_nodes(runs)]
    assert node_names.count("Sort") == 2 and not any(
        "Aggregate" in name for name in node_names
    )
    actual_df = runs.selectExpr(
        "unix_seconds(run_start)",
        "unix_seconds(run_end)",
        "points",
        "string(tempInDegC)",
    )
    assert collect_sorted_rows(actual_df) == [(4 * 600, 31 * 600, 28, "0.0")]


def test_profile_tables_scans_one_column_at_a_time(spark, warehouse):
    nan = float("nan")
    rows = [
        ("A", 0.0, None),
        ("A", -0.0, None),
        ("a", nan, None),
        ("", nan, None),
        (None, None, None),
    ]
    readings = spark.createDataFrame(
        2 * rows, "station string, reading double, flag string"
    )
    warehouse.overwrite(readings, "readings")
    warehouse.overwrite(readings.select("station").limit(0), "vacant")
    profile = profile_tables(warehouse, ["readings", "vacant"])
    nodes = get_plan_nodes(profile)
    assert collect_sorted_rows(profile) == [
        ("readings", "flag", 10, 0, 0),
        ("readings", "reading", 10, 8, 2),
        ("readings", "station", 10, 8, 3),
        ("vacant", "station", 0, 0, 0),
    ]
    assert "Expand" not in [node.nodeName() for node in nodes]
    assert [
        node.output().size() for node in nodes if node.nodeName().startswith("Scan")
    ] == [1] * 4


def test_profile_tables_scans_and_aggregates_numeric_and_timestamp_columns_once_per_type(
    spark, warehouse
):
    nan = float("nan")
    schema = "low double, seen timestamp, value double, number bigint, landed timestamp"
    rows = [
        (0.0, RUN_TS, 0.0, 2**62, RUN_TS),
        (-0.0, None, nan, 2**62 + 1, RUN_TS),
        (None, None, nan, None, RUN_TS.replace(day=1)),
    ]
    warehouse.overwrite(make_df(spark, 2 * rows, schema), "readings")
    warehouse.overwrite(make_df(spark, [], "low double, high double"), "vacant")
    profile = profile_tables(warehouse, ["vacant", "readings"])
    nodes = get_plan_nodes(profile)
    assert profile.collect() == [
        ("vacant", "low", 0, 0, 0),
        ("vacant", "high", 0, 0, 0),
        ("readings", "low", 6, 4, 1),
        ("readings", "seen", 6, 2, 1),
        ("readings", "value", 6, 6, 2),
        ("readings", "number", 6, 4, 2),
        ("readings", "landed", 6, 6, 2),
    ]
    assert sorted(
        node.output().size()
        for node in nodes
        if node.nodeName().startswith("Scan parquet")
    ) == [1, 2, 2, 2]
    assert [node.nodeName() for node in nodes].count("Exchange") == 2 * len(
        {"double", "timestamp", "bigint"}
    )


def test_log_table_states_uses_one_aggregation_for_all_tables(
    spark, warehouse, monkeypatch
):
    written_dfs = []
    monkeypatch.setattr(
        warehouse, "replace_partitions", lambda df, *_: written_dfs.append(df)
    )
    log_table_states(warehouse, 1)
    observation_rows = [("A", 1.0), ("A", 1.0), ("a", None), (None, 2.0)]
    warehouse.overwrite(
        make_df(spark, observation_rows, "stationId string, tempInDegC double"),
        "observation",
    )
    warehouse.overwrite(
        make_df(spark, [("A",), ("A",), ("",), (None,)], "id string"), "station"
    )
    warehouse.overwrite(make_df(spark, [], "id string"), "county")
    warehouse.overwrite(spark.range(3), "office")
    log_table_states(warehouse, 2)
    (states,) = written_dfs
    node_names = [node.nodeName() for node in get_plan_nodes(states)]
    assert collect_sorted_rows(states) == [
        (2, "county", 0, 0, 0),
        (2, "observation", 4, 2, 3),
        (2, "office", 3, 3, 0),
        (2, "station", 4, 2, 0),
    ]
    assert node_names.count("Exchange") == 2
