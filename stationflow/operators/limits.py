"""Filters and limits that the API applies to live requests and Spark applies during replay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    lit,
    row_number,
    spark_partition_id,
    timestamp_seconds,
    unix_seconds,
)

from stationflow.functions.times import TimestampLike, to_instant

States = str | Sequence[str] | None

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def parse_state_codes(states: str | Sequence[str]) -> list[str]:
    """Return the distinct codes in a list or comma-separated string, preserving whitespace and case."""
    return list(dict.fromkeys(states.split(",") if isinstance(states, str) else states))


def filter_by_state(
    df: DataFrame, states: States, column: str = "request_key"
) -> DataFrame:
    """Filter to the given states; ``None`` keeps all rows. A stored listing's state is its request key."""
    return (
        df if states is None else df.filter(col(column).isin(parse_state_codes(states)))
    )


def filter_by_time_range(
    df: DataFrame,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
    column: str = "observationTime",
) -> DataFrame:
    """Filter to a time range with optional, inclusive bounds."""
    return df.filter(in_time_range(start, end, column))


def in_time_range(
    start: TimestampLike | None,
    end: TimestampLike | None,
    column: str = "observationTime",
) -> Column:
    """Return a predicate for a time range with optional, inclusive bounds.

    The end bound includes its entire second, so 23:59:59.5 falls within a day ending at 23:59:59. The
    column is compared untransformed so that predicate pushdown can skip data using file statistics.
    """
    predicate = lit(True)
    if start is not None:
        predicate &= col(column) >= to_instant(start)
    if end is not None:
        predicate &= col(column) < timestamp_seconds(unix_seconds(to_instant(end)) + 1)
    return predicate


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    place: str | None = None,
) -> DataFrame:
    """Return the first ``limit`` rows per group. ``place`` names an optional 1-based row number column.

    The limit is applied within each partition before the shuffle, so a skewed group is never sent in
    full to one task. Spark does this automatically up to a threshold; larger limits are handled here.
    """

    def rank_and_limit(
        input_df: DataFrame, partition_cols: Sequence[Column | str]
    ) -> DataFrame:
        ranked = input_df.withColumn(
            "_place",
            row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by)),
        )
        return ranked.filter(col("_place") <= limit)

    if limit > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        df = rank_and_limit(
            df.withColumn("_task", spark_partition_id()), [*keys, "_task"]
        ).drop("_task")
    top_rows = rank_and_limit(df, keys)
    return (
        top_rows.withColumnRenamed("_place", place)
        if place
        else top_rows.drop("_place")
    )


def station_limit(stations: DataFrame, limit: int | None) -> DataFrame:
    """Keep up to ``limit`` station records per run across all states, choosing the smallest ids."""
    if limit is None:
        return stations
    return top_n_per_group(
        stations,
        ["run_ts"],
        [asc_nulls_last("stationIdentifier"), "response_id", "pos"],
        limit,
    )


def limit_per_station(observations: DataFrame, limit: int | None) -> DataFrame:
    """Keep the latest ``limit`` observation records per run and requested station."""
    if limit is None:
        return observations
    newest_first = [desc("observationTime"), "response_id", "pos"]
    return top_n_per_group(observations, ["run_ts", "request_key"], newest_first, limit)
