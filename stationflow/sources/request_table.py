"""Build request DataFrames with one row per endpoint and key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit, replace, url_encode, when

from stationflow.functions.times import (
    TimestampLike,
    format_timestamp,
    to_instant,
    previous_day_bounds,
)
from stationflow.operators.keys import (
    distinct_county_ids,
    distinct_office_ids,
    distinct_station_ids,
    require_station_ids,
)
from stationflow.operators.records import union_batches
from stationflow.schemas import COUNTY, FILE_DAY, OBSERVATION, OFFICE, Entity

# A query parameter value. A list repeats the parameter, and null omits it.
Parameter = Column | str | float | Sequence[str | float] | None


def build_request_url(
    key: Column,
    base_url: str,
    template: str,
    params: Mapping[str, Parameter] | None = None,
) -> Column:
    """Build a URL from ``base_url``, the template with ``key`` substituted for ``{}``, and the query string."""
    prefix, placeholder, suffix = template.partition("{}")
    url = lit(f"{base_url.rstrip('/')}/{prefix}")
    return append_query_params(
        concat(url, key, lit(suffix)) if placeholder else url, params or {}
    )


def append_query_params(url: Column, params: Mapping[str, Parameter]) -> Column:
    """Append the non-null query parameters. Values are percent-encoded, except for colons."""
    if not params:
        return url
    pairs = (
        concat(
            lit(f"{name}="),
            replace(url_encode(lit(value).cast("string")), lit("%3A"), lit(":")),
        )
        for name, param in params.items()
        for value in (param if isinstance(param, (list, tuple)) else [param])
    )
    query = concat_ws("&", *pairs)
    return when(query == "", url).otherwise(concat(url, lit("?"), query))


def observation_params(
    start: TimestampLike | None, end: TimestampLike | None, limit: int | None
) -> dict[str, Column]:
    """Build the query parameters for an observation request; unspecified ones are null."""

    def format_bound(timestamp: TimestampLike | None) -> Column:
        return (
            lit(None)
            if timestamp is None
            else format_timestamp(to_instant(timestamp), "iso")
        )

    return {
        "start": format_bound(start),
        "end": format_bound(end),
        "limit": lit(limit).cast("int"),
    }


def plan_requests(
    stations: DataFrame,
    counties: DataFrame,
    base_url: str,
    run_ts: TimestampLike,
    limit: int | None = 100,
) -> DataFrame:
    """Plan the next run's county, office and observation requests from the ids in the landed rows.

    Raises ``NoStationIds`` if no station has an id.
    """
    stations, counties = (
        df.withColumn("run_ts", to_instant(run_ts)) for df in (stations, counties)
    )
    station_ids = distinct_station_ids(stations)
    require_station_ids(station_ids)
    start, end = previous_day_bounds(run_ts)
    params = {
        f"{name}_param": value
        for name, value in observation_params(start, end, limit).items()
    }

    def build_requests(entity: Entity, keys: DataFrame) -> DataFrame:
        url = build_request_url(col("request_key"), base_url, entity.url_template)
        return keys.select(
            lit(entity.name).alias("endpoint"), "request_key", url.alias("url")
        )

    return union_batches(
        build_requests(COUNTY, distinct_county_ids(stations)),
        build_requests(OFFICE, distinct_office_ids(counties)),
        build_requests(OBSERVATION, station_ids).withColumns(
            {**params, FILE_DAY: format_timestamp(start, "day")}
        ),
    )


def prepare_requests(plan: DataFrame, run_ts: TimestampLike) -> DataFrame:
    """Convert a request plan to ``endpoint, run_ts, request_key, url``, appending the parameters to the URL."""
    url = append_query_params(
        col("url"), {name: col(f"{name}_param") for name in ("start", "end", "limit")}
    )
    return plan.select(
        "endpoint", to_instant(run_ts).alias("run_ts"), "request_key", url.alias("url")
    )
