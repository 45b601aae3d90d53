"""Look up the records for each feed entity: stations, counties, offices and observations.

With ``all_fields``, the returned records also include ``record``, a map of all their source fields.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stationflow.functions.times import TimestampLike, parse_instant
from stationflow.operators.headers import conform_to_header
from stationflow.operators.keys import require_station_ids
from stationflow.operators.limits import (
    States,
    in_time_range,
    limit_per_station,
    station_limit,
)
from stationflow.operators.records import (
    REJECT_COLUMNS,
    select_records,
    select_rejects,
    unpack_responses,
)
from stationflow.schemas import COUNTY, OBSERVATION, OFFICE, STATION, Entity
from stationflow.sources.feeds import Feed
from stationflow.sources.request_table import observation_params
from stationflow.storage import materialize


@dataclass(frozen=True)
class LookupResult:
    """The records and rejects returned by a lookup.

    Attributes:
        records: The selected records: ``run_ts, request_key, response_id, pos`` and the entity's header columns.
        candidates: The records before any limit is applied; cheaper for checking whether a run found anything.
        rejects: The failed responses, malformed bodies and invalid elements.
    """

    records: DataFrame
    candidates: DataFrame
    rejects: DataFrame


def station_listing(
    feed: Feed,
    states: States = None,
    limit: int | None = None,
    all_fields: bool = False,
) -> LookupResult:
    """List the stations in ``states``, at most ``limit`` per run."""
    stations, rejects = _materialize_records_and_rejects(
        feed.listing(states, limit, partial(_unpack, STATION, all_fields)), STATION
    )
    return LookupResult(station_limit(stations, limit), stations, rejects)


def county_lookup(
    county_ids: DataFrame, feed: Feed, all_fields: bool = False
) -> LookupResult:
    """Look up the record for each county id. Failed requests and unknown ids produce no record."""
    counties, rejects = _materialize_records_and_rejects(
        feed.lookup(COUNTY, county_ids, {}, partial(_unpack, COUNTY, all_fields)),
        COUNTY,
    )
    return LookupResult(counties, counties, rejects)


def office_lookup(
    office_ids: DataFrame, feed: Feed, all_fields: bool = False
) -> LookupResult:
    """Look up the record for each forecast office id. Failed requests and unknown ids produce no record."""
    offices, rejects = _materialize_records_and_rejects(
        feed.lookup(OFFICE, office_ids, {}, partial(_unpack, OFFICE, all_fields)),
        OFFICE,
    )
    return LookupResult(offices, offices, rejects)


def observation_lookup(
    station_ids: DataFrame,
    feed: Feed,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
    limit: int | None = None,
    all_fields: bool = False,
    ids_required: bool = True,
) -> LookupResult:
    """Look up each station's latest ``limit`` observations in the time range, adding ``observationTime``.

    The bounds may be expressions of ``run_ts``. Raises ``NoStationIds`` if ids are required and there are none.
    """

    def unpack_in_range(responses: DataFrame) -> DataFrame:
        parsed = _unpack(OBSERVATION, all_fields, responses).withColumn(
            "observationTime", parse_instant("timestamp")
        )
        return parsed.filter(col("cause").isNotNull() | in_time_range(start, end))

    if ids_required:
        require_station_ids(station_ids)
    unpacked = feed.lookup(
        OBSERVATION, station_ids, observation_params(start, end, limit), unpack_in_range
    )
    observations, rejects = _materialize_records_and_rejects(unpacked, OBSERVATION)
    return LookupResult(limit_per_station(observations, limit), observations, rejects)


def _unpack(entity: Entity, all_fields: bool, responses: DataFrame) -> DataFrame:
    return conform_to_header(
        unpack_responses(responses).select(*REJECT_COLUMNS, "record"),
        entity.header,
        all_fields,
    )


def _materialize_records_and_rejects(
    unpacked: DataFrame, entity: Entity
) -> tuple[DataFrame, DataFrame]:
    """Split rows into records and rejects, materializing first so that downstream steps do not reparse bodies."""
    materialized = materialize(unpacked, entity.folder)
    return select_records(materialized).drop("url", "status", "reason"), select_rejects(
        materialized
    )
