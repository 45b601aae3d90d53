"""Daily ingestion of stations, their counties, those counties' offices and the previous day's observations.

Every step is keyed by ``run_ts``, so replaying a year of stored runs takes the same few Spark jobs as
a single run, and leaves the landing area in the same state as executing the runs sequentially.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from stationflow.functions.times import (
    TimestampLike,
    format_timestamp,
    previous_day_bounds,
)
from stationflow.operators.headers import with_ingestion_timestamp
from stationflow.operators.keys import (
    distinct_county_ids,
    distinct_office_ids,
    distinct_station_ids,
)
from stationflow.operators.limits import States
from stationflow.plans.discovered import land_all_fields
from stationflow.plans.landing import LandingArea
from stationflow.schemas import (
    COUNTY,
    ENTITIES,
    FILE_DAY,
    OBSERVATION,
    OFFICE,
    STATION,
    Entity,
)
from stationflow.session import run_concurrently
from stationflow.sinks.runs import collect_run_times, store_by_run
from stationflow.sources.feeds import Feed
from stationflow.sources.lookups import (
    LookupResult,
    county_lookup,
    observation_lookup,
    office_lookup,
    station_listing,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """The result of an ingestion.

    Attributes:
        lookups: The selected records and the rejects for each entity that was looked up.
        runs: The timestamps of all runs.
        runs_without_stations: The timestamps of runs with no station id to request observations for.
    """

    lookups: dict[Entity, LookupResult]
    runs: list[str]
    runs_without_stations: list[str]


def ingest(
    feed: Feed,
    landing: LandingArea,
    run_ts: TimestampLike | None = None,
    states: States = "CA",
    station_limit: int | None = 10,
    observation_limit: int | None = 100,
    entities: Collection[Entity] = ENTITIES,
    all_fields: bool = False,
) -> IngestResult:
    """Ingest the stations in ``states``, their linked entities and their observations for the day before ``run_ts``.

    Pass ``None`` to disable the state filter or a limit. ``entities`` selects what is written; upstream
    entities are still looked up. Failures are recorded in the landing area's rejects and do not abort
    the run. A snapshot or day with no new records keeps its existing data. Writes are idempotent, so
    an interrupted run can simply be restarted.

    With ``all_fields``, each snapshot and day gets a column for every field in its records,
    instead of the entity's declared header.
    """
    feed = feed.for_run(run_ts)
    stations, runs = run_concurrently(
        landing.spark,
        lambda: station_listing(feed, states, station_limit, all_fields),
        lambda: feed.runs,
    )

    def fetch_linked_entities() -> dict[Entity, LookupResult]:
        lookups = {}
        if COUNTY in entities or OFFICE in entities:
            lookups[COUNTY] = county_lookup(
                distinct_county_ids(stations.records), feed, all_fields
            )
        if OFFICE in entities:
            lookups[OFFICE] = office_lookup(
                distinct_office_ids(lookups[COUNTY].records), feed, all_fields
            )
        return lookups

    def fetch_observations() -> dict[Entity, LookupResult]:
        if OBSERVATION not in entities:
            return {}
        station_ids, (start, end) = distinct_station_ids(
            stations.records
        ), previous_day_bounds(col("run_ts"))
        result = observation_lookup(
            station_ids,
            feed,
            start,
            end,
            observation_limit,
            all_fields,
            ids_required=False,
        )
        return {OBSERVATION: result}

    def fetch_and_write(
        fetch: Callable[[], dict[Entity, LookupResult]],
    ) -> dict[Entity, LookupResult]:
        lookups = fetch()
        run_concurrently(
            landing.spark,
            *(
                partial(_write_to_landing, entity, lookups[entity], landing, all_fields)
                for entity in lookups
                if entity in entities
            ),
            *(
                partial(_log_rejects, entity, lookups[entity].rejects, landing, runs)
                for entity in lookups
            ),
        )
        return lookups

    station_results, linked_results, observation_results, runs_without_stations = (
        run_concurrently(
            landing.spark,
            *(
                partial(fetch_and_write, fetch)
                for fetch in (
                    lambda: {STATION: stations},
                    fetch_linked_entities,
                    fetch_observations,
                )
            ),
            partial(_report_runs_without_stations, stations, runs),
        )
    )
    return IngestResult(
        {**station_results, **linked_results, **observation_results},
        runs,
        runs_without_stations,
    )


def _write_to_landing(
    entity: Entity, found: LookupResult, landing: LandingArea, all_fields: bool
) -> None:
    """Write the records of the latest non-empty run. For observations, the run is selected per day."""
    run_col = col("run_ts")
    day_col = (
        format_timestamp(previous_day_bounds(run_col)[0], "day")
        if entity is OBSERVATION
        else lit(None).cast("string")
    )
    latest_micros = (
        found.candidates.groupBy(day_col).agg(unix_micros(F.max(run_col))).collect()
    )
    latest_runs = {day: timestamp_micros(lit(micros)) for day, micros in latest_micros}
    records = with_ingestion_timestamp(found.records, run_col)
    if not latest_runs:
        log.warning(
            "No %s records were found; what has landed before is kept.", entity.name
        )
    elif all_fields:
        write_tasks = (
            partial(
                land_all_fields,
                records.filter(run_col == latest_runs[day]),
                landing.path(entity, day),
            )
            for day in latest_runs
        )
        run_concurrently(landing.spark, *write_tasks)
    else:
        landing.write(
            entity,
            records.filter(run_col.isin(list(latest_runs.values()))).withColumn(
                FILE_DAY, day_col
            ),
        )


def _log_rejects(
    entity: Entity, rejects: DataFrame, landing: LandingArea, runs: list[str]
) -> None:
    store_by_run(rejects, landing.rejects, entity.name, runs)
    reject_counts = (
        rejects.groupBy("cause", "status").agg(F.count("*"), F.min("reason")).collect()
    )
    summaries = sorted(
        (
            f"status {status}, {reason}: {count}"
            if cause == "status"
            else f"unusable {cause}: {count}"
        )
        for cause, status, count, reason in reject_counts
    )
    if summaries:
        log.warning(
            "Rejects among the %s responses: %s", entity.name, "; ".join(summaries)
        )


def _report_runs_without_stations(stations: LookupResult, runs: list[str]) -> list[str]:
    run_times = sorted(
        {*runs}
        - {*collect_run_times(stations.records.filter(col("stationIdentifier") != ""))}
    )
    for run_time in run_times:
        log.error(
            "The run of %s found no station id, so it has no observations.", run_time
        )
    return run_times
