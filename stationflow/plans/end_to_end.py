"""End-to-end pipeline from API responses to warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence

from stationflow.functions.times import TimestampLike
from stationflow.operators.limits import States
from stationflow.plans.ingest import IngestResult, ingest
from stationflow.plans.landing import LandingArea
from stationflow.plans.process import process
from stationflow.schemas import ENTITIES, Entity
from stationflow.sinks.warehouse import Warehouse
from stationflow.sources.feeds import Feed


def ingest_and_process(
    feed: Feed,
    landing: LandingArea,
    warehouse: Warehouse,
    run_ts: TimestampLike | None = None,
    states: States = None,
    station_limit: int | None = None,
    observation_limit: int | None = None,
    entities: Sequence[Entity] = ENTITIES,
    station_id_width: int | None = None,
) -> IngestResult:
    """Ingest the feed, then load the landing area into the warehouse.

    By default, the entire station network is ingested without limits. Safe to rerun.
    """
    result = ingest(
        feed, landing, run_ts, states, station_limit, observation_limit, entities
    )
    process(landing, warehouse, entities, station_id_width=station_id_width)
    return result
