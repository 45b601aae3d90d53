"""The processing flow: read the landing folders, curate them and load the four warehouse tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from stationflow.operators.curate import (
    curate_county,
    curate_observation,
    curate_office,
    curate_station,
)
from stationflow.plans.landing import LandingArea
from stationflow.plans.observations import load_observations, replace_days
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
from stationflow.sinks.load_log import log_rows_read, observe_row_count
from stationflow.sinks.warehouse import WRITE_MODES, Warehouse

log = logging.getLogger(__name__)

REPLACE_DAYS = "replace_days"
# Supported load modes per table; the first is the default.
MODES = {
    entity.name: (REPLACE_DAYS, *WRITE_MODES) if entity is OBSERVATION else WRITE_MODES
    for entity in ENTITIES
}

_DIMENSION_TRANSFORMS = {
    STATION: curate_station,
    COUNTY: curate_county,
    OFFICE: curate_office,
}


def process(
    landing: LandingArea,
    warehouse: Warehouse,
    entities: Sequence[Entity] = ENTITIES,
    modes: Mapping[str, str] | None = None,
    station_id_width: int | None = None,
) -> dict[str, int | None]:
    """Load the ``station``, ``county``, ``office`` and ``observation`` tables using the per-table ``modes``.

    ``overwrite``, the default for the first three, replaces both data and schema. ``truncate`` replaces
    the rows and ``append`` adds all landed rows, including those already loaded; both preserve the
    schema. ``replace_days``, the default for ``observation``, overwrites each landed day's partition. Every
    mode creates the table if it is missing, and an unknown mode raises ``ValueError`` before anything is
    loaded. Station ids are truncated only if ``station_id_width`` is set.

    Each folder is read once, without a shuffle. Returns the number of rows read per table, which is also
    written to ``load_log``. A missing folder yields ``None`` and leaves its table unchanged.
    """
    modes = {name: allowed[0] for name, allowed in MODES.items()} | dict(modes or {})
    for name, mode in modes.items():
        if mode not in MODES.get(name, ()):
            raise ValueError(
                f"Unknown mode {mode!r} for the table {name!r}; the modes are {MODES}."
            )

    def load_entity(entity: Entity) -> int | None:
        landed_df = landing.scan(entity)
        if landed_df is None:
            log.warning(
                "Nothing has landed in %s; the table %s stays as it is.",
                landing.path(entity),
                entity.name,
            )
            return None
        landed_df, get_row_count = observe_row_count(landed_df)
        mode = modes[entity.name]
        if entity is OBSERVATION:
            curated = curate_observation(
                landed_df, station_id_width=station_id_width, keep=[FILE_DAY]
            )
            write_observations = (
                replace_days
                if mode == REPLACE_DAYS
                else partial(load_observations, mode=mode)
            )
            write_observations(curated, warehouse)
        else:
            warehouse.load(_DIMENSION_TRANSFORMS[entity](landed_df), entity.name, mode)
        return get_row_count()

    counts = run_concurrently(
        warehouse.spark, *(partial(load_entity, entity) for entity in entities)
    )
    rows_read = {entity.name: count for entity, count in zip(entities, counts)}
    log_rows_read(warehouse, rows_read)
    return rows_read
