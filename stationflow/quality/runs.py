"""Summary metrics for each ingestion run: requests, failures and records expected to land."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from stationflow.functions.times import parse_instant, previous_day_bounds
from stationflow.operators.joins import join_lookup
from stationflow.operators.keys import (
    REQUEST_KEY,
    distinct_county_ids,
    distinct_office_ids,
    distinct_station_ids,
)
from stationflow.operators.limits import in_time_range
from stationflow.operators.records import is_accepted, union_batches, unpack_responses
from stationflow.schemas import COUNTY, ENTITIES, OBSERVATION, OFFICE, STATION, Entity
from stationflow.session import run_concurrently
from stationflow.storage import materialize

_LINK_FIELDS = {STATION: ("stationIdentifier", "county"), COUNTY: ("forecastOffice",)}


def summarize_runs(responses: Callable[[Entity], DataFrame]) -> DataFrame:
    """Count requests, retries, rejects by cause, records and landed records per run and endpoint.

    A run lands all its stations, the counties and offices they reference, and their observations from
    the previous day. Each response body is parsed once and aggregated to counts in the same task.
    """
    spark = responses(STATION).sparkSession
    counts = dict(
        zip(
            ENTITIES,
            run_concurrently(
                spark,
                *(
                    partial(_count_outcomes, responses(entity), entity)
                    for entity in ENTITIES
                ),
            ),
        )
    )
    requested_keys = {
        STATION: counts[STATION].select(*REQUEST_KEY).distinct(),
        COUNTY: distinct_county_ids(counts[STATION]),
        OBSERVATION: distinct_station_ids(counts[STATION]),
    }
    requested_keys[OFFICE] = distinct_office_ids(
        join_lookup(counts[COUNTY], requested_keys[COUNTY], REQUEST_KEY, "left_semi")
    )

    def summarize_entity(entity: Entity) -> DataFrame:
        request_stats = (
            responses(entity)
            .groupBy("run_ts", lit(entity.name).alias("endpoint"))
            .agg(
                count_distinct("url").alias("requests"),
                (count("*") - count_distinct("url")).alias("retries"),
                count_if(~is_accepted()).alias("status_rejects"),
            )
        )
        flagged = join_lookup(
            counts[entity],
            requested_keys[entity].withColumn("asked", lit(1)),
            REQUEST_KEY,
            "left",
        )
        outcome_stats = flagged.groupBy("run_ts").agg(
            *(
                F.sum(name).alias(name)
                for name in ("body_rejects", "record_rejects", "records")
            ),
            F.sum(col("due") * col("asked")).alias("landed_records"),
        )
        return request_stats.join(outcome_stats, "run_ts", "left").fillna(0)

    return union_batches(*map(summarize_entity, ENTITIES))


def _count_outcomes(responses: DataFrame, entity: Entity) -> DataFrame:
    """Count records and rejects, grouped by run, request key and the entity's link fields."""
    link_columns = {name: col("record")[name] for name in _LINK_FIELDS.get(entity, ())}
    outcomes = unpack_responses(responses).withColumns(
        {**link_columns, "time": parse_instant(col("record")["timestamp"])}
    )
    is_record = col("cause").isNull()
    in_load_window = (
        in_time_range(*previous_day_bounds(col("run_ts")), "time")
        if entity is OBSERVATION
        else lit(True)
    )
    counts = outcomes.groupBy(*REQUEST_KEY, *link_columns).agg(
        *(
            count_if(col("cause") == cause).alias(f"{cause}_rejects")
            for cause in ("body", "record")
        ),
        count_if(is_record).alias("records"),
        count_if(is_record & in_load_window).alias("due"),
    )
    return materialize(counts, "tally")
