"""Request, fetch and lookup queries over the feed export in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from stationflow.dataset import FeedExport
from stationflow.functions.times import TimestampLike, previous_day_bounds
from stationflow.operators import keys
from stationflow.operators.records import is_accepted
from stationflow.schemas import COUNTY, STATION
from stationflow.sinks.warehouse import Warehouse
from stationflow.sources import lookups
from stationflow.sources.feeds import StoredFeed
from stationflow.sources.fetch import RetryPolicy, Service, fetch_and_store
from stationflow.sources.replay import ReplayService
from stationflow.sources.request_table import plan_requests, prepare_requests
from stationflow.sources.web import WebService

# Placeholder on a reserved domain that does not resolve; pass the real service's URL instead.
EXAMPLE_BASE_URL = "https://api.example.test/"
NEXT_RUN = "2025-07-14T00:30:00Z"

_PROVENANCE_COLUMNS = ("run_ts", "request_key", "response_id", "pos")


def request_plan(
    spark: SparkSession,
    data_dir: str,
    base_url: str = EXAMPLE_BASE_URL,
    run_ts: TimestampLike = NEXT_RUN,
    limit: int = 100,
) -> DataFrame:
    """Plan the next run's requests from the ids referenced by the landed stations and counties."""
    export = FeedExport(spark, data_dir)
    return plan_requests(
        export.landed(STATION), export.landed(COUNTY), base_url, run_ts, limit
    )


def fetch_replay_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every stored observation request with up to three attempts, and return each request's outcome."""
    stored_responses = FeedExport(spark, data_dir).table("observation_responses")
    requests = stored_responses.select("run_ts", "url").distinct()
    responses = fetch_and_store(
        requests, ReplayService(stored_responses), Warehouse.disposable(spark)
    )
    return _select_request_outcomes(
        responses, "run_ts", "url", "attempts", "response_id"
    )


def rest_fetch_live(
    spark: SparkSession,
    data_dir: str,
    base_url: str = EXAMPLE_BASE_URL,
    run_ts: TimestampLike = NEXT_RUN,
    service: Service = WebService(timeout_seconds=10),
) -> DataFrame:
    """Send the next run's requests from the executors, store every response and return each request's outcome."""
    requests = prepare_requests(request_plan(spark, data_dir, base_url, run_ts), run_ts)
    responses = fetch_and_store(
        requests, service, Warehouse.disposable(spark), RetryPolicy(pause_seconds=0.25)
    )
    return _select_request_outcomes(
        responses, "endpoint", "request_key", "url", "attempts"
    )


def station_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's station records, keyed by the state they were listed for."""
    stations = lookups.station_listing(_build_stored_feed(spark, data_dir)).records
    return stations.select(
        *_PROVENANCE_COLUMNS, "stationIdentifier", "name", "county", "timeZone"
    )


def distinct_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct station ids that each run must request observations for."""
    return keys.distinct_station_ids(station_listing(spark, data_dir))


def distinct_county_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct county ids that each run must look up for its stations."""
    return keys.distinct_county_ids(station_listing(spark, data_dir))


def county_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the county records referenced by each run's stations."""
    counties = lookups.county_lookup(
        distinct_county_ids(spark, data_dir), _build_stored_feed(spark, data_dir)
    )
    return counties.records.select(*_PROVENANCE_COLUMNS, *COUNTY.header)


def distinct_office_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct forecast office ids that each run must look up for its counties."""
    return keys.distinct_office_ids(county_lookup(spark, data_dir))


def office_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the forecast office records referenced by the counties of each run's stations."""
    offices = lookups.office_lookup(
        distinct_office_ids(spark, data_dir), _build_stored_feed(spark, data_dir)
    )
    return offices.records.select(*_PROVENANCE_COLUMNS, "id", "name")


def observation_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the observation records for each run's stations on the day before the run."""
    start, end = previous_day_bounds(col("run_ts"))
    observations = lookups.observation_lookup(
        distinct_station_ids(spark, data_dir),
        _build_stored_feed(spark, data_dir),
        start,
        end,
    )
    return observations.records.select(
        *_PROVENANCE_COLUMNS, "station", "observationTime", "textDescription"
    )


def _build_stored_feed(spark: SparkSession, data_dir: str) -> StoredFeed:
    return StoredFeed(FeedExport(spark, data_dir).responses)


def _select_request_outcomes(responses: DataFrame, *id_cols: str) -> DataFrame:
    return responses.withColumnRenamed("attempt", "attempts").select(
        *id_cols,
        "status",
        "reason",
        length("body").alias("body_length"),
        is_accepted().alias("accepted"),
    )
