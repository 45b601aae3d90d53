"""Queries that run the write jobs against the feed export in ``data_dir``.

Each uses a temporary landing area or warehouse on shared storage and returns the result. To
persist the output, call the underlying job with your own paths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stationflow.dataset import FeedExport
from stationflow.functions.cells import parse_address, reading
from stationflow.functions.columns import empty_to_null
from stationflow.functions.times import TimestampLike
from stationflow.operators import curate, literal_cells
from stationflow.operators.headers import header_cells, discover_headers
from stationflow.operators.records import (
    REJECT_COLUMNS,
    record_count_column,
    read_records,
    union_batches,
    unpack_responses,
)
from stationflow.plans import backfill, observations, stations
from stationflow.plans.discovered import write_runs_with_headers
from stationflow.plans.end_to_end import ingest_and_process
from stationflow.plans.ingest import ingest
from stationflow.plans.landing import LandingArea
from stationflow.quality.landing import count_landed_cells
from stationflow.schemas import (
    COUNTY,
    ENTITIES,
    FILE_DAY,
    OBS_DATE,
    OBSERVATION,
    OFFICE,
    QUANTITIES,
    INGESTION_TIME,
    STATION,
    TEMPERATURE,
    Entity,
)
from stationflow.sinks.warehouse import Warehouse
from stationflow.sources.feeds import CrawlFeed, StoredFeed
from stationflow.sources.fetch import RetryPolicy
from stationflow.sources.sites import StoredSite
from stationflow.storage import materialize, create_work_folder

_DIMENSION_IDS = {STATION: "stationIdentifier", COUNTY: "id", OFFICE: "id"}


def daily_ingest_deployed(
    spark: SparkSession,
    data_dir: str,
    states: str = "CA,AZ",
    station_limit: int = 50,
    observation_limit: int = 200,
) -> DataFrame:
    """Ingest a limited set of stations for every stored run and list the records that each run selected."""
    feed = StoredFeed(FeedExport(spark, data_dir).responses)
    result = ingest(
        feed,
        LandingArea.disposable(spark),
        None,
        states,
        station_limit,
        observation_limit,
    )
    return union_batches(
        *(
            lookup.records.select(
                "run_ts", *_record_key_columns(entity, "request_key", "observationTime")
            )
            for entity, lookup in result.lookups.items()
        )
    )


def daily_ingest_full_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all stored runs without limits and list the records in the resulting landing area."""
    landing = _build_landing_area(spark, data_dir, *ENTITIES)
    return union_batches(
        *(
            landing.read(entity).select(
                *_record_key_columns(entity, "station", "timestamp"), INGESTION_TIME
            )
            for entity in ENTITIES
        )
    )


def ingest_all_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all stored runs with every source field and count the landed cells per column."""
    return count_landed_cells(
        _build_landing_area(spark, data_dir, *ENTITIES, all_fields=True)
    )


def crawl_all_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl the stored responses in place of the live service and list every attempt with its record count."""
    response_store = Warehouse.disposable(spark)
    feed = CrawlFeed(
        StoredSite(FeedExport(spark, data_dir).responses), response_store, RetryPolicy()
    )
    ingest(
        feed,
        LandingArea.disposable(spark),
        states=None,
        station_limit=None,
        observation_limit=None,
    )
    attempts = (
        response_store.table(f"{entity.name}_responses").withColumn(
            "endpoint", lit(entity.name)
        )
        for entity in ENTITIES
    )
    record_count = record_count_column().alias("records")
    return union_batches(*attempts).select(
        "run_ts", "endpoint", "url", "attempt", "status", record_count
    )


def ingest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stations from all stored runs and read back the resulting CSV snapshot."""
    return _build_landing_area(spark, data_dir, STATION).read(STATION).drop("elevation")


def ingest_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the counties referenced by the listed stations and read back the CSV snapshot."""
    return _build_landing_area(spark, data_dir, COUNTY).read(COUNTY)


def ingest_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the offices referenced by the stations' counties and read back the CSV snapshot."""
    street = empty_to_null(parse_address("address")["streetAddress"]).alias(
        "streetAddress"
    )
    return (
        _build_landing_area(spark, data_dir, OFFICE)
        .read(OFFICE)
        .select(*OFFICE.header, street, INGESTION_TIME)
    )


def ingest_observations(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Ingest each listed station's latest ``limit`` observations for the day before each run and read them back by day."""
    landed_df = _build_landing_area(spark, data_dir, OBSERVATION, limit=limit).read(
        OBSERVATION
    )
    temperature = reading(TEMPERATURE.field, TEMPERATURE).alias("temperature_value")
    return landed_df.select(
        FILE_DAY,
        "station",
        col("timestamp").alias("observationTime"),
        temperature,
        INGESTION_TIME,
    )


def responses_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and process all stored runs and return the observations, with station ids truncated to five characters."""
    feed = StoredFeed(FeedExport(spark, data_dir).responses)
    landing = LandingArea.disposable(spark)
    warehouse = Warehouse.disposable(spark)
    ingest_and_process(
        feed,
        landing,
        warehouse,
        entities=[OBSERVATION],
        station_id_width=STATION.id_width,
    )
    if not warehouse.exists(observations.OBSERVATION_TABLE):
        return curate.curate_observation(landing.read(OBSERVATION))
    return observations.read_time_range(warehouse)


def response_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every failed response, malformed body and invalid element with its raw text, and list them."""
    unpacked_df = unpack_responses(
        FeedExport(spark, data_dir).responses_by_endpoint(*ENTITIES)
    )
    warehouse = Warehouse.disposable(spark)
    warehouse.overwrite(
        unpacked_df.dropna(subset="cause").select("endpoint", *REJECT_COLUMNS), "reject"
    )
    return warehouse.table("reject").drop("run_ts", "request_key", "rejected_text")


def conform_to_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's observation records with its discovered header and report how each cell is populated."""
    records = read_records(
        FeedExport(spark, data_dir).responses(OBSERVATION), as_json=True
    )
    records = materialize(
        records.select("run_ts", "request_key", "response_id", "pos", "record"),
        "records",
    )
    headers = materialize(discover_headers(records), "headers")
    write_runs_with_headers(records, headers, create_work_folder(spark, "landing"))
    return header_cells(records, headers)


def literal_cells_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the landed observations and offices with JSON cells and report the conversion of each distinct cell."""
    export = FeedExport(spark, data_dir)
    warehouse = Warehouse.disposable(spark)
    nested_columns = {
        "landed_observations": [quantity.name for quantity in QUANTITIES],
        "landed_offices": ["address"],
    }
    for name, columns in nested_columns.items():
        warehouse.overwrite(
            literal_cells.literal_cells_to_json(export.table(name), columns), name
        )
    return union_batches(
        *(
            literal_cells.count_distinct_cells(export.table(name), nested_columns[name])
            for name in nested_columns
        )
    )


def late_observation_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill late-arriving observations that missed their daily run and never landed."""
    export = FeedExport(spark, data_dir)
    warehouse = Warehouse.disposable(spark)
    backfill.backfill_late_observations(
        export.responses(OBSERVATION), export.observations(), warehouse
    )
    return warehouse.table(backfill.LATE_OBSERVATION_TABLE).select(
        *curate.OBSERVATION_KEY, "tempInDegC", "days_late", INGESTION_TIME
    )


def warehouse_dedupe_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all landed observations to a table, compact it and return each distinct report with its ``copies`` count."""
    warehouse = Warehouse.disposable(spark)
    observations.load_observations(
        FeedExport(spark, data_dir).observations(*QUANTITIES), warehouse
    )
    observations.compact_observations(warehouse)
    return warehouse.table(observations.OBSERVATION_TABLE).drop(OBS_DATE)


def warehouse_time_range_read(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike | None = "2025-06-29T00:00:00Z",
    end: TimestampLike | None = "2025-07-05T23:59:59Z",
) -> DataFrame:
    """Write all landed observations partitioned by date, reopen the warehouse and read the given time range."""
    root = create_work_folder(spark, "warehouse")
    observations.write_partitioned_by_obs_date(
        FeedExport(spark, data_dir).observations(*QUANTITIES), Warehouse(spark, root)
    )
    return observations.read_time_range(Warehouse(spark, root), start, end)


def union_station_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the landed station snapshot with every run's station records by column name."""
    export = FeedExport(spark, data_dir)
    return stations.union_landed_and_listed_stations(
        export.landed(STATION), export.responses(STATION)
    )


def station_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations added, removed or changed in the latest listing relative to the landed snapshot."""
    export = FeedExport(spark, data_dir)
    latest_listing = stations.get_latest_listing(
        stations.parse_station_listings(export.responses(STATION))
    )
    return stations.diff_snapshots(
        stations.to_sightings(export.landed(STATION)),
        stations.to_sightings(latest_listing),
    )


def station_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed snapshot and all runs into a registry of every station ever listed, and return it."""
    warehouse = Warehouse.disposable(spark)
    for sightings in _landed_and_listed_sightings(spark, data_dir):
        stations.upsert_stations(sightings, warehouse)
    return warehouse.table(stations.REGISTRY_TABLE)


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each station's name and county from the landed snapshot and all runs."""
    warehouse = Warehouse.disposable(spark)
    stations.update_station_history(
        union_batches(*_landed_and_listed_sightings(spark, data_dir)), warehouse
    )
    return warehouse.table(stations.HISTORY_TABLE)


def _build_landing_area(
    spark: SparkSession,
    data_dir: str,
    *entities: Entity,
    limit: int | None = None,
    all_fields: bool = False,
) -> LandingArea:
    """Ingest ``entities`` for the full network from all stored runs into a temporary landing area."""
    landing = LandingArea.disposable(spark)
    feed = StoredFeed(FeedExport(spark, data_dir).responses)
    full_network_options = {"states": None, "station_limit": None}
    ingest(
        feed,
        landing,
        **full_network_options,
        observation_limit=limit,
        entities=entities,
        all_fields=all_fields,
    )
    return landing


def _record_key_columns(
    entity: Entity, observation_id_col: str, observation_time_col: str
) -> list[Column]:
    """Return ``entity, record_id, observationTime``, the columns that identify a record across all four entities."""
    observation_time = (
        col(observation_time_col)
        if entity is OBSERVATION
        else lit(None).cast("timestamp")
    )
    record_id = empty_to_null(_DIMENSION_IDS.get(entity, observation_id_col))
    return [
        lit(entity.name).alias("entity"),
        record_id.alias("record_id"),
        observation_time.alias("observationTime"),
    ]


def _landed_and_listed_sightings(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    export = FeedExport(spark, data_dir)
    batches = (
        export.landed(STATION),
        stations.parse_station_listings(export.responses(STATION)),
    )
    return [stations.to_sightings(batch) for batch in batches]
