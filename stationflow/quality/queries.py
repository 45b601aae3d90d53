"""Data quality reports on the feed export in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.dataset import FeedExport
from stationflow.operators.geography import station_directory
from stationflow.operators.records import read_records, union_batches
from stationflow.operators.series import temperature_series
from stationflow.plans.stations import parse_station_listings
from stationflow.quality import archive, crawl, landing, runs, sensors, validation
from stationflow.schemas import (
    COUNTY,
    ELEVATION,
    ENTITIES,
    OBSERVATION,
    OFFICE,
    QUANTITIES,
    STATION,
    TEMPERATURE,
)
from stationflow.sinks.warehouse import Warehouse


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, retries, rejects, records and landed records per run and endpoint."""
    return runs.summarize_runs(FeedExport(spark, data_dir).responses)


def refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stations whose observations a run did not fetch, so that a restart can request only those."""
    export = FeedExport(spark, data_dir)
    return crawl.find_missed_stations(
        parse_station_listings(export.responses(STATION)), export.responses(OBSERVATION)
    )


def field_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields in each run's records, and which ones a header inferred from the first record would drop."""
    records = read_records(FeedExport(spark, data_dir).responses_by_endpoint(*ENTITIES))
    return crawl.detect_field_drift(records, ["endpoint", "run_ts"])


def page_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the pagination of each station listing and observation fetch to where it completed or was interrupted."""
    responses = FeedExport(spark, data_dir).responses_by_endpoint(STATION, OBSERVATION)
    return crawl.summarize_page_chains(responses, ["endpoint", "run_ts"])


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each archived CSV file for header drift, repeated headers and ragged rows."""
    return archive.audit_files(FeedExport(spark, data_dir).archive())


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type across all archived CSV files, as the basis for an explicit schema."""
    return archive.infer_column_types(FeedExport(spark, data_dir).archive())


def landing_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily row counts, missing or reloaded days, duplicates and late-arriving rows."""
    return landing.audit_landings(FeedExport(spark, data_dir).landed(OBSERVATION))


def station_daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completeness per station and day, including days and stations with no observations."""
    export = FeedExport(spark, data_dir)
    return landing.daily_completeness(export.landed(STATION), export.observations())


def conflicting_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observations with the same station and time but different readings."""
    return landing.find_conflicts(FeedExport(spark, data_dir).observations(*QUANTITIES))


def orphan_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in observations, stations and counties that match no landed record."""
    export = FeedExport(spark, data_dir)
    return landing.find_orphans(
        *(export.landed(entity) for entity in (OBSERVATION, STATION, COUNTY, OFFICE))
    )


def station_id_cut_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which observations are orphaned or misattributed when station ids are truncated to five characters."""
    export = FeedExport(spark, data_dir)
    return landing.audit_id_truncation(
        export.landed(OBSERVATION), export.landed(STATION)
    )


def unit_and_flag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the units and quality flags that the curated table ignores, with the value range for each."""
    return landing.profile_units_and_flags(
        FeedExport(spark, data_dir).landed(OBSERVATION)
    )


def observation_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the landed observations into clean and quarantine tables, and return every row with its ``verdict``."""
    warehouse = Warehouse.disposable(spark)
    tables = validation.validate_observations(
        FeedExport(spark, data_dir).landed(OBSERVATION), warehouse
    )
    return union_batches(*map(warehouse.table, tables)).drop(
        ELEVATION.column, "raw_cells"
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages: gaps longer than both one hour and three times the station's median reporting interval."""
    return sensors.find_gaps(FeedExport(spark, data_dir).observations())


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of six or more consecutive identical temperatures that span at least three hours."""
    return sensors.find_stuck_runs(
        temperature_series(FeedExport(spark, data_dir).observations(TEMPERATURE))
    )


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperatures more than eight degrees above, or below, both the previous and the next reading."""
    return sensors.find_spikes(
        temperature_series(FeedExport(spark, data_dir).observations(TEMPERATURE))
    )


def county_peer_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a station's mean temperature is more than ten degrees from its county's median."""
    export = FeedExport(spark, data_dir)
    return sensors.find_county_outliers(
        export.observations(TEMPERATURE), station_directory(export.landed(STATION))
    )
