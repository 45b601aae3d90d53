"""Weather aggregates by county, state and forecast office.

Where possible, observations are pre-aggregated to one row per station and day before joining the
station directory, so that high-frequency stations do not skew the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    desc,
    lit,
    regr_intercept,
    regr_slope,
    struct,
    unix_micros,
    when,
)

from stationflow.functions.links import id_from_url
from stationflow.functions.times import utc_date
from stationflow.operators.curate import has_key, parse_observation
from stationflow.operators.geography import join_station_attribute
from stationflow.operators.joins import join_lookup
from stationflow.operators.limits import top_n_per_group
from stationflow.schemas import (
    COUNTY,
    ELEVATION,
    OBS_DATE,
    OFFICE,
    INGESTION_TIME,
    TEMPERATURE,
)

_LOCATION_COLUMNS = (
    "stationName",
    "countyId",
    "countyName",
    "state",
    "forecastOfficeId",
    "officeName",
)


def enrich_observations(observations: DataFrame, directory: DataFrame) -> DataFrame:
    """Add station, county, state and forecast office attributes to each observation, preserving the row count."""
    facts = observations.drop(INGESTION_TIME)
    return join_lookup(facts, directory, "stationId", "left").select(
        *facts.columns, *_LOCATION_COLUMNS
    )


def roll_up_temperatures(observations: DataFrame, directory: DataFrame) -> DataFrame:
    """Roll up daily temperatures to county, state and network level. The mean weights all stations equally."""
    station_days = _group_by_station_day(observations).agg(
        F.min("tempInDegC").alias("low"),
        F.max("tempInDegC").alias("high"),
        avg("tempInDegC").alias("mean"),
    )
    locations = directory.select("stationId", "countyId", "state")
    enriched = join_lookup(
        station_days.filter(F.col("mean").isNotNull()), locations, "stationId", "left"
    )
    grouping_sets = [[OBS_DATE, "countyId"], [OBS_DATE, "state"], [OBS_DATE]]
    areas = enriched.fillna("unknown", ["countyId", "state"]).groupingSets(
        grouping_sets, OBS_DATE, "countyId", "state"
    )
    area_level = when(F.col("countyId").isNotNull(), "county").when(
        F.col("state").isNotNull(), "state"
    )
    return areas.agg(
        area_level.otherwise("network").alias("area_level"),
        coalesce("countyId", "state", lit("all")).alias("area"),
        count("*").alias("stations"),
        F.min("low").alias("min_temp"),
        F.max("high").alias("max_temp"),
        avg("mean").alias("mean_temp"),
    ).drop("countyId", "state")


def rank_hottest_stations(
    observations: DataFrame, directory: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` hottest stations per forecast office and UTC day, with the time each first peaked."""
    peak_sort_key = struct(
        "tempInDegC", -unix_micros("observationTime"), "observationTime"
    )
    peak = F.max(peak_sort_key)
    daily_highs = _group_by_station_day(observations).agg(
        peak["tempInDegC"].alias("max_temp"),
        peak["observationTime"].alias("reached_at"),
    )
    enriched = join_station_attribute(
        daily_highs.filter(F.col("max_temp").isNotNull()), directory, "forecastOfficeId"
    )
    group_keys = ["forecastOfficeId", OBS_DATE]
    ranked = top_n_per_group(
        enriched, group_keys, [desc("max_temp"), "stationId"], top_n, place="place"
    )
    return ranked.select(*group_keys, "place", "stationId", "max_temp", "reached_at")


def compute_office_coverage(
    offices: DataFrame,
    counties: DataFrame,
    stations: DataFrame,
    observations: DataFrame,
) -> DataFrame:
    """Count the counties, stations and observations covered by each landed office.

    A county or station that links to several offices counts once under each.
    """
    office_key = "forecastOfficeId"
    county_links = counties.select(
        id_from_url("forecastOffice", OFFICE.id_width), "id"
    ).toDF(office_key, "countyId")
    county_links = county_links.dropna().distinct()
    station_links = stations.select(
        id_from_url("county", COUNTY.id_width), "stationIdentifier"
    )
    members = join_lookup(
        station_links.toDF("countyId", "stationId").dropna().distinct(),
        county_links,
        "countyId",
    )
    activity = observations.groupBy("stationId").agg(
        count("*").alias("rows"), F.max("observationTime").alias("last")
    )
    station_totals = (
        members.select(office_key, "stationId")
        .distinct()
        .join(activity, "stationId", "left")
        .groupBy(office_key)
        .agg(
            count("*").alias("stations"),
            count("rows").alias("reporting_stations"),
            F.sum("rows").alias("observations"),
            F.max("last").alias("latest_observation"),
        )
    )
    county_totals = county_links.groupBy(office_key).agg(count("*").alias("counties"))
    office_ids = offices.select(F.col("id").alias(office_key)).dropna().distinct()
    return (
        office_ids.join(county_totals, office_key, "left")
        .join(station_totals, office_key, "left")
        .fillna(0)
    )


def fit_lapse_rates(
    landed: DataFrame, directory: DataFrame, min_stations: int = 3
) -> DataFrame:
    """Fit a least-squares regression of station mean temperature on elevation (km) per state and UTC day.

    Only rows with both readings in their standard units are used.
    """
    observations = parse_observation(landed, (ELEVATION, TEMPERATURE))
    for quantity in (ELEVATION, TEMPERATURE):
        col = F.col(quantity.name)
        observations = observations.filter(
            (col["unitCode"] == quantity.standard_unit) & col["value"].isNotNull()
        )
    station_days = _group_by_station_day(observations).agg(
        (F.max("elevation.value") / 1000).alias("km"),
        avg("temperature.value").alias("temp"),
    )
    by_state_day = join_station_attribute(station_days, directory, "state").groupBy(
        "state", OBS_DATE
    )
    fits = by_state_day.agg(
        count("*").alias("stations"),
        regr_slope("temp", "km").alias("deg_per_km"),
        regr_intercept("temp", "km").alias("sea_level_temp"),
        (F.min("km") < F.max("km")).alias("has_relief"),
    )
    return fits.filter((F.col("stations") >= min_stations) & F.col("has_relief")).drop(
        "has_relief"
    )


def _group_by_station_day(observations: DataFrame) -> GroupedData:
    return observations.filter(has_key()).groupBy(
        "stationId", utc_date("observationTime").alias(OBS_DATE)
    )
