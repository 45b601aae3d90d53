"""Data quality checks on the landing area: daily loads, referential integrity and nested measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from stationflow.functions.columns import as_column
from stationflow.functions.links import id_from_url
from stationflow.functions.times import parse_day, parse_stamp, utc_date
from stationflow.operators.curate import OBSERVATION_KEY, has_key
from stationflow.operators.joins import join_lookup
from stationflow.operators.measurements import unpivot_cells
from stationflow.operators.records import union_batches
from stationflow.plans.landing import LandingArea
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
    Entity,
)
from stationflow.sources.csv_folder import (
    Header,
    group_files_by_header,
    read_csv_with_header,
)


def audit_landings(landed_df: DataFrame) -> DataFrame:
    """Return load metrics for each day from the first ``file_day`` to the last, with zeros for missing days.

    ``landings`` and ``landed_rows`` cover all loads of a day; the other counts cover only its latest load.
    """
    load_counts = _count_landings(landed_df)
    latest_load = F.max(
        struct(*(name for name in load_counts.columns if name != "file_date"))
    )
    daily_counts = load_counts.groupBy("file_date").agg(
        count("*").alias("landings"),
        F.sum("current_rows").alias("landed_rows"),
        latest_load.alias("last"),
    )
    file_dates = (
        landed_df.select(FILE_DAY)
        .distinct()
        .select(parse_day(FILE_DAY).alias("file_date"))
    )
    calendar = _date_range(file_dates, "file_date").select(
        explode("dates").alias("file_date")
    )
    return (
        calendar.join(daily_counts, "file_date", "left")
        .select("file_date", "landings", "landed_rows", "last.*")
        .fillna(0)
    )


def count_landed_cells(landing: LandingArea) -> DataFrame:
    """Count rows and non-null values per column for each snapshot or daily load, identified by ingestion time."""

    def count_cells(entity: Entity, header: Header, df: DataFrame) -> DataFrame:
        non_null_counts = array(*(count(as_column(name)) for name in df.columns))
        ingestion_time = (
            parse_stamp(df.columns[header.index(INGESTION_TIME)])
            if INGESTION_TIME in header
            else lit(None)
        )
        load_counts = df.groupBy(ingestion_time.alias(INGESTION_TIME)).agg(
            count("*").alias("landed_rows"), non_null_counts.alias("filled")
        )
        by_column = inline(arrays_zip(lit(list(header)), "filled"))
        column_counts = load_counts.select(
            "*", by_column.alias("column_name", "filled_cells")
        )
        return column_counts.select(
            lit(entity.name).alias("entity"),
            INGESTION_TIME,
            "column_name",
            "landed_rows",
            "filled_cells",
        )

    spark = landing.spark
    counts = [
        count_cells(entity, header, read_csv_with_header(spark, header, paths))
        for entity in ENTITIES
        for header, paths in group_files_by_header(spark, landing.path(entity)).items()
    ]
    return (
        union_batches(*counts)
        if counts
        else count_cells(
            STATION,
            (INGESTION_TIME,),
            spark.createDataFrame([], f"{INGESTION_TIME} string"),
        )
    )


def daily_completeness(stations: DataFrame, observations: DataFrame) -> DataFrame:
    """Count distinct ``reports`` and ``hours_covered`` for each listed station and day of the observed period."""
    observation_keys = (
        observations.filter(has_key()).select(*OBSERVATION_KEY).distinct()
    )
    hour_bit = expr(
        "shiftleft(1, cast(pmod(unix_seconds(observationTime), 86400) div 3600 as int))"
    )
    daily_counts = observation_keys.groupBy(
        "stationId", utc_date("observationTime").alias(OBS_DATE)
    ).agg(
        count("*").alias("reports"), bit_count(bit_or(hour_bit)).alias("hours_covered")
    )
    date_range = _date_range(
        observations.select(utc_date("observationTime").alias(OBS_DATE)), OBS_DATE
    )
    station_ids = (
        stations.select(col("stationIdentifier").alias("stationId")).dropna().distinct()
    )
    expected = station_ids.withColumn("dates", date_range.scalar()).select(
        "stationId", explode("dates").alias(OBS_DATE)
    )
    return expected.join(daily_counts, ["stationId", OBS_DATE], "left").fillna(0)


def find_conflicts(observations: DataFrame) -> DataFrame:
    """Return the (station, time) keys that have two or more distinct ``versions`` of their readings."""
    versions = (
        observations.filter(has_key())
        .groupBy(*OBSERVATION_KEY, *(quantity.column for quantity in QUANTITIES))
        .agg(
            count("*").alias("rows"),
            F.min(INGESTION_TIME).alias("first"),
            F.max(INGESTION_TIME).alias("last"),
        )
    )
    version_stats = versions.groupBy(*OBSERVATION_KEY).agg(
        count("*").alias("versions"),
        F.sum("rows").alias("landed_rows"),
        F.min("tempInDegC").alias("min_temp"),
        F.max("tempInDegC").alias("max_temp"),
        F.min("first").alias("first_landed"),
        F.max("last").alias("last_landed"),
    )
    return version_stats.filter("versions > 1")


def find_orphans(
    observations: DataFrame,
    stations: DataFrame,
    counties: DataFrame,
    offices: DataFrame,
) -> DataFrame:
    """Return foreign keys with no landed parent record, each with its count of ``referring_rows``."""
    relationships = (
        (
            "observation_station",
            observations,
            id_from_url("station"),
            stations.select("stationIdentifier"),
        ),
        (
            "station_county",
            stations,
            id_from_url("county", COUNTY.id_width),
            counties.select("id"),
        ),
        (
            "county_office",
            counties,
            id_from_url("forecastOffice", OFFICE.id_width),
            offices.select("id"),
        ),
    )
    # Use a left join and filter: Spark would push an anti join below the aggregation, where hot keys cause skew.
    return union_batches(
        *(
            child_df.groupBy(foreign_key.alias("missing_id"))
            .agg(count("*").alias("referring_rows"))
            .join(
                parent_ids.toDF("target").distinct(),
                col("missing_id") == col("target"),
                "left",
            )
            .filter(col("missing_id").isNotNull() & col("target").isNull())
            .select(lit(name).alias("link"), "missing_id", "referring_rows")
            for name, child_df, foreign_key, parent_ids in relationships
        )
    )


def audit_id_truncation(
    observations: DataFrame, stations: DataFrame, width: int = STATION.id_width
) -> DataFrame:
    """Classify each station id as ``intact``, ``misattributed`` or ``lost`` when its URL is truncated to ``width`` characters."""
    url_counts = (
        observations.filter(col("station").isNotNull()).groupBy("station").count()
    )
    by_id_pair = url_counts.groupBy(
        id_from_url("station").alias("whole_id"),
        id_from_url("station", width).alias("cut_id"),
    )
    station_lookup = stations.select("stationIdentifier", lit(True)).distinct()
    id_counts = by_id_pair.agg(F.sum("count").alias("observations"))
    for prefix in ("whole", "cut"):
        id_counts = join_lookup(
            id_counts,
            station_lookup.toDF(f"{prefix}_id", f"{prefix}_listed"),
            f"{prefix}_id",
            "left",
        )
    outcome = (
        when(col("whole_id") == col("cut_id"), "intact")
        .when(col("cut_listed"), "misattributed")
        .otherwise("lost")
    )
    return id_counts.fillna(False).select(
        "whole_id", "cut_id", "observations", "whole_listed", outcome.alias("outcome")
    )


def profile_units_and_flags(landed_df: DataFrame) -> DataFrame:
    """Profile well-formed cells by quantity, unit and quality flag: counts, value range and distinct stations."""
    group_keys = ["quantity", "unitCode", "qualityControl"]
    cells = unpivot_cells(landed_df).fillna("none", group_keys)
    return cells.groupBy(*group_keys).agg(
        count("*").alias("cells"),
        count("value").alias("readings"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        count_distinct("stationId").alias("stations"),
    )


def _count_landings(landed_df: DataFrame) -> DataFrame:
    """Return load metrics per ``file_date`` and ingestion time. The ingestion time column precedes the counts."""
    row_counts = landed_df.groupBy(
        FILE_DAY, INGESTION_TIME, *OBSERVATION.header
    ).count()
    station_days = row_counts.groupBy(
        FILE_DAY,
        INGESTION_TIME,
        id_from_url("station").alias("stationId"),
        utc_date("timestamp").alias(OBS_DATE),
    ).agg(F.sum("count").alias("rows"), count("*").alias("distinct_rows"))

    row_count = col("rows")
    obs_date = col(OBS_DATE)
    with_file_date = station_days.withColumn("file_date", parse_day(FILE_DAY))
    return with_file_date.groupBy(
        "file_date", col(INGESTION_TIME).alias("last_landed")
    ).agg(
        F.sum(row_count).alias("current_rows"),
        F.sum(row_count - col("distinct_rows")).alias("repeated_rows"),
        count_distinct("stationId").alias("stations"),
        F.sum(when(obs_date < col("file_date"), row_count)).alias("late_rows"),
        F.sum(when(obs_date.isNull(), row_count)).alias("undated_rows"),
    )


def _date_range(df: DataFrame, column: str) -> DataFrame:
    """Return a single row whose ``dates`` array holds every date from the column's minimum to its maximum."""
    return df.agg(sequence(F.min(column), F.max(column)).alias("dates"))
