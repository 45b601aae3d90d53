"""Definitions of the feed's entities, measured quantities and storage schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StringType, StructField, StructType, TimestampType

INGESTION_TIME = "ingestionDatetime"
FILE_DAY = "file_day"
OBS_DATE = "obs_date"

RESPONSE_SCHEMA = (
    "response_id bigint, run_ts timestamp, fetched_at timestamp, request_key string, "
    "url string, status int, reason string, body string"
)
RESPONSE_COLUMNS = [column.split()[0] for column in RESPONSE_SCHEMA.split(",")]
ADDRESS_PARTS = ("streetAddress", "addressLocality", "addressRegion", "postalCode")

# The feed's quality flags: verified, unchecked, screened, questioned, rejected.
QUALITY_FLAGS = ("V", "Z", "S", "Q", "X")
SUSPECT_FLAGS = ("Q", "X")


@dataclass(frozen=True)
class Entity:
    """A record type returned by the API.

    Attributes:
        name: Name of the endpoint and of the warehouse table.
        folder: Name of the landing folder.
        url_template: Path relative to the API base URL; ``{}`` is a placeholder for the request key.
        header: Fields written to the landing files, in order. The ingestion timestamp follows them.
        id_width: Number of trailing URL characters used as the id, if other entities reference this one.
    """

    name: str
    folder: str
    url_template: str
    header: tuple[str, ...]
    id_width: int | None = None

    @property
    def landing_schema(self) -> StructType:
        """Schema of a landed row: all strings, except for the observation and ingestion timestamps."""
        return StructType(
            [
                StructField(
                    name,
                    (
                        TimestampType()
                        if name in ("timestamp", INGESTION_TIME)
                        else StringType()
                    ),
                )
                for name in (*self.header, INGESTION_TIME)
            ]
        )


@dataclass(frozen=True)
class Quantity:
    """A measured quantity of an observation.

    Attributes:
        name: Name used in reports.
        field: Name of its nested field in a record or landed row.
        column: Name of its curated column.
        units: The standard unit, as named in the curated column, followed by other units that stations use.
        flagged: Whether its nested field usually ends with a quality flag.
    """

    name: str
    field: str
    column: str
    units: tuple[str, ...]
    flagged: bool = True

    @property
    def standard_unit(self) -> str:
        return self.units[0]


ELEVATION = Quantity(
    "elevation", "elevation", "elevationInMeter", ("unit:m", "unit:ft"), flagged=False
)
TEMPERATURE = Quantity(
    "temperature", "temperature", "tempInDegC", ("unit:degC", "unit:degF")
)
WIND = Quantity("wind_speed", "windSpeed", "windSpeedInKmpH", ("unit:km_h", "unit:m_s"))
HUMIDITY = Quantity(
    "relative_humidity", "relativeHumidity", "relHumidityInPct", ("unit:percent",)
)
WEATHER_QUANTITIES = (TEMPERATURE, WIND, HUMIDITY)
QUANTITIES = (ELEVATION, *WEATHER_QUANTITIES)

STATION = Entity(
    "station",
    "stations",
    "stations",
    ("stationIdentifier", "name", "county", "elevation", "timeZone"),
    5,
)
COUNTY = Entity(
    "county",
    "counties",
    "zones/county/{}",
    ("id", "name", "state", "forecastOffice"),
    6,
)
OFFICE = Entity("office", "offices", "offices/{}", ("id", "name", "address"), 3)
OBSERVATION = Entity(
    "observation",
    "observations",
    "stations/{}/observations",
    (
        "station",
        "timestamp",
        *(quantity.field for quantity in QUANTITIES),
        "textDescription",
    ),
)
DIMENSIONS = (STATION, COUNTY, OFFICE)
ENTITIES = (*DIMENSIONS, OBSERVATION)
