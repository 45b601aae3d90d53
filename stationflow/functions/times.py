"""UTC calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_format,
    date_from_unix_date,
    floor,
    lit,
    overlay,
    replace,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from stationflow.functions.columns import as_column

TimestampLike = Column | datetime | str

_HOUR_SECONDS = 3_600
_DAY_SECONDS = 86_400
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_MINUTE = r"[0-9]{2}:[0-9]{2}"
_SECOND = _MINUTE + r":[0-9]{2}"
_TIME = _SECOND + r"(?:\.[0-9]++)?+"
_ZONE = r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_instant(value: TimestampLike) -> Column:
    """Convert a Column, datetime or ISO 8601 string to a timestamp column. Naive values are treated as UTC."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return timestamp_micros(lit(to_microseconds(value - _EPOCH)))


def parse_instant(text: Column | str) -> Column:
    """Parse an ISO 8601 string with ``Z`` or an offset as a timestamp. Return null for any other input."""
    return _parse_iso(as_column(text), "T", _ZONE)


def parse_stamp(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp. Return null for any other input."""
    return _parse_if_matches(concat(as_column(text), lit("Z")), f"{_DATE} {_SECOND}Z")


def is_date_time(text: Column) -> Column:
    """Check whether the text is a valid ISO 8601 datetime with a ``T`` or space separator and an optional zone."""
    return _parse_iso(text, "[T ]", f"{_ZONE}?").isNotNull()


def parse_day(text: Column | str) -> Column:
    """Parse ``yyyyMMdd`` as a date. Return null for any other input."""
    text = as_column(text)
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))


def truncate_to_seconds(ts: Column | str) -> Column:
    """Truncate a timestamp to whole seconds."""
    return timestamp_seconds(unix_seconds(ts))


def time_bucket(
    ts: Column | str, interval: timedelta, offset: timedelta = timedelta()
) -> Column:
    """Return the bucket index of ``ts`` plus ``offset``, using epoch-aligned buckets of length ``interval``."""
    return floor(
        (unix_micros(ts) + to_microseconds(offset)) / to_microseconds(interval)
    )


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(ts) / _DAY_SECONDS).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(floor(unix_seconds(ts) / _HOUR_SECONDS) * _HOUR_SECONDS)


def previous_day_bounds(run_ts: TimestampLike) -> tuple[Column, Column]:
    """Return a run's request window: 00:00:00 and 23:59:59 on the UTC day before ``run_ts``."""
    start = (floor(unix_seconds(to_instant(run_ts)) / _DAY_SECONDS) - 1) * _DAY_SECONDS
    return timestamp_seconds(start), timestamp_seconds(start + (_DAY_SECONDS - 1))


def format_timestamp(ts: Column | str, style: Literal["iso", "stamp", "day"]) -> Column:
    """Format ``ts`` in UTC as ``2025-01-31T23:59:59Z`` (iso), ``2025-01-31 23:59:59`` (stamp) or ``20250131`` (day).

    The first two styles include fractional seconds only when they are non-zero.
    """
    if style == "day":
        return date_format(utc_date(ts), "yyyyMMdd")
    utc_ntz = timestamp_add(
        "MICROSECOND", unix_micros(ts), lit("1970-01-01").cast("timestamp_ntz")
    )
    if style == "stamp":
        return utc_ntz.cast("string")
    if style == "iso":
        return concat(replace(utc_ntz.cast("string"), lit(" "), lit("T")), lit("Z"))
    raise ValueError(f"Unknown timestamp style {style!r}; use 'iso', 'stamp' or 'day'.")


def _parse_iso(text: Column, separator: str, zone: str) -> Column:
    """Parse an ISO 8601 datetime with optional seconds."""
    with_seconds = overlay(text, lit(":00"), len("yyyy-MM-ddTHH:mm") + 1, 0).try_cast(
        "timestamp"
    )
    lacks_seconds = text.rlike(rf"\A{_DATE}{separator}{_MINUTE}{zone}\z")
    return _parse_if_matches(text, f"{_DATE}{separator}{_TIME}{zone}").when(
        lacks_seconds, with_seconds
    )


def _parse_if_matches(text: Column, pattern: str) -> Column:
    # A cast alone would also accept a bare year or a time without a date.
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast("timestamp"))
