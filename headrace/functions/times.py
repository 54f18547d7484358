"""Timestamp and UTC date helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_date,
    unix_micros,
)

from headrace.functions.columns import sql_text

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

type Moment = str | date | datetime

ISO_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"


def parse_timestamp_sql(text: str) -> str:
    """Parse the SQL expression `text` as a timestamp; null unless it is valid ISO-8601 with seconds and a time zone."""
    return f"CASE WHEN {text} RLIKE {sql_text(ISO_TIMESTAMP_PATTERN)} THEN try_cast({text} AS TIMESTAMP) END"


def to_utc(value: Moment) -> datetime:
    """Convert a date, datetime or ISO-8601 string to a UTC datetime. Naive values are assumed to be UTC."""
    parsed = datetime.fromisoformat(str(value))
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def timestamp_literal_sql(value: Moment) -> str:
    """Format a date, datetime or ISO-8601 string as a SQL timestamp literal."""
    return f"TIMESTAMP_LTZ '{to_utc(value).isoformat()}'"


def to_utc_ntz_sql(timestamp: str) -> str:
    """Convert `timestamp` to a `TIMESTAMP_NTZ` holding its UTC wall-clock time."""
    return f"timestampadd(MICROSECOND, unix_micros({timestamp}), TIMESTAMP_NTZ '1970-01-01')"


def format_iso_timestamp_sql(timestamp: str) -> str:
    """Format `timestamp` as an ISO-8601 string that round-trips through `parse_timestamp_sql` and `to_utc`."""
    return f"translate(CAST({to_utc_ntz_sql(timestamp)} AS STRING), ' ', 'T') || 'Z'"


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from `start` to `end`, rounded down."""
    return floor_div(micros_between(start, end), MICROS_PER_SECOND)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor_div(unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def truncate_to_utc_hour(timestamp: Column | str) -> Column:
    return timestamp_micros(
        floor_div(unix_micros(timestamp), MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def utc_midnight(day: Column | str) -> Column:
    return timestamp_micros(unix_date(day) * lit(MICROS_PER_DAY))
