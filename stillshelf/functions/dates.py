"""Date and time helpers that are independent of the session time zone.

Casting a timestamp to a date or local time uses the session time zone, so these helpers use Unix
epoch offsets instead.
"""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    from_utc_timestamp,
    lit,
    timestamp_add,
    unix_micros,
    unix_seconds,
    weekday,
)

CHAIN_TIME_ZONE = "America/Chicago"
SECONDS_PER_DAY = 86_400


def utc_midnight(day: date) -> datetime:
    """Return the start of ``day`` as a UTC datetime."""
    return datetime.combine(day, time.min, UTC)


def local_time(instant: Column, zone: str = CHAIN_TIME_ZONE) -> Column:
    """Convert a timestamp to wall-clock time in ``zone``, accounting for daylight saving time."""
    micros = unix_micros(from_utc_timestamp(instant, zone))
    return timestamp_add("MICROSECOND", micros, lit("1970-01-01").cast("timestamp_ntz"))


def local_date(instant: Column, zone: str = CHAIN_TIME_ZONE) -> Column:
    """Return the calendar date of a timestamp in ``zone``."""
    seconds = unix_seconds(from_utc_timestamp(instant, zone))
    return date_from_unix_date(floor(seconds / SECONDS_PER_DAY).cast("int"))


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return date_sub(day, weekday(day))


def week_start_date(day: date) -> date:
    """Return the Monday on or before a Python ``date``."""
    return day - timedelta(days=day.weekday())
