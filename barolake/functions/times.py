"""Timestamp parsing, formatting and bucketing. Assumes the session time zone is UTC."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_add,
    date_format,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Date, hour and minute are required. A fraction or offset is only allowed after seconds.
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?)?\z"
)


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if invalid.

    The pattern is checked first because a plain cast also accepts ``2026``, and ``18:00`` as today.
    """
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601 with microseconds and an explicit offset."""
    return date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate to the UTC hour. Arithmetic is cheaper than ``date_trunc``'s calendar logic."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(HOUR))))


def format_hour(timestamp: Column | str) -> Column:
    """Format the UTC hour as a path-safe string, such as ``2026-09-01T07``."""
    return date_format(timestamp, "yyyy-MM-dd'T'HH")


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds, Spark's timestamp resolution."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference ``end - start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def count_whole_intervals(micros: Column, interval: timedelta) -> Column:
    """Floor-divide ``micros`` by ``interval``. Integer arithmetic keeps boundaries exact."""
    interval_micros = lit(to_micros(interval))
    return call_function("div", micros - pmod(micros, interval_micros), interval_micros)


def time_bucket_index(timestamp: Column | str, bucket_width: timedelta) -> Column:
    """Return the index of the timestamp's fixed-width bucket, counted from the epoch."""
    return count_whole_intervals(unix_micros(timestamp), bucket_width)


def micros_since_midnight(timestamp: Column | str) -> Column:
    """Return the number of microseconds since midnight."""
    return pmod(unix_micros(timestamp), lit(to_micros(DAY)))


def validate_period(start: date | None, end: date | None) -> None:
    """Raise ``ValueError`` if the end date is before the start date."""
    if start and end and end < start:
        raise ValueError(f"the end date {end} is before the start date {start}")


def is_date_in_period(date_col: Column, start: date | None, end: date | None) -> Column:
    """Return whether a date is between ``start`` and ``end`` inclusive. None means unbounded."""
    validate_period(start, end)
    return (date_col >= start if start else lit(True)) & (
        date_col <= end if end else lit(True)
    )


def is_timestamp_in_period(timestamp: Column, start: date, end: date) -> Column:
    """Return whether a timestamp is in the inclusive date range. Supports predicate pushdown."""
    validate_period(start, end)
    return (timestamp >= lit(start).cast("timestamp")) & (
        timestamp < date_add(lit(end), 1).cast("timestamp")
    )
