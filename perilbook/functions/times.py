"""Parse source timestamp formats and derive UTC dates and time buckets."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    greatest,
    lit,
    month,
    regexp_replace,
    substring,
    timestamp_micros,
    trunc,
    try_multiply,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
    year,
)

DAY = timedelta(days=1)
HOUR = timedelta(hours=1)

_STORM_TIME_PATTERN = r"^\d\d-[A-Za-z]{3}-\d\d \d\d:\d\d:\d\d\z"
_ISO_TIME_PATTERN = (
    r"^\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?\z"
)
_FULL_ISO_TIME_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)\z"

# (pattern, replacement) pairs that fill in optional ISO components: time of day, seconds and offset.
_ISO_DEFAULTS = (
    (r"^(.{10})\z", "$1T00:00"),
    (r"^(.{16})(?!:)", "$1:00"),
    (r"^(.{19}[.\d]*)\z", "$1Z"),
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of ``unix_micros``."""
    return duration // timedelta(microseconds=1)


def time_slot_index(instant: Column, slot_duration: timedelta) -> Column:
    """Return the index of the fixed-width, epoch-aligned time slot containing the timestamp."""
    return floor(unix_seconds(instant) / slot_duration.total_seconds())


def last_overlapping_slot(
    start: Column, end: Column, slot_duration: timedelta
) -> Column:
    """Return the last slot overlapping ``[start, end)``, or the start slot if the interval is empty or open-ended."""
    return time_slot_index(
        greatest(start, end - lit(timedelta(microseconds=1))), slot_duration
    )


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_slot_index(instant, DAY).cast("int"))


def first_of_month(date: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def year_month_key(date: Column) -> Column:
    """Convert a date to an integer ``yyyyMM`` key, such as 202407."""
    return year(date) * 100 + month(date)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, rounded down."""
    return unix_seconds(timestamp_micros(unix_micros(end) - unix_micros(start)))


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp; null on overflow."""
    return timestamp_micros(try_multiply(millis, lit(1000)))


def from_iso_text(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, using its offset or ``Z`` if present and defaulting to UTC.

    The format is validated first, because a plain cast also accepts a bare year or time of day.
    """
    normalized = text
    for pattern, replacement in _ISO_DEFAULTS:
        normalized = regexp_replace(normalized, pattern, replacement)
    valid_text = when(text.rlike(_FULL_ISO_TIME_PATTERN), text).when(
        text.rlike(_ISO_TIME_PATTERN), normalized
    )
    return valid_text.try_cast("timestamp")


def from_storm_text(text: Column, century_split: int | None = None) -> Column:
    """A time written as ``30-APR-24 20:33:00``, read as UTC.

    Two-digit years mean 20xx. With ``century_split``, that year and those above it mean 19xx.
    """
    century = lit("20")
    if century_split is not None:
        is_1900s = substring(text, 8, 2).try_cast("int") >= century_split
        century = when(is_1900s, "19").otherwise(century)
    normalized = concat(
        substring(text, 1, 7), century, substring(text, 8, 11), lit("Z")
    )
    valid_text = when(text.rlike(_STORM_TIME_PATTERN), normalized)
    return try_to_timestamp(valid_text, lit("dd-MMM-yyyy HH:mm:ssX"))
