"""UTC timestamp expressions that use epoch arithmetic to stay independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    regexp_extract,
    timestamp_add,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

from threadmill.functions.rows import evaluate_once

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400

# Epoch seconds with microsecond precision. A double matches that precision only within
# EXACT_DOUBLE_SECONDS of the epoch.
EXACT_SECONDS = "decimal(19,6)"
EXACT_DOUBLE_SECONDS = 2.0**32

# Epoch seconds for 0001-01-01 and 10000-01-01, bounding the range that other tools can represent.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS_EXCLUSIVE = 253_402_300_800

# Capture groups: date with hour and minute, optional seconds, optional UTC offset.
_ISO_DATE_TIME = (
    r"\A(\d{4}-\d\d-\d\d[T ]\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?\z"
)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, rounded to microseconds.

    Return null outside the years 1 to 9999, which also rejects values sent in epoch milliseconds.
    """
    whole_seconds = seconds.cast("long")
    # Only fractional values need the slower decimal cast.
    timestamp = when(
        seconds == whole_seconds, timestamp_seconds(whole_seconds)
    ).otherwise(timestamp_seconds(seconds.cast(EXACT_SECONDS)))
    return when(
        (seconds >= _MIN_EPOCH_SECONDS) & (seconds < _MAX_EPOCH_SECONDS_EXCLUSIVE),
        timestamp,
    )


def to_epoch_seconds(time: Column | str) -> Column:
    """Convert a timestamp to decimal epoch seconds with microsecond precision."""
    return (unix_micros(time).cast("decimal(19,0)") / MICROS_PER_SECOND).cast(
        EXACT_SECONDS
    )


def from_text(text: Column) -> Column:
    """Parse epoch seconds or an ISO 8601 timestamp (UTC unless it has an offset); null if invalid."""
    return coalesce(
        evaluate_once(text.try_cast(EXACT_SECONDS), from_epoch_seconds),
        _parse_iso_timestamp(text),
    )


def _parse_iso_timestamp(text: Column) -> Column:
    date_hour_minute, seconds, offset = (
        regexp_extract(text, _ISO_DATE_TIME, group) for group in (1, 2, 3)
    )
    timestamp = concat(
        date_hour_minute,
        when(seconds == "", ":00").otherwise(seconds),
        when(offset == "", "Z").otherwise(offset),
    ).try_cast("timestamp")
    return when(
        unix_seconds(timestamp).between(
            _MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS_EXCLUSIVE - 1
        ),
        timestamp,
    )


def period_number(time: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of length ``seconds`` from the epoch to the timestamp."""
    return floor(unix_seconds(time) / seconds)


def period_start(time: Column | str, seconds: int) -> Column:
    return timestamp_seconds(period_number(time, seconds) * seconds)


def utc_date(time: Column | str) -> Column:
    return date_from_unix_date(period_number(time, DAY).cast("int"))


def utc_hour(time: Column | str) -> Column:
    return pmod(period_number(time, HOUR), 24).cast("int")


def utc_week(time: Column | str) -> Column:
    """Return the Monday on or before the timestamp's UTC date."""
    return trunc(utc_date(time), "week")


def format_utc(time: Column | str) -> Column:
    """A time for people to read, such as ``2025-02-03 07:05:09 UTC``."""
    return concat(_format_utc_datetime(time), lit(" UTC"))


def utc_clock_text(time: Column | str) -> Column:
    """Format a timestamp in UTC with microseconds and no zone, e.g. ``2025-03-09 02:30:00.000000``."""
    fraction = lpad(pmod(unix_micros(time), MICROS_PER_SECOND).cast("string"), 6, "0")
    return concat(_format_utc_datetime(time), lit("."), fraction)


def _format_utc_datetime(time: Column | str) -> Column:
    epoch = lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(time), epoch).cast("string")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds elapsed from ``start`` to a later timestamp ``end``."""
    return call_function("div", micros_between(start, end), lit(MICROS_PER_SECOND))
