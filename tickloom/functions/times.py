"""Time arithmetic on ``timestamp_ntz`` columns in UTC.

These functions never cast between ``timestamp`` and ``timestamp_ntz``, so results do not depend
on the session time zone.
"""

from __future__ import annotations

import zoneinfo
from datetime import UTC, datetime, timedelta
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
FIVE_MINUTES = timedelta(minutes=5)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = datetime(1970, 1, 1)

# The market's local time zone. Local hours start at half past the hour in UTC.
MARKET_ZONE = "Asia/Tehran"

# Since this date, every time zone's UTC offset has been a whole number of minutes.
WHOLE_MINUTE_ZONES_SINCE = datetime(1973, 1, 1)

# SQL literals for bounds one year inside the supported timestamp range.
CALENDAR_START = "TIMESTAMP_NTZ '-290306-01-01'"
CALENDAR_END = "TIMESTAMP_NTZ '+294246-01-01'"


def _to_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def duration_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def count_steps(span: timedelta, step: timedelta) -> int:
    """Return the number of steps in ``span``, which must be a positive multiple of ``step``."""
    if span < step or span % step:
        raise ValueError(f"{span} is not a positive multiple of {step}")
    return span // step


def utc_literal(dt: datetime) -> str:
    """Format a datetime as a SQL literal in UTC. Naive datetimes are assumed to be UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return f"TIMESTAMP_NTZ '{dt}'"


def utc_column(dt: datetime) -> Column:
    """Return the :func:`utc_literal` of a datetime as a column."""
    return F.expr(utc_literal(dt))


def current_time() -> Column:
    """Return the query execution time in UTC."""
    return from_instant(F.current_timestamp())


def from_micros(micros: Column | str) -> Column:
    """Convert epoch microseconds to a UTC timestamp. Supports the full 64-bit range."""
    return utc_column(EPOCH) + _to_column(micros) * MICROSECOND


def clamp_to_calendar(time: Column | str) -> Column:
    """Clamp a timestamp between ``CALENDAR_START`` and ``CALENDAR_END``.

    Databases encode "infinity" within seconds of the 64-bit limits, where window bounds would
    overflow. Such a tick keeps its timestamp and is assigned to the first or last window.
    """
    time = _to_column(time)
    lower = F.expr(CALENDAR_START)
    upper = F.expr(CALENDAR_END)
    return F.when(time < lower, lower).when(time > upper, upper).otherwise(time)


def from_millis(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC timestamp."""
    return from_micros(F.try_multiply(millis, F.lit(1000)))


def to_micros(time: Column | str) -> Column:
    """Convert a UTC timestamp to epoch microseconds."""
    return F.call_function(
        "div", _to_column(time) - utc_column(EPOCH), F.lit(MICROSECOND)
    )


def micros_into_minute(time: Column | str) -> Column:
    """Return the microseconds elapsed since the start of the minute."""
    return F.pmod(to_micros(time), F.lit(duration_micros(MINUTE)))


def epoch_minute(time: Column | str) -> Column:
    """Return whole minutes since the epoch, rounding down even for pre-1970 timestamps."""
    time = clamp_to_calendar(time)
    return F.call_function(
        "div",
        to_micros(time) - micros_into_minute(time),
        F.lit(duration_micros(MINUTE)),
    )


def to_instant(time: Column | str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp``, the only type that watermarks accept."""
    return F.timestamp_micros(to_micros(clamp_to_calendar(time)))


def from_instant(instant: Column | str) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``."""
    return utc_column(EPOCH) + F.unix_micros(instant) * MICROSECOND


def elapsed(
    start: Column | str, end: Column | str, unit: timedelta = MICROSECOND
) -> Column:
    """Return whole units from ``start`` to ``end``, or null if the microseconds overflow 64 bits."""
    return F.call_function("div", F.try_subtract(end, start), F.lit(unit))


def period_start(time: Column | str, duration: timedelta) -> Column:
    """Return the start of the UTC window of the given duration that contains ``time``.

    This is a tumbling window, so Spark allows one per ``select`` or ``groupBy`` and drops rows
    with a null timestamp.
    """
    return F.window(
        clamp_to_calendar(time), f"{duration_micros(duration)} microseconds"
    )["start"]


def clock_minute_key(time: Column | str) -> Column:
    """Return a grouping key for timestamps that share a date, hour and minute in every time zone.

    Time zone lookups are expensive, so ticks are grouped by this key before conversion.
    The restrictions of :func:`period_start` apply.
    """
    time = _to_column(time)
    return F.when(time < utc_column(WHOLE_MINUTE_ZONES_SINCE), time).otherwise(
        period_start(time, MINUTE)
    )


def to_local_time(time: Column | str, zone: Column | str) -> Column:
    """Convert a UTC timestamp to local time in ``zone`` (a name, or a column of names)."""
    return from_instant(F.from_utc_timestamp(to_instant(time), zone))


def interval_past_hour(time: Column | str, zone: Column | str) -> Column:
    """Return the interval since the start of the local hour in ``zone``."""
    local_micros = F.unix_micros(F.from_utc_timestamp(to_instant(time), zone))
    return F.pmod(local_micros, F.lit(duration_micros(HOUR))) * MICROSECOND


def clock_hour_start(time: Column | str, zone: Column | str) -> Column:
    """Truncate ``time`` to the local hour in ``zone`` and return the result in UTC."""
    return clamp_to_calendar(time) - interval_past_hour(time, zone)


@cache
def _zone_names() -> str:
    return " ".join(sorted(zoneinfo.available_timezones()))


def is_zone_name(name: Column) -> Column:
    """Check that ``name`` is an exact IANA zone name known to Spark. Rejects offsets like +03:30."""
    is_iana_zone = F.array_contains(F.split(F.lit(_zone_names()), " "), name)
    dummy_time_parts = [F.lit(part) for part in (2000, 1, 1, 0, 0, 0)]
    return is_iana_zone & F.try_make_timestamp(*dummy_time_parts, name).isNotNull()
