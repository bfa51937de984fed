"""Timestamp arithmetic in integer microseconds and UTC, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    date_from_unix_date,
    day,
    lit,
    lpad,
    month,
    pmod,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    year,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
REPORT_WINDOW = timedelta(hours=6)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def micros(duration: timedelta) -> int:
    """Return ``duration`` in microseconds."""
    return duration // timedelta(microseconds=1)


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. A naive datetime is assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def align_to_windows(
    start: datetime | None, end: datetime | None, window_duration: timedelta
) -> tuple[datetime | None, datetime | None]:
    """Expand a time range to tumbling window boundaries. A ``None`` bound stays open."""
    return (
        start and as_utc(start) - (as_utc(start) - EPOCH) % window_duration,
        end and as_utc(end) + (EPOCH - as_utc(end)) % window_duration,
    )


def micros_to_datetime(micros_since_epoch: int | None) -> datetime:
    """Convert a collected ``unix_micros`` value to a UTC datetime. ``None`` maps to the Unix epoch."""
    return EPOCH + timedelta(microseconds=micros_since_epoch or 0)


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a timestamp literal."""
    return timestamp_micros(lit(micros(as_utc(dt) - EPOCH)))


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add ``duration`` to ``timestamp`` as elapsed time, unaffected by daylight saving."""
    return timestamp_micros(unix_micros(timestamp) + micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference ``end - start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference ``end - start`` in fractional seconds."""
    return micros_between(start, end) / micros(SECOND)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference ``end - start`` in fractional minutes."""
    return micros_between(start, end) / micros(MINUTE)


def window_start(
    timestamp: Column | str, window_duration: timedelta = REPORT_WINDOW
) -> Column:
    """Return the start of the tumbling window containing ``timestamp``, aligned to UTC midnight."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(
        epoch_micros - pmod(epoch_micros, lit(micros(window_duration)))
    )


def window_index(timestamp: Column | str, window_duration: timedelta) -> Column:
    """Return the number of complete windows between the Unix epoch and ``timestamp``."""
    return call_function(
        "div",
        unix_micros(window_start(timestamp, window_duration)),
        lit(micros(window_duration)),
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date in UTC."""
    return date_from_unix_date(window_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the hour of the day in UTC, from 0 to 23."""
    return pmod(window_index(timestamp, HOUR), lit(24))


def window_label(timestamp: Column | str) -> Column:
    """Return the label of the window starting at ``timestamp``, e.g. ``20260302_0600``."""
    date = utc_date(timestamp)
    minute = pmod(window_index(timestamp, MINUTE), lit(60))
    date_key = year(date) * 10_000 + month(date) * 100 + day(date)
    return concat_ws(
        "_", lpad(date_key, 8, "0"), lpad(utc_hour(timestamp) * 100 + minute, 4, "0")
    )


def format_window_bound(timestamp: Column | str) -> Column:
    """Format a timestamp like ``2026-03-02 06:00:00+00:00``, with fractional seconds only if nonzero.

    Avoids ``date_format``, which uses the session time zone.
    """
    utc_ntz = timestamp_add(
        "MICROSECOND", unix_micros(timestamp), lit("1970-01-01").cast("timestamp_ntz")
    )
    return concat(utc_ntz.cast("string"), lit("+00:00"))
