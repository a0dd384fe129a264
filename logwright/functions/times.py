"""Event-time parsing and epoch-aligned time arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted event-time shape: yyyy-MM-dd HH:mm:ss with ASCII digits.
EVENT_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_event_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as UTC on a 24-hour clock, strictly.

    Null for anything else: impossible dates (month 13, day 32, 30 February), second 60,
    slashes, fractional seconds, trailing text or empty text.  The explicit ``+0000`` makes
    the result independent of ``spark.sql.session.timeZone``.
    """
    return F.when(
        text.rlike(EVENT_TIME_TEXT),
        F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z")),
    )


def twelve_as_midnight(event_time: Column, text: Column) -> Column:
    """Reproduce the 12-hour clock reading without an AM/PM marker: hour 12 counts as 0."""
    return F.when(
        F.substring(text, 12, 2) == F.lit("12"), event_time - F.expr("INTERVAL 12 HOURS")
    ).otherwise(event_time)


def epoch_floor(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` that holds ``ts`` (half-open)."""
    size = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(size)).cast("bigint") * F.lit(size))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def whole_seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in whole seconds, rounded toward negative infinity."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000)).cast("bigint")
