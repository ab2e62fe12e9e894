"""Wall-clock timestamp and date expressions.

All of these are native Catalyst expressions (regex gates plus ``try_cast``), so they
run inside whole-stage code generation and never throw on bad text under ANSI mode:
anything that is not a valid date-time becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# year-month-day with one- or two-digit month and day
_LOOSE_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# year-month-day written in full, as the ISO feed dates are
_STRICT_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# hour:minute:second with one- or two-digit fields
_LOOSE_TIME = r"^[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
# trailing zone designator of an ISO date-time: Z or +hh:mm / -hh:mm
_OFFSET = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(date_text: Column, time_text: Column, date_pattern: str = _LOOSE_DATE) -> Column:
    """Combine date text and time text into a ``timestamp_ntz``.

    NULL when either part is NULL, does not have the expected shape, or names no real
    instant of the calendar (hour 24, minute 60, February 31 ...).
    """
    ok = date_text.rlike(date_pattern) & time_text.rlike(_LOOSE_TIME)
    text = F.concat(date_text, F.lit(" "), time_text)
    return F.when(ok, text.try_cast("timestamp_ntz"))


def transaction_timestamp(trans_date="trans_date", trans_time="trans_time") -> Column:
    """Transaction time of a history row.

    The date is the text before the first space of ``trans_date`` (the whole text when it
    has none), so both ``2024-03-07 00:00:00`` and ``2024-3-7`` work; the time of day comes
    from ``trans_time``.
    """
    return wall_clock(F.substring_index(_col(trans_date), " ", 1), _col(trans_time))


def feed_local_date_text(trans_date="trans_date") -> Column:
    """First ten characters of an ISO feed date: the local date as written."""
    return F.substring(_col(trans_date), 1, 10)


def feed_transaction_date(trans_date="trans_date") -> Column:
    """Local transaction date of a feed line; the zone offset never moves it."""
    d = feed_local_date_text(trans_date)
    return F.when(d.rlike(_STRICT_DATE), d.try_cast("date"))


def feed_transaction_time(trans_date="trans_date", trans_time="trans_time") -> Column:
    """Wall-clock transaction time of a feed line (local date as written + time text)."""
    return wall_clock(feed_local_date_text(trans_date), _col(trans_time), _STRICT_DATE)


def offset_seconds(trans_date="trans_date") -> Column:
    """Zone offset that ends an ISO date text, in seconds east of UTC; NULL if absent."""
    z = F.regexp_extract(_col(trans_date), _OFFSET, 1)
    sign = F.when(F.substring(z, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.substring(z, 2, 2).try_cast("int")
    minutes = F.substring(z, 5, 2).try_cast("int")
    return F.when(z == "Z", F.lit(0)).when(z != "", sign * (hours * 3600 + minutes * 60))


def epoch_seconds_ntz(ts: Column) -> Column:
    """Seconds since the epoch of a wall-clock timestamp read as UTC.

    ``unix_timestamp`` of a ``timestamp_ntz`` does not consult the session time zone.
    """
    return F.unix_timestamp(ts)


def feed_event_instant(trans_date="trans_date", trans_time="trans_time") -> Column:
    """The UTC instant of a feed line: local wall-clock time at the line's own offset."""
    local = feed_transaction_time(trans_date, trans_time)
    return F.timestamp_seconds(epoch_seconds_ntz(local) - offset_seconds(trans_date))


def utc_date(ts: Column) -> Column:
    """Calendar date in UTC of a ``timestamp`` instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def feed_date_in_zone(trans_date, zone: str) -> Column:
    """Calendar date, in the named time zone, of the instant an ISO feed date denotes.

    The date-time as written (``yyyy-MM-ddTHH:mm:ss``) minus its own offset is the UTC
    wall-clock time, which ``convert_timezone`` moves to ``zone``; nothing depends on
    the session time zone. NULL when the text has no valid date-time or offset.
    """
    text = _col(trans_date)
    local = F.regexp_extract(text, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})", 0)
    wall = F.when(local != "", F.regexp_replace(local, "T", " ").try_cast("timestamp_ntz"))
    utc_wall = F.timestamp_add("SECOND", -offset_seconds(text), wall)
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall))
