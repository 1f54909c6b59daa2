"""Time parsing and UTC calendar helpers.

All helpers work on absolute instants and do not depend on the session time
zone: dates and hour starts are computed from microseconds since the epoch.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event time text: date, 'T' or space, time, optional fraction of up to
# six digits, optional UTC designator ('Z' or '+00:00').
EVENT_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(?:Z|\+00:00)?\z"
)

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text) -> Column:
    """Event time text -> timestamp (read as UTC), NULL unless it is a valid
    instant in the accepted format."""
    s = _col(text)
    canonical = F.regexp_replace(s, EVENT_TIME_PATTERN, "$1T$2Z")
    return F.when(s.rlike(EVENT_TIME_PATTERN), canonical.try_cast("timestamp"))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def floor_to(ts, unit: str) -> Column:
    """Start of the UTC hour, day, ISO week (Monday) or month holding ``ts``."""
    micros = F.unix_micros(_col(ts))
    if unit == "hour":
        return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))
    if unit == "day":
        return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_DAY)))
    day = F.floor(micros / F.lit(_MICROS_PER_DAY))
    if unit == "week":
        # 1970-01-01 was a Thursday; shift so that weeks start on Monday.
        start_day = day - F.pmod(day + F.lit(3), F.lit(7))
        return F.timestamp_micros(start_day * F.lit(_MICROS_PER_DAY))
    if unit == "month":
        first = F.trunc(F.date_from_unix_date(day.cast("int")), "month")
        return F.timestamp_micros(F.unix_date(first).cast("long") * F.lit(_MICROS_PER_DAY))
    raise ValueError(f"unsupported period: {unit!r}")


def hour_start(ts) -> Column:
    return floor_to(ts, "hour")


def as_date(value) -> _dt.date:
    """Accept a date, datetime or ISO text as a reference date."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def days_before(as_of, date_col) -> Column:
    """Whole calendar days from ``date_col`` to the reference date (negative when
    the date lies after it)."""
    return F.datediff(F.lit(as_date(as_of)), _col(date_col))
