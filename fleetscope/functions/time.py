"""Time helpers that do not depend on the session time zone.

Telemetry hours and days are UTC. ``date_trunc`` and ``to_date`` follow
``spark.sql.session.timeZone``, so the helpers here work on microseconds since
the epoch instead; the result is the same on any session.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

InstantLike = str | dt.datetime | dt.date | None
#: The reporting time of a job that is given none.
DEFAULT_AS_OF = "2024-04-01T00:00:00Z"


def parse_instant(value: InstantLike) -> dt.datetime:
    """Return ``value`` as an aware UTC datetime.

    Strings are ISO 8601; a string or datetime without a zone is read as UTC
    (never as the host's zone). A date means its midnight UTC. ``None`` or
    ``"now"`` is the current time.
    """
    if value is None or (isinstance(value, str) and value.strip().lower() == "now"):
        return dt.datetime.now(dt.timezone.utc)
    if isinstance(value, str):
        text = value.strip().replace("Z", "+00:00")
        value = dt.datetime.fromisoformat(text)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            return value.replace(tzinfo=dt.timezone.utc)
        return value.astimezone(dt.timezone.utc)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)
    raise TypeError(f"cannot read an instant from {value!r}")


def _epoch_micros(moment: dt.datetime) -> int:
    delta = moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def instant(value: InstantLike) -> Column:
    """A timestamp literal for ``value``, exact to the microsecond."""
    return F.timestamp_micros(F.lit(_epoch_micros(parse_instant(value))))


def trailing_cutoff(as_of: InstantLike, *, days: int = 0, hours: int = 0) -> Column:
    """``as_of`` minus a fixed duration, as a timestamp literal.

    Trailing windows in the reports are inclusive at this cutoff and have no
    upper bound, so rows later than ``as_of`` stay in.
    """
    moment = parse_instant(as_of) - dt.timedelta(days=days, hours=hours)
    return F.timestamp_micros(F.lit(_epoch_micros(moment)))


def months_before(as_of: InstantLike, months: int) -> dt.date:
    """The UTC date of ``as_of`` minus calendar months, clamped to month end.

    2024-04-01 less two months is 2024-02-01; 2024-01-31 less two months is
    2023-11-30, as ``add_months`` does.
    """
    if isinstance(as_of, dt.date) and not isinstance(as_of, dt.datetime):
        day = as_of
    else:
        day = parse_instant(as_of).date()
    month_index = day.year * 12 + (day.month - 1) - months
    year, month = divmod(month_index, 12)
    month += 1
    next_first = dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_first - dt.timedelta(days=1)).day
    return dt.date(year, month, min(day.day, last_day))


def _floor_micros(ts: Column, unit: int) -> Column:
    micros = F.unix_micros(ts)
    return micros - F.pmod(micros, F.lit(unit))


def utc_hour(ts: Column | str) -> Column:
    """``ts`` truncated to the start of its UTC hour."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(_floor_micros(ts, MICROS_PER_HOUR))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = (_floor_micros(ts, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_month(day: Column | str) -> Column:
    """The first day of the calendar month of a date column."""
    day = F.col(day) if isinstance(day, str) else day
    return F.trunc(day, "month")
