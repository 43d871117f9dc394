"""Point-in-time parameters.

``as_of`` is one explicit timestamp (a date means midnight).  Order dates
compare as midnight timestamps, so a cutoff with a time of day moves to the
next date.  Cutoffs are turned into plain date literals on the driver, which
keeps every date filter pushable into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

DEFAULT_AS_OF = dt.datetime(2025, 12, 31, 0, 0, 0)


def parse_as_of(as_of: str | dt.date | dt.datetime | None) -> dt.datetime:
    """Normalize ``as_of`` to a naive datetime; ``None`` gives the default."""
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, dt.datetime):
        return as_of.replace(tzinfo=None)
    if isinstance(as_of, dt.date):
        return dt.datetime(as_of.year, as_of.month, as_of.day)
    text = str(as_of).strip().replace("T", " ")
    if len(text) <= 10:
        return dt.datetime.strptime(text, "%Y-%m-%d")
    return dt.datetime.fromisoformat(text)


def parse_date(value: str | dt.date | None) -> dt.date | None:
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip()[:10])


def first_date_on_or_after(ts: dt.datetime) -> dt.date:
    """Smallest date whose midnight is >= ``ts``."""
    day = ts.date()
    return day if ts == dt.datetime(day.year, day.month, day.day) else day + dt.timedelta(days=1)


def cutoff_date(as_of, days: int) -> dt.date:
    """Smallest order date that counts as on or after ``as_of - days``."""
    return first_date_on_or_after(parse_as_of(as_of) - dt.timedelta(days=days))


def day_of_year(ts: dt.datetime) -> int:
    return ts.timetuple().tm_yday
