"""Calendar and clock attributes as JVM-side column expressions.

Every function maps null to null, stays inside whole-stage codegen and never
calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d: Column | str) -> Column:
    """The date as the integer yyyyMMdd (20240131 for 2024-01-31)."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_name(d: Column | str) -> Column:
    """Full English month name, e.g. January."""
    return F.date_format(_col(d), "MMMM")


def iso_week(d: Column | str) -> Column:
    """ISO-8601 week number; 2024-12-30 is week 1 (kept beside calendar year 2024)."""
    return F.weekofyear(_col(d))


def day_of_week(d: Column | str) -> Column:
    """Weekday with Monday = 0 through Sunday = 6."""
    return F.weekday(_col(d))


def is_weekend(d: Column | str) -> Column:
    """1 for Saturday or Sunday, 0 otherwise, null for a null date."""
    return (day_of_week(d) >= 5).cast("int")


def day_type(d: Column | str) -> Column:
    """Weekend or Weekday label, null for a null date."""
    dow = day_of_week(d)
    return F.when(dow >= 5, F.lit("Weekend")).when(dow.isNotNull(), F.lit("Weekday"))


def hour_of_day(ts: Column | str) -> Column:
    """Hour 0-23 of a timestamp."""
    return F.hour(_col(ts))


def month_start(d: Column | str) -> Column:
    """First day of the date's month, the month bucket used inside plans."""
    return F.trunc(_col(d), "month")


def year_month(d: Column | str) -> Column:
    """The month as yyyy-MM text."""
    return F.date_format(_col(d), "yyyy-MM")


def shift_time(t: Column | str, days: int = 0, hours: int = 0) -> Column:
    """Add (or with negative values subtract) whole days and hours.

    A date plus whole days stays a date and a timestamp keeps its time of day;
    anything with hours becomes a timestamp without time zone.
    """
    t = _col(t)
    if hours == 0:
        return t + F.expr(f"INTERVAL '{int(days)}' DAY")
    return t.cast("timestamp_ntz") + F.make_dt_interval(F.lit(days), F.lit(hours))


_MICROS_PER_DAY = 86_400_000_000


def wall_clock_to_instant(ts: Column | str) -> Column:
    """A zone-less timestamp read as UTC, as a ``TIMESTAMP`` instant.

    Streaming watermarks and event-time windows need an instant; building it
    from the date and clock fields keeps the result independent of the
    session time zone.
    """
    ts = _col(ts)
    micros = (
        F.unix_date(F.to_date(ts)).cast("long") * _MICROS_PER_DAY
        + (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("long") * 1_000_000
        + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    )
    return F.timestamp_micros(micros)


def instant_to_wall_clock(ts: Column | str) -> Column:
    """Inverse of ``wall_clock_to_instant``: the UTC wall clock of an instant."""
    micros = F.unix_micros(_col(ts))
    days = F.floor(micros / _MICROS_PER_DAY).cast("int")
    rest = micros - days.cast("long") * _MICROS_PER_DAY
    day = F.date_from_unix_date(days)
    return F.make_timestamp_ntz(
        F.year(day),
        F.month(day),
        F.dayofmonth(day),
        (rest / 3_600_000_000).cast("int"),
        ((rest % 3_600_000_000) / 60_000_000).cast("int"),
        ((rest % 60_000_000) / F.lit(1_000_000)).cast("decimal(8,6)"),
    )
