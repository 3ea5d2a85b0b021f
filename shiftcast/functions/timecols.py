"""Calendar expressions on local wall-clock ``timestamp_ntz`` columns.

All of them avoid the session time zone: hours are built from date and hour parts, so a
skipped or repeated daylight-saving hour never moves a reading.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Monday first (Monday is weekday number 0).
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def at_hour(date: Column | str, hour: Column | int) -> Column:
    """The ``timestamp_ntz`` at ``hour`` o'clock of ``date``; hour 24 is the next midnight."""
    h = F.lit(hour) if isinstance(hour, int) else hour
    return _col(date).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), h)


def plus_hours(ts: Column | str, hours: Column | int) -> Column:
    h = F.lit(hours) if isinstance(hours, int) else hours
    return _col(ts) + F.make_dt_interval(F.lit(0), h)


def hour_floor(ts: Column | str) -> Column:
    """Start of the hour of ``ts``."""
    t = _col(ts)
    return at_hour(F.to_date(t), F.hour(t))


def weekday_name(date: Column | str) -> Column:
    return F.date_format(_col(date), "EEEE")


def block_of(hour: Column | str, width: int = 3) -> Column:
    return F.floor(_col(hour) / F.lit(width)).cast("int")


def season(month: Column | str) -> Column:
    """Meteorological season of a month number."""
    m = _col(month)
    return (
        F.when(m.isin(12, 1, 2), "Winter")
        .when(m.isin(3, 4, 5), "Spring")
        .when(m.isin(6, 7, 8), "Summer")
        .otherwise("Fall")
    )


def time_label(ts: Column | str) -> Column:
    """Curve label ``yyyy-MM-ddTHH:00`` used in published snapshots."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:00")


def ntz_lit(value) -> Column:
    """A ``timestamp_ntz`` literal from a ``datetime`` or ``'yyyy-MM-dd HH:mm:ss'`` text.

    Built from text so that neither the Python nor the session time zone shifts it.
    """
    text = value if isinstance(value, str) else value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value) -> Column:
    text = value if isinstance(value, str) else value.strftime("%Y-%m-%d")
    return F.lit(text).cast("date")
