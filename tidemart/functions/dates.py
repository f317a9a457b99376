"""Day numbers, periods, parsing and local time, as Column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_ZERO = dt.date(1900, 1, 1)
# Day number of 1970-01-01: days between 1900-01-01 and the Unix epoch.
UNIX_EPOCH_DAY = 25567


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_day_number(d) -> Column:
    """Date or timestamp to days since 1900-01-01 (2024-01-01 is 45290)."""
    return F.datediff(F.to_date(_col(d)), F.lit(DAY_ZERO))


def from_day_number(n) -> Column:
    """Days since 1900-01-01 back to a date."""
    return F.date_add(F.lit(DAY_ZERO), _col(n).cast("int"))


def day_number_of(value: dt.date) -> int:
    """Python-side day number of a date, for parameters."""
    return (value - DAY_ZERO).days


def date_of_day_number(n: int) -> dt.date:
    return DAY_ZERO + dt.timedelta(days=int(n))


def period_start(d, grain: str) -> Column:
    """Start of the calendar period holding ``d``: day, Monday-to-Sunday week or month."""
    d = F.to_date(_col(d))
    if grain == "day":
        return d
    if grain == "week":
        return F.to_date(F.date_trunc("week", d))
    if grain == "month":
        return F.trunc(d, "month")
    raise ValueError(f"unknown grain {grain}")


def period_bounds(as_of: dt.date, grain: str) -> tuple[dt.date, dt.date]:
    """The week (Monday to Sunday) or month holding the day before ``as_of``,
    or with grain ``previous_month`` the calendar month before ``as_of``'s."""
    yesterday = as_of - dt.timedelta(days=1)
    if grain == "week":
        start = yesterday - dt.timedelta(days=yesterday.weekday())
        return start, start + dt.timedelta(days=6)
    if grain == "month":
        start = yesterday.replace(day=1)
        nxt = (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        return start, nxt - dt.timedelta(days=1)
    if grain == "previous_month":
        end = as_of.replace(day=1) - dt.timedelta(days=1)
        return end.replace(day=1), end
    raise ValueError(f"unknown grain {grain}")


def parse_time(c, formats=("yyyy-MM-dd'T'HH:mm:ss.SSSXXX", "yyyy-MM-dd'T'HH:mm:ssXXX", "yyyy-MM-dd HH:mm:ss",
                           "yyyy-MM-dd", "yyyyMMdd", "dd.MM.yyyy", "dd/MM/yyyy")) -> Column:
    """First format that parses wins; values of 10 to 12 digits are epoch seconds, longer ones milliseconds."""
    s = F.trim(_col(c).cast("string"))
    parsed = [F.try_to_timestamp(s, F.lit(f)) for f in formats]
    number = s.try_cast("bigint")
    epoch = F.when(s.rlike(r"^\d{10,12}$"), F.timestamp_seconds(number)).when(s.rlike(r"^\d{13,}$"), F.timestamp_millis(number))
    return F.coalesce(epoch, *parsed)


def format_time(c, fmt: str = "yyyyMM") -> Column:
    return F.date_format(_col(c), fmt)


def to_local_time(ts, offset_hours=0, zone: str | None = None) -> Column:
    """UTC time to local wall time: a fixed hour offset (no DST) or a named zone."""
    if zone is not None:
        return F.from_utc_timestamp(_col(ts), zone)
    off = F.lit(offset_hours) if not isinstance(offset_hours, Column) else offset_hours
    return _col(ts) + F.make_dt_interval(hours=off.cast("int"))
