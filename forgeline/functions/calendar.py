"""Calendar keys and production-window alignment (all in UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: Column | str) -> Column:
    """The UTC calendar day of a timestamp or date as the integer yyyyMMdd."""
    d = F.to_date(_col(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def iso_week(c: Column | str) -> Column:
    """ISO-8601 week number (weeks start Monday; week 1 holds the first Thursday)."""
    return F.weekofyear(_col(c))


def align_to_shift(c: Column | str, start_hour: int = 6, end_hour: int = 22) -> Column:
    """Move a time into the production window [start_hour, end_hour).

    Times before the window start move to its start that day; times at or
    after its end move to the next day's start. Times inside stay unchanged.
    """
    ts = _col(c)
    day_start = F.date_trunc("day", ts)
    shift_start = day_start + F.make_dt_interval(F.lit(0), F.lit(start_hour))
    hour = F.hour(ts)
    return (
        F.when(ts.isNull(), F.lit(None).cast("timestamp"))
        .when(hour < start_hour, shift_start)
        .when(hour >= end_hour, shift_start + F.expr("INTERVAL 1 DAY"))
        .otherwise(ts)
    )
