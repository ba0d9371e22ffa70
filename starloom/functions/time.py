"""Epoch-millisecond conversions and calendar parts.

All conversions produce ``TIMESTAMP_NTZ`` values holding the UTC wall clock.
They add an interval to the NTZ epoch instead of going through the session
time zone, so the result is the same whatever zone a cluster runs in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ts) -> Column:
    """Epoch milliseconds to a UTC wall-clock timestamp, keeping milliseconds."""
    return F.timestamp_add("MILLISECOND", _col(ts).cast("bigint"), F.expr(_EPOCH))


def epoch_ms_to_second(ts) -> Column:
    """Epoch milliseconds to a UTC timestamp cut to the whole second.

    Integer division drops the milliseconds, as a warehouse that adds
    ``ts/1000`` one-second intervals to the epoch does.
    """
    return F.timestamp_add("SECOND", F.floor(_col(ts).cast("bigint") / 1000), F.expr(_EPOCH))


def epoch_ms_to_date(ts) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.to_date(epoch_ms_to_timestamp(ts))


def calendar_parts(ts) -> dict[str, Column]:
    """Hour, day of month, ISO week, month and calendar year of a timestamp."""
    t = _col(ts)
    return {
        "hour": F.hour(t),
        "day": F.dayofmonth(t),
        "week": F.weekofyear(t),
        "month": F.month(t),
        "year": F.year(t),
    }


#: The three weekday conventions found in star-schema time dimensions.
WEEKDAY_STYLES = ("monday0", "sunday0", "short_name")


def weekday(ts, style: str) -> Column:
    """Weekday of a timestamp as text.

    ``monday0``: Monday '0' .. Sunday '6'; ``sunday0``: Sunday '0' .. Saturday
    '6'; ``short_name``: the English three-letter name 'Mon' .. 'Sun'.
    """
    t = _col(ts)
    if style == "monday0":
        return F.weekday(t).cast("string")
    if style == "sunday0":
        return (F.dayofweek(t) - 1).cast("string")
    if style == "short_name":
        return F.date_format(t, "E")
    raise ValueError(f"unknown weekday style {style!r}; expected one of {WEEKDAY_STYLES}")


def time_dimension_columns(ts, weekday_style: str, month_as_text: bool = False) -> list[Column]:
    """The columns of a time dimension row for one start time."""
    parts = calendar_parts(ts)
    month = parts["month"].cast("string") if month_as_text else parts["month"]
    return [
        _col(ts).alias("start_time"),
        parts["hour"].alias("hour"),
        parts["day"].alias("day"),
        parts["week"].alias("week"),
        month.alias("month"),
        parts["year"].alias("year"),
        weekday(ts, weekday_style).alias("weekday"),
    ]
