"""Arithmetic on ``timestamp_ntz`` columns that is independent of the session time zone.

Most of Spark's time functions first convert to that zone, which shifts timestamps around daylight
saving time transitions. Interval arithmetic does not.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def start_of_day(day: date) -> Column:
    return F.lit(day).cast("timestamp_ntz")


def epoch_micros(ts: Column) -> Column:
    return F.call_function("div", ts - F.expr(_EPOCH), F.expr(_MICROSECOND))


def from_micros(count: int) -> Column:
    return F.expr(f"{_EPOCH} + {count}L * {_MICROSECOND}")


def floor_timestamp(ts: Column, bucket_width: timedelta) -> Column:
    """Round ``ts`` down to the start of its time bucket."""
    return ts - F.pmod(epoch_micros(ts), F.lit(to_microseconds(bucket_width))) * F.expr(
        _MICROSECOND
    )


def time_bucket_index(ts: Column, bucket_width: timedelta) -> Column:
    """Return the index of the time bucket containing ``ts``, counted from the Unix epoch."""
    return F.call_function(
        "div",
        epoch_micros(floor_timestamp(ts, bucket_width)),
        F.lit(to_microseconds(bucket_width)),
    )


def seconds_between(start: Column, end: Column) -> Column:
    return F.call_function("div", end - start, F.expr("INTERVAL '1' SECOND"))


def start_of_month(column_name: str) -> Column:
    """Truncate a date or timestamp column to the first day of its month."""
    return F.trunc(F.col(column_name).cast("date"), "month")


def explode_date_range(start: Column, end: Column) -> Column:
    """Generate one row per date ``dt`` from the date of ``start`` to that of ``end``, inclusive."""
    return F.explode(F.sequence(start.cast("date"), end.cast("date"))).alias("dt")
