"""Wall-clock arithmetic that does not depend on the session time zone.

Photo timestamps are timezone-naive. ``date_trunc``, ``date_format`` and ``timestampdiff`` interpret
them in the session time zone and shift them around daylight-saving transitions, so the jobs use
integer microseconds since 1970-01-01 00:00 instead.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
HOUR = 3600 * SECOND
DAY = 24 * HOUR
WEEK = 7 * DAY

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def micros_between(start_col: str, end_col: str) -> Column:
    """Return the microseconds elapsed from ``start_col`` to ``end_col``."""
    return F.expr(f"({end_col} - {start_col}) div {_MICROSECOND}")


def to_micros(timestamp_col: str) -> Column:
    return micros_between(_EPOCH, timestamp_col)


def from_micros(micros: Column) -> Column:
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * micros


def datetime_to_micros(dt: datetime) -> int:
    """Convert a naive Python datetime to epoch microseconds, matching ``to_micros``."""
    return (dt - datetime(1970, 1, 1)) // timedelta(microseconds=1)


def floor_to_period(micros: Column, period_micros: int) -> Column:
    """Round ``micros`` down to a multiple of ``period_micros``."""
    return micros - F.pmod(micros, F.lit(period_micros))


def hours_between(start_col: str, end_col: str) -> Column:
    """Return the fractional hours between two timestamp columns."""
    return micros_between(start_col, end_col) / HOUR


def is_weekend(day: Column) -> Column:
    return F.weekday(day.cast("date")) >= 5


def hour_slot(micros: Column) -> Column:
    """Return the hour-of-day bucket: 0-23 on weekdays and 24-47 on weekends."""
    # The epoch is a Thursday, so add three days to start the week on Monday.
    hour_of_week = F.floor(F.pmod(micros + 3 * DAY, F.lit(WEEK)) / HOUR).cast("int")
    return hour_of_week % 24 + F.when(hour_of_week >= 5 * 24, 24).otherwise(0)
