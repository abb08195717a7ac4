"""Distances along a highway and speeds between two sightings.

Mile markers have one decimal place, so positions are represented as integer tenths of a mile.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.functions.clock import HOUR

# Microseconds needed to travel a tenth of a mile at 1 mph.
MICROS_PER_TENTH = HOUR // 10

# Fallback used by models when a highway's speed limit is null or non-positive.
DEFAULT_LIMIT = 55


def to_tenths(miles_col: str) -> Column:
    return (F.col(miles_col) * 10).cast("int")


def to_miles(tenths: Column, precision: int = 5) -> Column:
    return (tenths * F.expr("0.1")).cast(f"decimal({precision},1)")


def marker_distance(start_marker: Column, end_marker: Column) -> Column:
    """The distance between two markers, in either direction."""
    return F.abs(end_marker - start_marker)


def average_speed(miles: Column, hours: Column) -> Column:
    """Return the average speed in mph, or null if the elapsed time is zero."""
    return F.try_divide(miles.cast("double"), hours)


def mph(tenths: Column, micros: Column) -> Column:
    return average_speed(tenths / 10, micros / HOUR)


def effective_speed_limit() -> Column:
    return F.expr(f"if(speed_limit > 0, speed_limit, {DEFAULT_LIMIT})")


def exceeds_speed_limit(tenths: Column, micros: Column, limit_mph: Column) -> Column:
    """Return whether covering ``tenths`` in ``micros`` is strictly faster than ``limit_mph``.

    Cross-multiplying avoids division, so a speed exactly at the limit is never rounded above it.
    Doubles cannot overflow and are exact here: the two sides can only be close below 2**53.
    """
    return tenths * float(MICROS_PER_TENTH) > limit_mph.cast("double") * micros
