"""Find violations for skewed plates (many photos per time slice) without a self-join.

Such a plate is typically a placeholder that cameras emit for anything unreadable. ``sightings``
holds its rows from ``speeding.get_sliced_sightings``, and ``group_cols`` identifies a slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.speed import MICROS_PER_TENTH, exceeds_speed_limit, mph
from milepost.operators.joins import lookup
from milepost.operators.ordering import ChunkedWindow
from milepost.operators.ranges import count_in_ranges, rank_timestamps
from milepost.sources.scratch import stage

# Longer than the interval between any two timestamps.
_UNBOUNDED_MICROS = 2**60

# The two sort scales: raw time, and time adjusted for travel at the speed limit.
_CLOCK, _TIMETABLE = 0, 1


def count_violations_by_bisection(
    sightings: DataFrame,
    group_cols: Sequence[str],
    at_earlier: bool = False,
    least_tenths: int = 1,
    simultaneous: bool = False,
) -> DataFrame:
    """Count the ``violations`` that end at each photo, in O(photos * log(markers)).

    Markers are bisected recursively, so any two fall in opposite halves exactly once. Between two
    halves the direction of travel is known. A photo's violation count against the opposite half is
    the number of earlier photos there, minus those early enough to be legal: that is, not later
    once adjusted for travel in that direction at the speed limit. Both are running counts.

    With ``at_earlier``, violations are counted at the photo where they begin. Under a positive
    limit, pairs closer than ``least_tenths`` can be excluded, and ``simultaneous`` also counts each
    pair with equal timestamps as one violation and reports the number of such pairs.
    """
    direction = -1 if at_earlier else 1
    # The later photo of a pair must be in its own slice; the earlier may be a copy from another.
    query_filter, data_filter = (
        ("true", "is_home") if at_earlier else ("is_home", "true")
    )
    events = _build_sweep_events(
        _bisect_markers(
            sightings.withColumn("micros", direction * F.col("micros")),
            group_cols,
            least_tenths,
        ),
        simultaneous,
    ).filter(f"if(is_question, {query_filter}, {data_filter})")
    return (
        ChunkedWindow(events, [*group_cols, "level", "half", "scale"], ["at", "turn"])
        .running(events, seen=(F.sum, F.expr("int(NOT is_question)")))
        .filter("is_question")
        .groupBy(
            *group_cols, "camera_id", (direction * F.col("micros")).alias("micros")
        )
        .agg(
            F.expr("sum(weight * seen) AS violations"),
            F.expr("sum(tie_weight * seen) AS simultaneous"),
        )
        .filter("violations > 0")
    )


def top_speeds(sightings: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the maximum speed (``top_mph``) among each group's violations.

    The average speed over an interval cannot exceed that of all its subintervals, so only
    consecutive timestamps need to be compared.
    """
    position_bounds = stage(
        sightings.groupBy(*group_cols, "speed_limit", "micros").agg(
            F.min("position").alias("low"), F.max("position").alias("high")
        )
    )
    with_previous = ChunkedWindow(position_bounds, group_cols, ["micros"]).previous(
        position_bounds, before=F.struct("micros", "low", "high")
    )
    tenths = F.expr("greatest(high - before.low, before.high - low)")
    elapsed = F.expr("micros - before.micros")
    return (
        with_previous.filter(exceeds_speed_limit(tenths, elapsed, F.col("speed_limit")))
        .groupBy(*group_cols)
        .agg(F.max(mph(tenths, elapsed)).alias("top_mph"))
    )


def find_violation_ranges(
    sightings: DataFrame, group_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """For each photo and ``first_camera_id``, find the photos that form a violation with it.

    The matches fall in a single time range, so the cost is O(photos * cameras). Returns the
    non-empty ranges from ``ranges.count_in_ranges`` and the ranked photos.
    """
    first_cameras = sightings.selectExpr(
        *group_cols, "camera_id AS first_camera_id", "position AS first_position"
    )
    max_gap = F.expr(f"""CASE
            WHEN speed_limit < 0 OR (speed_limit = 0 AND tenths > 0) THEN {_UNBOUNDED_MICROS}
            WHEN tenths > 0 THEN (tenths * {MICROS_PER_TENTH}L - 1) div speed_limit
        END""")
    ranges = (
        lookup(
            sightings.filter("is_home"), first_cameras.distinct(), group_cols, "inner"
        )
        .withColumn("tenths", F.expr("abs(position - first_position)"))
        .withColumnsRenamed(
            {"camera_id": "second_camera_id", "micros": "second_micros"}
        )
        .filter(max_gap > 0)
        .withColumn("from_micros", F.col("second_micros") - max_gap)
        .withColumn("to_micros", F.col("second_micros") - 1)
        .drop("is_home", "position", "first_position")
    )
    keys = [*group_cols, "first_camera_id"]
    first_sightings = sightings.withColumnRenamed("camera_id", "first_camera_id")
    ranges = count_in_ranges(first_sightings, ranges, keys).filter("matches > 0")
    return ranges, stage(rank_timestamps(first_sightings, keys))


def _bisect_markers(
    sightings: DataFrame, group_cols: Sequence[str], least_tenths: int
) -> DataFrame:
    """Emit one row per photo and bisection ``level``, with its ``own`` half and the halves to query.

    Across all levels, ``below`` and ``above`` cover each sufficiently distant marker exactly once.
    """
    # This window only sees distinct markers, and a highway has at most 20,000.
    group_window = Window.partitionBy(*group_cols)
    position_window = group_window.orderBy("position")
    ranked_markers = (
        sightings.groupBy(*group_cols, "position")
        .agg(F.min("micros").alias("begin"))
        .withColumn("rank", F.row_number().over(position_window) - 1)
        .withColumn(
            "lowest_near",
            F.min("rank").over(position_window.rangeBetween(1 - least_tenths, 0)),
        )
        .withColumn(
            "highest_near",
            F.max("rank").over(position_window.rangeBetween(0, least_tenths - 1)),
        )
        .withColumn("levels", F.length(F.bin(F.max("rank").over(group_window))))
        .withColumn("begin", F.min("begin").over(group_window))
    )
    below_sql = (
        "if(getbit(lowest_near, level) = 1, shiftright(lowest_near, level) - 1, NULL)"
    )
    above_sql = (
        "if(getbit(highest_near, level) = 0, shiftright(highest_near, level) + 1, NULL)"
    )
    # Even a stationary vehicle exceeds a negative limit, so that case needs no bisection.
    return (
        lookup(sightings, ranked_markers, [*group_cols, "position"], "inner")
        .withColumn(
            "level", F.expr("explode(sequence(0, if(speed_limit < 0, 0, levels - 1)))")
        )
        .withColumn("own", F.expr("if(speed_limit < 0, 0, shiftright(rank, level))"))
        .withColumn("below", F.expr(f"if(speed_limit < 0, 0, {below_sql})"))
        .withColumn("above", F.expr(f"if(speed_limit < 0, NULL, {above_sql})"))
    )


def _build_sweep_events(bisected: DataFrame, simultaneous: bool) -> DataFrame:
    """Per photo and scale, emit a data event for its own half and query events for the others.

    Without a positive limit no time gap is legal, so the ``_TIMETABLE`` scale is omitted.
    """

    def event_sql(
        half: str, scale: int, tie_order: int, weight: int = 0, tie_weight: int = 0
    ) -> str:
        signed_position = f"if({half} % 2 = 0, position, -position)"
        adjusted_time = f"greatest(speed_limit, 0) * (micros - begin) - {signed_position} * {MICROS_PER_TENTH}L"
        sort_key = "micros" if scale == _CLOCK else adjusted_time
        return f"{half}, {scale}, {sort_key}, {tie_order}, {weight}, {tie_weight}"

    # ``turn`` sorts a query before or after tied data events: an equal timestamp is not earlier, and
    # driving exactly at the limit is legal. Simultaneous pairs count at the higher-position photo.
    events = [
        event_sql("own", _CLOCK, 0),
        event_sql("own", _TIMETABLE, 0),
        event_sql("above", _CLOCK, -1, weight=1),
        event_sql("above", _TIMETABLE, 1, weight=-1),
        event_sql("below", _TIMETABLE, 1, weight=-1),
    ]
    if simultaneous:
        events.append(event_sql("below", _CLOCK, -1, tie_weight=-1))
        events.append(event_sql("below", _CLOCK, 1, weight=1, tie_weight=1))
    else:
        events.append(event_sql("below", _CLOCK, -1, weight=1))
    stack_sql = f"stack({len(events)}, {', '.join(events)})"
    return (
        bisected.selectExpr(
            "*", f"{stack_sql} AS (half, scale, at, turn, weight, tie_weight)"
        )
        .filter(f"half IS NOT NULL AND (scale = {_CLOCK} OR speed_limit > 0)")
        .withColumn("is_question", F.col("turn") != 0)
    )
