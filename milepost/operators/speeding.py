"""Detect speeding from pairs of photos of the same vehicle on the same highway.

Any two photos taken at different times can form a violation, consecutive or not, but a full
self-join is unnecessary. A highway's ``reach`` is the time needed to pass all of its cameras at the
speed limit, so photos further apart than that cannot show speeding. Each vehicle's photos are
bucketed into time slices and compared only within a slice, which takes one shuffle. Skewed slices
are handled separately by ``crowds``.

Only ``speeding_violations`` enumerates the pairs in skewed slices; the other operators count them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.clock import HOUR, from_micros, to_micros
from milepost.functions.plates import plate_is_readable
from milepost.functions.speed import (
    MICROS_PER_TENTH,
    exceeds_speed_limit,
    mph,
    to_miles,
    to_tenths,
)
from milepost.operators.crowds import (
    count_violations_by_bisection,
    find_violation_ranges,
    top_speeds,
)
from milepost.operators.joins import materialize_dimension, lookup, union_all
from milepost.operators.pairing import (
    find_skewed_groups,
    assign_time_slices,
    self_join_small_groups,
)
from milepost.operators.ranges import explode_range, with_timestamp_at_rank
from milepost.operators.sightings import VEHICLE_HIGHWAY_KEY
from milepost.schema import PHOTO_KEY, PHOTOS, VEHICLE_KEY
from milepost.sources.scratch import stage

# Self-join key: photos are compared only within the same vehicle, highway and time slice.
SLICE_KEY = [*VEHICLE_HIGHWAY_KEY, "slice"]


def get_speed_traps(cameras: DataFrame, highways: DataFrame) -> DataFrame:
    """Return the cameras that can detect speeding, with their ``position``, limit and ``reach``.

    ``reach`` is in microseconds. It is null (unbounded) when the speed limit is 0 or less.
    """
    camera_positions = cameras.filter("mile_marker IS NOT NULL").select(
        "camera_id", "highway_num", to_tenths("mile_marker").alias("position")
    )
    reach_sql = f"if(speed_limit > 0, span * {MICROS_PER_TENTH}L div speed_limit, NULL) AS reach"
    limits = (
        camera_positions.groupBy("highway_num")
        .agg(F.expr("max(position) - min(position) AS span"))
        .join(highways, "highway_num")
        .filter("speed_limit < 0 OR (speed_limit >= 0 AND span > 0)")
        .selectExpr("highway_num", "speed_limit", reach_sql)
    )
    return materialize_dimension(
        lookup(camera_positions, limits, ["highway_num"], "inner")
    )


def get_sliced_sightings(photos: DataFrame, traps: DataFrame) -> DataFrame:
    """Join photos with readable plates to speed traps and assign time slices based on ``reach``."""
    sightings = (
        photos.filter(plate_is_readable())
        .join(traps, "camera_id")
        .withColumn("micros", to_micros("photo_timestamp"))
    )
    return assign_time_slices(sightings, F.col("reach"))


def violation_counts(
    photos: DataFrame, traps: DataFrame, margins: Sequence[int] = (0,)
) -> DataFrame:
    """Return partial ``violations`` counts by vehicle, highway and later photo, for callers to sum.

    The later photo is identified by ``second_camera_id`` and ``second_timestamp``. Each pair is
    evaluated once per ``margin_mph`` in ``margins``, with that margin added to the speed limit.
    """
    if min(margins) < 0:
        raise ValueError("a margin cannot be negative")

    def with_margins(df: DataFrame) -> DataFrame:
        exploded = df.withColumn("margin_mph", F.explode(F.lit(list(margins))))
        return exploded.withColumn(
            "speed_limit", F.expr("bigint(speed_limit) + margin_mph")
        )

    non_skewed, skewed = _split_slices_by_skew(photos, traps)
    pairs = with_margins(_build_candidate_pairs(non_skewed)).filter(
        _exceeds_speed_limit()
    )
    counts = pairs.selectExpr(
        *VEHICLE_HIGHWAY_KEY,
        "margin_mph",
        "second_camera_id",
        "second_micros AS micros",
        "1L AS violations",
    )
    if skewed is not None:
        skewed_counts = count_violations_by_bisection(
            with_margins(skewed), [*SLICE_KEY, "margin_mph"]
        )
        counts = counts.union(
            skewed_counts.select(
                *VEHICLE_HIGHWAY_KEY, "margin_mph", "camera_id", "micros", "violations"
            )
        )
    return counts.withColumn("second_timestamp", from_micros(F.col("micros"))).drop(
        "micros"
    )


def violations_and_speeds(photos: DataFrame, traps: DataFrame) -> DataFrame:
    """Return partial aggregates by vehicle and highway: ``violations`` (sum) and ``top_mph`` (max)."""
    non_skewed, skewed = _split_slices_by_skew(photos, traps)
    speed = mph(F.col("tenths"), _elapsed_micros())
    parts = [
        _build_candidate_pairs(non_skewed).withColumns(
            {"violations": F.lit(1), "top_mph": speed}
        )
    ]
    if skewed is not None:
        parts += [
            count_violations_by_bisection(skewed, SLICE_KEY),
            top_speeds(skewed, SLICE_KEY),
        ]
    return union_all(parts).select(*VEHICLE_HIGHWAY_KEY, "violations", "top_mph")


def count_impossible_pairs(
    photos: DataFrame, traps: DataFrame, min_tenths: int
) -> DataFrame:
    """Count ``violations`` spanning at least ``min_tenths`` tenths of a mile.

    Returns partial counts by vehicle, highway and start time (``micros``). Speed limits must be
    positive. Pairs with equal timestamps are included and are also counted in ``simultaneous``.
    """
    non_skewed, skewed = _split_slices_by_skew(photos, traps)
    counts = (
        _build_candidate_pairs(
            non_skewed, least_gap="if(first_camera_id < second_camera_id, 0, 1)"
        )
        .filter(F.col("tenths") >= min_tenths)
        .selectExpr(
            *VEHICLE_HIGHWAY_KEY,
            "first_micros AS micros",
            "1L AS violations",
            "bigint(first_micros = second_micros) AS simultaneous",
        )
    )
    if skewed is not None:
        skewed_counts = count_violations_by_bisection(
            skewed,
            SLICE_KEY,
            at_earlier=True,
            least_tenths=min_tenths,
            simultaneous=True,
        )
        counts = counts.union(skewed_counts.select(*counts.columns))
    return counts


def get_evidence_photos(photos: DataFrame, traps: DataFrame) -> DataFrame:
    """Return the distinct photos that start or end at least one violation."""
    non_skewed, skewed = _split_slices_by_skew(photos, traps)
    unpivot_sql = (
        "stack(2, first_camera_id, first_micros, second_camera_id, second_micros)"
    )
    parts = [
        _build_candidate_pairs(non_skewed).selectExpr(
            *VEHICLE_KEY, f"{unpivot_sql} AS (camera_id, micros)"
        )
    ]
    if skewed is not None:
        parts += [
            count_violations_by_bisection(skewed, SLICE_KEY, at_earlier)
            for at_earlier in (False, True)
        ]
    evidence = union_all(parts).withColumn(
        "photo_timestamp", from_micros(F.col("micros"))
    )
    return evidence.select(*PHOTOS.columns).distinct()


def speeding_violations(photos: DataFrame, traps: DataFrame) -> DataFrame:
    """Return one row per photo pair whose average speed is strictly above the highway's limit."""
    non_skewed, skewed = _split_slices_by_skew(photos, traps)
    pairs = _build_candidate_pairs(non_skewed)
    if skewed is not None:
        ranges, ranked_timestamps = find_violation_ranges(skewed, SLICE_KEY)
        exploded = explode_range(
            ranges, "_rank", F.col("first_rank"), F.col("last_rank")
        )
        skewed_pairs = with_timestamp_at_rank(
            exploded, ranked_timestamps, "_rank", "first_micros"
        )
        pairs = pairs.union(skewed_pairs.select(*pairs.columns))
    return pairs.select(
        "first_camera_id",
        from_micros(F.col("first_micros")).alias("first_timestamp"),
        "second_camera_id",
        from_micros(F.col("second_micros")).alias("second_timestamp"),
        "highway_num",
        *VEHICLE_KEY,
        to_miles(F.col("tenths")).alias("miles"),
        (_elapsed_micros() / HOUR).alias("elapsed_hours"),
        mph(F.col("tenths"), _elapsed_micros()).alias("average_mph"),
        "speed_limit",
    )


def _elapsed_micros() -> Column:
    return F.expr("second_micros - first_micros")


def _exceeds_speed_limit() -> Column:
    return exceeds_speed_limit(F.col("tenths"), _elapsed_micros(), F.col("speed_limit"))


def _split_slices_by_skew(
    photos: DataFrame, traps: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Split sightings into non-skewed and skewed time slices; the latter is None if there are none."""
    sliced = get_sliced_sightings(photos, traps)
    skewed_keys = find_skewed_groups(sliced, SLICE_KEY, PHOTO_KEY)
    sliced = sliced.select(
        *SLICE_KEY, "is_home", "speed_limit", "camera_id", "position", "micros"
    )
    if skewed_keys is None:
        return sliced, None
    skewed = stage(sliced.join(skewed_keys, SLICE_KEY, "left_semi"))
    return sliced.join(skewed_keys, SLICE_KEY, "left_anti"), skewed


def _build_candidate_pairs(sliced: DataFrame, least_gap: str = "1") -> DataFrame:
    return (
        self_join_small_groups(sliced, SLICE_KEY, ["camera_id", "position", "micros"])
        .filter("is_home")
        .selectExpr(
            *VEHICLE_HIGHWAY_KEY,
            "speed_limit",
            "partner.camera_id AS first_camera_id",
            "partner.micros AS first_micros",
            "camera_id AS second_camera_id",
            "micros AS second_micros",
            "abs(position - partner.position) AS tenths",
        )
        .filter((_elapsed_micros() >= F.expr(least_gap)) & _exceeds_speed_limit())
    )
