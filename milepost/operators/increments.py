"""Compute violations incrementally from new photos, without reprocessing the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.concurrency import map_concurrently
from milepost.functions.clock import DAY
from milepost.operators.history import build_date_filter, with_photo_date
from milepost.operators.joins import materialize_dimension, with_match_flag
from milepost.operators.speeding import (
    SLICE_KEY,
    get_sliced_sightings,
    speeding_violations,
    violation_counts,
)
from milepost.schema import PHOTOS, VEHICLE_KEY
from milepost.sources.scratch import stage


def max_violation_gap_days(traps: DataFrame) -> int:
    """Return the maximum gap in days between the photos of a violation under a positive limit."""
    return traps.agg(F.ceil(F.max("reach") / DAY)).first()[0] or 0


def prune_photo_history(
    new_photos: DataFrame, dated_photos: DataFrame, traps: DataFrame
) -> DataFrame:
    """Return the stored photos dated within the maximum violation gap of the new photos.

    Under a speed limit of 0 or less the gap is unbounded. The remaining dates are read only if a
    new photo is from such a highway, and are then filtered to that highway's photos.
    """
    affected_traps = stage(
        traps.join(new_photos.select("camera_id").distinct(), "camera_id")
    )
    date_filter = build_date_filter(
        with_photo_date(new_photos),
        "photo_date",
        max_violation_gap_days(affected_traps),
    )
    history = dated_photos.filter(date_filter)
    unbounded_traps = affected_traps.filter("reach IS NULL")
    if not unbounded_traps.isEmpty():
        cameras = materialize_dimension(
            traps.join(unbounded_traps, "highway_num", "left_semi").select("camera_id")
        )
        history = history.unionByName(
            dated_photos.filter(~date_filter).join(cameras, "camera_id")
        )
    return history.select(*PHOTOS.columns)


def count_new_violations(
    new_photos: DataFrame, history: DataFrame | None, traps: DataFrame
) -> DataFrame:
    """Count the ``violations`` per vehicle that involve at least one new photo."""

    def count_violations(photos: DataFrame) -> DataFrame:
        return violation_counts(photos, traps).select(*VEHICLE_KEY, "violations")

    if history is None:
        return count_violations(new_photos)
    candidates = _get_candidate_photos(new_photos, history, traps)
    after, before = map_concurrently(
        traps.sparkSession,
        count_violations,
        [candidates.unionByName(new_photos), candidates],
    )
    return (
        after.union(before.withColumn("violations", -F.col("violations")))
        .groupBy(*VEHICLE_KEY)
        .agg(F.sum("violations").alias("violations"))
        .filter("violations > 0")
    )


def new_violations(
    new_photos: DataFrame, history: DataFrame | None, traps: DataFrame
) -> DataFrame:
    """Return the rows of ``speeding_violations`` that involve at least one new photo."""
    if history is None:
        return speeding_violations(new_photos, traps)
    candidates = _get_candidate_photos(new_photos, history, traps)
    flagged = violations = speeding_violations(
        candidates.unionByName(new_photos), traps
    )
    for side in ("first", "second"):
        column_mapping = {
            "camera_id": f"{side}_camera_id",
            "photo_timestamp": f"{side}_timestamp",
        }
        renamed_photos = new_photos.withColumnsRenamed(column_mapping)
        flagged = with_match_flag(
            flagged, renamed_photos, renamed_photos.columns, f"{side}_is_new"
        )
    return flagged.filter("first_is_new OR second_is_new").select(*violations.columns)


def _get_candidate_photos(
    new_photos: DataFrame, history: DataFrame, traps: DataFrame
) -> DataFrame:
    """Return the ``history`` photos that share a time slice with a new photo of the same vehicle."""
    affected_slices = materialize_dimension(
        get_sliced_sightings(new_photos, traps).select(*SLICE_KEY).distinct()
    )
    candidates = get_sliced_sightings(history, traps).join(
        affected_slices, SLICE_KEY, "left_semi"
    )
    return stage(candidates.select(*PHOTOS.columns).distinct())
