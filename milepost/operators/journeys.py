"""Derive moves, legs and trips from each vehicle's photos in chronological order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.clock import HOUR, to_micros
from milepost.functions.plates import plate_is_readable
from milepost.functions.speed import marker_distance, mph, to_tenths
from milepost.operators.ordering import ChunkedWindow
from milepost.schema import PLATE_FIRST_KEY, VEHICLE_KEY

# A longer gap between consecutive photos is treated as a stop and ends the trip.
MAX_TRIP_GAP = HOUR


class Timeline:
    """Photos with readable plates, and a window that orders them by ``micros`` per vehicle."""

    def __init__(self, photos: DataFrame):
        self.photos = photos.filter(plate_is_readable()).select(
            *VEHICLE_KEY, "camera_id", to_micros("photo_timestamp").alias("micros")
        )
        self.ordering = ChunkedWindow(
            self.photos, PLATE_FIRST_KEY, ["micros", "camera_id"], photos.count()
        )

    def located(
        self, cameras: DataFrame, *extra_cols: str, how: str = "left"
    ) -> DataFrame:
        """Join photos to their camera's highway, ``position`` (tenths of a mile) and ``extra_cols``."""
        position = to_tenths("mile_marker").alias("position")
        camera_locations = cameras.select(
            "camera_id", "highway_num", position, *extra_cols
        )
        return self.photos.join(camera_locations, "camera_id", how)

    def steps(self, photos: DataFrame) -> DataFrame:
        """Add the previous photo's columns as ``from_*`` and the elapsed time as ``gap``.

        ``photos`` may be all of the timeline's photos or a subset.
        """
        lag_cols = {
            f"from_{name}": name for name in photos.columns if name not in VEHICLE_KEY
        }
        lagged = self.ordering.previous(photos, **lag_cols)
        return lagged.withColumn("gap", F.expr("micros - from_micros"))

    def moves(self, photos: DataFrame) -> DataFrame:
        """Return the steps whose gap is at most ``MAX_TRIP_GAP``."""
        return self.steps(photos).filter(F.col("gap") <= MAX_TRIP_GAP)

    def legs(self, cameras: DataFrame) -> DataFrame:
        """Return the steps that are legs, with distance in ``tenths`` and speed in ``mph``."""
        steps = self.steps(self.located(cameras))
        return steps.filter(is_leg()).withColumns(
            {"tenths": _leg_distance_tenths(), "mph": leg_mph()}
        )


def is_leg() -> Column:
    """Check whether a located step is a move on one highway with nonzero distance and duration."""
    along_highway = F.expr(
        "highway_num = from_highway_num AND position != from_position"
    )
    return along_highway & F.col("gap").between(1, MAX_TRIP_GAP)


def leg_mph() -> Column:
    return mph(_leg_distance_tenths(), F.col("gap"))


def legs(photos: DataFrame, cameras: DataFrame) -> DataFrame:
    return Timeline(photos).legs(cameras)


def build_trips(photos: DataFrame, cameras: DataFrame | None = None) -> DataFrame:
    """Sessionize each vehicle's photos into numbered trips, with the first and last photo of each.

    If ``cameras`` is given, ``tenths`` sums the distance between consecutive photos on the same
    highway.
    """
    timeline = Timeline(photos)
    if cameras is None:
        steps = timeline.steps(timeline.photos)
        distance_aggs = []
    else:
        steps = timeline.steps(timeline.located(cameras))
        is_same_highway_move = (
            f"highway_num = from_highway_num AND gap <= {MAX_TRIP_GAP}"
        )
        step_distance = (
            f"if({is_same_highway_move}, abs(position - from_position), NULL)"
        )
        distance_aggs = [F.expr(f"coalesce(sum({step_distance}), 0) AS tenths")]
    starts_trip = F.expr(f"coalesce(gap > {MAX_TRIP_GAP}, true)")
    numbered = timeline.ordering.running(
        steps, trip_no=(F.sum, starts_trip.cast("int")), place=(F.sum, F.lit(1))
    )
    return numbered.groupBy(*PLATE_FIRST_KEY, "trip_no").agg(
        F.min("micros").alias("first_micros"),
        F.max("micros").alias("last_micros"),
        F.min_by("camera_id", "place").alias("first_camera_id"),
        F.max_by("camera_id", "place").alias("last_camera_id"),
        F.count("*").alias("photo_count"),
        *distance_aggs,
    )


def _leg_distance_tenths() -> Column:
    return marker_distance(F.col("from_position"), F.col("position"))
