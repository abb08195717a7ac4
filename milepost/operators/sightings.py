"""Enrich photos with camera locations and pair sightings of the same vehicle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.clock import hours_between
from milepost.functions.plates import plate_is_readable
from milepost.functions.speed import marker_distance
from milepost.operators.pairing import self_join_groups
from milepost.schema import PHOTO_KEY, PLATE_FIRST_KEY, VEHICLE_KEY

# Join key for pairing photos: one vehicle on one highway.
VEHICLE_HIGHWAY_KEY = [*PLATE_FIRST_KEY, "highway_num"]


def locate_photos(photos: DataFrame, cameras: DataFrame) -> DataFrame:
    """Add the highway, mile marker and date to each photo, dropping photos from unknown cameras."""
    camera_locations = cameras.select("camera_id", "highway_num", "mile_marker")
    return photos.join(camera_locations, "camera_id").select(
        *photos.columns,
        "highway_num",
        "mile_marker",
        F.col("photo_timestamp").cast("date").alias("photo_date"),
    )


def highway_photos(photos: DataFrame, cameras: DataFrame) -> DataFrame:
    """Return located photos from cameras with a non-null highway."""
    return locate_photos(photos, cameras.filter("highway_num IS NOT NULL"))


def get_vehicle_sightings(photos: DataFrame, cameras: DataFrame) -> DataFrame:
    """Return located photos with a readable plate and a non-null highway."""
    return highway_photos(photos.filter(plate_is_readable()), cameras)


def build_photo_pairs(photos: DataFrame, cameras: DataFrame) -> DataFrame:
    """Return all (earlier, later) pairs of sightings per vehicle and highway, with no time limit.

    The output is quadratic in a vehicle's sightings, so nothing else is built on it:
    ``speeding`` finds violations without enumerating these pairs.
    """
    partner_cols = ["camera_id", "photo_timestamp", "mile_marker"]
    pairs = self_join_groups(
        get_vehicle_sightings(photos, cameras),
        VEHICLE_HIGHWAY_KEY,
        PHOTO_KEY,
        partner_cols,
    )
    return pairs.filter("partner.photo_timestamp < photo_timestamp").selectExpr(
        "highway_num",
        *VEHICLE_KEY,
        "partner.camera_id AS first_camera_id",
        "partner.photo_timestamp AS first_timestamp",
        "partner.mile_marker AS first_mile_marker",
        "camera_id AS second_camera_id",
        "photo_timestamp AS second_timestamp",
        "mile_marker AS second_mile_marker",
    )


def distances_and_intervals(photos: DataFrame, cameras: DataFrame) -> DataFrame:
    """Return the distance in miles and elapsed hours for each photo pair, keeping duplicate rows."""
    miles = marker_distance(F.col("first_mile_marker"), F.col("second_mile_marker"))
    return build_photo_pairs(photos, cameras).select(
        "highway_num",
        *VEHICLE_KEY,
        miles.alias("dist_between_camera_mile_markers"),
        hours_between("first_timestamp", "second_timestamp").alias(
            "photo_interval_in_hours"
        ),
    )
