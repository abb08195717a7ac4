"""Camera lookups and the camera report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.messages import format_message
from milepost.operators.requests import (
    CAMERA_REPORT,
    Requests,
    get_distinct_arguments,
    filter_requested_rows,
)

KNOWN_CAMERA = 0
UNKNOWN_CAMERA = -1


def photos_by_camera(photos: DataFrame, requests: Requests) -> DataFrame:
    """Return the photos for the requested camera ids, including unknown cameras."""
    return filter_requested_rows(photos, requests, CAMERA_REPORT)


def camera_by_id(cameras: DataFrame, requests: Requests) -> DataFrame:
    """Return the requested cameras. Unknown ids produce no rows."""
    return filter_requested_rows(cameras, requests, CAMERA_REPORT)


def photo_counts(photos: DataFrame) -> DataFrame:
    return photos.groupBy("camera_id").agg(F.count("*").alias("photo_count"))


def camera_photo_count(
    cameras: DataFrame, photos: DataFrame, requests: Requests
) -> DataFrame:
    """Return the location, photo count, status and report message for each requested camera.

    A camera with no photos has a count of 0. An unknown camera has status -1 and a null count, even
    if photos reference its id.
    """
    if not isinstance(requests, DataFrame):
        photos = photos_by_camera(photos, requests)
    known_cameras = cameras.join(photo_counts(photos), "camera_id", "left").selectExpr(
        "camera_id",
        "highway_num",
        "mile_marker",
        "coalesce(photo_count, 0) AS photo_count",
    )
    is_known = F.col("photo_count").isNotNull()
    report = format_message("camera_report", *known_cameras.columns)
    return (
        get_distinct_arguments(cameras.sparkSession, requests, CAMERA_REPORT)
        .join(known_cameras, "camera_id", "left")
        .withColumn("status", F.when(is_known, KNOWN_CAMERA).otherwise(UNKNOWN_CAMERA))
        .withColumn(
            "message",
            F.when(is_known, report).otherwise(
                format_message("unknown_camera", "camera_id")
            ),
        )
    )
