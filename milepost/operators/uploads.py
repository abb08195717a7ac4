"""Clean, validate and deduplicate raw camera uploads for ingestion into the photos table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.clock import HOUR, micros_between
from milepost.functions.plates import plate_is_readable, plate_is_too_long
from milepost.operators.joins import materialize_dimension, lookup, with_match_flag
from milepost.schema import PHOTO_KEY, PHOTOS, VEHICLE_KEY
from milepost.sources.scratch import stage

# An upload that takes longer than this to arrive is late.
MAX_UPLOAD_DELAY_MICROS = HOUR


def trim_plates(uploads: DataFrame) -> DataFrame:
    """Trim the trailing spaces that cameras add to states and plates."""
    return uploads.withColumns({name: F.rtrim(name) for name in VEHICLE_KEY})


def delay_micros() -> Column:
    return micros_between("photo_timestamp", "received_at")


def upload_rejection_reason() -> Column:
    """Return the rejection reason, or null if valid. Expects trimmed uploads with ``has_camera``."""
    return (
        F.when(F.expr("camera_id IS NULL OR photo_timestamp IS NULL"), "null_key")
        .when(plate_is_too_long(), "too_long")
        .when(F.expr("has_camera IS NOT TRUE"), "unknown_camera")
    )


def deduplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Keep the upload with the lowest ID for each camera and photo timestamp."""
    value_columns = [
        name for name in uploads.columns if name not in (*PHOTO_KEY, "upload_id")
    ]
    return (
        uploads.groupBy("photo_timestamp", "camera_id")
        .agg(F.min(F.struct("upload_id", *value_columns)).alias("first"))
        .select(*PHOTO_KEY, "first.*")
        .select(*uploads.columns)
    )


def find_existing_photos(photos: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the stored photos whose primary key appears in ``keys``.

    A semi join in this direction lets Spark broadcast a small batch. Anti-joining the batch
    directly against ``photos`` would shuffle the whole table.
    """
    lookup_keys = materialize_dimension(keys.select(*PHOTO_KEY).distinct())
    return photos.join(lookup_keys, PHOTO_KEY, "left_semi").select(*photos.columns)


def find_new_photos(feed: DataFrame, photos: DataFrame) -> DataFrame:
    """Return trimmed, deduplicated uploads that are not yet in ``photos``, in that table's schema."""
    keyed_uploads = feed.dropna(subset=PHOTO_KEY)
    candidates = deduplicate_uploads(trim_plates(keyed_uploads))
    return candidates.join(
        find_existing_photos(photos, keyed_uploads), PHOTO_KEY, "left_anti"
    ).select(*PHOTOS.columns)


def classify_uploads(
    feed: DataFrame, photos: DataFrame, cameras: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Return distinct trimmed uploads with a ``verdict``: the outcome of inserting into photos."""
    uploads = with_match_flag(
        trim_plates(feed).distinct(), cameras, ["camera_id"], "has_camera"
    )
    uploads = with_match_flag(uploads, vehicles, VEHICLE_KEY, "is_registered")
    reason = upload_rejection_reason().when(
        plate_is_readable() & ~F.col("is_registered"), "unknown_vehicle"
    )
    checked = stage(uploads.withColumn("problem", reason))
    valid = checked.filter("problem IS NULL")
    first_uploads = valid.groupBy(*PHOTO_KEY).agg(
        F.min("upload_id").alias("first_upload_id")
    )
    first_uploads = with_match_flag(
        first_uploads, find_existing_photos(photos, valid), PHOTO_KEY, "is_stored"
    )
    verdict_sql = """CASE
        WHEN problem IS NOT NULL THEN problem
        WHEN is_stored THEN 'already_stored'
        WHEN upload_id > first_upload_id THEN 'duplicate'
        ELSE 'inserted'
    END"""
    return lookup(checked, first_uploads, PHOTO_KEY).select(
        *feed.columns, F.expr(verdict_sql).alias("verdict")
    )
