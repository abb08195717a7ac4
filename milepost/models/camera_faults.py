"""Detect faulty cameras from their photos."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.concurrency import map_concurrently
from milepost.functions.plates import plate_is_readable
from milepost.functions.speed import to_tenths
from milepost.models.logistic import fit_probability, smoothed_log_odds
from milepost.operators.journeys import legs
from milepost.operators.passages import with_passing_legs
from milepost.sources.scratch import stage
from milepost.sources.tables import TableSource, read_tables

# Smoothing priors, which dominate a camera's rates until it has enough photos.
USUAL_UNREAD_SHARE = 0.03
USUAL_MISS_RATE = 0.05
PRIOR_PHOTOS = 30


def camera_fault_model(
    spark: SparkSession, data: TableSource, folds: int = 4
) -> DataFrame:
    """Predict each camera's fault probability.

    The features capture its unreadable-plate rate, its miss rate for passing vehicles, and its
    inactive days relative to its photo volume. Predictions are out-of-fold: cameras are hashed into
    folds and each fold is scored by a model trained on the others, so a camera's own label never
    leaks into its score. The score can therefore impute missing labels and flag incorrect ones.
    """
    photos, cameras = read_tables(spark, data, "photos", "cameras")
    activity = photos.groupBy("camera_id").agg(
        F.count("*").alias("photos"),
        F.count_if(~plate_is_readable()).alias("unread"),
        F.expr("count(DISTINCT date(photo_timestamp)) AS active_days"),
    )
    features = {
        "unread_odds": smoothed_log_odds(
            "unread", "photos", USUAL_UNREAD_SHARE, PRIOR_PHOTOS
        ),
        "miss_odds": smoothed_log_odds(
            "missed", "photos + missed", USUAL_MISS_RATE, PRIOR_PHOTOS
        ),
        "volume": F.expr("ln(1 + photos)"),
        "presence": F.expr("ln(1 + active_days)"),
    }
    cameras_with_position = cameras.withColumn("position", to_tenths("mile_marker"))
    camera_features = stage(
        with_passing_legs(cameras_with_position, legs(photos, cameras))
        .withColumnRenamed("passing_legs", "missed")
        .join(activity, "camera_id", "left")
        .fillna(0, ["photos", "unread", "active_days"])
        .withColumns(features)
        .withColumn("fold", F.pmod(F.hash("camera_id"), F.lit(folds)))
    )

    def fit_excluding_fold(fold: int) -> Column:
        training_set = camera_features.filter(
            f"fold != {fold} AND is_camera_working IS NOT NULL"
        )
        return fit_probability(
            training_set, list(features), ~F.col("is_camera_working")
        )

    fold_scores = F.array(*map_concurrently(spark, fit_excluding_fold, range(folds)))
    return camera_features.select(
        "camera_id",
        "is_camera_working",
        fold_scores[F.col("fold")].alias("fault_probability"),
    )
