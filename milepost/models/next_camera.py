"""Predict the next camera that a moving vehicle will pass."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.clock import from_micros, datetime_to_micros
from milepost.models import DEFAULT_CUTOFF
from milepost.operators.joins import lookup
from milepost.operators.journeys import MAX_TRIP_GAP, Timeline
from milepost.sources.scratch import stage
from milepost.sources.tables import TableSource, read_table


def next_camera_model(
    spark: SparkSession, data: TableSource, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on camera transitions that end before the cutoff, and predict those starting after it.

    The prediction is the most frequent next camera given the current and previous cameras, which
    capture the direction of travel. The start of a trip is treated as its own previous camera. An
    unseen pair falls back to the most frequent next camera given the current camera alone.
    """
    timeline = Timeline(read_table(spark, data, "photos"))
    lags = {
        "here": ("camera_id", 1),
        "departure": ("micros", 1),
        "before": ("camera_id", 2),
        "seen_before": ("micros", 2),
    }
    # The previous camera is null at the start of a trip. A struct makes the join key null-safe.
    approach_key = (
        f"struct(here, if(departure - seen_before <= {MAX_TRIP_GAP}, before, NULL))"
    )
    transitions = stage(
        timeline.ordering.look_back(timeline.photos, lags)
        .filter(f"micros - departure <= {MAX_TRIP_GAP}")
        .selectExpr(
            "here",
            f"{approach_key} AS approach",
            "departure",
            "camera_id AS next",
            "micros",
        )
    )
    training = transitions.filter(F.col("micros") < datetime_to_micros(cutoff))
    predictions = transitions.filter(F.col("departure") >= datetime_to_micros(cutoff))
    for key in ("approach", "here"):
        most_common = F.min_by("next", F.struct(-F.col("count"), "next")).alias(
            f"after_{key}"
        )
        next_cameras = (
            training.groupBy(key, "next").count().groupBy(key).agg(most_common)
        )
        predictions = lookup(predictions, next_cameras, [key])
    return predictions.select(
        F.col("here").alias("camera_id"),
        from_micros(F.col("departure")).alias("photo_timestamp"),
        F.col("next").alias("next_camera_id"),
        F.coalesce("after_approach", "after_here").alias("predicted_camera_id"),
    )
