"""Predict a vehicle's travel time to the next camera."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.clock import SECOND, from_micros, hour_slot, datetime_to_micros
from milepost.functions.speed import DEFAULT_LIMIT
from milepost.models import DEFAULT_CUTOFF
from milepost.operators.journeys import Timeline
from milepost.sources.scratch import measured, stage
from milepost.sources.tables import TableSource, read_tables

# Speeds are clipped to this range, as values outside it indicate stops or cloned plates.
SLOWEST_MPH, FASTEST_MPH = 8, 130

# Pseudo-count of zero-residual legs that shrinks each effect towards 0.
SHRINKAGE_LEGS = 3

# Grouping keys for each effect on pace. Each is fitted to the residuals of the preceding ones.
_EFFECTS = {
    "road_effect": ["highway_num"],
    "hour_effect": ["slot"],
    "segment_effect": ["from_camera_id", "camera_id"],
}


def travel_time_model(
    spark: SparkSession, data: TableSource, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on legs that end before the cutoff, and predict travel times for those starting after.

    Log pace is modelled as the sum of highway, hour and camera pair effects, plus an autoregressive
    term on the residual of the vehicle's previous leg, which captures driving style and traffic
    conditions. Its coefficient is fitted separately for contiguous and non-contiguous legs.
    """
    photos, cameras = read_tables(spark, data, "photos", "cameras")
    timeline = Timeline(photos)
    clipped_mph = F.greatest(F.lit(SLOWEST_MPH), F.least(F.lit(FASTEST_MPH), "mph"))
    legs = stage(
        timeline.legs(cameras)
        .withColumns(
            {"slot": hour_slot(F.col("from_micros")), "log_pace": -F.log(clipped_mph)}
        )
        .drop("from_highway_num", "position", "from_position", "mph")
    )
    is_training = F.col("micros") < datetime_to_micros(cutoff)

    baseline = _with_expected_pace(legs, legs.filter(is_training))
    residuals = baseline.withColumn("surprise", F.expr("log_pace - expected"))
    lagged = timeline.ordering.previous(
        residuals, last_surprise="surprise", last_end="micros"
    )
    lagged = stage(
        lagged.withColumn("is_unbroken", F.col("last_end") == F.col("from_micros"))
    )
    # At most three rows to broadcast: true, false and null (no previous leg).
    coefficients = (
        lagged.filter(is_training)
        .groupBy("is_unbroken")
        .agg(
            F.expr(
                "sum(surprise * last_surprise) / (sum(pow(last_surprise, 2)) + 1) AS share"
            )
        )
    )
    hours_per_mile = F.exp(F.expr("expected + coalesce(share * last_surprise, 0)"))
    return (
        lagged.filter(F.col("from_micros") >= datetime_to_micros(cutoff))
        .join(F.broadcast(coefficients), "is_unbroken", "left")
        .select(
            "from_camera_id",
            from_micros(F.col("from_micros")).alias("from_timestamp"),
            F.col("camera_id").alias("to_camera_id"),
            (F.col("gap") / SECOND).alias("actual_seconds"),
            (F.col("tenths") / 10 * hours_per_mile * 3600).alias("predicted_seconds"),
        )
    )


def _with_expected_pace(legs: DataFrame, training: DataFrame) -> DataFrame:
    """Add ``expected``, each leg's log pace as predicted by the effects fitted on ``training``."""
    group_stats, global_mean = measured(
        training.groupBy(*(name for key in _EFFECTS.values() for name in key)).agg(
            F.count("*").alias("legs"), F.avg("log_pace").alias("log_pace")
        ),
        F.expr("sum(legs * log_pace) / sum(legs)"),
        keep=stage,
    )
    intercept = F.lit(-math.log(DEFAULT_LIMIT) if global_mean is None else global_mean)
    group_stats, legs = group_stats.withColumn("expected", intercept), legs.withColumn(
        "expected", intercept
    )
    smoothed_residual = (
        f"sum(legs * (log_pace - expected)) / (sum(legs) + {SHRINKAGE_LEGS})"
    )
    for name, key in _EFFECTS.items():
        effect = stage(
            group_stats.groupBy(*key).agg(F.expr(smoothed_residual).alias(name))
        )
        group_stats, legs = (
            df.join(effect, key, "left")
            .withColumn("expected", F.expr(f"expected + coalesce({name}, 0)"))
            .drop(name)
            for df in (group_stats, legs)
        )
    return legs
