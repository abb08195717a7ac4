"""Predict which vehicles will be caught speeding."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.concurrency import map_concurrently
from milepost.functions.clock import WEEK, datetime_to_micros, to_micros
from milepost.models import DEFAULT_CUTOFF
from milepost.models.logistic import fit_probability, smoothed_log_odds
from milepost.operators.joins import materialize_dimension, with_match_flag
from milepost.operators.journeys import Timeline, is_leg, leg_mph
from milepost.operators.speeding import get_speed_traps, violation_counts
from milepost.schema import PLATE_FIRST_KEY, VEHICLE_KEY
from milepost.sources.scratch import stage
from milepost.sources.tables import TableSource, read_tables

# Priors that smooth the features of vehicles with few legs.
USUAL_SPEEDING_SHARE = 0.1
USUAL_SHARE_OF_LIMIT = 0.85
PRIOR_LEGS = 2

# Cap on the speed-to-limit ratio. Higher values suggest a plate problem rather than speeding.
HIGHEST_SHARE_OF_LIMIT = 1.5


def speeding_risk_model(
    spark: SparkSession, data: TableSource, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the risk of a violation after the cutoff for each registered vehicle seen before it.

    The model is trained on features as of one week before the cutoff, with violations during that
    final week as the label.
    """
    photos, cameras, highways, vehicles = read_tables(
        spark, data, "photos", "cameras", "highways", "vehicles"
    )
    now = datetime_to_micros(cutoff)
    week_ago = now - WEEK
    traps = get_speed_traps(cameras, highways)
    taken_at = to_micros("photo_timestamp")
    periods = {
        "sped_last_week": taken_at.between(week_ago, now - 1),
        "sped_later": taken_at >= now,
    }

    def find_offenders(period: Column) -> DataFrame:
        return (
            violation_counts(photos.filter(period), traps)
            .select(*PLATE_FIRST_KEY)
            .distinct()
        )

    history = _summarize_driving_history(
        photos, cameras, highways, earlier=week_ago, current=now
    )
    for name, offenders in zip(
        periods, map_concurrently(spark, find_offenders, periods.values())
    ):
        history = with_match_flag(history, offenders, PLATE_FIRST_KEY, name)
    history = stage(history.join(vehicles, PLATE_FIRST_KEY, "left_semi"))
    features = {
        "exposure": F.expr("ln(1 + legs)"),
        "recent_exposure": F.expr("ln(1 + recent_photos)"),
        "speeding_odds": smoothed_log_odds(
            "speeding_legs", "legs", USUAL_SPEEDING_SHARE, PRIOR_LEGS
        ),
        "usual_speed": F.expr(
            f"(speed_sum + {USUAL_SHARE_OF_LIMIT * PRIOR_LEGS}) / (legs + {PRIOR_LEGS})"
        ),
        "top_speed": F.expr(f"coalesce(fastest, {USUAL_SHARE_OF_LIMIT})"),
    }

    def build_features(snapshot: str) -> DataFrame:
        return (
            history.select("*", f"{snapshot}.*")
            .filter("photos > 0")
            .withColumns(features)
        )

    risk = fit_probability(
        build_features("earlier"), list(features), F.col("sped_last_week")
    )
    return build_features("current").select(
        *VEHICLE_KEY, "sped_later", risk.alias("risk")
    )


def _summarize_driving_history(
    photos: DataFrame, cameras: DataFrame, highways: DataFrame, **cutoffs: int
) -> DataFrame:
    """Aggregate each vehicle's history into one point-in-time struct per named cutoff."""
    timeline = Timeline(photos)
    speed_ratio = F.when(F.col("speed_limit") > 0, leg_mph() / F.col("speed_limit"))
    # The ratio is null for a limit of 0 or less. ``least`` skips nulls, so it then returns the cap.
    capped_ratio = F.least(speed_ratio, F.lit(HIGHEST_SHARE_OF_LIMIT))
    summaries = [
        F.expr(f"""struct(
                count_if(micros < {as_of}) AS photos,
                count_if(micros < {as_of} AND micros >= {as_of - WEEK}) AS recent_photos,
                count_if(micros < {as_of} AND speed IS NOT NULL) AS legs,
                count_if(micros < {as_of} AND speed > 1) AS speeding_legs,
                coalesce(sum(if(micros < {as_of}, speed, NULL)), 0) AS speed_sum,
                max(if(micros < {as_of}, speed, NULL)) AS fastest)""").alias(name)
        for name, as_of in cutoffs.items()
    ]
    limits = materialize_dimension(cameras.join(highways, "highway_num", "left"))
    history = timeline.located(limits, "speed_limit").filter(
        F.col("micros") < max(cutoffs.values())
    )
    return (
        timeline.steps(history)
        .withColumn(
            "speed", F.when(is_leg() & F.col("speed_limit").isNotNull(), capped_ratio)
        )
        .groupBy(*PLATE_FIRST_KEY)
        .agg(*summaries)
    )
