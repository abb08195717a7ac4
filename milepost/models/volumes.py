"""Forecast each highway's hourly photo count."""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.clock import (
    DAY,
    HOUR,
    floor_to_period,
    from_micros,
    hour_slot,
    datetime_to_micros,
    to_micros,
)
from milepost.models import DEFAULT_CUTOFF
from milepost.operators.sightings import highway_photos
from milepost.sources.scratch import stage
from milepost.sources.tables import TableSource, read_tables

# A day below this fraction of the typical daily volume counts proportionally as a partial day.
FULL_DAY_SHARE = 0.5

# A highway's daily total is capped at a multiple of its third busiest day, plus a noise margin.
BURST_FACTOR = 1.5
BURST_RANK = 3
BURST_DEVIATIONS = 3

# A highway's own seasonality outweighs the network's above this many expected photos in a slot.
SHRINKAGE_PHOTOS = 10


def highway_volume_forecast(
    spark: SparkSession,
    data: TableSource,
    cutoff: datetime = DEFAULT_CUTOFF,
    hours: int = 168,
) -> DataFrame:
    """Forecast hourly photo counts per highway from the cutoff, which must be on the hour.

    A highway's total is distributed over weekday and weekend hours using network-wide seasonality,
    then adjusted towards its own pattern to the extent that its volume distinguishes it from noise.
    All days are used for training, but spikes are capped and days with very few photos count as
    partial days.
    """
    start = datetime_to_micros(cutoff)
    if start % HOUR:
        raise ValueError("the cutoff must be a full hour")
    hourly_counts = stage(
        highway_photos(*read_tables(spark, data, "photos", "cameras"))
        .groupBy(
            "highway_num",
            floor_to_period(to_micros("photo_timestamp"), HOUR).alias("hour"),
        )
        .agg(F.count("*").alias("photos"))
    )
    history = stage(
        _cap_bursts(
            hourly_counts.where(F.col("hour") < start).withColumns(
                {
                    "day": floor_to_period(F.col("hour"), DAY),
                    "slot": hour_slot(F.col("hour")),
                }
            )
        )
    )
    observed_days, slot_shares = _compute_network_seasonality(history)

    highway_profiles = (
        history.groupBy("highway_num", "slot")
        .agg(F.sum("photos").alias("photos"))
        .groupBy("highway_num")
        .agg(
            F.sum("photos").alias("total"),
            F.expr("map_from_entries(collect_list(struct(slot, photos))) AS by_slot"),
        )
    )
    # If a day type (weekday or weekend) has no history, fall back to the other.
    target_slot = hour_slot(F.col("hour"))
    slot = F.when(F.lit(observed_days)[target_slot] > 0, target_slot).otherwise(
        (target_slot + 24) % 48
    )
    expected = F.col("total") * F.lit(slot_shares)[F.col("slot")]
    correction = F.expr(f"coalesce(by_slot[slot], 0) + {SHRINKAGE_PHOTOS}") / (
        expected + SHRINKAGE_PHOTOS
    )
    forecast_hours = (
        f"explode(sequence({start}L, {start + (hours - 1) * HOUR}L, {HOUR}L))"
    )
    return (
        highway_profiles.withColumn("hour", F.expr(forecast_hours))
        .withColumn("slot", slot)
        .withColumn(
            "forecast_photos",
            expected * correction / F.lit(observed_days)[F.col("slot")],
        )
        .join(
            hourly_counts.where(F.col("hour") >= start), ["highway_num", "hour"], "left"
        )
        .select(
            "highway_num",
            from_micros(F.col("hour")).alias("hour_start"),
            F.expr("coalesce(photos, 0) AS actual_photos"),
            "forecast_photos",
        )
    )


def _cap_bursts(history: DataFrame) -> DataFrame:
    """Scale down hourly counts on days whose total exceeds the highway's daily cap.

    Each highway has at most one row per hour, so the date range bounds the window partition size.
    """
    highway_window = Window.partitionBy("highway_num")
    rank = F.dense_rank().over(highway_window.orderBy(F.desc("day_total"), "day"))
    # With only a few days of history, use the median day instead of the third busiest.
    reference_rank = F.least(
        F.ceil(F.max("rank").over(highway_window) / 2), F.lit(BURST_RANK)
    )
    reference_total = F.max(F.when(F.col("is_usual"), F.col("day_total"))).over(
        highway_window
    )
    daily_cap = BURST_FACTOR * reference_total + BURST_DEVIATIONS * F.sqrt(
        reference_total
    )
    return (
        history.repartition("highway_num")
        .withColumn(
            "day_total", F.sum("photos").over(Window.partitionBy("highway_num", "day"))
        )
        .withColumn("rank", rank)
        .withColumn("is_usual", F.col("rank") >= reference_rank)
        .withColumn(
            "photos",
            F.col("photos") * F.least(daily_cap / F.col("day_total"), F.lit(1)),
        )
        .select(*history.columns)
    )


def _compute_network_seasonality(history: DataFrame) -> tuple[list[float], list[float]]:
    """Return each slot's effective number of observed days and its share of all photos.

    Collects one row per hour to the driver, so the date range bounds the result size.
    """
    hourly_counts = (
        history.groupBy("day", "slot").agg(F.sum("photos").alias("photos")).toPandas()
    )
    days_by_type = {
        day_type: _effective_day_count(group.groupby("day").photos.sum().to_numpy())
        for day_type, group in hourly_counts.groupby(hourly_counts.slot // 24)
    }
    slot_shares = (
        hourly_counts.groupby("slot").photos.sum() / hourly_counts.photos.sum()
    )
    return (
        [days_by_type.get(slot // 24, 0.0) for slot in range(48)],
        [float(slot_shares.get(slot, 0)) for slot in range(48)],
    )


def _effective_day_count(day_totals: np.ndarray) -> float:
    """Count days, treating those far below the typical volume as partial days.

    The typical volume is a weighted median, which limits the influence of near-empty days.
    """
    median_total = np.quantile(
        day_totals, 0.5, weights=np.log1p(day_totals), method="inverted_cdf"
    )
    return float(np.minimum(day_totals / (FULL_DAY_SHARE * median_total), 1).sum())
