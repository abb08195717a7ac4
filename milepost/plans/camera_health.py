"""Camera health metrics and repair prioritization."""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.clock import (
    DAY,
    HOUR,
    floor_to_period,
    from_micros,
    is_weekend,
    to_micros,
)
from milepost.functions.plates import plate_is_readable
from milepost.functions.speed import to_tenths
from milepost.operators.cameras import photo_counts
from milepost.operators.covering import greedy_cover
from milepost.operators.joins import lookup, union_all, sum_with_zero_fill
from milepost.operators.journeys import legs
from milepost.operators.ordering import ChunkedWindow
from milepost.operators.passages import with_passing_legs
from milepost.operators.ranges import count_in_ranges
from milepost.schema import VEHICLE_KEY
from milepost.sources.scratch import measured, pin, stage
from milepost.sources.tables import TableSource, read_table, read_tables


def camera_peak_hour(spark: SparkSession, data: TableSource) -> DataFrame:
    """Find each camera's busiest one-hour sliding window.

    A photo falls in every window that starts in the hour up to its timestamp. It emits a +1 event
    at the start of that range and a -1 event at the end, so a running sum gives each window's count.
    """
    photos = read_table(spark, data, "photos")
    events = photos.select(
        "camera_id", to_micros("photo_timestamp").alias("taken")
    ).selectExpr(
        "camera_id",
        f"""inline(array(
            named_struct('micros', taken - {HOUR - 1}, 'is_photo', false),
            named_struct('micros', taken, 'is_photo', true)))""",
    )
    # Find the earliest peak in two aggregations to avoid the sort that a struct aggregate requires.
    return (
        ChunkedWindow(events, ["camera_id"], ["micros", "is_photo"], 2 * photos.count())
        .running(events, still_ahead=(F.sum, F.expr("if(is_photo, -1, 1)")))
        .filter("is_photo")
        .groupBy("camera_id", "still_ahead")
        .agg(F.min("micros").alias("micros"), F.count("*").alias("photos"))
        .groupBy("camera_id")
        .agg(
            from_micros(F.max_by("micros", "still_ahead")).alias("peak_start"),
            (F.max("still_ahead") + 1).alias("peak_photos"),
            F.sum("photos").alias("photo_count"),
        )
    )


def camera_outages(
    spark: SparkSession, data: TableSource, min_other_photos: int = 100
) -> DataFrame:
    """Find gaps of over a day in a camera's photos while others on its highway stayed active.

    Such a gap runs from a camera's last photo of one day to its first of a later day, so photos
    can be pre-aggregated to one row per camera and day.
    """
    photos, cameras = read_tables(spark, data, "photos", "cameras")
    cameras = cameras.filter("highway_num IS NOT NULL")
    photo_times = photos.select(
        "camera_id", to_micros("photo_timestamp").alias("micros")
    )
    daily_bounds, min_micros, max_micros = measured(
        photo_times.groupBy(
            "camera_id", floor_to_period(F.col("micros"), DAY).alias("day")
        ).agg(F.min("micros").alias("first"), F.max("micros").alias("last")),
        F.min("first"),
        F.max("last"),
    )
    boundary = F.explode(F.lit([min_micros, max_micros]).cast("array<bigint>")).alias(
        "first"
    )
    boundary_rows = cameras.select("camera_id", boundary).withColumn(
        "last", F.col("first")
    )
    camera_window = Window.partitionBy("camera_id").orderBy("first", "last")
    gaps = stage(
        union_all([daily_bounds, boundary_rows])
        .withColumn("since", F.lag("last").over(camera_window))
        .filter(f"first - since > {DAY}")
        .join(cameras, "camera_id")
        .selectExpr(
            "camera_id",
            "highway_num",
            "is_camera_working",
            "since + 1 AS from_micros",
            "first - 1 AS to_micros",
        )
    )
    same_highway_cameras = cameras.join(
        gaps.select("highway_num").distinct(), "highway_num", "left_semi"
    )
    return (
        count_in_ranges(
            photo_times.join(same_highway_cameras, "camera_id"), gaps, ["highway_num"]
        )
        .filter(F.col("matches") >= min_other_photos)
        .select(
            "camera_id",
            from_micros(F.col("from_micros") - 1).alias("silent_from"),
            from_micros(F.col("to_micros") + 1).alias("silent_until"),
            "highway_num",
            F.col("matches").alias("other_photos"),
            "is_camera_working",
        )
    )


def camera_miss_rates(spark: SparkSession, data: TableSource) -> DataFrame:
    """Measure how often each camera fails to record vehicles that must have driven past it."""
    photos, cameras = read_tables(spark, data, "photos", "cameras")
    camera_positions = cameras.dropna(subset=["highway_num", "mile_marker"]).withColumn(
        "position", to_tenths("mile_marker")
    )
    return (
        with_passing_legs(camera_positions, legs(photos, cameras))
        .join(photo_counts(photos.filter(plate_is_readable())), "camera_id", "left")
        .fillna(0, ["photo_count"])
        .selectExpr(
            "camera_id",
            "is_camera_working",
            "photo_count AS plates_read",
            "passing_legs AS missed_legs",
            "try_divide(passing_legs, passing_legs + photo_count) AS miss_rate",
        )
    )


def camera_volume_anomalies(
    spark: SparkSession, data: TableSource, min_difference: int = 5, spreads: int = 4
) -> DataFrame:
    """Flag days on which a camera's photo count is far above or below its baseline.

    The baseline is the camera's median count for weekdays or weekend days, including days with no
    photos. The spread is the median absolute deviation (MAD) from that baseline.
    """
    daily_counts = pin(
        read_table(spark, data, "photos")
        .groupBy("camera_id", F.expr("date(photo_timestamp) AS photo_date"))
        .agg(F.count("*").alias("photo_count"))
    )
    # With one row per camera and day, the number of dates bounds this array and each window partition.
    dates = daily_counts.agg(F.collect_set("photo_date")).scalar()
    date_spine = (
        daily_counts.select("camera_id")
        .distinct()
        .withColumn("photo_date", F.explode(dates))
    )
    day_type_window = Window.partitionBy("camera_id", "is_weekend")
    deviation = F.abs(F.col("photo_count") - F.col("usual_count"))
    return (
        sum_with_zero_fill(daily_counts, date_spine, ["camera_id", "photo_date"])
        .withColumn("is_weekend", is_weekend(F.col("photo_date")))
        .withColumn(
            "usual_count", F.percentile("photo_count", 0.5).over(day_type_window)
        )
        .withColumn("spread", F.percentile(deviation, 0.5).over(day_type_window))
        .filter((deviation >= min_difference) & (deviation > spreads * F.col("spread")))
        .withColumn("direction", F.expr("if(photo_count > usual_count, 'high', 'low')"))
        .drop("is_weekend")
    )


def camera_coverage_gaps(spark: SparkSession, data: TableSource) -> DataFrame:
    """Find the longest stretch of each highway without a working camera."""
    highways, cameras = read_tables(spark, data, "highways", "cameras")
    valid_highways = highways.filter("length > 0")
    working_cameras = (
        cameras.filter("is_camera_working")
        .join(valid_highways, "highway_num")
        .filter("mile_marker BETWEEN 0 AND length")
        .selectExpr("highway_num", "mile_marker AS gap_start", "camera_id")
    )
    endpoints = valid_highways.selectExpr(
        "highway_num", "explode(array(0.0, length)) AS gap_start"
    )
    # The window runs over distinct mile markers, so each partition has at most 10,000 rows.
    highway_window = Window.partitionBy("highway_num").orderBy("gap_start")
    longest_gap_sql = (
        "max(struct(gap_end - gap_start AS gap_miles, -gap_start, gap_start, gap_end))"
    )
    return (
        union_all([working_cameras, endpoints])
        .groupBy("highway_num", "gap_start")
        .agg(F.count("camera_id").alias("cameras"))
        .withColumn("gap_end", F.lead("gap_start").over(highway_window))
        .groupBy("highway_num")
        .agg(
            F.sum("cameras").alias("working_cameras"),
            F.expr(longest_gap_sql).alias("gap"),
        )
        .select(
            "highway_num",
            "working_cameras",
            "gap.gap_start",
            "gap.gap_end",
            "gap.gap_miles",
        )
    )


def camera_repair_plan(
    spark: SparkSession, data: TableSource, repairs: int = 10
) -> DataFrame:
    """Rank broken cameras for repair by greedy set cover of vehicles no working camera has seen."""
    photos, cameras = read_tables(spark, data, "photos", "cameras")
    sightings = photos.filter(plate_is_readable()).join(cameras, "camera_id")
    covered = sightings.filter("is_camera_working").select(*VEHICLE_KEY).distinct()
    broken_camera_vehicles = (
        sightings.filter("NOT is_camera_working")
        .select("camera_id", *VEHICLE_KEY)
        .distinct()
    )
    uncovered = lookup(broken_camera_vehicles, covered, VEHICLE_KEY, "left_anti")

    selected_cameras = greedy_cover(uncovered, "camera_id", VEHICLE_KEY, repairs)
    coverage_gains = [gain for _, gain in selected_cameras]
    plan = {
        "pick_no": pa.array(range(1, len(selected_cameras) + 1), pa.int32()),
        "camera_id": pa.array(
            [camera_id for camera_id, _ in selected_cameras], pa.int64()
        ),
        "vehicles_added": pa.array(coverage_gains, pa.int64()),
        "total_added": pa.array(accumulate(coverage_gains), pa.int64()),
    }
    return spark.createDataFrame(pa.table(plan))
