"""Approximate aggregations using fixed-size sketches, where exact results need a large shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.clock import from_micros
from milepost.functions.plates import plate_is_readable, vehicle_hash
from milepost.operators.journeys import legs
from milepost.operators.membership import build_bloom_filter, filter_not_in_bloom
from milepost.operators.roads import highway_links
from milepost.operators.sightings import get_vehicle_sightings
from milepost.operators.uploads import trim_plates
from milepost.schema import VEHICLE_KEY
from milepost.sources.scratch import OutputPath, stage
from milepost.sources.snapshots import write_snapshot
from milepost.sources.tables import TableSource, open_output, read_tables

# Base-2 logarithms of the sketch sizes. Both give a standard error of about 1%.
HLL_PRECISION = 13
THETA_PRECISION = 13

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# With this many counters, a frequent vehicle's count error is under 0.5% of the highway's photos.
TRACKED_VEHICLES = 700


def approx_distinct_vehicles(
    spark: SparkSession, data: TableSource, output: OutputPath = None
) -> DataFrame:
    """Estimate each highway's distinct vehicles per day and over a trailing seven-day window.

    One HyperLogLog sketch per highway and day is published as ``daily_vehicles``. Longer periods
    are computed by merging those sketches, without rescanning the photos.
    """
    data, store = open_output(spark, data, output)
    sketches = (
        get_vehicle_sightings(*read_tables(spark, data, "photos", "cameras"))
        .groupBy("highway_num", "photo_date")
        .agg(
            F.count("*").alias("photo_count"),
            F.hll_sketch_agg(vehicle_hash(), HLL_PRECISION).alias("sketch"),
        )
    )
    snapshot = write_snapshot(sketches, "daily_vehicles", store)
    return estimate_rolling_vehicle_counts(snapshot, 7).withColumnRenamed(
        "period_vehicles", "week_vehicles"
    )


def estimate_rolling_vehicle_counts(daily_vehicles: DataFrame, days: int) -> DataFrame:
    """Estimate distinct vehicles per stored highway and day, and over a trailing ``days`` window."""
    is_current_day = F.col("age") == 0
    return (
        daily_vehicles.withColumn("age", F.expr(f"explode(sequence(0, {days - 1}))"))
        .groupBy("highway_num", F.date_add("photo_date", "age").alias("photo_date"))
        .agg(
            F.max(F.when(is_current_day, F.col("photo_count"))).alias("photo_count"),
            F.max(F.when(is_current_day, F.hll_sketch_estimate("sketch"))).alias(
                "day_vehicles"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("period_vehicles"),
        )
        .filter("photo_count IS NOT NULL")
    )


def approx_speed_quantiles(spark: SparkSession, data: TableSource) -> DataFrame:
    """Estimate the median, 85th and 95th percentile of each highway's speeds by hour of day."""
    percentiles = [50, 85, 95]
    quantiles = F.percentile_approx(
        "mph", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        legs(*read_tables(spark, data, "photos", "cameras"))
        .groupBy(
            "highway_num", F.hour(from_micros(F.col("micros"))).alias("hour_of_day")
        )
        .agg(F.count("*").alias("leg_count"), quantiles.alias("speeds"))
        .withColumns(
            {f"p{p}_mph": F.col("speeds")[i] for i, p in enumerate(percentiles)}
        )
        .drop("speeds")
    )


def approx_frequent_vehicles(
    spark: SparkSession,
    data: TableSource,
    min_photos: int = 200,
    min_share: float = 0.015,
) -> DataFrame:
    """Find heavy hitters: vehicles with a large share of a highway's photos.

    These account for most of the highway's photo pairs. At the default ``min_share``, every vehicle
    with at least 2% is returned and none with under 1%.
    """
    # The sketch counts strings, so length-prefix the state to split it from the plate later.
    encoded_key = (
        "concat(length(vehicle_state), ':', vehicle_state, vehicle_license_plate)"
    )
    top_k = f"approx_top_k({encoded_key}, {min(int(2 / min_share), TRACKED_VEHICLES)}, {TRACKED_VEHICLES})"
    return (
        get_vehicle_sightings(*read_tables(spark, data, "photos", "cameras"))
        .groupBy("highway_num")
        .agg(F.count("*").alias("highway_photos"), F.expr(top_k).alias("top"))
        .filter(F.col("highway_photos") >= min_photos)
        .select("highway_num", "highway_photos", F.inline("top"))
        .filter(F.col("count") >= min_share * F.col("highway_photos"))
        .withColumn("state_length", F.expr("int(substring_index(item, ':', 1))"))
        .withColumn("vehicle", F.expr("substring(item, instr(item, ':') + 1)"))
        .selectExpr(
            "highway_num",
            "left(vehicle, state_length) AS vehicle_state",
            "substring(vehicle, state_length + 1) AS vehicle_license_plate",
            "highway_photos",
            "count AS estimated_photos",
        )
    )


def approx_highway_overlap(spark: SparkSession, data: TableSource) -> DataFrame:
    """Estimate the vehicle overlap of each connected highway pair, using a theta sketch per highway."""
    photos, cameras, interchanges = read_tables(
        spark, data, "photos", "cameras", "interchanges"
    )
    sketches = stage(
        get_vehicle_sightings(photos, cameras)
        .groupBy("highway_num")
        .agg(F.theta_sketch_agg(vehicle_hash(), THETA_PRECISION).alias("sketch"))
    )
    union_sketch = F.theta_union("sketch_a", "sketch_b", THETA_PRECISION)
    intersection_sketch = F.theta_intersection("sketch_a", "sketch_b")
    return (
        highway_links(interchanges)
        .join(sketches.toDF("highway_a", "sketch_a"), "highway_a")
        .join(sketches.toDF("highway_b", "sketch_b"), "highway_b")
        .select(
            "highway_a",
            "highway_b",
            F.theta_sketch_estimate(union_sketch).alias("either_vehicles"),
            F.theta_sketch_estimate(intersection_sketch).alias("shared_vehicles"),
        )
    )


def approx_registry_screen(
    spark: SparkSession, data: TableSource, output: OutputPath = None
) -> DataFrame:
    """Flag uploaded plates that are not registered, using only a Bloom filter of the registry.

    The filter, published as ``registry_filter``, takes two bytes per vehicle. A registered plate
    is never flagged, and about one unregistered plate in 500 is missed.
    """
    data, store = open_output(spark, data, output)
    feed, vehicles = read_tables(spark, data, "photo_feed", "vehicles")
    bloom = write_snapshot(
        build_bloom_filter(vehicles, VEHICLE_KEY), "registry_filter", store
    )
    uploads = (
        trim_plates(feed).filter(plate_is_readable()).select(*VEHICLE_KEY, "upload_id")
    )
    return (
        filter_not_in_bloom(uploads, bloom, VEHICLE_KEY)
        .groupBy(*VEHICLE_KEY)
        .agg(F.count_distinct("upload_id").alias("upload_count"))
    )
