"""Traffic analytics derived from camera photos: trips, routes, volumes and speeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.clock import HOUR, SECOND, floor_to_period, from_micros
from milepost.functions.plates import plate_is_readable
from milepost.functions.speed import MICROS_PER_TENTH, mph, to_miles
from milepost.operators.joins import (
    materialize_dimension,
    with_match_flag,
    sum_with_zero_fill,
)
from milepost.operators.journeys import MAX_TRIP_GAP, Timeline, legs, build_trips
from milepost.operators.ordering import ChunkedWindow
from milepost.operators.roads import highway_links
from milepost.operators.sightings import highway_photos
from milepost.schema import PLATE_FIRST_KEY, VEHICLE_KEY
from milepost.sources.scratch import counted, stage
from milepost.sources.tables import TableSource, read_table, read_tables


def vehicle_trips(spark: SparkSession, data: TableSource) -> DataFrame:
    """Sessionize each vehicle's sightings into trips at gaps over an hour, with observed miles."""
    return build_trips(*read_tables(spark, data, "photos", "cameras")).select(
        *VEHICLE_KEY,
        F.col("trip_no").cast("int"),
        from_micros(F.col("first_micros")).alias("start_time"),
        from_micros(F.col("last_micros")).alias("end_time"),
        "first_camera_id",
        "last_camera_id",
        "photo_count",
        to_miles(F.col("tenths"), precision=18).alias("observed_miles"),
    )


def origin_destination_matrix(spark: SparkSession, data: TableSource) -> DataFrame:
    """Measure travel demand as trip count and mean duration per origin-destination camera pair."""
    return (
        build_trips(read_table(spark, data, "photos"))
        .filter("photo_count > 1")
        .groupBy(
            F.col("first_camera_id").alias("origin_camera_id"),
            F.col("last_camera_id").alias("destination_camera_id"),
        )
        .agg(
            F.count("*").alias("trip_count"),
            F.count_distinct(*VEHICLE_KEY).alias("vehicle_count"),
            (F.avg(F.expr("last_micros - first_micros")) / SECOND).alias(
                "mean_seconds"
            ),
        )
    )


def highway_transfers(spark: SparkSession, data: TableSource) -> DataFrame:
    """Count transfers between highways and flag whether each pair has a recorded interchange."""
    photos, cameras, interchanges = read_tables(
        spark, data, "photos", "cameras", "interchanges"
    )
    timeline = Timeline(photos)
    transfers = (
        timeline.moves(
            timeline.located(cameras.filter("highway_num IS NOT NULL"), how="inner")
        )
        .filter("highway_num != from_highway_num")
        .groupBy("from_highway_num", F.col("highway_num").alias("to_highway_num"))
        .agg(
            F.count("*").alias("transfers"),
            F.count_distinct(*VEHICLE_KEY).alias("vehicle_count"),
        )
    )
    endpoint_columns = ["from_highway_num", "to_highway_num"]
    join_keys = {
        "highway_a": F.least(*endpoint_columns),
        "highway_b": F.greatest(*endpoint_columns),
    }
    return with_match_flag(
        transfers.withColumns(join_keys),
        highway_links(interchanges),
        list(join_keys),
        "has_interchange",
    ).drop(*join_keys)


def frequent_camera_routes(
    spark: SparkSession,
    data: TableSource,
    shortest: int = 3,
    longest: int = 5,
    min_vehicles: int = 5,
) -> DataFrame:
    """Find camera sequences that at least ``min_vehicles`` vehicles drive within a single trip."""
    timeline = Timeline(read_table(spark, data, "photos"))
    lags = {
        f"{name}_{offset}": (name, offset)
        for name in ("camera_id", "micros")
        for offset in range(1, longest)
    }
    lagged_photos = timeline.ordering.look_back(timeline.photos, lags).selectExpr(
        "*", "camera_id AS camera_id_0", "micros AS micros_0"
    )
    camera_ids = F.array(
        *(f"camera_id_{offset}" for offset in reversed(range(longest)))
    )
    trip_boundary_flags = [
        F.expr(
            f"coalesce(micros_{offset - 1} - micros_{offset} > {MAX_TRIP_GAP}, true)"
        )
        for offset in range(1, longest)
    ]
    contiguous_length = F.array_position(
        F.array(*trip_boundary_flags, F.lit(True)), True
    ).cast("int")
    route = F.slice(camera_ids, -F.col("route_length"), "route_length").cast(
        "array<string>"
    )
    return (
        lagged_photos.withColumn("unbroken", contiguous_length)
        .filter(F.col("unbroken") >= shortest)
        .withColumn("route_length", F.explode(F.sequence(F.lit(shortest), "unbroken")))
        .groupBy(F.array_join(route, ">").alias("route"), "route_length")
        .agg(
            F.count_distinct(*VEHICLE_KEY).alias("vehicle_count"),
            F.count("*").alias("occurrences"),
        )
        .filter(F.col("vehicle_count") >= min_vehicles)
    )


def traffic_rollup(spark: SparkSession, data: TableSource) -> DataFrame:
    """Count photos, unreadable plates and distinct vehicles per camera and day, with all rollups.

    A distinct count at each level would shuffle the photos four times. Instead, each vehicle's
    photos are sorted once by highway, camera and time, and a photo counts as a new vehicle at every
    level where its grouping key differs from the previous photo's. These counts are additive.
    """
    photos, cameras = read_tables(spark, data, "photos", "cameras")
    levels = ["highway_num", "camera_id", "photo_date"]
    grains = ["all", "highway", "camera", "day"]
    enriched_photos = highway_photos(photos, cameras)
    vehicle_window = ChunkedWindow(
        enriched_photos,
        PLATE_FIRST_KEY,
        [*levels[:2], "photo_timestamp"],
        photos.count(),
    )
    change_depth_sql = """CASE
        WHEN highway_num_before IS NULL THEN 0
        WHEN highway_num != highway_num_before THEN 1
        WHEN camera_id != camera_id_before THEN 2
        WHEN photo_date != photo_date_before THEN 3
    END"""
    daily_counts = (
        vehicle_window.previous(
            enriched_photos, **{f"{level}_before": level for level in levels}
        )
        .withColumn("new_from", F.when(plate_is_readable(), F.expr(change_depth_sql)))
        .groupBy(*levels)
        .agg(
            F.count("*").alias("photos"),
            F.count_if(~plate_is_readable()).alias("unread"),
            *(
                F.expr(f"count_if(new_from <= {i}) AS new_in_{grain}")
                for i, grain in enumerate(grains)
            ),
        )
    )
    depth = len(levels) - F.bit_count(F.grouping_id())
    rollup = daily_counts.rollup(*levels).agg(
        F.lit(grains)[depth].alias("grain"),
        F.sum("photos").alias("photo_count"),
        F.sum("unread").alias("unread_count"),
        F.array(*(F.sum(f"new_in_{grain}") for grain in grains))[depth].alias(
            "vehicle_count"
        ),
    )
    return sum_with_zero_fill(
        rollup, spark.sql("SELECT 'all' AS grain"), ["grain", *levels]
    )


def segment_speed_percentiles(spark: SparkSession, data: TableSource) -> DataFrame:
    """Compute the exact median and 85th-percentile speed for each camera-to-camera segment.

    Speeds are ranked by sorting, since ``percentile`` would hold a segment's legs in memory.
    """
    segment_key = ["from_camera_id", "to_camera_id", "highway_num"]
    vehicle_legs = legs(*read_tables(spark, data, "photos", "cameras"))
    speeds, speed_count = counted(
        vehicle_legs.withColumnRenamed("camera_id", "to_camera_id").select(
            *segment_key, "mph", "micros"
        ),
        keep=stage,
    )
    ranked_speeds = ChunkedWindow(
        speeds, segment_key, ["mph", "micros"], speed_count
    ).numbered(speeds, "place")
    percentile_positions = (
        speeds.groupBy(*segment_key)
        .agg(F.count("*").alias("leg_count"))
        .withColumn("percent", F.explode(F.lit([50, 85])))
        .withColumn("place", F.expr("(percent * leg_count + 99) div 100"))
    )
    return (
        ranked_speeds.join(
            materialize_dimension(percentile_positions), [*segment_key, "place"]
        )
        .groupBy(*segment_key, "leg_count")
        .agg(
            F.expr("max(if(percent = 50, mph, NULL)) AS median_mph"),
            F.expr("max(if(percent = 85, mph, NULL)) AS p85_mph"),
        )
    )


def congestion_episodes(
    spark: SparkSession,
    data: TableSource,
    percent_of_limit: int = 60,
    min_legs: int = 3,
) -> DataFrame:
    """Find consecutive clock hours when a highway's mean speed is below a percentage of its limit."""
    photos, cameras, highways = read_tables(
        spark, data, "photos", "cameras", "highways"
    )
    is_congested = f"""CAST(tenths AS decimal(20)) * {100 * MICROS_PER_TENTH}
        < CAST(gap AS decimal(24)) * speed_limit * {percent_of_limit}"""
    # There is one row per highway per hour, so the time range bounds the window partition size.
    hour_window = Window.partitionBy("highway_num").orderBy("hour")
    return (
        legs(photos, cameras)
        .groupBy("highway_num", floor_to_period(F.col("micros"), HOUR).alias("hour"))
        .agg(
            F.count("*").alias("legs"),
            F.sum("tenths").alias("tenths"),
            F.expr("sum(CAST(gap AS decimal(14))) AS gap"),
        )
        .filter(F.col("legs") >= min_legs)
        .join(highways, "highway_num")
        .filter(is_congested)
        .withColumn(
            "episode", F.col("hour") - F.row_number().over(hour_window) * F.lit(HOUR)
        )
        .groupBy("highway_num", "episode")
        .agg(
            from_micros(F.min("hour")).alias("start_hour"),
            from_micros(F.max("hour") + HOUR).alias("end_hour"),
            F.sum("legs").alias("leg_count"),
            mph(F.sum("tenths"), F.sum("gap").cast("double")).alias("mean_mph"),
        )
        .drop("episode")
    )
