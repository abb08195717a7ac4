"""Cluster vehicles by when they are on the road."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.clock import hour_slot, to_micros
from milepost.functions.plates import plate_is_readable
from milepost.schema import VEHICLE_KEY
from milepost.sources.scratch import measured, stage
from milepost.sources.tables import TableSource, read_table

# Six-hour time buckets: four for weekdays and four for weekends.
HOURS_PER_PART = 6
PARTS = 8


def driver_segments(
    spark: SparkSession,
    data: TableSource,
    segments: int = 4,
    min_photos: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Segment vehicles with k-means to separate commuter, daytime, night and weekend traffic.

    A vehicle's profile is the fraction of its photos in each time bucket. ``distance`` is the
    Euclidean distance from that profile to the centroid of its segment.
    """
    time_bucket = F.floor(hour_slot(to_micros("photo_timestamp")) / HOURS_PER_PART)
    shares = [F.expr(f"count_if(part = {i}) / count(*)") for i in range(PARTS)]
    profiles, profiles_differ = measured(
        read_table(spark, data, "photos")
        .filter(plate_is_readable())
        .withColumn("part", time_bucket)
        .groupBy(*VEHICLE_KEY)
        .agg(F.count("*").alias("photo_count"), F.array(*shares).alias("profile"))
        .filter(F.col("photo_count") >= min_photos),
        F.min("profile") != F.max("profile"),
        keep=stage,
    )
    if profiles_differ:
        vectors = profiles.withColumn("features", array_to_vector("profile"))
        kmeans = KMeans(k=segments, seed=seed, tol=5e-3, predictionCol="segment")
        clustered = kmeans.fit(vectors).transform(vectors)
    else:
        clustered = profiles.withColumn("segment", F.lit(0))

    # One row per segment. Recomputed because the model's centres lag the final assignment.
    centroids = clustered.groupBy("segment").agg(
        F.array(*(F.avg(F.col("profile")[i]) for i in range(PARTS))).alias("mean")
    )
    squared_distance = " + ".join(
        f"pow(profile[{i}] - mean[{i}], 2)" for i in range(PARTS)
    )
    return clustered.join(F.broadcast(centroids), "segment").selectExpr(
        *VEHICLE_KEY, "photo_count", "segment", f"sqrt({squared_distance}) AS distance"
    )
