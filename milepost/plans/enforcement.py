"""Speed enforcement jobs: sightings, photo pairs, violations and fines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.clock import from_micros
from milepost.functions.fines import tiered_fine
from milepost.operators import sightings, speeding
from milepost.operators.fines import (
    assess_owners,
    violations_per_owner,
    violations_with_owner,
    cast_fines_to_int,
)
from milepost.operators.joins import lookup, union_all
from milepost.operators.ordering import ChunkedWindow
from milepost.operators.registry import build_registration_history
from milepost.operators.sampling import sample_violations
from milepost.plans.evidence import read_speeding_inputs
from milepost.schema import OWNER_KEY, PLATE_FIRST_KEY, VEHICLE_KEY
from milepost.sources.catalog import PAIR_VIEW
from milepost.sources.scratch import OutputPath, counted, stage
from milepost.sources.snapshots import write_snapshot
from milepost.sources.tables import TableSource, open_output, read_tables

# No road vehicle can average this speed over a mile or more.
IMPOSSIBLE_MPH = 200
IMPOSSIBLE_FROM_TENTHS = 10


def locate_photos(
    spark: SparkSession, data: TableSource, output: OutputPath = None
) -> DataFrame:
    """Enrich photos with their highway and mile marker, and publish the ``sightings`` table."""
    data, store = open_output(spark, data, output)
    located_photos = sightings.locate_photos(
        *read_tables(spark, data, "photos", "cameras")
    )
    return write_snapshot(located_photos, "sightings", store)


def photo_pairs(spark: SparkSession, data: TableSource) -> DataFrame:
    """List every pair of photos of the same vehicle on the same highway."""
    return sightings.build_photo_pairs(*read_tables(spark, data, "photos", "cameras"))


def distances_and_intervals(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return the miles and hours of each photo pair, and register a temp view named after this job."""
    pairs = sightings.distances_and_intervals(
        *read_tables(spark, data, "photos", "cameras")
    )
    pairs.createOrReplaceTempView(PAIR_VIEW)
    return spark.table(PAIR_VIEW)


def speeding_violations(spark: SparkSession, data: TableSource) -> DataFrame:
    """List every photo pair that shows speeding, with the vehicle's owner if known."""
    vehicles, owners = read_tables(spark, data, "vehicles", "owners")
    violations = speeding.speeding_violations(*read_speeding_inputs(spark, data))
    return violations_with_owner(violations, vehicles, owners, keep_ownerless=True)


def owner_violation_fines(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return the violation count and fine for each owner with speeding violations."""
    vehicles, owners = read_tables(spark, data, "vehicles", "owners")
    counts = speeding.violation_counts(*read_speeding_inputs(spark, data))
    return violations_per_owner(counts, vehicles, owners)


def apply_fines_snapshot(
    spark: SparkSession,
    data: TableSource,
    output: OutputPath = None,
    version: int | None = None,
) -> DataFrame:
    """Merge recomputed violation counts and fines into owners, then write and return a new snapshot.

    Both columns are stored as BIGINT but returned as INT to match the source schema. Reading a
    value that overflows INT raises an error.
    """
    data, store = open_output(spark, data, output)
    owners, vehicles = read_tables(spark, data, "owners", "vehicles")
    updated_owners = assess_owners(owners, vehicles, *read_speeding_inputs(spark, data))
    return cast_fines_to_int(write_snapshot(updated_owners, "owners", store, version))


def violations_by_owner_at_time(spark: SparkSession, data: TableSource) -> DataFrame:
    """Compute fines by owner as of each violation's later photo, accounting for sales and deletions.

    This is an as-of join: violations and registrations are unioned and ordered by time per vehicle,
    and the latest registration is forward-filled onto each violation.
    """
    vehicles, changes, owners = read_tables(
        spark, data, "vehicles", "vehicle_changes", "owners"
    )
    violations = stage(
        speeding.violation_counts(*read_speeding_inputs(spark, data)).selectExpr(
            *VEHICLE_KEY, "second_timestamp AS moment", "violations"
        )
    )
    vehicle_keys = violations.select(*VEHICLE_KEY).distinct()
    registrations = lookup(
        build_registration_history(vehicles, changes),
        vehicle_keys,
        VEHICLE_KEY,
        "left_semi",
    ).select(
        *VEHICLE_KEY,
        F.col("changed_at").alias("moment"),
        F.struct("changed_at", *OWNER_KEY).alias("title"),
    )
    # Registrations have null ``violations`` and nulls sort first, so they precede violations on ties.
    timeline, event_count = counted(union_all([violations, registrations]))
    return (
        ChunkedWindow(timeline, PLATE_FIRST_KEY, ["moment", "violations"], event_count)
        .running(timeline, title=(F.max, F.col("title")))
        .filter("violations IS NOT NULL")
        .groupBy(*(F.col(f"title.{name}").alias(name) for name in OWNER_KEY))
        .agg(F.sum("violations").alias("speeding_violations"))
        .join(owners.select(*OWNER_KEY), OWNER_KEY)
        .withColumn("fine", tiered_fine(F.col("speeding_violations")))
    )


def highway_speeding_summary(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return each highway's vehicle and violation counts, speeding share and top violation speed."""
    photos, cameras, highways = read_tables(
        spark, data, "photos", "cameras", "highways"
    )
    vehicle_counts = (
        sightings.get_vehicle_sightings(photos, cameras)
        .groupBy("highway_num")
        .agg(F.count_distinct(*VEHICLE_KEY).alias("vehicles_seen"))
    )
    speeding_stats = (
        speeding.violations_and_speeds(
            photos, speeding.get_speed_traps(cameras, highways)
        )
        .groupBy("highway_num")
        .agg(
            F.count_distinct(*VEHICLE_KEY).alias("vehicles_speeding"),
            F.sum("violations").alias("violations"),
            F.max("top_mph").alias("top_mph"),
        )
    )
    count_columns = ["vehicles_seen", "vehicles_speeding", "violations"]
    return (
        highways.join(vehicle_counts, "highway_num", "left")
        .join(speeding_stats, "highway_num", "left")
        .fillna(0, count_columns)
        .withColumn(
            "speeding_share", F.try_divide("vehicles_speeding", "vehicles_seen")
        )
        .select(
            "highway_num", "speed_limit", *count_columns, "speeding_share", "top_mph"
        )
    )


def cloned_plate_suspects(
    spark: SparkSession, data: TableSource, impossible_mph: int = IMPOSSIBLE_MPH
) -> DataFrame:
    """Find plates whose sightings imply an impossible speed for a single vehicle."""
    if impossible_mph <= 0:
        raise ValueError("the impossible speed must be positive")
    photos, cameras = read_tables(spark, data, "photos", "cameras")
    limits = cameras.select(
        "highway_num", F.lit(impossible_mph).alias("speed_limit")
    ).distinct()
    traps = speeding.get_speed_traps(cameras, limits)
    return (
        speeding.count_impossible_pairs(photos, traps, IMPOSSIBLE_FROM_TENTHS)
        .groupBy(*VEHICLE_KEY)
        .agg(
            F.sum("violations").alias("impossible_pairs"),
            F.sum("simultaneous").alias("simultaneous_pairs"),
            F.count_distinct("highway_num").alias("highway_count"),
            from_micros(F.min("micros")).alias("first_seen"),
        )
    )


def violation_audit_sample(
    spark: SparkSession, data: TableSource, per_highway: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of violations, stratified by highway, for manual review."""
    photos, traps = read_speeding_inputs(spark, data)
    counts = stage(
        speeding.violation_counts(photos, traps)
        .groupBy(*sightings.VEHICLE_HIGHWAY_KEY, "second_camera_id", "second_timestamp")
        .agg(F.sum("violations").alias("violations"))
    )
    totals = counts.groupBy("highway_num").agg(
        F.sum("violations").alias("highway_violations")
    )
    sample = sample_violations(counts, photos, traps, per_highway, seed)
    return sample.join(totals, "highway_num").selectExpr(
        *sample.columns,
        "highway_violations",
        f"highway_violations / least(highway_violations, {per_highway}) AS sample_weight",
    )
