"""Investigation reports: expired licences, misread plates, convoys and linked owners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.clock import SECOND
from milepost.functions.plates import plate_is_readable
from milepost.operators import convoys
from milepost.operators.graphs import connected_components
from milepost.operators.joins import materialize_dimension, lookup, union_all
from milepost.schema import OWNER_KEY, VEHICLE_KEY
from milepost.sources.scratch import stage
from milepost.sources.tables import TableSource, read_table, read_tables


def expired_license_sightings(spark: SparkSession, data: TableSource) -> DataFrame:
    """Find owners whose vehicles were photographed after their licence expired."""
    photos, vehicles, owners = read_tables(spark, data, "photos", "vehicles", "owners")
    photo_date = F.col("photo_timestamp").cast("date")
    # Most licences expire after the latest photo. Filter them out to keep the photo join small.
    expired = owners.filter(
        F.col("expiration_date") < photos.agg(F.max(photo_date)).scalar()
    )
    candidates = vehicles.join(expired, OWNER_KEY).select(
        *VEHICLE_KEY, *OWNER_KEY, "expiration_date"
    )
    return (
        photos.join(materialize_dimension(candidates), VEHICLE_KEY)
        .filter(photo_date > F.col("expiration_date"))
        .groupBy(*OWNER_KEY, "expiration_date")
        .agg(
            F.count("*").alias("photo_count"),
            F.count_distinct(*VEHICLE_KEY).alias("vehicle_count"),
            F.min("photo_timestamp").alias("first_seen"),
            F.max("photo_timestamp").alias("last_seen"),
        )
    )


def match_misread_plates(spark: SparkSession, data: TableSource) -> DataFrame:
    """List unregistered plates seen in photos, each with its best fuzzy match in the registry.

    Two distinct plates differ in exactly one position if they match with that position removed. The
    registry is pre-aggregated by these patterns to avoid a pairwise join of similar plates.
    """
    photos, vehicles = read_tables(spark, data, "photos", "vehicles")
    plate_sources = [
        photos.filter(plate_is_readable()).selectExpr(*VEHICLE_KEY, "true AS is_photo"),
        vehicles.selectExpr(*VEHICLE_KEY, "false AS is_photo"),
    ]
    plates = stage(
        union_all(plate_sources)
        .groupBy(*VEHICLE_KEY)
        .agg(
            F.count_if("is_photo").alias("photo_count"),
            F.expr("bool_or(NOT is_photo) AS is_registered"),
        )
    )
    plate = F.col("vehicle_license_plate")
    max_length = vehicles.agg(F.max(F.length(plate))).scalar()
    positions = F.when(
        F.length(plate).between(1, max_length), F.sequence(F.lit(1), F.length(plate))
    )
    patterns = plates.withColumn("cut", F.explode_outer(positions)).withColumn(
        "rest", F.overlay(plate, F.lit(""), F.col("cut"), F.lit(1))
    )
    pattern_key = ["rest", "cut", "vehicle_state"]
    sort_key = F.struct((-F.col("photo_count")).alias("rank"), plate.alias("plate"))
    unregistered = patterns.filter("NOT is_registered")
    registered = (
        patterns.filter("is_registered")
        .join(
            materialize_dimension(unregistered.select(*pattern_key).distinct()),
            pattern_key,
            "left_semi",
        )
        .groupBy(*pattern_key)
        .agg(F.count("*").alias("candidates"), F.min(sort_key).alias("best"))
    )
    return (
        lookup(unregistered, registered, pattern_key)
        .groupBy(*VEHICLE_KEY, "photo_count")
        .agg(
            F.expr("coalesce(sum(candidates), 0) AS candidate_count"),
            F.min("best")["plate"].alias("best_plate"),
        )
    )


def convoy_pairs(
    spark: SparkSession,
    data: TableSource,
    within_seconds: int = 5,
    min_cameras: int = 3,
) -> DataFrame:
    """Find pairs of vehicles that repeatedly pass cameras within seconds of each other."""
    photos = read_table(spark, data, "photos")
    return convoys.convoy_pairs(photos, within_seconds * SECOND, min_cameras)


def linked_owner_groups(spark: SparkSession, data: TableSource) -> DataFrame:
    """Group licence records of the same person or household across states, and total their fines.

    Records are linked by address, or by name and licence id together. Addresses and persons are the
    graph's nodes and each record is one edge, which avoids a self-join on shared addresses.
    """
    records = stage(
        read_table(spark, data, "owners")
        .withColumns(
            {column: _normalise_text(column) for column in ("name", "address")}
        )
        .selectExpr(
            *OWNER_KEY,
            "fine",
            "if(address != '', 'at ' || address, NULL) AS home",
            "if(name != '', length(name) || ' ' || name || owner_license_id, NULL) AS person",
        )
    )
    duplicate_persons = records.groupBy("person").count().filter("count > 1")
    edges = lookup(
        records.filter("home IS NOT NULL"), duplicate_persons, ["person"], "left_semi"
    )
    components = connected_components(edges.selectExpr("home AS src", "person AS dst"))
    members = (
        records.withColumn("node", F.coalesce("home", "person"))
        .filter("node IS NOT NULL")
        .join(components, "node", "left")
        .select(*OWNER_KEY, "fine", F.coalesce("component", "node").alias("group"))
    )
    groups = (
        members.groupBy("group")
        .agg(
            F.min(F.struct(*OWNER_KEY)).alias("lowest"),
            F.count("*").alias("group_size"),
            F.expr("coalesce(sum(fine), 0) AS group_fines"),
        )
        .filter("group_size > 1")
    )
    return lookup(members, groups, ["group"], "inner").selectExpr(
        *OWNER_KEY,
        "lowest.owner_state AS group_state",
        "lowest.owner_license_id AS group_license_id",
        "group_size",
        "group_fines",
    )


def _normalise_text(column: str) -> Column:
    """Lowercase and trim the column, and collapse repeated spaces."""
    return F.lower(F.trim(F.regexp_replace(column, "  +", " ")))
