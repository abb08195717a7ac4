"""Detect vehicles that pass several cameras together.

At most cameras few photos are within seconds of each other, so co-occurrences are enumerated
directly. At a busy camera, chance co-occurrences grow quadratically with traffic, but they can be
pruned: two vehicles that co-occur at ``n`` cameras also co-occur at one that is not among the
``n - 1`` busiest of either. Candidate pairs are therefore generated without each vehicle's busiest
cameras, and only those candidates are checked at the busy ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.clock import to_micros
from milepost.functions.plates import plate_is_readable
from milepost.operators.joins import broadcast_if_small, lookup
from milepost.operators.pairing import assign_time_slices, self_join_groups
from milepost.schema import VEHICLE_KEY
from milepost.sources.scratch import counted, stage

# Width of the time slots used as a join key, in co-occurrence windows.
_WINDOWS_PER_SLOT = 16


def convoy_pairs(photos: DataFrame, within_micros: int, min_cameras: int) -> DataFrame:
    """Find vehicle pairs seen at most ``within_micros`` apart at ``min_cameras`` or more cameras."""
    sightings = photos.filter(plate_is_readable()).select(
        "camera_id",
        to_micros("photo_timestamp").alias("micros"),
        F.struct(*VEHICLE_KEY).alias("vehicle"),
    )
    busy_cameras, busy_count = counted(_find_busy_cameras(sightings, within_micros))
    if busy_count:
        busy_cameras = broadcast_if_small(busy_cameras, busy_count)
        matches = stage(
            _find_cooccurrences(
                sightings.join(busy_cameras, "camera_id", "left_anti"), within_micros
            )
        )
        busy_sightings = stage(sightings.join(busy_cameras, "camera_id"))
        busy_candidates = _find_cooccurrences(
            _exclude_busiest_camera(busy_sightings, min_cameras - 1), within_micros
        )
        candidates = matches.union(busy_candidates).select("a", "b").distinct()
        matches = matches.union(
            _find_candidate_cooccurrences(candidates, busy_sightings, within_micros)
        )
    else:
        matches = _find_cooccurrences(sightings, within_micros)
    return (
        matches.groupBy("a", "b")
        .agg(
            F.count("*").alias("meetings"),
            F.count_distinct("camera_id").alias("camera_count"),
        )
        .filter(F.col("camera_count") >= min_cameras)
        .select("a.*", "b.*", "meetings", "camera_count")
        .toDF("state_a", "plate_a", "state_b", "plate_b", "meetings", "camera_count")
    )


def _find_busy_cameras(sightings: DataFrame, within_micros: int) -> DataFrame:
    """Return cameras whose mean gap between photos is below ``within_micros``, with their ``load``."""
    # Estimate the time span as that of a uniform distribution with this standard deviation, which
    # limits the effect of outlier dates.
    period = F.expr("sqrt(12) * stddev_pop(micros) AS period")
    return (
        sightings.groupBy("camera_id")
        .agg(F.count("*").alias("load"), period)
        .filter(f"period < (load - 1) * {within_micros}")
        .drop("period")
    )


def _find_cooccurrences(sightings: DataFrame, within_micros: int) -> DataFrame:
    """Return one ``(a, b, camera_id)`` row per co-occurrence, with vehicles ordered ``a < b``."""
    sliced = assign_time_slices(sightings, F.lit(within_micros))
    return (
        self_join_groups(
            sliced, ["slice", "camera_id"], ["micros"], ["micros", "vehicle"]
        )
        .filter(f"is_home AND micros - partner.micros BETWEEN 1 AND {within_micros}")
        .filter("vehicle != partner.vehicle")
        .selectExpr(
            "least(vehicle, partner.vehicle) AS a",
            "greatest(vehicle, partner.vehicle) AS b",
            "camera_id",
        )
    )


def _exclude_busiest_camera(sightings: DataFrame, num_cameras: int) -> DataFrame:
    load_window = Window.partitionBy("vehicle").orderBy(F.desc("load"), "camera_id")
    busiest_cameras = (
        sightings.select("vehicle", "camera_id", "load")
        .distinct()
        .withColumn("place", F.row_number().over(load_window))
        .filter(F.col("place") <= num_cameras)
    )
    return lookup(sightings, busiest_cameras, ["vehicle", "camera_id"], "left_anti")


def _find_candidate_cooccurrences(
    candidates: DataFrame, sightings: DataFrame, within_micros: int
) -> DataFrame:
    """Find each candidate pair's co-occurrences, probing from the vehicle with fewer photos."""
    photo_counts = sightings.groupBy("vehicle").count()
    for side in "ab":
        candidates = lookup(
            candidates, photo_counts.toDF(side, f"{side}_photos"), [side], "inner"
        )
    slot_width = _WINDOWS_PER_SLOT * within_micros
    slot_bounds = [
        f"(micros + {offset}) div {slot_width}"
        for offset in (-within_micros, within_micros)
    ]
    probes = (
        candidates.withColumn("vehicle", F.expr("if(a_photos <= b_photos, a, b)"))
        .join(sightings, "vehicle")
        .selectExpr(
            "a",
            "b",
            "camera_id",
            "if(vehicle = a, b, a) AS vehicle",
            "micros AS met",
            f"explode(sequence({', '.join(slot_bounds)})) AS slot",
        )
    )
    slotted_sightings = sightings.withColumn("slot", F.expr(f"micros div {slot_width}"))
    return (
        probes.join(slotted_sightings, ["slot", "camera_id", "vehicle"])
        .filter(f"abs(micros - met) <= {within_micros}")
        .select("a", "b", "camera_id")
    )
