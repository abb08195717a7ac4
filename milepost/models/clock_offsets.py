"""Estimate camera clock offsets, which cause false speeding violations.

If one camera's clock is ahead of its neighbour's, legs towards it appear longer by that offset and
legs away from it shorter. Half the difference between the two directions is therefore the offset
between the clocks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.clock import SECOND, from_micros, hour_slot, to_micros
from milepost.functions.speed import effective_speed_limit
from milepost.operators.fines import compare_assessments
from milepost.operators.joins import materialize_dimension, lookup, spread
from milepost.operators.journeys import legs
from milepost.operators.ordering import ChunkedWindow
from milepost.operators.speeding import violation_counts
from milepost.plans.evidence import read_speeding_inputs
from milepost.schema import VEHICLE_KEY
from milepost.sources.scratch import measured, release_staged, stage
from milepost.sources.tables import TableSource, read_tables

# Directions with fewer legs are down-weighted, as a stop or a cloned plate could skew the median.
ROBUST_LEGS = 5

# Minimum travel time uncertainty, because some cameras only record whole seconds.
CLOCK_TICK_SECONDS = 1.0

# Priors: the fraction of clocks that are faulty, and the standard deviation of their offsets.
WRONG_SHARE = 0.02
WRONG_BY_SECONDS = 90.0

# Offsets are fitted jointly in stretches of at most STRETCH_CAMERAS adjacent cameras. Neighbouring
# stretches are refitted alternately until every offset changes by less than SETTLED_SECONDS.
STRETCH_CAMERAS = 200
SETTLED_SECONDS = 0.05
_MAX_TURNS = 200
_STRETCH = ["highway_num", "stretch"]

# For a normal distribution: the interquartile range in standard deviations, and the variance of
# the sample median relative to that of the sample mean.
_QUARTILE_RANGE = 1.349
_MEDIAN_VARIANCE = math.pi / 2


def camera_clock_offsets(
    spark: SparkSession, data: TableSource, certainty: float = 3.5
) -> DataFrame:
    """Estimate how many seconds each camera's clock is ahead, and flag suspect clocks.

    Only relative offsets are observable, so most clocks are assumed to be correct. The suspects are
    the few whose offsets explain the differences, each exceeding ``certainty`` standard errors. If
    a camera is compared with only one other, the fault may lie with that other camera.

    ``measured_seconds`` is the raw estimate from travel times. ``offset_seconds`` is the posterior
    mean, which shrinks it by the probability that it is noise. Both are null for a camera without
    traffic in both directions.
    """
    photos, cameras, highways = read_tables(
        spark, data, "photos", "cameras", "highways"
    )
    pair_offsets = stage(_estimate_pairwise_offsets(legs(photos, cameras), highways))
    paired_cameras = cameras.join(
        pair_offsets.select("camera_id").distinct(), "camera_id"
    )
    offsets = _fit_offsets_alternating(
        pair_offsets, _assign_stretches(paired_cameras), certainty
    )
    camera_offsets = cameras.join(offsets, "camera_id", "left")
    return camera_offsets.withColumn(
        "offset_seconds", _posterior_mean_offset()
    ).selectExpr(
        "camera_id",
        "highway_num",
        "offset_seconds",
        "offset AS measured_seconds",
        "error AS standard_error_seconds",
        "coalesce(compared_cameras, 0) AS compared_cameras",
        "coalesce(leg_count, 0) AS leg_count",
        "coalesce(is_suspect, false) AS is_suspect",
    )


def fines_with_corrected_clocks(
    spark: SparkSession, data: TableSource, certainty: float = 3.5
) -> DataFrame:
    """Find the owners whose violations change after correcting the suspect cameras' clocks.

    Only vehicles photographed by a suspect camera are reassessed.
    """
    vehicles, owners = read_tables(spark, data, "vehicles", "owners")
    photos, traps = read_speeding_inputs(spark, data)
    clock_errors = materialize_dimension(
        camera_clock_offsets(spark, data, certainty)
        .filter("is_suspect")
        .selectExpr("camera_id", f"bigint(offset_seconds * {SECOND}) AS error")
    )
    affected_vehicles = materialize_dimension(
        photos.join(clock_errors, "camera_id").select(*VEHICLE_KEY).distinct()
    )
    corrected_time = from_micros(
        to_micros("photo_timestamp") - F.expr("coalesce(error, 0)")
    )
    corrected_photos = (
        photos.join(affected_vehicles, VEHICLE_KEY)
        .join(clock_errors, "camera_id", "left")
        .withColumn("photo_timestamp", corrected_time)
    )
    recorded_counts = stage(
        violation_counts(photos, traps).select(*VEHICLE_KEY, "violations")
    )
    corrected_counts = recorded_counts.join(
        affected_vehicles, VEHICLE_KEY, "left_anti"
    ).union(
        violation_counts(stage(corrected_photos), traps).select(
            *recorded_counts.columns
        )
    )
    return compare_assessments(
        vehicles, owners, recorded=recorded_counts, corrected=corrected_counts
    )


def _posterior_mean_offset() -> Column:
    """Return the posterior mean offset under a spike-and-slab (zero or Gaussian) prior."""

    def log_density(variance: Column) -> Column:
        return -(F.col("offset") ** 2 / variance + F.log(variance)) / 2

    correct_var = F.col("error") ** 2
    faulty_var = correct_var + WRONG_BY_SECONDS**2
    odds_correct = (1 / WRONG_SHARE - 1) * F.exp(
        log_density(correct_var) - log_density(faulty_var)
    )
    return F.col("offset") * WRONG_BY_SECONDS**2 / faulty_var / (1 + odds_correct)


def _estimate_pairwise_offsets(
    vehicle_legs: DataFrame, highways: DataFrame
) -> DataFrame:
    """Estimate how far a clock is ``ahead`` of each ``neighbour``, with inverse-variance weights.

    Commuter traffic reverses between morning and evening, so each hour's typical congestion is
    subtracted from the travel times first.
    """
    travel_times = stage(
        vehicle_legs.join(highways, "highway_num", "left").select(
            "camera_id",
            F.col("from_camera_id").alias("neighbour"),
            hour_slot(F.col("from_micros")).alias("slot"),
            (F.col("gap") / SECOND).alias("seconds"),
            (F.col("tenths") / 10 / effective_speed_limit() * 3600).alias("at_limit"),
        )
    )
    # Small enough to broadcast: one row for each of the 48 slots.
    slot_quartiles = travel_times.groupBy("slot").agg(
        F.expr(
            "percentile_approx(seconds / at_limit, array(0.25, 0.5, 0.75), 200) AS quartiles"
        )
    )
    stddev = f"at_limit * (quartiles[2] - quartiles[0]) / {_QUARTILE_RANGE}"
    direction_stats = (
        travel_times.join(F.broadcast(slot_quartiles), "slot")
        .groupBy("camera_id", "neighbour")
        .agg(
            F.count("*").alias("legs"),
            F.expr(
                "percentile_approx(seconds - at_limit * quartiles[1], 0.5) AS delay"
            ),
            F.expr(f"greatest(avg({stddev}), {CLOCK_TICK_SECONDS}) AS deviation"),
        )
    )
    mirrored_pairs = """inline(array(
        struct(camera_id, neighbour, delay),
        struct(neighbour AS camera_id, camera_id AS neighbour, -delay AS delay)))"""
    sampling_variance = f"{_MEDIAN_VARIANCE} * pow(deviation, 2) / legs"
    small_sample_penalty = f"pow(delay, 2) * greatest({ROBUST_LEGS} / legs - 1, 0)"
    variance = f"sum({sampling_variance} + {small_sample_penalty}) / 4 + {CLOCK_TICK_SECONDS**2}"
    return (
        direction_stats.selectExpr(mirrored_pairs, "legs", "deviation")
        .groupBy("camera_id", "neighbour")
        .agg(
            F.count("*").alias("directions"),
            F.avg("delay").alias("ahead"),
            F.expr(f"1 / ({variance}) AS weight"),
            F.sum("legs").alias("legs"),
        )
        .filter("directions = 2")
    )


def _assign_stretches(cameras: DataFrame) -> DataFrame:
    """Split each highway's cameras, ordered by mile marker, into equal-sized stretches."""
    window = ChunkedWindow(cameras, ["highway_num"], ["mile_marker", "camera_id"])
    camera_counts = cameras.groupBy("highway_num").count()
    stretch = f"(place - 1) * ceil(count / {STRETCH_CAMERAS}) div count AS stretch"
    numbered_cameras = lookup(
        window.numbered(cameras, "place"), camera_counts, ["highway_num"]
    )
    return stage(numbered_cameras.selectExpr("camera_id", "highway_num", stretch))


def _fit_offsets_alternating(
    pair_offsets: DataFrame, stretches: DataFrame, certainty: float
) -> DataFrame:
    """Fit each stretch independently, then alternately refit even and odd ones to convergence."""
    neighbour_stretches = stretches.selectExpr(
        "camera_id AS neighbour", "stretch AS other_stretch"
    )
    equations, has_cross_stretch_pairs = measured(
        pair_offsets.join(stretches, "camera_id")
        .join(neighbour_stretches, "neighbour")
        .withColumn("is_inside", F.expr("stretch = other_stretch")),
        F.bool_or(~F.col("is_inside")),
        keep=stage,
    )
    internal_equations = equations.filter("is_inside").withColumn(
        "is_suspect", F.lit(False)
    )
    offsets = _fit_offsets(internal_equations, certainty)
    if not has_cross_stretch_pairs:
        return offsets

    offsets, stable_iterations = stage(offsets), 0
    effective_offset = "if(is_suspect, offset, 0)"
    for iteration in range(_MAX_TURNS):
        previous_offsets = offsets.selectExpr(
            "camera_id", f"{effective_offset} AS assumed"
        )
        active_equations = (
            equations.filter(f"stretch % 2 = {iteration % 2}")
            .join(previous_offsets.toDF("neighbour", "assumed"), "neighbour", "left")
            .join(offsets.select("camera_id", "is_suspect"), "camera_id", "left")
            .withColumn(
                "ahead", F.expr("ahead + if(is_inside, 0, coalesce(assumed, 0))")
            )
            .fillna({"is_suspect": False})
        )
        refitted, max_change = measured(
            _fit_offsets(active_equations, certainty).join(
                previous_offsets, "camera_id", "left"
            ),
            F.expr(f"coalesce(max(abs({effective_offset} - coalesce(assumed, 0))), 0)"),
            keep=stage,
        )
        superseded = offsets
        unchanged = offsets.join(refitted, "camera_id", "left_anti")
        offsets = stage(unchanged.unionByName(refitted.drop("assumed")))
        release_staged(superseded, refitted)
        stable_iterations = stable_iterations + 1 if max_change < SETTLED_SECONDS else 0
        if stable_iterations == 2:
            return offsets
    raise RuntimeError("the clock offsets of neighbouring stretches do not settle")


def _fit_offsets(equations: DataFrame, certainty: float) -> DataFrame:
    """Fit each stretch by stepwise weighted least squares, starting from the current suspects.

    Each step adds the most significant camera to the suspects or removes one that is no longer
    significant. ``ahead`` must already be adjusted for neighbours outside the stretch.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def fit_stretch(table: pa.Table) -> pa.Table:
        cols = {name: table[name].to_numpy() for name in table.column_names}
        ids, first_rows, camera_idx = np.unique(
            cols["camera_id"], return_index=True, return_inverse=True
        )
        weight = np.bincount(camera_idx, cols["weight"])
        rhs = np.bincount(camera_idx, cols["pull"])
        gram = np.diag(weight)
        inside = cols["other"] != cols["camera_id"]
        gram[camera_idx[inside], ids.searchsorted(cols["other"][inside])] = -cols[
            "weight"
        ][inside]

        suspect = cols["is_suspect"][first_rows]
        while True:
            covariance = np.linalg.inv(gram[suspect][:, suspect])
            projection = gram[:, suspect] @ covariance
            precision = weight - (projection * gram[:, suspect]).sum(axis=1)
            # The last non-suspect camera is the reference for the rest, so its precision is ~0.
            precision = np.where(precision > 1e-9 * weight, precision, weight)
            offset = (rhs - projection @ rhs[suspect]) / precision
            std_err = precision**-0.5
            offset[suspect], std_err[suspect] = (
                covariance @ rhs[suspect],
                np.diag(covariance) ** 0.5,
            )

            z_excess = (np.abs(offset) / std_err - certainty) * np.where(suspect, -1, 1)
            if z_excess.max() <= 1e-6:
                break
            suspect[z_excess.argmax()] ^= True

        result = {"camera_id": ids}
        for name in ("compared_cameras", "leg_count"):
            result[name] = np.bincount(camera_idx, cols[name]).astype(np.int64)
        return pa.table(
            result | {"offset": offset, "error": std_err, "is_suspect": suspect}
        )

    # Aggregate a camera's neighbours outside the stretch into one row to bound the group size.
    other_camera = F.expr("if(is_inside, neighbour, camera_id) AS other")
    aggregated = equations.groupBy(
        *_STRETCH, "camera_id", "is_suspect", other_camera
    ).agg(
        F.sum("weight").alias("weight"),
        F.expr("sum(weight * ahead) AS pull"),
        F.count("*").alias("compared_cameras"),
        F.sum("legs").alias("leg_count"),
    )
    stretches = spread(aggregated, *_STRETCH).groupBy(*_STRETCH)
    return stretches.applyInArrow(
        fit_stretch,
        "camera_id bigint, compared_cameras bigint, leg_count bigint, "
        "offset double, error double, is_suspect boolean",
    )
