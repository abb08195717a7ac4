"""Count the legs that pass given locations, using a sweep line instead of a range join.

Each leg emits +1 just after its lower mile marker and -1 at its higher one. A running sum of these
deltas along the highway gives the traffic at every position. Markers have four digits with one
decimal place, so each window partition has at most 20,000 rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.operators.joins import lookup, union_all
from milepost.operators.roads import PLACE
from milepost.operators.sightings import VEHICLE_HIGHWAY_KEY


def with_passing_legs(locations: DataFrame, legs: DataFrame) -> DataFrame:
    """Add ``passing_legs``, the number of legs with ``position`` strictly between their endpoints."""
    return _join_running_totals(
        locations, _leg_count_deltas(legs, ["highway_num"]), ["passing_legs"]
    )


def with_passing_vehicles(locations: DataFrame, legs: DataFrame) -> DataFrame:
    """Add ``passing_legs`` and ``vehicle_count``, the number of distinct vehicles on those legs.

    A vehicle's overlapping legs are merged, so it counts once from the start of the first to the
    end of the last.
    """
    vehicle_window = Window.partitionBy(*VEHICLE_HIGHWAY_KEY).orderBy("position")
    deltas = (
        _leg_count_deltas(legs, VEHICLE_HIGHWAY_KEY)
        .withColumn("depth", F.sum("passing_legs").over(vehicle_window))
        .withColumn(
            "vehicle_count", F.expr("int(depth > 0) - int(depth - passing_legs > 0)")
        )
    )
    return _join_running_totals(locations, deltas, ["passing_legs", "vehicle_count"])


def _leg_count_deltas(legs: DataFrame, keys: Sequence[str]) -> DataFrame:
    endpoints = """inline(array(
        named_struct('position', least(from_position, position) + 1, 'change', 1),
        named_struct('position', greatest(from_position, position), 'change', -1)))"""
    return (
        legs.selectExpr(*keys, endpoints)
        .groupBy(*keys, "position")
        .agg(F.sum("change").alias("passing_legs"))
    )


def _join_running_totals(
    locations: DataFrame, deltas: DataFrame, measures: Sequence[str]
) -> DataFrame:
    highway_window = Window.partitionBy("highway_num").orderBy("position")
    totals = (
        union_all([deltas.select(*PLACE, *measures), locations.select(*PLACE)])
        .groupBy(*PLACE)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .withColumns({name: F.sum(name).over(highway_window) for name in measures})
    )
    return lookup(locations, totals, PLACE).fillna(0, list(measures))
