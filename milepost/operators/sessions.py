"""Sessionize photos by vehicle and highway, allowing for out-of-order arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.clock import SECOND, from_micros, to_micros
from milepost.operators.joins import materialize_dimension
from milepost.operators.ordering import ChunkedWindow
from milepost.operators.sightings import VEHICLE_HIGHWAY_KEY
from milepost.schema import VEHICLE_KEY
from milepost.sources.scratch import stage

# A gap at least this long between consecutive photos starts a new session.
SESSION_GAP = 1800 * SECOND

SESSION_KEY = [*VEHICLE_KEY, "highway_num", "session_start"]


def sessions(sightings: DataFrame) -> DataFrame:
    """Group highway sightings into sessions.

    ``open_until`` is the last date on which a photo could still extend a session.
    """
    intervals = _photos_to_intervals(sightings)
    return _aggregate_sessions(
        _assign_session_ids(
            intervals,
            ChunkedWindow(intervals, VEHICLE_HIGHWAY_KEY, ["begin"]),
            covered="end",
        )
    )


def extend_sessions(
    existing_sessions: DataFrame, sightings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return new or updated sessions, and the keys of existing sessions merged into them."""
    first_day = sightings.agg(F.min("photo_timestamp").cast("date")).first()[0]
    candidate_sessions = (
        existing_sessions.filter(F.col("open_until") >= F.lit(first_day))
        .join(
            materialize_dimension(sightings.select(*VEHICLE_HIGHWAY_KEY).distinct()),
            VEHICLE_HIGHWAY_KEY,
            "left_semi",
        )
        .select(
            *VEHICLE_HIGHWAY_KEY,
            to_micros("session_start").alias("begin"),
            to_micros("session_end").alias("end"),
            "photo_count",
            F.lit(False).alias("is_new"),
        )
    )
    intervals = stage(_photos_to_intervals(sightings).unionByName(candidate_sessions))
    window = ChunkedWindow(intervals, VEHICLE_HIGHWAY_KEY, ["begin", "is_new"])
    # A new photo may fall inside an existing session, so the previous interval may not end last.
    with_latest_end = window.running(intervals, latest_end=(F.max, F.col("end")))
    sessionized = stage(
        _assign_session_ids(with_latest_end, window, covered="latest_end")
    )
    superseded = sessionized.filter("NOT is_new AND NOT starts_session").withColumn(
        "session_start", from_micros(F.col("begin"))
    )
    return _aggregate_sessions(sessionized), superseded.select(*SESSION_KEY)


def _photos_to_intervals(sightings: DataFrame) -> DataFrame:
    return sightings.withColumn("begin", to_micros("photo_timestamp")).selectExpr(
        *VEHICLE_HIGHWAY_KEY,
        "begin",
        "begin AS end",
        "1L AS photo_count",
        "true AS is_new",
    )


def _assign_session_ids(
    intervals: DataFrame, window: ChunkedWindow, covered: str
) -> DataFrame:
    flagged = window.previous(intervals, covered_before=covered).withColumn(
        "starts_session",
        F.expr(f"coalesce(begin - covered_before >= {SESSION_GAP}, true)"),
    )
    return window.running(flagged, session=(F.sum, F.col("starts_session").cast("int")))


def _aggregate_sessions(sessionized: DataFrame) -> DataFrame:
    return (
        sessionized.groupBy(*VEHICLE_HIGHWAY_KEY, "session")
        .agg(
            from_micros(F.min("begin")).alias("session_start"),
            from_micros(F.max("end")).alias("session_end"),
            F.sum("photo_count").alias("photo_count"),
            from_micros(F.max("end") + SESSION_GAP).cast("date").alias("open_until"),
            F.bool_or("is_new").alias("has_changed"),
        )
        .filter("has_changed")
        .select(*SESSION_KEY, "session_end", "photo_count", "open_until")
    )
