"""Apply change records to the vehicle registry, handling late, duplicate and out-of-order changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.operators.joins import union_all
from milepost.operators.ordering import ChunkedWindow
from milepost.schema import OWNER_KEY, PLATE_FIRST_KEY, VEHICLE_KEY, VEHICLES


def change_rejection_reason() -> Column:
    """Return the reason a change is rejected, or null if it is valid."""
    return F.expr("""CASE
            WHEN change_kind IS NULL OR change_kind NOT IN ('upsert', 'delete') THEN 'unknown_kind'
            WHEN vehicle_state IS NULL OR vehicle_license_plate IS NULL THEN 'null_key'
            WHEN changed_at IS NULL THEN 'null_time'
        END""")


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    return changes.filter(change_rejection_reason().isNull())


def deciding_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change per vehicle, breaking ties by highest ``change_id``."""
    payload_cols = [
        name
        for name in changes.columns
        if name not in (*VEHICLE_KEY, "changed_at", "change_id")
    ]
    return (
        filter_valid_changes(changes)
        .groupBy(*PLATE_FIRST_KEY)
        .agg(F.max(F.struct("changed_at", "change_id", *payload_cols)).alias("latest"))
        .select(*VEHICLE_KEY, "latest.*")
        .select(*changes.columns)
    )


def apply_changes(vehicles: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply one upsert or delete per changed vehicle to the registry and record ``last_change_id``."""
    upserts = latest_changes.filter("change_kind = 'upsert'").selectExpr(
        *VEHICLES.columns, "change_id AS last_change_id"
    )
    return union_all([upserts, vehicles.join(latest_changes, VEHICLE_KEY, "left_anti")])


def build_registration_history(vehicles: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each vehicle's ``is_registered`` status and owner, effective from each ``changed_at``.

    Rows from the initial snapshot have a null ``changed_at``. Changes with the same timestamp are
    deduplicated by keeping the highest ``change_id``.
    """
    is_upsert = F.col("change_kind") == "upsert"
    status = F.struct(
        "change_id",
        is_upsert.alias("is_registered"),
        *(F.when(is_upsert, F.col(name)).alias(name) for name in OWNER_KEY),
    )
    updates = (
        filter_valid_changes(changes)
        .groupBy(*PLATE_FIRST_KEY, "changed_at")
        .agg(F.max(status).alias("standing"))
        .select(*VEHICLE_KEY, "changed_at", "standing.*")
        .drop("change_id")
    )
    initial_snapshot = vehicles.select(
        *VEHICLE_KEY, *OWNER_KEY, F.lit(True).alias("is_registered")
    )
    return union_all([updates, initial_snapshot])


def build_ownership_periods(vehicles: DataFrame, changes: DataFrame) -> DataFrame:
    """Build each vehicle's numbered periods of continuous registration to one owner (SCD Type 2)."""
    window = ChunkedWindow(changes, PLATE_FIRST_KEY, ["changed_at"])
    status = F.struct("is_registered", *OWNER_KEY)
    transitions = window.previous(
        build_registration_history(vehicles, changes), before=status
    ).filter(~status.eqNullSafe(F.col("before")))
    periods = window.following(transitions, valid_to="changed_at").filter(
        "is_registered"
    )
    return window.numbered(periods, "period_no").selectExpr(
        *VEHICLE_KEY,
        "int(period_no) AS period_no",
        *OWNER_KEY,
        "changed_at AS valid_from",
        "valid_to",
    )
