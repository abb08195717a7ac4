"""Streaming jobs that detect speeding violations as photos arrive.

Photos can arrive arbitrarily late and still form a violation with an earlier one. A stream-stream
join would need unbounded state, so past photos are persisted in the ``evidence`` table instead,
and each micro-batch reads only the dates within the maximum violation gap of its own dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.fines import tiered_fine
from milepost.operators.fines import violations_per_owner
from milepost.operators.history import filter_to_batch_dates
from milepost.operators.increments import (
    count_new_violations,
    max_violation_gap_days,
    new_violations,
)
from milepost.operators.speeding import get_speed_traps
from milepost.operators.uploads import find_existing_photos, trim_plates
from milepost.schema import OWNER_KEY, PHOTOS, VEHICLE_KEY
from milepost.sources.scratch import OutputPath, stage
from milepost.sources.snapshots import Append, SnapshotStore, Upsert
from milepost.sources.tables import TableSource, open_output, read_tables, stream_table
from milepost.streaming.runner import join_static, run_stream


class _CandidatePhotos:
    """Selects and tracks the streamed photos that could be part of a violation."""

    def __init__(self, store: SnapshotStore, speed_traps: DataFrame):
        self._store, self._traps = store, speed_traps
        self._days_of_reach = max_violation_gap_days(speed_traps)

    def among(self, stream: DataFrame) -> DataFrame:
        """Filter to candidate photos and add ``day``, null if the violation gap is unbounded."""
        photos = join_static(
            stream.dropna(subset=PHOTOS.columns), self._traps, ["camera_id"]
        )
        day_expr = "if(reach IS NULL, NULL, date(photo_timestamp)) AS day"
        return photos.selectExpr(*PHOTOS.columns, day_expr)

    def before(self, batch: DataFrame) -> DataFrame | None:
        """Return the stored photos that the batch could pair with, or None for the first batch."""
        if "evidence" not in self._store:
            return None
        stored_photos = self._store.read("evidence")
        return filter_to_batch_dates(
            stored_photos, batch, "day", self._days_of_reach
        ).drop("day")

    def addition(self, new_photos: DataFrame) -> dict:
        return {"evidence": Append(new_photos.sortWithinPartitions("day"))}


def stream_speeding_alerts(
    spark: SparkSession,
    data: TableSource,
    output: OutputPath = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append one alert for each speeding pair as soon as both of its photos have been uploaded."""
    data, store = open_output(spark, data, output)
    speed_traps = get_speed_traps(*read_tables(spark, data, "cameras", "highways"))
    candidates = _CandidatePhotos(store, speed_traps)

    def build_changes(batch: DataFrame) -> dict:
        new_photos = batch.distinct()
        history = candidates.before(batch)
        if history is not None:
            new_photos = new_photos.join(
                find_existing_photos(history, batch), PHOTOS.columns, "left_anti"
            )
        new_photos = stage(new_photos)
        alerts = new_violations(new_photos.drop("day"), history, speed_traps).select(
            *VEHICLE_KEY,
            "first_camera_id",
            "first_timestamp",
            "second_camera_id",
            "second_timestamp",
            "highway_num",
            "average_mph",
        )
        return {"alerts": Append(alerts)} | candidates.addition(new_photos)

    feed = stream_table(spark, data, "photo_feed", files_per_batch)
    run_stream(candidates.among(trim_plates(feed)), store, build_changes)
    return store.read("alerts")


def stream_owner_fines(
    spark: SparkSession,
    data: TableSource,
    output: OutputPath = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each owner's violation count and fine as photos arrive.

    An owner's first violation in the stream overwrites the stored values; later ones accumulate.
    """
    data, store = open_output(spark, data, output)
    vehicles, owners = read_tables(spark, data, "vehicles", "owners")
    speed_traps = get_speed_traps(*read_tables(spark, data, "cameras", "highways"))
    candidates = _CandidatePhotos(store, speed_traps)
    if "owner_fines" not in store:
        metric_columns = [
            F.col(name).cast("bigint") for name in ("speeding_violations", "fine")
        ]
        initial_fines = owners.select(
            *OWNER_KEY, *metric_columns, F.lit(False).alias("is_assessed")
        )
        store.publish({"owner_fines": initial_fines})

    def build_changes(batch: DataFrame) -> dict:
        new_counts = count_new_violations(
            batch.drop("day"), candidates.before(batch), speed_traps
        )
        assessed_owners = store.read("owner_fines").filter("is_assessed")
        total_violations = F.expr("speeding_violations + coalesce(so_far, 0)")
        updated_fines = (
            violations_per_owner(new_counts, vehicles, owners)
            .join(
                assessed_owners.selectExpr(*OWNER_KEY, "speeding_violations AS so_far"),
                OWNER_KEY,
                "left",
            )
            .select(
                *OWNER_KEY,
                total_violations.alias("speeding_violations"),
                tiered_fine(total_violations).alias("fine"),
                F.lit(True).alias("is_assessed"),
            )
        )
        return {"owner_fines": Upsert(updated_fines, OWNER_KEY)} | candidates.addition(
            batch
        )

    photos = stream_table(spark, data, "photos", files_per_batch)
    run_stream(candidates.among(photos), store, build_changes)
    return store.read("owner_fines").drop("is_assessed")
