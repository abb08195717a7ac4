"""Streaming jobs that monitor camera counts, highway volume, vehicle sessions and fined vehicles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.clock import HOUR, floor_to_period, from_micros, to_micros
from milepost.functions.plates import plate_is_readable
from milepost.operators.history import filter_to_batch_dates
from milepost.operators.sessions import SESSION_KEY, extend_sessions, sessions
from milepost.operators.uploads import (
    MAX_UPLOAD_DELAY_MICROS,
    delay_micros,
    find_existing_photos,
    trim_plates,
)
from milepost.schema import OWNER_KEY, PHOTO_KEY, PLATE_FIRST_KEY, VEHICLE_KEY
from milepost.sources.scratch import OutputPath, stage
from milepost.sources.snapshots import Append, Upsert
from milepost.sources.tables import (
    TableSource,
    open_output,
    read_table,
    read_tables,
    stream_table,
)
from milepost.streaming.runner import join_static, run_stream

_WINDOW = ["highway_num", "window_start", "day"]
_WINDOW_STEP = HOUR // 4


def stream_camera_photo_counts(
    spark: SparkSession,
    data: TableSource,
    output: OutputPath = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each camera's location, photo count and latest photo timestamp."""
    data, store = open_output(spark, data, output)
    camera_locations = read_table(spark, data, "cameras").select(
        "camera_id", "highway_num", "mile_marker"
    )
    if "camera_counts" not in store:
        default_exprs = (
            "0L AS photo_count",
            "0L AS unread_count",
            "NULL::timestamp_ntz AS last_photo_at",
        )
        store.publish(
            {"camera_counts": camera_locations.selectExpr("*", *default_exprs)}
        )

    def build_changes(batch: DataFrame) -> dict:
        return {
            "camera_counts": Upsert(
                camera_locations.join(batch, "camera_id"), ["camera_id"]
            )
        }

    counts = (
        stream_table(spark, data, "photos", files_per_batch)
        .groupBy("camera_id")
        .agg(
            F.count("*").alias("photo_count"),
            F.count_if(~plate_is_readable()).alias("unread_count"),
            F.max("photo_timestamp").alias("last_photo_at"),
        )
    )
    run_stream(counts, store, build_changes, mode="update")
    return store.read("camera_counts")


def stream_highway_volume(
    spark: SparkSession,
    data: TableSource,
    output: OutputPath = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count photos per highway in one-hour windows that slide every 15 minutes.

    Late or future-dated uploads are quarantined in the ``set_aside`` table. Files may arrive in
    any order: each batch is deduplicated against the ``counted_photos`` stored for its dates,
    and increments only the affected windows.
    """
    data, store = open_output(spark, data, output)
    camera_highways = (
        read_table(spark, data, "cameras").select("camera_id", "highway_num").dropna()
    )
    is_on_time = delay_micros().between(0, MAX_UPLOAD_DELAY_MICROS)
    latest_start = floor_to_period(to_micros("photo_timestamp"), _WINDOW_STEP)
    window_starts = F.sequence(
        latest_start - HOUR + _WINDOW_STEP, latest_start, F.lit(_WINDOW_STEP)
    )

    def build_changes(batch: DataFrame) -> dict:
        new_photos = (
            batch.filter(is_on_time)
            .selectExpr(*PHOTO_KEY, "date(photo_timestamp) AS day")
            .distinct()
        )
        if "counted_photos" in store:
            existing = find_existing_photos(
                filter_to_batch_dates(store.read("counted_photos"), new_photos, "day"),
                new_photos,
            )
            new_photos = new_photos.join(existing, PHOTO_KEY, "left_anti")
        new_photos = stage(new_photos.join(camera_highways, "camera_id"))
        counts = (
            new_photos.select("highway_num", F.explode(window_starts).alias("start"))
            .groupBy("highway_num", from_micros(F.col("start")).alias("window_start"))
            .agg(F.count("*").alias("photo_count"))
            .withColumn("day", F.expr("date(window_start)"))
        )
        if "highway_volume" in store:
            stored_counts = filter_to_batch_dates(
                store.read("highway_volume"), new_photos, "day", margin=1
            )
            counts = (
                counts.join(
                    stored_counts.withColumnRenamed("photo_count", "so_far"),
                    _WINDOW,
                    "left",
                )
                .withColumn("photo_count", F.expr("photo_count + coalesce(so_far, 0)"))
                .select(*counts.columns)
            )
        rejection_reason = F.when(delay_micros() < 0, "future").otherwise("late")
        rejected_uploads = (
            batch.filter(~is_on_time).distinct().withColumn("problem", rejection_reason)
        )
        return {
            "highway_volume": Upsert(counts.sortWithinPartitions("day"), _WINDOW),
            "counted_photos": Append(
                new_photos.select(*PHOTO_KEY, "day").sortWithinPartitions("day")
            ),
            "set_aside": Upsert(rejected_uploads, ["upload_id"]),
        }

    run_stream(
        stream_table(spark, data, "photo_feed", files_per_batch), store, build_changes
    )
    window_end = from_micros(to_micros("window_start") + HOUR).alias("window_end")
    return store.read("highway_volume").select(*_WINDOW[:2], window_end, "photo_count")


def stream_vehicle_sessions(
    spark: SparkSession,
    data: TableSource,
    output: OutputPath = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize photos by vehicle and highway; a gap of 30 minutes or more starts a new session.

    An arbitrarily late photo can merge two sessions, so sessions are stored in a table rather than
    in streaming state. Each batch is merged with the stored sessions of the same vehicles.
    """
    data, store = open_output(spark, data, output)

    def build_changes(batch: DataFrame) -> dict:
        if "sessions" not in store:
            return {"sessions": sessions(batch)}
        updated_sessions, superseded_sessions = extend_sessions(
            store.read("sessions"), batch
        )
        return {
            "sessions": Upsert(
                updated_sessions, SESSION_KEY, deleted=superseded_sessions
            )
        }

    photos = stream_table(spark, data, "photos", files_per_batch)
    sightings = _join_camera_highways(
        photos.filter(plate_is_readable()), read_table(spark, data, "cameras")
    )
    run_stream(sightings.drop("camera_id"), store, build_changes)
    return store.read("sessions").drop("open_until")


def stream_fined_vehicle_watch(
    spark: SparkSession,
    data: TableSource,
    output: OutputPath = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track the last known position of every vehicle whose owner has an outstanding fine."""
    data, store = open_output(spark, data, output)
    vehicles, owners, cameras = read_tables(
        spark, data, "vehicles", "owners", "cameras"
    )
    fined_vehicles = vehicles.join(owners.filter("fine > 0"), OWNER_KEY).select(
        *VEHICLE_KEY, *OWNER_KEY, "fine"
    )
    output_columns = [
        *OWNER_KEY,
        "fine",
        "last_seen",
        "camera_id",
        "highway_num",
        "mile_marker",
    ]
    ordering_key = F.struct("last_seen", F.bitwise_not("camera_id"))
    uploads = (
        trim_plates(stream_table(spark, data, "photo_feed", files_per_batch))
        .filter("photo_timestamp <= received_at")
        .withColumnRenamed("photo_timestamp", "last_seen")
    )
    positions = (
        join_static(
            join_static(uploads, fined_vehicles, VEHICLE_KEY), cameras, ["camera_id"]
        )
        .groupBy(*PLATE_FIRST_KEY)
        .agg(F.max_by(F.struct(*output_columns), ordering_key).alias("sighting"))
        .select(*VEHICLE_KEY, "sighting.*")
    )
    run_stream(
        positions,
        store,
        lambda batch: {"positions": Upsert(batch, VEHICLE_KEY)},
        "update",
    )
    return store.read("positions")


def _join_camera_highways(stream: DataFrame, cameras: DataFrame) -> DataFrame:
    return join_static(
        stream, cameras.select("camera_id", "highway_num").dropna(), ["camera_id"]
    )
