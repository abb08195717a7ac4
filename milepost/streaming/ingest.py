"""Streaming jobs that maintain the base tables: photos from uploads and exits from requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.operators.exits import closed_exits
from milepost.operators.history import filter_to_batch_dates
from milepost.operators.requests import OPEN_EXITS, filter_calls_by_kind
from milepost.operators.uploads import (
    deduplicate_uploads,
    find_existing_photos,
    trim_plates,
    upload_rejection_reason,
)
from milepost.schema import EXIT_KEY, PHOTO_KEY, PHOTO_FEED, VEHICLE_KEY
from milepost.sources.scratch import OutputPath
from milepost.sources.snapshots import Upsert
from milepost.sources.tables import TableSource, open_output, read_table, stream_table
from milepost.streaming.runner import join_static, run_stream


def stream_photo_ingest(
    spark: SparkSession,
    data: TableSource,
    output: OutputPath = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Validate and deduplicate raw uploads, then upsert them into ``photos``.

    For each camera and timestamp, the valid upload with the lowest ID is kept regardless of arrival
    order. Invalid uploads are written to ``rejected_uploads`` with a rejection reason.
    """
    data, store = open_output(spark, data, output)
    cameras = read_table(spark, data, "cameras").selectExpr(
        "camera_id", "true AS has_camera"
    )

    def build_changes(batch: DataFrame) -> dict:
        valid_uploads = batch.filter("problem IS NULL").selectExpr(
            *PHOTO_FEED.columns, "date(photo_timestamp) AS photo_date"
        )
        upserts = deduplicate_uploads(valid_uploads)
        if "photos" in store:
            existing = find_existing_photos(
                filter_to_batch_dates(
                    store.read("photos"), valid_uploads, "photo_date"
                ),
                valid_uploads,
            )
            upserts = (
                upserts.join(
                    existing.selectExpr(*PHOTO_KEY, "upload_id AS stored_id"),
                    PHOTO_KEY,
                    "left",
                )
                .filter("stored_id IS NULL OR upload_id < stored_id")
                .select(*valid_uploads.columns)
            )
        rejected_uploads = batch.filter("problem IS NOT NULL").distinct()
        return {
            "photos": Upsert(
                upserts.sortWithinPartitions("photo_date"), [*PHOTO_KEY, "photo_date"]
            ),
            "rejected_uploads": Upsert(rejected_uploads, ["upload_id"]),
        }

    feed = trim_plates(stream_table(spark, data, "photo_feed", files_per_batch))
    validated_feed = join_static(feed, cameras, ["camera_id"], "left").select(
        *feed.columns, upload_rejection_reason().alias("problem")
    )
    run_stream(validated_feed, store, build_changes)
    return store.read("photos").select(
        *PHOTO_KEY, *VEHICLE_KEY, "upload_id", "received_at"
    )


def stream_exit_reopenings(
    spark: SparkSession,
    data: TableSource,
    output: OutputPath = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Reopen ``exits`` as requests arrive, and return a log of the call that reopened each exit.

    Streaming state tracks the lowest call ID per highway, so a late-arriving call corrects the log.
    """
    data, store = open_output(spark, data, output)
    highways = read_table(spark, data, "highways")
    if "exits" not in store:
        store.publish({"exits": read_table(spark, data, "exits")})

    def build_changes(batch: DataFrame) -> dict:
        exits = read_table(spark, data, "exits")
        eligible_exits = closed_exits(exits)
        if "reopenings" in store:
            already_reopened = exits.filter("is_exit_open").join(
                store.read("reopenings"), EXIT_KEY, "left_semi"
            )
            eligible_exits = eligible_exits.unionByName(already_reopened)
        reopenings = eligible_exits.join(
            batch.join(highways, "highway_num"), "highway_num"
        )
        updated_exits = reopenings.withColumn("is_exit_open", F.lit(True)).select(
            *exits.columns
        )
        return {
            "exits": Upsert(updated_exits, EXIT_KEY),
            "reopenings": Upsert(
                reopenings.select(*EXIT_KEY, "opened_by_call_id", "opened_at"), EXIT_KEY
            ),
        }

    first_calls = (
        filter_calls_by_kind(
            stream_table(spark, data, "service_calls", files_per_batch), OPEN_EXITS
        )
        .groupBy("highway_num")
        .agg(
            F.min("call_id").alias("opened_by_call_id"),
            F.min_by("called_at", "call_id").alias("opened_at"),
        )
    )
    run_stream(first_calls, store, build_changes, mode="update")
    return store.read("reopenings")
