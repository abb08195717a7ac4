"""Incremental ingestion of camera uploads and vehicle registry changes.

Jobs that share an ``output`` folder resume from its latest snapshot, so applying a batch is
idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.clock import SECOND
from milepost.functions.fines import tiered_fine
from milepost.operators import registry, uploads
from milepost.operators.fines import violations_per_owner
from milepost.operators.history import (
    DATED_PHOTO_COLUMNS,
    sort_by_photo_date,
    build_date_filter,
    with_photo_date,
)
from milepost.operators.increments import count_new_violations, prune_photo_history
from milepost.operators.ordering import ChunkedWindow
from milepost.operators.speeding import get_speed_traps, violation_counts
from milepost.schema import OWNER_KEY
from milepost.sources.scratch import OutputPath, stage
from milepost.sources.snapshots import Append, Upsert
from milepost.sources.tables import (
    TableSource,
    open_output,
    read_dated_photos,
    read_table,
    read_tables,
)

_VALID_VERDICTS = ["already_stored", "duplicate", "inserted"]


def merge_photo_feed(
    spark: SparkSession, data: TableSource, output: OutputPath = None
) -> DataFrame:
    """Merge raw uploads into ``photos``, enforcing its constraints, and return a verdict per upload.

    The merged ``photos`` and the invalid ``rejected_uploads`` are published as one version. The
    first run writes the photos sorted by date, and later runs read only the dates in their feed.
    """
    data, store = open_output(spark, data, output)
    feed, cameras, vehicles = read_tables(
        spark, data, "photo_feed", "cameras", "vehicles"
    )
    photos = read_dated_photos(spark, data)
    classified = stage(
        uploads.classify_uploads(
            feed, _filter_to_feed_dates(photos, feed), cameras, vehicles
        )
    )
    inserted = sort_by_photo_date(classified.filter("verdict = 'inserted'"))
    rejected = classified.filter(~F.col("verdict").isin(_VALID_VERDICTS))
    can_append = (
        "photos" in store and store.read("photos").columns == DATED_PHOTO_COLUMNS
    )
    store.publish(
        {
            "photos": (
                Append(inserted)
                if can_append
                else sort_by_photo_date(photos).union(inserted)
            ),
            "rejected_uploads": Upsert(rejected, ["upload_id"]),
        }
    )
    return classified.select("upload_id", "verdict")


def reassess_fines_after_feed(
    spark: SparkSession, data: TableSource, output: OutputPath = None
) -> DataFrame:
    """Incrementally update the stored ``assessment`` with new photos and return the changed owners.

    The first run assesses all stored photos. Later runs reprocess only vehicles with a new photo,
    on the dates it can affect. Processed photos are tracked by date in ``assessed_photos``, so
    each is counted exactly once even if ``photos`` is merged or purged later.
    """
    data, store = open_output(spark, data, output)
    feed, vehicles, owners = read_tables(
        spark, data, "photo_feed", "vehicles", "owners"
    )
    traps = get_speed_traps(*read_tables(spark, data, "cameras", "highways"))
    if "assessment" not in store:
        photos = read_table(spark, data, "photos")
        assessment = violations_per_owner(
            violation_counts(photos, traps), vehicles, owners
        )
        store.publish(
            {"assessment": assessment, "assessed_photos": sort_by_photo_date(photos)}
        )

    assessed = store.read("assessed_photos")
    new_photos = stage(
        uploads.find_new_photos(feed, _filter_to_feed_dates(assessed, feed))
    )
    violation_deltas = count_new_violations(
        new_photos, prune_photo_history(new_photos, assessed, traps), traps
    )
    old_counts = store.read("assessment").selectExpr(
        *OWNER_KEY, "speeding_violations AS old_violations"
    )
    changed_owners = stage(
        violations_per_owner(violation_deltas, vehicles, owners)
        .join(old_counts, OWNER_KEY, "left")
        .fillna(0, ["old_violations"])
        .withColumn("new_violations", F.expr("old_violations + speeding_violations"))
        .select(
            *OWNER_KEY,
            "old_violations",
            "new_violations",
            tiered_fine(F.col("old_violations")).alias("old_fine"),
            tiered_fine(F.col("new_violations")).alias("new_fine"),
        )
    )
    updates = changed_owners.selectExpr(
        *OWNER_KEY, "new_violations AS speeding_violations", "new_fine AS fine"
    )
    store.publish(
        {
            "assessment": Upsert(updates, OWNER_KEY),
            "assessed_photos": Append(sort_by_photo_date(new_photos)),
        }
    )
    return changed_owners


def feed_delay_report(spark: SparkSession, data: TableSource) -> DataFrame:
    """Report late, redelivered and out-of-order uploads per camera.

    Use it to decide how long to wait for late-arriving data before assessing fines.
    """
    feed = read_table(spark, data, "photo_feed")
    distinct_uploads = (
        feed.filter("camera_id IS NOT NULL AND photo_timestamp IS NOT NULL")
        .groupBy("upload_id", "camera_id", "photo_timestamp", "received_at")
        .agg(F.count("*").alias("deliveries"))
        .withColumn("delay", uploads.delay_micros())
    )
    return (
        ChunkedWindow(feed, ["camera_id"], ["upload_id"])
        .running(distinct_uploads, newest_so_far=(F.max, F.col("photo_timestamp")))
        .groupBy("camera_id")
        .agg(
            F.count("*").alias("uploads"),
            F.expr("sum(deliveries - 1) AS redeliveries"),
            F.count_if(F.col("delay") > uploads.MAX_UPLOAD_DELAY_MICROS).alias(
                "late_uploads"
            ),
            F.count_if(F.col("delay") < 0).alias("future_uploads"),
            F.expr("count_if(photo_timestamp < newest_so_far) AS out_of_order"),
            (F.max("delay") / SECOND).alias("max_delay_seconds"),
        )
    )


def merge_vehicle_changes(
    spark: SparkSession, data: TableSource, output: OutputPath = None
) -> DataFrame:
    """Apply sales, registrations and deletions to the registry and return the published table.

    The latest change per vehicle is also stored, including deletions, so that a late-arriving older
    change cannot overwrite it. Invalid changes are written to ``rejected_changes``.
    """
    data, store = open_output(spark, data, output)
    vehicles, changes = read_tables(spark, data, "vehicles", "vehicle_changes")
    previous_changes = store.read_or("deciding_changes", changes.limit(0))
    latest_changes = registry.deciding_changes(changes.union(previous_changes))
    rejected = changes.withColumn("problem", registry.change_rejection_reason()).dropna(
        subset="problem"
    )
    store.publish(
        {
            "vehicles": registry.apply_changes(vehicles, latest_changes),
            "deciding_changes": latest_changes,
            "rejected_changes": Upsert(rejected.distinct(), ["change_id"]),
        }
    )
    return store.read("vehicles")


def vehicle_ownership_history(spark: SparkSession, data: TableSource) -> DataFrame:
    """Build each vehicle's ownership history as validity periods (SCD Type 2)."""
    return registry.build_ownership_periods(
        *read_tables(spark, data, "vehicles", "vehicle_changes")
    )


def _filter_to_feed_dates(dated_photos: DataFrame, feed: DataFrame) -> DataFrame:
    return dated_photos.filter(build_date_filter(with_photo_date(feed), "photo_date"))
