"""Maintenance jobs that keep the stored database up to date and enforce data retention."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.clock import datetime_to_micros, to_micros
from milepost.operators.fines import ASSESSMENT_COLUMNS
from milepost.operators.history import sort_by_photo_date
from milepost.operators.speeding import get_evidence_photos
from milepost.plans.enforcement import apply_fines_snapshot
from milepost.plans.evidence import read_speeding_inputs
from milepost.plans.feeds import merge_photo_feed, merge_vehicle_changes
from milepost.schema import OWNER_KEY, VEHICLE_KEY
from milepost.sources.scratch import OutputPath, resolve_output_folder
from milepost.sources.tables import TableSource, open_output, read_table, read_tables

DEFAULT_RETENTION_CUTOFF = datetime(2024, 3, 11)


def run_enforcement_cycle(
    spark: SparkSession, data: TableSource, output: OutputPath = None
) -> DataFrame:
    """Merge vehicle changes and uploads, assess fines, and return a summary of each stored owner.

    Each step is atomic and idempotent, so an interrupted run can safely be restarted.
    """
    folder = resolve_output_folder(spark, output)
    for step in (merge_vehicle_changes, merge_photo_feed, apply_fines_snapshot):
        step(spark, data, folder)
    owners, vehicles, photos = read_tables(
        spark, folder, "owners", "vehicles", "photos"
    )
    photo_counts = (
        photos.groupBy(*VEHICLE_KEY)
        .count()
        .join(vehicles, VEHICLE_KEY)
        .groupBy(*OWNER_KEY)
        .agg(F.sum("count").alias("photos"))
    )
    return owners.join(photo_counts, OWNER_KEY, "left").selectExpr(
        *OWNER_KEY, *ASSESSMENT_COLUMNS, "coalesce(photos, 0) AS photo_count"
    )


def purge_expired_photos(
    spark: SparkSession,
    data: TableSource,
    cutoff: datetime = DEFAULT_RETENTION_CUTOFF,
    output: OutputPath = None,
) -> DataFrame:
    """Publish a snapshot that drops photos taken before ``cutoff``, except speeding evidence.

    Both photos of every violation are retained, so assessments are unaffected. Downstream jobs read
    this version. Deleting the input files and earlier versions is left to the data owner.
    """
    data, store = open_output(spark, data, output)
    photos, traps = read_speeding_inputs(spark, data)
    is_recent = to_micros("photo_timestamp") >= datetime_to_micros(cutoff)
    retained = photos.filter(is_recent).unionByName(
        get_evidence_photos(photos, traps).filter(~is_recent)
    )
    store.publish({"photos": sort_by_photo_date(retained)})
    retention_reason = F.when(is_recent, "recent").otherwise("evidence")
    return read_table(spark, data, "photos").withColumn("kept_as", retention_reason)
