"""Single-table lookups and counts for the service desk.

``requests`` may be a single value, a list or a DataFrame, and defaults to the ``service_calls``
rows of the matching kind. Literal values are pushed down to the scan as filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from milepost.operators import cameras as camera_ops
from milepost.operators import capping
from milepost.operators import exits as exit_ops
from milepost.operators.requests import (
    ASSESS_FINES,
    CAMERA_REPORT,
    OPEN_EXITS,
    Requests,
    get_distinct_arguments,
)
from milepost.plans.evidence import resolve_requests
from milepost.sources.tables import TableSource, read_table


def photos_by_camera(
    spark: SparkSession, data: TableSource, requests: Requests | None = None
) -> DataFrame:
    """Return the full photo records for every requested camera."""
    requests = resolve_requests(spark, data, requests, CAMERA_REPORT)
    return camera_ops.photos_by_camera(read_table(spark, data, "photos"), requests)


def camera_by_id(
    spark: SparkSession, data: TableSource, requests: Requests | None = None
) -> DataFrame:
    """Look up every requested camera."""
    requests = resolve_requests(spark, data, requests, CAMERA_REPORT)
    return camera_ops.camera_by_id(read_table(spark, data, "cameras"), requests)


def photo_counts(spark: SparkSession, data: TableSource) -> DataFrame:
    """Count photos per camera id, including ids missing from ``cameras``."""
    return camera_ops.photo_counts(read_table(spark, data, "photos"))


def highway_by_number(
    spark: SparkSession, data: TableSource, requests: Requests | None = None
) -> DataFrame:
    """Look up every requested highway."""
    requests = resolve_requests(spark, data, requests, OPEN_EXITS)
    return exit_ops.highway_by_number(read_table(spark, data, "highways"), requests)


def closed_exits(
    spark: SparkSession, data: TableSource, requests: Requests | None = None
) -> DataFrame:
    """List the closed exits for every requested highway number."""
    requests = resolve_requests(spark, data, requests, OPEN_EXITS)
    return exit_ops.closed_exits(read_table(spark, data, "exits"), requests)


def closed_exit_counts(spark: SparkSession, data: TableSource) -> DataFrame:
    """Count closed exits per highway number, omitting highways with none."""
    return exit_ops.closed_exit_counts(read_table(spark, data, "exits"))


def capped_fine_total(
    spark: SparkSession, data: TableSource, requests: Requests | None = None
) -> DataFrame:
    """Sum the stored fines subject to each distinct requested cap, without reassessing them."""
    requests = resolve_requests(spark, data, requests, ASSESS_FINES)
    caps = get_distinct_arguments(spark, requests, ASSESS_FINES)
    return capping.capped_fine_total(read_table(spark, data, "owners"), caps)
