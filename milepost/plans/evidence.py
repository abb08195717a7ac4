"""Shared job inputs: speeding detection data and service requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from milepost.operators.requests import Requests, filter_calls_by_kind
from milepost.operators.speeding import get_speed_traps
from milepost.sources.tables import TableSource, read_table, read_tables


def read_speeding_inputs(
    spark: SparkSession, data: TableSource
) -> tuple[DataFrame, DataFrame]:
    """Return the photos and speed traps in the form that ``operators.speeding`` expects."""
    photos, cameras, highways = read_tables(
        spark, data, "photos", "cameras", "highways"
    )
    return photos, get_speed_traps(cameras, highways)


def resolve_requests(
    spark: SparkSession, data: TableSource, requests: Requests | None, kind: str
) -> Requests:
    """Return ``requests`` if provided, otherwise the ``service_calls`` rows of the given kind."""
    if requests is not None:
        return requests
    return filter_calls_by_kind(read_table(spark, data, "service_calls"), kind)
