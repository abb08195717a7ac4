"""The highway authority's service operations: camera reports, reopening exits and assessing fines.

Each processes a batch of requests in one pass. ``requests`` may be a single argument, a list or a
DataFrame of arguments; it defaults to the calls of that kind in ``service_calls``. Jobs that share
an ``output`` directory resume from the latest tables saved there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.messages import format_message
from milepost.operators.cameras import UNKNOWN_CAMERA, camera_photo_count
from milepost.operators.capping import capped_fine_total, register_fines_function
from milepost.operators.exits import open_exits, reopening_report
from milepost.operators.fines import assess_owners, cast_fines_to_long
from milepost.operators.joins import lookup, spread, union_all
from milepost.operators.requests import (
    ARGUMENT_COLUMNS,
    ASSESS_FINES,
    CAMERA_REPORT,
    OPEN_EXITS,
    Requests,
    filter_calls_by_kind,
    get_distinct_arguments,
)
from milepost.plans.evidence import resolve_requests, read_speeding_inputs
from milepost.sources.scratch import OutputPath, measured, stage
from milepost.sources.snapshots import Append
from milepost.sources.tables import TableSource, open_output, read_table, read_tables

# Only caps of 0 or less are rejected before assessment; a null cap still triggers it.
_CAP_STARTS_ASSESSMENT = "coalesce(max_fine_total > 0, true)"


def camera_photo_report(
    spark: SparkSession, data: TableSource, requests: Requests | None = None
) -> DataFrame:
    """Report each requested camera's location and photo count, distinguishing unknown from idle."""
    cameras, photos = read_tables(spark, data, "cameras", "photos")
    requests = resolve_requests(spark, data, requests, CAMERA_REPORT)
    return camera_photo_count(cameras, photos, requests)


def open_all_exits(
    spark: SparkSession,
    data: TableSource,
    requests: Requests | None = None,
    output: OutputPath = None,
) -> DataFrame:
    """Reopen closed exits on the requested highways, save them and report the number opened.

    The report is saved in the same version as the exits, since a rerun could not reproduce it.
    """
    requests = resolve_requests(spark, data, requests, OPEN_EXITS)
    data, store = open_output(spark, data, output)
    exits = read_table(spark, data, "exits")
    highways = read_table(spark, data, "highways")
    changes = {
        "exits": open_exits(exits, highways, requests),
        "reopening_report": reopening_report(exits, highways, requests),
    }
    return store.publish(changes).read("reopening_report")


def open_exits_snapshot(
    spark: SparkSession,
    data: TableSource,
    requests: Requests | None = None,
    output: OutputPath = None,
    version: int | None = None,
) -> DataFrame:
    """Apply reopening requests and return the saved exits. A version is never overwritten."""
    requests = resolve_requests(spark, data, requests, OPEN_EXITS)
    data, store = open_output(spark, data, output)
    exits = read_table(spark, data, "exits")
    updated_exits = open_exits(exits, read_table(spark, data, "highways"), requests)
    return store.publish({"exits": updated_exits}, version).read("exits")


def assess_speeding_fines(
    spark: SparkSession,
    data: TableSource,
    requests: Requests | None = None,
    output: OutputPath = None,
) -> DataFrame:
    """Fine every speeding owner, save the owners and total the fines under each requested cap.

    A cap limits only the reported total, never the stored fines. If every cap is 0 or less,
    nothing is assessed or saved.
    """
    requests = resolve_requests(spark, data, requests, ASSESS_FINES)
    caps = get_distinct_arguments(spark, requests, ASSESS_FINES)
    data, store = open_output(spark, data, output)
    owners = read_table(spark, data, "owners")
    if not caps.filter(_CAP_STARTS_ASSESSMENT).isEmpty():
        vehicles = read_table(spark, data, "vehicles")
        assessed_owners = assess_owners(
            owners, vehicles, *read_speeding_inputs(spark, data)
        )
        owners = store.publish({"owners": assessed_owners}).read("owners")
    message = (
        F.when(F.col("max_fine_total").isNull(), None)
        .when(F.col("total_fines") < 0, format_message("fines_error", "max_fine_total"))
        .otherwise(format_message("fines_total", "max_fine_total", "total_fines"))
    )
    return capped_fine_total(owners, caps).withColumn("message", message)


def capped_fine_total_sql(spark: SparkSession, data: TableSource) -> DataFrame:
    """Register the SQL function ``capped_fine_total(cap)`` and evaluate it for every fines call.

    The function sums the stored fines without reassessing them.
    """
    calls, owners = read_tables(spark, data, "service_calls", "owners")
    register_fines_function(owners)
    return spark.sql(
        """
        SELECT call_id, max_fine_total, capped_fine_total(max_fine_total) AS total_fines
        FROM {calls}
        """,
        calls=spread(
            filter_calls_by_kind(calls, ASSESS_FINES)
            .select("call_id", "max_fine_total")
            .distinct()
        ),
    )


def run_service_calls(
    spark: SparkSession, data: TableSource, output: OutputPath = None
) -> DataFrame:
    """Process a mixed call log with sequential semantics, and save exits, owners and results.

    Order matters only for reopenings: after a highway's first one, later ones are no-ops.
    Assessment is idempotent and camera reports are read-only, so all calls are processed in one
    batch. The three tables are saved as one version, and later runs process only the calls that
    have no result yet.
    """
    data, store = open_output(spark, data, output)
    calls = read_table(spark, data, "service_calls").drop("called_at").distinct()
    if "call_results" in store:
        calls = calls.join(store.read("call_results"), "call_id", "left_anti")
    calls, pending_count, assessment_count = measured(
        calls,
        F.count("*"),
        F.expr(f"count_if(call_kind = '{ASSESS_FINES}' AND {_CAP_STARTS_ASSESSMENT})"),
        keep=stage,
    )
    if not pending_count and "call_results" in store:
        return store.read("call_results")

    highways, cameras, photos = read_tables(
        spark, data, "highways", "cameras", "photos"
    )
    exits = read_table(spark, data, "exits")
    owners = read_table(spark, data, "owners")
    if assessment_count:
        vehicles = read_table(spark, data, "vehicles")
        owners = assess_owners(owners, vehicles, *read_speeding_inputs(spark, data))

    is_supported_kind = F.coalesce(
        F.col("call_kind").isin(*ARGUMENT_COLUMNS), F.lit(False)
    )
    results = union_all(
        [
            _camera_results(
                filter_calls_by_kind(calls, CAMERA_REPORT), cameras, photos
            ),
            _reopening_results(
                filter_calls_by_kind(calls, OPEN_EXITS), exits, highways
            ),
            _fines_results(filter_calls_by_kind(calls, ASSESS_FINES), owners),
            calls.filter(~is_supported_kind),
        ]
    )
    changes = {
        "exits": open_exits(exits, highways, filter_calls_by_kind(calls, OPEN_EXITS)),
        "call_results": Append(results.select("call_id", "call_kind", "result")),
    }
    if assessment_count or "owners" not in store:
        changes["owners"] = cast_fines_to_long(owners)
    return store.publish(changes).read("call_results")


def _camera_results(
    calls: DataFrame, cameras: DataFrame, photos: DataFrame
) -> DataFrame:
    photo_counts = camera_photo_count(cameras, photos, calls).select(
        "camera_id", F.coalesce("photo_count", F.lit(UNKNOWN_CAMERA)).alias("result")
    )
    return lookup(calls, photo_counts, ["camera_id"])


def _reopening_results(
    calls: DataFrame, exits: DataFrame, highways: DataFrame
) -> DataFrame:
    first_calls = calls.groupBy("highway_num").agg(
        F.min("call_id").alias("first_call_id")
    )
    report = reopening_report(exits, highways, calls).join(first_calls, "highway_num")
    result = F.expr("if(exits_opened > 0 AND call_id > first_call_id, 0, exits_opened)")
    return lookup(calls, report, ["highway_num"]).withColumn("result", result)


def _fines_results(calls: DataFrame, owners: DataFrame) -> DataFrame:
    # Wrap the cap in a struct to make the join null-safe.
    join_key = F.struct("max_fine_total").alias("cap")
    totals = capped_fine_total(owners, calls).select(
        join_key, F.col("total_fines").alias("result")
    )
    return lookup(calls.select("*", join_key), totals, ["cap"])
