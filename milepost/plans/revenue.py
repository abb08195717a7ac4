"""Fine revenue totals, offender reports and what-if analyses of alternative rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.fines import fine_tier, tiered_fine
from milepost.operators import capping, fines
from milepost.operators.fines import compare_assessments, violations_per_owner
from milepost.operators.joins import (
    broadcast_if_small,
    salted_cross_join,
    sum_with_zero_fill,
)
from milepost.operators.requests import (
    ASSESS_FINES,
    filter_calls_by_kind,
    get_distinct_arguments,
)
from milepost.operators.speeding import violation_counts
from milepost.plans.enforcement import owner_violation_fines
from milepost.plans.evidence import read_speeding_inputs
from milepost.schema import OWNER_KEY, VEHICLE_KEY
from milepost.sources.exports import export
from milepost.sources.scratch import OutputPath, counted, pin
from milepost.sources.tables import TableSource, open_output, read_table, read_tables


def fines_descending(spark: SparkSession, data: TableSource) -> DataFrame:
    """Sort all stored fines globally in descending order, the order used for the capped total."""
    return fines.fines_descending(read_table(spark, data, "owners"))


def fines_within_cap(
    spark: SparkSession, data: TableSource, cap: int | None = None
) -> DataFrame:
    """Flag the fines included in the capped total. The default cap is half the positive fine sum."""
    return capping.fines_within_cap(read_table(spark, data, "owners"), cap)


def capped_fines_by_state(spark: SparkSession, data: TableSource) -> DataFrame:
    """Apply every requested positive cap to each state's stored fines separately."""
    calls, owners = read_tables(spark, data, "service_calls", "owners")
    caps = get_distinct_arguments(
        spark, filter_calls_by_kind(calls, ASSESS_FINES), ASSESS_FINES
    )
    sorted_fines = capping.SortedFines(owners, by=["owner_state"])
    state_counts = sorted_fines.rungs.groupBy("owner_state").agg(
        F.expr("sum(if(rung > 0, owners, 0)) AS positive_fines")
    )
    return sorted_fines.walk(
        salted_cross_join(state_counts, caps.filter("max_fine_total > 0"))
    ).selectExpr(
        "owner_state",
        "max_fine_total",
        "total_fines",
        "fines_counted",
        "positive_fines - fines_counted AS fines_passed_over",
    )


def stale_fines_audit(spark: SparkSession, data: TableSource) -> DataFrame:
    """Compare stored violation counts and fines with values recomputed from the photos.

    An assessment never resets an owner with no violations, so a ``stale`` fine would persist
    indefinitely. A ``new`` or ``changed`` fine is corrected by the next assessment.
    """
    expected_fines = owner_violation_fines(spark, data).toDF(
        *OWNER_KEY, "due_violations", "due_fine"
    )
    stored_sql = "array(coalesce(stored_violations, 0L), coalesce(stored_fine, 0L))"
    finding_sql = f"""CASE
        WHEN due_violations = 0 THEN 'stale' WHEN {stored_sql} = array(0L, 0L) THEN 'new' ELSE 'changed'
    END"""
    return (
        read_table(spark, data, "owners")
        .selectExpr(
            *OWNER_KEY,
            "speeding_violations AS stored_violations",
            "fine AS stored_fine",
        )
        .join(expected_fines, OWNER_KEY, "left")
        .fillna(0, ["due_violations", "due_fine"])
        .filter(f"{stored_sql} != array(due_violations, due_fine)")
        .withColumn("finding", F.expr(finding_sql))
    )


def fine_revenue_cube(spark: SparkSession, data: TableSource) -> DataFrame:
    """Aggregate recomputed fines by owner state and fine tier, with all subtotals."""
    grain = F.get(
        F.lit(["state_tier", "state", "tier", "all"]), F.grouping_id().cast("int")
    )
    cube = (
        owner_violation_fines(spark, data)
        .withColumn("tier", fine_tier(F.col("speeding_violations")))
        .cube("owner_state", "tier")
        .agg(
            grain.alias("grain"),
            F.count("*").alias("offenders"),
            F.sum("speeding_violations").alias("violations"),
            F.sum("fine").alias("total_fines"),
        )
    )
    required_keys = spark.sql("SELECT 'all' AS grain")
    return sum_with_zero_fill(cube, required_keys, ["grain", "owner_state", "tier"])


def speed_margin_what_if(
    spark: SparkSession, data: TableSource, margins: Sequence[int] = (0, 5, 10, 15, 20)
) -> DataFrame:
    """Compute violation, offender and fine totals for each margin above the speed limit."""
    margins = sorted(set(margins))
    vehicles, owners = read_tables(spark, data, "vehicles", "owners")
    counts = violation_counts(*read_speeding_inputs(spark, data), margins)
    totals = violations_per_owner(
        counts, vehicles, owners, by=["margin_mph"]
    ).selectExpr(
        "margin_mph",
        "speeding_violations AS violations",
        "1 AS offenders",
        "fine AS total_fines",
    )
    required_keys = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(margins)).alias("margin_mph")
    )
    return sum_with_zero_fill(totals, required_keys, ["margin_mph"])


def fines_without_broken_cameras(spark: SparkSession, data: TableSource) -> DataFrame:
    """Recompute fines that depend on broken or unknown-status cameras, excluding those cameras.

    Only the offending vehicles are reassessed, using photos from working cameras.
    """
    cameras, vehicles, owners = read_tables(
        spark, data, "cameras", "vehicles", "owners"
    )
    photos, speed_traps = read_speeding_inputs(spark, data)
    offending_vehicles, vehicle_count = counted(
        violation_counts(photos, speed_traps)
        .groupBy(*VEHICLE_KEY)
        .agg(F.sum("violations").alias("violations"))
    )
    valid_photos = photos.join(
        cameras.filter("is_camera_working"), "camera_id", "left_semi"
    ).join(
        broadcast_if_small(offending_vehicles, vehicle_count), VEHICLE_KEY, "left_semi"
    )
    valid_violations = violation_counts(valid_photos, speed_traps)
    return compare_assessments(
        vehicles, owners, all=offending_vehicles, sound=valid_violations
    )


def top_offenders_per_state(
    spark: SparkSession, data: TableSource, top: int = 10
) -> DataFrame:
    """Rank the owners with the most violations in each state."""
    offenders = pin(
        _get_offending_vehicles(spark, data)
        .groupBy(*OWNER_KEY)
        .agg(
            F.sum("violations").alias("speeding_violations"),
            F.count("*").alias("vehicle_count"),
        )
        .join(read_table(spark, data, "owners").select(*OWNER_KEY, "name"), OWNER_KEY)
    )
    state_totals = offenders.groupBy("owner_state").agg(
        F.sum("speeding_violations").alias("in_state")
    )
    rank_window = Window.partitionBy("owner_state").orderBy(
        F.desc("speeding_violations"), "owner_license_id"
    )
    # Spark applies the rank filter in every task before the shuffle, so large states cause no skew.
    return (
        offenders.withColumn("state_rank", F.row_number().over(rank_window))
        .filter(F.col("state_rank") <= top)
        .join(state_totals, "owner_state")
        .selectExpr(
            "owner_state",
            "state_rank",
            "owner_license_id",
            "name",
            "speeding_violations",
            "vehicle_count",
            "speeding_violations / in_state AS state_share",
        )
    )


def repeat_offender_streaks(
    spark: SparkSession, data: TableSource, min_days: int = 2
) -> DataFrame:
    """Find owners with speeding violations on consecutive days, across all their vehicles."""
    vehicles, owners = read_tables(spark, data, "vehicles", "owners")
    counts = violation_counts(*read_speeding_inputs(spark, data))
    counts_with_day = counts.withColumn("day", F.expr("date(second_timestamp)"))
    # There is one row per owner per day, so the date range bounds the window partition size.
    day_window = Window.partitionBy(*OWNER_KEY).orderBy("day")
    return (
        violations_per_owner(counts_with_day, vehicles, owners, by=["day"])
        .withColumn("streak", F.unix_date("day") - F.row_number().over(day_window))
        .groupBy(*OWNER_KEY, "streak")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.count("*").cast("int").alias("streak_days"),
            F.sum("speeding_violations").alias("violations"),
        )
        .filter(F.col("streak_days") >= min_days)
        .drop("streak")
    )


def owner_fine_statements(
    spark: SparkSession, data: TableSource, output: OutputPath = None
) -> DataFrame:
    """Write one statement per offender, itemized by vehicle, as Parquet partitioned by state."""
    data, store = open_output(spark, data, output)
    line_item = F.struct(*VEHICLE_KEY, "violations", "last_violation_date")
    statements = (
        _get_offending_vehicles(spark, data)
        .groupBy(*OWNER_KEY)
        .agg(
            F.sum("violations").alias("speeding_violations"),
            F.sort_array(F.collect_list(line_item)).alias("vehicle_lines"),
        )
        .join(
            read_table(spark, data, "owners").select(*OWNER_KEY, "name", "address"),
            OWNER_KEY,
        )
        .withColumn("fine", tiered_fine(F.col("speeding_violations")))
        .select(
            *OWNER_KEY,
            "name",
            "address",
            "speeding_violations",
            "fine",
            "vehicle_lines",
        )
    )
    # Partition by a copy of owner_state, because empty partition values are read back as null.
    statements_by_state = statements.withColumn("state", F.col("owner_state")).hint(
        "rebalance", "state"
    )

    def write_statements(staging_dir: str) -> None:
        statements_by_state.write.parquet(
            f"{staging_dir}/statements", partitionBy="state"
        )

    export(spark, store.folder, ["statements"], write_statements)
    return (
        spark.read.schema(statements_by_state.schema)
        .parquet(f"{store.folder}/statements")
        .drop("state")
    )


def _get_offending_vehicles(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return violation count, last violation date and owner key per offending registered vehicle."""
    return (
        violation_counts(*read_speeding_inputs(spark, data))
        .groupBy(*VEHICLE_KEY)
        .agg(
            F.sum("violations").alias("violations"),
            F.max("second_timestamp").cast("date").alias("last_violation_date"),
        )
        .join(
            read_table(spark, data, "vehicles").select(*VEHICLE_KEY, *OWNER_KEY),
            VEHICLE_KEY,
        )
    )
