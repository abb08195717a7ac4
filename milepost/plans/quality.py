"""Data-quality reports on the dumps and on the stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.fines import tiered_fine
from milepost.operators import validation
from milepost.operators.joins import union_all
from milepost.sources.dumps import (
    LINE_KEY,
    extract_block_lines,
    filter_data_lines,
    load_copy_dump,
    read_dumps,
)
from milepost.sources.tables import TableSource, read_database, read_tables

FIRST_MODEL_YEAR = 1900
LAST_MODEL_YEAR = 2025


def check_column_types(spark: SparkSession, data: TableSource) -> DataFrame:
    """List dump values that are invalid for their column and lines with the wrong field count."""
    lines = filter_data_lines(extract_block_lines(read_dumps(spark, data)))
    return validation.check_column_types(
        lines.select(*LINE_KEY, "table_name", "line_text")
    )


def check_primary_keys(spark: SparkSession, data: TableSource) -> DataFrame:
    """Find duplicate and null primary keys across all dumps before they are loaded."""
    return validation.check_primary_keys(load_copy_dump(spark, data))


def check_foreign_keys(spark: SparkSession, data: TableSource) -> DataFrame:
    """Find orphaned foreign keys across the seven tables."""
    return validation.check_foreign_keys(read_database(spark, data))


def audit_implausible_values(
    spark: SparkSession, data: TableSource, last_model_year: int = LAST_MODEL_YEAR
) -> DataFrame:
    """Count values that the schema allows but that would distort reports or fines."""
    highways, exits, cameras, owners, vehicles = read_tables(
        spark, data, "highways", "exits", "cameras", "owners", "vehicles"
    )
    is_off_highway = F.expr(
        "if(length IS NULL, NULL, mile_marker < 0 OR mile_marker > length)"
    )
    is_valid_year = F.col("year").between(FIRST_MODEL_YEAR, last_model_year)
    return union_all(
        [
            _count_rule_failures(
                highways, limit_not_positive=F.col("speed_limit") <= 0
            ),
            _count_rule_failures(
                exits.join(highways, "highway_num", "left"),
                exit_off_highway=is_off_highway,
            ),
            _count_rule_failures(
                cameras.join(highways, "highway_num", "left"),
                camera_off_highway=is_off_highway,
            ),
            _count_rule_failures(
                owners,
                expires_before_start=F.col("expiration_date") < F.col("start_date"),
                negative_fine=F.col("fine") < 0,
                fine_off_tier=F.col("fine")
                != tiered_fine(F.col("speeding_violations")),
            ),
            _count_rule_failures(vehicles, impossible_year=~is_valid_year),
        ]
    )


def _count_rule_failures(df: DataFrame, **rules: Column) -> DataFrame:
    """Count checked, failed and skipped rows per rule in one pass. Null results count as skipped."""
    rule_counts = [
        F.struct(
            F.lit(rule_name).alias("rule_name"),
            F.count(is_failure).alias("rows_checked"),
            F.count_if(is_failure).alias("rows_failed"),
            F.count_if(is_failure.isNull()).alias("rows_skipped"),
        )
        for rule_name, is_failure in rules.items()
    ]
    return df.agg(F.array(*rule_counts).alias("tallies")).select(F.inline("tallies"))
