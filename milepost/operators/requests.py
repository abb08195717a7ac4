"""Normalize requests for the three service operations into DataFrames of distinct arguments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.operators.joins import lookup

CAMERA_REPORT = "camera_report"
OPEN_EXITS = "open_exits"
ASSESS_FINES = "assess_fines"

# Maps each kind of service call to the column that holds its argument.
ARGUMENT_COLUMNS = {
    CAMERA_REPORT: "camera_id",
    OPEN_EXITS: "highway_num",
    ASSESS_FINES: "max_fine_total",
}

# A single argument, a list of arguments, or a DataFrame with an argument column.
Requests = int | list[int] | DataFrame


def filter_calls_by_kind(calls: DataFrame, kind: str) -> DataFrame:
    return calls.filter(F.col("call_kind") == kind)


def get_distinct_arguments(
    spark: SparkSession, requests: Requests, kind: str
) -> DataFrame:
    """Deduplicate request arguments and drop nulls, except a null fine cap, which is a valid request."""
    column = ARGUMENT_COLUMNS[kind]
    if not isinstance(requests, DataFrame):
        values = F.lit(_as_list(requests)).cast("array<bigint>")
        requests = spark.range(1, numPartitions=1).select(
            F.explode(values).alias(column)
        )
    arguments = requests.select(column).distinct()
    return arguments if kind == ASSESS_FINES else arguments.dropna()


def filter_requested_rows(df: DataFrame, requests: Requests, kind: str) -> DataFrame:
    """Return the rows that match a requested argument. Literal arguments allow predicate pushdown."""
    column = ARGUMENT_COLUMNS[kind]
    if not isinstance(requests, DataFrame):
        return df.filter(F.col(column).isin(_as_list(requests)))
    arguments = get_distinct_arguments(df.sparkSession, requests, kind)
    return lookup(df, arguments, [column], "left_semi").select(*df.columns)


def _as_list(requests: int | list[int]) -> list[int]:
    return requests if isinstance(requests, list) else [requests]
