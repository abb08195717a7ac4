"""Find and reopen closed exits. A null flag does not count as closed and is never updated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.messages import format_message
from milepost.operators.joins import with_match_flag
from milepost.operators.requests import (
    OPEN_EXITS,
    Requests,
    get_distinct_arguments,
    filter_requested_rows,
)

UNKNOWN_HIGHWAY = -1


def highway_by_number(highways: DataFrame, requests: Requests) -> DataFrame:
    """Return the requested highways, ignoring numbers with no matching row."""
    return filter_requested_rows(highways, requests, OPEN_EXITS)


def closed_exits(exits: DataFrame, requests: Requests | None = None) -> DataFrame:
    """Return closed exits, optionally filtered to the requested highways."""
    closed = exits.filter("NOT is_exit_open")
    return (
        closed
        if requests is None
        else filter_requested_rows(closed, requests, OPEN_EXITS)
    )


def closed_exit_counts(exits: DataFrame) -> DataFrame:
    return (
        closed_exits(exits)
        .groupBy("highway_num")
        .agg(F.count("*").alias("closed_count"))
    )


def open_exits(exits: DataFrame, highways: DataFrame, requests: Requests) -> DataFrame:
    """Return all exits, reopening the closed ones on requested highways that exist."""
    flagged_exits = with_match_flag(
        exits, highway_by_number(highways, requests), ["highway_num"], "is_requested"
    )
    is_open = F.expr("if(is_requested AND NOT is_exit_open, true, is_exit_open)")
    return flagged_exits.withColumn("is_exit_open", is_open).select(*exits.columns)


def reopening_report(
    exits: DataFrame, highways: DataFrame, requests: Requests
) -> DataFrame:
    """Report how many exits ``open_exits`` opens per requested highway, or -1 if it is unknown."""
    highway_counts = highways.join(
        closed_exit_counts(exits), "highway_num", "left"
    ).selectExpr("highway_num", "coalesce(closed_count, 0) AS opened")
    message = F.when(
        F.col("opened").isNull(), format_message("unknown_highway", "highway_num")
    )
    return (
        get_distinct_arguments(exits.sparkSession, requests, OPEN_EXITS)
        .join(highway_counts, "highway_num", "left")
        .select(
            "highway_num",
            F.coalesce("opened", F.lit(UNKNOWN_HIGHWAY)).alias("exits_opened"),
            message.otherwise(format_message("exits_opened", "opened")).alias(
                "message"
            ),
        )
    )
