"""Match events to time ranges without comparing every event with every range.

Range endpoints are sorted together with the events of the same key. A running count then ranks
each endpoint, and a range contains the events between its two ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.operators.joins import lookup, spread, union_all
from milepost.operators.ordering import ChunkedWindow

_NUMBERS_PER_ROW = 16_384


def explode_range(
    df: DataFrame, output_col: str, first: Column, last: Column
) -> DataFrame:
    """Explode each row over ``first`` to ``last`` inclusive, splitting long ranges across tasks."""
    chunk_starts = F.sequence(first, last, F.lit(_NUMBERS_PER_ROW).cast("bigint"))
    chunk_values = F.sequence(
        "_start", F.least(F.col("_start") + _NUMBERS_PER_ROW - 1, last)
    )
    chunks = spread(
        df.filter(first <= last).withColumn("_start", F.explode(chunk_starts))
    )
    return chunks.withColumn(output_col, F.explode(chunk_values)).drop("_start")


def count_in_ranges(
    events: DataFrame, ranges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the events with ``micros`` between ``from_micros`` and ``to_micros``, inclusive.

    The rows of ``ranges`` must be distinct. Each is returned with its count in ``matches``, plus
    the ``first_rank`` and ``last_rank`` of those matches among its key's events.
    """
    endpoints = F.expr(
        "inline(array(named_struct('micros', from_micros, '_side', -1),"
        " named_struct('micros', to_micros, '_side', 1)))"
    )
    timeline = union_all(
        [
            events.select(*keys, "micros", F.lit(0).alias("_side")),
            ranges.select("*", endpoints),
        ]
    )
    ranked = ChunkedWindow(timeline, keys, ["micros", "_side"]).running(
        timeline, _seen=(F.sum, (F.col("_side") == 0).cast("int"))
    )
    return (
        ranked.filter("_side != 0")
        .groupBy(*ranges.columns)
        .agg(
            F.expr("max(if(_side < 0, _seen + 1, NULL)) AS first_rank"),
            F.expr("max(if(_side > 0, _seen, NULL)) AS last_rank"),
        )
        .withColumn("matches", F.expr("greatest(last_rank - first_rank + 1, 0)"))
    )


def rank_timestamps(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each timestamp's ``rank`` within its key, consistent with ``count_in_ranges``."""
    ranked = ChunkedWindow(events, keys, ["micros"]).numbered(events, "rank")
    return ranked.select(*keys, "rank", "micros")


def with_timestamp_at_rank(
    df: DataFrame, ranked: DataFrame, rank_col: str, output_col: str
) -> DataFrame:
    """Look up the timestamp at ``rank_col`` in the output of ``rank_timestamps``."""
    timestamps = ranked.withColumnsRenamed({"rank": rank_col, "micros": output_col})
    return lookup(df, timestamps, timestamps.drop(output_col).columns, "inner")
