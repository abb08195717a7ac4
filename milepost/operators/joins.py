"""Join and union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.settings import BROADCAST_ROWS
from milepost.sources.scratch import measured

_SALTS_PER_PARTITION = 8

# Bytes of string or binary data that count as one row toward the broadcast threshold.
_NARROW_ROW_BYTES = 64


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    return F.broadcast(df) if row_count <= BROADCAST_ROWS.get(df.sparkSession) else df


def materialize_dimension(df: DataFrame) -> DataFrame:
    """Materialize a derived table and add a broadcast hint if it is small enough.

    Spark greatly overestimates the size of joins and aggregates, so it would shuffle the large side
    before runtime statistics are available. Tables over the threshold use a regular shuffle join.
    """
    text_cols = [
        f"`{name}`" for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    text_bytes = sum(
        (F.zeroifnull(F.sum(F.octet_length(name))) for name in text_cols), F.lit(0)
    )
    effective_row_count = F.greatest(
        F.count("*"), F.ceil(text_bytes / _NARROW_ROW_BYTES)
    )
    return broadcast_if_small(*measured(df, effective_row_count))


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to an aggregate with one row per join key.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle. An aggregate is already partitioned by its key, so it would not be shuffled again.
    Passing the key through a generator makes it a new column, which forces a shuffle unless
    ``lookup_df`` is broadcast.
    """
    rekeyed = lookup_df.select(
        F.inline(F.array(F.struct(*keys))), *lookup_df.drop(*keys).columns
    )
    return df.join(rekeyed, list(keys), how)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions ahead of compute-heavy work.

    Without an explicit partition count, AQE would coalesce a small input into a single task.
    """
    return df.repartition(_get_shuffle_partitions(df), *keys)


def with_match_flag(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Flag whether each row has a match in ``lookup_df``, which must be unique on ``keys``."""
    lookup_keys = lookup_df.select(*keys, F.lit(True).alias(flag_col))
    return df.join(lookup_keys, list(keys), "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def salt_join_inputs(
    to_salt: DataFrame, to_replicate: DataFrame, num_salts: int
) -> tuple[DataFrame, DataFrame]:
    """Add a hash-based salt, ``_lane``, to one side and replicate the other for every salt value."""
    return (
        to_salt.withColumn("_lane", F.pmod(F.hash(*to_salt.columns), F.lit(num_salts))),
        to_replicate.withColumn(
            "_lane", F.expr(f"explode(sequence(0, {num_salts - 1}))")
        ),
    )


def salted_cross_join(small_df: DataFrame, large_df: DataFrame) -> DataFrame:
    """Cross join two DataFrames, for reports that need every combination of rows.

    ``large_df`` is salted and ``small_df`` is replicated per salt, so neither has to fit in one task.
    """
    salted, replicated = salt_join_inputs(
        large_df, small_df, _SALTS_PER_PARTITION * _get_shuffle_partitions(large_df)
    )
    return replicated.join(spread(salted, "_lane").hint("merge"), "_lane").drop("_lane")


def sum_with_zero_fill(
    counts: DataFrame, required_keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Sum ``counts`` by ``keys``, adding a row of zeros for each key only in ``required_keys_df``."""
    measures = [name for name in counts.columns if name not in keys]
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures]
    return union_all([counts, required_keys_df]).groupBy(*keys).agg(*sums)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
