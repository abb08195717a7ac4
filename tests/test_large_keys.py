"""Test that skew-handling operators split hot keys and match the unsplit computation."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from milepost.operators.joins import salted_cross_join, materialize_dimension, lookup
from milepost.operators.ordering import ChunkedWindow
from milepost.operators.pairing import (
    find_skewed_groups,
    assign_time_slices,
    self_join_groups,
)
from milepost.operators.ranges import count_in_ranges, explode_range
from milepost.settings import BROADCAST_ROWS, CHUNK_ROWS, SORT_ROWS
from tests.support import assert_same_rows, create_df, collect_sorted_rows

_RNG = random.Random(0)
ROWS = [
    (
        _RNG.choice(["large", "large", None, f"small {row_id % 40}"]),
        _RNG.choice([None, *range(30)]),
        row_id,
        _RNG.choice([None, -3, 1, 8]),
    )
    for row_id in range(300)
]
SCHEMA_DDL = "key string, coarse int, fine int, value int"


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("kept", ["true", "value = 8"])
def test_chunked_window_matches_native_window(splitting_spark, keys, kept):
    df = create_df(splitting_spark, ROWS, SCHEMA_DDL)
    chunked_window = ChunkedWindow(df, keys, ["coarse", "fine"])
    assert chunked_window.splits_keys

    filtered_df = df.filter(kept)
    value = F.col("value")
    actual_df = chunked_window.look_back(
        filtered_df, {"one": ("fine", 1), "four": ("fine", 4)}
    )
    actual_df = chunked_window.following(actual_df, next="fine")
    actual_df = chunked_window.running(
        actual_df, sum=(F.sum, value), top=(F.max, value), low=(F.min, value)
    )
    window = Window.partitionBy(*keys).orderBy("coarse", "fine")
    window_exprs = {
        "one": F.lag("fine"),
        "four": F.lag("fine", 4),
        "next": F.lead("fine"),
        "sum": F.sum(value),
        "top": F.max(value),
        "low": F.min(value),
    }
    expected_df = filtered_df.withColumns(
        {name: column.over(window) for name, column in window_exprs.items()}
    )
    assert_same_rows(actual_df.select(*expected_df.columns), expected_df)


def test_chunked_window_distributes_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set(CHUNK_ROWS.key, 500)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(90_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    numbered_df = ChunkedWindow(df, ["key"], ["id"]).numbered(df, "place")
    partition_stats = (
        numbered_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("place"))
        .collect()
    )
    assert max(row[2] for row in partition_stats) == 30_000
    assert max(row[1] for row in partition_stats) < 18_000


def test_tiled_self_join_emits_each_pair_in_group_once(splitting_spark):
    df = create_df(splitting_spark, ROWS, SCHEMA_DDL).filter("key IS NOT NULL")
    assert find_skewed_groups(df, ["key"], ["fine"]).first().key == "large"
    pairs_df = self_join_groups(df, ["key"], ["fine"], ["fine"]).select(
        "fine", "partner.fine"
    )
    assert_same_rows(
        pairs_df, [(a[2], b[2]) for a in ROWS for b in ROWS if a[0] and a[0] == b[0]]
    )


@pytest.mark.parametrize("reach", [0, 3, None])
def test_rows_within_max_gap_join_in_exactly_one_time_slice(spark, reach):
    timestamps = range(-45, 45)
    sliced_df = assign_time_slices(
        spark.range(-45, 45).toDF("micros"), F.lit(reach).cast("bigint")
    )
    pairs_df = self_join_groups(sliced_df, ["slice"], ["micros"], ["micros"]).filter(
        "is_home"
    )
    pair_counts = Counter(
        collect_sorted_rows(pairs_df.select("partner.micros", "micros"))
    )
    max_gap = len(timestamps) if reach is None else reach
    assert all(
        pair_counts[a, b] == 1
        for a in timestamps
        for b in timestamps
        if 0 <= b - a <= max_gap
    )


def test_count_in_ranges_counts_events_within_bounds(splitting_spark):
    events = [(key, row_id // 2) for key, _, row_id, _ in ROWS if key]
    ranges = [
        (key, start, start + size)
        for key in ("large", "none")
        for start in (-9, 0, 70)
        for size in (-2, 0, 200)
    ]
    counts_df = count_in_ranges(
        create_df(splitting_spark, events, "key string, micros bigint"),
        create_df(
            splitting_spark, ranges, "key string, from_micros bigint, to_micros bigint"
        ),
        ["key"],
    )
    assert_same_rows(
        counts_df.drop("first_rank", "last_rank"),
        [
            (k, a, b, sum(key == k and a <= ts <= b for key, ts in events))
            for k, a, b in ranges
        ],
    )


def test_explode_range_emits_every_value_of_large_range(spark):
    ranges_df = create_df(spark, [(5, 100_004), (3, 2)], "first bigint, last bigint")
    exploded_df = explode_range(ranges_df, "n", F.col("first"), F.col("last"))
    summary_df = exploded_df.selectExpr(
        "count(*)", "count(DISTINCT n)", "min(n)", "max(n)"
    )
    assert collect_sorted_rows(summary_df) == [(100_000, 100_000, 5, 100_004)]


def test_salted_cross_join_returns_cartesian_product(spark):
    joined_df = salted_cross_join(spark.range(3).toDF("a"), spark.range(100).toDF("b"))
    assert collect_sorted_rows(joined_df) == [
        (a, b) for a in range(3) for b in range(100)
    ]


def test_lookup_splits_skewed_join_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "32k"
    )
    session.conf.set("spark.sql.shuffle.partitions", 40)
    df = session.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    joined_df = lookup(df, df.groupBy("key").count(), ["key"])
    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.expr("count_if(payload != 0)"))
        .collect()
    )
    assert sum(row[1] for row in partition_stats) == 90_000
    assert max(row[1] for row in partition_stats) < 10_000


@pytest.mark.parametrize(("size", "is_broadcast"), [(10, True), (11, False)])
def test_dimension_is_broadcast_only_within_row_threshold(
    spark, capsys, size, is_broadcast
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(BROADCAST_ROWS.key, 10)
    session.range(100).join(materialize_dimension(session.range(size)), "id").explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


@pytest.mark.parametrize("key", ["id % 1000", "if(id % 2 = 0, -1, id % 1000)"])
def test_chunked_window_partition_size_is_bounded(spark, key):
    session = spark.newSession()
    row_count = 2000 * spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", 2)
    session.conf.set(SORT_ROWS.key, 1000)
    session.conf.set(CHUNK_ROWS.key, 200)
    df = session.range(row_count).selectExpr(f"{key} AS key", "id")
    chunked_window = ChunkedWindow(df, ["key"], ["id"])
    numbered_df = chunked_window.numbered(
        chunked_window.previous(df, before="id"), "place"
    )
    actual_rows = numbered_df.select(
        "id", "before", "place", F.spark_partition_id()
    ).collect()

    window = Window.partitionBy("key").orderBy("id")
    expected_df = df.select("id", F.lag("id").over(window), F.row_number().over(window))
    assert_same_rows([row[:3] for row in actual_rows], expected_df)
    assert max(Counter(row[3] for row in actual_rows).values()) < 2500
