"""Self-joins within groups, using one shuffle and a bounded amount of work per task.

Small groups are collected once and paired locally. Skewed groups are first hashed into buckets
(tiles), and each pair of tiles forms its own window partition. This distributes the work across
the cluster, with at most two tiles in any window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.settings import TILE_ROWS
from milepost.sources.scratch import counted, stage

_SAMPLES_PER_TILE = 16

# Wider slices replicate fewer rows into the next slice; narrower ones compare fewer pairs.
_SLICE_WIDTH_FACTOR = 6


def find_skewed_groups(
    df: DataFrame, keys: Sequence[str], id_cols: Sequence[str]
) -> DataFrame | None:
    """Return groups larger than one tile with their tile count in ``_tiles``, or None if none exist.

    Group sizes are estimated by hash sampling on ``id_cols``. A poor estimate affects load
    balancing but not correctness.
    """
    tile_rows = TILE_ROWS.get(df.sparkSession)
    samples_per_tile = min(_SAMPLES_PER_TILE, tile_rows)
    is_sampled = F.abs(F.xxhash64(*id_cols) / 2.0**63) <= samples_per_tile / tile_rows
    num_tiles = F.ceil(F.count("*") / samples_per_tile).cast("int").alias("_tiles")
    skewed_groups, num_skewed = counted(
        df.filter(is_sampled).groupBy(*keys).agg(num_tiles).filter("_tiles > 1")
    )
    return stage(skewed_groups) if num_skewed else None


def self_join_groups(
    df: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    partner_cols: Sequence[str],
) -> DataFrame:
    """Join each row to every row in its group, including itself, adding the match as ``partner``.

    ``keys`` must not be null. ``id_cols`` identifies a row within its group, and ``partner_cols``
    lists the columns to include in the ``partner`` struct.
    """
    skewed_groups = find_skewed_groups(df, keys, id_cols)
    if skewed_groups is None:
        return self_join_small_groups(df, keys, partner_cols)
    tiled = (
        df.join(skewed_groups, list(keys), "left")
        .withColumn("_tiles", F.coalesce("_tiles", F.lit(1)))
        .withColumn("_tile", F.pmod(F.hash(*id_cols), "_tiles"))
        .withColumn("_meets", F.expr("explode(sequence(0, _tiles - 1))"))
        .withColumns(
            {"_low": F.least("_tile", "_meets"), "_high": F.greatest("_tile", "_meets")}
        )
    )
    pairs = self_join_small_groups(
        tiled, [*keys, "_low", "_high"], [*partner_cols, "_tile"]
    )
    return pairs.filter("partner._tile = _meets").select(*df.columns, "partner")


def assign_time_slices(df: DataFrame, max_gap: Column) -> DataFrame:
    """Bucket rows by ``micros`` so that any two within ``max_gap`` share a ``slice``.

    Rows near the end of a slice are replicated into the next with ``is_home`` set to false. Each
    pair within ``max_gap`` therefore occurs exactly once with ``is_home`` true for the later row.
    A null ``max_gap`` means no limit and produces a single slice.
    """
    width = max_gap * _SLICE_WIDTH_FACTOR + 1
    first_slice, last_slice = (
        F.coalesce(F.call_function("div", micros, width), F.lit(0))
        for micros in (F.col("micros"), F.col("micros") + max_gap)
    )
    return (
        df.select(
            "*",
            F.posexplode(F.sequence(first_slice, last_slice)).alias("_copy", "slice"),
        )
        .withColumn("is_home", F.col("_copy") == 0)
        .drop("_copy")
    )


def self_join_small_groups(
    df: DataFrame, keys: Sequence[str], partner_cols: Sequence[str]
) -> DataFrame:
    """Pair rows like ``self_join_groups``, for groups that are known not to be skewed."""
    members = F.collect_list(F.struct(*partner_cols)).over(Window.partitionBy(*keys))
    with_members = df.withColumn("_members", members)
    return with_members.select(*df.columns, F.explode("_members").alias("partner"))
