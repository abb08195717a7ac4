"""Sample each highway's violations uniformly without enumerating them all.

Each violation gets an exponentially distributed sort key, and the lowest keys are selected. The
keys of violations that end at the same photo can be generated in ascending order: with ``n``
remaining, the spacing to the next is an exponential variate divided by ``n``. Second photos are
therefore ranked by their lowest key, which requires only their violation counts, and only the top
candidates are expanded into pairs. All randomness comes from hashing the photos, so the sample is
deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.clock import micros_between
from milepost.functions.speed import exceeds_speed_limit
from milepost.operators.joins import materialize_dimension
from milepost.operators.sightings import VEHICLE_HIGHWAY_KEY
from milepost.schema import PHOTO_KEY

_SECOND_PHOTO_KEY = ["second_timestamp", "second_camera_id"]


def sample_violations(
    counts: DataFrame,
    photos: DataFrame,
    speed_cameras: DataFrame,
    sample_size: int,
    seed: int,
) -> DataFrame:
    """Sample up to ``sample_size`` photo pairs per highway, given ``violations`` per second photo."""

    def exponential_spacing(rank: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), rank, *_SECOND_PHOTO_KEY), 12)
            + 1
        ) / 2**52
        return -F.log(uniform) / (F.col("violations") - rank + 1)

    candidates = materialize_dimension(
        _bottom_n_per_group(
            counts, ["highway_num"], exponential_spacing(F.lit(1)), sample_size
        )
        .join(
            speed_cameras.selectExpr(
                "camera_id AS second_camera_id", "position AS end"
            ),
            "second_camera_id",
        )
        .select(*VEHICLE_HIGHWAY_KEY, *_SECOND_PHOTO_KEY, "violations", "end")
    )
    elapsed = micros_between("photo_timestamp", "second_timestamp")
    violations = (
        photos.join(speed_cameras, "camera_id")
        .join(candidates, VEHICLE_HIGHWAY_KEY)
        .filter(elapsed > 0)
        .filter(
            exceeds_speed_limit(
                F.expr("abs(end - position)"), elapsed, F.col("speed_limit")
            )
        )
    )
    pair_hash = F.xxhash64(F.lit(seed), *PHOTO_KEY, *_SECOND_PHOTO_KEY)
    pairs = _bottom_n_per_group(
        violations, _SECOND_PHOTO_KEY, pair_hash, sample_size
    ).withColumn(
        "waited",
        F.sum(exponential_spacing(F.col("place"))).over(
            Window.partitionBy(*_SECOND_PHOTO_KEY).orderBy("place")
        ),
    )
    return _bottom_n_per_group(
        pairs, ["highway_num"], F.col("waited"), sample_size
    ).selectExpr(
        "camera_id AS first_camera_id",
        "photo_timestamp AS first_timestamp",
        "second_camera_id",
        "second_timestamp",
        "highway_num",
    )


def _bottom_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Column, n: int
) -> DataFrame:
    """Return each group's ``n`` lowest rows, ranked in ``place``. Rows are pruned before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)
