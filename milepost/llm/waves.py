"""Shuffle rows between buckets in multiple passes, keeping disk usage near one copy of the data."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm.pair_counts import RAW_PARQUET_OPTIONS
from milepost.operators.joins import union_all
from milepost.sources.scratch import release_staged, stage_partitions

_MAX_PASSES = 4

# Target number of buckets per task. The task count per pass is a multiple of the core count.
_BUCKETS_PER_TASK = 3


class MultiPassShuffle:
    """A shuffle over staged rows, each routed by its first non-null column in ``keys``.

    Each pass (wave) reads the rows for a subset of the buckets, and their disk space is released
    before the next pass is shuffled.
    """

    def __init__(self, spark: SparkSession, keys: Sequence[str], n_buckets: int):
        n_cores = spark.sparkContext.defaultParallelism
        n_tasks = n_buckets / _BUCKETS_PER_TASK
        self._keys = keys
        self._count = min(math.ceil(n_tasks / n_cores), _MAX_PASSES)
        self._tasks = n_cores * max(round(n_tasks / self._count / n_cores), 1)
        self._waiting: dict[tuple[str, int], list[DataFrame]] = defaultdict(list)

    def put(self, df: DataFrame) -> None:
        keys = [key for key in self._keys if key in df.columns]
        partition_id = F.coalesce(
            *(i * self._count + self._wave(key) for i, key in enumerate(keys))
        )
        partition_keys = list(product(keys, range(self._count)))
        partitions = stage_partitions(
            df, partition_id, len(partition_keys), **RAW_PARQUET_OPTIONS
        )
        for partition_key, partition in zip(partition_keys, partitions):
            self._waiting[partition_key].append(partition)

    def take(self, key: str, table: DataFrame | None = None) -> Iterator[DataFrame]:
        """Yield the rows routed by ``key``, one DataFrame per pass, repartitioned by that key.

        Advancing the iterator releases the previous pass's staged data. If ``table`` is given, each
        pass also includes its rows for the same buckets, flagged with ``is_stored``.
        """
        task_id = F.pmod(
            F.floor(_round_robin_key(key) / self._count), F.lit(self._tasks)
        ).cast("int")
        for pass_id in range(self._count):
            partitions = self._waiting.pop((key, pass_id))
            df = union_all(partitions).withColumn("is_stored", F.lit(False))
            if table is not None:
                stored = table.filter(self._wave(key) == pass_id).withColumn(
                    "is_stored", F.lit(True)
                )
                df = union_all([df, stored])
            yield df.repartitionById(self._tasks, task_id)
            release_staged(*partitions)

    def _wave(self, key: str) -> Column:
        return F.pmod(_round_robin_key(key), F.lit(self._count))


def _round_robin_key(key: str) -> Column:
    """Return a value that distributes keys evenly whether their high or low 32 bits increment."""
    return F.col(key) + F.shiftright(key, 32)
