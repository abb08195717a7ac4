"""Window functions for skewed keys that are too large for one task.

A window sends all rows of a key to one task, and a single camera, plate or dump can account for a
third of a table. ``ChunkedWindow`` detects skewed keys by sampling and range-partitions each into
chunks by its sort order. The window then runs per chunk, with a few boundary rows or one subtotal
carried over from preceding chunks. Sampling only determines the chunk boundaries, so results are
exact. Without skewed keys, the plan is a regular window.

Large tables are repartitioned by row count. Spark would otherwise size partitions by compressed
bytes and the session's partition count, letting each task's sort and aggregates grow with the table.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from milepost.settings import CHUNK_ROWS, SORT_ROWS
from milepost.sources.scratch import measured

# The chunk size grows to stay within this limit, which bounds the sample and both broadcasts below.
MAX_CHUNKS = 50_000

# A table that fits in this many chunks is not worth sampling.
_MIN_CHUNKS = 4
_SAMPLES_PER_CHUNK = 16

_instance_counter = count()


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


# Maps each supported running aggregate to the function that merges two partial results.
_MERGE_FUNCTIONS = {F.sum: _null_safe_add, F.max: F.greatest, F.min: F.least}

# An aggregate function (``F.sum``, ``F.max`` or ``F.min``) and its input column.
Total = tuple[Callable[[Column], Column], Column]


class ChunkedWindow:
    """A skew-aware window partitioned by ``keys`` and sorted by ``order_by`` ascending, nulls first.

    ``df`` is only used for sizing and sampling. The methods accept it or any derived DataFrame that
    retains the key and sort columns. Rows that tie on ``order_by`` stay in one chunk, so it should
    be nearly unique within a key. ``keys`` may be empty for a global ordering.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        row_count: int | None = None,
    ):
        self.keys, self.order = list(keys), list(order_by)
        instance_id = next(_instance_counter)
        self._chunk = f"_chunk_{instance_id}"
        self._is_cut = f"_is_cut_{instance_id}"
        row_count = df.count() if row_count is None else row_count
        self._cuts, self._most_cuts = self._find_cuts(df, row_count)
        self._tasks = math.ceil(row_count / SORT_ROWS.get(df.sparkSession))

    @property
    def splits_keys(self) -> bool:
        return bool(self._most_cuts)

    def previous(self, df: DataFrame, **columns: str | Column) -> DataFrame:
        """Add the previous row's values under the given names; null for a key's first row."""
        return self.look_back(df, {name: (value, 1) for name, value in columns.items()})

    def following(self, df: DataFrame, **columns: str | Column) -> DataFrame:
        """Add the next row's values under the given names; null for a key's last row."""
        leads = {name: (value, 1) for name, value in columns.items()}
        return self.look_back(df, leads, reverse=True)

    def look_back(
        self,
        df: DataFrame,
        lags: Mapping[str, tuple[str | Column, int]],
        reverse: bool = False,
    ) -> DataFrame:
        """Add a lag column for each ``name: (value, offset)``, or a lead column if ``reverse``."""
        shift_fn = F.lead if reverse else F.lag
        window = self._window()
        columns = {
            name: shift_fn(value, offset).over(window)
            for name, (value, offset) in lags.items()
        }
        if not self.splits_keys:
            return self._dealt(df).withColumns(columns)
        df = self._chunked(df)
        overlap_rows = self._borrowed_rows(
            df, max(offset for _, offset in lags.values()), reverse
        )
        padded = df.withColumn("_borrowed", F.lit(False)).unionByName(
            overlap_rows.withColumn("_borrowed", F.lit(True))
        )
        return (
            self._dealt(padded)
            .withColumns(columns)
            .filter("NOT _borrowed")
            .drop("_borrowed")
        )

    def running(self, df: DataFrame, **aggs: Total) -> DataFrame:
        """Add running aggregates from a key's first row up to and including the current one."""
        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        local_aggs = {
            name: agg_fn(value).over(running_window)
            for name, (agg_fn, value) in aggs.items()
        }
        if not self.splits_keys:
            return self._dealt(df).withColumns(local_aggs)

        df = self._chunked(df)
        subtotals = (
            df.filter(self._is_cut)
            .groupBy(*self.keys, self._chunk)
            .agg(*(agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items()))
        )
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy(self._chunk)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        chunk_key = F.struct(*self.keys, self._chunk)
        prefix_aggs = [
            agg_fn(name).over(preceding_window).alias(name)
            for name, (agg_fn, _) in aggs.items()
        ]
        prefix_totals = subtotals.select(
            chunk_key.alias("_of"), F.struct(*prefix_aggs).alias("_carry")
        )
        merged_aggs = {
            name: _MERGE_FUNCTIONS[agg_fn](F.col(f"_carry.{name}"), F.col(name))
            for name, (agg_fn, _) in aggs.items()
        }
        return (
            self._dealt(df)
            .withColumns(local_aggs)
            .join(F.broadcast(prefix_totals), chunk_key == F.col("_of"), "left")
            .withColumns(merged_aggs)
            .drop("_of", "_carry")
        )

    def numbered(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based, 64-bit row number within each key."""
        return self.running(df, **{output_col: (F.sum, F.lit(1))})

    def _groups(self) -> list[str]:
        # Partitioning by the flag lets a filter on split keys be pushed through the window to the scan.
        return (
            [*self.keys, self._is_cut, self._chunk] if self.splits_keys else self.keys
        )

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._groups()).orderBy(*self.order)

    def _dealt(self, df: DataFrame) -> DataFrame:
        """Repartition to bound the rows per task. Spark skips the shuffle if partitioning matches."""
        if (
            self._tasks <= df.sparkSession.sparkContext.defaultParallelism
            or not self._groups()
        ):
            return df
        return df.repartition(self._tasks, *self._groups())

    def _find_cuts(
        self, df: DataFrame, row_count: int
    ) -> tuple[DataFrame | None, int | None]:
        """Return each skewed key's sorted chunk boundaries and the maximum boundary count per key."""
        chunk_rows = max(
            CHUNK_ROWS.get(df.sparkSession), math.ceil(row_count / MAX_CHUNKS)
        )
        if row_count <= _MIN_CHUNKS * chunk_rows:
            return None, None
        stride = min(_SAMPLES_PER_CHUNK, chunk_rows)
        key_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        boundaries = (
            df.select(*self.keys, *self.order)
            .sample(stride / chunk_rows, seed=0)
            .withColumn("_place", F.row_number().over(key_window))
            .withColumn("_stride", F.expr(f"(_place - 1) div {stride}"))
            .filter("_stride > 0")
            .groupBy(*self.keys, "_stride")
            .agg(F.min(F.struct(*self.order)).alias("_cut"))
            .groupBy(*self.keys)
            .agg(F.sort_array(F.collect_set("_cut")).alias("_cuts"))
        )
        return measured(boundaries, F.max(F.size("_cuts")))

    def _chunked(self, df: DataFrame) -> DataFrame:
        """Assign each row a chunk index by binary search over its key's boundaries."""
        if self._chunk in df.columns:
            return df
        if self.keys:
            boundaries = self._cuts.select(F.struct(*self.keys).alias("_of"), "_cuts")
            df = df.join(
                F.broadcast(boundaries), F.struct(*self.keys) == F.col("_of"), "left"
            )
        else:
            df = df.withColumn("_cuts", self._cuts.scalar())
        df = df.withColumns(
            {self._chunk: F.lit(0), self._is_cut: F.col("_cuts").isNotNull()}
        )
        chunk = F.col(self._chunk)
        for bit in reversed(range(self._most_cuts.bit_length())):
            candidate = chunk + (1 << bit)
            reaches_boundary = F.get("_cuts", candidate - 1) <= F.struct(*self.order)
            df = df.withColumn(
                self._chunk, F.when(reaches_boundary, candidate).otherwise(chunk)
            )
        return df.drop("_of", "_cuts")

    def _borrowed_rows(
        self, df: DataFrame, max_offset: int, reverse: bool
    ) -> DataFrame:
        """Copy into each chunk the ``max_offset`` rows before it, or after it if ``reverse``."""
        forward, backward = (F.desc, F.asc) if reverse else (F.asc, F.desc)
        tail_window = Window.partitionBy(*self.keys, self._chunk).orderBy(
            *map(backward, self.order)
        )
        tail_rows = (
            df.filter(self._is_cut)
            .withColumn("_from_end", F.row_number().over(tail_window))
            .filter(F.col("_from_end") <= max_offset)
        )
        key_window = Window.partitionBy(*self.keys).orderBy(*map(forward, self.order))
        target_chunks = [
            F.lead(self._chunk, offset).over(key_window)
            for offset in range(1, max_offset + 1)
        ]
        return (
            tail_rows.withColumn("_reached", F.array_distinct(F.array(*target_chunks)))
            .withColumn("_borrower", F.explode("_reached"))
            .filter(F.col("_borrower") != F.col(self._chunk))
            .withColumn(self._chunk, F.col("_borrower"))
            .select(*df.columns)
        )
