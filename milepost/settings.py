"""Size thresholds for partitioning work. They affect performance but never an exact result."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, not {value}")
        return value


# Maximum rows per key that one task sorts. Larger keys are split into chunks.
CHUNK_ROWS = Setting("spark.milepost.chunkRows", 250_000)

# Average number of rows, across all keys, that one task sorts for a window.
SORT_ROWS = Setting("spark.milepost.sortRows", 500_000)

# Maximum rows per group that one task generates pairs from. Larger groups are split into tiles.
TILE_ROWS = Setting("spark.milepost.tileRows", 1024)

# Number of distinct fines packed into one row when computing capped totals.
FINES_PER_PAGE = Setting("spark.milepost.pageFines", 65_536)

# Number of graph edges that one task holds in memory.
EDGES_PER_BLOCK = Setting("spark.milepost.blockEdges", 200_000)

# Broadcast threshold, in rows, for narrow tables whose row count is known.
BROADCAST_ROWS = Setting("spark.milepost.broadcastRows", 1_000_000)
