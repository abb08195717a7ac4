"""A split-block Bloom filter backed by a table, so it is built, stored and probed in parallel.

Each key hashes to one block (a row of 64-bit words) and sets one bit in each word. Probing is
therefore a single join on the block index, regardless of the filter's size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 16 bits per key gives a false positive rate of about 1 in 500.
WORDS_PER_BLOCK = 6
KEYS_PER_BLOCK = 24


def build_bloom_filter(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter with one row per non-empty block and the total block count in ``blocks``."""
    num_blocks = F.lit(max(1, math.ceil(members.count() / KEYS_PER_BLOCK))).cast(
        "bigint"
    )
    return (
        members.groupBy(_block_index(keys, num_blocks))
        .agg(*(F.bit_or(mask).alias(word) for word, mask in _bits(keys).items()))
        .withColumn("blocks", num_blocks)
    )


def filter_not_in_bloom(
    df: DataFrame, bloom_filter: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is definitely not in the filter. Members are never returned."""
    first_block = bloom_filter.select("blocks").first()
    if first_block is None:
        return df
    unset_bit_checks = [
        F.col(word).bitwiseAND(mask) == 0 for word, mask in _bits(keys).items()
    ]
    return (
        df.select("*", _block_index(keys, F.lit(first_block.blocks)))
        .join(bloom_filter, "block", "left")
        .filter(F.greatest(F.col("blocks").isNull(), *unset_bit_checks))
        .select(*df.columns)
    )


def _block_index(keys: Sequence[str], num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64(*keys), num_blocks).alias("block")


def _bits(keys: Sequence[str]) -> dict[str, Column]:
    """Return the key's single-bit mask for each word, each chosen by six bits of a second hash."""
    second_hash = f"xxhash64('bits', {', '.join(keys)})"
    return {
        f"word_{word}": F.expr(
            f"shiftleft(1L, int(shiftright({second_hash}, {6 * word}) & 63))"
        )
        for word in range(WORDS_PER_BLOCK)
    }
