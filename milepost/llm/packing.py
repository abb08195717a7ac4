"""Pack document pieces into training sequences using sum-of-squares bin packing.

Let N(g) be the number of open sequences with g free tokens. Each piece is placed to minimise the
sum of N(g)^2, which keeps a variety of gap sizes available for later pieces to fill exactly.
The heuristic was designed for unbounded streams, where an extra sequence has negligible cost. Since
a corpus is finite, pieces are placed longest first and a new sequence is opened only when no open
one has room. Partially filled sequences are then repacked a few times in different piece orders.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.frames import restore_columns, set_aside
from milepost.operators.joins import spread
from milepost.sources.scratch import measured, stage

# Target pieces per shard. Each is packed by one task and may leave its last sequence underfilled.
SHARD_PIECES = 50_000

_REPACK_ROUNDS = 16


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packing contiguously from offset 0.

    Every row is packed, including duplicates. Raises ``ValueError`` if a ``length`` is null or not
    between 1 and ``capacity``. Rows are sharded independently of their content, so all shards have
    a similar length distribution.
    """
    is_valid_length = F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    indexed, n_pieces, all_valid = measured(
        set_aside(pieces, "length").withColumn(
            "number", F.monotonically_increasing_id()
        ),
        F.count("*"),
        F.bool_and(is_valid_length),
        keep=stage,
    )
    if n_pieces and not all_valid:
        raise ValueError(f"every piece must have from 1 to {capacity} tokens")
    n_shards = max(math.ceil(n_pieces / shard_pieces), 1)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("number", "ascending")])
        sequences, offsets = pack_lengths(shard["length"].to_numpy(), capacity)
        sequence_ids = sequences * n_shards + shard["shard"].to_numpy()
        return pa.table(
            {"number": shard["number"], "sequence_id": sequence_ids, "offset": offsets}
        )

    sharded = indexed.selectExpr(
        "number", "length", f"pmod(xxhash64(number), {n_shards}) AS shard"
    )
    assignments = (
        spread(sharded, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, "number bigint, sequence_id bigint, offset bigint")
    )
    # Each assignment depends on the whole shard, so materialise them to prevent recomputation.
    return restore_columns(
        indexed.join(stage(assignments), "number"), pieces, "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one row per sequence with binary ``ids``, ``n_tokens``, ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (head, tail) -> concat(head, tail)) AS ids",
            "n_tokens",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack ``lengths``, given in descending order, and return each one's sequence and offset.

    A repacking round is discarded if it would use more sequences.
    """
    sequences, offsets = place_by_sum_of_squares(lengths.tolist(), capacity)
    rng = np.random.default_rng(0)
    for _ in range(_REPACK_ROUNDS):
        gaps = capacity - np.bincount(sequences, lengths)
        if gaps.sum() < capacity:
            break
        open_sequences = np.flatnonzero(gaps)
        to_repack = np.flatnonzero(gaps[sequences])
        to_repack = to_repack[
            np.argsort(-lengths[to_repack] * rng.uniform(0.5, 1, len(to_repack)))
        ]
        new_sequences, new_offsets = place_by_sum_of_squares(
            lengths[to_repack].tolist(), capacity
        )
        if new_sequences.max() < len(open_sequences):
            sequences[to_repack], offsets[to_repack] = (
                open_sequences[new_sequences],
                new_offsets,
            )
    return sequences, offsets


def place_by_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each length a sequence and offset in input order, breaking ties by best fit."""
    gap_counts = np.zeros(capacity + 1, np.int64)
    sequences_by_gap: list[list[int]] = [[] for _ in gap_counts]
    sequences, offsets = np.zeros((2, len(lengths)), np.int64)
    n_sequences = 0
    for piece, length in enumerate(lengths):
        new_gaps = np.flatnonzero(gap_counts[length:])
        if len(new_gaps):
            # Change in the sum of squares: N(old gap) drops by one, and N(new gap) rises by one
            # unless the sequence is now full.
            cost_deltas = (
                1
                - 2 * gap_counts[new_gaps + length]
                + (2 * gap_counts[new_gaps] + 1) * (new_gaps > 0)
            )
            gap = length + int(new_gaps[cost_deltas.argmin()])
            sequence = sequences_by_gap[gap].pop()
            gap_counts[gap] -= 1
        else:
            sequence, gap = n_sequences, capacity
            n_sequences += 1
        sequences_by_gap[gap - length].append(sequence)
        gap_counts[gap - length] += 1
        sequences[piece], offsets[piece] = sequence, capacity - gap
    return sequences, offsets
