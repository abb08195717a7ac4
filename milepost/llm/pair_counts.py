"""Corpus-wide counting of integer pairs, with many pairs packed into each row.

A corpus has about as many (context, next word) pairs as it has words, so one Spark row per pair
would be several times larger than the text. Tasks therefore pre-aggregate their pairs and emit each
bucket as a single compressed row, called a *cell*. Spark shuffles and stores the cells.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from milepost.llm.keys import groups, numbered, stable_argsort
from milepost.llm.words import run_starts
from milepost.operators.joins import spread

CELL_SCHEMA = "bucket bigint, symbols binary, runs binary, nodes binary, values binary"

# Parquet write options for cells, which are already compressed and have nothing useful to index.
RAW_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
}

# Buffered pairs are flushed above this count. A bucket is re-aggregated whenever its newly buffered
# pairs exceed both this count and the number of pairs it already had.
_MAX_BUFFERED_PAIRS = 1 << 19


class Pairs(NamedTuple):
    """Pairs of a 64-bit ``symbol`` and a 32-bit ``node``, each with a ``value``."""

    symbol: np.ndarray
    node: np.ndarray
    value: np.ndarray

    @classmethod
    def joined(cls, chunks: Iterable[Pairs]) -> Pairs:
        return cls(*map(np.concatenate, zip(np.zeros((3, 0), np.int64), *chunks)))

    @classmethod
    def gathered(cls, chunks: Iterable[Pairs]) -> Iterator[Pairs]:
        """Concatenate small chunks to amortize the fixed overhead of each cell."""
        buffer = []
        for chunk in chunks:
            buffer.append(chunk)
            if sum(len(pairs.value) for pairs in buffer) > _MAX_BUFFERED_PAIRS:
                combined, buffer = cls.joined(buffer), []
                yield combined
        if buffer:
            yield cls.joined(buffer)

    @classmethod
    def counted(cls, symbols: np.ndarray, nodes: np.ndarray) -> Pairs:
        """Count each distinct pair. Symbols must be small enough to share an int64 with a node."""
        node_bits = int(nodes.max(initial=0)).bit_length()
        keys = symbols << node_bits | nodes
        keys = keys.astype(np.uint32) if keys.max(initial=0) < 1 << 32 else keys
        keys.sort()
        starts = run_starts(keys)
        unique_keys = keys[starts].astype(np.int64)
        counts = np.diff(starts, append=len(keys))
        return cls(
            unique_keys >> node_bits, unique_keys & ((1 << node_bits) - 1), counts
        )

    @classmethod
    def of_cell(cls, cell: dict) -> Pairs:
        runs, nodes, values = (
            unpack(cell[name]) for name in ("runs", "nodes", "values")
        )
        symbols = unpack_symbols(cell["symbols"])
        return cls(
            symbols if len(runs) == len(nodes) else np.repeat(symbols, runs),
            nodes,
            values,
        )

    def cell(self, bucket: int) -> dict:
        starts = run_starts(self.symbol)
        return {
            "bucket": bucket,
            "symbols": pack_symbols(self.symbol[starts]),
            "runs": pack(np.diff(starts, append=len(self.symbol))),
            "nodes": pack(self.node),
            "values": pack(self.value),
        }

    def take(self, rows: np.ndarray) -> Pairs:
        rows = np.flatnonzero(rows) if rows.dtype == bool else rows
        return Pairs(*(column.take(rows) for column in self))

    def summed(self, codes: np.ndarray | None = None) -> Pairs:
        """Sum the values of each distinct pair, keeping pairs with the same symbol contiguous.

        ``codes`` are the factorized symbols, if already computed.
        """
        codes = numbered(self.symbol)[0] if codes is None else codes
        keys = codes * (self.node.max(initial=0) + 1) + self.node
        del codes
        order = stable_argsort(keys)
        starts = run_starts(keys.take(order))
        del keys
        sums = np.cumulative_sum(self.value.take(order), include_initial=True)
        sums = np.diff(sums.take(starts), append=sums[-1])
        first_indices = order.take(starts)
        return Pairs(
            self.symbol.take(first_indices), self.node.take(first_indices), sums
        )

    def split(self, buckets: np.ndarray) -> Iterator[tuple[int, Pairs]]:
        """Partition the pairs by bucket, preserving their order within each bucket."""
        return ((bucket, self.take(indices)) for bucket, indices in groups(buckets))


def sum_cells(
    cells: DataFrame, finalize: Callable[[Pairs], Pairs] | None = None
) -> DataFrame:
    """Aggregate to one cell per bucket. Task memory scales with a bucket's distinct pairs."""

    def aggregate_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, n_buffered = [], 0
        for cell in iter_cells(batches):
            chunks.append(Pairs.of_cell(cell))
            n_buffered += len(chunks[-1].value)
            if n_buffered > max(_MAX_BUFFERED_PAIRS, len(chunks[0].value)):
                chunks, n_buffered = [_drain_and_sum(chunks)], 0
        totals = _drain_and_sum(chunks)
        yield pa.RecordBatch.from_pylist(
            [(finalize(totals) if finalize else totals).cell(cell["bucket"])]
        )

    return (
        spread(cells, "bucket")
        .groupBy("bucket")
        .applyInArrow(aggregate_bucket, CELL_SCHEMA)
    )


def map_cells(
    cells: DataFrame, to_columns: Callable[[Pairs], dict], schema: str
) -> DataFrame:
    """Decode each cell and expand it into rows using ``to_columns``."""

    def decode_batches(batches):
        for cell in iter_cells(batches):
            yield pa.record_batch(to_columns(Pairs.of_cell(cell)))

    return cells.mapInArrow(decode_batches, schema)


def collect_frequent_pairs(counts: DataFrame, min_count: int) -> Pairs:
    """Collect the pairs with a count of at least ``min_count`` to the driver.

    The number of pairs returned is at most the total count divided by ``min_count``.
    """
    table = map_cells(
        counts,
        lambda pairs: pairs.take(pairs.value >= min_count)._asdict(),
        "symbol bigint, node bigint, value bigint",
    ).toArrow()
    return Pairs(*(table[name].to_numpy() for name in Pairs._fields))


def iter_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row as a dictionary, leaving list values as Arrow arrays."""
    for batch in batches:
        for row in zip(*batch.columns):
            values = (
                x.values if isinstance(x, pa.ListScalar) else x.as_py() for x in row
            )
            yield dict(zip(batch.column_names, values))


def pack(numbers: np.ndarray) -> bytes:
    """Encode integers as a one-byte width header followed by byte-shuffled, compressed data."""
    unsigned = np.ascontiguousarray(numbers, "<i8").view("<u8")
    width = np.min_scalar_type(unsigned.max(initial=0)).itemsize
    byte_planes = unsigned.view(np.uint8).reshape(-1, 8).T[:width]
    return bytes([width]) + zstandard.compress(
        np.ascontiguousarray(byte_planes).ravel(), 1
    )


def unpack(packed: bytes) -> np.ndarray:
    width = packed[0]
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        width, -1
    )
    numbers = byte_planes[-1].astype(f"u{width}")
    for plane in byte_planes[-2::-1]:
        numbers <<= 8
        numbers |= plane
    return numbers.astype(np.int64)


def make_fast_compressor() -> Callable[[np.ndarray], bytes]:
    """Return a compressor with minimal match search, since token data has few repeats."""
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST, hash_log=8, min_match=7
    )
    return zstandard.ZstdCompressor(compression_params=parameters).compress


def pack_symbols(symbols: np.ndarray) -> bytes:
    """Encode symbols like ``pack``, storing negative values (hashes) at full width at the end."""
    shifted = np.maximum(symbols, -1) + 1
    prefix = pack(shifted)
    hashes = symbols.compress(symbols < 0).astype("<i8", copy=False)
    return len(prefix).to_bytes(4, "little") + prefix + make_fast_compressor()(hashes)


def unpack_symbols(packed: bytes) -> np.ndarray:
    packed, end = memoryview(packed), 4 + int.from_bytes(packed[:4], "little")
    symbols = unpack(packed[4:end]) - 1
    symbols[np.flatnonzero(symbols < 0)] = np.frombuffer(
        zstandard.decompress(packed[end:]), "<i8"
    )
    return symbols


def _drain_and_sum(chunks: list[Pairs]) -> Pairs:
    """Concatenate and sum ``chunks``, clearing the list before summing to free its memory."""
    combined = Pairs.joined(chunks)
    chunks.clear()
    return combined.summed()
