"""Vectorised lookup, factorisation and grouping of 64-bit keys within a task.

Probing a hash table one key at a time stalls on memory access at every step. These routines run
each step over many keys at once, and fall back to pandas only for the few keys that collide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd

from milepost.llm.words import GOLDEN_RATIO_64, run_starts

# Elements per chunk, small enough for arrays to stay in the CPU cache between operations.
CHUNK_SIZE = 1 << 15


class KeyIndex:
    """Hash index mapping distinct ``keys`` to their positions."""

    def __init__(self, keys: np.ndarray):
        keys, self._bits = keys.view(np.int64), (3 * len(keys) + 1).bit_length()
        # Each slot stores 2 * key position, with the low bit set if the slot had a collision.
        slots = _hash_to_slots(keys, self._bits)
        entries = 2 * np.arange(len(keys), dtype=np.int32)
        self._keys, self._table = np.append(keys, 0), np.full(
            1 << self._bits, -2, np.int32
        )
        self._table[slots] = entries
        overflow = np.flatnonzero(self._table.take(slots) != entries)
        self._table[slots[overflow]] |= 1
        self._lost_keys = pd.Index(keys[overflow])
        self._lost_places = np.append(overflow, -1)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the position of each key, or -1 if it is not in the index."""
        return apply_in_chunks(self._find, keys.view(np.int64))

    def _find(self, keys: np.ndarray) -> np.ndarray:
        entries = self._table.take(_hash_to_slots(keys, self._bits))
        positions = (entries >> 1).astype(np.int64)
        is_mismatch = self._keys.take(np.maximum(positions, 0)) != keys
        fallback = np.flatnonzero(is_mismatch & (entries & 1 == 1))
        positions |= -is_mismatch.view(np.int8)
        if len(fallback):
            positions[fallback] = self._lost_places[
                self._lost_keys.get_indexer(keys[fallback])
            ]
        return positions


def numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorise ``keys``, returning zero-based codes and one representative position per code."""
    bits = (len(keys) + 1).bit_length()
    positions = np.arange(len(keys), dtype=np.int32)
    slots = _hash_to_slots(keys, bits)
    table = np.empty(1 << bits, np.int32)
    table[slots] = positions
    entries = table.take(slots)
    del slots, table
    stored = np.flatnonzero(entries == positions)
    overflow = np.flatnonzero(
        apply_in_chunks(lambda key, i: keys.take(i) != key, keys, entries)
    )
    overflow_codes, overflow_keys = pd.factorize(keys[overflow])

    positions[stored] = np.arange(len(stored), dtype=np.int32)
    codes = apply_in_chunks(lambda i: positions.take(i).astype(np.int64), entries)
    codes[overflow] = overflow_codes + len(stored)
    overflow_representatives = np.empty(len(overflow_keys), np.int64)
    overflow_representatives[overflow_codes] = overflow
    return codes, np.append(stored, overflow_representatives)


def stable_argsort(labels: np.ndarray) -> np.ndarray:
    """Return the indices that sort non-negative ``labels`` ascending, keeping ties in order."""
    max_label = int(labels.max(initial=0))
    bits = len(labels).bit_length()
    if max_label < 1 << 16 or max_label << bits >= 1 << 63:
        return np.argsort(labels.astype(np.min_scalar_type(max_label)), kind="stable")
    # Sorting labels with the index packed into the low bits is several times faster than argsort.
    packed = np.left_shift(labels, bits, dtype=np.int64)
    packed |= np.arange(len(labels))
    if (labels[1:] < labels[:-1]).any():
        packed.sort()
    packed &= (1 << bits) - 1
    return packed


def groups(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct label with its positions. Labels must be non-negative."""
    downcast = labels.astype(np.min_scalar_type(labels.max(initial=0)))
    order = np.argsort(downcast, kind="stable")
    for positions in np.split(order, run_starts(downcast[order]))[1:]:
        yield int(labels[positions[0]]), positions


def hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map each hash's upper 32 bits to ``[0, n_buckets)`` by multiply-shift, avoiding division."""
    buckets = hashes.view(np.uint64) >> 32
    buckets *= np.uint64(n_buckets)
    buckets >>= 32
    return buckets.view(np.int64)


def apply_in_chunks(func: Callable[..., np.ndarray], *arrays: np.ndarray) -> np.ndarray:
    """Compute ``func(*arrays)`` in chunks. ``func`` must be elementwise along the last axis."""
    size = arrays[0].shape[-1]
    first_result = func(*(array[..., :CHUNK_SIZE] for array in arrays))
    if size <= CHUNK_SIZE:
        return first_result
    result = np.empty((*first_result.shape[:-1], size), first_result.dtype)
    result[..., :CHUNK_SIZE] = first_result
    for start in range(CHUNK_SIZE, size, CHUNK_SIZE):
        chunk = slice(start, start + CHUNK_SIZE)
        result[..., chunk] = func(*(array[..., chunk] for array in arrays))
    return result


def _hash_to_slots(keys: np.ndarray, bits: int) -> np.ndarray:
    slots = keys.view(np.uint64) * GOLDEN_RATIO_64
    slots >>= 64 - bits
    return slots.view(np.int64)
