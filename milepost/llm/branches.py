"""Array-backed storage for probabilistic suffix tree contexts that are too numerous to broadcast.

A *branch* is a context that is not in the broadcast tree although its suffix is, together with all
longer contexts that end in it. A branch has few occurrences, so they fit in one bucket, where the
whole branch is fitted and queried. Its contexts are identified by 64-bit hashes.

Branches are counted first and then fitted. Between these steps, suffix counts are fetched once for
each token that follows a branch more than once. Fitting needs no other suffix counts (see
``compute_likelihood_gains``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import zstandard

from milepost.llm.contexts import (
    WEIGHTS,
    Contexts,
    Tokens,
    Tree,
    compute_discounted_probabilities,
    compute_likelihood_gains,
    pair_keys,
)
from milepost.llm.keys import (
    KeyIndex,
    hash_to_bucket,
    groups,
    apply_in_chunks,
    numbered,
    stable_argsort,
)
from milepost.llm.pair_counts import Pairs, make_fast_compressor
from milepost.llm.words import GOLDEN_RATIO_64, mix64

PACKED_SCHEMA = "shapes array<bigint>, narrow binary, wide binary"

# Number of occurrences a task buffers before processing and emitting them.
_MAX_BUFFERED_OCCURRENCES = 1 << 18

# Marks a value that overflows the two-byte ``narrow`` encoding and is stored in ``wide``.
_OVERFLOW_SENTINEL = 0xFFFF


class BranchOccurrences(NamedTuple):
    """Tokens that follow a branch. The last axis of each array indexes the tokens.

    ``node`` is the longest broadcast context, and ``earlier`` holds the symbols preceding it,
    nearest first and zero-padded. ``counts`` holds the token's ``suffix_counts``. ``owner`` holds
    its block and document index or, during fitting, its index among the bucket's repeated tokens.
    ``counts`` and ``owner`` have zero rows when unknown or not needed.
    """

    symbol: np.ndarray
    node: np.ndarray
    earlier: np.ndarray
    counts: np.ndarray
    owner: np.ndarray

    @classmethod
    def of_tokens(
        cls,
        tokens: Tokens,
        nodes: np.ndarray,
        contexts: Contexts,
        max_length: int,
        hash_filter: Callable[[np.ndarray], np.ndarray],
    ) -> tuple[np.ndarray, BranchOccurrences]:
        """Return the indices and occurrences of tokens whose branch hash passes ``hash_filter``."""

        def matches_filter(nodes: np.ndarray, prev_idx: np.ndarray) -> np.ndarray:
            return hash_filter(
                _extend_hashes(_node_hash_seeds(nodes), tokens.symbol.take(prev_idx))
            )

        lengths = contexts.length.take(nodes)
        max_extension = np.minimum(tokens.place + 1, max_length) - lengths
        prev_idx = np.arange(-1, len(nodes) - 1, dtype=np.int32) - lengths
        np.maximum(prev_idx, -1, out=prev_idx)
        idx = np.flatnonzero(
            (max_extension > 0) & apply_in_chunks(matches_filter, nodes, prev_idx)
        )
        prev_idx, max_extension = prev_idx.take(idx).astype(
            np.int64
        ), max_extension.take(idx)
        history = np.empty((max(max_length, 1), len(idx)), np.int64)
        for depth, row in enumerate(history):
            tokens.symbol.take(prev_idx - depth, out=row, mode="wrap")
            row *= max_extension > depth
        return idx, cls(
            tokens.symbol.take(idx), nodes.take(idx), history, history[:0], history[:0]
        )

    @classmethod
    def of_cells(cls, records: Iterable[dict]) -> BranchOccurrences:
        """Deserialize packed records, upcasting to int64 only after concatenating them."""
        decompress = zstandard.ZstdDecompressor().decompress
        byte_planes = []
        overflows = []
        for record in records:
            size, n_history, n_counts, *n_wide = record["shapes"].to_numpy().tolist()
            byte_planes.append(
                np.frombuffer(decompress(record["narrow"]), np.uint8).reshape(
                    2, -1, size
                )
            )
            wide = np.frombuffer(decompress(record["wide"]), "<i8")
            overflows.append(
                [wide[start:end] for start, end in pairwise([0, *accumulate(n_wide)])]
            )
        byte_planes = np.concatenate(byte_planes, axis=-1)
        rows = np.empty(byte_planes.shape[1:], np.int64)
        for row, low, high, wide in zip(rows, *byte_planes, zip(*overflows)):
            row[:] = narrow = high.astype(np.uint16) << 8 | low
            row[np.flatnonzero(narrow == _OVERFLOW_SENTINEL)] = np.concatenate(wide)
        return cls(*rows[:2], *np.split(rows[2:], [n_history, n_history + n_counts]))

    @classmethod
    def joined(cls, parts: Iterable[BranchOccurrences]) -> BranchOccurrences:
        return cls(*(np.concatenate(arrays, axis=-1) for arrays in zip(*parts)))

    @classmethod
    def gathered(cls, records: Iterable[dict]) -> Iterator[BranchOccurrences]:
        buffer, n_buffered = [], 0
        for record in records:
            buffer.append(record)
            n_buffered += record["shapes"][0].as_py()
            if n_buffered > _MAX_BUFFERED_OCCURRENCES:
                batch = cls.of_cells(buffer)
                buffer = []
                n_buffered = 0
                yield batch
        if buffer:
            yield cls.of_cells(buffer)

    def take(self, idx: np.ndarray) -> BranchOccurrences:
        idx = np.flatnonzero(idx) if idx.dtype == bool else idx
        return BranchOccurrences(*(array.take(idx, axis=-1) for array in self))

    def cells(self, bucket_col: str, buckets: np.ndarray) -> Iterator[dict]:
        """Yield one ``PACKED_SCHEMA`` record per bucket, with the bucket ID in ``bucket_col``.

        ``shapes`` holds the number of occurrences, the row counts of ``earlier`` and ``counts``,
        and the number of overflow values in each row.
        """
        order = stable_argsort(buckets)
        sizes = np.bincount(buckets)
        bounds = np.cumulative_sum(sizes, include_initial=True)
        rows = [self.symbol, self.node, *self.earlier, *self.counts, *self.owner]
        byte_planes = np.empty((2, len(rows), len(order)), np.uint8)
        overflows = []
        for row, low, high in zip(rows, *byte_planes):
            narrow = apply_in_chunks(_clip_to_uint16, row).take(order)
            low[:], high[:] = narrow, narrow >> 8
            idx = np.flatnonzero(narrow == _OVERFLOW_SENTINEL)
            overflows.append(
                (row.take(order.take(idx)), np.searchsorted(idx, bounds).tolist())
            )

        compress = make_fast_compressor()
        for bucket in np.flatnonzero(sizes).tolist():
            wide = [
                values[offsets[bucket] : offsets[bucket + 1]]
                for values, offsets in overflows
            ]
            yield {
                bucket_col: bucket,
                "shapes": [
                    sizes[bucket],
                    len(self.earlier),
                    len(self.counts),
                    *map(len, wide),
                ],
                "narrow": compress(
                    byte_planes[..., bounds[bucket] : bounds[bucket + 1]].ravel()
                ),
                "wide": compress(np.concatenate(wide, dtype="<i8")),
            }

    def homes(self, n_buckets: int) -> np.ndarray:
        """Return each token's bucket, based on the hash of its branch's shortest context."""

        def assign_buckets(nodes: np.ndarray, prev_symbols: np.ndarray) -> np.ndarray:
            return hash_to_bucket(
                _extend_hashes(_node_hash_seeds(nodes), prev_symbols), n_buckets
            )

        return apply_in_chunks(assign_buckets, self.node, self.earlier[0])


class Branches:
    """One bucket's retained contexts and their counts, loaded from a ``fit_branches`` record."""

    def __init__(self, record: dict):
        (keys, self._total, self._variety, weight_idx, _), (symbols, counts) = (
            unpack_arrays(record)
        )
        nodes = np.repeat(np.arange(len(keys)), self._variety * (weight_idx > 0))
        self._keys = KeyIndex(keys)
        self._pairs = KeyIndex(pair_keys(symbols, nodes))
        self._counts = np.append(counts, 0)
        self._weight = np.take((0, *WEIGHTS), weight_idx)

    def probability(
        self, occurrences: BranchOccurrences, backoff_probs: np.ndarray
    ) -> np.ndarray:
        """Interpolate branch probabilities with ``backoff_probs`` from the broadcast contexts."""
        return apply_in_chunks(
            self._probability,
            occurrences.symbol,
            occurrences.node,
            occurrences.earlier,
            backoff_probs,
        )

    def n_retained(self) -> int:
        return np.count_nonzero(self._weight)

    def _probability(
        self,
        symbols: np.ndarray,
        suffixes: np.ndarray,
        history: np.ndarray,
        backoff_probs: np.ndarray,
    ) -> np.ndarray:
        probs = backoff_probs.copy()
        idx = np.arange(len(backoff_probs))
        keys = _node_hash_seeds(suffixes)
        for row in history:
            extendable = np.flatnonzero((prev_symbols := row.take(idx)) != 0)
            idx = idx.take(extendable)
            keys = _extend_hashes(keys.take(extendable), prev_symbols.take(extendable))
            nodes = self._keys.find(keys)
            found = np.flatnonzero(nodes >= 0)
            idx = idx.take(found)
            keys = keys.take(found)
            nodes = nodes.take(found)
            counts = self._counts[self._pairs.find(pair_keys(symbols.take(idx), nodes))]
            backoff_probs = probs.take(idx)
            context_probs = compute_discounted_probabilities(
                counts,
                self._total.take(nodes),
                self._variety.take(nodes),
                backoff_probs,
                0,
            )
            probs[idx] = backoff_probs + self._weight.take(nodes) * (
                context_probs - backoff_probs
            )
        return probs


def count_branches(
    occurrences: BranchOccurrences, min_count: int
) -> tuple[dict, BranchOccurrences]:
    """Count transitions for each context with at least ``min_count`` occurrences in a bucket.

    Returns a packed record for ``fit_branches`` and the suffix-count lookups it needs: one
    occurrence of each token that follows a branch more than once. The record holds the contexts,
    their transitions in context order, and the index of each repeated transition's backoff
    transition. Transitions of a branch's shortest context point to themselves.
    """
    idx = np.arange(len(occurrences.symbol))
    keys = _node_hash_seeds(occurrences.node)
    contexts, transitions, backoff_links = [], [], []
    nodes = backoff_idx = idx
    for depth, prev_symbols in enumerate(occurrences.earlier):
        keys = apply_in_chunks(_extend_hashes, keys, prev_symbols.take(idx))
        codes, unique_idx = numbered(keys)
        totals = np.bincount(codes)
        frequent = np.flatnonzero(totals >= min_count)
        frequent = frequent[prev_symbols[idx[unique_idx[frequent]]] != 0]
        context_hashes = keys[unique_idx[frequent]].view(np.int64)
        parents = nodes[unique_idx[frequent]]
        codes = _build_inverse_index(frequent, len(totals)).take(codes)
        keep_idx = np.flatnonzero(codes >= 0)
        idx = idx.take(keep_idx)
        keys = keys.take(keep_idx)
        backoff_idx = backoff_idx.take(keep_idx)
        nodes = codes.take(keep_idx).astype(np.int64)

        codes, unique_idx = numbered(pair_keys(occurrences.symbol.take(idx), nodes))
        order = stable_argsort(nodes.take(unique_idx))
        freqs = np.bincount(codes).take(order)
        unique_idx = unique_idx.take(order)
        n_distinct = np.bincount(nodes.take(unique_idx))
        repeats = np.flatnonzero(freqs > 1)
        if depth == 0:
            lookups = occurrences.take(idx[unique_idx[repeats]])._replace(
                owner=np.arange(len(repeats))[None]
            )
            lookups.earlier[1:] = 0
        link_offset = sum(map(len, backoff_links))
        backoff_links.append(
            backoff_idx[unique_idx[repeats]] if depth else lookups.owner[0]
        )
        backoff_idx = link_offset + _build_inverse_index(
            order[repeats], len(order)
        ).take(codes)
        nodes += sum(level.shape[1] for level in contexts)
        depths = np.full_like(frequent, depth)
        contexts.append(
            np.stack(
                [
                    context_hashes,
                    totals[frequent],
                    n_distinct,
                    parents * (depth > 0),
                    depths,
                ]
            )
        )
        transitions.append(
            np.stack([occurrences.symbol.take(idx.take(unique_idx)), freqs])
        )
    return pack_arrays(map(np.hstack, [contexts, transitions, backoff_links])), lookups


def fit_branches(
    record: dict,
    lookups: Iterable[BranchOccurrences],
    tree: Tree,
    min_divergence: float,
) -> dict:
    """Fit and prune the contexts from ``count_branches``, given its lookups with counts filled in.

    Returns a packed record with the retained contexts, their ancestors, and the transition counts
    of the retained contexts.
    """
    (
        (context_hashes, totals, n_distinct, parents, depths),
        transitions,
        (backoff_links,),
    ) = unpack_arrays(record)
    probs = np.zeros(len(backoff_links))
    weight_idx = np.zeros_like(depths)
    for batch in lookups:
        probs[batch.owner[0]] = tree.probability(
            batch.symbol, batch.node, batch.counts, left_out=1
        )

    levels = [level for _, level in groups(depths)]
    n_counts = 0
    n_repeats = 0
    for level in levels:
        nodes = np.repeat(level, n_distinct[level])
        symbols, freqs = transitions[:, n_counts : n_counts + len(nodes)]
        counts = Pairs(symbols, nodes, freqs)
        _, nodes, freqs = counts.take(freqs > 1)
        repeats = slice(n_repeats, n_repeats + len(freqs))
        backoff_probs = probs[backoff_links[repeats]]
        gain_nodes, gains = compute_likelihood_gains(
            counts, backoff_probs, totals, n_distinct
        )
        total_gains = np.array(
            [np.bincount(gain_nodes - level[0], row) for row in gains]
        )
        weight_idx[level] = np.where(
            total_gains.max(axis=0) >= min_divergence, total_gains.argmax(axis=0) + 1, 0
        )
        context_probs = compute_discounted_probabilities(
            freqs, totals[nodes], n_distinct[nodes], backoff_probs, left_out=1
        )
        probs[repeats] = backoff_probs + np.take((0, *WEIGHTS), weight_idx[nodes]) * (
            context_probs - backoff_probs
        )
        n_counts = n_counts + len(symbols)
        n_repeats = repeats.stop

    keep_mask = weight_idx > 0
    for level in reversed(levels[1:]):
        keep_mask[parents[level[keep_mask[level]]]] = True
    contexts = np.stack([context_hashes, totals, n_distinct, weight_idx, depths])[
        :, keep_mask
    ]
    return pack_arrays(
        [contexts, transitions.compress(np.repeat(weight_idx > 0, n_distinct), axis=1)]
    )


def get_retained_branch_hashes(record: dict) -> np.ndarray:
    """Return the hashes of the branches in a ``fit_branches`` record."""
    (keys, *_, depths), _ = unpack_arrays(record)
    return keys[depths == 0].view(np.uint64)


def get_bitmap_positions(
    branch_hashes: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each branch's word index and bit mask in a bitmap of 64-bit words."""
    return hash_to_bucket(branch_hashes, n_words), (
        np.uint64(1) << (branch_hashes & 63)
    ).view(np.int64)


def pack_arrays(arrays: Iterable[np.ndarray]) -> dict:
    """Serialize arrays that mix small integers and hashes into a ``PACKED_SCHEMA`` record."""
    arrays = list(map(np.atleast_2d, arrays))
    values = np.concatenate([array.ravel() for array in arrays], dtype="<i8")
    narrow = _clip_to_uint16(values)
    return {
        "shapes": [size for array in arrays for size in array.shape],
        "narrow": zstandard.compress(
            np.array([narrow, narrow >> 8], np.uint8).tobytes(), 1
        ),
        "wide": zstandard.compress(
            values.compress(narrow == _OVERFLOW_SENTINEL).tobytes(), 1
        ),
    }


def unpack_arrays(record: dict) -> list[np.ndarray]:
    """Deserialize a ``pack_arrays`` record into a list of 2-D arrays."""
    low, high = np.frombuffer(zstandard.decompress(record["narrow"]), np.uint8).reshape(
        2, -1
    )
    narrow = high.astype(np.uint16) << 8 | low
    values = narrow.astype(np.int64)
    wide = np.frombuffer(zstandard.decompress(record["wide"]), "<i8")
    values[np.flatnonzero(narrow == _OVERFLOW_SENTINEL)] = wide
    shapes = np.asarray(record["shapes"]).reshape(-1, 2)
    return list(
        map(np.reshape, np.split(values, np.cumsum(shapes.prod(axis=1))), shapes)
    )


def _clip_to_uint16(numbers: np.ndarray) -> np.ndarray:
    return np.minimum(numbers.view(np.uint64), _OVERFLOW_SENTINEL).astype(np.uint16)


def _node_hash_seeds(nodes: np.ndarray) -> np.ndarray:
    """Return hash seeds spaced so that adding a frequent word's symbol never causes a collision."""
    return nodes.view(np.uint64) * GOLDEN_RATIO_64


def _extend_hashes(keys: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return mix64(keys + symbols.view(np.uint64))


def _build_inverse_index(selected_ids: np.ndarray, size: int) -> np.ndarray:
    """Map each ID in ``range(size)`` to its position in ``selected_ids``, or -1 if absent."""
    positions = np.full(size, -1, np.int32)
    positions[selected_ids] = np.arange(len(selected_ids))
    return positions
