"""Array-backed probabilistic suffix tree and its smoothed next-token distributions."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from milepost.llm.frames import text_slices
from milepost.llm.keys import (
    KeyIndex,
    hash_to_bucket,
    apply_in_chunks,
    numbered,
    stable_argsort,
)
from milepost.llm.pair_counts import Pairs
from milepost.llm.words import mix64, hash_words

# Additive smoothing at the root, applied to every token plus one out-of-vocabulary token.
PSEUDO_COUNT = 0.1

# Absolute discount on each count of a non-root context. The freed mass backs off to its suffix.
DISCOUNT = 0.9

# Candidate interpolation weights for a context's own distribution against its suffix's.
WEIGHTS = (0.02, 0.1, 0.25, 0.45, 0.7, 0.9, 1.0)

# Hash of the end-of-text token, which also serves as the start token of the next text.
_END_SYMBOL = 0

# Bytes of text tokenized per chunk, sized so that the arrays stay in the CPU cache.
_CHUNK_BYTES = 1 << 18


class HashedTexts(NamedTuple):
    """Dictionary-encoded texts of ``counts`` tokens each. ``hashes[codes]`` is the token stream."""

    hashes: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> HashedTexts:
        """Hash and encode texts, giving frequent words small codes for better compression."""
        hashes, counts = _hash_tokens(texts)
        codes, unique_idx = numbered(hashes)
        order = stable_argsort(np.minimum(np.bincount(codes), 0xFFFF))[::-1]
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order))
        return cls(hashes[unique_idx[order]], ranks.take(codes), counts)


@dataclass(frozen=True)
class Tokens:
    """Each token's ``symbol`` and position in its text (``place``), and the token count per text."""

    symbol: np.ndarray
    place: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray, counts: np.ndarray) -> Tokens:
        positions = np.arange(len(symbols), dtype=np.int32)
        positions -= np.repeat((np.cumsum(counts) - counts).astype(np.int32), counts)
        return cls(symbols, positions, counts)


class Contexts:
    """A suffix tree in which each node's parent is its context without the earliest token.

    Node 0 is the empty context. The frequent ``words`` get symbol and node IDs starting at 1; any
    other word's symbol is its hash with the sign bit set. A longer context is stored in ``keys``
    as its parent and earliest symbol, packed in 32 bits each. Its node ID is its index in ``keys``.
    """

    def __init__(self, words: np.ndarray, keys: np.ndarray | None = None):
        self.words = np.sort(words)
        self.keys = np.arange(len(words) + 1) if keys is None else np.sort(keys)
        nodes = np.arange(len(self.keys))
        ancestor_levels = [nodes]
        while ancestor_levels[-1].any():
            ancestor_levels.append(self.keys[ancestor_levels[-1]] >> 32)
        self.length = np.count_nonzero(ancestor_levels, axis=0).astype(np.int32)
        self.depth = len(ancestor_levels) - 1
        # ``suffix[length, node]`` is the node's suffix of that length, or 0 if the node is shorter.
        self.suffix = np.zeros((max(self.depth, 1) + 1, len(nodes)), np.int64)
        for ancestors in ancestor_levels:
            self.suffix[self.length[ancestors], nodes] = ancestors
        self._words, self._keys = KeyIndex(self.words), KeyIndex(self.keys)

    def with_children(self, children: Pairs) -> Contexts:
        return Contexts(
            self.words, np.append(self.keys, children.node << 32 | children.symbol)
        )

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        word_ids = self._words.find(hashes) + 1
        return word_ids + (word_ids == 0) * hashes

    def tokens(self, texts: HashedTexts) -> Tokens:
        return Tokens.of(self.symbols(texts.hashes).take(texts.codes), texts.counts)

    def read(self, texts: pa.Array) -> Tokens:
        hashes, counts = _hash_tokens(texts)
        return Tokens.of(apply_in_chunks(self.symbols, hashes), counts)

    def longest(self, tokens: Tokens) -> np.ndarray:
        """Return the node of the longest matching context that precedes each token."""
        nodes = np.roll(tokens.symbol, 1)
        is_matched = np.maximum(nodes, 0, out=nodes) > 0
        for length in range(1, self.depth):
            idx, prev_symbols = _find_extension_candidates(tokens, is_matched, length)
            children = self._keys.find(nodes.take(idx) << 32 | prev_symbols)
            found = np.flatnonzero(children >= 0)
            idx = idx.take(found)
            is_matched = np.zeros_like(is_matched)
            nodes[idx], is_matched[idx] = children.take(found), True
        return nodes

    def possible_children(self, tokens: Tokens) -> Pairs:
        """Count candidate frequent contexts that are one token longer than the tree's depth."""
        nodes = self.longest(tokens)
        idx, prev_symbols = _find_extension_candidates(
            tokens, (self.length == self.depth).take(nodes), self.depth
        )
        return Pairs.counted(prev_symbols, nodes.take(idx))

    def transitions(self, texts: HashedTexts) -> Pairs:
        """Count tokens by symbol and longest matching context."""
        symbols = self.symbols(texts.hashes)
        nodes = self.longest(Tokens.of(symbols.take(texts.codes), texts.counts))
        counts = Pairs.counted(texts.codes, nodes)
        return counts._replace(symbol=symbols.take(counts.symbol))

    def with_suffix_counts(self, counts: Pairs) -> Pairs:
        """Roll up already ``summed`` transition counts to every suffix of their contexts.

        Root counts for frequent words are omitted, as they equal the totals of those words' nodes.
        """
        codes = np.cumsum(np.diff(counts.symbol, prepend=0) != 0)
        lengths, levels = self.length[counts.node], []
        for length, suffixes in enumerate(self.suffix):
            idx = np.flatnonzero(lengths >= length if length else counts.symbol < 0)
            level_counts = counts.take(idx)
            levels.append(
                level_counts._replace(node=suffixes[level_counts.node]).summed(
                    codes[idx]
                )
            )
        return Pairs.joined(levels)

    def buckets(self, transitions: Pairs, n_buckets: int) -> np.ndarray:
        """Assign transitions to buckets, co-locating the counts needed for smoothing.

        Frequent words are salted with the preceding word to reduce skew.
        """

        def assign_buckets(symbols: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            salt = (symbols > 0) * self.suffix[1].take(nodes)
            return hash_to_bucket(mix64(pair_keys(symbols, salt)), n_buckets)

        return apply_in_chunks(assign_buckets, transitions.symbol, transitions.node)


@dataclass
class Tree:
    """Per-node statistics: total and distinct next-token counts, and the interpolation weight.

    A node with a ``weight`` of 0 has the same distribution as its parent and is not a state.
    """

    contexts: Contexts
    train_tokens: int
    vocabulary_size: int
    total: np.ndarray
    variety: np.ndarray
    weight: np.ndarray

    def states(self) -> np.ndarray:
        """Return each node's longest retained suffix."""
        return np.where(
            self.weight[self.contexts.suffix] > 0, self.contexts.suffix, 0
        ).max(axis=0)

    def root_probability(self, counts: np.ndarray) -> np.ndarray:
        total_pseudo_count = PSEUDO_COUNT * (self.vocabulary_size + 1)
        return (counts + PSEUDO_COUNT) / (self.train_tokens + total_pseudo_count)

    def root_count(self, symbols: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.where(symbols < 0, counts[0], self.total[np.maximum(symbols, 0)])

    def probability(
        self,
        symbols: np.ndarray,
        nodes: np.ndarray,
        counts: np.ndarray,
        left_out: int = 0,
    ) -> np.ndarray:
        """Return the smoothed probabilities of transitions, given their ``suffix_counts``."""
        is_retained = self.weight > 0

        def score_chunk(
            symbols: np.ndarray, nodes: np.ndarray, counts: np.ndarray
        ) -> np.ndarray:
            probs = self.root_probability(self.root_count(symbols, counts) - left_out)
            for suffixes, freqs in zip(self.contexts.suffix[1:], counts[1:]):
                idx = np.flatnonzero(is_retained.take(states := suffixes.take(nodes)))
                states = states.take(idx)
                backoff_probs = probs.take(idx)
                totals = self.total.take(states)
                n_distinct = self.variety.take(states)
                context_probs = compute_discounted_probabilities(
                    freqs.take(idx), totals, n_distinct, backoff_probs, left_out
                )
                probs[idx] = backoff_probs + self.weight.take(states) * (
                    context_probs - backoff_probs
                )
            return probs

        return apply_in_chunks(score_chunk, symbols, nodes, counts)


class Transitions:
    """Probability lookup for a subset of a tree's transitions, each counted under all its suffixes.

    ``left_out=1`` gives leave-one-out estimates for training tokens.
    """

    def __init__(self, tree: Tree, counts: Pairs):
        self.tree = tree
        self._counts = np.append(counts.value, 0)
        self._keys = KeyIndex(pair_keys(counts.symbol, counts.node))
        self._is_retained = (tree.weight > 0)[tree.contexts.suffix]

    def count(self, symbols: np.ndarray, nodes: np.ndarray | int) -> np.ndarray:
        return self._counts[self._keys.find(pair_keys(symbols, nodes))]

    def suffix_counts(self, symbols: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Look up the counts that the tree does not store, with one row per suffix length.

        These are the root counts of rare words and the transition counts of retained suffixes.
        """
        suffix = self.tree.contexts.suffix
        rare_idx = np.flatnonzero(symbols < 0)
        counts = np.zeros((len(suffix), len(symbols)), np.int64)
        counts[0][rare_idx] = self.count(symbols.take(rare_idx), 0)
        for suffixes, is_retained, row in zip(
            suffix[1:], self._is_retained[1:], counts[1:]
        ):
            idx = np.flatnonzero(is_retained.take(nodes))
            row[idx] = self.count(symbols.take(idx), suffixes.take(nodes.take(idx)))
        return counts

    def probability(
        self, symbols: np.ndarray, nodes: np.ndarray, left_out: int = 0
    ) -> np.ndarray:
        return self.tree.probability(
            symbols, nodes, self.suffix_counts(symbols, nodes), left_out
        )

    def can_predict(self, symbols: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Return whether all counts needed to score each token are available.

        Assumes this subset contains every count above some threshold.
        """
        is_counted = self._keys.find(pair_keys(symbols, states)) >= 0
        return is_counted | ((states == 0) & (symbols > 0))


def pair_keys(symbols: np.ndarray, nodes: np.ndarray | int) -> np.ndarray:
    """Combine each (symbol, node) pair into a single integer key.

    Keys are exact for frequent words, and otherwise as collision-resistant as the word's hash.
    """
    return nodes << 32 ^ symbols


def compute_likelihood_gains(
    counts: Pairs, backoff_probs: np.ndarray, totals: np.ndarray, n_distinct: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return nodes (possibly repeated) and their log-likelihood gain over the suffix, per weight.

    ``backoff_probs`` holds the suffix's probabilities only for transitions with a count above 1.
    Under leave-one-out, a singleton gets a fixed fraction of its backoff probability, so its gain
    does not depend on that value.
    """
    _, nodes, freqs = counts.take(counts.value > 1)
    n_singletons = np.bincount(counts.node.compress(counts.value == 1))
    singleton_nodes = np.flatnonzero(n_singletons)
    ones = np.ones_like(singleton_nodes)
    nodes = np.append(nodes, singleton_nodes)
    backoff_probs = np.append(backoff_probs, ones)
    context_probs = compute_discounted_probabilities(
        np.append(freqs, ones),
        totals[nodes],
        n_distinct[nodes],
        backoff_probs,
        left_out=1,
    )
    n_tokens = np.append(freqs, n_singletons[singleton_nodes])
    return nodes, n_tokens * np.log1p(
        np.outer(WEIGHTS, context_probs / backoff_probs - 1)
    )


def compute_discounted_probabilities(
    counts: np.ndarray,
    totals: np.ndarray,
    n_distinct: np.ndarray,
    backoff_probs: np.ndarray,
    left_out: int,
) -> np.ndarray:
    """Apply absolute discounting, redistributing the freed mass according to ``backoff_probs``."""
    counts = counts - left_out
    backoff_mass = DISCOUNT * (n_distinct - left_out * (counts == 0))
    discounted_counts = np.maximum(counts - DISCOUNT, 0)
    return (discounted_counts + backoff_mass * backoff_probs) / (totals - left_out)


def _find_extension_candidates(
    tokens: Tokens, is_matched: np.ndarray, length: int
) -> tuple:
    """Return the indices of tokens whose context can be extended, and the symbols to prepend.

    Uses Apriori pruning: a context can only be frequent if both its prefix and its suffix are.
    """
    idx = np.flatnonzero(is_matched & np.roll(is_matched, 1) & (tokens.place >= length))
    return idx, tokens.symbol.take(idx - (length + 1))


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's hash with the sign bit set, and the token count per text."""
    parts = []
    for rows in text_slices(texts, _CHUNK_BYTES):
        hashes, bounds = hash_words(pc.ascii_lower(texts[rows]))
        hashes = np.insert(hashes, bounds[1:], _END_SYMBOL) | np.uint64(1 << 63)
        parts.append((hashes.view(np.int64), np.diff(bounds) + 1))
    return tuple(map(np.concatenate, zip(np.zeros((2, 0), np.int64), *parts)))
