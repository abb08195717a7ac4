"""Parity sketches of shingle sets, used to bound Jaccard similarity.

A sketch is an array of 64-bit segments. Each shingle is XORed into one segment, where it flips one
of 16 parity bits and adds 48 check bits from its hash. Shingles common to two sets cancel out, so:

- the Hamming distance of the parity bits is at most the size of the symmetric difference;
- if that size is at most d, at most d segments differ. Any d + 1 segments therefore include a
  match, and if both sets select their first d + 1 in the same global order, they share a selected
  segment (prefix filtering).

Sets are compared within size bands. Each band spans one power of two to the next and has a fixed
sketch length.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from milepost.llm.words import (
    GOLDEN_RATIO_64,
    run_starts,
    sorted_distinct,
    split_words,
    hash_strings,
    window_hashes,
)

PARITY_BITS = 16

# Ratio of total segments to selected segments. The surplus allows skipping segments that contain
# only boilerplate.
_CHOICE = 2

# Number of shingles per batch when computing intersection sizes.
_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class SketchScheme:
    """Links sets of ``width``-word shingles whose Jaccard similarity is at least ``threshold``."""

    width: int
    threshold: Fraction

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = split_words(texts, lower=True)
        word_hashes = hash_strings(words.vocabulary)[words.codes]
        shingle_hashes = window_hashes(word_hashes, self.width)

        def get_shingles(start: int, end: int) -> np.ndarray:
            if end - start >= self.width:
                return sorted_distinct(shingle_hashes[start : end - self.width + 1])
            return window_hashes(word_hashes[start:end], max(end - start, 1))

        return [
            get_shingles(start, end) for start, end in pairwise(words.bounds.tolist())
        ]

    def are_linked(self, left_text: bytes, right_text: bytes) -> bool:
        """Test exact Jaccard similarity on unhashed shingles. Both texts must contain words."""
        left = self._spelled_shingles(left_text)
        right = self._spelled_shingles(right_text)
        overlap = len(left & right)
        return overlap >= self.threshold * (len(left) + len(right) - overlap)

    def link_matrix(
        self, texts: pa.Array, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        """Test exact Jaccard similarity of ``rows`` against ``columns``, excluding self-pairs."""
        shingles, text_ids = self._numbered_shingles(texts)
        sizes = np.bincount(text_ids, minlength=len(texts))
        is_shared = np.bincount(shingles)[shingles] > 1
        shingles = pd.factorize(shingles[is_shared])[0]
        text_ids = text_ids[is_shared]
        batch_ids, offsets = np.divmod(shingles, _SHINGLE_BATCH_SIZE)
        overlaps = np.zeros((len(rows), len(columns)), np.int64)
        for start, end in pairwise([*run_starts(batch_ids), len(batch_ids)]):
            incidence = np.zeros((len(texts), offsets[end - 1] + 1), np.float32)
            incidence[text_ids[start:end], offsets[start:end]] = 1
            overlaps += (incidence[rows] @ incidence[columns].T).astype(np.int64)
        numerator, denominator = self.threshold.as_integer_ratio()
        union_sizes = sizes[rows, None] + sizes[columns] - overlaps
        return (denominator * overlaps >= numerator * union_sizes) & (
            rows[:, None] != columns
        )

    def max_difference(self, total_size):
        """Return the maximum symmetric difference of two linked sets, given their summed sizes."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return total_size * (denominator - numerator) // (denominator + numerator)

    def bands(self, size: int) -> range:
        """Return a set's own band and the bands of any larger sets it could match.

        The extra bands are needed because a pair is compared in the band of its larger set.
        """
        return range(
            max(size.bit_length(), 1), self._largest_partner(size).bit_length() + 1
        )

    def sketch(self, shingles: np.ndarray, band: int) -> np.ndarray:
        # Round up to a multiple of four so that the parity bits fill whole 64-bit words.
        n_segments = -(-_CHOICE * (self.max_difference(2 << band) + 1) // 4) * 4
        masks = (
            shingles >> PARITY_BITS << PARITY_BITS
            | np.uint64(1) << shingles % PARITY_BITS
        )
        segments = np.zeros(n_segments, np.uint64)
        np.bitwise_xor.at(
            segments, ((shingles >> 32) * n_segments >> 32).view(np.int64), masks
        )
        return segments

    def picks(self, size: int, band: int) -> int:
        """Return the prefix length that guarantees a shared segment with every matching set."""
        return (
            self.max_difference(size + min(self._largest_partner(size), 1 << band)) + 1
        )

    def _largest_partner(self, size: int) -> int:
        return size * self.threshold.denominator // self.threshold.numerator

    def _numbered_shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted, distinct (shingle id, text id) pairs, factorized on words, not hashes."""
        words = split_words(texts, lower=True)
        remaining = words.remaining()
        text_ids = words.owners()
        starts = np.flatnonzero(
            remaining >= np.minimum(words.counts(), self.width)[text_ids]
        )
        codes = np.pad(words.codes + 1, (0, self.width))
        shingles = np.zeros_like(starts)
        for offset in range(self.width):
            word_codes = np.where(remaining[starts] > offset, codes[starts + offset], 0)
            shingles = pd.factorize(shingles << 32 | word_codes)[0]
        return np.divmod(sorted_distinct(shingles << 32 | text_ids[starts]), 1 << 32)

    def _spelled_shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(zip(*(words[offset:] for offset in range(self.width)))) or {
            tuple(words)
        }


def compute_signatures(segments: np.ndarray, band: int) -> np.ndarray:
    """Compute a join key for each segment from its band, position and content."""
    positions = np.arange(band << 40, (band << 40) + len(segments), dtype=np.uint64)
    return (segments + positions * GOLDEN_RATIO_64).view(np.int64)


class Sketcher:
    """Sketches texts and selects segments by lowest frequency, then by most parity bits set."""

    def __init__(
        self, scheme: SketchScheme, signatures: np.ndarray, repeat_counts: np.ndarray
    ):
        self.scheme = scheme
        self.repeated = pd.Index(signatures)
        self.repeats = np.append(repeat_counts, 0)

    def __call__(self, texts: pa.Array) -> dict:
        sets = self.scheme.shingle_sets(texts)
        bands = [list(self.scheme.bands(len(shingles))) for shingles in sets]
        sketches = [
            [self._in_band(shingles, band) for band in text_bands]
            for shingles, text_bands in zip(sets, bands)
        ]
        return {"size": list(map(len, sets)), "band": bands} | {
            name: [
                [sketch[name] for sketch in text_sketches] for text_sketches in sketches
            ]
            for name in ("bits", "rare", "common")
        }

    def _in_band(self, shingles: np.ndarray, band: int) -> dict:
        segments = self.scheme.sketch(shingles, band)
        keys = compute_signatures(segments, band)
        bits = segments.astype("<u2")
        repeats = self.repeats[self.repeated.get_indexer(keys)]
        order = np.argsort(
            repeats * (PARITY_BITS + 1) - np.bitwise_count(bits), kind="stable"
        )
        prefix = order[: self.scheme.picks(len(shingles), band)]
        keys = keys[prefix]
        is_common = repeats[prefix] > 0
        return {
            "bits": bits.tobytes(),
            "rare": keys[~is_common],
            "common": keys[is_common],
        }


class Tile:
    """A batch of sketches from one band, compared in memory."""

    FAR = np.iinfo(np.int64).max

    def __init__(self, scheme: SketchScheme, rows: pa.Table):
        self.scheme = scheme
        self.nodes = rows["node"].to_numpy()
        self.sizes = rows["size"].to_numpy()
        self.bits = np.frombuffer(b"".join(rows["bits"].to_numpy()), np.uint64).reshape(
            len(rows), -1
        )

    def distances(self, row: int) -> np.ndarray:
        """Return each row's Hamming distance from ``row``, or ``FAR`` if it rules out a link."""
        distances = np.bitwise_count(self.bits ^ self.bits[row]).sum(
            axis=1, dtype=np.int64
        )
        max_distances = self.scheme.max_difference(self.sizes + self.sizes[row])
        return np.where(distances <= max_distances, distances, self.FAR)

    def closest_pairs(self) -> list[tuple[int, int]]:
        """Build a minimum spanning forest over the candidate row pairs using Prim's algorithm."""
        min_distances = np.full(len(self.nodes), self.FAR)
        nearest = np.zeros(len(self.nodes), int)
        unvisited = np.arange(1, len(self.nodes))
        row = 0
        pairs = []
        while len(unvisited):
            distances = self.distances(row)
            nearest[distances < min_distances] = row
            min_distances = np.minimum(min_distances, distances)
            row = unvisited[min_distances[unvisited].argmin()]
            unvisited = unvisited[unvisited != row]
            if min_distances[row] < self.FAR:
                pairs.append((nearest[row], row))
        return pairs

    def edges(self, pairs: list[tuple[int, int]]) -> pa.Table:
        endpoints = self.nodes[np.array(pairs, int).reshape(-1, 2)]
        return pa.table({"src": endpoints.min(axis=1), "dst": endpoints.max(axis=1)})
