"""Vectorised tokenisation and hashing for batches of texts, avoiding per-word loops in tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Sets of separator bytes. Each includes the line feed.
LINE_FEED = b"\n"
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Words of up to this many bytes use the vectorised hash, which reads eight bytes at a time.
_SHORT_WORD_BYTES = 64
_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self.codes))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word integer ``values`` for each text."""
        return np.diff(
            np.cumulative_sum(values, dtype=np.int64, include_initial=True)[self.bounds]
        )

    def covered(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of the words covered by the windows that begin at ``starts``."""
        mask = np.zeros(len(self.codes), bool)
        for offset in range(width):
            mask[starts + offset] = True
        return mask


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
) -> Words:
    """Split texts on runs of ASCII ``separators``. ``lower`` lowercases only A to Z."""
    texts = (pc.ascii_lower(texts) if lower else texts).cast(pa.binary()).fill_null(b"")
    data = LINE_FEED.join([*texts.to_numpy(zero_copy_only=False), b""])
    text_starts = np.cumulative_sum(
        pc.binary_length(texts).to_numpy() + 1, include_initial=True
    )

    in_word = data.translate(bytes(byte not in separators for byte in range(256)))
    edges = np.flatnonzero(np.diff(np.frombuffer(in_word, bool), prepend=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.cumulative_sum(ends - starts, include_initial=True)
    words = pa.LargeStringArray.from_buffers(
        len(starts),
        pa.py_buffer(offsets),
        pa.py_buffer(data.translate(None, separators)),
    ).dictionary_encode()
    return Words(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, text_starts)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split on ``WHITE_SPACE`` and return the word hashes and the offsets delimiting each text."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    data = LINE_FEED.join([*texts.to_numpy(zero_copy_only=False), 8 * LINE_FEED])
    text_starts = np.cumulative_sum(
        pc.binary_length(texts).to_numpy() + 1, include_initial=True
    )

    octets = np.frombuffer(data, np.uint8)
    in_word = (octets != ord(" ")) & ((octets < ord("\t")) | (octets > ord("\r")))
    edges = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = edges[::2].copy()
    sizes = edges[1::2] - edges[::2]
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def read_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return uint64_view[positions] & _BYTE_MASKS[np.minimum(remaining_bytes, 8)]

    hashes = mix64(sizes.view(np.uint64) * GOLDEN_RATIO_64 + read_blocks(starts, sizes))
    active, offset = np.flatnonzero(sizes > 8), 8
    while len(active) and offset < _SHORT_WORD_BYTES:
        remaining_bytes = sizes[active] - offset
        hashes[active] = mix64(
            hashes[active] + read_blocks(starts[active] + offset, remaining_bytes)
        )
        active, offset = active.compress(remaining_bytes > 8), offset + 8
    long_words = (
        data[start : start + size] for start, size in zip(starts[active], sizes[active])
    )
    hashes[active] = np.fromiter(
        map(xxh3_64_intdigest, long_words), np.uint64, len(active)
    )
    return hashes, np.searchsorted(starts, text_starts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so any subset of the output bits can be used as a hash."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return one hash per sliding window of ``width`` consecutive hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    windows = np.full(n_windows, width, np.uint64)
    for offset in range(width):
        windows *= GOLDEN_RATIO_64
        windows += hashes[offset : offset + n_windows]
    return mix64(windows)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_starts(values)]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, end)`` for each pair of ``starts`` and ``ends``."""
    lengths = ends - starts
    return np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(lengths.sum())
