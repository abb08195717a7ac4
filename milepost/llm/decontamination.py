"""Detect and remove benchmark contamination in training documents.

Text is split into words on ASCII punctuation, space and control characters, with A-Z lowercased.
Every n-gram of ``window`` words in a benchmark item is added to a hash index; a shorter item is a
single window. The index is broadcast, so documents are scanned without a shuffle. Each match is
verified word by word, so hash collisions cannot cause false positives.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.frames import (
    BroadcastValue,
    annotate,
    join_lookup,
    restore_columns,
    replace_spans,
    set_aside,
    text_digest,
)
from milepost.llm.words import (
    NOT_ALPHANUMERIC,
    Words,
    mix64,
    concat_ranges,
    sorted_distinct,
    split_words,
    window_hashes,
)
from milepost.operators.joins import union_all
from milepost.operators.ordering import ChunkedWindow
from milepost.sources.scratch import measured, stage

WINDOW = 13

# Bytes of benchmark text per broadcast. A larger benchmark requires one scan per shard.
SHARD_BYTES = 16 << 20

_WORD = re.compile(f"[^{re.escape(NOT_ALPHANUMERIC.decode())}]+")
_HITS = "n_words bigint, hit_spans array<struct<start: int, end: int>>, item_ids array<string>"
_FILTER_SLOTS_PER_WINDOW = 8


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_percent: float = 5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add columns describing the overlap of each ``text`` with ``benchmark``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. The added columns are ``n_words``,
    ``hit_spans`` (sorted word index ranges, end exclusive), ``n_hit`` (matched word count),
    ``item_ids`` (sorted as strings) and ``contaminated`` (at least one word and at least
    ``min_percent`` of all words match). Items without words never match, rows sharing an id count
    as one item, and items with a null id can match but are omitted from ``item_ids``.
    """
    shards = _shard_benchmark(benchmark, shard_bytes)
    scanned = _scan(docs, shards[0], window)
    if len(shards) > 1:
        scanned = _merge_shard_hits(scanned, docs.select("text"), shards[1:], window)
    n_hit = F.col("n_hit")
    return scanned.withColumn(
        "n_hit", _count_covered_words(F.col("hit_spans"))
    ).withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents flagged by ``find_contamination`` and return the rest unchanged."""
    scanned = find_contamination(set_aside(docs, "text"), benchmark, **options)
    return restore_columns(scanned.filter("NOT contaminated"), docs)


def remove_hit_spans(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return all documents with matched spans removed from ``text``. Nulls are preserved."""

    def remove_spans(text: str | None, spans: list[dict]) -> str | None:
        if not spans:
            return text
        words = [word.span() for word in _WORD.finditer(text)]
        char_spans = [
            (words[span["start"]][0], words[span["end"] - 1][1]) for span in spans
        ]
        return replace_spans(text, char_spans, "")

    def clean_batch(texts: pa.Array, spans: pa.Array) -> dict:
        return {"text": list(map(remove_spans, texts.to_pylist(), spans.to_pylist()))}

    scanned = find_contamination(set_aside(docs, "text"), benchmark, **options)
    return restore_columns(
        annotate(scanned, clean_batch, "text string", "hit_spans"), docs
    )


class _WindowIndex:
    """Index from distinct benchmark windows of one width to their items, sorted by hash."""

    def __init__(self, items: Words, starts: np.ndarray, width: int):
        hashes = window_hashes(mix64(items.codes), width)[starts]
        order = np.argsort(hashes)
        hashes, starts = hashes[order], starts[order]
        is_new = np.arange(len(starts)) == 0
        for offset in range(width):
            is_new[1:] |= np.diff(items.codes[starts + offset]) != 0

        self.width, self.codes = width, items.codes
        self.hashes = hashes[is_new]
        self.starts = starts[is_new].astype(np.int32)
        self.items = items.owners()[starts].astype(np.int32)
        self.item_bounds = np.append(np.flatnonzero(is_new), len(starts)).astype(
            np.int32
        )
        # Most document windows do not match; this prefilter rejects them with a single lookup.
        self.mask = (
            1 << (_FILTER_SLOTS_PER_WINDOW * len(self.hashes)).bit_length()
        ) - 1
        self.is_taken = np.zeros(self.mask + 1, bool)
        self.is_taken[self.hashes & self.mask] = True

    def find(
        self, codes: np.ndarray, remaining: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ascending start positions of matches in ``codes`` and their window indices."""
        hashes = window_hashes(mix64(codes), self.width)
        positions = np.flatnonzero(self.is_taken[hashes & self.mask])
        positions = positions[remaining[positions] >= self.width]
        left = np.searchsorted(self.hashes, hashes[positions], "left")
        right = np.searchsorted(self.hashes, hashes[positions], "right")
        positions = np.repeat(positions, right - left)
        windows = concat_ranges(left, right)
        for offset in range(self.width):
            is_match = (
                codes[positions + offset] == self.codes[self.starts[windows] + offset]
            )
            positions = positions[is_match]
            windows = windows[is_match]
        return positions, windows

    def items_with(self, windows: np.ndarray) -> list[int]:
        windows = sorted_distinct(windows)
        entries = concat_ranges(
            self.item_bounds[windows], self.item_bounds[windows + 1]
        )
        return sorted_distinct(self.items[entries]).tolist()


@dataclass
class _BenchmarkIndex:
    vocabulary: pa.Array
    item_ids: list[str | None]
    window_sets: list[_WindowIndex]

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _BenchmarkIndex:
        words = split_words(
            items["text"].combine_chunks(), NOT_ALPHANUMERIC, lower=True
        )
        widths = np.minimum(words.counts(), window)[words.owners()]
        is_window_start = words.remaining() >= widths
        window_sets = [
            _WindowIndex(
                words, np.flatnonzero(is_window_start & (widths == width)), width
            )
            for width in sorted_distinct(widths).tolist()
        ]
        return cls(words.vocabulary, items["item_id"].to_pylist(), window_sets)

    def scan(self, texts: pa.Array) -> dict:
        words = split_words(texts, NOT_ALPHANUMERIC, lower=True)
        benchmark_codes = (
            pc.index_in(words.vocabulary, self.vocabulary).fill_null(-1).to_numpy()
        )
        codes = benchmark_codes[words.codes]
        remaining = words.remaining()
        is_hit = np.zeros(len(codes), bool)
        items = [set() for _ in range(len(texts))]
        for window_set in self.window_sets:
            positions, windows = window_set.find(codes, remaining)
            is_hit |= words.covered(positions, window_set.width)
            bounds = np.searchsorted(positions, words.bounds)
            for row in np.flatnonzero(np.diff(bounds)):
                items[row].update(
                    window_set.items_with(windows[bounds[row] : bounds[row + 1]])
                )

        def get_hit_spans(row: int) -> list[tuple[int, int]]:
            hit_mask = is_hit[words.bounds[row] : words.bounds[row + 1]]
            edges = np.flatnonzero(
                np.diff(hit_mask, prepend=False, append=False)
            ).tolist()
            return list(zip(edges[::2], edges[1::2]))

        return {
            "n_words": words.counts(),
            "hit_spans": [
                get_hit_spans(row) if hits else [] for row, hits in enumerate(items)
            ],
            "item_ids": [
                sorted({self.item_ids[item] for item in hits} - {None})
                for hits in items
            ],
        }


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Split the benchmark into shards that exceed ``shard_bytes`` by at most one item."""
    size = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .filter("text != ''")
        .distinct()
    )
    items, n_items, n_bytes = measured(items, F.count("*"), F.sum(size), keep=stage)
    if (n_bytes or 0) <= shard_bytes:
        return [items]
    items = items.withColumn("draw", F.xxhash64("item_id", "text"))
    cumulative = ChunkedWindow(items, [], ["draw"], n_items).running(
        items, filled=(F.sum, size)
    )
    items = stage(
        cumulative.withColumn("shard", F.floor((F.col("filled") - size) / shard_bytes))
    )
    return [
        items.filter(F.col("shard") == shard)
        for shard in range(-(-n_bytes // shard_bytes))
    ]


def _scan(docs: DataFrame, shard: DataFrame, window: int) -> DataFrame:
    index = BroadcastValue(
        docs.sparkSession,
        _BenchmarkIndex.of(shard.select("item_id", "text").toArrow(), window),
    )
    return annotate(docs, lambda texts: index.get().scan(texts), _HITS)


def _merge_shard_hits(
    scanned: DataFrame, texts: DataFrame, shards: list[DataFrame], window: int
) -> DataFrame:
    """Scan against each remaining shard, stage only the hits, and merge them into ``scanned``."""
    shard_hits = [
        stage(
            _scan(texts, shard, window)
            .filter("size(hit_spans) > 0")
            .select(text_digest().alias("digest"), "hit_spans", "item_ids")
            .distinct()
        )
        for shard in shards
    ]
    array_columns = ["hit_spans", "item_ids"]
    hits_struct = F.struct(
        *(F.flatten(F.collect_list(name)).alias(name) for name in array_columns)
    )
    extra_hits = (
        union_all(shard_hits).groupBy("digest").agg(hits_struct.alias("_more_hits"))
    )
    merged = {
        name: F.sort_array(
            F.array_union(name, F.coalesce(F.col("_more_hits")[name], F.array()))
        )
        for name in array_columns
    }
    return (
        join_lookup(scanned, text_digest(), extra_hits)
        .withColumns(merged)
        .drop("_more_hits")
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by sorted spans, counting overlaps once."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        n_words = acc["words"] + end - F.greatest(acc["end"], span["start"])
        return F.struct(n_words.alias("words"), end.alias("end"))

    initial = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(spans, initial, merge_span)["words"].cast("bigint")
