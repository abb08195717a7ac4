"""Variable-order language model: a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Texts are tokenized on ASCII whitespace, with A-Z lowercased and an end-of-text token appended.

1. Every context that occurs at least ``min_count`` times is a candidate. Those that precede at
   least ``min_share`` of all tokens are broadcast (at most ``1 / min_share`` per length). The rest
   are evaluated and looked up in buckets (see ``branches``), so ``min_share`` affects how the work
   is distributed but not the scores.
2. Every token is counted after each of its candidate contexts. These counts and the vocabulary grow
   with the corpus; they stay distributed and are never pruned.
3. A context is retained if its next-token distribution diverges from its suffix's: its count times
   the leave-one-out estimate of the Kullback-Leibler divergence is at least ``min_divergence``.
   The same estimate selects the weight used to smooth it towards that suffix.
4. A token is scored in the state of its longest retained context.

Words, and transitions to rare words, are identified by 63-bit hashes. The training texts are staged
in hashed form during fitting. Tokens with their contexts are larger than the source text, so for a
large corpus they are shuffled to the buckets, and onwards, in multiple passes (see ``waves``).

No task runs more than one Python step. Each step needs its own worker, and executors keep and
rotate through all their workers, so one such task would raise memory use in every later stage.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from milepost.llm.branches import (
    PACKED_SCHEMA,
    Branches,
    BranchOccurrences,
    count_branches,
    fit_branches,
    get_bitmap_positions,
    get_retained_branch_hashes,
)
from milepost.llm.contexts import (
    WEIGHTS,
    Contexts,
    HashedTexts,
    Transitions,
    Tree,
    compute_likelihood_gains,
)
from milepost.llm.frames import (
    BroadcastValue,
    limit_arrow_batch_size,
    map_batches,
    text_slices,
)
from milepost.llm.keys import CHUNK_SIZE, hash_to_bucket, stable_argsort
from milepost.llm.pair_counts import (
    RAW_PARQUET_OPTIONS,
    CELL_SCHEMA,
    Pairs,
    iter_cells,
    collect_frequent_pairs,
    map_cells,
    pack,
    pack_symbols,
    sum_cells,
    unpack,
    unpack_symbols,
)
from milepost.llm.waves import MultiPassShuffle
from milepost.llm.words import mix64, run_starts
from milepost.operators.joins import union_all
from milepost.sources.scratch import release_staged, releasing_shuffles, stage

# Bytes of training text per bucket. A task holds one bucket's transitions in memory.
BUCKET_BYTES = 8 << 20

# Transitions covering at least this fraction of the tokens are broadcast to avoid bucket skew.
COMMON_SHARE = 1e-6

# Maximum size, in 64-bit words, of the bitmap used to avoid shuffling tokens to branches with no
# retained context. A denser bitmap filters out fewer tokens but does not affect the scores.
_MARK_WORDS = 1 << 20

# Maximum number of passes used to shuffle tokens to the buckets.
_MOST_PASSES = 3

# A task flushes its buffered cells to Spark once they exceed this many bytes.
_PENDING_BYTES = 1 << 20

# Fixed-point unit for log probabilities, which makes their sums independent of order.
_UNIT = 2.0**-32

# One slice of texts per row. Spark holds a file's rows in memory at once, so keep files small.
_HASHED = ", ".join(f"{name} binary" for name in HashedTexts._fields)
_SLICES_PER_FILE = 8

# Partial scores for the documents of one block. ``sums`` has four rows: delta-encoded document
# indices, unknown token counts, negated base scores and negated scores.
_SHARE = "block bigint, sums binary"

# Occurrences routed to their branch's ``home`` bucket, or first to the ``bucket`` with their counts.
_USES = f"bucket bigint, home bigint, {PACKED_SCHEMA}"

# Shuffle key columns, in the order a token is routed through them.
_STOPS = ["bucket", "home", "block"]


@dataclass(frozen=True)
class SuffixTreeModel:
    """The broadcast ``tree``, with ``transitions`` and ``branches`` staged as one cell per bucket.

    ``marks`` is a bitmap with a bit set for each branch that has a retained context. If every
    candidate is in ``tree``, both ``branches`` and ``marks`` are None.
    """

    tree: Tree
    transitions: DataFrame
    n_buckets: int
    max_length: int
    branches: DataFrame | None = None
    marks: np.ndarray | None = None
    bucket_bytes: int = BUCKET_BYTES


def fit_suffix_tree(
    docs: DataFrame,
    max_length: int = 3,
    min_share: float = 1e-5,
    min_count: int = 10,
    min_divergence: float = 2.0,
    bucket_bytes: int = BUCKET_BYTES,
    common_share: float = COMMON_SHARE,
) -> SuffixTreeModel:
    """Fit a suffix tree on the ``text`` column.

    A null text contributes only an end-of-text token, and duplicate rows are each counted.
    A candidate context has up to ``max_length`` tokens and occurs at least ``min_count`` times.
    ``min_divergence`` is in nats. Empty input gives a root-only model with an empty vocabulary.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    with releasing_shuffles(spark):
        n_buckets = _bucket_count(docs, bucket_bytes)
        texts = stage(
            _hash_texts(docs), maxRecordsPerFile=_SLICES_PER_FILE, **RAW_PARQUET_OPTIONS
        )
        vocabulary = stage(_count_words(texts, n_buckets))
        bucket_sizes = map_cells(
            vocabulary,
            lambda words: {"tokens": [words.value.sum()], "words": [len(words.value)]},
            "tokens bigint, words bigint",
        )
        train_tokens, vocabulary_size = (
            total or 0 for total in bucket_sizes.groupBy().sum().first()
        )
        min_count = max(min_count, 2)
        min_broadcast_count = max(math.ceil(min_share * train_tokens), min_count)
        contexts = Contexts(
            collect_frequent_pairs(vocabulary, min_broadcast_count).symbol
        )
        release_staged(vocabulary)
        for length in range(1, max_length):
            if contexts.depth == length:
                children = _find_frequent_children(
                    texts, contexts, n_buckets, min_broadcast_count
                )
                contexts = contexts.with_children(children)

        transitions = stage(_count_transitions(texts, contexts, n_buckets))
        n_nodes = len(contexts.keys)
        total, n_distinct = _sum_by_node(
            transitions, lambda counts: (counts.node, [counts.value, 1]), (2, n_nodes)
        ).astype(np.int64)
        tree = Tree(
            contexts,
            train_tokens,
            vocabulary_size,
            total,
            n_distinct,
            np.zeros(n_nodes),
        )
        for length in range(1, contexts.depth + 1):
            divergences = _compute_divergences(transitions, tree, length)
            is_retained = (contexts.length == length) & (
                divergences.max(axis=0) >= min_divergence
            )
            tree.weight[is_retained] = np.take(WEIGHTS, divergences.argmax(axis=0))[
                is_retained
            ]
        model = SuffixTreeModel(
            tree, transitions, n_buckets, max_length, bucket_bytes=bucket_bytes
        )
        if min_broadcast_count > min_count:
            branches = _fit_branch_buckets(
                texts, model, min_count, min_divergence, common_share
            )
            model = replace(
                model,
                branches=branches,
                marks=_build_branch_bitmap(branches, train_tokens),
            )
        release_staged(texts)
        return model


def score_texts(
    docs: DataFrame, model: SuffixTreeModel, common_share: float = COMMON_SHARE
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    Both scores are log10 probabilities of the whole text: ``base_score`` uses only the root, and
    ``score`` the full tree. Known tokens are those seen in training. A null text is scored as an
    empty one. Ids may be null or duplicated, and other columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    doc_id_type = docs.select("doc_id").dtypes[0][1]
    tree = BroadcastValue(docs.sparkSession, model.tree)
    bitmap = BroadcastValue(docs.sparkSession, model.marks)
    common = _broadcast_frequent_transitions(model, common_share)
    shuffle_schema = StructType.fromDDL(
        f"{CELL_SCHEMA}, home bigint, {PACKED_SCHEMA}, {_SHARE}, doc_ids array<{doc_id_type}>, n_tokens array<bigint>"
    )
    arrow_schema = to_arrow_schema(shuffle_schema)
    n_buckets = model.n_buckets
    max_length = model.max_length

    def route_tokens(batches):
        local_transitions = Transitions(tree.get(), common.get())
        blocks = (
            batch[rows] for batch in batches for rows in text_slices(batch["text"])
        )
        for block_id, block in enumerate(blocks, TaskContext.get().partitionId() << 32):
            rows = _build_scoring_cells(
                block, block_id, local_transitions, bitmap.get(), max_length, n_buckets
            )
            yield from _to_record_batches(
                (row | {"block": block_id} for row in rows), arrow_schema
            )

    def merge_scores(batches):
        for _, partial_scores in groupby(iter_cells(batches), itemgetter("block")):
            yield _merge_partial_scores(partial_scores)

    shuffle = MultiPassShuffle(docs.sparkSession, _STOPS, n_buckets)
    scored_dfs = []
    output_schema = f"doc_id {doc_id_type}, n_tokens bigint, n_known bigint, base_score double, score double"
    score_columns = [*StructType.fromDDL(_SHARE).names, "doc_ids", "n_tokens"]
    with releasing_shuffles(docs.sparkSession):
        n_passes = _pass_count(docs, _bucket_count(docs, model.bucket_bytes))
        for pass_index in range(n_passes):
            pass_docs = docs.where(
                f"pmod(xxhash64(doc_id, text), {n_passes}) = {pass_index}"
            )
            # Materialize so that a retried task cannot split the documents into different blocks.
            shuffle.put(
                map_batches(
                    pass_docs.select("doc_id", "text"), route_tokens, shuffle_schema
                )
            )
            for lookup_cells in shuffle.take("bucket", model.transitions):
                shuffle.put(_looked_up(lookup_cells, tree, n_buckets))
            if model.branches is not None:
                for branch_cells in shuffle.take("home", model.branches):
                    shuffle.put(_score_branch_tokens(branch_cells, tree))
            for score_cells in shuffle.take("block"):
                sorted_cells = score_cells.select(score_columns).sortWithinPartitions(
                    "block", F.isnull("doc_ids")
                )
                scored_dfs.append(
                    stage(map_batches(sorted_cells, merge_scores, output_schema))
                )
    return union_all(scored_dfs)


def _bucket_count(docs: DataFrame, bucket_bytes: int) -> int:
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(text_bytes / bucket_bytes), cores)


def _pass_count(docs: DataFrame, n_buckets: int) -> int:
    """Return the number of passes, limited so that each still has about one bucket per core."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return min(math.ceil(n_buckets / cores), _MOST_PASSES)


def _hash_texts(docs: DataFrame) -> DataFrame:
    def hash_batches(batches):
        for batch in batches:
            for rows in text_slices(batch["text"]):
                hashes, codes, counts = HashedTexts.of(batch["text"][rows])
                cell = [[pack_symbols(hashes)], [pack(codes)], [pack(counts)]]
                yield pa.record_batch(cell, HashedTexts._fields)

    return map_batches(docs.select("text"), hash_batches, _HASHED)


def _iter_hashed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[HashedTexts]:
    for hashes, codes, counts in map(dict.values, iter_cells(batches)):
        yield HashedTexts(unpack_symbols(hashes), unpack(codes), unpack(counts))


def _count(
    texts: DataFrame,
    count_fn: Callable[[HashedTexts], Pairs],
    bucket_fn: Callable[[Pairs], np.ndarray],
    finalize_fn: Callable[[Pairs], Pairs] | None = None,
) -> DataFrame:
    def count_and_partition(batches):
        for pairs in Pairs.gathered(map(count_fn, _iter_hashed_texts(batches))):
            if cells := [
                bucket_pairs.cell(bucket)
                for bucket, bucket_pairs in pairs.split(bucket_fn(pairs))
            ]:
                yield pa.RecordBatch.from_pylist(cells)

    return sum_cells(map_batches(texts, count_and_partition, CELL_SCHEMA), finalize_fn)


def _count_words(texts: DataFrame, n_buckets: int) -> DataFrame:
    def count_slice(hashed: HashedTexts) -> Pairs:
        return Pairs(
            hashed.hashes, np.zeros_like(hashed.hashes), np.bincount(hashed.codes)
        )

    return _count(texts, count_slice, lambda pairs: mix64(pairs.symbol) % n_buckets)


def _find_frequent_children(
    texts: DataFrame, contexts: Contexts, n_buckets: int, min_count: int
) -> Pairs:
    """Return the contexts one token longer, filtered by ``min_count`` in the aggregation step."""
    contexts_bc = BroadcastValue(texts.sparkSession, contexts)
    cells = _count(
        texts,
        lambda hashed: contexts_bc.get().possible_children(
            contexts_bc.get().tokens(hashed)
        ),
        lambda pairs: mix64(pairs.node << 32 | pairs.symbol) % n_buckets,
        lambda pairs: pairs.take(pairs.value >= min_count),
    )
    return Pairs.joined(map(Pairs.of_cell, iter_cells(cells.toArrow().to_batches())))


def _count_transitions(
    texts: DataFrame, contexts: Contexts, n_buckets: int
) -> DataFrame:
    contexts_bc = BroadcastValue(texts.sparkSession, contexts)
    return _count(
        texts,
        lambda hashed: contexts_bc.get().transitions(hashed),
        lambda pairs: contexts_bc.get().buckets(pairs, n_buckets),
        lambda pairs: contexts_bc.get().with_suffix_counts(pairs),
    )


def _sum_by_node(
    transitions: DataFrame, measure_fn: Callable, shape: tuple[int, int]
) -> np.ndarray:
    """Sum measures by node. ``measure_fn`` returns a bucket's nodes and each measure's values."""
    n_measures, n_nodes = shape
    columns = [f"measure_{i}" for i in range(n_measures)]

    def aggregate_bucket(counts: Pairs) -> dict:
        nodes, measures = measure_fn(counts)
        distinct_nodes = np.flatnonzero(np.bincount(nodes))
        sums = (
            np.bincount(nodes, np.broadcast_to(values, len(nodes)))
            for values in measures
        )
        return {"node": distinct_nodes} | {
            name: values[distinct_nodes].astype(float)
            for name, values in zip(columns, sums)
        }

    rows = (
        map_cells(
            transitions,
            aggregate_bucket,
            ", ".join(["node long", *(f"{n} double" for n in columns)]),
        )
        .groupBy("node")
        .agg(*(F.sum(name).alias(name) for name in columns))
        .toArrow()
    )
    sums = np.zeros((n_measures, n_nodes))
    sums[:, rows["node"].to_numpy()] = [rows[name].to_numpy() for name in columns]
    return sums


def _compute_divergences(transitions: DataFrame, tree: Tree, length: int) -> np.ndarray:
    """Return the log-likelihood gain over the suffix for each weight and node of this length."""
    tree_bc = BroadcastValue(transitions.sparkSession, tree)

    def compute_bucket_gains(counts: Pairs) -> tuple:
        tree = tree_bc.get()
        lengths = tree.contexts.length[counts.node]
        is_repeated = counts.value > 1
        suffix_transitions = Transitions(
            tree, counts.take(is_repeated & (lengths < length))
        )
        symbols, nodes, _ = counts.take(is_repeated & (lengths == length))
        suffix_probs = suffix_transitions.probability(symbols, nodes, left_out=1)
        return compute_likelihood_gains(
            counts.take(lengths == length), suffix_probs, tree.total, tree.variety
        )

    return _sum_by_node(
        transitions, compute_bucket_gains, (len(WEIGHTS), len(tree.weight))
    )


def _broadcast_frequent_transitions(
    model: SuffixTreeModel, common_share: float
) -> BroadcastValue:
    min_count = max(math.ceil(common_share * model.tree.train_tokens), 1)
    return BroadcastValue(
        model.transitions.sparkSession,
        collect_frequent_pairs(model.transitions, min_count),
    )


def _fit_branch_buckets(
    texts: DataFrame,
    model: SuffixTreeModel,
    min_count: int,
    min_divergence: float,
    common_share: float,
) -> DataFrame:
    """Return one staged cell of retained contexts per ``home`` bucket."""
    tree = BroadcastValue(texts.sparkSession, model.tree)
    common = _broadcast_frequent_transitions(model, common_share)
    shuffle = MultiPassShuffle(texts.sparkSession, _STOPS, model.n_buckets)
    branch_dfs = []
    for occurrences in _iter_occurrence_passes(
        texts, tree, model.max_length, model.n_buckets
    ):
        shuffle.put(
            _count_branch_contexts(
                occurrences, tree, common, min_count, model.n_buckets
            )
        )
    for lookup_cells in shuffle.take("bucket", model.transitions):
        shuffle.put(
            _looked_up(lookup_cells, tree, model.n_buckets).drop("block", "sums")
        )

    def fit_buckets(batches):
        for home_bucket, cells in groupby(iter_cells(batches), itemgetter("home")):
            cell = fit_branches(
                next(cells),
                BranchOccurrences.gathered(cells),
                tree.get(),
                min_divergence,
            )
            yield pa.RecordBatch.from_pylist([{"home": home_bucket} | cell])

    for cells in shuffle.take("home"):
        sorted_cells = cells.sortWithinPartitions("home", F.desc("has_contexts"))
        branch_dfs.append(
            stage(
                map_batches(sorted_cells, fit_buckets, f"home bigint, {PACKED_SCHEMA}")
            )
        )
    return union_all(branch_dfs)


def _iter_occurrence_passes(
    texts: DataFrame, tree: BroadcastValue, max_length: int, n_buckets: int
) -> Iterator[DataFrame]:
    """Yield the tokens that follow a branch, in passes that each cover complete home buckets."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(_USES))
    n_passes = _pass_count(texts, n_buckets)

    def extract_occurrences(hashed: HashedTexts, number: int) -> BranchOccurrences:
        bucket_mask = np.arange(n_buckets) * n_passes // n_buckets == number

        def is_in_pass(branches: np.ndarray) -> np.ndarray:
            return bucket_mask.take(hash_to_bucket(branches, n_buckets))

        contexts = tree.get().contexts
        tokens = contexts.tokens(hashed)
        return BranchOccurrences.of_tokens(
            tokens, contexts.longest(tokens), contexts, max_length, is_in_pass
        )[1]

    def route_batches(batches, number):
        slices = _iter_hashed_texts(batches)
        while parts := [
            extract_occurrences(hashed, number) for hashed in islice(slices, n_passes)
        ]:
            cells = _route_to_home_buckets(BranchOccurrences.joined(parts), n_buckets)
            parts.clear()
            yield from _to_record_batches(cells, arrow_schema)

    shuffle = MultiPassShuffle(texts.sparkSession, ["home"], n_buckets)
    for pass_index in range(n_passes):
        shuffle.put(
            map_batches(texts, partial(route_batches, number=pass_index), _USES).drop(
                "bucket"
            )
        )
        yield from shuffle.take("home")


def _count_branch_contexts(
    occurrences: DataFrame,
    tree: BroadcastValue,
    common: BroadcastValue,
    min_count: int,
    n_buckets: int,
) -> DataFrame:
    """Return each home bucket's ``has_contexts`` cell and the occurrences whose counts its fit needs."""
    output_schema = StructType.fromDDL(f"{_USES}, has_contexts boolean")
    arrow_schema = to_arrow_schema(output_schema)

    def count_contexts(batches):
        local_transitions = Transitions(tree.get(), common.get())
        for home_bucket, cells in groupby(iter_cells(batches), itemgetter("home")):
            cell, lookups = count_branches(BranchOccurrences.of_cells(cells), min_count)
            cell |= {"home": home_bucket, "has_contexts": True}
            yield from _to_record_batches(
                chain(
                    [cell], _route_occurrences(lookups, local_transitions, n_buckets)
                ),
                arrow_schema,
            )

    return map_batches(
        occurrences.sortWithinPartitions("home"), count_contexts, output_schema
    )


def _build_branch_bitmap(branches: DataFrame, train_tokens: int) -> np.ndarray:
    n_words = min(train_tokens // 64 + 1, _MARK_WORDS)

    def compute_bit_positions(batches):
        for cell in iter_cells(batches):
            words, bits = get_bitmap_positions(
                get_retained_branch_hashes(cell), n_words
            )
            yield pa.record_batch({"word": words, "bits": bits})

    rows = map_batches(branches, compute_bit_positions, "word bigint, bits bigint")
    rows = rows.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    bitmap = np.zeros(n_words, np.int64)
    bitmap[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return bitmap


def _to_record_batches(
    cells: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield cells in small batches, since each batch is copied several times on transfer to the JVM."""
    rows, buffered_bytes = [], 0
    for cell in cells:
        rows.append(cell)
        buffered_bytes += sum(
            len(value) for value in cell.values() if isinstance(value, bytes)
        )
        if buffered_bytes > _PENDING_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def _route_to_home_buckets(
    occurrences: BranchOccurrences, n_buckets: int
) -> Iterator[dict]:
    return occurrences.cells("home", occurrences.homes(n_buckets))


def _route_occurrences(
    occurrences: BranchOccurrences, local_transitions: Transitions, n_buckets: int
) -> Iterator[dict]:
    """Yield ``_USES`` cells. Occurrences whose counts are local go directly to their home bucket."""
    states = local_transitions.tree.states()[occurrences.node]
    is_local = local_transitions.can_predict(occurrences.symbol, states)
    yield from _route_to_home_buckets(
        _attach_counts(occurrences.take(is_local), local_transitions), n_buckets
    )
    remote_occurrences = occurrences.take(~is_local)
    lookup_keys = Pairs(remote_occurrences.symbol, states.compress(~is_local), None)
    yield from remote_occurrences.cells(
        "bucket", local_transitions.tree.contexts.buckets(lookup_keys, n_buckets)
    )


def _attach_counts(
    occurrences: BranchOccurrences, transitions: Transitions
) -> BranchOccurrences:
    """Attach suffix counts, omitting the maximum length since a node with a branch is always shorter."""
    return occurrences._replace(
        counts=transitions.suffix_counts(occurrences.symbol, occurrences.node)[
            : len(occurrences.earlier)
        ]
    )


def _looked_up(asked: DataFrame, tree: BroadcastValue, n_buckets: int) -> DataFrame:
    """Return branch occurrences with counts, keyed by ``home``, and partial scores for other tokens.

    Within each bucket, the stored counts (if any) are sorted first.
    """
    output_schema = StructType.fromDDL(f"home bigint, {PACKED_SCHEMA}, {_SHARE}")
    arrow_schema = to_arrow_schema(output_schema)

    def look_up_counts(batches):
        for _, cells in groupby(iter_cells(batches), itemgetter("bucket")):
            first = next(cells)
            if first["is_stored"]:
                transitions = Transitions(tree.get(), Pairs.of_cell(first))
            else:
                transitions = Transitions(tree.get(), Pairs.joined([]))
                cells = chain([first], cells)
            for is_branch, group in groupby(
                cells, lambda cell: cell["narrow"] is not None
            ):
                results = (
                    _attach_counts_and_route(group, transitions, n_buckets)
                    if is_branch
                    else _score_cells(group, transitions)
                )
                yield from (
                    pa.RecordBatch.from_pylist(rows, arrow_schema) for rows in results
                )

    cells = asked.drop("home", "sums", "doc_ids", "n_tokens")
    sorted_cells = cells.sortWithinPartitions(
        "bucket", F.desc("is_stored"), F.isnotnull("narrow")
    )
    return map_batches(sorted_cells, look_up_counts, output_schema)


def _attach_counts_and_route(
    cells: Iterator[dict], transitions: Transitions, n_buckets: int
) -> Iterator[list[dict]]:
    for occurrences in BranchOccurrences.gathered(cells):
        yield list(
            _route_to_home_buckets(_attach_counts(occurrences, transitions), n_buckets)
        )


def _score_branch_tokens(branch_cells: DataFrame, tree: BroadcastValue) -> DataFrame:
    """Return partial scores for tokens that follow a branch. A bucket's contexts, if any, sort first."""

    def score_buckets(batches):
        for _, cells in groupby(iter_cells(batches), itemgetter("home")):
            first = next(cells)
            branches = Branches(first) if first["is_stored"] else None
            for occurrences in BranchOccurrences.gathered(
                cells if branches else chain([first], cells)
            ):
                probs = tree.get().probability(
                    occurrences.symbol, occurrences.node, occurrences.counts
                )
                probs = branches.probability(occurrences, probs) if branches else probs
                counts = tree.get().root_count(occurrences.symbol, occurrences.counts)
                yield pa.RecordBatch.from_pylist(
                    _sum_token_scores(*occurrences.owner, counts, probs, tree.get())
                )

    cells = branch_cells.select(
        "home", "is_stored", *StructType.fromDDL(PACKED_SCHEMA).names
    )
    return map_batches(
        cells.sortWithinPartitions("home", F.desc("is_stored")), score_buckets, _SHARE
    )


def _build_scoring_cells(
    block: pa.RecordBatch,
    number: int,
    local_transitions: Transitions,
    marks: np.ndarray | None,
    max_length: int,
    n_buckets: int,
) -> Iterator[dict]:
    """Yield a block's document ids, branch occurrences, local partial scores and remote lookups."""
    n_tokens, occurrences, pairs = _split_by_branch_bitmap(
        block["text"], number, local_transitions.tree, marks, max_length
    )
    yield {"doc_ids": block["doc_id"].to_pylist(), "n_tokens": n_tokens}
    if occurrences is not None:
        yield from _route_occurrences(occurrences, local_transitions, n_buckets)
    del occurrences

    is_local = local_transitions.can_predict(pairs.symbol, pairs.node)
    subset = pairs.take(is_local)
    yield from _compute_partial_scores(
        np.full_like(subset.value, number), subset, local_transitions
    )

    pairs = pairs.take(~is_local)
    for bucket, subset in pairs.split(
        local_transitions.tree.contexts.buckets(pairs, n_buckets)
    ):
        yield subset.cell(bucket)


def _split_by_branch_bitmap(
    texts: pa.Array, block: int, tree: Tree, marks: np.ndarray | None, max_length: int
) -> tuple[np.ndarray, BranchOccurrences | None, Pairs]:
    """Return per-text token counts, tokens whose branch is in the bitmap, and the rest with their states."""

    def is_in_bitmap(branches: np.ndarray) -> np.ndarray:
        words, bits = get_bitmap_positions(branches, len(marks))
        return (marks[words] & bits) != 0

    tokens = tree.contexts.read(texts)
    nodes = tree.contexts.longest(tokens)
    doc_indices = np.repeat(np.arange(len(texts)), tokens.counts)
    if marks is None:
        return (
            tokens.counts,
            None,
            Pairs(tokens.symbol, tree.states()[nodes], doc_indices),
        )
    positions, occurrences = BranchOccurrences.of_tokens(
        tokens, nodes, tree.contexts, max_length, is_in_bitmap
    )
    occurrences = occurrences._replace(
        owner=np.stack([np.full_like(positions, block), doc_indices[positions]])
    )
    is_unmatched = np.ones(len(nodes), bool)
    is_unmatched[positions] = False
    unmatched = Pairs(tokens.symbol, nodes, doc_indices).take(is_unmatched)
    return (
        tokens.counts,
        occurrences,
        unmatched._replace(node=tree.states()[unmatched.node]),
    )


def _score_cells(
    cells: Iterator[dict], transitions: Transitions
) -> Iterator[list[dict]]:
    """Yield partial scores for the cells' tokens, batching small cells into one lookup."""
    blocks, parts, n_buffered = [], [], 0
    for cell in cells:
        parts.append(Pairs.of_cell(cell))
        blocks.append(np.full_like(parts[-1].value, cell["block"]))
        n_buffered += len(blocks[-1])
        if n_buffered > CHUNK_SIZE:
            yield _compute_partial_scores(
                np.concatenate(blocks), Pairs.joined(parts), transitions
            )
            blocks, parts, n_buffered = [], [], 0
    if parts:
        yield _compute_partial_scores(
            np.concatenate(blocks), Pairs.joined(parts), transitions
        )


def _compute_partial_scores(
    blocks: np.ndarray, pairs: Pairs, transitions: Transitions
) -> list[dict]:
    """Score tokens as ``_SHARE`` rows. ``pairs.value`` holds each token's document index."""
    tree = transitions.tree
    counts = transitions.suffix_counts(pairs.symbol, pairs.node)
    probs = tree.probability(pairs.symbol, pairs.node, counts)
    return _sum_token_scores(
        blocks, pairs.value, tree.root_count(pairs.symbol, counts), probs, tree
    )


def _sum_token_scores(
    blocks: np.ndarray,
    documents: np.ndarray,
    counts: np.ndarray,
    probs: np.ndarray,
    tree: Tree,
) -> list[dict]:
    """Sum scores by document into ``_SHARE`` rows, given each token's root count and tree probability."""
    block_starts = run_starts(blocks)
    block_offsets = pd.factorize(blocks[block_starts])[0] * (
        documents.max(initial=0) + 1
    )
    doc_keys = (
        np.repeat(block_offsets, np.diff(block_starts, append=len(blocks))) + documents
    )
    order = stable_argsort(doc_keys)
    doc_starts = run_starts(doc_keys.take(order))

    likelihoods = tree.root_probability(counts), probs
    terms = [
        counts == 0,
        *(np.rint(np.log10(likelihood) / -_UNIT) for likelihood in likelihoods),
    ]
    sums = [
        np.add.reduceat(values.take(order).astype(np.int64), doc_starts)
        for values in terms
    ]
    blocks, rows = blocks[order[doc_starts]], np.stack(
        [documents[order[doc_starts]], *sums]
    )
    rows[0, 1:] -= rows[0, :-1] * (blocks[1:] == blocks[:-1])
    return [
        {"block": blocks[start], "sums": pack(rows[:, start:end].ravel())}
        for start, end in pairwise([*run_starts(blocks), len(blocks)])
    ]


def _merge_partial_scores(partial_scores: Iterator[dict]) -> pa.RecordBatch:
    """Sum one block's partial scores by document. The first row must hold the document ids."""
    header = next(partial_scores)
    doc_ids = header["doc_ids"]
    n_tokens = header["n_tokens"].to_numpy()
    sums = np.zeros((3, len(doc_ids)), np.int64)
    for cell in partial_scores:
        rows = unpack(cell["sums"]).reshape(4, -1)
        sums[:, np.cumsum(rows[0])] += rows[1:]
    n_unknown, (base_score, score) = sums[0], -sums[1:]
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "n_tokens": n_tokens,
            "n_known": n_tokens - n_unknown,
            "base_score": base_score * _UNIT,
            "score": score * _UNIT,
        }
    )
