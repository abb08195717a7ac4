import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from milepost.llm import suffix_tree
from milepost.llm.branches import Branches, BranchOccurrences
from milepost.llm.contexts import Transitions
from milepost.llm.pair_counts import Pairs, iter_cells, pack, unpack
from milepost.llm.suffix_tree import (
    WEIGHTS,
    _build_scoring_cells,
    fit_suffix_tree,
    score_texts,
)
from milepost.llm.waves import MultiPassShuffle
from tests.llm import by_hand
from tests.llm.support import documents
from tests.support import TempFileTracker, collect_sorted_rows

OPTIONS = {"max_length": 3, "min_count": 8, "min_divergence": 2.0}


def sentences(seed, count):
    """Generate random sentences in which the word before "x y" determines the word after it."""
    rng = random.Random(seed)

    def generate_phrase():
        return rng.choice(["a x y b", "c x y d", "e", "F", f"rare{rng.randrange(150)}"])

    return [
        " ".join(generate_phrase() for _ in range(rng.randrange(8)))
        for _ in range(count)
    ]


TRAINING_TEXTS = [*sentences(0, 300), None]


@pytest.fixture(scope="module")
def model(spark):
    return fit_suffix_tree(
        documents(spark, TRAINING_TEXTS), bucket_bytes=300, **OPTIONS
    )


@pytest.fixture(scope="module")
def plain_model():
    return by_hand.SuffixTree(TRAINING_TEXTS, WEIGHTS, **OPTIONS)


@pytest.mark.parametrize("common_share", [1e-6, 0.01, 1])
def test_scores_match_reference(spark, model, plain_model, common_share):
    texts = [*sentences(1, 60), *TRAINING_TEXTS[-20:], "x y unknown a x y d", "y b"]
    scored_rows = sorted(
        score_texts(documents(spark, texts), model, common_share).collect()
    )
    assert [row.score for row in scored_rows] == pytest.approx(
        list(map(plain_model.score, texts))
    )


@pytest.mark.parametrize(
    ("min_share", "common_share"), [(0.02, 0.01), (0.09, 1), (1, 1e-6)]
)
def test_scores_include_contexts_too_rare_to_broadcast(
    spark, plain_model, min_share, common_share
):
    options = {"min_share": min_share, "common_share": common_share, **OPTIONS}
    model = fit_suffix_tree(
        documents(spark, TRAINING_TEXTS), bucket_bytes=300, **options
    )
    texts = [*sentences(1, 60), *TRAINING_TEXTS[-20:], "x y unknown a x y d", "y b"]
    scored_rows = sorted(
        score_texts(documents(spark, texts), model, common_share).collect()
    )
    assert [row.score for row in scored_rows] == pytest.approx(
        list(map(plain_model.score, texts))
    )

    n_bucketed = sum(Branches(cell).n_retained() for cell in model.branches.collect())
    n_retained = sum(weight > 0 for weight in plain_model.weight.values())
    assert 0 < n_bucketed == n_retained - (model.tree.weight > 0).sum()
    assert len(model.tree.weight) <= 1 + OPTIONS["max_length"] / min_share


@pytest.mark.parametrize(
    "context", [(), ("\n",), ("x", "y"), ("a", "x", "y"), ("e", "rare1")]
)
def test_probabilities_sum_to_one_for_each_context(plain_model, context):
    symbols = [*plain_model.counts[()], "an unknown word"]
    assert sum(
        plain_model.chance(context, symbol) for symbol in symbols
    ) == pytest.approx(1)


def test_retains_only_contexts_with_information_gain_over_suffix(model, plain_model):
    retained = {context for context, weight in plain_model.weight.items() if weight}
    assert {("a", "x", "y"), ("c", "x", "y"), ("x",)} <= retained and (
        "x",
        "y",
    ) not in retained
    assert (model.tree.weight > 0).sum() == len(retained) < len(model.tree.weight) / 3


def test_scoring_uses_three_word_context(spark, model):
    likely, unlikely = sorted(
        score_texts(documents(spark, ["a x y b", "a x y d"]), model).collect()
    )
    assert likely.score > unlikely.score + 1


def test_scores_are_independent_of_partitioning_and_duplicates(spark, model):
    docs_df = documents(spark, TRAINING_TEXTS[:40])
    baseline_rows = collect_sorted_rows(
        score_texts(docs_df.coalesce(1), model, common_share=0.01)
    )
    duplicated_scores_df = score_texts(
        docs_df.union(docs_df).repartition(7), model, common_share=0.01
    )
    assert collect_sorted_rows(duplicated_scores_df) == collect_sorted_rows(
        baseline_rows * 2
    )


def test_multi_pass_run_cleans_up_intermediate_tables_and_shuffle_files(
    spark, plain_model
):
    docs_df = documents(spark, TRAINING_TEXTS)
    temp_files = TempFileTracker(spark)
    text_bytes = sum(len(text or "") for text in TRAINING_TEXTS)
    bucket_bytes = text_bytes // (4 * spark.sparkContext.defaultParallelism)
    options = {"min_share": 0.02, "common_share": 0.01, **OPTIONS}
    model = fit_suffix_tree(docs_df, bucket_bytes=bucket_bytes, **options)
    scored_df = score_texts(docs_df, model, common_share=0.01)

    scores = [row.score for row in sorted(scored_df.collect())]
    assert scores == pytest.approx(list(map(plain_model.score, TRAINING_TEXTS)))
    assert not temp_files.tables(model.transitions, model.branches, scored_df)
    assert not temp_files.shuffles()


def test_fit_looks_up_repeated_transitions_once_and_skips_singletons(
    spark, monkeypatch
):
    texts = [*30 * ["a b"], *(f"a once{i}" for i in range(30))]
    original_lookup = suffix_tree._looked_up
    lookup_counts = []

    def spy_lookup(df, *args):
        cells = iter_cells(df.filter("NOT is_stored").toArrow().to_batches())
        lookup_counts.extend(
            len(occurrences.symbol) for occurrences in BranchOccurrences.gathered(cells)
        )
        return original_lookup(df, *args)

    monkeypatch.setattr(suffix_tree, "_looked_up", spy_lookup)
    model = fit_suffix_tree(
        documents(spark, texts), min_share=1, common_share=1, **OPTIONS
    )
    monkeypatch.undo()
    # Only three transitions repeat: start -> "a", "a" -> "b" and "b" -> end.
    assert sum(lookup_counts) == 3

    reference_model = by_hand.SuffixTree(texts, WEIGHTS, **OPTIONS)
    scored_rows = sorted(score_texts(documents(spark, texts), model).collect())
    assert [row.score for row in scored_rows] == pytest.approx(
        list(map(reference_model.score, texts))
    )


@pytest.mark.parametrize("max_length", [1, 2, 5])
def test_scores_match_reference_across_branch_depths(spark, max_length):
    options = OPTIONS | {"max_length": max_length}
    docs_df = documents(spark, TRAINING_TEXTS)
    reference_model = by_hand.SuffixTree(TRAINING_TEXTS, WEIGHTS, **options)
    scored_rows = sorted(
        score_texts(
            docs_df, fit_suffix_tree(docs_df, min_share=0.09, **options)
        ).collect()
    )
    assert [row.score for row in scored_rows] == pytest.approx(
        list(map(reference_model.score, TRAINING_TEXTS))
    )


def test_each_task_uses_at_most_one_python_worker(spark, monkeypatch, capsys):
    docs_df = documents(spark, TRAINING_TEXTS)
    stage_plans = []
    original_map_in_arrow = type(docs_df).mapInArrow

    def spy_map_in_arrow(df, *args):
        df.explain()
        stage_plans.append(capsys.readouterr().out.split("Exchange")[0])
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(type(docs_df), "mapInArrow", spy_map_in_arrow)
    score_texts(docs_df, fit_suffix_tree(docs_df, min_share=0.02, **OPTIONS))
    assert stage_plans and not [plan for plan in stage_plans if "InArrow" in plan]


def test_build_scoring_cells_has_bounded_peak_memory_per_token(model):
    texts = sentences(2, 20_000)
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    local_transitions = Transitions(model.tree, Pairs.joined([]))
    bitmap = np.full(8, 0xFFFFFFFF)
    tracemalloc.start()
    try:
        n_cells = sum(
            1
            for _ in _build_scoring_cells(
                batch, 0, local_transitions, bitmap, max_length=4, n_buckets=64
            )
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        n_cells > 1 and peak_bytes / sum(len(text.split()) + 1 for text in texts) < 100
    )


def test_each_shuffle_pass_has_one_partition_per_core(spark):
    n_cores = spark.sparkContext.defaultParallelism
    shuffle = MultiPassShuffle(spark, ["bucket"], 15 * n_cores)
    shuffle.put(spark.range(15 * n_cores).toDF("bucket"))
    assert {pass_df.rdd.getNumPartitions() for pass_df in shuffle.take("bucket")} == {
        n_cores
    }


def test_pack_unpack_round_trip_for_all_integer_widths():
    for values in (
        [],
        [0],
        [255, 1],
        [256],
        [1 << 16, 3],
        [1 << 32],
        [-1, 5],
        [-(1 << 63)],
    ):
        assert unpack(pack(np.array(values, np.int64))).tolist() == values
