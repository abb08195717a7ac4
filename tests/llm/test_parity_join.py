import random
from collections import Counter
from fractions import Fraction
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.llm import parity_join
from milepost.llm.parity_sketch import SketchScheme, Sketcher
from milepost.settings import TILE_ROWS
from tests.llm import by_hand
from tests.llm.support import documents, apply_random_edits, prose
from tests.support import assert_same_rows, collect_sorted_rows


def numbered(start, end):
    return " ".join(map(str, range(start, end)))


def generate_near_duplicates():
    """Generate near-duplicates of varying similarity, sized near band boundaries, and texts sharing boilerplate."""
    rng = random.Random(0)
    boilerplate, texts = prose(rng, 50), []
    for size in (6, 19, 35, 68, 131):
        base_text = prose(rng, size)
        for _ in range(14):
            words = apply_random_edits(
                rng, base_text, rng.randrange(1 + size // 25)
            ).split()
            texts.append(" ".join(words[rng.randrange(1 + size // 6) :]))
    texts += [f"{boilerplate} {prose(rng, rng.randrange(12))}" for _ in range(40)]
    return list(enumerate(texts))


@settings(deadline=None)
@given(
    size=st.integers(1, 300),
    shift=st.integers(0, 30),
    growth=st.integers(0, 60),
    percent=st.sampled_from([30, 80, 85, 100]),
)
def test_sketches_have_no_false_negatives(size, shift, growth, percent):
    left = set(range(size))
    right = set(range(shift, shift + size + growth))
    texts = pa.array([numbered(0, size), numbered(shift, shift + size + growth)])
    scheme = SketchScheme(1, Fraction(percent, 100))
    baseline_sketches = Sketcher(scheme, np.zeros(0, np.int64), np.zeros(0, np.int64))(
        texts
    )
    frequent_keys = baseline_sketches["rare"][0][-1][::2]
    sketches = Sketcher(scheme, frequent_keys, np.arange(len(frequent_keys)) + 1)(texts)
    if 100 * len(left & right) >= percent * len(left | right):
        band_indices = [
            bands.index(len(right).bit_length()) for bands in sketches["band"]
        ]
        bits, rare_keys, common_keys = (
            [band_values[i] for band_values, i in zip(sketches[column], band_indices)]
            for column in ("bits", "rare", "common")
        )
        assert set(rare_keys[0]) & set(rare_keys[1]) or set(common_keys[0]) & set(
            common_keys[1]
        )
        hamming = (
            int.from_bytes(bits[0], "big") ^ int.from_bytes(bits[1], "big")
        ).bit_count()
        assert (
            hamming
            <= len(left ^ right)
            <= scheme.max_difference(len(left) + len(right))
        )


@pytest.mark.parametrize(
    ("session", "width", "threshold"), [("spark", 5, 0.8), ("splitting_spark", 4, 0.85)]
)
def test_components_match_reference(request, session, width, threshold):
    docs_df = documents(request.getfixturevalue(session), generate_near_duplicates())
    result_df = parity_join.jaccard_components(docs_df, width, threshold)
    assert_same_rows(
        result_df,
        list(by_hand.components(generate_near_duplicates(), width, threshold)),
    )


def test_returns_all_links_between_distinct_texts(splitting_spark):
    distinct_docs = sorted(
        {
            text: (doc_id, text)
            for doc_id, text in reversed(generate_near_duplicates())
        }.values()
    )
    expected = [
        (distinct_docs[a][0], distinct_docs[b][0])
        for a, b in by_hand.links(distinct_docs, 5, 0.8)
    ]
    assert_same_rows(
        parity_join.jaccard_links(
            documents(splitting_spark, generate_near_duplicates())
        ),
        expected,
    )


def test_link_counts_match_reference(spark):
    rows = [
        *generate_near_duplicates(),
        *generate_near_duplicates()[:3],
        (500, ""),
        (501, ""),
        (502, None),
    ]
    n_links = Counter(chain.from_iterable(by_hand.links(rows, 5, 0.8)))
    components = by_hand.components(rows, 5, 0.8)
    expected = [(*row, n_links[i]) for i, row in enumerate(components)]
    assert_same_rows(parity_join.jaccard_link_counts(documents(spark, rows)), expected)


def test_counts_links_in_large_cluster_without_materializing_pairs(spark, monkeypatch):
    session = spark.newSession()
    rng = random.Random(2)
    session.conf.set(TILE_ROWS.key, 25)
    base_text = prose(rng, 120)
    texts = [apply_random_edits(rng, base_text, rng.randrange(1, 3)) for _ in range(90)]
    rows = list(enumerate([*texts, *texts[:5], "a b", "A  b", "a b c"]))
    n_links = Counter(chain.from_iterable(by_hand.links(rows, 5, 0.8)))
    monkeypatch.delattr(parity_join._SimilarityJoin, "links")
    result_df = parity_join.jaccard_link_counts(documents(session, rows)).select(
        "doc_id", "n_links"
    )
    assert_same_rows(result_df, [(doc_id, n_links[doc_id]) for doc_id, _ in rows])


def test_link_counts_are_empty_for_empty_input(spark):
    assert parity_join.jaccard_link_counts(documents(spark, [])).isEmpty()


def test_threshold_is_inclusive_and_components_are_transitive(spark):
    texts = [
        numbered(0, 17),
        numbered(0, 20),
        numbered(3, 20),
        numbered(50, 66),
        numbered(50, 69),
    ]
    result_df = parity_join.jaccard_components(documents(spark, texts), 1, 0.85)
    assert [row[2] for row in collect_sorted_rows(result_df)] == [0, 0, 0, 3, 4]


def test_deduplicating_large_cluster_verifies_few_candidate_pairs(spark, monkeypatch):
    session = spark.newSession()
    rng = random.Random(1)
    session.conf.set(TILE_ROWS.key, 100)
    base_text = prose(rng, 200)
    original_verify = parity_join._SimilarityJoin.verified
    candidate_counts = []

    def count_and_verify(join, pairs_df):
        candidate_counts.append(pairs_df.distinct().count())
        return original_verify(join, pairs_df)

    monkeypatch.setattr(parity_join._SimilarityJoin, "verified", count_and_verify)
    near_duplicates_df = documents(
        session, [apply_random_edits(rng, base_text, 1) for _ in range(1000)]
    )
    assert collect_sorted_rows(
        parity_join.drop_near_duplicates(near_duplicates_df).select("doc_id")
    ) == [(0,)]
    assert sum(candidate_counts) < 20 * 1000


def test_deduplication_keeps_one_row_per_component_and_all_empty_texts(spark):
    rows = [
        (None, "a b"),
        (7, "A  b"),
        (7, "A  b"),
        (9, "a b"),
        (1, ""),
        (1, ""),
        (2, None),
        (3, "c"),
    ]
    deduplicated_df = parity_join.drop_near_duplicates(documents(spark, rows))
    assert collect_sorted_rows(deduplicated_df) == [
        (1, ""),
        (1, ""),
        (2, None),
        (3, "c"),
        (7, "A  b"),
    ]
