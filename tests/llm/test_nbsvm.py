import random

import numpy as np
import pyarrow as pa
import pytest

from milepost.llm import nbsvm, queries
from tests.llm import by_hand
from tests.llm.support import documents, junk, prose
from tests.support import create_df, collect_sorted_rows

_RNG = random.Random(0)
LABELS = [(n, int(n % 4 > 0)) for n in range(400)]
TEXTS = [
    (prose if label else junk)(_RNG, _RNG.randrange(20, 120)) for _, label in LABELS
]


def test_coordinate_descent_maximizes_margin():
    """The points -1 and 3 are the support vectors, so the decision boundary lies at 1."""
    points = [-5.0, -1.0, 3.0, 9.0]
    signs = np.array([-1, -1, 1, 1])
    vectors = [(np.array([0]), np.array([point])) for point in points]
    weights = nbsvm.dual_coordinate_descent(vectors, signs, 1, cost=100, tolerance=1e-9)
    assert weights == pytest.approx([0.5, -0.5], abs=1e-6)


def test_coordinate_descent_minimizes_hinge_objective_on_overlapping_classes():
    rng = np.random.default_rng(0)
    signs = rng.choice([-1, 1], 60)
    points = rng.normal(signs[:, None] * 0.5, 1, (60, 3))
    vectors = [(np.arange(3), point) for point in points]
    weights = nbsvm.dual_coordinate_descent(vectors, signs, 3, 0.5, 5000, 1e-8)

    def objective(w):
        return (
            w @ w / 2 + 0.5 * np.maximum(1 - signs * (points @ w[:3] + w[3]), 0).sum()
        )

    assert objective(weights) <= min(
        map(objective, weights + rng.normal(0, 0.01, (500, 4)))
    )


def test_fits_on_bounded_sample_but_computes_ratios_from_all_labels(spark):
    docs_df = documents(spark, TEXTS)
    labels_df = create_df(spark, LABELS[:300], "doc_id bigint, label int")
    classifier = nbsvm.fit_classifier(docs_df, labels_df, max_rows=120)
    doc_indices, features = nbsvm.ngram_features(pa.array(TEXTS[:300]))
    counts = np.zeros((2, nbsvm.FEATURES), int)
    np.add.at(counts, (np.sign(doc_indices % 4), features), 1)
    assert np.array_equal(classifier.ratios, nbsvm.log_count_ratios(counts))
    predictions = collect_sorted_rows(
        nbsvm.classify(docs_df, classifier).select("doc_id", "predicted")
    )
    assert predictions[300:] == LABELS[300:]

    sample = nbsvm._sample_training_rows(
        docs_df.join(labels_df, "doc_id"), max_rows=120, max_bytes=5000
    ).collect()
    assert 4000 < sum(len(row.text) for row in sample) <= 5000


def test_scores_are_independent_of_held_out_labels_and_partitioning(spark):
    flipped_labels = [
        (doc_id, label ^ by_hand.held_out(doc_id, 5)) for doc_id, label in LABELS
    ]
    baseline_df, flipped_df = (
        queries.with_quality(
            documents(spark, TEXTS).repartition(n_partitions),
            create_df(spark, labels, "doc_id bigint, quality int"),
        )
        for labels, n_partitions in ((LABELS, 1), (flipped_labels, 5))
    )
    assert collect_sorted_rows(baseline_df) == collect_sorted_rows(flipped_df)


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.5, 0.5), (LABELS[1::4], 0.9, 1)]
)
def test_accepts_all_documents_when_trained_without_negative_examples(
    spark, labels, low, high
):
    docs_df = documents(spark, [*TEXTS, None])
    classifier = nbsvm.fit_classifier(
        docs_df, create_df(spark, labels, "doc_id bigint, label int")
    )
    assert all(
        low <= row.score <= high
        for row in nbsvm.classify(docs_df, classifier).collect()
    )
