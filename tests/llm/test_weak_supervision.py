import random

import pytest

from milepost.llm.weak_supervision import (
    DEFAULT_RULES,
    LabelingRule,
    fit_label_model,
    with_signals,
)
from tests.llm.support import documents, junk, prose
from tests.support import create_df

ACCURACIES = {"a": 0.95, "b": 0.85, "c": 0.75, "d": 0.6, "e": 0.52}
RULES = {name: LabelingRule(bad=f"NOT {name}", good=name) for name in ACCURACIES}


@pytest.fixture(scope="module")
def votes(spark):
    """Simulate rule votes with known accuracies and a 20% abstain rate; 70% of rows are good."""
    rng, rows = random.Random(0), []
    for _ in range(20_000):
        is_good = rng.random() < 0.7
        rule_votes = [
            is_good == (rng.random() < accuracy) for accuracy in ACCURACIES.values()
        ]
        rows.append(
            (is_good, *(vote if rng.random() < 0.8 else None for vote in rule_votes))
        )
    return create_df(
        spark, rows, ", ".join(f"{name} boolean" for name in ["is_good", *ACCURACIES])
    )


def test_accuracies_are_recovered_without_labels(votes):
    model = fit_label_model(votes.drop("is_good"), RULES)
    assert model.accuracies == pytest.approx(ACCURACIES, abs=0.015)
    assert model.good_share == pytest.approx(0.7, abs=0.015)
    rows = votes.withColumn("probability", model.probability()).collect()
    n_posterior_correct = sum((row.probability >= 0.5) == row.is_good for row in rows)
    n_veto_correct = sum((False not in row[1:6]) == row.is_good for row in rows)
    assert n_posterior_correct > 0.92 * len(rows) > 1.5 * n_veto_correct


def test_distributed_fit_matches_local_fit(votes):
    local, distributed = (
        fit_label_model(votes, RULES, 4, local_patterns=n) for n in (1000, 10)
    )
    assert distributed.accuracies == pytest.approx(local.accuracies)


@pytest.mark.parametrize("n_junk", [0, 50])
def test_single_failed_rule_does_not_reject_good_document(spark, n_junk):
    rng = random.Random(1)
    texts = [
        f"{prose(rng, 80)}\nchorus\nchorus\nchorus",
        *(prose(rng, 80) for _ in range(200)),
    ]
    signals = with_signals(
        documents(spark, texts + [junk(rng, 80) for _ in range(n_junk)])
    )
    probability = fit_label_model(signals).probability()
    rule = DEFAULT_RULES["repeated_lines"]
    rows = sorted(signals.select("doc_id", probability >= 0.5, rule.vote()).collect())
    assert rows[0][1:] == (True, -1)
    assert [row[1] for row in rows] == [True] * len(texts) + [False] * n_junk
