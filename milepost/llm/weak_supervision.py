"""Score document quality with weak supervision, treating rules as votes instead of hard filters.

Each labeling rule votes good, votes bad, or abstains. No ground-truth labels are needed:
expectation-maximisation (EM) estimates each rule's accuracy from the agreement between rules across
the corpus, and each document is scored by the posterior probability that it is good. A rule that
mostly disagrees with the others is down-weighted, so one spurious failure does not drop a document.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.frames import annotate
from milepost.llm.words import LINE_FEED, Words, sorted_distinct, split_words
from milepost.sources.scratch import stage

REPEAT_WINDOW = 5

# Maximum number of distinct vote patterns to fit on the driver. Above this, the fit runs on Spark.
MAX_LOCAL_PATTERNS = 200_000

# Each accuracy is smoothed with this many pseudo-votes at the prior accuracy, then clipped so that
# a rule's weight can be zero but never negative or infinite.
_PRIOR_VOTES, _PRIOR_ACCURACY = 10, 0.8
_ACCURACY_BOUNDS = 0.5, 0.99


@dataclass(frozen=True)
class LabelingRule:
    """A pair of SQL predicates. The rule abstains if neither holds; ``bad`` takes precedence."""

    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        return F.when(F.expr(self.bad), -1).when(F.expr(self.good), 1).otherwise(0)


DEFAULT_RULES = {
    "length": LabelingRule(bad="n_words < 10"),
    "word_length": LabelingRule(
        bad="word_chars < 2.5 * n_words OR word_chars > 12 * n_words"
    ),
    "symbols": LabelingRule(bad="n_symbols > 0.1 * n_words"),
    "shouting": LabelingRule(bad="n_upper_words > 0.5 * n_words"),
    "repeated_lines": LabelingRule(bad="n_dup_lines > 0.3 * n_lines"),
    "repeated_words": LabelingRule(bad="n_repeat_words > 0.2 * n_words"),
    "variety": LabelingRule(
        bad="n_words >= 20 AND n_distinct_words < 2 * sqrt(n_words)"
    ),
    "letters": LabelingRule(bad="n_letters < 0.7 * word_chars"),
    "plain_words": LabelingRule(
        bad="n_plain_words < 0.65 * n_words",
        good="n_plain_words > 0.8 * n_words AND n_distinct_words >= 2 * sqrt(n_words)",
    ),
    "function_words": LabelingRule(
        bad="n_words >= 30 AND n_short_words < 0.04 * n_words",
        good="n_short_words > 0.15 * n_words AND n_repeat_words < 0.5 * n_words",
    ),
    "sentences": LabelingRule(
        bad="n_words >= 100 AND n_sentences < 0.005 * n_words",
        good="n_sentences > 0.02 * n_words AND n_letters > 0.9 * word_chars"
        " AND n_repeat_words < 0.5 * n_words",
    ),
}

# Signals that count regex matches within words.
_COUNT_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_upper_words": r"^\P{Ll}*\p{Lu}\P{Ll}*$",
    "n_plain_words": r"""^["(¿¡«“]?\pL[\p{Ll}\p{Lo}\pM'’-]*[")»”]?[.,;:?!]?$""",
    "n_short_words": r"^\p{Ll}{1,3}$",
    "n_sentences": r"""\pL[")»”]?[.?!]$""",
}
_SIGNAL_COLUMNS = [
    "n_words",
    "word_chars",
    "n_letters",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_COUNT_PATTERNS,
]


@dataclass(frozen=True)
class LabelModel:
    """The fitted class prior for good documents and each rule's accuracy when it votes."""

    rules: Mapping[str, LabelingRule]
    good_share: float
    accuracies: Mapping[str, float]

    def probability(self) -> Column:
        """Return the posterior probability of a good document, or the prior if no rule votes."""
        votes = [rule.vote() for rule in self.rules.values()]
        return _posterior(votes, [self.good_share, *self.accuracies.values()])


def with_signals(docs: DataFrame) -> DataFrame:
    """Add the signal columns used by the default rules. Words are split on ASCII whitespace.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that repeat an earlier one.
    ``n_repeat_words`` counts the words covered by 5-grams that occur more than once in the text.
    All signals are zero for a null or empty text.
    """
    return annotate(
        docs, _compute_signals, ", ".join(f"{name} bigint" for name in _SIGNAL_COLUMNS)
    )


def fit_label_model(
    signals: DataFrame,
    rules: Mapping[str, LabelingRule] = DEFAULT_RULES,
    max_iterations: int = 500,
    tolerance: float = 1e-6,
    local_patterns: int = MAX_LOCAL_PATTERNS,
) -> LabelModel:
    """Estimate rule accuracies from all rows with EM. On empty input, each rule keeps its prior.

    Rows are first aggregated into distinct vote patterns, of which there are usually few.
    """
    votes = F.array(*(rule.vote() for rule in rules.values()))
    patterns = signals.groupBy(votes.alias("votes")).count()
    collected_patterns = sorted(patterns.limit(local_patterns + 1).collect())
    if len(collected_patterns) <= local_patterns:
        e_step = _make_local_e_step(collected_patterns, len(rules))
    else:
        e_step = _make_distributed_e_step(stage(patterns), len(rules))

    # The class prior is estimated as the accuracy of an extra rule that always votes good.
    estimates = np.full(1 + len(rules), _PRIOR_ACCURACY)
    for _ in range(max_iterations):
        n_correct, n_votes = e_step(estimates)
        previous = estimates
        estimates = (n_correct + _PRIOR_VOTES * _PRIOR_ACCURACY) / (
            n_votes + _PRIOR_VOTES
        )
        estimates[1:] = estimates[1:].clip(*_ACCURACY_BOUNDS)
        if np.abs(estimates - previous).max() < tolerance:
            break
    good_share, *accuracies = estimates.tolist()
    return LabelModel(rules, good_share, dict(zip(rules, accuracies)))


def _make_local_e_step(patterns: list, n_rules: int):
    """Build an E-step that maps estimates to each rule's expected correct votes and total votes."""
    votes = np.array([[1, *row["votes"]] for row in patterns]).reshape(-1, 1 + n_rules)
    weights = np.array([row["count"] for row in patterns], float)

    def e_step(estimates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        p_good = 1 / (1 + np.exp(-votes @ np.log(estimates / (1 - estimates))))
        n_correct = (weights * p_good) @ (votes > 0) + (weights * (1 - p_good)) @ (
            votes < 0
        )
        return n_correct, weights @ (votes != 0)

    return e_step


def _make_distributed_e_step(patterns: DataFrame, n_rules: int):
    votes = [F.lit(1), *(F.col("votes")[i] for i in range(n_rules))]

    def e_step(estimates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        p_good = F.col("good")
        p_correct = [
            F.when(v > 0, p_good).when(v < 0, 1 - p_good).otherwise(0) for v in votes
        ]
        sums = [
            F.sum(F.col("count") * value) for value in [*p_correct, *map(F.abs, votes)]
        ]
        totals = (
            patterns.withColumn("good", _posterior(votes[1:], estimates))
            .agg(*sums)
            .first()
        )
        return tuple(np.array(totals, float).reshape(2, -1))

    return e_step


def _posterior(votes: list[Column], estimates) -> Column:
    prior, *weights = (math.log(estimate / (1 - estimate)) for estimate in estimates)
    log_odds = sum(
        (weight * vote for weight, vote in zip(weights, votes)), F.lit(prior)
    )
    return 1 / (1 + F.exp(-log_odds))


def _compute_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    lines = split_words(texts, LINE_FEED)

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return words.totals(vocab_values.to_numpy()[words.codes])

    def count_matches(pattern: str) -> np.ndarray:
        return sum_per_text(pc.count_substring_regex(words.vocabulary, pattern))

    word_chars = sum_per_text(pc.utf8_length(words.vocabulary))
    has_word = pc.match_substring_regex(lines.vocabulary, r"[^\x20\x09-\x0D]")
    has_word = has_word.to_numpy(zero_copy_only=False)[lines.codes]
    return {
        "n_words": words.counts(),
        "word_chars": word_chars,
        "n_letters": word_chars - count_matches(r"[^\pL\pM]"),
        "n_distinct_words": _count_distinct_words(
            words, np.ones(len(words.codes), bool)
        ),
        "n_repeat_words": words.totals(_in_repeated_window(words)),
        "n_lines": lines.totals(has_word),
        "n_dup_lines": lines.totals(has_word) - _count_distinct_words(lines, has_word),
    } | {name: count_matches(pattern) for name, pattern in _COUNT_PATTERNS.items()}


def _count_distinct_words(words: Words, mask: np.ndarray) -> np.ndarray:
    pairs = sorted_distinct((words.owners() << 32 | words.codes)[mask])
    return np.bincount(pairs >> 32, minlength=len(words.bounds) - 1)


def _in_repeated_window(words: Words) -> np.ndarray:
    """Flag words in repeated windows, comparing windows as packed (text index, word codes) keys."""
    starts = np.flatnonzero(words.remaining() >= REPEAT_WINDOW)
    columns = [
        words.owners()[starts],
        *(words.codes[starts + i] for i in range(REPEAT_WINDOW)),
    ]
    rows = np.stack(columns, axis=1, dtype=np.int32)
    windows = pa.Array.from_buffers(
        pa.binary(rows.itemsize * len(columns)), len(rows), [None, pa.py_buffer(rows)]
    )
    codes = windows.dictionary_encode().indices.to_numpy()
    return words.covered(starts[np.bincount(codes)[codes] > 1], REPEAT_WINDOW)
