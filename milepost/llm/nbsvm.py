"""NBSVM text classifier: an SVM over naive Bayes features (Wang and Manning, 2012).

Each text is represented as a set of hashed n-grams of up to two words or up to three word shapes.
Shapes capture case, punctuation and consecutive repeated words independently of the vocabulary.
Each binary feature is scaled by its log-count ratio of class 1 to class 0, computed over all
labelled documents. A linear hinge-loss model is then fitted on a bounded sample by dual coordinate
descent (Hsieh et al., 2008), and its cross-validated margins are calibrated into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.llm.frames import BroadcastValue, annotate, map_batches, text_slices
from milepost.llm.pair_counts import CELL_SCHEMA, Pairs, iter_cells, sum_cells
from milepost.llm.words import sorted_distinct, split_words, hash_strings, window_hashes
from milepost.operators.joins import materialize_dimension, union_all

FEATURE_BITS = 20
FEATURES = 1 << FEATURE_BITS

# Maps runs of each character class to the symbol that represents them in a word shape.
_SHAPE_PATTERNS = {r"[\p{Ll}\p{Lo}\pM]+": "a", r"\p{Lu}+": "A", r"\pN+": "9"}

# Minimum document frequency. Rarer n-grams overfit to individual documents.
_MIN_DOCUMENTS = 3
_FOLDS = 4
_COUNT_BUCKETS = 256
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class Classifier:
    """A fitted NBSVM model. ``weights`` ends with the bias; ``calibration`` is (slope, offset)."""

    ratios: np.ndarray
    weights: np.ndarray
    calibration: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        margins = [
            self._margins(texts[rows]) for rows in text_slices(texts, _SLICE_BYTES)
        ]
        slope, offset = self.calibration
        return _sigmoid(slope * np.concatenate(margins) + offset)

    def _margins(self, texts: pa.Array) -> np.ndarray:
        doc_indices, features = ngram_features(texts)
        values = self.ratios[features]
        norms = np.sqrt(np.bincount(doc_indices, values * values, len(texts)))
        dot_products = np.bincount(
            doc_indices, values * self.weights[features], len(texts)
        )
        return dot_products / np.where(norms > 0, norms, 1) + self.weights[-1]


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 1.0,
    max_rows: int = 10_000,
    max_bytes: int = 24 << 20,
) -> Classifier:
    """Fit a classifier on the documents whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

    Log-count ratios use all labelled documents. The SVM is trained on a deterministic random sample
    of at most ``max_rows`` documents and ``max_bytes`` of text. Conflicting labels are resolved by
    majority vote; ties, null ids and other label values are ignored. Without any labels, every text
    scores 0.5.
    """
    majority_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("share"))
        .filter("share != 0.5")
        .selectExpr("doc_id", "int(share > 0.5) AS label")
    )
    labelled = docs.select("doc_id", "text").join(
        materialize_dimension(majority_labels), "doc_id"
    )
    sample = annotate(
        _sample_training_rows(labelled, max_rows, max_bytes),
        _extract_feature_lists,
        "features array<int>",
    )
    # Assign duplicate texts to the same fold to prevent leakage during cross-validation.
    sample = sample.selectExpr(
        "draw", "label", "features", f"pmod(xxhash64(text), {_FOLDS}) fold"
    )

    def fit(batches):
        counts = np.zeros((2, FEATURES), np.int64)
        examples = []
        classes = []
        folds = []
        for row in iter_cells(batches):
            if row["features"] is None:
                features, label, doc_counts = Pairs.of_cell(row)
                counts[label, features] = doc_counts
            else:
                examples.append(row["features"].to_numpy())
                classes.append(row["label"])
                folds.append(row["fold"])
        fitted = _fit_calibrated_svm(
            examples, np.array(classes, int), np.array(folds), counts, cost
        )
        columns = [
            [array.astype(np.float32).tobytes()]
            for array in (log_count_ratios(counts), *fitted)
        ]
        yield pa.record_batch(columns, ["ratios", "weights", "calibration"])

    # Train in a single task. Its input is bounded: the sample plus two counts per feature.
    train_df = (
        union_all([sample, _count_features_by_class(labelled)])
        .repartition(1)
        .sortWithinPartitions("draw")
    )
    rows = map_batches(
        train_df, fit, "ratios binary, weights binary, calibration binary"
    ).collect()
    if not rows:
        return Classifier(
            *(np.zeros(size, np.float32) for size in (FEATURES, FEATURES + 1, 2))
        )
    return Classifier(*(np.frombuffer(buffer, np.float32) for buffer in rows[0]))


def classify(
    docs: DataFrame, classifier: Classifier, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

    Only ``text`` is read. Null or empty text has no features and is scored by the bias alone.
    """
    broadcast_model = BroadcastValue(docs.sparkSession, classifier)
    scored = annotate(
        docs,
        lambda texts: {"score": broadcast_model.get().probabilities(texts)},
        "score double",
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (document index, feature index) pairs as two arrays."""
    words = split_words(texts)
    shapes = words.vocabulary
    for pattern, symbol in _SHAPE_PATTERNS.items():
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    doc_prefixes = words.owners() << FEATURE_BITS
    remaining = words.remaining()
    is_repeated = (words.codes == np.roll(words.codes, -1)) & (remaining > 1)
    word_hashes = hash_strings(words.vocabulary)[words.codes]
    shape_hashes = ~hash_strings(shapes)[words.codes] ^ is_repeated

    pairs = []
    for hashes, width in [
        (word_hashes, 1),
        (word_hashes, 2),
        (shape_hashes, 1),
        (shape_hashes, 2),
        (shape_hashes, 3),
    ]:
        starts = np.flatnonzero(remaining >= width)
        features = window_hashes(hashes, width)[starts] >> (64 - FEATURE_BITS)
        pairs.append(doc_prefixes[starts] | features.view(np.int64))
    pairs = sorted_distinct(np.concatenate(pairs))
    return pairs >> FEATURE_BITS, pairs & (FEATURES - 1)


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute log-count ratios from each feature's document frequency in classes 0 and 1.

    Smoothing is proportional to class size, so rare features are not biased towards either class.
    """
    class_totals = counts.sum(axis=1, keepdims=True) + 1
    rates = counts / class_totals + 2 / class_totals.sum()
    ratios = np.log(rates[1] / rates[0]).astype(np.float32)
    return np.where(counts.sum(axis=0) >= _MIN_DOCUMENTS, ratios, 0)


def dual_coordinate_descent(
    vectors: list[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    n_features: int,
    cost: float,
    max_epochs: int = 50,
    tolerance: float = 0.01,
) -> np.ndarray:
    """Return the weights (bias last) that minimise ``|w|^2 / 2 + cost * sum(hinge losses)``.

    ``vectors`` are sparse (indices, values) pairs. Each step optimises one dual variable.
    """
    weights = np.zeros(n_features + 1)
    duals = np.zeros(len(vectors))
    hessian_diag = [float(values @ values) + 1 for _, values in vectors]
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_step = 0.0
        for row in rng.permutation(len(vectors)).tolist():
            indices, values = vectors[row]
            gradient = signs[row] * (weights[indices] @ values + weights[-1]) - 1
            step = (
                min(max(duals[row] - gradient / hessian_diag[row], 0), cost)
                - duals[row]
            )
            if step:
                duals[row] += step
                weights[indices] += step * signs[row] * values
                weights[-1] += step * signs[row]
                max_step = max(max_step, abs(step) * hessian_diag[row])
        if max_step < tolerance:
            break
    return weights


def _count_features_by_class(labelled: DataFrame) -> DataFrame:
    """Compute each feature's document frequency per class, encoded as pair-count cells."""

    def count_features(batches):
        counts = np.zeros(2 * FEATURES, np.int64)
        for batch in batches:
            for rows in text_slices(batch["text"], _SLICE_BYTES):
                doc_indices, features = ngram_features(batch["text"][rows])
                np.add.at(
                    counts,
                    2 * features + batch["label"][rows].to_numpy()[doc_indices],
                    1,
                )
        for bucket, bucket_counts in enumerate(counts.reshape(_COUNT_BUCKETS, -1)):
            slots = bucket * len(bucket_counts) + np.flatnonzero(bucket_counts)
            yield pa.RecordBatch.from_pylist(
                [Pairs(*np.divmod(slots, 2), counts[slots]).cell(bucket)]
            )

    return sum_cells(
        map_batches(labelled.select("text", "label"), count_features, CELL_SCHEMA)
    )


def _sample_training_rows(
    labelled: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    hashed = labelled.withColumn("draw", F.xxhash64("doc_id", "text"))
    sampled_keys = (
        hashed.select(
            "draw", F.coalesce(F.octet_length("text"), F.lit(0)).alias("size")
        )
        .filter(F.col("size") <= max_bytes)
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
        .withColumn("filled", F.sum("size").over(Window.orderBy("draw")))
        .filter(F.col("filled") <= max_bytes)
    )
    return hashed.join(F.broadcast(sampled_keys), "draw", "left_semi").dropDuplicates(
        ["draw"]
    )


def _extract_feature_lists(texts: pa.Array) -> dict:
    doc_indices, features = ngram_features(texts)
    bounds = np.searchsorted(doc_indices, np.arange(1, len(texts)))
    return {"features": np.split(features.astype(np.int32), bounds)}


def _fit_calibrated_svm(
    examples: list[np.ndarray],
    classes: np.ndarray,
    folds: np.ndarray,
    counts: np.ndarray,
    cost,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the SVM weights on all examples and the calibration on out-of-fold margins."""

    def vectorise(
        rows: np.ndarray, ratios: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        scaled = ((examples[row], ratios[examples[row]]) for row in rows)
        return [
            (indices, values / (np.linalg.norm(values) or 1))
            for indices, values in scaled
        ]

    def train(rows: np.ndarray, ratios: np.ndarray) -> np.ndarray:
        return dual_coordinate_descent(
            vectorise(rows, ratios), 2 * classes[rows] - 1, FEATURES, cost
        )

    margins = np.zeros(len(examples))
    for fold in range(_FOLDS):
        holdout, train_counts = np.flatnonzero(folds == fold), counts.copy()
        for row in holdout:
            train_counts[classes[row], examples[row]] -= 1
        ratios = log_count_ratios(train_counts)
        weights = train(np.flatnonzero(folds != fold), ratios)
        margins[holdout] = [
            weights[indices] @ values + weights[-1]
            for indices, values in vectorise(holdout, ratios)
        ]
    return train(np.arange(len(examples)), log_count_ratios(counts)), _calibrate(
        margins, classes
    )


def _calibrate(margins: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Fit Platt scaling to the margins, regularised towards slope 2 and offset 0."""
    inputs = np.column_stack([margins, np.ones(len(margins))])
    # Scaling the gradient by the inverse of an upper bound on the Hessian guarantees descent.
    preconditioner = np.linalg.inv(inputs.T @ inputs / 4 + np.eye(2))
    params = prior = np.array([2.0, 0.0])
    for _ in range(1000):
        gradient = inputs.T @ (_sigmoid(inputs @ params) - classes) + params - prior
        params = params - preconditioner @ gradient
    return params


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
