"""Logistic regression that returns the fitted model as a column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Enough regularization to keep the weights finite when a feature perfectly separates the classes.
L2_PENALTY = 1e-3


def fit_probability(
    training: DataFrame, features: Sequence[str], label: Column
) -> Column:
    """Fit on non-null ``features`` and return the predicted probability of the boolean ``label``.

    A classifier needs both classes. If either is missing, return the positive rate with Laplace
    smoothing instead.
    """
    labelled = training.select(*features, label.cast("double").alias("label"))
    total, positives = labelled.selectExpr("count(*)", "count_if(label = 1)").first()
    if positives in (0, total):
        return F.lit((positives + 1) / (total + 2))
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(labelled)
    model = LogisticRegression(regParam=L2_PENALTY, maxIter=50, tol=1e-3).fit(assembled)
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def smoothed_log_odds(
    successes: str, trials: str, prior_rate: float, prior_trials: float
) -> Column:
    """Return a rate's log odds, smoothed with ``prior_trials`` pseudo-trials at ``prior_rate``."""
    rate = (F.expr(successes) + prior_rate * prior_trials) / (
        F.expr(trials) + prior_trials
    )
    return F.log(rate / (1 - rate))
