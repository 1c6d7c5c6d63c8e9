"""Train a classifier from labeler votes, without ground-truth labels.

Spark counts rows per vote pattern. The result has at most 3**n_labelers rows regardless of corpus size, and is
sufficient for expectation-maximization (EM) to estimate each labeler's reliability (Dawid and Skene, 1979).
The resulting soft labels train a logistic regression, which can also use features that no labeler considers.
Both models are applied as column expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areascope.functions.values import nested_literal
from areascope.runtime import materialize

FEATURE_BUCKETS = 1 << 14
# Prior pseudo-counts of correct and incorrect votes for each labeler.
PRIOR_RIGHT, PRIOR_WRONG = 17.0, 3.0
_MAX_EM_STEPS = 500
_GRADIENT_STEPS = 150
_L2_PENALTY = 0.1


@dataclass(frozen=True)
class LabelModel:
    """Model of each labeler's probability of voting correctly. Votes are 1 (positive), -1 (negative) or 0 (abstain)."""

    reliabilities: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, n_labelers: int) -> "LabelModel":
        """Estimate reliabilities from labeler agreement in the `votes` column, assuming a uniform class prior."""
        patterns = sorted(df.groupBy("votes").count().collect())
        votes = np.array([pattern for pattern, _ in patterns]).reshape(-1, n_labelers)
        counts = np.array([count for _, count in patterns])
        reliabilities = np.full(n_labelers, PRIOR_RIGHT / (PRIOR_RIGHT + PRIOR_WRONG))
        for _ in range(_MAX_EM_STEPS):
            p_positive = _sigmoid(votes @ _log_odds(reliabilities))[:, None]
            expected_correct = counts @ (
                p_positive * (votes > 0) + (1 - p_positive) * (votes < 0)
            )
            estimate = (expected_correct + PRIOR_RIGHT) / (
                counts @ (votes != 0) + PRIOR_RIGHT + PRIOR_WRONG
            )
            # Assume no labeler is worse than chance. Otherwise the positive and negative classes could swap.
            previous = reliabilities
            reliabilities = np.maximum(estimate, 0.5)
            if np.allclose(previous, reliabilities, rtol=0, atol=1e-7):
                break
        return cls(tuple(reliabilities.tolist()))

    def probability(self, votes: Column) -> Column:
        """Return the probability of the positive class.

        Candidate generation favors recall, so the result is 0 unless at least one labeler votes positive.
        """
        weights = _log_odds(np.array(self.reliabilities)).tolist()
        logit = sum(votes[labeler] * weight for labeler, weight in enumerate(weights))
        return F.when(F.array_contains(votes, 1), 1 / (1 + F.exp(-logit))).otherwise(
            0.0
        )


@dataclass(frozen=True)
class Classifier:
    """Logistic regression over the output of `hash_features`."""

    weights: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, label: Column, max_examples: int) -> "Classifier":
        """Fit to a soft `label` in [0, 1], using a hash-based sample of at most `max_examples` distinct `features`."""
        examples_df = materialize(
            df.groupBy("features").agg(F.round(F.avg(label), 9).alias("label"))
        )
        # Without the filter, every task would return a full-size sample of its own.
        sample_hash = F.xxhash64("features")
        sampled_df = examples_df.filter(
            F.pmod(sample_hash, F.lit(examples_df.count() or 1)) < max_examples
        )
        sample = sampled_df.orderBy(sample_hash).limit(max_examples).collect()
        weights = np.zeros(FEATURE_BUCKETS)
        if sample:
            features, labels = (np.array(column) for column in zip(*sample))
            squared_grad_sum = np.full(FEATURE_BUCKETS, 1.0)
            for _ in range(_GRADIENT_STEPS):
                errors = np.repeat(
                    _sigmoid(weights[features].sum(axis=1)) - labels, features.shape[1]
                )
                gradient = (
                    np.bincount(features.ravel(), errors, FEATURE_BUCKETS)
                    + _L2_PENALTY * weights
                )
                # AdaGrad: rare features take larger steps than common ones.
                squared_grad_sum += gradient**2
                weights -= gradient / np.sqrt(squared_grad_sum)
        return cls(tuple(weights.round(6).tolist()))

    def probability(self, features: Column) -> Column:
        weights = nested_literal(self.weights, "array<double>")
        return 1 / (
            1
            + F.exp(
                -F.aggregate(
                    features, F.lit(0.0), lambda acc, feature: acc + weights[feature]
                )
            )
        )


def hash_features(values: Sequence[Column]) -> Column:
    """Hash each value with its position and return an array of feature bucket indices."""
    return F.array(
        *(
            F.pmod(F.hash(F.lit(i), value), F.lit(FEATURE_BUCKETS))
            for i, value in enumerate(values)
        )
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
