"""Weak supervision: train a classifier from the votes of noisy labeling functions, without labeled data.

Expectation-maximisation (EM) estimates the accuracy of each labeling function from their agreement (Dawid and Skene,
1979). The resulting soft labels then train a logistic regression that also uses features the labeling functions
ignore (Ratner et al., 2016). Votes are 1 for positive, -1 for negative and 0 for abstain.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame

from tallyworks.llm.additive import sigmoid

# Strength of the accuracy and class priors, as a number of pseudo-observations.
PRIOR_WEIGHT = 20.0
CLASS_PRIOR = 0.3
FEATURE_SLOTS = 1 << 18
MAX_STEPS, TOLERANCE = 2000, 1e-5


def _logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


@dataclass(frozen=True)
class LabelModel:
    """The accuracy of each labeling function when it does not abstain, and the positive rate per candidate kind."""

    reliabilities: np.ndarray
    shares: np.ndarray

    def chances(
        self, kind_ids: np.ndarray, votes: np.ndarray, is_certain: np.ndarray
    ) -> np.ndarray:
        """Return the posterior probability that each candidate is positive, given its kind ID and votes."""
        return np.where(
            is_certain,
            1.0,
            sigmoid(_logit(self.shares)[kind_ids] + votes @ _logit(self.reliabilities)),
        )


def collect_vote_arrays(
    candidates: DataFrame, num_labelers: int, *extra_cols: str
) -> list[np.ndarray]:
    """Collect ``kind``, ``votes``, ``certain`` and ``extra_cols`` as arrays. The input must fit in driver memory."""
    table = candidates.select("kind", "votes", "certain", *extra_cols).toArrow()
    votes = (
        table["votes"].combine_chunks().flatten().to_numpy().reshape(-1, num_labelers)
    )
    return [
        votes if name == "votes" else table[name].to_numpy()
        for name in table.column_names
    ]


def fit_label_model(
    candidates: DataFrame, num_kinds: int, prior_accuracies: Sequence[float]
) -> LabelModel:
    """Fit a label model by EM on all ``(kind, votes, certain)`` rows, starting from ``prior_accuracies``.

    Candidates marked ``certain`` are known positives. Spark counts each vote pattern, so the collected size is
    bounded by the number of labeling functions rather than the row count. Accuracies are clipped to at least 0.5.
    """
    patterns = candidates.groupBy("kind", "votes", "certain").count()
    kind_ids, votes, is_certain, counts = collect_vote_arrays(
        patterns.orderBy("kind", "votes", "certain"), len(prior_accuracies), "count"
    )
    prior = model = LabelModel(
        np.array(prior_accuracies, float), np.full(num_kinds, CLASS_PRIOR)
    )
    for _ in range(MAX_STEPS):
        expected_positives = counts * model.chances(kind_ids, votes, is_certain)
        expected_correct = expected_positives @ (votes > 0) + (
            counts - expected_positives
        ) @ (votes < 0)
        accuracies = (expected_correct + PRIOR_WEIGHT * prior.reliabilities) / (
            counts @ (votes != 0) + PRIOR_WEIGHT
        )
        positive_rates = (
            np.bincount(kind_ids, expected_positives, num_kinds)
            + PRIOR_WEIGHT * prior.shares
        )
        positive_rates /= np.bincount(kind_ids, counts, num_kinds) + PRIOR_WEIGHT
        previous, model = model, LabelModel(
            np.clip(accuracies, 0.5, 0.999), positive_rates
        )
        if all(
            np.allclose(*pair, 0, TOLERANCE)
            for pair in zip(vars(previous).values(), vars(model).values())
        ):
            break
    return model


def hash_features(features: Iterable[str]) -> list[int]:
    """Map feature names to weight indices using the hashing trick."""
    return [crc32(feature.encode()) % FEATURE_SLOTS for feature in features]


def fit_logistic(
    examples: Sequence[np.ndarray], soft_labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights to soft labels, with L2 regularisation towards the ``prior`` weights.

    Each example is an array of feature indices. Uses Nesterov accelerated gradient descent, scaling each weight's
    step by an upper bound on its curvature.
    """
    sizes = np.array([len(indices) for indices in examples], np.int64)
    active, columns = np.unique(
        np.concatenate([np.empty(0, np.int64), *examples]), return_inverse=True
    )
    rows = np.repeat(np.arange(len(sizes)), sizes)
    curvature = np.bincount(columns, sizes[rows] / 4, len(active)) + 1
    weights = lookahead = prior[active]
    for step in range(MAX_STEPS):
        errors = (
            sigmoid(np.bincount(rows, lookahead[columns], len(sizes))) - soft_labels
        )
        update = (
            np.bincount(columns, errors[rows], len(active)) + lookahead - prior[active]
        ) / curvature
        previous, weights = weights, lookahead - update
        lookahead = weights + step / (step + 3) * (weights - previous)
        if np.abs(update).max(initial=0) < 10 * TOLERANCE:
            break
    fitted = prior.copy()
    fitted[active] = weights
    return fitted
