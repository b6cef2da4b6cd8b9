"""Generalised additive classifiers with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of lookup tables, one per binned feature and one per selected feature pair. Cyclic boosting
updates each table in turn with a shallow tree fitted on a gradient histogram. After the main effects are fitted,
pairs are ranked by the gain of their best four-quadrant split, and the top pairs are boosted in the same way.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import combinations

import numpy as np

LEARNING_RATE = 0.1
TREE_DEPTH = 2
# L2 regularisation: added to a leaf's Hessian sum to shrink its value.
LEAF_PENALTY = 5.0
# Stop early after PATIENCE cycles in which the validation loss has not improved by more than TOLERANCE.
PATIENCE, TOLERANCE = 10, 2e-4


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table with one axis per feature in ``features``, binned by ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def flat(cls, features: tuple[int, ...], edges: Sequence[np.ndarray]) -> "Term":
        """Create a zero-initialised term. ``edges`` holds the bin edges of every feature in the dataset."""
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            features,
            term_edges,
            np.zeros([len(axis_edges) + 1 for axis_edges in term_edges]),
        )

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return the flat index of each row's cell in the lookup table."""
        bins = [
            np.searchsorted(edges, rows[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)

    def histogram(self, cells: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sum the values in each cell."""
        return np.bincount(cells, values, self.table.size).reshape(self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A model whose log-odds are an intercept plus a sum of lookup-table terms."""

    intercept: float
    terms: Sequence[Term] = ()

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Compute log-odds for a feature matrix, with one lookup and one addition per term."""
        total = np.full(len(rows), self.intercept)
        for term in self.terms:
            total += term.table.take(term.cells(rows))
        return total


def bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Compute quantile bin edges, plus equal-width edges for rare extremes. Each is midway between two observed values."""
    distinct = np.unique(values)
    fractions = np.linspace(0, 1, bins // 2, endpoint=False)
    candidates = np.concatenate(
        [np.quantile(values, fractions), distinct[0] + fractions * np.ptp(distinct)]
    )
    lower_indices = np.unique(np.searchsorted(distinct, candidates, "right") - 1)
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _worth(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    return gradient**2 / (hessian + LEAF_PENALTY)


def _fit_main_effect_tree(
    gradient: np.ndarray, hessian: np.ndarray, depth: int = TREE_DEPTH
) -> np.ndarray:
    """Fit a greedy tree on one feature and return the Newton step for each bin."""
    if not depth or len(gradient) < 2:
        return np.full(len(gradient), gradient.sum() / (hessian.sum() + LEAF_PENALTY))
    left_gradient = gradient.cumsum()[:-1]
    left_hessian = hessian.cumsum()[:-1]
    gain = _worth(left_gradient, left_hessian) + _worth(
        gradient.sum() - left_gradient, hessian.sum() - left_hessian
    )
    split = int(gain.argmax()) + 1
    children = (slice(split), slice(split, None))
    return np.concatenate(
        [
            _fit_main_effect_tree(gradient[child], hessian[child], depth - 1)
            for child in children
        ]
    )


def _quadrant_sums(histogram: np.ndarray) -> np.ndarray:
    """Return the four quadrant sums for a split after each cell, indexed by (row side, column side, row, column)."""
    top_left = histogram.cumsum(axis=0).cumsum(axis=1)
    top, left = top_left[:, -1:], top_left[-1:, :]
    return np.array(
        [
            [top_left, top - top_left],
            [left - top_left, top_left[-1, -1] - top - left + top_left],
        ]
    )


def _fit_interaction_tree(
    gradient: np.ndarray, hessian: np.ndarray
) -> tuple[np.ndarray, float]:
    """Find the best joint split of two features and return each cell's Newton step and the split gain."""
    gradient_sums = _quadrant_sums(gradient)
    hessian_sums = _quadrant_sums(hessian)
    gain = _worth(gradient_sums, hessian_sums).sum(axis=(0, 1))
    split_row, split_column = np.unravel_index(gain.argmax(), gain.shape)
    leaf_values = gradient_sums[..., split_row, split_column] / (
        hessian_sums[..., split_row, split_column] + LEAF_PENALTY
    )
    rows, columns = np.indices(gradient.shape)
    return leaf_values[
        (rows > split_row).astype(int), (columns > split_column).astype(int)
    ], float(gain.max())


@dataclass(frozen=True)
class _TrainingData:
    """Feature rows and labels. ``fitted`` is the training mask; the other rows are held out for early stopping."""

    rows: np.ndarray
    labels: np.ndarray
    fitted: np.ndarray

    def slopes(self, log_odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        probability = sigmoid(log_odds)
        return (self.labels - probability) * self.fitted, probability * (
            1 - probability
        ) * self.fitted

    def loss(self, log_odds: np.ndarray) -> float:
        eval_mask = self.fitted if self.fitted.all() else ~self.fitted
        return float(
            np.mean(
                np.logaddexp(0, log_odds[eval_mask])
                - self.labels[eval_mask] * log_odds[eval_mask]
            )
        )

    def strongest_pairs(
        self, model: AdditiveModel, bins: int, top_k: int
    ) -> list[Term]:
        edges = [bin_edges(values, bins) for values in self.rows.T]
        derivatives = self.slopes(model.log_odds(self.rows))

        def compute_gain(term: Term) -> float:
            cells = term.cells(self.rows)
            return _fit_interaction_tree(
                *[term.histogram(cells, values) for values in derivatives]
            )[1]

        pairs = [Term.flat(pair, edges) for pair in combinations(range(len(edges)), 2)]
        return sorted(pairs, key=compute_gain, reverse=True)[:top_k]

    def boost(
        self, model: AdditiveModel, terms: list[Term], max_cycles: int
    ) -> AdditiveModel:
        """Boost the terms and add them to the model, using the cycle with the best validation loss."""
        log_odds, cells = model.log_odds(self.rows), [
            term.cells(self.rows) for term in terms
        ]
        best_terms = []
        best_cycle = 0
        best_loss = self.loss(log_odds)
        for cycle in range(max_cycles):
            for index, term in enumerate(terms):
                histograms = [
                    term.histogram(cells[index], values)
                    for values in self.slopes(log_odds)
                ]
                tree = (
                    _fit_main_effect_tree(*histograms)
                    if len(term.features) == 1
                    else _fit_interaction_tree(*histograms)[0]
                )
                terms[index] = replace(term, table=term.table + LEARNING_RATE * tree)
                log_odds += LEARNING_RATE * tree.take(cells[index])
            if (loss := self.loss(log_odds)) < best_loss - TOLERANCE:
                best_terms = list(terms)
                best_cycle = cycle
                best_loss = loss
            elif cycle - best_cycle >= PATIENCE:
                break
        return replace(model, terms=[*model.terms, *best_terms])


def fit_additive_model(
    rows: np.ndarray,
    labels: np.ndarray,
    bins: int = 128,
    pair_bins: int = 24,
    pairs: int = 8,
    max_cycles: int = 2000,
) -> AdditiveModel:
    """Fit a model on pre-shuffled rows with 0/1 labels, holding out every fifth row per class for early stopping.

    With a single class or no rows, returns an intercept-only model that predicts the smoothed positive rate.
    """
    num_positives = labels.sum()
    model = AdditiveModel(
        float(np.log((num_positives + 1) / (len(labels) - num_positives + 1)))
    )
    if not 0 < num_positives < len(labels):
        return model
    class_row_number = np.where(labels == 1, labels.cumsum(), (1 - labels).cumsum())
    training_data = _TrainingData(
        np.asfortranarray(rows), labels, class_row_number % 5 != 0
    )
    edges = [bin_edges(values, bins) for values in rows.T]
    model = training_data.boost(
        model,
        [Term.flat((feature,), edges) for feature in range(len(edges))],
        max_cycles,
    )
    return training_data.boost(
        model, training_data.strongest_pairs(model, pair_bins, pairs), max_cycles
    )
