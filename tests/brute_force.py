"""Unoptimised, in-memory reference implementations of the statistical methods."""

import numpy as np
import pandas as pd


def roc_area(y_true, y_score) -> float:
    y_true = np.asarray(y_true, dtype=bool)
    ranks = pd.Series(np.asarray(y_score)).rank().to_numpy()
    positives = y_true.sum()
    return (ranks[y_true].sum() - positives * (positives + 1) / 2) / (
        positives * (~y_true).sum()
    )


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def design_matrix(*columns) -> np.ndarray:
    """Stack the columns into a design matrix with a leading intercept column."""
    return np.column_stack([np.ones(len(columns[0])), *columns]).astype(float)


def residuals(y, x: np.ndarray) -> np.ndarray:
    y = np.asarray(y, dtype=float)
    return y - x @ np.linalg.lstsq(x, y)[0]


def rss(y, x: np.ndarray) -> float:
    return float((residuals(y, x) ** 2).sum())


def r_squared(y, x: np.ndarray) -> float:
    return 1 - rss(y, x) / rss(y, x[:, :1])


def least_squares(y, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit ordinary least squares and return the coefficients and standard errors."""
    x_pinv = np.linalg.pinv(x)
    return x_pinv @ np.asarray(y), np.sqrt(
        (x_pinv**2).sum(axis=1) * rss(y, x) / (len(x) - x.shape[1])
    )


def logistic(y, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit a logistic regression and return the coefficients and standard errors."""
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ beta))
        covariance = np.linalg.inv(x.T * (p * (1 - p)) @ x)
        beta += covariance @ x.T @ (np.asarray(y, dtype=float) - p)
    return beta, np.sqrt(np.diag(covariance))


def cox(
    x: np.ndarray, risk_sets: list[tuple[np.ndarray, np.ndarray]], efron: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return Cox coefficients and standard errors, given an event mask and at-risk weights per event time."""
    beta = np.zeros(x.shape[1])
    for _ in range(12):
        risk = np.exp(x @ beta)
        gradient = np.zeros(len(beta))
        information = np.zeros((len(beta), len(beta)))
        for events, at_risk in risk_sets:
            risk_sums, tied_sums = (
                (w.sum(), w @ x, x.T * w @ x) for w in (risk * at_risk, risk * events)
            )
            gradient += x[events].sum(axis=0)
            for fraction in efron * np.arange(events.sum()) / events.sum():
                s0, s1, s2 = (
                    risk_sum - fraction * tied_sum
                    for risk_sum, tied_sum in zip(risk_sums, tied_sums)
                )
                gradient -= s1 / s0
                information += s2 / s0 - np.outer(s1, s1) / s0**2
        beta += np.linalg.solve(information, gradient)
    return beta, np.sqrt(np.diag(np.linalg.inv(information)))


def holm(p) -> np.ndarray:
    p = np.asarray(p)
    scaled = p * np.array([(p >= value).sum() for value in p])
    return np.minimum([scaled[p <= value].max() for value in p], 1)


def benjamini_hochberg(p) -> np.ndarray:
    p = np.asarray(p)
    scaled = p * len(p) / np.array([(p <= value).sum() for value in p])
    return np.minimum([scaled[p >= value].min() for value in p], 1)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.array([((b - point) ** 2).sum(axis=1) for point in a])


def within_cluster_ss(points: np.ndarray, labels) -> float:
    labels = np.asarray(labels)
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in np.unique(labels)
    )


def assign_nearest_centroids(points: np.ndarray, labels) -> np.ndarray:
    """Return the label of the nearest cluster centroid for each point."""
    labels, names = np.asarray(labels), np.unique(labels)
    return names[
        squared_distances(
            np.array([points[labels == name].mean(axis=0) for name in names]), points
        ).argmin(0)
    ]


def best_within_cluster_ss(points: np.ndarray, k: int, n_init: int = 8) -> float:
    """Return the lowest within-cluster sum of squares over ``n_init`` runs of Lloyd's algorithm."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_init):
        labels = squared_distances(
            rng.choice(np.unique(points, axis=0), k, replace=False), points
        ).argmin(0)
        for _ in range(30):
            labels = assign_nearest_centroids(points, labels)
        costs.append(within_cluster_ss(points, labels))
    return min(costs)


def dbscan(
    points: np.ndarray, eps: float, min_points: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the core-point mask and cluster labels (the index of the cluster's first core point, or NaN for noise)."""
    adjacency = np.sqrt(squared_distances(points, points)).round(9) <= eps
    is_core = adjacency.sum(axis=1) >= min_points
    labels = np.where(is_core, np.arange(len(points)), np.inf)
    while not np.array_equal(
        new_labels := np.where(adjacency & is_core, labels, np.inf).min(axis=1), labels
    ):
        labels = new_labels
    return is_core, np.where(np.isinf(labels), np.nan, labels)


def local_quadratic(
    x: np.ndarray, y: np.ndarray, neighbours: int
) -> tuple[np.ndarray, float, np.ndarray]:
    """Fit tricube-weighted LOESS and return the fitted values, residual standard deviation, and standard errors."""
    hat = np.full((len(x), len(x)), np.nan)
    for row, x0 in enumerate(x):
        h = np.sort(abs(x - x0))[neighbours - 1] if neighbours else 0
        if len(set(x[abs(x - x0) < h])) >= 3:
            sqrt_weights = np.maximum(1 - abs((x - x0) / h) ** 3, 0) ** 1.5
            hat[row] = (
                np.linalg.pinv(np.vander((x - x0) / h, 3) * sqrt_weights[:, None])[-1]
                * sqrt_weights
            )
    fitted = hat @ y
    squared_norms = (hat**2).sum(axis=1)
    dof = np.nansum(1 + squared_norms - 2 * np.diag(hat))
    sigma = np.sqrt(np.nansum((y - fitted) ** 2) / dof) if dof >= 1 else np.nan
    return fitted, sigma, sigma * np.sqrt(squared_norms)


def _grow_tree(
    x: np.ndarray, y: np.ndarray, depth: int, min_split: int, min_leaf: int
) -> tuple:
    def sse(values: np.ndarray) -> float:
        return ((values - values.mean()) ** 2).sum()

    best_sse, split = sse(y), None
    for feature in range(x.shape[1] if depth and len(y) >= min_split else 0):
        values = np.unique(x[:, feature])
        for threshold in (values[:-1] + values[1:]) / 2:
            right = x[:, feature] > threshold
            is_valid = min_leaf <= right.sum() <= len(y) - min_leaf
            if is_valid and sse(y[right]) + sse(y[~right]) < best_sse * (1 - 1e-13):
                best_sse = sse(y[right]) + sse(y[~right])
                split = (feature, threshold)
    masks = [x[:, split[0]] <= split[1], x[:, split[0]] > split[1]] if split else []
    return (
        y.mean(),
        sse(y),
        split,
        [
            _grow_tree(x[mask], y[mask], depth - 1, min_split, min_leaf)
            for mask in masks
        ],
    )


def _prune_tree(
    tree: tuple, alpha: float, x: np.ndarray
) -> tuple[float, int, np.ndarray]:
    mean, error, split, children = tree
    if children:
        errors, leaves, predictions = zip(
            *[_prune_tree(child, alpha, x) for child in children]
        )
        if sum(errors) + alpha * sum(leaves) < error + alpha:
            return (
                sum(errors),
                sum(leaves),
                np.where(x[:, split[0]] <= split[1], *predictions),
            )
    return error, 1, np.full(len(x), mean)


def pruning_path(
    x: np.ndarray, y: np.ndarray, folds: np.ndarray, cps, *limits: int
) -> tuple[pd.DataFrame, np.ndarray]:
    """Return the cost-complexity pruning table and the selected tree's predictions."""
    full_tree = _grow_tree(x, y, *limits)
    cv_errors = np.zeros((len(cps), len(y)))
    for is_test in (folds == fold for fold in set(folds)):
        tree = _grow_tree(x[~is_test], y[~is_test], *limits)
        cv_errors[:, is_test] = [
            (_prune_tree(tree, cp * tree[1], x[is_test])[2] - y[is_test]) ** 2
            for cp in cps
        ]
    errors, leaves, predictions = zip(
        *[_prune_tree(full_tree, cp * full_tree[1], x) for cp in cps]
    )
    mse = cv_errors.mean(axis=1)
    se = cv_errors.std(axis=1, ddof=1) / np.sqrt(len(y))
    steps = np.arange(len(cps))
    chosen = np.argmax(mse <= mse.min() + se[mse.argmin()])
    metrics = {
        "leaves": leaves,
        "rel_error": np.divide(errors, full_tree[1]),
        "cv_mse": mse,
        "cv_se": se,
    }
    return (
        pd.DataFrame(
            {"step": steps + 1, "cp": cps, **metrics, "chosen": steps == chosen}
        ),
        predictions[chosen],
    )


def modularity(weights: np.ndarray, labels: np.ndarray) -> float:
    strength = weights.sum(axis=1)
    modularity_matrix = weights - np.outer(strength, strength) / strength.sum()
    return modularity_matrix[labels[:, None] == labels].sum() / strength.sum()


def greedy_modularity_labels(weights: np.ndarray) -> np.ndarray:
    """Assign labels by repeatedly merging the two communities with the largest modularity gain."""
    strength = weights.sum(axis=1)
    labels = np.arange(len(weights))
    gains = weights - np.outer(strength, strength) / strength.sum()
    np.fill_diagonal(gains, -np.inf)
    while gains.max() > 0:
        a, b = np.unravel_index(gains.argmax(), gains.shape)
        gains[a] = gains[:, a] = gains[a] + gains[b]
        gains[b] = gains[:, b] = -np.inf
        labels[labels == b] = a
    return labels


def exhaustive_pam_cost(distances: np.ndarray, k: int) -> float:
    """Return the total distance reached by PAM when every row is a candidate for every medoid."""
    medoids, costs = [], [np.inf]
    while len(costs) < 2 * k or costs[-1] < costs[-k - 1]:
        medoids = medoids[1:] if len(medoids) == k else medoids
        candidate_costs = np.minimum(
            distances, distances[medoids].min(axis=0, initial=np.inf)
        ).sum(axis=1)
        medoids.append(candidate_costs.argmin())
        costs.append(candidate_costs.min())
    return costs[-1]
