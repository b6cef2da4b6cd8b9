"""Flat and hierarchical clustering by squared Euclidean distance, built on MLlib's k-means.

Throughout this module, ``point`` is a feature array column without nulls and ``identity`` names a unique ID column.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.aggregates import distinct_sketch
from tallyworks.operators.models.training import cache_for_training
from tallyworks.operators.reshape import cross_grid
from tallyworks.plans.bounded import collect_bounded, create_local_dataframe
from tallyworks.plans.groups import Arrays, map_groups
from tallyworks.plans.parallel import map_concurrently

MICRO_CLUSTERS = 128
THOROUGH_INIT_STEPS = 16
RESTARTS = 4
NULL_POINTS = 10_000
# Iteration limits and tolerances: full for a final clustering, coarse for pre-aggregating rows into micro-clusters.
FULL_FIT_PARAMS = {"maxIter": 100, "tol": 1e-3}
COARSE_FIT_PARAMS = {"maxIter": 10, "tol": 1e-2}


class _CachedVectors(NamedTuple):
    """Cached feature vectors and their distinct count, which is approximate above a few thousand."""

    rows: DataFrame
    distinct: int

    def fit(
        self, k: int, seed: int, fit_params: Mapping[str, float]
    ) -> KMeansModel | None:
        """Fit k-means with ``k`` capped at the number of distinct points. Return None if there are fewer than two."""
        if self.distinct < 2:
            return None
        estimator = KMeans(
            featuresCol="_vector",
            predictionCol="_cluster",
            k=min(k, self.distinct),
            seed=seed,
            **fit_params,
        )
        # Extreme outliers can exhaust MLlib's two default initialisation steps, causing too few centres or an
        # index error. Retry with more steps in either case.
        try:
            model = estimator.fit(self.rows)
            if len(model.clusterCenters()) == estimator.getK():
                return model
        except Py4JJavaError as error:
            if "ArrayIndexOutOfBounds" not in str(error):
                raise
        return estimator.setInitSteps(THOROUGH_INIT_STEPS).fit(self.rows)

    def tightest(self, k: int, seeds: Sequence[int]) -> KMeansModel | None:
        """Run one full fit per seed concurrently on the cached vectors and return the lowest-cost model."""
        models = map_concurrently(
            self.rows.sparkSession,
            lambda seed: self.fit(k, seed, FULL_FIT_PARAMS),
            seeds,
        )
        return min(
            filter(None, models),
            key=lambda model: model.summary.trainingCost,
            default=None,
        )


@contextmanager
def _cache_vectors(
    df: DataFrame, identity: str, point: Column
) -> Iterator[_CachedVectors]:
    row_count, distinct_count = df.agg(
        F.count("*"), F.theta_sketch_estimate(distinct_sketch(point))
    ).first()
    vector = array_to_vector(point.cast("array<double>")).alias("_vector")
    cached_df = cache_for_training(df.select(identity, vector), [identity], row_count)
    try:
        yield _CachedVectors(cached_df, distinct_count)
    finally:
        cached_df.unpersist()


@dataclass(frozen=True)
class Clusters:
    """A fitted k-means model and its feature expression. If ``model`` is None, all rows belong to one cluster."""

    point: Column
    model: KMeansModel | None

    def assign(self, df: DataFrame, name: str = "cluster") -> DataFrame:
        """Add a column with the zero-based index of each row's nearest cluster centre."""
        if self.model is None:
            return df.withColumn(name, F.lit(0))
        assigned_df = self.model.transform(
            df.withColumn("_vector", array_to_vector(self.point.cast("array<double>")))
        )
        return assigned_df.select(
            *df.columns, F.col("_cluster").alias(name, metadata={})
        )


def kmeans(
    df: DataFrame,
    identity: str,
    point: Column,
    k: int,
    restarts: int = RESTARTS,
    seed: int = 0,
) -> Clusters:
    """Run k-means ``restarts`` times and return the clustering with the lowest training cost."""
    with _cache_vectors(df, identity, point) as vectors:
        return Clusters(point, vectors.tightest(k, range(seed, seed + restarts)))


def _uniform_cost(
    low: np.ndarray, high: np.ndarray, num_points: int, k: int, restarts: int, seed: int
) -> float:
    """Return the lowest mean squared distance that k-means reaches on uniform random points in a bounding box."""
    rng, costs = np.random.default_rng(seed), []
    sample = rng.uniform(low, high, (num_points, len(low)))
    for _ in range(restarts):
        centres = sample[rng.permutation(num_points)[:k]]
        for _ in range(FULL_FIT_PARAMS["maxIter"]):
            labels = ((centres**2).sum(axis=1) - 2 * sample @ centres.T).argmin(axis=1)
            membership = labels == np.arange(len(centres))[:, None]
            sizes = membership.sum(axis=1, keepdims=True)
            prev_centres = centres
            centres = np.where(
                sizes > 0, membership @ sample / np.maximum(sizes, 1), centres
            )
            if (
                np.linalg.norm(centres - prev_centres, axis=1).max()
                <= FULL_FIT_PARAMS["tol"]
            ):
                break
        costs.append(((sample - centres[labels]) ** 2).sum() / num_points)
    return min(costs)


def _expected_log_squares(
    df: DataFrame,
    features: Sequence[str],
    k_values: Sequence[int],
    num_references: int,
    restarts: int,
    seed: int,
) -> DataFrame:
    """Estimate the ``expected`` log within-cluster sum of squares for each ``k`` under a uniform null distribution.

    Reference datasets are simulated on the executors, and their costs are scaled to the row count of ``df``.
    """
    row_count, low, high = df.agg(
        F.count("*"), F.array(*map(F.min, features)), F.array(*map(F.max, features))
    ).first()

    def simulate(trial: Arrays) -> Arrays:
        num_points = min(row_count, NULL_POINTS)
        k = trial["centres"][0]
        trial_id = trial["number"][0]
        return {
            "squares": row_count
            * _uniform_cost(
                np.array(low), np.array(high), num_points, k, restarts, seed + trial_id
            )
        }

    trials_df = cross_grid(
        df.sparkSession.range(num_references), k=k_values
    ).selectExpr("*", "k AS centres", "id AS number")
    simulated_df = map_groups(trials_df, ["k", "id"], [], simulate, "squares double")
    return simulated_df.groupBy("k").agg(F.avg(F.log("squares")).alias("expected"))


def kmeans_select(
    df: DataFrame,
    identity: str,
    features: Sequence[str],
    k_values: Sequence[int],
    num_references: int = 10,
    restarts: int = RESTARTS,
    seed: int = 0,
) -> DataFrame:
    """Compute the within-cluster sum of squares, mean silhouette and gap statistic for each ``k``.

    Every ``k`` uses the same restarts and iteration limit as a final fit. The silhouette uses squared distances, so it
    needs only one pass. The gap statistic compares the log sum of squares with that of ``num_references`` uniform
    reference datasets drawn from the data's bounding box. These depend only on the box and are capped at
    ``NULL_POINTS`` points, by which size the cost per point has converged.
    """
    if df.isEmpty():
        return create_local_dataframe(
            df.sparkSession,
            [],
            "k int, within_ss double, silhouette double, gap double",
        )
    with _cache_vectors(df, identity, F.array(*features)) as vectors:

        def evaluate_k(k: int) -> tuple[int, float, float]:
            if (model := vectors.tightest(k, range(seed, seed + restarts))) is None:
                return k, 0.0, np.nan
            evaluator = ClusteringEvaluator(
                featuresCol="_vector", predictionCol="_cluster"
            )
            return (
                k,
                model.summary.trainingCost,
                evaluator.evaluate(model.summary.predictions),
            )

        metrics = map_concurrently(df.sparkSession, evaluate_k, k_values)
    metrics_df = create_local_dataframe(
        df.sparkSession, metrics, "k int, within_ss double, silhouette double"
    )
    joined_df = metrics_df.join(
        _expected_log_squares(df, features, k_values, num_references, restarts, seed),
        "k",
        "left",
    )
    return joined_df.selectExpr(*metrics_df.columns, "expected - ln(within_ss) AS gap")


def _best_split(centres: np.ndarray, sizes: np.ndarray) -> tuple[float, np.ndarray]:
    """Search for the binary split of weighted points that most reduces the sum of squares. Return its gain and mask.

    The search starts from each leading principal axis and repeatedly re-splits along the line between the two means.
    """
    centred = centres - np.average(centres, axis=0, weights=sizes)
    best = (0.0, np.zeros(len(sizes), dtype=bool))
    for direction in np.linalg.svd(
        centred * np.sqrt(sizes)[:, None], full_matrices=False
    )[2][: min(5, len(sizes) - 1)]:
        for _ in range(10):
            order = np.argsort(centred @ direction)
            left_sums = (centred * sizes[:, None])[order].cumsum(axis=0)[:-1]
            left_sizes = sizes[order].cumsum()[:-1]
            gains = (left_sums**2).sum(axis=1) * (
                1 / left_sizes + 1 / (sizes.sum() - left_sizes)
            )
            direction = left_sums[gains.argmax()]
        if gains.max() > best[0]:
            best = gains.max(), np.argsort(order) > gains.argmax()
    return best


def _cluster_divisive(
    centres: np.ndarray, sizes: np.ndarray, max_clusters: int
) -> dict[int, np.ndarray]:
    labels_by_k = {1: np.zeros(len(sizes), dtype=int)}
    for k in range(1, max_clusters):
        labels = labels_by_k[k].copy()
        splits = {
            label: _best_split(centres[labels == label], sizes[labels == label])
            for label in np.unique(labels)
        }
        best_label = max(splits, key=lambda label: splits[label][0])
        labels[np.flatnonzero(labels == best_label)[splits[best_label][1]]] = k
        labels_by_k[k + 1] = labels
    return labels_by_k


def _cluster_agglomerative(
    centres: np.ndarray, sizes: np.ndarray, max_clusters: int, linkage: str
) -> dict[int, np.ndarray]:
    """Run agglomerative clustering with Lance-Williams distance updates and return the labels for each ``k``."""
    sizes, labels = sizes.astype(float), np.arange(len(sizes))
    distances = np.linalg.norm(centres[:, None] - centres, axis=2)
    if linkage == "ward":
        distances = distances**2 * np.outer(sizes, sizes) / np.add.outer(sizes, sizes)
    labels_by_k = dict.fromkeys(range(len(sizes), max_clusters + 1), labels.copy())
    for k in range(len(sizes) - 1, 0, -1):
        active = labels == np.arange(len(labels))
        a, b = np.unravel_index(
            np.where(np.triu(np.outer(active, active), 1), distances, np.inf).argmin(),
            distances.shape,
        )
        merged_size = sizes[a] + sizes[b]
        weighted_sum = sizes[a] * distances[a] + sizes[b] * distances[b]
        distances[a] = distances[:, a] = {
            "single": np.minimum(distances[a], distances[b]),
            "complete": np.maximum(distances[a], distances[b]),
            "average": weighted_sum / merged_size,
            "ward": (
                weighted_sum + sizes * (distances[a] + distances[b] - distances[a, b])
            )
            / (merged_size + sizes),
        }[linkage]
        sizes[a], labels[labels == b] = merged_size, a
        labels_by_k[k] = np.unique(labels, return_inverse=True)[1]
    return labels_by_k


class Hierarchy(NamedTuple):
    """Result of hierarchical clustering.

    ``rows`` is the input with a ``cluster_<k>`` column per requested ``k``. ``tree`` holds each cluster's parent, size
    and centre.
    """

    rows: DataFrame
    tree: DataFrame


def hierarchical_clusters(
    df: DataFrame,
    identity: str,
    point: Column,
    k_values: Sequence[int],
    linkage: str = "divisive",
    seed: int = 0,
) -> Hierarchy:
    """Build a ``divisive``, ``ward``, ``complete``, ``average`` or ``single`` dendrogram and cut it at each ``k``.

    Spark first aggregates the rows into a fixed number of micro-clusters. The dendrogram is built from their weighted
    centres, which avoids computing pairwise distances between rows.
    """
    with _cache_vectors(df, identity, point) as vectors:
        max_micro_clusters = max(MICRO_CLUSTERS, *k_values)
        micro_clusters = Clusters(
            point, vectors.fit(max_micro_clusters, seed, COARSE_FIT_PARAMS)
        )
    assigned_df = micro_clusters.assign(df, "_micro")
    mean = vector_to_array(
        Summarizer.mean(array_to_vector(point.cast("array<double>")))
    )
    micro_stats = collect_bounded(
        assigned_df.groupBy("_micro").agg(F.count("*"), mean),
        max_micro_clusters,
        "clusters",
    )
    if not micro_stats:
        raise ValueError("there are no rows to cluster")
    micro_ids, sizes, centres = map(np.array, zip(*sorted(micro_stats)))
    labels_by_k = (
        _cluster_divisive(centres, sizes, max(k_values))
        if linkage == "divisive"
        else _cluster_agglomerative(centres, sizes, max(k_values), linkage)
    )

    nodes = []
    for parent_k, k in zip([1, *sorted(k_values)], sorted(k_values)):
        for label in np.unique(labels_by_k[k]):
            in_cluster = labels_by_k[k] == label
            centre = np.average(centres[in_cluster], axis=0, weights=sizes[in_cluster])
            nodes.append(
                (
                    k,
                    label,
                    labels_by_k[parent_k][in_cluster][0],
                    sizes[in_cluster].sum(),
                    centre,
                )
            )
    tree_df = create_local_dataframe(
        df.sparkSession,
        nodes,
        "cut int, cluster int, parent int, members bigint, centre array<double>",
    )
    schema = ", ".join(["_micro int", *[f"cluster_{k} int" for k in k_values]])
    lookup_df = create_local_dataframe(
        df.sparkSession, zip(micro_ids, *[labels_by_k[k] for k in k_values]), schema
    )
    return Hierarchy(
        assigned_df.join(F.broadcast(lookup_df), "_micro").drop("_micro"), tree_df
    )
