"""K-medoids clustering of mixed numeric and categorical features using Gower distance.

Medoids are added greedily and then swapped, as in PAM. Each iteration samples a bounded number of candidates, and one
pass over all rows computes the exact total distance for every possible addition or swap. The full pairwise distance
matrix is never materialised.
"""

from collections.abc import Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.draws import uniform
from tallyworks.operators.ranking import top_k
from tallyworks.plans.groups import get_column_type
from tallyworks.plans.neighbours import TIE_DECIMALS, point_matrix
from tallyworks.plans.parallel import ensure_parallelism
from tallyworks.plans.relay import Relay

CANDIDATES = 256
ROWS_PER_BLOCK = 256
# Stop swapping after this many consecutive iterations reduce the total distance by less than the tolerance.
PATIENCE = 2


def gower_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise mean absolute difference over features present in both points, or 1 if there are none.

    Numeric features must be scaled by their range and categories encoded as integers, as differences are capped at 1.
    """
    total = np.zeros((len(left), len(right)))
    for a, b in zip(left.T, right.T):
        total += np.fmax(np.minimum(np.abs(a[:, None] - b), 1), 0)
    valid_counts = np.isfinite(left).astype(float) @ np.isfinite(right).T
    return np.divide(total, valid_counts, np.ones(total.shape), where=valid_counts > 0)


def _with_feature_vector(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    values = [
        F.when(F.abs(F.col(name).cast("double")) < np.inf, F.col(name).cast("double"))
        for name in numeric_cols
    ]
    ranges = df.agg(
        F.count("*"), *[F.array(F.min(x), F.max(x) - F.min(x)) for x in values]
    ).first()[1:]
    scaled = [
        (value - (minimum or 0)) / (span or 1)
        for value, (minimum, span) in zip(values, ranges)
    ]
    encoded = [
        F.when(F.col(name).isNotNull(), F.shiftrightunsigned(F.xxhash64(name), 11))
        for name in categorical_cols
    ]
    return df.withColumn("_point", F.array(*scaled, *encoded).cast("array<double>"))


def _assign_nearest_medoid(points: DataFrame, medoids: np.ndarray) -> DataFrame:
    """Add a ``_nearest`` struct with the nearest medoid's ``index`` and ``distance``. Ties go to the lowest index."""

    @F.arrow_udf("index bigint, distance double")
    def find_nearest(vectors: pa.Array) -> pa.Array:
        distances = (
            gower_distance(point_matrix(vectors), medoids)
            if len(medoids)
            else np.ones((len(vectors), 1))
        )
        index = distances.round(TIE_DECIMALS).argmin(axis=1)
        return pa.StructArray.from_arrays(
            [index, distances[np.arange(len(vectors)), index]], ["index", "distance"]
        )

    # The UDF is deterministic. Marking it otherwise stops the optimiser from duplicating it in a filter on its result.
    return points.withColumn("_nearest", find_nearest.asNondeterministic()("_point"))


def _draw(
    points: DataFrame, medoids: np.ndarray, num_candidates: int, seed: str
) -> pa.Table:
    """Sample candidates from each cluster, half biased toward its medoid and half biased away from it."""
    distance = F.col("_nearest.distance")
    random_value = uniform(seed, "id")
    sort_keys = F.posexplode(
        F.array(distance * (1 + random_value), -F.log(random_value) / distance)
    ).alias("leaning", "order")
    eligible = (
        _assign_nearest_medoid(points, medoids)
        .filter(F.round(distance, TIE_DECIMALS) > 0)
        .select("*", "_nearest.index", sort_keys)
    )
    sampled = top_k(
        eligible,
        ["index", "leaning"],
        ["order", "id"],
        max(num_candidates // (2 * max(len(medoids), 1)), 1),
    )
    return sampled.select("id", "_point").toArrow().sort_by("id")


def _compute_candidate_costs(
    medoids: np.ndarray, candidates: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    """Return the current total distance, then the totals after adding each candidate or swapping it for each medoid.

    Distances are scaled by 1e9 and rounded to integers so that summation order cannot affect the selection.
    """
    points = point_matrix(batch["_point"])
    current_cost = 0.0
    costs = np.zeros((1 + len(medoids), len(candidates)))
    for block in np.array_split(points, 1 + len(points) // ROWS_PER_BLOCK):
        medoid_dist = np.column_stack(
            [gower_distance(block, medoids), np.ones((len(block), 2))]
        )
        medoid_dist, candidate_dist = (
            np.rint(distances * 10**TIE_DECIMALS)
            for distances in (medoid_dist, gower_distance(block, candidates))
        )
        nearest_dist, second_dist = np.sort(medoid_dist, axis=1).T[:2, :, None]
        dist_after_add = np.minimum(candidate_dist, nearest_dist)
        costs += dist_after_add.sum(axis=0)
        costs[1:] += (
            medoid_dist.argmin(axis=1) == np.arange(len(medoids))[:, None]
        ) @ (np.minimum(candidate_dist, second_dist) - dist_after_add)
        current_cost += nearest_dist.sum()
    return np.append(current_cost, costs)


def _select_medoids(
    relay: Relay,
    num_features: int,
    k: int,
    num_candidates: int,
    tolerance: float,
    seed: int,
) -> dict[object, np.ndarray]:
    medoids_by_id, stalled_steps = {}, 0
    for step in count():
        medoids = np.reshape(list(medoids_by_id.values()), (-1, num_features))
        if (
            stalled_steps == PATIENCE
            or not (
                sampled := _draw(relay.table, medoids, num_candidates, f"{seed}/{step}")
            ).num_rows
        ):
            return dict(sorted(medoids_by_id.items()))
        candidates = point_matrix(sampled["_point"])
        sums = relay.sum(partial(_compute_candidate_costs, medoids, candidates))
        current_cost = sums[0]
        costs = sums[1:].reshape(-1, len(candidates))
        if len(medoids_by_id) < k:
            best_index = costs[0].argmin()
        else:
            swap_index, best_index = np.unravel_index(
                costs[1:].argmin(), costs[1:].shape
            )
            stalled_steps = (
                0
                if costs[1:].min() < (1 - tolerance) * current_cost
                else stalled_steps + 1
            )
            if costs[1:].min() >= current_cost:
                continue
            del medoids_by_id[list(medoids_by_id)[swap_index]]
        medoids_by_id[sampled["id"][best_index].as_py()] = candidates[best_index]


def cluster_k_medoids(
    df: DataFrame,
    id_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    k: int,
    candidates: int = CANDIDATES,
    tolerance: float = 0.001,
    seed: int = 0,
) -> DataFrame:
    """Assign each row to the nearest of ``k`` medoids, adding that medoid's ID as ``medoid_id`` and its ``distance``.

    Numeric features contribute their absolute difference divided by the column's range, and categorical features 0 or
    1; nulls are excluded from the mean. Medoids are a positive distance apart, so fewer than ``k`` are selected if
    every row coincides with one. Distances equal to nine decimal places are ties, which go to the smaller ID.
    """
    if k < 1 or not (numeric_cols or categorical_cols):
        raise ValueError("segmenting needs at least one segment and one attribute")
    points = _with_feature_vector(df, numeric_cols, categorical_cols)
    with Relay(df.sparkSession) as relay:
        relay.advance(
            ensure_parallelism(points.select(F.col(id_col).alias("id"), "_point"), "id")
        )
        medoids_by_id = _select_medoids(
            relay,
            len(numeric_cols) + len(categorical_cols),
            k,
            candidates,
            tolerance,
            seed,
        )
    medoid_id = F.get(
        F.lit(list(medoids_by_id)).cast(f"array<{get_column_type(df, id_col)}>"),
        F.col("_nearest.index").cast("int"),
    )
    assigned = _assign_nearest_medoid(
        points, np.array(list(medoids_by_id.values()))
    ).drop("_point")
    return assigned.withColumns(
        {"medoid_id": medoid_id, "distance": F.col("_nearest.distance")}
    ).drop("_nearest")
