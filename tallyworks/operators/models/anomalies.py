"""Unsupervised anomaly detection."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tallyworks.functions.draws import choice, random_key, uniform
from tallyworks.operators.features.transforms import Components
from tallyworks.operators.ranking import top_k
from tallyworks.plans.bounded import collect_bounded
from tallyworks.plans.groups import Arrays, join_group_summary, map_groups
from tallyworks.plans.parallel import ensure_parallelism
from tallyworks.plans.quantiles import exact_quantiles

SCORING_BATCH_SIZE = 2_048


def _expected_depth(n: int) -> float:
    """Return the average path length needed to isolate one of ``n`` rows with random splits."""
    return (
        2 * (math.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n
        if n > 2
        else max(n - 1.0, 0.0)
    )


def _grow_tree(points: np.ndarray, max_depth: int, rng: np.random.Generator) -> Arrays:
    """Build an isolation tree, stored as arrays in binary heap order.

    A leaf above the last level routes all rows left, so every traversal takes the same number of steps.
    ``depth`` is the path length, normalised by the expected path length for the whole sample.
    """
    heap_size = 2 ** (max_depth + 1)
    split_features = np.zeros(heap_size, dtype=int)
    thresholds = np.full(heap_size, np.inf)
    depths = np.zeros(heap_size)
    stack = [(1, 0, points)]
    while stack:
        node, level, rows = stack.pop()
        for feature in (
            rng.permutation(points.shape[1])
            if level < max_depth and len(rows) > 1
            else ()
        ):
            values = rows[:, feature]
            if (low := values.min()) < (high := values.max()):
                split_features[node], thresholds[node] = feature, rng.uniform(low, high)
                goes_right = values > thresholds[node]
                stack += [
                    (2 * node, level + 1, rows[~goes_right]),
                    (2 * node + 1, level + 1, rows[goes_right]),
                ]
                break
        else:
            depths[node << (max_depth - level)] = level + _expected_depth(len(rows))
    return {
        "node": np.arange(heap_size),
        "axis": split_features,
        "cut": thresholds,
        "depth": depths / (_expected_depth(len(points)) or 1),
    }


class _Forests(NamedTuple):
    """Tree arrays from ``_grow_tree``, indexed by forest, tree and node."""

    axis: np.ndarray
    cut: np.ndarray
    depth: np.ndarray

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return each point's anomaly score, ``2 ** -(mean normalised depth)``, averaged over the forests."""
        values = points.ravel()
        row_offsets = np.arange(len(points)) * points.shape[1]
        scores = []
        for forest in zip(*self):
            total_depth = np.zeros(len(points))
            for split_features, thresholds, depths in zip(*forest):
                node = np.ones(len(points), dtype=int)
                for _ in range(len(thresholds).bit_length() - 2):
                    node += node + (
                        values[row_offsets + split_features[node]] > thresholds[node]
                    )
                total_depth += depths[node]
            scores.append(2 ** (-total_depth / len(forest[0])))
        return np.mean(scores, axis=0)


def isolation_forest(
    df: DataFrame,
    identity: str,
    features: Sequence[str],
    num_trees: int = 100,
    num_forests: int = 1,
    sample_size: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Add an isolation forest ``score`` from 0 to 1, averaged over ``num_forests``. Higher is more anomalous.

    Each tree is trained in a task on its own sample of ``sample_size`` rows. The model size depends only on the
    hyperparameters, so the forests are broadcast and each partition is scored locally.
    """
    feature_cols = list(features)
    total_trees = num_trees * num_forests
    row_count = df.count()
    if not row_count:
        return df.withColumn("score", F.lit(None).cast("double"))
    max_depth = math.ceil(math.log2(sample_size))
    # Assign each row to consecutive trees from a random offset, oversampling so trees have spare rows on average.
    trees_per_row = F.least(
        F.floor(
            1.25 * sample_size * total_trees / row_count
            + uniform(f"{seed}/run", identity)
        ),
        F.lit(total_trees),
    )
    exploded_df = df.where(trees_per_row > 0).select(
        identity,
        *feature_cols,
        F.explode(F.sequence(F.lit(1), trees_per_row)).alias("_tree"),
    )
    assigned_df = exploded_df.withColumn(
        "_tree",
        (F.col("_tree") + choice(total_trees, f"{seed}/start", identity)) % total_trees,
    )
    samples_df = top_k(
        assigned_df.withColumn("_draw", random_key(seed, "_tree", identity)),
        ["_tree"],
        ["_draw"],
        sample_size,
    )

    def fit_tree(sample: Arrays) -> Arrays:
        rng = np.random.default_rng(sample["_draw"].view(np.uint64)[:2])
        return _grow_tree(
            np.column_stack([sample[name] for name in feature_cols]).astype(float),
            max_depth,
            rng,
        )

    nodes_df = map_groups(
        samples_df,
        ["_tree"],
        ["_draw"],
        fit_tree,
        "node int, axis bigint, cut double, depth double",
    )
    sorted_nodes = F.sort_array(F.collect_list(F.struct("node", *_Forests._fields)))
    tree_rows = sorted(
        collect_bounded(
            nodes_df.groupBy("_tree").agg(
                *[sorted_nodes[field] for field in _Forests._fields]
            ),
            total_trees,
            "trees",
        )
    )
    forest_arrays = [
        np.reshape(values, (num_forests, num_trees, -1))
        for values in list(zip(*tree_rows))[1:]
    ]
    broadcast_forests = df.sparkSession.sparkContext.broadcast(forest_arrays)

    @F.pandas_udf(DoubleType())
    def score(batch: pd.DataFrame) -> pd.Series:
        blocks = np.array_split(
            np.ascontiguousarray(batch.to_numpy(float)),
            1 + len(batch) // SCORING_BATCH_SIZE,
        )
        return pd.Series(
            np.concatenate(
                [_Forests(*broadcast_forests.value).score(block) for block in blocks]
            )
        )

    return ensure_parallelism(df, identity).withColumn(
        "score", score(F.struct(*feature_cols))
    )


def reconstruction_anomaly(df: DataFrame, components: Components, k: int) -> DataFrame:
    """Add the first ``k`` principal component scores and the mean squared reconstruction ``error``."""
    score_exprs = components.scores_sql(k)
    total_ss, explained_ss = (
        " + ".join(f"pow({expr}, 2)" for expr in exprs)
        for exprs in (components.centred_sql, score_exprs)
    )
    projected_df = df.selectExpr(
        "*", *[f"{expr} AS {name}" for name, expr in score_exprs.items()]
    )
    return projected_df.withColumn(
        "error",
        F.expr(f"abs(({total_ss}) - ({explained_ss})) / {len(components.names)}"),
    )


def flag_above_quantile(df: DataFrame, column: str, probability: float) -> DataFrame:
    """Add a ``flagged`` column that is true where the value is strictly above the column's exact quantile."""
    with_threshold_df = join_group_summary(
        df, exact_quantiles(df, [], column, {"_limit": probability}), []
    )
    return with_threshold_df.withColumn(
        "flagged", F.col(column) > F.col("_limit")
    ).drop("_limit")
