"""Exact Shapley values for tree ensembles and linear models, in one scan and without joining a background dataset.

For trees, the value of a feature subset is the expected prediction when splits on those features follow the row and
all other splits take both branches, weighted by training row count. If each feature is included with probability t, a
leaf's weight is a polynomial in t, and a Shapley value is the integral of the feature's marginal contribution from 0
to 1. A single tree traversal that tracks the path weight at a few Gauss-Legendre quadrature points therefore gives all
values exactly (Lundberg et al. 2020; Yu et al. 2022).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.columns import quoted
from tallyworks.operators.features.recipe import FittedRecipe
from tallyworks.operators.models.training import Predictor
from tallyworks.plans.bounded import collect_bounded, create_local_dataframe
from tallyworks.plans.moments import sum_blocks
from tallyworks.plans.neighbours import point_matrix

MAX_NODES = 2_000_000

_NODE_SCHEMA = "tree int, node bigint, feature string, threshold double, value double, train_rows bigint"


class Node(NamedTuple):
    """A split on ``feature``, or a leaf if it is None. ``value`` is the mean prediction over its ``train_rows``."""

    feature: str | None
    threshold: float | None
    value: float
    train_rows: int


# The root is node 1. Node i has left child 2i and, for values above its threshold, right child 2i + 1.
Tree = Mapping[int, Node]


def _explain_tree(
    tree: Tree,
    x: Mapping[str, np.ndarray],
    feature_indices: Mapping[str, int],
    shap_values: np.ndarray,
) -> np.ndarray:
    """Add a tree's Shapley values to ``shap_values`` (features by rows) in place, and return its predictions."""
    quad_points, quad_weights = np.polynomial.legendre.leggauss(
        max(tree).bit_length() // 2 + 1
    )
    inclusion_prob, quad_weights, predictions = (
        (quad_points[:, None] + 1) / 2,
        quad_weights / 2,
        np.zeros(shap_values.shape[1]),
    )

    def compute_factors(cover_ratio: float) -> np.ndarray:
        """Return a feature's path weight multiplier and its log-derivative, for rows off and on the path."""
        factor = cover_ratio * (1 - inclusion_prob) + inclusion_prob * [0, 1]
        return np.stack(
            [
                factor,
                np.divide(
                    [-cover_ratio, 1 - cover_ratio],
                    factor,
                    np.zeros(factor.shape),
                    where=factor > 0,
                ),
            ]
        )

    def traverse(
        node_id: int, weight: np.ndarray, in_node: np.ndarray, path: dict
    ) -> np.ndarray:
        node = tree[node_id]
        if node.feature is None:
            predictions[in_node] = node.value
            return node.value * weight
        feature_index = feature_indices[node.feature]
        goes_right = x[node.feature] > node.threshold
        total = 0
        cover_ratio, on_path = path.get(
            feature_index, (1.0, np.ones(len(in_node), bool))
        )
        for child_id, branch_mask in (
            (2 * node_id, ~goes_right),
            (2 * node_id + 1, goes_right),
        ):
            path_entry = (
                cover_ratio * tree[child_id].train_rows / max(node.train_rows, 1),
                on_path & branch_mask,
            )
            # Row state for this feature's splits: 0 = left the path earlier, 1 = leaves it here, 2 = still on it.
            state = on_path.astype(np.intp) + path_entry[1]
            old = compute_factors(cover_ratio)
            new = compute_factors(path_entry[0])
            old = old[..., [0, 1, 1]]
            new = new[..., [0, 0, 1]]
            ratio = np.divide(new[0], old[0], np.zeros(old[0].shape), where=old[0] > 0)
            subtree_sum = traverse(
                child_id,
                weight * ratio.take(state, axis=1),
                in_node & branch_mask,
                path | {feature_index: path_entry},
            )
            shap_values[feature_index] += quad_weights @ (
                subtree_sum * (new[1] - old[1]).take(state, axis=1)
            )
            total = total + subtree_sum
        return total

    traverse(
        1,
        np.ones((len(inclusion_prob), len(predictions))),
        np.ones(len(predictions), bool),
        {},
    )
    return predictions


def _to_long_format(
    explained: DataFrame, passthrough_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    exploded = F.explode(
        F.map_from_arrays(F.lit(list(features)), "_explained.values")
    ).alias("feature", "shapley")
    return explained.select(
        *passthrough_cols, "_explained.margin", "_explained.baseline", exploded
    )


@dataclass(frozen=True)
class TreeExplainer:
    """Shapley explainer for a fitted recipe and trees whose outputs sum to the prediction (log-odds for classifiers)."""

    recipe: FittedRecipe
    trees: Sequence[Tree]

    @classmethod
    def of(cls, predictor: Predictor, train_df: DataFrame) -> "TreeExplainer":
        """Build from boosted trees, counting raw ``train_df`` rows per node. Tree 0 is a leaf with the base score."""
        (base_score, ensemble, _), predictor_cols = (
            predictor.model.parts(),
            predictor.recipe.predictors,
        )
        num_leaves = ensemble.values.shape[1]
        prepared = predictor.recipe.transform(train_df).select(
            *map(quoted, predictor_cols), F.lit(0)
        )
        leaf_counts = sum_blocks(
            prepared,
            lambda x: [
                np.bincount(leaf_ids, minlength=num_leaves)
                for leaf_ids in ensemble.leaves(x)
            ],
            ensemble.values.shape,
        )

        def build_subtree(
            tree_index: int, position: int, node_id: int
        ) -> dict[int, Node]:
            if position >= num_leaves:
                return {
                    node_id: Node(
                        None,
                        None,
                        ensemble.values[tree_index, position - num_leaves],
                        int(leaf_counts[tree_index, position - num_leaves]),
                    )
                }
            if ensemble.thresholds[tree_index, position] == np.inf:
                return build_subtree(tree_index, 2 * position, node_id)
            descendants = build_subtree(
                tree_index, 2 * position, 2 * node_id
            ) | build_subtree(tree_index, 2 * position + 1, 2 * node_id + 1)
            children = descendants[2 * node_id], descendants[2 * node_id + 1]
            row_count = sum(child.train_rows for child in children)
            mean = sum(child.value * child.train_rows for child in children) / max(
                row_count, 1
            )
            split = (
                predictor_cols[int(ensemble.features[tree_index, position])],
                ensemble.thresholds[tree_index, position],
            )
            return {node_id: Node(*split, mean, row_count), **descendants}

        base_tree = {1: Node(None, None, base_score, int(leaf_counts[0].sum()))}
        return cls(
            predictor.recipe,
            [
                base_tree,
                *[
                    build_subtree(tree_index, 1, 1)
                    for tree_index in range(len(leaf_counts))
                ],
            ],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the ``recipe`` and the ``nodes`` table, overwriting any existing explainer at ``path``."""
        self.recipe.save(spark, f"{path}/recipe")
        rows = [
            (tree_index, node_id, *node)
            for tree_index, tree in enumerate(self.trees)
            for node_id, node in tree.items()
        ]
        create_local_dataframe(spark, rows, _NODE_SCHEMA).write.parquet(
            f"{path}/nodes", mode="overwrite"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeExplainer":
        """Load a saved explainer."""
        trees = {}
        for tree_index, node_id, *fields in collect_bounded(
            spark.read.parquet(f"{path}/nodes"), MAX_NODES, "tree nodes"
        ):
            trees.setdefault(tree_index, {})[node_id] = Node(*fields)
        return cls(
            FittedRecipe.load(spark, f"{path}/recipe"),
            [trees[tree_index] for tree_index in sorted(trees)],
        )

    def explain(
        self, df: DataFrame, passthrough_cols: Sequence[str], features: Sequence[str]
    ) -> DataFrame:
        """Return ``passthrough_cols``, ``margin``, ``baseline`` and ``shapley`` for each raw row and ``feature``.

        A feature's one-hot columns are treated as a single feature. Features not used in any split get 0.
        """
        predictor_cols = list(self.recipe.predictors)
        trees = self.trees
        feature_indices = {
            name: list(features).index(
                name if name in features else name.partition("=")[0]
            )
            for name in predictor_cols
        }
        baseline = sum(tree[1].value for tree in trees)

        @F.arrow_udf("margin double, baseline double, values array<double>")
        def explain_batch(points: pa.Array) -> pa.Array:
            x = dict(zip(predictor_cols, np.ascontiguousarray(point_matrix(points).T)))
            shap_values = np.zeros((len(features), len(points)))
            margin = sum(
                _explain_tree(tree, x, feature_indices, shap_values) for tree in trees
            )
            shap_by_row = pa.FixedSizeListArray.from_arrays(
                shap_values.T.ravel(), len(features)
            ).cast(pa.list_(pa.float64()))
            columns = margin, np.full(len(margin), baseline), shap_by_row
            return pa.StructArray.from_arrays(columns, ["margin", "baseline", "values"])

        prepared = self.recipe.transform(
            df.withColumn("_kept", F.struct(*passthrough_cols))
        )
        feature_vector = F.array(
            *[F.col(quoted(name)).cast("double") for name in predictor_cols], F.lit(0.0)
        )
        # The UDF is deterministic. Marking it otherwise stops the optimiser from duplicating it for each field.
        explained = prepared.select(
            "_kept.*",
            explain_batch.asNondeterministic()(feature_vector).alias("_explained"),
        )
        return _to_long_format(explained, passthrough_cols, features)


def linear_shapley(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    term_exprs: Mapping[str, str],
    intercept: float = 0.0,
) -> DataFrame:
    """Compute Shapley values for an additive model, in the same format as ``TreeExplainer.explain``.

    Each feature's term is a SQL expression, such as a coefficient times a column. Its Shapley value is the row's term
    minus that term's mean over ``df``. If a term is null, its Shapley value and the margin are null too.
    """
    terms = [F.expr(expr).cast("double") for expr in term_exprs.values()]
    means = [mean or 0.0 for mean in df.agg(*map(F.avg, terms)).first()]
    explanation = F.struct(
        sum(terms, F.lit(float(intercept))).alias("margin"),
        F.lit(intercept + sum(means)).alias("baseline"),
        F.array(*[term - mean for term, mean in zip(terms, means)]).alias("values"),
    )
    return _to_long_format(
        df.withColumn("_explained", explanation), passthrough_cols, term_exprs
    )
