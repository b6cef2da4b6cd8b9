"""Model-agnostic explanations computed from predictions only.

A model is a function that adds a ``prediction`` column to a DataFrame of its features and leaves the other columns
unchanged, as ``Predictor.predict`` does. Each explainer builds all the rows it needs to score and calls the model
once, and rows with identical features are scored only once. For boosted trees and linear models, ``shapley`` is exact
and needs no background data.
"""

import math
import random
from collections.abc import Callable, Mapping, Sequence
from itertools import permutations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.columns import linear_sql, sql_literal
from tallyworks.functions.draws import Seed, choice, random_key
from tallyworks.functions.stats import weighted_mean
from tallyworks.operators.reshape import cross_grid
from tallyworks.plans.groups import join_group_summary
from tallyworks.plans.lineage import materialize
from tallyworks.plans.parallel import spread, repartition_for_rows, ensure_parallelism
from tallyworks.plans.quantiles import cumulative_counts, quantile_of, value_counts
from tallyworks.plans.scan import number_rows

Model = Callable[[DataFrame], DataFrame]
ROWS_PER_SHUFFLE_GROUP = 10_000
MAX_BACKGROUND = 100_000


def permutation_importance(
    df: DataFrame,
    id_col: str,
    model: Model,
    loss: Column,
    features: Sequence[str],
    repeats: int = 10,
    seed: Seed = 0,
) -> DataFrame:
    """Compute the ``increase`` in mean per-row ``loss`` when each ``feature`` is permuted, averaged over ``repeats``.

    Rows are assigned to random groups, and each takes the value of the next row in a random order within its group.
    Every row is then equally likely to supply the value, and no global sort is needed.
    """
    n, base_loss = model(df).agg(F.count("*"), F.avg(loss)).first()
    bucketed = cross_grid(
        model(df).withColumn("_loss", loss).drop("prediction"), _repeat=range(repeats)
    ).withColumns(
        {
            "_group": choice(
                1 + n // ROWS_PER_SHUFFLE_GROUP, f"{seed}/group", "_repeat", id_col
            ),
            "_turn": random_key(f"{seed}/turn", "_repeat", id_col),
        }
    )
    window = Window.partitionBy("_repeat", "_group").orderBy("_turn")
    feature_struct = F.struct(*features)
    paired = repartition_for_rows(
        bucketed, n * repeats, "_repeat", "_group"
    ).withColumn(
        "_donor",
        F.coalesce(
            F.lead(feature_struct).over(window), F.first(feature_struct).over(window)
        ),
    )
    permuted = cross_grid(paired, _feature=features).withColumns(
        {
            name: F.when(F.col("_feature") == name, F.col("_donor")[name]).otherwise(
                F.col(name)
            )
            for name in features
        }
    )
    return (
        model(permuted)
        .groupBy(F.col("_feature").alias("feature"))
        .agg(
            F.lit(n).cast("bigint").alias("n"),
            F.lit(base_loss).cast("double").alias("base_loss"),
            F.avg(loss - F.col("_loss")).alias("increase"),
        )
    )


def predict_on_grid(
    df: DataFrame, model: Model, grid: Mapping[str, Sequence[object]]
) -> DataFrame:
    """Add each row's ``prediction`` at every combination of ``set_<feature>`` values. None keeps the original value."""
    crossed = cross_grid(df, **{f"set_{name}": values for name, values in grid.items()})
    crossed = crossed.withColumns(
        {
            f"set_{name}": F.col(f"set_{name}").cast(df.schema[name].dataType)
            for name in grid
        }
    )
    return model(
        crossed.withColumns({name: F.coalesce(f"set_{name}", name) for name in grid})
    )


def partial_dependence(
    df: DataFrame,
    model: Model,
    features: Sequence[str],
    grid: Mapping[str, Sequence[object]],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute the ``mean_prediction`` and exact quantiles of the ``predict_on_grid`` predictions at each grid point.

    ``centred`` is the mean minus the mean at the first value of the first grid feature.
    """
    grid_cols = [f"set_{name}" for name in grid]
    distinct_rows = spread(
        df.groupBy(*features).agg(F.count("*").alias("_rows")), *features
    )
    counts = value_counts(
        predict_on_grid(distinct_rows, model, grid), grid_cols, "prediction", "_rows"
    )
    curve = materialize(
        cumulative_counts(counts, grid_cols)
        .groupBy(*grid_cols)
        .agg(
            weighted_mean("_value", "_count").alias("mean_prediction"),
            *[quantile_of(p).alias(name) for name, p in quantiles.items()],
        )
    )
    start = curve.filter(F.col(grid_cols[0]).eqNullSafe(next(iter(grid.values()))[0]))
    joined = join_group_summary(
        curve,
        start.selectExpr(*grid_cols[1:], "mean_prediction AS _start"),
        grid_cols[1:],
    )
    return joined.withColumn("centred", F.expr("mean_prediction - _start")).drop(
        "_start"
    )


def _array_literal_sql(values: np.ndarray) -> str:
    """Render a small vector or matrix as a SQL array literal."""
    return (
        f"array({', '.join(map(_array_literal_sql, values))})"
        if np.ndim(values)
        else sql_literal(float(values))
    )


def _apply_feature_masks(
    df: DataFrame, features: Sequence[str], masks: np.ndarray, prefix: str
) -> DataFrame:
    """Repeat each row for every ``_mask`` index, adding a prefixed copy of the features that the mask selects."""
    masked_cols = {
        prefix
        + name: F.when(
            F.expr(f"{_array_literal_sql(masks[:, index])}[_mask] = 1"), F.col(name)
        )
        for index, name in enumerate(features)
    }
    return df.withColumn(
        "_mask", F.explode(F.sequence(F.lit(0), F.lit(len(masks) - 1)))
    ).withColumns(masked_cols)


def _sample_background(
    df: DataFrame, id_col: str, features: Sequence[str], size: int, seed: Seed
) -> DataFrame:
    """Randomly sample at most ``size`` rows, adding the row ``_number`` and the sample ``_size``."""
    if size > MAX_BACKGROUND:
        raise ValueError(
            f"the background would have over {MAX_BACKGROUND:,} rows; allow a wider tolerance"
        )
    sampled = (
        df.select(*features, random_key(seed, id_col).alias("_draw"))
        .orderBy("_draw")
        .limit(size)
    )
    return number_rows(sampled, [], ["_draw"], "_number", "_size")


def _worths(
    df: DataFrame,
    model: Model,
    features: Sequence[str],
    masks: np.ndarray,
    sample: DataFrame,
    slices: np.ndarray,
) -> DataFrame:
    """Compute each distinct row's coalition values, ``_worths``: the mean prediction under each mask.

    Features that a mask excludes come from its slice of the background ``sample``, given as a start and a length.
    Slices wrap around if the sample is too small.
    """
    row_cols, sample_cols = (
        [f"_{side}_{name}" for name in features] for side in ("own", "other")
    )
    starts, lengths = (f"{_array_literal_sql(values)}[_mask]" for values in slices.T)
    sliced = _apply_feature_masks(sample, features, ~masks, "_other_").filter(
        f"pmod(_number - {starts}, _size) < {lengths}"
    )
    background = sliced.groupBy("_mask", *sample_cols).agg(F.count("*").alias("_rows"))
    masked = _apply_feature_masks(
        ensure_parallelism(materialize(df.select(*features).distinct()), *features),
        features,
        masks,
        "_own_",
    )
    deduped = spread(masked.select("_mask", *row_cols).distinct(), "_mask", *row_cols)
    imputed = deduped.join(F.broadcast(background), "_mask").withColumns(
        dict(zip(features, map(F.coalesce, row_cols, sample_cols)))
    )
    means = (
        model(imputed)
        .groupBy("_mask", *row_cols)
        .agg(weighted_mean("prediction", "_rows").alias("_worth"))
    )
    in_mask_order = F.sort_array(F.collect_list(F.struct("_mask", "_worth")))["_worth"]
    return (
        join_group_summary(masked, materialize(means), ["_mask", *row_cols])
        .groupBy(*features)
        .agg(in_mask_order.alias("_worths"))
    )


def _weighted_sum_sql(weights: np.ndarray) -> str:
    nonzero_indices = np.flatnonzero(weights)
    return linear_sql(
        [f"_worths[{index}]" for index in nonzero_indices], weights[nonzero_indices]
    )


def attribute_predictions(
    df: DataFrame,
    id_col: str,
    model: Model,
    features: Sequence[str],
    tolerance: float = 0.02,
    background: int | None = None,
    max_permutations: int = 24,
    seed: int = 0,
) -> DataFrame:
    """Decompose each row's ``prediction`` minus the overall ``baseline`` into a contribution per ``feature``.

    ``break_down`` is the change in the mean prediction as the features are fixed at the row's values in the given
    order. ``shapley`` averages that over all permutations, or over ``max_permutations`` random ones if there are more.

    The means are taken over a ``background`` sample, each row of which is used for the given order and one permutation.
    Its size defaults to the smallest that keeps three standard errors within ``tolerance``, assuming the worst-case
    variance for the range of the predictions.
    """
    n_features = len(features)
    rng = random.Random(seed)
    if math.factorial(n_features) <= max_permutations:
        orderings = list(permutations(range(n_features)))
    else:
        orderings = [
            list(range(n_features)),
            *[
                rng.sample(range(n_features), n_features)
                for _ in range(max_permutations - 1)
            ],
        ]
    # The first path gives the break-down. All paths run from _worths[0] (the baseline) to _worths[1] (the prediction).
    paths = np.array([orderings[0], *orderings])
    partial_masks = [
        np.argsort(path) < size for path in paths for size in range(1, n_features)
    ]
    masks = np.array([np.ones(n_features, bool), *partial_masks])
    contrasts = np.zeros((len(paths), n_features, 2 + len(partial_masks)))
    for index, path in enumerate(paths):
        steps = [
            0,
            *range(2 + index * (n_features - 1), 2 + (index + 1) * (n_features - 1)),
            1,
        ]
        contrasts[index, path, steps[1:]], contrasts[index, path, steps[:-1]] = 1, -1

    global_mean, half_range = (
        model(df)
        .agg(F.avg("prediction"), F.expr("(max(prediction) - min(prediction)) / 2"))
        .first()
    )
    baseline = F.lit(global_mean).cast("double")
    background = background or max(
        math.ceil((3 * (half_range or 0) / tolerance) ** 2), 1
    )
    slice_size = math.ceil(background / len(orderings))
    slices = np.repeat(
        [
            (0, background),
            *[(i * slice_size, slice_size) for i in range(len(orderings))],
        ],
        n_features - 1,
        axis=0,
    )
    sample = _sample_background(df, id_col, features, background, seed)
    coalition_values = _worths(
        df, model, features, masks, sample, np.vstack([(0, 1), slices])
    )
    scored = join_group_summary(
        model(df.select(id_col, *features)), coalition_values, features
    )
    contributions = [
        f"struct({sql_literal(name)} AS feature, {_weighted_sum_sql(mean)} AS shapley, {_weighted_sum_sql(first)} AS break_down)"
        for name, mean, first in zip(features, contrasts[1:].mean(axis=0), contrasts[0])
    ]
    explained = scored.withColumns(
        {"baseline": baseline, "_worths": F.array_prepend("_worths", baseline)}
    ).selectExpr(
        id_col, "prediction", "baseline", f"inline(array({', '.join(contributions)}))"
    )
    return explained.select(
        id_col, "feature", "prediction", "baseline", "shapley", "break_down"
    )


def _balanced_masks(n_features: int) -> np.ndarray:
    """Build a fold-over Hadamard design: a small set of masks in which features are masked pairwise independently."""
    runs = np.arange(1 << n_features.bit_length())
    base_design = (
        np.bitwise_count(runs[:, None] & np.arange(1, n_features + 1)) % 2 == 0
    )
    return np.unique(np.vstack([base_design, ~base_design]), axis=0)


def local_surrogate(
    df: DataFrame,
    id_col: str,
    model: Model,
    features: Sequence[str],
    samples: int = 5_000,
    kernel_width: float = 0.75,
    n_features: int | None = None,
    cutoff: float = 0.5,
    seed: Seed = 0,
) -> DataFrame:
    """Explain each row's predicted probability with a LIME-style linear model fitted to perturbed copies of the row.

    A copy keeps some of the row's features and takes the rest from one of ``samples`` background rows, each of which
    yields two complementary copies. Copies with more replaced features get less weight. A feature's ``weight`` is what
    keeping it adds to the prediction, and its ``effect`` says whether that ``supports`` or ``contradicts`` the
    predicted class. ``local_fit`` is the linear model's R squared.
    """
    masks = _balanced_masks(len(features))
    kernel_weights = np.exp(-(~masks).mean(axis=1) / kernel_width**2)
    kernel_weights /= kernel_weights.sum()
    design = np.column_stack([np.ones(len(masks)), masks])
    # All rows share the masks and kernel weights, so one matrix maps any row's predictions to its coefficients.
    solver = np.linalg.solve(
        design.T * kernel_weights @ design, design.T * kernel_weights
    )

    def mean_square_sql(contrasts: np.ndarray) -> str:
        eigvals, eigvecs = np.linalg.eigh(contrasts.T * kernel_weights @ contrasts)
        directions = _array_literal_sql(
            (eigvecs * np.sqrt(np.abs(eigvals))).T[eigvals > 1e-12].tolist()
            or [0 * kernel_weights]
        )
        projection = "aggregate(zip_with(direction, _worths, (a, b) -> a * b), 0D, (total, part) -> total + part)"
        return f"aggregate({directions}, 0D, (squares, direction) -> squares + pow({projection}, 2))"

    identity = np.eye(len(masks))
    r_squared = f"1 - try_divide({mean_square_sql(identity - design @ solver)}, {mean_square_sql(identity - kernel_weights)})"
    entries = [
        f"struct(-abs({weight}) AS size, {sql_literal(name)} AS feature, "
        f"string(`{name}`) AS feature_value, {weight} AS weight)"
        for name, weight in zip(features, map(_weighted_sum_sql, solver[1:]))
    ]
    top_features = f"slice(sort_array(array({', '.join(entries)})), 1, {n_features or len(features)})"
    # The masks are sorted, so each mask's complement is at the mirrored index.
    indices = np.arange(len(masks))
    slice_size = math.ceil(2 * samples / len(masks))
    slices = slice_size * np.column_stack(
        [np.minimum(indices, indices[::-1]), np.ones(len(masks))]
    )
    sample = _sample_background(df, id_col, features, samples, seed)
    surrogates = _worths(df, model, features, masks, sample, slices).selectExpr(
        *features, f"{r_squared} AS local_fit", f"{top_features} AS _strongest"
    )
    scored = join_group_summary(
        model(df.select(id_col, *features)), surrogates, features
    )
    return scored.selectExpr("*", "posexplode(_strongest) AS (_at, _entry)").selectExpr(
        id_col,
        "_at + 1 AS position",
        "_entry.feature",
        "_entry.feature_value",
        "_entry.weight",
        "prediction",
        f"if((_entry.weight > 0) = (prediction > {cutoff}), 'supports', 'contradicts') AS effect",
        "local_fit",
    )
