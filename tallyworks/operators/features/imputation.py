"""Missing value imputation using k-nearest neighbours, a trained model or predictive mean matching."""

from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.functions.columns import all_of
from tallyworks.functions.draws import Seed, choice, uniform
from tallyworks.functions.stats import sample_sd
from tallyworks.operators.features.recipe import Recipe, Training
from tallyworks.operators.inference.linear import RESPONSE, fit_linear_model
from tallyworks.operators.joins import stack, union_rows
from tallyworks.operators.models.training import train
from tallyworks.plans.lineage import materialize
from tallyworks.plans.neighbours import knn_join
from tallyworks.plans.parallel import map_concurrently, task_count

ROWS_PER_RANGE = 2_000_000
SAMPLE_PER_RANGE = 50
MAX_SAMPLE = 5_000_000


def scaled_feature_vector(df: DataFrame, features: Sequence[str]) -> Column:
    """Build an array of the features, each divided by its sample standard deviation in ``df``.

    Constant features are set to zero, so they do not affect distances.
    """
    stddevs = Training(df, list(features)).figures(features, sample_sd)
    return F.array(
        *[F.col(name) / sd if sd else F.lit(0.0) for name, (sd,) in stddevs.items()]
    )


def knn_predict(
    df: DataFrame,
    train_df: DataFrame,
    id_col: str,
    vector: Column,
    label_col: str,
    k: int = 5,
    vote: bool = False,
) -> DataFrame:
    """Predict each row's ``estimate`` from its ``k`` nearest neighbours in ``train_df``.

    The estimate is the mean of their labels, or the mode if ``vote`` is set. ``nearest_id`` is the closest neighbour
    and ``reach`` is the distance to the farthest. All three are null if ``train_df`` is empty.
    """
    queries, donors = (
        side.select(F.col(id_col).alias("id"), vector.alias("point"))
        for side in (df, train_df)
    )
    neighbours = knn_join(queries, donors, k).join(
        train_df.select(F.col(id_col).alias("neighbour_id"), label_col), "neighbour_id"
    )
    estimates = neighbours.groupBy(F.col("id").alias(id_col)).agg(
        (F.mode(label_col, deterministic=True) if vote else F.avg(label_col)).alias(
            "estimate"
        ),
        F.min_by("neighbour_id", "position").alias("nearest_id"),
        F.max_by("distance", "position").alias("reach"),
    )
    return df.select(id_col).join(estimates, id_col, "left")


def impute_knn(
    df: DataFrame,
    id_col: str,
    targets: Sequence[str],
    features: Sequence[str],
    k: int = 5,
) -> DataFrame:
    """Estimate each ``target``'s nulls from its observed rows, using ``knn_predict`` on scaled non-null features."""
    vector = scaled_feature_vector(df, features)

    def predict_missing(target: str) -> DataFrame:
        return knn_predict(
            df.filter(F.isnull(target)),
            df.filter(F.isnotnull(target)),
            id_col,
            vector,
            target,
            k,
        )

    return stack(
        "target",
        dict(zip(targets, map_concurrently(df.sparkSession, predict_missing, targets))),
    )


def impute_predicted(
    df: DataFrame, id_col: str, column: str, recipe: Recipe, learner: Estimator
) -> DataFrame:
    """Impute a numeric column with an estimator, such as bagged trees, trained on the rows where it is not null."""
    predictor = train(df.filter(F.isnotnull(column)), [id_col], column, recipe, learner)
    return (
        predictor.predict(df, "_estimate")
        .withColumn(column, F.coalesce(column, "_estimate"))
        .drop("_estimate")
    )


class _Ranges(NamedTuple):
    """Boundaries that range-partition rows by prediction into partitions of roughly equal size.

    Each partition also receives the donors between its ``reach_down`` and ``reach_up`` bounds. These extend more than
    k sampled donors past its edges, which guarantees it contains the k nearest donors on both sides of each row.
    """

    edges: np.ndarray
    reach_down: np.ndarray
    reach_up: np.ndarray

    @classmethod
    def from_sample(
        cls, predictions: np.ndarray, is_donor: np.ndarray, k: int
    ) -> "_Ranges":
        edges = np.sort(predictions)[SAMPLE_PER_RANGE::SAMPLE_PER_RANGE]
        donor_preds = np.pad(
            np.sort(predictions[is_donor]), k + 1, constant_values=(-np.inf, np.inf)
        )
        edge_indices = np.searchsorted(donor_preds, edges)
        return cls(
            edges, donor_preds[edge_indices - k - 1], donor_preds[edge_indices + k]
        )

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign each row a ``_range`` partition ID, replicating donors to every partition whose bounds cover them."""
        for batch in batches:
            base_id, last_id, first_id = (
                np.searchsorted(bounds, batch["_predicted"], side="right")
                for bounds in self
            )
            first_id, last_id = np.where(batch["_donor"], [first_id, last_id], base_id)
            row_indices = np.repeat(np.arange(len(base_id)), last_id - first_id + 1)
            range_ids = (
                first_id[row_indices]
                + np.arange(len(row_indices))
                - np.searchsorted(row_indices, row_indices)
            )
            yield batch.take(row_indices).append_column("_range", pa.array(range_ids))


def _impute_from_donors(table: pa.Table, column: str, k: int) -> pa.Table:
    """Return a partition's recipient rows, each imputed from its ``_pick``-th nearest donor by prediction."""
    table = table.sort_by("_predicted")
    predictions, is_donor, values = (
        table[name].to_numpy().copy() for name in ("_predicted", "_donor", column)
    )
    donor_preds = np.pad(predictions[is_donor], k, constant_values=(-np.inf, np.inf))
    recipient_preds = predictions[~is_donor]
    candidates = np.searchsorted(donor_preds, recipient_preds)[:, None] + np.arange(
        -k, k
    )
    ranked_candidates = np.take_along_axis(
        candidates,
        np.abs(donor_preds[candidates] - recipient_preds[:, None]).argsort(axis=1),
        axis=1,
    )
    donor_indices = ranked_candidates[
        np.arange(len(recipient_preds)), table["_pick"].to_numpy()[~is_donor] - 1
    ]
    values[~is_donor] = values[is_donor][donor_indices - k]
    return table.set_column(
        table.column_names.index(column), column, pa.array(values)
    ).filter(~pc.field("_donor"))


def _match_predictive_means(
    df: DataFrame, column: str, is_sampled: Column, k: int
) -> DataFrame:
    """Return the rows originally missing ``column``, re-imputed from the donors with the closest ``_predicted``."""
    sample = (
        df.filter(is_sampled)
        .select("_predicted", "_donor")
        .limit(2 * MAX_SAMPLE)
        .toArrow()
    )
    ranges = _Ranges.from_sample(*[values.to_numpy() for values in sample.columns], k)
    shuffle_input = union_rows(
        df.filter("NOT _donor"),
        df.filter("_donor").select("_donor", "_predicted", column, "_pick"),
    )
    schema = StructType(
        [*shuffle_input.schema.toNullable(), *StructType.fromDDL("_range bigint")]
    )
    with_range_ids = shuffle_input.mapInArrow(ranges.deal, schema)
    return with_range_ids.groupBy("_range").applyInArrow(
        lambda table: _impute_from_donors(table, column, k), schema
    )


def impute_model(
    df: DataFrame,
    id_col: str,
    columns: Sequence[str],
    predictors: Sequence[str] = (),
    num_iterations: int = 5,
    donors: int = 5,
    seed: Seed = 0,
) -> DataFrame:
    """Impute numeric columns using chained equations with predictive mean matching.

    Each iteration regresses every incomplete column on the current values of the others and on the non-null
    ``predictors``. Each missing value is then drawn at random from the ``donors`` observed rows with the closest
    predictions. Donors shuffle only their value and prediction, and complete rows are materialized once and never
    rewritten.
    """
    stats = Training(df, list(columns)).figures(columns, F.count, F.avg)
    observed_counts = {name: int(count) for name, (count, _) in stats.items() if count}
    row_count = df.count()
    observed_flags = {
        name: f"_has_{name}"
        for name in observed_counts
        if observed_counts[name] < row_count
    }
    sample_size = min(
        SAMPLE_PER_RANGE
        * max(task_count(df.sparkSession), row_count // ROWS_PER_RANGE),
        MAX_SAMPLE,
    )
    imputed = df.select(
        id_col,
        *predictors,
        *[
            F.coalesce(name, F.lit(stats[name][1])).alias(name)
            for name in observed_counts
        ],
        *[F.isnotnull(name).alias(flag) for name, flag in observed_flags.items()],
    )
    is_complete = all_of(map(F.col, observed_flags.values()))
    complete = materialize(imputed.filter(is_complete))
    incomplete = imputed.filter(~is_complete)
    for iteration, name in product(range(num_iterations), observed_flags):
        step_seed = f"{seed}/{iteration}/{name}"
        imputed = complete.union(incomplete)
        covariates = [
            other for other in (*observed_counts, *predictors) if other != name
        ]
        model = fit_linear_model(imputed.filter(observed_flags[name]), name, covariates)
        # Jitter breaks ties at random, so identical rows neither share one donor nor skew a single task.
        jitter_scale = 1e-7 * float(model.moments.scales([RESPONSE])[0])
        scored = imputed.withColumns(
            {
                "_donor": F.col(observed_flags[name]),
                "_predicted": F.expr(model.fitted_sql)
                + jitter_scale * uniform(f"{step_seed}/tie", id_col),
                "_pick": choice(
                    min(donors, observed_counts[name]), f"{step_seed}/donor", id_col
                ),
            }
        )
        is_sampled = uniform(f"{step_seed}/edge", id_col) < sample_size / row_count
        incomplete = materialize(
            incomplete.filter(observed_flags[name]).union(
                _match_predictive_means(scored, name, is_sampled, donors).select(
                    *imputed.columns
                )
            )
        )
    return (
        df.drop(*observed_flags)
        .join(complete.union(incomplete).select(id_col, *observed_flags), id_col)
        .select(*df.columns)
    )
