"""Recursive feature elimination for logistic regression, scored by cross-validated ROC AUC.

Each resample ranks the terms using its own full model and refits the top k terms for every subset size k. Newton
iterations are batched across these hundreds of models, so the data is scanned a few times in total, not per model.
"""

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, compress
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.stats import sample_sd
from tallyworks.operators.inference.logistic import LogisticModel, term_columns
from tallyworks.operators.models.metrics import curve_areas, roc_pr_curves
from tallyworks.plans.bounded import collect_bounded, create_local_dataframe
from tallyworks.plans.lineage import materialize
from tallyworks.plans.moments import Terms, normalise_terms, sum_blocks
from tallyworks.plans.newton import LikelihoodFit, Slope, maximise
from tallyworks.plans.parallel import spread

MAX_RESAMPLES = 1_000
# Maximum number of values collected per pass, and the number per matrix that a task can keep in the CPU cache.
MAX_CELLS, CACHED_CELLS = 1_000_000, 65_536
MIN_ROWS_PER_STEP = 128
# Spark codegen can compile an unrolled sum, but only up to a certain length.
MAX_COMPILED_TERMS = 100


class Resample(NamedTuple):
    """The training split that excludes one ``fold`` of one ``repeat``. Folds are 1-based, so fold 0 keeps all rows."""

    repeat: int
    fold: int


ALL_ROWS = Resample(1, 0)


class EliminationResult(NamedTuple):
    """Metrics per subset ``size``, metrics per resample and size, and the best-size model fitted on all rows."""

    summary: DataFrame
    by_fold: DataFrame
    model: LogisticModel


@dataclass(frozen=True)
class _TrainingData:
    """Materialized training data: the outcome ``y``, one fold column per repeat, an intercept and ``width`` terms."""

    df: DataFrame
    repeats: int
    width: int

    def held_out(self) -> DataFrame:
        """Explode each row into one row per repeat, with its validation ``fold`` and its terms as the array ``x``."""
        fold_cols = self.df.columns[1 : 1 + self.repeats]
        term_cols = self.df.columns[1 + self.repeats :]
        exploded_df = self.df.select(
            "y",
            F.array(*term_cols).alias("x"),
            F.posexplode(F.array(*fold_cols)).alias("repeat", "fold"),
        )
        return exploded_df.withColumn("repeat", F.col("repeat") + 1)

    def varying_terms(self) -> dict[Resample, np.ndarray]:
        """Return a mask of the non-constant terms for each resample and for the full dataset."""
        min_max_exprs = [
            F.array(*[agg(F.col("x")[1 + term]) for term in range(self.width)])
            for agg in (F.min, F.max)
        ]
        bounds_df = self.held_out().groupBy("repeat", "fold").agg(*min_max_exprs)
        fold_bounds = sorted(collect_bounded(bounds_df, MAX_RESAMPLES, "folds"))

        def get_varying_mask(resample: Resample) -> np.ndarray:
            train_bounds = [
                bounds
                for repeat, fold, *bounds in fold_bounds
                if repeat == resample.repeat and fold != resample.fold
            ]
            values = np.reshape(train_bounds, (-1, self.width))
            return (values != values[:1]).any(axis=0)

        return {
            resample: get_varying_mask(resample)
            for resample in (ALL_ROWS, *[Resample(*row[:2]) for row in fold_bounds])
        }

    def fit(
        self,
        models: Mapping[Hashable, tuple[Resample, np.ndarray]],
        warm_starts: Mapping[Hashable, np.ndarray] | None = None,
    ) -> dict[Hashable, LikelihoodFit]:
        """Fit each ``(resample, term mask)`` model with an intercept, starting from ``warm_starts`` or from zeros."""
        masks = {name: np.append(True, mask) for name, (_, mask) in models.items()}

        def evaluate_likelihoods(
            estimates: Mapping[Hashable, np.ndarray],
        ) -> dict[Hashable, Slope]:
            results = {}
            for names in batched(estimates, max(MAX_CELLS // (self.width + 2) ** 2, 1)):
                coefficients = np.zeros((len(names), self.width + 1))
                coefficients[np.array([masks[name] for name in names])] = (
                    np.concatenate([estimates[n] for n in names])
                )
                for name, slope in zip(
                    names,
                    self._slopes([models[name][0] for name in names], coefficients),
                ):
                    active = masks[name]
                    results[name] = Slope(
                        slope.value,
                        slope.gradient[active],
                        slope.information[np.ix_(active, active)],
                    )
            return results

        return maximise(
            evaluate_likelihoods,
            warm_starts or {name: np.zeros(mask.sum()) for name, mask in masks.items()},
        )

    def _slopes(
        self, resamples: Sequence[Resample], coefficients: np.ndarray
    ) -> list[Slope]:
        """Compute each resample's log-likelihood and derivatives at its row of ``coefficients``, in a single pass."""
        (repeat, fold), size, first_term = (
            np.transpose(resamples),
            self.width + 1,
            1 + self.repeats,
        )
        upper = np.triu_indices(size)
        symmetric_idx = np.empty((size, size), int)
        symmetric_idx[upper] = symmetric_idx.T[upper] = (
            1 + size + np.arange(len(upper[0]))
        )

        def summarise_rows(rows: np.ndarray) -> np.ndarray:
            signed_terms = rows[:, first_term:] * (2 * rows[:, :1] - 1)
            margin = signed_terms @ coefficients.T
            # Give held-out rows an infinite margin so they contribute nothing to the sums.
            np.putmask(margin, rows.take(repeat, axis=1) == fold, np.inf)
            negative_margin = np.minimum(margin, 0)
            odds = np.exp(2 * negative_margin - margin)
            denominator = 1 + odds
            error_prob = np.maximum(odds, margin < 0) / denominator
            # Each denominator is at most 2, so 1,000 can be multiplied without overflow before taking one logarithm.
            log_sums = (
                np.log(denominator[start : start + 1_000].prod(axis=0))
                for start in range(0, len(rows), 1_000)
            )
            log_likelihood = negative_margin.sum(axis=0) - sum(log_sums)
            products = signed_terms[:, upper[0]] * signed_terms[:, upper[1]]
            return np.vstack(
                [
                    log_likelihood,
                    signed_terms.T @ error_prob,
                    products.T @ (error_prob * (1 - error_prob)),
                ]
            ).T

        def summarise_block(block: np.ndarray) -> np.ndarray:
            chunk_size = max(
                CACHED_CELLS // max(len(fold), len(upper[0])), MIN_ROWS_PER_STEP
            )
            return sum(
                summarise_rows(block[start : start + chunk_size])
                for start in range(0, len(block), chunk_size)
            )

        sums = sum_blocks(
            self.df, summarise_block, (len(fold), 1 + size + len(upper[0]))
        )
        return [Slope(row[0], row[1 : 1 + size], row[symmetric_idx]) for row in sums]

    def roc_areas(self, coefficients_df: DataFrame) -> DataFrame:
        """Compute the held-out ``auc`` for each row of a small ``(repeat, fold, size, coefficients)`` table."""
        score = F.expr(
            "aggregate(zip_with(x, coefficients, (a, b) -> a * b), 0D, (total, part) -> total + part)"
        )
        if self.width <= MAX_COMPILED_TERMS:
            score = F.expr(
                " + ".join(
                    [
                        "0D",
                        *[
                            f"x[{term}] * coefficients[{term}]"
                            for term in range(self.width + 1)
                        ],
                    ]
                )
            )
        keys = ["repeat", "fold", "size"]
        scored_df = self.held_out().join(
            F.broadcast(coefficients_df), ["repeat", "fold"]
        )
        auc_df = curve_areas(
            roc_pr_curves(scored_df, keys, F.col("y") == 1, score), keys
        )
        return auc_df.select(*keys, F.col("roc_area").alias("auc"))


class _Step(NamedTuple):
    """A resample's model at one subset size: the term added, the ``mask`` of all included terms, and their fit."""

    feature: str | None
    importance: float | None
    mask: np.ndarray
    fit: LikelihoodFit

    def coefficients(self) -> np.ndarray:
        """Return the intercept and the coefficients of all terms, with 0 for excluded terms."""
        coefficients = np.zeros(1 + len(self.mask))
        coefficients[np.append(True, self.mask)] = self.fit.estimates
        return coefficients

    def guess(self, fitted: np.ndarray) -> np.ndarray:
        """Estimate warm-start coefficients for the terms in ``mask`` from a ``fit`` of the terms in ``fitted``."""
        retained, (estimates, covariance, *_) = (
            np.append(True, self.mask[fitted]),
            self.fit,
        )
        dropped_cov = covariance[:, ~retained]
        return estimates[retained] - dropped_cov[retained] @ np.linalg.solve(
            dropped_cov[~retained], estimates[~retained]
        )


def _fit_steps(
    rows: _TrainingData, names: Sequence[str]
) -> dict[tuple[int, int, int], _Step]:
    """Fit a step for each repeat, fold and size. If a full model does not converge, all its sizes reuse that fit."""
    varying_masks, steps = rows.varying_terms(), {}
    for resample, full_fit in rows.fit(
        {resample: (resample, mask) for resample, mask in varying_masks.items()}
    ).items():
        importances = np.zeros(len(names))
        importances[varying_masks[resample]] = np.abs(
            full_fit.estimates / full_fit.std_errors
        )[1:]
        ranking = np.lexsort((names, -importances))
        for size, term in enumerate(ranking, 1):
            top_k_step = _Step(
                names[term],
                importances[term],
                varying_masks[resample] & (np.argsort(ranking) < size),
                full_fit,
            )
            steps[*resample, size] = (
                top_k_step
                if full_fit.converged
                else _Step(None, None, varying_masks[resample], full_fit)
            )
    models = {
        key: (Resample(*key[:2]), step.mask)
        for key, step in steps.items()
        if step.fit.converged
    }
    refits = rows.fit(
        models, {key: steps[key].guess(varying_masks[key[:2]]) for key in models}
    )
    # Retry failed fits from zeros: with nearly separated classes, a warm start can land where the likelihood is flat.
    refits |= rows.fit(
        {key: model for key, model in models.items() if not refits[key].converged}
    )
    return steps | {key: steps[key]._replace(fit=fit) for key, fit in refits.items()}


def recursive_elimination(
    df: DataFrame, outcome: Column, terms: Terms, folds: Sequence[str]
) -> EliminationResult:
    """Select the number of terms by cross-validated AUC. ``folds`` names one column of fold numbers per repeat.

    Terms are ranked by ``importance``, the full model's absolute Wald z, and then by name. Constant terms are excluded
    from the fit and have importance 0. A resample whose full model has no unique finite fit yields no ranking or AUC.
    """
    spark = df.sparkSession
    terms = normalise_terms(terms)
    columns = (
        outcome.cast("double").alias("y"),
        *folds,
        F.lit(1.0).alias("one"),
        *term_columns(terms),
    )
    training_data = _TrainingData(
        materialize(spread(df.select(*columns).dropna())), len(folds), len(terms)
    )
    steps = _fit_steps(training_data, list(terms))
    key_schema = "repeat int, fold int, size int"

    coefficient_rows = [
        (*key, step.coefficients()) for key, step in steps.items() if step.fit.converged
    ]
    auc_df = training_data.roc_areas(
        create_local_dataframe(
            spark, coefficient_rows, f"{key_schema}, coefficients array<double>"
        )
    )
    step_rows = [
        (*key, step.feature, step.importance, step.fit.converged)
        for key, step in steps.items()
    ]
    by_fold_df = create_local_dataframe(
        spark,
        step_rows,
        f"{key_schema}, feature string, importance double, converged boolean",
    )
    by_fold_df = materialize(
        by_fold_df.join(auc_df, ["repeat", "fold", "size"], "left")
    )

    auc_stats = sorted(
        collect_bounded(
            by_fold_df.groupBy("size").agg(F.avg("auc"), sample_sd("auc")),
            len(terms),
            "sizes",
        )
    )
    mean_aucs = {
        size: round(mean, 12) for size, mean, _ in auc_stats if mean is not None
    }
    best_size = max(mean_aucs, key=mean_aucs.get, default=None)
    summary_rows = [
        (size, *steps[*ALL_ROWS, size][:2], *auc, size == best_size)
        for size, *auc in auc_stats
    ]
    schema = "size int, feature string, importance double, mean_auc double, sd_auc double, best boolean"
    best_step = steps[*ALL_ROWS, best_size or len(terms)]
    model = LogisticModel(
        spark, dict(compress(terms.items(), best_step.mask)), best_step.fit
    )
    return EliminationResult(
        create_local_dataframe(spark, summary_rows, schema), by_fold_df, model
    )
