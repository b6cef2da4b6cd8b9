"""Single-pass cross-validation of linear models.

A linear model and its error can both be computed from moments, and moments are additive. One pass that aggregates
moments per fold is therefore enough to fit and evaluate any number of linear models on any combination of folds.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.columns import first_match, linear_sql
from tallyworks.operators.inference.linear import RESPONSE
from tallyworks.plans.moments import (
    Moments,
    Terms,
    gather_moments_by,
    normalise_terms,
    pooled,
)

# Takes training moments and returns the slopes of all terms, with one row per candidate model.
Fitter = Callable[[Moments], np.ndarray]


def term_names(moments: Moments) -> list[str]:
    """Return the column names in ``moments``, excluding the response."""
    return [name for name in moments.names if name != RESPONSE]


def squared_errors(train: Moments, test: Moments, candidates: np.ndarray) -> np.ndarray:
    """Return the mean squared error on ``test`` for each row of slopes, with its intercept fitted on ``train``."""
    terms = term_names(train)
    intercepts = [train.intercept(RESPONSE, terms, slopes) for slopes in candidates]
    return np.array(
        [
            test.mean_squared_error(RESPONSE, terms, *model)
            for model in zip(intercepts, candidates)
        ]
    )


@dataclass(frozen=True)
class FoldedMoments:
    """Per-fold moments of a response and its terms."""

    spark: SparkSession
    terms: dict[str, str]
    fold: Column
    parts: dict[int, Moments]

    @classmethod
    def gather(
        cls, df: DataFrame, response: str, terms: Terms, fold: Column
    ) -> "FoldedMoments":
        """Aggregate the complete rows by fold in one pass. ``response`` is a column name or SQL expression."""
        terms = normalise_terms(terms)
        moments_by_fold = gather_moments_by(
            df.withColumn("_fold", fold), {**terms, RESPONSE: response}, "_fold"
        )
        return cls(df.sparkSession, terms, fold, moments_by_fold)

    def only(self, fold: int) -> Moments:
        """Return the moments of one fold."""
        return pooled(
            [moments for fold_id, moments in self.parts.items() if fold_id == fold],
            [*self.terms, RESPONSE],
        )

    def without(self, fold: int | None = None) -> Moments:
        """Return the pooled moments of all folds, excluding ``fold`` if given."""
        return pooled(
            [moments for fold_id, moments in self.parts.items() if fold_id != fold],
            [*self.terms, RESPONSE],
        )

    def cross_validate(self, fitter: Fitter) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate's mean held-out squared error and its standard error; NaN with fewer than two folds."""
        if len(self.parts) < 2:
            return tuple(np.full((2, len(fitter(self.without()))), np.nan))
        train_moments = {fold: self.without(fold) for fold in self.parts}
        errors = np.array(
            [
                squared_errors(train, self.parts[fold], fitter(train))
                for fold, train in train_moments.items()
            ]
        )
        return errors.mean(axis=0), errors.std(axis=0, ddof=1) / np.sqrt(len(errors))

    def prediction(self, fitter: Fitter, holdout_fold: int | None = None) -> Column:
        """Return the prediction of the fitter's first candidate, fitted on all folds except any ``holdout_fold``."""
        train = self.without(holdout_fold)
        slopes = fitter(train)[0]
        active_terms = [
            expr for expr, slope in zip(self.terms.values(), slopes) if slope
        ]
        return F.expr(
            linear_sql(
                active_terms,
                slopes[slopes != 0],
                train.intercept(RESPONSE, list(self.terms), slopes),
            )
        )

    def out_of_fold(self, fitter: Fitter) -> Column:
        """Return each row's out-of-fold ``prediction``. Rows outside the folds use the model fitted on all folds."""
        by_fold = [
            (self.prediction(fitter, fold), self.fold == fold) for fold in self.parts
        ]
        return first_match(by_fold, self.prediction(fitter))
