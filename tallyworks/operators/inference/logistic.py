"""Unpenalised logistic regression with standard errors.

If the classes are separated or the terms are collinear, the fit reports non-convergence and returns no estimates,
rather than silently stopping at an iteration limit.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.columns import linear_sql
from tallyworks.functions.distributions import (
    normal_critical,
    normal_two_sided,
    clamp_p_value,
)
from tallyworks.plans.bounded import create_local_dataframe
from tallyworks.plans.lineage import materialize
from tallyworks.plans.moments import Terms, normalise_terms, sum_blocks
from tallyworks.plans.newton import LikelihoodFit, Slope, maximise


def wald_table(
    spark: SparkSession, names: Sequence[str], fit: LikelihoodFit, level: float = 0.95
) -> DataFrame:
    """Return each term's ``estimate``, ``std_error``, Wald p-value and exponentiated estimate (``ratio``) with a CI."""
    margins = normal_critical(level) * fit.std_errors
    p_values = [
        clamp_p_value(normal_two_sided(z)) for z in fit.estimates / fit.std_errors
    ]
    ratios = np.exp([fit.estimates, fit.estimates - margins, fit.estimates + margins])
    schema = """term string, estimate double, std_error double, ratio double, ci_low double, ci_high double,
                p_value double"""
    return create_local_dataframe(
        spark, zip(names, fit.estimates, fit.std_errors, *ratios, p_values), schema
    )


def convergence_report(
    spark: SparkSession, fits: Mapping[str, LikelihoodFit]
) -> DataFrame:
    """Return the convergence status, number of passes over the data and log-likelihood of each named fit."""
    rows = [
        (name, fit.converged, fit.passes, fit.log_likelihood)
        for name, fit in fits.items()
    ]
    return create_local_dataframe(
        spark,
        rows,
        "model string, converged boolean, passes int, log_likelihood double",
    )


def term_columns(terms: Mapping[str, str]) -> list[Column]:
    """Return the terms as double columns named ``x0``, ``x1`` and so on."""
    return [
        F.expr(sql).cast("double").alias(f"x{index}")
        for index, sql in enumerate(terms.values())
    ]


@dataclass(frozen=True)
class LogisticModel:
    """A maximum-likelihood fit of a binary outcome on an intercept and predictor terms."""

    spark: SparkSession
    terms: dict[str, str]
    fit: LikelihoodFit

    def coefficients(self, level: float = 0.95) -> DataFrame:
        """Return each term's estimate and ``odds_ratio`` with Wald confidence intervals and p-values."""
        table = wald_table(self.spark, ["intercept", *self.terms], self.fit, level)
        return table.withColumnRenamed("ratio", "odds_ratio")

    @property
    def probability_sql(self) -> str:
        """SQL expression for the predicted probability; evaluates to null if there are no estimates."""
        intercept, *slopes = self.fit.estimates
        return f"1 / (1 + exp(-({linear_sql(list(self.terms.values()), slopes, intercept)})))"


def fit_logistic_model(df: DataFrame, outcome: Column, terms: Terms) -> LogisticModel:
    """Fit a logistic regression by Newton's method, dropping rows with missing values.

    Duplicate rows are aggregated into counts, so each pass reads only distinct rows.
    """
    terms = normalise_terms(terms)
    num_params = len(terms) + 1
    design_df = df.select(
        outcome.cast("double").alias("y"), F.lit(1.0).alias("one"), *term_columns(terms)
    ).dropna()
    counts_df = materialize(design_df.groupBy(*design_df.columns).count())

    def compute_derivatives(params: Mapping[str, np.ndarray]) -> dict[str, Slope]:
        coefficients = params["fit"]

        def summarise_block(block: np.ndarray) -> np.ndarray:
            sign = 2 * block[:, 0] - 1
            x = block[:, 1:-1]
            count = block[:, -1]
            margin = sign * (x @ coefficients)
            log_p_observed = -np.logaddexp(0, -margin)
            log_p_opposite = -np.logaddexp(0, margin)
            information = x.T * (count * np.exp(log_p_observed + log_p_opposite)) @ x
            return Slope(
                count @ log_p_observed,
                x.T @ (count * sign * np.exp(log_p_opposite)),
                information,
            ).packed()

        return {
            "fit": Slope.unpack(
                sum_blocks(counts_df, summarise_block, (num_params + 1, num_params + 1))
            )
        }

    return LogisticModel(
        df.sparkSession,
        terms,
        maximise(compute_derivatives, {"fit": np.zeros(num_params)})["fit"],
    )
