"""Weibull accelerated-failure-time regression: one model per stratum, or shared effects with per-stratum scales."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyworks.functions.columns import quoted
from tallyworks.operators.inference.logistic import term_columns, wald_table
from tallyworks.plans.bounded import collect_bounded, create_local_dataframe
from tallyworks.plans.groups import get_column_type
from tallyworks.plans.lineage import materialize
from tallyworks.plans.moments import Terms, normalise_terms, sum_blocks
from tallyworks.plans.newton import LikelihoodFit, Slope, maximise

MAX_STRATA = 10_000
# With shared effects, the information matrix has a row and a column for every stratum.
MAX_SHARED_MODEL_STRATA = 1_000


@dataclass(frozen=True)
class WeibullModel:
    """A fitted model. ``coefficients`` has a row per stratum with ``scale``, ``intercept`` and each ``beta_<term>``."""

    stratum: str
    terms: dict[str, str]
    coefficients: DataFrame

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``scale``, ``typical_life`` and ``median_life``, all null in a stratum without estimates."""
        effects = [
            f"{quoted(f'beta_{name}')} * ({expr})" for name, expr in self.terms.items()
        ]
        characteristic_life = F.exp(F.expr(" + ".join(["intercept", *effects])))
        return df.join(
            self.coefficients.drop("events", "converged"), self.stratum, "left"
        ).select(
            *df.columns,
            "scale",
            characteristic_life.alias("typical_life"),
            (characteristic_life * F.pow(math.log(2), "scale")).alias("median_life"),
        )


def _likelihood_derivatives(block: np.ndarray, point: np.ndarray) -> Slope:
    """Compute the log-likelihood, its gradient and the information matrix at ``point``.

    The parameters are the inverse scale and the coefficients divided by the scale, which makes the problem concave.
    """
    event = block[:, 1]
    count = block[:, 2]
    design = np.column_stack([block[:, 3], -block[:, 4:]])
    z, events = design @ point, count @ event
    hazard = count * np.exp(z)
    gradient = design.T @ (count * event - hazard)
    information = design.T * hazard @ design
    gradient[0] += events / point[0]
    information[0, 0] += events / point[0] ** 2
    return Slope(
        events * np.log(point[0]) + (count * event) @ z - hazard.sum(),
        gradient,
        information,
    )


def _aggregate_patterns(
    df: DataFrame,
    time: Column,
    event: Column,
    terms: Mapping[str, str],
    stratum: str,
    max_strata: int,
) -> tuple[list[Row], DataFrame]:
    """Return per-stratum event and exposure totals, and materialized counts of the distinct complete rows."""
    design = [
        F.log(time).alias("log_time"),
        F.lit(1.0).alias("one"),
        *term_columns(terms),
    ]
    complete_df = df.select(
        stratum, event.cast("bigint").alias("event"), *design
    ).dropna()
    totals_df = complete_df.groupBy(stratum).agg(
        F.sum("event"), F.sum(F.exp("log_time"))
    )
    strata = sorted(collect_bounded(totals_df, max_strata, f"values of {stratum}"))
    id_rows = [(row[0], stratum_id) for stratum_id, row in enumerate(strata)]
    lookup_df = create_local_dataframe(
        df.sparkSession,
        id_rows,
        f"{stratum} {get_column_type(df, stratum)}, number int",
    )
    patterns = (
        complete_df.groupBy(*complete_df.columns)
        .count()
        .join(F.broadcast(lookup_df), stratum)
    )
    return strata, materialize(
        patterns.select("number", "event", "count", *complete_df.columns[2:])
    )


def _model(
    df: DataFrame, stratum: str, terms: dict[str, str], rows: list[tuple]
) -> WeibullModel:
    beta_fields = "".join(f", {quoted(f'beta_{name}')} double" for name in terms)
    schema = f"{stratum} {get_column_type(df, stratum)}, events bigint, converged boolean, scale double, intercept double"
    return WeibullModel(
        stratum,
        terms,
        create_local_dataframe(df.sparkSession, rows, schema + beta_fields),
    )


def weibull_aft(
    df: DataFrame,
    time: Column,
    event: Column,
    terms: Terms,
    stratum: str,
    min_events: int = 1,
) -> WeibullModel:
    """Fit each stratum independently on the complete rows with a positive ``time``, sharing passes over the data.

    Strata with too few events get null estimates.
    """
    terms, n_params = normalise_terms(terms), len(terms) + 2
    strata, patterns = _aggregate_patterns(df, time, event, terms, stratum, MAX_STRATA)

    def evaluate_likelihoods(params: Mapping[int, np.ndarray]) -> dict[int, Slope]:
        shape = len(strata), n_params + 1, n_params + 1

        def summarise(block: np.ndarray) -> np.ndarray:
            sums = np.zeros(shape)
            with np.errstate(all="ignore"):
                for stratum_id in params.keys() & set(
                    np.unique(block[:, 0]).astype(int)
                ):
                    sums[stratum_id] = _likelihood_derivatives(
                        block[block[:, 0] == stratum_id], params[stratum_id]
                    ).packed()
            return sums

        sums = sum_blocks(patterns, summarise, shape)
        return {stratum_id: Slope.unpack(sums[stratum_id]) for stratum_id in params}

    # Initialise each fit from the intercept-only exponential model, whose mean lifetime is the exposure per event.
    initial_params = {
        stratum_id: np.array([1, math.log(exposure / events), *np.zeros(len(terms))])
        for stratum_id, (_, events, exposure) in enumerate(strata)
        if events >= max(min_events, 1)
    }
    fits = maximise(evaluate_likelihoods, initial_params)
    rows = []
    for stratum_id, (name, events, _) in enumerate(strata):
        estimates = (
            fits[stratum_id].estimates
            if stratum_id in fits
            else np.full(n_params, np.nan)
        )
        rows.append(
            (
                name,
                events,
                not np.isnan(estimates[0]),
                1 / estimates[0],
                *estimates[1:] / estimates[0],
            )
        )
    return _model(df, stratum, terms, rows)


def _shared_likelihood_derivatives(point: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Return two packed ``Slope`` values with respect to the effects and the log scales.

    The first uses the observed information and the second its positive semidefinite part. That part omits the residual
    terms, which can make the log-likelihood non-concave far from its maximum.
    """
    (_, event, count, log_time), x = block[:, :4].T, block[:, 4:]
    n_effects = x.shape[1]
    one_hot = block[:, :1] == np.arange(len(point) - x.shape[1])
    with np.errstate(all="ignore"):
        log_scale = one_hot @ point[n_effects:]
        z = (log_time - x @ point[:n_effects]) / np.exp(log_scale)
        neg_jacobian = np.column_stack(
            [x / np.exp(log_scale)[:, None], one_hot * z[:, None]]
        )
        events = np.append(np.zeros(n_effects), (count * event) @ one_hot)
        residual = count * (event - np.exp(z))
        log_likelihood = count @ (event * (z - log_scale) - np.exp(z))
        gradient = -residual @ neg_jacobian - events
        outer = neg_jacobian.T * (count * np.exp(z)) @ neg_jacobian
        curvature = np.pad(
            neg_jacobian.T * residual @ one_hot, ((0, 0), (n_effects, 0))
        )
        information_matrices = outer - curvature - np.triu(
            curvature, 1
        ).T, outer + np.diag(events)
    return np.array(
        [
            Slope(log_likelihood, gradient, information).packed()
            for information in information_matrices
        ]
    )


@dataclass(frozen=True)
class SharedWeibull:
    """A ``model`` with effects shared across strata, and the ``fit`` of the parameters listed in ``names``."""

    model: WeibullModel
    names: list[str]
    fit: LikelihoodFit

    def estimates(self) -> DataFrame:
        """Return each parameter's ``estimate`` with its Wald test. For an effect, ``ratio`` is the time ratio."""
        return wald_table(self.model.coefficients.sparkSession, self.names, self.fit)


def weibull_shared(
    df: DataFrame, time: Column, event: Column, terms: Terms, stratum: str
) -> SharedWeibull:
    """Fit one linear predictor of the log ``time`` to all complete rows, with a ``log_scale:<stratum>`` per stratum.

    All estimates are null if there is no unique finite maximum, e.g. when a term is constant or there are no events.
    """
    terms = normalise_terms(terms)
    strata, patterns = _aggregate_patterns(
        df, time, event, terms, stratum, MAX_SHARED_MODEL_STRATA
    )
    names = ["intercept", *terms, *[f"log_scale:{row[0]}" for row in strata]]

    def evaluate_likelihoods(params: Mapping[str, np.ndarray]) -> dict[str, Slope]:
        sums = sum_blocks(
            patterns,
            partial(_shared_likelihood_derivatives, params["all"]),
            (2, len(names) + 1, len(names) + 1),
        )
        observed, fallback = map(Slope.unpack, sums)
        is_concave = (
            np.isfinite(sums).all() and np.linalg.eigvalsh(observed.information)[0] > 0
        )
        return {"all": observed if is_concave else fallback}

    events, exposure = (sum(row[column] for row in strata) or 1 for column in (1, 2))
    fit = maximise(
        evaluate_likelihoods,
        {"all": math.log(exposure / events) * np.eye(len(names))[0]},
    )["all"]
    effects = fit.estimates[: len(terms) + 1]
    scales = np.exp(fit.estimates[len(terms) + 1 :])
    rows = [
        (*row[:2], fit.converged, scale, *effects) for row, scale in zip(strata, scales)
    ]
    return SharedWeibull(_model(df, stratum, terms, rows), names, fit)
