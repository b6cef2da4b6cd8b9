"""Cox proportional-hazards regression: strata, delayed entry, Efron or Breslow ties, and the Fine-Gray variant.

The partial likelihood depends on the data only through the weighted moments of each event time's risk set. In each
Newton step ``risk_sets`` computes these moments per slice, and Spark sums the slices' contributions. Durations may be
continuous or heavily tied.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.columns import linear_sql
from tallyworks.functions.distributions import chi_square_tail, clamp_p_value
from tallyworks.operators.inference.logistic import term_columns, wald_table
from tallyworks.operators.survival.risk_sets import (
    CENSORED,
    COMPETING,
    ENTRY,
    EVENT,
    MAX_VALUES_PER_SLICE,
    RiskSets,
    Subjects,
)
from tallyworks.operators.windows import Series
from tallyworks.plans.bounded import create_local_dataframe
from tallyworks.plans.moments import Terms, normalise_terms
from tallyworks.plans.newton import LikelihoodFit, Slope, maximise
from tallyworks.plans.scan import Scan

EXACT_TIES = 128


class CoxSpec(NamedTuple):
    """Model specification: ``terms`` (all by default), and whether competing events stay at risk, as in Fine-Gray."""

    terms: Sequence[str] | None = None
    subdistribution: bool = False


def _normalise_moments(
    moments: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the total weight, mean and covariance of each augmented moment matrix."""
    weight = np.maximum(moments[:, 0, 0], 0)
    scaled = moments / np.where(weight > 0, weight, 1)[:, None, None]
    mean = scaled[:, 0, 1:]
    return weight, mean, scaled[:, 1:, 1:] - mean[:, :, None] * mean[:, None, :]


def _tie_sums(offset: np.ndarray, ties: np.ndarray) -> list[np.ndarray]:
    """Return the sums of ``log x``, ``1 / x`` and ``1 / x^2`` over ``x = offset + 1 .. offset + ties``.

    Terms beyond ``EXACT_TIES`` use the Euler-Maclaurin approximation, so the cost is bounded for any number of ties.
    """
    steps = np.arange(1, min(ties.max(initial=0), EXACT_TIES) + 1)
    x = offset[:, None] + steps
    mask = steps <= ties[:, None]
    remaining = np.maximum(ties - EXACT_TIES, 0)
    a = offset + EXACT_TIES + 0.5
    b = offset + EXACT_TIES + 0.5 + remaining
    tails = (
        a * np.log1p(remaining / a)
        + remaining * (np.log(b) - 1)
        - (1 / b - 1 / a) / 24,
        np.log1p(remaining / a) + (b**-2 - a**-2) / 24,
        remaining / (a * b) + (b**-3 - a**-3) / 12,
    )
    return [
        (terms * mask).sum(axis=1) + tail
        for terms, tail in zip((np.log(x), 1 / x, x**-2), tails)
    ]


def _partial_likelihood(
    beta: np.ndarray,
    unweighted: np.ndarray,
    event_moments: np.ndarray,
    other_moments: np.ndarray,
    ties: str,
) -> Slope:
    """Compute the log partial likelihood, its gradient and the information matrix.

    The inputs are the unweighted and risk-weighted event moments, and the moments of the rest of the risk set.
    """
    count = unweighted[:, 0, 0]
    observed = unweighted[:, 0, 1:].sum(axis=0)
    event_risk, event_mean, event_cov = _normalise_moments(event_moments)
    other_risk, other_mean, other_cov = _normalise_moments(other_moments)
    # Sum the log denominator, the non-events' share of the denominator and its square over each time's tied events.
    if ties == "efron":
        offset = other_risk * count / event_risk
        log_sums, inverses, inverse_squares = _tie_sums(offset, count)
        log_sums = log_sums + count * np.log(event_risk / count)
        share = offset * inverses
        share_sq = offset**2 * inverse_squares
    else:
        total_risk = other_risk + event_risk
        log_sums = count * np.log(total_risk)
        share = count * other_risk / total_risk
        share_sq = count * (other_risk / total_risk) ** 2
    mean_diff = other_mean - event_mean
    within_cov = np.tensordot(share, other_cov, 1) + np.tensordot(
        count - share, event_cov, 1
    )
    gradient = observed - count @ event_mean - share @ mean_diff
    return Slope(
        observed @ beta - log_sums.sum(),
        gradient,
        within_cov + mean_diff.T * (share - share_sq) @ mean_diff,
    )


def _residual_moments(
    times: np.ndarray, unweighted: np.ndarray, at_risk: np.ndarray
) -> np.ndarray:
    """Sum the cross-products of 1, the time and the Schoenfeld residuals over all events."""
    count, mean, covariance = _normalise_moments(unweighted)
    columns = np.column_stack(
        [np.ones(len(times)), times, mean - _normalise_moments(at_risk)[1]]
    )
    return columns.T * count @ columns + np.pad(
        np.tensordot(count, covariance, 1), (2, 0)
    )


def _contributions(
    betas: np.ndarray, subdistribution: Sequence[bool], ties: str, sets: RiskSets
) -> np.ndarray:
    """Return each model's packed ``Slope`` and ``_residual_moments`` as equal-sized matrices in one flat array."""
    unweighted, results = sets.events[0], []
    for i, is_fine_gray in enumerate(subdistribution, 1):
        others = sets.others[i] + sets.lingering[i] if is_fine_gray else sets.others[i]
        slope = _partial_likelihood(betas[i], unweighted, sets.events[i], others, ties)
        results.append(
            [
                np.pad(slope.packed(), (0, 1)),
                _residual_moments(sets.times, unweighted, others + sets.events[i]),
            ]
        )
    return np.ravel(results)


@dataclass(frozen=True)
class CoxModel:
    """A fitted Cox model, with the cross-products of 1, the time and the Schoenfeld residuals summed over events."""

    spark: SparkSession
    terms: dict[str, str]
    fit: LikelihoodFit
    residual_moments: np.ndarray

    def coefficients(self, level: float = 0.95) -> DataFrame:
        """Return each term's ``coefficient`` and ``hazard_ratio`` with Wald intervals and tests."""
        wald_df = wald_table(self.spark, list(self.terms), self.fit, level)
        return wald_df.selectExpr(
            "term",
            "estimate AS coefficient",
            "ratio AS hazard_ratio",
            "* EXCEPT (term, estimate, ratio)",
        )

    @property
    def relative_risk(self) -> Column:
        """The exponential of the uncentred linear predictor; null if there are no estimates."""
        return F.exp(F.expr(linear_sql(list(self.terms.values()), self.fit.estimates)))


def check_proportional_hazards(model: CoxModel) -> DataFrame:
    """Test each term's Schoenfeld residuals for a time trend. ``ph_corr`` is their correlation with time."""
    sums = model.residual_moments
    with np.errstate(all="ignore"):
        n_events = sums[0, 0]
        scatter = (sums - np.outer(sums[0], sums[0]) / sums[0, 0])[1:, 1:]
        trend = scatter[0, 1:]
        residual_ss = np.diag(scatter)[1:]
        time_ss = scatter[0, 0] if scatter[0, 0] > 1e-12 * sums[1, 1] else np.nan
        correlation = np.where(
            model.fit.converged, trend / np.sqrt(time_ss * residual_ss), np.nan
        )
        statistic = (
            n_events
            * (trend @ model.fit.covariance) ** 2
            / (np.diag(model.fit.covariance) * time_ss)
        )
    rows = zip(
        model.terms,
        correlation,
        statistic,
        [clamp_p_value(chi_square_tail(value, 1)) for value in statistic],
    )
    return create_local_dataframe(
        model.spark,
        rows,
        "term string, ph_corr double, chi_square double, p_value double",
    )


def _exits_and_entries(
    df: DataFrame,
    duration: str,
    kind: Column,
    start: str | None,
    columns: Sequence[Column],
) -> DataFrame:
    """Return a risk-set exit row for each subject, plus an entry row if ``start`` is given."""
    transitions = [
        F.struct(F.col(duration).cast("double").alias("time"), kind.alias("kind"))
    ]
    if start:
        df = df.filter(F.col(start) < F.col(duration))
        transitions.append(
            F.struct(
                F.col(start).cast("double").alias("time"), F.lit(ENTRY).alias("kind")
            )
        )
    return df.select(*columns, F.inline(F.array(*transitions))).dropna()


def cox_models(
    df: DataFrame,
    duration: str,
    event: Column,
    terms: Terms,
    specs: Mapping[str, CoxSpec],
    strata: Sequence[str] = (),
    start: str | None = None,
    competing: Column | None = None,
    ties: str = "efron",
    slice_numbers: int = MAX_VALUES_PER_SLICE,
) -> dict[str, CoxModel]:
    """Fit several models to the complete rows, sharing every pass. A row is at risk after ``start``, if given.

    ``slice_numbers`` limits how many aggregated values one task holds, and affects only speed and memory.
    """
    if ties not in ("efron", "breslow"):
        raise ValueError(f"ties must be 'efron' or 'breslow', not {ties!r}")
    terms = normalise_terms(terms)
    kind = (
        F.when(event, EVENT)
        .when(F.lit(False) if competing is None else competing, COMPETING)
        .otherwise(CENSORED)
    )
    stratum = F.xxhash64(F.to_json(F.struct(F.lit(0), *strata))).alias("stratum")
    rows = _exits_and_entries(
        df, duration, kind, start, [*term_columns(terms), stratum]
    )
    subjects = Subjects.of(
        rows,
        rows.columns[: len(terms)],
        any(spec.subdistribution for spec in specs.values()),
    )
    term_indices = {
        name: [list(terms).index(term) for term in spec.terms or terms]
        for name, spec in specs.items()
    }
    residual_moments, size = {}, len(terms) + 2

    def evaluate_likelihoods(params: Mapping[str, np.ndarray]) -> dict[str, Slope]:
        # The first row of coefficients stays 0, which gives the unweighted moments.
        betas = np.zeros((1 + len(params), len(terms)))
        for row, name in enumerate(params, 1):
            betas[row, term_indices[name]] = params[name]
        summarise = partial(
            _contributions,
            betas,
            [specs[name].subdistribution for name in params],
            ties,
        )
        sums = subjects.scan(betas, summarise, 2 * len(params) * size**2, slice_numbers)
        slopes = {}
        for name, (packed, moments) in zip(params, sums.reshape(-1, 2, size, size)):
            slope_idx = [0, *np.add(term_indices[name], 1)]
            moment_idx = [0, 1, *np.add(term_indices[name], 2)]
            slopes[name] = Slope.unpack(packed[np.ix_(slope_idx, slope_idx)])
            residual_moments[name] = moments[np.ix_(moment_idx, moment_idx)]
        return slopes

    fits = maximise(
        evaluate_likelihoods,
        {name: np.zeros(len(term_indices[name])) for name in specs},
    )
    models = {}
    for name, spec in specs.items():
        model_terms = {term: terms[term] for term in spec.terms or terms}
        models[name] = CoxModel(
            df.sparkSession, model_terms, fits[name], residual_moments[name]
        )
    return models


def cox_model(
    df: DataFrame, duration: str, event: Column, terms: Terms, **options: object
) -> CoxModel:
    """Fit one model on all the terms. ``options`` are passed to ``cox_models``."""
    return cox_models(df, duration, event, terms, {"cox": CoxSpec()}, **options)["cox"]


def cumulative_hazard(
    df: DataFrame,
    model: CoxModel,
    duration: str,
    event: Column,
    strata: Sequence[str] = (),
) -> DataFrame:
    """Compute the Breslow ``hazard`` and ``cum_hazard`` at each duration. Scales to any number of distinct durations.

    Rows whose ``event`` is null are not part of the fit. The others are counted in ``fitted`` and ``events``, and
    ``log_risk`` sums their linear predictors.
    """
    risk = F.when(event.isNotNull(), model.relative_risk)
    totals_df = (
        df.dropna(subset=duration)
        .groupBy(*strata, duration)
        .agg(
            F.count_if(event).alias("events"),
            F.sum(risk).alias("risk"),
            F.sum(F.log(risk)).alias("log_risk"),
            F.count(risk).alias("fitted"),
        )
    )
    at_risk_df = (
        Scan.over(totals_df, strata, [f"-{duration}"])
        .sums({"at_risk": "risk"})
        .result()
    )
    hazard_df = at_risk_df.withColumn(
        "hazard", F.coalesce(F.try_divide("events", "at_risk"), F.lit(0.0))
    )
    curve_df = (
        Scan.over(hazard_df, strata, [duration]).sums({"cum_hazard": "hazard"}).result()
    )
    return curve_df.select(
        *strata, duration, "events", "fitted", "log_risk", "hazard", "cum_hazard"
    )


def baseline_hazard(
    df: DataFrame,
    model: CoxModel,
    duration: str,
    event: Column,
    strata: Sequence[str] = (),
    horizon: int = 12,
) -> DataFrame:
    """Compute the ``cumulative_hazard`` and derived metrics for integer durations, such as days or months.

    ``hazard_ahead`` is its increase over the next ``horizon``, and ``adjusted_survival`` is the survival curve of a
    subject with the stratum's mean linear predictor.
    """
    curve = Series(strata, duration, "hazard")
    cum_hazard = F.col("cum_hazard")
    risk_at_mean = F.exp(
        F.try_divide(
            F.sum("log_risk").over(curve.whole), F.sum("fitted").over(curve.whole)
        )
    )
    return cumulative_hazard(df, model, duration, event, strata).select(
        *strata,
        duration,
        "events",
        cum_hazard,
        F.coalesce(
            F.sum("hazard").over(curve.ordered.rangeBetween(1, horizon)), F.lit(0.0)
        ).alias("hazard_ahead"),
        F.exp(-cum_hazard * risk_at_mean).alias("adjusted_survival"),
    )


def cox_predict(
    df: DataFrame, model: CoxModel, baseline: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Add ``relative_risk``, ``expected_events`` to date, and ``stay``, the probability of surviving the horizon."""
    joined_df = df.join(
        baseline.select(*on, "cum_hazard", "hazard_ahead"), list(on), "left"
    )
    return joined_df.withColumn("relative_risk", model.relative_risk).selectExpr(
        "* EXCEPT (cum_hazard, hazard_ahead)",
        "relative_risk * cum_hazard AS expected_events",
        "exp(-relative_risk * hazard_ahead) AS stay",
    )
