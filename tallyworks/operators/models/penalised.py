"""Regularised linear models: ridge, lasso, elastic net, principal component regression and partial least squares."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tallyworks.operators.inference.linear import RESPONSE
from tallyworks.operators.models.folded import (
    Fitter,
    FoldedMoments,
    squared_errors,
    term_names,
)
from tallyworks.plans.bounded import create_local_dataframe
from tallyworks.plans.moments import RANK_TOLERANCE, Moments

MAX_SWEEPS = 10_000


def _active_set_step(
    coefs: np.ndarray, hessian: np.ndarray, neg_gradient: np.ndarray, keep_signs: bool
) -> np.ndarray:
    """Take a Newton step on a quadratic. With ``keep_signs``, stop where a coefficient would change sign.

    With collinear terms, part of the negative gradient can lie in the Hessian's null space. That direction is
    followed until a coefficient reaches 0.
    """
    step = np.linalg.lstsq(hessian, neg_gradient, rcond=RANK_TOLERANCE)[0]
    if not keep_signs:
        return coefs + step
    null_component = neg_gradient - hessian @ step
    is_flat = (
        np.abs(null_component).max(initial=0) > 1e-9
        and (null_component * coefs < 0).any()
    )
    step = null_component if is_flat else step
    zero_crossings = np.divide(
        -coefs, step, out=np.full(len(step), np.inf), where=step * coefs < 0
    )
    step_size = zero_crossings.min(initial=np.inf if is_flat else 1)
    return np.where(zero_crossings <= step_size, 0, coefs + step * step_size)


def solve_elastic_net(
    gram: np.ndarray, xty: np.ndarray, penalty: float, mix: float
) -> np.ndarray:
    """Minimise ``b' gram b / 2 - xty' b + penalty (mix |b| + (1 - mix) b' b / 2)``.

    Coordinate descent finds the active set and its signs, and a direct solve then gives the exact coefficients.
    """
    hessian = gram + penalty * (1 - mix) * np.eye(len(xty))
    l1_penalty = penalty * mix
    coefs = np.zeros(len(xty))
    for _ in range(MAX_SWEEPS):
        previous_coefs = coefs.copy()
        for j in np.flatnonzero(np.diag(gram)):
            residual_cov = xty[j] - hessian[j] @ coefs + hessian[j, j] * coefs[j]
            coefs[j] = (
                np.sign(residual_cov)
                * max(abs(residual_cov) - l1_penalty, 0)
                / hessian[j, j]
            )
        if np.abs(coefs - previous_coefs).max(initial=0) <= 1e-11 * np.abs(xty).max(
            initial=0
        ):
            break
        # When a step zeroes a coefficient, continue without it. Otherwise rounding noise in one could block every step.
        active = np.zeros(len(xty), bool)
        while coefs.any() and (active != (coefs != 0)).any():
            active = coefs != 0
            neg_gradient = xty - hessian @ coefs - l1_penalty * np.sign(coefs)
            coefs[active] = _active_set_step(
                coefs[active],
                hessian[np.ix_(active, active)],
                neg_gradient[active],
                keep_signs=l1_penalty > 0,
            )
    return coefs


def _standardise_moments(moments: Moments) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the terms' correlations, their covariance with the response once standardised, and their population SDs."""
    terms, n = term_names(moments), max(moments.n, 1)
    sd = moments.scales(terms)
    return (
        moments.products(terms, terms) / np.outer(sd, sd) / n,
        moments.products(terms, [RESPONSE])[:, 0] / sd / n,
        sd,
    )


def elastic_net_fitter(penalties: Sequence[float], mix: float) -> Fitter:
    """Build a fitter that fits standardised terms at each penalty and returns coefficients on the original scale."""

    def fit(moments: Moments) -> np.ndarray:
        gram, xty, sd = _standardise_moments(moments)
        return np.array(
            [solve_elastic_net(gram, xty, penalty, mix) / sd for penalty in penalties]
        )

    return fit


def select_best_penalty(
    folds: FoldedMoments, penalties: Sequence[float], mix: float
) -> float:
    """Return the penalty with the lowest cross-validation error."""
    return penalties[
        int(np.argmin(folds.cross_validate(elastic_net_fitter(penalties, mix))[0]))
    ]


class PenaltyPath(NamedTuple):
    """Standardised ``coefficients`` and cross-validation ``errors`` along each regularisation path."""

    coefficients: DataFrame
    errors: DataFrame


def elastic_net(
    folds: FoldedMoments, mixes: Mapping[str, float], penalties: Sequence[float]
) -> PenaltyPath:
    """Compute the regularisation path for each named L1 ratio in ``mixes``, from 0 for ridge to 1 for lasso.

    ``best`` flags the lowest error, and ``one_se`` the largest penalty within one standard error of it.
    """
    full_moments = folds.without()
    coefficients = []
    errors = []
    for model, mix in mixes.items():
        fitter = elastic_net_fitter(penalties, mix)
        path = fitter(full_moments) * full_moments.scales(list(folds.terms))
        mse, mse_se = folds.cross_validate(fitter)
        best_step = int(np.argmin(mse))
        one_se_step = int(
            np.argmax(
                np.where(mse <= mse[best_step] + mse_se[best_step], penalties, -1)
            )
        )
        for step, penalty in enumerate(penalties):
            coefficients += [
                (model, step, term, penalty, coef + 0.0)
                for term, coef in zip(folds.terms, path[step])
            ]
            errors.append(
                (
                    model,
                    step,
                    penalty,
                    mse[step],
                    mse_se[step],
                    step == best_step,
                    step == one_se_step,
                )
            )
    error_schema = "model string, step int, penalty double, mse double, mse_se double, best boolean, one_se boolean"
    return PenaltyPath(
        create_local_dataframe(
            folds.spark,
            coefficients,
            "model string, step int, term string, penalty double, coefficient double",
        ),
        create_local_dataframe(folds.spark, errors, error_schema),
    )


def _component_coefficients(moments: Moments, method: str) -> np.ndarray:
    """Return coefficients for each number of components, starting at 1, with NaN beyond the rank of the terms."""
    gram, xty, sd = _standardise_moments(moments)
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    coef_path = np.full((len(xty), len(xty)), np.nan)
    basis = np.zeros((len(xty), 0))
    coefs = np.zeros(len(xty))
    for index in range((eigenvalues > RANK_TOLERANCE).sum()):
        # Partial least squares uses the residual covariance with the response as its next direction, until it vanishes.
        direction = (
            eigenvectors[:, -1 - index] if method == "pcr" else xty - gram @ coefs
        )
        if method == "pcr" or np.linalg.norm(direction) > 1e-12 * np.linalg.norm(xty):
            basis = np.linalg.qr(np.column_stack([basis, direction]))[0]
            coefs = basis @ np.linalg.solve(basis.T @ gram @ basis, basis.T @ xty)
        coef_path[index] = coefs / sd
    return coef_path


def component_regression(folds: FoldedMoments, test_fold: int) -> DataFrame:
    """Compute train and test RMSE for principal component (``pcr``) and partial least squares (``pls``) regression."""
    train_moments, rows = folds.without(test_fold), []
    for method in ("pcr", "pls"):
        coef_path = _component_coefficients(train_moments, method)
        rmse = np.sqrt(
            [
                squared_errors(train_moments, split, coef_path)
                for split in (train_moments, folds.only(test_fold))
            ]
        )
        rows += [
            (method, num_components, *rmse_pair)
            for num_components, rmse_pair in enumerate(rmse.T, 1)
        ]
    return create_local_dataframe(
        folds.spark,
        rows,
        "method string, components int, train_rmse double, test_rmse double",
    )
