"""Tests for fitting a single ARMA model, checked against the direct recursion."""

import numpy as np
import pytest

from tallyworks.operators.timeseries import arima
from tests.support import patch_in_current_thread


def test_high_order_fit_uses_few_ffts_per_iteration(monkeypatch):
    irfft_results = []
    steps = []
    irfft = np.fft.irfft
    solve = np.linalg.solve

    def spy_irfft(*args):
        irfft_results.append(irfft(*args))
        return irfft_results[-1]

    def spy_solve(*args):
        steps.append(solve(*args))
        return steps[-1]

    patch_in_current_thread(monkeypatch, np.fft, "irfft", spy_irfft)
    patch_in_current_thread(monkeypatch, np.linalg, "solve", spy_solve)
    values = np.convolve(
        np.random.default_rng(0).normal(size=1_207),
        [1, 0.5, 0, 0, 0, 0, 0, 0.3],
        "valid",
    )
    fit = arima._fit_arma(values, (3, 3, 2, 2), 7, 19)
    expected_residuals = arima._inverse_filter(
        fit.ma, np.zeros(0), np.convolve(values, fit.ar)[: len(values)]
    )
    assert fit.converged and fit.variance < 0.85 * values.var()
    assert fit.residuals == pytest.approx(expected_residuals, abs=1e-7)
    assert sum(series.size for series in irfft_results) < 12 * len(values) * len(steps)


def test_stability_check_matches_polynomial_roots():
    rng = np.random.default_rng(1)
    for coefficients in (
        rng.normal(0, 0.6, order).tolist() for order in rng.integers(1, 6, 300)
    ):
        assert arima._is_stable(coefficients) == (
            np.abs(np.roots([1, *coefficients])).max() < arima.MAX_ROOT_MODULUS
        )
