"""Seasonal ARIMA for one series, fitted by conditional least squares."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from typing import ClassVar, NamedTuple

import numpy as np

from tallyworks.functions.distributions import chi_square_tail, normal_critical
from tallyworks.operators.timeseries.forecasters import (
    DAYS_PER_WEEK,
    interpolate_missing_days,
    replace_spikes,
)
from tallyworks.plans.groups import Arrays

# 5% critical value of the KPSS test for level stationarity.
KPSS_CRITICAL = 0.463
# Apply seasonal differencing above this share of explained detrended variance (Wang, Smith and Hyndman, 2006).
SEASONAL_STRENGTH_THRESHOLD = 0.64
MAX_STEPS = 100
MAX_ROOT_MODULUS = 0.999
RESIDUAL_LAGS = 10
# Attenuation factor for terms that wrap around once in FFT circular convolution.
SHRINKAGE = 1e-10


def _is_stationary(values: np.ndarray) -> bool:
    centred = values - values.mean()
    lags = int(3 * np.sqrt(len(values)) / 13)
    covariances = [
        (1 - lag / (lags + 1)) * (centred[lag:] @ centred[:-lag])
        for lag in range(1, lags + 1)
    ]
    return (centred.cumsum() ** 2).sum() <= KPSS_CRITICAL * len(values) * (
        centred @ centred + 2 * sum(covariances)
    )


def _seasonal_strength(values: np.ndarray, period: int) -> float:
    trend = np.convolve(values, np.full(period, 1 / period), "valid")
    detrended = values[period // 2 :][: len(trend)] - trend
    phase = np.arange(len(trend)) % period
    remainder = detrended - (np.bincount(phase, detrended) / np.bincount(phase))[phase]
    return (
        1 - remainder.var() / detrended.var()
        if detrended.std() > 1e-9 * np.abs(values).max()
        else 0.0
    )


def _lag_polynomial(coefficients: np.ndarray, spacing: int) -> np.ndarray:
    polynomial = np.zeros(len(coefficients) * spacing + 1)
    polynomial[::spacing] = np.append(1, coefficients)
    return polynomial


def _inverse_filter(
    polynomial: np.ndarray, history: np.ndarray, inputs: np.ndarray
) -> np.ndarray:
    """Apply the inverse of the lag polynomial to ``inputs``, using ``history`` as the initial conditions."""
    order = len(polynomial) - 1
    values = np.concatenate([np.zeros(order), history, inputs])
    for t in range(len(values) - len(inputs), len(values)):
        values[t] -= polynomial[:0:-1] @ values[t - order : t]
    return values[len(values) - len(inputs) :]


class _ArmaFit(NamedTuple):
    criterion: float
    ar: np.ndarray
    ma: np.ndarray
    residuals: np.ndarray
    variance: float
    converged: bool


@lru_cache(maxsize=256)
def _lag_frequency_response(lag: int, size: int) -> np.ndarray:
    """Return the damped frequency response of a delay of ``lag`` steps, for an FFT of length ``size``."""
    return np.exp(
        lag * (np.log(SHRINKAGE) - 2j * np.pi * np.arange(size // 2 + 1)) / size
    )


def _is_stable(coefficients: list[float]) -> bool:
    """Check that all roots of a monic polynomial lie within ``MAX_ROOT_MODULUS``, using the Schur-Cohn recursion."""
    terms = [
        value / MAX_ROOT_MODULUS**power for power, value in enumerate(coefficients, 1)
    ]
    while terms:
        if not abs(last := terms.pop()) < 1:
            return False
        terms = [
            (coef - last * reversed_coef) / (1 - last * last)
            for coef, reversed_coef in zip(terms, reversed(terms))
        ]
    return True


def _fit_arma(
    values: np.ndarray, orders: tuple[int, ...], period: int, warm_up: int
) -> _ArmaFit:
    """Fit AR, MA, seasonal AR and seasonal MA factors of the given orders by damped Gauss-Newton iteration.

    Filtering uses FFTs of the exponentially damped series, which makes the wrap-around error negligible.
    The derivatives for one factor's coefficients are lags of a single series, so they share one inverse FFT.
    """
    n = len(values)
    fft_size = min(odd << (3 * n // 2 // odd).bit_length() for odd in (1, 3, 5))
    decay = np.exp(np.arange(n) * (np.log(SHRINKAGE) / fft_size))
    spectrum = np.fft.rfft(values * decay, fft_size)
    spacings = 1, 1, period, period
    param_slices = [slice(sum(orders[:i]), sum(orders[: i + 1])) for i in range(4)]
    lags = [
        range(spacing, (order + 1) * spacing, spacing)
        for order, spacing in zip(orders, spacings)
    ]
    responses = {
        i: np.array([_lag_frequency_response(lag, fft_size) for lag in lags[i]]).view(
            float
        )
        for i in range(4)
        if lags[i]
    }

    def compute_residuals(
        params: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, dict[int, np.ndarray]]:
        factors = {
            i: 1 + (params[param_slices[i]] @ response).view(complex)
            for i, response in responses.items()
        }
        residual_fft = reduce(
            np.multiply, [factors[i] for i in (0, 2) if i in factors], spectrum
        )
        if ma_factors := [factors[i] for i in (1, 3) if i in factors]:
            residual_fft = residual_fft / reduce(np.multiply, ma_factors)
        return np.fft.irfft(residual_fft, fft_size)[:n] / decay, residual_fft, factors

    def compute_jacobian(
        residual_fft: np.ndarray, factors: dict[int, np.ndarray]
    ) -> np.ndarray:
        jacobian = np.zeros((sum(orders), n))
        for i, series in zip(
            factors,
            np.fft.irfft(residual_fft / list(factors.values()), fft_size)[:, :n]
            / decay,
        ):
            derivative = -series if i % 2 else series
            for row, lag in enumerate(lags[i], param_slices[i].start):
                jacobian[row, lag:] = derivative[:-lag]
        return jacobian[:, warm_up:]

    params, damping, identity = np.zeros(sum(orders)), 1e-2, np.eye(sum(orders))
    residuals, *transforms = compute_residuals(params)
    variance = residuals[warm_up:] @ residuals[warm_up:] / (n - warm_up)
    converged = not (len(params) and variance > 0)
    step_accepted = True
    for _ in range(0 if converged else MAX_STEPS):
        if step_accepted:
            jacobian = compute_jacobian(*transforms)
            hessian = jacobian @ jacobian.T
            gradient = jacobian @ residuals[warm_up:]
        candidate = params - np.linalg.solve(
            hessian + damping * n * variance * identity, gradient
        )
        result = (
            compute_residuals(candidate)
            if all(_is_stable(candidate[param_slices[i]].tolist()) for i in responses)
            else None
        )
        improvement = (
            variance - result[0][warm_up:] @ result[0][warm_up:] / (n - warm_up)
            if result
            else -1
        )
        damping *= 10 if improvement < 0 else 0.3
        if step_accepted := improvement >= 0:
            params = candidate
            residuals, *transforms = result
            variance = variance - improvement
            if converged := improvement <= 1e-5 * variance:
                break

    polynomials = [
        _lag_polynomial(params[param_slice], spacing)
        for param_slice, spacing in zip(param_slices, spacings)
    ]
    n_obs, n_params = n - warm_up, len(params) + 1
    aicc = n_obs * np.log(max(variance, 1e-300)) + 2 * n_params * n_obs / max(
        n_obs - n_params - 1, 1
    )
    ar = np.convolve(polynomials[0], polynomials[2])
    ma = np.convolve(polynomials[1], polynomials[3])
    return _ArmaFit(aicc, ar, ma, residuals, variance, bool(converged))


def _differencing_polynomial(d: int, seasonal_d: int, period: int) -> np.ndarray:
    return reduce(
        np.convolve,
        [[1, -1]] * d + [_lag_polynomial([-1], period)] * seasonal_d,
        np.ones(1),
    )


def _select_differencing_order(
    values: np.ndarray, max_d: int, seasonal_d: int, period: int
) -> int:
    differenced = (
        np.convolve(values, _differencing_polynomial(d, seasonal_d, period), "valid")
        for d in range(max_d)
    )
    return next(
        (d for d, series in enumerate(differenced) if _is_stationary(series)), max_d
    )


def _estimate_constant(differenced: np.ndarray, n_diffs: int) -> float:
    """Return the mean of an undifferenced series, the drift of a once-differenced series if significant, or 0."""
    has_drift = (
        n_diffs == 1
        and abs(differenced.mean()) * np.sqrt(len(differenced)) > 2 * differenced.std()
    )
    return differenced.mean() if n_diffs == 0 or has_drift else 0.0


def _ljung_box_p(residuals: np.ndarray, n_params: int) -> float:
    centred = residuals - residuals.mean()
    n = len(residuals)
    lags = range(1, RESIDUAL_LAGS + n_params + 1)
    if n <= len(lags) or not centred.any():
        return np.nan
    terms = [
        (centred[lag:] @ centred[:-lag] / (centred @ centred)) ** 2 / (n - lag)
        for lag in lags
    ]
    return chi_square_tail(n * (n + 2) * sum(terms), RESIDUAL_LAGS)


@dataclass(frozen=True)
class Arima:
    """ARIMA with a fixed ``order`` (p, d, q), or one chosen by the KPSS test and a stepwise search on the AICc.

    ``seasonal`` is the seasonal order (P, D, Q) for a cycle of ``period`` steps. A step is one row (e.g. a trading
    day), or one calendar day with gaps interpolated if ``by_calendar`` is set. In-sample dates get one-step-ahead
    predictions, so the model can provide the base forecast for ``forecast_pooled``.
    """

    order: tuple[int, int, int] | None = None
    seasonal: tuple[int, int, int] = (0, 0, 0)
    period: int = 1
    max_order: int = 3
    by_calendar: bool = False
    schema: ClassVar[
        str
    ] = """forecast double, lo95 double, hi95 double, p int, d int, q int, aicc double,
                               residual_p double"""

    def __call__(
        self, days: np.ndarray, values: np.ndarray, wanted: np.ndarray
    ) -> Arrays | None:
        if self.by_calendar:
            values = np.interp(np.arange(days[0], days[-1] + 1), days, values)
        steps = (
            np.maximum(wanted - days[-1], 0)
            if self.by_calendar
            else np.cumsum(wanted > days[-1])
        )
        max_order = max(self.order) if self.order else self.max_order
        warm_up = max_order + self.seasonal[0] * self.period
        if len(values) < warm_up + 3 * max_order + self.seasonal[1] * self.period + 5:
            return None

        d = (
            self.order[1]
            if self.order
            else _select_differencing_order(
                values, self.max_order, self.seasonal[1], self.period
            )
        )
        diff_poly = _differencing_polynomial(d, self.seasonal[1], self.period)
        differenced = np.convolve(values, diff_poly, "valid")
        mean = _estimate_constant(differenced, d + self.seasonal[1])
        (p, q), fit = self._search(differenced - mean, warm_up)

        future_errors = np.zeros(steps.max(initial=1))
        ma_terms = np.convolve(np.append(fit.residuals, future_errors), fit.ma)[
            len(differenced) :
        ][: len(future_errors)]
        future_values = _inverse_filter(
            diff_poly,
            values,
            mean + _inverse_filter(fit.ar, differenced - mean, ma_terms),
        )
        psi_weights = _inverse_filter(
            np.convolve(fit.ar, diff_poly),
            np.zeros(0),
            np.append(fit.ma, future_errors)[: len(future_errors)],
        )
        margins = normal_critical(0.95) * np.sqrt(
            fit.variance * np.cumsum(psi_weights**2)
        )
        fitted = values - np.pad(fit.residuals, (len(values) - len(differenced), 0))
        fitted_indices = (
            wanted - days[0] if self.by_calendar else np.searchsorted(days, wanted)
        )
        forecast = np.where(
            steps > 0,
            future_values[steps - 1],
            fitted.take(fitted_indices, mode="clip"),
        )
        margin = margins[np.maximum(steps - 1, 0)]
        return {
            "forecast": forecast,
            "lo95": forecast - margin,
            "hi95": forecast + margin,
            **{"p": p, "d": d, "q": q, "aicc": fit.criterion},
            "residual_p": _ljung_box_p(
                fit.residuals[warm_up:], p + q + self.seasonal[0] + self.seasonal[2]
            ),
        }

    def _search(
        self, differenced: np.ndarray, warm_up: int
    ) -> tuple[tuple[int, int], _ArmaFit]:
        """Fit the fixed order if given; otherwise increase (p, q) stepwise from (0, 0) while the AICc improves."""
        fits = {}
        pending = {(self.order[0], self.order[2]) if self.order else (0, 0)}
        while pending:
            for p, q in sorted(pending):
                fits[p, q] = _fit_arma(
                    differenced,
                    (p, q, self.seasonal[0], self.seasonal[2]),
                    self.period,
                    warm_up,
                )
            p, q = min(fits, key=lambda orders: fits[orders].criterion)
            candidates = () if self.order else ((p + 1, q), (p, q + 1), (p + 1, q + 1))
            pending = {
                orders for orders in candidates if max(orders) <= self.max_order
            } - fits.keys()
        return (p, q), fits[p, q]


@dataclass(frozen=True)
class SeasonalArimaFamily:
    """Seasonal ARIMA models of a daily series, searched stepwise (Hyndman and Khandakar, 2008); see ``selection``.

    Seasonal strength determines the differencing order D, and the KPSS test determines d. The search then moves
    to the best neighbouring orders, within ``largest`` (p, d, q) and ``largest_seasonal`` (P, D, Q), until none has a
    lower AICc. Before fitting, outliers are replaced and gaps interpolated from days of the same seasonal phase.
    """

    period: int = DAYS_PER_WEEK
    largest: tuple[int, int, int] = (5, 2, 5)
    largest_seasonal: tuple[int, int, int] = (2, 1, 2)
    form: ClassVar[str] = (
        "p int, d int, q int, seasonal_p int, seasonal_d int, seasonal_q int"
    )
    findings: ClassVar[str] = "aicc double, converged boolean"
    schema: ClassVar[str] = "forecast double, lo95 double, hi95 double"

    def search(self, days: np.ndarray, values: np.ndarray) -> Iterator[tuple]:
        """Yield the orders (``form``) and fit diagnostics (``findings``) of every model evaluated."""
        _, values = self._prepared(days, values)
        max_orders = np.array([*self.largest[::2], *self.largest_seasonal[::2]])
        # Score all models on the same days so that their AICc values are comparable.
        warm_up = max_orders[0] + max_orders[2] * self.period
        if len(values) < 2 * warm_up + 3 * self.period + 5:
            return
        seasonal_d = min(
            int(_seasonal_strength(values, self.period) > SEASONAL_STRENGTH_THRESHOLD),
            self.largest_seasonal[1],
        )
        d = _select_differencing_order(values, self.largest[1], seasonal_d, self.period)
        differenced = np.convolve(
            values, _differencing_polynomial(d, seasonal_d, self.period), "valid"
        )
        differenced -= _estimate_constant(differenced, d + seasonal_d)

        offsets = np.vstack([np.eye(4, dtype=int), [1, 1, 0, 0], [0, 0, 1, 1]])
        fits, candidates = {}, np.array(
            [[0, 0, 0, 0], [1, 0, 1, 0], [0, 1, 0, 1], [1, 1, 1, 1]]
        )
        while (
            pending := set(map(tuple, np.clip(candidates, 0, max_orders).tolist()))
            - fits.keys()
        ):
            fits |= {
                orders: _fit_arma(differenced, orders, self.period, warm_up)
                for orders in sorted(pending)
            }
            candidates = min(
                fits, key=lambda orders: fits[orders].criterion
            ) + np.vstack([offsets, -offsets])
        for (p, q, seasonal_p, seasonal_q), fit in fits.items():
            yield p, d, q, seasonal_p, seasonal_d, seasonal_q, fit.criterion, fit.converged

    def __call__(
        self, days: np.ndarray, values: np.ndarray, wanted: np.ndarray, *orders: int
    ) -> Arrays | None:
        """Fit the model with the given orders and return forecasts with prediction intervals."""
        return Arima(orders[:3], orders[3:], self.period, by_calendar=True)(
            *self._prepared(days, values), wanted
        )

    def _prepared(
        self, days: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return interpolate_missing_days(
            days, replace_spikes(days, values, self.period), self.period
        )
