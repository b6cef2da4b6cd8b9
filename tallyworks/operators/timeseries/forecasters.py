"""Univariate models that ``forecasting.forecast`` fits to every series in parallel.

A forecaster takes the historical days and values, and the days to predict (``wanted``), with dates as Unix epoch days.
It returns the fields of its ``schema``, or None if the model cannot be fitted to the history.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar, Protocol

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyworks.functions.dates import DAYS_PER_YEAR
from tallyworks.operators.models.penalised import solve_elastic_net
from tallyworks.plans.groups import Arrays

DAYS_PER_WEEK = 7


class Forecaster(Protocol):
    """Interface for univariate forecasting models."""

    schema: str

    def __call__(
        self, days: np.ndarray, values: np.ndarray, wanted: np.ndarray
    ) -> Arrays | None: ...


def replace_spikes(days: np.ndarray, values: np.ndarray, period: int) -> np.ndarray:
    """Replace outliers with the five-point rolling median of the same seasonal phase (e.g. the nearest Mondays).

    An outlier deviates from that median by more than both five robust standard deviations and a third of its magnitude.
    """
    medians = values.copy()
    for in_phase in (days % period == phase for phase in range(period)):
        if in_phase.sum() >= 5:
            medians[in_phase] = np.pad(
                np.median(sliding_window_view(values[in_phase], 5), axis=1),
                2,
                mode="edge",
            )
    deviations = np.abs(values - medians)
    return np.where(
        deviations
        > np.maximum(5 * 1.4826 * np.median(deviations), np.abs(medians) / 3),
        medians,
        values,
    )


def interpolate_missing_days(
    days: np.ndarray, values: np.ndarray, period: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fill missing days by linear interpolation, using observations of the same seasonal phase where available."""
    all_days = np.arange(days[0], days[-1] + 1)
    filled = np.interp(all_days, days, values)
    for phase in np.unique(days % period):
        source_mask = days % period == phase
        target_mask = all_days % period == phase
        filled[target_mask] = np.interp(
            all_days[target_mask], days[source_mask], values[source_mask]
        )
    return all_days, filled


@dataclass(frozen=True)
class MovingAverage:
    """Constant forecast equal to the mean of the last ``width`` values."""

    width: int
    schema: ClassVar[str] = "forecast double"

    def __call__(
        self, days: np.ndarray, values: np.ndarray, wanted: np.ndarray
    ) -> Arrays | None:
        return (
            {"forecast": np.full(len(wanted), values[-self.width :].mean())}
            if len(values) >= self.width
            else None
        )


@dataclass(frozen=True)
class CalendarRegression:
    """Regression on a linear trend and ``weekday`` or ``month`` dummy variables.

    Ordinary least squares requires a full-rank design. A nonzero ``penalty`` fits an elastic net on standardised data.
    """

    seasons: Sequence[str] = ("month", "weekday")
    penalty: float = 0.0
    mix: float = 0.5
    schema: ClassVar[str] = "forecast double"

    def __call__(
        self, days: np.ndarray, values: np.ndarray, wanted: np.ndarray
    ) -> Arrays | None:
        design = self._design(np.concatenate([days, wanted]))
        design -= design[: len(days)].mean(axis=0)
        std = design[: len(days)].std(axis=0)
        x_train, x_forecast = np.split(
            design / np.where(std > 0, std, np.inf), [len(days)]
        )
        gram = x_train.T @ x_train / len(days)
        xty = x_train.T @ values / len(days)
        if self.penalty:
            scale = values.std() or 1.0
            coefs = scale * solve_elastic_net(gram, xty / scale, self.penalty, self.mix)
        else:
            coefs, _, rank, _ = np.linalg.lstsq(gram, xty, rcond=1e-11)
            if rank < len(coefs):
                return None
        return {"forecast": values.mean() + x_forecast @ coefs}

    def _design(self, days: np.ndarray) -> np.ndarray:
        months = days.astype("datetime64[D]").astype("datetime64[M]").astype(int)
        cycles = {"weekday": (days, DAYS_PER_WEEK), "month": (months, 12)}
        dummies = [
            (t % period)[:, None] == np.arange(1, period)
            for t, period in map(cycles.get, self.seasons)
        ]
        return np.column_stack([days, *dummies]).astype(float)


@dataclass(frozen=True)
class HoltWinters:
    """Additive exponential smoothing over calendar days, tuned by a vectorised grid search.

    Initialisation uses the first two periods, which must have no gaps. A grid of only 0 holds that component fixed.
    """

    period: int = DAYS_PER_WEEK
    alphas: Sequence[float] = tuple(step / 10 for step in range(11))
    betas: Sequence[float] = alphas
    gammas: Sequence[float] = alphas
    schema: ClassVar[str] = (
        "forecast double, sse double, alpha double, beta double, gamma double"
    )

    def __call__(
        self, days: np.ndarray, values: np.ndarray, wanted: np.ndarray
    ) -> Arrays | None:
        period = self.period
        if len(days) < 2 * period or days[2 * period - 1] - days[0] >= 2 * period:
            return None
        alpha, beta, gamma = (
            axis.ravel()
            for axis in np.meshgrid(self.alphas, self.betas, self.gammas, indexing="ij")
        )
        initial_level = values[:period].mean()
        level = np.full(len(alpha), initial_level)
        sse = np.zeros(len(alpha))
        trend = np.full(
            len(alpha), (values[period : 2 * period].mean() - initial_level) / period
        )
        seasonal = np.tile((values[:period] - initial_level)[:, None], len(alpha))
        trend_gain = alpha * beta
        seasonal_gain = gamma * (1 - alpha)
        steps = zip(
            np.diff(days)[period - 1 :],
            (days[period:] - days[0]) % period,
            values[period:],
        )
        # Some parameter combinations are unstable and overflow; minimising the SSE discards them.
        with np.errstate(over="ignore", invalid="ignore"):
            for elapsed, phase, value in steps:
                level += trend if elapsed == 1 else elapsed * trend
                error = value - level - seasonal[phase]
                sse += error * error
                level += alpha * error
                trend += trend_gain * error
                seasonal[phase] += seasonal_gain * error
        best = np.nanargmin(sse)
        forecast = (
            level[best]
            + (wanted - days[-1]) * trend[best]
            + seasonal[(wanted - days[0]) % period, best]
        )
        return {
            "forecast": forecast,
            "sse": sse[best],
            "alpha": alpha[best],
            "beta": beta[best],
            "gamma": gamma[best],
        }


def _fourier_terms(days: np.ndarray, period: float, n_harmonics: int) -> np.ndarray:
    angles = np.outer(days % period / period, 2 * np.pi * np.arange(1, n_harmonics + 1))
    return np.hstack([np.sin(angles), np.cos(angles)])


@dataclass(frozen=True)
class AdditiveForecaster:
    """Piecewise-linear trend plus Fourier seasonality, fitted by ridge regression that downweights outliers.

    Changepoints are limited to the first ``bending_share`` of the history, leaving enough data to fit the final slope.
    """

    changepoints: int = 20
    bending_share: float = 0.8
    bend_penalty: float = 1.0
    weekly_harmonics: int = 3
    yearly_harmonics: int = 6
    season_penalty: float = 1.0
    reweightings: int = 2
    schema: ClassVar[str] = (
        "forecast double, trend double, weekly double, yearly double"
    )

    def __call__(
        self, days: np.ndarray, values: np.ndarray, wanted: np.ndarray
    ) -> Arrays | None:
        all_days = np.concatenate([days, wanted])
        time = (all_days - days[0]) / max(days[-1] - days[0], 1)
        knots = np.linspace(0, self.bending_share, self.changepoints + 1)[1:]
        blocks = {
            "trend": np.column_stack(
                [np.ones(len(all_days)), time, np.maximum(time[:, None] - knots, 0)]
            ),
            "weekly": _fourier_terms(all_days, DAYS_PER_WEEK, self.weekly_harmonics),
            # Yearly seasonality cannot be separated from the trend with less than a year of history.
            "yearly": _fourier_terms(
                all_days,
                DAYS_PER_YEAR,
                self.yearly_harmonics if days[-1] - days[0] >= 364 else 0,
            ),
        }
        block_labels = np.repeat(
            list(blocks), [block.shape[1] for block in blocks.values()]
        )
        x_train, x_forecast = np.split(np.hstack(list(blocks.values())), [len(days)])
        penalties = np.where(
            block_labels == "trend", self.bend_penalty, self.season_penalty
        )
        penalties[:2] = 1e-9
        weights = np.ones(len(days))
        for _ in range(1 + self.reweightings):
            coefs = np.linalg.solve(
                x_train.T * weights @ x_train + np.diag(penalties),
                x_train.T @ (weights * values),
            )
            abs_residuals = np.abs(values - x_train @ coefs) + 1e-12
            weights = np.minimum(1, 3 * np.median(abs_residuals) / abs_residuals)
        components = {
            name: x_forecast[:, block_labels == name] @ coefs[block_labels == name]
            for name in blocks
        }
        return {"forecast": sum(components.values()), **components}


@dataclass(frozen=True)
class MultiForecaster:
    """Fits several forecasters to each series in a single pass, returning one forecast column per model name."""

    models: Mapping[str, Forecaster]

    @property
    def schema(self) -> str:
        """Output schema with one double column per model."""
        return ", ".join(f"{name} double" for name in self.models)

    def __call__(
        self, days: np.ndarray, values: np.ndarray, wanted: np.ndarray
    ) -> Arrays | None:
        fits = {
            name: model(days, values, wanted) for name, model in self.models.items()
        }
        return (
            {name: fit["forecast"] for name, fit in fits.items()}
            if all(fits.values())
            else None
        )
