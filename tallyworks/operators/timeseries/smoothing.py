"""Exponential smoothing with 18 error, trend and seasonality (ETS) specifications (Hyndman et al., 2002).

Parameters are estimated by pattern search. The recursion is sequential in time, so it is vectorized across
specifications, trial points and all series in a batch.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, product
from typing import ClassVar, NamedTuple

import numpy as np

from tallyworks.operators.timeseries.forecasters import DAYS_PER_WEEK, replace_spikes
from tallyworks.plans.groups import Arrays

DAMPING_RANGE = (0.8, 0.98)
INITIAL_PERIODS = 8
MAX_SWEEPS = 60
# The search runs in logit space. The step size shrinks when a move improves AICc by less than LEAST_GAIN.
START = (-1.5, -3.0, -3.0, 0.0)
FIRST_STEP = 1.8
LAST_STEP = 0.1
LEAST_GAIN = 0.5
# Chunk sizes chosen so that the working set fits in the CPU cache.
MODELS_PER_RUN, DAYS_PER_STRETCH = 4_096, 8

History = tuple[np.ndarray, np.ndarray]


class EtsSpec(NamedTuple):
    """The error, trend and seasonal component types of an ETS model."""

    error: str
    trend: str
    season: str

    @property
    def free(self) -> np.ndarray:
        """Boolean mask of the free parameters among alpha, beta, gamma and phi."""
        return np.array(
            [True, self.trend != "none", self.season != "none", self.trend == "damped"]
        )

    def parameters(self, logits: np.ndarray) -> np.ndarray:
        """Map logits to rows of alpha, beta, gamma and phi within the usual bounds: beta < alpha, gamma < 1 - alpha."""
        alpha, beta, gamma, phi = (self.free / (1 + np.exp(-logits))).T
        damping = np.interp(
            phi, (0, 1), DAMPING_RANGE if self.trend == "damped" else (1, 1)
        )
        return np.column_stack([alpha, beta * alpha, gamma * (1 - alpha), damping])

    def size(self, period: int) -> int:
        """Return the parameter count for the AICc penalty, including the initial states and the variance."""
        return int(self.free.sum() + self.free[:3] @ [1, 1, period - 1] + 1)


ETS_SPECS = tuple(
    EtsSpec(*components)
    for components in product(
        ("additive", "multiplicative"),
        ("none", "additive", "damped"),
        ("none", "additive", "multiplicative"),
    )
)


class _SmoothingResult(NamedTuple):
    """The AICc and final state of each model. ``seasons`` has one row per seasonal phase."""

    aicc: np.ndarray
    level: np.ndarray
    slope: np.ndarray
    seasons: np.ndarray


def _damped_sum(phi: np.ndarray, steps: np.ndarray | int) -> np.ndarray:
    """Return phi + phi ** 2 + ... + phi ** steps."""
    return np.where(phi < 1, phi * (1 - phi**steps) / np.maximum(1 - phi, 1e-12), steps)


def _initial_seasonal_means(
    days: np.ndarray, values: np.ndarray, period: int
) -> np.ndarray:
    """Average the first observations by seasonal phase, using their overall mean for any missing phase."""
    phase = days[: INITIAL_PERIODS * period] % period
    initial_values = values[: INITIAL_PERIODS * period]
    counts = np.bincount(phase, minlength=period)
    return np.where(
        counts > 0,
        np.bincount(phase, initial_values, period) / np.maximum(counts, 1),
        initial_values.mean(),
    )


class _Panel:
    """A day-by-series matrix, aligned so that all series end on the last row. Seasonal phases start at the first row.

    Full periods within a gap are omitted, and their length in days is stored in ``skipped`` at the next observation.
    Each series is divided by a power of two near its mean magnitude (``units``), which loses no precision and keeps
    products of its predictions from overflowing or underflowing.
    """

    def __init__(self, histories: Sequence[History], period: int) -> None:
        gap_lengths = [np.diff(days, prepend=days[0] - 1) - 1 for days, _ in histories]
        row_positions = [np.cumsum(gaps % period + 1) for gaps in gap_lengths]
        self.lengths = np.array([positions[-1] for positions in row_positions])
        num_rows = self.lengths.max() + -self.lengths.max() % DAYS_PER_STRETCH
        self.period = period
        self.counts = np.array([len(days) for days, _ in histories])
        self.sizes = np.array([np.abs(values).mean() or 1 for _, values in histories])
        self.units = np.ldexp(1.0, np.frexp(self.sizes)[1])
        self.first_days = np.array([days[-1] - (num_rows - 1) for days, _ in histories])
        self.values, self.known, self.skipped = np.zeros((3, num_rows, len(histories)))
        self.levels = np.empty(len(histories))
        self.openings = np.empty((period, len(histories)))
        for column, ((days, values), positions) in enumerate(
            zip(histories, row_positions)
        ):
            cells = positions + (num_rows - 1 - positions[-1]), column
            means = _initial_seasonal_means(days, values, period) / self.units[column]
            self.values[cells], self.known[cells] = values / self.units[column], 1
            self.skipped[cells] = gap_lengths[column] // period * period
            self.levels[column], self.openings[:, column] = means.mean(), np.roll(
                means, -self.first_days[column]
            )


def _run_ets_recursion(
    panel: _Panel, scaled: bool, series_idx: np.ndarray, models: np.ndarray
) -> _SmoothingResult:
    """Run the ETS recursion for each model on its panel column in ``series_idx``.

    ``scaled`` selects multiplicative seasonality for all models. See ``_evaluate_trials`` for the layout of ``models``.
    """
    alpha, beta, gamma, phi, has_mult_error, is_seasonal, num_params = (
        np.ascontiguousarray(models.T)
    )
    level = panel.levels[series_idx]
    means = panel.openings.take(series_idx, axis=1)
    seasons = means / level if scaled else (means - level) * is_seasonal
    slope, sse, log_scale_sum, adjusted_error, update = np.zeros((5, len(series_idx)))
    predictions, errors = np.empty((2, DAYS_PER_STRETCH, len(series_idx)))
    run_starts = np.flatnonzero(np.diff(series_idx, prepend=-1))
    columns = series_idx[run_starts]
    run_lengths = np.diff(run_starts, append=len(series_idx))
    mult_error_slice = slice(len(series_idx) - int(has_mult_error.sum()), None)
    gap_rows = set(
        np.flatnonzero(panel.skipped[:, np.unique(columns)].any(axis=1)).tolist()
    )
    first_row = (
        (len(panel.values) - panel.lengths[columns].max())
        // DAYS_PER_STRETCH
        * DAYS_PER_STRETCH
    )
    for start in range(first_row, len(panel.values), DAYS_PER_STRETCH):
        chunk = slice(start, start + DAYS_PER_STRETCH)
        values, observed_mask = (
            table[chunk].take(columns, 1).repeat(run_lengths, 1)
            for table in (panel.values, panel.known)
        )
        for row, (value, is_observed, predicted, error) in enumerate(
            zip(values, observed_mask, predictions, errors), start
        ):
            if row in gap_rows:
                skipped_days = panel.skipped[row, columns].repeat(run_lengths)
                gap_idx = np.flatnonzero(skipped_days)
                level[gap_idx] += slope[gap_idx] * _damped_sum(
                    phi[gap_idx], skipped_days[gap_idx]
                )
                slope[gap_idx] *= phi[gap_idx] ** skipped_days[gap_idx]
            slope *= phi
            level += slope
            season = seasons[row % panel.period]
            np.subtract(
                value,
                (np.multiply if scaled else np.add)(level, season, predicted),
                error,
            )
            error *= is_observed
            np.multiply(gamma, error, update)
            if scaled:
                np.divide(error, season, adjusted_error)
                update /= level
            season += update
            level += np.multiply(alpha, adjusted_error if scaled else error, update)
            slope += np.multiply(beta, adjusted_error if scaled else error, update)
        error_scales = predictions[:, mult_error_slice]
        np.copyto(error_scales, 1, where=observed_mask[:, mult_error_slice] == 0)
        errors[:, mult_error_slice] /= error_scales
        sse += np.square(errors, errors).sum(axis=0)
        log_scale_sum[mult_error_slice] += np.log(
            error_scales.prod(axis=0) * (error_scales.min(axis=0) > 0)
        )

    n = panel.counts[series_idx]
    scale = panel.units[series_idx]
    mean_abs = panel.sizes[series_idx]
    variance = np.maximum(
        sse / n * np.where(has_mult_error, 1, (scale / mean_abs) ** 2), 1e-20
    )
    log_scale_sum += n * np.log(np.where(has_mult_error, scale, mean_abs))
    aicc = (
        n * np.log(variance)
        + 2 * log_scale_sum
        + 2 * num_params * n / np.maximum(n - num_params - 1, 1)
    )
    aicc = np.where(
        np.isfinite(aicc + level + slope + seasons.sum(axis=0)), aicc, np.inf
    )
    return _SmoothingResult(
        aicc, level * scale, slope * scale, seasons if scaled else seasons * scale
    )


def _evaluate_trials(
    panel: _Panel, trials: dict[EtsSpec, tuple[np.ndarray, np.ndarray]]
) -> dict[EtsSpec, _SmoothingResult]:
    """Evaluate each spec's trials, given as series indices and rows of logits. Numerical failures get infinite AICc."""

    def build_model_rows(spec: EtsSpec) -> np.ndarray:
        logits = trials[spec][1]
        metadata = [
            spec.error == "multiplicative",
            spec.free[2],
            spec.size(panel.period),
        ]
        return np.hstack([spec.parameters(logits), np.tile(metadata, (len(logits), 1))])

    # The recursion expects models with multiplicative errors to come last in each batch.
    sorted_specs = sorted(
        trials,
        key=lambda spec: (
            spec.season == "multiplicative",
            spec.error == "multiplicative",
        ),
    )
    results = {}
    for scaled, (*specs,) in groupby(
        sorted_specs, lambda spec: spec.season == "multiplicative"
    ):
        series_idx, models = np.concatenate(
            [trials[spec][0] for spec in specs]
        ), np.vstack(list(map(build_model_rows, specs)))
        batches = (
            np.array_split(array, -(-len(series_idx) // MODELS_PER_RUN))
            for array in (series_idx, models)
        )
        with np.errstate(all="ignore"):
            batch_results = [
                _run_ets_recursion(panel, scaled, *batch) for batch in zip(*batches)
            ]
        split_points = np.cumsum([len(trials[spec][0]) for spec in specs])
        results.update(
            zip(
                specs,
                map(
                    _SmoothingResult,
                    *[
                        np.split(np.hstack(field), split_points, -1)
                        for field in zip(*batch_results)
                    ],
                ),
            )
        )
    return results


class _PatternSearch:
    """Pattern search state for one spec: the current best point and step size for each series.

    Only ``untried`` neighbours are evaluated, since those covered by the previous iteration cannot beat the best point.
    """

    def __init__(self, spec: EtsSpec, series_idx: np.ndarray) -> None:
        self.moves = np.array(
            list(product(*[(0, -1, 1) if is_free else (0,) for is_free in spec.free]))
        )
        self.series = series_idx
        self.logits = np.tile(START, (len(series_idx), 1))
        self.step = np.full(len(series_idx), FIRST_STEP)
        self.aicc = np.full(len(series_idx), np.inf)
        self.untried = np.ones((len(series_idx), len(self.moves)), bool)

    @property
    def going(self) -> np.ndarray:
        return self.step >= LAST_STEP

    def neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        row_idx, move_idx = np.nonzero(self.untried)
        return (
            self.series[row_idx],
            self.logits[row_idx] + self.step[row_idx, None] * self.moves[move_idx],
        )

    def move(self, trial_aicc: np.ndarray) -> None:
        aicc = np.full(self.untried.shape, np.inf)
        aicc[:, 0] = self.aicc
        aicc[self.untried] = trial_aicc
        best_move, self.aicc = aicc.argmin(axis=1), aicc.min(axis=1)
        self.logits += self.step[:, None] * self.moves[best_move]
        should_shrink = self.going & (
            (best_move == 0) | (self.aicc > aicc[:, 0] - LEAST_GAIN)
        )
        self.step[should_shrink] /= 3
        is_new_point = (np.abs(self.moves[best_move, None] + self.moves) > 1).any(
            axis=2
        )
        self.untried = self.going[:, None] & np.where(
            should_shrink[:, None], self.moves.any(axis=1), is_new_point
        )


def _estimate(
    panel: _Panel, series_by_spec: dict[EtsSpec, np.ndarray]
) -> dict[EtsSpec, _PatternSearch]:
    searches = {
        spec: _PatternSearch(spec, series_idx)
        for spec, series_idx in series_by_spec.items()
    }
    for _ in range(MAX_SWEEPS):
        trials = {
            spec: search.neighbours()
            for spec, search in searches.items()
            if search.going.any()
        }
        if not trials:
            break
        for spec, result in _evaluate_trials(panel, trials).items():
            searches[spec].move(result.aicc)
    return searches


@dataclass(frozen=True)
class SmoothingFamily:
    """ETS model family for positive daily series, with candidate specifications in ``forms``; see ``selection``.

    Spikes are replaced before fitting. On a missing day, the trend is extrapolated and the seasonal state is unchanged.
    """

    period: int = DAYS_PER_WEEK
    forms: Sequence[EtsSpec] = ETS_SPECS
    form: ClassVar[str] = "error string, trend string, season string"
    findings: ClassVar[str] = (
        "alpha double, beta double, gamma double, phi double, aicc double, converged boolean"
    )
    schema: ClassVar[str] = (
        "forecast double, level double, slope double, phi double, seasonal double"
    )

    def search(self, days: np.ndarray, values: np.ndarray) -> Iterator[tuple]:
        """Return the specification (``form``) and fit results (``findings``) of each candidate model."""
        return iter(self.search_together([(days, values)])[0])

    def __call__(
        self, days: np.ndarray, values: np.ndarray, wanted: np.ndarray, *spec: str
    ) -> Arrays:
        """Fit the model given by ``spec`` and forecast the days in ``wanted`` from its final state."""
        return self.fit_together([(days, values, wanted, *spec)])[0]

    def search_together(self, histories: Sequence[History]) -> list[Sequence[tuple]]:
        """Run a vectorized ``search`` over a batch of series. Each series' results are independent of the others."""
        searches = _estimate(
            self._panel(histories), dict.fromkeys(self.forms, np.arange(len(histories)))
        )
        candidates = [[] for _ in histories]
        for spec, search in searches.items():
            for models, *fit_results in zip(
                candidates,
                *spec.parameters(search.logits).T,
                search.aicc,
                ~search.going,
            ):
                models.append((*spec, *fit_results))
        return candidates

    def fit_together(self, batch: Sequence[tuple]) -> list[Arrays]:
        """Fit and forecast a batch of series, each given as a tuple of ``__call__`` arguments."""
        panel = self._panel(batch)
        specs = [EtsSpec(*args[3:]) for args in batch]
        results = [None] * len(batch)
        series_by_spec = {
            spec: np.flatnonzero([spec == series_spec for series_spec in specs])
            for spec in dict.fromkeys(specs)
        }
        searches = _estimate(panel, series_by_spec)
        states = _evaluate_trials(
            panel,
            {spec: (search.series, search.logits) for spec, search in searches.items()},
        )
        for spec, search in searches.items():
            state = states[spec]
            phis = spec.parameters(search.logits)[:, 3]
            for index, level, slope, seasons, phi in zip(
                search.series, state.level, state.slope, state.seasons.T, phis
            ):
                days, _, wanted = batch[index][:3]
                trend = level + slope * _damped_sum(phi, wanted - days[-1])
                seasonal = (
                    seasons[(wanted - panel.first_days[index]) % self.period] + 0.0
                )
                forecast = (
                    trend * seasonal
                    if spec.season == "multiplicative"
                    else trend + seasonal
                )
                results[index] = {
                    "forecast": forecast,
                    "level": level,
                    "slope": slope,
                    "phi": phi,
                    "seasonal": seasonal,
                }
        return results

    def _panel(self, batch: Sequence[tuple]) -> _Panel:
        return _Panel(
            [
                (days, replace_spikes(days, values, self.period))
                for days, values, *_ in batch
            ],
            self.period,
        )
