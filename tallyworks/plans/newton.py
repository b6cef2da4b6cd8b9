"""Newton's method for concave log-likelihoods whose derivatives are computed in a Spark pass.

Multiple models are fitted together so that they share each pass over the data.
"""

from collections.abc import Callable, Hashable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

MAX_PASSES = 40
STEP_TOLERANCE = 1e-7
# The likelihood is treated as flat in a direction once its curvature falls below this fraction of the initial value.
FLAT = 1e-10


class Slope(NamedTuple):
    """The value, gradient and information matrix of a log-likelihood at one point."""

    value: float
    gradient: np.ndarray
    information: np.ndarray

    def packed(self) -> np.ndarray:
        """Pack all three fields into one bordered square matrix that can be summed over blocks of rows."""
        return np.block(
            [[self.value, self.gradient], [self.gradient[:, None], self.information]]
        )

    @classmethod
    def unpack(cls, matrix: np.ndarray) -> "Slope":
        """Rebuild a ``Slope`` from the matrix returned by ``packed``."""
        return cls(matrix[0, 0], matrix[0, 1:], matrix[1:, 1:])


class LikelihoodFit(NamedTuple):
    """Parameter estimates and their covariance. Both are NaN if the likelihood has no unique finite maximum."""

    estimates: np.ndarray
    covariance: np.ndarray
    log_likelihood: float
    converged: bool
    passes: int

    @property
    def std_errors(self) -> np.ndarray:
        """Standard errors of the estimates."""
        return np.sqrt(np.diag(self.covariance))


@dataclass
class _NewtonState:
    """Optimiser state for one model: the best point so far and the trial step from it."""

    point: np.ndarray
    step: np.ndarray
    value: float = -np.inf
    scale: np.ndarray | None = None

    def advance(self, evaluation: Slope, passes: int) -> LikelihoodFit | None:
        """Update the state from the trial point's evaluation. Return the fit, or None if another pass is needed."""
        if not np.isfinite(
            evaluation.packed()
        ).all() or evaluation.value < self.value - 1e-11 * abs(self.value):
            self.step = self.step / 2
            return self.failure(passes) if self.scale is None else None
        self.point, self.value = self.point + self.step, evaluation.value
        if self.scale is None:
            self.scale = np.sqrt(np.maximum(np.diag(evaluation.information), 0))
        scaling = np.outer(self.scale, self.scale)
        if (
            not self.scale.all()
            or np.linalg.eigvalsh(evaluation.information / scaling)[0] < FLAT
        ):
            return self.failure(passes)
        covariance = np.linalg.inv(evaluation.information / scaling) / scaling
        self.step = covariance @ evaluation.gradient
        if (
            np.abs(self.step) <= STEP_TOLERANCE * (np.abs(self.point) + 1 / self.scale)
        ).all():
            return LikelihoodFit(
                self.point + self.step, covariance, self.value, True, passes
            )
        return None

    def failure(self, passes: int) -> LikelihoodFit:
        """Return a non-converged fit with NaN estimates."""
        num_params = len(self.point)
        return LikelihoodFit(
            np.full(num_params, np.nan),
            np.full((num_params, num_params), np.nan),
            np.nan,
            False,
            passes,
        )


def maximise(
    slopes_at: Callable[[Mapping[Hashable, np.ndarray]], Mapping[Hashable, Slope]],
    starts: Mapping[Hashable, np.ndarray],
) -> dict[Hashable, LikelihoodFit]:
    """Maximise each named likelihood from its starting point, halving any step that does not improve it."""
    states = {
        name: _NewtonState(start, np.zeros(len(start)))
        for name, start in starts.items()
    }
    fits = {}
    for passes in range(1, MAX_PASSES + 1):
        trial_points = {
            name: state.point + state.step
            for name, state in states.items()
            if name not in fits
        }
        if not trial_points:
            break
        for name, evaluation in slopes_at(trial_points).items():
            if fit := states[name].advance(evaluation, passes):
                fits[name] = fit
    return {
        name: fits.get(name) or state.failure(MAX_PASSES)
        for name, state in states.items()
    }
