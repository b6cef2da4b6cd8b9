"""Recipe steps that scale, transform and combine numeric columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import linear_sql, quoted, sql_literal
from tallyworks.functions.stats import sample_sd, sample_skewness
from tallyworks.operators.features.recipe import (
    Columns,
    FittedStep,
    ColumnSelector,
    Training,
)
from tallyworks.plans.lineage import materialize
from tallyworks.plans.moments import gather_moments, sum_blocks

# The (offset, scale) aggregates for each scaling method, applied as (x - offset) / scale.
_SCALINGS = {
    "center": (F.avg, lambda column: F.lit(1.0)),
    "standard": (F.avg, sample_sd),
    "range": (F.min, lambda column: F.max(column).cast("double") - F.min(column)),
}


@dataclass(frozen=True)
class Scale:
    """Scale columns globally or within the groups defined by ``by``.

    ``method`` is ``center`` (subtract the mean), ``standard`` (z-score using the sample standard deviation) or
    ``range`` (min-max scale to [0, 1]). A column whose fitted scale is zero or null is set to ``if_constant``.
    """

    columns: Columns = ColumnSelector.NUMERIC
    method: str = "standard"
    if_constant: float | None = 0.0
    by: Sequence[str] = ()

    def fit(self, training: Training) -> FittedStep:
        names = training.pick(self.columns)
        aggregates = _SCALINGS[self.method]
        params, lookup_df = {}, None
        if self.by:
            exprs = [
                F.array(*[agg(F.col(quoted(name))) for agg in aggregates]).alias(
                    f"_{name}"
                )
                for name in names
            ]
            lookup_df = materialize(training.rows.groupBy(*self.by).agg(*exprs))
            params_sql = {
                name: [f"{quoted(f'_{name}')}[{index}]" for index in (0, 1)]
                for name in names
            }
        else:
            params = training.figures(names, *aggregates)
            params_sql = {
                name: list(map(sql_literal, stats)) for name, stats in params.items()
            }
        columns = {
            name: f"if({scale} > 0, try_divide({quoted(name)} - {offset}, {scale}), {sql_literal(self.if_constant)})"
            for name, (offset, scale) in params_sql.items()
        }
        return FittedStep(columns, learned=params, on=list(self.by), lookup=lookup_df)

    @staticmethod
    def inverse(step: FittedStep) -> FittedStep:
        """Return a step that restores globally scaled columns to their original units."""
        return FittedStep(
            {
                name: linear_sql([quoted(name)], [scale or 0], offset)
                for name, (offset, scale) in step.learned.items()
            }
        )


@dataclass(frozen=True)
class LogSkewed:
    """Apply ``log1p``, or another SQL function such as ``sqrt``, to skewed columns after clipping negatives to 0."""

    columns: Columns = ColumnSelector.NUMERIC
    threshold: float = 0.8
    function: str = "log1p"

    def fit(self, training: Training) -> FittedStep:
        stats = training.figures(training.pick(self.columns), sample_skewness)
        skewness = {name: value for name, (value,) in stats.items()}
        skewed_cols = [
            name for name, value in skewness.items() if abs(value or 0) > self.threshold
        ]
        columns = {
            name: f"{self.function}(if({quoted(name)} < 0, 0, {quoted(name)}))"
            for name in skewed_cols
        }
        return FittedStep(columns, learned=skewness)


def _yeo_johnson(x: np.ndarray, power: np.ndarray) -> np.ndarray:
    exponent = np.where(x >= 0, power, 2 - power)
    logs = np.log1p(np.abs(x))
    return np.sign(x) * np.where(
        exponent == 0,
        logs,
        np.expm1(exponent * logs) / np.where(exponent == 0, 1, exponent),
    )


def _yeo_johnson_sql(x: str, power: float | None) -> str:
    def branch_sql(magnitude: str, exponent: float) -> str:
        exponent_sql = sql_literal(exponent)
        return (
            f"expm1({exponent_sql} * log1p({magnitude})) / {exponent_sql}"
            if exponent
            else f"log1p({magnitude})"
        )

    return (
        sql_literal(None)
        if power is None
        else f"if({x} >= 0, {branch_sql(x, power)}, -{branch_sql(f'-{x}', 2 - power)})"
    )


@dataclass(frozen=True)
class YeoJohnson:
    """Apply a Yeo-Johnson power transform fitted by maximum likelihood. Constant columns become null.

    Each pass evaluates a grid of powers for all columns, then narrows the grid around each column's best power.
    """

    columns: Columns = ColumnSelector.NUMERIC
    limit: float = 5.0
    grid_points: int = 33
    passes: int = 3

    def fit(self, training: Training) -> FittedStep:
        stats = training.figures(training.pick(self.columns), F.avg, sample_sd)
        means = {name: mean for name, (mean, sd) in stats.items() if sd}
        powers = dict.fromkeys(stats)
        if means:
            best_powers = self._search(
                training.rows.select(*map(quoted, means)),
                np.array(list(means.values())),
            )
            powers.update(zip(means, best_powers.tolist()))
        return FittedStep(
            {
                name: _yeo_johnson_sql(quoted(name), power)
                for name, power in powers.items()
            },
            learned=powers,
        )

    def _search(self, df: DataFrame, means: np.ndarray) -> np.ndarray:
        col_indices = np.arange(len(means))
        bracket = np.outer([-self.limit, 0, self.limit], np.ones(len(means)))
        for _ in range(self.passes):
            grid = np.linspace(bracket[0], bracket[2], self.grid_points)
            log_likelihood = self._log_likelihood(df, means, grid)
            bracket_indices = np.clip(
                log_likelihood.argmax(axis=0), 1, self.grid_points - 2
            ) + [[-1], [0], [1]]
            bracket = grid[bracket_indices, col_indices]
            left, middle, right = log_likelihood[bracket_indices, col_indices]
        vertex = (right - left) / (2 * np.maximum(2 * middle - left - right, 1e-300))
        return bracket[1] + np.clip(vertex, -1, 1) * (bracket[2] - bracket[1])

    @staticmethod
    def _log_likelihood(
        df: DataFrame, means: np.ndarray, grid: np.ndarray
    ) -> np.ndarray:
        def compute_partial_sums(block: np.ndarray) -> np.ndarray:
            sums = np.zeros((4, *grid.shape))
            sums[0] = (~np.isnan(block)).sum(axis=0)
            sums[1] = np.nansum(np.sign(block) * np.log1p(np.abs(block)), axis=0)
            for index, powers in enumerate(grid):
                centred = _yeo_johnson(block, powers) - _yeo_johnson(means, powers)
                sums[2:, index] = np.nansum(centred, axis=0), np.nansum(
                    centred**2, axis=0
                )
            return sums

        n, log_sum, total, sum_sq = sum_blocks(
            df, compute_partial_sums, (4, *grid.shape)
        )
        variance = sum_sq / n - (total / n) ** 2
        return (grid - 1) * log_sum / n - np.log(
            np.where(variance > 0, variance, np.inf)
        ) / 2


@dataclass(frozen=True)
class Discretize:
    """Replace a column with ``<column>_bin``, its 1-based quantile bin number as a string. Bins are right-closed."""

    column: str
    bins: int

    def fit(self, training: Training) -> FittedStep:
        edges = training.quantiles(
            [self.column], [index / self.bins for index in range(1, self.bins)]
        )
        indicators = [
            f"int({sql_literal(edge)} < {quoted(self.column)})"
            for edge in edges[self.column]
        ]
        return FittedStep(
            {f"{self.column}_bin": f"string(1 + {' + '.join(indicators)})"},
            [self.column],
            edges,
        )


@dataclass(frozen=True)
class SplineBasis:
    """Add ``<column>_spline_<i>`` columns that, with the original, span a natural cubic spline with quantile knots."""

    columns: Columns
    df: int = 3

    def fit(self, training: Training) -> FittedStep:
        knots = training.quantiles(
            training.pick(self.columns),
            [index / self.df for index in range(self.df + 1)],
        )
        columns = {}
        for name, (*lower_knots, last_knot) in (
            (name, list(map(sql_literal, values))) for name, values in knots.items()
        ):
            cubics = {
                knot: f"pow(if({quoted(name)} < {knot}, 0, {quoted(name)} - {knot}), 3)"
                for knot in (*lower_knots, last_knot)
            }
            terms = [
                f"try_divide({cubics[knot]} - {cubics[last_knot]}, {last_knot} - {knot})"
                for knot in lower_knots
            ]
            columns |= {
                f"{name}_spline_{index}": f"{term} - {terms[-1]}"
                for index, term in enumerate(terms[:-1], 1)
            }
        return FittedStep(columns, learned=knots)


@dataclass(frozen=True)
class Interactions:
    """Add pairwise products ``a:b`` within ``columns``, or between ``columns`` and ``others`` if provided."""

    columns: Columns = ColumnSelector.NUMERIC
    others: Columns | None = None

    def fit(self, training: Training) -> FittedStep:
        names = training.pick(self.columns)
        if self.others is None:
            pairs = combinations(sorted(names), 2)
        else:
            pairs = [
                (a, b) for a in names for b in training.pick(self.others) if a != b
            ]
        return FittedStep(
            {f"{a}:{b}": f"double({quoted(a)}) * {quoted(b)}" for a, b in pairs}
        )


class Components(NamedTuple):
    """PCA result with one row of ``loadings`` per component, in descending order of explained variance.

    Signs are normalised so that each component's largest loading by magnitude is positive.
    """

    names: Sequence[str]
    means: np.ndarray
    scales: np.ndarray
    loadings: np.ndarray
    variance_shares: np.ndarray

    @property
    def centred_sql(self) -> list[str]:
        """SQL expressions that centre and scale each column."""
        stats = zip(self.names, self.means, self.scales)
        return [
            f"({quoted(name)} - {sql_literal(mean)}) * {sql_literal(1 / scale)}"
            for name, mean, scale in stats
        ]

    def scores_sql(self, k: int) -> dict[str, str]:
        """Return SQL expressions for the component scores ``pc1`` to ``pc<k>``."""
        return {
            f"pc{index}": linear_sql(self.centred_sql, row)
            for index, row in enumerate(self.loadings[:k], 1)
        }


def pca(df: DataFrame, columns: Sequence[str], standardise: bool = False) -> Components:
    """Compute principal components in one pass, excluding rows with missing values."""
    moments = gather_moments(df, columns)
    sample_sds = moments.scales(columns) * np.sqrt(
        max(moments.n, 2) / max(moments.n - 1, 1)
    )
    scales = sample_sds if standardise else np.ones(len(columns))
    variances, eigenvectors = np.linalg.eigh(moments.scatter / np.outer(scales, scales))
    variances = np.maximum(variances[::-1], 0)
    loadings = eigenvectors.T[::-1]
    signs = np.sign(
        np.take_along_axis(
            loadings, np.abs(loadings).argmax(axis=1, keepdims=True), axis=1
        )
    )
    return Components(
        list(columns),
        moments.mean,
        scales,
        loadings * signs,
        variances / (variances.sum() or np.nan),
    )


@dataclass(frozen=True)
class PrincipalComponents:
    """Replace columns with their top ``k`` principal components, or enough to reach an explained ``variance`` ratio."""

    columns: Columns = ColumnSelector.NUMERIC
    k: int | None = None
    variance: float = 0.95
    standardise: bool = True

    def fit(self, training: Training) -> FittedStep:
        model = pca(training.rows, training.pick(self.columns), self.standardise)
        k = (
            self.k
            or int(np.searchsorted(model.variance_shares.cumsum(), self.variance)) + 1
        )
        return FittedStep(
            model.scores_sql(k),
            model.names,
            {"variance_shares": model.variance_shares[:k].tolist()},
        )
