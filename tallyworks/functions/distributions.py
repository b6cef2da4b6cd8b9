"""Tail probabilities and critical values that are not available in Spark SQL.

These functions are applied to aggregated results, with one row per statistical test.
"""

import math
from collections.abc import Callable, Iterator
from itertools import count
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tallyworks.functions.columns import ColumnOrName, as_column

# P-values below this threshold are reported as 0 because the statistics do not support that precision.
MIN_P_VALUE = 1e-12


def normal_tail(z: float) -> float:
    """Return the upper-tail probability of the standard normal distribution."""
    return 0.5 * math.erfc(z / math.sqrt(2))


def log_normal_tail(z: float) -> float:
    """Return the log of the normal upper-tail probability, which stays finite when the probability underflows."""
    if z < 35:
        return math.log(normal_tail(z))
    return (
        -z * z / 2
        - math.log(z * math.sqrt(2 * math.pi))
        + math.log1p(-1 / z**2 + 3 / z**4)
    )


def normal_two_sided(z: float) -> float:
    """Return the two-sided p-value for a z-score."""
    return 2 * normal_tail(abs(z))


def normal_quantile(probability: float) -> float:
    """Evaluate the inverse CDF of the standard normal distribution."""
    return NormalDist().inv_cdf(probability)


def normal_critical(level: float) -> float:
    """Return the two-sided normal critical value, rounded to six decimals as in printed tables: 1.959964 for 0.95."""
    return round(normal_quantile((1 + level) / 2), 6)


def _continued_fraction(b0: float, terms: Iterator[tuple[float, float]]) -> float:
    """Evaluate ``b0 + a1 / (b1 + a2 / (b2 + ...))`` using Lentz's method."""
    tiny = 1e-300
    value = c = b0 or tiny
    d = 0.0
    for numerator, denominator in terms:
        d = 1 / (denominator + numerator * d or tiny)
        c = denominator + numerator / c or tiny
        value *= c * d
        if not abs(c * d - 1) > 1e-15:
            break
    return value


def chi_square_tail(statistic: float, df: float) -> float:
    """Return the upper-tail probability of the chi-square distribution."""
    if df <= 0:
        return math.nan
    if statistic <= 0:
        return 1.0
    shape, x = df / 2, statistic / 2
    factor = math.exp(shape * math.log(x) - x - math.lgamma(shape))
    if x > shape + 1:
        return factor / _continued_fraction(
            x + 1 - shape, ((k * (shape - k), x + 2 * k + 1 - shape) for k in count(1))
        )
    series = np.cumprod(x / (shape + np.arange(1, 60 + 10 * math.isqrt(int(shape)))))
    return 1 - factor / shape * (1 + float(series.sum()))


def _log_beta(a: float, b: float) -> float:
    small, large = sorted((a, b))
    if large < 1e4:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    # Use Stirling's series to avoid catastrophic cancellation between two large log-gamma values.
    delta = (
        (large - 0.5) * math.log1p(small / large)
        + small * (math.log(a + b) - 1)
        - small / (12 * large * (a + b))
    )
    return math.lgamma(small) - delta


def _regularised_incomplete_beta(a: float, b: float, odds: float) -> float:
    """Evaluate the regularised incomplete beta function at ``odds / (1 + odds)``. Converges quickly below the mean."""
    x = odds / (1 + odds)

    def generate_terms() -> Iterator[tuple[float, float]]:
        for m in count():
            yield -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)), 1.0
            yield (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2)), 1.0

    factor = math.exp(
        -a * math.log1p(1 / odds) - b * math.log1p(odds) - _log_beta(a, b)
    )
    return factor / (a * _continued_fraction(1.0, generate_terms()))


def f_tail(statistic: float, df1: float, df2: float) -> float:
    """Return the upper-tail probability of the F distribution."""
    if df1 <= 0 or df2 <= 0:
        return math.nan
    if statistic <= 0:
        return 1.0
    if df2 > 1e7 * df1:
        return chi_square_tail(statistic * df1, df1)
    a = df2 / 2
    b = df1 / 2
    odds = df2 / (df1 * statistic)
    return (
        _regularised_incomplete_beta(a, b, odds)
        if odds < (a + 1) / (b + 1)
        else 1 - _regularised_incomplete_beta(b, a, 1 / odds)
    )


def f_two_sided(ratio: float, df1: float, df2: float) -> float:
    """Return the two-sided F-test p-value, defined as twice the smaller tail probability."""
    return (
        0.0
        if ratio == 0
        else 2 * min(f_tail(ratio, df1, df2), f_tail(1 / ratio, df2, df1))
    )


def t_two_sided(t: float, df: float) -> float:
    """Return the two-sided p-value for a Student's t statistic."""
    return f_tail(t * t, 1, df)


def t_tail(t: float, df: float) -> float:
    """Return the upper-tail probability of Student's t distribution."""
    return t_two_sided(t, df) / 2 if t > 0 else 1 - t_two_sided(t, df) / 2


def range_tail(q: float, groups: float, df: float) -> float:
    """Return the upper-tail probability of the studentised range distribution.

    Integrates over the smallest group mean and the log standard deviation using the trapezoidal rule.
    """
    width = 9 / math.sqrt(2 * df)
    log_sd = np.arange(-width - 30 / df, width, min(0.1, width / 18))
    weights = np.exp(df * (log_sd - np.expm1(2 * log_sd) / 2))
    min_mean = np.arange(-9, 9, 0.15)
    upper_tail = np.vectorize(normal_tail)
    interval_prob = upper_tail(min_mean) - upper_tail(
        min_mean + q * np.exp(log_sd)[:, None]
    )
    density = np.exp(-(min_mean**2) / 2)
    range_cdf = groups * interval_prob ** (groups - 1) @ density / density.sum()
    return max(0.0, 1 - float(range_cdf @ weights / weights.sum()))


def critical_value(
    tail_func: Callable[..., float], probability: float, *shape: float
) -> float:
    """Solve ``tail_func(x, *shape) == probability`` for positive x by bisection. The function must be decreasing."""
    low, high = 0.0, 4.0
    if math.isnan(tail_func(high, *shape)):
        return math.nan
    while tail_func(high, *shape) > probability:
        low, high = high, 2 * high
    while high - low > 1e-12 * high:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if tail_func(middle, *shape) > probability else (low, middle)
        )
    return (low + high) / 2


def clamp_p_value(p: float) -> float:
    """Cap a p-value at 1 and set values below ``MIN_P_VALUE`` to 0."""
    return 0.0 if p < MIN_P_VALUE else min(p, 1.0)


def evaluate(func: Callable[..., float], *columns: ColumnOrName) -> Column:
    """Apply a scalar function once per distinct argument tuple in each Arrow batch.

    Rows with a null or non-finite argument produce null.
    """

    @F.pandas_udf(DoubleType())
    def evaluate_batch(batch: pd.DataFrame) -> pd.Series:
        values = batch.to_numpy(dtype=float, na_value=np.nan)
        is_finite = np.isfinite(values).all(axis=1)
        unique_args, inverse = np.unique(values[is_finite], axis=0, return_inverse=True)
        results = np.full(len(values), np.nan)
        results[is_finite] = np.array(
            [func(*row) for row in unique_args.tolist()], dtype=float
        )[inverse.ravel()]
        return pd.Series(results)

    return evaluate_batch(
        F.struct(
            *[
                as_column(col).cast("double").alias(f"x{i}")
                for i, col in enumerate(columns)
            ]
        )
    )


def p_value(tail_func: Callable[..., float], *columns: ColumnOrName) -> Column:
    """Compute a p-value column from a tail function, applying ``clamp_p_value`` to each result."""
    return evaluate(lambda *values: clamp_p_value(tail_func(*values)), *columns)
