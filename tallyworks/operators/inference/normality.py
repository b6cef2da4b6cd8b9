"""Normality tests computed from each group's value counts."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.polynomial.polynomial import polyval
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName
from tallyworks.functions.distributions import (
    chi_square_tail,
    evaluate,
    log_normal_tail,
    normal_quantile,
    normal_tail,
    p_value,
)
from tallyworks.functions.stats import sample_sd
from tallyworks.plans.groups import Arrays, join_group_summary, map_groups
from tallyworks.plans.lineage import materialize
from tallyworks.plans.quantiles import cumulative_counts, value_counts

SHAPIRO_SIZES = (4, 5_000)

# Polynomial coefficients from Royston (1992), lowest power first: the corrections to the two outermost weights, then
# the mean and log sd of the transformed statistic for n < 12 and for n >= 12.
ROYSTON_WEIGHTS = (
    (0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056),
    (0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633),
)
ROYSTON_SMALL = (
    (0.5440, -0.39978, 0.025054, -0.0006714),
    (1.3822, -0.77857, 0.062767, -0.0020322),
)
ROYSTON_LARGE = (
    (-1.5861, -0.31082, -0.083751, 0.0038915),
    (-0.4803, -0.082676, 0.0030302),
)
# Piecewise p-value approximations from D'Agostino and Stephens (1986), as
# (upper bound, tail, quadratic coefficients for the log tail probability).
ANDERSON_PIECES = (
    (0.2, "lower", (-13.436, 101.14, -223.73)),
    (0.34, "lower", (-8.318, 42.796, -59.938)),
    (0.6, "upper", (0.9177, -4.279, -1.38)),
    (10.0, "upper", (1.2937, -5.709, 0.0186)),
)
CRAMER_PIECES = (
    (0.0275, "lower", (-13.953, 775.5, -12542.61)),
    (0.051, "lower", (-5.903, 179.546, -1515.29)),
    (0.092, "upper", (0.886, -31.62, 10.897)),
    (1.1, "upper", (1.111, -34.242, 12.832)),
)


def _piecewise_p(
    statistic: float, pieces: Sequence[tuple[float, str, Sequence[float]]]
) -> float:
    statistic = min(statistic, pieces[-1][0])
    tail, coeffs = next(
        (tail, coeffs) for bound, tail, coeffs in pieces if statistic <= bound
    )
    probability = math.exp(polyval(statistic, coeffs))
    return probability if tail == "upper" else 1 - probability


def _anderson_p(statistic: float, n: float) -> float:
    return _piecewise_p(statistic * (1 + 0.75 / n + 2.25 / n**2), ANDERSON_PIECES)


def _cramer_p(statistic: float, n: float) -> float:
    return _piecewise_p(statistic * (1 + 0.5 / n), CRAMER_PIECES)


def _lilliefors_p(distance: float, n: float) -> float:
    """Approximate the p-value following Dallal and Wilkinson (1986). Accurate below 0.1, but only rough above."""
    size = min(n, 100)
    scaled = distance * (n / size) ** 0.49 * math.sqrt(size + 2.78019)
    return math.exp(
        -7.01256 * scaled**2
        + 2.99587 * scaled
        - 0.122119
        + 0.974598 / math.sqrt(size)
        + 1.67997 / size
    )


def _shapiro_p(w: float, n: float) -> float:
    transformed_w = math.log(max(1 - w, 1e-300))
    if n >= 12:
        mean, log_sd = (polyval(math.log(n), coeffs) for coeffs in ROYSTON_LARGE)
    else:
        mean, log_sd = (polyval(n, coeffs) for coeffs in ROYSTON_SMALL)
        transformed_w = -math.log(max(0.459 * n - 2.273 - transformed_w, 1e-300))
    return normal_tail((transformed_w - mean) / math.exp(log_sd))


def _shapiro_wilk(counts: Arrays) -> dict[str, float]:
    values = np.repeat(counts["z"], counts["_count"])
    n = len(values)
    scores = np.array(
        [normal_quantile((rank - 0.375) / (n + 0.25)) for rank in range(1, n + 1)]
    )
    n_outer = 2 if n > 5 else 1
    outer = -scores[:n_outer] / np.linalg.norm(scores) + [
        polyval(n**-0.5, c) for c in ROYSTON_WEIGHTS[:n_outer]
    ]
    inner = (
        scores[n_outer:-n_outer]
        / np.linalg.norm(scores[n_outer:-n_outer])
        * math.sqrt(1 - 2 * outer @ outer)
    )
    return {
        "shapiro_wilk": (np.concatenate([-outer, inner, outer[::-1]]) @ values) ** 2
        / (n * values.var())
    }


class NormalityResult(NamedTuple):
    """Per-group test statistics, each with a ``p_<statistic>`` column, and normal Q-Q plot points."""

    tests: DataFrame
    quantile_points: DataFrame


def normality_tests(
    df: DataFrame, keys: Sequence[str], value: ColumnOrName, min_size: int = 8
) -> NormalityResult:
    """Run Jarque-Bera, Anderson-Darling, Cramer-von Mises, Lilliefors and Shapiro-Wilk on each non-constant group.

    Shapiro-Wilk is null for groups of more than 5,000 values. It is the only test that loads a whole group into memory.
    """
    stats = df.groupBy(*keys).agg(
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        sample_sd(value).alias("sd"),
        (
            F.count(value)
            / 6
            * (F.pow(F.skewness(value), 2) + F.pow(F.kurtosis(value), 2) / 4)
        ).alias("jarque_bera"),
    )
    stats = materialize(stats.filter(f"n >= {min_size} AND sd > 0"))
    ecdf = (
        join_group_summary(
            cumulative_counts(value_counts(df, keys, value), keys), stats, keys
        )
        .filter("sd > 0")
        .selectExpr(
            "*",
            "(_value - mean) / sd AS z",
            "(_upto - _count / 2) / n AS middle",
            "_count / n AS rise",
        )
    )
    log_tails = {
        "log_below": evaluate(log_normal_tail, -F.col("z")),
        "log_above": evaluate(log_normal_tail, "z"),
    }
    ecdf = materialize(ecdf.withColumns(log_tails))
    # Tied values form one step of the empirical CDF, so the standard per-row terms are summed over each set of ties.
    distances = ecdf.groupBy(*keys, "n", "jarque_bera").agg(
        F.expr(
            "-sum(_count * (1 + 2 * (middle * log_below + (1 - middle) * log_above))) AS anderson_darling"
        ),
        F.expr(
            "sum(_count * (pow(exp(log_below) - middle, 2) + rise * rise / 12)) AS cramer_von_mises"
        ),
        F.expr("max(abs(exp(log_below) - middle) + rise / 2) AS lilliefors"),
    )
    shapiro_input = ecdf.filter(F.col("n").between(*SHAPIRO_SIZES)).select(
        *keys, "z", "_count"
    )
    tests = join_group_summary(
        distances,
        map_groups(shapiro_input, keys, ["z"], _shapiro_wilk, "shapiro_wilk double"),
        keys,
    ).withColumns(
        {
            "p_jarque_bera": p_value(chi_square_tail, "jarque_bera", F.lit(2)),
            "p_anderson_darling": p_value(_anderson_p, "anderson_darling", "n"),
            "p_cramer_von_mises": p_value(_cramer_p, "cramer_von_mises", "n"),
            "p_lilliefors": p_value(_lilliefors_p, "lilliefors", "n"),
            "p_shapiro_wilk": p_value(_shapiro_p, "shapiro_wilk", "n"),
        }
    )
    qq_df = ecdf.withColumn("theoretical", evaluate(normal_quantile, "middle"))
    return NormalityResult(
        tests,
        qq_df.selectExpr(
            *keys, "theoretical", "_value AS observed", "_count AS row_count"
        ),
    )
