"""Time series diagnostics: trend, seasonality, autocorrelation and stationarity."""

from collections.abc import Sequence
from itertools import combinations_with_replacement, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.distributions import chi_square_tail, p_value
from tallyworks.functions.stats import pearson
from tallyworks.operators.windows import COLLINEARITY_TOLERANCE, Series
from tallyworks.plans.groups import Arrays, map_groups, get_column_type

# Critical values of the unit root test with constant and trend, by significance level and sample size (Fuller, 1976).
DICKEY_FULLER_LEVELS = (0.01, 0.025, 0.05, 0.1, 0.9, 0.95, 0.975, 0.99)
DICKEY_FULLER_CRITICAL = {
    25: (-4.38, -3.95, -3.60, -3.24, -1.14, -0.80, -0.50, -0.15),
    50: (-4.15, -3.80, -3.50, -3.18, -1.19, -0.87, -0.58, -0.24),
    100: (-4.04, -3.73, -3.45, -3.15, -1.22, -0.90, -0.62, -0.28),
    250: (-3.99, -3.69, -3.43, -3.13, -1.23, -0.92, -0.64, -0.31),
    500: (-3.98, -3.68, -3.42, -3.13, -1.24, -0.93, -0.65, -0.32),
    100_000: (-3.96, -3.66, -3.41, -3.12, -1.25, -0.94, -0.66, -0.33),
}


def decompose(df: DataFrame, series: Series, period: int) -> DataFrame:
    """Add the classical additive and multiplicative seasonal decompositions for a period of ``period`` days.

    ``season`` and ``remainder`` are additive; ``season_factor`` and ``remainder_factor`` are multiplicative. ``trend``
    is the centred moving average over one full period, so it is null near gaps and at both ends. The seasonal
    components are null for a series in which some phase of the period has no trend value.
    """
    value = F.col(series.value)
    half_period = period // 2
    trend_window = series.days_between(-half_period, half_period)
    total = F.sum(value).over(trend_window)
    if period % 2 == 0:
        total = (
            total
            + F.sum(value).over(series.days_between(1 - half_period, half_period - 1))
        ) / 2
    trend_df = df.withColumn(
        "trend",
        F.when(
            F.count(value).over(trend_window) == 2 * half_period + 1, total / period
        ),
    )

    phase_window = Window.partitionBy(
        *series.keys, F.pmod(F.unix_date(series.date), F.lit(period))
    )
    phase_means_df = trend_df.withColumns(
        {
            "_gap": F.avg(value - F.col("trend")).over(phase_window),
            "_ratio": F.avg(F.try_divide(value, "trend")).over(phase_window),
            "_opens_phase": F.col(series.date) == F.min(series.date).over(phase_window),
        }
    )

    def average_over_phases(column: str) -> Column:
        phase_value = F.when(F.col("_opens_phase"), F.col(column))
        return F.when(
            F.count(phase_value).over(series.whole) == period,
            F.avg(phase_value).over(series.whole),
        )

    seasonal_columns = {
        "season": F.col("_gap") - average_over_phases("_gap"),
        "season_factor": F.try_divide("_ratio", average_over_phases("_ratio")),
    }
    return phase_means_df.withColumns(seasonal_columns).select(
        *df.columns,
        "trend",
        "season",
        (value - F.col("trend") - F.col("season")).alias("remainder"),
        "season_factor",
        F.try_divide(value, F.col("trend") * F.col("season_factor")).alias(
            "remainder_factor"
        ),
    )


def smooth_trend(
    df: DataFrame, series: Series, bandwidth: int, output_column: str = "smooth"
) -> DataFrame:
    """Add a local linear (LOESS) trend, fitted with tricube weights to the non-null values within ``bandwidth`` days.

    The weighted sums for all local fits are computed as convolutions over calendar days.
    """
    offsets = np.arange(-bandwidth, bandwidth + 1)
    kernel = (1 - (np.abs(offsets) / (bandwidth + 1)) ** 3) ** 3

    def smooth(rows: Arrays) -> Arrays:
        day_idx = (rows[series.date] - rows[series.date][0]).astype(int)
        is_observed = ~np.isnan(rows[series.value])

        def local_sum(values: np.ndarray, power: int) -> np.ndarray:
            return np.correlate(
                np.pad(np.bincount(day_idx, values), bandwidth), kernel * offsets**power
            )[day_idx]

        s0, s1, s2 = (local_sum(is_observed, power) for power in range(3))
        t0, t1 = (
            local_sum(np.nan_to_num(rows[series.value]), power) for power in range(2)
        )
        determinant = s0 * s2 - s1 * s1
        with np.errstate(all="ignore"):
            return {
                **rows,
                output_column: np.where(
                    determinant > COLLINEARITY_TOLERANCE * s0 * s2,
                    (s2 * t0 - s1 * t1) / determinant,
                    t0 / s0,
                ),
            }

    passthrough_fields = [
        f"{column} {get_column_type(df, column)}"
        for column in df.columns
        if column not in series.keys
    ]
    return map_groups(
        df,
        series.keys,
        [series.date],
        smooth,
        ", ".join([*passthrough_fields, f"{output_column} double"]),
    )


def _partial_autocorrelations(acf: np.ndarray) -> np.ndarray:
    """Compute the PACF by the Durbin-Levinson recursion. ``acf`` must start at lag 1."""
    coefficients, pacf = np.zeros(0), []
    for order, value in enumerate(acf):
        pacf.append(
            (value - coefficients @ acf[:order][::-1])
            / (1 - coefficients @ acf[:order])
        )
        coefficients = np.append(coefficients - pacf[-1] * coefficients[::-1], pacf[-1])
    return np.array(pacf)


def _centre_series(df: DataFrame, series: Series) -> DataFrame:
    """Add the series length ``_n`` and the mean-centred value ``_x``, which is null for a constant series."""
    value = F.col(series.value)
    is_non_constant = F.min(value).over(series.whole) < F.max(value).over(series.whole)
    return df.withColumns(
        {
            "_n": F.count("*").over(series.whole),
            "_x": F.when(is_non_constant, value - F.avg(value).over(series.whole)),
        }
    )


def autocorrelation(
    df: DataFrame, series: Series, max_lag: int, min_points: int | None = None
) -> DataFrame:
    """Compute ``acf``, ``pacf`` and the Pearson correlation ``lag_corr`` at each row lag up to ``max_lag``.

    ``bound`` is the white noise significance bound, and ``strongest`` flags the lag with the highest ACF. Constant
    series are skipped, as are those shorter than ``min_points``, which defaults to twice ``max_lag``.
    """
    eligible_df = _centre_series(df, series).filter(
        f"_x IS NOT NULL AND _n >= {max(min_points or 2 * max_lag, max_lag + 1)}"
    )
    lags = F.array(
        *[F.lag("_x", lag).over(series.ordered) for lag in range(1, max_lag + 1)]
    )
    pairs_df = eligible_df.withColumn("_lags", lags).select(
        *series.keys, "_n", "_x", F.posexplode("_lags").alias("_at", "_y")
    )
    acf_df = pairs_df.groupBy(*series.keys, (F.col("_at") + 1).alias("lag")).agg(
        F.expr("try_divide(sum(_x * _y), sum(_x * _x)) AS acf"),
        pearson("_x", "_y").alias("lag_corr"),
        F.expr("2 / sqrt(max(_n)) AS bound"),
    )

    def add_pacf_and_peak_flag(rows: Arrays) -> Arrays:
        is_peak = np.arange(max_lag) == rows["acf"].argmax()
        return {
            **rows,
            "pacf": _partial_autocorrelations(rows["acf"]),
            "strongest": is_peak,
        }

    schema = "lag int, acf double, pacf double, lag_corr double, bound double, strongest boolean"
    return map_groups(acf_df, series.keys, ["lag"], add_pacf_and_peak_flag, schema)


def series_tests(df: DataFrame, series: Series, lags: int = 10) -> DataFrame:
    """Compute the Dickey-Fuller statistic (with constant and trend) and the Ljung-Box test over ``lags`` row lags."""
    lag_columns = {
        f"_lag{lag}": F.lag("_x", lag).over(series.ordered)
        for lag in range(1, lags + 1)
    }
    lagged_df = _centre_series(df, series).withColumns(
        {**lag_columns, "_row": F.row_number().over(series.ordered)}
    )
    differenced_df = lagged_df.selectExpr(
        "*", "_x - _lag1 AS _s", "if(_lag1 IS NULL, NULL, _row) AS _t", "_lag1 AS _p"
    )
    ljung_box_sum = " + ".join(
        f"try_divide(pow(try_divide(sum(_x * _lag{lag}), sum(_x * _x)), 2), count(*) - {lag})"
        for lag in range(1, lags + 1)
    )
    stats_df = differenced_df.groupBy(*series.keys).agg(
        F.count("*").alias("n"),
        F.expr(f"count(*) * (count(*) + 2) * ({ljung_box_sum})").alias("ljung_box"),
        *[
            F.covar_pop(f"_{a}", f"_{b}").alias(f"_{a}{b}")
            for a, b in combinations_with_replacement("spt", 2)
        ],
    )
    # Partialling out time t leaves a simple regression of the first difference s on the previous value p.
    partial_covariances = {
        f"_{a}{b}_left": F.expr(f"_{a}{b} - try_divide(_{a}t * _{b}t, _tt)")
        for a, b in ("ss", "sp", "pp")
    }
    determinant = "_ss_left * _pp_left - _sp_left * _sp_left"
    statistic = f"if(n > 4 AND {determinant} > {COLLINEARITY_TOLERANCE} * _ss * _pp, _sp_left * sqrt((n - 4) / ({determinant})), NULL)"
    return stats_df.withColumns(partial_covariances).select(
        *series.keys,
        "n",
        F.expr(statistic).alias("dickey_fuller"),
        "ljung_box",
        p_value(chi_square_tail, "ljung_box", F.lit(lags)).alias("ljung_box_p"),
    )


def _interpolate_linear(
    x: Column, knots: Sequence[Column | float], values: Sequence[float]
) -> Column:
    """Linearly interpolate ``values`` at increasing ``knots``, clamping at both ends. Return null if ``x`` is null."""
    increments = (
        (high - low)
        * F.greatest(F.least((x - left) / (right - left), F.lit(1.0)), F.lit(0.0))
        for (left, right), (low, high) in zip(pairwise(knots), pairwise(values))
    )
    return F.when(x.isNotNull(), sum(increments, F.lit(values[0])))


def unit_root_test(
    df: DataFrame, series: Series, significance: float = 0.05
) -> DataFrame:
    """Run the Dickey-Fuller test per series, returning ``n``, ``statistic``, ``p_value`` and a ``stationary`` flag.

    ``n`` is the number of first differences. The p-value is interpolated from the table of critical values, so it lies
    between 0.01 and 0.99. The last three columns are null if the regression fits perfectly or is rank-deficient.
    """
    stats_df = series_tests(df, series, lags=1).selectExpr(
        *series.keys, "n - 1 AS n", "dickey_fuller AS statistic"
    )
    critical_values = {
        f"_critical{index}": _interpolate_linear(
            F.col("n"), list(DICKEY_FULLER_CRITICAL), values
        )
        for index, values in enumerate(zip(*DICKEY_FULLER_CRITICAL.values()))
    }
    p = _interpolate_linear(
        F.col("statistic"), list(map(F.col, critical_values)), DICKEY_FULLER_LEVELS
    )
    result_df = stats_df.withColumns(critical_values).select(
        *stats_df.columns, p.alias("p_value")
    )
    return result_df.withColumn("stationary", F.col("p_value") < significance)
