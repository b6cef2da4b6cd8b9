"""Lags, rolling statistics and returns over daily series.

A series has at most one row per key and date, so the date range bounds the size of every window partition.
``daily_series`` aggregates raw rows to that grain, and its partial aggregation handles key skew in the raw data.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyworks.functions.dates import period_label
from tallyworks.functions.stats import pearson
from tallyworks.plans.groups import Arrays, map_groups
from tallyworks.plans.parallel import spread

# Two predictors are treated as collinear when one leaves at most this fraction of the other's variance unexplained.
COLLINEARITY_TOLERANCE = 1e-12


class Series(NamedTuple):
    """The key, date and value columns that define the daily series in a table."""

    keys: Sequence[str]
    date: str
    value: str

    def of(self, value: str) -> "Series":
        """Return a copy with a different value column."""
        return self._replace(value=value)

    @property
    def whole(self) -> WindowSpec:
        """Window over all rows of a series."""
        return Window.partitionBy(*self.keys)

    @property
    def ordered(self) -> WindowSpec:
        """Window over a series, ordered by date."""
        return self.whole.orderBy(self.date)

    @property
    def so_far(self) -> WindowSpec:
        """Expanding window from the first row through the current row."""
        return self.ordered.rowsBetween(Window.unboundedPreceding, 0)

    @property
    def from_here(self) -> WindowSpec:
        """Expanding window from the last row back through the current row.

        Spark evaluates this in linear time, unlike an unbounded following frame.
        """
        return self.whole.orderBy(F.desc(self.date)).rowsBetween(
            Window.unboundedPreceding, 0
        )

    def trailing(self, window_size: int) -> WindowSpec:
        """Return a window of ``window_size`` rows ending at the current row."""
        return self.ordered.rowsBetween(1 - window_size, 0)

    def days_between(self, start: int, end: int) -> WindowSpec:
        """Return a range window from ``start`` to ``end`` calendar days relative to the current row."""
        return self.whole.orderBy(F.unix_date(self.date)).rangeBetween(start, end)

    def has_history(self, window_size: int) -> Column:
        """Return a column that is true where the ``trailing(window_size)`` window is full."""
        return F.row_number().over(self.ordered) >= window_size


def daily_series(
    df: DataFrame, series: Series, agg: Callable[[str], Column] = F.avg
) -> DataFrame:
    """Aggregate non-null values to one row per key and date, partitioned by key so later windows avoid a shuffle."""
    observed_df = df.filter(F.isnotnull(series.value))
    return spread(
        observed_df.groupBy(*series.keys, series.date).agg(
            agg(series.value).alias(series.value)
        ),
        *series.keys,
    )


def lag_features(
    df: DataFrame, series: Series, lags: Iterable[int], differences: bool = False
) -> DataFrame:
    """Add ``lag_<k>``, the value ``k`` rows earlier, and optionally ``diff_<k>``, the change since then."""
    columns = {}
    for lag in lags:
        columns[f"lag_{lag}"] = F.lag(series.value, lag).over(series.ordered)
        if differences:
            columns[f"diff_{lag}"] = F.col(series.value) - columns[f"lag_{lag}"]
    return df.withColumns(columns)


def lag_join(df: DataFrame, series: Series, days: Iterable[int]) -> DataFrame:
    """Add ``lag_<d>``, the value exactly ``d`` calendar days earlier, or null if that date is missing."""
    return df.withColumns(
        {
            f"lag_{d}": F.max(series.value).over(series.days_between(-d, -d))
            for d in days
        }
    )


def rolling(
    series: Series,
    agg: Callable[[str], Column],
    window_size: int,
    align: str = "right",
    partial: bool = False,
) -> Column:
    """Apply ``agg`` over a rolling window of ``window_size`` rows.

    The window ends at (``right``), is centred on (``center``) or starts at (``left``) the current row. Incomplete
    windows at either end of the series return null unless ``partial`` is set.
    """
    following_rows = {"right": 0, "center": window_size // 2, "left": window_size - 1}[
        align
    ]
    value = agg(series.value).over(
        series.ordered.rowsBetween(following_rows + 1 - window_size, following_rows)
    )
    is_full = (
        series.has_history(window_size - following_rows)
        & F.lead(series.date, following_rows).over(series.ordered).isNotNull()
    )
    return value if partial else F.when(is_full, value)


def rolling_bands(
    df: DataFrame, series: Series, window_size: int, num_std: float = 2
) -> DataFrame:
    """Add the trailing ``mean_<window_size>`` and ``sd_<window_size>``, and bands at mean +/- ``num_std`` * sd."""
    mean = f"mean_{window_size}"
    sd = f"sd_{window_size}"
    df = df.withColumns(
        {
            mean: rolling(series, F.avg, window_size),
            sd: rolling(series, F.stddev_samp, window_size),
        }
    )
    return df.withColumns(
        {
            "band_low": F.col(mean) - num_std * F.col(sd),
            "band_high": F.col(mean) + num_std * F.col(sd),
        }
    )


def rolling_corr(
    df: DataFrame, series: Series, benchmark: str, window_size: int
) -> DataFrame:
    """Add the trailing (``corr_<window_size>``) and full-series (``corr_all``) correlations with a benchmark column."""
    trailing_corr = F.when(
        series.has_history(window_size),
        pearson(series.value, benchmark, series.trailing(window_size)),
    )
    return df.withColumns(
        {
            f"corr_{window_size}": trailing_corr,
            "corr_all": pearson(series.value, benchmark, series.whole),
        }
    )


def rolling_regression(
    df: DataFrame, series: Series, predictors: Mapping[str, Column], window_size: int
) -> DataFrame:
    """Regress the value on an intercept and non-null predictors over each full trailing window.

    Return one row per window, with a slope column named after each predictor, ``fitted`` and ``r_squared``. All are
    null if the regression is rank-deficient. Spark window functions would recompute every moment for every frame, so
    all frames of a series are computed together in one task.
    """
    predictor_names = list(predictors)

    def fit(rows: Arrays) -> Arrays | None:
        matrix = np.column_stack(
            [rows[name] for name in (series.value, *predictor_names)]
        ).astype(float)
        if len(matrix) < window_size:
            return None
        # Subtract each window's last row so that a constant column becomes exactly 0.
        frames = (
            sliding_window_view(matrix, window_size, axis=0)
            - matrix[window_size - 1 :, :, None]
        )
        means = frames.mean(axis=2)
        covariances = (
            frames @ frames.swapaxes(1, 2) / window_size
            - means[:, :, None] * means[:, None, :]
        )
        variances = np.diagonal(covariances, axis1=1, axis2=2)
        is_full_rank = np.linalg.det(
            covariances[:, 1:, 1:]
        ) > COLLINEARITY_TOLERANCE * variances[:, 1:].prod(axis=1)
        slopes = np.full((len(frames), len(predictor_names)), np.nan)
        slopes[is_full_rank] = np.linalg.solve(
            covariances[is_full_rank, 1:, 1:], covariances[is_full_rank, 1:, :1]
        )[..., 0]
        return {
            series.date: rows[series.date][window_size - 1 :],
            **dict(zip(predictor_names, slopes.T)),
            "fitted": matrix[window_size - 1 :, 0]
            + means[:, 0]
            - (slopes * means[:, 1:]).sum(axis=1),
            "r_squared": (slopes * covariances[:, 0, 1:]).sum(axis=1)
            / np.where(variances > 0, variances, np.nan)[:, 0],
        }

    input_df = df.select(
        *series.keys,
        series.date,
        series.value,
        *[x.alias(name) for name, x in predictors.items()],
    )
    schema = ", ".join(
        [
            f"{series.date} date",
            *[f"{name} double" for name in (*predictor_names, "fitted", "r_squared")],
        ]
    )
    return map_groups(input_df, series.keys, [series.date], fit, schema)


def fill_gaps(
    df: DataFrame, series: Series, columns: Sequence[str], direction: str = "down"
) -> DataFrame:
    """Forward-fill (``down``) or backfill (``up``) nulls in ``columns``."""
    window = {"down": series.so_far, "up": series.from_here}[direction]
    return df.withColumns(
        {name: F.last(name, ignorenulls=True).over(window) for name in columns}
    )


def _growth(window: WindowSpec, compound: bool) -> Column:
    return (
        F.product(1 + F.col("pct_change")).over(window)
        if compound
        else 1 + F.sum("pct_change").over(window)
    )


def returns_growth(df: DataFrame, series: Series, compound: bool = False) -> DataFrame:
    """Add ``previous``, ``change``, ``pct_change`` and cumulative ``growth``, and drop each series' first row.

    Growth starts from a base of 1. Returns are summed, or compounded if ``compound`` is set.
    """
    change = F.col(series.value) - F.col("previous")
    returns_df = df.withColumn(
        "previous", F.lag(series.value).over(series.ordered)
    ).filter("previous IS NOT NULL")
    returns_df = returns_df.withColumns(
        {"change": change, "pct_change": F.try_divide(change, "previous")}
    )
    return returns_df.withColumn("growth", _growth(series.so_far, compound))


def period_returns(df: DataFrame, series: Series, grains: Sequence[str]) -> DataFrame:
    """Sum daily returns by ``grain`` and ``period``, and add cumulative, non-compounded ``growth``."""
    period_by_grain = F.create_map(
        *[
            part
            for grain in grains
            for part in (F.lit(grain), period_label(series.date, grain))
        ]
    )
    daily_df = returns_growth(df, series).select(
        *series.keys, F.explode(period_by_grain).alias("grain", "period"), "pct_change"
    )
    totals_df = daily_df.groupBy(*series.keys, "grain", "period").agg(
        F.count("*").alias("days"), F.sum("pct_change").alias("pct_change")
    )
    period_series = Series([*series.keys, "grain"], "period", "pct_change")
    return totals_df.withColumn("growth", _growth(period_series.so_far, compound=False))
