"""Preprocessing for spectra and similar signals. Group size is bounded by the instrument's fixed points per curve."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.custom import apply_groups
from tallyworks.operators.windows import Series, rolling
from tallyworks.plans.groups import get_column_type

ZERO_TOLERANCE = 1e-9


def baseline_correct(
    df: DataFrame,
    keys: Sequence[str],
    x: str,
    y: str,
    degree: int = 5,
    max_iter: int = 10,
    min_points: int = 50,
) -> DataFrame:
    """Subtract each curve's baseline and return the ``corrected`` value at every ``x``.

    The baseline is a polynomial that is iteratively refitted to the points below the previous fit, to exclude peaks.
    Curves with fewer than ``min_points`` points are dropped.
    """

    def subtract_baseline(curve_pdf: pd.DataFrame) -> pd.DataFrame:
        x_values = curve_pdf[x].to_numpy(float)
        y_values = curve_pdf[y].to_numpy(float)
        if len(curve_pdf) < min_points:
            return curve_pdf[[x]].assign(corrected=0.0).head(0)
        basis = np.polynomial.chebyshev.chebvander(
            np.interp(x_values, x_values[[0, -1]], [-1, 1]), degree
        )
        fit_mask = np.full(len(curve_pdf), True)
        for _ in range(max_iter):
            corrected = (
                y_values
                - basis @ np.linalg.lstsq(basis[fit_mask], y_values[fit_mask])[0]
            )
            fit_mask = corrected < -ZERO_TOLERANCE
            if fit_mask.sum() < min_points:
                break
        return curve_pdf[[x]].assign(corrected=corrected)

    return apply_groups(
        df.select(*keys, x, y),
        keys,
        subtract_baseline,
        f"{x} {get_column_type(df, x)}, corrected double",
        [x],
    )


def signal_preprocess(
    df: DataFrame,
    keys: Sequence[str],
    x: str,
    y: str,
    trim: float = 0.05,
    window_size: int = 15,
) -> DataFrame:
    """Standardise, smooth and differentiate each curve.

    Adds ``standardised`` (using the trimmed mean and winsorised standard deviation), ``smoothed`` (its centred moving
    average) and ``derivative`` (the first difference of ``smoothed``).
    """
    series = Series(keys, x, y)
    n = F.count("*").over(series.whole)
    rank = F.row_number().over(series.whole.orderBy(y))
    n_trim = F.floor(trim * n + ZERO_TOLERANCE)
    limits = F.percentile(y, [trim, 1 - trim]).over(series.whole)
    trimmed_df = df.withColumns(
        {
            "_inner": F.when(rank.between(n_trim + 1, n - n_trim), F.col(y)),
            "_ends": limits,
        }
    )
    sd = F.stddev_samp(
        F.greatest(F.col("_ends")[0], F.least(y, F.col("_ends")[1]))
    ).over(series.whole)
    standardised = F.when(
        sd >= ZERO_TOLERANCE, (F.col(y) - F.avg("_inner").over(series.whole)) / sd
    )
    return (
        trimmed_df.withColumn("standardised", standardised)
        .drop("_inner", "_ends")
        .withColumn(
            "smoothed", rolling(series.of("standardised"), F.avg, window_size, "center")
        )
        .withColumn(
            "derivative", F.col("smoothed") - F.lag("smoothed").over(series.ordered)
        )
    )
