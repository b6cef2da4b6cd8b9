"""Time series resampling, gap filling, outlier replacement and future date generation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import first_match
from tallyworks.functions.dates import period_bounds, period_start
from tallyworks.operators.aggregates import (
    box_stats,
    iqr_fences,
    summarise,
    with_quartiles,
)
from tallyworks.operators.windows import Series

_UNIT_INTERVALS = {
    "day": "1 DAY",
    "week": "7 DAYS",
    "month": "1 MONTH",
    "quarter": "3 MONTHS",
    "year": "1 YEAR",
}


def _explode_named_expressions(
    df: DataFrame, exprs: Mapping[str, Column], name_col: str, value_col: str
) -> DataFrame:
    """Explode each row into one row per named expression."""
    entries = F.create_map(
        *[part for label, column in exprs.items() for part in (F.lit(label), column)]
    )
    return df.select("*", F.explode(entries).alias(name_col, value_col))


def explode_by_period(
    df: DataFrame,
    date_col: str,
    grains: Sequence[str],
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Explode each row into one row per ``grain``, with its ``period_start``.

    ``start`` and ``end`` are inclusive date filters. A partial date such as ``'2023-09'`` covers its whole period.
    """
    if start:
        df = df.filter(F.col(date_col).cast("date") >= period_bounds(start)[0])
    if end:
        df = df.filter(F.col(date_col).cast("date") <= period_bounds(end)[1])
    return _explode_named_expressions(
        df,
        {grain: period_start(date_col, grain) for grain in grains},
        "grain",
        "period_start",
    )


def summarise_by_time(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    grains: Sequence[str],
    aggs: Mapping[str, Column],
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Resample to the periods from ``explode_by_period`` using the named aggregates."""
    return summarise(
        explode_by_period(df, date_col, grains, start, end),
        [*keys, "grain", "period_start"],
        **aggs,
    )


def seasonal_profile(
    df: DataFrame, series: Series, features: Mapping[str, Column]
) -> DataFrame:
    """Compute box plot statistics per series for each value (``slot``) of each calendar ``feature``, across years."""
    exploded_df = _explode_named_expressions(df, features, "feature", "slot")
    return box_stats(
        exploded_df, [*series.keys, "feature", "slot"], series.value, small_groups=True
    )


def pad_by_time(df: DataFrame, series: Series, unit: str = "day") -> DataFrame:
    """Insert rows for missing periods within each series, with nulls in all columns except the keys and date."""
    next_date = F.lead(series.date).over(series.ordered)
    ranges_df = df.withColumn(
        "_until", F.coalesce(F.date_sub(next_date, 1), series.date)
    )
    padded_df = ranges_df.withColumn(
        "_date",
        F.explode(
            F.sequence(
                series.date, "_until", F.expr(f"INTERVAL {_UNIT_INTERVALS[unit]}")
            )
        ),
    )
    value_cols = [
        name for name in df.columns if name not in (*series.keys, series.date)
    ]
    masked_cols = [
        F.when(F.col("_date") == F.col(series.date), F.col(name)).alias(name)
        for name in value_cols
    ]
    return padded_df.select(
        *series.keys, F.col("_date").alias(series.date), *masked_cols
    )


def interpolate(df: DataFrame, series: Series) -> DataFrame:
    """Add forward-filled (``carried_down``), backward-filled (``carried_up``) and linearly ``interpolated`` values.

    Interpolation is weighted by elapsed days. Leading and trailing nulls take the nearest observed value.
    """
    observation = F.when(
        F.isnotnull(series.value),
        F.struct(F.col(series.date).alias("date"), F.col(series.value).alias("value")),
    )
    nearest = F.last(observation, ignorenulls=True)
    bounds_df = df.withColumn("_before", nearest.over(series.so_far)).withColumn(
        "_after", nearest.over(series.from_here)
    )
    weight = F.try_divide(
        F.datediff(series.date, "_before.date"),
        F.datediff("_after.date", "_before.date"),
    )
    ffill = F.col("_before.value")
    bfill = F.col("_after.value")
    filled_cols = {
        "carried_down": ffill,
        "carried_up": bfill,
        "interpolated": F.coalesce(ffill + (bfill - ffill) * weight, ffill, bfill),
    }
    return bounds_df.withColumns(filled_cols).drop("_before", "_after")


def clean_series(
    df: DataFrame,
    series: Series,
    period: int = 7,
    cycles: int = 3,
    iqr_factor: float = 3,
) -> DataFrame:
    """Return a complete daily series with each day's ``state`` (``kept``, ``outlier``, ``gap``) and ``cleaned`` value.

    A value is an outlier if its residual from the rolling median of the same seasonal phase, over ``cycles`` periods
    on either side, falls outside the IQR fences. Outliers and gaps are interpolated from the remaining values.
    """
    phase_series = Series(
        [*series.keys, F.pmod(F.unix_date(series.date), F.lit(period))],
        series.date,
        series.value,
    )
    median = F.percentile(series.value, 0.5).over(
        phase_series.days_between(-period * cycles, period * cycles)
    )
    residuals_df = df.select(
        *series.keys,
        series.date,
        series.value,
        (F.col(series.value) - median).alias("_residual"),
    )
    is_inlier = F.col("_residual").between(*iqr_fences(iqr_factor))
    flagged_df = with_quartiles(
        residuals_df, series.keys, "_residual", small_groups=True
    ).select(
        *series.keys,
        series.date,
        is_inlier.alias("_usual"),
        F.when(is_inlier, F.col(series.value)).alias(series.value),
    )
    state = first_match(
        [("kept", F.col("_usual")), ("outlier", ~F.col("_usual"))], "gap"
    )
    filled_df = interpolate(pad_by_time(flagged_df, series), series)
    return filled_df.select(
        *series.keys,
        series.date,
        state.alias("state"),
        F.col("interpolated").alias("cleaned"),
    )


def index_summary(df: DataFrame, series: Series) -> DataFrame:
    """Return each series' ``first_date``, ``last_date``, number of ``points`` and median ``step`` in days."""
    step = F.datediff(series.date, F.lag(series.date).over(series.ordered))
    return (
        df.withColumn("step", step)
        .groupBy(*series.keys)
        .agg(
            F.min(series.date).alias("first_date"),
            F.max(series.date).alias("last_date"),
            F.count("*").alias("points"),
            F.coalesce(F.floor(F.median("step")), F.lit(1)).cast("int").alias("step"),
        )
    )


def future_frame(
    df: DataFrame, series: Series, horizon: int, step: int | None = 1
) -> DataFrame:
    """Generate the next ``horizon`` dates for each series, ``step`` days apart (the series' median step if None)."""
    if step is None:
        last_dates_df = index_summary(df, series)
    else:
        last_dates_df = df.groupBy(*series.keys).agg(
            F.max(series.date).alias("last_date"), F.lit(step).alias("step")
        )
    future_df = last_dates_df.withColumn(
        "_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    )
    return future_df.select(
        *series.keys,
        F.date_add("last_date", F.col("_ahead") * F.col("step")).alias(series.date),
    )
