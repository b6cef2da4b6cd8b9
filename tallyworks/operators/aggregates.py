"""Grouped aggregations: totals, quantiles, modes, shares, rollups, histograms and box plot statistics."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName, first_match, is_true
from tallyworks.functions.numeric import positive
from tallyworks.functions.stats import sample_sd, weighted_mean
from tallyworks.operators.ranking import top_k
from tallyworks.plans.groups import join_group_summary
from tallyworks.plans.lineage import materialize
from tallyworks.plans.quantiles import (
    QUARTILES,
    cumulative_counts,
    exact_quantiles,
    quantile_of,
    value_counts,
)

SKETCH_ACCURACY = 10_000
WHISKER_IQRS = 1.5

SUMMARIES: dict[str, Callable[[str], Column]] = {
    "count": F.count,
    "sum": F.sum,
    "mean": F.avg,
    "min": F.min,
    "max": F.max,
    "sd": sample_sd,
    "se": lambda column: F.try_divide(sample_sd(column), F.sqrt(F.count(column))),
}


def summarise(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] = (),
    stats: Sequence[str] = (),
    **extra_aggs: Column,
) -> DataFrame:
    """Compute ``<column>_<stat>`` per group for the requested ``SUMMARIES``, plus any extra named aggregates."""
    stat_aggs = [
        SUMMARIES[stat](column).alias(f"{column}_{stat}")
        for column in columns
        for stat in stats
    ]
    return df.groupBy(*keys).agg(
        *stat_aggs, *[expr.alias(name) for name, expr in extra_aggs.items()]
    )


def distinct_sketch(column: ColumnOrName, lg_nom_entries: int = 13) -> Column:
    """Aggregate a column into a mergeable Theta sketch with a relative error of about ``2 ** (-lg_nom_entries / 2)``.

    The sketch keeps the smallest hashes, so it is unaffected by duplicates and row order.
    """
    return F.theta_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), lg_nom_entries
    )


def estimate_distinct_count(sketch: ColumnOrName, lg_nom_entries: int = 13) -> Column:
    """Merge Theta sketches and estimate the distinct count of their union."""
    return F.theta_sketch_estimate(F.theta_union_agg(sketch, lg_nom_entries))


def count_distinct(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    output_col: str = "distinct_values",
    approximate: bool = False,
) -> DataFrame:
    """Count distinct non-null values per group. With ``approximate``, sketches are shuffled instead of values."""
    distinct_count = (
        F.theta_sketch_estimate(distinct_sketch(column))
        if approximate
        else F.count_distinct(column)
    )
    return df.groupBy(*keys).agg(distinct_count.alias(output_col))


def quantile_columns(
    column: ColumnOrName, probabilities: Mapping[str, float], approximate: bool = False
) -> dict[str, Column]:
    """Build named quantile aggregates. Exact mode holds a group's values in memory, so use it for small groups only."""
    percentages = [float(p) for p in probabilities.values()]
    values = (
        F.percentile_approx(column, percentages, SKETCH_ACCURACY)
        if approximate
        else F.percentile(column, percentages)
    )
    return {name: values[index] for index, name in enumerate(probabilities)}


def quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: ColumnOrName,
    probabilities: Mapping[str, float] = QUARTILES,
    approximate: bool = False,
) -> DataFrame:
    """Compute named quantiles for groups of any size: exact with linear interpolation, or from a one-pass sketch."""
    if not approximate:
        return exact_quantiles(df, keys, column, probabilities)
    return summarise(
        df, keys, **quantile_columns(column, probabilities, approximate=True)
    )


def group_mode(
    df: DataFrame, keys: Sequence[str], column: str, weight_col: str | None = None
) -> DataFrame:
    """Return the most frequent non-null value per group, breaking ties by the smallest value."""
    frequency = F.sum(weight_col) if weight_col else F.count("*")
    counts = (
        df.filter(F.isnotnull(column))
        .groupBy(*keys, column)
        .agg(frequency.alias("_count"))
    )
    return top_k(counts, keys, ["-_count", column], 1).drop("_count")


def group_share(
    df: DataFrame,
    keys: Sequence[str],
    parent_keys: Sequence[str] = (),
    weight_col: ColumnOrName | None = None,
) -> DataFrame:
    """Compute the ``total`` count or weight by ``parent_keys`` and ``keys``, and its ``share`` of the parent group."""
    totals = df.groupBy(*parent_keys, *keys).agg(
        (F.count("*") if weight_col is None else F.sum(weight_col)).alias("total")
    )
    parent_totals = totals.groupBy(*parent_keys).agg(F.sum("total").alias("_parent"))
    return (
        join_group_summary(totals, parent_totals, parent_keys)
        .withColumn("share", F.try_divide("total", "_parent"))
        .drop("_parent")
    )


def hierarchy_rollup(
    df: DataFrame,
    keys: Sequence[str],
    levels: Sequence[str],
    measures: Sequence[str],
    top: tuple[str, str],
) -> DataFrame:
    """Sum ``measures`` at every level of a hierarchy in one aggregation. List ``levels`` from coarsest to finest.

    Each row has the level's name in ``level`` and its value in ``area``. ``top`` supplies both for the grand total.
    """
    grouping_sets = [[*keys, *levels[:depth]] for depth in range(len(levels) + 1)]
    level_conditions = [(name, F.grouping(name) == 0) for name in reversed(levels)]
    totals = df.groupingSets(grouping_sets, *keys, *levels).agg(
        first_match(level_conditions, top[0]).alias("level"),
        *[F.sum(name).alias(name) for name in measures],
    )
    area = first_match(
        [(F.col(name).cast("string"), F.col("level") == name) for name in levels],
        top[1],
    )
    return totals.select("level", area.alias("area"), *keys, *measures)


def _silverman_bandwidths(
    counts: DataFrame, keys: Sequence[str], offset: float
) -> DataFrame:
    """Compute Silverman's bandwidth, ``0.9 min(sd, IQR / 1.34) n^(-1/5)``, per group from value counts."""
    n = F.sum("_count")
    shifted = F.col("_value") - offset
    variance = weighted_mean(shifted * shifted, "_count") - F.pow(
        weighted_mean(shifted, "_count"), 2
    )
    sd = F.sqrt(F.try_divide(F.abs(variance) * n, n - 1))
    bandwidth = (
        0.9
        * F.least(sd, (quantile_of(0.75) - quantile_of(0.25)) / 1.34)
        * F.pow(n, -0.2)
    )
    return (
        cumulative_counts(counts, keys)
        .groupBy(*keys)
        .agg(positive(bandwidth).alias("_width"))
    )


def histogram(
    df: DataFrame,
    keys: Sequence[str],
    column: ColumnOrName,
    bins: int = 30,
    bandwidth: float | None = None,
) -> DataFrame:
    """Compute each group's ``count`` and Gaussian kernel ``density`` in equal-width bins over the global range.

    Empty bins are included. The bandwidth defaults to Silverman's rule. A constant column produces no rows.
    """
    counts = materialize(value_counts(df, keys, column))
    low, high = counts.agg(F.min("_value"), F.max("_value")).first()
    if low == high:
        counts, low, high = counts.limit(0), 0.0, 1.0
    if bandwidth is None:
        counts = join_group_summary(
            counts, _silverman_bandwidths(counts, keys, low), keys
        )
    else:
        counts = counts.withColumn("_width", F.lit(bandwidth))
    grid = counts.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    grid = grid.withColumn(
        "midpoint", low + (F.col("bin") - 0.5) * ((high - low) / bins)
    )
    value_bin = F.least(
        F.floor((F.col("_value") - low) / (high - low) * bins) + 1, F.lit(bins)
    )
    z = (F.col("_value") - F.col("midpoint")) / F.col("_width")
    return grid.groupBy(*keys, "bin", "midpoint").agg(
        F.sum(F.when(value_bin == F.col("bin"), F.col("_count")).otherwise(0)).alias(
            "count"
        ),
        weighted_mean(
            F.exp(-z * z / 2) / (F.col("_width") * math.sqrt(2 * math.pi)), "_count"
        ).alias("density"),
    )


def with_quartiles(
    df: DataFrame, keys: Sequence[str], column: str, small_groups: bool = False
) -> DataFrame:
    """Add the group's exact ``q1``, ``q2`` and ``q3`` to every row.

    ``small_groups`` uses a single window. Set it only when group size is known to be bounded, e.g. by the calendar.
    """
    if not small_groups:
        return join_group_summary(
            df, exact_quantiles(df, keys, column, QUARTILES), keys
        )
    windowed = df.withColumn(
        "_quartiles",
        F.percentile(column, list(QUARTILES.values())).over(Window.partitionBy(*keys)),
    )
    return windowed.withColumns(
        {name: F.col("_quartiles")[i] for i, name in enumerate(QUARTILES)}
    ).drop("_quartiles")


def iqr_fences(multiplier: float) -> tuple[Column, Column]:
    """Return the lower and upper Tukey fences, ``multiplier`` interquartile ranges below ``q1`` and above ``q3``."""
    margin = multiplier * (F.col("q3") - F.col("q1"))
    return F.col("q1") - margin, F.col("q3") + margin


def box_stats(
    df: DataFrame, keys: Sequence[str], column: str, small_groups: bool = False
) -> DataFrame:
    """Compute box plot statistics: count, mean, quartiles, whiskers (extremes within 1.5 IQR) and outlier count."""
    value = F.col(column)
    is_inlier = value.between(*iqr_fences(WHISKER_IQRS))
    return (
        with_quartiles(df.filter(value.isNotNull()), keys, column, small_groups)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            F.avg(value).alias("mean"),
            *[F.max(name).alias(name) for name in QUARTILES],
            F.min(F.when(is_inlier, value)).alias("whisker_low"),
            F.max(F.when(is_inlier, value)).alias("whisker_high"),
            F.count_if(~is_inlier).alias("outliers"),
        )
    )


def condition_shares(
    df: DataFrame,
    keys: Sequence[str],
    text_col: str,
    patterns: Mapping[str, str],
    measure: str,
) -> DataFrame:
    """Summarise a measure per group, with the share of rows whose text matches each pattern (case-insensitive)."""
    share_aggs = {
        f"share_{name}": F.avg(
            is_true(F.col(text_col).rlike(f"(?iu){pattern}")).cast("double")
        )
        for name, pattern in patterns.items()
    }
    summary_aggs = {
        "readings": F.count("*"),
        f"{measure}_range": F.max(measure) - F.min(measure),
    }
    summary = summarise(
        df, keys, [measure], ["min", "max"], **summary_aggs, **share_aggs
    )
    medians = exact_quantiles(df, keys, measure, {f"{measure}_median": 0.5})
    stat_cols = [f"{measure}_{stat}" for stat in ("min", "median", "max", "range")]
    return join_group_summary(summary, medians, keys).select(
        *keys, "readings", *stat_cols, *share_aggs
    )
