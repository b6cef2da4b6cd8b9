"""Column profiling, pairwise correlations and feature-target association."""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from tallyworks.functions.columns import quoted
from tallyworks.functions.distributions import chi_square_tail, p_value
from tallyworks.functions.stats import has_multiple_values, weighted_mean
from tallyworks.operators.aggregates import group_mode
from tallyworks.operators.reshape import column_names, derive, pivot_longer
from tallyworks.plans.bounded import create_local_dataframe
from tallyworks.plans.groups import join_group_summary
from tallyworks.plans.lineage import materialize
from tallyworks.plans.moments import sum_blocks
from tallyworks.plans.quantiles import (
    QUARTILES,
    cumulative_counts,
    exact_quantiles,
    quantile_of,
)

# Scales the median absolute deviation to the standard deviation of normal data.
MAD_SCALE = 1.4826
MISSING_LEVEL = "(missing)"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column. Adding 0 also normalises -0.0 to 0.0."""
    float_cols = column_names(df, dtype=(DoubleType, FloatType))
    return derive(
        df, across=float_cols, function=lambda value: F.when(~F.isnan(value), value + 0)
    )


def column_value_counts(
    df: DataFrame, columns: Sequence[str], dtype: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``_count`` per ``keys``, ``column_name`` and ``_value`` in a single scan, including null values."""
    selected_df = nan_to_null(df.select(*keys, *map(quoted, columns)))
    long_df = pivot_longer(selected_df, keys, columns, "column_name", "_value", dtype)
    return long_df.groupBy(*keys, "column_name", "_value").agg(
        F.count("*").alias("_count")
    )


def _include_missing_columns(
    stats_df: DataFrame, columns: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Add a row for each column missing from ``stats_df``, filling ``count_cols`` with 0."""
    names_df = create_local_dataframe(
        stats_df.sparkSession, zip(columns), "column_name string"
    )
    return names_df.join(stats_df, "column_name", "left").fillna(0, list(count_cols))


def profile_table(df: DataFrame, **criteria: object) -> DataFrame:
    """Compute counts, moments, exact quantiles and scaled MAD for the numeric columns selected by ``column_names``."""
    columns = column_names(df, column_names(df, **criteria), dtype=NumericType)
    counts_df = materialize(column_value_counts(df, columns, "double"))
    non_null_df = counts_df.filter("_value IS NOT NULL")
    keys = ["column_name"]
    summary_df = materialize(
        cumulative_counts(non_null_df, keys)
        .groupBy(*keys)
        .agg(
            F.sum("_count").alias("n"),
            F.count("*").alias("distinct_values"),
            F.when(has_multiple_values("_value"), weighted_mean("_value", "_count"))
            .otherwise(F.min("_value"))
            .alias("mean"),
            F.min("_value").alias("lowest"),
            *[quantile_of(p).alias(name) for name, p in QUARTILES.items()],
            F.max("_value").alias("highest"),
        )
    )
    joined_df = counts_df.join(summary_df, keys, "left")
    moments_df = joined_df.groupBy(*keys).agg(
        F.expr("sum(if(_value IS NULL, _count, 0))").alias("nulls"),
        *[
            weighted_mean(F.expr(f"pow(_value - mean, {power})"), "_count").alias(
                f"m{power}"
            )
            for power in (2, 3, 4)
        ],
    )
    mad_df = exact_quantiles(
        joined_df, keys, F.expr("abs(_value - q2)"), {"deviation": 0.5}, "_count"
    )
    stats_df = moments_df.join(summary_df, keys, "left").join(mad_df, keys, "left")
    sd = F.expr("sqrt(try_divide(m2 * n, n - 1))")
    return _include_missing_columns(
        stats_df, columns, ["n", "nulls", "distinct_values"]
    ).select(
        *keys,
        "n",
        "nulls",
        "distinct_values",
        "mean",
        sd.alias("sd"),
        "lowest",
        *QUARTILES,
        "highest",
        (MAD_SCALE * F.col("deviation")).alias("mad"),
        F.try_divide("m3", F.pow(sd, 3)).alias("skewness"),
        (F.try_divide("m4", F.pow(sd, 4)) - 3).alias("kurtosis"),
    )


def value_profile(
    df: DataFrame,
    columns: Sequence[str],
    max_ratio: float = 19,
    max_distinct_share: float = 0.1,
) -> DataFrame:
    """Compute the ``near_zero_variance`` statistics, ``mode`` as a string and numeric ``mean`` in a single scan."""
    counts_df = column_value_counts(df, columns, "string").withColumn(
        "known", F.isnotnull("_value")
    )
    # n rows have fewer than sqrt(2 n) distinct frequencies, which bounds the size of the collect_list below.
    frequencies_df = counts_df.groupBy("column_name", "known", "_count").agg(
        F.count("*").alias("values"),
        F.min("_value").alias("smallest"),
        F.expr("sum(try_cast(_value AS DOUBLE))").alias("total"),
    )
    summary_df = frequencies_df.groupBy("column_name").agg(
        F.expr("sum(_count * values)").alias("rows"),
        F.expr("sum(if(known, 0, _count))").alias("nulls"),
        F.expr("sum(if(known, values, 0))").alias("distinct_values"),
        F.expr(
            "try_divide(sum(_count * total), sum(if(known, _count * values, 0)))"
        ).alias("mean"),
        F.expr(
            "sort_array(collect_list(if(known, struct(_count, values, smallest), NULL)), false)"
        ).alias("ranked"),
    )
    top_freq = F.get("ranked", 0)
    next_freq = F.get("ranked", 1)
    second_freq = F.when(top_freq["values"] > 1, top_freq).otherwise(next_freq)
    stats_df = summary_df.withColumns(
        {"top_count": top_freq["_count"], "second_count": second_freq["_count"]}
    )
    count_cols = ["distinct_values", "top_count", "second_count"]
    is_imbalanced = F.col("top_count") > max_ratio * F.col("second_count")
    is_low_cardinality = F.try_divide("distinct_values", "rows") <= max_distinct_share
    return _include_missing_columns(stats_df, columns, ["nulls", *count_cols]).select(
        "column_name",
        "nulls",
        F.try_divide("nulls", "rows").alias("null_share"),
        *count_cols,
        ((F.col("distinct_values") <= 1) | (is_imbalanced & is_low_cardinality)).alias(
            "near_constant"
        ),
        top_freq["smallest"].alias("mode"),
        "mean",
    )


def near_zero_variance(
    df: DataFrame,
    columns: Sequence[str],
    max_ratio: float = 19,
    max_distinct_share: float = 0.1,
) -> DataFrame:
    """Return each column's null count, distinct count, top two frequencies and ``near_constant`` flag.

    A column is near constant if it has at most one distinct value, or if its most common value is more than
    ``max_ratio`` times as frequent as the next and its distinct count is at most ``max_distinct_share`` of the rows.
    """
    return value_profile(df, columns, max_ratio, max_distinct_share).drop(
        "mode", "mean"
    )


def null_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows for each combination of ``null_columns``."""
    names = F.array(*[F.when(F.isnull(quoted(name)), name) for name in columns])
    return (
        nan_to_null(df)
        .groupBy(F.array_compact(names).alias("null_columns"))
        .agg(F.count("*").alias("row_count"))
    )


def profile_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's ``nulls`` and ``null_share`` in a single aggregation."""
    null_counts = [F.count_if(F.isnull(quoted(name))).alias(name) for name in columns]
    wide_df = nan_to_null(df).agg(F.count("*").alias("_rows"), *null_counts)
    long_df = pivot_longer(wide_df, ["_rows"], columns, "column_name", "nulls")
    return long_df.select(
        "column_name", "nulls", F.try_divide("nulls", "_rows").alias("null_share")
    )


def pairwise_correlations(
    df: DataFrame, columns: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return matrices of pairwise-complete row counts and Pearson correlations (NaN where undefined)."""
    values_df = nan_to_null(df.select(*map(quoted, columns)))
    means = np.array(
        values_df.agg(*[F.avg(quoted(name)) for name in columns]).first(), dtype=float
    )

    def compute_partial_sums(block: np.ndarray) -> np.ndarray:
        observed = (~np.isnan(block)).astype(float)
        centred = np.nan_to_num(block - means)
        return np.stack(
            [
                observed.T @ observed,
                centred.T @ observed,
                (centred**2).T @ observed,
                centred.T @ centred,
            ]
        )

    n, sums, sum_squares, sum_products = sum_blocks(
        values_df, compute_partial_sums, (4, len(columns), len(columns))
    )
    sum_sq_deviations = sum_squares - sums**2 / np.maximum(n, 1)
    norms = np.sqrt(
        np.where(sum_sq_deviations > 1e-11 * sum_squares, sum_sq_deviations, np.nan)
    )
    return n.astype(int), np.clip(
        (sum_products - sums * sums.T / np.maximum(n, 1)) / (norms * norms.T), -1, 1
    )


def _mean_abs_correlation(correlations: np.ndarray) -> np.ndarray:
    """Return each column's mean absolute correlation with the other columns."""
    valid_mask = ~np.isnan(correlations) & ~np.eye(len(correlations), dtype=bool)
    return np.where(valid_mask, np.abs(correlations), 0).sum(axis=1) / np.maximum(
        valid_mask.sum(axis=1), 1
    )


def correlation_matrix(
    df: DataFrame,
    predictors: Sequence[str],
    target: str | None = None,
    threshold: float = 0.9,
) -> DataFrame:
    """Return one row per column pair, with its pairwise-complete row count ``n`` and ``correlation``.

    When the absolute correlation of two predictors exceeds ``threshold``, ``dropped`` names the one with the higher
    mean absolute correlation with the other predictors. On a tie, it is the name that sorts last.
    """
    names = [*predictors, *([target] if target else [])]
    n, correlations = pairwise_correlations(df, names)
    mean_abs_corr = _mean_abs_correlation(
        correlations[: len(predictors), : len(predictors)]
    )
    rows = []
    for i, j in combinations(sorted(range(len(names)), key=names.__getitem__), 2):
        dropped_col = None
        if target not in (names[i], names[j]) and abs(correlations[i, j]) > threshold:
            dropped_col = (
                names[i] if mean_abs_corr[i] > mean_abs_corr[j] + 1e-12 else names[j]
            )
        rows.append((names[i], names[j], n[i, j], correlations[i, j], dropped_col))
    schema = (
        "column_a string, column_b string, n bigint, correlation double, dropped string"
    )
    return create_local_dataframe(df.sparkSession, rows, schema)


def find_correlated_columns(
    df: DataFrame, columns: Sequence[str], threshold: float = 0.9
) -> list[str]:
    """Return the columns to drop so that no absolute correlation exceeds ``threshold``, most redundant first."""
    _, correlations = pairwise_correlations(df, columns)
    np.fill_diagonal(correlations, np.nan)
    dropped_cols = []
    while (above_threshold := (np.abs(correlations) > threshold).any(axis=1)).any():
        drop_idx = int(
            np.argmax(
                np.where(above_threshold, _mean_abs_correlation(correlations), -1)
            )
        )
        dropped_cols.append(columns[drop_idx])
        correlations[drop_idx, :] = correlations[:, drop_idx] = np.nan
    return dropped_cols


def _class_counts(
    df: DataFrame, target: Column, columns: Sequence[str], dtype: str
) -> DataFrame:
    """Count the ``rows`` and target ``positives`` per ``feature`` and ``level``."""
    long_df = pivot_longer(
        df.withColumn("_target", target),
        ["_target"],
        columns,
        "feature",
        "level",
        dtype,
    )
    agg_exprs = F.count("*").alias("rows"), F.count_if("_target").alias("positives")
    return materialize(long_df.groupBy("feature", "level").agg(*agg_exprs))


def _regroup(counts_df: DataFrame, level: Column) -> DataFrame:
    grouped = counts_df.withColumn("level", level).groupBy("feature", "level")
    return grouped.agg(
        F.sum("rows").alias("rows"), F.sum("positives").alias("positives")
    )


def _with_marginal_totals(counts_df: DataFrame, source_df: DataFrame) -> DataFrame:
    agg_exprs = [
        F.sum(name).cast("double").alias(f"all_{name}")
        for name in ("rows", "positives")
    ]
    return counts_df.join(source_df.groupBy("feature").agg(*agg_exprs), "feature")


def _quantile_bins(counts_df: DataFrame, num_bins: int) -> DataFrame:
    medians_df = exact_quantiles(
        counts_df, ["feature"], "level", {"median": 0.5}, "rows"
    )
    imputed_df = materialize(
        _regroup(counts_df.join(medians_df, "feature"), F.coalesce("level", "median"))
    )
    edge_probs = {f"edge{index}": index / num_bins for index in range(1, num_bins)}
    with_edges_df = imputed_df.join(
        exact_quantiles(imputed_df, ["feature"], "level", edge_probs, "rows"), "feature"
    )
    bin_number_sql = " + ".join(["1", *[f"int({edge} < level)" for edge in edge_probs]])
    return _with_marginal_totals(
        _regroup(with_edges_df, F.expr(f"concat('q', {bin_number_sql})")), counts_df
    )


def _pool_rare_levels(counts_df: DataFrame, min_share: float) -> DataFrame:
    modes_df = group_mode(counts_df, ["feature"], "level", "rows").withColumnRenamed(
        "level", "mode"
    )
    imputed_df = _with_marginal_totals(
        _regroup(counts_df.join(modes_df, "feature"), F.coalesce("level", "mode")),
        counts_df,
    )
    pooled_level = F.when(
        F.col("rows") / F.col("all_rows") < min_share, "other"
    ).otherwise(F.col("level"))
    return _with_marginal_totals(_regroup(imputed_df, pooled_level), counts_df)


def correlation_funnel(
    df: DataFrame,
    target: Column,
    features: Sequence[str],
    num_bins: int = 4,
    min_share: float = 0.01,
) -> DataFrame:
    """Bin each feature and correlate each bin's indicator with a binary target.

    Numeric features are median-imputed and binned by quantile. Categorical features are mode-imputed, and levels
    below ``min_share`` of the rows are pooled as ``other``. An all-null feature produces no bins.
    """
    numeric_cols = column_names(df, features, dtype=NumericType)
    categorical_cols = column_names(df, features, drop=numeric_cols)
    count_dfs = []
    if numeric_cols:
        count_dfs.append(
            _quantile_bins(_class_counts(df, target, numeric_cols, "double"), num_bins)
        )
    if categorical_cols:
        count_dfs.append(
            _pool_rare_levels(
                _class_counts(df, target, categorical_cols, "string"), min_share
            )
        )
    phi_sql = """try_divide(all_rows * positives - rows * all_positives,
                        sqrt(rows * (all_rows - rows) * all_positives * (all_rows - all_positives)))"""
    binned_df = (
        count_dfs[0] if len(count_dfs) == 1 else count_dfs[0].unionByName(count_dfs[1])
    )
    return binned_df.selectExpr(
        "feature", "level AS bin", "rows", "positives", f"{phi_sql} AS correlation"
    )


def categorical_association(
    df: DataFrame, target: Column, columns: Sequence[str]
) -> DataFrame:
    """Compute weight of evidence per level, and information value, chi-square test and Cramer's V per feature."""
    counts_df = _class_counts(df, target, columns, "string")
    levels_df = _with_marginal_totals(
        _regroup(counts_df, F.coalesce("level", F.lit(MISSING_LEVEL))), counts_df
    ).selectExpr(
        "*",
        "rows - positives AS negatives",
        "try_divide(positives, all_positives) AS a",
        "try_divide(negatives, all_rows - all_positives) AS b",
        "ln(try_divide(a, b)) AS woe",
        "all_positives / all_rows AS rate",
    )
    chi_square = F.expr(
        "sum(try_divide(pow(positives - rows * rate, 2), rows * rate * (1 - rate)))"
    )
    feature_stats_df = levels_df.groupBy("feature").agg(
        F.expr("coalesce(sum((a - b) * woe), 0D)").alias("information_value"),
        F.when(F.count("*") > 1, chi_square).alias("chi_square"),
        (F.count("*") - 1).alias("df"),
    )
    with_p_value_df = feature_stats_df.withColumn(
        "p_value", p_value(chi_square_tail, "chi_square", "df")
    )
    return join_group_summary(levels_df, with_p_value_df, ["feature"]).selectExpr(
        "feature",
        "level",
        "positives",
        "negatives",
        "woe",
        "information_value",
        "chi_square",
        "sqrt(chi_square / all_rows) AS cramers_v",
        "p_value",
    )
