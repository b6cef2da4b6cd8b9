"""Data quality checks, outlier filtering and statistical process control."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName, as_column, is_true
from tallyworks.functions.stats import sample_sd
from tallyworks.operators.aggregates import iqr_fences, with_quartiles
from tallyworks.operators.joins import anti_join, stack
from tallyworks.operators.reshape import pivot_longer, to_json_records
from tallyworks.plans.groups import join_group_summary
from tallyworks.plans.lineage import materialize
from tallyworks.plans.quantiles import QUARTILES
from tallyworks.plans.scan import Scan

# Values within this tolerance are treated as equal, so rounding error in a mean cannot flip a limit comparison.
TOLERANCE = 1e-9


class DataQualityError(ValueError):
    """Raised when a table fails a data quality check required for publishing."""


def find_mismatched_totals(
    before_df: DataFrame, after_df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Return the measures whose totals differ between two versions of the same data."""
    combined_df = stack(
        "_side",
        {"before": before_df.select(*measures), "after": after_df.select(*measures)},
    )
    sums_df = combined_df.groupBy("_side").agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    totals = [
        F.expr(f"coalesce(sum(if(_side = '{side}', total, NULL)), 0) AS {side}")
        for side in ("before", "after")
    ]
    comparison_df = (
        pivot_longer(sums_df, ["_side"], measures, "measure", "total")
        .groupBy("measure")
        .agg(*totals)
    )
    rel_tolerance = TOLERANCE if dict(comparison_df.dtypes)["before"] == "double" else 0
    return comparison_df.filter(f"abs(before - after) > {rel_tolerance} * abs(before)")


def find_missing_keys(
    df: DataFrame, lookup_df: DataFrame, on: Mapping[str, str]
) -> DataFrame:
    """Return the join keys in ``df`` that have no match in ``lookup_df``, with their row counts."""
    return anti_join(
        df.groupBy(*on).agg(F.count("*").alias("row_count")), lookup_df, on
    )


def find_multi_source_keys(df: DataFrame, key: str, source_col: str) -> DataFrame:
    """Return the keys that appear in multiple sources, with the first and last source in sort order."""
    grouped = df.select(key, source_col).distinct().groupBy(key)
    summary_df = grouped.agg(
        F.count("*").alias("sources"),
        F.min(source_col).alias("first"),
        F.max(source_col).alias("last"),
    )
    return summary_df.filter("sources > 1")


def find_date_gaps(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Return the ranges of missing days between consecutive dates for each key."""
    next_date = F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    gaps_df = (
        df.select(*keys, date_col)
        .dropna(subset=[date_col])
        .distinct()
        .select(
            *keys,
            F.date_add(date_col, 1).alias("gap_start"),
            F.date_sub(next_date, 1).alias("gap_end"),
            (F.datediff(next_date, date_col) - 1).alias("missing_days"),
        )
    )
    return gaps_df.filter("missing_days > 0")


def validate(**checks: DataFrame) -> DataFrame:
    """Union the violations from several checks into one DataFrame of ``rule`` and JSON-encoded ``finding``."""
    return stack(
        "rule",
        {
            rule: to_json_records(violations_df, "finding")
            for rule, violations_df in checks.items()
        },
    )


def assert_checks_pass(**checks: DataFrame) -> None:
    """Raise ``DataQualityError`` with up to five example violations if any check fails."""
    if violations := validate(**checks).take(5):
        raise DataQualityError(
            "; ".join(f"{row.rule}: {row.finding}" for row in violations)
        )


def exceeds(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return true if ``a`` exceeds ``b`` by more than ``TOLERANCE``, and false otherwise or if either is null."""
    return is_true(as_column(a) - as_column(b) > TOLERANCE)


def iqr_filter(
    df: DataFrame, keys: Sequence[str], column: str, k: float = 3
) -> DataFrame:
    """Keep rows whose value is strictly between their group's fences, ``Q1 - k * IQR`` and ``Q3 + k * IQR``."""
    lower, upper = iqr_fences(k)
    return (
        with_quartiles(df, keys, column)
        .filter(exceeds(column, lower) & exceeds(upper, column))
        .drop(*QUARTILES)
    )


def control_limits(
    df: DataFrame, keys: Sequence[str], column: str, sigmas: float = 3
) -> DataFrame:
    """Compute each group's mean (``centre``) and limits ``lcl``/``ucl`` at ``sigmas`` sample standard deviations."""
    centre = F.avg(column)
    margin = sigmas * sample_sd(column)
    return df.groupBy(*keys).agg(
        centre.alias("centre"),
        (centre - margin).alias("lcl"),
        (centre + margin).alias("ucl"),
    )


def control_chart(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    column: str,
    run_length: int = 7,
) -> DataFrame:
    """Build an individuals control chart by adding each group's limits and the ``breach`` and ``in_run`` flags.

    ``breach`` flags a value outside the limits. ``in_run`` flags the ``run_length``-th and later consecutive values
    on the same side of the centre line.
    """
    with_limits_df = join_group_summary(
        df, materialize(control_limits(df, keys, column)), keys
    )
    side_conditions = {
        "_not_above": exceeds(column, "centre"),
        "_not_below": exceeds("centre", column),
    }
    # The run length is the number of rows since the last value that was not on the same side of the centre line.
    run_breaks = {
        name: F.when(on_side, 0).otherwise(F.col("_position"))
        for name, on_side in side_conditions.items()
    }
    scanned_df = (
        Scan.over(with_limits_df, keys, order)
        .numbered("_position")
        .maxima(run_breaks)
        .result()
    )
    return scanned_df.select(
        *with_limits_df.columns,
        (exceeds(column, "ucl") | exceeds("lcl", column)).alias("breach"),
        (F.col("_position") - F.least(*side_conditions) >= run_length).alias("in_run"),
    )
