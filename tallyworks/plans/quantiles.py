"""Exact quantiles for groups of any size.

Spark's built-in ``percentile`` collects a group's distinct values in a single task. This module instead counts each
distinct value, computes cumulative counts with a partitioned prefix sum, and derives each quantile with a regular
aggregate.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName, as_column, sql_literal
from tallyworks.plans.scan import Scan

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}


def value_counts(
    df: DataFrame,
    keys: Sequence[str],
    column: ColumnOrName,
    weight_column: str | None = None,
) -> DataFrame:
    """Return the ``_count`` of each distinct non-null ``_value`` per group, with optional frequency weights."""
    weight = F.lit(1) if weight_column is None else F.col(weight_column)
    values_df = df.select(
        *keys, as_column(column).cast("double").alias("_value"), weight.alias("_count")
    )
    return (
        values_df.filter("_value IS NOT NULL")
        .groupBy(*keys, "_value")
        .agg(F.sum("_count").alias("_count"))
    )


def cumulative_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the inclusive running count ``_upto`` and the group total ``_upto_total`` to ``value_counts`` output."""
    return Scan.over(counts, keys, ["_value"]).sums({"_upto": "_count"}).result()


def quantile_of(probability: float) -> Column:
    """Return an aggregate expression for a linearly interpolated quantile over ``cumulative_counts`` output."""
    raw_rank = f"({sql_literal(float(probability))} * (_upto_total - 1))"
    # Round near-integer ranks, such as 1/3 of 9, so that floating-point error cannot miss the exact value.
    rank = (
        f"if(abs({raw_rank} - rint({raw_rank})) < 1e-9, rint({raw_rank}), {raw_rank})"
    )
    lower, upper = (
        f"min(if(_upto > {round_fn}({rank}), _value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return F.expr(
        f"if({upper} = {lower}, {lower}, {lower} + max({rank} - floor({rank})) * ({upper} - {lower}))"
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: ColumnOrName,
    probabilities: Mapping[str, float],
    weight_column: str | None = None,
) -> DataFrame:
    """Return one row per group that has non-null values, with a quantile column for each named probability."""
    cumulative_df = cumulative_counts(
        value_counts(df, keys, column, weight_column), keys
    )
    return cumulative_df.groupBy(*keys).agg(
        *[quantile_of(p).alias(name) for name, p in probabilities.items()]
    )
