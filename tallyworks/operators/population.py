"""Public health metrics: incident counts, per capita rates, disclosure control and benchmark comparisons."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import (
    ColumnOrName,
    any_of,
    as_column,
    first_match,
    is_true,
)
from tallyworks.operators.windows import Series
from tallyworks.plans.groups import join_group_summary

# Polarity codes: whether higher or lower indicator values are better.
HIGH_IS_GOOD, LOW_IS_GOOD = "H", "L"
# Indicator type prefixes for standardised rates, and for measures from which the count can be reconstructed.
STANDARDISED_TYPES = ("sr",)
DISCLOSIVE_TYPES = ("cr", "%")


def get_latest_reports(
    df: DataFrame, keys: Sequence[str], version: str, columns: Sequence[str]
) -> DataFrame:
    """Return the highest ``version`` and its ``columns`` for each key, replacing null counts with 0."""
    counts = [
        F.coalesce(F.max_by(name, version), F.lit(0)).alias(name) for name in columns
    ]
    return df.groupBy(*keys).agg(F.max(version).alias(version), *counts)


def cumulative_to_incident(
    df: DataFrame, keys: Sequence[str], date: str, columns: Sequence[str]
) -> DataFrame:
    """Add the daily increase in each cumulative column as ``new_<column>``.

    The first row of each series is compared with 0, and negative differences are clipped to 0.
    """
    window = Series(keys, date, columns[0]).ordered
    deltas = {
        f"new_{name}": F.greatest(
            F.col(name) - F.lag(name, 1, 0).over(window), F.lit(0)
        )
        for name in columns
    }
    return df.withColumns(deltas)


def flag_weekly_snapshots(df: DataFrame, date: str) -> DataFrame:
    """Add a ``weekly`` flag for the earliest date and every seventh day counting back from the latest date."""
    with_bounds_df = join_group_summary(
        df, df.agg(F.min(date).alias("_first"), F.max(date).alias("_last")), []
    )
    is_weekly = (F.col(date) == F.col("_first")) | (F.datediff("_last", date) % 7 == 0)
    return with_bounds_df.withColumn("weekly", is_weekly).drop("_first", "_last")


def periods_since_threshold(series: Series, threshold: float) -> Column:
    """Number the rows at or above a threshold from 0, so that series can be aligned on it. Other rows get 0."""
    meets_threshold = F.col(series.value) >= threshold
    return (
        F.when(meets_threshold, F.count_if(meets_threshold).over(series.so_far) - 1)
        .otherwise(0)
        .cast("int")
    )


def per_capita(
    df: DataFrame,
    population: str,
    rates: Mapping[str, str],
    per: int,
    decimals: int = 1,
) -> DataFrame:
    """Add each named rate as its count per ``per`` people, rounded half to even; null if population is 0 or null."""
    unrounded = {
        name: F.try_divide(F.col(count) * float(per), population)
        for name, count in rates.items()
    }
    return df.withColumns(
        {name: F.bround(rate, decimals) for name, rate in unrounded.items()}
    )


def suppress_small_cells(
    df: DataFrame,
    numerator: str,
    threshold: ColumnOrName,
    type_id: str,
    derived_cols: Sequence[str],
) -> DataFrame:
    """Set counts below their threshold to null to prevent re-identification. A null threshold disables suppression.

    For crude rates and percentages, ``derived_cols`` are also suppressed because they could reveal the count.
    """
    is_small_cell = F.col(numerator) < as_column(threshold)

    def suppress(name: str, prefixes: Sequence[str]) -> Column:
        return F.when(
            ~is_true(is_small_cell & any_of(map(F.col(type_id).startswith, prefixes))),
            F.col(name),
        )

    suppressed_cols = {name: suppress(name, DISCLOSIVE_TYPES) for name in derived_cols}
    return df.withColumns(
        {
            numerator: suppress(numerator, STANDARDISED_TYPES + DISCLOSIVE_TYPES),
            **suppressed_cols,
        }
    )


def compare_to_benchmark(
    comparator: str, lower: str, upper: str, polarity: str
) -> Column:
    """Classify each row's interval against the comparator as ``better``, ``worse``, ``same`` or ``unknown``."""
    benchmark = F.col(comparator)
    direction = F.col(polarity)
    is_valid = is_true(direction.isin(HIGH_IS_GOOD, LOW_IS_GOOD)) & ~any_of(
        map(F.isnull, (comparator, lower, upper))
    )
    is_better = F.when(direction == HIGH_IS_GOOD, F.col(lower) > benchmark).otherwise(
        F.col(upper) < benchmark
    )
    conditions = {
        "unknown": ~is_valid,
        "same": benchmark.between(F.col(lower), F.col(upper)),
        "better": is_better,
    }
    return first_match(conditions.items(), "worse")


def polarity_gap(measure: str, comparator: str, polarity: str) -> Column:
    """Return the relative difference from the comparator, signed so that positive is better."""
    ratio = F.try_divide(measure, comparator)
    return F.when(F.col(polarity) == LOW_IS_GOOD, 1 - ratio).otherwise(ratio - 1)


def polarity_score(
    df: DataFrame, keys: Sequence[str], measure: str, polarity: str
) -> DataFrame:
    """Add a ``score`` min-max scaled within each group from 0 (best) to 1 (worst). Unknown polarity scores 0."""
    bounds_df = df.groupBy(*keys).agg(
        F.min(measure).alias("_least"), F.max(measure).alias("_most")
    )
    ratio = F.try_divide(
        F.col(measure) - F.col("_least"), F.col("_most") - F.col("_least")
    )
    scaled = F.when(F.isnotnull(measure), F.coalesce(ratio, F.lit(0.5)))
    direction = F.col(polarity)
    score = (
        F.when(direction == LOW_IS_GOOD, scaled)
        .when(direction == HIGH_IS_GOOD, 1 - scaled)
        .otherwise(0.0)
    )
    return (
        join_group_summary(df, bounds_df, keys)
        .withColumn("score", score)
        .drop("_least", "_most")
    )


def inequality_gaps(
    df: DataFrame,
    keys: Sequence[str],
    group: str,
    measure: str,
    overall: str,
    least_deprived: str,
) -> DataFrame:
    """Return each deprivation group's ``excess`` over the least deprived ``baseline``, with the ``overall`` value."""
    reference_df = df.groupBy(*keys).agg(
        F.max(F.when(F.col(group) == overall, F.col(measure))).alias("overall"),
        F.max(F.when(F.col(group) == least_deprived, F.col(measure))).alias("baseline"),
    )
    groups_df = join_group_summary(
        df.filter(F.col(group) != overall), reference_df, keys
    )
    return groups_df.withColumn("excess", F.col(measure) - F.col("baseline"))
