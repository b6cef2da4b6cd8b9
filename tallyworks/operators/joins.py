"""Equi-joins, as-of joins and set operations on DataFrames.

No broadcast hints are used. Spark broadcasts a side that it measures to be small, and splits skewed keys otherwise.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.columns import all_of
from tallyworks.plans.groups import join_group_summary

JoinKeys = Sequence[str] | Mapping[str, str] | None
ASOF_BUCKET_DAYS = 16


def _resolve_join_keys(
    left: DataFrame, right: DataFrame, on: JoinKeys
) -> dict[str, str]:
    """Map left join keys to right ones. ``on`` is a list of names, a mapping, or None to use all shared columns."""
    on = [name for name in left.columns if name in right.columns] if on is None else on
    if not on:
        raise ValueError("a join needs at least one key")
    return dict(on) if isinstance(on, Mapping) else {name: name for name in on}


def _join(
    left: DataFrame, right: DataFrame, on: JoinKeys, how: str, match_nulls: bool
) -> DataFrame:
    """Join two DataFrames, keeping one copy of each join key under its left-side name."""
    key_map = _resolve_join_keys(left, right, on)
    aliases = {left_key: f"_right_{left_key}" for left_key in key_map}
    right = right.withColumnsRenamed(
        {key_map[left_key]: alias for left_key, alias in aliases.items()}
    )
    conditions = [
        F.col(a).eqNullSafe(F.col(b)) if match_nulls else F.col(a) == F.col(b)
        for a, b in aliases.items()
    ]
    joined = left.join(right, all_of(conditions), how)
    if how == "full":
        joined = joined.withColumns(
            {
                left_key: F.coalesce(left_key, alias)
                for left_key, alias in aliases.items()
            }
        )
    return joined.drop(*aliases.values())


def inner_join(
    left: DataFrame, right: DataFrame, on: JoinKeys = None, match_nulls: bool = False
) -> DataFrame:
    """Inner join two DataFrames. Set ``match_nulls`` for null-safe key equality."""
    return _join(left, right, on, "inner", match_nulls)


def left_join(
    left: DataFrame,
    *right_dfs: DataFrame,
    on: JoinKeys = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Left join ``left`` to each of ``right_dfs`` in order."""
    return reduce(
        lambda acc, right: _join(acc, right, on, "left", match_nulls), right_dfs, left
    )


def full_join(
    left: DataFrame,
    *right_dfs: DataFrame,
    on: JoinKeys = None,
    fill: Mapping[str, object] | None = None,
) -> DataFrame:
    """Full outer join all DataFrames, then replace nulls with the per-column defaults in ``fill``."""
    joined = reduce(
        lambda acc, right: _join(acc, right, on, "full", False), right_dfs, left
    )
    return joined.fillna(dict(fill)) if fill else joined


def _filtering_join(
    left: DataFrame, right: DataFrame, on: JoinKeys, how: str, match_nulls: bool
) -> DataFrame:
    """Run a semi or anti join against the distinct keys of ``right``.

    Deduplicating removes key skew on the right, and ``join_group_summary`` lets Spark split skewed keys on the left.
    """
    key_map = _resolve_join_keys(left, right, on)
    keys_df = right.select(*key_map.values()).toDF(*key_map).distinct()
    return join_group_summary(
        left, keys_df if match_nulls else keys_df.dropna(), list(key_map), how
    )


def semi_join(
    left: DataFrame, right: DataFrame, on: JoinKeys = None, match_nulls: bool = False
) -> DataFrame:
    """Return the rows of ``left`` whose join key has a match in ``right``."""
    return _filtering_join(left, right, on, "left_semi", match_nulls)


def anti_join(
    left: DataFrame, right: DataFrame, on: JoinKeys = None, match_nulls: bool = False
) -> DataFrame:
    """Return the rows of ``left`` whose join key has no match in ``right``."""
    return _filtering_join(left, right, on, "left_anti", match_nulls)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_date: str,
    right_date: str,
    delay: int = 0,
    tolerance: int | None = None,
) -> DataFrame:
    """Join each left row to the latest right row that is valid on its date, or to nulls if there is none.

    A right row becomes valid ``delay`` days after its date and expires ``tolerance`` days later. ``right`` must have
    at most one row per key and date. Its rows are converted to validity intervals and exploded into date buckets, so
    the left side only needs an equi-join and is never sorted by key.
    """
    valid_from = F.unix_date(right_date) + delay
    day = F.unix_date(F.col(left_date).cast("date"))
    expiry = (
        left.agg(F.max(day)).scalar() if tolerance is None else valid_from + tolerance
    )
    valid_to = (
        F.lead(valid_from).over(Window.partitionBy(*keys).orderBy(right_date)) - 1
    )
    intervals = right.withColumns({"_from": valid_from, "_to": valid_to}).withColumn(
        "_to", F.least("_to", expiry)
    )
    buckets = F.sequence(
        *[F.floor(F.col(bound) / ASOF_BUCKET_DAYS) for bound in ("_from", "_to")]
    )
    aliases = {key: f"_right_{key}" for key in keys}
    bucketed = (
        intervals.filter("_from <= _to")
        .withColumn("_bucket", F.explode(buckets))
        .withColumnsRenamed(aliases)
    )
    keys_match = all_of(F.col(key) == F.col(alias) for key, alias in aliases.items())
    in_interval = (F.floor(day / ASOF_BUCKET_DAYS) == F.col("_bucket")) & day.between(
        F.col("_from"), F.col("_to")
    )
    return left.join(bucketed, keys_match & in_interval, "left").drop(
        "_from", "_to", "_bucket", *aliases.values()
    )


def union_rows(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def stack(label: str, dfs: Mapping[object, DataFrame]) -> DataFrame:
    """Union DataFrames with ``union_rows``, prepending a ``label`` column that identifies each row's source."""
    return union_rows(
        *[df.select(F.lit(name).alias(label), "*") for name, df in dfs.items()]
    )


def except_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows of ``left`` that are not in ``right``, matching columns by name."""
    return anti_join(left.distinct(), right, left.columns, match_nulls=True)


def intersect_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows present in both DataFrames, matching columns by name."""
    return semi_join(left.distinct(), right, left.columns, match_nulls=True)
