"""Sorting, top-k, ranking and running totals. All operators are safe for groups of any size.

``order`` is a list of column names, where a leading ``-`` means descending. Nulls sort last.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.columns import (
    ColumnOrName,
    as_column,
    sort_column_names,
    sort_order,
)
from tallyworks.plans.groups import join_group_summary
from tallyworks.plans.scan import Scan, number_rows

# Largest per-group top-k limit that Spark pushes down to each task before the shuffle.
MAX_PUSHDOWN_LIMIT = 1_000


def sort_limit(
    df: DataFrame, order: Sequence[str], n: int, offset: int = 0
) -> DataFrame:
    """Sort by ``order``, skip ``offset`` rows and return the next ``n``. Each task keeps only its top rows."""
    return df.orderBy(*sort_order(order)).offset(offset).limit(n)


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    k: int,
    keep_ties: bool = False,
    position: str | None = None,
) -> DataFrame:
    """Return the first ``k`` rows of each group, plus rows tied with the last one if ``keep_ties`` is set.

    For ``k`` up to ``MAX_PUSHDOWN_LIMIT``, limit pushdown avoids shuffling an entire skewed group to one task.
    """
    sort_exprs = sort_order(order)
    rank_col = position or "_position"
    if not keys:
        top_df = df.orderBy(*sort_exprs).limit(k)
        sort_cols = sort_column_names(order)
        df = (
            join_group_summary(df, top_df.select(*sort_cols), sort_cols, "left_semi")
            if keep_ties
            else top_df
        )
        if position is None:
            return df
    rank = (F.rank() if keep_ties else F.row_number()).over(
        Window.partitionBy(*keys).orderBy(*sort_exprs)
    )
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= k).drop("_position")


def rank_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    tie_method: str = "average",
    rank_col: str = "rank",
) -> DataFrame:
    """Rank rows within each group, starting at 1.

    Depending on ``tie_method``, tied rows share their ``average``, ``min`` or ``dense`` (no gaps) rank. ``first``
    assigns sequential row numbers, so it is deterministic only if ``order`` has no ties.
    """
    if tie_method == "first":
        return number_rows(df, keys, order, rank_col)
    join_keys = [*keys, *sort_column_names(order)]
    scan = Scan.over(
        df.groupBy(*join_keys).agg(F.count("*").alias("_ties")), keys, order
    )
    if tie_method == "dense":
        ranks_df = scan.numbered(rank_col).result()
    else:
        tie_offset = {"average": (F.col("_ties") - 1) / 2, "min": F.col("_ties") - 1}[
            tie_method
        ]
        ranks_df = (
            scan.sums({"_last": "_ties"})
            .result()
            .withColumn(rank_col, F.col("_last") - tie_offset)
        )
    return join_group_summary(df, ranks_df.select(*join_keys, rank_col), join_keys)


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    column: ColumnOrName,
    prefix: str = "running",
) -> DataFrame:
    """Add ``<prefix>_sum`` and ``<prefix>_mean`` of the non-null values up to and including each row."""
    sum_col = f"{prefix}_sum"
    scan = Scan.over(df, keys, order).sums(
        {sum_col: column, "_seen": as_column(column).isNotNull().cast("bigint")}
    )
    with_mean_df = scan.result().withColumn(
        f"{prefix}_mean", F.try_divide(sum_col, "_seen")
    )
    return with_mean_df.drop(f"{sum_col}_total", "_seen", "_seen_total")


def pareto(
    df: DataFrame,
    keys: Sequence[str],
    entity: str,
    weight: ColumnOrName,
    cutoff: float = 0.5,
) -> DataFrame:
    """Rank entities by total ``weight`` and add their shares; ``popular`` flags a cumulative share up to ``cutoff``."""
    totals_df = df.groupBy(*keys, entity).agg(F.sum(weight).alias("weight"))
    ranked_df = (
        Scan.over(totals_df, keys, ["-weight", entity])
        .sums({"position": F.lit(1), "_upto": "weight"})
        .result()
    )
    cumulative_share = F.try_divide("_upto", "_upto_total")
    return ranked_df.select(
        *keys,
        entity,
        "weight",
        "position",
        F.try_divide("weight", "_upto_total").alias("share"),
        cumulative_share.alias("cumulative_share"),
        (cumulative_share <= cutoff).alias("popular"),
    )
