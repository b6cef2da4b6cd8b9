"""Skew-resistant row numbers, running aggregates and lags over groups of any size.

A standard window sends a whole group to one task. Here the rows are range-partitioned, so a skewed group spans many
partitions. Each slice (one group's rows in one partition) is scanned independently, then combined with the aggregate
of the preceding slices.

Rows that tie on all sort columns land in the same slice, so use a unique ordering or aggregate the ties first.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName, sort_order
from tallyworks.plans.lineage import materialize

_SLICE_KEYS = ["_group", "_slice"]


def _across_slices_window() -> WindowSpec:
    """Return a window over per-slice aggregates, where each group has at most one row per range partition."""
    return Window.partitionBy("_group").orderBy("_slice")


def _preceding_slices_window() -> WindowSpec:
    return _across_slices_window().rowsBetween(Window.unboundedPreceding, -1)


def _all_slices_window() -> WindowSpec:
    return _across_slices_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def _within_slice_window() -> WindowSpec:
    return Window.partitionBy(*_SLICE_KEYS).orderBy("_row")


@dataclass(frozen=True)
class Scan:
    """A distributed prefix scan over sorted slices. Chain methods to add columns, then call ``result``."""

    rows: DataFrame

    @classmethod
    def over(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> "Scan":
        """Sort ``df`` within ``keys`` and materialize it, since sampled range bounds can change on recomputation."""
        sort_cols = sort_order([*keys, *order])
        helper_cols = {
            "_group": F.struct(*keys) if keys else F.lit(0),
            "_slice": F.spark_partition_id(),
            "_row": F.monotonically_increasing_id(),
        }
        return cls(
            materialize(
                df.repartitionByRange(*sort_cols)
                .sortWithinPartitions(*sort_cols)
                .withColumns(helper_cols)
            )
        )

    def numbered(
        self, position_col: str = "position", size_col: str | None = None
    ) -> "Scan":
        """Add a 1-based row number and, optionally, the group size, without sorting the rows again."""
        slice_stats = self.rows.groupBy(*_SLICE_KEYS).agg(
            F.count("*").alias("_count"), F.min("_row").alias("_first")
        )
        offset = (
            F.coalesce(F.sum("_count").over(_preceding_slices_window()), F.lit(0))
            - F.col("_first")
            + 1
        )
        size_exprs = (
            [F.sum("_count").over(_all_slices_window()).alias(size_col)]
            if size_col
            else []
        )
        joined_df = self.rows.join(
            slice_stats.select(*_SLICE_KEYS, offset.alias("_shift"), *size_exprs),
            _SLICE_KEYS,
        )
        return Scan(
            joined_df.withColumn(position_col, F.col("_row") + F.col("_shift")).drop(
                "_shift"
            )
        )

    def sums(self, values: Mapping[str, ColumnOrName]) -> "Scan":
        """Add running sums up to and including each row, and each group's total as ``<name>_total``."""
        return self._running(
            values,
            F.sum,
            lambda local, prefix: F.coalesce(local + prefix, local, prefix),
            totals=True,
        )

    def maxima(self, values: Mapping[str, ColumnOrName]) -> "Scan":
        """Add running maxima, ignoring nulls."""
        return self._running(values, F.max, F.greatest)

    def minima(self, values: Mapping[str, ColumnOrName]) -> "Scan":
        """Add running minima, ignoring nulls."""
        return self._running(values, F.min, F.least)

    def lagged(self, column: str, output_col: str) -> "Scan":
        """Add the previous row's value of ``column``; null on a group's first row."""
        slice_stats = self.rows.groupBy(*_SLICE_KEYS).agg(
            F.max_by(column, "_row").alias("_last")
        )
        boundary_df = slice_stats.select(
            *_SLICE_KEYS, F.lag("_last").over(_across_slices_window()).alias("_carried")
        )
        is_slice_start = F.row_number().over(_within_slice_window()) == 1
        previous = F.when(is_slice_start, F.col("_carried")).otherwise(
            F.lag(column).over(_within_slice_window())
        )
        return Scan(
            self.rows.join(boundary_df, _SLICE_KEYS)
            .withColumn(output_col, previous)
            .drop("_carried")
        )

    def result(self) -> DataFrame:
        """Return the input rows with the added columns."""
        return self.rows.drop(*_SLICE_KEYS, "_row")

    def _running(
        self,
        values: Mapping[str, ColumnOrName],
        aggregate: Callable[[ColumnOrName], Column],
        combine: Callable[[Column, Column], Column],
        totals: bool = False,
    ) -> "Scan":
        slice_stats = self.rows.groupBy(*_SLICE_KEYS).agg(
            *[aggregate(value).alias(name) for name, value in values.items()]
        )
        prefix_df = slice_stats.select(
            *_SLICE_KEYS,
            *[
                aggregate(name)
                .over(_preceding_slices_window())
                .alias(f"_before_{name}")
                for name in values
            ],
            *[
                aggregate(name).over(_all_slices_window()).alias(f"{name}_total")
                for name in values
                if totals
            ],
        )
        running_window = _within_slice_window().rowsBetween(
            Window.unboundedPreceding, 0
        )
        running_cols = {
            name: combine(
                aggregate(value).over(running_window), F.col(f"_before_{name}")
            )
            for name, value in values.items()
        }
        return Scan(
            self.rows.join(prefix_df, _SLICE_KEYS)
            .withColumns(running_cols)
            .drop(*[f"_before_{name}" for name in values])
        )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    position_col: str = "position",
    size_col: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, without shuffling a whole group to one task."""
    return Scan.over(df, keys, order).numbered(position_col, size_col).result()
