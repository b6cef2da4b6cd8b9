"""Partitioning and concurrency helpers for stages that are compute-heavy relative to their input size."""

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyworks.functions.columns import ColumnOrName

MAX_CONCURRENT_ACTIONS = 8
# Beyond this many partitions, overhead outweighs the reduced spill. The session's own setting may still exceed this.
MAX_TASKS = 100_000
ROWS_PER_TASK = 1_000_000

# The size that Spark reports for a relation without statistics.
_UNKNOWN_SIZE = 2**63 - 1

Item = TypeVar("Item")
Result = TypeVar("Result")


def task_count(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and ``spark.sql.shuffle.partitions``."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0),
    )


def estimate_input_splits(df: DataFrame, growth: int = 1) -> int:
    """How many splits of ``spark.sql.files.maxPartitionBytes`` the tables under ``df`` fill. No job is run.

    The tables' sizes are added up, because Spark's estimate for the whole plan multiplies them at every join. A table
    of unknown size counts as empty, and every other as ``growth`` times its size.
    """
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    return math.ceil(
        growth
        * sum(size for size in sizes if size < _UNKNOWN_SIZE)
        / sql_conf.filesMaxPartitionBytes()
    )


def spread(df: DataFrame, *keys: ColumnOrName, growth: int = 1) -> DataFrame:
    """Repartition by ``keys`` into ``task_count`` partitions, or more if the input has more splits.

    Adaptive query execution coalesces partitions by size, which leaves too few tasks for a stage that fits a model
    per key or expands each row many times. An explicit partition count is exempt from that, so it has to be scaled
    with the data here. ``growth`` is the factor by which the next stage expands its input.
    """
    return copartition([df], *keys, growth=growth)[0]


def copartition(
    dfs: Sequence[DataFrame], *keys: ColumnOrName, growth: int = 1
) -> list[DataFrame]:
    """Repartition DataFrames as in ``spread``, all sized for the largest, so they combine without another shuffle."""
    num_partitions = max(
        task_count(dfs[0].sparkSession),
        min(max(estimate_input_splits(df, growth) for df in dfs), MAX_TASKS),
    )
    return [df.repartition(num_partitions, *keys) for df in dfs]


def repartition_for_rows(
    df: DataFrame, num_rows: int, *keys: ColumnOrName
) -> DataFrame:
    """Repartition for a stage that will sort or aggregate ``num_rows`` rows, regardless of the input size."""
    return df.repartition(
        max(
            task_count(df.sparkSession),
            min(math.ceil(num_rows / ROWS_PER_TASK), MAX_TASKS),
        ),
        *keys,
    )


def ensure_parallelism(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Repartition a scan of a few small files before heavy per-row work. A scan that uses all cores is unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        spread(df, *keys)
        if estimate_input_splits(df) < num_cores and len(df.inputFiles()) < num_cores
        else df
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
