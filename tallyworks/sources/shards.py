"""Readers and writers for tables partitioned by date or another key, and for dated snapshots."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.plans.lineage import resolve_hadoop_path

SNAPSHOT_DATE = "snapshot_date"
SNAPSHOT_VERSION = "version"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def write_partitioned(df: DataFrame, root: str, partition_col: str) -> None:
    """Write Parquet partitioned by ``partition_col``, overwriting only the partitions present in ``df``."""
    writer = df.hint("rebalance", partition_col).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy(partition_col).parquet(root, mode="overwrite")


def list_partitions(spark: SparkSession, root: str, partition_col: str) -> list[str]:
    """Return the sorted values of ``partition_col`` from directory names, without reading any data."""
    file_system, pattern = resolve_hadoop_path(spark, f"{root}/{partition_col}=*")
    return sorted(
        entry.getPath().getName().partition("=")[2]
        for entry in file_system.globStatus(pattern)
    )


def read_partitioned(
    spark: SparkSession,
    root: str,
    schema: str,
    partition_col: str,
    low: object,
    high: object,
) -> DataFrame:
    """Read the partitions from ``low`` to ``high`` inclusive. All other partitions are pruned."""
    return (
        spark.read.schema(schema)
        .parquet(root)
        .filter(F.col(partition_col).between(low, high))
    )


def _list_versions(spark: SparkSession, date_dir: str) -> list[int]:
    return sorted(map(int, list_partitions(spark, date_dir, SNAPSHOT_VERSION)))


def write_snapshot(df: DataFrame, root: str, as_of: dt.date) -> None:
    """Write a snapshot as the next version for the ``as_of`` date. Existing snapshots are never overwritten."""
    date_dir = f"{root}/{SNAPSHOT_DATE}={as_of.isoformat()}"
    version = max(_list_versions(df.sparkSession, date_dir), default=0) + 1
    df.write.parquet(f"{date_dir}/{SNAPSHOT_VERSION}={version}")


def list_snapshots(
    spark: SparkSession, root: str, as_of: dt.date = dt.date.max
) -> list[str]:
    """Return the paths of complete snapshots dated on or before ``as_of``, oldest first."""
    dates = [
        date
        for date in list_partitions(spark, root, SNAPSHOT_DATE)
        if date <= as_of.isoformat()
    ]
    date_dirs = [f"{root}/{SNAPSHOT_DATE}={date}" for date in dates]
    paths = [
        f"{date_dir}/{SNAPSHOT_VERSION}={version}"
        for date_dir in date_dirs
        for version in _list_versions(spark, date_dir)
    ]
    return [path for path in paths if exists(spark, f"{path}/_SUCCESS")]


def read_snapshot(
    spark: SparkSession, root: str, as_of: dt.date = dt.date.max
) -> DataFrame:
    """Read the latest snapshot dated on or before ``as_of``."""
    paths = list_snapshots(spark, root, as_of)
    if not paths:
        raise FileNotFoundError(f"{root} has no snapshot on or before {as_of}")
    return spark.read.parquet(paths[-1])
