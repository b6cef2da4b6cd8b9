"""Materialize intermediate tables to shared storage, so that losing an executor only reruns its own tasks.

A table is deleted when the ``temporary_tables`` block that created it ends or, outside any block, when the
application exits. Only paths generated by this module during the current run are ever deleted.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# A Spark local property, so that ``map_concurrently`` threads inherit it and unrelated threads do not.
_OWNER_PROPERTY = "tallyworks.tables.owner"
_setup_lock = threading.Lock()


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Where that is unset, the context's checkpoint folder is used. Only a single-machine session may fall back on a
    temporary folder, since on a cluster other machines could not see it.
    """
    configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="tallyworks-")
            )
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's checkpoint subdirectory."""
    return f"{get_checkpoint_dir(spark)}/tallyworks/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex[:16]}"


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block when it exits. Write out any results before then."""
    sc = spark.sparkContext
    scope_dir = new_checkpoint_path(spark, "steps")
    outer_scope_dir = sc.getLocalProperty(_OWNER_PROPERTY)
    sc.setLocalProperty(_OWNER_PROPERTY, scope_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_OWNER_PROPERTY, outer_scope_dir)
        file_system, hadoop_path = resolve_hadoop_path(spark, scope_dir)
        file_system.delete(hadoop_path, True)


def materialize(
    df: DataFrame, writer_options: Mapping[str, object] | None = None
) -> DataFrame:
    """Write ``df`` to Parquet in the checkpoint directory and return a DataFrame that reads it back.

    Besides truncating lineage, this gives the planner the table's actual size, so it is broadcast only if it is small.
    """
    spark = df.sparkSession
    scope_dir = spark.sparkContext.getLocalProperty(_OWNER_PROPERTY)
    path = (
        f"{scope_dir}/step-{uuid.uuid4().hex[:16]}"
        if scope_dir
        else new_checkpoint_path(spark, "step")
    )
    df.write.options(**writer_options or {}).parquet(path)
    if not scope_dir:
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Materialize a small result of large shuffles, then delete the shuffle files immediately.

    Otherwise the files would remain until the next garbage collection and accumulate across loop iterations.
    """
    rdd = df.rdd
    materialized_df = materialize(
        df.sparkSession.createDataFrame(rdd, df.schema, verifySchema=False)
    )
    rdd.cleanShuffleDependencies(blocking=True)
    return materialized_df
