"""Checkpointed state for iterative jobs, with single-stage sums over that state."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.lineage import new_checkpoint_path, resolve_hadoop_path
from tallyworks.plans.moments import MERGE_LANES
from tallyworks.plans.parallel import estimate_input_splits


def _total(partial_sums: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = sum(partial_sums)
    if isinstance(total, np.ndarray):
        yield pa.record_batch({"sums": [total.astype(float).tobytes()]})


def _deserialize_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(sums.as_buffer()) for batch in batches for sums in batch["sums"]
    )


class Relay:
    """Context manager that holds the current state table of an iterative job.

    Each table is checkpointed and cached, so losing an executor only requires rereading its partitions. The previous
    table is then deleted, so at most two tables are stored regardless of the number of iterations.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.table = None
        self._path = None
        self._tasks = 0

    def __enter__(self) -> "Relay":
        return self

    def __exit__(self, *error: object) -> None:
        self._release()

    def advance(self, df: DataFrame) -> DataFrame:
        """Checkpoint and cache ``df`` as the current table, and release the previous one."""
        path = new_checkpoint_path(self.spark, "relay")
        df.write.parquet(path)
        self._release()
        checkpoint_df = self.spark.read.schema(df.schema).parquet(path)
        self._tasks = max(
            len(checkpoint_df.inputFiles()), estimate_input_splits(checkpoint_df)
        )
        self.table, self._path = checkpoint_df.persist(), path
        return self.table

    def sum(self, summarise: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
        """Sum ``summarise(batch)``, a 1-D array, over all batches of the current table.

        With many tasks, the partial sums are merged in ``MERGE_LANES`` partitions before being collected.
        """
        partial_sums = self.table.mapInArrow(
            lambda batches: _total(map(summarise, batches)), "sums binary"
        )
        if self._tasks > MERGE_LANES:
            partial_sums = partial_sums.repartition(MERGE_LANES).mapInArrow(
                lambda batches: _total(_deserialize_sums(batches)), "sums binary"
            )
        return sum(_deserialize_sums(partial_sums.toArrow().to_batches()))

    def _release(self) -> None:
        if self._path:
            self.table.unpersist()
            file_system, hadoop_path = resolve_hadoop_path(self.spark, self._path)
            file_system.delete(hadoop_path, True)
            self.table = self._path = None
