"""Utilities for reading file streams, running checkpointed queries, and upserting into a keyed table."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tallyworks.operators.joins import stack
from tallyworks.operators.reshape import dedupe
from tallyworks.plans.bounded import create_local_dataframe
from tallyworks.sources.shards import exists, list_partitions, read_partitioned


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read files arriving in a directory as a streaming DataFrame with an explicit schema."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.load(path, file_format, schema, **options)


def run_available_now(writer: DataStreamWriter, checkpoint_path: str) -> None:
    """Process all data that has arrived since the last checkpoint, then stop.

    For a long-running query, start ``writer`` directly.
    """
    writer.option("checkpointLocation", checkpoint_path).trigger(
        availableNow=True
    ).start().awaitTermination()


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read Parquet table. Each batch adds a partition of upserts, and reads return the latest row per key.

    Earlier partitions are never rewritten, so an interruption loses no data and a retried batch overwrites only its
    own partition. Every ``compact_every`` batches a full snapshot is written. Reads skip partitions older than the
    latest snapshot, so their cost does not grow with the age of the stream.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    compact_every: int = 50

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch of inserts and updates. The signature is compatible with ``foreachBatch``."""
        df = updates_df.to(StructType.fromDDL(self.schema))
        if batch_id and batch_id % self.compact_every == 0:
            versions = stack("is_new", {True: df, False: self.read(before=batch_id)})
            df = dedupe(versions, self.keys, ["-is_new"]).drop("is_new")
        df.hint("rebalance").write.parquet(
            f"{self.path}/batch={batch_id}", mode="overwrite"
        )

    def read(self, before: float = math.inf) -> DataFrame:
        """Return the latest row per key, optionally using only batches with an ID less than ``before``."""
        batches = sorted(
            batch
            for batch in map(int, list_partitions(self.spark, self.path, "batch"))
            if batch < before
        )
        if batches and not exists(
            self.spark, f"{self.path}/batch={batches[-1]}/_SUCCESS"
        ):
            batches.pop()
        if not batches:
            return create_local_dataframe(self.spark, [], self.schema)
        start = max(
            (batch for batch in batches if batch % self.compact_every == 0), default=0
        )
        versions = read_partitioned(
            self.spark,
            self.path,
            f"{self.schema}, batch bigint",
            "batch",
            start,
            batches[-1],
        )
        return dedupe(versions, self.keys, ["-batch"]).drop("batch")
