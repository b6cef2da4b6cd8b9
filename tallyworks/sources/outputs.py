"""Output directory handling for a job's tables, reports, exports and models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyworks.functions.columns import quoted
from tallyworks.plans.lineage import new_checkpoint_path
from tallyworks.plans.parallel import map_concurrently

OUTPUT_ROOT_CONF_KEY = "spark.tallyworks.output.dir"


class OutputWriter:
    """Writes to a job's output directory, overwriting any existing output of the same name.

    The directory is ``out_dir`` if given, else ``<spark.tallyworks.output.dir>/<job>``. If neither is set, each run
    gets a new directory on the cluster's shared storage, so earlier runs are not overwritten.
    """

    def __init__(
        self, spark: SparkSession, job: str, out_dir: str | None = None
    ) -> None:
        root = spark.conf.get(OUTPUT_ROOT_CONF_KEY, None)
        self.spark = spark
        self.folder = out_dir or (
            f"{root}/{job}" if root else new_checkpoint_path(spark, job)
        )

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back, so that downstream steps do not recompute it."""
        output_df = df.hint("rebalance", *partition_by) if partition_by else df
        writer = output_df.write.option("partitionOverwriteMode", "static")
        writer.parquet(
            self.path(name), mode="overwrite", partitionBy=list(partition_by) or None
        )
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(*map(quoted, df.columns))
        )

    def tables(self, **tables: DataFrame) -> None:
        """Write several independent Parquet tables concurrently."""
        map_concurrently(
            self.spark,
            lambda name: tables[name].write.parquet(self.path(name), mode="overwrite"),
            tables,
        )
