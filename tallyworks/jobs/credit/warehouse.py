"""Ingestion of the credit extracts into catalog tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tallyworks.jobs import job
from tallyworks.operators.joins import stack
from tallyworks.operators.profiling import column_value_counts
from tallyworks.operators.reshape import column_names
from tallyworks.plans.bounded import create_local_dataframe
from tallyworks.plans.parallel import map_concurrently
from tallyworks.sources.delimited import read_delimited
from tallyworks.sources.outputs import OutputWriter
from tallyworks.sources.tables import SCHEMAS
from tallyworks.sources.warehouse import Warehouse

# Delimited file read options for each table's extract.
EXTRACT_FORMATS = {
    "loan_applications": {"sep": ",", "decimal": ".", "skip": 0},
    "loan_performance": {"sep": ";", "decimal": ",", "skip": 1},
}


def compute_reconciliation_stats(df: DataFrame) -> DataFrame:
    """Compute per-column row, null and distinct counts, plus sums of doubles, to reconcile a table with its source."""
    numeric_value = F.when(
        F.col("column_name").isin(column_names(df, dtype=DoubleType)),
        F.col("_value").cast("double"),
    )
    stats = (
        column_value_counts(df, df.columns, "string")
        .groupBy("column_name")
        .agg(
            F.sum("_count").alias("row_count"),
            F.expr("sum(if(_value IS NULL, _count, 0))").alias("nulls"),
            F.count("_value").alias("distinct_values"),
            F.sum(numeric_value * F.col("_count")).alias("total"),
        )
    )
    columns_df = create_local_dataframe(
        df.sparkSession, zip(df.columns), "column_name string"
    )
    return columns_df.join(stats, "column_name", "left").fillna(
        0, ["row_count", "nulls", "distinct_values"]
    )


@job
def load_credit_extracts(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    database: str = "credit",
    multiline: bool = False,
) -> DataFrame:
    """Load each extract from the subfolder named after its table into the catalog, and return reconciliation stats.

    Set ``multiline`` only if fields contain line breaks, since it prevents Spark from splitting a file across tasks.
    """
    warehouse = Warehouse(
        spark, database, OutputWriter(spark, "load_credit_extracts", out_dir).folder
    )

    def load_extract(name: str) -> None:
        extract = read_delimited(
            spark,
            f"{folder}/{name}",
            SCHEMAS[name],
            multiline=multiline,
            **EXTRACT_FORMATS[name],
        )
        warehouse.save(extract, name)

    map_concurrently(spark, load_extract, EXTRACT_FORMATS)
    return stack(
        "table_name",
        {
            name: compute_reconciliation_stats(warehouse.open(name))
            for name in warehouse.tables()
            if name in EXTRACT_FORMATS
        },
    )
