"""Helpers for managing catalog tables and running SQL queries over DataFrames."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyworks.functions.columns import quoted, sql_literal
from tallyworks.plans.bounded import distinct_values

MAX_LISTED_TABLES = 100_000


@dataclass(frozen=True)
class Warehouse:
    """A catalog database of Parquet tables under ``location``. No database server is required."""

    spark: SparkSession
    database: str
    location: str

    def save(self, df: DataFrame, name: str, mode: str = "overwrite") -> None:
        """Save ``df`` as a catalog table, overwriting it by default."""
        self._create()
        df.write.saveAsTable(
            self._qualified(name),
            format="parquet",
            mode=mode,
            path=f"{self.location}/{name}",
        )

    def tables(self) -> list[str]:
        """Return the names of the tables in the database."""
        self._create()
        tables_df = self.spark.sql(f"SHOW TABLES IN {quoted(self.database)}").filter(
            "NOT isTemporary"
        )
        return distinct_values(tables_df, "tableName", MAX_LISTED_TABLES)

    def open(self, name: str) -> DataFrame:
        """Return the named table as a lazily evaluated DataFrame."""
        return self.spark.table(self._qualified(name))

    def _create(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)} LOCATION {sql_literal(self.location)}"
        )

    def _qualified(self, name: str) -> str:
        return f"{quoted(self.database)}.{quoted(name)}"


def run_query(spark: SparkSession, text: str, **dataframes: DataFrame) -> DataFrame:
    """Run a SQL query over catalog tables and DataFrames. Reference DataFrames by placeholder: ``FROM {orders}``."""
    return spark.sql(
        text,
        **{name: df for name, df in dataframes.items() if "{" + name + "}" in text},
    )
