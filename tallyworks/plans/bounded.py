"""Size-checked transfer of small, model-sized tables. All rows moving to or from the driver go through this module."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class RowLimitExceededError(ValueError):
    """Raised when a table expected to be small, such as a list of category levels, exceeds its row limit."""


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows of ``df`` to the driver, raising rather than truncating if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise RowLimitExceededError(f"more than {limit:,} {description}")
    return rows


def distinct_values(df: DataFrame, column: str, limit: int) -> list:
    """Return the sorted distinct non-null values of a column, raising if there are more than ``limit``."""
    distinct_df = df.select(column).dropna().distinct()
    return sorted(
        row[0]
        for row in collect_bounded(distinct_df, limit, f"distinct values of {column}")
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, such as fitted coefficients. NaN is converted to null."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    columns = list(zip(*rows, strict=True)) or [()] * len(arrow_schema)
    arrays = [
        pa.array(values, field.type, from_pandas=True)
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return spark.createDataFrame(
        pa.Table.from_arrays(arrays, schema=arrow_schema), spark_schema
    )
