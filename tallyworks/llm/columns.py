"""Column helpers for operators that accept DataFrames with arbitrary additional columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# JSON serialization truncates timestamps to milliseconds by default.
_PRECISE_TIMESTAMP_FORMATS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with the lowercased column names of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Compute a struct once per row, and add its fields as columns."""
    temp_col = unique_column_name(df, "record")
    struct_df = df.withColumn(temp_col, struct_col)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def row_key(*columns: str) -> Column:
    """Hash the text and given columns to a 128-bit key. Unlike an id, it is never null and distinguishes texts."""
    return F.unhex(
        F.md5(F.to_json(F.struct(F.xxhash64("text").alias("text"), *columns)))
    )


def content_key() -> Column:
    """Hash all columns to a 128-bit key that identifies exact duplicate rows."""
    return F.unhex(
        F.md5(
            F.to_json(
                F.struct("*").withField("text", F.xxhash64("text")),
                _PRECISE_TIMESTAMP_FORMATS,
            )
        )
    )


def duplicate_row_number() -> Column:
    """Return a 1-based row number per ``key``, ordered deterministically by the non-text fields of ``row``."""
    metadata_json = F.to_json(F.col("row").dropFields("text"))
    return F.row_number().over(
        Window.partitionBy("key").orderBy(F.xxhash64(metadata_json))
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark does not reuse subexpressions inside array functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def running(
    values: Column, combine: Callable[[Column, Column], Column] = lambda a, b: a + b
) -> Column:
    """Compute an inclusive prefix scan of an array with ``combine``, by default a cumulative sum.

    Each pass doubles the range that an element covers. This takes O(n log n) time, whereas appending to an
    accumulator array would take O(n^2).
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda x, i: F.when(
                i >= stride, combine(F.get(acc, i - stride), x)
            ).otherwise(x),
        )

    def scan(array: Column) -> Column:
        exponents = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )
        return F.aggregate(exponents, array, scan_step)

    return let(values, scan)
