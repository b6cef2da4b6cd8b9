"""Readers and writers for delimited text: typed extracts, directories of files and ragged machine logs.

Empty fields and the optional ``null`` marker are read as null. Strings that match the marker are escaped with a
backslash on write and unescaped on read. ``multiline`` allows line breaks inside quotes, but makes files
non-splittable, so each is read by a single task.
"""

import csv
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StringType, StructField, StructType

from tallyworks.functions.columns import ColumnOrName, quoted
from tallyworks.functions.strings import snake_case
from tallyworks.plans.bounded import collect_bounded, create_local_dataframe

MAX_FILES = 1_000_000
# Without a null marker Spark reads empty strings as null, so use a Unicode noncharacter that should not occur in data.
_NULL_SENTINEL = "\ufdd0"


def csv_options(sep: str = ",", null: str | None = "NA") -> dict[str, str]:
    """Return CSV options that round-trip commas, quotes, surrounding whitespace and empty strings."""
    return {
        "sep": sep,
        "nullValue": _NULL_SENTINEL if null is None else null,
        "escape": '"',
        "encoding": "UTF-8",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def _replace_in_string_columns(
    df: DataFrame, pattern: str, replacement: str
) -> DataFrame:
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {
            name: F.regexp_replace(quoted(name), pattern, replacement)
            for name in string_cols
        }
    )


def escape_null_marker(df: DataFrame, null: str | None = "NA") -> DataFrame:
    """Prepend a backslash to strings consisting of zero or more backslashes followed by the null marker."""
    return (
        _replace_in_string_columns(df, rf"\A\\*\Q{null}\E\z", r"\\$0") if null else df
    )


def _unescape_null_marker(df: DataFrame, null: str | None) -> DataFrame:
    return (
        _replace_in_string_columns(df, rf"\A\\(\\*\Q{null}\E)\z", "$1") if null else df
    )


def cast_columns(schema: StructType, decimal: str = ".") -> list[Column]:
    """Return casts from string columns to the schema's types, using ``decimal`` as the decimal separator."""
    columns = []
    for field in schema:
        text = F.col(quoted(field.name))
        if decimal != "." and isinstance(field.dataType, FractionalType):
            text = F.translate(text, decimal, ".")
        columns.append(text.cast(field.dataType).alias(field.name))
    return columns


def source_file_name() -> Column:
    """Return the URL-decoded name of each row's source file."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )


def _drop_leading_records(raw_df: DataFrame, count: int) -> DataFrame:
    """Drop the first ``count`` records of each file during the scan, keeping files splittable and avoiding a shuffle."""

    def skip_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_file_id, rows_seen = None, 0
        for batch in batches:
            file_ids = batch["_file"].to_numpy()
            boundaries = [
                0,
                *(np.flatnonzero(file_ids[1:] != file_ids[:-1]) + 1),
                len(file_ids),
            ]
            for start, stop in zip(boundaries, boundaries[1:]):
                if file_ids[start] != current_file_id:
                    current_file_id, rows_seen = file_ids[start], 0
                data_start = (
                    start + max(count - rows_seen, 0) if current_file_id else start
                )
                rows_seen += stop - start
                if data_start < stop:
                    yield batch.slice(data_start, stop - data_start).drop_columns(
                        "_file"
                    )

    first_block_file_id = F.when(
        F.col("_metadata.file_block_start") == 0, F.xxhash64("_metadata.file_path")
    ).otherwise(0)
    return raw_df.withColumn("_file", first_block_file_id).mapInArrow(
        skip_records, raw_df.schema
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    *,
    sep: str = ",",
    decimal: str = ".",
    null: str | None = "NA",
    skip: int = 0,
    columns: Sequence[str] | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read delimited files, skipping ``skip`` non-empty title lines before each file's header.

    Without a ``schema`` the types are inferred, which costs an extra pass.
    """
    reader = spark.read.options(**csv_options(sep, null), multiLine=multiline)
    if schema is None:
        if skip or decimal != ".":
            raise ValueError("title lines and decimal commas need a declared schema")
        df = reader.csv(path, header=True, inferSchema=True)
    else:
        target_schema = StructType.fromDDL(schema)
        string_schema = StructType(
            [StructField(name, StringType()) for name in target_schema.names]
        )
        raw_df = reader.csv(path, schema=string_schema, header=not skip)
        df = (_drop_leading_records(raw_df, skip + 1) if skip else raw_df).select(
            *cast_columns(target_schema, decimal)
        )
    return _unescape_null_marker(
        df.select(*map(quoted, columns)) if columns else df, null
    )


def read_as_text(
    spark: SparkSession, path: str, sep: str = ",", multiline: bool = False
) -> DataFrame:
    """Read all columns as raw strings with their original names. All files must have the same header."""
    return spark.read.options(**csv_options(sep, None)).csv(
        path, header=True, enforceSchema=False, multiLine=multiline
    )


def _group_files_by_header(
    spark: SparkSession, path: str, sep: str
) -> dict[tuple[str, ...], list[str]]:
    """Group the files in a directory or glob by header, normalized to snake case."""
    lines_df = spark.read.text(path).filter(
        "_metadata.file_block_start = 0 AND trim(value) != ''"
    )
    numbered_df = lines_df.select(
        "_metadata.file_path", "value", F.monotonically_increasing_id().alias("number")
    )
    headers = numbered_df.groupBy("file_path").agg(F.min_by("value", "number"))
    files_by_header = defaultdict(list)
    for file_path, header in collect_bounded(headers, MAX_FILES, "files"):
        files_by_header[
            tuple(map(snake_case, next(csv.reader([header], delimiter=sep))))
        ].append(file_path)
    return files_by_header


def read_csv_by_name(
    spark: SparkSession,
    path: str,
    schema: str,
    file_column: str = "file_name",
    sep: str = ",",
    null: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Union the CSV files in a directory or glob by column name, and add each row's source file name.

    Each file's headers are normalized to snake case and matched to ``schema`` by name, so header formatting and column
    order may differ between files. Extra columns are ignored; a missing column raises ``ValueError``.
    """
    target_schema = StructType.fromDDL(schema)
    files_by_header = _group_files_by_header(spark, path, sep)
    reader = spark.read.options(
        **csv_options(sep, null), multiLine=multiline, header=True
    )

    def read_file_group(names: tuple[str, ...]) -> DataFrame:
        if missing := [name for name in target_schema.names if name not in names]:
            raise ValueError(
                f"{files_by_header[names][0]} lacks the columns {', '.join(missing)}"
            )
        raw_df = reader.csv(
            path, schema=", ".join(f"_{index} string" for index in range(len(names)))
        )
        group_df = (
            raw_df.filter(F.col("_metadata.file_path").isin(files_by_header[names]))
            if len(files_by_header) > 1
            else raw_df
        )
        aliased_cols = [
            F.col(f"_{names.index(name)}").alias(name) for name in target_schema.names
        ]
        return group_df.select(
            *aliased_cols, source_file_name().alias(file_column)
        ).select(*cast_columns(target_schema), file_column)

    empty_df = create_local_dataframe(
        spark, [], f"{schema}, {quoted(file_column)} string"
    )
    return _unescape_null_marker(
        reduce(DataFrame.union, map(read_file_group, files_by_header), empty_df), null
    )


def split_ragged(
    df: DataFrame, line: ColumnOrName, positions: Mapping[str, int], sep: str = ","
) -> DataFrame:
    """Split each line, adding its field count as ``fields`` and the trimmed values at the 1-based ``positions``.

    Quotes are treated as literal characters, so a malformed line cannot consume the next. Missing fields are null.
    """
    field_cols = {
        name: F.trim(F.get("_parts", position - 1))
        for name, position in positions.items()
    }
    split_df = df.withColumn("_parts", F.split(line, re.escape(sep)))
    return split_df.withColumns({"fields": F.size("_parts"), **field_cols}).drop(
        "_parts"
    )


def read_ragged(
    spark: SparkSession, path: str, positions: Mapping[str, int], sep: str = ","
) -> tuple[DataFrame, DataFrame]:
    """Read logs with variable field counts. Return the rows with all requested positions, and the rows too short."""
    lines_df = spark.read.text(path).select(
        source_file_name().alias("file_name"), F.col("value").alias("raw_line")
    )
    parsed_df = split_ragged(lines_df, "raw_line", positions, sep)
    is_complete = F.col("fields") >= max(positions.values())
    return parsed_df.filter(is_complete).drop("raw_line"), parsed_df.filter(
        ~is_complete
    )


def format_decimal_columns(df: DataFrame, decimal: str) -> DataFrame:
    """Format fractional columns as strings with the given decimal separator."""
    fractional_cols = [
        field.name for field in df.schema if isinstance(field.dataType, FractionalType)
    ]
    return df.withColumns(
        {
            name: F.translate(F.col(quoted(name)).cast("string"), ".", decimal)
            for name in fractional_cols
        }
    )


def write_delimited(
    df: DataFrame,
    path: str,
    *,
    headers: Mapping[str, str] | None = None,
    sep: str = ",",
    decimal: str = ".",
    null: str = "NA",
) -> None:
    """Write delimited files with header rows, overwriting ``path``. ``headers`` selects and renames columns."""
    if headers:
        df = df.select(*[F.col(name).alias(header) for name, header in headers.items()])
    if decimal != ".":
        df = format_decimal_columns(df, decimal)
    escape_null_marker(df, null).write.options(**csv_options(sep, null)).csv(
        path, mode="overwrite", header=True
    )
