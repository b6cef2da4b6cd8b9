"""Readers for zip archives and xlsx workbooks. Files are distributed across tasks, which stream their rows."""

import io
import posixpath
import re
import zipfile
from collections.abc import Callable, Iterator
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tallyworks.functions.columns import quoted
from tallyworks.sources.delimited import cast_columns

ROWS_PER_BATCH = 10_000
# Excel's worksheet row limit and the epoch for its serial dates.
MAX_SHEET_ROWS = 1_048_576
EXCEL_EPOCH = "1899-12-30 00:00:00"


def _read_archives(
    spark: SparkSession,
    path: str,
    names: list[str],
    read_batches: Callable[[zipfile.ZipFile], Iterator[pa.RecordBatch]],
) -> DataFrame:
    """Apply ``read_batches`` to every zip archive under ``path`` and return one DataFrame of string columns."""

    def extract_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                with zipfile.ZipFile(io.BytesIO(content.as_py())) as archive:
                    yield from read_batches(archive)

    files_df = spark.read.format("binaryFile").load(path).select("content")
    return files_df.mapInArrow(
        extract_archives,
        StructType([StructField(name, StringType()) for name in names]),
    )


def read_zipped_csv(
    spark: SparkSession,
    path: str,
    member: str,
    schema: str,
    sep: str = ",",
    null: str = "NA",
) -> DataFrame:
    """Read the CSV ``member`` of every archive in a directory or glob. Its header must include all schema columns."""
    target_schema = StructType.fromDDL(schema)
    names = list(target_schema.names)

    def read_batches(archive: zipfile.ZipFile) -> Iterator[pa.RecordBatch]:
        parse_options = csv.ParseOptions(delimiter=sep, newlines_in_values=True)
        convert_options = csv.ConvertOptions(
            column_types=dict.fromkeys(names, pa.string()),
            include_columns=names,
            null_values=["", null],
            strings_can_be_null=True,
            quoted_strings_can_be_null=False,
        )
        with archive.open(member) as stream:
            yield from csv.open_csv(
                stream,
                csv.ReadOptions(use_threads=False),
                parse_options,
                convert_options,
            )

    return _read_archives(spark, path, names, read_batches).select(
        *cast_columns(target_schema)
    )


def _iter_elements(
    workbook: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Yield the XML elements matching ``tag`` from a workbook part, clearing each after use to free memory."""
    with workbook.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith("}" + tag):
                yield element
                element.clear()


def _find_sheet_part(workbook: zipfile.ZipFile, sheet: str) -> str:
    relationships = _iter_elements(
        workbook, "xl/_rels/workbook.xml.rels", "Relationship"
    )
    targets = {rel.get("Id"): rel.get("Target") for rel in relationships}
    for entry in _iter_elements(workbook, "xl/workbook.xml", "sheet"):
        if entry.get("name") == sheet:
            rel_id = next(
                value for name, value in entry.items() if name.endswith("}id")
            )
            return posixpath.join("xl", targets[rel_id]).lstrip("/")
    raise KeyError(f"a workbook has no sheet named {sheet!r}")


def _extract_rich_text(element: ElementTree.Element) -> str:
    return "".join(
        run.text or "" for run in element.findall("{*}t") + element.findall("{*}r/{*}t")
    )


def _get_cell_text(cell: ElementTree.Element, shared_strings: list[str]) -> str | None:
    namespace = cell.tag.removesuffix("c")
    cell_type = cell.get("t")
    if cell_type == "inlineStr":
        return _extract_rich_text(cell.find(namespace + "is"))
    value = cell.findtext(namespace + "v")
    if not value or cell_type == "e":
        return None
    return shared_strings[int(value)] if cell_type == "s" else value


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = 26 * number + ord(letter) - ord("A") + 1
    return number


def _iter_sheet_rows(
    workbook: zipfile.ZipFile, sheet: str, columns: range, rows: range
) -> Iterator[list[str | None]]:
    """Yield each row of a cell range as strings, skipping empty rows."""
    strings_part = "xl/sharedStrings.xml"
    shared_strings = (
        list(map(_extract_rich_text, _iter_elements(workbook, strings_part, "si")))
        if strings_part in workbook.namelist()
        else []
    )
    row_number = 0
    for row in _iter_elements(workbook, _find_sheet_part(workbook, sheet), "row"):
        row_number = int(row.get("r", row_number + 1))
        if row_number not in rows:
            continue
        column_number, text_by_column = 0, {}
        for cell in row:
            column_number = _parse_column_number(cell.get("r", "")) or column_number + 1
            text_by_column[column_number] = _get_cell_text(cell, shared_strings)
        values = [text_by_column.get(column) for column in columns]
        if values.count(None) < len(values):
            yield values


def _cast_cell(field: StructField) -> Column:
    """Cast cell text to the field's type. Excel stores all numbers as floats, and dates as days since its epoch."""
    value = F.col(quoted(field.name))
    if isinstance(field.dataType, DateType | TimestampType | TimestampNTZType):
        elapsed_ms = F.rint(value.try_cast("double") * 86_400_000).cast("bigint")
        serial_timestamp = F.timestamp_add(
            "MILLISECOND", elapsed_ms, F.lit(EXCEL_EPOCH).cast("timestamp_ntz")
        )
        value = F.coalesce(serial_timestamp, value.cast("timestamp_ntz"))
    elif isinstance(field.dataType, IntegralType):
        value = value.cast("decimal(38, 0)")
    return value.cast(field.dataType).alias(field.name)


def read_workbooks(
    spark: SparkSession, path: str, sheet: str, cell_range: str, schema: str
) -> DataFrame:
    """Read a range of data cells, such as ``B3:E40`` or the open-ended ``B3:E``, from a sheet of every workbook."""
    target_schema = StructType.fromDDL(schema)
    names = list(target_schema.names)
    range_match = re.fullmatch(r"([A-Z]+)([0-9]+):([A-Z]+)([0-9]*)", cell_range)
    if range_match is None:
        raise ValueError(f"not a cell range: {cell_range!r}")
    columns = range(
        _parse_column_number(range_match[1]), _parse_column_number(range_match[3]) + 1
    )
    rows = range(int(range_match[2]), int(range_match[4] or MAX_SHEET_ROWS) + 1)
    if len(columns) != len(names):
        raise ValueError(
            f"{cell_range} is {len(columns)} columns wide, but {len(names)} are declared"
        )

    def read_batches(workbook: zipfile.ZipFile) -> Iterator[pa.RecordBatch]:
        records = _iter_sheet_rows(workbook, sheet, columns, rows)
        while batch := list(islice(records, ROWS_PER_BATCH)):
            yield pa.record_batch(
                [pa.array(values, pa.string()) for values in zip(*batch)], names
            )

    return _read_archives(spark, path, names, read_batches).select(
        *map(_cast_cell, target_schema)
    )
