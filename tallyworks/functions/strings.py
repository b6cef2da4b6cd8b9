"""Helpers for cleaning, splitting and formatting short strings."""

import re
from collections.abc import Sequence
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName, any_of, as_column

PLAIN_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
NUMBER_PATTERN = r"\A\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*\z"


def snake_case(name: str) -> str:
    """Convert a column name to snake case: ``'Area Code'`` and ``'areaCode'`` both become ``'area_code'``."""
    underscored = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name)
    return re.sub(r"[\W_]+", "_", underscored).strip("_").lower()


def blank_to_null(column: ColumnOrName) -> Column:
    """Trim leading and trailing spaces and convert empty strings to null."""
    return F.nullif(F.trim(column), F.lit(""))


def contains_any(column: ColumnOrName, substrings: Sequence[str]) -> Column:
    """Check whether a string contains any of the given literal substrings."""
    return any_of(as_column(column).contains(substring) for substring in substrings)


def normalise_category(column: ColumnOrName, missing_label: str = "missing") -> Column:
    """Lowercase a category and join its alphanumeric runs with ``_``. Nulls and blanks become ``missing_label``."""
    normalised = F.btrim(
        F.regexp_replace(F.lower(column), r"[^\p{L}\p{Nd}]+", "_"), F.lit("_")
    )
    return F.coalesce(F.nullif(normalised, F.lit("")), F.lit(missing_label))


def parse_number(column: ColumnOrName, pattern: str = NUMBER_PATTERN) -> Column:
    """Parse strings matching ``pattern`` as doubles. Other values, including ``NaN`` and ``Infinity``, become null."""
    return F.when(
        as_column(column).rlike(pattern), as_column(column).try_cast("double")
    )


def split_into(
    column: ColumnOrName, separator: str, names: Sequence[str]
) -> dict[str, Column]:
    """Split a string into named columns for ``withColumns``. Missing parts are null and extra parts are ignored."""
    parts = F.split(column, re.escape(separator))
    return {name: F.get(parts, index) for index, name in enumerate(names)}


def interpolate(template: str) -> Column:
    """Fill ``{column}`` or ``{column:05d}`` placeholders with row values; null if any referenced column is null."""
    parts = []
    for literal_text, name, format_spec, _ in Formatter().parse(template):
        parts.append(F.lit(literal_text))
        if name and format_spec:
            parts.append(
                F.when(
                    F.col(name).isNotNull(), F.format_string(f"%{format_spec}", name)
                )
            )
        elif name:
            parts.append(F.col(name).cast("string"))
    return F.concat(*parts)


def format_metric(column: ColumnOrName, kind: str, currency: str = "$") -> Column:
    """Format a number for reports. ``kind`` is ``currency``, ``percent``, ``decimal``, ``integer`` or ``year``."""
    value = as_column(column)
    match kind:
        case "currency":
            return F.concat(
                F.when(value < 0, "-").otherwise(""),
                F.lit(currency),
                F.format_number(F.abs(value), 2),
            )
        case "percent":
            return F.concat(F.format_number(value * 100, 1), F.lit("%"))
        case "decimal":
            return F.format_number(value, 1)
        case "integer":
            return F.format_number(value, 0)
        case "year":
            return F.bround(value).cast("bigint").cast("string")
    raise ValueError(f"unknown kind of metric: {kind!r}")
