"""Helpers for column references, quoting, sort orders and conditions."""

import math
import numbers
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote an identifier with backticks so Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value: str | float | None) -> str:
    """Format a value as a SQL literal without losing precision. None, NaN and infinity become null."""
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, numbers.Integral):
        return f"({value}L)"
    if value is None or not math.isfinite(value):
        return "CAST(NULL AS DOUBLE)"
    return f"({float(value)!r}D)"


def linear_sql(
    terms: Sequence[str], weights: Iterable[float], intercept: float = 0.0
) -> str:
    """Build the SQL expression ``intercept + sum(weight * term)``, where each term is a SQL expression."""
    products = [
        f"{sql_literal(float(weight))} * ({term})"
        for term, weight in zip(terms, weights, strict=True)
    ]
    return " + ".join([sql_literal(float(intercept)), *products])


def sort_order(order: Sequence[str]) -> list[Column]:
    """Convert column names to sort keys. A leading ``-`` means descending, and nulls always sort last."""
    return [
        F.desc_nulls_last(name[1:]) if name.startswith("-") else F.asc_nulls_last(name)
        for name in order
    ]


def sort_column_names(order: Sequence[str]) -> list[str]:
    """Return the column names in a sort order without their ``-`` prefixes."""
    return [name.removeprefix("-") for name in order]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Empty input evaluates to true."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Empty input evaluates to false."""
    return reduce(or_, conditions, F.lit(False))


def is_true(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))


def first_match(
    rules: Iterable[tuple[object, Column]], default: object = None
) -> Column:
    """Return the label of the first matching ``(label, condition)`` rule. Null conditions are treated as false."""
    case_expr = None
    for label, condition in rules:
        case_expr = (
            F.when(condition, label)
            if case_expr is None
            else case_expr.when(condition, label)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)
