"""Numeric expressions that return null for undefined results, regardless of ANSI mode."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName, as_column, first_match


def positive(column: ColumnOrName) -> Column:
    """Return the value if it is positive, otherwise null."""
    return F.when(as_column(column) > 0, as_column(column))


def clip_upper(column: ColumnOrName, upper_bound: float) -> Column:
    """Cap values at ``upper_bound``. Unlike ``least``, this preserves nulls."""
    return F.when(as_column(column) > upper_bound, upper_bound).otherwise(
        as_column(column)
    )


def logit(probability: ColumnOrName) -> Column:
    """Convert a probability to log-odds; null at 0 and 1."""
    return F.log(F.try_divide(probability, 1 - as_column(probability)))


def expit(log_odds: ColumnOrName) -> Column:
    """Convert log-odds to a probability using the logistic sigmoid."""
    return 1 / (1 + F.exp(-as_column(log_odds)))


def round_significant(column: ColumnOrName, digits: int) -> Column:
    """Round to ``digits`` significant digits using half-even rounding."""
    value = as_column(column)
    decimal_places = digits - 1 - F.floor(F.log10(F.abs(value)))
    scale = F.pow(10.0, F.abs(decimal_places))
    return (
        F.when(value == 0, 0.0)
        .when(decimal_places >= 0, F.rint(value * scale) / scale)
        .otherwise(F.rint(value / scale) * scale)
    )


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Apply ceiling division to a non-negative integer column."""
    padded = dividend + (divisor - 1)
    return ((padded - padded % divisor) / divisor).cast("bigint")


def bucket(
    column: ColumnOrName,
    breaks: Sequence[float],
    labels: Sequence[object],
    closed: str = "left",
) -> Column:
    """Assign values to labelled bins with edges at ``breaks``.

    Requires one more label than breaks. ``closed`` selects the inclusive side of each bin. Nulls are preserved.
    """
    if len(labels) != len(breaks) + 1 or closed not in ("left", "right"):
        raise ValueError(
            "bucket needs one more label than breaks, and ranges closed on the 'left' or 'right'"
        )
    value = as_column(column)
    conditions = [
        value < edge if closed == "left" else value <= edge for edge in breaks
    ]
    return first_match(zip(labels, [*conditions, value.isNotNull()]))
