"""Aggregate expressions that handle constant columns exactly.

Merging partial means introduces floating-point error in Spark's variance, which can turn an undefined statistic into
a very large value. These expressions detect constant columns by comparing the minimum and maximum instead.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName, as_column


def has_multiple_values(column: ColumnOrName) -> Column:
    """Check whether a group has at least two distinct non-null values."""
    return F.min(column) < F.max(column)


def sample_variance(column: ColumnOrName) -> Column:
    """Compute the sample variance: 0 for a constant group, null for fewer than two values."""
    return F.when(has_multiple_values(column), F.var_samp(column)).when(
        F.count(column) > 1, 0.0
    )


def sample_sd(column: ColumnOrName) -> Column:
    """Compute the sample standard deviation: 0 for a constant group, null for fewer than two values."""
    return F.sqrt(sample_variance(column))


def sample_skewness(column: ColumnOrName) -> Column:
    """Compute the third central moment divided by the cubed sample standard deviation; null for a constant group."""
    count = F.count(column)
    return F.when(
        has_multiple_values(column),
        F.skewness(column) * F.pow((count - 1) / count, 1.5),
    )


def weighted_mean(column: ColumnOrName, weight: ColumnOrName) -> Column:
    """Compute the weighted mean of the non-null values."""
    value = as_column(column)
    weight = as_column(weight)
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def pearson(
    x: ColumnOrName, y: ColumnOrName, window: WindowSpec | None = None
) -> Column:
    """Compute the Pearson correlation of non-null pairs in a group or window; null if either column is constant."""
    x, y = F.when(as_column(y).isNotNull(), as_column(x)), F.when(
        as_column(x).isNotNull(), as_column(y)
    )
    covariance = F.covar_pop(x, y)
    x_sd = F.stddev_pop(x)
    y_sd = F.stddev_pop(y)
    if window is not None:
        return F.try_divide(
            covariance.over(window), x_sd.over(window) * y_sd.over(window)
        )
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.try_divide(covariance, x_sd * y_sd),
    )


def out_of_fold_sums(value: Column, num_folds: int) -> Column:
    """Return an array of training-set sums of ``value``, one per held-out ``fold`` (1-based), in a single pass."""
    return F.array(
        *[
            F.sum(F.when(F.col("fold") != fold, value).otherwise(0))
            for fold in range(1, num_folds + 1)
        ]
    )
