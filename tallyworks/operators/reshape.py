"""Operators for selecting, deriving, filtering and reshaping columns and rows."""

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from tallyworks.functions.columns import (
    ColumnOrName,
    all_of,
    as_column,
    first_match,
    is_true,
    quoted,
)
from tallyworks.functions.strings import snake_case
from tallyworks.operators.ranking import top_k
from tallyworks.plans.bounded import distinct_values
from tallyworks.plans.parallel import spread

ALL = "All"
MAX_PIVOT_COLUMNS = 10_000
COPIES_PER_CHUNK = 4_096


def column_names(
    df: DataFrame,
    names: Sequence[str] | None = None,
    pattern: str | None = None,
    dtype: type[DataType] | tuple[type[DataType], ...] = DataType,
    drop: Sequence[str] = (),
) -> list[str]:
    """Return the column names matching all criteria, in ``names`` order if given and schema order otherwise."""
    return [
        name
        for name in (df.columns if names is None else names)
        if name not in drop
        and re.search(pattern or "", name)
        and isinstance(df.schema[name].dataType, dtype)
    ]


def select_columns(
    df: DataFrame,
    rename: Mapping[str, str] | None = None,
    tidy: bool = False,
    **criteria: object,
) -> DataFrame:
    """Select columns via ``column_names``, apply ``rename``, and convert the rest to snake case if ``tidy`` is set."""
    new_names = {
        name: snake_case(name) if tidy else name for name in df.columns
    } | dict(rename or {})
    return df.select(
        *[
            F.col(quoted(name)).alias(new_names[name])
            for name in column_names(df, **criteria)
        ]
    )


def derive(
    df: DataFrame,
    exprs: Mapping[str, Column | str] | None = None,
    across: Sequence[str] = (),
    function: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add columns in order, so each can reference earlier ones, then apply ``function`` to the ``across`` columns."""
    for name, expression in (exprs or {}).items():
        df = df.withColumn(
            name, F.expr(expression) if isinstance(expression, str) else expression
        )
    return df.withColumns({name: function(F.col(quoted(name))) for name in across})


def filter_rows(
    df: DataFrame, *predicates: Column | str, keep: bool = True
) -> DataFrame:
    """Keep the rows that satisfy all predicates, given as columns or SQL strings.

    With ``keep=False``, matching rows are removed instead. Unlike SQL ``NOT``, this keeps rows where the condition
    evaluates to null.
    """
    condition = all_of(
        F.expr(predicate) if isinstance(predicate, str) else predicate
        for predicate in predicates
    )
    return df.filter(condition if keep else ~is_true(condition))


def facet_filter(
    df: DataFrame,
    selections: Mapping[str, object],
    ranges: Mapping[str, tuple[object, object]] | None = None,
) -> DataFrame:
    """Apply dashboard-style filters. Each selection is a value, a list of values, or ``ALL`` to skip that filter.

    Range bounds are inclusive, and either may be None for an open-ended range.
    """
    predicates = []
    for name, selection in selections.items():
        values = (
            list(selection)
            if isinstance(selection, list | tuple | set)
            else [selection]
        )
        if ALL not in values:
            predicates.append(F.col(name).isin(values))
    for name, (lower, upper) in (ranges or {}).items():
        if lower is not None:
            predicates.append(F.col(name) >= lower)
        if upper is not None:
            predicates.append(F.col(name) <= upper)
    return df.filter(all_of(predicates))


def compute_null_fractions(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute the fraction of nulls in each column in a single aggregation."""
    fractions_df = df.groupBy().agg(
        F.count("*"), *[F.expr(f"avg(int({quoted(name)} IS NULL))") for name in columns]
    )
    return {
        name: fraction or 0.0
        for name, fraction in zip(columns, fractions_df.first()[1:])
    }


def drop_missing(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    max_null_share: float | None = None,
) -> DataFrame:
    """Drop rows with a null in ``columns`` or, if ``max_null_share`` is set, columns whose null fraction exceeds it."""
    columns = df.columns if columns is None else columns
    if max_null_share is None:
        return df.dropna(subset=[quoted(name) for name in columns])
    return df.drop(
        *[
            name
            for name, share in compute_null_fractions(df, columns).items()
            if share > max_null_share
        ]
    )


def replace_missing(
    df: DataFrame,
    sentinels: Mapping[str, Sequence[object]] | None = None,
    fill: Mapping[str, object] | None = None,
) -> DataFrame:
    """Replace each column's sentinel values with null, then fill nulls with a constant or a column expression."""
    null_exprs = {
        name: F.when(~F.col(name).isin(*values), F.col(name))
        for name, values in (sentinels or {}).items()
    }
    fill_exprs = {
        name: F.coalesce(name, F.lit(value)) for name, value in (fill or {}).items()
    }
    return df.withColumns(null_exprs).withColumns(fill_exprs)


def recode(
    df: DataFrame,
    columns: Sequence[str],
    mapping: Mapping[object, object],
    default: object = ...,
) -> DataFrame:
    """Replace values using a small mapping. Unmapped values become ``default`` if given, or are left unchanged."""

    def apply_mapping(value: Column) -> Column:
        rules = [(new, value.eqNullSafe(old)) for old, new in mapping.items()]
        return first_match(rules, value if default is ... else default)

    return derive(df, across=columns, function=apply_mapping)


def dedupe(
    df: DataFrame, keys: Sequence[str] = (), order: Sequence[str] = ()
) -> DataFrame:
    """Drop duplicate rows or, if ``keys`` is given, keep the first row per key according to ``order``.

    Each task deduplicates locally before the shuffle, which limits skew from hot keys.
    """
    return top_k(df, keys, order or keys, 1) if keys else df.distinct()


def pivot_wider(
    df: DataFrame,
    ids: Sequence[str],
    names: str,
    values: ColumnOrName,
    agg: Callable[[ColumnOrName], Column] = F.sum,
    fill: object = None,
    header: Callable[[object], str] = str,
    levels: Sequence[object] | None = None,
) -> DataFrame:
    """Pivot to one column per level of ``names``, named by ``header``. ``levels`` defaults to the distinct values."""
    levels = (
        distinct_values(df, names, MAX_PIVOT_COLUMNS)
        if levels is None
        else list(levels)
    )
    headers = [header(level) for level in levels]
    wide_df = (
        df.groupBy(*ids).pivot(names, levels).agg(agg(values)).toDF(*ids, *headers)
    )
    return (
        wide_df
        if fill is None
        else derive(
            wide_df, across=headers, function=lambda c: F.coalesce(c, F.lit(fill))
        )
    )


def pivot_longer(
    df: DataFrame,
    ids: Sequence[str],
    columns: Sequence[str],
    names: str = "name",
    values: str = "value",
    dtype: str | None = None,
) -> DataFrame:
    """Unpivot to one row per input row and column, including nulls. ``dtype`` casts the columns to a common type."""
    value_exprs = [
        f"CAST({quoted(name)} AS {dtype}) AS {quoted(name)}" if dtype else quoted(name)
        for name in columns
    ]
    id_cols = [quoted(name) for name in ids]
    return df.selectExpr(*id_cols, *value_exprs).unpivot(
        id_cols, [quoted(name) for name in columns], names, values
    )


def uncount(
    df: DataFrame, weight: ColumnOrName, index_col: str | None = None
) -> DataFrame:
    """Repeat each row ``weight`` times, numbering the copies from 1 in ``index_col`` if given.

    Copies are generated in chunks that are repartitioned first, so a very large weight is split across many tasks.
    """
    num_copies = as_column(weight).cast("bigint")
    chunk_start = F.explode(F.sequence(F.lit(1), num_copies, F.lit(COPIES_PER_CHUNK)))
    chunks_df = spread(df.filter(num_copies > 0).withColumn("_start", chunk_start))
    copy_number = F.explode(
        F.sequence(
            "_start", F.least(F.col("_start") + COPIES_PER_CHUNK - 1, num_copies)
        )
    )
    return chunks_df.withColumn(index_col or "_copy", copy_number).drop(
        "_start", "_copy"
    )


def cross_grid(df: DataFrame, **values: Sequence[object]) -> DataFrame:
    """Expand each row by the Cartesian product of small value lists, without a join or a shuffle."""
    for name, choices in values.items():
        df = df.withColumn(name, F.explode(F.lit(list(choices))))
    return df


def unnest(df: DataFrame, column: str, outer: bool = True) -> DataFrame:
    """Flatten a struct into columns or explode an array into rows. ``outer`` keeps rows with null or empty arrays."""
    if isinstance(df.schema[column].dataType, ArrayType):
        df = df.withColumn(
            column, F.explode_outer(column) if outer else F.explode(column)
        )
    if not isinstance(df.schema[column].dataType, StructType):
        return df
    return df.select(
        *[quoted(name) + (".*" if name == column else "") for name in df.columns]
    )


def to_json_records(df: DataFrame, column: str = "json") -> DataFrame:
    """Serialise each row, including nested fields, to a JSON string."""
    return df.select(F.to_json(F.struct("*")).alias(column))


def from_json_records(df: DataFrame, column: str, schema: str) -> DataFrame:
    """Parse a JSON string column and replace it with the fields of ``schema``. Malformed JSON yields null fields."""
    return unnest(df.withColumn(column, F.from_json(column, schema)), column)
