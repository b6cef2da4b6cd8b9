"""Wrappers for user-defined Python and pandas functions, for logic that Spark's built-ins cannot express."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.functions.columns import quoted
from tallyworks.plans.parallel import spread

MAX_GROUP_ROWS = 5_000_000


def map_columns(
    df: DataFrame,
    columns: Sequence[str],
    func: Callable[..., pd.Series],
    dtype: str,
    name: str | None = None,
) -> DataFrame:
    """Apply a vectorised function to each of ``columns`` in place or, given ``name``, to all to derive a new column."""

    @F.pandas_udf(dtype)
    def apply(batch: pd.DataFrame) -> pd.Series:
        return func(*[values for _, values in batch.items()])

    if name:
        return df.withColumn(name, apply(F.struct(*columns)))
    return df.withColumns({column: apply(F.struct(column)) for column in columns})


def expand_rows(
    df: DataFrame,
    columns: Sequence[str],
    func: Callable[..., Iterable[Sequence] | None],
    schema: str,
    keep_empty: bool = False,
) -> DataFrame:
    """Apply ``func`` to ``columns`` as a UDTF, repeating the row for each ``schema`` tuple it returns or yields.

    The function is called once per row, with nulls passed as None, and no shuffle is needed. Rows with no output are
    dropped or, with ``keep_empty``, kept once with nulls. Output columns replace input columns of the same name.
    """
    output_schema = StructType.fromDDL(schema).toNullable()
    fallback_rows = [(None,) * len(output_schema)] if keep_empty else []

    class ExpandRowsUDTF:
        def eval(self, *values: object) -> Iterator[tuple]:
            rows = iter(func(*values) or ())
            first = next(rows, None)
            yield from (
                fallback_rows if first is None else map(tuple, chain([first], rows))
            )

    arguments = [F.col(quoted(name)).outer() for name in columns]
    udtf_df = F.udtf(ExpandRowsUDTF, returnType=output_schema, useArrow=False)(
        *arguments
    )
    expanded = df.lateralJoin(
        udtf_df.toDF(*[f"_new{index}" for index in range(len(output_schema))])
    )
    output_cols = [
        F.col(f"_new{index}").alias(name)
        for index, name in enumerate(output_schema.names)
    ]
    return expanded.select(
        *map(quoted, df.drop(*output_schema.names).columns), *output_cols
    )


def apply_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    order: Sequence[str] = (),
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Apply a pandas function to each group, sorted ascending by ``order``, and return the results with their keys.

    Each group must fit in memory. A group larger than ``max_rows`` fails the job with an error that includes its key,
    before it can exhaust executor memory.
    """
    key_cols, sort_cols = list(keys), list(order)

    def process_group(
        key: tuple, batches: Iterator[pd.DataFrame]
    ) -> Iterator[pd.DataFrame]:
        buffer, row_count = [], 0
        for batch in batches:
            buffer.append(batch)
            row_count += len(batch)
            if row_count > max_rows:
                raise ValueError(
                    f"the group {key} has more than {max_rows:,} rows; aggregate it first"
                )
        pdf = pd.concat(buffer).sort_values(sort_cols).reset_index(drop=True)
        yield func(pdf).assign(**dict(zip(key_cols, key)))

    output_schema = StructType(
        [*df.select(*keys).schema.toNullable(), *StructType.fromDDL(schema)]
    )
    return spread(df, *keys).groupBy(*keys).applyInPandas(process_group, output_schema)


def aggregate_with(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pd.DataFrame], Mapping[str, object]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Aggregate each group to one row with a function returning named values. See ``apply_groups`` for size limits."""
    return apply_groups(df, keys, lambda pdf: pd.DataFrame([func(pdf)]), schema, order)
