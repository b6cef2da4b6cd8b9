"""Grouped operations: joining aggregates back, salting skewed keys and applying NumPy functions to bounded groups."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.functions.columns import quoted
from tallyworks.functions.draws import choice
from tallyworks.functions.numeric import ceil_div
from tallyworks.plans.lineage import materialize
from tallyworks.plans.parallel import spread, copartition

Arrays = Mapping[str, np.ndarray]
TILE_KEYS = ("_left_part", "_right_part")
ROWS_PER_GROUP_BATCH = 250_000


def join_group_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``summary``, which has one row per group, onto ``df`` using null-safe key equality.

    Unlike a window over the group, this join can be broadcast or split when a key is skewed. A plain equi-join
    directly on the summary's aggregate could not be split either; null-safe keys force a separate shuffle of the
    summary. With no keys, the summary is added as a scalar subquery.
    """
    value_columns = [quoted(name) for name in summary.columns if name not in keys]
    if not keys:
        with_summary = df.withColumn(
            "_summary", summary.select(F.struct(*value_columns)).scalar()
        )
        return with_summary.select(*map(quoted, df.columns), "_summary.*")
    aliases = {key: f"_key{index}" for index, key in enumerate(keys)}
    aliased_summary = summary.selectExpr(
        *[f"{quoted(key)} AS {alias}" for key, alias in aliases.items()], *value_columns
    )
    join_condition = F.expr(
        " AND ".join(f"{quoted(key)} <=> {alias}" for key, alias in aliases.items())
    )
    return df.join(aliased_summary, join_condition, how).drop(*aliases.values())


def tile(
    left: DataFrame, right: DataFrame, key: str, id_column: str, rows: int
) -> tuple[DataFrame, DataFrame]:
    """Salt each key into buckets of about ``rows`` rows, replicated so that each left/right bucket pair occurs once.

    Grouping both results by ``key`` and ``TILE_KEYS`` then gives tasks of bounded size, regardless of key skew.
    """

    def count_buckets(side: DataFrame, salt_column: str) -> DataFrame:
        return side.groupBy(key).agg(
            ceil_div(F.count("*"), rows).alias(f"{salt_column}s")
        )

    bucket_counts = materialize(
        count_buckets(left, TILE_KEYS[0]).join(count_buckets(right, TILE_KEYS[1]), key)
    )

    def salt_and_replicate(
        side: DataFrame, own_salt: str, other_salt: str
    ) -> DataFrame:
        salted = side.join(bucket_counts, key).withColumn(
            own_salt, choice(F.col(f"{own_salt}s"), "tile", id_column)
        )
        return salted.withColumn(
            other_salt, F.explode(F.sequence(F.lit(1), f"{other_salt}s"))
        ).select(*side.columns, *TILE_KEYS)

    return salt_and_replicate(left, *TILE_KEYS), salt_and_replicate(
        right, *reversed(TILE_KEYS)
    )


def _with_key_columns(
    keys: pa.Table, result: Mapping[str, object], fields: pa.Schema
) -> pa.Table:
    values = np.broadcast_arrays(
        *[np.atleast_1d(result[field.name]) for field in fields]
    )
    table = keys.take(np.zeros(len(values[0]), dtype=int))
    for field, array in zip(fields, values):
        table = table.append_column(
            field, pa.array(np.ascontiguousarray(array), field.type, from_pandas=True)
        )
    return table


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    function: Callable[[Arrays], Mapping[str, object] | None],
    schema: str,
) -> DataFrame:
    """Apply a NumPy function to each group and return the results with the group's key columns.

    Each group is held in memory, so callers must first aggregate to a bounded size, such as one row per calendar day.
    ``function`` receives the non-key columns as arrays sorted ascending by ``order``. It returns an array or a scalar
    for each field of ``schema``, with NaN for null, or None to skip the group.
    """
    group_keys = list(keys) or ["_all"]
    df = df if keys else df.withColumn("_all", F.lit(0))
    result_schema = StructType.fromDDL(schema)
    output_schema = StructType(
        [*df.select(*group_keys).schema.toNullable(), *result_schema]
    )
    result_fields = to_arrow_schema(result_schema)
    empty_output = to_arrow_schema(output_schema).empty_table()
    input_columns = [name for name in df.columns if name not in group_keys]

    def apply_to_group(group: pa.Table) -> pa.Table:
        group = (
            group.sort_by([(name, "ascending") for name in order]) if order else group
        )
        result = function({name: group[name].to_numpy() for name in input_columns})
        return (
            empty_output
            if result is None
            else _with_key_columns(group.select(group_keys), result, result_fields)
        )

    return (
        spread(df, *group_keys)
        .groupBy(*group_keys)
        .applyInArrow(apply_to_group, output_schema)
        .drop("_all")
    )


def _iter_group_batches(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], lot_rows: int
) -> Iterator[list[pa.Table]]:
    """Yield lists of complete groups from record batches sorted by ``keys``.

    Every group counts toward the ``lot_rows`` limit as if it were as long as the largest group in its list.
    """

    def iter_key_slices() -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_codes = [
                batch[key].dictionary_encode("encode").indices.to_numpy()
                for key in keys
            ]
            for start, stop in pairwise(
                [0, *np.flatnonzero(np.diff(key_codes).any(axis=0)) + 1, len(batch)]
            ):
                yield repr([batch[key][start].as_py() for key in keys]), batch[
                    start:stop
                ]

    groups, max_group_rows = [], 0
    for _, slices in groupby(iter_key_slices(), itemgetter(0)):
        group = pa.Table.from_batches(map(itemgetter(1), slices))
        if groups and max(max_group_rows, len(group)) * (len(groups) + 1) > lot_rows:
            yield groups
            groups, max_group_rows = [], 0
        groups.append(group)
        max_group_rows = max(max_group_rows, len(group))
    if groups:
        yield groups


def map_lots(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    function: Callable[[list[Arrays]], Mapping[int, Mapping[str, object] | None]],
    schema: str,
    lot_rows: int = ROWS_PER_GROUP_BATCH,
) -> DataFrame:
    """Batched version of ``map_groups``, for functions that are faster on many groups at once.

    ``function`` receives a batch of groups sized by ``lot_rows``. It returns results keyed by each group's index in
    the batch, and may omit groups.
    """
    group_keys = list(keys) or ["_all"]
    df = df if keys else df.withColumn("_all", F.lit(0))
    result_schema = StructType.fromDDL(schema)
    result_fields = to_arrow_schema(result_schema)
    input_columns = [name for name in df.columns if name not in group_keys]

    def apply_to_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for groups in _iter_group_batches(batches, group_keys, lot_rows):
            for index, result in function(
                [
                    {name: group[name].to_numpy() for name in input_columns}
                    for group in groups
                ]
            ).items():
                if result is not None:
                    yield from _with_key_columns(
                        groups[index].select(group_keys), result, result_fields
                    ).to_batches()

    sorted_df = spread(df, *group_keys).sortWithinPartitions(
        *group_keys, *map(F.asc_nulls_last, order)
    )
    return sorted_df.mapInArrow(
        apply_to_partition,
        StructType([*df.select(*group_keys).schema.toNullable(), *result_schema]),
    ).drop("_all")


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table, pa.Table], Mapping[str, object]],
    schema: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Apply a function to the left and right Arrow tables of each key present on both sides. Groups must be bounded.

    The partition count is chosen by ``copartition`` unless ``num_partitions`` is given.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_to_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        if not left_group.num_rows or not right_group.num_rows:
            return arrow_schema.empty_table()
        return (
            pa.table(function(left_group, right_group))
            .select(arrow_schema.names)
            .cast(arrow_schema)
        )

    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    sides = [side.toDF(*side.columns) for side in (left, right)]
    left, right = (
        [side.repartition(num_partitions, *keys) for side in sides]
        if num_partitions
        else copartition(sides, *keys)
    )
    return (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(apply_to_cogroup, schema)
    )


def get_column_type(df: DataFrame, column: str) -> str:
    """Return a column's SQL type, for use in a DDL output schema."""
    return df.schema[column].dataType.simpleString()
