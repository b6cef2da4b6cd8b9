"""Compute daily increments from a stream of cumulative totals whose reports may be late or revised."""

from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import StructType

from tallyworks.streaming.runtime import UpsertTable


def compute_increments(
    totals: Sequence[int], previous_totals: Sequence[int]
) -> list[int]:
    """Return the increase in each cumulative total, clamping negative differences to 0."""
    return [max(new - old, 0) for new, old in zip(totals, previous_totals)]


def _iter_increment_rows(latest_by_day: Mapping[int, Sequence[int]]) -> Iterator[tuple]:
    previous_totals = None
    for day, (version, *totals) in sorted(latest_by_day.items()):
        yield day, version, *totals, *compute_increments(
            totals, previous_totals or [0] * len(totals)
        )
        previous_totals = totals


def stream_increments(
    reports: DataFrame,
    table: UpsertTable,
    keys: Sequence[str],
    date_col: str,
    version_col: str,
    total_cols: Sequence[str],
) -> DataStreamWriter:
    """Return a stream writer that upserts daily increments into ``table``.

    The result matches ``cumulative_to_incident`` applied to each day's highest-version report so far. Versions and
    totals are integers. The state for each series holds the latest report for every day, so late reports are always
    accepted and state size is bounded by the number of days. A micro-batch reads state only for the series it contains,
    and upserts only the days that changed. To evict old days from the state, see ``closing``.
    """
    input_cols = ["_day", version_col, *total_cols]
    output_cols = [*input_cols, *[f"new_{name}" for name in total_cols]]

    def update_state(
        key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        latest_by_day = {
            day: report for day, *report in (state.get[0] if state.exists else ())
        }
        previous_rows = set(_iter_increment_rows(latest_by_day))
        for chunk in chunks:
            for day, *report in chunk[input_cols].to_numpy().tolist():
                latest_by_day[day] = max(latest_by_day.get(day, report), report)
        state.update(([[day, *report] for day, report in latest_by_day.items()],))
        if changed_rows := [
            row
            for row in _iter_increment_rows(latest_by_day)
            if row not in previous_rows
        ]:
            yield pd.DataFrame(changed_rows, columns=output_cols).assign(
                **dict(zip(keys, key))
            )

    numeric_cols = [
        F.coalesce(F.col(name).cast("bigint"), F.lit(0)).alias(name)
        for name in input_cols
    ]
    grouped = (
        reports.dropna(subset=date_col)
        .withColumn("_day", F.unix_date(date_col))
        .select(*keys, *numeric_cols)
        .groupBy(*keys)
    )
    value_schema = StructType.fromDDL(
        ", ".join(f"{name} bigint" for name in output_cols)
    )
    output_schema = StructType(
        [*reports.select(*keys).schema.toNullable(), *value_schema]
    )
    changes_df = grouped.applyInPandasWithState(
        update_state, output_schema, "days array<array<bigint>>", "update", "NoTimeout"
    )
    output_df = changes_df.withColumn(
        date_col, F.date_from_unix_date(F.col("_day").cast("int"))
    )
    return output_df.writeStream.outputMode("update").foreachBatch(table.upsert)
