"""Emit final daily totals once per series and day, from a stream of cumulative totals subject to revision.

The state for each series holds only its last emitted totals and its open days. The watermark tracks the reports'
received timestamps, and a day is emitted when the watermark reaches its close time. An event-time timeout triggers this
if the series is idle. Finalized days are never read again.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import StructType

from tallyworks.streaming.increments import compute_increments

DAY_MS = 86_400_000
# A heartbeat with this timestamp closes every day, regardless of its date.
END_OF_FEED = "2200-01-01 00:00:00"

_END_MS = pd.Timestamp(END_OF_FEED).value // 1_000_000


@dataclass(frozen=True)
class _DayFinalizer:
    """Updates the state of one series. Each open day is stored as ``[epoch day, report count, version, *totals]``."""

    keys: Sequence[str]
    figures: Sequence[str]
    wait_days: int
    disorder_ms: int

    @property
    def columns(self) -> list[str]:
        """The names of the integer columns in an output row."""
        return [
            "_day",
            "timely_reports",
            *self.figures,
            *[f"new_{name}" for name in self.figures[1:]],
        ]

    def closes_at(self, day: int | pd.Series) -> int | pd.Series:
        """Return the watermark, in epoch milliseconds, at which ``day`` closes."""
        return np.minimum(
            (day + 1 + self.wait_days) * DAY_MS, _END_MS - self.disorder_ms
        )

    def update(
        self, key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Merge a micro-batch of reports into the state, and yield late reports and newly closed days."""
        key_values = dict(zip(self.keys, key))
        watermark_ms = state.getCurrentWatermarkMs() or -math.inf
        previous_totals, open_days = (
            state.get if state.exists else ([0] * len(self.figures[1:]), [])
        )
        open_days = {day: day_state for day, *day_state in open_days}
        for chunk in chunks:
            reports = chunk[["_day", *self.figures]]
            is_late = self.closes_at(reports["_day"]) <= watermark_ms
            if is_late.any():
                null_cols = dict.fromkeys(
                    name for name in self.columns if name not in reports
                )
                yield reports[is_late].assign(**key_values, **null_cols, kind="late")
            for day, *report in reports[~is_late].to_numpy().tolist():
                count, *latest = open_days.get(day, [0, *report])
                open_days[day] = [count + 1, *max(latest, report)]

        closed_rows = []
        for day in sorted(
            day for day in open_days if self.closes_at(day) <= watermark_ms
        ):
            count, version, *totals = open_days.pop(day)
            closed_rows.append(
                [
                    day,
                    count,
                    version,
                    *totals,
                    *compute_increments(totals, previous_totals),
                ]
            )
            previous_totals = totals
        state.update(
            (
                previous_totals,
                [[day, *day_state] for day, day_state in open_days.items()],
            )
        )
        if open_days:
            # Subtract 1 ms because a timeout fires only once the watermark exceeds its timestamp.
            state.setTimeoutTimestamp(max(int(self.closes_at(min(open_days))) - 1, 1))
        if closed_rows:
            yield pd.DataFrame(closed_rows, columns=self.columns).assign(
                **key_values, kind="closed"
            )


def finalize_days(
    reports: DataFrame,
    keys: Sequence[str],
    date_col: str,
    received_col: str,
    version_col: str,
    total_cols: Sequence[str],
    wait_days: int = 7,
    watermark_delay_seconds: int = 0,
) -> DataFrame:
    """Return an append-mode stream of finalized days and rejected reports, distinguished by ``kind``.

    A day closes ``wait_days`` after it ends. Its ``closed`` row has the number of ``timely_reports``, their highest
    ``version_col`` with its integer ``total_cols`` (null as 0), and each total's increase since the previous closed day
    as ``new_<total>``. A report received at or after the close is ``late``, and one missing its date or timestamp is
    ``unreadable``; both keep all their columns. A row without a version is a heartbeat that only advances the watermark.

    Reports should arrive ordered by ``received_col``, a timestamp without time zone, to within
    ``watermark_delay_seconds``. A report delayed beyond that, until its day is finalized, is not dropped: it is also
    emitted as ``late``, with its keys, date, version and totals.
    """
    finalizer = _DayFinalizer(
        keys, [version_col, *total_cols], wait_days, 1_000 * watermark_delay_seconds
    )
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    day = F.unix_date(date_col).cast("bigint")
    received_micros = F.timestamp_diff(
        "MICROSECOND", epoch, F.col(received_col).cast("timestamp_ntz")
    )
    is_on_time = received_micros < (day + 1 + wait_days) * DAY_MS * 1_000
    reject_reason = F.when(is_on_time.isNull(), "unreadable").when(~is_on_time, "late")
    rejected_df = reports.withColumn("kind", reject_reason).dropna(
        subset=["kind", version_col]
    )

    numeric_cols = [
        F.coalesce(F.col(name).cast("bigint"), F.lit(0)).alias(name)
        for name in finalizer.figures
    ]
    is_valid = (is_on_time & F.col(version_col).isNotNull()).alias("_wanted")
    events_df = reports.select(
        *keys,
        day.alias("_day"),
        *numeric_cols,
        is_valid,
        F.timestamp_micros(received_micros).alias("_clock"),
    )
    events_df = events_df.withWatermark("_clock", f"{watermark_delay_seconds} seconds")
    # All rows advance the watermark, because a filter on the event-time column is not pushed below it. Spark silently
    # drops rows behind the watermark, so assign an event time it never reaches and let the state function detect them.
    sentinel_time = F.timestamp_millis(F.lit(_END_MS + 1)).alias(
        "_clock", metadata=events_df.schema["_clock"].metadata
    )
    valid_df = events_df.where(F.when(F.col("_wanted"), F.col("_clock")).isNotNull())
    grouped = valid_df.select(*keys, "_day", *finalizer.figures, sentinel_time).groupBy(
        *keys
    )

    value_schema = StructType.fromDDL(
        ", ".join(["kind string", *[f"{name} bigint" for name in finalizer.columns]])
    )
    days_df = grouped.applyInPandasWithState(
        lambda key, chunks, state: finalizer.update(key, chunks, state),
        StructType([*reports.select(*keys).schema.toNullable(), *value_schema]),
        "last array<bigint>, days array<array<bigint>>",
        "append",
        "EventTimeTimeout",
    )
    output_df = days_df.withColumn(
        date_col, F.date_from_unix_date(F.col("_day").cast("int"))
    ).drop("_day")
    return output_df.unionByName(rejected_df, allowMissingColumns=True)
