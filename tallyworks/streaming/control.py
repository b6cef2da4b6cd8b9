"""Count control-limit breaches in a stream of readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyworks.operators.quality import exceeds
from tallyworks.streaming.runtime import UpsertTable


def count_breaches(
    readings: DataFrame,
    limits: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    window_duration: str,
) -> DataFrame:
    """Count all ``readings``, and those ``below`` and ``above`` the control limits, per key and ``window_start``.

    Supports both batch and streaming DataFrames.
    """
    counts = (
        readings.join(limits, list(keys), "left")
        .groupBy(*keys, F.window(time_col, window_duration))
        .agg(
            F.count("*").alias("readings"),
            F.count_if(exceeds("lcl", value_col)).alias("below"),
            F.count_if(exceeds(value_col, "ucl")).alias("above"),
        )
    )
    return counts.select(
        *keys, F.col("window.start").alias("window_start"), "readings", "below", "above"
    )


def stream_control_chart(
    readings: DataFrame,
    limits: DataFrame,
    table: UpsertTable,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    window_duration: str = "1 hour",
    watermark: str | None = None,
) -> DataStreamWriter:
    """Return a stream writer that upserts the ``count_breaches`` result for all readings so far into ``table``.

    The state holds one row per key and window. Setting ``watermark`` evicts old windows, but drops readings that
    arrive behind it and requires ``time_col`` to be a timestamp with a time zone.
    """
    input_df = readings.withWatermark(time_col, watermark) if watermark else readings
    counts = count_breaches(
        input_df, limits, keys, time_col, value_col, window_duration
    )
    return counts.writeStream.outputMode("update").foreachBatch(table.upsert)
