"""Streaming inference with a saved model."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def stream_score(
    df: DataFrame,
    model: Callable[[DataFrame], DataFrame],
    columns: Sequence[str],
    path: str,
) -> DataStreamWriter:
    """Return a writer that scores the stream and appends the selected ``columns`` to a Parquet table.

    ``model`` is a predictor's ``predict`` or a fitted recipe's ``transform``. Spark's file sink commits each batch
    to its log once, so readers see every row exactly once, even after a restart.
    """
    return model(df).select(*columns).writeStream.format("parquet").option("path", path)
