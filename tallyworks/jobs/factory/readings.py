"""Sensor reading aggregation and spectral preprocessing."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyworks.jobs import job
from tallyworks.operators.aggregates import condition_shares
from tallyworks.operators.signals import baseline_correct, signal_preprocess
from tallyworks.sources.tables import load

CONDITIONS = {
    "browse": "click|view",
    "action": "purchase|signup|click",
    "error": "error",
}


@job
def daily_condition_rollup(
    spark: SparkSession, data_dir: str, patterns: Mapping[str, str] = CONDITIONS
) -> DataFrame:
    """Compute the daily spread of readings and the fraction of readings that match each condition pattern."""
    events = (
        load(spark, data_dir, "events")
        .filter("ts IS NOT NULL")
        .selectExpr("*", "date(ts) AS reading_day")
    )
    return condition_shares(events, ["reading_day"], "event_type", patterns, "value")


def preprocess_spectra(
    spectra: DataFrame, keys: Sequence[str], x_col: str, y_col: str
) -> DataFrame:
    """Apply baseline correction to each spectrum, then standardise, smooth and differentiate it."""
    return signal_preprocess(
        baseline_correct(spectra, keys, x_col, y_col), keys, x_col, "corrected"
    )
