"""Tests for correcting one base forecast in a table with multiple forecast columns."""

from pyspark.sql import functions as F

from tallyworks.operators.models.learners import decision_tree
from tallyworks.operators.timeseries.forecasting import forecast_pooled
from tallyworks.operators.windows import Series
from tests.support import rows
from tests.traffic import shuffled


def test_unused_forecast_columns_are_not_shuffled_with_history(spark):
    narrow_df = spark.range(0, 4_000, numPartitions=2).selectExpr(
        "id % 10 AS shop",
        "date_add(DATE '2023-01-01', int(id div 10)) AS day",
        "100 + sin(id) AS base",
        "if(id < 3900, base + 10 * weekday(day), NULL) AS sales",
    )
    wide_df = narrow_df.withColumns(
        {f"other{index}": F.cos(F.col("base") * index) for index in range(1, 9)}
    )
    shuffle_sizes, forecasts = [], []
    for df in (narrow_df, wide_df):
        with shuffled(spark) as shuffle_metrics:
            corrected_df = forecast_pooled(
                df,
                Series(["shop"], "day", "sales"),
                "base",
                decision_tree("regress", 1),
            )
            forecasts.append(
                rows(corrected_df.withColumn("forecast", F.round("forecast", 6)))
            )
        shuffle_sizes.append(shuffle_metrics.size)
    assert len(forecasts[0]) == 100 and forecasts[0] == forecasts[1]
    assert 0 < shuffle_sizes[1] < 1.05 * shuffle_sizes[0]
