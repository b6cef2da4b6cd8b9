"""Descriptive statistics and feature engineering for daily station ridership."""

from collections.abc import Callable, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.dates import (
    holiday_features,
    period_start,
    time_signature,
    weekday,
)
from tallyworks.functions.stats import sample_sd
from tallyworks.jobs import job
from tallyworks.operators.aggregates import quantile_columns, summarise
from tallyworks.operators.custom import aggregate_with
from tallyworks.operators.quality import find_date_gaps
from tallyworks.operators.ranking import rank_rows
from tallyworks.operators.reshape import cross_grid
from tallyworks.operators.timeseries.resampling import (
    explode_by_period,
    clean_series,
    pad_by_time,
    seasonal_profile,
    summarise_by_time,
)
from tallyworks.operators.timeseries.structure import (
    autocorrelation,
    decompose,
    smooth_trend,
)
from tallyworks.operators.windows import (
    Series,
    daily_series,
    fill_gaps,
    lag_features,
    lag_join,
    rolling,
    rolling_bands,
    rolling_corr,
)
from tallyworks.plans.groups import join_group_summary
from tallyworks.plans.lineage import materialize
from tallyworks.plans.parallel import spread
from tallyworks.sources.delimited import write_delimited
from tallyworks.sources.outputs import OutputWriter
from tallyworks.sources.tables import load

RIDES_SERIES = Series(["station_id"], "entry_date", "rides")
# The forecast horizon is 14 days, so shorter lags would leak future data.
FORTNIGHT = 14
LAG_DAYS = range(FORTNIGHT, FORTNIGHT + 8)
NUM_FOLDS = 52
GRAINS = ("week", "month", "quarter")
PERIOD_QUANTILES = {
    "lowest": 0,
    "q025": 0.025,
    "q25": 0.25,
    "q50": 0.5,
    "q75": 0.75,
    "q975": 0.975,
    "highest": 1,
}
CALENDAR_PARTS = (
    "epoch_day",
    "year",
    "half",
    "quarter",
    "month",
    "day_of_year",
    "weekday",
    "iso_week",
    "block_week",
)


def load_station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the mean ``rides`` per station for each date with a recorded count."""
    return daily_series(load(spark, data_dir, "station_entries"), RIDES_SERIES)


def _build_fold_plan(df: DataFrame) -> DataFrame:
    fold_end_sql = f"date_sub(latest, {FORTNIGHT} * ({NUM_FOLDS + 1} - fold))"
    return cross_grid(
        df.agg(F.max("entry_date").alias("latest")), fold=range(1, NUM_FOLDS + 1)
    ).selectExpr(
        "fold",
        f"date_sub({fold_end_sql}, {FORTNIGHT}) AS train_until",
        f"date_sub({fold_end_sql}, {FORTNIGHT - 1}) AS assess_from",
        f"{fold_end_sql} AS assess_until",
    )


@job
def ridership_model_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a feature table for consistently open stations, with date-based lags and time-based test and validation splits.

    Writes ``stations`` (including the statistics used to drop stations), date ``gaps``, the ``training`` and ``test``
    sets, and the ``fold_plan``.
    """
    series = materialize(
        load_station_series(spark, data_dir).selectExpr(
            "station_id", "entry_date", "rides / 1000 AS rides_k"
        )
    )
    count_aggs = {"days": F.count("*"), "zero_days": F.expr("count_if(rides_k = 0)")}
    stations = summarise(
        series,
        RIDES_SERIES.keys,
        **count_aggs,
        **quantile_columns("rides_k", {"q10": 0.1, "q90": 0.9}),
    )
    writer = OutputWriter(spark, "ridership_model_table", out_dir)
    stations = writer.table(
        "stations", stations.withColumn("dropped", F.expr("days < 4 OR q10 < 0.25"))
    )

    valid_series = series.join(stations.where("NOT dropped"), "station_id", "left_semi")
    lagged = materialize(
        lag_join(
            spread(valid_series, "station_id"), RIDES_SERIES.of("rides_k"), LAG_DAYS
        ).dropna()
    )
    fold_offset_sql = f"int(datediff(latest, entry_date) div {FORTNIGHT})"
    model_table = join_group_summary(
        lagged, lagged.agg(F.max("entry_date").alias("latest")), []
    ).selectExpr(
        *lagged.columns,
        "weekday(entry_date) + 1 AS weekday",
        f"if({fold_offset_sql} = 0, 'test', 'train') AS role",
        f"if({fold_offset_sql} BETWEEN 1 AND {NUM_FOLDS}, {NUM_FOLDS + 1} - {fold_offset_sql}, NULL) AS fold",
    )
    writer.tables(
        gaps=find_date_gaps(series, RIDES_SERIES.keys, RIDES_SERIES.date),
        training=model_table.where("role = 'train'"),
        test=model_table.where("role = 'test'"),
        fold_plan=_build_fold_plan(lagged),
    )
    return model_table


@job
def ridership_recent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-over-day, week-over-week and year-over-year changes per station, forward-filling missing days."""
    filled = fill_gaps(
        pad_by_time(load_station_series(spark, data_dir), RIDES_SERIES),
        RIDES_SERIES,
        ["rides"],
    )
    return lag_features(filled, RIDES_SERIES, (1, 7, 364), differences=True)


@job
def monthly_rolling_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute 12-month rolling sums and means of monthly trips, and rank stations by the rolling sum.

    Missing months are padded. Exports ``activity`` as CSV.
    """
    trips = Series(["station_id"], "month", "trips")
    by_month = load_station_series(spark, data_dir).groupBy(
        "station_id", period_start("entry_date", "month").alias("month")
    )
    rolling_stats = pad_by_time(
        by_month.agg(F.sum("rides").alias("trips")), trips, "month"
    ).select(
        "station_id",
        F.last_day("month").alias("month_end"),
        "trips",
        F.coalesce(rolling(trips, F.sum, 12, partial=True), F.lit(0.0)).alias(
            "rolling_sum"
        ),
        rolling(trips, F.avg, 12, partial=True).alias("rolling_mean"),
        trips.has_history(13).alias("settled"),
    )
    full_windows = materialize(
        rolling_stats.where("settled")
        .drop("settled")
        .withColumn("size", F.round("rolling_sum", 6))
    )
    ranked = materialize(
        rank_rows(full_windows, ["month_end"], ["-size"], "dense", "position").drop(
            "size"
        )
    )
    write_delimited(
        ranked,
        OutputWriter(spark, "monthly_rolling_activity", out_dir).path("activity"),
        sep=";",
        decimal=",",
    )
    return ranked


@job
def calendar_holiday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date spine per station with date parts and holiday, bridge-day and market-open features."""
    entries = load(spark, data_dir, "station_entries").selectExpr(
        "station_id", "entry_date AS calendar_date", "true AS has_entry"
    )
    trading_days = load(spark, data_dir, "stock_history").selectExpr(
        "trade_date AS calendar_date", "true AS market_open"
    )
    date_spine = pad_by_time(
        entries.distinct(), Series(["station_id"], "calendar_date", "has_entry")
    )
    flagged = date_spine.join(
        materialize(trading_days.distinct()), "calendar_date", "left"
    ).select(*entries.columns, "market_open")
    return flagged.fillna(False).withColumns(
        time_signature("calendar_date", CALENDAR_PARTS)
        | holiday_features("calendar_date")
    )


@job
def ridership_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's 28-day rolling bands and its rolling correlation with the network total."""
    series = materialize(load_station_series(spark, data_dir))
    network_totals = materialize(
        series.groupBy("entry_date").agg(F.sum("rides").alias("network"))
    )
    joined = spread(
        series.join(network_totals, "entry_date").select(*series.columns, "network"),
        "station_id",
    )
    return rolling_corr(
        rolling_bands(joined, RIDES_SERIES, 28), RIDES_SERIES, "network", 30
    ).drop("network")


@job
def ridership_period_summary(
    spark: SparkSession,
    data_dir: str,
    start: str | None = None,
    end: str | None = None,
    summary: tuple[Callable[[pd.DataFrame], Mapping[str, object]], str] | None = None,
) -> DataFrame:
    """Aggregate each station's rides by week, month and quarter, optionally bounded by full or partial dates.

    ``summary`` overrides the default statistics with a function applied to each period's rows and its output schema.
    """
    series = load_station_series(spark, data_dir)
    if summary:
        periods = explode_by_period(series, RIDES_SERIES.date, GRAINS, start, end)
        return aggregate_with(
            periods,
            ["station_id", "grain", "period_start"],
            *summary,
            order=[RIDES_SERIES.date],
        )
    statistics = {
        "days": F.count("*"),
        "total": F.sum("rides"),
        "mean": F.avg("rides"),
        "sd": sample_sd("rides"),
        "opening": F.min_by("rides", "entry_date"),
        **quantile_columns("rides", PERIOD_QUANTILES),
    }
    return summarise_by_time(
        series, RIDES_SERIES.keys, RIDES_SERIES.date, GRAINS, statistics, start, end
    )


@job
def ridership_seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics per station by weekday, week of year and month."""
    features = {
        "weekday": weekday("entry_date"),
        "week": F.weekofyear("entry_date"),
        "month": F.month("entry_date"),
    }
    return seasonal_profile(
        load_station_series(spark, data_dir), RIDES_SERIES, features
    ).withColumnRenamed("n", "days")


@job
def ridership_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's autocorrelation for lags up to 28 days, and its dominant period."""
    return autocorrelation(load_station_series(spark, data_dir), RIDES_SERIES, 28)


@job
def ridership_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each station's rides into trend, weekly seasonality and residual, additively and multiplicatively."""
    return decompose(load_station_series(spark, data_dir), RIDES_SERIES, 7)


@job
def ridership_clean_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each station's outliers and missing values, then fit a smoothed quarterly trend."""
    smoothed = smooth_trend(
        clean_series(load_station_series(spark, data_dir), RIDES_SERIES),
        RIDES_SERIES.of("cleaned"),
        45,
    )
    return smoothed.withColumnRenamed("entry_date", "calendar_date")
