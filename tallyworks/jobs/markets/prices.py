"""Returns, trends and forecasts of stock prices."""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.dates import period_start
from tallyworks.jobs import job
from tallyworks.operators.custom import aggregate_with, map_columns
from tallyworks.operators.joins import stack
from tallyworks.operators.reshape import pivot_longer
from tallyworks.operators.timeseries.arima import Arima
from tallyworks.operators.timeseries.forecasting import (
    accuracy_measures,
    forecast,
    hold_out,
)
from tallyworks.operators.timeseries.resampling import (
    index_summary,
    interpolate,
    pad_by_time,
)
from tallyworks.operators.timeseries.structure import series_tests, unit_root_test
from tallyworks.operators.windows import (
    Series,
    daily_series,
    lag_features,
    period_returns,
    returns_growth,
    rolling,
    rolling_regression,
)
from tallyworks.plans.parallel import spread
from tallyworks.sources.archives import read_workbooks, read_zipped_csv
from tallyworks.sources.outputs import OutputWriter
from tallyworks.sources.tables import SCHEMAS, load

PRICE_SERIES = Series(["symbol"], "trade_date", "adjusted")
STATIONARITY_SERIES = Series(["symbol", "series"], "trade_date", "value")
# Location of the price data within the vendor's ZIP archives and Excel workbooks.
ARCHIVE_MEMBER = "prices.csv"
SHEET, SHEET_RANGE = "Prices", "A3:D"


def load_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one adjusted price per symbol and trading day, skipping days without a positive price."""
    return daily_series(
        load(spark, data_dir, "stock_history", positive=["adjusted"]),
        PRICE_SERIES,
        F.max,
    )


@job
def stock_returns_growth(
    spark: SparkSession, data_dir: str, compound: bool = False
) -> DataFrame:
    """Compute each stock's daily return, cumulative growth and trailing 91-day moving average price."""
    prices = load_price_series(spark, data_dir).withColumn(
        "roll_avg", rolling(PRICE_SERIES, F.avg, 91, partial=True)
    )
    return returns_growth(prices, PRICE_SERIES, compound).selectExpr(
        "* EXCEPT (roll_avg)", "roll_avg"
    )


@job
def stock_period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each stock's daily returns by month, quarter and year."""
    return period_returns(
        load_price_series(spark, data_dir), PRICE_SERIES, ["month", "quarter", "year"]
    )


@job
def stock_index_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each stock's time index: date range, observation count and typical interval in days."""
    return index_summary(load_price_series(spark, data_dir), PRICE_SERIES)


@job
def stock_calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each stock's prices to calendar days using forward fill, backward fill and interpolation."""
    return interpolate(
        pad_by_time(load_price_series(spark, data_dir), PRICE_SERIES), PRICE_SERIES
    ).selectExpr(
        "symbol",
        "trade_date AS calendar_date",
        "adjusted IS NOT NULL AS observed",
        "carried_down",
        "carried_up",
        "interpolated",
    )


@job
def stock_rolling_regression(
    spark: SparkSession, data_dir: str, width: int = 90
) -> DataFrame:
    """Regress each stock's price on volume and time over a rolling window of ``width`` trading days."""
    prices = (
        load(spark, data_dir, "stock_history", positive=["adjusted"])
        .where("volume IS NOT NULL")
        .distinct()
    )
    predictors = {
        "per_million_volume": F.col("volume") / 1e6,
        "per_day": F.unix_date("trade_date"),
    }
    return rolling_regression(prices, PRICE_SERIES, predictors, width)


def _load_levels_and_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load price levels and first differences as ``STATIONARITY_SERIES`` for stocks with at least 30 prices."""
    prices = (
        load_price_series(spark, data_dir)
        .withColumn("days", F.count("*").over(PRICE_SERIES.whole))
        .where("days >= 30")
    )
    wide_df = lag_features(
        prices, PRICE_SERIES, [1], differences=True
    ).withColumnsRenamed(
        {
            "adjusted": "level",
            "diff_1": "difference",
        }
    )
    long_df = pivot_longer(
        wide_df, ["symbol", "trade_date"], ["level", "difference"], "series"
    ).dropna()
    return spread(long_df, *STATIONARITY_SERIES.keys)


@job
def stock_stationarity_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run unit-root and autocorrelation tests on each stock's price levels and first differences."""
    return series_tests(
        _load_levels_and_differences(spark, data_dir), STATIONARITY_SERIES
    )


@job
def stock_unit_root_decision(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    significance: float = 0.05,
) -> DataFrame:
    """Test each stock's price levels and first differences for stationarity using Dickey-Fuller p-values.

    Writes ``tests`` and ``differences_needed``: each stock's differencing order, or null if neither is stationary.
    """
    writer = OutputWriter(spark, "stock_unit_root_decision", out_dir)
    results = unit_root_test(
        _load_levels_and_differences(spark, data_dir), STATIONARITY_SERIES, significance
    ).selectExpr(
        "symbol",
        "int(series = 'difference') AS differences",
        "* EXCEPT (symbol, series)",
    )
    results = writer.table("tests", results)
    min_diff_order = F.expr("min(if(stationary, differences, NULL)) AS needed")
    writer.tables(differences_needed=results.groupBy("symbol").agg(min_diff_order))
    return results


def log_one_plus(values: pd.Series) -> pd.Series:
    """Return ln(1 + x), or null where x is negative."""
    return np.log1p(values.where(values >= 0).astype(float))


def robust_figures(values: np.ndarray) -> dict[str, float]:
    """Return the count, trimmed mean and winsorised standard deviation (5% per tail). ``values`` must be sorted."""
    n_trim = len(values) // 20
    winsorised = values.clip(*np.quantile(values, [0.05, 0.95]))
    sd = (winsorised - winsorised[0]).std(ddof=1) if len(values) > 1 else np.nan
    return {
        "n": len(values),
        "trimmed_mean": values[n_trim : len(values) - n_trim].mean(),
        "winsorised_sd": sd,
    }


@job
def stock_custom_summary(
    spark: SparkSession,
    data_dir: str,
    transform: Callable[[pd.Series], pd.Series] = log_one_plus,
    columns: Sequence[str] = ("adjusted", "volume"),
    summary: Callable[[np.ndarray], Mapping[str, object]] = robust_figures,
    figures: str = "n bigint, trimmed_mean double, winsorised_sd double",
) -> DataFrame:
    """Apply a user-defined ``transform`` to ``columns``, then aggregate each by stock and quarter with ``summary``.

    ``summary`` receives a quarter's non-null transformed values in ascending order. ``figures`` is its output schema.
    """
    daily_df = map_columns(
        load(spark, data_dir, "stock_history").distinct(), columns, transform, "double"
    )
    daily_df = daily_df.withColumn(
        "quarter_start", period_start("trade_date", "quarter")
    )
    long_df = pivot_longer(
        daily_df, ["symbol", "quarter_start"], columns, "column_name"
    ).dropna()
    return aggregate_with(
        long_df,
        long_df.columns[:-1],
        lambda group: summary(np.sort(group["value"])),
        figures,
    )


@job
def stock_arima_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    order: tuple[int, int, int] | None = None,
    seasonal: tuple[int, int, int] = (0, 0, 0),
    period: int = 1,
) -> DataFrame:
    """Forecast each stock's last 30 trading days with ARIMA, selecting the order automatically if none is given.

    Writes ``models`` with each model's holdout accuracy and residual autocorrelation p-value.
    """
    writer = OutputWriter(spark, "stock_arima_forecast", out_dir)
    holdout_split = hold_out(
        load_price_series(spark, data_dir), PRICE_SERIES, 30, by_rows=True
    )
    input_df = holdout_split.withColumn(
        "step", F.count("actual").over(PRICE_SERIES.so_far).cast("int")
    )
    forecasts = writer.table(
        "forecasts",
        forecast(
            input_df, PRICE_SERIES, Arima(order, seasonal, period), min_history=100
        ).drop("adjusted"),
    )
    writer.tables(
        models=forecasts.groupBy("symbol", "p", "d", "q", "aicc", "residual_p").agg(
            *accuracy_measures()
        )
    )
    return forecasts.select(
        "symbol",
        "step",
        "trade_date",
        "actual",
        "forecast",
        "lo95",
        "hi95",
        "p",
        "d",
        "q",
    )


@job
def ingest_price_files(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest price files from the ``zip`` and ``xlsx`` subfolders and aggregate by symbol, year and source.

    Writes the ingested rows to ``prices``.
    """
    schema = SCHEMAS["stock_history"]
    raw_prices = stack(
        "source",
        {
            "zip": read_zipped_csv(spark, f"{folder}/zip", ARCHIVE_MEMBER, schema),
            "xlsx": read_workbooks(spark, f"{folder}/xlsx", SHEET, SHEET_RANGE, schema),
        },
    )
    prices = OutputWriter(spark, "ingest_price_files", out_dir).table(
        "prices", raw_prices
    )
    return prices.groupBy(
        "symbol", F.year("trade_date").alias("trade_year"), "source"
    ).agg(
        F.count("*").alias("row_count"),
        F.count("adjusted").alias("priced"),
        F.sum("adjusted").alias("adjusted_sum"),
        F.sum("volume").alias("volume_sum"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
