"""Jobs that forecast ridership per station and evaluate forecast accuracy."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.jobs import job
from tallyworks.jobs.transit.ridership import (
    NUM_FOLDS,
    FORTNIGHT,
    RIDES_SERIES,
    load_station_series,
)
from tallyworks.operators.joins import left_join
from tallyworks.operators.models.learners import MAX_TREES, boosted_trees, random_forest
from tallyworks.operators.timeseries.arima import Arima, SeasonalArimaFamily
from tallyworks.operators.timeseries.forecasters import (
    DAYS_PER_WEEK,
    AdditiveForecaster,
    CalendarRegression,
    Forecaster,
    HoltWinters,
    MovingAverage,
    MultiForecaster,
)
from tallyworks.operators.timeseries.forecasting import (
    RollingOriginSplit,
    accuracy_measures,
    backtest,
    extend,
    forecast,
    forecast_accuracy,
    forecast_best,
    forecast_ensemble,
    forecast_intervals,
    forecast_pooled,
    hold_out,
)
from tallyworks.operators.timeseries.selection import (
    ModelFamily,
    forecast_chosen,
    search_models,
)
from tallyworks.operators.timeseries.smoothing import SmoothingFamily
from tallyworks.operators.windows import daily_series
from tallyworks.plans.lineage import materialize
from tallyworks.plans.parallel import map_concurrently
from tallyworks.sources.outputs import OutputWriter
from tallyworks.sources.tables import load

HORIZON = 12 * DAYS_PER_WEEK
QUARTER_DAYS = 92
BACKTESTED_MODELS = {
    "moving_average": MovingAverage(QUARTER_DAYS),
    "trend_season": CalendarRegression(["weekday"]),
}
ROLLING_FORTNIGHTS = RollingOriginSplit(NUM_FOLDS, FORTNIGHT)
WEEKLY_ARIMA = Arima(
    (1, 0, 1), seasonal=(0, 1, 1), period=DAYS_PER_WEEK, by_calendar=True
)
BLEND_WEIGHTS = {"arima": 4, "elastic": 6, "forest": 4, "boosted": 6}


def _ahead(series: DataFrame, model: Forecaster, min_history: int = 1) -> DataFrame:
    forecasts = forecast(
        extend(series, RIDES_SERIES, HORIZON), RIDES_SERIES, model, min_history
    )
    return forecasts.drop("rides").withColumnRenamed("entry_date", "forecast_date")


@job
def forecast_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce a 12-week baseline forecast from each station's mean over its last quarter."""
    return _ahead(load_station_series(spark, data_dir), MovingAverage(QUARTER_DAYS))


@job
def forecast_calendar_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 12 weeks per station from trend, month and weekday, with prediction intervals from holdout errors."""
    series = materialize(load_station_series(spark, data_dir))
    model = CalendarRegression()
    return forecast_intervals(
        _ahead(series, model),
        forecast(hold_out(series, RIDES_SERIES, HORIZON), RIDES_SERIES, model),
        RIDES_SERIES.keys,
    )


@job
def forecast_holt_winters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 12 weeks per station using Holt-Winters with weekly seasonality, tuned by grid search."""
    return _ahead(
        load_station_series(spark, data_dir),
        HoltWinters(),
        min_history=8 * DAYS_PER_WEEK,
    )


@job
def forecast_additive_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's 12-week holdout using a piecewise trend plus weekly and yearly seasonality."""
    holdout_split = hold_out(
        load_station_series(spark, data_dir), RIDES_SERIES, HORIZON
    )
    return forecast(
        holdout_split, RIDES_SERIES, AdditiveForecaster(), min_history=365
    ).drop("rides")


def _select_model_and_forecast(
    series: DataFrame, family: ModelFamily, writer: OutputWriter
) -> DataFrame:
    """Select each station's model with the last 12 weeks held out, then forecast the holdout and the next 12 weeks."""
    series = materialize(series)
    holdout_split = hold_out(series, RIDES_SERIES, HORIZON)
    trials = writer.table(
        "tried_models",
        search_models(holdout_split, RIDES_SERIES, family, min_history=180),
    )
    inputs = {
        "holdout": holdout_split,
        "forecasts": extend(series, RIDES_SERIES, HORIZON),
    }

    def write_forecast(name: str) -> DataFrame:
        return writer.table(
            name,
            forecast_chosen(inputs[name], RIDES_SERIES, family, trials).drop(
                RIDES_SERIES.value
            ),
        )

    holdout, _ = map_concurrently(writer.spark, write_forecast, inputs)
    writer.tables(
        holdout_accuracy=holdout.groupBy(*RIDES_SERIES.keys).agg(*accuracy_measures())
    )
    return holdout


@job
def forecast_seasonal_arima(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: int = DAYS_PER_WEEK,
    largest: tuple[int, int, int] = (5, 2, 5),
    largest_seasonal: tuple[int, int, int] = (2, 1, 2),
) -> DataFrame:
    """Forecast each station's 12-week holdout, with intervals, using the best seasonal ARIMA for its training data.

    ``largest`` and ``largest_seasonal`` are the maximum (p, d, q) and (P, D, Q) orders. Writes ``tried_models``,
    ``holdout``, ``holdout_accuracy`` and ``forecasts`` (the next 12 weeks, based on the full series).
    """
    family = SeasonalArimaFamily(period, largest, largest_seasonal)
    writer = OutputWriter(spark, "forecast_seasonal_arima", out_dir)
    return _select_model_and_forecast(
        load_station_series(spark, data_dir), family, writer
    ).select(
        "station_id",
        "entry_date",
        "actual",
        "forecast",
        "lo95",
        "hi95",
        "p",
        "d",
        "q",
        "seasonal_p",
        "seasonal_d",
        "seasonal_q",
    )


@job
def forecast_smoothing_choice(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast each station's 12-week holdout with its best exponential smoothing model, using only days with rides.

    Each row includes the final model state used for the forecast. Writes ``tried_models``, ``holdout``,
    ``holdout_accuracy`` and ``forecasts`` (the next 12 weeks, based on the full series).
    """
    series = daily_series(
        load(spark, data_dir, "station_entries", positive=["rides"]), RIDES_SERIES
    )
    return _select_model_and_forecast(
        series,
        SmoothingFamily(),
        OutputWriter(spark, "forecast_smoothing_choice", out_dir),
    ).select(
        "station_id",
        "entry_date",
        "actual",
        "forecast",
        "trend",
        "season",
        "level",
        "slope",
        "phi",
        "seasonal",
    )


@job
def forecast_boosted_arima(
    spark: SparkSession, data_dir: str, trees: int = MAX_TREES
) -> DataFrame:
    """Forecast each station's 12-week holdout with a weekly ARIMA, corrected for calendar effects by boosted trees."""
    holdout_split = hold_out(
        load_station_series(spark, data_dir), RIDES_SERIES, HORIZON
    )
    base_df = materialize(
        forecast(
            holdout_split,
            RIDES_SERIES,
            MultiForecaster({"arima": WEEKLY_ARIMA}),
            180,
            with_history=True,
        )
    )
    corrected_df = forecast_pooled(
        base_df, RIDES_SERIES, "arima", boosted_trees("regress", trees, rate=0.2)
    )
    return base_df.join(corrected_df, [*RIDES_SERIES.keys, RIDES_SERIES.date]).drop(
        "rides"
    )


def _ensemble(df: DataFrame, trees: int, forest_trees: int) -> DataFrame:
    """Blend two per-station models with two pooled tree models that correct per-station base forecasts."""
    local_models = MultiForecaster(
        {
            "arima": WEEKLY_ARIMA,
            "elastic": CalendarRegression(penalty=0.005),
            "forest_base": CalendarRegression(seasons=()),
            "boosted_base": AdditiveForecaster(),
        }
    )
    base_df = materialize(
        forecast(df, RIDES_SERIES, local_models, min_history=180, with_history=True)
    )
    learners = {
        "forest": random_forest("regress", forest_trees, depth=7, mtry=3, min_leaf=5),
        "boosted": boosted_trees("regress", trees, rate=0.2),
    }

    def predict_pooled(name: str) -> DataFrame:
        return forecast_pooled(
            base_df, RIDES_SERIES, f"{name}_base", learners[name]
        ).withColumnRenamed("forecast", name)

    local_df = base_df.filter(F.isnull("rides")).drop(
        "rides", "forest_base", "boosted_base"
    )
    return forecast_ensemble(
        left_join(
            local_df, *map_concurrently(df.sparkSession, predict_pooled, learners)
        ),
        BLEND_WEIGHTS,
    )


@job
def forecast_model_ensemble(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trees: int = MAX_TREES,
    forest_trees: int = 50,
) -> DataFrame:
    """Forecast each station's 12-week holdout with four models and their mean, median and weighted blends.

    Writes ``holdout_accuracy`` and ``forecasts`` (the next 12 weeks, based on the full series).
    """
    series = materialize(load_station_series(spark, data_dir))
    inputs = hold_out(series, RIDES_SERIES, HORIZON), extend(
        series, RIDES_SERIES, HORIZON
    )
    holdout, forecasts = map_concurrently(
        spark, lambda df: materialize(_ensemble(df, trees, forest_trees)), inputs
    )
    accuracy = forecast_accuracy(
        holdout,
        RIDES_SERIES.keys,
        [*BLEND_WEIGHTS, "blend_mean", "blend_median", "blend_weighted"],
    )
    OutputWriter(spark, "forecast_model_ensemble", out_dir).tables(
        holdout_accuracy=accuracy, forecasts=forecasts
    )
    return holdout


@job
def forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models: Mapping[str, Forecaster] = BACKTESTED_MODELS,
    plan: RollingOriginSplit = ROLLING_FORTNIGHTS,
) -> DataFrame:
    """Score each model per station with a rolling-origin backtest. Writes the best model's future ``forecasts``."""
    writer = OutputWriter(spark, "forecast_backtest", out_dir)
    series = materialize(load_station_series(spark, data_dir))
    scores = writer.table("accuracy", backtest(series, RIDES_SERIES, models, plan))
    writer.tables(
        forecasts=forecast_best(series, RIDES_SERIES, models, scores, plan.assess)
    )
    return scores
