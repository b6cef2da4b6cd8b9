"""Measure how lag, holiday and weather features improve a calendar-only ridership forecast."""

from collections.abc import Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.jobs import job
from tallyworks.jobs.transit.ridership import (
    NUM_FOLDS,
    FORTNIGHT,
    LAG_DAYS,
    RIDES_SERIES,
)
from tallyworks.operators.models.learners import boosted_trees
from tallyworks.operators.timeseries.forecasting import forecast_accuracy
from tallyworks.operators.timeseries.regressors import (
    rolling_linear,
    rolling_pooled,
    with_regressors,
)
from tallyworks.operators.windows import lag_join
from tallyworks.plans.lineage import materialize
from tallyworks.plans.parallel import spread
from tallyworks.sources.outputs import OutputWriter
from tallyworks.sources.tables import load

WEATHER_COLUMNS = ("temperature", "precipitation", "wind", "humidity")
MIN_TRAINING_DAYS = 365
STATION_DAY_KEYS = [*RIDES_SERIES.keys, RIDES_SERIES.date]
CALENDAR_TERMS = {
    "epoch_day": "unix_date(entry_date)",
    **{f"month_{month}": f"int(month(entry_date) = {month})" for month in range(2, 13)},
    **{f"weekday_{day}": f"int(weekday(entry_date) = {day})" for day in range(1, 7)},
}


def _load_station_days(spark: SparkSession, data_dir: str, folds: int) -> DataFrame:
    """Load non-null daily ``rides`` per station, with a ``holiday`` flag and a 14-day ``fold``.

    Folds count down from ``folds``, starting at the latest date.
    """
    entries = load(spark, data_dir, "station_entries")
    holiday_flag = F.expr(
        "int(bool_or(day_type <=> 'U' AND weekday(entry_date) != 6)) AS holiday"
    )
    station_days = (
        entries.groupBy(*STATION_DAY_KEYS)
        .agg(F.avg("rides").alias("rides"), holiday_flag)
        .dropna()
    )
    fold_offset = F.floor(
        F.datediff(entries.agg(F.max(RIDES_SERIES.date)).scalar(), RIDES_SERIES.date)
        / FORTNIGHT
    )
    return station_days.withColumn("fold", (folds - fold_offset).cast("int"))


def _load_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = load(spark, data_dir, "station_weather").withColumnRenamed(
        "weather_date", RIDES_SERIES.date
    )
    return readings.groupBy(*STATION_DAY_KEYS).agg(
        *[F.max(name).alias(name) for name in WEATHER_COLUMNS]
    )


@job
def forecast_lag_weather(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lags: Sequence[int] = LAG_DAYS,
    regressors: DataFrame | None = None,
    learner: str = "least_squares",
    folds: int = NUM_FOLDS + 1,
) -> DataFrame:
    """Backtest four nested models on each station's latest 14-day folds, training on the days before each fold.

    Starting from calendar features, the models successively add rides lagged by ``lags`` days, a holiday flag, and
    ``regressors``: a DataFrame of ``station_id``, ``entry_date`` and numeric columns that defaults to daily weather.
    ``learner`` is ``least_squares`` or ``penalised`` (fitted per station), or ``boosted`` (pooled across stations).

    Writes ``fold_errors``, ``test_errors`` for the last fold, ``skipped_folds``, and ``carried_days``, the days on
    which a missing regressor was forward-filled.
    """
    if min(lags) < FORTNIGHT:
        raise ValueError(
            f"a lag under {FORTNIGHT} days is not yet known when a fortnight is forecast"
        )
    lag_columns = [f"lag_{lag}" for lag in lags]
    learners = {
        "least_squares": rolling_linear,
        "penalised": partial(rolling_linear, penalty=0.005),
        "boosted": partial(
            rolling_pooled,
            learner=boosted_trees("regress", depth=5, rate=0.2),
            scaled=lag_columns,
        ),
    }
    if learner not in learners:
        raise ValueError(
            f"learner must be one of {', '.join(learners)}, not {learner!r}"
        )
    regressors = (
        _load_daily_weather(spark, data_dir) if regressors is None else regressors
    )
    feature_groups = (
        list(CALENDAR_TERMS),
        lag_columns,
        ["holiday"],
        regressors.drop(*STATION_DAY_KEYS).columns,
    )
    models = dict(
        zip(
            ("calendar", "with_lags", "with_holiday", "with_weather"),
            accumulate(feature_groups),
        )
    )

    station_days = with_regressors(
        _load_station_days(spark, data_dir, folds), RIDES_SERIES, regressors
    )
    complete_rows = materialize(
        lag_join(spread(station_days, *RIDES_SERIES.keys), RIDES_SERIES, lags).dropna()
    )
    features = complete_rows.withColumns(
        {name: F.expr(sql) for name, sql in CALENDAR_TERMS.items()}
    )
    forecasts = learners[learner](features, RIDES_SERIES, models, MIN_TRAINING_DAYS)
    writer = OutputWriter(spark, "forecast_lag_weather", out_dir)
    forecasts = writer.table(
        "forecasts",
        forecasts.withColumns({name: F.greatest(name, F.lit(0.0)) for name in models}),
    )

    errors = forecast_accuracy(forecasts, ["fold"], list(models))
    skipped = complete_rows.join(forecasts, STATION_DAY_KEYS, "left_anti").filter(
        "fold > 0"
    )
    writer.tables(
        fold_errors=errors.filter(F.col("fold") < folds),
        test_errors=errors.filter(F.col("fold") == folds),
        skipped_folds=skipped.groupBy(*RIDES_SERIES.keys, "fold").agg(
            F.count("*").alias("days")
        ),
        carried_days=complete_rows.filter("carried").select(*STATION_DAY_KEYS),
    )
    return forecasts
