import datetime as dt
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyworks.operators import signals
from tallyworks.operators.models.learners import decision_tree
from tallyworks.operators.timeseries.arima import Arima, SeasonalArimaFamily
from tallyworks.operators.timeseries.forecasters import AdditiveForecaster
from tallyworks.operators.timeseries.forecasting import forecast, hold_out
from tallyworks.operators.timeseries.regressors import rolling_linear, rolling_pooled
from tallyworks.operators.timeseries.resampling import future_frame
from tallyworks.operators.timeseries.selection import forecast_chosen, search_models
from tallyworks.operators.timeseries.smoothing import SmoothingFamily
from tallyworks.operators.timeseries.structure import decompose
from tallyworks.operators.windows import Series, fill_gaps, returns_growth, rolling
from tests.support import to_pandas, rows

SERIES = Series(["key"], "day", "x")


@pytest.fixture
def series(table):
    def make_series(values, step=1):
        days = [
            dt.date(2024, 1, 1) + dt.timedelta(days=step * i)
            for i in range(len(values))
        ]
        return table(
            "key string, day date, x double",
            [("k", day, x) for day, x in zip(days, values)],
        )

    return make_series


@pytest.mark.parametrize(
    ("align", "shift"), [("right", 0), ("center", -1), ("left", -2)]
)
def test_rolling_returns_null_for_incomplete_windows(series, align, shift):
    values = pd.Series([1.0, 2, 4, 8, 16])
    result = to_pandas(
        series(values).withColumn("total", rolling(SERIES, F.sum, 3, align)), "day"
    )
    assert result.total.equals(values.rolling(3).sum().shift(shift))


def test_returns_growth_supports_additive_and_compound_modes(series):
    growth_curves = [
        list(
            to_pandas(returns_growth(series([4, 8, 4]), SERIES, compound), "day").growth
        )
        for compound in (False, True)
    ]
    assert growth_curves == [[2, 1.5], [2, 1]]


def test_fill_gaps_backfills_and_future_frame_infers_step(series):
    weekly_df = series([None, 1, None, 3], step=7)
    assert [x for _, _, x in rows(fill_gaps(weekly_df, SERIES, ["x"], "up"))] == [
        1,
        1,
        3,
        3,
    ]
    assert rows(future_frame(weekly_df, SERIES, 2, step=None)) == [
        ("k", dt.date(2024, 1, 29)),
        ("k", dt.date(2024, 2, 5)),
    ]


def test_decompose_separates_even_period_seasonality_from_linear_trend(series):
    season = np.tile([3, -1, 0, -2], 5)
    components = to_pandas(decompose(series(np.arange(20) + season), SERIES, 4), "day")
    assert np.allclose(components.season, season)
    assert np.allclose(components.remainder[2:-2], 0)
    assert components.trend[:2].isna().all()


def test_holdout_does_not_leak_into_forecast(series):
    history = list(np.random.default_rng(0).normal(50, 5, 60))
    runs = [
        forecast(
            hold_out(series(history + [holdout] * 5), SERIES, 5),
            SERIES,
            AdditiveForecaster(),
        )
        for holdout in (0, 1e6)
    ]
    assert rows(runs[0].drop("actual")) == rows(runs[1].drop("actual"))
    assert runs[0].count() == 5


def test_arima_recovers_simulated_process():
    shocks = np.random.default_rng(0).normal(size=4_000)
    values = [0.0]
    for prev_shock, shock in zip(shocks, shocks[1:]):
        values.append(0.7 * values[-1] + shock + 0.4 * prev_shock)
    result = Arima((1, 0, 1))(
        np.arange(4_000), np.array(values), np.arange(4_000, 4_060)
    )
    std_errors = (result["hi95"] - result["forecast"]) / 1.96
    assert result["forecast"][0] == pytest.approx(
        0.7 * values[-1] + 0.4 * shocks[-1], abs=0.1
    )
    assert result["residual_p"] > 0.01
    assert std_errors[[0, 1, -1]] == pytest.approx(
        [1, np.hypot(1, 1.1), np.std(values)], rel=0.03
    )
    one_step_forecasts = Arima((1, 0, 1))(
        np.arange(4_000), np.array(values), np.arange(4_000)
    )["forecast"]
    assert np.corrcoef(values - one_step_forecasts, shocks)[0, 1] > 0.99
    random_walk_fit = Arima()(np.arange(4_000), np.cumsum(shocks), np.array([4_000]))
    assert random_walk_fit["d"] == 1
    assert random_walk_fit["forecast"] == pytest.approx([shocks.sum()], abs=0.2)


def test_seasonal_arima_handles_gaps_and_returns_none_for_short_history():
    days = np.delete(np.arange(140), 30)
    model = Arima((0, 0, 0), (0, 1, 1), 7, by_calendar=True)
    assert model(days, days % 7 * 10.0, np.array([140, 150, 200]))[
        "forecast"
    ] == pytest.approx([0, 30, 40], abs=1e-6)
    assert model(days[:8], np.ones(8), np.array([9])) is None


def test_baseline_correction_preserves_peak(table):
    x = np.arange(400)
    peak = 10 * np.exp(-(((x - 200) / 4) ** 2))
    curves_df = table(
        "key int, x int, y double",
        [*zip([1] * 400, x, 5 + (x / 100) ** 2 + peak), (2, 0, 1.0)],
    )
    result = to_pandas(
        signals.signal_preprocess(
            signals.baseline_correct(curves_df, ["key"], "x", "y"),
            ["key"],
            "x",
            "corrected",
        ),
        "x",
    )
    assert np.allclose(result.corrected, peak, atol=0.01)
    assert result.derivative.isna().sum() == 15


def test_arima_order_search_recovers_simulated_seasonal_model():
    values = np.random.default_rng(0).normal(size=3_000)
    days = np.arange(3_000)
    for day in days[7:]:
        values[day] += 0.6 * values[day - 7]
    family = SeasonalArimaFamily(largest=(0, 2, 0), largest_seasonal=(1, 1, 1))
    assert min(family.search(days, values), key=lambda model: model[6])[:6] == (
        0,
        0,
        0,
        1,
        0,
        0,
    )
    assert {model[4] for model in family.search(days, values + 10 * (days % 7))} == {1}


@pytest.mark.parametrize("season", ["none", "additive", "multiplicative"])
def test_smoothing_search_recovers_ets_spec_despite_gap(season):
    days = np.delete(np.arange(714), np.arange(300, 310))
    trend = 100 + 0.5 * days
    weekly_effect = np.where(days % 7 > 4, -0.4, 0.16)
    signal = {
        "none": trend,
        "additive": trend + 100 * weekly_effect,
        "multiplicative": trend * (1 + weekly_effect),
    }[season]
    history = (
        days[:-14],
        (signal + np.random.default_rng(0).normal(0, 2, len(days)))[:-14],
    )
    best_model = min(SmoothingFamily().search(*history), key=lambda model: model[-2])
    assert best_model[:3] == ("additive", "additive", season)
    assert SmoothingFamily()(*history, days[-14:], *best_model[:3])[
        "forecast"
    ] == pytest.approx(signal[-14:], rel=0.02)


@pytest.mark.parametrize(
    "family", [SeasonalArimaFamily(), SmoothingFamily()], ids=["arima", "smoothing"]
)
def test_holdout_does_not_leak_into_model_selection_or_forecast(spark, family):
    days_df = spark.range(400).selectExpr(
        "id % 2 AS key", "int(id div 2) AS t", "date_add(date'2024-01-01', t) AS day"
    )
    df = days_df.selectExpr(
        "key",
        "day",
        "double(100 + t % 7 * 9 + hash(t) % 5 + if(t >= 186, 900 * key, 0)) AS y",
    )
    series = Series(["key"], "day", "y")
    split_df = hold_out(df, series, 14)
    result = to_pandas(
        forecast_chosen(
            split_df, series, family, search_models(split_df, series, family)
        ),
        "key",
        "day",
    )
    assert len(result) == 28
    assert list(result.forecast[:14]) == list(result.forecast[14:])


@pytest.mark.parametrize("learner", ["least_squares", "penalised", "pooled"])
def test_rolling_regression_trains_only_on_earlier_folds(spark, learner):
    backtest = {
        "least_squares": rolling_linear,
        "penalised": partial(rolling_linear, penalty=0.001),
        "pooled": partial(rolling_pooled, learner=decision_tree("regress", depth=1)),
    }[learner]
    df = spark.range(400).selectExpr(
        "id % 2 AS key",
        "int(id div 2) AS t",
        "date_add(date'2024-01-01', t) AS day",
        "int(t div 10) - 17 AS fold",
        "t % 2 AS rain",
        "hash(t) % 3 AS noise",
        "double((1 + key) * (100 - 30 * rain) + if(fold = 2, 900, 0)) AS y",
    )
    result = to_pandas(
        backtest(
            df,
            Series(["key"], "day", "y"),
            {"blind": ["noise"], "seeing": ["noise", "rain"]},
            185,
        )
    )
    assert list(result.fold) == [2] * 20
    assert np.allclose(result.seeing, result.actual - 900, rtol=0.01)
    assert (result.blind - result.seeing).abs().min() > 10
