from itertools import product

import numpy as np
import pandas as pd
import pytest

from tallyworks.jobs.transit import forecasts, ridership, weather
from tests.brute_force import design_matrix
from tests.support import assert_same_rows, parametrize_runs

DAY = pd.Timedelta(days=1)


def stations(run):
    """Return a mapping from station ID to its date-indexed ridership series."""
    daily_rides = run.sql("""
        SELECT station_id, entry_date::TIMESTAMP AS day, avg(rides) AS rides
        FROM station_entries WHERE rides IS NOT NULL GROUP BY ALL ORDER BY ALL""")
    return dict(list(daily_rides.set_index("day").groupby("station_id").rides))


def split(series, holdout_days=84):
    is_holdout = series.index > series.index[-1] - holdout_days * DAY
    return series[~is_holdout], series[is_holdout]


def calendar_ols_forecast(series, dates, months=True):
    """Return the OLS forecast for ``dates``, or None if the design matrix is empty or rank-deficient."""

    def build_features(index):
        seasonal_dummies = [index.weekday == day for day in range(6)] + [
            index.month == month for month in range(1, 12) if months
        ]
        return design_matrix(
            (index - pd.Timestamp("2023-01-01")).days / 365, *seasonal_dummies
        )

    x = build_features(series.index)
    is_full_rank = len(x) and np.linalg.matrix_rank(x) == x.shape[1]
    return (
        build_features(dates) @ np.linalg.lstsq(x, series)[0] if is_full_rank else None
    )


def holdout_with_baseline(run, min_history):
    splits = [(station, *split(series)) for station, series in stations(run).items()]
    return pd.concat(
        [
            pd.DataFrame(
                {
                    "station_id": station,
                    "entry_date": holdout.index.date,
                    "actual": holdout,
                    "baseline": train[-92:].mean(),
                }
            )
            for station, train, holdout in splits
            if len(train) >= min_history
        ]
    )


@parametrize_runs(forecasts.forecast_model_ensemble)
def test_every_model_and_blend_outperforms_moving_average(run):
    result = run.rows()
    holdout = holdout_with_baseline(run, 180)
    assert_same_rows(result, holdout.drop(columns="baseline"))
    preds = result[["arima", "elastic", "forest", "boosted"]]
    assert np.allclose(
        result.iloc[:, -3:].T,
        [preds.mean(axis=1), preds.median(axis=1), preds @ [4, 6, 4, 6] / 20],
    )
    mae = result.iloc[:, 3:].sub(result.actual, axis=0).abs().mean(skipna=False)
    assert (mae < (holdout.baseline - holdout.actual).abs().mean()).all()
    assert len(run.output("holdout_accuracy")) == 7 * result.station_id.nunique()
    assert set(run.output("forecasts").dropna().groupby("station_id").size()) == {84}


@parametrize_runs(forecasts.forecast_boosted_arima)
def test_boosted_arima_outperforms_moving_average(run):
    result = run.rows()
    holdout = holdout_with_baseline(run, 180)
    assert_same_rows(result, holdout.drop(columns="baseline"))
    assert (result.forecast - result.actual).abs().mean(skipna=False) < (
        holdout.baseline - holdout.actual
    ).abs().mean()


@parametrize_runs(forecasts.forecast_additive_components)
def test_additive_forecast_sums_components_and_outperforms_moving_average(run):
    result = run.rows("entry_date")
    holdout = holdout_with_baseline(run, 365)
    assert_same_rows(result, holdout.drop(columns="baseline"))
    assert np.allclose(result.forecast, result.trend + result.weekly + result.yearly)
    assert (result.forecast - result.actual).abs().mean() < (
        holdout.baseline - holdout.actual
    ).abs().mean()
    for _, group in result.groupby("station_id"):
        day = group.entry_date.map(lambda date: date.toordinal())
        by_weekday = group.weekly.groupby(day % 7)
        assert np.ptp(np.diff(group.trend) / np.diff(day)) < 1e-8
        assert (by_weekday.max() - by_weekday.min()).max() < 1e-9
        assert by_weekday.first().sum() == pytest.approx(0, abs=1e-8)


@parametrize_runs(forecasts.forecast_calendar_regression)
def test_calendar_forecasts_match_least_squares(run):
    expected = []
    for station, series in stations(run).items():
        train, holdout = split(series)
        if (
            len(holdout) < 2
            or (holdout_preds := calendar_ols_forecast(train, holdout.index)) is None
        ):
            continue
        dates = pd.date_range(series.index[-1] + DAY, periods=84)
        sd = (holdout - holdout_preds).std()
        preds = calendar_ols_forecast(series, dates)
        expected.append(
            pd.DataFrame(
                {
                    "station_id": station,
                    "forecast_date": dates.date,
                    "forecast": preds,
                    "holdout_sd": sd,
                    "lo80": preds - 1.28 * sd,
                    "hi80": preds + 1.28 * sd,
                    "lo95": preds - 1.96 * sd,
                    "hi95": preds + 1.96 * sd,
                }
            )
        )
    assert_same_rows(run.table, pd.concat(expected), atol=1e-8)


@parametrize_runs(forecasts.forecast_holt_winters)
def test_holt_winters_grid_search_minimizes_sse(run):
    results = dict(list(run.rows("forecast_date").groupby("station_id")))
    grid = list(product(np.arange(11) / 10, repeat=3))
    alpha, beta, gamma = np.transpose(grid)
    for station, series in stations(run).items():
        values = series.asfreq("D").to_numpy()
        if len(series) < 56 or np.isnan(values[:14]).any():
            assert station not in results
            continue
        level = values[:7].mean()
        trend = (values[7:14].mean() - values[:7].mean()) / 7
        sse = 0
        seasonal = list(values[:7] - level)
        with np.errstate(all="ignore"):
            for day, value in list(enumerate(values))[7:]:
                error = (
                    0 * alpha
                    if np.isnan(value)
                    else value - level - trend - seasonal[day % 7]
                )
                level = level + trend + alpha * error
                trend = trend + alpha * beta * error
                sse = sse + error**2
                seasonal[day % 7] = seasonal[day % 7] + gamma * (1 - alpha) * error
        result = results[station]
        best = grid.index(tuple(result[["alpha", "beta", "gamma"]].iloc[0]))
        assert np.allclose([result.sse.iloc[0], sse[best]], np.nanmin(sse), rtol=1e-9)
        expected = [
            level[best] + h * trend[best] + seasonal[(len(values) - 1 + h) % 7][best]
            for h in range(1, 85)
        ]
        assert np.allclose(result.forecast, expected, rtol=1e-8)


@parametrize_runs(forecasts.forecast_backtest)
def test_backtest_matches_rolling_origin_reference(run):
    expected = []
    for station, series in stations(run).items():
        folds = []
        for offset in range(1, 53):
            train, holdout = split(series, 14 * offset)
            fold = holdout[holdout.index <= series.index[-1] - 14 * (offset - 1) * DAY]
            if len(fold) and len(train) >= 92 and train.index.weekday.nunique() == 7:
                preds_by_model = {
                    "moving_average": train[-92:].mean(),
                    "trend_season": calendar_ols_forecast(
                        train, fold.index, months=False
                    ),
                }
                folds.append(fold.to_frame().assign(**preds_by_model))
        for model in ("moving_average", "trend_season") if folds else ():
            actual = pd.concat(folds).rides
            predicted = pd.concat(folds)[model]
            abs_error = (actual - predicted).abs()
            magnitude = actual.abs() + predicted.abs()
            expected.append(
                (
                    station,
                    model,
                    len(folds),
                    len(abs_error),
                    abs_error.mean(),
                    np.sqrt((abs_error**2).mean()),
                    100 * (abs_error / actual.abs())[actual != 0].mean(),
                    200 * (abs_error / magnitude)[magnitude > 0].mean(),
                    abs_error.mean() / (series.diff().abs().mean() or np.nan),
                )
            )
    expected = pd.DataFrame(expected, columns=run.table.column_names[:-1])
    is_best = expected.index.isin(
        expected.mape.round(9).groupby(expected.station_id).idxmin()
    )
    assert_same_rows(run.table, expected.assign(best=is_best))
    assert len(run.output("forecasts")) == 14 * is_best.sum()


@parametrize_runs(ridership.ridership_autocorrelation)
def test_autocorrelations_match_the_yule_walker_equations(run):
    expected = []
    for station, series in stations(run).items():
        if len(series) < 56 or series.nunique() == 1:
            continue
        x = (series - series.mean()).to_numpy()
        acf = np.correlate(x, x, "full")[len(x) - 1 :][:29] / (x @ x)
        for lag in range(1, 29):
            pacf = np.linalg.solve(
                acf[np.abs(np.subtract.outer(range(lag), range(lag)))], acf[1 : lag + 1]
            )[-1]
            lag_corr = np.corrcoef(x[lag:], x[:-lag])[0, 1]
            expected.append(
                (
                    station,
                    lag,
                    acf[lag],
                    pacf,
                    lag_corr,
                    2 / np.sqrt(len(x)),
                    lag == 1 + acf[1:].argmax(),
                )
            )
    assert_same_rows(run.table, pd.DataFrame(expected, columns=run.table.column_names))


@parametrize_runs(ridership.ridership_model_table)
def test_fold_plan_is_consistent_with_model_table(run):
    result, plan = run.rows(), run.output("fold_plan")
    validation = result.merge(plan)
    assert len(plan) == 52
    assert validation.entry_date.between(
        validation.assess_from, validation.assess_until
    ).all()
    assert len(run.output("training")) + len(run.output("test")) == len(result)


@parametrize_runs(ridership.monthly_rolling_activity)
def test_monthly_export_uses_semicolons_and_decimal_commas(run):
    assert_same_rows(
        run.export("activity", sep=";", decimal=","),
        run.rows().astype({"month_end": str}),
    )


@parametrize_runs(
    forecasts.forecast_seasonal_arima, forecasts.forecast_smoothing_choice
)
def test_lowest_aicc_model_halves_moving_average_error(run):
    result = run.rows()
    holdout = holdout_with_baseline(run, 180)
    candidates = run.output("tried_models")
    if run.job is forecasts.forecast_smoothing_choice:
        holdout = holdout[holdout.actual > 0]
    assert_same_rows(result, holdout.drop(columns="baseline"))
    assert np.isfinite(result.select_dtypes(float)).all(axis=None)
    assert (result.forecast - result.actual).abs().mean() < (
        holdout.baseline - holdout.actual
    ).abs().mean() / 2
    selected = candidates[candidates.chosen].set_index("station_id").sort_index()
    assert selected.aicc.equals(candidates.groupby("station_id").aicc.min())
    assert selected.converged.all()
    assert len(run.output("holdout_accuracy")) == len(selected)
    assert list(run.output("forecasts").groupby("station_id").forecast.count()) == [
        84
    ] * len(selected)


@parametrize_runs(forecasts.forecast_seasonal_arima)
def test_seasonal_arima_intervals_cover_the_holdout(run):
    result = run.rows()
    assert result.actual.between(result.lo95 - 1e-6, result.hi95 + 1e-6).mean() >= 0.8


@parametrize_runs(forecasts.forecast_smoothing_choice)
def test_exponential_smoothing_forecasts_are_consistent_with_final_state(run):
    result = run.rows()
    train_end_dates = {
        station: split(series[series > 0])[0].index.max()
        for station, series in stations(run).items()
    }
    horizons = (
        pd.to_datetime(result.entry_date) - result.station_id.map(train_end_dates)
    ).dt.days
    trend = result.level + result.slope * [
        (phi ** np.arange(1, h + 1)).sum() for phi, h in zip(result.phi, horizons)
    ]
    expected = np.where(
        result.season == "multiplicative",
        trend * result.seasonal,
        trend + result.seasonal,
    )
    assert np.allclose(result.forecast, expected, rtol=1e-9)
    assert np.where(
        result.trend == "damped", result.phi.between(0.8, 0.98), result.phi == 1
    ).all()
    assert (
        not result.slope[result.trend == "none"].any()
        and not result.seasonal[result.season == "none"].any()
    )


@parametrize_runs(weather.forecast_lag_weather)
def test_nested_model_forecasts_match_per_fold_refit(run):
    entries = run.sql(
        "SELECT station_id, entry_date::TIMESTAMP AS day, day_type FROM station_entries"
    )
    readings = run.sql(
        "SELECT DISTINCT *, weather_date::TIMESTAMP AS day FROM station_weather ORDER BY day"
    )
    expected = []
    for station, series in stations(run).items():
        days, weather_df = series.index, readings[
            readings.station_id == station
        ].set_index("day")
        x = design_matrix(
            (days - days[0]).days / 365,
            *[days.month == month for month in range(1, 12)],
            *[days.weekday == day for day in range(6)],
            *[
                series.reindex(days - lag * DAY).to_numpy() / 1000
                for lag in range(14, 22)
            ],
            days.isin(
                entries.day[(entries.station_id == station) & (entries.day_type == "U")]
            )
            & (days.weekday != 6),
            *weather_df[list(weather.WEATHER_COLUMNS)]
            .astype(float)
            .ffill()
            .reindex(days, method="ffill")
            .to_numpy()
            .T,
        )
        folds = 53 - (entries.day.max() - days).days // 14
        is_complete = ~np.isnan(x).any(axis=1)
        for fold in range(1, 54):
            train, holdout = is_complete & (folds < fold), is_complete & (folds == fold)
            if (
                holdout.any()
                and train.sum() >= 365
                and np.linalg.matrix_rank(x[train]) == x.shape[1]
            ):
                preds = [
                    x[holdout, :n] @ np.linalg.lstsq(x[train, :n], series[train])[0]
                    for n in (19, 27, 28, 32)
                ]
                columns = (
                    station,
                    days[holdout].date,
                    fold,
                    series[holdout].to_numpy(),
                    *np.maximum(preds, 0),
                )
                expected.append(
                    pd.DataFrame(dict(zip(run.table.column_names, columns)))
                )
    assert_same_rows(run.table, pd.concat(expected), rtol=1e-6)
    test_fold = run.rows().query("fold == 53")
    test_rmse = run.output("test_errors").set_index("model").rmse
    assert test_rmse["with_lags"] == pytest.approx(
        np.sqrt(((test_fold.with_lags - test_fold.actual) ** 2).mean())
    )
    assert len(run.output("skipped_folds")) and len(run.output("carried_days"))
