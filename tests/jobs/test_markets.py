import numpy as np
import pandas as pd

from tallyworks.functions.distributions import chi_square_tail
from tallyworks.jobs.markets import prices
from tallyworks.operators.timeseries.structure import (
    DICKEY_FULLER_CRITICAL,
    DICKEY_FULLER_LEVELS,
)
from tests.brute_force import design_matrix, least_squares
from tests.support import assert_same_rows, parametrize_runs

PRICES_SQL = "SELECT DISTINCT symbol, trade_date, adjusted FROM stock_history WHERE adjusted > 0 ORDER BY ALL"


@parametrize_runs(prices.stock_stationarity_tests)
def test_dickey_fuller_and_ljung_box_match_reference(run):
    expected = []
    for symbol, levels in run.sql(PRICES_SQL).groupby("symbol").adjusted:
        if len(levels) < 30:
            continue
        for name, values in (
            ("level", levels.to_numpy()),
            ("difference", np.diff(levels)),
        ):
            n, centred = len(values), values - values.mean()
            if np.ptp(values) == 0:
                expected.append((symbol, name, n, np.nan, np.nan, np.nan))
                continue
            beta, std_errs = least_squares(
                np.diff(values), design_matrix(np.arange(n - 1), values[:-1])
            )
            q = (
                n
                * (n + 2)
                * sum(
                    (centred[k:] @ centred[:-k] / (centred @ centred)) ** 2 / (n - k)
                    for k in range(1, 11)
                )
            )
            expected.append(
                (symbol, name, n, beta[2] / std_errs[2], q, chi_square_tail(q, 10))
            )
    assert_same_rows(run.table, pd.DataFrame(expected, columns=run.table.column_names))


@parametrize_runs(prices.stock_arima_forecast)
def test_arima_error_is_comparable_to_naive_forecast(run):
    history = (
        run.sql(PRICES_SQL)
        .groupby("symbol")
        .filter(lambda group: len(group) >= 130)
        .groupby("symbol")
    )
    result = run.rows("symbol", "step")
    assert np.array_equal(result[["symbol", "trade_date", "actual"]], history.tail(30))
    assert list(result.step) == list(range(1, 31)) * history.ngroups
    assert result.forecast.between(result.lo95, result.hi95).all()
    assert result[["p", "d", "q"]].isin(range(4)).all(axis=None)
    assert (
        (result.hi95 - result.lo95).groupby(result.symbol).diff().dropna() >= -1e-9
    ).all()
    baseline = np.repeat(history.adjusted.nth(-31).to_numpy(), 30)
    assert (result.forecast / result.actual - 1).abs().mean() <= 1.5 * (
        baseline / result.actual - 1
    ).abs().mean()
    assert len(run.output("models")) == history.ngroups


@parametrize_runs(prices.stock_unit_root_decision)
def test_unit_root_p_values_are_interpolated_from_critical_values(run):
    expected = []
    critical_table = np.transpose(list(DICKEY_FULLER_CRITICAL.values()))
    for symbol, closes in run.sql(PRICES_SQL).groupby("symbol").adjusted:
        for diff_order in (0, 1) if len(closes) >= 30 else ():
            x = np.diff(closes, diff_order)
            regressors = design_matrix(np.arange(len(x) - 1), x[:-1])
            statistic = np.nan
            if (
                np.linalg.matrix_rank(
                    np.column_stack([regressors, np.diff(x)]), tol=1e-7
                )
                == 4
            ):
                statistic = np.divide(*least_squares(np.diff(x), regressors))[2]
            critical_values = [
                np.interp(len(x) - 1, list(DICKEY_FULLER_CRITICAL), column)
                for column in critical_table
            ]
            p = np.interp(statistic, critical_values, DICKEY_FULLER_LEVELS)
            expected.append(
                (
                    symbol,
                    diff_order,
                    len(x) - 1,
                    statistic,
                    p,
                    None if np.isnan(p) else p < 0.05,
                )
            )
    expected = pd.DataFrame(expected, columns=run.table.column_names)
    assert_same_rows(run.table, expected, rtol=1e-6)
    min_diff_order = (
        expected.differences.where(expected.p_value < 0.05)
        .groupby(expected.symbol)
        .min()
    )
    assert_same_rows(
        run.output("differences_needed"), min_diff_order.rename("needed").reset_index()
    )
