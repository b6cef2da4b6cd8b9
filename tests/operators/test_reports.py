"""Test outbreak metrics and control charts against hand-calculated values."""

import datetime as dt

import pytest

from tallyworks.operators import population
from tallyworks.operators.quality import control_chart
from tallyworks.operators.windows import Series
from tests.support import to_pandas


def test_incident_counts_per_capita_rates_and_periods_since_threshold(table):
    totals = [(1, 555), (8, 5_578), (9, 5_500), (15, 19_000)]
    df = table(
        "day date, cases bigint, people double",
        [(dt.date(2024, 1, day), n, 7.6e9) for day, n in totals],
    )
    df = population.cumulative_to_incident(df, ["people"], "day", ["cases"])
    df = population.flag_weekly_snapshots(
        population.per_capita(df, "people", {"rate": "cases"}, 1_000_000), "day"
    )
    since_col = population.periods_since_threshold(
        Series(["people"], "day", "cases"), 1_000
    )
    assert to_pandas(df.withColumn("since", since_col), "day")[
        ["new_cases", "rate", "weekly", "since"]
    ].to_dict("list") == {
        "new_cases": [555, 5_023, 0, 13_500],
        "rate": [0.1, 0.7, 0.7, 2.5],
        "weekly": [True, True, False, True],
        "since": [0, 0, 1, 2],
    }


def test_control_chart_computes_limits_and_flags_breaches_and_runs(table):
    # Fifteen zeros and one 16 give a mean of 1 and a sample standard deviation of 4.
    readings_df = table(
        "line string, n int, x double", [("a", n, 16 * (n == 8)) for n in range(16)]
    )
    chart = to_pandas(control_chart(readings_df, ["line"], ["n"], "x"), "n")
    assert list(chart[["centre", "lcl", "ucl"]].iloc[0]) == pytest.approx([1, -11, 13])
    assert list(chart.n[chart.breach]) == [8]
    assert list(chart.n[chart.in_run]) == [6, 7, 15]
