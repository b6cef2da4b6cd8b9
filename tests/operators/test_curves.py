"""Tests for time-sliced Cox regression and local regression, checked against NumPy reference implementations."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyworks.operators.local_regression import local_regression
from tallyworks.operators.survival.cox import CoxSpec, cox_model, cox_models
from tests import brute_force
from tests.support import to_pandas, rows


def test_cox_solves_score_equations_with_many_distinct_times(spark):
    rng = np.random.default_rng(0)
    x = np.column_stack([rng.normal(size=200_000), rng.random(200_000) < 0.3])
    time = rng.exponential(np.exp(-x @ [0.5, -1]))
    event = rng.random(200_000) < 0.7
    df = spark.createDataFrame(
        pd.DataFrame({"a": x[:, 0], "b": x[:, 1], "time": time, "event": event})
    )
    fit = cox_model(df, "time", F.col("event"), ["a", "b"]).fit

    x = x[np.argsort(-time)]
    event = event[np.argsort(-time)]
    risk = np.exp(x @ fit.estimates)
    mean = ((risk[:, None] * x).cumsum(axis=0) / risk.cumsum()[:, None])[event]
    second_moment = (
        np.einsum("i,ij,ik->ijk", risk, x, x).cumsum(axis=0)
        / risk.cumsum()[:, None, None]
    )[event]
    assert (x[event] - mean).sum(axis=0) == pytest.approx([0, 0], abs=1e-5)
    assert fit.covariance == pytest.approx(
        np.linalg.inv(second_moment.sum(axis=0) - mean.T @ mean), rel=1e-6
    )


def test_cox_is_invariant_to_slice_size_with_strata_ties_delayed_entry_and_competing_risks(
    spark,
):
    df = spark.range(400).selectExpr(
        "if(id % 3 = 0, 0, id % 7) AS stratum",
        "sin(id) AS a",
        "id % 2 AS b",
        "pmod(hash(id), 3) AS exit",
        "pmod(hash(id, 1), 4) AS start",
        "start + 1 + pmod(hash(id, 2), if(stratum = 0, 40, 3 + b)) AS stop",
    )
    specs = {
        "plain": CoxSpec(),
        "lingering": CoxSpec(subdistribution=True),
        "one": CoxSpec(["b"]),
    }
    args = (
        df,
        "stop",
        F.col("exit") == 1,
        ["a", "b"],
        specs,
        ["stratum"],
        "start",
        F.col("exit") == 2,
    )
    baseline = cox_models(*args)
    sliced = cox_models(*args, slice_numbers=2_000)
    for name in specs:
        assert baseline[name].fit.converged
        assert sliced[name].fit.estimates == pytest.approx(baseline[name].fit.estimates)
        assert sliced[name].residual_moments == pytest.approx(
            baseline[name].residual_moments, abs=1e-6
        )


def test_local_regression_matches_reference_for_dense_sparse_tied_and_tiny_groups(
    scattered_table,
):
    rng = np.random.default_rng(1)
    groups = {
        "dense": np.append(rng.lognormal(size=3_000), [400, -90]),
        None: rng.normal(size=40),
        "tied": np.append(rng.integers(0, 25, 150), np.zeros(90)),
        "tiny": np.arange(3.0),
    }
    records = [
        (name, x, np.sin(2 * x) + rng.normal(0, 0.3))
        for name, values in groups.items()
        for x in values
    ]
    df = scattered_table(
        "kind string, x double, y double", [*records, ("dense", None, 1.0)]
    )
    fit = local_regression(df, ["kind"], "x", "y", span=0.3, curve_points=9)
    result = to_pandas(fit.rows).fillna({"kind": ""})
    assert (
        len(result) == len(records) + 1 and result.fitted[result.x.isna()].isna().all()
    )
    for _, group in result.dropna(subset="x").groupby("kind"):
        fitted, sigma, std_errors = brute_force.local_quadratic(
            *group[["x", "y"]].to_numpy().T, len(group) * 3 // 10
        )
        np.testing.assert_allclose(group.fitted, fitted, atol=0.001)
        np.testing.assert_allclose(group.std_error, std_errors, rtol=0.01)
        np.testing.assert_allclose(group.sigma, sigma + 0 * fitted, rtol=0.001)
    curve = to_pandas(fit.curve.where("kind = 'tied'"), "x")
    assert list(curve.x) == list(range(0, 25, 3)) and (curve.low < curve.high)[2:].all()


def test_local_regression_on_dates_recovers_quadratic(table):
    records = [
        (dt.date(2024, 1, 1) + dt.timedelta(2 * n), (2.0 * n) ** 2) for n in range(16)
    ]
    curve = local_regression(
        table("day date, y double", records), [], "day", "y", span=0.5, curve_points=3
    ).curve
    assert rows(curve.selectExpr("day(day)", "round(fitted, 6) + 0")) == [
        (1, 0),
        (16, 225),
        (31, 900),
    ]
