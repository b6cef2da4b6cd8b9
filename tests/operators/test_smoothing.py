"""Test batched exponential smoothing of multiple series."""

import datetime as dt

import numpy as np
import pytest

from tallyworks.operators.timeseries.forecasters import replace_spikes
from tallyworks.operators.timeseries.selection import search_models
from tallyworks.operators.timeseries.smoothing import EtsSpec, SmoothingFamily
from tallyworks.operators.windows import Series
from tallyworks.plans.groups import map_lots
from tests.support import rows


def make_weekly_series(seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate a weekly-seasonal series with random gaps, one long gap and a seed-dependent start, length and scale."""
    rng = np.random.default_rng(seed)
    steps = np.arange(120 + 17 * seed)
    days = (
        19_000
        + 3 * seed
        + steps[(rng.random(len(steps)) > 0.05) & ((steps < 70) | (steps > 87))]
    )
    return days, 10.0**seed * (
        50 + 0.1 * (days - days[0]) + 3 * (days % 7) + rng.normal(size=len(days))
    )


def reference_smoothing_fit(
    days, values, spec, alpha, beta, gamma, phi
) -> tuple[float, float]:
    """Return the AICc and one-step-ahead forecast of an ETS model."""
    values, is_multiplicative = (
        replace_spikes(days, values, 7),
        spec.season == "multiplicative",
    )
    means = np.array([values[:56][days[:56] % 7 == phase].mean() for phase in range(7)])
    level = means.mean()
    slope = 0.0
    observed = dict(zip(days, values))
    predictions = []
    seasonals = (
        means / level
        if is_multiplicative
        else (means - level) * (spec.season != "none")
    )
    for day in range(days[0], days[-1] + 2):
        slope *= phi
        level += slope
        predicted = (
            level * seasonals[day % 7]
            if is_multiplicative
            else level + seasonals[day % 7]
        )
        predictions += [predicted] * (day in observed)
        error = observed.get(day, predicted) - predicted
        adjusted_error = error / seasonals[day % 7] if is_multiplicative else error
        seasonals[day % 7] += gamma * error / (level if is_multiplicative else 1)
        level = level + alpha * adjusted_error
        slope = slope + beta * adjusted_error
    n, num_params = len(days), spec.size(7)
    error_scale = (
        np.array(predictions)
        if spec.error == "multiplicative"
        else np.full(n, values.mean())
    )
    deviance = (
        n * np.log((((values - predictions) / error_scale) ** 2).mean())
        + 2 * np.log(error_scale).sum()
    )
    return deviance + 2 * num_params * n / (n - num_params - 1), predicted


def test_batched_fits_match_per_series_reference():
    family = SmoothingFamily()
    histories = [make_weekly_series(seed) for seed in range(4)]
    candidates = [
        (history, model)
        for history, models in zip(histories, family.search_together(histories))
        for model in models
    ]
    fits = family.fit_together(
        [(*history, history[0][-1:] + 1, *model[:3]) for history, model in candidates]
    )
    assert len(fits) == 4 * 18
    for (history, model), fit in zip(candidates, fits):
        assert (model[7], fit["forecast"][0]) == pytest.approx(
            reference_smoothing_fit(*history, EtsSpec(*model[:3]), *model[3:7]), 1e-9
        )
    assert [model[:7] for _, model in candidates[:18]] == [
        model[:7] for model in family.search(*histories[0])
    ]


def test_search_models_batches_series_within_task(table):
    class BatchSizeSpy:
        form, findings = "company int", "aicc double"

        def search(self, days, values):
            return [(1, 0.0)]

        def search_together(self, histories):
            return [[(len(histories), 0.0)]] * len(histories)

    records = [
        (key, dt.date(2024, 1, 1 + day), 1.0)
        for key in range(600)
        for day in range(1 + key % 2)
    ]
    candidates_df = search_models(
        table("key int, day date, x double", records),
        Series(["key"], "day", "x"),
        BatchSizeSpy(),
        2,
    )
    keys, batch_sizes = zip(*sorted(rows(candidates_df.select("key", "company"))))
    assert keys == tuple(range(1, 600, 2))
    assert max(batch_sizes) > 1


def test_map_lots_batches_complete_sorted_groups_within_row_limit(spark):
    def describe_batch(batch):
        return {
            i: {"rows": len(g["id"]), "step": np.diff(g["id"]).min(), "lot": len(batch)}
            for i, g in enumerate(batch)
        }

    df = spark.range(210_000, 0, -1).selectExpr("nullif(id % 30, 0) AS key", "id")
    result = map_lots(
        df, ["key"], ["id"], describe_batch, "rows int, step int, lot int", 15_000
    ).collect()
    assert sorted((row.key or 0, row.rows, row.step) for row in result) == [
        (key, 7_000, 30) for key in range(30)
    ]
    assert max(row.lot for row in result) == 2
