"""Tests for model refits in recursive feature elimination."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyworks.operators.inference.logistic import fit_logistic_model
from tallyworks.operators.models import elimination
from tests.support import patch_in_current_thread, rows


def test_refits_warm_start_from_full_model(table, monkeypatch):
    pass_counts, maximise = [], elimination.maximise

    def spy_maximise(*args):
        fits = maximise(*args)
        pass_counts.append([fit.passes for fit in fits.values()])
        return fits

    patch_in_current_thread(monkeypatch, elimination, "maximise", spy_maximise)
    rng = np.random.default_rng(0)
    x = rng.normal(size=(1_500, 4))
    outcomes = (x @ [2, -1, 0.1, 0] + rng.logistic(size=len(x)) > 1).astype(int)
    records = [
        (y, 1 + index % 3, *values)
        for index, (y, values) in enumerate(zip(outcomes, x))
    ]
    df = table("outcome int, fold int, a double, b double, c double, d double", records)
    result = elimination.recursive_elimination(
        df, F.col("outcome"), list("abcd"), ["fold"]
    )
    reference_model = fit_logistic_model(df, F.col("outcome"), result.model.terms)
    max_diff_df = df.selectExpr(
        f"max(abs(({result.model.probability_sql}) - ({reference_model.probability_sql})))"
    )
    assert max_diff_df.first()[0] == pytest.approx(0, abs=1e-9)
    assert rows(result.by_fold.select("converged").distinct()) == [(True,)]
    assert np.mean(pass_counts[1]) < 0.7 * np.mean(pass_counts[0])
