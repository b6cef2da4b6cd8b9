"""Test feature binning and gradient boosting against reference results."""

import math

import numpy as np
import pandas as pd
import pytest
from tallyworks.operators.models import growing, learners
from tallyworks.operators.models.binning import Cuts, learn_cuts
from tallyworks.operators.models.training import train
from tallyworks.plans.bounded import create_local_dataframe
from tests.support import rows

BOOSTING_SCHEMA = (
    "x array<double>, label double, weight double, validation boolean, draw bigint"
)


def make_boosting_rows(size: int, seed: int) -> list[tuple]:
    rng = np.random.default_rng(seed)
    x = np.column_stack(
        [rng.normal(size=size), rng.integers(0, 5, size), rng.random((size, 9)) < 0.4]
    )
    label = rng.random(size) < 1 / (1 + np.exp(-x[:, 0] * x[:, 2] - x[:, 1] + 2))
    weight = rng.integers(1, 4, size).astype(float)
    is_validation = rng.random(size) < 0.2
    return list(
        zip(
            x.tolist(),
            label.astype(float),
            weight,
            is_validation,
            rng.integers(2**62, size=size),
        )
    )


def test_bundled_bin_codes_match_threshold_splits():
    x = np.random.default_rng(0).integers(0, 70, (500, 14)).astype(float)
    x[::7, 3] = np.nan
    cuts = Cuts.at([np.arange(count) + 0.5 for count in (63, 63, 20, 3, 0, *[1] * 9)])
    codes = cuts.encode(x)
    assert len(codes) == 4
    goes_right = np.take_along_axis(cuts.sides(), codes[cuts.bundle], 1)
    assert np.array_equal(goes_right.T, x[:, cuts.feature] > cuts.threshold)


def test_learn_cuts_preserves_rare_values_and_builds_equal_frequency_bins(spark):
    features_df = spark.range(6_400).selectExpr(
        "0 AS table", "array(double(id), double(id > 0), 7D, NULL) AS x"
    )
    (cuts,) = learn_cuts(features_df, [4])
    assert list(zip(cuts.feature, cuts.threshold))[1:] == [
        *[(0, 100 * n - 0.5) for n in range(1, 64)],
        (1, 0.5),
    ]


def test_boosted_stumps_match_reference_with_stored_margins(table, monkeypatch):
    monkeypatch.setattr(growing, "STORE_COST", 0)
    rng = np.random.default_rng(1)
    x = rng.integers(0, 12, (600, 3)).astype(float)
    y = 1e4 * (np.sin(x[:, 0]) + (x[:, 1] > 7) + rng.normal(0, 0.2, 600))
    margin = np.full(600, y.mean())
    for _ in range(10):
        splits = [
            x[:, feature] > threshold for feature in range(3) for threshold in range(11)
        ]
        best_split = max(
            splits,
            key=lambda split: sum(
                (y - margin)[s].sum() ** 2 / (s.sum() + 1) for s in (split, ~split)
            ),
        )
        margin = margin + sum(
            0.3 * s * (y - margin)[s].sum() / (s.sum() + 1)
            for s in (best_split, ~best_split)
        )
    df = table(
        BOOSTING_SCHEMA,
        [(features, label, 2.0, False, 0) for features, label in zip(x.tolist(), y)],
    )
    ((model,),) = growing.boost(
        [df], [learners.boosted_trees("regress", 10, 1, 0.3).booster]
    )
    assert model.start + model.trees.total(x) == pytest.approx(margin, abs=0.01)


def test_boosting_is_invariant_to_partitioning_batch_size_and_shared_passes(
    spark, table
):
    records = make_boosting_rows(3_000, 2)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "170")
    deep, shallow = (
        learners.boosted_trees("classify", 45, depth, 0.1, 0.6).booster
        for depth in (4, 2)
    )
    ((standalone_model,),) = growing.boost(
        [table(BOOSTING_SCHEMA, records).coalesce(1)], [deep]
    )
    datasets = make_boosting_rows(500, 3), records[::-1]
    dfs = [
        create_local_dataframe(session, dataset, BOOSTING_SCHEMA).repartition(7)
        for dataset in datasets
    ]
    batched_model = growing.boost(dfs, [shallow, deep])[1][1]
    assert (
        standalone_model.start == batched_model.start
        and len(standalone_model.trees.values) > 5
    )
    assert all(map(np.array_equal, standalone_model.trees, batched_model.trees))


def test_shared_passes_do_not_degrade_log_loss_for_shallow_trees(table):
    train_df = table(BOOSTING_SCHEMA, make_boosting_rows(4_000, 5))
    test_rows = make_boosting_rows(4_000, 6)
    boosters = [
        learners.boosted_trees("classify", 40, 2, 0.1, stride=stride).booster
        for stride in (0, 0.4)
    ]
    x = np.array([row[0] for row in test_rows])
    labels = np.array([row[1] for row in test_rows])
    margins = [
        model.start + model.trees.total(x)
        for (model,) in growing.boost([train_df], boosters)
    ]
    sequential_loss, shared_pass_loss = (
        (np.logaddexp(0, margin) - labels * margin).mean() for margin in margins
    )
    assert shared_pass_loss < 1.01 * sequential_loss < 0.53
