import math

import numpy as np
import pytest

from tallyworks.jobs.fraud import balancing
from tests.support import parametrize_runs

TRANSACTIONS_SQL = "FROM card_transactions ORDER BY txn_id"


@parametrize_runs(balancing.stratified_split_folds)
def test_splits_and_folds_are_balanced_and_uncorrelated_with_id(run):
    assignments = run.rows("txn_id").assign(
        hour=run.sql(TRANSACTIONS_SQL).elapsed_s // 3600
    )
    for _, class_df in assignments.groupby("is_fraud"):
        split_counts = class_df.split.value_counts()
        assert split_counts.train == math.ceil(3 * len(class_df) / 5)
        assert split_counts.valid == math.ceil((len(class_df) - split_counts.train) / 2)
        assert all(
            np.ptp(np.bincount(class_df[fold], minlength=11)[1:]) <= 1
            for fold in ("fold_a", "fold_b")
        )
    hour_folds = assignments[["hour", "group_fold"]].drop_duplicates()
    assert hour_folds.hour.is_unique
    assert np.ptp(hour_folds.group_fold.value_counts()) <= 1
    corr_matrix = np.corrcoef(
        [
            assignments.index,
            assignments.fold_a,
            assignments.fold_b,
            assignments.split == "train",
        ]
    )
    assert np.abs(corr_matrix - np.eye(4)).max() < 4 / np.sqrt(len(assignments))


@parametrize_runs(balancing.fraud_class_rebalance)
def test_rebalanced_classes_have_equal_sizes(run):
    result = run.rows()
    classes = result.groupby("is_fraud")
    assert np.allclose(classes.weight.sum(), 0.5)
    assert result.down_copies.isin([0, 1]).all()
    assert result.up_copies.min() == 1
    assert (
        set(classes.down_copies.sum())
        == {classes.size().min()}
        == set(run.output("down_sampled").is_fraud.value_counts())
    )
    assert (
        set(classes.up_copies.sum())
        == {classes.size().max()}
        == set(run.output("up_sampled").is_fraud.value_counts())
    )
    assert result.bootstrap_copies.mean() == pytest.approx(
        1, abs=4 / np.sqrt(len(result))
    )
    assert (result.bootstrap_copies == 0).mean() == pytest.approx(
        1 / math.e, abs=2 / np.sqrt(len(result))
    )
