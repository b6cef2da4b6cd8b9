"""Tests for per-task histogram aggregation in a boosting pass, checked against traversing every tree for every row."""

import numpy as np
import pyarrow as pa
import pytest

from tallyworks.operators.models import growing
from tallyworks.operators.models.binning import Cuts


@pytest.mark.parametrize("sample", [0.5, 1.0])
def test_trees_share_histogram_aggregation_on_large_block(sample):
    rng = np.random.default_rng(0)
    size = 24_000
    cuts = Cuts.at([np.arange(20) / 20, np.arange(15) / 15, [0.5]])
    x = rng.random((size, 3))
    label = rng.normal(size=size)
    row_hash = rng.integers(0, 2**64, size, np.uint64)
    table_stats = growing._TableStats(0, cuts, 0.0, 1.0, 1.0, False)
    columns = {
        "table": np.zeros(size, int),
        "validation": np.zeros(size, bool),
        "x": list(x),
        "label": label,
    }
    batches = pa.table(
        {**columns, "weight": np.ones(size), "draw": row_hash}
    ).to_batches(1_000)
    leaf_counts = [512, 16, 4, 4, 2, 2, 2, *[1] * 70]
    trees = [
        (2 * int(rng.integers(2**63)) + 1, rng.integers(len(cuts.bin), size=count))
        for count in leaf_counts
    ]
    pass_spec = growing._PassSpec(
        table_stats,
        0,
        growing.Booster(False, 99, 10, 0.1, sample, 1, 0, 1, 0),
        0.0,
        1.0,
        [],
        0,
        trees,
    )

    goes_right = x[:, cuts.feature] > cuts.threshold
    expected = []
    for multiplier, splits in trees:
        node, in_sample = (
            np.ones(size, int),
            row_hash * np.uint64(multiplier) >> np.uint64(32) < sample * 2**32,
        )
        while node[0] < len(splits):
            node = 2 * node + goes_right[np.arange(size), splits[node]]
        for derivative in (
            np.rint(label * growing.FIXED_POINT_SCALE) * in_sample,
            growing.FIXED_POINT_SCALE * in_sample,
        ):
            left_sums = [
                np.bincount(node - len(splits), derivative * ~mask, len(splits))
                for mask in goes_right.T
            ]
            expected.append(np.transpose(left_sums).ravel())

    (encoded_batch,) = growing._encode([table_stats], batches)
    assert np.array_equal(
        growing._aggregate_batch_stats([pass_spec], encoded_batch),
        np.concatenate(expected),
    )
    assert (
        len(
            list(
                growing._Block(encoded_batch.to_pylist()[0], cuts).companies(pass_spec)
            )
        )
        < len(trees) / 3
    )
