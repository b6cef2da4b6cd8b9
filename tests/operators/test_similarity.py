"""Test that optimised searches match brute-force pairwise comparison."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from tallyworks.operators import spatial
from tests.brute_force import squared_distances
from tests.support import rows

MEMBERSHIP_SCHEMA = "entity bigint, feature bigint"


@pytest.fixture(scope="module")
def holdings():
    """Return a binary entity-feature matrix with a high-frequency feature, an all-ones row and many duplicate rows."""
    matrix = np.random.default_rng(0).random((150, 40)) < 0.7 / np.arange(1, 41) ** 0.6
    matrix[0], matrix[100:] = True, np.arange(40) < 2
    return matrix[matrix.any(axis=1)].astype(int)


def reference_component_labels(adjacency):
    reachable = adjacency | np.eye(len(adjacency), dtype=bool)
    for _ in range(len(adjacency).bit_length()):
        reachable = reachable.astype(float) @ reachable > 0
    return reachable.argmax(axis=1)


def find_top_three_neighbours(matrix):
    overlap_matrix, expected = matrix @ matrix.T, []
    for entity, overlaps in enumerate(overlap_matrix):
        scores = {
            neighbour: Fraction(int(n) ** 2, int(overlap_matrix[neighbour, neighbour]))
            for neighbour, n in enumerate(overlaps)
            if n and neighbour != entity
        }
        cutoff = min(sorted(scores.values())[-3:], default=0)
        expected += [
            (entity, neighbour, overlaps[neighbour])
            for neighbour, score in scores.items()
            if score >= cutoff
        ]
    return expected


def test_neighbourhood_sums_are_exact_across_tile_boundaries(table):
    points = np.random.default_rng(0).integers(-12, 13, (500, 2)) + [
        spatial.TILE_UNITS,
        0,
    ]
    df = table(
        "id int, x bigint, y bigint",
        [(point_id, *point) for point_id, point in enumerate(points)],
    )
    in_box = np.abs(points[:, None] - points).max(axis=2) < 5
    in_disc = squared_distances(points, points) <= 25
    for sum_fn, mask in ((spatial.box_sums, in_box), (spatial.disc_sums, in_disc)):
        assert rows(sum_fn(df, ["id"], 5).select("id", "id_sum")) == list(
            enumerate(mask @ np.arange(500))
        )
    assert spatial.bbox_join(df, df.drop("id"), 5).count() == in_box.sum()


def test_polygon_join_includes_boundaries_and_excludes_concavities_at_any_scale(table):
    rings = [
        ("u", [(0, 0), (6, 0), (6, 6), (4, 6), (4, 2), (2, 2), (2, 6), (0, 6)]),
        ("vast", [(-1e6, 5), (1e6, 5), (0, 1e6)]),
    ]
    points_df = table(
        "name string, x double, y double",
        [
            ("arm", 1, 2),
            ("corner", 4, 6),
            ("edge", 3, 2),
            ("notch", 3, 4),
            ("left", -1, 2),
        ],
    )
    joined_df = spatial.polygon_join(
        points_df,
        table("shape string, ring array<struct<x: double, y: double>>", rings),
    )
    assert rows(joined_df.select("name", "shape")) == [
        ("arm", "u"),
        ("corner", "u"),
        ("corner", "vast"),
        ("edge", "u"),
    ]
