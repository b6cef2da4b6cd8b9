"""Test multipolygons with holes, row expansion and mixed-type k-medoids against hand-calculated values."""

import pytest

from tallyworks.jobs.housing.places import tracts_in_neighborhoods
from tallyworks.operators.custom import expand_rows
from tallyworks.operators.models.medoids import cluster_k_medoids
from tallyworks.operators.spatial import centroids, polygon_join
from tests.support import rows

PARTS_SCHEMA = "parts array<array<array<struct<x: double, y: double>>>>"


def box(west, south, east, north):
    return [(west, south), (east, south), (east, north), (west, north)]


def test_centroids_handle_concavity_holes_multipolygons_and_winding_order(table):
    l_shape = [(0, 0), (4, 0), (4, 1), (1, 1), (1, 3), (0, 3)]
    cases = {
        "closed and clockwise": ([[[*l_shape[::-1], l_shape[-1]]]], 6, 1.5, 1),
        "concave": ([[l_shape]], 6, 1.5, 1),
        "far away": (
            [[[(x + 1e12, y - 1e12) for x, y in l_shape]]],
            6,
            1e12 + 1.5,
            1 - 1e12,
        ),
        "flat": ([[[(0, 0), (1, 1), (2, 2)]]], 0, None, None),
        "holed": (
            [[box(0, 0, 6, 4), box(1, 1, 3, 3)], [box(10, 0, 12, 2)[::-1]]],
            24,
            4.5,
            11 / 6,
        ),
        "nothing": ([], 0, None, None),
        "null": (None, None, None, None),
    }
    centroids_df = centroids(
        table(
            f"name string, {PARTS_SCHEMA}",
            [(name, case[0]) for name, case in cases.items()],
        )
    )
    assert rows(centroids_df.drop("parts")) == [
        (name, *case[1:]) for name, case in cases.items()
    ]


def test_polygon_join_excludes_hole_but_includes_its_boundary_and_island(table):
    lake_df = table(
        f"name string, {PARTS_SCHEMA}",
        [("lake", [[box(0, 0, 10, 10), box(2, 2, 8, 8)], [box(4, 4, 6, 6)]])],
    )
    points_df = table(
        "x double, y double", [(x, 5) for x in (-1, 0, 1, 2, 3, 4, 5, None)]
    )
    assert rows(polygon_join(points_df, lake_df).select("x")) == [
        (0,),
        (1,),
        (2,),
        (4,),
        (5,),
    ]


def test_tract_is_assigned_by_centroid_even_when_centroid_is_outside_tract(
    spark, table, tmp_path
):
    tracts = [
        ("split", [[box(0, 0, 1, 1)], [box(9, 0, 10, 1)]]),
        ("remote", [[box(50, 50, 52, 52)]]),
    ]
    neighborhoods = [
        ("west", [[box(0, 0, 2, 2)]]),
        ("middle", [[box(4, 0, 5, 2)]]),
        ("all", [[box(0, 0, 10, 2)]]),
    ]
    table(f"tract string, {PARTS_SCHEMA}", tracts).write.parquet(
        str(tmp_path / "tracts.parquet")
    )
    table(f"neighborhood string, {PARTS_SCHEMA}", neighborhoods).write.parquet(
        str(tmp_path / "neighborhoods.parquet")
    )
    assert rows(tracts_in_neighborhoods(spark, str(tmp_path))) == [
        ("remote", "(none)", 1, 4, 51, 51),
        ("split", "all", 2, 2, 5, 0.5),
        ("split", "middle", 2, 2, 5, 0.5),
    ]


@pytest.mark.parametrize("keep_empty", [False, True])
def test_expand_rows_handles_empty_null_duplicate_and_large_expansions(
    table, keep_empty, capsys
):
    def generate_rows(count, word):
        return None if count is None else ([number, word] for number in range(count))

    records = [
        (1, 0, "a"),
        (2, None, "b"),
        (3, 2, None),
        (3, 2, None),
        (4, 200_000, "d"),
    ]
    df = table("id int, `n.times` int, word string", records)
    expanded_df = expand_rows(
        df, ["n.times", "word"], generate_rows, "number bigint, word string", keep_empty
    )
    assert expanded_df.columns == ["id", "n.times", "number", "word"]
    null_padded_rows = [(1, 0, None, None), (2, None, None, None)] * keep_empty
    assert rows(expanded_df.filter("id < 4")) == null_padded_rows + [
        (3, 2, number, None) for number in (0, 0, 1, 1)
    ]
    assert expanded_df.filter("word = 'd'").count() == 200_000
    expanded_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_k_medoids_minimises_total_distance_and_ignores_null_features(table):
    records = zip(range(1, 9), [0, 1, 2, 8, 9, 10, 4, None], [*"aaabbb", None, None])
    df = table("id int, size int, kind string", records).selectExpr(
        "*", "int(NULL) AS unknown"
    )
    clustered_df = cluster_k_medoids(df, "id", ["size", "unknown"], ["kind"], 2)
    clustered_df = clustered_df.selectExpr("id", "medoid_id", "round(distance, 9)")
    distances = [0.1, 0.05, 0, 0.05, 0, 0.05, 0.2, 1]
    assert rows(clustered_df) == list(
        zip(range(1, 9), [3, 3, 3, 5, 5, 5, 3, 3], distances)
    )


def test_medoid_count_is_capped_at_distinct_row_count(table):
    df = table("id string, size int", [("b", 1), ("a", 1), ("c", 5)])
    assert (
        len(
            set(
                rows(
                    cluster_k_medoids(df, "id", ["size"], [], 8).select(
                        "medoid_id", "distance"
                    )
                )
            )
        )
        == 2
    )
    assert rows(cluster_k_medoids(df.limit(0), "id", ["size"], [], 8)) == []
