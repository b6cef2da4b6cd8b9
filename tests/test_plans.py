"""Tests for the shared query patterns, with thresholds lowered so small inputs exercise the large-input code paths."""

import math
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyworks.plans.bounded import RowLimitExceededError, collect_bounded
from tallyworks.plans.components import connected_components
from tallyworks.plans.groups import TILE_KEYS, join_group_summary, tile
from tallyworks.plans.lineage import materialize, temporary_tables
from tallyworks.plans.moments import gather_moments
from tallyworks.plans.neighbours import PivotCells, knn_join
from tallyworks.plans.parallel import (
    estimate_input_splits,
    map_concurrently,
    spread,
    copartition,
    task_count,
    ensure_parallelism,
)
from tallyworks.plans.quantiles import exact_quantiles
from tallyworks.plans.relay import Relay
from tallyworks.plans.scan import Scan
from tallyworks.sources.shards import exists
from tests.brute_force import squared_distances
from tests.support import assert_same_rows, rows


@pytest.fixture(scope="module")
def readings():
    rng = np.random.default_rng(0)
    values = np.where(rng.random(600) < 0.1, np.nan, rng.integers(-40, 40, 600))
    return pd.DataFrame(
        {
            "key": rng.choice(["hot", "a", "b", None], 600, p=[0.7, 0.1, 0.1, 0.1]),
            "id": range(600),
            "x": values,
        }
    )


def test_scan_splits_skewed_group_and_matches_window_semantics(
    scattered_table, readings
):
    scan = Scan.over(
        scattered_table("key string, id int, x double", readings.to_numpy()),
        ["key"],
        ["-id"],
    )
    assert scan.rows.where("key = 'hot'").select("_slice").distinct().count() > 2
    result = (
        scan.numbered("place", "size")
        .sums({"sum": "x"})
        .maxima({"most": "x"})
        .lagged("x", "before")
        .result()
    )
    groups = readings[::-1].groupby("key", dropna=False).x
    assert_same_rows(
        result,
        readings.assign(
            place=groups.cumcount() + 1,
            size=groups.transform("size"),
            sum=groups.transform(lambda x: x.expanding().sum()),
            sum_total=groups.transform("sum"),
            most=groups.transform(lambda x: x.expanding().max()),
            before=groups.shift(),
        ),
    )


def test_exact_quantiles_match_numpy(scattered_table, readings):
    probs = {"low": 0, "sixth": 1 / 6, "middle": 0.5, "top": 0.99, "high": 1}
    result = exact_quantiles(
        scattered_table("key string, id int, x double", readings.to_numpy()),
        ["key"],
        "x",
        probs,
    )
    groups = readings.groupby("key", dropna=False).x
    assert_same_rows(
        result,
        pd.DataFrame(
            {name: groups.quantile(p) for name, p in probs.items()}
        ).reset_index(),
    )


def test_moments_are_numerically_stable_with_large_offset(spark):
    columns = {
        "far": "1e9 + id % 7",
        "flat": "0.1 + 0 * id",
        "y": "if(id = 0, NULL, 3 * (id % 7) + 2)",
    }
    moments = gather_moments(spark.range(0, 700, numPartitions=9), columns)
    fit = moments.regress("y", ["far", "flat"])
    assert (moments.n, moments.product("flat", "flat"), fit.rank) == (699, 0, 1)
    assert fit.slopes == pytest.approx([3, 0])
    assert fit.r_squared == pytest.approx(1)


@pytest.mark.parametrize("edges_per_task", [25, 10_000])
def test_connected_components_of_chain_star_and_isolated_pair(table, edges_per_task):
    chain = np.random.default_rng(0).permutation(60).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *[(150, leaf) for leaf in range(100, 150)],
        (201, 200),
        (200, 201),
        (300, 300),
    ]
    expected = [
        (node, node // 100 * 100) for node in [*range(60), *range(100, 151), 200, 201]
    ]
    assert (
        rows(connected_components(table("a bigint, b bigint", edges), edges_per_task))
        == expected
    )


@pytest.mark.parametrize("cell_rows", [8, None])
def test_knn_join_matches_brute_force_with_ties_and_duplicates(table, cell_rows):
    rng = np.random.default_rng(0)
    points = np.vstack(
        [rng.integers(0, 6, (200, 3)), np.ones((150, 3)), rng.normal(0, 30, (100, 3))]
    )
    df = table("id int, point array<double>", enumerate(points))
    distances = np.sqrt(squared_distances(points, points)) + np.diag(
        [np.inf] * len(points)
    )
    expected = [
        (query, neighbour, distances[query, neighbour], rank)
        for query, neighbours in enumerate(
            distances.round(9).argsort(kind="stable")[:, :4]
        )
        for rank, neighbour in enumerate(neighbours, 1)
    ]
    result = knn_join(df, df, 4, exclude_self=True, cell_rows=cell_rows)
    assert_same_rows(result, pd.DataFrame(expected, columns=result.columns))


@pytest.mark.parametrize("origin", [0, 1e9])
def test_prunes_most_cells_with_full_recall_on_high_dimensional_clusters(origin):
    rng = np.random.default_rng(0)
    points = (
        origin
        + rng.normal(0, 2, (40, 64))[rng.integers(0, 40, 20_000)]
        + rng.normal(0, 1, (20_000, 64))
    )
    cells = PivotCells.fit(points[::5])
    point_idx, cell_ids, pivot_distances = cells.within(points, np.zeros(len(points)))
    assert sorted(point_idx) == list(range(len(points)))

    queries = points[:100]
    distances = np.array(
        [np.linalg.norm(points[point_idx] - query, axis=1) for query in queries]
    )
    search_radii = np.sort(distances)[:, 10]
    probes = set(
        zip(
            *cells.enclosing(cell_ids, pivot_distances).within(queries, search_radii)[
                :2
            ]
        )
    )
    query_idx, neighbour_idx = np.nonzero(distances <= search_radii[:, None])
    assert set(zip(query_idx, cell_ids[neighbour_idx])) <= probes
    assert len(probes) < 0.2 * len(queries) * len(set(cell_ids))


def test_relay_survives_cache_eviction_and_retains_only_latest_table(
    spark, monkeypatch
):
    def count_and_sum(batch):
        return np.array([batch.num_rows, batch["id"].to_numpy().sum()])

    with Relay(spark) as relay:
        old_files = (
            relay.advance(spark.range(0, 100, numPartitions=5))
            .unpersist(True)
            .select("id")
            .inputFiles()
        )
        new_files = (
            relay.advance(relay.table.selectExpr("2 * id AS id"))
            .unpersist(True)
            .select("id")
            .inputFiles()
        )
        assert relay.sum(count_and_sum).tolist() == [100, 9_900]
        monkeypatch.setattr("tallyworks.plans.relay.MERGE_LANES", 2)
        assert relay.sum(count_and_sum).tolist() == [100, 9_900]
        assert exists(spark, new_files[0]) and not any(
            exists(spark, path) for path in old_files
        )
    assert not exists(spark, new_files[0])


def test_tiled_join_bounds_tile_size_and_emits_each_pair_once(spark):
    df = spark.range(90).withColumn("key", (F.col("id") < 80).cast("int"))
    left, right = tile(df, df, "key", "id", rows=10)
    assert left.groupBy("key", *TILE_KEYS).count().agg(F.max("count")).first()[0] < 25
    pairs = rows(
        left.join(right.withColumnRenamed("id", "other"), ["key", *TILE_KEYS]).select(
            "id", "other"
        )
    )
    assert len(pairs) == len(set(pairs)) == 80 * 80 + 10 * 10


def test_join_group_summary_handles_null_keys_and_empty_key_list(table):
    df = table("key string, x int", [("a", 1), (None, 2), (None, 3)])
    assert rows(join_group_summary(df, df.groupBy("key").count(), ["key"])) == [
        (None, 2, 2),
        (None, 3, 2),
        ("a", 1, 1),
    ]
    assert rows(join_group_summary(df, df.agg(F.sum("x").alias("total")), [])) == [
        (None, 2, 6),
        (None, 3, 6),
        ("a", 1, 6),
    ]


def test_join_group_summary_supports_aqe_skew_join(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = session.range(0, 20_000, numPartitions=4).selectExpr(
        "if(id % 10 > 0, 0, id) AS key", "xxhash64(id) AS x"
    )
    joined_df = join_group_summary(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 20_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.fixture(scope="module")
def large_file(spark):
    """Return a single-file DataFrame with three input splits per default shuffle partition."""
    session = spark.newSession()
    df = materialize(
        session.range(0, 100_000, 1, 1).select(F.xxhash64("id").alias("id"))
    )
    file_size = Path(urlparse(df.inputFiles()[0]).path).stat().st_size
    session.conf.set(
        "spark.sql.files.maxPartitionBytes",
        math.ceil(file_size / (3 * task_count(session))),
    )
    return df


def test_shuffle_partitions_scale_with_input_and_join_estimate_sums_inputs(
    spark, large_file
):
    baseline = task_count(spark)
    small_df = large_file.sparkSession.range(5)
    assert [
        spread(df, "id").rdd.getNumPartitions() for df in (small_df, large_file)
    ] == [baseline, 3 * baseline]
    assert [
        df.rdd.getNumPartitions() for df in copartition([small_df, large_file], "id")
    ] == [3 * baseline] * 2
    assert estimate_input_splits(large_file.join(large_file, "id")) == 6 * baseline


def test_unknown_input_size_uses_default_partition_count(spark):
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,)], 1), "id int"
    )
    assert spread(unknown_size_df, "id").rdd.getNumPartitions() == task_count(spark)


def test_ensure_parallelism_repartitions_only_scans_with_too_few_splits(
    spark, large_file
):
    assert ensure_parallelism(large_file, "id") is large_file
    assert ensure_parallelism(
        materialize(spark.range(0, 5, 1, 1)), "id"
    ).rdd.getNumPartitions() == task_count(spark)


def test_materialize_writes_to_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert all(
        str(tmp_path) in path for path in materialize(session.range(3)).inputFiles()
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(RowLimitExceededError, match="more than 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")


def test_temporary_tables_deletes_only_tables_created_in_scope(spark):
    existing_df = materialize(spark.range(1))
    with temporary_tables(spark):
        outer_df = materialize(spark.range(2))
        with temporary_tables(spark):
            inner_df = map_concurrently(spark, materialize, [spark.range(3)])[0]
        assert outer_df.count() == 2
    assert [
        exists(spark, df.inputFiles()[0]) for df in (existing_df, outer_df, inner_df)
    ] == [True, False, False]
