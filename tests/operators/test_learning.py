import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tallyworks.operators.features import transforms
from tallyworks.operators.features.imputation import impute_model, impute_predicted
from tallyworks.operators.features.recipe import Recipe
from tallyworks.operators.models import learners, metrics, sampling, synthetic
from tallyworks.operators.models.clustering import (
    hierarchical_clusters,
    kmeans,
    kmeans_select,
)
from tallyworks.operators.models.elimination import recursive_elimination
from tallyworks.operators.models.folded import FoldedMoments
from tallyworks.operators.models.penalised import solve_elastic_net
from tallyworks.operators.models.subsets import hinge_regression, hinge_terms
from tallyworks.operators.models.training import TrainingSet, train
from tests import brute_force
from tests.support import to_pandas, rows


def test_scaling_supports_inverse_transform_and_grouping(table):
    df = table("key string, x double", [("a", 1), ("a", 3), ("b", 10), ("b", 30)])
    fitted = Recipe(["x"], [transforms.Scale()]).fit(df)
    assert list(
        to_pandas(
            transforms.Scale.inverse(fitted.steps[0]).transform(fitted.transform(df)),
            "x",
        ).x
    ) == pytest.approx([1, 3, 10, 30])
    fitted_by_group = Recipe(
        ["x"], [transforms.Scale(method="center", by=["key"])]
    ).fit(df)
    assert rows(fitted_by_group.transform(df)) == [
        ("a", -1),
        ("a", 1),
        ("b", -10),
        ("b", 10),
    ]


def test_imputation_uses_nearest_donors_across_range_boundaries(spark):
    def run_imputation(num_partitions):
        df = spark.range(0, 3_000, numPartitions=num_partitions).selectExpr(
            "id", "id AS x", "if(id % 3 = 0, NULL, double(id)) AS y"
        )
        return to_pandas(
            impute_model(
                df.withColumn("never", F.lit(None).cast("double")),
                "id",
                ["y", "never"],
                ["x"],
                2,
                donors=4,
            ),
            "id",
        )

    result = run_imputation(1)
    assert set((result.y - result.x)[3:-3:3]) == {-2, -1, 1, 2}
    assert result.never.isna().all()
    assert result.equals(run_imputation(5))


def test_bagged_trees_impute_only_missing_values(spark):
    df = spark.range(100).selectExpr(
        "id", "id % 2 AS x", "if(id < 2, NULL, 10D * x) AS y"
    )
    imputed = to_pandas(
        impute_predicted(
            df,
            "id",
            "y",
            Recipe(["x"]),
            learners.random_forest("regress", 3, mtry="all"),
        )
    )
    assert (imputed.y == 10 * imputed.x).all()


def test_samples_have_expected_size_and_are_independent_of_partitioning(spark):
    df = spark.range(0, 2_000, numPartitions=3)
    sampled = rows(sampling.sample_rows(df, "id", n=2_000, replace=True))
    assert len(sampled) == 2_000
    assert len(set(sampled)) == pytest.approx(2_000 * (1 - 1 / np.e), rel=0.05)
    assert sampled == rows(
        sampling.sample_rows(df.repartition(7), "id", n=2_000, replace=True)
    )
    for replace in (False, True):
        assert sampling.sample_rows(
            df, "id", fraction=0.5, replace=replace
        ).count() == pytest.approx(1_000, rel=0.1)


def test_larger_sample_without_replacement_is_superset_of_smaller_sample(spark):
    df = spark.range(3_003).selectExpr("id", "if(id < 3, NULL, id % 2) AS stratum")
    small, large = (
        set(rows(sampling.sample_rows(df, "id", n, strata=["stratum"])))
        for n in (1_000, 1_001)
    )
    assert small < large
    assert (len(small), len(large)) == (2_003, 2_005)


@pytest.fixture
def classes(table):
    """Build a dataset with one majority row inside the minority cluster and two minority rows at the class boundary."""
    minority = [0, 0.1, 0.2, 0.3, 0.4, 9.0, 9.1]
    majority = [0.15, *np.arange(9.2, 12, 0.1)]
    records = [
        (row_id, x, int(row_id < len(minority)))
        for row_id, x in enumerate(minority + majority)
    ]
    return synthetic.BinaryDataset(
        table("id int, x double, y int", records), "id", "y", F.array("x")
    )


def test_smote_variants_oversample_class_boundary_and_enn_drops_misclassified_rows(
    classes,
):
    majority_count, minority_count = classes.sizes()
    borderline, adaptive = (
        to_pandas(synthetic.smote(classes, ["x"], 3, variant)).source_id
        for variant in ("borderline", "adaptive")
    )
    assert len(borderline) == len(adaptive) == majority_count - minority_count
    assert set(borderline) == {5, 6}
    assert adaptive.value_counts()[5] >= adaptive.value_counts()[0]
    # 9.0 and 9.4 tie as the third nearest neighbour of 9.2. Ties break on the smaller id, selecting the minority row.
    assert rows(classes.df.subtract(synthetic.edited_nearest_neighbours(classes))) == [
        (7, 0.15, 0),
        (8, 9.2, 0),
    ]


def test_smoothed_bootstrap_adds_noise_only_to_synthetic_rows(classes):
    result = synthetic.smoothed_bootstrap(classes, ["x"])
    assert rows(result.where("copy = 1").drop("copy")) == rows(classes.df)
    assert to_pandas(result).y.mean() == 0.5
    assert to_pandas(result).x.is_unique


@pytest.mark.parametrize("spots", [[7.0], [1.0, 2.0], [0, 1e3, 1e6, 1e9, 1e12, 1e15]])
def test_kmeans_handles_few_distinct_points_and_multiscale_outliers(table, spots):
    df = table("id int, x double", enumerate(3 * spots))
    assignments = to_pandas(kmeans(df, "id", F.array("x"), 6, restarts=1).assign(df))
    assert (
        assignments.cluster.nunique()
        == len(assignments[["x", "cluster"]].drop_duplicates())
        == len(spots)
    )


@pytest.mark.parametrize("linkage", ["ward", "complete"])
def test_hierarchical_clustering_recovers_well_separated_clusters(spark, linkage):
    df = spark.range(300).selectExpr(
        "id", "id % 3 AS truth", "array(pow(id % 3, 3) * 10 + id / 300) AS point"
    )
    clusters = to_pandas(
        hierarchical_clusters(df, "id", F.col("point"), [2, 3], linkage)
        .rows.drop("id", "point")
        .distinct(),
        "truth",
    )
    assert len(clusters) == clusters.cluster_3.nunique() == 3
    assert clusters.cluster_2[0] == clusters.cluster_2[1] != clusters.cluster_2[2]


@pytest.mark.parametrize("mix", [0, 0.5, 1])
@pytest.mark.parametrize("size", [8, 500])
def test_elastic_net_reaches_optimum_with_collinear_features(mix, size):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(size, 20))
    x[:, 1], x[:, 4], x[:, 6] = x[:, 0], x[:, 2] + x[:, 3], x[:, 5] + 0.01 * x[:, 6]
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    y = x[:, :6].sum(axis=1) + rng.normal(size=size)
    for penalty in np.logspace(0, -4, 21):
        beta = solve_elastic_net(x.T @ x / size, x.T @ y / size, penalty, mix)
        negative_gradient = x.T @ (y - x @ beta) / size - penalty * (1 - mix) * beta
        assert np.allclose(
            negative_gradient[beta != 0],
            penalty * mix * np.sign(beta[beta != 0]),
            atol=1e-9,
        )
        assert np.abs(negative_gradient).max() <= penalty * mix + 1e-9


def test_hinge_regression_recovers_knot_and_interaction(spark):
    df = spark.range(441).selectExpr(
        "id",
        "id % 21 AS a",
        "id div 21 AS b",
        "abs(a - 10) + greatest(a - 10, 0) * greatest(b - 10, 0) AS y",
    )
    fold_moments = FoldedMoments.gather(
        df, "y", hinge_terms(df, ["a", "b"], degree=2), F.col("id") % 4
    )
    assert (
        df.agg(
            F.max(F.abs(fold_moments.out_of_fold(hinge_regression()) - F.col("y")))
        ).first()[0]
        < 1e-6
    )


def test_multiclass_metrics_are_one_vs_rest(table):
    result = to_pandas(
        metrics.multiclass_metrics(
            table("truth string, guess string", ["aa", "aa", "ab", "bb", "cb"]),
            "truth",
            "guess",
        ),
        "class",
    )
    assert result[["tp", "fp", "fn", "tn"]].to_numpy().tolist() == [
        [2, 0, 1, 2],
        [1, 2, 0, 2],
        [0, 0, 1, 4],
    ]
    assert result.macro_recall[0] == pytest.approx(5 / 9)


def test_newly_trained_model_predicts_in_session_with_observed_metric(spark):
    df = (
        spark.newSession()
        .range(0, 40, numPartitions=1)
        .selectExpr("id", "int(id % 5 > 2) AS y")
    )
    df.observe(Observation(), F.count("*")).collect()
    predictor = train(
        df,
        ["id"],
        "y",
        Recipe(["id"]),
        learners.penalised_linear("classify", iterations=2),
    )
    assert to_pandas(predictor.predict(df)).prediction.between(0, 1).all()


def test_fit_reports_whether_it_converged_or_hit_iteration_limit(spark):
    df = spark.range(300).selectExpr("id", "id + hash(id) % 150 AS y")
    with TrainingSet(df, ["id"], "y", Recipe(["id"])) as training:
        capped_fit, converged_fit = (
            training.fit(learners.boosted_trees("regress", max_trees, 1, 0.5))
            for max_trees in (2, 100)
        )
    assert capped_fit.progress == (2, False)
    assert converged_fit.progress.converged and 2 <= converged_fit.progress.steps < 100


def test_boosting_recovers_an_interaction(spark):
    df = spark.range(30_000).selectExpr(
        "id",
        "id % 10 AS a",
        "id div 10 % 2 AS b",
        "if(a > 6 AND b = 1, 0.8D, 0.1D) AS truth",
        "pmod(hash(id), 1000) < 1000 * truth AS y",
    )
    learner = learners.boosted_trees("classify", depth=2, rate=0.3)
    scored = to_pandas(
        train(df, ["id"], "y", Recipe(["a", "b"]), learner).predict(df.limit(20))
    )
    assert (scored.prediction - scored.truth).abs().mean() < 0.02


def test_boosting_isolates_rare_pattern_in_separate_leaf(spark):
    df = spark.range(400_000).selectExpr(
        "id", "int(id % 10000 = 0) AS rare", "100D * rare AS y"
    )
    learner = learners.boosted_trees("regress", trees=2, depth=2, rate=1.0, sample=0.9)
    scored = to_pandas(
        train(df, ["id"], "y", Recipe(["rare"]), learner).predict(df.where("id < 2"))
    )
    assert dict(zip(scored.rare, scored.prediction)) == pytest.approx(
        {0: 0, 1: 100}, abs=0.5
    )


def test_gap_statistic_matches_analytic_value_for_two_compact_clusters(spark):
    df = spark.range(4_000).selectExpr(
        "id", "double(id % 2 * 10 + id div 2 % 2 * 2) AS x"
    )
    result = kmeans_select(df, "id", ["x"], [2], restarts=1).first()
    # Every point is at distance 1 from its centroid. A uniform distribution over half of [0, 12] has variance 3.
    assert (result.within_ss, result.gap) == pytest.approx((4_000, np.log(3)), abs=0.02)


def test_elimination_excludes_held_out_fold_from_ranking_and_fitting(table):
    rng = np.random.default_rng(0)
    x = np.column_stack([rng.normal(size=(300, 2)), np.ones(300)])
    fold = np.arange(300) % 3 + 1
    y = rng.logistic(size=300) < 2 * x[:, 1]
    df = table(
        "noise double, signal double, constant double, fold int, y boolean",
        zip(*x.T, fold, y),
    )
    result = recursive_elimination(df, F.col("y"), df.columns[:3], ["fold"])
    assert list(to_pandas(result.summary, "size").feature) == [
        "signal",
        "noise",
        "constant",
    ]
    design = brute_force.design_matrix(x[:, 1], x[:, 0])
    fold_metrics = to_pandas(result.by_fold.where("fold = 2"), "size")
    beta, std_errors = brute_force.logistic(y[fold != 2], design[fold != 2])
    assert list(fold_metrics.importance) == pytest.approx(
        [*np.abs(beta / std_errors)[1:], 0], rel=1e-5
    )
    assert list(fold_metrics.auc[1:]) == pytest.approx(
        [brute_force.roc_area(y[fold == 2], design[fold == 2] @ beta)] * 2
    )
