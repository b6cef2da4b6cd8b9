import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyworks.operators.inference import anova, experiments, samples
from tallyworks.operators.inference.linear import fit_linear_model
from tallyworks.operators.inference.logistic import fit_logistic_model
from tallyworks.operators.inference.normality import normality_tests
from tallyworks.operators.survival.cox import cox_model
from tallyworks.operators.survival.curves import kaplan_meier, survival_summary
from tallyworks.operators.text import conditional_odds_ratio, fisher_exact
from tests import brute_force
from tests.support import rows

# Hours of extra sleep under two drugs, from Student (1908).
SLEEP = [0.7, -1.6, -0.2, -1.2, -0.1, 3.4, 3.7, 0.8, 0.0, 2.0], [
    1.9,
    0.8,
    1.1,
    0.1,
    -0.1,
    4.4,
    5.5,
    1.6,
    4.6,
    3.4,
]
# Weights of eleven men, from Shapiro and Wilk (1965).
WEIGHTS = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]


def test_t_tests_match_reference_values_on_sleep_data(table):
    df = table(
        "drug int, x double",
        [(drug, x) for drug, hours in enumerate(SLEEP) for x in hours],
    )
    stats_df = samples.two_sample_stats(df, [], "x", F.col("drug") == 0)
    row = samples.t_test(
        samples.t_test(samples.t_test(stats_df), "pooled", alternative="less"), "one"
    ).first()
    assert (row.t_welch, row.df_welch, row.p_welch) == pytest.approx(
        (-1.8608, 17.776, 0.07939), rel=1e-4
    )
    assert (row.p_pooled, row.p_one) == pytest.approx((0.07919 / 2, 0.2176), rel=1e-4)


def test_pooled_t_test_and_f_test_match_reference_values(table):
    women = [38.9, 61.2, 73.3, 21.8, 63.4, 64.6, 48.4, 48.8, 48.5]
    men = [67.8, 60, 63.4, 76, 89.4, 73.3, 67.3, 61.3, 62.4]
    df = table("male boolean, x double", zip([False] * 9 + [True] * 9, women + men))
    row = samples.variance_test(
        samples.t_test(samples.two_sample_stats(df, [], "x", F.col("male")), "pooled")
    ).first()
    assert (row.t_pooled, row.p_pooled, row.p_f) == pytest.approx(
        (2.784, 0.01327, 0.1713596), rel=5e-4
    )


def test_kaplan_meier_multiplies_conditional_survival_rates(table):
    # Of 15,592 at risk, 11,088 survive period 0; then 9,919 of 10,995 and 8,509 of 9,685. Other exits are censored.
    outcomes = [
        (0, True, 4504),
        (0, False, 93),
        (1, True, 1076),
        (1, False, 234),
        (2, True, 1176),
        (2, False, 8509),
    ]
    curve_df = kaplan_meier(
        table("t int, gone boolean, n bigint", outcomes),
        [],
        "t",
        F.col("gone"),
        weight=F.col("n"),
    )
    assert curve_df.filter("t = 2").first().survival == pytest.approx(
        11088 / 15592 * 9919 / 10995 * 8509 / 9685
    )


def test_shapiro_wilk_matches_reference_values(table):
    row = normality_tests(table("x double", zip(WEIGHTS)), [], "x").tests.first()
    assert (row.shapiro_wilk, row.p_shapiro_wilk) == pytest.approx(
        (0.788815, 0.0067038), rel=1e-5
    )
    assert max(row.p_anderson_darling, row.p_cramer_von_mises, row.p_lilliefors) < 0.05


def test_fisher_exact_matches_tea_tasting_result_and_handles_large_counts():
    assert (
        fisher_exact(3, 1, 4, 4),
        conditional_odds_ratio(3, 1, 4, 4),
    ) == pytest.approx((34 / 70, 6.40832), rel=1e-6)
    assert conditional_odds_ratio(2e8, 1e8, 1e9, 1e9) == pytest.approx(2.25)
    assert fisher_exact(2e8, 1e8, 1e9, 1e9) == 0


def test_type_iii_anova_requires_all_cells_only_with_interaction(table):
    df = table(
        "a string, b string, y double",
        [(a, b, y) for a, b in ("xp", "xq", "yp") for y in (1, 2 + ord(a) - ord(b))],
    )
    cells_df = anova.group_moments(df, [], "y", ["a", "b"])
    assert rows(anova.anova_twoway(cells_df, [], "a", "b").select("ss_type", "df")) == [
        ("I", 0),
        ("I", 1),
        ("I", 1),
        ("I", 3),
    ]
    assert (
        anova.anova_twoway(cells_df, [], "a", "b", interaction=False)
        .filter("ss_type = 'III'")
        .count()
        == 3
    )


def test_models_return_null_estimates_under_collinearity_or_separation(spark):
    df = spark.range(0, 40, numPartitions=1).selectExpr(
        "id", "id % 2 AS flag", "id % 2 = 1 AND id % 3 = 0 AS event"
    )
    collinear = {"once": "id", "twice": "2 * id + 1"}
    assert rows(
        fit_linear_model(df, "flag", collinear)
        .coefficients()
        .select("estimate", "n")
        .distinct()
    ) == [(None, 40)]
    for terms in (collinear, ["flag"]):
        assert (
            fit_logistic_model(df, F.col("event"), terms)
            .coefficients()
            .dropna(thresh=2)
            .isEmpty()
        )
        assert (
            cox_model(df, "id", F.col("event"), terms)
            .coefficients()
            .dropna(thresh=2)
            .isEmpty()
        )


def test_cox_model_matches_efron_reference_with_many_tied_events(table):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(1_500, 2))
    time = np.minimum(np.ceil(rng.exponential(np.exp(-x @ [0.7, -0.3]))), 3)
    model = cox_model(
        table("t double, a double, b double", np.column_stack([time, x])),
        "t",
        F.lit(True),
        ["a", "b"],
    )
    expected = brute_force.cox(
        x, [(time == t, time >= t) for t in (1, 2, 3)], efron=True
    )
    assert np.allclose([model.fit.estimates, model.fit.std_errors], expected, rtol=1e-7)


def test_survival_median_at_exactly_half_and_null_interval_at_zero(table):
    curve_df = kaplan_meier(table("t int", zip(range(1, 13))), [], "t", F.lit(True))
    row = survival_summary(curve_df, [], "t", times=[3]).filter("t = 12").first()
    assert (row.median_t, row.survival_3, row.survival, row.ci_high) == (
        6,
        pytest.approx(0.75),
        0,
        None,
    )


def test_permutation_replicates_depend_on_seed_not_partitioning(spark):
    def get_replicates(num_partitions, seed):
        df = spark.range(0, 90, numPartitions=num_partitions).selectExpr(
            "id < 40 AS treated", "sqrt(id % 31) AS x"
        )
        return rows(
            experiments.permutation_test(
                experiments.Arms.observe(df, F.col("treated"), "x"), 50, seed=seed
            ).replicates
        )

    assert (
        get_replicates(1, seed=4)
        == get_replicates(5, seed=4)
        != get_replicates(5, seed=5)
    )


def test_sampling_billions_of_rows_matches_hypergeometric_mean_and_variance():
    draws = experiments._draw_without_replacement(
        np.random.default_rng(0), 6 * 10**9, 4 * 10**9, np.full(5_000, 3 * 10**9)
    )
    assert draws.mean() == pytest.approx(1.8e9, rel=1e-6)
    assert draws.var() == pytest.approx(3e9 * 0.24 * 0.7, rel=0.06)


@pytest.mark.parametrize(
    ("size", "rest", "wanted"),
    [(7, 5, 6), (3 * 10**12, 10**12, 4), (2, 0, 2), (4, 9, 0)],
)
def test_sampling_without_replacement_matches_hypergeometric_pmf(size, rest, wanted):
    draws = experiments._draw_without_replacement(
        np.random.default_rng(1), size, rest, np.full(200_000, wanted)
    )
    combination_counts = [
        math.comb(size, k) * math.comb(rest, wanted - k) for k in range(wanted + 1)
    ]
    expected_pmf = [count / sum(combination_counts) for count in combination_counts]
    assert np.bincount(draws, minlength=wanted + 1) / len(draws) == pytest.approx(
        expected_pmf, abs=0.004
    )
