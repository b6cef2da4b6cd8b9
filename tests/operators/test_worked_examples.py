"""Test table, window, customer and metric operators against small hand-calculated examples."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tallyworks.operators import (
    aggregates,
    customers,
    joins,
    population,
    profiling,
    ranking,
    reshape,
    windows,
)
from tallyworks.operators.custom import aggregate_with
from tallyworks.operators.features.imputation import impute_knn
from tallyworks.operators.features.recipe import Recipe
from tallyworks.operators.features.transforms import Discretize, LogSkewed
from tallyworks.operators.inference.experiments import check_assignment, conversion_rate
from tallyworks.operators.journeys import conversion_paths
from tallyworks.operators.models import metrics
from tallyworks.operators.models.explanations import partial_dependence
from tallyworks.operators.models.sampling import assign_modulo_folds
from tallyworks.operators.quality import iqr_filter
from tallyworks.operators.survival.curves import smoothed_survival, survival_episodes
from tallyworks.operators.timeseries import resampling
from tallyworks.operators.timeseries.structure import smooth_trend
from tests.support import rows

SERIES = windows.Series(["key"], "day", "x")


def day(day_of_month: int) -> dt.date:
    return dt.date(2024, 1, day_of_month)


def assert_rows(df, expected):
    assert rows(df) == [pytest.approx(row, abs=1e-9) for row in expected]


@pytest.fixture
def series(table):
    """Return a factory for daily series starting on 1 January. Days whose value is None are omitted."""
    return lambda *values: table(
        "key string, day date, x double",
        [("k", day(n), x) for n, x in enumerate(values, 1) if x is not None],
    )


def test_derived_columns_grids_and_modulo_folds(table):
    df = table("a int", [(-3,)])
    assert rows(
        reshape.derive(df, {"b": "a + 1", "c": "a * b"}, ["a", "b"], F.abs)
    ) == [(3, 2, 6)]
    assert rows(reshape.cross_grid(df, n=[1, 2], s=["x", "y"]).drop("a")) == [
        (1, "x"),
        (1, "y"),
        (2, "x"),
        (2, "y"),
    ]
    assert rows(assign_modulo_folds(df, "a", 5)) == [(-3, 3)]


def test_joins_and_set_operations_handle_nulls_and_duplicates(table):
    left_df = table("k int", [(1,), (1,), (2,), (None,)])
    right_df = table("k int, v int", [(2, 20), (3, 30), (None, 40)])
    expected = [(None, 0), (None, 40), (1, 0), (1, 0), (2, 20), (3, 30)]
    assert rows(joins.full_join(left_df, right_df, fill={"v": 0})) == expected
    assert rows(joins.anti_join(left_df, right_df)) == [(None,), (1,), (1,)]
    assert rows(joins.except_rows(left_df, right_df)) == [(1,)]
    assert rows(joins.intersect_rows(left_df, right_df)) == [(None,), (2,)]


def test_group_mode_share_rollup_and_pareto(table):
    sales = [
        ("north", "b", 1),
        ("north", "a", 4),
        ("south", "c", 2),
        ("south", "c", 1),
        ("south", "d", 2),
    ]
    df = table("region string, town string, sold int", sales)
    assert rows(aggregates.group_mode(df, ["region"], "town")) == [
        ("north", "a"),
        ("south", "c"),
    ]
    shares_df = aggregates.group_share(df, ["town"], ["region"], "sold")
    assert_rows(
        shares_df.select("town", "share"),
        [("a", 0.8), ("b", 0.2), ("c", 0.6), ("d", 0.4)],
    )
    totals_df = aggregates.hierarchy_rollup(
        df, [], ["region", "town"], ["sold"], ("land", "all")
    ).select("area", "sold")
    assert dict(rows(totals_df)) == {
        "all": 10,
        "north": 5,
        "south": 5,
        "a": 4,
        "b": 1,
        "c": 3,
        "d": 2,
    }
    ranked_df = ranking.pareto(df, [], "town", "sold", 0.7).select(
        "town", "cumulative_share", "popular"
    )
    assert_rows(
        ranked_df,
        [("a", 0.4, True), ("b", 1, False), ("c", 0.7, True), ("d", 0.9, False)],
    )


def test_box_stats_iqr_filter_and_profiles(series):
    df = series(1, 2, 3, 4, 10)
    expected_stats = (5, 4, 2, 3, 4, 1, 4, 1)
    assert_rows(aggregates.box_stats(df, ["key"], "x"), [("k", *expected_stats)])
    assert_rows(
        resampling.seasonal_profile(df, SERIES, {"month": F.month("day")}),
        [("k", "month", 1, *expected_stats)],
    )
    assert rows(iqr_filter(df, ["key"], "x").select("x")) == [(1,), (2,), (3,), (4,)]
    profile = profiling.profile_table(df).first()
    assert (profile.sd, profile.skewness, profile.kurtosis) == pytest.approx(
        (12.5**0.5, 36 / 12.5**1.5, -1.21568)
    )
    assert profile.mad == pytest.approx(1.4826, abs=1e-4)


def test_condition_shares_and_page_medians(table):
    readings = [
        (1, "Light RAIN", 2),
        (1, "rain, snow", 4),
        (2, None, 9),
        (2, "Clear", 5),
    ]
    df = table("visit int, sky string, heat double", readings).withColumn(
        "page", F.lit("/")
    )
    shares_df = aggregates.condition_shares(
        df, ["page"], "sky", {"wet": "rain", "cold": "snow"}, "heat"
    )
    assert_rows(shares_df, [("/", 4, 2, 4.5, 9, 7, 0.5, 0.25)])
    assert_rows(conversion_paths(df, ["visit"], "page", ["heat"]), [("/", 4, 2, 4.5)])


def test_lag_features_and_rolling_bands_correlation_and_regression(series):
    df = series(1, 3, 5, 4).withColumn("t", F.dayofmonth("day"))
    lagged_df = windows.lag_features(df, SERIES, [2], differences=True).select(
        "t", "lag_2", "diff_2"
    )
    assert rows(lagged_df) == [(1, None, None), (2, None, None), (3, 1, 4), (4, 3, 1)]
    bands_df = windows.rolling_bands(df, SERIES, 3).select("t", "band_low", "band_high")
    assert_rows(bands_df, [(1, None, None), (2, None, None), (3, -1, 7), (4, 2, 6)])
    corr_df = windows.rolling_corr(df, SERIES, "t", 3).select("t", "corr_3")
    assert_rows(corr_df, [(1, None), (2, None), (3, 1), (4, 0.5)])
    fits_df = windows.rolling_regression(df, SERIES, {"slope": F.col("t")}, 3)
    assert_rows(
        fits_df.selectExpr("day(day)", "slope", "fitted", "r_squared"),
        [(3, 2, 5, 1), (4, 0.5, 4.5, 0.25)],
    )


def test_gap_padding_trend_smoothing_and_outlier_replacement(series):
    padded_df = resampling.pad_by_time(series(5, None, None, 8), SERIES)
    assert rows(padded_df.selectExpr("day(day)", "x")) == [
        (1, 5),
        (2, None),
        (3, None),
        (4, 8),
    ]
    assert_rows(
        smooth_trend(padded_df, SERIES, 3).select("smooth"), [(5,), (6,), (7,), (8,)]
    )
    cleaned_df = resampling.clean_series(
        series(2, 2, 2, 90, 2, None, 2, 2, 2), SERIES, period=1
    )
    imputed_df = cleaned_df.filter("state != 'kept'").selectExpr(
        "day(day)", "state", "cleaned"
    )
    assert rows(imputed_df) == [(4, "outlier", 2), (6, "gap", 2)]


def test_loan_is_delinquent_when_rolling_status_first_reaches_three(series):
    assert rows(customers.delinquency_labels(series(0, 2, 4, 5, 1, 0), SERIES)) == [
        ("k", 6, 3, 1, day(5))
    ]
    assert rows(customers.delinquency_labels(series(0, 5), SERIES)) == [
        ("k", 2, 2.5, 0, None)
    ]


def test_custom_aggregate_receives_sorted_group(series):
    def compute_change(group):
        return {"rise": group.x.iloc[-1] - group.x.iloc[0], "days": len(group)}

    df = series(7, 9, 3).orderBy("x")
    assert rows(
        aggregate_with(df, ["key"], compute_change, "rise double, days int", ["day"])
    ) == [("k", -4, 3)]


def test_customer_features_measure_recency_from_global_latest_sale(table):
    line_items = [
        (1, "a", day(1), 5),
        (1, "a", day(1), 3),
        (1, "b", day(4), 2),
        (None, "c", day(10), 9),
    ]
    df = table("who int, invoice string, day date, paid double", line_items)
    features_df = customers.customer_features(
        df, "who", "invoice", "day", "paid", {"large": F.col("paid") > 4}
    )
    assert_rows(features_df, [(1, 2, 2, 5, 8, 10, 9, 6, 0.5)])


def test_churn_kpis_conversion_rate_and_assignment_check(table):
    records = [("a", "old", True, 30), ("a", "new", False, 10), ("b", "new", None, 60)]
    df = table("arm string, page string, left boolean, paid double", records)
    kpis_df = customers.churn_kpis(df, ["arm"], F.col("left"), "paid").select(
        "arm", "churn_rate", "lost_share"
    )
    assert_rows(kpis_df, [("All", 1 / 3, 0.3), ("a", 0.5, 0.75), ("b", 0, 0)])
    assert rows(conversion_rate(df, ["arm"], F.col("left"))) == [
        ("a", 2, 1, 0.5),
        ("b", 1, 0, 0),
    ]
    checked_df = check_assignment(df, "arm", "page", {"a": "old", "b": "new"})
    assert rows(checked_df.select("paid", "as_intended")) == [
        (10, False),
        (30, True),
        (60, True),
    ]


def test_roc_pr_curves_and_threshold_sweep_handle_tied_scores(table):
    df = table(
        "truth boolean, p double",
        [(True, 0.9), (True, 0.5), (False, 0.5), (False, 0.1), (True, None)],
    )
    curve_df = metrics.roc_pr_curves(df, [], F.col("truth"), "p").select(
        "position", "tpr", "fpr", "precision"
    )
    assert_rows(curve_df, [(1, 0.5, 0, 1), (2, 1, 0.5, 2 / 3), (3, 1, 1, 0.5)])
    sweep_df = metrics.threshold_sweep(df, F.col("truth"), "p", [0.1, 0.5])
    expected = [(0.1, 2, 1, 1, 0, 0.8, True), (0.5, 1, 0, 2, 1, 2 / 3, False)]
    assert_rows(
        sweep_df.select("threshold", "tp", "fp", "tn", "fn", "f1", "best"), expected
    )


def test_binning_log_transform_and_correlated_columns(table):
    records = zip([1, 2, 3, 4], [0, 0, 0, 9], [-2, -4, -6, -8], "aabb")
    df = table("even double, skewed double, twin double, kind string", records)
    features_df = (
        Recipe(["even", "skewed"], [LogSkewed(threshold=0.5), Discretize("even", 2)])
        .fit(df)
        .transform(df)
    )
    assert_rows(
        features_df.select("even_bin", "skewed"),
        [("1", 0), ("1", 0), ("2", 0), ("2", math.log(10))],
    )
    assert profiling.find_correlated_columns(df, ["even", "skewed", "twin"]) in (
        ["even"],
        ["twin"],
    )
    funnel_df = profiling.correlation_funnel(df, F.col("skewed") > 0, ["kind"])
    assert_rows(
        funnel_df, [("kind", "a", 2, 0, -(3**-0.5)), ("kind", "b", 2, 1, 3**-0.5)]
    )


def test_knn_imputation_uses_mean_of_nearest_neighbours(table):
    df = table(
        "id int, size double, price double",
        [(1, 0, 10), (2, 1, None), (3, 3, 30), (4, 9, 500)],
    )
    (imputed_row,) = impute_knn(df, "id", ["price"], ["size"], k=2).collect()
    assert imputed_row.id == 2 and 20 in imputed_row.asDict().values()


def test_partial_dependence_of_multiplicative_model(table):
    def predict_product(df):
        return df.withColumn("prediction", F.col("a") * F.col("b"))

    df = table("a double, b double", [(9, 1), (9, 1), (9, 4)])
    curve_df = partial_dependence(
        df, predict_product, ["a", "b"], {"a": [1.0, 3.0]}, {"median": 0.5}
    )
    assert_rows(
        curve_df.select("set_a", "mean_prediction", "median", "centred"),
        [(1, 2, 1, 0), (3, 6, 3, 4)],
    )


def test_episodes_and_kernel_weighted_survival(table):
    df = table(
        "months int, ended boolean, fell_behind int, charge double",
        [(2, True, None, 0), (5, True, 3, 10)],
    )
    episodes_df = survival_episodes(
        df, "months", F.col("ended"), "fell_behind", "behind"
    )
    assert rows(episodes_df.select("start", "stop", "behind", "event")) == [
        (0, 2, 0, 1),
        (0, 3, 0, 0),
        (3, 5, 1, 1),
    ]
    smoothed_df = smoothed_survival(
        df, [], "months", F.col("ended"), "charge", [10.0], 10, [3]
    )
    assert_rows(smoothed_df, [(10, 1 + math.exp(-0.5), 1 / (1 + math.exp(-0.5)), 5)])


def test_benchmark_comparison_and_inequality_gaps(table):
    records = [
        ("Total", 5, 4, 6, "H"),
        ("1", 9, 8, 10, "L"),
        ("3", 7, 6, 8, "H"),
        ("5", 2, None, 3, "H"),
    ]
    df = table(
        "fifth string, rate double, low double, high double, good string", records
    ).withColumn("all", F.lit(6))
    comparison_df = df.select(
        "fifth", population.compare_to_benchmark("all", "low", "high", "good")
    )
    assert rows(comparison_df) == [
        ("1", "worse"),
        ("3", "same"),
        ("5", "unknown"),
        ("Total", "same"),
    ]
    gaps_df = population.inequality_gaps(df, [], "fifth", "rate", "Total", "5")
    assert rows(gaps_df.select("fifth", "overall", "excess")) == [
        ("1", 5, 7),
        ("3", 5, 5),
        ("5", 5, 0),
    ]
