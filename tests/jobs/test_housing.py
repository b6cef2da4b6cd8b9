from itertools import combinations
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
import regex

from tallyworks.functions.distributions import (
    chi_square_tail,
    f_tail,
    log_normal_tail,
    t_two_sided,
)
from tallyworks.jobs.housing import features, pricing, statistics
from tallyworks.jobs.housing.inputs import ATTRIBUTES, CORE_ATTRIBUTES
from tests.brute_force import (
    design_matrix,
    least_squares,
    r_squared,
    residuals,
    rmse,
    rss,
)
from tests.support import SAMPLE_DATASET, assert_same_rows, parametrize_runs

SOLD_HOMES_SQL = (
    "SELECT *, ln(sale_price) AS y FROM homes WHERE sale_price > 0 ORDER BY home_id"
)


def attributes(homes):
    return homes[list(ATTRIBUTES)].fillna(0)


def candidate_terms(homes):
    scaled = (attributes(homes) - attributes(homes).mean()) / attributes(homes).std()
    return scaled.assign(
        **{
            f"{a}:{b}": scaled[a] * scaled[b]
            for a, b in combinations(sorted(scaled), 2)
        }
    )


@parametrize_runs(pricing.house_price_blend)
def test_blended_prices_are_accurate_on_holdout(run):
    prices = run.rows()
    assert ((prices.split == "score") == ~(prices.sale_price > 0)).all()
    assert (prices.iloc[:, 3:] > 0).all(axis=None)
    assert (prices.split == "train").sum() == pytest.approx(
        0.8 * (prices.sale_price > 0).sum(), abs=2
    )
    assert np.allclose(3 * prices.price, 2 * prices.lasso_price + prices.boosted_price)
    holdout = prices[prices.split == "test"]
    holdout_rmse = rmse(np.log(holdout.price / holdout.sale_price))
    assert holdout_rmse <= 0.17
    assert run.output("test_errors").set_index("model").rmse["price"] == pytest.approx(
        holdout_rmse
    )
    assert 50 < run.output("convergence").steps[0] <= 500
    unpriced = prices[prices.split == "score"]
    assert_same_rows(
        run.export("unpriced_homes"),
        pd.DataFrame({"Id": unpriced.home_id, "SalePrice": unpriced.price}),
    )


@parametrize_runs(pricing.house_price_blend, on=[SAMPLE_DATASET])
def test_boosting_runs_enough_iterations_for_low_rmse(run):
    """Guard against stopping too early: 50 trees give an RMSE of 0.15 on the sample dataset."""
    assert run.output("test_errors").set_index("model").rmse["boosted_price"] < 0.13


@parametrize_runs(pricing.house_stacked_models)
def test_stacked_model_matches_least_squares_blend_and_generalizes(run):
    result = run.rows()
    x = design_matrix(result.linear, result.hinge, result.forest)
    is_train = result.split == "train"
    assert np.allclose(
        result.stacked, x @ least_squares(result.y[is_train], x[is_train])[0], rtol=1e-9
    )
    errors = {
        name: rmse((result[name] - result.y)[~is_train])
        for name in ("linear", "hinge", "forest", "stacked")
    }
    assert max(errors.values()) <= 0.22
    assert errors["stacked"] <= 1.15 * min(errors.values())
    assert len(run.output("hinge_terms")) > 1
    assert len(run.output("stacking_weights")) == 4


@parametrize_runs(features.house_nonlinear_features)
def test_power_transform_maximizes_likelihood_and_splines_match_reference(run):
    homes = run.sql("FROM homes ORDER BY home_id")
    for name, result in run.rows("home_id").groupby("feature"):
        x, power = homes[name].to_numpy() / 1000, result.power.iloc[0]
        x_train = x[homes.sale_price.notna()]
        powers = np.clip([power, power - 1e-4, power + 1e-4], -5, 5)
        log_liks = [
            (p - 1) * np.log1p(x_train).mean()
            - np.log((((1 + x_train) ** p - 1) / p).std())
            for p in powers
        ]
        assert log_liks[0] == max(log_liks)
        assert np.allclose(result.transformed, ((1 + x) ** power - 1) / power)
        *knots, last = np.quantile(x_train, [0, 1 / 3, 2 / 3, 1])
        basis = [
            (np.maximum(x - knot, 0) ** 3 - np.maximum(x - last, 0) ** 3)
            / (last - knot)
            for knot in knots
        ]
        expected = basis[0] - basis[2], basis[1] - basis[2], x * homes.overall_qual
        assert np.allclose(result[["spline_1", "spline_2", "by_quality"]].T, expected)


@parametrize_runs(features.neighborhood_encodings)
def test_encodings_use_normalized_neighborhood_names(run):
    homes = run.sql("FROM homes")
    level = homes.neighborhood.map(
        lambda name: regex.sub(r"[^\p{L}\d]+", "_", (name or "").lower()).strip("_")
        or "missing"
    )
    above_median = (
        (homes.sale_price > homes.sale_price.median())
        .astype(float)
        .where(homes.sale_price.notna())
    )
    levels = (
        above_median.groupby(level.rename("level"))
        .agg(homes="size", labelled="count", dear="sum")
        .reset_index()
    )
    rate = (levels.dear + 20 * above_median.mean()) / (levels.labelled + 20)
    pooled = levels.level.where(100 * levels.homes >= len(homes), "other")
    expected = levels.assign(
        code=levels.index,
        pooled=pooled,
        shrunk_rate=rate,
        log_odds=np.log(rate / (1 - rate)),
    )
    assert_same_rows(run.table, expected)
    assert run.rows().bucket.between(0, 15).all()
    assert run.rows().sign.isin([-1, 1]).all()
    assert len(run.output("encoded_homes")) == len(homes)


@parametrize_runs(statistics.oneway_group_tests)
def test_one_way_tests_match_reference_formulas(run):
    homes = run.sql(
        "FROM homes WHERE sale_price IS NOT NULL QUALIFY count(*) OVER (PARTITION BY bldg_type) > 1"
    )
    groups = homes.groupby("bldg_type").sale_price
    x = design_matrix(pd.get_dummies(homes.bldg_type))
    n, k = len(homes), groups.ngroups

    def anova_f(values):
        return (1 / (1 - r_squared(values, x)) - 1) * (n - k) / (k - 1)

    w = groups.size() / groups.var()
    correction = ((1 - w / w.sum()) ** 2 / (groups.size() - 1)).sum() / (k * k - 1)
    welch = (
        w
        @ (groups.mean() - np.average(groups.mean(), weights=w)) ** 2
        / (k - 1)
        / (1 + 2 * (k - 2) * correction)
    )
    f_tests = {
        "anova": (anova_f(homes.sale_price), n - k),
        "welch": (welch, 1 / (3 * correction)),
        "levene": (
            anova_f((homes.sale_price - groups.transform("median")).abs()),
            n - k,
        ),
    }
    h = (n - 1) * r_squared(homes.sale_price.rank(), x)
    expected = [
        (name, n, f, k - 1, df2, f_tail(f, k - 1, df2))
        for name, (f, df2) in f_tests.items()
    ]
    expected.append(("kruskal", n, h, k - 1, np.nan, chi_square_tail(h, k - 1)))
    assert_same_rows(run.table, pd.DataFrame(expected, columns=run.table.column_names))


@parametrize_runs(statistics.twoway_anova)
def test_sums_of_squares_match_nested_regressions_on_all_homes(run):
    homes = run.sql(SOLD_HOMES_SQL)
    a, b = (
        pd.get_dummies(homes[name]).to_numpy(float)
        for name in ("bldg_type", "central_air")
    )
    a, b = a[:, 1:] - a[:, :1], b[:, 1:] - b[:, :1]
    blocks = {"bldg_type": a, "central_air": b, "interaction": a * b}

    def model_rss(names):
        return rss(homes.y, design_matrix(a[:, :0], *[blocks[name] for name in names]))

    full_rss = model_rss(blocks)
    residual_dof = len(homes) - 2 * a.shape[1] - 2
    names = list(blocks)
    expected = []
    for i, (name, block) in enumerate(blocks.items()):
        sums = {
            "I": model_rss(names[:i]) - model_rss(names[: i + 1]),
            "III": model_rss(set(names) - {name}) - full_rss,
        }
        for ss_type, sum_sq in sums.items():
            f = sum_sq / block.shape[1] / (full_rss / residual_dof)
            expected.append(
                (
                    ss_type,
                    name,
                    block.shape[1],
                    sum_sq,
                    f,
                    f_tail(f, block.shape[1], residual_dof),
                )
            )
    expected += [
        (ss_type, "residual", residual_dof, full_rss, np.nan, np.nan)
        for ss_type in ("I", "III")
    ]
    assert_same_rows(run.table, pd.DataFrame(expected, columns=run.table.column_names))
    assert run.output("cells").n.sum() == len(homes)


@parametrize_runs(statistics.normality_tests)
def test_normality_statistics_match_reference_formulas(run):
    result = run.rows().set_index("bldg_type")
    for name, y in (
        run.sql(
            f"FROM ({SOLD_HOMES_SQL}) QUALIFY count(*) OVER (PARTITION BY bldg_type) >= 12"
        )
        .groupby("bldg_type")
        .y
    ):
        n, z = len(y), np.sort((y - y.mean()) / y.std())
        i = np.arange(1, n + 1)
        cdf = np.array([NormalDist().cdf(value) for value in z])
        u = z / z.std()
        log_tails = np.array(
            [
                log_normal_tail(-low) + log_normal_tail(high)
                for low, high in zip(z, z[::-1])
            ]
        )
        assert list(result.loc[name][:5]) == pytest.approx(
            [
                n,
                n / 6 * (np.mean(u**3) ** 2 + (np.mean(u**4) - 3) ** 2 / 4),
                -n - np.mean((2 * i - 1) * log_tails),
                1 / (12 * n) + ((cdf - (2 * i - 1) / (2 * n)) ** 2).sum(),
                max((i / n - cdf).max(), (cdf - (i - 1) / n).max()),
            ]
        )
        qq_r_squared = (
            np.corrcoef(z, [NormalDist().inv_cdf(p) for p in (i - 0.375) / (n + 0.25)])[
                0, 1
            ]
            ** 2
        )
        assert result.shapiro_wilk[name] == pytest.approx(
            qq_r_squared if n <= 5_000 else np.nan, abs=0.02, nan_ok=True
        )
    assert run.output("quantile_points").row_count.sum() == result.n.sum()


@parametrize_runs(statistics.house_linear_model)
def test_linear_model_matches_least_squares_on_all_homes(run):
    homes = run.sql(SOLD_HOMES_SQL)
    x = design_matrix(homes[list(CORE_ATTRIBUTES)])
    n = len(homes)
    beta, std_errs = least_squares(homes.y, x)
    r2 = r_squared(homes.y, x)
    sigma = np.sqrt(rss(homes.y, x) / (n - 7))
    assert_same_rows(
        run.table,
        atol=1e-12,
        expected=pd.DataFrame(
            {
                "term": ["intercept", *CORE_ATTRIBUTES],
                "estimate": beta,
                "std_error": std_errs,
                "t_value": beta / std_errs,
                "p_value": [t_two_sided(t, n - 7) for t in beta / std_errs],
                "n": n,
                "r_squared": r2,
                "adj_r_squared": 1 - (1 - r2) * (n - 1) / (n - 7),
                "sigma": sigma,
            }
        ),
    )
    t_critical = run.rows().eval("(ci_high - ci_low) / std_error / 2")[0]
    assert t_two_sided(t_critical, n - 7) == pytest.approx(0.05)
    predictions = run.output("predictions", "home_id").dropna()
    leverage = (np.linalg.qr(x)[0] ** 2).sum(axis=1)
    assert np.allclose(predictions.residual, residuals(homes.y, x))
    assert np.allclose(
        predictions.upper - predictions.fitted,
        t_critical * sigma * np.sqrt(1 + leverage),
    )


@parametrize_runs(statistics.house_regression_diagnostics)
def test_diagnostics_match_auxiliary_regressions(run):
    homes = run.sql(SOLD_HOMES_SQL)
    x = design_matrix(homes[list(CORE_ATTRIBUTES)])
    n = len(homes)
    e = residuals(homes.y, x)
    fitted, scaled = homes.y - e, e**2 / np.mean(e**2)
    expected = {
        **{
            f"vif_{name}": 1 / (1 - r_squared(x[:, j], np.delete(x, j, 1)))
            for j, name in enumerate(CORE_ATTRIBUTES, 1)
        },
        "breusch_pagan": n * r_squared(e**2, x),
        "variance_score": r_squared(scaled, design_matrix(fitted))
        * n
        * scaled.var()
        / 2,
        "durbin_watson": (np.diff(e) ** 2).sum() / (e @ e),
        "breusch_godfrey": n
        * r_squared(e, design_matrix(x[:, 1:], np.append(0, e[:-1]))),
        "curvature": n * r_squared(e, design_matrix(x[:, 1:], fitted**2)),
        "skewness": np.mean(e**3) / e.std() ** 3,
        "kurtosis": np.mean(e**4) / e.std() ** 4,
    }
    assert dict(run.rows().to_numpy()) == pytest.approx(expected, rel=1e-6)


@parametrize_runs(statistics.house_elastic_net_path)
def test_elastic_net_path_satisfies_kkt_conditions(run):
    homes = run.sql(SOLD_HOMES_SQL)
    x = (attributes(homes) - attributes(homes).mean()) / attributes(homes).std(ddof=0)
    assert run.table.num_rows == 3 * 21 * 9
    for (model, step), solution in run.rows().groupby(["model", "step"]):
        beta = solution.set_index("term").coefficient[x.columns]
        l1_ratio = statistics.L1_RATIOS[model]
        penalty = 10 ** (-step / 5)
        neg_gradient = (
            x.T @ (homes.y - x @ beta) / len(x) - penalty * (1 - l1_ratio) * beta
        )
        assert np.allclose(
            neg_gradient[beta != 0],
            penalty * l1_ratio * np.sign(beta[beta != 0]),
            atol=1e-9,
        )
        assert (neg_gradient[beta == 0].abs() <= penalty * l1_ratio + 1e-9).all()
    cv_results = run.output("cross_validation", "model")
    assert (
        cv_results.penalty[cv_results.one_se].to_numpy()
        >= cv_results.penalty[cv_results.best].to_numpy()
    ).all()


@parametrize_runs(statistics.house_component_regression)
def test_pcr_and_pls_errors_match_numpy_reference(run):
    homes = run.sql(SOLD_HOMES_SQL)
    train = (homes.home_id % 5 != 0).to_numpy()
    y = homes.y.to_numpy()
    expected = []
    for method in ("pcr", "pls"):
        x_residual = (
            (attributes(homes) - attributes(homes)[train].mean())
            / attributes(homes)[train].std()
        ).to_numpy()
        scores = []
        for n_components in range(1, 10):
            direction = (
                np.linalg.svd(x_residual[train], full_matrices=False)[2][0]
                if method == "pcr"
                else x_residual[train].T @ y[train]
            )
            scores.append(
                x_residual @ direction / np.linalg.norm(x_residual[train] @ direction)
            )
            x_residual = x_residual - np.outer(
                scores[-1], scores[-1][train] @ x_residual[train]
            )
            errors = (
                y
                - design_matrix(*scores)
                @ least_squares(y[train], design_matrix(*scores)[train])[0]
            )
            expected.append(
                (method, n_components, rmse(errors[train]), rmse(errors[~train]))
            )
    assert_same_rows(run.table, pd.DataFrame(expected, columns=run.table.column_names))


@parametrize_runs(statistics.house_stepwise_selection)
def test_stepwise_selection_minimizes_aic_at_each_step(run):
    homes, selected = run.sql(SOLD_HOMES_SQL), set()
    terms = candidate_terms(homes)

    def aic(names):
        return len(homes) * np.log(
            rss(homes.y, design_matrix(terms[list(names)])) / len(homes)
        ) + 2 * (len(names) + 1)

    for step in run.rows("step").itertuples():
        if step.step:
            assert step.term == min(terms, key=lambda term: aic(selected ^ {term}))
            assert step.action == ("drop" if step.term in selected else "add")
            selected ^= {step.term}
        assert (step.terms, step.aic) == pytest.approx(
            (len(selected), aic(selected)), rel=1e-9
        )
    assert all(aic(selected ^ {term}) > aic(selected) - 1e-6 for term in terms)


@parametrize_runs(statistics.house_backward_elimination)
def test_backward_elimination_minimizes_rss_at_each_step(run):
    homes = run.sql(SOLD_HOMES_SQL)
    result = run.rows("size")
    for smaller, larger in zip(result.terms, result.terms[1:]):
        subsets = combinations(larger, len(smaller))
        assert tuple(smaller) == min(
            subsets,
            key=lambda names: rss(
                homes.y, design_matrix(attributes(homes)[list(names)])
            ),
        )
    assert list(result.rmse[result.best]) == [result.rmse.min()]


@parametrize_runs(statistics.house_interaction_screen)
def test_each_interaction_is_tested_against_the_main_effects(run):
    homes = run.sql(SOLD_HOMES_SQL)
    terms = candidate_terms(homes)
    base_rss = rss(homes.y, design_matrix(terms[list(ATTRIBUTES)]))
    f_values = [
        (base_rss / rss(homes.y, design_matrix(terms[[*ATTRIBUTES, term]])) - 1)
        * (len(homes) - 11)
        for term in terms.columns[9:]
    ]
    assert_same_rows(
        run.table,
        pd.DataFrame({"term": terms.columns[9:], "f_value": f_values}),
        atol=1e-7,
    )


@parametrize_runs(features.house_frontage_bagging)
def test_imputed_frontage_preserves_correlation_with_lot_area(run):
    result = run.rows().merge(run.sql("FROM homes"))
    observed = result[~result.estimated]
    imputed = result[result.estimated]
    assert (result.estimated == ~(result.lot_frontage > 0)).all()
    assert (observed.frontage == observed.lot_frontage).all()
    assert imputed.frontage.between(
        observed.frontage.min(), observed.frontage.max()
    ).all()
    rank_correlations = [
        subset.frontage.rank().corr(subset.lot_area.rank())
        for subset in (imputed, observed)
    ]
    assert rank_correlations[0] > rank_correlations[1] - 0.05


@parametrize_runs(features.neighborhood_price_levels)
def test_target_encoding_is_out_of_fold(run):
    result = run.rows().merge(run.sql(SOLD_HOMES_SQL)[["home_id", "y"]], how="left")
    assert len(result) == len(run.sql("FROM homes"))
    for (level, fold), encoded in result.groupby(["level", "fold"]).level_rate:
        train = result[result.fold != fold]
        targets = train.y[train.level == level]
        assert np.allclose(
            encoded,
            (targets.sum() + 20 * train.y.mean()) / (targets.count() + 20),
            rtol=1e-9,
        )
