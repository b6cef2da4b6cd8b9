from itertools import combinations, permutations

import numpy as np
import pandas as pd
import pytest

from tallyworks.functions.distributions import (
    chi_square_tail,
    f_tail,
    normal_two_sided,
    range_tail,
    t_two_sided,
)
from tallyworks.jobs.churn import explanations, lifetimes, reports
from tests import brute_force
from tests.support import SAMPLE_DATASET, assert_same_rows, parametrize_runs

SUBSCRIBERS_SQL = "SELECT *, churn = 'Yes' AS gone FROM subscribers ORDER BY account_id"
LABELLED_SQL = f"FROM ({SUBSCRIBERS_SQL}) WHERE churn IN ('Yes', 'No')"
Z_95 = 1.959964


def scorecard_points(accounts):
    return pd.DataFrame(
        {
            "contract": 1.8 * (accounts.contract == "Month-to-month"),
            "tenure": -0.04 * accounts.tenure,
            "monthly_charges": 0.015 * accounts.monthly_charges,
            "senior_citizen": 0.3 * accounts.senior_citizen,
        }
    )


def probability(points):
    return 1 / (1 + np.exp(2 - points))


def risk_terms(accounts):
    no_addon = [
        accounts[name] == "No"
        for name in ("online_security", "tech_support", "device_protection")
    ]
    flags = [
        accounts.internet_service == "Fiber optic",
        accounts.payment_method == "Electronic check",
    ]
    return np.column_stack(no_addon + flags).astype(float)


def risk_sets(accounts):
    masks = []
    for (contract, time), _ in accounts[accounts.gone].groupby(["contract", "tenure"]):
        at_risk = (accounts.contract == contract) & (accounts.tenure >= time)
        masks.append(
            (
                (at_risk & accounts.gone & (accounts.tenure == time)).to_numpy(),
                at_risk.to_numpy(),
            )
        )
    return masks


@parametrize_runs(reports.churn_categorical_association)
def test_association_statistics_match_contingency_tables(run):
    accounts, expected = run.sql(LABELLED_SQL), []
    for feature in accounts.select_dtypes(object).columns.drop(
        ["account_id", "total_charges", "churn"]
    ):
        counts = pd.crosstab(accounts[feature].fillna("(missing)"), accounts.churn)
        a = counts.Yes / counts.Yes.sum()
        b = counts.No / counts.No.sum()
        woe = np.log(a.where(a > 0) / b.where(b > 0))
        expected_counts = np.outer(counts.sum(axis=1), counts.sum()) / len(accounts)
        chi = ((counts - expected_counts) ** 2 / expected_counts).to_numpy().sum()
        expected.append(
            pd.DataFrame(
                {
                    "feature": feature,
                    "level": counts.index,
                    "churned": counts.Yes,
                    "stayed": counts.No,
                    "woe": woe,
                    "information_value": ((a - b) * woe).sum(),
                    "chi_square": chi,
                    "cramers_v": np.sqrt(chi / len(accounts)),
                    "p_value": chi_square_tail(chi, len(counts) - 1),
                }
            )
        )
    assert_same_rows(run.table, pd.concat(expected))


@parametrize_runs(reports.two_sample_tests)
def test_two_sample_statistics_match_reference(run):
    expected = []
    for segment, accounts in run.sql(LABELLED_SQL).groupby(
        ["contract", "internet_service"]
    ):
        charges = accounts.monthly_charges
        a = charges[accounts.gone]
        b = charges[~accounts.gone]
        n = len(charges)
        if min(len(a), len(b)) < 2:
            continue
        pooled, se = brute_force.least_squares(
            charges, brute_force.design_matrix(accounts.gone)
        )
        welch = (a.mean() - b.mean()) / np.hypot(a.sem(), b.sem())
        dof = np.hypot(a.sem(), b.sem()) ** 4 / (
            a.sem() ** 4 / (len(a) - 1) + b.sem() ** 4 / (len(b) - 1)
        )
        upper_tail = f_tail(a.var() / b.var(), len(a) - 1, len(b) - 1)
        ranks = charges.rank()
        w = ranks[accounts.gone].sum() - len(a) * (len(a) + 1) / 2
        z = max(abs(w - len(a) * len(b) / 2) - 0.5, 0) / np.sqrt(
            ranks.var() * len(a) * len(b) / n
        )
        expected.append(
            (
                *segment,
                len(a),
                len(b),
                a.mean(),
                b.mean(),
                a.mean() / b.mean() - 1,
                (a.mean() - 65) / a.sem(),
                pooled[1] / se[1],
                t_two_sided(pooled[1] / se[1], n - 2),
                welch,
                t_two_sided(welch, dof),
                a.var() / b.var(),
                2 * min(upper_tail, 1 - upper_tail),
                w,
                normal_two_sided(z),
            )
        )
    assert_same_rows(run.table, pd.DataFrame(expected, columns=run.table.column_names))


@parametrize_runs(reports.pairwise_group_tests)
def test_pairwise_tests_are_adjusted_within_each_contract(run):
    result = run.rows("group_a", "group_b")
    pair_count = 0
    for contract, accounts in run.sql(SUBSCRIBERS_SQL).groupby("contract"):
        groups = (
            accounts.groupby("payment_method")
            .monthly_charges.agg(["size", "mean", "var"])
            .query("size > 1")
        )
        if len(groups) < 2:
            continue
        dof = (groups["size"] - 1).sum()
        a, b = (
            groups.loc[list(names)].reset_index()
            for names in zip(*combinations(groups.index, 2))
        )
        se = np.sqrt(
            (groups["var"] @ (groups["size"] - 1))
            / dof
            * (1 / a["size"] + 1 / b["size"])
        )
        t = (b["mean"] - a["mean"]) / se
        p = [t_two_sided(value, dof) for value in t]
        actual = result[result.contract == contract].reset_index()
        assert_same_rows(
            actual,
            pd.DataFrame(
                {
                    "group_a": a.payment_method,
                    "group_b": b.payment_method,
                    "t": t,
                    "p_raw": p,
                    "p_holm": brute_force.holm(p),
                    "p_bh": brute_force.benjamini_hochberg(p),
                    "p_tukey": [
                        range_tail(abs(value) * 2**0.5, len(groups), dof) for value in t
                    ],
                }
            ),
        )
        widths = (actual.tukey_high - actual.tukey_low) / se / 2**0.5
        assert [
            range_tail(width, len(groups), dof) for width in widths
        ] == pytest.approx([0.05] * len(t))
        pair_count += len(t)
    assert len(result) == pair_count


@parametrize_runs(reports.churn_logistic_odds)
def test_odds_ratios_match_maximum_likelihood_estimates(run):
    accounts = run.sql(LABELLED_SQL)
    flags = (
        accounts.contract == "One year",
        accounts.contract == "Two year",
        risk_terms(accounts)[:, 3:],
    )
    x = brute_force.design_matrix(
        accounts.tenure, accounts.monthly_charges, accounts.senior_citizen, *flags
    )
    beta, se = brute_force.logistic(accounts.gone, x)
    assert_same_rows(
        run.table,
        rtol=1e-6,
        expected=pd.DataFrame(
            {
                "term": "intercept tenure monthly_charges senior_citizen one_year two_year fiber echeck".split(),
                "estimate": beta,
                "std_error": se,
                "odds_ratio": np.exp(beta),
                "ci_low": np.exp(beta - Z_95 * se),
                "ci_high": np.exp(beta + Z_95 * se),
                "p_value": list(map(normal_two_sided, beta / se)),
            }
        ),
    )
    assert run.output("convergence").converged.all()


@parametrize_runs(lifetimes.survival_cox_model)
def test_cox_model_matches_reference(run):
    accounts = run.sql(LABELLED_SQL)
    x = risk_terms(accounts)
    masks = risk_sets(accounts)
    beta, se = brute_force.cox(x, masks, efron=True)
    schoenfeld = np.vstack(
        [
            x[events] - np.average(x, 0, np.exp(x @ beta) * at_risk)
            for events, at_risk in masks
        ]
    )
    times = np.concatenate([accounts.tenure[events] for events, _ in masks])
    assert_same_rows(
        run.table,
        rtol=1e-6,
        expected=pd.DataFrame(
            {
                "term": list(lifetimes.RISK_TERMS),
                "coefficient": beta,
                "hazard_ratio": np.exp(beta),
                "std_error": se,
                "ci_low": np.exp(beta - Z_95 * se),
                "p_value": list(map(normal_two_sided, beta / se)),
                "ph_corr": np.corrcoef(times, schoenfeld.T)[0, 1:],
            }
        ),
    )
    univariate_beta = run.output("screening").set_index("term").coefficient["echeck"]
    assert univariate_beta == pytest.approx(
        brute_force.cox(x[:, 4:], masks, efron=True)[0][0]
    )
    information = sum(
        e.sum() * np.cov(x.T, aweights=np.exp(x @ beta) * at_risk, ddof=0)
        for e, at_risk in masks
    )
    covariance = np.linalg.inv(information)
    centred = times - times.mean()
    trend_stats = (
        len(times)
        * (centred @ schoenfeld @ covariance) ** 2
        / (np.diag(covariance) * (centred @ centred))
    )
    p_values = (
        run.output("proportional_hazards")
        .set_index("term")
        .p_value[list(lifetimes.RISK_TERMS)]
    )
    assert list(p_values) == pytest.approx(
        [chi_square_tail(value, 1) for value in trend_stats], abs=0.01
    )


@parametrize_runs(lifetimes.survival_cox_expected)
def test_expected_events_are_consistent_with_baseline_hazard(run):
    labelled = run.sql(LABELLED_SQL)
    accounts = run.sql(SUBSCRIBERS_SQL)
    masks = risk_sets(labelled)
    beta, _ = brute_force.cox(risk_terms(labelled), masks, efron=True)
    cum_hazard, future_hazard = np.zeros((2, len(accounts)))
    for events, at_risk in masks:
        contract, time = labelled[events].iloc[0][["contract", "tenure"]]
        increment = (
            (accounts.contract == contract)
            * events.sum()
            / np.exp(risk_terms(labelled[at_risk]) @ beta).sum()
        )
        cum_hazard += increment * (time <= accounts.tenure)
        future_hazard += increment * (time - accounts.tenure).between(1, 12)
    risk = np.exp(risk_terms(accounts) @ beta)
    expected = {
        "relative_risk": risk,
        "expected_events": risk * cum_hazard,
        "stay_12": np.exp(-risk * future_hazard),
    }
    assert_same_rows(run.table, accounts[["account_id"]].assign(**expected))


@parametrize_runs(lifetimes.survival_weibull_lifetime)
def test_weibull_lifetimes_satisfy_likelihood_equations(run):
    for _, accounts in run.sql(LABELLED_SQL).merge(run.rows()).groupby("contract"):
        if accounts.gone.sum() < 30:
            assert accounts.typical_life.isna().all()
            continue
        z = np.log((accounts.tenure + 1) / accounts.typical_life) / accounts.scale
        x = brute_force.design_matrix(
            accounts.monthly_charges, accounts.payment_method == "Electronic check"
        )
        assert brute_force.rss(np.log(accounts.typical_life), x) < 1e-12
        assert x.T @ (accounts.gone - np.exp(z)) == pytest.approx(np.zeros(3), abs=1e-5)
        assert z @ (np.exp(z) - accounts.gone) == pytest.approx(accounts.gone.sum())
        assert np.allclose(
            accounts.median_life, accounts.typical_life * np.log(2) ** accounts.scale
        )
    assert run.table.num_rows == len(run.sql(SUBSCRIBERS_SQL))


@parametrize_runs(lifetimes.survival_log_rank)
def test_log_rank_matches_reference(run):
    tables = []
    for factor in ("contract", "internet_service", "payment_method"):
        accounts = run.sql(f"{LABELLED_SQL} AND {factor} IS NOT NULL")
        levels = pd.get_dummies(accounts[factor]).astype(float)
        expected, covariance = 0, 0
        for time, events in accounts.tenure[accounts.gone].value_counts().items():
            at_risk = levels[accounts.tenure >= time]
            expected += events * at_risk.mean()
            covariance += (
                events * (1 - events / len(at_risk)) * at_risk.cov()
                if len(at_risk) > 1
                else 0
            )
        observed = levels[accounts.gone].sum()
        chi = (
            (observed - expected)
            @ np.linalg.pinv(covariance, rcond=1e-10)
            @ (observed - expected)
        )
        dof = (expected > 0).sum() - 1
        tables.append(
            pd.DataFrame(
                {
                    "factor": factor,
                    "level": levels.columns,
                    "accounts": levels.sum(),
                    "observed": observed,
                    "expected": expected,
                    "chi_square": chi,
                    "df": dof,
                    "p_value": chi_square_tail(chi, dof),
                }
            )
        )
    assert_same_rows(run.table, pd.concat(tables))


@parametrize_runs(explanations.churn_permutation_importance)
def test_permutation_importance_approximates_expected_loss_increase(run):
    accounts = run.sql(LABELLED_SQL)
    result = run.rows().set_index("feature")
    points = scorecard_points(accounts)

    def log_loss(total):
        return -np.log(
            np.where(accounts.gone, probability(total), 1 - probability(total))
        ).mean()

    total = points.sum(axis=1).to_numpy()
    assert np.allclose(result.base_loss, log_loss(total))
    assert result.increase["gender"] == 0
    for feature, contribs in points.items():
        freqs = contribs.value_counts(normalize=True)
        expected = sum(
            p * log_loss(total - contribs.to_numpy() + v) for v, p in freqs.items()
        ) - log_loss(total)
        assert result.increase[feature] == pytest.approx(
            expected, abs=len(accounts) ** -0.5
        )


@parametrize_runs(explanations.churn_prediction_attribution)
def test_attributions_are_additive_and_approximate_exact_values(run):
    accounts = run.sql(SUBSCRIBERS_SQL)
    result = run.rows()
    points = scorecard_points(accounts)
    by_account = result.groupby("account_id")
    for column in ("shapley", "break_down"):
        assert np.allclose(
            by_account[column].sum(),
            by_account.prediction.first() - by_account.baseline.first(),
        )
    assert np.allclose(by_account.prediction.first(), probability(points.sum(axis=1)))
    for row in range(0, len(accounts), len(accounts) // 20):
        contribs = []
        for order in permutations(points.columns):
            deltas = np.cumsum(
                [points[name][row] - points[name].to_numpy() for name in order], axis=0
            )
            mean_probs = probability(
                points.to_numpy().sum(axis=1) + np.vstack([0 * deltas[0], deltas])
            ).mean(axis=1)
            contribs.append(dict(zip(order, np.diff(mean_probs))))
        exact = pd.DataFrame(contribs)
        actual = (
            by_account.get_group(accounts.account_id[row])
            .set_index("feature")
            .loc[exact.columns]
        )
        assert np.allclose(
            [actual.shapley, actual.break_down],
            [exact.mean(), exact.iloc[0]],
            atol=0.01,
        )


@parametrize_runs(explanations.churn_local_surrogate)
def test_local_surrogate_weights_have_expected_signs(run):
    result = run.rows("account_id", "position")
    assert len(result) == 4 * len(run.sql(SUBSCRIBERS_SQL))
    assert result.local_fit.between(0.6, 1).all()
    assert (result.weight.abs().groupby(result.account_id).diff().dropna() <= 0).all()
    contract = result[result.feature == "contract"]
    tenure = result[result.feature == "tenure"]
    is_monthly = contract.feature_value == "Month-to-month"
    months = tenure.feature_value.astype(int)
    assert ((contract.weight > 0) == is_monthly).all()
    assert (
        (contract.effect == "supports") == (is_monthly == (contract.prediction > 0.5))
    ).all()
    assert (tenure.weight[months < 6] > 0).all()
    assert (tenure.weight[months > 55] < 0).all()


@parametrize_runs(explanations.churn_tree_shapley, on=[SAMPLE_DATASET])
def test_shapley_values_are_additive_and_identify_churn_drivers(run):
    values = run.rows()
    accounts = values.groupby("account_id").agg(
        {"split": "first", "margin": "first", "shapley": "sum"}
    )
    assert len(values) == 19 * len(run.sql(SUBSCRIBERS_SQL))
    assert list(values.baseline.unique()) == pytest.approx(
        [accounts.margin[accounts.split == "train"].mean()]
    )
    assert list(accounts.shapley + values.baseline[0]) == pytest.approx(
        list(accounts.margin), abs=1e-9
    )
    test = run.sql(LABELLED_SQL).join(accounts, "account_id").query("split == 'test'")
    assert brute_force.roc_area(test.gone, test.margin) > 0.77
    importance = (
        run.output("mean_sizes")
        .set_index(["feature", "split"])
        .mean_absolute_shapley.sort_index()
    )
    assert (importance["contract"] > 3 * importance["gender"]).all()
    assert run.output("model/nodes").tree.max() == 50


@parametrize_runs(lifetimes.survival_cox_continuous)
def test_continuous_time_cox_model_matches_reference(run):
    accounts = run.sql(f"""
        SELECT * REPLACE (round(try_cast(total_charges AS DOUBLE) / monthly_charges, 9) AS tenure) FROM ({LABELLED_SQL})
        WHERE monthly_charges > 0 AND try_cast(total_charges AS DOUBLE) > 0
            AND total_charges SIMILAR TO '[0-9]+([.][0-9]+)?'""")
    x = risk_terms(accounts)
    masks = risk_sets(accounts)
    risk = np.exp(x @ brute_force.cox(x, masks, efron=True)[0])
    hazard = sum(at_risk * events.sum() / (risk @ at_risk) for events, at_risk in masks)
    expected = {
        "relative_risk": risk,
        "baseline_hazard": hazard,
        "expected_events": risk * hazard,
    }
    assert_same_rows(
        run.table,
        accounts[["account_id"]].assign(duration=accounts.tenure, **expected),
        rtol=1e-6,
    )
    assert (
        run.output("convergence").converged.all()
        and len(run.output("coefficients")) == 5
    )


@parametrize_runs(lifetimes.survival_weibull_strata)
def test_stratified_weibull_maximises_likelihood_and_std_errors_match_hessian(run):
    accounts = run.sql(LABELLED_SQL)
    contract, names = pd.factorize(accounts.contract)
    actual = (
        run.rows()
        .set_index("term")
        .loc[["intercept", *lifetimes.RISK_TERMS, *"log_scale:" + names]]
    )
    x = brute_force.design_matrix(*risk_terms(accounts).T)
    mle = actual.estimate.to_numpy()

    def log_likelihood(params):
        z = (np.log(accounts.tenure.to_numpy() + 1) - x @ params[:6]) / np.exp(
            params[6:][contract]
        )
        return (
            accounts.gone.to_numpy(float) @ (z - params[6:][contract]) - np.exp(z).sum()
        )

    def gradient(params):
        return np.array(
            [
                log_likelihood(params + 1e-20j * step).imag * 1e20
                for step in np.eye(len(params))
            ]
        )

    information = [
        (gradient(mle - step) - gradient(mle + step)) / 2e-6
        for step in 1e-6 * np.eye(len(mle))
    ]
    assert len(actual) == run.table.num_rows and gradient(mle) == pytest.approx(
        0 * mle, abs=1e-6
    )
    assert list(actual.std_error) == pytest.approx(
        np.sqrt(np.diag(np.linalg.inv(information))), rel=1e-5
    )
    assert run.output("lifetimes").median_life.count() == len(run.sql(SUBSCRIBERS_SQL))
