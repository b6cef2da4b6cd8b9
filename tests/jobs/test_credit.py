import numpy as np
import pandas as pd
import pytest

from tallyworks.jobs.credit import applications, imbalance, loans, profiles
from tests import brute_force
from tests.support import assert_same_rows, parametrize_runs

LIFETIMES_SQL = """
    WITH spans AS (
        SELECT min(sk_id_curr) AS sk_id_curr, min(reporting_month) AS opened,
               coalesce(min(reporting_month) FILTER (zero_balance_code IS NOT NULL), max(reporting_month)) AS ended,
               min(reporting_month) FILTER (delinquency_status >= 1) AS behind,
               arg_min(zero_balance_code, reporting_month) FILTER (zero_balance_code IS NOT NULL) AS code
        FROM loan_performance GROUP BY loan_id)
    SELECT *, year(opened) AS vintage, date_diff('month', opened, ended) + 1 AS duration,
           date_diff('month', opened, behind) + 1 AS change
    FROM spans LEFT JOIN loan_applications USING (sk_id_curr)"""


@parametrize_runs(profiles.credit_model_impute)
def test_imputation_uses_observed_values_and_preserves_distribution(run):
    before = run.sql("FROM loan_applications ORDER BY sk_id_curr")
    after = run.output("completed_applications", "sk_id_curr")
    result = run.rows("sk_id_curr")
    for column in profiles.INCOMPLETE_COLUMNS:
        is_missing = before[column].isna()
        assert list(result.filled[result.column_name == column]) == list(
            after[column][is_missing]
        )
        assert after[column].isin(before[column].dropna()).all()
        assert after[column][~is_missing].equals(before[column][~is_missing])
    imputed = after.ext_source_1[before.ext_source_1.isna()]
    assert imputed.corr(before.ext_source_2) == pytest.approx(
        before.ext_source_1.corr(before.ext_source_2), abs=0.15
    )
    assert imputed.std() == pytest.approx(before.ext_source_1.std(), rel=0.2)


@parametrize_runs(applications.credit_default_scoring)
def test_default_model_beats_chance_on_held_out_applications(run):
    scores = run.rows()
    assert scores.p_default.between(0, 1).all()
    assert ((scores.split == "score") == scores.defaulted.isna()).all()
    for _, class_df in scores.groupby("defaulted"):
        split_counts = class_df.split.value_counts()[["train", "valid", "test"]]
        assert list(split_counts) == pytest.approx(
            len(class_df) * np.array([0.7, 0.15, 0.15]), abs=2
        )
    test = scores[scores.split == "test"]
    auc = brute_force.roc_area(test.defaulted, test.p_default)
    assert auc >= (0.63 if len(test) >= 1_500 else 0.55)
    assert run.output("test_report").roc_area[0] == pytest.approx(auc)
    dropped = run.output("columns").set_index("column_name").dropped
    assert dropped[["ext_source_1", "flag_mobil"]].all()
    assert not dropped[["ext_source_2", "mean_days_credit"]].any()
    new_df = scores[scores.split == "score"]
    assert_same_rows(
        run.export("new_applications"),
        pd.DataFrame({"SK_ID_CURR": new_df.sk_id_curr, "TARGET": new_df.p_default}),
    )


@parametrize_runs(applications.credit_history_features)
def test_history_features_report_correlation_with_default(run):
    features = run.rows()
    assert run.output("correlation").correlation[0] == pytest.approx(
        features.mean_days_credit.corr(features.defaulted)
    )


@parametrize_runs(profiles.profile_missing_constant)
def test_drops_sparse_and_near_constant_columns(run):
    usable_columns = (
        run.rows().query("not too_sparse and not near_constant").column_name
    )
    assert set(run.output("usable_columns").columns) == set(usable_columns)
    assert run.output("null_patterns").row_count.sum() == len(
        run.output("usable_columns")
    )


@parametrize_runs(profiles.correlation_screen)
def test_remaining_predictors_are_ranked_and_not_redundant(run):
    remaining = run.output("remaining_predictors", "position")
    assert remaining.strength.dropna().is_monotonic_decreasing
    assert len(remaining) + run.rows().dropped.nunique() == 13


@parametrize_runs(loans.loan_competing_risks_regression)
def test_competing_risks_regressions_match_weighted_cox_reference(run):
    loans_df = run.sql(f"{LIFETIMES_SQL} WHERE ext_source_2 IS NOT NULL")
    x = np.column_stack([loans_df.ext_source_2, -loans_df.days_birth / 365.25])
    duration = loans_df.duration.to_numpy()
    prepaid = (loans_df.code == "01").to_numpy()
    censored = loans_df.code.isna().to_numpy()
    defaulted = ~prepaid & ~censored
    censoring_km = np.cumprod(
        [
            1 - (censored & (duration == t)).sum() / (duration >= t).sum()
            for t in range(duration.max())
        ]
    )
    for model, ipcw in (
        ("cause_specific", 0 * prepaid),
        ("fine_gray", prepaid / censoring_km[duration - 1]),
    ):
        risk_sets = [
            (
                defaulted & (duration == t),
                np.where(duration >= t, 1, ipcw * censoring_km[t - 1]),
            )
            for t in set(duration[defaulted])
        ]
        beta, se = brute_force.cox(x, risk_sets, efron=False)
        expected = pd.DataFrame(
            {
                "term": ["ext_source_2", "age"],
                "coefficient": beta,
                "hazard_ratio": np.exp(beta),
            }
        )
        assert_same_rows(run.rows().query("model == @model"), expected)
        assert_same_rows(
            run.output("estimates").query("model == @model"),
            expected.assign(std_error=se),
            rtol=1e-6,
        )


@parametrize_runs(loans.loan_prepayment_hazard)
def test_start_stop_model_matches_loan_month_reference(run):
    months = run.sql(
        f"SELECT *, unnest(range(1, duration + 1)) AS t FROM ({LIFETIMES_SQL})"
    )
    prepaid = ((months.code == "01") & (months.t == months.duration)).to_numpy()
    risk_set_keys = (1_000 * months.vintage + months.t).to_numpy()
    risk_sets = [
        (prepaid & (risk_set_keys == key), risk_set_keys == key)
        for key in set(risk_set_keys[prepaid])
    ]
    beta, se = brute_force.cox(
        (months.t > months.change).to_numpy(float)[:, None], risk_sets, efron=True
    )
    assert_same_rows(
        run.table, pd.DataFrame({"coefficient": beta, "std_error": se}), rtol=1e-6
    )


@parametrize_runs(imbalance.credit_rebalance_comparison)
def test_balancing_strategies_equalise_training_classes_and_increase_scores(run):
    scores = run.rows()
    classes = run.output("training_classes").pivot(index="model", columns="defaulted")
    class_counts = scores[scores.split == "train"].defaulted.value_counts()
    assert list(class_counts) == pytest.approx(
        0.8 * scores.defaulted.value_counts(), abs=2
    )
    majority = class_counts[0]
    minority = class_counts[1]
    assert classes.row_count.T.to_dict("list") == {
        "plain": [majority, minority],
        "weighted": [majority, minority],
        "down": [minority] * 2,
        "up": [majority] * 2,
        "synthetic": [majority] * 2,
    }
    assert np.allclose(*classes.weight.drop("plain").to_numpy().T)
    test = scores[scores.split == "test"]
    assert (
        scores[list(imbalance.BALANCING_STRATEGIES)]
        .stack(future_stack=True)
        .between(0, 1)
        .all()
    )
    assert test[list(imbalance.BALANCING_STRATEGIES)].mean().idxmin() == "plain"
    aucs = {
        name: brute_force.roc_area(test.defaulted == 1, test[name])
        for name in imbalance.BALANCING_STRATEGIES
    }
    assert run.output("test_report").set_index(
        "model"
    ).roc_area.to_dict() == pytest.approx(aucs)
