"""Churn dashboard KPIs, retention offers, and statistical tests comparing churned and retained accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyworks.functions.numeric import bucket
from tallyworks.jobs import job
from tallyworks.jobs.churn.inputs import (
    IS_ECHECK_SQL,
    IS_FIBER_SQL,
    accounts,
    load_labelled_accounts,
    predictors,
)
from tallyworks.operators.customers import Rules, apply_action_rules, churn_kpis
from tallyworks.operators.inference.logistic import (
    convergence_report,
    fit_logistic_model,
)
from tallyworks.operators.inference.pairwise import pairwise_tests
from tallyworks.operators.inference.samples import (
    two_sample_stats,
    rank_sum_test,
    t_test,
    variance_test,
)
from tallyworks.operators.profiling import categorical_association
from tallyworks.operators.reshape import column_names
from tallyworks.sources.outputs import OutputWriter

NO_ADDONS_SQL = """online_backup = 'No' AND online_security = 'No' AND device_protection = 'No' AND tech_support = 'No'
               AND streaming_movies = 'No'"""
# Retention offers mapped to their eligibility conditions, in priority order.
MAIN_RULES = {
    "first_year": "tenure <= 9",
    "annual_contract": "tenure > 9 OR contract = 'Month-to-month'",
    "internet": "tenure > 12 AND internet_service = 'No'",
    "discount": "tenure > 18 AND monthly_charges > 50",
    "services": f"tenure > 12 AND contract != 'Month-to-month' AND ({NO_ADDONS_SQL} OR phone_service = 'No')",
}
COMMERCIAL_RULES = {
    "services": f"({NO_ADDONS_SQL} AND internet_service = 'DSL') OR phone_service = 'No'",
    "support": "internet_service = 'Fiber optic'",
    "internet": "internet_service = 'No'",
}
FINANCIAL_RULES = {
    "automatic_payment": "lower(payment_method) IN ('mailed check', 'electronic check')"
}


@job
def churn_kpi_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate churn and lost monthly revenue for every combination of the dashboard's five filters."""
    dimensions = ["contract", "payment_method", "tech_support"]
    buckets = {
        "tenure_range": bucket(
            "tenure", [12, 24, 36, 48, 60], ["0-1", "1-2", "2-3", "3-4", "4-5", "5+"]
        ),
        "charge_range": bucket(
            "monthly_charges", [20, 50, 100], ["0-20", "20-50", "50-100", "100+"]
        ),
    }
    bucketed = (
        load_labelled_accounts(spark, data_dir)
        .fillna("Unknown", dimensions)
        .withColumns(buckets)
    )
    return churn_kpis(
        bucketed, [*dimensions, *buckets], F.col("churned"), "monthly_charges"
    )


@job
def churn_retention_actions(
    spark: SparkSession,
    data_dir: str,
    main_rules: Rules = MAIN_RULES,
    commercial_rules: Rules = COMMERCIAL_RULES,
    financial_rules: Rules = FINANCIAL_RULES,
) -> DataFrame:
    """Return the retention offers that each account qualifies for."""
    return accounts(spark, data_dir).select(
        "account_id",
        apply_action_rules(main_rules).alias("main_action"),
        apply_action_rules(main_rules, "all").alias("all_actions"),
        apply_action_rules(commercial_rules, default="maintain").alias(
            "commercial_action"
        ),
        apply_action_rules(financial_rules, default="maintain").alias(
            "financial_action"
        ),
    )


@job
def churn_categorical_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how strongly each categorical feature, and each of its levels, is associated with churn."""
    accounts_df = load_labelled_accounts(spark, data_dir)
    categorical_cols = column_names(
        accounts_df, predictors(accounts_df), dtype=StringType, drop=["total_charges"]
    )
    association = categorical_association(
        accounts_df, F.col("churned"), categorical_cols
    )
    return association.withColumnsRenamed(
        {"positives": "churned", "negatives": "stayed"}
    )


@job
def two_sample_tests(
    spark: SparkSession, data_dir: str, expected_charge: float = 65
) -> DataFrame:
    """Test whether charges differ between churned (A) and retained (B) accounts, by contract and internet service."""
    accounts_df = load_labelled_accounts(spark, data_dir)
    group_cols = ["contract", "internet_service"]
    stats = two_sample_stats(
        accounts_df, group_cols, "monthly_charges", F.col("churned")
    ).filter("n_a > 1 AND n_b > 1")
    results = (
        stats.transform(t_test, "one", mu=expected_charge)
        .transform(t_test, "pooled")
        .transform(t_test, "welch")
        .transform(variance_test)
    )
    return results.join(
        rank_sum_test(accounts_df, group_cols, "monthly_charges", F.col("churned")),
        group_cols,
    ).select(
        *group_cols,
        "n_a",
        "n_b",
        "mean_a",
        "mean_b",
        "relative_gap",
        "t_one",
        "t_pooled",
        "p_pooled",
        "t_welch",
        "p_welch",
        "f_ratio",
        "p_f",
        "rank_w",
        "p_rank",
    )


@job
def pairwise_group_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean charges between pairs of payment methods per contract, correcting for multiple comparisons."""
    return pairwise_tests(
        accounts(spark, data_dir), ["contract"], "monthly_charges", "payment_method"
    )


@job
def churn_logistic_odds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate odds ratios for churn, with confidence intervals. Writes the ``convergence`` report."""
    terms = {
        **{name: name for name in ("tenure", "monthly_charges", "senior_citizen")},
        "one_year": "int(contract <=> 'One year')",
        "two_year": "int(contract <=> 'Two year')",
        "fiber": IS_FIBER_SQL,
        "echeck": IS_ECHECK_SQL,
    }
    model = fit_logistic_model(
        load_labelled_accounts(spark, data_dir), F.col("churned"), terms
    )
    OutputWriter(spark, "churn_logistic_odds", out_dir).tables(
        convergence=convergence_report(spark, {"churn": model.fit})
    )
    return model.coefficients()
