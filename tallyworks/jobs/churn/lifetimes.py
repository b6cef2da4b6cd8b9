"""Survival analysis of customer lifetimes. Accounts that have not churned are right-censored at their tenure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.strings import PLAIN_DECIMAL_PATTERN, parse_number
from tallyworks.jobs import job
from tallyworks.jobs.churn.inputs import (
    IS_ECHECK_SQL,
    IS_FIBER_SQL,
    accounts,
    load_labelled_accounts,
)
from tallyworks.operators.inference.logistic import convergence_report
from tallyworks.operators.joins import union_rows
from tallyworks.operators.reshape import pivot_longer
from tallyworks.operators.survival.cox import (
    CoxSpec,
    baseline_hazard,
    cox_model,
    cox_models,
    cox_predict,
    cumulative_hazard,
    check_proportional_hazards,
)
from tallyworks.operators.survival.curves import (
    kaplan_meier,
    log_rank,
    smoothed_survival,
    survival_summary,
)
from tallyworks.operators.survival.weibull import weibull_aft, weibull_shared
from tallyworks.plans.groups import join_group_summary
from tallyworks.sources.outputs import OutputWriter

RISK_TERMS = {
    "no_security": "int(online_security <=> 'No')",
    "no_support": "int(tech_support <=> 'No')",
    "no_protection": "int(device_protection <=> 'No')",
    "fiber": IS_FIBER_SQL,
    "echeck": IS_ECHECK_SQL,
}


@job
def survival_kaplan_meier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each contract's Kaplan-Meier curve, median lifetime and survival conditional on lasting six months."""
    curves = kaplan_meier(
        load_labelled_accounts(spark, data_dir),
        ["contract"],
        "tenure",
        F.col("churned"),
    )
    return survival_summary(curves, ["contract"], "tenure", given=6)


@job
def survival_log_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run log-rank tests for differences in survival by contract, internet service and payment method."""
    factors = ["contract", "internet_service", "payment_method"]
    long_df = pivot_longer(
        load_labelled_accounts(spark, data_dir),
        ["tenure", "churned"],
        factors,
        "factor",
        "level",
    )
    return log_rank(
        long_df, ["factor"], "level", "tenure", F.col("churned")
    ).withColumnRenamed("subjects", "accounts")


@job
def survival_smoothed_median(
    spark: SparkSession, data_dir: str, bandwidth: float = 10
) -> DataFrame:
    """Estimate each contract's median lifetime and one-year survival as smooth functions of the monthly charge."""
    accounts_df = load_labelled_accounts(spark, data_dir)
    charge_grid = range(20, 121, 5)
    smoothed = smoothed_survival(
        accounts_df,
        ["contract"],
        "tenure",
        F.col("churned"),
        "monthly_charges",
        charge_grid,
        bandwidth,
        [12],
    )
    return smoothed.withColumnRenamed("grid", "charge")


@job
def survival_cox_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a Cox model of churn on services and payment method, stratified by contract, and test proportional hazards.

    Writes the univariate fits as ``screening``, the ``proportional_hazards`` tests and the ``convergence`` report.
    """
    specs = {"all_terms": CoxSpec(), **{term: CoxSpec([term]) for term in RISK_TERMS}}
    models = cox_models(
        load_labelled_accounts(spark, data_dir),
        "tenure",
        F.col("churned"),
        RISK_TERMS,
        specs,
        ["contract"],
    )
    ph_tests = check_proportional_hazards(models["all_terms"])
    OutputWriter(spark, "survival_cox_model", out_dir).tables(
        screening=union_rows(*[models[term].coefficients() for term in RISK_TERMS]),
        proportional_hazards=ph_tests,
        convergence=convergence_report(
            spark, {name: model.fit for name, model in models.items()}
        ),
    )
    return (
        models["all_terms"]
        .coefficients()
        .join(ph_tests.select("term", "ph_corr"), "term")
    )


@job
def survival_cox_expected(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each account's relative risk and next-year survival. Writes the ``baseline`` hazard per contract."""
    churned = F.col("churned")
    accounts_df = accounts(spark, data_dir)
    model = cox_model(
        load_labelled_accounts(spark, data_dir),
        "tenure",
        churned,
        RISK_TERMS,
        strata=["contract"],
    )
    baseline = baseline_hazard(
        accounts_df, model, "tenure", churned, ["contract"], horizon=12
    )
    saved_baseline = OutputWriter(spark, "survival_cox_expected", out_dir).table(
        "baseline", baseline
    )
    scored = cox_predict(accounts_df, model, saved_baseline, ["contract", "tenure"])
    return scored.selectExpr(
        "account_id", "relative_risk", "expected_events", "stay AS stay_12"
    )


@job
def survival_weibull_lifetime(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict account lifetimes in months with a Weibull AFT model per contract. Writes the ``coefficients``."""
    accounts_df = accounts(spark, data_dir)
    terms = {"monthly_charges": "monthly_charges", "echeck": IS_ECHECK_SQL}
    model = weibull_aft(
        accounts_df,
        F.col("tenure") + 1.0,
        F.col("churned"),
        terms,
        "contract",
        min_events=30,
    )
    OutputWriter(spark, "survival_weibull_lifetime", out_dir).tables(
        coefficients=model.coefficients
    )
    return model.predict(accounts_df).select(
        "account_id", "scale", "typical_life", "median_life"
    )


@job
def survival_cox_continuous(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score accounts with a Cox model that uses months paid as a continuous duration with very few ties.

    Writes the ``coefficients`` and the ``convergence`` report. Scores are null if the likelihood has no unique maximum.
    """
    churned = F.col("churned")
    total_charges = parse_number("total_charges", PLAIN_DECIMAL_PATTERN)
    join_keys = ["contract", "duration"]
    billed = load_labelled_accounts(spark, data_dir).filter(
        (total_charges > 0) & (F.col("monthly_charges") > 0)
    )
    df = billed.withColumn(
        "duration", F.round(F.try_divide(total_charges, "monthly_charges"), 9)
    )
    model = cox_model(df, "duration", churned, RISK_TERMS, strata=["contract"])
    OutputWriter(spark, "survival_cox_continuous", out_dir).tables(
        coefficients=model.coefficients(),
        convergence=convergence_report(spark, {"all_terms": model.fit}),
    )
    scored = join_group_summary(
        df, cumulative_hazard(df, model, "duration", churned, ["contract"]), join_keys
    ).select(
        "account_id",
        "duration",
        model.relative_risk.alias("relative_risk"),
        F.when(F.lit(model.fit.converged), F.col("cum_hazard")).alias(
            "baseline_hazard"
        ),
    )
    return scored.withColumn(
        "expected_events", F.expr("relative_risk * baseline_hazard")
    )


@job
def survival_weibull_strata(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate service and payment effects on lifetime with one Weibull model where only the scale varies by contract.

    Writes the ``convergence`` report and the predicted ``lifetimes`` of all accounts, including unlabelled ones.
    """
    accounts_df = accounts(spark, data_dir)
    weibull = weibull_shared(
        accounts_df, F.col("tenure") + 1.0, F.col("churned"), RISK_TERMS, "contract"
    )
    OutputWriter(spark, "survival_weibull_strata", out_dir).tables(
        convergence=convergence_report(spark, {"shared_effects": weibull.fit}),
        lifetimes=weibull.model.predict(accounts_df).select(
            "account_id", "scale", "typical_life", "median_life"
        ),
    )
    return weibull.estimates().select("term", "estimate", "std_error", "p_value")
