"""Loan delinquency labelling and survival analysis of prepayments and write-offs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.dates import DAYS_PER_YEAR, month_index
from tallyworks.jobs import job
from tallyworks.operators.customers import delinquency_labels
from tallyworks.operators.inference.logistic import convergence_report
from tallyworks.operators.joins import stack
from tallyworks.operators.profiling import correlation_funnel
from tallyworks.operators.survival.cox import CoxSpec, cox_model, cox_models
from tallyworks.operators.survival.curves import (
    competing_risks,
    landmark_cohort,
    survival_episodes,
)
from tallyworks.operators.windows import Series
from tallyworks.plans.lineage import materialize
from tallyworks.sources.outputs import OutputWriter
from tallyworks.sources.tables import load

# Zero-balance codes that indicate why a loan closed.
PREPAID, WRITTEN_OFF = "01", "09"
STATUS_SERIES = Series(["loan_id"], "reporting_month", "delinquency_status")
BORROWER_FEATURES = (
    "amt_credit",
    "amt_income_total",
    "days_birth",
    "ext_source_2",
    "ext_source_3",
    "name_contract_type",
    "name_education_type",
    "occupation_type",
)


@job
def loan_delinquency_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label a loan as bad once its rolling average delinquency over four reports reaches three months."""
    performance = (
        load(spark, data_dir, "loan_performance")
        .select("loan_id", STATUS_SERIES.date, STATUS_SERIES.value)
        .distinct()
    )
    return delinquency_labels(performance, STATUS_SERIES)


@job
def loan_delinquency_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each bin or level of the borrower features with the bad-loan label."""
    loans = loan_delinquency_labels(spark, data_dir).join(
        _load_loan_lifetimes(spark, data_dir), "loan_id"
    )
    borrowers = loans.join(
        load(spark, data_dir, "loan_applications"), "sk_id_curr"
    ).select("target", *BORROWER_FEATURES)
    funnel = correlation_funnel(
        materialize(borrowers), F.col("target") == 1, BORROWER_FEATURES
    )
    return funnel.withColumnsRenamed({"rows": "loans", "positives": "bad_loans"})


def _load_loan_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per loan with its ``duration``, outcome and time of first delinquency, in a single aggregation.

    Times are calendar months from the first report, which is month 1. Loans that never closed are right-censored.
    """
    performance = load(spark, data_dir, "loan_performance").withColumn(
        "month", month_index("reporting_month")
    )
    event_conditions = {
        "closed_at": "zero_balance_code IS NOT NULL",
        "prepaid_at": f"zero_balance_code = '{PREPAID}'",
        "written_off_at": f"zero_balance_code = '{WRITTEN_OFF}'",
        "behind_at": "delinquency_status >= 1",
    }
    loans = performance.groupBy("loan_id").agg(
        F.min("sk_id_curr").alias("sk_id_curr"),
        F.year(F.min("reporting_month")).alias("vintage"),
        (F.min("month") - 1).alias("origin"),
        F.max("month").alias("last_seen"),
        *[
            F.expr(f"min(if({condition}, month, NULL))").alias(name)
            for name, condition in event_conditions.items()
        ],
    )
    return loans.selectExpr(
        "loan_id",
        "sk_id_curr",
        "vintage",
        "coalesce(closed_at, last_seen) - origin AS duration",
        "behind_at - origin AS change",
        "coalesce(closed_at = prepaid_at, false) AS was_prepaid",
        "coalesce(closed_at = written_off_at, false) AS coded_write_off",
        "closed_at IS NOT NULL AND NOT was_prepaid AS was_lost",
    )


@job
def loan_survival_episodes(
    spark: SparkSession, data_dir: str, landmark: int = 3
) -> DataFrame:
    """Return loan histories as start-stop episodes split at the first delinquency, and as a landmark cohort."""
    loans = materialize(_load_loan_lifetimes(spark, data_dir))
    column_args = {
        "duration": "duration",
        "event": F.col("coded_write_off"),
        "change": "change",
        "state": "delinquent",
    }
    analyses = {
        "episodes": survival_episodes(loans, **column_args),
        "landmark": landmark_cohort(loans, landmark=landmark, **column_args),
    }
    return stack("analysis", analyses).select(
        "analysis", "loan_id", "start", "stop", "delinquent", "event"
    )


@job
def loan_prepayment_hazard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of delinquency on the subsequent prepayment hazard with a start-stop Cox model."""
    episodes = survival_episodes(
        _load_loan_lifetimes(spark, data_dir),
        "duration",
        F.col("was_prepaid"),
        "change",
        "delinquent",
    )
    model = cox_model(
        episodes,
        "stop",
        F.col("event") == 1,
        ["delinquent"],
        start="start",
        strata=["vintage"],
    )
    return model.coefficients()


@job
def loan_competing_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative incidence of prepayment and write-off per vintage, treating them as competing risks."""
    causes = {"prepaid": F.col("was_prepaid"), "written_off": F.col("was_lost")}
    return competing_risks(
        _load_loan_lifetimes(spark, data_dir), ["vintage"], "duration", causes
    )


@job
def loan_competing_risks_regression(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit cause-specific and Fine-Gray models of the write-off hazard on external credit score and borrower age.

    Writes the ``estimates`` with standard errors and confidence intervals, and each model's ``convergence`` report.
    """
    loans = _load_loan_lifetimes(spark, data_dir).join(
        load(spark, data_dir, "loan_applications"), "sk_id_curr"
    )
    terms = {"ext_source_2": "ext_source_2", "age": f"days_birth / -{DAYS_PER_YEAR}D"}
    specs = {"cause_specific": CoxSpec(), "fine_gray": CoxSpec(subdistribution=True)}
    models = cox_models(
        loans,
        "duration",
        F.col("was_lost"),
        terms,
        specs,
        competing=F.col("was_prepaid"),
        ties="breslow",
    )
    estimates = stack(
        "model", {name: model.coefficients() for name, model in models.items()}
    )
    OutputWriter(spark, "loan_competing_risks_regression", out_dir).tables(
        estimates=estimates,
        convergence=convergence_report(
            spark, {name: model.fit for name, model in models.items()}
        ),
    )
    return estimates.select("model", "term", "coefficient", "hazard_ratio")
