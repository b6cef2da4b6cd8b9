"""A/B test of the new landing page against the old one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.jobs import job
from tallyworks.jobs.web.sessions import deduplicate_sessions
from tallyworks.operators.inference.experiments import (
    Arms,
    check_assignment,
    bootstrap_ci,
    conversion_rate,
    permutation_test,
)
from tallyworks.operators.joins import stack
from tallyworks.plans.groups import join_group_summary
from tallyworks.plans.parallel import map_concurrently
from tallyworks.sources.outputs import OutputWriter
from tallyworks.sources.tables import load

EXPECTED_PAGE_BY_ARM = {"control": "old_page", "treatment": "new_page"}


def _load_experiment_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions = deduplicate_sessions(
        load(spark, data_dir, "web_sessions").filter("experiment.arm IS NOT NULL"),
        "experiment.arm",
        "coalesce(experiment.landing_page, '(missing)') AS landing_page",
        "coalesce(totals.transactions > 0, false) AS converted",
    )
    return check_assignment(sessions, "arm", "landing_page", EXPECTED_PAGE_BY_ARM)


@job
def ab_conversion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and overall conversion rates per arm and landing page, reporting misassigned traffic separately."""
    sessions = _load_experiment_sessions(spark, data_dir).withColumn(
        "visit_date", F.explode(F.array("visit_date", F.lit("all")))
    )
    return conversion_rate(
        sessions,
        ["visit_date", "arm", "landing_page", "as_intended"],
        F.col("converted"),
    )


@job
def ab_resampling_test(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    replicates: int = 1_000,
    seed: int = 0,
) -> DataFrame:
    """Compute a permutation p-value and bootstrap interval for the conversion difference, at session and day level.

    Writes ``permuted_differences`` and ``resampled_differences``.
    """
    sessions = (
        _load_experiment_sessions(spark, data_dir)
        .filter("as_intended")
        .selectExpr("*", "int(converted) AS value")
    )
    data_by_unit = {
        "session": sessions,
        "day": sessions.groupBy("arm", "visit_date").agg(F.avg("value").alias("value")),
    }

    def compare_arms(unit: str) -> tuple[DataFrame, DataFrame, DataFrame]:
        arms = Arms.observe(data_by_unit[unit], F.col("arm") == "treatment", "value")
        permutation = permutation_test(arms, replicates, seed=seed)
        bootstrap = bootstrap_ci(arms, replicates, seed=seed)
        size_columns = [
            F.lit(size).cast("bigint").alias(f"n_{arm}")
            for arm, size in zip(EXPECTED_PAGE_BY_ARM, arms.sizes)
        ]
        summary = join_group_summary(permutation.summary, bootstrap.summary, []).select(
            *size_columns, arms.difference.alias("difference"), "*"
        )
        return (
            summary.filter("difference IS NOT NULL"),
            permutation.replicates,
            bootstrap.replicates,
        )

    results = zip(*map_concurrently(spark, compare_arms, data_by_unit))
    summary, permuted, resampled = (
        stack("unit", dict(zip(data_by_unit, tables))) for tables in results
    )
    OutputWriter(spark, "ab_resampling_test", out_dir).tables(
        permuted_differences=permuted, resampled_differences=resampled
    )
    return summary
