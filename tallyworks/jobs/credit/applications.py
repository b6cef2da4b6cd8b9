"""Credit application enrichment, default scoring and risk score evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.stats import pearson
from tallyworks.jobs import job
from tallyworks.operators.features.cleaning import (
    AsCategories,
    Derive,
    DropNearConstant,
    DropSparse,
    Impute,
)
from tallyworks.operators.features.encodings import OneHot
from tallyworks.operators.features.recipe import Recipe, ColumnSelector
from tallyworks.operators.models.learners import MAX_TREES, boosted_trees
from tallyworks.operators.models.metrics import (
    find_best_threshold,
    classifier_report,
    curve_areas,
    roc_pr_curves,
    threshold_sweep,
)
from tallyworks.operators.models.sampling import split_labelled
from tallyworks.operators.models.training import TrainingSet, batch_score
from tallyworks.operators.profiling import profile_missing
from tallyworks.plans.groups import join_group_summary
from tallyworks.plans.lineage import materialize
from tallyworks.sources.delimited import write_delimited
from tallyworks.sources.outputs import OutputWriter
from tallyworks.sources.tables import load


def _with_loan_history(
    spark: SparkSession, data_dir: str, applications: DataFrame
) -> DataFrame:
    """Add a summary of each applicant's loans. Monthly rows are aggregated to one per applicant before the join."""
    performance = load(spark, data_dir, "loan_performance").filter(
        "sk_id_curr IS NOT NULL"
    )
    loans = performance.groupBy("sk_id_curr", "loan_id").agg(
        F.unix_date(F.min("reporting_month")).alias("opened"),
        F.max("delinquency_status").alias("worst_status"),
    )
    history = loans.groupBy("sk_id_curr").agg(
        F.count("*").alias("loans"),
        F.avg("opened").alias("mean_days_credit"),
        F.max("worst_status").alias("worst_status"),
    )
    joined = applications.join(history, "sk_id_curr", "left")
    return joined.withColumn(
        "mean_days_credit", F.col("mean_days_credit") - F.unix_date("application_date")
    )


@job
def credit_history_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the loan count, mean loan age and worst delinquency status for each applicant with prior loans.

    Writes these ``features`` and the ``correlation`` between loan age and default.
    """
    writer = OutputWriter(spark, "credit_history_features", out_dir)
    enriched = _with_loan_history(
        spark, data_dir, load(spark, data_dir, "loan_applications")
    ).filter("loans > 0")
    columns = (
        "sk_id_curr",
        "defaulted",
        "name_contract_type",
        "loans",
        "mean_days_credit",
        "worst_status",
    )
    features = writer.table("features", enriched.select(*columns))
    writer.tables(
        correlation=features.agg(
            pearson("mean_days_credit", "defaulted").alias("correlation")
        )
    )
    return features


def _build_default_recipe(application_cols: list[str]) -> Recipe:
    """Build the preprocessing recipe for application columns and loan age. Loan age is kept despite its many nulls."""
    return Recipe(
        [*application_cols, "mean_days_credit"],
        [
            Derive({"application_date": "unix_date(application_date)"}),
            DropNearConstant(application_cols),
            DropSparse(application_cols),
            AsCategories(),
            Impute(ColumnSelector.NUMERIC, "mean", fallback=0),
            Impute(ColumnSelector.NOMINAL, "mode"),
            OneHot(drop_first=False, min_share=0.005),
        ],
    )


@job
def credit_default_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trees: int = MAX_TREES,
    seed: int = 0,
) -> DataFrame:
    """Train boosted trees on the labelled applications and predict the probability of default for every application.

    Writes the ``model``, its ``convergence``, the ``scores``, the ``columns`` with their null fraction and whether they
    were dropped, the ``test_report`` at a threshold tuned on out-of-fold scores, and the ``new_applications`` as CSV.
    """
    writer = OutputWriter(spark, "credit_default_scoring", out_dir)
    applications = load(spark, data_dir, "loan_applications")
    recipe = _build_default_recipe(
        [
            name
            for name in applications.columns
            if name not in ("sk_id_curr", "defaulted")
        ]
    )
    fractions = {"train": 0.7, "valid": 0.15, "test": 0.15}
    split = F.col("split")
    defaulted = F.col("defaulted") == 1
    enriched = materialize(
        _with_loan_history(
            spark,
            data_dir,
            split_labelled(applications, "sk_id_curr", defaulted, fractions, seed),
        )
    )

    train_valid_df = enriched.filter(split.isin("train", "valid"))
    with TrainingSet(
        train_valid_df, ["sk_id_curr"], defaulted, recipe, validation=split == "valid"
    ) as training_set:
        predictor, oof_scores = training_set.fit_with_fair_scores(
            boosted_trees("classify", trees, rate=0.2, seed=seed)
        )
    predictor.save(spark, writer.path("model"))
    scored = batch_score(enriched, writer.path("model"), "p_default").select(
        "sk_id_curr", "defaulted", "split", "p_default"
    )
    scores = writer.table("scores", scored)

    is_dropped = F.col("column_name").isin(
        [name for step in predictor.recipe.steps[:-1] for name in step.drop]
    )
    predicted_default = F.col("p_default") > find_best_threshold(
        oof_scores, F.col("label") == 1, "score"
    )
    writer.tables(
        convergence=predictor.progress.table(spark),
        columns=profile_missing(
            enriched.filter(split == "train"), recipe.predictors
        ).withColumn("dropped", is_dropped),
        test_report=classifier_report(
            scores.filter(split == "test"), defaulted, predicted_default, "p_default"
        ),
    )
    headers = {"sk_id_curr": "SK_ID_CURR", "p_default": "TARGET"}
    write_delimited(
        scores.filter(split == "score"),
        writer.path("new_applications"),
        headers=headers,
    )
    return scores


def _load_external_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load default labels with the second external credit score, inverted so that higher means riskier."""
    labelled = load(spark, data_dir, "loan_applications").filter(
        "defaulted IN (0, 1) AND ext_source_2 IS NOT NULL"
    )
    return labelled.selectExpr(
        "defaulted = 1 AS bad", "round(1 - ext_source_2, 6) AS score"
    )


@job
def score_roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves, their AUCs and the log loss for an external risk score."""
    curves = roc_pr_curves(
        _load_external_scores(spark, data_dir), [], F.col("bad"), "score"
    )
    return join_group_summary(curves, curve_areas(curves), []).drop(
        "positives", "negatives"
    )


@job
def score_threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate an external risk score at thresholds from 0 to 1 in steps of 0.1, and identify the best threshold."""
    metrics = threshold_sweep(
        _load_external_scores(spark, data_dir),
        F.col("bad"),
        "score",
        [step / 10 for step in range(11)],
    )
    return metrics.selectExpr(
        "int(round(100 * threshold)) AS cut_percent", "* EXCEPT (threshold)"
    )
