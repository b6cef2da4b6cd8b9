"""Data profiling and missing value imputation for the loan applications table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from tallyworks.jobs import job
from tallyworks.operators.features.imputation import impute_model
from tallyworks.operators.joins import anti_join
from tallyworks.operators.profiling import (
    correlation_matrix,
    near_zero_variance,
    null_patterns,
    profile_table,
)
from tallyworks.operators.ranking import top_k
from tallyworks.operators.reshape import column_names, pivot_longer
from tallyworks.plans.bounded import distinct_values
from tallyworks.sources.outputs import OutputWriter
from tallyworks.sources.tables import load

MAX_NULL_FRACTION = 0.2
INCOMPLETE_COLUMNS = (
    "amt_annuity",
    "amt_goods_price",
    "ext_source_1",
    "ext_source_2",
    "ext_source_3",
)
COMPLETE_COLUMNS = ("amt_income_total", "amt_credit", "days_birth")


@job
def profile_numeric_columns(
    spark: SparkSession, data_dir: str, pattern: str | None = None
) -> DataFrame:
    """Compute counts, moments, exact quantiles and robust spread for numeric columns, or those matching ``pattern``."""
    return profile_table(
        load(spark, data_dir, "loan_applications"), pattern=pattern, drop=["sk_id_curr"]
    )


@job
def profile_missing_constant(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag columns that are unsuitable for modelling because of a high null fraction or near-zero variance.

    Writes this ``profile``, the ``null_patterns``, and the table without the flagged columns as ``usable_columns``.
    """
    writer = OutputWriter(spark, "profile_missing_constant", out_dir)
    df = load(spark, data_dir, "loan_applications")
    profile = writer.table(
        "profile",
        near_zero_variance(df, df.columns).selectExpr(
            "column_name",
            "nulls",
            "null_share",
            f"null_share > {MAX_NULL_FRACTION}D AS too_sparse",
            "distinct_values",
            "top_count",
            "second_count",
            "near_constant",
        ),
    )
    flagged_cols = distinct_values(
        profile.filter("too_sparse OR near_constant"), "column_name", len(df.columns)
    )
    optional_outputs = (
        {"usable_columns": df.drop(*flagged_cols)}
        if len(flagged_cols) < len(df.columns)
        else {}
    )
    writer.tables(null_patterns=null_patterns(df, df.columns), **optional_outputs)
    return profile


@job
def correlation_screen(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Correlate all pairs of numeric columns and flag the redundant predictor in each highly correlated pair.

    Writes the ``remaining_predictors``, ranked by absolute correlation with default.
    """
    df = load(spark, data_dir, "loan_applications")
    predictors = column_names(df, dtype=NumericType, drop=["sk_id_curr", "defaulted"])
    correlations = correlation_matrix(df, predictors, "defaulted")
    target_correlations = correlations.filter(
        "'defaulted' IN (column_a, column_b)"
    ).selectExpr(
        "if(column_a = 'defaulted', column_b, column_a) AS predictor",
        "correlation",
        "abs(correlation) AS strength",
    )
    remaining = anti_join(target_correlations, correlations, {"predictor": "dropped"})
    ranked = top_k(
        remaining, [], ["-strength", "predictor"], len(predictors), position="position"
    )
    OutputWriter(spark, "correlation_screen", out_dir).tables(
        remaining_predictors=ranked
    )
    return correlations


@job
def credit_model_impute(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Return the observed donor values that chained regressions impute for nulls. Writes ``completed_applications``."""
    applications = load(spark, data_dir, "loan_applications")
    imputed = impute_model(
        applications, "sk_id_curr", INCOMPLETE_COLUMNS, COMPLETE_COLUMNS, seed=seed
    )
    completed = OutputWriter(spark, "credit_model_impute", out_dir).table(
        "completed_applications", imputed
    )
    original_values, completed_values = (
        pivot_longer(df, ["sk_id_curr"], INCOMPLETE_COLUMNS, "column_name", "filled")
        for df in (applications, completed)
    )
    return completed_values.join(
        original_values.filter("filled IS NULL"),
        ["sk_id_curr", "column_name"],
        "left_semi",
    )
