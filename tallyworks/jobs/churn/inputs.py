"""Account loaders and feature expressions shared by the churn jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.columns import sql_literal
from tallyworks.functions.strings import NUMBER_PATTERN
from tallyworks.sources.tables import load

# SQL feature expressions. total_charges is stored as a string and is blank for new accounts.
TOTAL_CHARGES_SQL = f"if(total_charges RLIKE {sql_literal(NUMBER_PATTERN)}, double(total_charges), NULL)"
IS_MONTHLY_SQL = "int(contract <=> 'Month-to-month')"
IS_FIBER_SQL = "int(internet_service <=> 'Fiber optic')"
IS_ECHECK_SQL = "int(payment_method <=> 'Electronic check')"


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all accounts and add a boolean ``churned`` column, which is null when the outcome is unknown."""
    churn = F.col("churn")
    return load(spark, data_dir, "subscribers").withColumn(
        "churned", F.when(churn.isin("Yes", "No"), churn == "Yes")
    )


def load_labelled_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load accounts with a known churn label."""
    return accounts(spark, data_dir).filter("churn IN ('Yes', 'No')")


def predictors(df: DataFrame) -> list[str]:
    """Return the feature column names, excluding the id, label, split and fold columns."""
    return [
        name
        for name in df.columns
        if name not in ("account_id", "churn", "churned", "split", "fold")
    ]
