"""Invoice line loaders shared by the retail jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.recommend.filtering import interaction_matrix
from tallyworks.plans.lineage import materialize
from tallyworks.sources.tables import load

CANCELLATION_PREFIX = "C"


def invoice_lines(
    spark: SparkSession, data_dir: str, positive: Sequence[str] = ()
) -> DataFrame:
    """Load invoice lines with derived ``sale_date`` and ``line_value`` columns."""
    lines = load(spark, data_dir, "invoice_lines", positive)
    return lines.selectExpr(
        "*", "date(invoice_date) AS sale_date", "quantity * unit_price AS line_value"
    )


def load_paid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load invoice lines with a positive quantity and unit price."""
    return invoice_lines(spark, data_dir, positive=["quantity", "unit_price"])


def load_basket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load invoice lines with a positive quantity, excluding cancellations."""
    return invoice_lines(spark, data_dir).filter(
        f"quantity > 0 AND NOT contains(invoice_no, '{CANCELLATION_PREFIX}')"
    )


def load_basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and materialize the distinct pairs of invoice (``basket``) and stock code (``item``)."""
    return materialize(
        interaction_matrix(
            load_basket_lines(spark, data_dir), "invoice_no", "stock_code"
        )
    )
