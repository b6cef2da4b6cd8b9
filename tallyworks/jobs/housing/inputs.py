"""Shared data loaders and column definitions for the housing jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources.tables import load

CORE_ATTRIBUTES = (
    "overall_qual",
    "overall_cond",
    "year_built",
    "gr_liv_area",
    "first_flr_sf",
    "lot_area",
)
# Null in these columns means the home has no basement or garage.
OPTIONAL_ATTRIBUTES = ("total_bsmt_sf", "garage_cars", "garage_area")
ATTRIBUTES = CORE_ATTRIBUTES + OPTIONAL_ATTRIBUTES
# Assessor quality grades, ordered from poor to excellent.
GRADES = ("Po", "Fa", "TA", "Gd", "Ex")
VALID_FRONTAGE_SQL = "if(lot_frontage > 0, lot_frontage, NULL)"


def homes(
    spark: SparkSession, data_dir: str, positive: Sequence[str] = ()
) -> DataFrame:
    """Load the homes table and add the target ``y``, the log sale price (null unless the price is positive)."""
    return load(spark, data_dir, "homes", positive).selectExpr(
        "*", "ln(sale_price) AS y"
    )


def load_sold_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load homes with a positive sale price, filling null optional attributes with 0."""
    return homes(spark, data_dir, positive=["sale_price"]).fillna(
        0, list(OPTIONAL_ATTRIBUTES)
    )
