"""Order and customer reporting jobs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.columns import first_match
from tallyworks.functions.strings import snake_case
from tallyworks.jobs import job
from tallyworks.operators.aggregates import count_distinct, group_share
from tallyworks.operators.joins import (
    anti_join,
    except_rows,
    full_join,
    inner_join,
    intersect_rows,
    left_join,
    stack,
)
from tallyworks.operators.models.sampling import sample_rows
from tallyworks.operators.quality import find_date_gaps, find_missing_keys, validate
from tallyworks.operators.ranking import running, top_k
from tallyworks.operators.reshape import ALL, drop_missing, facet_filter, pivot_wider
from tallyworks.plans.lineage import materialize
from tallyworks.sources.tables import load

PRIORITIES = ("1-URGENT", "2-HIGH", "3-MEDIUM", "4-NOT SPECIFIED", "5-LOW")
DEFAULT_FILTERS = {"o_orderstatus": ALL, "c_mktsegment": ALL}


def _load_orders_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = load(spark, data_dir, "orders").withColumn(
        "order_year", F.year("o_orderdate")
    )
    return left_join(
        orders, load(spark, data_dir, "customer"), on={"o_custkey": "c_custkey"}
    )


@job
def priority_revenue_matrix(
    spark: SparkSession,
    data_dir: str,
    selections: Mapping[str, object] = DEFAULT_FILTERS,
) -> DataFrame:
    """Pivot order value by priority for each year and market segment, applying the dashboard filters in ``selections``.

    Null or unknown priorities go in the ``other`` column, so the matrix sums to the total order value.
    """
    labels = {
        priority: snake_case(priority.partition("-")[2]) for priority in PRIORITIES
    }
    label_col = first_match(
        ((label, F.col("o_orderpriority") == code) for code, label in labels.items()),
        "other",
    )
    orders = facet_filter(
        _load_orders_with_customers(spark, data_dir), selections
    ).withColumn("title", label_col)
    return pivot_wider(
        orders,
        ["order_year", "c_mktsegment"],
        "title",
        "o_totalprice",
        fill=0.0,
        levels=[*labels.values(), "other"],
    )


@job
def segment_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market segment's distinct buyers, order value and share of order value within each nation."""
    orders = inner_join(
        _load_orders_with_customers(spark, data_dir),
        load(spark, data_dir, "nation"),
        {"c_nationkey": "n_nationkey"},
    )
    shares = group_share(orders, ["c_mktsegment"], ["n_name"], "o_totalprice")
    return inner_join(
        shares,
        count_distinct(orders, ["n_name", "c_mktsegment"], "o_custkey", "buyers"),
        match_nulls=True,
    )


@job
def largest_orders(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top ``k`` orders by value for each year and market segment, including ties."""
    orders = _load_orders_with_customers(spark, data_dir).select(
        "order_year", "c_mktsegment", "o_orderkey", "o_totalprice"
    )
    valid_df = drop_missing(orders, ["o_totalprice"])
    return top_k(
        valid_df,
        ["order_year", "c_mktsegment"],
        ["-o_totalprice"],
        k,
        keep_ties=True,
        position="position",
    )


@job
def customer_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the customer's running total and running mean of order value to each order."""
    orders = load(spark, data_dir, "orders").select(
        "o_custkey", "o_orderkey", "o_orderdate", "o_totalprice"
    )
    return running(
        orders, ["o_custkey"], ["o_orderdate", "o_orderkey"], "o_totalprice", "spend"
    ).drop("o_orderdate")


@job
def customer_retention_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify customers by whether they ordered in the last 365 days of data, earlier, in both periods or never."""
    orders = drop_missing(
        load(spark, data_dir, "orders").selectExpr(
            "o_custkey AS c_custkey", "date(o_orderdate) AS day"
        )
    )
    is_recent = F.datediff(orders.agg(F.max("day")).scalar(), "day") < 365
    customer_activity = materialize(
        orders.withColumn("recent", is_recent).drop("day").distinct()
    )
    recent_df, prior_df = (
        customer_activity.filter(condition).drop("recent")
        for condition in ("recent", "NOT recent")
    )
    return stack(
        "status",
        {
            "retained": intersect_rows(recent_df, prior_df),
            "new": except_rows(recent_df, prior_df),
            "lapsed": except_rows(prior_df, recent_df),
            "never": anti_join(
                load(spark, data_dir, "customer").select("c_custkey"), customer_activity
            ),
        },
    )


@job
def trading_day_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders placed and line items shipped per day, omitting days with neither."""

    def count_by_day(table: str, date_col: str, count_col: str) -> DataFrame:
        return (
            load(spark, data_dir, table)
            .groupBy(F.to_date(date_col).alias("day"))
            .agg(F.count("*").alias(count_col))
            .dropna()
        )

    daily_counts = count_by_day("orders", "o_orderdate", "ordered"), count_by_day(
        "lineitem", "l_shipdate", "shipped"
    )
    return full_join(*daily_counts, fill={"ordered": 0, "shipped": 0})


@job
def order_data_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the order tables for orphaned foreign keys and gaps in order dates."""
    orders = load(spark, data_dir, "orders")
    lines = load(spark, data_dir, "lineitem")
    return validate(
        unknown_customer=find_missing_keys(
            orders, load(spark, data_dir, "customer"), {"o_custkey": "c_custkey"}
        ),
        unknown_order=find_missing_keys(lines, orders, {"l_orderkey": "o_orderkey"}),
        unknown_part=find_missing_keys(
            lines, load(spark, data_dir, "part"), {"l_partkey": "p_partkey"}
        ),
        days_without_orders=find_date_gaps(
            orders.selectExpr("date(o_orderdate) AS day"), [], "day"
        ),
    )


@job
def order_audit_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a stratified random sample for auditing, with ``per_stratum`` orders per status and priority."""
    strata = ["o_orderstatus", "o_orderpriority"]
    orders = load(spark, data_dir, "orders").select(
        "o_orderkey", *strata, "o_totalprice"
    )
    return sample_rows(orders, "o_orderkey", n=per_stratum, strata=strata, seed=seed)
