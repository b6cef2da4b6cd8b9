"""Cleaning and reporting jobs for retail sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.dates import clock_time, period_start, weekday
from tallyworks.functions.strings import format_metric
from tallyworks.jobs import job
from tallyworks.jobs.retail.inputs import (
    CANCELLATION_PREFIX,
    load_basket_lines,
    invoice_lines,
    load_paid_lines,
)
from tallyworks.operators.aggregates import group_share, quantile_columns, summarise
from tallyworks.operators.customers import (
    KEPT,
    CleaningRules,
    basket_stats,
    clean_transactions,
)
from tallyworks.operators.joins import asof_join, semi_join
from tallyworks.operators.ranking import pareto, top_k
from tallyworks.operators.reshape import pivot_longer
from tallyworks.plans.lineage import materialize
from tallyworks.sources.outputs import OutputWriter

# The shop's stock codes for fees and vouchers, and staff notes entered in place of a product description.
SHOP_RULES = CleaningRules(
    cancellation_mark=CANCELLATION_PREFIX,
    fee_codes=("BANK CHARGES", "C2", "DOT", "gift_0001_", "PADS", "POST"),
    junk_descriptions=(
        "check",
        "?",
        "??",
        "damaged",
        "found",
        "Found",
        "adjustment",
        "Manual",
        "returned",
        "test",
    ),
)
PERMILLES = (25, 250, 500, 750, 975)


@job
def retail_clean_transactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: CleaningRules = SHOP_RULES,
) -> DataFrame:
    """Label each invoice line as a valid sale or with its first rejection reason.

    Writes the valid lines to ``kept_lines`` for downstream jobs, and status counts to ``lines_per_status``.
    """
    lines = clean_transactions(invoice_lines(spark, data_dir), rules).select(
        "invoice_no",
        "stock_code",
        "description",
        "quantity",
        "unit_price",
        "customer_id",
        "country",
        "sale_date",
        clock_time("invoice_date").alias("sale_time"),
        "line_value",
        "status",
    )
    OutputWriter(spark, "retail_clean_transactions", out_dir).tables(
        kept_lines=lines.filter(F.col("status") == KEPT).drop("status"),
        lines_per_status=lines.groupBy("status").agg(F.count("*").alias("lines")),
    )
    return lines


@job
def retail_basket_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the size and value of each basket.

    Writes ``best_sellers``, ``lines_by_hour``, ``lines_by_weekday`` and ``sales_by_country``.
    """
    lines = load_basket_lines(spark, data_dir)
    product_shares = (
        group_share(lines, ["description"]).dropna().withColumnRenamed("total", "lines")
    )
    best_sellers = top_k(product_shares, [], ["-lines"], 10, keep_ties=True).orderBy(
        F.desc("lines"), "description"
    )
    line_count = F.count("*").alias("lines")
    OutputWriter(spark, "retail_basket_report", out_dir).tables(
        best_sellers=best_sellers.withColumn(
            "share_text", format_metric("share", "percent")
        ),
        lines_by_hour=lines.groupBy(F.hour("invoice_date").alias("hour")).agg(
            line_count
        ),
        lines_by_weekday=lines.groupBy(weekday("sale_date").alias("weekday")).agg(
            line_count
        ),
        sales_by_country=lines.groupBy("country").agg(
            F.sum("quantity").alias("quantity"),
            format_metric(F.sum("line_value"), "currency").alias("value_text"),
        ),
    )
    return basket_stats(
        lines, "invoice_no", "stock_code", "sale_date", "quantity", "line_value"
    )


@job
def line_value_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate line value quantiles per country and overall, using sketches in a single pass."""
    country_key = F.explode(
        F.array(F.coalesce("country", F.lit("(missing)")), F.lit("(all)"))
    )
    quantile_aggs = quantile_columns(
        "line_value", {str(p): p / 1000 for p in PERMILLES}, approximate=True
    )
    lines = load_paid_lines(spark, data_dir).withColumn("country", country_key)
    wide_df = summarise(lines, ["country"], lines=F.count("*"), **quantile_aggs)
    long_df = pivot_longer(
        wide_df, ["country", "lines"], list(quantile_aggs), "permille", "estimate"
    )
    return long_df.selectExpr(
        "country", "int(permille) AS permille", "lines", "estimate"
    )


@job
def delayed_price_join(
    spark: SparkSession, data_dir: str, delay: int = 14, tolerance: int = 90
) -> DataFrame:
    """As-of join each invoice line to its product's latest weekly mean price published by the sale date."""
    lines = invoice_lines(spark, data_dir).select(
        "invoice_no", "stock_code", "sale_date", "unit_price"
    )
    weekly_groups = invoice_lines(spark, data_dir, positive=["unit_price"]).groupBy(
        "stock_code", period_start("sale_date", "week").alias("indicator_week")
    )
    weekly_prices = weekly_groups.agg(F.avg("unit_price").alias("indicator_price"))
    return asof_join(
        lines,
        weekly_prices,
        ["stock_code"],
        "sale_date",
        "indicator_week",
        delay,
        tolerance,
    )


@job
def product_customer_pareto(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank products and customers by line count, and flag the top ones that account for half of the lines.

    Writes ``popular_pairs``, where both the customer and product are flagged, as a dense input for recommenders.
    """
    lines = invoice_lines(spark, data_dir).filter("quantity > 0")
    lines = lines.selectExpr(
        "customer_id",
        "stock_code",
        "stock_code AS product",
        "string(customer_id) AS customer",
    )
    entities = pivot_longer(
        lines, [], ["product", "customer"], "kind", "member"
    ).dropna()
    ranked_df = materialize(
        pareto(entities, ["kind"], "member", F.lit(1)).withColumnRenamed(
            "weight", "lines"
        )
    )
    pairs = lines.distinct()
    for entity_type in ("product", "customer"):
        pairs = semi_join(
            pairs,
            ranked_df.filter(f"popular AND kind = '{entity_type}'"),
            {entity_type: "member"},
        )
    OutputWriter(spark, "product_customer_pareto", out_dir).tables(
        popular_pairs=pairs.select("customer_id", "stock_code")
    )
    return ranked_df
