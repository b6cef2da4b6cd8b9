"""Web traffic metrics by channel, and navigation path analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.jobs import job
from tallyworks.jobs.web.sessions import (
    CHANNEL_SQL,
    REVENUE_UNIT,
    SESSION_KEYS,
    deduplicate_sessions,
    web_sql,
)
from tallyworks.operators.aggregates import distinct_sketch, estimate_distinct_count
from tallyworks.operators.journeys import (
    ALL_CHANNELS,
    conversion_paths,
    traffic_summary,
    transition_paths,
    transition_shares,
)
from tallyworks.plans.lineage import materialize
from tallyworks.sources.outputs import OutputWriter
from tallyworks.sources.tables import load


@job
def web_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sessions, visitors, transactions and revenue, by channel and overall."""
    exprs = CHANNEL_SQL, "totals.transactions", "totals.transaction_revenue AS revenue"
    sessions = deduplicate_sessions(load(spark, data_dir, "web_sessions"), *exprs)
    summary = traffic_summary(
        sessions, "visit_date", "medium", "full_visitor_id", ["transactions", "revenue"]
    )
    return summary.withColumn("revenue", F.col("revenue") / REVENUE_UNIT)


@job
def web_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors by channel per day, month and overall. Daily sketches are built once, then merged."""
    visits = load(spark, data_dir, "web_sessions").selectExpr(
        "visit_date", "full_visitor_id", CHANNEL_SQL
    )
    daily_sketches = visits.groupBy("visit_date", "medium").agg(
        distinct_sketch("full_visitor_id").alias("sketch")
    )
    periods_sql = "explode(map('day', visit_date, 'month', left(visit_date, 6), 'total', 'all')) AS (grain, period)"
    exploded = daily_sketches.selectExpr("*", periods_sql).withColumn(
        "medium", F.explode(F.array("medium", F.lit(ALL_CHANNELS)))
    )
    return exploded.groupBy("grain", "period", "medium").agg(
        estimate_distinct_count("sketch").alias("visitors")
    )


@job
def web_conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the pages viewed in purchasing sessions, with their median hit number and visit number."""
    hits = materialize(
        web_sql(spark, data_dir, "SELECT * FROM {page_hits} WHERE revenue > 0")
    )
    return conversion_paths(
        hits, SESSION_KEYS, "page_path", ["hit_number", "visit_number"]
    )


@job
def web_likely_paths(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, moves: int = 4
) -> DataFrame:
    """Find the most likely path from each page for each length up to ``moves``. Writes ``page_transitions``."""
    page_hits_sql = "filter(hits, h -> h.hit_type = 'PAGE' AND h.hit_number IS NOT NULL AND h.page.page_path IS NOT NULL)"
    pages_sql = f"sort_array(transform({page_hits_sql}, h -> struct(h.hit_number, h.page.page_path AS path))).path AS pages"
    shares = transition_shares(
        deduplicate_sessions(load(spark, data_dir, "web_sessions"), pages_sql), "pages"
    )
    transitions = OutputWriter(spark, "web_likely_paths", out_dir).table(
        "page_transitions", shares
    )
    return transition_paths(transitions, moves).withColumnRenamed(
        "source", "start_page"
    )
