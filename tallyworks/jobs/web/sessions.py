"""Session ingestion into daily partitions, and the flattened views shared by the web jobs.

The source may deliver exact duplicates of a session, so each view deduplicates after selecting only the fields
it needs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.jobs import job
from tallyworks.operators.reshape import unnest
from tallyworks.sources.outputs import OutputWriter
from tallyworks.sources.shards import (
    list_partitions,
    read_partitioned,
    write_partitioned,
)
from tallyworks.sources.tables import SCHEMAS, load
from tallyworks.sources.warehouse import run_query

SESSION_KEYS = ("full_visitor_id", "visit_id", "visit_date")
# Revenue is stored in micros (millionths of a currency unit).
REVENUE_UNIT = 1_000_000
REVENUE_SQL = f"totals.transaction_revenue / {REVENUE_UNIT} AS revenue"
CHANNEL_SQL = "coalesce(traffic_source.medium, '(missing)') AS medium"


def deduplicate_sessions(sessions: DataFrame, *exprs: str) -> DataFrame:
    """Select the session keys and the given SQL expressions, then drop duplicate rows."""
    return sessions.selectExpr(*SESSION_KEYS, *exprs).distinct()


def build_session_views(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Build the ``sessions``, ``page_hits`` and ``revenue`` (purchasing sessions only) views."""
    raw_sessions = load(spark, data_dir, "web_sessions")
    hits = unnest(
        unnest(
            deduplicate_sessions(raw_sessions, "visit_number", REVENUE_SQL, "hits"),
            "hits",
            outer=False,
        ),
        "page",
    )
    return {
        "sessions": deduplicate_sessions(
            raw_sessions,
            "visit_number",
            CHANNEL_SQL,
            "totals.pageviews",
            "totals.transactions",
        ),
        "page_hits": hits.filter("hit_type = 'PAGE' AND page_path IS NOT NULL").drop(
            "hit_type"
        ),
        "revenue": deduplicate_sessions(raw_sessions, REVENUE_SQL).filter(
            "revenue > 0"
        ),
    }


@job
def web_sql(spark: SparkSession, data_dir: str, text: str) -> DataFrame:
    """Run a SQL query that can use the table placeholders ``{sessions}``, ``{page_hits}`` and ``{revenue}``."""
    return run_query(spark, text, **build_session_views(spark, data_dir))


@job
def ingest_sessions(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest a folder of JSON sessions into daily partitions and return the latest month's hits.

    Only the ``sessions`` partitions for dates in the input are overwritten, so the load is idempotent.
    """
    schema = SCHEMAS["web_sessions"]
    table_path = OutputWriter(spark, "ingest_sessions", out_dir).path("sessions")
    write_partitioned(
        spark.read.json(folder, schema, mode="FAILFAST").distinct(),
        table_path,
        "visit_date",
    )
    latest_date = max(list_partitions(spark, table_path, "visit_date"), default="")
    recent_sessions = read_partitioned(
        spark, table_path, schema, "visit_date", latest_date[:6], latest_date
    )
    return unnest(recent_sessions, "hits").select(
        *SESSION_KEYS,
        "visit_number",
        "traffic_source.medium",
        F.expr(REVENUE_SQL),
        "hit_number",
        "hit_type",
        "page.page_path",
    )
