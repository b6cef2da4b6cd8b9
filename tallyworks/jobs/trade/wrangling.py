"""Jobs that clean and prepare order lines, parts and events for analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.dates import years_between
from tallyworks.functions.numeric import bucket, logit, round_significant
from tallyworks.functions.strings import (
    normalise_category,
    format_metric,
    interpolate,
    split_into,
)
from tallyworks.jobs import job
from tallyworks.operators.aggregates import SUMMARIES, summarise
from tallyworks.operators.joins import left_join
from tallyworks.operators.reshape import (
    derive,
    filter_rows,
    from_json_records,
    recode,
    replace_missing,
    select_columns,
)
from tallyworks.sources.tables import load

RETURN_FLAGS = {"A": "accepted", "N": "none", "R": "returned"}
NET_VALUE_SQL = "l_extendedprice * (1 - coalesce(l_discount, 0))"


@job
def order_line_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive order line features, including decoded return status, net and log value, and shipping lead time."""
    lines = left_join(
        load(spark, data_dir, "lineitem"),
        load(spark, data_dir, "orders"),
        on={"l_orderkey": "o_orderkey"},
    )
    features_df = derive(
        recode(lines, ["l_returnflag"], RETURN_FLAGS, "unknown"),
        {
            "net_value": NET_VALUE_SQL,
            "log_value": "log10(net_value)",
            "rough_quantity": round_significant("l_quantity", 1),
            "discount_log_odds": logit("l_discount"),
            "ship_month_end": "last_day(l_shipdate)",
            "payment_due": "add_months(l_shipdate, 2)",
            "wait_days": "datediff(l_shipdate, o_orderdate)",
            "wait_years": years_between("o_orderdate", "l_shipdate"),
            "wait_class": bucket(
                "wait_days", [0, 30, 90], ["before_order", "month", "quarter", "longer"]
            ),
        },
    )
    rename_map = {
        "l_orderkey": "order_key",
        "l_partkey": "part_key",
        "l_returnflag": "return_status",
    }
    return select_columns(
        features_df,
        rename=rename_map,
        drop=[c for c in lines.columns if c not in rename_map],
    )


@job
def pricing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise quantity and net value by return flag and line status, excluding cancellations (quantity <= 0)."""
    lines = filter_rows(
        derive(load(spark, data_dir, "lineitem"), {"net_value": NET_VALUE_SQL}),
        "l_quantity <= 0",
        keep=False,
    )
    discounted_count = F.count_if(F.col("l_discount") > 0)
    return summarise(
        lines,
        ["l_returnflag", "l_linestatus"],
        ["l_quantity", "net_value"],
        list(SUMMARIES),
        discounted=discounted_count,
    )


@job
def part_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each part's name and brand into separate fields and format a shelf label."""
    parts = replace_missing(
        load(spark, data_dir, "part"),
        sentinels={"p_size": [0, -1]},
        fill={"p_name": "unnamed"},
    )
    return parts.withColumns(split_into("p_name", " ", ["adjective", "noun"])).select(
        "p_partkey",
        "adjective",
        "noun",
        F.regexp_extract("p_brand", "[0-9]+", 0).try_cast("int").alias("brand_number"),
        normalise_category("p_type").alias("type_code"),
        interpolate("{p_name}, size {p_size:02d}").alias("label"),
        format_metric("p_retailprice", "currency").alias("price_text"),
    )


@job
def event_property_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the numeric JSON property ``k`` by event type."""
    events = from_json_records(load(spark, data_dir, "events"), "props", "k bigint")
    return summarise(
        events,
        ["event_type"],
        ["k"],
        ["count", "mean", "min", "max"],
        events=F.count("*"),
    )
