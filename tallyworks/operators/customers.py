"""Transaction cleaning, customer features, segmentation, churn metrics and retention rules."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName, as_column, first_match
from tallyworks.functions.stats import sample_sd
from tallyworks.functions.strings import blank_to_null, contains_any
from tallyworks.operators.aggregates import summarise
from tallyworks.operators.models.clustering import kmeans
from tallyworks.operators.ranking import rank_rows, top_k
from tallyworks.operators.reshape import ALL
from tallyworks.operators.windows import Series, rolling
from tallyworks.plans.groups import join_group_summary
from tallyworks.plans.lineage import materialize

KEPT = "kept"
Rules = Mapping[str, str]


@dataclass(frozen=True)
class CleaningRules:
    """Rules that identify invoice lines that are not valid sales. All matching is case-sensitive."""

    cancellation_mark: str
    fee_codes: Sequence[str]
    junk_descriptions: Sequence[str]


def clean_transactions(invoice_lines: DataFrame, rules: CleaningRules) -> DataFrame:
    """Trim descriptions and add a ``status`` to each invoice line: the first matching rejection reason, or ``kept``."""
    rejection_conditions = {
        "cancelled": F.col("invoice_no").contains(rules.cancellation_mark),
        "quantity": F.col("quantity") <= 0,
        "fee": contains_any("stock_code", rules.fee_codes),
        "note": F.col("description").isin(list(rules.junk_descriptions)),
        "no_description": F.isnull("description"),
    }
    trimmed = invoice_lines.withColumn("description", blank_to_null("description"))
    return trimmed.withColumn("status", first_match(rejection_conditions.items(), KEPT))


def basket_stats(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    date_col: str,
    quantity_col: str,
    amount_col: str,
) -> DataFrame:
    """Compute each basket's earliest date, line and distinct item counts, mean quantity, and mean and total value."""
    return df.groupBy(basket_col).agg(
        F.min(date_col).alias(date_col),
        F.count("*").alias("lines"),
        F.count_distinct(item_col).alias("products"),
        F.avg(quantity_col).alias("mean_quantity"),
        F.avg(amount_col).alias("mean_value"),
        F.sum(amount_col).alias("total_value"),
    )


def customer_features(
    df: DataFrame,
    customer_col: str,
    order_col: str,
    date_col: str,
    amount_col: str,
    share_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) features per known customer in one scan and two partial aggregates.

    Recency is measured in days before the latest date in ``df``, including guest purchases. Each entry in
    ``share_conditions`` adds a column with the share of spend on lines that match its condition.
    """
    share_conditions = share_conditions or {}
    spend_aggs = [
        F.sum(F.when(condition, F.col(amount_col)).otherwise(0)).alias(name)
        for name, condition in share_conditions.items()
    ]
    orders = (
        df.filter(F.isnotnull(customer_col))
        .groupBy(customer_col, order_col)
        .agg(
            F.sum(amount_col).alias("value"),
            F.min(date_col).alias("first"),
            F.max(date_col).alias("last"),
            *spend_aggs,
        )
    )
    customers = orders.groupBy(customer_col).agg(
        F.count("*").alias("orders"),
        F.min("value").alias("min_value"),
        F.avg("value").alias("mean_value"),
        F.max("value").alias("max_value"),
        F.sum("value").alias("total_value"),
        F.min("first").alias("days_since_first"),
        F.max("last").alias("days_since_last"),
        *[
            F.try_divide(F.sum(name), F.sum("value")).alias(name)
            for name in share_conditions
        ],
    )
    with_as_of_date = join_group_summary(
        customers, df.agg(F.max(date_col).alias("_as_of")), []
    )
    elapsed_days = {
        name: F.datediff("_as_of", name)
        for name in ("days_since_first", "days_since_last")
    }
    return with_as_of_date.withColumns(elapsed_days).drop("_as_of")


def rank_scores(
    df: DataFrame,
    id_col: str,
    measures: Mapping[str, ColumnOrName],
    tie_break_measures: Sequence[str] = (),
) -> DataFrame:
    """Add each measure's standardised rank under the given name. Ranking keeps a few large customers from dominating.

    Ties get their average rank, except in ``tie_break_measures``, where they are broken by ascending ``id_col``.
    """
    wide_df = df.select(
        id_col, *[as_column(measure).alias(name) for name, measure in measures.items()]
    )
    long_df = wide_df.unpivot(id_col, list(measures), "_measure", "_value")
    long_df = long_df.withColumn(
        "_tie", F.when(F.col("_measure").isin(list(tie_break_measures)), F.col(id_col))
    )
    ranks = materialize(rank_rows(long_df, ["_measure"], ["_value", "_tie"]))
    rank_stats = ranks.groupBy("_measure").agg(
        F.avg("rank").alias("mean"), sample_sd("rank").alias("sd")
    )
    pivoted = (
        ranks.join(rank_stats, "_measure")
        .groupBy(id_col)
        .pivot("_measure", list(measures))
    )
    return df.join(
        pivoted.agg(F.expr("max(coalesce(try_divide(rank - mean, sd), 0D))")), id_col
    )


def segment_customers(
    df: DataFrame,
    id_col: str,
    measures: Mapping[str, ColumnOrName],
    k: int,
    tie_break_measures: Sequence[str] = (),
) -> DataFrame:
    """Add the ``rank_scores`` of ``measures`` and cluster them with k-means to assign each customer a ``segment``."""
    scored = materialize(rank_scores(df, id_col, measures, tie_break_measures))
    return kmeans(scored, id_col, F.array(*measures), k).assign(scored, "segment")


def top_items(
    df: DataFrame,
    keys: Sequence[str],
    item_col: str,
    weight_col: ColumnOrName,
    n: int,
    output_col: str,
) -> DataFrame:
    """Return each group's top ``n`` items, comma-separated, ordered by descending total weight, then ascending item."""
    totals = df.groupBy(*keys, item_col).agg(F.sum(weight_col).alias("_weight"))
    top_n = top_k(totals, keys, ["-_weight", item_col], n, position="_place")
    sorted_items = F.sort_array(F.collect_list(F.struct("_place", item_col)))[item_col]
    return top_n.groupBy(*keys).agg(
        F.array_join(sorted_items.cast("array<string>"), ",").alias(output_col)
    )


def segment_profile(
    df: DataFrame,
    segment_col: str,
    measures: Sequence[str],
    outcome: Column | None = None,
) -> DataFrame:
    """Compute each segment's ``members`` count, ``<measure>_mean`` and ``outcome_rate`` over non-null outcomes."""
    outcome_aggs = (
        {} if outcome is None else {"outcome_rate": F.avg(outcome.cast("double"))}
    )
    return summarise(
        df, [segment_col], measures, ["mean"], members=F.count("*"), **outcome_aggs
    )


def churn_kpis(
    df: DataFrame, dimensions: Sequence[str], is_churned: Column, revenue_col: str
) -> DataFrame:
    """Compute customer counts, churn and lost revenue over a cube of non-null string ``dimensions``.

    Rolled-up dimensions are labeled ``All``. Rows are pre-aggregated to the finest grain first, so the cube expands
    aggregated rows rather than individual accounts.
    """
    aggs = {
        "customers": F.count("*"),
        "churned": F.count_if(is_churned),
        "revenue": F.sum(revenue_col),
        "lost_revenue": F.sum(F.when(is_churned, F.col(revenue_col)).otherwise(0)),
    }
    cube = (
        summarise(df, dimensions, [], [], **aggs)
        .cube(*dimensions)
        .agg(*[F.sum(name).alias(name) for name in aggs])
    )
    return cube.fillna(ALL, list(dimensions)).selectExpr(
        *dimensions,
        "customers",
        "churned",
        "churned / customers AS churn_rate",
        "revenue",
        "lost_revenue",
        "try_divide(lost_revenue, revenue) AS lost_share",
    )


def apply_action_rules(
    rules: Rules, mode: str = "first", default: str | None = None
) -> Column:
    """Evaluate ordered action-to-SQL-condition rules, returning the ``first`` match or ``all``, comma-separated."""
    parsed_rules = [(action, F.expr(condition)) for action, condition in rules.items()]
    if mode == "first":
        return first_match(parsed_rules, default)
    if mode == "all":
        return F.concat_ws(
            ",", *[F.when(condition, action) for action, condition in parsed_rules]
        )
    raise ValueError(f"mode must be 'first' or 'all', not {mode!r}")


def delinquency_labels(
    df: DataFrame, status: Series, window_size: int = 4, threshold: float = 3
) -> DataFrame:
    """Set an account's ``target`` to 1 if its rolling mean status over ``window_size`` rows reaches the threshold."""
    is_delinquent = F.col("_rolling") >= threshold
    return (
        df.withColumn("_rolling", rolling(status, F.avg, window_size, partial=True))
        .groupBy(*status.keys)
        .agg(
            F.count("*").alias("months"),
            F.max("_rolling").alias("worst_rolling"),
            (F.count_if(is_delinquent) > 0).cast("int").alias("target"),
            F.min(F.when(is_delinquent, F.col(status.date))).alias("first_bad_month"),
        )
    )
