"""Traffic totals, and the paths that visitors take through a site or any other set of states."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName, as_column
from tallyworks.operators.aggregates import group_share
from tallyworks.operators.joins import stack
from tallyworks.operators.ranking import top_k
from tallyworks.operators.reshape import pivot_longer
from tallyworks.plans.lineage import materialize
from tallyworks.plans.quantiles import exact_quantiles

ALL_CHANNELS = "(all)"
PATH_SEPARATOR = " > "


def traffic_summary(
    sessions: DataFrame, date: str, channel: str, visitor: str, measures: Sequence[str]
) -> DataFrame:
    """Aggregate sessions, exact distinct visitors and measure sums by date and non-null channel, with daily totals."""
    totals = sessions.groupingSets([[date, channel], [date]], date, channel).agg(
        F.count("*").alias("sessions"),
        F.count_distinct(visitor).alias("visitors"),
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures],
    )
    return totals.fillna(ALL_CHANNELS, [channel])


def conversion_paths(
    hits: DataFrame, session_keys: Sequence[str], page: str, measures: Sequence[str]
) -> DataFrame:
    """Return each page's count of ``hits`` and distinct ``sessions``, and exact ``median_<measure>`` over its hits."""
    counts = hits.groupBy(page).agg(
        F.count("*").alias("hits"), F.count_distinct(*session_keys).alias("sessions")
    )
    long_df = pivot_longer(hits, [page], measures, dtype="double")
    medians = (
        exact_quantiles(long_df, [page, "name"], "value", {"median": 0.5})
        .groupBy(page)
        .agg(
            *[
                F.max(F.when(F.col("name") == name, F.col("median"))).alias(
                    f"median_{name}"
                )
                for name in measures
            ]
        )
    )
    return counts.join(medians, page, "left")


def transition_shares(df: DataFrame, states: ColumnOrName) -> DataFrame:
    """Count transitions (``moves``) between consecutive states in each array, with their ``share`` per ``source``."""
    pairs = "transform(slice(_states, 2, size(_states)), (state, i) -> struct(_states[i] AS source, state AS target))"
    transitions = df.select(as_column(states).alias("_states")).selectExpr(
        f"inline({pairs})"
    )
    return group_share(transitions, ["target"], ["source"]).withColumnRenamed(
        "total", "moves"
    )


def transition_paths(shares: DataFrame, max_steps: int) -> DataFrame:
    """Return the most probable ``path`` from every ``source`` for each number of ``moves`` up to ``max_steps``.

    Uses dynamic programming: the best path of length k is one transition followed by a best path of length k - 1, so
    each length costs one join and paths are never enumerated.
    """

    def select_best_paths(paths: DataFrame) -> DataFrame:
        extended = F.concat_ws(PATH_SEPARATOR, "source", "path").alias("path")
        candidates = paths.select(
            "source",
            extended,
            (F.col("share") * F.col("probability")).alias("probability"),
        )
        return materialize(top_k(candidates, ["source"], ["-probability", "path"], 1))

    best = {
        1: select_best_paths(
            shares.withColumns({"path": F.col("target"), "probability": F.lit(1.0)})
        )
    }
    for length in range(2, max_steps + 1):
        best[length] = select_best_paths(
            shares.join(
                best[length - 1].withColumnRenamed("source", "target"), "target"
            )
        )
    return stack("moves", best).select("source", "moves", "path", "probability")
