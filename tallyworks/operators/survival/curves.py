"""Survival curves, cumulative incidence under competing risks, and the log-rank test."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.distributions import (
    chi_square_tail,
    normal_critical,
    clamp_p_value,
)
from tallyworks.functions.numeric import clip_upper
from tallyworks.operators.reshape import cross_grid
from tallyworks.operators.windows import Series
from tallyworks.plans.groups import Arrays, map_groups, get_column_type

# Allow for floating-point error: a product that should be exactly 0.5 may be slightly above it.
MEDIAN_SURVIVAL_THRESHOLD = 0.5 + 1e-12


def _life_table(
    df: DataFrame,
    keys: Sequence[str],
    duration: str,
    causes: Mapping[str, Column],
    weight: Column | None = None,
) -> DataFrame:
    """Compute the number ``at_risk``, the exits by cause, the number ``censored`` and ``survival`` per duration."""
    weight = F.lit(1) if weight is None else weight
    has_event = F.coalesce(F.greatest(F.lit(False), *causes.values()), F.lit(False))
    counts_df = df.groupBy(*keys, duration).agg(
        F.sum(weight).alias("at_risk"),
        *[
            F.sum(F.when(cond, weight).otherwise(0)).alias(name)
            for name, cond in {**causes, "censored": ~has_event}.items()
        ],
    )
    curve = Series(keys, duration, "at_risk")
    hazard = F.expr(f"coalesce(try_divide({' + '.join(causes)}, at_risk), 0)")
    at_risk_df = counts_df.withColumn("at_risk", F.sum("at_risk").over(curve.from_here))
    return at_risk_df.withColumn("survival", F.product(1 - hazard).over(curve.so_far))


def kaplan_meier(
    df: DataFrame,
    keys: Sequence[str],
    duration: str,
    event: Column,
    level: float = 0.95,
    weight: Column | None = None,
) -> DataFrame:
    """Estimate each group's survival curve, cumulative hazard and log-scale Greenwood confidence interval."""
    running_window = Series(keys, duration, "survival").so_far
    variance = F.expr(
        "sum(try_divide(events, double(at_risk) * (at_risk - events)))"
    ).over(running_window)
    ci_factor = F.when(
        F.col("survival") > 0, F.exp(normal_critical(level) * F.sqrt(variance))
    )
    return _life_table(df, keys, duration, {"events": event}, weight).withColumns(
        {
            "cum_hazard": F.expr("sum(try_divide(events, at_risk))").over(
                running_window
            ),
            "ci_low": F.col("survival") / ci_factor,
            "ci_high": clip_upper(F.col("survival") * ci_factor, 1.0),
        }
    )


def survival_summary(
    curve: DataFrame,
    keys: Sequence[str],
    duration: str,
    times: Sequence[int] = (),
    given: int | None = None,
) -> DataFrame:
    """Add each curve's ``median_<duration>``, its ``survival_<t>`` at each of ``times``, and ``survival_given_<t>``."""
    group_window = Series(keys, duration, "survival").whole
    time = F.col(duration)
    survival = F.col("survival")

    def survival_at(t: int) -> Column:
        return F.coalesce(
            F.min(F.when(time <= t, survival)).over(group_window), F.lit(1.0)
        )

    metrics = {
        f"median_{duration}": F.min(
            F.when(survival <= MEDIAN_SURVIVAL_THRESHOLD, time)
        ).over(group_window)
    }
    metrics |= {f"survival_{t}": survival_at(t) for t in times}
    if given is not None:
        metrics[f"survival_given_{given}"] = F.when(
            time >= given, F.try_divide(survival, survival_at(given))
        )
    return curve.withColumns(metrics)


def smoothed_survival(
    df: DataFrame,
    keys: Sequence[str],
    duration: str,
    event: Column,
    covariate: str,
    grid: Sequence[float],
    bandwidth: float,
    times: Sequence[int] = (),
) -> DataFrame:
    """Estimate median survival and survival at ``times`` per covariate ``grid`` value, with Gaussian kernel weights."""
    counts_df = df.groupBy(*keys, duration, covariate, event.alias("_event")).count()
    weight = F.col("count") * F.exp(
        -0.5 * F.pow((F.col(covariate) - F.col("grid")) / bandwidth, 2)
    )
    group_keys = [*keys, "grid"]
    curves_df = _life_table(
        cross_grid(counts_df, grid=grid),
        group_keys,
        duration,
        {"events": F.col("_event")},
        weight,
    )
    metric_names = [*[f"survival_{t}" for t in times], f"median_{duration}"]
    return (
        survival_summary(curves_df, group_keys, duration, times)
        .groupBy(*group_keys)
        .agg(
            F.max("at_risk").alias("total_weight"),
            *[F.max(name).alias(name) for name in metric_names],
        )
    )


def competing_risks(
    df: DataFrame, keys: Sequence[str], duration: str, causes: Mapping[str, Column]
) -> DataFrame:
    """Estimate all-cause survival and the cumulative ``incidence_<cause>`` of each mutually exclusive cause."""
    curve = Series(keys, duration, "survival")
    table = _life_table(df, keys, duration, causes).withColumn(
        "_before", F.lag("survival", 1, 1.0).over(curve.ordered)
    )
    incidences = {
        f"incidence_{name}": F.expr(f"sum(_before * {name} / at_risk)").over(
            curve.so_far
        )
        for name in causes
    }
    return table.withColumns(incidences).drop("_before")


def log_rank(
    df: DataFrame, keys: Sequence[str], group: str, duration: str, event: Column
) -> DataFrame:
    """Return each non-null group's ``observed`` and ``expected`` events, and the log-rank test of equal survival."""

    def compute_log_rank(counts: Arrays) -> Arrays:
        (levels, level), (times, time) = (
            np.unique(counts[name], return_inverse=True) for name in (group, duration)
        )
        exits, events = np.zeros((2, len(levels), len(times)))
        exits[level, time] = counts["leaving"]
        events[level, time] = counts["events"]
        at_risk = exits[:, ::-1].cumsum(axis=1)[:, ::-1]
        total_at_risk = at_risk.sum(axis=0)
        total_events = events.sum(axis=0)
        shares = at_risk / total_at_risk
        variance_factor = (
            total_events
            * (total_at_risk - total_events)
            / np.maximum(total_at_risk - 1, 1)
        )
        observed = events.sum(axis=1)
        expected = shares @ total_events
        free = np.flatnonzero(expected > 0)[1:]
        covariance = (
            np.diag(shares[free] @ variance_factor)
            - (shares[free] * variance_factor) @ shares[free].T
        )
        solution, _, rank, _ = np.linalg.lstsq(
            covariance, (observed - expected)[free], rcond=1e-12
        )
        statistic = (
            solution @ (observed - expected)[free] if 0 < rank == len(free) else np.nan
        )
        return {
            group: levels,
            "subjects": exits.sum(axis=1),
            "observed": observed,
            "expected": expected,
            "chi_square": statistic,
            "df": (expected > 0).sum() - 1,
            "p_value": clamp_p_value(chi_square_tail(statistic, len(free))),
        }

    counts = (
        df.dropna(subset=[group, duration])
        .groupBy(*keys, group, duration)
        .agg(F.count("*").alias("leaving"), F.count_if(event).alias("events"))
    )
    schema = f"""{group} {get_column_type(df, group)}, subjects bigint, observed bigint, expected double, chi_square double,
                 df int, p_value double"""
    return map_groups(counts, keys, [], compute_log_rank, schema)


def survival_episodes(
    df: DataFrame, duration: str, event: Column, change: str, state: str
) -> DataFrame:
    """Split each subject's follow-up into ``start`` to ``stop`` intervals at the time ``state`` changes from 0 to 1.

    ``event`` can be 1 only on a subject's last row.
    """

    def episode_sql(start: str, stop: str, state_value: int, event_expr: str) -> str:
        return f"struct({start} AS start, {stop} AS stop, {state_value} AS {state}, {event_expr} AS event)"

    split_expr = f"array({episode_sql('0', change, 0, '0')}, {episode_sql(change, duration, 1, '_event')})"
    episodes_expr = f"inline(if({change} < {duration}, {split_expr}, array({episode_sql('0', duration, 0, '_event')})))"
    return df.withColumn("_event", F.when(event, 1).otherwise(0)).selectExpr(
        "* EXCEPT (_event)", episodes_expr
    )


def landmark_cohort(
    df: DataFrame, duration: str, event: Column, change: str, state: str, landmark: int
) -> DataFrame:
    """Return the subjects at risk at the landmark, with time measured from it and ``state`` as of that time."""
    return df.filter(F.col(duration) >= landmark).withColumns(
        {
            "start": F.lit(0),
            "stop": F.col(duration) - landmark,
            state: F.when(F.col(change) <= landmark, 1).otherwise(0),
            "event": F.when(event, 1).otherwise(0),
        }
    )
