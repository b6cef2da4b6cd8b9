"""Pairwise group comparisons and multiple-testing corrections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.distributions import (
    critical_value,
    evaluate,
    range_tail,
    t_two_sided,
)
from tallyworks.functions.numeric import clip_upper, positive
from tallyworks.operators.inference.anova import group_moments
from tallyworks.plans.groups import join_group_summary
from tallyworks.plans.lineage import materialize
from tallyworks.plans.quantiles import value_counts
from tallyworks.plans.scan import Scan

MAX_COMPARED_GROUPS = 1_000


def adjust_p_values(df: DataFrame, keys: Sequence[str], p_col: str) -> DataFrame:
    """Add Holm (``p_holm``) and Benjamini-Hochberg (``p_bh``) adjusted p-values per key, for any number of tests."""
    ranked = Scan.over(value_counts(df, keys, p_col), keys, ["_value"]).sums(
        {"_rank": "_count"}
    )
    # Tied p-values get the same adjustment: Holm uses their lowest rank and Benjamini-Hochberg their highest.
    holm = ranked.maxima(
        {"p_holm": F.expr("_value * (_rank_total - _rank + _count)")}
    ).result()
    adjusted = Scan.over(materialize(holm), keys, ["-_value"]).minima(
        {"p_bh": F.expr("_value * _rank_total / _rank")}
    )
    capped = [clip_upper(name, 1.0).alias(name) for name in ("p_holm", "p_bh")]
    return join_group_summary(
        df,
        adjusted.result().select(*keys, F.col("_value").alias(p_col), *capped),
        [*keys, p_col],
    )


def pairwise_tests(
    df: DataFrame, keys: Sequence[str], value: str, group: str, level: float = 0.95
) -> DataFrame:
    """Compare group means pairwise with adjusted t-tests and Tukey-Kramer, skipping groups with fewer than two values.

    Pairs are built from one summary row per group. The query fails if there are more than ``MAX_COMPARED_GROUPS``
    groups for a key.
    """
    family_keys = [*keys, "_family"]
    groups = group_moments(
        df.withColumn("_family", F.lit(0)), family_keys, value, [group]
    ).filter("n > 1")
    limit_error = F.raise_error(
        F.lit(f"{group} has more than {MAX_COMPARED_GROUPS} groups to compare")
    )
    pooled = groups.groupBy(*family_keys).agg(
        F.when(F.count("*") > MAX_COMPARED_GROUPS, limit_error)
        .otherwise(F.count("*"))
        .alias("groups"),
        F.expr("sum(n - 1) AS df"),
        positive(F.expr("sum((n - 1) * variance) / sum(n - 1)")).alias("variance"),
    )
    a, b = (
        groups.selectExpr(
            *family_keys, f"{group} AS group_{s}", f"n AS n_{s}", f"mean AS mean_{s}"
        )
        for s in "ab"
    )
    pairs = (
        join_group_summary(
            join_group_summary(a, materialize(pooled), family_keys),
            b,
            family_keys,
            "inner",
        )
        .filter("group_a < group_b")
        .selectExpr(
            "*",
            "mean_b - mean_a AS difference",
            "sqrt(variance * (1 / n_a + 1 / n_b)) AS error",
            "difference / error AS t",
        )
    )
    q_critical = evaluate(
        lambda n_groups, dof: critical_value(range_tail, 1 - level, n_groups, dof),
        "groups",
        "df",
    )
    results = pairs.withColumns(
        {
            "p_raw": evaluate(t_two_sided, "t", "df"),
            "p_tukey": evaluate(range_tail, F.expr("abs(t) * sqrt(2)"), "groups", "df"),
            "margin": q_critical * F.expr("error / sqrt(2)"),
        }
    )
    return adjust_p_values(materialize(results), keys, "p_raw").selectExpr(
        *keys,
        "group_a",
        "group_b",
        "difference",
        "t",
        "p_raw",
        "p_holm",
        "p_bh",
        "p_tukey",
        "difference - margin AS tukey_low",
        "difference + margin AS tukey_high",
    )
