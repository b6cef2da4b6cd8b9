"""One-sample and two-sample hypothesis tests. With ``keys``, one job runs a separate test for every group.

``in_a`` is a boolean column: rows belong to sample A where it is true and to sample B where it is false.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName, as_column
from tallyworks.functions.distributions import (
    f_two_sided,
    normal_two_sided,
    p_value,
    t_tail,
    t_two_sided,
)
from tallyworks.functions.stats import sample_variance
from tallyworks.plans.groups import join_group_summary
from tallyworks.plans.lineage import materialize
from tallyworks.plans.quantiles import cumulative_counts, value_counts

# SQL expressions for the squared standard error and degrees of freedom of each t-test form.
_T_FORMS = {
    "one": ("var_a / n_a", "n_a - 1"),
    "pooled": (
        "try_divide((n_a - 1) * var_a + (n_b - 1) * var_b, n_a + n_b - 2) * (1 / n_a + 1 / n_b)",
        "n_a + n_b - 2",
    ),
    "welch": (
        "var_a / n_a + var_b / n_b",
        """try_divide(pow(var_a / n_a + var_b / n_b, 2),
                      try_divide(pow(var_a / n_a, 2), n_a - 1) + try_divide(pow(var_b / n_b, 2), n_b - 1))""",
    ),
}


def two_sample_stats(
    df: DataFrame, keys: Sequence[str], value: str, in_a: Column
) -> DataFrame:
    """Compute both samples' size, mean and variance in one pass, plus the ``relative_gap`` of A's mean to B's.

    The statistics of an empty sample are null.
    """
    agg_exprs = []
    for name, in_sample in (("a", in_a), ("b", ~in_a)):
        sample = F.when(in_sample, F.col(value))
        size = F.nullif(F.count(sample), F.lit(0))
        agg_exprs += [size.alias(f"n_{name}"), F.avg(sample).alias(f"mean_{name}")]
        agg_exprs += [sample_variance(sample).alias(f"var_{name}")]
    return (
        df.groupBy(*keys)
        .agg(*agg_exprs)
        .withColumn("relative_gap", F.try_divide("mean_a", "mean_b") - 1)
    )


def t_test(
    samples: DataFrame,
    form: str = "welch",
    mu: float = 0,
    alternative: str = "two-sided",
) -> DataFrame:
    """Add ``t_<form>``, ``df_<form>`` and ``p_<form>`` to the output of ``two_sample_stats``.

    Form ``one`` tests A's mean against ``mu``. ``pooled`` and ``welch`` test A's mean minus B's against it, assuming
    equal and unequal variances respectively. ``alternative`` is ``two-sided``, ``greater`` or ``less``.
    """
    variance, dof = map(F.expr, _T_FORMS[form])
    t = F.try_divide(
        F.expr("mean_a" if form == "one" else "mean_a - mean_b") - mu, F.sqrt(variance)
    )
    tail_fn, signed_t = {
        "two-sided": (t_two_sided, t),
        "greater": (t_tail, t),
        "less": (t_tail, -t),
    }[alternative]
    result_cols = {
        f"t_{form}": t,
        f"df_{form}": dof.cast("double"),
        f"p_{form}": p_value(tail_fn, signed_t, dof),
    }
    return samples.withColumns(result_cols)


def variance_test(samples: DataFrame) -> DataFrame:
    """Add the ``f_ratio`` of A's variance to B's and its two-sided ``p_f`` to the output of ``two_sample_stats``."""
    ratio = F.try_divide("var_a", "var_b")
    return samples.withColumns(
        {
            "f_ratio": ratio,
            "p_f": p_value(f_two_sided, ratio, F.expr("n_a - 1"), F.expr("n_b - 1")),
        }
    )


def rank_sums(
    df: DataFrame, keys: Sequence[str], value: str, group: ColumnOrName
) -> DataFrame:
    """Return each ``sample``'s size ``n``, ``rank_sum`` of average ranks, and tie correction term ``ties``."""
    labelled = df.withColumn("sample", as_column(group)).filter("sample IS NOT NULL")
    counts = materialize(value_counts(labelled, [*keys, "sample"], value))
    ranks = cumulative_counts(
        value_counts(counts, keys, "_value", "_count"), keys
    ).selectExpr(
        *keys,
        "_value",
        "_upto - (_count - 1) / 2 AS _rank",
        "pow(_count, 2) - 1 AS _tied",
    )
    return (
        join_group_summary(counts, ranks, [*keys, "_value"])
        .groupBy(*keys, "sample")
        .agg(
            F.expr("sum(_count) AS n"),
            F.expr("sum(_count * _rank) AS rank_sum"),
            F.expr("sum(_count * _tied) AS ties"),
        )
    )


def rank_sum_test(
    df: DataFrame, keys: Sequence[str], value: str, in_a: Column
) -> DataFrame:
    """Return the Wilcoxon rank-sum statistic ``rank_w`` and its two-sided p-value ``p_rank``.

    The p-value uses the normal approximation with tie and continuity corrections.
    """
    sums = (
        rank_sums(df, keys, value, in_a)
        .groupBy(*keys)
        .agg(
            F.expr("double(sum(n)) AS n"),
            F.expr(
                "double(sum(if(sample, n, NULL))) * sum(if(sample, NULL, n)) AS pairs"
            ),
            F.expr("sum(if(sample, rank_sum - n * (n + 1D) / 2, NULL)) AS rank_w"),
            F.expr("sum(ties) AS ties"),
        )
    )
    sd = F.expr(
        "sqrt(greatest(pairs / 12 * (n + 1 - try_divide(ties, n * (n - 1))), 0))"
    )
    z = F.try_divide(F.expr("rank_w - pairs / 2 - sign(rank_w - pairs / 2) / 2"), sd)
    return sums.select(*keys, "rank_w", p_value(normal_two_sided, z).alias("p_rank"))
