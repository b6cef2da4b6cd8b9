"""ANOVA and related tests for differences between groups. With ``keys``, one job runs a separate test per key.

The one-way tests all return ``n``, ``statistic``, ``df1``, ``df2`` and ``p_value``.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName
from tallyworks.functions.distributions import (
    chi_square_tail,
    f_tail,
    p_value,
    clamp_p_value,
)
from tallyworks.functions.stats import sample_variance, weighted_mean
from tallyworks.operators.inference.samples import rank_sums
from tallyworks.plans.groups import Arrays, join_group_summary, map_groups
from tallyworks.plans.lineage import materialize
from tallyworks.plans.quantiles import exact_quantiles

MAX_FACTOR_LEVELS = 2_000


def group_moments(
    df: DataFrame, keys: Sequence[str], value: ColumnOrName, factors: Sequence[str]
) -> DataFrame:
    """Compute ``n``, ``mean`` and ``variance`` for each combination of non-null factor levels with observations."""
    agg_exprs = (
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        sample_variance(value).alias("variance"),
    )
    return materialize(
        df.dropna(subset=list(factors))
        .groupBy(*keys, *factors)
        .agg(*agg_exprs)
        .filter("n > 0")
    )


def anova_oneway(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    group: str,
    equal_var: bool = True,
) -> DataFrame:
    """Run a one-way ANOVA F-test for equal means, or Welch's ANOVA if ``equal_var`` is False."""
    weight = F.expr("double(n)" if equal_var else "try_divide(n, variance)")
    groups_df = group_moments(df, keys, value, [group]).withColumn("w", weight)
    overall_df = groups_df.groupBy(*keys).agg(
        weighted_mean("mean", "w").alias("grand"), F.sum("w").alias("all_w")
    )
    sums_df = (
        join_group_summary(groups_df, overall_df, keys)
        .groupBy(*keys)
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("double(nullif(count(*) - 1, 0)) AS df1"),
            F.expr(
                "if(count(w) = count(*), sum(w * pow(mean - grand, 2)), NULL) AS between"
            ),
            F.expr("sum((n - 1) * variance) AS within"),
            F.expr(
                "if(count(w) = count(*), sum(try_divide(pow(1 - w / all_w, 2), n - 1)), NULL) AS imbalance"
            ),
        )
    )
    if equal_var:
        df2 = "n - df1 - 1"
        denominator = "try_divide(within, n - df1 - 1)"
    else:
        df2 = "try_divide(df1 * (df1 + 2), 3 * imbalance)"
        denominator = "1 + 2 * (df1 - 1) * imbalance / (df1 * (df1 + 2))"
    stats_df = sums_df.selectExpr(
        *keys,
        "n",
        f"try_divide(`between` / df1, {denominator}) AS statistic",
        "df1",
        f"{df2} AS df2",
    )
    return stats_df.filter("df1 > 0").withColumn(
        "p_value", p_value(f_tail, "statistic", "df1", "df2")
    )


def levene_test(
    df: DataFrame, keys: Sequence[str], value: str, group: str
) -> DataFrame:
    """Run Levene's test for equal variances: a one-way ANOVA on absolute deviations from each group's exact median."""
    joined_df = join_group_summary(
        df, exact_quantiles(df, [*keys, group], value, {"_median": 0.5}), [*keys, group]
    )
    return anova_oneway(joined_df, keys, F.abs(F.col(value) - F.col("_median")), group)


def kruskal_test(
    df: DataFrame, keys: Sequence[str], value: str, group: str
) -> DataFrame:
    """Run the Kruskal-Wallis test on average ranks, with tie correction."""
    ranks_df = materialize(rank_sums(df, keys, value, group))
    joined_df = join_group_summary(
        ranks_df,
        ranks_df.groupBy(*keys).agg(F.expr("double(sum(n)) AS everyone")),
        keys,
    )
    h_statistic = "12 * sum(n * pow(rank_sum / n - (everyone + 1) / 2, 2) / (everyone * (everyone + 1)))"
    stats_df = joined_df.groupBy(*keys).agg(
        F.expr("sum(n) AS n"),
        F.expr(
            f"try_divide({h_statistic}, 1 - try_divide(sum(ties), max(pow(everyone, 3) - everyone))) AS statistic"
        ),
        F.expr("double(count(*) - 1) AS df1"),
        F.expr("double(NULL) AS df2"),
    )
    return stats_df.filter("df1 > 0").withColumn(
        "p_value", p_value(chi_square_tail, "statistic", "df1")
    )


def _lack_of_fit(design: np.ndarray, cells: Arrays) -> tuple[float, int]:
    """Fit the cell means by weighted least squares and return the lack-of-fit sum of squares and the model rank."""
    sqrt_n = np.sqrt(cells["n"])
    centred = cells["mean"] - cells["mean"][0]
    effects, _, rank, _ = np.linalg.lstsq(
        design * sqrt_n[:, None], centred * sqrt_n, rcond=1e-10
    )
    return (
        float(cells["n"] @ (centred - design @ effects) ** 2)
        if rank < len(sqrt_n)
        else 0.0
    ), rank


def _unweighted_means_effect(means: np.ndarray, counts: np.ndarray) -> float:
    """Compute the row factor's type III sum of squares by Yates's method. All cells must be non-empty."""
    weights = means.shape[1] ** 2 / (1 / counts).sum(axis=1)
    row_means = means.mean(axis=1)
    return float(weights @ (row_means - np.average(row_means, weights=weights)) ** 2)


def anova_twoway(
    cells_df: DataFrame, keys: Sequence[str], a: str, b: str, interaction: bool = True
) -> DataFrame:
    """Run a two-way ANOVA on the ``group_moments`` of factors ``a`` and ``b``.

    Returns sequential (type ``I``) and marginal (type ``III``) sums of squares. With an interaction, type III
    requires every combination of levels and is omitted if any cell is empty.
    """

    def compute_anova(cells: Arrays) -> Arrays:
        codes_a, codes_b = (
            np.unique(cells[name], return_inverse=True)[1] for name in (a, b)
        )
        shape = (codes_a.max() + 1, codes_b.max() + 1)
        n_cells = len(codes_a)
        if sum(shape) > MAX_FACTOR_LEVELS:
            raise ValueError(
                f"{a} and {b} have more than {MAX_FACTOR_LEVELS} levels between them"
            )
        one_hot_a = np.eye(shape[0])[codes_a]
        one_hot_b = np.eye(shape[1])[codes_b]
        designs = (
            np.ones((n_cells, 1)),
            one_hot_a,
            one_hot_b,
            np.hstack([one_hot_a, one_hot_b]),
        )
        null_fit, a_fit, b_fit, additive_fit = (
            _lack_of_fit(design, cells) for design in designs
        )
        full_fit = (0.0, n_cells) if interaction else additive_fit
        residual = (
            np.nansum((cells["n"] - 1) * cells["variance"]) + full_fit[0],
            cells["n"].sum() - full_fit[1],
        )

        def compare_fits(
            reduced: tuple[float, int], full: tuple[float, int]
        ) -> tuple[float, int]:
            return max(reduced[0] - full[0], 0.0), full[1] - reduced[1]

        common_terms = {
            **(
                {"interaction": compare_fits(additive_fit, full_fit)}
                if interaction
                else {}
            ),
            "residual": residual,
        }
        tables = {
            "I": {
                a: compare_fits(null_fit, a_fit),
                b: compare_fits(a_fit, additive_fit),
                **common_terms,
            }
        }
        if not interaction:
            tables["III"] = {
                a: compare_fits(b_fit, additive_fit),
                b: compare_fits(a_fit, additive_fit),
                **common_terms,
            }
        elif n_cells == shape[0] * shape[1]:
            means = cells["mean"].reshape(shape)
            counts = cells["n"].reshape(shape)
            effects = _unweighted_means_effect(means, counts), _unweighted_means_effect(
                means.T, counts.T
            )
            tables["III"] = {
                a: (effects[0], shape[0] - 1),
                b: (effects[1], shape[1] - 1),
                **common_terms,
            }

        rows = []
        for ss_type, terms in tables.items():
            for term, (sum_sq, dof) in terms.items():
                is_testable = term != "residual" and dof > 0 and min(residual) > 0
                f = sum_sq / dof * residual[1] / residual[0] if is_testable else np.nan
                p = (
                    clamp_p_value(f_tail(f, dof, residual[1]))
                    if is_testable
                    else np.nan
                )
                rows.append((ss_type, term, dof, sum_sq, f, p))
        return dict(
            zip(
                ("ss_type", "term", "df", "sum_sq", "f_value", "p_value"),
                map(np.array, zip(*rows)),
            )
        )

    schema = "ss_type string, term string, df bigint, sum_sq double, f_value double, p_value double"
    return map_groups(cells_df, keys, [a, b], compute_anova, schema)
