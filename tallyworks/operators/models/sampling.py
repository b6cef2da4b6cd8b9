"""Random sampling, dataset splits, cross-validation folds and class balancing.

Random values are derived by hashing the seed and the row's unique ``id_col``, so the same seed gives the same result
regardless of input order or partitioning.
"""

from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import first_match
from tallyworks.functions.draws import Seed, choice, poisson, random_key, uniform
from tallyworks.functions.numeric import ceil_div
from tallyworks.operators.ranking import MAX_PUSHDOWN_LIMIT, top_k
from tallyworks.operators.reshape import uncount
from tallyworks.plans.groups import join_group_summary
from tallyworks.plans.lineage import materialize
from tallyworks.plans.scan import number_rows


def _with_random_rank(
    df: DataFrame, id_col: str, strata: Sequence[str], seed: Seed
) -> DataFrame:
    """Add each row's random 1-based rank within its stratum as ``_place``, and the stratum's row count as ``_size``."""
    keyed = df.withColumn("_draw", random_key(seed, id_col))
    return number_rows(keyed, strata, ["_draw", id_col], "_place", "_size").drop(
        "_draw"
    )


def _compute_split_cutoffs(
    df: DataFrame,
    id_col: str,
    strata: Sequence[str],
    seed: Seed,
    end_ranks: Sequence[Column],
) -> DataFrame:
    """Compute ``_cuts`` for each stratum: the random sort keys at ``end_ranks``, which may reference its ``_size``.

    Only the IDs are sorted. Full rows then only need to be compared with these few cutoffs.
    """
    ranked = _with_random_rank(
        df.select(*dict.fromkeys([id_col, *strata])), id_col, strata, seed
    )
    cutoffs = [
        F.max(F.when(F.col("_place") <= end_rank, _draw(id_col, seed)))
        for end_rank in end_ranks
    ]
    return materialize(ranked.groupBy(*strata).agg(F.array(*cutoffs).alias("_cuts")))


def _draw(id_col: str, seed: Seed) -> Column:
    return F.struct(random_key(seed, id_col).alias("draw"), id_col)


def _split_label(id_col: str, seed: Seed, labels: Iterable[object]) -> Column:
    """Return the label of the first cutoff in ``_cuts`` that the row's random sort key does not exceed."""
    return first_match(
        (label, _draw(id_col, seed) <= F.col("_cuts")[index])
        for index, label in enumerate(labels)
    )


def _sample_position_counts(
    strata: DataFrame, keys: Sequence[str], seed: Seed
) -> DataFrame:
    """Sample ``_draws`` of each stratum's ``_size`` positions with replacement, counting ``_hits`` per ``_place``."""
    samples = uncount(strata, "_draws", "_number").withColumn(
        "_place", choice(F.col("_size"), seed, *keys, "_number")
    )
    return samples.groupBy(*keys, "_place").agg(F.count("*").alias("_hits"))


def sample_rows(
    df: DataFrame,
    id_col: str,
    n: int | None = None,
    fraction: float | None = None,
    replace: bool = False,
    strata: Sequence[str] = (),
    seed: Seed = 0,
) -> DataFrame:
    """Sample exactly ``n`` rows per stratum, or approximately a ``fraction`` of rows, with or without replacement."""
    if (n is None) == (fraction is None):
        raise ValueError("give either n or fraction")
    if n is None:
        return (
            uncount(df, poisson(fraction, seed, id_col))
            if replace
            else df.filter(uniform(seed, id_col) < fraction)
        )
    if not replace and n <= MAX_PUSHDOWN_LIMIT:
        return top_k(
            df.withColumn("_draw", _draw(id_col, seed)), strata, ["_draw"], n
        ).drop("_draw")
    if not replace:
        with_cutoffs = join_group_summary(
            df, _compute_split_cutoffs(df, id_col, strata, seed, [F.lit(n)]), strata
        )
        return with_cutoffs.filter(_split_label(id_col, seed, [True])).drop("_cuts")
    ranked = _with_random_rank(df, id_col, strata, seed)
    sizes = ranked.select(*strata, "_size").distinct().withColumn("_draws", F.lit(n))
    sampled = join_group_summary(
        ranked,
        _sample_position_counts(sizes, strata, f"{seed}/draw"),
        [*strata, "_place"],
        "inner",
    )
    return uncount(sampled, "_hits").select(*df.columns)


def stratified_split(
    df: DataFrame,
    id_col: str,
    proportions: Mapping[str, float],
    strata: Sequence[str] = (),
    seed: Seed = 0,
) -> DataFrame:
    """Add a random ``split`` column with the given proportions in every stratum, rounding up each size in order."""
    remaining = sum(Fraction(str(proportion)) for proportion in proportions.values())
    end_ranks = [F.lit(0)]
    for proportion in proportions.values():
        ratio = Fraction(str(proportion)) / remaining
        end_ranks.append(
            end_ranks[-1]
            + ceil_div(
                (F.col("_size") - end_ranks[-1]) * ratio.numerator, ratio.denominator
            )
        )
        remaining -= Fraction(str(proportion))
    with_cutoffs = join_group_summary(
        df,
        _compute_split_cutoffs(df, id_col, strata, f"{seed}/split", end_ranks[1:]),
        strata,
    )
    return with_cutoffs.withColumn(
        "split", _split_label(id_col, f"{seed}/split", proportions)
    ).drop("_cuts")


def split_labelled(
    df: DataFrame,
    id_col: str,
    label: Column,
    proportions: Mapping[str, float],
    seed: Seed = 0,
) -> DataFrame:
    """Apply ``stratified_split`` by label to labelled rows, and assign unlabelled rows to the ``score`` split."""
    labelled = df.withColumn("_class", label).filter("_class IS NOT NULL")
    assigned = stratified_split(labelled, id_col, proportions, ["_class"], seed).drop(
        "_class"
    )
    return assigned.unionByName(
        df.filter(label.isNull()).withColumn("split", F.lit("score"))
    )


def assign_cv_folds(
    df: DataFrame,
    id_col: str,
    k: int,
    strata: Sequence[str] = (),
    names: Sequence[str] = ("fold",),
    seed: Seed = 0,
) -> DataFrame:
    """Add an independent random fold column (1 to ``k``) per name. Fold sizes in a stratum differ by at most one."""
    folds, assigned = range(1, k + 1), df
    end_ranks = [
        F.expr(f"{fold} * (_size div {k}) + least({fold}, _size % {k})")
        for fold in folds
    ]
    for name in names:
        with_cutoffs = join_group_summary(
            assigned,
            _compute_split_cutoffs(df, id_col, strata, f"{seed}/{name}", end_ranks),
            strata,
        )
        assigned = with_cutoffs.withColumn(
            name, _split_label(id_col, f"{seed}/{name}", folds)
        ).drop("_cuts")
    return assigned


def assign_modulo_folds(
    df: DataFrame, id_col: str, k: int, fold_col: str = "fold"
) -> DataFrame:
    """Assign folds from 1 to ``k`` by integer ID modulo ``k``. Assignments stay stable as the table grows."""
    return df.withColumn(fold_col, (F.pmod(id_col, F.lit(k)) + 1).cast("int"))


def assign_group_folds(
    df: DataFrame, group_col: str, k: int, fold_col: str = "fold", seed: Seed = 0
) -> DataFrame:
    """Assign each group to a single random fold. The number of groups per fold differs by at most one."""
    return join_group_summary(
        df,
        assign_cv_folds(
            df.select(group_col).distinct(), group_col, k, names=[fold_col], seed=seed
        ),
        [group_col],
    )


def _class_sizes(df: DataFrame, label_col: str) -> DataFrame:
    return materialize(df.groupBy(label_col).agg(F.count("*").alias("_size")))


def add_class_weights(df: DataFrame, label_col: str, total: float = 0.5) -> DataFrame:
    """Add a ``weight`` column that sums to ``total`` within each class."""
    return (
        join_group_summary(df, _class_sizes(df, label_col), [label_col])
        .withColumn("weight", total / F.col("_size"))
        .drop("_size")
    )


def rebalance(df: DataFrame, id_col: str, label_col: str, seed: Seed = 0) -> DataFrame:
    """Add each row's replication count in a balanced sample; use ``uncount`` to build that sample.

    ``down_copies`` undersamples every class to the size of the smallest. ``up_copies`` keeps all rows and oversamples
    every class, with replacement, to the size of the largest.
    """
    sizes = _class_sizes(df, label_col)
    min_size, max_size = sizes.agg(F.min("_size"), F.max("_size")).first()
    oversample_counts = _sample_position_counts(
        sizes.withColumn("_draws", F.lit(max_size) - F.col("_size")),
        [label_col],
        f"{seed}/up",
    )
    copy_counts = {
        "down_copies": (F.col("_place") <= F.lit(min_size)).cast("bigint"),
        "up_copies": 1 + F.coalesce("_hits", F.lit(0)),
    }
    ranked = _with_random_rank(df, id_col, [label_col], f"{seed}/down")
    return (
        join_group_summary(ranked, oversample_counts, [label_col, "_place"])
        .withColumns(copy_counts)
        .drop("_place", "_size", "_hits")
    )
