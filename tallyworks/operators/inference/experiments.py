"""A/B experiments: conversion rates, assignment checks, permutation tests and bootstrap intervals.

The statistic of a permutation or bootstrap sample depends only on the count of each distinct value in each arm.
Sampling those counts directly gives the same distribution as resampling the rows, so the input is scanned once
regardless of the number of replicates.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import any_of, is_true
from tallyworks.functions.dates import period_start
from tallyworks.functions.draws import choice
from tallyworks.plans.bounded import collect_bounded
from tallyworks.plans.groups import Arrays, map_groups
from tallyworks.plans.lineage import materialize

VALUE_BLOCKS = 512

Sampler = Callable[[np.random.Generator, int, int, np.ndarray], np.ndarray]


def conversion_rate(
    df: DataFrame,
    keys: Sequence[str],
    converted: Column,
    date_col: str | None = None,
    unit: str = "day",
) -> DataFrame:
    """Compute ``sessions``, ``conversions`` and ``rate`` per group, and per period if ``date_col`` is given.

    A null in ``converted`` counts as not converted.
    """
    period = [period_start(date_col, unit).alias(date_col)] if date_col else []
    counts_df = df.groupBy(*keys, *period).agg(
        F.count("*").alias("sessions"), F.count_if(converted).alias("conversions")
    )
    return counts_df.withColumn("rate", F.try_divide("conversions", "sessions"))


def check_assignment(
    df: DataFrame, arm_col: str, variant_col: str, expected: Mapping[str, str]
) -> DataFrame:
    """Add an ``as_intended`` flag indicating whether each row has the expected variant for its arm."""
    matches = any_of(
        (F.col(arm_col) == arm) & (F.col(variant_col) == variant)
        for arm, variant in expected.items()
    )
    return df.withColumn("as_intended", is_true(matches))


class Arms(NamedTuple):
    """Per-arm counts of each distinct value, hashed into blocks. Index 0 is control and 1 is treatment."""

    counts: DataFrame
    block_sizes: np.ndarray
    sums: np.ndarray

    @classmethod
    def observe(cls, df: DataFrame, is_treated: Column, value_col: str) -> "Arms":
        """Aggregate the observations into per-arm value counts."""
        count_exprs = F.count_if(~is_treated).alias("n0"), F.count_if(is_treated).alias(
            "n1"
        )
        counts_df = (
            df.groupBy(F.col(value_col).cast("double").alias("value"))
            .agg(*count_exprs)
            .dropna()
        )
        counts_df = materialize(
            counts_df.withColumn("block", choice(VALUE_BLOCKS, "block", "value") - 1)
        )
        totals_df = counts_df.groupBy("block").agg(
            *map(F.expr, ("sum(n0)", "sum(n1)", "sum(n0 * value)", "sum(n1 * value)"))
        )
        sizes = np.zeros((2, VALUE_BLOCKS), dtype=np.int64)
        sums = np.zeros((2, VALUE_BLOCKS))
        for row in collect_bounded(totals_df, VALUE_BLOCKS, "blocks of values"):
            sizes[:, row[0]], sums[:, row[0]] = row[1:3], row[3:]
        return cls(counts_df, sizes, sums.sum(axis=1))

    @property
    def sizes(self) -> list[int]:
        """Sample sizes of the control and treatment arms."""
        return self.block_sizes.sum(axis=1).tolist()

    def gap(self, control_sum: Column | float, treatment_sum: Column | float) -> Column:
        """Compute the treatment mean minus the control mean from per-arm sums, or null if either arm is empty."""
        n_control, n_treatment = map(F.lit, self.sizes)
        return F.try_divide(F.lit(treatment_sum), n_treatment) - F.try_divide(
            F.lit(control_sum), n_control
        )

    @property
    def difference(self) -> Column:
        """The observed difference in means."""
        return self.gap(*self.sums.tolist())


class ResamplingResult(NamedTuple):
    """A single-row ``summary`` and the underlying ``difference`` for each ``replicate``."""

    summary: DataFrame
    replicates: DataFrame


def _draw_with_replacement(
    rng: np.random.Generator, size: int, rest: int, wanted: np.ndarray
) -> np.ndarray:
    return rng.binomial(wanted, size / (size + rest))


def _draw_without_replacement(
    rng: np.random.Generator, size: int, rest: int, wanted: np.ndarray
) -> np.ndarray:
    """Sample exact hypergeometric counts for populations of any size, using binomial draws.

    Bernoulli sampling gives a uniform sample of roughly ``wanted`` rows. Each further iteration randomly removes
    selected rows or adds unselected ones, which keeps the sample uniform and reduces the size error to about its
    square root.
    """
    populations = np.array([[size], [rest]])
    selected = np.zeros((2, len(wanted)), np.int64)
    while len(pending := np.flatnonzero(deltas := wanted - selected.sum(axis=0))):
        delta = deltas[pending]
        current = selected[:, pending]
        candidates = np.where(delta > 0, populations - current, current)
        selected[:, pending] += np.sign(delta) * rng.binomial(
            candidates, np.abs(delta) / candidates.sum(axis=0)
        )
    return selected[0]


def _allocate_draws(
    sampler: Sampler, rng: np.random.Generator, sizes: np.ndarray, wanted: np.ndarray
) -> Iterator[np.ndarray]:
    """Allocate each replicate's ``wanted`` draws across groups of the given ``sizes``, yielding counts per group."""
    remaining = int(sizes.sum())
    for size in sizes.tolist():
        remaining -= size
        counts = (
            sampler(rng, size, remaining, wanted) if size else np.zeros_like(wanted)
        )
        wanted = wanted - counts
        yield counts


def _sample_sums(
    arms: Arms,
    pools: Mapping[int, list[int]],
    sampler: Sampler,
    replicates: int,
    seed: int,
) -> DataFrame:
    """Compute ``sum<arm>`` per replicate, resampling each arm in ``pools`` from the source arms it maps to."""
    rng, allocations = np.random.default_rng(seed), {}
    for arm, pool in pools.items():
        allocations[arm] = list(
            _allocate_draws(
                sampler,
                rng,
                arms.block_sizes[pool].sum(axis=0),
                np.full(replicates, arms.sizes[arm]),
            )
        )
    non_empty_blocks = np.flatnonzero(arms.block_sizes.any(axis=0))
    draws_by_block = {
        block: {arm: allocations[arm][block] for arm in pools}
        for block in non_empty_blocks
    }

    def sample_block(rows: Arrays) -> Arrays:
        block = rows["number"][0]
        sums = {"replicate": np.arange(1, replicates + 1)}
        for arm, n_draws in draws_by_block[block].items():
            sizes = sum(rows[f"n{source}"] for source in pools[arm])
            value_counts = _allocate_draws(
                sampler, np.random.default_rng([seed, arm, block, 1]), sizes, n_draws
            )
            sums[f"sum{arm}"] = sum(
                value * counts for value, counts in zip(rows["value"], value_counts)
            )
        return sums

    sum_cols = [f"sum{arm}" for arm in pools]
    schema = ", ".join(["replicate int", *[f"{name} double" for name in sum_cols]])
    block_sums_df = map_groups(
        arms.counts.withColumn("number", F.col("block")),
        ["block"],
        ["value"],
        sample_block,
        schema,
    )
    # Add the block sums in sorted order so that floating-point rounding does not depend on the partitioning.
    sum_exprs = [
        f"aggregate(sort_array(collect_list({name})), 0D, (total, part) -> total + part) {name}"
        for name in sum_cols
    ]
    return block_sums_df.groupBy("replicate").agg(*map(F.expr, sum_exprs))


def permutation_test(
    arms: Arms, replicates: int = 1_000, alternative: str = "greater", seed: int = 0
) -> ResamplingResult:
    """Compute the permutation test ``p_value`` for the difference in means.

    ``alternative`` is ``greater``, ``less`` or ``two-sided``.
    """
    sums_df = _sample_sums(
        arms, {1: [0, 1]}, _draw_without_replacement, replicates, seed
    )
    difference = arms.gap(float(arms.sums.sum()) - F.col("sum1"), F.col("sum1"))
    permuted_df = materialize(
        sums_df.select("replicate", difference.alias("difference"))
    )
    statistic_fn = {"greater": F.positive, "less": F.negative, "two-sided": F.abs}[
        alternative
    ]
    is_extreme = statistic_fn("difference") >= statistic_fn(arms.difference) - 1e-12 * (
        1 + F.abs(arms.difference)
    )
    return ResamplingResult(
        permuted_df.agg(F.avg(is_extreme.cast("double")).alias("p_value")), permuted_df
    )


def bootstrap_ci(
    arms: Arms, replicates: int = 1_000, level: float = 0.95, seed: int = 0
) -> ResamplingResult:
    """Compute a percentile bootstrap confidence interval (``ci_low``, ``ci_high``) for the difference in means.

    Each arm is resampled separately, with replacement.
    """
    sums_df = _sample_sums(
        arms, {0: [0], 1: [1]}, _draw_with_replacement, replicates, seed
    )
    resampled_df = materialize(
        sums_df.select(
            "replicate", arms.gap(F.col("sum0"), F.col("sum1")).alias("difference")
        )
    )
    bounds = {"ci_low": (1 - level) / 2, "ci_high": (1 + level) / 2}
    return ResamplingResult(
        resampled_df.agg(
            *[F.percentile("difference", p).alias(name) for name, p in bounds.items()]
        ),
        resampled_df,
    )
