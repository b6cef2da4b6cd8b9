"""Deterministic random sampling based on hashing a seed with each row's key columns.

Values are independent of partitioning and row order, so task retries produce the same results.
"""

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName, first_match

Seed = int | str


def random_key(seed: Seed, *key_cols: ColumnOrName) -> Column:
    """Return a 64-bit hash for sorting rows in pseudorandom order."""
    return F.xxhash64(F.lit(str(seed)), *key_cols)


def uniform(seed: Seed, *key_cols: ColumnOrName) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    return (F.shiftrightunsigned(random_key(seed, *key_cols), 12) + 0.5) / float(2**52)


def choice(count: Column | int, seed: Seed, *key_cols: ColumnOrName) -> Column:
    """Sample an integer uniformly from 1 to ``count``, inclusive."""
    return F.pmod(random_key(seed, *key_cols), F.lit(count)) + 1


def normal(seed: Seed, *key_cols: ColumnOrName) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.log(uniform(f"{seed}/radius", *key_cols)))
    return radius * F.cos(2 * math.pi * uniform(f"{seed}/angle", *key_cols))


def poisson(rate: float, seed: Seed, *key_cols: ColumnOrName) -> Column:
    """Sample from a Poisson distribution with a small mean, giving per-row counts for sampling with replacement."""
    if not 0 < rate <= 50:
        raise ValueError("the Poisson rate must be above 0 and at most 50")
    max_count = math.ceil(rate + 7 * math.sqrt(rate) + 8)
    pmf = (
        math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
        for count in range(max_count)
    )
    draw = uniform(seed, *key_cols)
    return first_match(
        enumerate(draw < threshold for threshold in accumulate(pmf)), max_count
    ).cast("bigint")
