"""Feature binning for tree models: find candidate splits from exact value counts and pack bin indices into bytes."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.plans.bounded import collect_bounded
from tallyworks.plans.scan import Scan

BINS = 64
CODES = 256


class Cuts(NamedTuple):
    """Candidate splits, each with a ``feature`` and ``threshold``. Split 0 is a no-op that routes every row left.

    Features with few bins are packed into one byte (a ``bundle``) using mixed-radix encoding, so one histogram covers
    up to eight features. ``place`` and ``radix`` locate a feature's digit within the byte. Rows go right when their
    bin index is at least ``bin``.
    """

    feature: np.ndarray
    threshold: np.ndarray
    bundle: np.ndarray
    place: np.ndarray
    radix: np.ndarray
    bin: np.ndarray

    @classmethod
    def at(cls, thresholds: Sequence[Sequence[float]]) -> "Cuts":
        """Build splits from each feature's ascending thresholds, bundling the features by first-fit packing."""
        splits = [(0, math.inf, 0, 1, 1, 1)]
        code_counts = [1]
        for feature in sorted(
            range(len(thresholds)), key=lambda feature: -len(thresholds[feature])
        ):
            radix = len(thresholds[feature]) + 1
            if min(code_counts) * radix > CODES:
                code_counts.append(1)
            bundle = next(
                index
                for index, count in enumerate(code_counts)
                if count * radix <= CODES
            )
            splits += [
                (feature, edge, bundle, code_counts[bundle], radix, n)
                for n, edge in enumerate(thresholds[feature], 1)
            ]
            code_counts[bundle] *= radix
        return cls(*map(np.array, zip(*sorted(splits, key=lambda split: split[2]))))

    def encode(self, x: np.ndarray) -> np.ndarray:
        """Encode the feature matrix ``x`` as one byte per bundle and row."""
        codes = np.zeros((self.bundle.max() + 1, len(x)), np.uint8)
        for start in np.flatnonzero(self.bin == 1)[1:]:
            bins = np.searchsorted(
                self.threshold[start : start + self.radix[start] - 1],
                x[:, self.feature[start]],
            )
            codes[self.bundle[start]] += (
                bins * self.place[start] * ~np.isnan(x[:, self.feature[start]])
            ).astype("u1")
        return codes

    def sides(self) -> np.ndarray:
        """Return a boolean lookup table, indexed by split and bundle code, that is true where rows go right."""
        is_first_split = self.bin == 1
        bins = (
            np.arange(CODES)
            // self.place[is_first_split, None]
            % self.radix[is_first_split, None]
        )
        return bins[np.cumsum(is_first_split) - 1] >= self.bin[:, None]


def learn_cuts(df: DataFrame, feature_counts: Sequence[int]) -> list[Cuts]:
    """Compute candidate splits of the feature array ``x`` for each ``table`` index.

    Thresholds lie midway between approximately equal-frequency bins. A feature with at most ``BINS`` distinct values
    gets one bin per value. Missing values always go left.
    """
    keys = ["table", "feature"]
    values_df = df.select("table", F.posexplode("x").alias("feature", "value")).filter(
        "abs(value) < double('inf')"
    )
    counts_df = values_df.groupBy(*keys, "value").count()
    cumulative_df = (
        Scan.over(counts_df, keys, ["value"])
        .sums({"upto": "count", "rank": F.lit(1)})
        .result()
    )
    bin_index = F.expr(
        f"if(rank_total <= {BINS}, rank, floor((upto - count / 2) * {BINS} / upto_total))"
    )
    bins_df = cumulative_df.groupBy(*keys, bin_index).agg(
        F.min("value"), F.max("value")
    )
    bins = sorted(collect_bounded(bins_df, BINS * sum(feature_counts), "bins"))
    thresholds = [[[] for _ in range(num_features)] for num_features in feature_counts]
    for (table, feature, *_, bin_max), next_bin in zip(bins, bins[1:]):
        if next_bin[:2] == (table, feature):
            thresholds[table][feature].append(
                min(bin_max / 2 + next_bin[3] / 2, math.nextafter(next_bin[3], bin_max))
            )
    return [Cuts.at(table_thresholds) for table_thresholds in thresholds]
