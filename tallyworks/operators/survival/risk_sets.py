"""Weighted moments of a Cox model's risk sets, computed with a distributed prefix sum over time.

Each distinct (stratum, time) pair is a cell. Cells are numbered and partitioned into slices of bounded size. Tasks
pre-aggregate their subjects' moment matrices by cell, which supports any number of ties, and the partial sums are
merged per slice. A window over the slice totals gives the contribution of later slices to each slice's risk sets.
The full table of times is never collected on one node.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.plans.groups import join_group_summary, map_cogroups
from tallyworks.plans.lineage import materialize
from tallyworks.plans.scan import Scan, number_rows

CENSORED, EVENT, COMPETING, ENTRY = range(4)
NUM_ROW_KINDS = 4
MAX_VALUES_PER_SLICE = 4_000_000

_CELL_METADATA_COLUMNS = ("cell", "opening", "time", "uncensored")


class Slice(NamedTuple):
    """An ordered range of cells. ``sums`` holds an augmented moment matrix per coefficient vector, row kind and cell.

    ``openings`` identifies each cell's stratum by the stratum's first cell. ``uncensored`` is the probability of not
    being censored before each time, which Fine-Gray uses to weight subjects with a competing event.
    """

    cells: np.ndarray
    openings: np.ndarray
    times: np.ndarray
    uncensored: np.ndarray
    sums: np.ndarray

    def strata(self) -> dict[int, slice]:
        """Map each stratum ID to its index range in this slice."""
        ids, starts = np.unique(self.openings, return_index=True)
        return {
            int(stratum_id): slice(*span)
            for stratum_id, span in zip(ids, pairwise([*starts, len(self.cells)]))
        }

    def flows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each time's contribution to the risk sets up to that time and, under Fine-Gray, to later ones."""
        censored, events, competing, entries = self.sums.swapaxes(0, 1)
        return (
            censored + events + competing - entries,
            competing / self.uncensored[:, None, None],
        )


class RiskSets(NamedTuple):
    """Moments of the three risk-set components, per coefficient vector and event time.

    ``others`` covers subjects at risk with no event at that time, and ``lingering`` those with a prior competing event.
    """

    times: np.ndarray
    events: np.ndarray
    others: np.ndarray
    lingering: np.ndarray


def _iter_partial_slices(
    betas: np.ndarray, slice_cells: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, Slice]]:
    """Yield the slice ID and partial moment sums for every slice in each batch of patterns."""
    for batch in batches:
        rows = np.column_stack(
            [
                column.to_numpy()
                for column in batch.sort_by([("cell", "ascending")]).columns
            ]
        )
        for block in np.split(
            rows, np.flatnonzero(np.diff(rows[:, 0] // slice_cells)) + 1
        ):
            _, first_idx, cell_idx = np.unique(
                block[:, 0], return_index=True, return_inverse=True
            )
            kind, count, *terms = block[:, len(_CELL_METADATA_COLUMNS) :].T
            x = np.array([np.ones(len(block)), *terms])
            bins = kind.astype(int) * len(first_idx) + cell_idx
            sums = np.empty(
                (len(betas), NUM_ROW_KINDS * len(first_idx), len(x), len(x))
            )
            with np.errstate(all="ignore"):
                for matrices, risk in zip(sums, count * np.exp(betas @ x[1:])):
                    for i, j in zip(*np.triu_indices(len(x))):
                        matrices[:, i, j] = matrices[:, j, i] = np.bincount(
                            bins, risk * x[i] * x[j], len(matrices)
                        )
            metadata = block[first_idx, : len(_CELL_METADATA_COLUMNS)].T
            yield int(block[0, 0] // slice_cells), Slice(
                *metadata, sums.reshape(len(betas), NUM_ROW_KINDS, -1, len(x), len(x))
            )


def _merge_slices(parts: Sequence[Slice]) -> Slice:
    metadata = np.hstack([part[:-1] for part in parts])
    cells, first_idx = np.unique(metadata[0], return_index=True)
    sums = np.zeros((*parts[0].sums.shape[:2], len(cells), *parts[0].sums.shape[3:]))
    for part in parts:
        sums[:, :, np.searchsorted(cells, part.cells)] += part.sums
    return Slice(*metadata[:, first_idx], sums)


def _serialize_slices(parts: Iterator[tuple[int, Slice]]) -> Iterator[pa.RecordBatch]:
    """Merge a task's partial slices, which arrive sorted by slice ID, and serialize them as one row per slice."""
    for slice_id, group in groupby(parts, itemgetter(0)):
        *metadata, sums = _merge_slices([part for _, part in group])
        yield pa.record_batch(
            {
                "slice": [slice_id],
                "about": [np.array(metadata).tobytes()],
                "sums": [sums.tobytes()],
            }
        )


def _boundary_strata_totals(
    parts: Iterator[tuple[int, Slice]],
) -> Iterator[pa.RecordBatch]:
    """Yield the total risk-set contributions of each slice's first and last strata, one row per matrix element.

    Only these strata can extend into other slices.
    """
    for slice_id, part in parts:
        strata, contributions = part.strata(), part.flows()
        for stratum_id in {min(strata), max(strata)}:
            backward, forward = (
                moments[:, strata[stratum_id]].sum(axis=1).ravel()
                for moments in contributions
            )
            keys = map(
                np.array,
                np.broadcast_arrays(slice_id, stratum_id, np.arange(len(forward))),
            )
            yield pa.record_batch(
                [*keys, backward, forward], ["slice", "opening", "entry", "back", "on"]
            )


def _deserialize_slices(parts: pa.Table, n_models: int, size: int) -> Iterator[Slice]:
    for packed in zip(parts["about"], parts["sums"]):
        metadata, sums = (np.frombuffer(blob.as_buffer()) for blob in packed)
        yield Slice(
            *metadata.reshape(len(_CELL_METADATA_COLUMNS), -1),
            sums.reshape(n_models, NUM_ROW_KINDS, -1, size, size),
        )


def _build_risk_sets(merged: Slice, offsets: pa.Table) -> RiskSets:
    offsets, (net_exits, competing) = offsets.sort_by("entry"), merged.flows()
    censored, events, others, entries = merged.sums.swapaxes(0, 1)
    others = censored + others - entries
    prior_competing = np.zeros_like(events)
    for stratum_id, span in merged.strata().items():
        others[:, span][:, :-1] += np.cumsum(net_exits[:, span][:, :0:-1], axis=1)[
            :, ::-1
        ]
        prior_competing[:, span][:, 1:] = np.cumsum(competing[:, span][:, :-1], axis=1)
        if stratum_id in (merged.openings[0], merged.openings[-1]):
            stratum_offsets = offsets.filter(
                offsets["opening"].to_numpy() == stratum_id
            )
            others[:, span] += (
                stratum_offsets["later"].to_numpy().reshape(events[:, :1].shape)
            )
            prior_competing[:, span] += (
                stratum_offsets["earlier"].to_numpy().reshape(events[:, :1].shape)
            )
    has_events = events[0, :, 0, 0] > 0
    prior_competing *= merged.uncensored[:, None, None]
    return RiskSets(
        merged.times[has_events],
        events[:, has_events],
        others[:, has_events],
        prior_competing[:, has_events],
    )


def _with_censoring_curve(cells: DataFrame) -> DataFrame:
    at_risk_df = (
        Scan.over(cells, ["stratum"], ["-time"]).sums({"followed": "leaving"}).result()
    )
    log_factors_df = at_risk_df.withColumn(
        "lost", F.expr("coalesce(log1p(-censored / greatest(followed, 1)), 0D)")
    )
    curve_df = (
        Scan.over(log_factors_df, ["stratum"], ["time"])
        .sums({"lost_by_now": "lost"})
        .result()
    )
    return curve_df.withColumn("uncensored", F.expr("exp(lost_by_now - lost)"))


class Subjects(NamedTuple):
    """Materialized counts of each pattern of ``kind`` and terms, with the ``cell`` ID of its stratum and time.

    Terms are centred on their midrange within the stratum, which leaves the estimates unchanged and avoids overflow in
    the exponentials. Times are relative to the earliest time.
    """

    patterns: DataFrame

    @classmethod
    def of(cls, df: DataFrame, xs: Sequence[str], weigh_competing: bool) -> "Subjects":
        """Build the pattern table from rows of ``stratum``, ``time``, ``kind`` and the term columns ``xs``."""
        patterns = materialize(df.groupBy(*df.columns).count())
        cells = patterns.groupBy("stratum", "time").agg(
            F.expr(f"sum(if(kind = {ENTRY}, -count, count)) AS leaving"),
            F.expr(f"sum(if(kind = {CENSORED}, count, 0)) AS censored"),
        )
        cells = (
            _with_censoring_curve(cells)
            if weigh_competing
            else cells.withColumn("uncensored", F.lit(1.0))
        )
        cells = materialize(
            number_rows(
                cells.select("stratum", "time", "uncensored"),
                [],
                ["stratum", "time"],
                "cell",
            )
        )
        midranges = patterns.groupBy("stratum").agg(
            *[F.expr(f"(min({x}) + max({x})) / 2 AS middle_{x}") for x in xs]
        )
        strata = (
            cells.groupBy("stratum")
            .agg(F.min("cell").alias("opening"))
            .join(midranges, "stratum")
        )
        indexed_df = join_group_summary(
            patterns.join(cells, ["stratum", "time"]), strata, ["stratum"]
        )
        centred_df = indexed_df.withColumn(
            "time", F.col("time") - cells.agg(F.min("time")).scalar()
        ).selectExpr(
            *_CELL_METADATA_COLUMNS,
            "kind",
            "count",
            *[f"{x} - middle_{x} AS {x}" for x in xs],
        )
        # Sort by cell so that each batch of patterns spans few cells.
        return cls(materialize(centred_df.orderBy("cell", F.xxhash64(*xs))))

    def scan(
        self,
        betas: np.ndarray,
        summarise: Callable[[RiskSets], np.ndarray],
        length: int,
        values_per_slice: int,
    ) -> np.ndarray:
        """Apply ``summarise`` to each slice and sum the resulting flat arrays. The first row of ``betas`` must be 0."""
        n_models, size = len(betas), betas.shape[1] + 1
        iter_parts = partial(
            _iter_partial_slices,
            betas,
            math.ceil(values_per_slice / (n_models * NUM_ROW_KINDS * size**2)),
        )
        sums_df = self.patterns.mapInArrow(
            lambda batches: _serialize_slices(iter_parts(batches)),
            "slice bigint, about binary, sums binary",
        )
        totals_df = self.patterns.mapInArrow(
            lambda batches: _boundary_strata_totals(iter_parts(batches)),
            "slice bigint, opening bigint, entry bigint, back double, on double",
        )
        ordered_window = Window.partitionBy("opening", "entry").orderBy
        directions = {
            "later": ("back", F.desc("slice")),
            "earlier": ("on", F.asc("slice")),
        }
        offsets_df = totals_df.groupBy("opening", "entry", "slice").agg(
            *[F.sum(n).alias(n) for n in ("back", "on")]
        )
        for name, (value_col, order) in directions.items():
            prefix_sum = F.sum(value_col).over(
                ordered_window(order).rowsBetween(Window.unboundedPreceding, -1)
            )
            offsets_df = offsets_df.withColumn(name, F.coalesce(prefix_sum, F.lit(0.0)))

        def summarise_slice(
            parts: pa.Table, offsets: pa.Table
        ) -> dict[str, np.ndarray]:
            with np.errstate(all="ignore"):
                merged = _merge_slices(list(_deserialize_slices(parts, n_models, size)))
                return {
                    "entry": np.arange(length),
                    "value": summarise(_build_risk_sets(merged, offsets)),
                }

        summaries_df = map_cogroups(
            sums_df,
            offsets_df,
            ["slice"],
            summarise_slice,
            "entry bigint, value double",
        )
        result = summaries_df.groupBy("entry").agg(F.sum("value")).toArrow()
        return np.bincount(
            *[column.to_numpy() for column in result.columns], length
        ).astype(float)
