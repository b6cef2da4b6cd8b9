"""Histogram-based gradient boosting, with histograms aggregated by Spark over all rows in at most one pass per tree.

Rows are binned into bytes once and stored with their margins. Tree growth is pipelined: each pass adds a level to every
unfinished tree, and gives the oldest their last level and leaf values. A tree with a small learning rate barely changes
the gradients, so each pass starts as many trees as fit in a ``stride``. A tree's gradients therefore do not reflect
older unfinished trees, so the gains of the features that those trees split on are discounted by their pending
contribution. Any number of tables and configurations, such as the folds and trials of a search, share the same passes.

Gradients are rounded to fixed point before they are summed, and row sampling is hash-based, so a model does not depend
on partitioning or batch size.
"""

import math
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cache, partial, reduce
from itertools import accumulate, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.stats import weighted_mean
from tallyworks.operators.models.binning import CODES, Cuts, learn_cuts
from tallyworks.plans.bounded import collect_bounded
from tallyworks.plans.neighbours import point_matrix
from tallyworks.plans.relay import Relay

LEAF_PENALTY = 1.0
# Early-stopping patience, in trees times learning rate, so that it is comparable across learning rates.
PATIENCE = 2.0
# Each task replays the trees finished since the margins were stored. Margins are stored again once replaying has cost
# as much as storing: a per-row cost measured in trees, plus a fixed job overhead measured in rows times trees.
STORE_COST_PER_ROW, STORE_COST = 32, 5_000_000
FIXED_POINT_SCALE = 2.0**24
# A task needs enough work (rows times trees) to justify its overhead, and few enough margins to fit in memory.
MIN_WORK, MAX_MARGINS = 40_000, 2_000_000
# Blocks should be large enough to amortise the per-block histogram cost, and small enough to fit in the CPU cache.
BLOCK_ROWS, MAX_JOINED_BYTES = 30_000, 2**24
# Trees share a histogram only if it has at least this many rows per combination of their nodes.
ROWS_PER_STATE = 600

_BLOCKS_SCHEMA = "table int, training int, codes binary, label binary, weight binary, draw binary, margins array<binary>"


@dataclass(frozen=True)
class Booster:
    """Boosting hyperparameters; see ``learners.boosted_trees``."""

    classify: bool
    trees: int
    depth: int
    rate: float
    sample: float
    min_leaf: int
    tolerance: float
    stride: float
    seed: int

    @property
    def trees_per_pass(self) -> int:
        """Number of trees to start per pass: ``stride / rate`` rounded down, and at least one."""
        return max(int(round(self.stride / self.rate, 6)), 1)


class Trees(NamedTuple):
    """Trees of equal depth, one per array row. Node ``i`` leads to ``2 i``, or to ``2 i + 1`` above its threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    gains: np.ndarray
    values: np.ndarray

    def leaves(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the leaf index of every row, one tree at a time."""
        columns = np.ascontiguousarray(x.T)
        row_indices = np.arange(len(x))
        n_leaves = self.values.shape[1]
        for features, thresholds in zip(self.features.astype(int), self.thresholds):
            node = 2 + (columns[features[1]] > thresholds[1])
            offsets = features * len(x)
            for _ in range(n_leaves.bit_length() - 2):
                node = 2 * node + (
                    columns.take(offsets.take(node) + row_indices)
                    > thresholds.take(node)
                )
            yield node - n_leaves

    def total(self, x: np.ndarray) -> np.ndarray:
        """Sum each row's leaf values over all trees."""
        return sum(map(np.take, self.values, self.leaves(x)), np.zeros(len(x)))


class Ensemble(NamedTuple):
    """The base margin, the trees up to the lowest validation loss, and whether that loss converged."""

    start: float
    trees: Trees
    converged: bool


class _TableStats(NamedTuple):
    """Table statistics computed before boosting. Without validation rows, the training loss is monitored instead."""

    number: int
    cuts: Cuts
    mean: float
    spread: float
    usual_weight: float
    validates: bool


class _PassSpec(NamedTuple):
    """Inputs to a fit's next pass: trees not yet in its stored margins, how many are new, and its unfinished trees."""

    table: _TableStats
    slot: int
    booster: Booster
    start: float
    scale: float
    finished: Sequence[tuple[np.ndarray, np.ndarray]]
    new: int
    growing: Sequence[tuple[int, np.ndarray]]


class _Block:
    """A block of binned rows from one table, with the training rows first."""

    def __init__(self, row: dict, cuts: Cuts) -> None:
        self.label = np.frombuffer(row["label"])
        self.weight = np.frombuffer(row["weight"])
        self.codes = np.frombuffer(row["codes"], np.uint8).reshape(-1, len(self.label))
        self.draw = np.frombuffer(row["draw"], np.uint64)[: row["training"]]
        self.stored = row["margins"]
        codes, sides = self.codes, cuts.sides()
        self.training_codes = codes[:, : len(self.draw)].astype(np.intp)
        self.goes_left = [
            (~sides[cuts.bundle == bundle]).T.astype(float)
            for bundle in range(len(codes))
        ]
        self.goes_right = cache(
            lambda cut: sides[cut].take(codes[cuts.bundle[cut]]).view(np.uint8)
        )

    def nodes(self, splits: np.ndarray) -> np.ndarray:
        """Return the zero-based index of the node that each row reaches after applying all levels of ``splits``.

        Each cut is evaluated once for all trees. Arithmetic on the cached bytes is far cheaper than per-row traversal.
        """
        cuts = splits.tolist()
        index_type = np.min_scalar_type(len(splits) - 1).type

        def route_rows(node: int, n_leaves: int) -> np.ndarray:
            if n_leaves == 2:
                return self.goes_right(cuts[node])
            left = route_rows(2 * node, n_leaves // 2)
            right = route_rows(2 * node + 1, n_leaves // 2)
            return left + self.goes_right(cuts[node]) * (
                right + index_type(n_leaves // 2) - left
            )

        return route_rows(1, len(splits)).astype(np.intp)

    def margins(self, order: _PassSpec) -> Iterator[np.ndarray]:
        """Yield the stored margins, then the updated margins after each tree finished since they were stored."""
        stored = (
            np.frombuffer(self.stored[order.slot])
            if self.stored
            else np.full(len(self.label), order.start)
        )
        return accumulate(
            (values.take(self.nodes(splits)) for splits, values in order.finished),
            initial=stored,
        )

    def loss(self, order: _PassSpec, margin: np.ndarray) -> float:
        """Sum the loss over the validation rows, or over the training rows if the table has no validation rows."""
        eval_rows = slice(len(self.draw) if order.table.validates else 0, None)
        margin = margin[eval_rows]
        label = self.label[eval_rows]
        losses = (
            np.logaddexp(0, margin) - label * margin
            if order.booster.classify
            else (label - margin) ** 2
        )
        return np.rint(
            losses * self.weight[eval_rows] * (FIXED_POINT_SCALE / order.scale**2)
        ).sum()

    def sums(self, order: _PassSpec) -> np.ndarray:
        """Return the loss after each new tree, then gradient and Hessian sums left of each cut, per frontier node."""
        stats = []
        for remaining_trees, margin in zip(
            count(len(order.finished), -1), self.margins(order)
        ):
            if remaining_trees < order.new:
                stats.append([self.loss(order, margin)])
        if order.booster.classify:
            prob = (1 + np.tanh(margin / 2)) / 2
            grad_hess = self.label - prob, prob * (1 - prob)
        else:
            grad_hess = (self.label - margin) / order.scale, 1
        # Pack the gradient and Hessian into a complex number to sum both in one operation.
        grad_hess = np.column_stack(
            [np.rint(values * self.weight * FIXED_POINT_SCALE) for values in grad_hess]
        ).view(complex)
        for trees in self.companies(order):
            stats += self.left_of_cuts(
                trees, order.booster.sample, grad_hess[: len(self.draw), 0]
            )
        return np.concatenate(stats)

    def companies(self, order: _PassSpec) -> Iterator[list[tuple[int, np.ndarray]]]:
        """Yield groups of consecutive unfinished trees with enough rows per node combination to share a histogram."""
        trees, n_states = [], 1
        for tree in order.growing:
            radix = len(tree[1]) + (order.booster.sample < 1)
            if trees and n_states * radix * ROWS_PER_STATE > len(self.draw):
                yield trees
                trees, n_states = [], 1
            trees.append(tree)
            n_states *= radix
        if trees:
            yield trees

    def left_of_cuts(
        self, trees: Sequence[tuple], sample: float, grad_hess: np.ndarray
    ) -> list[np.ndarray]:
        """Compute each tree's part of ``sums`` from one joint histogram over row states.

        A row's state encodes, for each tree, the node it reaches or that it was not sampled.
        """
        sampled = int(sample < 1)
        widths = [len(splits) for _, splits in trees]
        state = np.zeros(len(grad_hess), np.intp)
        for multiplier, splits in trees:
            node = self.nodes(splits)[: len(grad_hess)] if len(splits) > 1 else 0
            if sampled:
                node = (node + 1) * (
                    self.draw * np.uint64(multiplier) < int(sample * 2**32) << 32
                )
            state *= len(splits) + sampled
            state += node
        state *= CODES
        radices = np.add(widths, sampled)[:, None]
        nodes = (
            np.arange(radices.prod())
            // (radices.prod() // radices.cumprod(axis=0))
            % radices
            - sampled
        )
        membership = np.vstack(
            [node == np.arange(width)[:, None] for node, width in zip(nodes, widths)]
        ).astype(float)
        left_sums = []
        for codes, goes_left in zip(self.training_codes, self.goes_left):
            histogram = np.zeros((nodes.shape[1], CODES), complex)
            np.add.at(histogram.ravel(), state + codes, grad_hess)
            histogram = (
                (membership @ histogram.view(float)).view(complex)
                if len(trees) > 1
                else histogram[sampled:]
            )
            left_sums.append(np.vstack([histogram.real, histogram.imag]) @ goes_left)
        by_node = np.hstack(left_sums).reshape(2, sum(widths), -1)
        return [
            tree_sums.ravel()
            for tree_sums in np.split(
                by_node, np.cumsum(widths[:-1], dtype=int), axis=1
            )
        ]


def _stats_buffer_size(order: _PassSpec) -> int:
    return order.new + 2 * len(order.table.cuts.bin) * sum(
        len(splits) for _, splits in order.growing
    )


def _iter_blocks(
    orders: Sequence[_PassSpec], batch: pa.RecordBatch
) -> Iterator[tuple[dict, _Block, dict[int, _PassSpec]]]:
    """Yield each stored row that an active fit needs, its decoded block, and its specs keyed by index in ``orders``."""
    for row in (
        batch.slice(index, 1).to_pylist()[0] for index in range(batch.num_rows)
    ):
        if specs := {
            spec_index: spec
            for spec_index, spec in enumerate(orders)
            if spec.table.number == row["table"]
        }:
            yield row, _Block(row, orders[min(specs)].table.cuts), specs


def _aggregate_batch_stats(
    orders: Sequence[_PassSpec], batch: pa.RecordBatch
) -> np.ndarray:
    totals = [np.zeros(_stats_buffer_size(spec)) for spec in orders]
    for _, block, specs in _iter_blocks(orders, batch):
        for spec_index, spec in specs.items():
            totals[spec_index] += block.sums(spec)
    return np.concatenate(totals)


def _store_margins(
    orders: Sequence[_PassSpec], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, block, specs in _iter_blocks(orders, batch):
            margins = {
                spec.slot: deque(block.margins(spec), 1).pop().tobytes()
                for spec in specs.values()
            }
            row["margins"] = [
                margins.get(slot, b"") for slot in range(max(margins) + 1)
            ]
            yield pa.RecordBatch.from_pylist([row], batch.schema)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until they reach ``BLOCK_ROWS`` or, for wide rows, ``MAX_JOINED_BYTES``."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if (
            sum(map(len, buffered)) >= BLOCK_ROWS
            or sum(part.nbytes for part in buffered) >= MAX_JOINED_BYTES
        ):
            yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()
            buffered = []
    if buffered:
        yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()


def _encode(
    tables: Sequence[_TableStats], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _coalesce_batches(batches):
        table_ids = batch["table"].to_numpy()
        for table in (tables[table_id] for table_id in np.unique(table_ids)):
            rows = batch.filter(table_ids == table.number).sort_by("validation")
            yield pa.record_batch(
                {
                    "table": np.int32([table.number]),
                    "training": np.int32([rows["validation"].false_count]),
                    "codes": [table.cuts.encode(point_matrix(rows["x"])).tobytes()],
                    "label": [rows["label"].to_numpy().tobytes()],
                    "weight": [
                        (rows["weight"].to_numpy() / table.usual_weight).tobytes()
                    ],
                    "draw": [rows["draw"].to_numpy().tobytes()],
                    "margins": pa.array([[]], pa.list_(pa.binary())),
                }
            )


@dataclass
class _Tree:
    """A tree's cuts and gains by node. Both arrays double in length per level; leaf values are set at the last level.

    ``tested`` holds, for each feature, the fraction of rows that pass through a split on it.
    """

    multiplier: int
    tested: np.ndarray
    shape: np.ndarray = field(default_factory=lambda: np.zeros(1, int))
    gains: np.ndarray = field(default_factory=lambda: np.zeros(1))
    values: np.ndarray | None = None


class _FitState:
    """Training state of one booster on one table."""

    def __init__(self, table: _TableStats, slot: int, booster: Booster) -> None:
        self.table = table
        self.slot = slot
        self.booster = booster
        self.start = table.mean
        self.scale = table.spread
        hessian = 1.0
        if booster.classify:
            prob = (table.mean + 1e-6) / (1 + 2e-6)
            self.start = math.log(prob / (1 - prob))
            self.scale = 1.0
            hessian = prob * (1 - prob)
        self.least_curvature = (
            max(booster.min_leaf * math.floor(hessian * FIXED_POINT_SCALE), 1)
            / FIXED_POINT_SCALE
        )
        self.rng = np.random.default_rng(booster.seed)
        self.finished = []
        self.growing = []
        self.curve = []
        self.stored = 0
        self.result = None
        self._plant()

    def order(self) -> _PassSpec:
        """Build the spec for the next aggregation pass."""
        finished = [(tree.shape, tree.values) for tree in self.finished[self.stored :]]
        growing = [(tree.multiplier, tree.shape) for tree in self.growing]
        n_new = len(self.finished) - len(self.curve)
        return _PassSpec(
            self.table,
            self.slot,
            self.booster,
            self.start,
            self.scale,
            finished,
            n_new,
            growing,
        )

    def hand_over(self) -> _PassSpec:
        """Return a spec that adds every unstored tree with a known loss to the margins, and mark them as stored."""
        spec, n_to_store, self.stored = (
            self.order(),
            len(self.curve) - self.stored,
            len(self.curve),
        )
        return spec._replace(finished=spec.finished[:n_to_store])

    def advance(self, sums: np.ndarray) -> None:
        """Apply the results of a pass: stop if the loss has converged, or else add a level to every unfinished tree."""
        losses, histograms = np.split(sums, [len(self.finished) - len(self.curve)])
        if self.finished:
            self.curve.extend(losses)
            previous_best = min(
                self.curve[: -math.ceil(PATIENCE / self.booster.rate)], default=math.inf
            )
            converged = bool(
                min(self.curve) >= (1 - self.booster.tolerance) * previous_best
            )
            if converged or not self.growing:
                self.result = self._ensemble(converged)
                return
        offsets = np.cumsum(
            [2 * len(tree.shape) * len(self.table.cuts.bin) for tree in self.growing]
        )
        pending_coverage = np.zeros(len(self.growing[0].tested))
        for tree, left in zip(
            self.growing, np.split(histograms / FIXED_POINT_SCALE, offsets)
        ):
            self._split(
                tree,
                left.reshape(2, len(tree.shape), -1),
                np.exp(-2 * self.booster.rate * pending_coverage),
            )
            pending_coverage += tree.tested
        while self.growing and self.growing[0].values is not None:
            self.finished.append(self.growing.pop(0))
        self._plant()

    def _plant(self) -> None:
        remaining_trees = self.booster.trees - len(self.finished) - len(self.growing)
        for _ in range(min(self.booster.trees_per_pass, remaining_trees)):
            multiplier = 2 * int(self.rng.integers(2**63)) + 1
            self.growing.append(
                _Tree(multiplier, np.zeros(self.table.cuts.feature.max() + 1))
            )

    def _split(self, tree: _Tree, left: np.ndarray, discounts: np.ndarray) -> None:
        sides = (left, left[..., :1] - left)
        features = self.table.cuts.feature
        gains = sum(
            gradient**2 / (hessian + LEAF_PENALTY) for gradient, hessian in sides
        )
        gains = np.where(
            np.minimum(sides[0][1], sides[1][1]) >= self.least_curvature,
            gains - gains[:, :1],
            0,
        )
        nodes = np.arange(len(gains))
        best = (gains * discounts[features]).argmax(axis=1)
        cover = left[1, :, 0]
        feature_coverage = np.bincount(
            features[best], (best > 0) * cover / (cover.sum() or 1), len(tree.tested)
        )
        tree.tested = np.minimum(tree.tested + feature_coverage, 1)
        tree.shape, tree.gains = np.append(tree.shape, best), np.append(
            tree.gains, gains[nodes, best]
        )
        if len(tree.shape) == 2**self.booster.depth:
            gradient, hessian = np.stack(
                [side[:, nodes, best] for side in sides], axis=-1
            ).reshape(2, -1)
            tree.values = (
                self.booster.rate * self.scale * gradient / (hessian + LEAF_PENALTY)
            )

    def _ensemble(self, converged: bool) -> Ensemble:
        best_trees = self.finished[: np.argmin(self.curve) + 1]
        splits, gains, values = map(
            np.array,
            zip(*[(tree.shape, tree.gains, tree.values) for tree in best_trees]),
        )
        cuts = self.table.cuts
        return Ensemble(
            self.start,
            Trees(cuts.feature[splits], cuts.threshold[splits], gains, values),
            converged,
        )


def _compute_table_stats(rows: DataFrame, tables: int) -> tuple[list[_TableStats], int]:
    """Return the statistics of each table and the total row count."""
    label, weight = (
        F.when(~F.col("validation"), F.col(name)) for name in ("label", "weight")
    )
    summary_df = rows.groupBy("table").agg(
        F.count("*").alias("size"),
        F.max(F.size("x")).alias("width"),
        F.bool_or("validation").alias("validates"),
        # Cast to single precision to mask rounding differences caused by Spark's summation order.
        F.array(weighted_mean(label, weight), F.stddev_pop(label), F.avg(weight))
        .cast("array<float>")
        .alias("moments"),
    )
    summaries = [
        row
        for row in sorted(collect_bounded(summary_df, tables, "tables"))
        if None not in row.moments
    ]
    if len(summaries) < tables:
        raise ValueError("there are no labelled rows to learn from")
    cuts = learn_cuts(rows.filter("NOT validation"), [row.width for row in summaries])
    table_stats = [
        _TableStats(
            row.table,
            table_cuts,
            row.moments[0],
            row.moments[1] or 1.0,
            row.moments[2],
            row.validates,
        )
        for row, table_cuts in zip(summaries, cuts)
    ]
    return table_stats, sum(row.size for row in summaries)


def boost(
    tables: Sequence[DataFrame], boosters: Sequence[Booster]
) -> list[list[Ensemble]]:
    """Fit every booster to every table, and return the ensembles indexed by booster, then table.

    Each table has the features ``x``, a ``label``, a ``weight``, a random ``draw`` and a boolean
    ``validation`` flag.
    """
    spark = tables[0].sparkSession
    rows = reduce(
        DataFrame.union,
        [table.withColumn("table", F.lit(index)) for index, table in enumerate(tables)],
    )
    table_stats, n_rows = _compute_table_stats(rows, len(tables))
    work_per_pass = n_rows * sum(booster.trees_per_pass for booster in boosters)
    parallelism = min(spark.sparkContext.defaultParallelism, work_per_pass // MIN_WORK)
    n_partitions = max(2, parallelism, math.ceil(n_rows * len(boosters) / MAX_MARGINS))
    fits = [
        [_FitState(table, slot, booster) for table in table_stats]
        for slot, booster in enumerate(boosters)
    ]
    with Relay(spark) as blocks:
        blocks.advance(
            rows.mapInArrow(partial(_encode, table_stats), _BLOCKS_SCHEMA).repartition(
                n_partitions
            )
        )
        replay_cost = 0
        while True:
            active_fits = [fit for trial in fits for fit in trial if fit.result is None]
            if not active_fits:
                return [[fit.result for fit in trial] for trial in fits]
            replay_cost += sum(
                len(fit.curve) - fit.stored for fit in active_fits
            ) / len(tables)
            if replay_cost >= STORE_COST_PER_ROW + STORE_COST * n_partitions / n_rows:
                store_fn, replay_cost = (
                    partial(_store_margins, [fit.hand_over() for fit in active_fits]),
                    0,
                )
                blocks.advance(blocks.table.mapInArrow(store_fn, _BLOCKS_SCHEMA))
            specs = [fit.order() for fit in active_fits]
            sums = blocks.sum(partial(_aggregate_batch_stats, specs))
            for fit, fit_sums in zip(
                active_fits,
                np.split(sums, np.cumsum([_stats_buffer_size(spec) for spec in specs])),
            ):
                fit.advance(fit_sums)
