"""Mix sources to target weights using systematic sampling (Madow, 1949).

Each document has an expected copy count of ``target / source size``. These counts are accumulated within each source
and shifted by a single random offset, and a document is sampled once per integer in its interval. Documents are
sorted by size, so a source's sampled word count differs from its target by less than its largest document.

Cumulative sums run over range partitions, so a source of any size is spread across tasks, and the sources table is
never collected to the driver. Only IDs and sizes are sorted; texts are shuffled once, when the mix itself is built.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.columns import first_match
from tallyworks.functions.draws import Seed, uniform
from tallyworks.llm.columns import (
    content_key,
    row_key,
    unique_column_name,
    text_or_empty,
)
from tallyworks.plans.groups import join_group_summary
from tallyworks.plans.lineage import materialize
from tallyworks.plans.scan import number_rows

Weights = Mapping[str | None, float] | Sequence[float]
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_DUPLICATES_PER_TASK = 100_000

_POSITION_COLUMNS = ("source", "expected", "position")


def _assign_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("there must be weights, and none may be negative")
    if isinstance(weights, Mapping):
        weight_cases = [
            (float(weight), F.col("source").eqNullSafe(name))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", first_match(weight_cases, 0.0))
    round_robin_weight = F.get(
        F.lit([float(value) for value in values]),
        ((F.col("position") - 1) % len(values)).cast("int"),
    )
    return (
        number_rows(sources, [], ["source"])
        .withColumn("weight", round_robin_weight)
        .drop("position")
    )


def compute_source_targets(
    sources: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Add a ``target`` size to each ``(source_size, weight)`` row.

    Allocates ``budget`` times the total size across sources by weight. Each target is capped at ``max_repeats`` times
    its source size, and the excess is redistributed until no target exceeds its cap or all sources are capped.
    """
    sources = materialize(sources)
    cap = F.col("source_size") * float(max_repeats)
    weight = F.col("weight")
    size_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (weight * size_per_weight >= cap)
        remaining_budget = F.sum("source_size") * float(budget) - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        next_size_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            return sources.withColumn("target", F.least(weight * size_per_weight, cap))
        size_per_weight = next_size_per_weight


def _compute_source_positions(
    docs: DataFrame,
    weights: Weights,
    budget: float,
    max_repeats: float,
    content: Column,
) -> DataFrame:
    """Compute each row's ``size``, ``position`` within its source and ``expected`` copy count.

    Rows with the same ID and text are adjacent and ordered by ``content``. Exact duplicates are interchangeable, so
    they get an arbitrary tie-breaker, which lets a large duplicate group span multiple range partitions.
    """
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")
    columns = [
        "doc_id",
        F.col("source").cast("string"),
        word_count.alias("size"),
        row_key("doc_id", "source").alias("key"),
    ]
    doc_sizes = materialize(
        docs.select(
            *columns,
            content.alias("content"),
            F.monotonically_increasing_id().alias("tie"),
        )
    )
    sources = _assign_source_weights(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights
    )
    targets = compute_source_targets(sources, budget, max_repeats)
    positions = join_group_summary(
        number_rows(doc_sizes, ["source"], ["size", "key", "content", "tie"]),
        targets,
        ["source"],
    )
    return positions.withColumn(
        "expected", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    )


def _copies(position: Column, seed: Seed) -> Column:
    """Count the integers in a row's interval. The step is constant per source, so the prefix sum is a product."""
    step = F.col("expected")
    offset = uniform(seed, "source")
    num_copies = F.floor(position * step + offset) - F.floor(
        (position - 1) * step + offset
    )
    # Floating-point error at large positions must not push the count above ceil(step).
    return F.least(num_copies, F.ceil(step))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: Seed = "mix",
) -> DataFrame:
    """Compute how many times each ``(doc_id, text, source)`` row is sampled into the mix.

    ``weights`` is either a mapping from source to weight (missing sources get 0) or a sequence assigned round-robin to
    the sources in code-point order. See ``compute_source_targets`` for ``budget`` and ``max_repeats``. The result has
    ``doc_id``, ``source``, ``size`` (in words), ``source_size``, ``target``, ``copies`` and ``taken`` (words sampled).

    A null text has size 0, a null source is treated as its own source and sorts last, and a source with no words gets
    no copies. Duplicate rows and rows with a null ID count like any other. Sampling depends only on the rows and
    ``seed``. Empty input gives empty output, no other columns are read, and texts are measured but never shuffled.
    """
    positions = _compute_source_positions(
        docs, weights, budget, max_repeats, content=F.lit(0)
    )
    plan = positions.withColumn("copies", _copies(F.col("position"), seed))
    return plan.selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        "copies * size AS taken",
    )


def _assign_row_positions(
    docs: DataFrame, positions: DataFrame, crowd: int
) -> DataFrame:
    """Assign each ``row`` its position within its source, sending at most ``crowd`` identical rows to any task.

    Duplicates are numbered consecutively from their group's first position. To avoid skew, groups larger than
    ``crowd`` are deduplicated before the shuffle, and the remaining row is joined to each of the group's positions.
    """
    rows = docs.select(content_key().alias("content"), F.struct("*").alias("row"))
    min_exprs = [F.min(name).alias(name) for name in _POSITION_COLUMNS]
    group_starts = materialize(
        positions.groupBy("content").agg(
            *min_exprs, (F.count("*") > crowd).alias("crowded")
        )
    )
    skewed_keys = materialize(group_starts.filter("crowded").select("content"))

    def number_duplicates(unskewed_rows: DataFrame) -> DataFrame:
        position = (
            F.col("position")
            + F.row_number().over(Window.partitionBy("content").orderBy(F.lit(0)))
            - 1
        )
        return (
            unskewed_rows.join(group_starts, "content")
            .withColumn("position", position)
            .select("row", *_POSITION_COLUMNS)
        )

    if skewed_keys.isEmpty():
        return number_duplicates(rows)
    deduplicated = materialize(
        rows.join(skewed_keys, "content", "left_semi").dropDuplicates(["content"])
    )
    skewed_rows = positions.join(deduplicated, "content").select(
        "row", *_POSITION_COLUMNS
    )
    return number_duplicates(rows.join(skewed_keys, "content", "left_anti")).union(
        skewed_rows
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: Seed = "mix",
    crowd: int = MAX_DUPLICATES_PER_TASK,
) -> DataFrame:
    """Build the mix described by ``plan_mix``, with one row per sampled copy, numbered from 1 in ``copy``.

    Copies are distributed deterministically among rows with the same ID, text and source. ``crowd`` limits the number
    of identical rows per task and does not affect the result. An existing ``copy`` column is preserved, in which case
    the copy number goes to ``_copy``. Other edge cases are handled as in ``plan_mix``; empty input gives empty output.
    """
    copy_column = (
        unique_column_name(docs, "copy")
        if "copy" in map(str.lower, docs.columns)
        else "copy"
    )
    rows = _assign_row_positions(
        docs,
        _compute_source_positions(docs, weights, budget, max_repeats, content_key()),
        crowd,
    )
    sampled = rows.select(
        "row", _copies(F.col("position"), seed).cast("int").alias("copies")
    ).filter("copies > 0")
    exploded = sampled.select(
        "row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")
    )
    return exploded.select(
        F.col("row").withField(copy_column, F.col("copy")).alias("row")
    ).select("row.*")
