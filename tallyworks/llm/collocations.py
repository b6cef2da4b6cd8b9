"""Collocation mining from exact corpus-wide phrase counts.

Each shard has an FM-index that enumerates its phrases and their counts, which Spark sums across shards. Nearly all
phrases are rare, and shuffling them as text would move many times the corpus size. Instead, shards first emit only a
hash bucket (a "cell") per phrase, in one to three bytes. Each shard then receives its cells that reach the minimum
count corpus-wide, and emits text only for the phrases in those cells. A frequent phrase always falls in a frequent
cell, so there are no false negatives; the exact aggregation removes false positives caused by hash collisions.

Nothing is broadcast or collected. Each phrase or group emits one row per shard, regardless of its frequency or size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import combine_hashes
from tallyworks.llm.fm_index import LEFT
from tallyworks.llm.phrase_shards import Shard, index_shards
from tallyworks.llm.ragged import Ragged, sizes_to_offsets
from tallyworks.plans.groups import join_group_summary, map_cogroups
from tallyworks.plans.lineage import materialize
from tallyworks.plans.parallel import MAX_TASKS, spread
from tallyworks.plans.scan import number_rows

SHARD_BYTES = 4 << 20
# Shards share most frequent phrases, so with many shards per task, partial aggregation merges most rows pre-shuffle.
SHARDS_PER_TASK = 24
# Number of hash cells per range. Each range is counted by a single task.
RANGE_CELLS = 1 << 20
# The number of cells is chosen so that the mean count per cell is at most max(CELL_LOAD_FACTOR * min_count, 1).
CELL_LOAD_FACTOR = 1 / 6
NO_GROUP = "und"

# Sorted cell ids are delta-encoded with one column per byte, so the zero bytes compress well in the shuffle.
_DELTA_BYTE_COLUMNS = ("low", "middle", "high")
_CELLS_SCHEMA = f"shard bigint, range bigint, {', '.join(f'{name} binary' for name in _DELTA_BYTE_COLUMNS)}"


def _encode_cells(
    shard_ids: np.ndarray, range_ids: np.ndarray, cells: Ragged
) -> pa.Table:
    """Delta-encode each row's ascending, range-relative cell ids into a ``_CELLS_SCHEMA`` table."""
    deltas = np.diff(cells.values, prepend=0)
    row_starts = cells.offsets[:-1][cells.sizes > 0]
    deltas[row_starts] = cells.values[row_starts]
    byte_planes = (
        Ragged((deltas >> 8 * byte).astype(np.uint8), cells.offsets).strings()
        for byte in range(len(_DELTA_BYTE_COLUMNS))
    )
    return pa.table(
        [shard_ids, range_ids, *byte_planes], ["shard", "range", *_DELTA_BYTE_COLUMNS]
    ).filter(cells.sizes > 0)


def _decode_cells(table: pa.Table) -> Ragged:
    """Decode the cell ids in a table produced by ``_encode_cells``."""
    byte_planes = [
        Ragged.of_bytes(table[name].to_pylist()) for name in _DELTA_BYTE_COLUMNS
    ]
    prefix_sums = sizes_to_offsets(
        sum(
            plane.values.astype(np.int32) << 8 * byte
            for byte, plane in enumerate(byte_planes)
        )
    )
    offsets = byte_planes[0].offsets
    return Ragged(
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )


@dataclass(frozen=True)
class _PhraseCounter:
    """The three executor-side steps of phrase counting, defined in execution order."""

    min_count: int
    max_words: int
    cells: int

    def _cell(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self.cells)).astype(np.int64)

    def list_cells(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each shard, emit every phrase's cell id once per occurrence, capped at ``min_count``."""
        for row in (
            batch.slice(index, 1)
            for batch in batches
            for index in range(batch.num_rows)
        ):
            shard, cell_chunks = Shard.load(row), []
            phrases = shard.index.empty_phrase()
            hashes = np.zeros(1, np.uint64)
            word_hashes = shard.word_hashes()
            for _ in range(self.max_words):
                phrases = shard.index.extend(phrases, LEFT)
                hashes = combine_hashes(
                    hashes[phrases.parent], word_hashes[phrases.word]
                )
                cell_chunks.append(
                    np.repeat(
                        self._cell(hashes), np.minimum(phrases.counts, self.min_count)
                    )
                )
            range_ids, relative_ids = np.divmod(
                np.sort(np.concatenate(cell_chunks)), RANGE_CELLS
            )
            range_starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
            cells = Ragged(relative_ids, np.append(range_starts, len(relative_ids)))
            yield from _encode_cells(
                np.full(len(range_starts), row["shard"][0].as_py()),
                range_ids[range_starts],
                cells,
            ).to_batches()

    def full_cells(self, table: pa.Table) -> pa.Table:
        """Count one range's cells across all shards and return each shard's distinct cells that reach ``min_count``."""
        cells = _decode_cells(table)
        frequent_cells = cells.keep(
            (np.bincount(cells.values) >= self.min_count)[cells.values]
        )
        distinct_cells = frequent_cells.keep(
            np.diff(
                frequent_cells.owner * RANGE_CELLS + frequent_cells.values, prepend=-1
            )
            > 0
        )
        return _encode_cells(
            table["shard"].to_numpy(), table["range"].to_numpy(), distinct_cells
        )

    def spell_phrases(
        self, row: pa.Table, cell_table: pa.Table
    ) -> dict[str, pa.ChunkedArray]:
        """Return a shard's counts for phrases that, along with all their subphrases, hash to frequent cells."""
        shard = Shard.load(row)
        cells = _decode_cells(cell_table)
        chunks = []
        frequent_cells = pd.Index(
            cell_table["range"].to_numpy()[cells.owner] * RANGE_CELLS + cells.values
        )
        phrases = shard.index.empty_phrase()
        hashes = np.zeros(1, np.uint64)
        word_hashes = shard.word_hashes()
        texts = pa.nulls(1, pa.binary())
        for _ in range(self.max_words):
            phrases = shard.index.extend_both_ways(phrases)
            hashes = combine_hashes(hashes[phrases.parent], word_hashes[phrases.word])
            is_candidate = frequent_cells.get_indexer(self._cell(hashes)) >= 0
            phrases = phrases.keep(is_candidate)
            hashes = hashes[is_candidate]
            parts = shard.words.take(phrases.word), texts.take(phrases.parent)
            texts = pc.binary_join_element_wise(*parts, b" ", null_handling="skip")
            chunks.append((shard.groups.take(phrases.word), texts, phrases.counts))
        return dict(
            zip(("group", "phrase", "count"), map(pa.chunked_array, zip(*chunks)))
        )


def count_phrases(
    docs: DataFrame,
    by: str | None = "lang",
    min_count: int = 30,
    max_words: int = 4,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Count each ``phrase`` of up to ``max_words`` words that occurs at least ``min_count`` times in a ``group``.

    The output also has ``words`` (phrase length), ``count`` (exact, including overlaps) and ``n`` (total words in the
    group). ASCII letters are lowercased, and phrases never cross a line break or any of ``.,;:!?``. The group key is
    the ``by`` column cast to string, or ``und`` if the value is null or ``by`` is None.

    Null text is treated as empty, duplicate rows are each counted, and no other columns are read. Input without words
    produces no rows. Texts are never split across shards, so a very long text uses memory linear in its length.
    ``shard_bytes`` affects only speed and memory use.
    """
    if min(min_count, max_words) < 1:
        raise ValueError("a phrase needs at least one word and one occurrence")
    group_key = (
        F.coalesce(F.col(by).cast("string"), F.lit(NO_GROUP)) if by else F.lit(NO_GROUP)
    )
    shards = index_shards(docs, group_key, max_words, shard_bytes)
    sizes = shards.select(F.inline(F.arrays_zip("groups", "sizes"))).selectExpr(
        "string(groups) AS group", "sizes"
    )
    max_occurrences = max_words * (sizes.agg(F.sum("sizes")).first()[0] or 1)
    counter = _PhraseCounter(
        min_count,
        max_words,
        math.ceil(max_occurrences / max(CELL_LOAD_FACTOR * min_count, 1)),
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_tasks = parallelism * math.ceil(
        max(shards.count(), 1) / (parallelism * SHARDS_PER_TASK)
    )

    indexes = shards.select("shard", "transforms", "names")
    shard_cells = spread(indexes.mapInArrow(counter.list_cells, _CELLS_SCHEMA), "range")
    frequent_cells = shard_cells.groupBy("range").applyInArrow(
        lambda table: counter.full_cells(table), _CELLS_SCHEMA
    )
    counts_schema = "group binary, phrase binary, count bigint"
    partial_counts = map_cogroups(
        indexes,
        frequent_cells,
        ["shard"],
        counter.spell_phrases,
        counts_schema,
        min(num_tasks, MAX_TASKS),
    )
    counts = (
        partial_counts.groupBy(
            *[F.col(name).cast("string").alias(name) for name in ("group", "phrase")]
        )
        .agg(F.sum("count").alias("count"))
        .where(F.col("count") >= min_count)
        .withColumn("words", F.size(F.split("phrase", " ")))
    )
    return materialize(
        join_group_summary(
            counts,
            materialize(sizes.groupBy("group").agg(F.sum("sizes").alias("n"))),
            ["group"],
        )
    )


def score_phrases(counts: DataFrame) -> DataFrame:
    """Score each multi-word phrase from ``count_phrases`` by its minimum Dice coefficient over all split points.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of its left and right parts, and ``score`` is the Dice
    coefficient in millionths, computed exactly and rounded down. Ties go to the earliest split point.
    """
    splits = (
        counts.where("words > 1")
        .select("*", F.explode(F.expr("sequence(1, words - 1)")).alias("cut"))
        .selectExpr(
            "group",
            "phrase",
            "count AS a",
            "n",
            "cut",
            "substring_index(phrase, ' ', cut) AS head",
            "substring_index(phrase, ' ', cut - words) AS tail",
        )
    )
    for part_col, count_col in (("head", "l"), ("tail", "r")):
        splits = join_group_summary(
            splits,
            counts.selectExpr(
                "group", f"phrase AS {part_col}", f"count AS {count_col}"
            ),
            ["group", part_col],
        )
    score = F.expr(
        "CAST(a AS DECIMAL(19)) * 2000000 div (CAST(l AS DECIMAL(19)) + r)"
    ).alias("score")
    min_scores = splits.groupBy("group", "phrase", "a", "n").agg(
        F.min(F.struct(score, "cut", "l", "r")).alias("weakest")
    )
    return min_scores.select(
        "group", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )


def compute_max_extension_counts(counts: DataFrame) -> DataFrame:
    """Return each multi-word phrase's highest count among its one-word left or right extensions in ``counts``."""
    subphrases = F.expr(
        "array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words))"
    )
    extension_counts = counts.where("words > 2").select(
        "group", F.explode(subphrases).alias("phrase"), "count"
    )
    return extension_counts.groupBy("group", "phrase").agg(
        F.max("count").alias("extension")
    )


def mine_collocations(
    counts: DataFrame, top_n: int | None = 2_000, subsumption_percent: int = 80
) -> DataFrame:
    """Return each group's ``top_n`` collocations (all if None) from ``count_phrases``, with a 1-based ``rank``.

    A phrase is dropped if a longer phrase in ``counts`` accounts for at least ``subsumption_percent`` of its
    occurrences. Counts never increase as a phrase grows, so checking one-word extensions is sufficient. The remaining
    phrases are ranked by ``score_phrases``, with ties broken by descending count and then by byte order.
    """
    scored_df = join_group_summary(
        score_phrases(counts), compute_max_extension_counts(counts), ["group", "phrase"]
    )
    is_subsumed = f"CAST(extension AS DECIMAL(19)) * 100 >= CAST(a AS DECIMAL(19)) * {int(subsumption_percent)}"
    filtered_df = scored_df.where(f"extension IS NULL OR NOT ({is_subsumed})").drop(
        "extension"
    )
    ranked_df = number_rows(filtered_df, ["group"], ["-score", "-a", "phrase"], "rank")
    top_df = ranked_df if top_n is None else ranked_df.where(F.col("rank") <= top_n)
    return top_df.select("group", "rank", "phrase", "a", "l", "r", "n", "score")
