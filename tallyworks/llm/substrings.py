"""Detect passages duplicated across documents by iteratively doubling the window length.

Each level finds the windows of one length that occur in multiple documents. Only windows containing those are
candidates at the next level, which doubles the length. This continues until no candidates remain or the target length
is reached.

A window can be a duplicate only if all its sub-windows are, so it is enough to test one that every copy shares: its
*anchor*, the sub-window with the smallest hash (winnowing; Schleimer, Wilkerson and Aiken, 2003). Adjacent windows
usually share an anchor, so the lower levels shuffle only a fraction of the positions, with no false negatives.

Words are split on ASCII whitespace. The final level identifies windows by a 127-bit hash.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh3_64_intdigest

from tallyworks.llm.batches import (
    Words,
    combine_hashes,
    map_texts,
    iter_batch_slices,
    segment_sums,
    rolling_reduce,
    text_bytes,
)
from tallyworks.llm.columns import unique_column_name, with_fields
from tallyworks.plans.groups import join_group_summary
from tallyworks.plans.lineage import materialize
from tallyworks.plans.scan import number_rows

WINDOW = 50
# Shorter windows repeat by chance so often that counting them would prune little.
MIN_LEVEL_LENGTH = 8
# Duplicate windows are combined before the shuffle, within text chunks of this many bytes.
MERGED_BYTES = 4 << 20

# Texts are keyed by an integer with the same sort order as the id, plus a text hash if ids are not unique.
_KEYS = ("doc_id", "variant")


def _get_key_columns(data: DataFrame | pa.RecordBatch) -> list[str]:
    return [key for key in _KEYS if key in data.schema.names]


def _prepare_keyed_docs(docs: DataFrame) -> tuple[DataFrame, list[str], DataFrame]:
    """Return the rows with a non-null id, their key column names, and the distinct texts with their keys."""
    rank_column = unique_column_name(docs, "rank")
    variant_column = unique_column_name(docs, "variant")
    keyed_docs = docs.filter(F.col("doc_id").isNotNull())
    id_counts = keyed_docs.groupBy("doc_id").count()
    if id_counts.schema[0].dataType == LongType():
        rank_column = "doc_id"
    else:
        ranks = number_rows(id_counts.drop("count"), [], ["doc_id"]).select(
            "doc_id", F.col("position").alias(rank_column)
        )
        keyed_docs = keyed_docs.join(materialize(ranks), "doc_id")
    if id_counts.filter("count > 1").isEmpty():
        return (
            keyed_docs,
            [rank_column],
            keyed_docs.select(rank_column, "text").toDF("doc_id", "text"),
        )
    keyed_docs = keyed_docs.withColumn(variant_column, F.xxhash64("text"))
    return (
        keyed_docs,
        [rank_column, variant_column],
        materialize(
            keyed_docs.select(rank_column, variant_column, "text")
            .toDF(*_KEYS, "text")
            .distinct()
        ),
    )


def _words(texts: list[bytes]) -> Words:
    return Words.of(
        map(bytes.split, texts), lambda words: map(xxh3_64_intdigest, words)
    )


def _hash_windows(words: Words, length: int) -> np.ndarray:
    """Return an odd hash for the window at each position, or 0 if the window extends past the end of its text."""
    return (words.windows(length) | np.uint64(1)) * words.inside(length)


def _hash_membership_mask(
    words: Words, hashes: np.ndarray, hash_lists: pa.ListArray
) -> np.ndarray:
    """Return a mask of the positions whose hash appears in their text's entry in ``hash_lists``."""
    text_indices = np.repeat(
        np.arange(len(hash_lists), dtype=np.uint64),
        hash_lists.value_lengths().fill_null(0).to_numpy(),
    )
    lookup_keys = combine_hashes(
        text_indices, hash_lists.flatten().to_numpy().view(np.uint64)
    )
    position_keys = combine_hashes(words.owner[: len(hashes)].view(np.uint64), hashes)
    return pc.is_in(pa.array(position_keys), pa.array(lookup_keys)).to_numpy(
        zero_copy_only=False
    ) & (hashes != 0)


def _merge_duplicate_windows(
    hashes: np.ndarray, check_hashes: np.ndarray, keys: Mapping[str, np.ndarray]
) -> pa.RecordBatch:
    """Deduplicate by window and text, flagging windows shared with a smaller id and with a larger id in the chunk."""
    rows = np.column_stack(
        [hashes.view(np.int64), check_hashes.view(np.int64), *keys.values()]
    )
    rows = rows[np.lexsort(rows.T[::-1])]
    rows = rows[np.diff(rows, axis=0, prepend=0).any(axis=1)]
    is_group_start = np.diff(rows[:, :2], axis=0, prepend=0).any(axis=1)
    ids = rows[:, 2]
    group_index = np.cumsum(is_group_start) - 1
    has_smaller_id = ids[is_group_start][group_index] < ids
    has_larger_id = ids[np.roll(is_group_start, -1)][group_index] > ids
    return pa.record_batch(
        [*rows.T, has_smaller_id, has_larger_id],
        ["name", "check", *keys, "follows", "leads"],
    )


def _with_first_last_ids(candidates: DataFrame) -> DataFrame:
    """Add each window's minimum (``first``) and maximum (``last``) id, for rows not already flagged by ``follows``."""
    id_aggs = {"first": F.min("doc_id"), "last": F.max("doc_id")}
    if "variant" in candidates.columns:
        # Texts sharing an id do not flag each other, so unflagged groups are unbounded. Spark can split a skewed join.
        candidates = materialize(candidates)
        id_ranges = candidates.groupBy("name", "check").agg(
            *[agg.alias(name) for name, agg in id_aggs.items()]
        )
        return join_group_summary(candidates, id_ranges, ["name", "check"])
    # Flagged rows get their own window partition to avoid skew. However common a passage is, its partition holds one
    # row per merged chunk of text.
    window_spec = Window.partitionBy(
        "name", "check", F.when(F.col("follows"), F.col("doc_id"))
    )
    return candidates.withColumns(
        {name: agg.over(window_spec) for name, agg in id_aggs.items()}
    )


@dataclass(frozen=True)
class WindowLevel:
    """One level of ``length``-word windows, with candidates derived from the ``shorter`` level's repeats, if any.

    An intermediate level tests only the anchors of the ``longer`` level's windows.
    """

    shorter: int | None
    length: int
    longer: int | None

    def candidates(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Generate candidate windows from a batch with key, ``text`` and ``repeats`` columns."""
        words = _words(batch["text"].to_pylist())
        hashes = _hash_windows(words, self.length)
        if self.shorter:
            anchors = rolling_reduce(
                _hash_windows(words, self.shorter),
                self.length - self.shorter + 1,
                np.minimum,
            )
            hashes *= _hash_membership_mask(words, anchors, batch["repeats"])
        if self.longer:
            # A longer window containing a non-candidate sub-window gets anchor 0 and is dropped too.
            hashes = rolling_reduce(hashes, self.longer - self.length + 1, np.minimum)
        is_run_start = (np.diff(hashes, prepend=np.uint64(0)) != 0) | (
            np.diff(words.owner[: len(hashes)], prepend=-1) != 0
        )
        positions = np.flatnonzero((hashes != 0) & is_run_start)
        check_hashes = (
            np.zeros(len(positions), np.uint64)
            if self.longer
            else words.windows(self.length, seed=2)[positions]
        )
        return _merge_duplicate_windows(
            hashes[positions],
            check_hashes,
            {
                key: batch[key].to_numpy()[words.owner[positions]]
                for key in _get_key_columns(batch)
            },
        )


def _repeats(
    level: WindowLevel,
    texts: DataFrame,
    previous_repeats: DataFrame | None,
    later_only: bool = False,
) -> DataFrame:
    """Return text keys and ``repeats``: hashes of windows shared with another id (a smaller id if ``later_only``)."""

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            level.candidates(batch[chunk])
            for batch in batches
            for chunk in iter_batch_slices(batch["text"], MERGED_BYTES)
        )

    keys = _get_key_columns(texts)
    candidate_texts = (
        texts.join(previous_repeats.hint("merge"), keys) if level.shorter else texts
    )
    bigint_fields = ", ".join(f"{name} bigint" for name in ("name", "check", *keys))
    candidates = candidate_texts.withColumn("text", text_bytes()).mapInArrow(
        generate_candidates, f"{bigint_fields}, follows boolean, leads boolean"
    )
    is_duplicate = (
        "follows OR first < doc_id"
        if later_only
        else "follows OR leads OR first < last"
    )
    return (
        _with_first_last_ids(candidates)
        .filter(is_duplicate)
        .groupBy(*keys)
        .agg(F.collect_list("name").alias("repeats"))
    )


def build_levels(window: int, shortest: int = MIN_LEVEL_LENGTH) -> list[WindowLevel]:
    """Build levels that double in length up to ``window``, e.g. 13, 25, 50. Halves of an odd length overlap by one."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    lengths = [window]
    while shortest <= (half := (lengths[0] + 1) // 2) < lengths[0]:
        lengths.insert(0, half)
    return [
        WindowLevel(*level_lengths)
        for level_lengths in zip([None, *lengths], lengths, [*lengths[1:], None])
    ]


def _remove_repeats(
    texts: list[bytes], repeats: pa.ListArray, window: int
) -> dict[str, object]:
    words = _words(texts)
    starts = np.flatnonzero(
        _hash_membership_mask(words, _hash_windows(words, window), repeats)
    )
    is_removed = words.covered(starts, starts + window)
    retained_words = (
        compress(text.split(), mask.tolist())
        for text, mask in zip(texts, np.split(~is_removed, words.starts[1:]))
    )
    return {
        "n_words": words.counts,
        "n_removed": segment_sums(is_removed, words.counts),
        "kept_text": [
            b" ".join(doc_words).decode(errors="replace")
            for doc_words in retained_words
        ],
    }


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW, shortest: int = MIN_LEVEL_LENGTH
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Adds ``n_words``, ``n_removed`` and ``kept_text`` (the remaining words joined by spaces). Duplicates are detected on
    the original input. Doubling stops at ``window``, because any longer duplicate is covered by windows of that length.
    All levels run in one query plan and reuse a single shuffle of the texts, and Spark skips the remaining levels once
    one produces no candidates.

    A null text has no words. Duplicates within a document, or between rows with the same id, are kept; each text under
    a shared id has its own list of repeats, so no single task receives them all. Rows with a null id are excluded from
    matching and keep all their words. Ids may be of any orderable type. Empty input gives empty output, the new columns
    overwrite input columns of the same name, and memory use for a very long text is proportional to its length.
    """
    levels = build_levels(window, shortest)
    repeats = None
    keyed_docs, keys, texts = _prepare_keyed_docs(docs)
    for level in levels:
        repeats = _repeats(level, texts, repeats, later_only=level.length == window)
    if "variant" in repeats.columns:
        # Joining against a materialized table lets Spark split a skewed partition of duplicate rows across tasks.
        repeats = materialize(repeats)

    repeats_column = unique_column_name(docs, "repeats")
    with_repeats = keyed_docs.join(
        repeats.toDF(*keys, repeats_column).hint("merge"), keys, "left"
    ).drop(*set(keys) - {"doc_id"})
    with_repeats = with_repeats.unionByName(
        docs.filter(F.col("doc_id").isNull()), allowMissingColumns=True
    )
    schema = "n_words bigint, n_removed bigint, kept_text string"
    return with_fields(
        with_repeats,
        map_texts(
            lambda *chunk: _remove_repeats(*chunk, window),
            schema,
            F.col(repeats_column),
        ),
    ).drop(repeats_column)


def longest_repeats(
    docs: DataFrame, window: int = WINDOW, shortest: int = MIN_LEVEL_LENGTH
) -> DataFrame:
    """Estimate each document's longest shared passage by repeated doubling, to distinguish quotations from full copies.

    Returns ``(doc_id, length)`` for documents that share at least ``window`` consecutive words with a document of a
    different id. The longest shared passage has at least ``length`` words and fewer than ``2 * length``.
    """
    *lower_levels, level = build_levels(window, shortest)
    keyed_docs, keys, candidate_texts = _prepare_keyed_docs(docs)
    repeats, level_results = None, []
    for lower_level in lower_levels:
        repeats = _repeats(lower_level, candidate_texts, repeats)
    while True:
        repeats = materialize(_repeats(level, candidate_texts, repeats))
        level_results.append(
            repeats.select(
                F.col("doc_id").alias("rank"), F.lit(level.length).alias("length")
            )
        )
        if repeats.isEmpty():
            break
        candidate_texts = materialize(
            candidate_texts.join(repeats, _get_key_columns(repeats), "left_semi")
        )
        level = WindowLevel(level.length, 2 * level.length, None)
    max_lengths = (
        reduce(DataFrame.union, level_results)
        .groupBy("rank")
        .agg(F.max("length").alias("length"))
    )
    return (
        keyed_docs.select("doc_id", F.col(keys[0]).alias("rank"))
        .distinct()
        .join(max_lengths, "rank")
        .drop("rank")
    )
