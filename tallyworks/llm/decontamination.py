"""Detection and removal of benchmark contamination in training text.

The benchmark's word n-grams are broadcast as a hash set. Tasks look up every training n-gram in it and verify each
match word for word, so the corpus is read once and never shuffled. A benchmark too large for one broadcast is split
into shards, each requiring a separate corpus scan.

Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.draws import choice
from tallyworks.llm.batches import Words, code_points, expand_ranges, map_texts
from tallyworks.llm.columns import let, unique_column_name, text_or_empty, with_fields
from tallyworks.llm.spans import running_max_end, replace_spans
from tallyworks.plans.lineage import materialize

WINDOW = 13
MAX_BROADCAST_WORDS = 1_000_000
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_PASSAGES_SCHEMA = (
    "array<struct<start: int, end: int, words: struct<start: int, end: int>>>"
)
_SLOTS_PER_GRAM = 16


@dataclass(frozen=True)
class GramSet:
    """The distinct n-grams of benchmark items, sorted by hash.

    ``grams`` stores each n-gram as 1-based word ids, zero-padded. The items containing n-gram ``g`` are
    ``holders[bounds[g]:bounds[g + 1]]``. ``slots`` is a bitmap over the low hash bits that rejects most non-matches.
    """

    vocabulary: dict[bytes, int]
    item_ids: Sequence[str | None]
    lengths: list[int]
    slots: np.ndarray
    hashes: np.ndarray
    grams: np.ndarray
    bounds: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(
        cls, item_ids: Sequence[str | None], texts: Sequence[bytes], window: int
    ) -> "GramSet":
        """Build the n-gram set. An item shorter than ``window`` is indexed as a single n-gram of its own length."""
        items = [text.translate(_NORMALISATION_TABLE).split() for text in texts]
        vocabulary = {
            word: word_id
            for word_id, word in enumerate(dict.fromkeys(chain.from_iterable(items)), 1)
        }
        words = Words.of(items, lambda item: map(vocabulary.get, item))
        item_ngram_lengths = np.clip(words.counts, 1, window)
        item_indices, starts = expand_ranges(
            words.starts, words.starts + words.counts - item_ngram_lengths + 1
        )

        lengths = np.unique(item_ngram_lengths[item_indices]).tolist()
        hashes = np.zeros(len(starts), np.uint64)
        ngrams = np.zeros((len(starts), window), np.uint32)
        for length in lengths:
            mask = item_ngram_lengths[item_indices] == length
            hashes[mask] = words.windows(length)[starts[mask]]
            ngrams[mask] = _encode_ngrams(words, starts[mask], length, window)

        order = np.argsort(hashes)
        hashes, ngrams = hashes[order], ngrams[order]
        unique_indices = np.flatnonzero(
            np.diff(ngrams, axis=0, prepend=np.uint32(0)).any(axis=1)
        )
        bitmap = np.zeros(
            1 << (_SLOTS_PER_GRAM * len(unique_indices)).bit_length(), bool
        )
        bitmap[hashes & (len(bitmap) - 1)] = True
        offsets = np.append(unique_indices, len(order))
        return cls(
            vocabulary,
            item_ids,
            lengths,
            bitmap,
            hashes[unique_indices],
            ngrams[unique_indices],
            offsets,
            item_indices[order],
        )

    def occurrences(self, words: Words, length: int) -> np.ndarray:
        """Return ``(start, stop, ngram_id)`` rows for verified n-gram matches of the given length."""
        hashes = words.windows(length)
        starts = np.flatnonzero(
            self.slots[hashes & (len(self.slots) - 1)] & words.inside(length)
        )
        hash_bounds = [
            np.searchsorted(self.hashes, hashes[starts], side)
            for side in ("left", "right")
        ]
        candidates, ngram_ids = expand_ranges(*hash_bounds)
        is_match = (
            _encode_ngrams(words, starts[candidates], length, self.grams.shape[1])
            == self.grams[ngram_ids]
        ).all(axis=1)
        return np.column_stack(
            [starts[candidates], starts[candidates] + length, ngram_ids]
        )[is_match]

    def scan(self, texts: list[bytes]) -> dict[str, Sequence]:
        """Return each text's word count, matching benchmark item ids and matched passages."""
        normalised = [text.translate(_NORMALISATION_TABLE) for text in texts]
        words = Words.of(
            map(bytes.split, normalised),
            lambda text: map(self.vocabulary.get, text, repeat(0)),
        )
        matches = np.vstack(
            [
                np.empty((0, 3), int),
                *[self.occurrences(words, length) for length in self.lengths],
            ]
        )
        start, stop, ngram_ids = matches[np.argsort(matches[:, 0])].T
        covered = words.covered(start, stop)
        doc_starts = words.starts

        items = [[]] * len(texts)
        passages = [[]] * len(texts)
        doc_indices, match_offsets = np.unique(words.owner[start], return_index=True)
        for doc_index, doc_ngram_ids in zip(
            doc_indices, map(np.unique, np.split(ngram_ids, match_offsets[1:]))
        ):
            item_indices = self.holders[
                expand_ranges(
                    self.bounds[doc_ngram_ids], self.bounds[doc_ngram_ids + 1]
                )[1]
            ]
            items[doc_index] = [
                self.item_ids[item_index] for item_index in np.unique(item_indices)
            ]
            passages[doc_index] = _find_covered_passages(
                normalised[doc_index],
                covered[doc_starts[doc_index] :][: words.counts[doc_index]],
            )
        return {"n_words": words.counts, "items": items, "passages": passages}


def _encode_ngrams(
    words: Words, starts: np.ndarray, length: int, width: int
) -> np.ndarray:
    ngrams = np.zeros((len(starts), width), np.uint32)
    for offset in range(length):
        ngrams[:, offset] = words.codes[starts + offset]
    return ngrams


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return a ``(start, stop)`` row for each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def _find_covered_passages(normalised: bytes, covered: np.ndarray) -> list[tuple]:
    """Return each run of covered words in a text as a code point range and a word range."""
    word_spans = _find_true_runs(
        code_points([normalised.decode(errors="replace")]) != ord(" ")
    )
    return [
        (word_spans[start, 0], word_spans[stop - 1, 1], (start, stop))
        for start, stop in _find_true_runs(covered)
    ]


def _scan_with_broadcast(items: DataFrame, window: int) -> Column:
    """Broadcast the n-grams of a bounded set of items, and scan the ``text`` column for them."""
    table = items.select("item_id", F.col("text").cast("binary")).toArrow()
    gram_set = GramSet.of(
        table["item_id"].to_pylist(), table["text"].to_pylist(), window
    )
    broadcast_ngrams = items.sparkSession.sparkContext.broadcast(vars(gram_set))
    schema = f"n_words bigint, items array<string>, passages {_PASSAGES_SCHEMA}"
    return map_texts(
        lambda texts: GramSet(**broadcast_ngrams.value).scan(texts), schema
    )


def _scan_in_shards(
    docs: DataFrame, items: DataFrame, window: int, num_shards: int
) -> DataFrame:
    """Scan for one benchmark shard at a time, materialize only the matches, and join them back on the text hash."""
    join_key = unique_column_name(docs, "digest")
    text_hash = F.sha2(text_or_empty(), 256)
    shard_matches = []
    for shard in range(1, num_shards + 1):
        scan_col = _scan_with_broadcast(
            items.filter(choice(num_shards, "shard", "item_id", "text") == shard),
            window,
        )
        matched_df = with_fields(docs.select("text"), scan_col).filter(
            F.size("passages") > 0
        )
        shard_matches.append(
            materialize(
                matched_df.select(
                    text_hash.alias(join_key), "items", "passages"
                ).distinct()
            )
        )
    array_cols = ("items", "passages")
    merged_df = (
        reduce(DataFrame.union, shard_matches)
        .groupBy(join_key)
        .agg(*[F.flatten(F.collect_list(c)).alias(c) for c in array_cols])
    )
    joined_df = (
        docs.drop(*array_cols)
        .withColumn(join_key, text_hash)
        .join(materialize(merged_df), join_key, "left")
        .drop(join_key)
    )
    n_words = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")
    return joined_df.withColumns(
        {
            "n_words": n_words,
            **{name: F.coalesce(name, F.array()) for name in array_cols},
        }
    )


def _count_covered_words(ranges: Column) -> Column:
    """Count the words in the union of ``ranges``, which must be sorted by start and may overlap."""

    def count_new_words(span: Column, prev_max_end: Column) -> Column:
        return F.greatest(
            span["end"] - F.greatest(span["start"], prev_max_end), F.lit(0)
        )

    return F.aggregate(
        F.zip_with(ranges, running_max_end(ranges), count_new_words),
        F.lit(0),
        lambda acc, x: acc + x,
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_percent: float = 5,
    broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Add columns describing the overlap between each ``text`` and the ``benchmark`` table of ``(item_id, text)``.

    A word matches if it is part of ``window`` consecutive words shared with an item, or of an entire shorter item.
    The new columns are ``n_words``, ``n_hit`` (matched word count), ``items`` (matching item ids as sorted strings),
    ``passages`` (matched spans) and ``contaminated``, which is true if at least one word and at least ``min_percent``
    percent of words match. Each broadcast is limited to roughly ``broadcast_words`` benchmark words.

    Null text in either input is treated as empty. Items with the same id count as one, and items with a null id produce
    matches but are omitted from ``items``. Documents are processed independently, and an empty benchmark matches
    nothing. Empty input produces empty output, existing columns with the same names are overwritten, and memory use is
    linear in text length.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    benchmark_size = (
        items.agg(F.sum(F.regexp_count("text", F.lit(WORD_PATTERN)) + 1)).first()[0]
        or 0
    )
    if benchmark_size <= broadcast_words:
        scanned_df = with_fields(docs, _scan_with_broadcast(items, window))
    else:
        scanned_df = _scan_in_shards(
            docs,
            materialize(items),
            window,
            math.ceil(benchmark_size / broadcast_words),
        )
    item_ids = F.array_sort(F.array_distinct(F.array_compact("items")))
    scanned_df = scanned_df.withColumns(
        {"items": item_ids, "passages": F.sort_array("passages")}
    )
    scanned_df = scanned_df.withColumn(
        "n_hit", let(F.col("passages.words"), _count_covered_words).cast("bigint")
    )
    meets_threshold = 100 * F.col("n_hit") >= min_percent * F.col("n_words")
    return scanned_df.withColumn("contaminated", (F.col("n_hit") > 0) & meets_threshold)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, remove: str = "documents", **options: float
) -> DataFrame:
    """Drop contaminated ``"documents"`` or remove matched ``"spans"`` from every text, preserving the input columns.

    See ``find_contamination`` for options and edge cases.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    scanned_df = find_contamination(
        docs.select("text", F.struct("*").alias("row")), benchmark, **options
    )
    if remove == "documents":
        return scanned_df.filter("NOT contaminated").select("row.*")
    cleaned_text = replace_spans(F.col("text"), F.col("passages"), "")
    return scanned_df.select(
        F.col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")
