"""Token alignment between two tokenizers, for example to transfer labels or logits from one to the other.

Tokens with overlapping byte spans form a group, so a group ends at each token boundary shared by both tokenizers.
Groups are found by pointer jumping: each token points to the last overlapping token from the other tokenizer, and
pointer doubling reaches the group's last token in O(log n) steps. The pair of tokens that ends a group is a link.
Link counts over a corpus show how the ids of one vocabulary map to those of the other.

Texts are never shuffled. Only the id pair counts are, after partial aggregation within each task.
"""

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyworks.llm.batches import text_bytes
from tallyworks.llm.byte_pairs import BytePairs, decode_utf8
from tallyworks.llm.columns import with_fields
from tallyworks.llm.ragged import Ragged, map_chunks, sizes_to_offsets
from tallyworks.llm.sharing import share
from tallyworks.llm.word_memory import WordTokenCache
from tallyworks.plans.bounded import RowLimitExceededError

# One token of a link is always a suffix of the other. Regardless of corpus size, the number of distinct links is thus
# at most twice the total bytes of both vocabularies: about a million for 80,000 tokens.
MAX_LINKED_PAIRS = 16_000_000
ID_BITS = 32
# SentencePiece's whitespace marker.
SPACE_MARK = "▁"

COLUMN_TYPES = {
    **dict.fromkeys(("n_a", "n_b", "n_groups"), "bigint"),
    **dict.fromkeys(("a_ids", "b_ids", "a_groups", "b_groups"), "array<int>"),
    "links": "array<bigint>",
    "groups": "string",
}


def _split_words_with_spaces(texts: Sequence[str]) -> tuple[Ragged, np.ndarray]:
    """Prefix each text with a space and return its words, including leading spaces, and the per-text word offsets.

    A single trailing space stays with the last word, because SentencePiece cannot encode it on its own.
    """
    prefixed = Ragged.of_bytes([f" {text}".encode() if text else b"" for text in texts])
    is_space = prefixed.values == ord(" ")
    is_boundary = np.zeros(len(prefixed.values) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[prefixed.offsets - 1] = False
    is_boundary[prefixed.offsets] = True
    word_starts = np.flatnonzero(is_boundary)
    return Ragged(prefixed.values, word_starts), np.searchsorted(
        word_starts, prefixed.offsets
    )


class SentencePieceVocabulary:
    """A SentencePiece model with a mapping from token ids to bytes."""

    def __init__(self, path: str) -> None:
        self._model = SentencePieceProcessor(model_file=path)
        self.spellings = Ragged.of_bytes(
            [
                self._spelling(token_id)
                for token_id in range(self._model.get_piece_size())
            ]
        )
        self._spans_words = any(
            b" " in piece.lstrip(b" ") for piece in self.spellings.strings().to_pylist()
        )
        self._memory = WordTokenCache()

    def encode(self, texts: Sequence[str]) -> Ragged:
        """Encode each text as token ids. Results are cached per word unless any piece spans a word boundary."""
        return (
            self._ids(texts)
            if self._spans_words
            else self._memory.encode(*_split_words_with_spaces(texts), self._word_ids)
        )

    def _word_ids(self, words: Ragged) -> Ragged:
        # Strip the leading space, because the model adds it back.
        return self._ids([word[1:] for word in words.strings().to_pylist()])

    def _ids(self, texts: Sequence[str | bytes]) -> Ragged:
        ids = self._model.encode(list(texts), num_threads=1)
        offsets = sizes_to_offsets([len(row) for row in ids])
        return Ragged(
            np.fromiter(chain.from_iterable(ids), np.int32, offsets[-1]), offsets
        )

    def _spelling(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if self._model.is_byte(token_id)
            else piece.replace(SPACE_MARK, " ").encode()
        )


def assign_token_groups(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign a zero-based group to each token in two tokenizations of the same bytes, given the token end offsets."""
    a_to_b = np.searchsorted(b_ends, a_ends)
    b_to_a = np.searchsorted(a_ends, b_ends)
    # The two tokens that end a group would form a cycle, so the A token points to itself instead.
    is_terminal = b_ends[a_to_b] == a_ends
    successor = np.concatenate(
        [np.where(is_terminal, np.arange(len(a_ends)), len(a_ends) + a_to_b), b_to_a]
    )
    active = np.arange(len(successor))
    while len(active):
        targets = successor[active]
        successor[active] = successor[targets]
        active = active[successor[active] != targets]
    groups = (np.cumsum(is_terminal) - 1)[successor]
    return groups[: len(a_ends)], groups[len(a_ends) :]


def _is_group_end(groups: np.ndarray) -> np.ndarray:
    return np.diff(groups, append=-1) != 0


def _join_segments(
    texts: pa.Array, offsets: np.ndarray, separator: str | bytes
) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), texts), separator
    )


def _decode_to_bytes(ids: Ragged, token_bytes: Ragged) -> pa.Array:
    """Decode each row of token ids to bytes."""
    return _join_segments(token_bytes.strings().take(ids.values), ids.offsets, b"")


def _format_group_ids(ids: np.ndarray, groups: np.ndarray) -> pa.Array:
    """Format one tokenizer's ids as a comma-separated string per group."""
    return _join_segments(
        pa.array(ids).cast(pa.string()), sizes_to_offsets(np.bincount(groups)), ","
    )


def _align(
    texts: Sequence[str], tokenizer_a: BytePairs, tokenizer_b: SentencePieceVocabulary
) -> dict[str, object]:
    prefixed = [f" {text}" if text else "" for text in texts]
    a_ids = tokenizer_a.encode(prefixed, special=False)
    b_ids = tokenizer_b.encode(texts)
    expected = pa.array(prefixed, pa.binary())
    decoded = _decode_to_bytes(a_ids, tokenizer_a.spellings), _decode_to_bytes(
        b_ids, tokenizer_b.spellings
    )
    is_lossless = pc.and_(*[pc.equal(actual, expected) for actual in decoded]).to_numpy(
        zero_copy_only=False
    )
    a_ids = a_ids.keep(is_lossless[a_ids.owner])
    b_ids = b_ids.keep(is_lossless[b_ids.owner])

    a_ends = tokenizer_a.spellings.sizes[a_ids.values].cumsum()
    b_ends = tokenizer_b.spellings.sizes[b_ids.values].cumsum()
    a_groups, b_groups = assign_token_groups(a_ends, b_ends)
    last_a = a_ids.keep(_is_group_end(a_groups))
    last_b = b_ids.keep(_is_group_end(b_groups))
    group_strings = pc.binary_join_element_wise(
        _format_group_ids(a_ids.values, a_groups),
        _format_group_ids(b_ids.values, b_groups),
        "|",
    )
    return {
        "n_a": a_ids.sizes,
        "n_b": b_ids.sizes,
        "n_groups": last_a.sizes,
        "a_ids": a_ids.lists(),
        "b_ids": b_ids.lists(),
        "a_groups": Ragged(
            a_groups - last_a.offsets[a_ids.owner], a_ids.offsets
        ).lists(),
        "b_groups": Ragged(
            b_groups - last_b.offsets[b_ids.owner], b_ids.offsets
        ).lists(),
        "links": Ragged(
            last_a.values.astype(np.int64) << ID_BITS | last_b.values, last_a.offsets
        ).lists(),
        "groups": _join_segments(group_strings, last_a.offsets, ";"),
    }


def align_tokenizers(
    docs: DataFrame,
    tokenizer_a: BytePairs,
    tokenizer_b: SentencePieceVocabulary,
    columns: Sequence[str] = tuple(COLUMN_TYPES),
) -> DataFrame:
    """Encode each full text with both tokenizers and group the tokens that cover the same bytes.

    ``columns`` selects the outputs: the counts ``n_a``, ``n_b`` and ``n_groups``; ``a_ids`` and ``b_ids``; each token's
    zero-based group in ``a_groups`` and ``b_groups``; ``links``, packed as each group's last A id * 2**32 + its last
    B id; and ``groups``, a string of decimal ids such as ``a1,a2|b1;a3|b2,b3``. Outputs overwrite input columns of the
    same name. SentencePiece prefixes each text with a space, so one is added for ``tokenizer_a`` too. Special token
    strings are treated as plain text.

    A text yields no tokens if it is null, empty, or does not round-trip byte for byte through both tokenizers. Rows
    are aligned independently, so duplicates are preserved and empty input gives empty output. Memory use for a very
    long text is proportional to its length.
    """
    shared_tokenizers = share(docs.sparkSession, (tokenizer_a, tokenizer_b))
    schema = ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in columns)
    return with_fields(
        docs,
        map_chunks(
            lambda texts: _align(decode_utf8(texts), *shared_tokenizers.value),
            schema,
            text_bytes(),
        ),
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """Count links per ``a_id`` and ``b_id`` pair across all rows, including duplicate rows."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").count()
    return counts.selectExpr(
        f"int(link div {2**ID_BITS}) AS a_id",
        f"int(link % {2**ID_BITS}) AS b_id",
        "count",
    )


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Score each row's ``links`` by frequency, using ``counts`` from ``count_links`` on this or another corpus.

    Adds ``n_best``, the number of links with the highest count for their B id (including ties), and ``count_sum``, the
    sum of the link counts. Both overwrite input columns of the same name. They are 0 for rows without links, and
    links missing from ``counts`` contribute to neither.
    """
    counts_pdf = counts.limit(MAX_LINKED_PAIRS + 1).toArrow().to_pandas()
    if len(counts_pdf) > MAX_LINKED_PAIRS:
        raise RowLimitExceededError(
            f"more than {MAX_LINKED_PAIRS:,} pairs of linked ids"
        )
    link_index = pd.Index(
        counts_pdf["a_id"].to_numpy(np.int64) << ID_BITS
        | counts_pdf["b_id"].to_numpy(np.int64)
    )
    is_best = counts_pdf["count"] == counts_pdf.groupby("b_id")["count"].transform(
        "max"
    )
    # Append a row of zeros for unknown links, which get_indexer maps to -1.
    link_stats = np.vstack(
        [np.column_stack([is_best, counts_pdf["count"]]), [0, 0]]
    ).astype(np.int64)
    broadcast_lookup = aligned.sparkSession.sparkContext.broadcast(
        (link_index, link_stats)
    )

    def score_chunk(link_lists: pa.Array) -> dict[str, np.ndarray]:
        (index, stats), links = broadcast_lookup.value, Ragged.of_lists(link_lists)
        chunk_stats = stats[index.get_indexer(links.values)].T
        return {
            name: Ragged(values, links.offsets).sums()
            for name, values in zip(("n_best", "count_sum"), chunk_stats)
        }

    return with_fields(
        aligned,
        map_chunks(score_chunk, "n_best bigint, count_sum bigint", F.col("links")),
    )
