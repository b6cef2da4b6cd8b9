"""Byte-level BPE encoding, using a speculate-and-verify strategy, and decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes.
Each word is therefore tokenized by greedy longest match, all adjacent pairs are validated in one vectorized pass, and
only words with an invalid pair fall back to rank-ordered merging. Repeated words in a batch are encoded once, and
each worker keeps a bounded cache of short words across batches.

No shuffle is required, and only the vocabulary is broadcast.
"""

import heapq
import json
import re
from collections.abc import Mapping, Sequence
from itertools import count
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import text_bytes
from tallyworks.llm.columns import with_fields
from tallyworks.llm.pretokens import split_words
from tallyworks.llm.ragged import Ragged, map_chunks, sizes_to_offsets
from tallyworks.llm.sharing import share
from tallyworks.llm.word_memory import WordTokenCache

# Words up to this many bytes use vectorized merging, one merge per word per step. Longer words use a heap.
SHORT_WORD_LENGTH = 64
# Bytes stored unescaped in a vocabulary file. The remaining bytes map, in order, to code points starting at 256.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_NO_TOKEN = -1
_NO_MERGE_RANK = 2**31


def _check_supported(spec: Mapping) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    boundary_rules = ("single_word", "lstrip", "rstrip")
    checks = {
        "another model than BPE": model.get("type", "BPE") != "BPE",
        "a normaliser": spec.get("normalizer"),
        "another way of splitting words": pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", 1),
        "a prefix space": pre_tokenizer.get("add_prefix_space"),
        "added tokens with rules for their edges": any(
            token[rule] for token in spec["added_tokens"] for rule in boundary_rules
        ),
        **{name: model.get(name) for name in unsupported_options},
    }
    if unsupported := [name for name, present in checks.items() if present]:
        raise ValueError(
            f"only plain byte-level BPE is supported, and this tokenizer has {', '.join(unsupported)}"
        )


class BytePairs:
    """A byte-level BPE vocabulary, holding the id-to-bytes mapping, the ranked merges and a token trie."""

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special: Mapping[str, int] | None = None,
    ) -> None:
        self.special = dict(special or {})
        bytes_by_id = {token_id: token for token, token_id in ids.items()}
        bytes_by_id |= {
            token_id: name.encode() for name, token_id in self.special.items()
        }
        self.spellings = Ragged.of_bytes(
            [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]
        )
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)])

        left, right, self._made = (
            np.array([(ids[a], ids[b], ids[a + b]) for a, b in merges], int)
            .reshape(-1, 3)
            .T
        )
        self._merges = pd.Index(left * len(self.spellings) + right)
        self._rank, self._left, self._right = np.full((3, len(self.spellings)), -1)
        ranks = np.arange(len(merges))
        self._rank[self._made], self._left[self._made], self._right[self._made] = (
            ranks,
            left,
            right,
        )
        if (self._rank[self._made] != ranks).any() or (
            np.maximum(self._rank[left], self._rank[right]) >= ranks
        ).any():
            raise ValueError(
                "every token must come from one merge, which ranks after the merges of its parts"
            )

        # Exclude unreachable tokens, whose own bytes would be merged differently, from greedy matching.
        reachable = set(self._byte_ids.tolist())
        for token in self._made[self.compatible(left, right, ranks)].tolist():
            if self._left[token] in reachable and self._right[token] in reachable:
                reachable.add(token)
        self._edges, self._token_at = _build_trie(
            {bytes_by_id[token]: token for token in reachable}
        )
        self._memory = WordTokenCache()

    @classmethod
    def load(cls, path: str) -> "BytePairs":
        """Load a ``tokenizers`` JSON file, ignoring its truncation, padding and post-processing settings."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(spec)
        byte_decoder = dict(
            enumerate((byte for byte in range(256) if byte not in PRINTABLE_BYTES), 256)
        )

        def to_bytes(entry: str) -> bytes:
            return entry.translate(byte_decoder).encode("latin-1")

        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        ids = {
            to_bytes(entry): token_id
            for entry, token_id in spec["model"]["vocab"].items()
            if entry not in special
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        return cls(
            ids, [(to_bytes(left), to_bytes(right)) for left, right in pairs], special
        )

    def encode(self, texts: Sequence[str], special: bool = True) -> Ragged:
        """Encode each text as token ids. Special tokens are treated as plain text if ``special`` is false."""
        if not (special and self.special):
            return self._memory.encode(*split_words(texts), self.encode_words)

        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, sorted(self.special, key=len, reverse=True)))})"
        )
        split_texts = [special_pattern.split(text) for text in texts]
        encoded = self.encode(
            [segment for parts in split_texts for segment in parts[::2]], special=False
        )
        segment_offsets = sizes_to_offsets([len(parts[::2]) for parts in split_texts])
        special_ids = [
            self.special[name] for parts in split_texts for name in parts[1::2]
        ]
        ids = np.insert(
            encoded.values, np.delete(encoded.offsets, segment_offsets), special_ids
        )
        return Ragged(
            ids,
            encoded.offsets[segment_offsets]
            + segment_offsets
            - np.arange(len(segment_offsets)),
        )

    def decode(self, ids: Ragged) -> Ragged:
        """Decode each row of token ids to bytes, skipping out-of-vocabulary ids."""
        return ids.keep(
            (ids.values >= 0) & (ids.values < len(self.spellings))
        ).replaced_by(self.spellings)

    def encode_words(self, words: Ragged) -> Ragged:
        """Encode each word as token ids. Words must be non-empty."""
        tokens = self.propose(words)
        word_indices = words.owner
        positions = np.flatnonzero(tokens != _NO_TOKEN)
        pairs = np.flatnonzero(
            word_indices[positions[:-1]] == word_indices[positions[1:]]
        )
        is_valid = self.compatible(
            tokens[positions[pairs]],
            tokens[positions[pairs + 1]],
            np.full(len(pairs), _NO_MERGE_RANK),
        )
        needs_fallback = np.zeros(len(words), bool)
        needs_fallback[word_indices[positions[pairs[~is_valid]]]] = True

        tokens = np.where(
            needs_fallback[word_indices], self._byte_ids[words.values], tokens
        )
        is_short = words.sizes <= SHORT_WORD_LENGTH
        self._merge_side_by_side(
            tokens,
            word_indices,
            np.flatnonzero((needs_fallback & is_short)[word_indices]),
        )
        for word_index in np.flatnonzero(needs_fallback & ~is_short):
            self._merge_by_heap(
                tokens[words.offsets[word_index] : words.offsets[word_index + 1]]
            )
        return Ragged(tokens.astype(np.int32), words.offsets).keep(tokens != _NO_TOKEN)

    def propose(self, words: Ragged) -> np.ndarray:
        """Tokenize left to right by greedy longest match, returning the token starting at each byte, or -1 if none."""
        longest_match = np.full(len(words.values), _NO_TOKEN)
        ends = words.offsets[1:][words.owner]
        start = np.arange(len(longest_match))
        node = np.zeros(len(longest_match), int)
        for depth in count():
            node = self._edges.get_indexer(node * 256 + words.values[start + depth]) + 1
            token = self._token_at[node]
            longest_match[start[token != _NO_TOKEN]] = token[token != _NO_TOKEN]
            active = (node > 0) & (start + depth + 1 < ends[start])
            if not active.any():
                break
            start, node = start[active], node[active]

        tokens = np.full(len(longest_match), _NO_TOKEN)
        lengths = self.spellings.sizes
        start = words.offsets[:-1]
        while len(start):
            tokens[start] = longest_match[start]
            next_start = start + lengths[longest_match[start]]
            start = next_start[next_start < ends[start]]
        return tokens

    def compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Return a mask of token pairs whose boundary is not crossed by any merge ranked below ``rank_limit``.

        Merges are undone in reverse order. At each step, the subtokens on either side of the boundary must not have
        a merge that precedes the one just undone. For equal ranks, the leftmost merge takes priority.
        """
        is_valid = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        while len(pair_indices):
            crosses_boundary = self._rank_of(left, right) < rank_limit
            is_valid[pair_indices[crosses_boundary]] = False
            active = ~crosses_boundary & (
                np.maximum(self._rank[left], self._rank[right]) >= 0
            )
            pair_indices = pair_indices[active]
            left = left[active]
            right = right[active]
            left_is_later = self._rank[left] > self._rank[right]
            rank_limit = np.where(
                left_is_later, self._rank[left], self._rank[right] + 1
            )
            left = np.where(left_is_later, self._right[left], left)
            right = np.where(left_is_later, right, self._left[right])
        return is_valid

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._merges.get_indexer(left * len(self.spellings) + right)
        return np.where(ranks < 0, _NO_MERGE_RANK, ranks)

    def _merge_side_by_side(
        self, tokens: np.ndarray, word_indices: np.ndarray, positions: np.ndarray
    ) -> None:
        """Merge the tokens at ``positions`` in place, applying each word's leftmost lowest-rank merge per step."""
        while len(positions):
            word_starts = np.flatnonzero(np.diff(word_indices[positions], prepend=-1))
            ranks = self._rank_of(tokens[positions], np.roll(tokens[positions], -1))
            ranks[word_starts - 1] = _NO_MERGE_RANK
            min_ranks, min_indices = np.divmod(
                np.minimum.reduceat(
                    ranks * len(ranks) + np.arange(len(ranks)), word_starts
                ),
                len(ranks),
            )
            active = min_ranks < _NO_MERGE_RANK
            (
                tokens[positions[min_indices[active]]],
                tokens[positions[min_indices[active] + 1]],
            ) = (self._made[min_ranks[active]], _NO_TOKEN)
            positions = positions[
                np.repeat(active, np.diff(word_starts, append=len(positions)))
                & (tokens[positions] != _NO_TOKEN)
            ]

    def _merge_by_heap(self, word: np.ndarray) -> None:
        """Merge one word's tokens in place in ``O(n log n)`` time."""
        tokens = [*word.tolist(), _NO_TOKEN]
        vocab_size = len(self.spellings)
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))
        ranks = self._rank_of(word[:-1], word[1:]).tolist()
        heap = sorted(
            (rank, pos, *tokens[pos : pos + 2])
            for pos, rank in enumerate(ranks)
            if rank < _NO_MERGE_RANK
        )
        while heap:
            rank, pos, left, right = heapq.heappop(heap)
            if (tokens[pos], tokens[next_pos[pos]]) != (left, right):
                continue
            tokens[pos], tokens[next_pos[pos]] = int(self._made[rank]), _NO_TOKEN
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for start in (prev_pos[pos], pos):
                left = tokens[start]
                right = tokens[next_pos[start]] if start >= 0 else _NO_TOKEN
                if right != _NO_TOKEN and left * vocab_size + right in self._merges:
                    heapq.heappush(
                        heap,
                        (
                            self._merges.get_loc(left * vocab_size + right),
                            start,
                            left,
                            right,
                        ),
                    )
        word[:] = tokens[:-1]


def _build_trie(tokens: Mapping[bytes, int]) -> tuple[pd.Index, np.ndarray]:
    """Return the trie edges, keyed by ``node * 256 + byte``, and node tokens. Edge ``i`` leads to node ``i + 1``."""
    edges, token_by_node = {}, {}
    for token_bytes, token_id in tokens.items():
        node = 0
        for byte in token_bytes:
            node = edges.setdefault(node * 256 + byte, len(edges) + 1)
        token_by_node[node] = token_id
    return pd.Index(list(edges)), np.array(
        [token_by_node.get(node, _NO_TOKEN) for node in range(len(edges) + 1)]
    )


def decode_utf8(texts: pa.Array) -> list[str]:
    """Decode byte strings as UTF-8, replacing invalid sequences with U+FFFD."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def encode_texts(
    docs: DataFrame, vocabulary: BytePairs, special: bool = True
) -> DataFrame:
    """Add untruncated ``token_ids`` for each text, matching ``tokenizers`` with ``add_special_tokens=False``.

    Special tokens in the text map to their ids, or are treated as plain text if ``special`` is false. Null or empty
    text produces no ids, and invalid UTF-8 is read as U+FFFD. Rows are encoded independently, so duplicates are
    preserved and empty input produces empty output. An existing ``token_ids`` column is overwritten. Memory use is
    linear and runtime is near-linear in text length, even for very long words.
    """
    broadcast_vocab = share(docs.sparkSession, vocabulary)

    def encode_batch(texts: pa.Array) -> dict[str, pa.Array]:
        return {
            "token_ids": broadcast_vocab.value.encode(
                decode_utf8(texts), special
            ).lists()
        }

    return with_fields(
        docs, map_chunks(encode_batch, "token_ids array<int>", text_bytes())
    )


def decode_tokens(
    encoded_df: DataFrame, vocabulary: BytePairs, skip_special: bool = False
) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, overwriting any existing column of that name.

    A null or empty list decodes to an empty string. Null and unknown ids are skipped, and incomplete UTF-8 sequences
    become U+FFFD. As in ``encode_texts``, rows are processed independently.
    """
    broadcast_vocab = share(encoded_df.sparkSession, vocabulary)
    skipped_ids = list(vocabulary.special.values()) if skip_special else []

    def decode_batch(id_lists: pa.Array) -> dict[str, list[str]]:
        ids = Ragged.of_lists(id_lists)
        return {
            "decoded": decode_utf8(
                broadcast_vocab.value.decode(
                    ids.keep(~np.isin(ids.values, skipped_ids))
                ).strings()
            )
        }

    return with_fields(
        encoded_df, map_chunks(decode_batch, "decoded string", F.col("token_ids"))
    )
