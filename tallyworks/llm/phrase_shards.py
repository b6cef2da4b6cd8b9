"""Split a corpus into indexed shards of bounded size, stored one per row, without shuffling any text."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyworks.llm.batches import combine_hashes, text_bytes
from tallyworks.llm.fm_index import SEPARATOR, FmIndex
from tallyworks.llm.ragged import Ragged, sizes_to_offsets
from tallyworks.plans.lineage import materialize

# Segment delimiters end a text segment; blanks only end a word.
SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
BLANKS = b" \t"

_IS_SEGMENT_DELIMITER = np.isin(np.arange(256), list(SEGMENT_DELIMITERS))
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(SEGMENT_DELIMITERS + BLANKS))


def _serialise_table(table: pa.Table, encodings: dict[str, str]) -> bytes:
    sink = pa.BufferOutputStream()
    dictionary_columns = [name for name in table.column_names if name not in encodings]
    pq.write_table(
        table,
        sink,
        compression="zstd",
        use_dictionary=dictionary_columns,
        column_encoding=encodings,
    )
    return sink.getvalue().to_pybytes()


def _deserialise_table(parquet_bytes: bytes) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(parquet_bytes)).read(use_threads=False)


def _hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh64_intdigest, strings.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(strings),
    )


@dataclass(frozen=True)
class Shard:
    """An FM-index over a set of texts, with its vocabulary. Each token ID maps to a distinct (group, word) pair."""

    index: FmIndex
    groups: pa.Array
    words: pa.Array

    @classmethod
    def of_texts(
        cls, groups: Sequence[bytes], texts: Sequence[bytes], depth: int
    ) -> "Shard":
        """Build a shard by lowercasing ASCII letters, splitting texts into segments and words, and indexing them."""
        data = np.frombuffer(b"\n".join(texts).lower(), np.uint8)
        word_mask = _IS_WORD_BYTE[data]
        starts, ends = (
            np.flatnonzero(np.diff(word_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        encoded_words = (
            Ragged(data[word_mask], sizes_to_offsets(ends - starts))
            .strings()
            .dictionary_encode()
        )
        encoded_groups = pa.array(groups, pa.binary()).dictionary_encode()
        words_per_text = np.diff(
            np.searchsorted(starts, sizes_to_offsets([len(text) + 1 for text in texts]))
        )
        word_group_ids = np.repeat(encoded_groups.indices.to_numpy(), words_per_text)
        token_ids, vocab_keys = pd.factorize(
            encoded_words.indices.to_numpy().astype(np.int64) * len(groups)
            + word_group_ids
        )

        # Assign the smallest IDs to the most frequent words to reduce the serialised index size.
        frequency_order = np.argsort(-np.bincount(token_ids), kind="stable")
        segment_ids = np.searchsorted(
            np.flatnonzero(_IS_SEGMENT_DELIMITER[data]), starts
        )
        positions = np.arange(len(token_ids)) + np.cumsum(
            np.diff(segment_ids, prepend=segment_ids[:1]) > 0
        )
        text = np.full(positions.max(initial=-1) + 2, SEPARATOR, np.int32)
        text[positions] = 1 + np.argsort(frequency_order)[token_ids]
        word_ids, group_ids = np.divmod(vocab_keys[frequency_order], len(groups))
        vocab = encoded_groups.dictionary.take(
            group_ids
        ), encoded_words.dictionary.take(word_ids)
        return cls(
            FmIndex.build(text, depth),
            *[pa.concat_arrays([pa.array([b""]), column]) for column in vocab]
        )

    @classmethod
    def load(cls, row: pa.Table | pa.RecordBatch) -> "Shard":
        """Deserialise a shard from the first row of a table produced by ``index_shards``."""
        transforms = _deserialise_table(row["transforms"][0].as_py())
        vocab = _deserialise_table(row["names"][0].as_py())
        index = FmIndex(*[column.to_numpy() for column in transforms.columns])
        return cls(index, *[column.combine_chunks() for column in vocab.columns])

    def stored(self) -> pa.RecordBatch:
        """Serialise the shard to a single-row record batch."""
        transforms = pa.table(self.index.transforms, ["forward", "backward"])
        vocab = pa.table({"group": self.groups, "word": self.words})
        word_counts = vocab.append_column(
            "words", pa.array(np.bincount(self.index.transforms[0]))
        ).slice(1)
        group_sizes = word_counts.group_by("group", use_threads=False).aggregate(
            [("words", "sum")]
        )
        return pa.record_batch(
            {
                "transforms": [
                    _serialise_table(
                        transforms,
                        dict.fromkeys(transforms.column_names, "BYTE_STREAM_SPLIT"),
                    )
                ],
                "names": [_serialise_table(vocab, {"word": "DELTA_LENGTH_BYTE_ARRAY"})],
                "groups": pa.array(
                    [group_sizes["group"].to_pylist()], pa.list_(pa.binary())
                ),
                "sizes": pa.array(
                    [group_sizes["words_sum"].to_pylist()], pa.list_(pa.int64())
                ),
            }
        )

    def word_hashes(self) -> np.ndarray:
        """Return a hash of the (group, word) pair for each token ID. Hashes are consistent across shards."""
        return combine_hashes(_hash_strings(self.groups), _hash_strings(self.words))


def _iter_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[list[bytes], list[bytes]]]:
    """Yield ``(groups, texts)`` chunks of consecutive rows, flushing whenever a chunk reaches ``shard_bytes``."""
    groups, texts, buffered_bytes = [], [], 0
    for batch in batches:
        for group, text in zip(*batch.columns):
            groups.append(group.as_py())
            texts.append(text.as_py())
            buffered_bytes += len(texts[-1]) + 1
            if buffered_bytes >= shard_bytes:
                yield groups, texts
                groups, texts, buffered_bytes = [], [], 0
    if texts:
        yield groups, texts


def index_shards(
    docs: DataFrame, group: Column, depth: int, shard_bytes: int
) -> DataFrame:
    """Materialise one row per ``shard``, containing its index, its ``groups`` and their ``sizes`` in words."""

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            Shard.of_texts(groups, texts, depth).stored()
            for groups, texts in _iter_shards(batches, shard_bytes)
        )

    schema = (
        "transforms binary, names binary, groups array<binary>, sizes array<bigint>"
    )
    shards = docs.select(
        group.cast("binary").alias("group"), text_bytes().alias("text")
    ).mapInArrow(build_shards, schema)
    return materialize(shards.withColumn("shard", F.monotonically_increasing_id()))
