"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Two fingerprints that differ in at most d bits must match on at least one of any d + 1 disjoint bit blocks. Distinct
fingerprints are therefore bucketed by block and value, and the Hamming distance is verified within each bucket.
Oversized buckets are split recursively in the same way, on the bits that still vary, until all fit the size limit.
No matching pair is missed, and tasks emit only enough edges to keep each component connected.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyworks.llm.batches import map_texts
from tallyworks.llm.columns import let, row_key, duplicate_row_number, with_fields
from tallyworks.plans.components import connected_components, local_connected_components
from tallyworks.plans.lineage import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
BUCKET_SIZE = 1024
# Number of edges a task buffers before reducing them to a spanning forest.
MAX_BUFFERED_EDGES = 200_000

_BUCKET_KEYS = ["mask", "value"]


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash from the bits set in over half of the XXH64 hashes of the text's word shingles.

    Lower-casing and whitespace splitting are ASCII-only. A short text forms one shingle; one with no words returns 0.
    """
    words = text.lower().split()
    shingles = zip(
        *[
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ]
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def _split_bit_masks(varying_bits: Column, num_blocks: int) -> Column:
    """Distribute the set bits of ``varying_bits`` round-robin across ``num_blocks`` masks."""
    all_bits = F.expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")

    def build_mask(bits: Column, block_index: int) -> Column:
        block_bits = F.filter(bits, lambda _, index: index % num_blocks == block_index)
        return F.aggregate(
            block_bits, F.lit(0).cast("bigint"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    set_bits = F.filter(all_bits, lambda bit: varying_bits.bitwiseAND(bit) != 0)
    return let(
        set_bits,
        lambda bits: F.array(
            *[build_mask(bits, block_index) for block_index in range(num_blocks)]
        ),
    )


def _build_candidate_buckets(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of ``members`` buckets of up to ``bucket_size`` fingerprints. Every matching pair shares one."""
    num_blocks = max_distance + 1
    pending = fingerprints.withColumn(
        "blocks", _split_bit_masks(F.lit(-1).cast("bigint"), num_blocks)
    )
    while True:
        bucketed = pending.select("fingerprint", F.explode("blocks").alias("mask"))
        bucketed = bucketed.withColumn("value", F.expr("fingerprint & mask"))
        bucket_stats = bucketed.groupBy(*_BUCKET_KEYS).agg(
            F.count("*").alias("size"),
            F.expr("bit_or(fingerprint) ^ bit_and(fingerprint)").alias("varying"),
        )
        # Refined masks include the bits that are constant within the bucket, so masks grow and the loop terminates.
        refined_masks = F.transform(
            _split_bit_masks(F.col("varying"), num_blocks),
            lambda mask: mask.bitwiseOR(F.expr("~varying")),
        )
        oversized = materialize(
            bucket_stats.filter(F.col("size") > bucket_size).select(
                *_BUCKET_KEYS, refined_masks.alias("blocks")
            )
        )
        small_buckets = bucketed.join(oversized, _BUCKET_KEYS, "left_anti").groupBy(
            *_BUCKET_KEYS
        )
        members = small_buckets.agg(
            F.sort_array(F.collect_list("fingerprint")).alias("members")
        ).select("members")
        yield members.filter(F.size("members") > 1)
        if oversized.isEmpty():
            return
        rebucketed = (
            bucketed.join(oversized, _BUCKET_KEYS)
            .select("fingerprint", F.explode("blocks").alias("mask"))
            .distinct()
        )
        pending = materialize(rebucketed).select(
            "fingerprint", F.array("mask").alias("blocks")
        )


def _find_spanning_edges(buckets: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Compare all pairs in each sorted bucket and link each matched member to the minimum of its local component.

    The edges depend only on the bucket, so a retried task produces the same ones however its rows are batched.
    """
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bucket_end = np.repeat(np.cumsum(sizes), sizes)
    indices = np.arange(len(members))
    edges = [np.empty((2, 0), np.int64)]
    num_buffered = 0
    for offset in count(1):
        indices = indices[indices + offset < bucket_end[indices]]
        matched = indices[
            np.bitwise_count(
                (members[indices] ^ members[indices + offset]).view(np.uint64)
            )
            <= max_distance
        ]
        edges.append(np.stack([matched, matched + offset]))
        num_buffered += len(matched)
        if num_buffered > MAX_BUFFERED_EDGES or not len(indices):
            edges = [np.stack(local_connected_components(*np.hstack(edges)))]
            num_buffered = 0
        if not len(indices):
            return pa.record_batch(list(members[edges[0]]), ["a", "b"])


def fingerprint_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Given distinct fingerprints, return ``(fingerprint, component)`` for those within ``max_distance`` of another."""
    if not 0 <= max_distance < 64 or bucket_size < 2**max_distance:
        raise ValueError(
            "the distance must be from 0 to 63, and a bucket must hold 2 to that power"
        )
    buckets = reduce(
        DataFrame.union,
        _build_candidate_buckets(
            fingerprints.select("fingerprint"), max_distance, bucket_size
        ),
    )
    edges = buckets.mapInArrow(
        lambda batches: (
            _find_spanning_edges(batch["members"], max_distance) for batch in batches
        ),
        "a bigint, b bigint",
    )
    return connected_components(edges, MAX_BUFFERED_EDGES).toDF(
        "fingerprint", "component"
    )


def _group_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``(doc_id, key, fingerprint)`` per row, and each fingerprint's group representative as ``first``."""
    fingerprint_struct = map_texts(
        lambda texts: {"fingerprint": [simhash(t, shingle_words) for t in texts]},
        "fingerprint bigint",
    )
    keyed = docs.select("doc_id", "text", row_key("doc_id").alias("key"))
    fingerprinted = materialize(with_fields(keyed, fingerprint_struct).drop("text"))

    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    deduplicated = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = fingerprint_components(deduplicated, max_distance, bucket_size)
    matched = materialize(deduplicated.join(components, "fingerprint"))
    representatives = materialize(
        matched.groupBy("component").agg(F.min("first").alias("first"))
    )
    grouped = matched.drop("first").join(representatives, "component").drop("component")
    return fingerprinted, deduplicated.join(
        matched, "fingerprint", "left_anti"
    ).unionByName(grouped)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every ``(doc_id, text)`` row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. ``component_id`` is the smallest id in
    the document's connected component. ``bucket_size`` limits the work per task and does not affect the result.

    Null and empty texts have fingerprint 0 and are matched normally. Duplicate rows are preserved. Rows with a null id
    are matched too, and ``component_id`` is null only if every id in the group is null. Empty input gives empty output,
    no other columns are read, and memory use for a very long text is proportional to its length.
    """
    fingerprinted, groups = _group_documents(
        docs, shingle_words, max_distance, bucket_size
    )
    return fingerprinted.join(groups, "fingerprint").select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Deduplicate each of the ``near_duplicate_groups``, keeping exactly one row with the smallest id.

    Ties on id are broken by a hash of the row contents, so the result is deterministic.
    """
    _, groups = _group_documents(docs, shingle_words, max_distance, bucket_size)
    keyed = docs.select(row_key("doc_id").alias("key"), F.struct("*").alias("row"))
    representatives = keyed.join(groups.select("first.key"), "key", "left_semi")
    return (
        representatives.withColumn("twin", duplicate_row_number())
        .filter("twin = 1")
        .select("row.*")
    )
