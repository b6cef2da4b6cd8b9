"""Text processing within a task: Arrow batches are split into size-bounded chunks and converted to flat numpy arrays.

This limits task memory to a small multiple of one chunk or one text, whichever is larger, regardless of partition size.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.llm.columns import text_or_empty

BATCH_BYTES = 1 << 20
# 2**64 divided by the golden ratio, the standard odd multiplier for multiplicative hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def iter_batch_slices(
    texts: pa.Array, chunk_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Return slices that divide ``texts`` into chunks of about ``chunk_bytes``. Individual texts are never split."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // chunk_bytes
    )
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def map_texts(
    func: Callable[..., Mapping[str, object]], schema: str, *extra_columns: Column
) -> Column:
    """Apply ``func`` to chunks of texts in an Arrow UDF and return a struct column.

    ``func`` takes the texts as a list of bytes, followed by the matching rows of ``extra_columns``, and returns one
    sequence per field of ``schema``.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    def process_batch(*columns: pa.Array) -> pa.Array:
        texts, *extra_arrays = columns
        results = (
            func(texts[chunk].to_pylist(), *[column[chunk] for column in extra_arrays])
            for chunk in iter_batch_slices(texts)
        )
        arrays = (
            [pa.array(result[field.name], field.type) for field in fields]
            for result in results
        )
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(chunk_arrays, fields=fields)
                for chunk_arrays in arrays
            ]
        )

    # The UDF is deterministic, but marking it nondeterministic stops the optimiser from duplicating the call in a
    # filter on its result.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()(
        text_bytes(), *extra_columns
    )


def code_points(texts: Iterable[str]) -> np.ndarray:
    """Return the Unicode code points of all texts as one flat array."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)


def map_characters(
    char_codes: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map ``func`` over code points, calling it once per distinct character."""
    counts = np.bincount(char_codes)
    distinct_codes = np.flatnonzero(counts)
    lookup = np.zeros(len(counts), dtype)
    lookup[distinct_codes] = [func(chr(code)) for code in distinct_codes]
    return lookup.take(char_codes)


def segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of the given sizes. Empty segments sum to 0."""
    sums, non_empty = np.zeros(len(sizes)), sizes > 0
    sums[non_empty] = np.add.reduceat(
        values, (np.cumsum(sizes) - sizes)[non_empty], dtype=np.float64
    )
    return sums


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into two parallel arrays: the source range indices and the values."""
    sizes = stops - starts
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices)) + (stops - np.cumsum(sizes))[range_indices],
    )


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ordered pair of values."""
    mixed = left * GOLDEN_RATIO_64
    mixed += right
    mixed ^= mixed >> np.uint64(32)
    mixed *= GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    return mixed


def rolling_reduce(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` values by combining smaller adjacent or overlapping windows."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size = current_size + step
    return values


@dataclass(frozen=True)
class Words:
    """The flattened words of a chunk of texts: a 64-bit code and text index per word, and a word count per text."""

    codes: np.ndarray
    owner: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls,
        texts: Iterable[list[bytes]],
        encode: Callable[[list[bytes]], Iterable[int]],
    ) -> "Words":
        """Encode texts that are already split into words."""
        encoded = [np.fromiter(encode(words), np.uint64, len(words)) for words in texts]
        counts = np.array([len(codes) for codes in encoded], np.int64)
        return cls(
            np.concatenate([np.empty(0, np.uint64), *encoded]),
            np.repeat(np.arange(len(encoded)), counts),
            counts,
        )

    @property
    def starts(self) -> np.ndarray:
        """The offset of each text's first word."""
        return np.cumsum(self.counts) - self.counts

    def inside(self, window_size: int) -> np.ndarray:
        """Return a mask of the sliding windows of ``window_size`` words that lie within a single text."""
        end_text_indices = self.owner[window_size - 1 :]
        return self.owner[: len(end_text_indices)] == end_text_indices

    def windows(self, window_size: int, seed: int = 1) -> np.ndarray:
        """Hash each sliding window of ``window_size`` words, including windows that cross text boundaries."""
        seeded = combine_hashes(np.full(len(self.codes), seed, np.uint64), self.codes)
        return rolling_reduce(seeded, window_size, combine_hashes)

    def covered(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a mask of the words that fall in any of the given position ranges."""
        size = len(self.codes) + 1
        return (
            np.cumsum(
                np.bincount(starts, minlength=size) - np.bincount(stops, minlength=size)
            )[:-1]
            > 0
        )
