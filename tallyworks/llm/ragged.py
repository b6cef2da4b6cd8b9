"""Ragged arrays: variable-length rows, such as token ids, stored in a flat buffer for vectorised NumPy operations."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.llm.batches import expand_ranges

CHUNK_SIZE = 1 << 19


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, strings: Sequence[bytes]) -> "Ragged":
        """Build a ragged array with one row per byte string."""
        return cls(
            np.frombuffer(b"".join(strings), np.uint8),
            sizes_to_offsets([len(string) for string in strings]),
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Build a ragged array from Arrow integer lists. Null lists become empty rows and null elements become -1."""
        return cls(
            lists.flatten().fill_null(-1).to_numpy(), sizes_to_offsets(_lengths(lists))
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owner(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        starts = self.offsets[indices]
        stops = self.offsets[indices + 1]
        return Ragged(
            self.values[expand_ranges(starts, stops)[1]],
            sizes_to_offsets(stops - starts),
        )

    def followed_by(self, other: "Ragged") -> "Ragged":
        """Concatenate the rows of this array and ``other``."""
        offsets = np.append(self.offsets, self.offsets[-1] + other.offsets[1:])
        return Ragged(np.append(self.values, other.values), offsets)

    def keep(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of rows."""
        return Ragged(self.values[mask], sizes_to_offsets(mask)[self.offsets])

    def replaced_by(self, lookup: "Ragged") -> "Ragged":
        """Replace each value with the row it indexes in ``lookup``, flattening the result within each row."""
        replacements = lookup.take(self.values)
        return Ragged(replacements.values, replacements.offsets[self.offsets])

    def sums(self) -> np.ndarray:
        """Return the exact sum of each row of integers."""
        return np.diff(sizes_to_offsets(self.values)[self.offsets])

    def lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def strings(self) -> pa.Array:
        """Convert rows of bytes to an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def _lengths(column: pa.Array) -> np.ndarray:
    is_list = pa.types.is_list(column.type) or pa.types.is_large_list(column.type)
    return (
        (pc.list_value_length if is_list else pc.binary_length)(column)
        .fill_null(0)
        .to_numpy()
    )


def map_chunks(
    func: Callable[..., Mapping[str, object]], schema: str, *columns: Column
) -> Column:
    """Apply ``func`` to Arrow columns in chunks and return a struct column. Use when the output exceeds the input size.

    ``func`` receives chunks of whole rows with about ``CHUNK_SIZE`` bytes or elements in the first column, and returns
    an array for each field of ``schema``. Each chunk's result is emitted before the next chunk is processed.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            inputs = batch.flatten()
            chunk_ids = np.cumsum(_lengths(inputs[0]), dtype=np.int64) // CHUNK_SIZE
            for start, stop in pairwise(
                [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(batch)]
            ):
                result = func(*[column[start:stop] for column in inputs])
                arrays = [
                    pa.array(result[field.name]).cast(field.type) for field in fields
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    input_struct = F.struct(
        *[column.alias(f"input{index}") for index, column in enumerate(columns)]
    )
    # The UDF is deterministic. Marking it otherwise stops the optimiser from duplicating it in a filter on its result.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(input_struct)
