"""Sharded store of character n-grams, written and read by tasks as sorted hash arrays on shared storage.

N-grams are sharded by context hash, so a lookup searches a single shard regardless of the shard count. On a mounted
file system, shards are memory-mapped and all workers on a machine share their pages. On any other file system that
pyarrow supports, each worker reads a shard once.
"""

import math
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tallyworks.llm.batches import combine_hashes
from tallyworks.plans.bounded import collect_bounded
from tallyworks.plans.groups import Arrays, map_groups
from tallyworks.plans.lineage import new_checkpoint_path, resolve_hadoop_path


def row_hashes(symbols: np.ndarray) -> np.ndarray:
    """Hash each row of code points."""
    hashes = np.ones(len(symbols), np.uint64)
    for column in symbols.T:
        hashes = combine_hashes(hashes, column)
    return hashes.view(np.int64)


class HashArray(NamedTuple):
    """Lookup table of parallel hash and value arrays, sorted by hash."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of_sums(cls, hashes: np.ndarray, values: np.ndarray) -> "HashArray":
        """Build a lookup table by summing the values per hash."""
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        return cls(unique_hashes, np.bincount(inverse, values))

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value for each hash, or 0 if the hash is missing."""
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], 0.0)


@contextmanager
def store_folder(spark: SparkSession, keep: bool) -> Iterator[str]:
    """Yield a temporary folder on shared storage, deleted after the block or, with ``keep``, on application exit."""
    file_system, path = resolve_hadoop_path(spark, new_checkpoint_path(spark, "grams"))
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    yield file_system.makeQualified(path).toUri().toASCIIString()
    if not keep:
        file_system.delete(path, True)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _write_shard(folder: str, grams: Arrays) -> dict[str, str]:
    """Write a shard to a uniquely named file, so a failed task attempt cannot corrupt another attempt's output."""
    arrays = [
        HashArray.of_sums(grams[key], grams["share"]) for key in ("gram", "context")
    ]
    name, (file_system, root) = uuid.uuid4().hex, _resolve_filesystem(folder)
    with file_system.open_output_stream(f"{root}/{name}") as stream:
        for section in (np.int64([len(arrays[0].hashes)]), *arrays[0], *arrays[1]):
            stream.write(section.tobytes())
    return {"file": name}


def _read_shard(uri: str) -> list[HashArray]:
    file_system, path = _resolve_filesystem(uri)
    open_file = (
        pa.memory_map
        if isinstance(file_system, fs.LocalFileSystem)
        else file_system.open_input_file
    )
    with open_file(path) as file:
        data = np.frombuffer(file.read_buffer(), np.int64)
    sections = (section.reshape(2, -1) for section in np.split(data[1:], [2 * data[0]]))
    return [HashArray(hashes, values.view(float)) for hashes, values in sections]


@dataclass(frozen=True)
class GramStore:
    """Sharded n-gram store in ``folder``. ``files`` lists each language's shard files, with None for empty shards."""

    folder: str
    files: dict[str, list[str | None]]
    _opened: dict[str, list[HashArray]] = field(default_factory=dict, compare=False)

    def __reduce__(self) -> tuple:
        return GramStore, (self.folder, self.files)

    @classmethod
    def write(
        cls,
        df: DataFrame,
        folder: str,
        sizes: dict[str, int],
        order: int,
        shard_grams: int,
    ) -> "GramStore":
        """Write ``(lang, gram, share)`` rows to roughly half-full shards. ``sizes`` holds row counts per language."""
        n_shards = {
            lang: math.ceil(2 * sizes[lang] / shard_grams) for lang in sorted(sizes)
        }

        def assign_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                symbols = (
                    batch["gram"]
                    .to_numpy(f"U{order}")
                    .view(np.uint32)
                    .reshape(-1, order)
                )
                prefix_hashes = np.array(
                    [row_hashes(symbols[:, :length]) for length in range(order + 1)]
                )
                gram, context = prefix_hashes[
                    np.count_nonzero(symbols, axis=1) - [[0], [1]],
                    np.arange(len(batch)),
                ]
                yield batch.assign(
                    gram=gram,
                    context=context,
                    shard=context % batch["lang"].map(n_shards),
                )

        sharded_df = df.mapInPandas(
            assign_shards,
            "lang string, shard int, gram bigint, context bigint, share double",
        )
        files_df = map_groups(
            sharded_df,
            ["lang", "shard"],
            ["gram"],
            partial(_write_shard, folder),
            "file string",
        )
        names = {
            row[:2]: row.file
            for row in collect_bounded(files_df, sum(n_shards.values()), "shards")
        }
        return cls(
            folder,
            {
                lang: [names.get((lang, shard)) for shard in range(n)]
                for lang, n in n_shards.items()
            },
        )

    def shard(self, name: str) -> list[HashArray]:
        """Load and cache a shard: each n-gram's discounted conditional probability, and their sum per context."""
        if name not in self._opened:
            self._opened[name] = _read_shard(f"{self.folder}/{name}")
        return self._opened[name]

    def look_up(
        self, language: str, grams: np.ndarray, contexts: np.ndarray
    ) -> np.ndarray:
        """Return the discounted probability per n-gram hash and the total mass per context hash, or 0 if unseen."""
        result = np.zeros((2, len(grams)))
        files = self.files[language]
        for shard_id, rows in (
            pd.Series(contexts).groupby(contexts % len(files)).indices.items()
        ):
            if files[shard_id]:
                discounted_probs, context_mass = self.shard(files[shard_id])
                result[:, rows] = discounted_probs.get(grams[rows]), context_mass.get(
                    contexts[rows]
                )
        return result
