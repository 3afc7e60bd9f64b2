"""A string set stored as memory-mapped, sorted arrays of 64-bit xxHash digests.

Tasks write the set as shards partitioned by digest. Each shard file contains, in order: the entry
count n, n sorted digests, n + 1 string offsets (all little-endian 64-bit integers), n one-byte
values and the strings. Lookups binary search the digests, so only the accessed pages are loaded,
and workers on the same executor share them. Each digest match is verified against the stored
string, so hash collisions cannot produce incorrect results.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.arrays import (
    Batches,
    counts_to_parent_indices,
    concat_ranges,
    unpack_binary,
)
from clickloom.llm.files import create_file, unique_name
from clickloom.llm.frames import Columns, map_batches
from clickloom.sources.scratch import create_temp_dir

NOT_FOUND = -1
_ENTRY_BYTES = 17


@dataclass(frozen=True)
class DigestArray:
    """A handle for lookups from tasks. Spark copies the shards to each executor's local disk."""

    shards: int
    files: Mapping[int, str]

    @classmethod
    def build(
        cls, entries: DataFrame, total_bytes: int, shard_bytes: int = 1 << 26
    ) -> "DigestArray":
        """Store distinct ``key`` strings with a ``value`` of 0 to 127, ``total_bytes`` in size."""
        spark = entries.sparkSession
        num_shards = max(math.ceil(total_bytes / shard_bytes), 1)
        folder = create_temp_dir(spark, "digests").qualified()
        sorted_entries = (
            entries.select(
                "key", F.col("value").cast("byte"), F.xxhash64("key").alias("digest")
            )
            .withColumn("shard", F.pmod("digest", num_shards).cast("int"))
            .repartitionById(num_shards, "shard")
            .sortWithinPartitions("digest")
        )
        files = dict(
            map_batches(
                sorted_entries, _store_shard, "shard int, file string", folder
            ).collect()
        )
        for name in files.values():
            spark.sparkContext.addFile(f"{folder}/{name}")
        return cls(num_shards, files)

    def probe(self, keys: pa.Array, digests: np.ndarray) -> np.ndarray:
        """Return each key's value or ``NOT_FOUND``. ``digests`` are the keys' Spark ``xxhash64``."""
        values = np.full(len(keys), NOT_FOUND, np.int8)
        shard_ids = digests % self.shards
        for shard in self.files.keys() & np.unique(shard_ids).tolist():
            key_indices = np.flatnonzero(shard_ids == shard)
            path = SparkFiles.get(self.files[shard])
            values[key_indices] = probe_shard(
                path, keys.take(key_indices), digests[key_indices]
            )
        return values


def stored_size(entries: DataFrame) -> int:
    """Return the size in bytes of the ``key`` strings when stored as a digest array."""
    return entries.select(F.sum(F.octet_length("key") + _ENTRY_BYTES)).first()[0] or 0


def write_shard(file: pa.NativeFile, entries: pa.RecordBatch) -> None:
    """Write the ``key``, ``value`` and ``digest`` columns. Entries must be sorted by digest."""
    strings, offsets = unpack_binary(entries["key"])
    file.write(
        np.concatenate([[len(entries)], entries["digest"], offsets]).astype("<i8")
    )
    file.write(entries["value"].to_numpy())
    file.write(strings)


def probe_shard(path: str, keys: pa.Array, digests: np.ndarray) -> np.ndarray:
    """Look up keys in a single shard file."""
    with pa.memory_map(path) as file:
        num_entries = int.from_bytes(file.read(8), "little")
        stored_digests = np.frombuffer(file.read_buffer(8 * num_entries), "<i8")
        offsets = file.read_buffer(8 * (num_entries + 1))
        stored_values = np.frombuffer(file.read_buffer(num_entries), np.int8)
        stored_keys = pa.LargeStringArray.from_buffers(
            num_entries, offsets, file.read_buffer()
        )
    match_starts = stored_digests.searchsorted(digests)
    match_counts = stored_digests.searchsorted(digests, "right") - match_starts
    key_indices = counts_to_parent_indices(match_counts)
    entry_indices = concat_ranges(match_starts, match_counts)
    is_match = np.asarray(
        pc.equal(keys.take(key_indices), stored_keys.take(entry_indices))
    )
    values = np.full(len(keys), NOT_FOUND, np.int8)
    values[key_indices[is_match]] = stored_values[entry_indices[is_match]]
    return values


def _store_shard(batches: Batches, folder: str) -> Iterator[Columns]:
    if batches := list(batches):
        name = unique_name("shard", "digests")
        with create_file(folder, name) as file:
            write_shard(file, pa.concat_batches(batches))
        yield {"shard": batches[0]["shard"][:1], "file": [name]}
