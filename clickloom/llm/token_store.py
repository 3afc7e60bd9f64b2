"""Storage for a tokenized corpus, compressed per document with a shared dictionary.

Compressing each document separately allows random access with a single small read. Short documents
compress poorly on their own, so a Zstandard dictionary is first trained on serialized token id
arrays. A store is a folder containing:

- ``dictionary.zdict``: the dictionary; empty if the corpus was too small to train one.
- ``shard-*.frames``: the dictionary's SHA-256, then one checksummed frame per document, in
  ascending ``doc_id`` order within and across shards. A frame holds little-endian ids.
- ``index``: Parquet rows with each frame's file, byte offset, size and token position in its shard.
- ``shards``: Parquet rows with the number of tokens before each file.
- ``manifest.json``: the id dtype, the end token id and the dictionary's hash. It is written last.

Only shards listed in the index are read, so orphan files from failed task attempts are harmless.
"""

import hashlib
import json
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickloom.llm.arrays import (
    Batches,
    counts_to_offsets,
    pack_binary,
    run_offsets,
    slice_batches,
)
from clickloom.llm.encoding import shared_encoder
from clickloom.llm.files import create_file, open_file, unique_name
from clickloom.llm.frames import Columns, map_batches, as_valid_utf8, uniform
from clickloom.operators.joins import skew_join
from clickloom.sources.folders import Folder

_INDEX_SCHEMA = (
    "doc_id long, file string, offset long, size long, first_token long, n_tokens long"
)
_SHARDS_SCHEMA = "file string, tokens_before long"
_BATCH_BYTES = 1 << 21
# The dictionary targets short documents, so training samples are truncated to this many characters.
_SAMPLE_LENGTH = 2048


class TokenStore:
    """A token store in ``folder``, which must be accessible from every executor."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, folder)
        self.path = self._folder.qualified()

    def write(
        self,
        documents: DataFrame,
        tokenizer_file: str,
        end_id: int,
        dictionary_bytes: int = 1 << 16,
        sample_size: int = 2000,
        level: int = 3,
    ) -> None:
        """Tokenize each ``text`` in full, append ``end_id`` and store the ids under its ``doc_id``.

        The dictionary is trained on at most ``sample_size`` documents, which affects only the size
        of the files. Special tokens that appear literally in a text are encoded as their ids.

        A null or empty text is stored as just ``end_id``. Duplicate rows are preserved; rows that
        share an id are ordered by a hash of their text, and null ids sort first. Other columns are
        ignored, and empty input produces an empty store. The folder must not already contain a
        store.
        """
        tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
        max_token_id = max(
            end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
        )
        manifest = {
            "dtype": "<u2" if max_token_id < 1 << 16 else "<u4",
            "end_id": end_id,
        }
        tokenizer = self._spark.sparkContext.broadcast(tokenizer_json)
        texts = documents.select(F.col("doc_id").cast("long"), as_valid_utf8())

        sample = _sample(texts, sample_size)
        sample_rows = map_batches(
            sample, _serialize_sample, "ids binary", tokenizer, manifest
        ).collect()
        dictionary = _train_dictionary(
            sorted(bytes(row.ids) for row in sample_rows), dictionary_bytes
        )
        self._folder.create_bytes("dictionary.zdict", dictionary)
        manifest["dictionary_sha256"] = hashlib.sha256(dictionary).hexdigest()

        sort_keys = ["doc_id", F.xxhash64("text")]
        sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        writer_args = (self.path, tokenizer, manifest, dictionary, level)
        map_batches(
            sorted_texts, _write_shard, _INDEX_SCHEMA, *writer_args
        ).write.parquet(f"{self.path}/index")

        totals = self.index().groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
        tokens_before = F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens")
        totals.select("file", tokens_before.alias("tokens_before")).write.parquet(
            f"{self.path}/shards"
        )
        self._folder.create_text("manifest.json", json.dumps(manifest))

    def index(self) -> DataFrame:
        """Return the index: one row per stored document, with the location of its frame."""
        return self._spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.path}/index")

    def read(self, where: Column | None = None) -> DataFrame:
        """Read documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

        ``ids`` is a binary of little-endian unsigned 32-bit integers, regardless of stored dtype.
        ``where`` is a predicate on the index, such as ``F.col("doc_id") == 7``; only matching
        frames are read. A checksum mismatch in the dictionary, a shard or a frame raises an error.
        """
        manifest = json.loads(self._folder.read_text("manifest.json"))
        dictionary = self._folder.read_bytes("dictionary.zdict")
        if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
            raise ValueError(
                f"the dictionary in {self.path} is not the one in its manifest"
            )
        entries = self.index() if where is None else self.index().filter(where)
        shards = self._spark.read.schema(_SHARDS_SCHEMA).parquet(f"{self.path}/shards")
        # Index entries are much smaller than their frames, so size-based partitioning would create
        # far too few tasks.
        entries = (
            skew_join(entries, shards, ["file"])
            .repartitionByRange(max(shards.count(), 1), "file", "offset")
            .sortWithinPartitions("file", "offset")
            .withColumn("start", F.col("tokens_before") + F.col("first_token"))
        )
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return map_batches(
            entries, _read_frames, schema, self.path, manifest["dtype"], dictionary
        )


def _sample(texts: DataFrame, size: int) -> DataFrame:
    sample_key = uniform("doc_id")
    candidates = texts.filter(sample_key * texts.count() < 1.1 * size)
    prefix = F.left("text", F.lit(_SAMPLE_LENGTH)).alias("text")
    return (
        candidates.select(sample_key.alias("draw"), prefix)
        .orderBy("draw", "text")
        .limit(size)
    )


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(size, samples, k=200, d=6).as_bytes()
    except zstandard.ZstdError:
        # The samples are too few or too short to train a dictionary.
        return b""


def _serialize(texts: pa.Array, tokenizer: Broadcast, manifest: dict) -> list[bytes]:
    end_token = np.array(manifest["end_id"], manifest["dtype"]).tobytes()
    return [
        ids + end_token
        for ids in shared_encoder(tokenizer.value, manifest["dtype"]).encode(texts)
    ]


def _serialize_sample(
    batches: Batches, tokenizer: Broadcast, manifest: dict
) -> Iterator[Columns]:
    for batch in slice_batches(batches, "text", _BATCH_BYTES):
        yield {"ids": _serialize(batch["text"], tokenizer, manifest)}


def _write_shard(
    batches: Batches,
    path: str,
    tokenizer: Broadcast,
    manifest: dict,
    dictionary: bytes,
    level: int,
) -> Iterator[Columns]:
    batches = slice_batches(batches, "text", _BATCH_BYTES)
    if (first_batch := next(batches, None)) is None:
        return
    compressor = zstandard.ZstdCompressor(
        level,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    file_name = unique_name(f"shard-{TaskContext.get().partitionId():08d}", "frames")
    bytes_per_token = np.dtype(manifest["dtype"]).itemsize
    token_offset = 0
    with create_file(path, file_name) as shard:
        shard.write(hashlib.sha256(dictionary).digest())
        for batch in chain([first_batch], batches):
            payloads = _serialize(batch["text"], tokenizer, manifest)
            frames = [compressor.compress(payload) for payload in payloads]
            sizes = np.array([len(frame) for frame in frames])
            token_counts = np.array(
                [len(payload) // bytes_per_token for payload in payloads]
            )
            yield {
                "doc_id": batch["doc_id"],
                "file": pa.repeat(file_name, batch.num_rows),
                "offset": shard.tell() + counts_to_offsets(sizes)[:-1],
                "size": sizes,
                "first_token": token_offset + counts_to_offsets(token_counts)[:-1],
                "n_tokens": token_counts,
            }
            shard.write(b"".join(frames))
            token_offset += token_counts.sum()


def _read_frames(
    batches: Batches, path: str, dtype: str, dictionary: bytes
) -> Iterator[Columns]:
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    header = hashlib.sha256(dictionary).digest()
    for batch in batches:
        offsets = batch["offset"].to_numpy()
        sizes = batch["size"].to_numpy()
        file_ids = batch["file"].dictionary_encode().indices.to_numpy()
        # Coalesce nearby frames into a single read.
        for start_row, end_row in pairwise(
            run_offsets(file_ids, offsets // _BATCH_BYTES)
        ):
            file_name = batch["file"][start_row].as_py()
            starts = offsets[start_row:end_row] - offsets[start_row]
            ends = starts + sizes[start_row:end_row]
            with open_file(path, file_name) as shard:
                if shard.read(len(header)) != header:
                    raise ValueError(f"{file_name} was written with another dictionary")
                content = shard.read_at(ends[-1], offsets[start_row])
            payloads = [
                decompressor.decompress(content[start:end])
                for start, end in zip(starts, ends)
            ]
            ids = np.frombuffer(b"".join(payloads), dtype)
            token_offsets = (
                counts_to_offsets(np.array([len(payload) for payload in payloads]))
                // ids.itemsize
            )
            yield {
                "doc_id": batch["doc_id"][start_row:end_row],
                "start": batch["start"][start_row:end_row],
                "n_tokens": np.diff(token_offsets),
                "ids": pack_binary(ids.astype("<u4"), token_offsets),
            }
