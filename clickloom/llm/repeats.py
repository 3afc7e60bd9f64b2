"""Exact substring deduplication: remove all long repeated strings using suffix arrays.

A suffix array of the whole corpus does not fit in one task, so the corpus is partitioned by content.
A window's anchor (minimizer) is its lowest-hash substring of about a third of the window length.
Consecutive windows with the same anchor form a piece. Identical windows have identical anchors, so
suffix arrays over each anchor's pieces find every repeat:

1. Split the texts into pieces, keeping only their positions and digests.
2. Drop anchors that occur once, and deduplicate and count pieces to avoid shuffling every copy.
3. Fetch the distinct pieces' bytes, shuffle them by anchor, and suffix-sort them block by block.
4. Join the repeated spans back to all copies of each piece, and remove them.

A skewed anchor, with too many distinct pieces for one task, is split into individual windows.
Identical windows are then counted as in step 2, so no sort is needed. Pieces are considered equal
when both their anchor hashes and their 64-bit digests match; suffix arrays compare the raw bytes.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.arrays import (
    GOLDEN_RATIO_64,
    Batches,
    counts_to_offsets,
    counts_to_parent_indices,
    pack_binary,
    run_offsets,
    slice_batches,
    unpack_binary,
    rebatch_by_key,
)
from clickloom.llm.frames import (
    Columns,
    checkpoint,
    document_key,
    map_batches,
    join_document_text,
)
from clickloom.llm.suffix_array import find_repeated_windows
from clickloom.operators.joins import skew_join
from clickloom.sources.scratch import release

_PIECE_KEYS = ["anchor", "digest"]
_PIECES_SCHEMA = """doc_key binary, start int, size int, anchor_start int, run_on int,
    anchor long, digest long"""
_COVERED_SCHEMA = "anchor long, digest long, first int, last int"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

_BATCH_BYTES = 1 << 20
_BLOCK_BYTES = 1 << 17
# Anchors are computed for this many windows at a time, with positions packed into the low hash bits.
_WINDOW_BATCH_SIZE = 1 << 15
_POSITION_BITS = 16
# Lower and upper bounds on the default per-task limit of distinct pieces for one anchor.
_FEW_PIECES, _MANY_PIECES = 1024, 65_536


def remove_repeats(
    documents: DataFrame, length: int = 200, max_anchor_pieces: int | None = None
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once.

    Texts are read in full as UTF-8 bytes. Matches may overlap or be in the same document, but never
    span documents. All occurrences are removed, and matching uses only the original input.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges
    (end exclusive) and the ``kept`` bytes. Null text is treated as empty. Duplicate rows count as
    repeats of each other, and null ids are treated as regular ids. Other columns are ignored. Empty
    input returns no rows.

    ``max_anchor_pieces`` is the threshold for splitting skewed anchors and does not affect the
    result. It defaults to the average number of pieces per task.
    """
    if not 16 <= length <= _WINDOW_BATCH_SIZE:
        raise ValueError(f"length must be between 16 and {_WINDOW_BATCH_SIZE}")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary").alias("bytes")
    texts = documents.select(F.col("doc_id").cast("long"), document_key(), text_bytes)

    pieces = checkpoint(
        map_batches(texts.drop("doc_id"), _cut_pieces, _PIECES_SCHEMA, length)
    )
    copy_count = F.sum(F.when(F.col("run_on") > 0, 2).otherwise(1)).alias("copies")
    repeated_anchors = (
        pieces.groupBy("anchor").agg(copy_count).filter(F.col("copies") > 1)
    )
    candidates = checkpoint(
        skew_join(pieces, repeated_anchors.select("anchor"), ["anchor"], "left_semi")
    )
    release(pieces)

    location = F.min(F.struct("doc_key", "start", "size", "anchor_start")).alias(
        "place"
    )
    distinct_pieces = (
        candidates.groupBy(*_PIECE_KEYS)
        .agg(copy_count, location)
        .select(*_PIECE_KEYS, "copies", "place.*")
    )
    distinct_pieces = checkpoint(
        _join_piece_bytes(distinct_pieces, documents, text_bytes)
    )
    covered = _find_covered_windows(
        distinct_pieces, length, max_anchor_pieces or _pieces_per_task(distinct_pieces)
    )
    span = F.struct(
        (F.col("start") + F.col("first")).alias("start"),
        (F.col("start") + F.col("run_on") + F.col("last") + length).alias("end"),
    )
    spans = checkpoint(
        skew_join(candidates, covered, _PIECE_KEYS)
        .groupBy("doc_key")
        .agg(F.sort_array(F.collect_set(span)).alias("spans"))
    )
    release(candidates, distinct_pieces)
    return map_batches(
        skew_join(texts, spans, ["doc_key"], "left"), _cut_spans, _RESULT_SCHEMA
    )


def _join_piece_bytes(
    pieces: DataFrame, documents: DataFrame, text_bytes: Column
) -> DataFrame:
    fields = F.struct(*pieces.drop("doc_key").columns)
    pieces_by_doc = pieces.groupBy("doc_key").agg(
        F.collect_list(fields).alias("pieces")
    )

    def attach_bytes(piece: Column) -> Column:
        piece_bytes = F.substring("bytes", piece["start"] + 1, piece["size"]).alias(
            "bytes"
        )
        metadata = (
            piece[name].alias(name) for name in [*_PIECE_KEYS, "copies", "anchor_start"]
        )
        return F.struct(*metadata, piece_bytes)

    return join_document_text(pieces_by_doc, documents, text_bytes).select(
        F.inline(F.transform("pieces", attach_bytes))
    )


def _pieces_per_task(pieces: DataFrame) -> int:
    num_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(max(pieces.count() // num_partitions, _FEW_PIECES), _MANY_PIECES)


def _find_covered_windows(
    pieces: DataFrame, length: int, max_anchor_pieces: int
) -> DataFrame:
    """Return each piece's ``first`` and ``last`` repeated window. All windows in a piece overlap."""
    skewed_anchors = (
        pieces.groupBy("anchor").count().filter(F.col("count") > max_anchor_pieces)
    )
    skewed_anchors = checkpoint(skewed_anchors.select("anchor"))
    unskewed_pieces = skew_join(pieces, skewed_anchors, ["anchor"], "left_anti")
    unskewed_pieces = unskewed_pieces.repartition("anchor").sortWithinPartitions(
        "anchor"
    )

    starts = F.sequence(F.lit(1), F.length("bytes") - length + 1)
    digests = F.transform(
        starts, lambda start: F.xxhash64(F.substring("bytes", start, length))
    )
    windows = skew_join(pieces, skewed_anchors, ["anchor"], "left_semi").select(
        *_PIECE_KEYS, "copies", F.posexplode(digests).alias("start", "window")
    )
    repeated = windows.groupBy("anchor", "window").agg(
        F.sum("copies").alias("occurrences")
    )
    repeated = repeated.filter(F.col("occurrences") > 1)
    return map_batches(unskewed_pieces, _sort_suffixes, _COVERED_SCHEMA, length).union(
        skew_join(windows, repeated, ["anchor", "window"], "left_semi")
        .groupBy(*_PIECE_KEYS)
        .agg(F.min("start"), F.max("start"))
    )


def _cut_pieces(batches: Batches, length: int) -> Iterator[Columns]:
    for batch in slice_batches(batches, "bytes", _BATCH_BYTES):
        data, offsets = unpack_binary(batch["bytes"])
        if len(data) < length:
            continue
        changes, positions, hashes = _anchor_changes(data, length)
        window_ends = offsets[1:] - length + 1
        bounds = np.sort(np.append(changes, offsets))
        doc_indices = offsets[:-1].searchsorted(bounds[:-1], "right") - 1
        is_valid = bounds[:-1] < np.minimum(bounds[1:], window_ends[doc_indices])
        starts = bounds[:-1][is_valid]
        doc_indices = doc_indices[is_valid]
        ends = np.minimum(bounds[1:][is_valid], window_ends[doc_indices]) + length - 1
        piece_bytes = map(
            data.data.__getitem__, map(slice, starts.tolist(), ends.tolist())
        )
        digests = np.fromiter(
            map(xxhash.xxh3_64_intdigest, piece_bytes), np.uint64, len(starts)
        )
        anchor_indices = changes.searchsorted(starts, "right") - 1
        # Periodic text produces runs of identical pieces. Collapse each run into one row.
        runs = run_offsets(doc_indices, digests, hashes[anchor_indices])
        first, last = runs[:-1], runs[1:] - 1
        yield {
            "doc_key": batch["doc_key"].take(doc_indices[first]),
            "start": (starts - offsets[doc_indices])[first],
            "size": (ends - starts)[first],
            "anchor_start": (positions[anchor_indices] - starts)[first],
            "run_on": starts[last] - starts[first],
            "anchor": hashes[anchor_indices[first]],
            "digest": digests[first].view(np.int64),
        }


def _anchor_changes(data: np.ndarray, length: int) -> np.ndarray:
    """Return three rows: window offsets where the anchor changes, anchor positions and hashes."""
    chunks = []
    for base in range(0, len(data) - length + 1, _WINDOW_BATCH_SIZE):
        min_hashes = _rolling_min_hashes(
            data[base : base + _WINDOW_BATCH_SIZE + length - 1], length
        )
        changes = run_offsets(min_hashes)[:-1]
        hashes, positions = np.divmod(min_hashes[changes], 1 << _POSITION_BITS)
        chunks.append([base + changes, base + positions, hashes])
    chunks = np.hstack(chunks)
    return chunks[:, run_offsets(chunks[1])[:-1]]


def _rolling_min_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Return each window's minimum substring hash packed with its position, computed by doubling."""
    hashes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * GOLDEN_RATIO_64
    width = 8
    hashes ^= hashes >> 29
    while 6 * width <= length:
        hashes = (
            hashes[:-width] * (GOLDEN_RATIO_64 + np.uint64(2 * width)) + hashes[width:]
        )
        width *= 2
    min_hashes = (hashes * GOLDEN_RATIO_64).view(np.int64)
    min_hashes &= -1 << _POSITION_BITS
    min_hashes |= np.arange(len(min_hashes))
    num_covered = 1
    num_substrings = length - width + 1
    while num_covered < num_substrings:
        step = min(num_covered, num_substrings - num_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        num_covered += step
    return min_hashes


def _sort_suffixes(batches: Batches, length: int) -> Iterator[Columns]:
    for batch in rebatch_by_key(batches, "anchor"):
        anchor_offsets = run_offsets(batch["anchor"].to_numpy())
        block_offsets = run_offsets(
            unpack_binary(batch["bytes"])[1][anchor_offsets[:-1]] // _BLOCK_BYTES
        )
        for start, end in pairwise(anchor_offsets[block_offsets]):
            block = batch[start:end]
            metadata = (block[name].to_numpy() for name in ("anchor_start", "copies"))
            piece_indices, window_starts = find_repeated_windows(
                *unpack_binary(block["bytes"]), *metadata, length
            )
            runs = run_offsets(piece_indices)
            keys = {
                name: block[name].take(piece_indices[runs[:-1]]) for name in _PIECE_KEYS
            }
            yield keys | {
                "first": window_starts[runs[:-1]],
                "last": window_starts[runs[1:] - 1],
            }


def _cut_spans(batches: Batches) -> Iterator[Columns]:
    for batch in slice_batches(batches, "bytes", _BATCH_BYTES):
        data, offsets = unpack_binary(batch["bytes"])
        doc_indices = counts_to_parent_indices(
            np.asarray(batch["spans"].value_lengths().fill_null(0))
        )
        spans = batch["spans"].flatten()
        starts = offsets[doc_indices] + spans.field("start").to_numpy()
        max_ends = np.maximum.accumulate(
            offsets[doc_indices] + spans.field("end").to_numpy()
        )
        runs = run_offsets(doc_indices, np.cumsum(starts > np.roll(max_ends, 1)))
        doc_indices = doc_indices[runs[:-1]]
        starts = starts[runs[:-1]]
        ends = max_ends[runs[1:] - 1]

        bounds = np.concatenate(
            [[0], np.stack([starts, ends], axis=1).ravel(), [len(data)]]
        )
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        span_offsets = doc_indices.searchsorted(np.arange(len(offsets)))
        ranges = [starts - offsets[doc_indices], ends - offsets[doc_indices]]
        yield {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": pa.ListArray.from_arrays(
                span_offsets, pa.StructArray.from_arrays(ranges, ["start", "end"])
            ),
            "kept": pack_binary(
                data[keep_mask],
                offsets - counts_to_offsets(ends - starts)[span_offsets],
            ),
        }
