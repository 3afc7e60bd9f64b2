"""NumPy and Arrow helpers for the work that tasks do on batches of rows."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

# Arrays derived from this much text still fit a processor's cache.
SLICE_BYTES = 1 << 17
# What a row counts for besides its text, so that a slice of empty texts is bounded too.
_ROW_BYTES = 256

Batches = Iterable[pa.RecordBatch]


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of several runs starts when they are laid end to end, and where the last ends."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """For each element of runs laid end to end, the number of its run."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``count`` consecutive numbers from each start, laid end to end."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The offsets of the runs over which all ``keys`` stay the same."""
    edges = np.ones(len(keys[0]) + 1, bool)
    edges[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(edges)


def unpack_binary(
    values: pa.Array, dtype: np.dtype | str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Non-null strings or binaries as one array of ``dtype`` and their offsets, without a copy."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return data, (offsets - offsets[0]) // data.itemsize


def pack_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of ``unpack``: the stretches of ``data`` between offsets, as binaries."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def slice_batches(
    batches: Batches, column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches, between rows, into slices with about ``size`` bytes in ``column``."""
    for batch in batches:
        if batch.num_rows:
            starts = unpack_binary(batch[column])[1][:-1] + _ROW_BYTES * np.arange(
                batch.num_rows
            )
            for first, end in pairwise(run_offsets(starts // size)):
                yield batch[first:end]


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by an integer ``key`` so that no group spans two of them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group = np.searchsorted(keys, keys[-1])
        if last_group or (held and held[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*held, batch[:last_group]])
            held = []
        held.append(batch[last_group:])
    if held:
        yield pa.concat_batches(held)
