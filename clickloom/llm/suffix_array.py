"""Suffix array construction and detection of repeated byte windows in a block of text segments.

Uses Baier's grouping algorithm (GSACA, CPM 2016). It runs in linear time and, unlike induced
sorting, does not recurse on renamed substrings.
"""

from collections import defaultdict
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from clickloom.llm.arrays import (
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
)

# Approximate number of fixed-width symbols that a window is split into for comparison.
_SYMBOLS_PER_WINDOW = 10


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix positions in lexicographic order for an array of small non-negative integers."""
    groups, prev_smaller = _lyndon_groups(symbols)
    # Within a group, suffixes are ordered by what follows their common prefix, which is a smaller
    # suffix. So scan in order from the empty suffix, placing the suffixes whose prefix ends there.
    order = [0] * len(symbols)
    next_slot = list(range(len(symbols)))
    placed = [False] * len(symbols) + [True]
    for suffix in chain([len(symbols)], order):
        candidate = suffix - 1
        while not placed[candidate]:
            group = groups[candidate]
            order[next_slot[group]] = candidate
            next_slot[group] += 1
            placed[candidate] = True
            candidate = prev_smaller[candidate]
    return np.array(order, np.int64)


def _lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each suffix's group (by longest Lyndon prefix) and previous smaller suffix, or -1.

    A group's id is its first slot in the suffix array. Suffixes are initially grouped by first
    symbol, and groups are processed in descending order. The prefix of a processed suffix extends
    that of its previous smaller suffix, which moves to a new group at the top of its old one.
    """
    groups = [*counts_to_offsets(np.bincount(symbols))[symbols].tolist(), -1]
    prev_smaller = [-1] * len(symbols)
    members: dict[int, list[int]] = defaultdict(list)
    for suffix in range(len(symbols)):
        members[groups[suffix]].append(suffix)
    sizes = {group: len(suffixes) for group, suffixes in members.items()}

    for group in filter(members.__contains__, reversed(range(len(symbols)))):
        extended = []
        for suffix in members.pop(group):
            if groups[suffix] == group:
                prev = suffix - 1
                while groups[prev] >= group:
                    prev = prev_smaller[prev]
                prev_smaller[suffix] = prev
                if prev >= 0:
                    extended.append(prev)
        for subgroup in _group_by_extension_count(extended, groups):
            old_group = groups[subgroup[0]]
            sizes[old_group] -= len(subgroup)
            new_group = old_group + sizes[old_group]
            members[new_group], sizes[new_group] = subgroup, len(subgroup)
            for suffix in subgroup:
                groups[suffix] = new_group
    return groups, prev_smaller


def _group_by_extension_count(
    extended: list[int], groups: list[int]
) -> list[list[int]]:
    """Partition suffixes by extension count and current group, highest count first."""
    if len(extended) == 1:
        return [extended]
    subgroups = defaultdict(list)
    for suffix, repeats in groupby(extended):
        subgroups[len(list(repeats)), groups[suffix]].append(suffix)
    return [subgroups[key] for key in sorted(subgroups, reverse=True)]


def find_repeated_windows(
    data: np.ndarray,
    offsets: np.ndarray,
    anchors: np.ndarray,
    copy_counts: np.ndarray,
    length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment index and relative start of every repeated window of ``length`` bytes.

    ``data`` holds concatenated segments, and ``copy_counts`` gives how often each occurs. Equal
    windows must have the same offset from their segments' ``anchors``. Segments can then be encoded
    as multi-byte symbols aligned to the anchor, which shrinks the suffix array. The suffix array
    groups windows with the same core of whole symbols; the bytes on either side confirm a match.
    """
    symbol_width = max(length // _SYMBOLS_PER_WINDOW, 1)
    core_length = (length - symbol_width + 1) // symbol_width
    sizes = np.diff(offsets)
    skipped_bytes = anchors % symbol_width
    counts = (sizes - skipped_bytes) // symbol_width
    symbol_starts = np.repeat(
        offsets[:-1] + skipped_bytes, counts
    ) + symbol_width * concat_ranges(0, counts)
    symbols = _factorize_rows(sliding_window_view(data, symbol_width)[symbol_starts])

    order = suffix_array(symbols)
    order = order[
        (np.repeat(counts, counts) - concat_ranges(0, counts) >= core_length)[order]
    ]
    prefixes = sliding_window_view(symbols, core_length)[order]
    core_ids = np.zeros(len(symbols), np.int32)
    core_ids[order[1:]] = np.cumsum((prefixes[1:] != prefixes[:-1]).any(axis=1))

    segments = counts_to_parent_indices(sizes - length + 1)
    starts = concat_ranges(0, sizes - length + 1)
    first_symbols = (
        counts_to_offsets(counts)[segments]
        - (skipped_bytes[segments] - starts) // symbol_width
    )
    is_repeated = copy_counts[segments] > 1
    candidates = np.flatnonzero(
        np.bincount(core_ids[order])[core_ids[first_symbols]] > 1
    )
    if len(candidates):
        positions = offsets[segments[candidates]] + starts[candidates]
        core_starts = first_symbols[candidates]
        spans = sliding_window_view(data, length - core_length * symbol_width)
        is_before_core = (
            np.arange(spans.shape[1])
            < (symbol_starts[core_starts] - positions)[:, None]
        )
        edge_bytes = np.where(
            is_before_core,
            spans[positions],
            spans[positions + core_length * symbol_width],
        )
        core_keys = np.stack(
            [core_ids[core_starts], symbol_starts[core_starts] - positions],
            axis=1,
            dtype=np.int32,
        )
        window_ids = _factorize_rows(np.hstack([core_keys.view(np.uint8), edge_bytes]))
        is_repeated[candidates] |= np.bincount(window_ids)[window_ids] > 1
    return segments[is_repeated], starts[is_repeated]


def _factorize_rows(rows: np.ndarray) -> np.ndarray:
    """Dictionary-encode rows of bytes, giving each distinct row its own integer code."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(rows))]
    binaries = pa.Array.from_buffers(pa.binary(rows.shape[1]), len(rows), buffers)
    return binaries.dictionary_encode().indices.to_numpy()
