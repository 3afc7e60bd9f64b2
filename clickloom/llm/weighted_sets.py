"""Weighted sets of word shingles, with DartMinHash signatures and exact Jaccard similarity."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from clickloom.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    run_offsets,
    mix64,
)
from clickloom.llm.words import hash_words

EPSILON = 1e-9

_ELEMENT_BITS = 48
_ELEMENT_BATCH_SIZE = 1 << 15
# Inverse CDF lookup table for Poisson(1), indexed by the top 16 bits of a hash.
_POISSON_TABLE = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)


@dataclass(frozen=True)
class WeightedSets:
    """Sets in CSR layout: distinct hashed ``elements``, positive ``weights`` and ``offsets``."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, size: int) -> "WeightedSets":
        """Build each text's set of ``size``-word shingles, weighted by 1 + ln(occurrences).

        Supports at most 65,536 texts. Log scaling keeps a frequently repeated phrase from
        dominating a text. A text shorter than ``size`` words produces one shingle, and a text with
        no words produces an empty set.
        """
        word_hashes, offsets = hash_words(texts)
        lengths = np.diff(offsets)
        # A gap after each text pads the short ones and keeps shingles from crossing texts.
        starts = offsets[:-1] + size * np.arange(len(texts))
        padded = np.zeros(len(word_hashes) + size * len(texts), np.uint64)
        padded[concat_ranges(starts, lengths)] = word_hashes
        hashes = padded[: len(padded) - size + 1]
        for shift in range(1, size):
            hashes = hashes * GOLDEN_RATIO_64 + padded[shift : shift + len(hashes)]
        counts = np.maximum(lengths - size + 1, lengths > 0)
        keys = mix64(hashes[concat_ranges(starts, counts)]) >> (64 - _ELEMENT_BITS)
        keys |= counts_to_parent_indices(counts).view(np.uint64) << _ELEMENT_BITS
        keys.sort()
        runs = run_offsets(keys)
        keys = keys[runs[:-1]]
        set_offsets = (
            (keys >> _ELEMENT_BITS).view(np.int64).searchsorted(np.arange(len(offsets)))
        )
        return cls(
            keys & ((1 << _ELEMENT_BITS) - 1), 1 + np.log(np.diff(runs)), set_offsets
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def totals(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Return each set's total weight, using the per-element ``weights`` instead if given."""
        weights = self.weights if weights is None else weights
        return np.bincount(
            counts_to_parent_indices(np.diff(self.offsets)), weights, len(self)
        )


def dart_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Compute DartMinHash signatures (Christiani, 2020): one row of ``num_hashes`` values per set.

    A hash-seeded Poisson process generates darts in each element's weight-rank plane. A dart hits a
    set if it falls below the element's weight. Each dart maps to one signature position, which
    stores the minimum rank. Two sets agree at a position with probability equal to their weighted
    Jaccard similarity. About num_hashes * ln(num_hashes) darts fill all positions regardless of set
    size; sets with unfilled positions are retried with more darts. Empty sets get infinite values.
    """
    totals = sets.totals()
    set_ids = counts_to_parent_indices(np.diff(sets.offsets))
    min_ranks = np.full((len(sets), num_hashes), np.inf)
    is_incomplete = totals > 0
    num_darts = num_hashes * (math.log(num_hashes) + 2)
    while is_incomplete.any():
        rank_limits = num_darts / np.where(is_incomplete, totals, 1)
        pending = np.flatnonzero(is_incomplete[set_ids])
        for batch in np.split(
            pending, range(_ELEMENT_BATCH_SIZE, len(pending), _ELEMENT_BATCH_SIZE)
        ):
            dart_elements, ranks, labels = _generate_darts(
                sets.elements[batch], sets.weights[batch], rank_limits[set_ids[batch]]
            )
            np.minimum.at(
                min_ranks.reshape(-1),
                (set_ids[batch] * num_hashes)[dart_elements] + labels % num_hashes,
                ranks,
            )
        is_incomplete &= (min_ranks > rank_limits[:, None]).any(axis=1)
        num_darts *= 2
    return min_ranks


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the element index, rank and random label of every dart up to its element's rank limit.

    Some darts beyond the limit may be included. Region v covers the weights from 2^v - 1 to
    2^(v + 1) - 1 and is split along the rank axis into cells of area 1. A dart above its element's
    weight is a miss and gets an infinite rank.
    """
    region_counts = np.ceil(np.log2(1 + weights)).astype(np.int64)
    region_elements = counts_to_parent_indices(region_counts)
    levels = concat_ranges(0, region_counts)
    widths = np.exp2(levels)
    coverage = (weights[region_elements] + 1 - widths) / widths
    seeds = mix64(elements[region_elements] + (levels.view(np.uint64) << 56))

    cell_counts = np.ceil(rank_limits[region_elements] * widths).astype(np.int64)
    cell_regions = counts_to_parent_indices(cell_counts)
    cell_positions = (
        np.arange(len(cell_regions)) - counts_to_offsets(cell_counts)[cell_regions]
    )
    cell_hashes = mix64(
        seeds[cell_regions] + cell_positions.view(np.uint64) * GOLDEN_RATIO_64
    )
    dart_counts = _POISSON_TABLE[(cell_hashes >> 48).view(np.int64)].astype(np.int64)
    dart_cells = counts_to_parent_indices(dart_counts)
    dart_numbers = (
        np.arange(1, len(dart_cells) + 1) - counts_to_offsets(dart_counts)[dart_cells]
    )
    dart_hashes = mix64(
        cell_hashes[dart_cells] + dart_numbers.view(np.uint64) * GOLDEN_RATIO_64
    )

    regions = cell_regions[dart_cells]
    labels = dart_hashes.view("<u2")[0::4]
    heights = dart_hashes.view("<u2")[1::4]
    ranks = (
        cell_positions[dart_cells] + dart_hashes.view("<u4")[1::2] / 2**32
    ) / widths[regions]
    ranks[heights >= (coverage * 2**16)[regions]] = np.inf
    return region_elements[regions], ranks, labels


def merge_similar_sets(
    sets: WeightedSets, labels: np.ndarray, threshold: float
) -> np.ndarray:
    """Merge the integer cluster ``labels`` of sets with weighted Jaccard of at least ``threshold``.

    A merged cluster takes its lowest label. Comparisons are skipped for sets already in the same
    cluster, and for sets that share too little weight with other clusters to reach the threshold.
    """
    element_ids = (
        pa.array(sets.elements).dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    sizes = np.diff(sets.offsets)
    totals = sets.totals()
    element_labels = np.repeat(labels, sizes)
    seen_labels = np.zeros(len(element_ids), np.int64)
    is_shared = np.zeros(len(element_ids), bool)
    seen_labels[element_ids] = element_labels
    is_shared[element_ids[seen_labels[element_ids] != element_labels]] = True
    max_overlaps = sets.totals(sets.weights * is_shared[element_ids])

    def meets_threshold(overlap: np.ndarray, combined_weight: np.ndarray) -> np.ndarray:
        return overlap >= (threshold - EPSILON) * (combined_weight - overlap)

    labels = labels.copy()
    dense_weights = np.zeros(len(element_ids))
    candidates = np.flatnonzero(
        meets_threshold(max_overlaps, totals + max_overlaps) & (sizes > 0)
    )
    for i, current in enumerate(candidates[:-1]):
        others = candidates[i + 1 :]
        can_match = meets_threshold(
            np.minimum(max_overlaps[current], max_overlaps[others]),
            totals[current] + totals[others],
        )
        others = others[can_match & (labels[others] != labels[current])]
        if len(others):
            current_slice = slice(*sets.offsets[current : current + 2])
            other_indices = concat_ranges(sets.offsets[others], sizes[others])
            dense_weights[element_ids[current_slice]] = sets.weights[current_slice]
            min_weights = np.minimum(
                dense_weights[element_ids[other_indices]], sets.weights[other_indices]
            )
            dense_weights[element_ids[current_slice]] = 0
            overlaps = np.add.reduceat(
                min_weights, counts_to_offsets(sizes[others])[:-1]
            )
            matched_labels = labels[
                [
                    current,
                    *others[
                        meets_threshold(overlaps, totals[current] + totals[others])
                    ],
                ]
            ]
            labels[(labels[:, None] == matched_labels).any(axis=1)] = (
                matched_labels.min()
            )
    return labels
