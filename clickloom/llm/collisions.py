"""Query-aware LSH (QALSH) collision counting over one shard of vectors (Huang et al., VLDB 2015).

For each of several random directions, the index stores the vectors sorted by their projection. A
vector collides with a query on a direction if it lies in a window centred on the query's
projection. Virtual rehashing widens all windows incrementally and counts only the new entries.
Vectors that reach the collision threshold are scored exactly, and the search stops once its k-th
best result lies within the radius that corresponds to the windows.

Maximum inner product search is reduced to nearest-neighbour search by scaling the vectors into the
unit ball and adding one coordinate that places them on the unit sphere.
"""

import functools
import math
from dataclasses import dataclass, field
from statistics import NormalDist

import numpy as np

# Window half-width, in standard deviations of the projection of a distance equal to the radius.
_WINDOW_WIDTH = 1.2
_INITIAL_RADIUS = 1 / 16
_LEAST_GROWTH, _MOST_GROWTH = 1.15, 8.0


@dataclass
class _QueryState:
    """Search state for one query: collision counts, window bounds and top verified results."""

    query: np.ndarray
    best_possible: float
    floor: float
    counts: np.ndarray
    low: list[int]
    high: list[int]
    radius: float = _INITIAL_RADIUS
    rows: np.ndarray = field(default_factory=lambda: np.arange(0))
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def __post_init__(self) -> None:
        if self.floor > -math.inf:
            self.radius = max(self.radius, self.radius_needed())

    def radius_needed(self) -> float:
        """Return the distance at which a vector's score equals the minimum score, ``floor``."""
        return math.sqrt(max(2 - 2 * self.floor / self.best_possible, 0))


class CollisionIndex:
    """LSH index that finds a vector within the final radius with probability >= ``confidence``."""

    def __init__(
        self, vectors: np.ndarray, n_hashes: int, confidence: float, seed: int
    ) -> None:
        self._vectors = vectors
        self._directions = _directions(vectors.shape[1] + 1, n_hashes, seed)
        self._longest = _lengths(vectors).max()
        scaled = vectors / self._longest
        extra_coordinate = np.sqrt((1 - (scaled**2).sum(axis=1, keepdims=True)).clip(0))
        projections = self._directions @ np.hstack([scaled, extra_coordinate]).T
        order = np.argsort(projections, axis=1)
        self._sorted = np.take_along_axis(projections, order, axis=1)
        self._rows = order.astype(np.min_scalar_type(len(vectors))).ravel()

        prob = 2 * NormalDist().cdf(_WINDOW_WIDTH) - 1
        collision_dist = NormalDist(
            n_hashes * prob, math.sqrt(n_hashes * prob * (1 - prob))
        )
        self._threshold = max(math.ceil(collision_dist.inv_cdf(1 - confidence)), 1)

    def search(
        self, queries: np.ndarray, k: int, min_scores: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each query's top ``k`` rows and inner products, breaking ties by lowest row.

        Results below a query's minimum score are excluded, which fixes the search radius up front.
        """
        k, norms = min(k, len(self._vectors)), _lengths(queries)
        centres = queries / norms[:, None] @ self._directions[:, :-1].T
        query_params = zip(queries, norms * self._longest, min_scores)
        states = [
            _QueryState(*params, np.zeros(len(self._vectors), np.int16), start, start)
            for params, start in zip(query_params, self._positions(centres))
        ]
        active = list(range(len(queries)))
        while active:
            half_width = _WINDOW_WIDTH * np.array(
                [[states[idx].radius] for idx in active]
            )
            lows, highs = (
                self._positions(centres[active] + sign * half_width) for sign in (-1, 1)
            )
            active = [
                idx
                for idx, low, high in zip(active, lows, highs)
                if self._widen(states[idx], low, high, k)
            ]
        return [(state.rows, state.scores) for state in states]

    def _positions(self, projections: np.ndarray) -> list[list[int]]:
        """Return each query's insertion point per direction in the flattened sorted arrays."""
        indices = [
            array.searchsorted(values)
            for array, values in zip(self._sorted, projections.T)
        ]
        return (
            np.transpose(indices) + len(self._vectors) * np.arange(len(indices))
        ).tolist()

    def _tally(self, starts: list[int], ends: list[int]) -> np.ndarray:
        """Count each vector's occurrences in the given ranges of the sorted arrays."""
        entries = np.concatenate(
            list(map(self._rows.__getitem__, map(slice, starts, ends)))
        )
        counts = np.zeros(len(self._vectors), np.int16)
        np.add.at(counts, entries, np.int16(1))
        return counts

    def _widen(
        self, state: _QueryState, low: list[int], high: list[int], k: int
    ) -> bool:
        """Widen the windows and verify new candidates. Return True if the search must continue."""
        unverified = state.counts < self._threshold
        n_inside = sum(high) - sum(low)
        n_previous = sum(state.high) - sum(state.low)
        if n_inside - n_previous <= len(self._rows) - n_inside:
            state.counts += self._tally(low + state.high, state.low + high)
        else:
            # Count the complement, as fewer entries remain outside the windows than were added.
            offsets = list(range(0, len(self._rows) + 1, len(self._vectors)))
            state.counts = len(low) - self._tally(
                offsets[:-1] + high, low + offsets[1:]
            )
        state.low, state.high = low, high

        candidates = np.flatnonzero(unverified & (state.counts >= self._threshold))
        if len(candidates):
            rows = np.append(state.rows, candidates)
            # Unlike matmul, einsum sums every row in the same order, so duplicate vectors tie.
            new_scores = np.einsum(
                "ij,j->i", self._vectors.take(candidates, axis=0), state.query
            )
            scores = np.append(state.scores, new_scores)
            if len(scores) >= k:
                state.floor = max(state.floor, np.partition(scores, -k)[-k])
            top_k = np.flatnonzero(scores >= state.floor)
            top_k = top_k[np.lexsort((rows[top_k], -scores[top_k]))[:k]]
            state.rows, state.scores = rows[top_k], scores[top_k]

        if state.radius >= (target := state.radius_needed()):
            return False
        # Collisions grow no faster than the radius, so this step does not overshoot by much.
        growth = self._threshold / max(np.partition(state.counts, -k)[-k], 1)
        state.radius = min(
            target, state.radius * min(max(growth, _LEAST_GROWTH), _MOST_GROWTH)
        )
        return True


def _lengths(vectors: np.ndarray) -> np.ndarray:
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


@functools.cache
def _directions(dimensions: int, count: int, seed: int) -> np.ndarray:
    """Generate block-orthogonal random directions; a unit vector's projection has variance 1."""
    rng, blocks = np.random.default_rng(seed), []
    for offset in range(0, count, dimensions):
        shape = (dimensions, min(dimensions, count - offset))
        blocks.append(np.linalg.qr(rng.standard_normal(shape))[0].T)
    return np.vstack(blocks) * math.sqrt(dimensions)
