"""Latent semantic analysis of passages, using a distributed randomised SVD of their TF-IDF matrix.

The matrix has one row per passage and is never materialized. Passages are sliding word windows with
50% overlap; terms are weighted by inverse passage frequency and mapped to a fixed number of columns
by signed feature hashing. The SVD follows Halko, Martinsson and Tropp (SIAM Review, 2011), with a
sparse random test matrix. Each step accumulates a fixed-size matrix in one pass over all passages.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.arrays import (
    Batches,
    counts_to_offsets,
    counts_to_parent_indices,
    pack_binary,
    concat_ranges,
    mix64,
    slice_batches,
    unpack_binary,
)
from clickloom.llm.frames import sum_vectors
from clickloom.llm.words import hash_words

BATCH_BYTES = 1 << 20

_NUM_TERM_BUCKETS = 1 << 18
_NUM_COLUMNS = 1 << 12
_OVERSAMPLING = 16
# Floor singular values at this fraction of the largest to limit the scaling of weak components.
_SINGULAR_VALUE_CUTOFF = 0.02
# Half-passages per batch. Their gathered vectors should fit in the CPU cache.
_HALF_PASSAGE_BATCH_SIZE = 64
_PASSAGE_BATCH_SIZE = 2048


def word_ids(texts: pa.Array) -> pa.Array:
    """Encode each text as a binary value of packed, nonzero 32-bit word hashes."""
    hashes, offsets = hash_words(texts)
    return pack_binary(np.maximum(hashes >> 32, 1).astype("<u4"), offsets)


@dataclass(frozen=True)
class Passages:
    """A batch of passages, each spanning zero-padded rows ``first`` and ``first + 1`` of ``halves``.

    Terms are deduplicated within each half so that repeated words cannot dominate a passage.
    ``texts`` and ``starts`` hold each passage's text index and starting word offset.
    """

    halves: np.ndarray
    first: np.ndarray
    texts: np.ndarray
    starts: np.ndarray

    @classmethod
    def cut(cls, words: pa.Array, length: int) -> Iterator["Passages"]:
        """Split ``word_ids`` output into passages of ``length`` words, yielding bounded batches."""
        ids, offsets = unpack_binary(words, "<u4")
        stride = length // 2
        word_counts = np.diff(offsets)
        half_counts = np.maximum(-(-word_counts // stride), 2)
        row_offsets = counts_to_offsets(half_counts)
        halves = np.zeros((row_offsets[-1], stride), np.int32)
        halves.reshape(-1)[concat_ranges(row_offsets[:-1] * stride, word_counts)] = (
            ids & (_NUM_TERM_BUCKETS - 1)
        )
        halves.sort(axis=1)
        halves[:, 1:][halves[:, 1:] == halves[:, :-1]] = 0
        first_rows = concat_ranges(row_offsets[:-1], half_counts - 1)
        text_indices = counts_to_parent_indices(half_counts - 1)
        starts = (first_rows - row_offsets[text_indices]) * stride
        for offset in range(0, len(first_rows), _PASSAGE_BATCH_SIZE):
            chunk = slice(offset, offset + _PASSAGE_BATCH_SIZE)
            low, high = first_rows[chunk][[0, -1]]
            yield cls(
                halves[low : high + 2],
                first_rows[chunk] - low,
                text_indices[chunk],
                starts[chunk],
            )

    def whole(self, word_values: np.ndarray) -> np.ndarray:
        """Rearrange an array shaped like ``halves`` into one row per passage."""
        return np.hstack([word_values[self.first], word_values[self.first + 1]])


@dataclass(frozen=True)
class LatentSpace:
    """An LSA model: signed IDF ``weights`` per term and a ``basis`` with a row per TF-IDF column."""

    passage_words: int
    weights: np.ndarray
    basis: np.ndarray
    singular_values: np.ndarray | None = None

    def entries(self, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
        """Return the TF-IDF column index and value of each term in ``passages.halves``."""
        return passages.halves & (_NUM_COLUMNS - 1), self.weights.take(passages.halves)

    def project(self, passages: Passages) -> np.ndarray:
        """Project the passages' TF-IDF rows onto the basis."""
        columns, values = self.entries(passages)
        half_vectors = np.empty((len(columns), 1, self.basis.shape[1]), np.float32)
        for offset in range(0, len(columns), _HALF_PASSAGE_BATCH_SIZE):
            chunk = slice(offset, offset + _HALF_PASSAGE_BATCH_SIZE)
            np.matmul(
                values[chunk, None],
                self.basis.take(columns[chunk], axis=0),
                out=half_vectors[chunk],
            )
        return (half_vectors[:-1, 0] + half_vectors[1:, 0])[passages.first]

    def embed(self, passages: Passages) -> np.ndarray:
        """Return L2-normalised embeddings, whitened to weight all latent components equally.

        Without whitening, dominant components such as language would make all passages look similar.
        """
        min_scale = max(self.singular_values[0] * _SINGULAR_VALUE_CUTOFF, 1)
        vectors = self.project(passages) / self.singular_values.clip(min_scale).astype(
            np.float32
        )
        vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors)).clip(1e-20)[:, None]
        return vectors

    def coverage(
        self, query_terms: np.ndarray, candidate_terms: np.ndarray
    ) -> np.ndarray:
        """Return the fraction of each query row's squared term weight covered by its candidate."""
        is_shared = np.zeros(query_terms.shape, bool)
        for terms in candidate_terms.T:
            is_shared |= query_terms == terms[:, None]
        squared_weights = self.weights.take(query_terms) ** 2
        return np.einsum("ij,ij->i", squared_weights, is_shared) / squared_weights.sum(
            axis=1
        )


def fit_latent_space(
    corpus: DataFrame,
    rank: int = 128,
    passage_words: int = 24,
    power_iterations: int = 0,
) -> LatentSpace:
    """Fit the top ``rank`` right singular vectors on a corpus of ``doc_id`` and ``words``.

    Each power iteration adds another, slower pass and brings the result closer to the exact SVD.
    """
    sc = corpus.sparkSession.sparkContext
    sketch_width = rank + _OVERSAMPLING
    corpus = corpus.select(F.xxhash64("doc_id").alias("seed"), "words")

    def aggregate_matrix(
        add: Callable[..., None], num_rows: int, space: LatentSpace
    ) -> np.ndarray:
        broadcast_space = sc.broadcast(space)
        total = sum_vectors(corpus, add, (num_rows, sketch_width), broadcast_space)
        broadcast_space.destroy()
        return total

    def with_orthonormal_basis(sketch: np.ndarray) -> LatentSpace:
        return replace(
            space, basis=np.linalg.qr(sketch)[0].astype(np.float32, order="C")
        )

    counts = sum_vectors(
        corpus, _count_passage_frequencies, (_NUM_TERM_BUCKETS + 1,), passage_words
    )
    signs = np.random.default_rng(0).choice([-1, 1], _NUM_TERM_BUCKETS)
    weights = signs * np.log1p((1 + counts[-1]) / (1 + counts[:-1]))
    weights[0] = 0
    space = LatentSpace(
        passage_words, weights.astype(np.float32), np.empty((_NUM_COLUMNS, 0))
    )

    space = with_orthonormal_basis(aggregate_matrix(_add_sketch, _NUM_COLUMNS, space))
    for _ in range(power_iterations):
        space = with_orthonormal_basis(
            aggregate_matrix(_add_power_step, _NUM_COLUMNS, space)
        )
    eigenvalues, eigenvectors = np.linalg.eigh(
        aggregate_matrix(_add_gram, sketch_width, space)
    )
    return replace(
        space,
        basis=np.ascontiguousarray(
            space.basis @ eigenvectors[:, ::-1][:, :rank], np.float32
        ),
        singular_values=np.sqrt(eigenvalues[::-1][:rank].clip(0)),
    )


def _iter_passages(
    batches: Batches, length: int
) -> Iterator[tuple[pa.RecordBatch, Passages]]:
    for batch in slice_batches(batches, "words", BATCH_BYTES):
        for passages in Passages.cut(batch["words"], length):
            yield batch, passages


def _count_passage_frequencies(
    counts: np.ndarray, batches: Batches, length: int
) -> None:
    """Accumulate each term's passage frequency, with the total passage count in ``counts[-1]``."""
    for _, passages in _iter_passages(batches, length):
        terms = np.sort(passages.whole(passages.halves), axis=1)
        np.add.at(counts, terms[np.diff(terms, axis=1, prepend=np.int32(0)) != 0], 1.0)
        counts[-1] += len(terms)


def _add_sketch(sketch: np.ndarray, batches: Batches, shared: Broadcast) -> None:
    """Accumulate ``A.T @ R`` for TF-IDF matrix A and a test matrix R with one random ±1 per row."""
    space = shared.value
    sketch_width = sketch.shape[1]
    for batch, passages in _iter_passages(batches, space.passage_words):
        seeds = batch["seed"].to_numpy()[passages.texts] + passages.starts
        random_bits = (mix64(seeds.view(np.uint64)) >> 32).view(np.int64)[:, None]
        columns, values = map(passages.whole, space.entries(passages))
        flat_indices = columns * sketch_width + (random_bits >> 1) % sketch_width
        signs = (random_bits & 1) * 2.0 - 1
        np.add.at(sketch.reshape(-1), flat_indices.ravel(), (values * signs).ravel())


def _add_power_step(sketch: np.ndarray, batches: Batches, shared: Broadcast) -> None:
    """Accumulate ``A.T @ A @ basis`` for TF-IDF matrix A."""
    space = shared.value
    for _, passages in _iter_passages(batches, space.passage_words):
        columns, values = map(passages.whole, space.entries(passages))
        for sketch_column, scores in zip(sketch.T, space.project(passages).T):
            sketch_column += np.bincount(
                columns.ravel(), (values * scores[:, None]).ravel(), _NUM_COLUMNS
            )


def _add_gram(gram: np.ndarray, batches: Batches, shared: Broadcast) -> None:
    for _, passages in _iter_passages(batches, shared.value.passage_words):
        projected = shared.value.project(passages)
        gram += projected.T @ projected
