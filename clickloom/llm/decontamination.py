"""Detection of verbatim or paraphrased benchmark items in training documents.

Document and item passages are embedded in a latent semantic space fitted to the whole corpus. For
each pair with high cosine similarity, the item is verified against the text around the document
passage, using their longest common subsequence of words and whether the item's answer is present.

The items are the query set. They are broadcast in blocks of bounded size, so the corpus is never
shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.arrays import Batches, slice_batches, unpack_binary
from clickloom.llm.frames import Columns, checkpoint, map_batches, as_valid_utf8
from clickloom.llm.latent import (
    BATCH_BYTES,
    LatentSpace,
    Passages,
    fit_latent_space,
    word_ids,
)
from clickloom.operators.joins import union_all
from clickloom.sources.literals import create_literal_df
from clickloom.sources.scratch import release

_MATCHES_SCHEMA = (
    "doc_id long, item_id long, overlap double, has_answer boolean, cosine double"
)
# Number of trailing words used as the answer when an item has no explicit one.
_TRAILING_WORDS = 5
_QUERY_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for matching a benchmark item to a document.

    A candidate passage must reach ``min_cosine`` similarity with an item passage and cover
    ``min_coverage`` of that passage's term weight. Overlap is the fraction of the item's words that
    occur in order in a sliding window intersecting the candidate; windows are twice the item's
    length, with a stride of half its length. The overlap must reach ``min_overlap``, or
    ``min_overlap_with_answer`` if the answer also starts in the window. A partial copy also matches
    if the window contains ``min_quote`` consecutive words of the item. Items shorter than
    ``min_words`` are ignored because their matches are indistinguishable from chance.
    """

    min_cosine: float = 0.38
    min_coverage: float = 0.2
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    min_quote: int = 13
    min_words: int = 8


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    evidence: MatchCriteria = MatchCriteria(),
    answer: str | None = None,
    power_iterations: int = 0,
    block_words: int = 500_000,
) -> DataFrame:
    """Find benchmark items in documents, returning one row per ``doc_id`` and ``item_id`` match.

    Each row has the match's ``overlap``, ``has_answer`` and ``cosine``. ``benchmark`` has
    ``item_id`` and ``text`` columns, and ``answer`` names its answer column. Items without an
    answer fall back to their last five words. Items are processed in blocks of about
    ``block_words`` words; the block size does not affect the result.

    Texts are searched in full, ignoring case and punctuation; null and empty texts never match.
    Rows with the same ID, including null, count as one document or item and report their best
    match. Other columns are ignored, and no rows are returned if either input is empty.
    """
    texts = documents.select(F.col("doc_id").cast("long"), as_valid_utf8())
    corpus = checkpoint(
        map_batches(texts, _hash_documents, "doc_id long, words binary")
    )
    sc = documents.sparkSession.sparkContext
    space = sc.broadcast(fit_latent_space(corpus, power_iterations=power_iterations))
    matches = [create_literal_df(documents.sparkSession, [], _MATCHES_SCHEMA)]
    for items in _iter_item_blocks(benchmark, answer, evidence.min_words, block_words):
        queries = sc.broadcast(_Queries.embed(items, space.value))
        matches.append(
            checkpoint(
                map_batches(corpus, _search, _MATCHES_SCHEMA, space, queries, evidence)
            )
        )
        queries.destroy()
    space.destroy()
    release(corpus)
    best_match = F.max(F.struct("overlap", "has_answer", "cosine")).alias("best")
    pairs = union_all(matches).groupBy("doc_id", "item_id").agg(best_match)
    return pairs.select("doc_id", "item_id", "best.*")


def longest_common_subsequence(first: list[int], second: list[int]) -> int:
    """Return the LCS length, using the bit-parallel recurrence of Crochemore et al. (2001)."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(first):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(first)) - 1
    for mask in filter(None, map(position_masks.get, second)):
        matched = row & mask
        row = ((row + matched) | (row - matched)) & full_mask
    return len(first) - row.bit_count()


@dataclass(frozen=True)
class _Queries:
    """A block of benchmark items, with each passage's embedding, terms and item index."""

    items: pa.RecordBatch
    vectors: np.ndarray
    terms: np.ndarray
    owners: np.ndarray

    @classmethod
    def embed(cls, items: pa.RecordBatch, space: LatentSpace) -> "_Queries":
        batches = Passages.cut(items["words"], space.passage_words)
        parts = [
            (space.embed(batch), batch.whole(batch.halves), batch.texts)
            for batch in batches
        ]
        return cls(items, *map(np.concatenate, zip(*parts)))


def _iter_item_blocks(
    benchmark: DataFrame, answer: str | None, min_words: int, block_words: int
) -> Iterator[pa.RecordBatch]:
    answer_col = (as_valid_utf8(answer) if answer else F.lit("")).alias("answer")
    items = benchmark.select(F.col("item_id").cast("long"), as_valid_utf8(), answer_col)
    items = map_batches(items, _hash_items, "item_id long, words binary, answer binary")
    items = checkpoint(items.filter(F.length("words") >= 4 * min_words).distinct())
    total_bytes = (
        items.select(F.sum(F.length("words") + F.length("answer"))).first()[0] or 0
    )
    n_blocks = math.ceil(total_bytes / 4 / block_words)
    for block in range(n_blocks):
        table = items.filter(
            F.pmod(F.xxhash64("item_id", "words"), n_blocks) == block
        ).toArrow()
        yield from filter(len, table.combine_chunks().to_batches())
    release(items)


def _hash_documents(batches: Batches) -> Iterator[Columns]:
    for batch in slice_batches(batches, "text"):
        yield {"doc_id": batch["doc_id"], "words": word_ids(batch["text"])}


def _hash_items(batches: Batches) -> Iterator[Columns]:
    for batch in slice_batches(batches, "text"):
        words = word_ids(batch["text"])
        answer = word_ids(batch["answer"])
        yield {"item_id": batch["item_id"], "words": words, "answer": answer}


def _search(
    batches: Batches, space: Broadcast, queries: Broadcast, evidence: MatchCriteria
) -> Iterator[Columns]:
    items = queries.value.items
    passage_words = space.value.passage_words
    questions = _decode_word_ids(items["words"])
    answers = _decode_word_ids(items["answer"])
    for batch in slice_batches(batches, "words", BATCH_BYTES):
        words, offsets = unpack_binary(batch["words"], "<u4")
        windows: dict[tuple[int, int, int], float] = {}
        for doc, start, item, cosine in _find_candidate_passages(
            batch, space.value, queries.value, evidence
        ):
            stride = max(len(questions[item]) // 2, 1)
            min_start = start - len(questions[item])
            for pos in range(
                max(min_start, 0) // stride * stride, start + passage_words, stride
            ):
                windows[doc, item, pos] = max(windows.get((doc, item, pos), 0), cosine)
        matches = []
        for (doc, item, pos), cosine in windows.items():
            suffix = words[offsets[doc] + pos : offsets[doc + 1]]
            if result := _verify_match(
                suffix, questions[item], answers[item], evidence
            ):
                matches.append((doc, item, *result, cosine))
        if matches:
            doc_indices, item_indices, overlaps, has_answer, cosines = map(
                list, zip(*matches)
            )
            yield {
                "doc_id": batch["doc_id"].take(doc_indices),
                "item_id": items["item_id"].take(item_indices),
                "overlap": overlaps,
                "has_answer": has_answer,
                "cosine": cosines,
            }


def _decode_word_ids(words: pa.Array) -> list[list[int]]:
    return [np.frombuffer(ids, "<u4").tolist() for ids in words.to_pylist()]


def _find_candidate_passages(
    batch: pa.RecordBatch,
    space: LatentSpace,
    queries: _Queries,
    evidence: MatchCriteria,
) -> Iterator[tuple[int, int, int, float]]:
    """Yield (document index, word offset, item index, cosine) for each candidate passage."""
    for passages in Passages.cut(batch["words"], space.passage_words):
        vectors = space.embed(passages)
        terms = passages.whole(passages.halves)
        for start in range(0, len(queries.vectors), _QUERY_BATCH_SIZE):
            cosines = vectors @ queries.vectors[start : start + _QUERY_BATCH_SIZE].T
            similar = np.flatnonzero(cosines >= evidence.min_cosine)
            rows, cols = np.divmod(similar, cosines.shape[1])
            mask = (
                space.coverage(queries.terms[start + cols], terms[rows])
                >= evidence.min_coverage
            )
            locations = (
                passages.texts[rows],
                passages.starts[rows],
                queries.owners[start + cols],
            )
            yield from zip(
                *(array[mask].tolist() for array in (*locations, cosines.take(similar)))
            )


def _verify_match(
    words: np.ndarray, question: list[int], answer: list[int], evidence: MatchCriteria
) -> tuple[float, bool] | None:
    """Return (overlap, has_answer) if the window at the start of ``words`` matches, else None."""
    answer = answer or question[-_TRAILING_WORDS:]
    window_size = 2 * len(question)
    text = words[: window_size + len(answer) - 1].tolist()
    lcs_length = longest_common_subsequence(question, text[:window_size])
    has_answer = answer[0] in text and tuple(answer) in _ngram_set(text, len(answer))
    threshold = evidence.min_overlap_with_answer if has_answer else evidence.min_overlap
    overlap = lcs_length / len(question)
    n = evidence.min_quote
    if overlap >= threshold or (
        lcs_length >= n and _ngram_set(question, n) & _ngram_set(text, n)
    ):
        return overlap, has_answer
    return None


def _ngram_set(words: list[int], n: int) -> set[tuple[int, ...]]:
    return set(zip(*(words[shift:] for shift in range(n))))
