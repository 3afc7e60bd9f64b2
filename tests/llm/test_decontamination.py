"""Test the latent space against an exact SVD, and detection of injected benchmark items."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm import jobs
from clickloom.llm.decontamination import find_contamination, longest_common_subsequence
from clickloom.llm.latent import Passages, fit_latent_space, word_ids
from tests.llm.corpus import replace_random_words, generate_text, read_sample_rows
from tests.support import collect_sorted_rows, get_sample_dir

ITEMS_SCHEMA = "item_id long, text string, solution string"
WORD_IDS_STRATEGY = st.lists(st.integers(0, 4), max_size=90)


@settings(deadline=None)
@given(WORD_IDS_STRATEGY, WORD_IDS_STRATEGY)
def test_bit_parallel_lcs_matches_dynamic_programming(left, right):
    row = [0] * (len(right) + 1)
    for left_id in left:
        prev_row = row[:]
        for j, right_id in enumerate(right):
            row[j + 1] = (
                prev_row[j] + 1 if left_id == right_id else max(prev_row[j + 1], row[j])
            )
    assert longest_common_subsequence(left, right) == row[-1]


def test_randomised_svd_approximates_exact_svd(frame):
    topics = [" ".join(f"t{topic}w{word}" for word in range(8)) for topic in range(5)]
    encoded_texts = word_ids(
        pa.array(f"{topics[i % 5]} {generate_text(i, 16)}" for i in range(400))
    )
    corpus_df = frame(enumerate(encoded_texts.to_pylist()), "doc_id long, words binary")
    latent_space = fit_latent_space(corpus_df, rank=5, power_iterations=1)

    [passages] = Passages.cut(encoded_texts, latent_space.passage_words)
    columns, values = map(passages.whole, latent_space.entries(passages))
    matrix = np.zeros((400, len(latent_space.basis)))
    np.add.at(matrix, (np.arange(400)[:, None], columns), values)
    expected = np.linalg.svd(matrix, compute_uv=False)[:5]
    assert latent_space.singular_values == pytest.approx(expected, rel=0.02)
    assert np.linalg.norm(matrix @ latent_space.basis, axis=0) == pytest.approx(
        expected, rel=0.02
    )


def test_detects_copies_and_paraphrases_without_false_positives(documents, frame):
    items = [generate_text(f"item {i}", 15 + i) for i in range(50)]
    copies = [item.upper().replace(" ", ", ") for item in items]
    paraphrases = [
        replace_random_words(item, 0, len(item.split()) // 7) for item in items
    ]
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, doc_id)} {injected_text} {generate_text(-doc_id, 60)}",
        )
        for doc_id, injected_text in enumerate([*copies, *paraphrases, *[""] * 200])
    ]
    benchmark_df = frame(
        [(i, item, None) for i, item in enumerate(items)], ITEMS_SCHEMA
    )
    matches_df = find_contamination(documents(rows), benchmark_df, block_words=1200)
    matched_pairs = set(collect_sorted_rows(matches_df, "doc_id", "item_id"))
    assert {(i, i) for i in range(50)} <= matched_pairs
    assert (
        matched_pairs <= {(i, i % 50) for i in range(100)} and len(matched_pairs) >= 97
    )


def test_handles_answer_column_and_edge_cases(documents, frame):
    item = generate_text("item", 40)
    other_item = generate_text("other", 30)
    partial_item = " or ".join(
        " ".join(item.split()[start : start + 8]) for start in (0, 8, 16)
    )
    rows = [
        (1, f"{partial_item} so it is Forty-Two"),
        (2, f"{partial_item} so it is seven"),
        (3, None),
        (4, ""),
    ]
    rows += [
        (5, other_item),
        (5, other_item),
        (5, "clean"),
        (None, other_item),
        (6, "too short"),
    ]
    rows += [(7, f"{generate_text(7, 80_000)} {other_item}")]
    items = [(1, item, "forty two"), *[(None, other_item, None)] * 2]
    items += [(3, None, None), (4, "too short", "")]
    matches_df = find_contamination(
        documents(rows), frame(items, ITEMS_SCHEMA), answer="solution"
    )
    assert collect_sorted_rows(
        matches_df, "doc_id", "item_id", "overlap", "has_answer"
    ) == [
        (None, None, 1.0, True),
        (1, 1, 0.6, True),
        (5, None, 1.0, True),
        (7, None, 1.0, True),
    ]


def test_detects_full_and_partial_copies_of_long_item(documents, frame):
    item = generate_text("essay", 6000)
    excerpt = " ".join(item.split()[1000:1030])
    rows = [
        (1, f"{generate_text(1, 777)} {item}"),
        (2, excerpt),
        (3, generate_text(3, 20_000)),
    ]
    matches_df = find_contamination(
        documents(rows), frame([(1, item, None)], ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(matches_df, "doc_id", "overlap") == [
        (1, 1.0),
        (2, 0.005),
    ]


def test_empty_benchmark_returns_no_matches(documents, frame):
    assert find_contamination(
        documents([(1, generate_text(1, 50))]), frame([], ITEMS_SCHEMA)
    ).isEmpty()


def test_job_matches_substring_search_on_sample_data(spark):
    items = read_sample_rows("sf0.01", "benchmark", "item_id", "text")
    expected = [
        (doc_id, item_id)
        for doc_id, text in read_sample_rows("sf0.01", "documents", "doc_id", "text")
        for item_id, item in items
        if item in text
    ]
    actual = collect_sorted_rows(
        jobs.benchmark_leaks(spark, get_sample_dir("sf0.01")), "doc_id", "item_id"
    )
    assert actual == sorted(expected) and actual
