"""Test DartMinHash against exact weighted Jaccard, and clustering against all-pairs comparison."""

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from clickloom.llm import jobs
from clickloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from clickloom.llm.weighted_sets import WeightedSets, dart_signatures
from tests.llm.corpus import replace_random_words, generate_text, read_sample_rows
from tests.support import assert_same_rows, collect_sorted_rows, get_sample_dir


def compute_shingle_weights(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    shingles = [
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    ]
    counts = Counter(shingles if words else [text or ""])
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def brute_force_clusters(rows):
    shingles = {doc_id: compute_shingle_weights(text) for doc_id, text in rows}
    clusters = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a].keys().isdisjoint(shingles[b]):
            continue
        if (shingles[a] & shingles[b]).total() >= (0.8 - 1e-9) * (
            shingles[a] | shingles[b]
        ).total():
            min_label, max_label = sorted([clusters[a], clusters[b]])
            clusters = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in clusters.items()
            }
    return clusters.items()


@pytest.mark.parametrize(
    ("elements", "scale"), [(1, 1.0), (30, 0.1), (30, 20.0), (5000, 3.0)]
)
def test_signature_match_rate_approximates_weighted_jaccard(elements, scale):
    weights = np.random.default_rng(elements).uniform(0.05, 1, (2, elements)) * scale
    element_ids = np.tile(np.arange(elements, dtype=np.uint64), 2)
    weighted_sets = WeightedSets(
        element_ids, weights.ravel(), np.array([0, elements, elements, 2 * elements])
    )
    first_signature, empty_signature, second_signature = dart_signatures(
        weighted_sets, 2048
    )
    jaccard = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert np.mean(first_signature == second_signature) == pytest.approx(
        jaccard, abs=0.045
    )
    assert np.isfinite(first_signature).all() and np.isinf(empty_signature).all()


@pytest.mark.parametrize("tile_seats", [256, 1])
def test_clusters_match_brute_force(documents, tile_seats):
    texts = [generate_text(seed, 150) for seed in range(12)]
    texts += [replace_random_words(texts[i % 12], i, 1 + i % 5) for i in range(60)]
    texts += [
        replace_random_words(texts[0], f"crowd {i}", 3 + i % 2) for i in range(60)
    ]
    texts += [
        f"{generate_text('template', 120)} {generate_text(-i, 25)}"
        for i in range(1, 30)
    ]
    for step in range(15):
        texts.append(replace_random_words(texts[-1], f"chain {step}", 2))
    texts += [None, "", "?!", "?!", "...", "Two words", "two, WORDS!", "two"]
    texts += ["ka " * 500, "ka " * 450]
    texts += [
        generate_text("long", 30_000),
        replace_random_words(generate_text("long", 30_000), 0, 100),
    ]
    rows = list(enumerate(reversed(texts)))
    clusters_df = cluster_near_duplicates(
        documents(rows), SimilarityConfig(tile_seats=tile_seats)
    )
    assert_same_rows(collect_sorted_rows(clusters_df), brute_force_clusters(rows))


def test_job_matches_brute_force_on_sample_data(spark):
    expected = brute_force_clusters(
        read_sample_rows("sf0.001", "documents", "doc_id", "text")
    )
    assert_same_rows(
        collect_sorted_rows(jobs.near_duplicates(spark, get_sample_dir("sf0.001"))),
        expected,
    )


def test_deduplication_keeps_one_row_per_cluster(documents):
    text_a, text_b, text_c = (generate_text(seed, 200) for seed in range(3))
    rows = [
        (7, text_a),
        (4, replace_random_words(text_a, 0, 1)),
        (None, text_a),
        (8, text_b),
        (8, text_b),
    ]
    docs_df = documents(
        [*rows, (8, "another text"), (None, text_c), (10, None), (11, "")]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [rows[1], (8, text_b), (8, "another text"), (None, text_c), (10, None)]
    assert_same_rows(collect_sorted_rows(deduplicated_df, "doc_id", "text"), expected)


def test_clustering_preserves_rows_with_null_and_duplicate_ids(documents):
    docs_df = documents(
        [(None, "alone"), (None, "copied"), (3, "copied"), (3, "copied")]
    )
    assert collect_sorted_rows(cluster_near_duplicates(docs_df)) == [
        (None, None),
        (None, 3),
        (3, 3),
        (3, 3),
    ]


def test_handles_empty_input(documents):
    assert cluster_near_duplicates(documents([])).isEmpty()
