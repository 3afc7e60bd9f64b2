"""Test importance resampling: held-out accuracy, importance weights and sampling distribution.

The low-quality texts and toxic words defined here are synthetic.
"""

import math

import numpy as np
import pyarrow as pa
import pytest

from clickloom.llm import jobs, quality
from clickloom.llm.words import hash_words
from tests.llm.corpus import generate_text
from tests.support import assert_same_rows, collect_sorted_rows, get_sample_dir

LABELS_SCHEMA = "doc_id long, quality int"


def insulting(seed):
    return f"{generate_text(seed, 60)} grobble {generate_text(-seed, 60)} Snarf, {generate_text(seed + 0.5, 60)} grobble"


def test_separates_high_and_low_quality_held_out_documents(spark):
    data_dir = get_sample_dir("sf0.01")
    docs_df, labels_df = (
        jobs.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    sample_df = jobs.sample_like_labelled(docs_df, labels_df.filter("doc_id % 3 != 0"))
    kept_by_id = dict(collect_sorted_rows(sample_df, "doc_id", "kept"))
    held_out = collect_sorted_rows(
        labels_df.filter("doc_id % 3 = 0"), "doc_id", "quality", "toxic"
    )
    assert (
        np.mean(
            [
                kept_by_id[doc_id]
                for doc_id, high_quality, toxic in held_out
                if high_quality and not toxic
            ]
        )
        >= 0.98
    )
    assert (
        np.mean(
            [
                kept_by_id[doc_id]
                for doc_id, high_quality, _ in held_out
                if not high_quality
            ]
        )
        <= 0.1
    )


def test_rejects_held_out_toxic_documents_despite_high_quality(spark):
    data_dir = get_sample_dir("sf0.1")
    docs_df, labels_df = (
        jobs.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    sample_df = jobs.sample_like_labelled(docs_df, labels_df.filter("doc_id % 3 != 1"))
    high_quality_df = sample_df.join(
        labels_df.filter("doc_id % 3 = 1 and quality = 1"), "doc_id"
    )
    results = collect_sorted_rows(high_quality_df, "toxic", "kept")
    assert np.mean([kept for toxic, kept in results if toxic]) <= 0.15
    assert np.mean([kept for toxic, kept in results if not toxic]) >= 0.99


def test_discriminative_words_require_distinct_contexts(documents):
    target_df = documents(
        (doc_id, generate_text(doc_id, 300)) for doc_id in range(100, 200)
    )
    duplicates = [
        f"{generate_text('copied', 50)} rarity {generate_text('on', 50)}"
    ] * 200
    negative_df = documents(
        enumerate([*map(insulting, range(1, 21)), *duplicates, None, ""])
    )
    grobble_hash, snarf_hash = hash_words(pa.array(["grobble snarf"]))[0].tolist()
    assert quality.find_discriminative_words(negative_df, target_df).tolist() == sorted(
        [grobble_hash, snarf_hash]
    )
    assert quality.find_discriminative_words(
        negative_df, target_df, max_words=1
    ).tolist() == [grobble_hash]
    assert not len(quality.find_discriminative_words(negative_df, documents([])))


def test_last_bucket_is_reserved_for_flagged_words():
    flagged_hashes = hash_words(pa.array(["snarf"]))[0]
    buckets, _ = quality.ngram_buckets(
        pa.array(["ka Snarf lo mi snarf", "", "ne"]), 2, flagged_hashes
    )
    assert buckets.tolist() == [[0, 1, 0, 0, 1, 0], [0, 1, 1, 0, 1, 0]]


def test_learns_toxic_words_from_labels(documents, frame):
    texts = [generate_text(seed, 300) for seed in range(100)] + list(
        map(insulting, range(100, 130))
    )
    labels = [(doc_id, 1, 0 if doc_id % 2 else None) for doc_id in range(70)]
    labels += [(doc_id, 1, 1) for doc_id in [*range(100, 120), 100, None]]
    labels = frame(labels, f"{LABELS_SCHEMA}, toxic int")
    sample_df = jobs.sample_like_labelled(documents(enumerate(texts)), labels)
    assert collect_sorted_rows(sample_df.filter("not kept"), "doc_id") == list(
        zip(range(100, 130))
    )


def test_log_weights_equal_log_likelihood_ratio(documents):
    texts = [generate_text(seed, 40) for seed in range(30)] + [
        "ka $$$ " * 50,
        "lo lo " * 50,
    ]
    doc_buckets = [
        quality.ngram_buckets(pa.array([text]), 64)[0].ravel() for text in texts
    ]
    raw_counts, target_counts = (
        np.bincount(np.concatenate(subset), minlength=64)
        for subset in (doc_buckets, doc_buckets[:20])
    )
    raw_probs = raw_counts / raw_counts.sum()
    target_probs = (
        target_counts + target_counts.sum() / raw_counts.sum() + 64 * raw_probs
    ) / (target_counts.sum() + 64)
    expected = [
        np.log(target_probs[buckets] / raw_probs[buckets]).sum()
        for buckets in doc_buckets
    ]

    docs_df = documents(enumerate(texts))
    model = quality.fit_importance_model(
        docs_df, docs_df.filter("doc_id < 20"), None, 64, 1.0
    )
    sample_df = quality.resample(docs_df, model)
    assert_same_rows(
        collect_sorted_rows(sample_df, "doc_id", "log_weight"), enumerate(expected)
    )
    assert collect_sorted_rows(sample_df.filter("not kept"), "doc_id") == [(30,), (31,)]


def test_samples_documents_in_proportion_to_weight(documents):
    # A one-word text has two n-grams, so its weight is 3, compared with 1 for an empty text.
    model = quality.ImportanceModel(np.full((1, 8), math.log(3) / 2), None)
    docs_df = documents((doc_id, "word" * (doc_id % 2)) for doc_id in range(6000))
    sample_df = quality.resample(docs_df, model, size=400)
    ranked_rows = sorted(
        collect_sorted_rows(sample_df, "rank", "sample_key", "kept", "doc_id")
    )
    ranks, sample_keys, kept_flags, doc_ids = map(list, zip(*ranked_rows))
    assert ranks == list(range(1, 6001)) and sample_keys == sorted(
        sample_keys, reverse=True
    )
    assert kept_flags == [True] * 400 + [False] * 5600
    assert np.mean(np.array(doc_ids[:400]) % 2) == pytest.approx(0.745, abs=0.07)


def test_handles_edge_cases(documents, frame):
    rows = [(doc_id, generate_text(doc_id, 200), "en") for doc_id in range(40)]
    rows += [
        (0, generate_text(0, 200), "en"),
        (1, "| ka " * 900, "en"),
        (50, None, "en"),
        (51, "", None),
    ]
    rows += [
        (52, generate_text(52, 50_000), "en"),
        (53, "sin etiquetas", "es"),
        (None, "ka", "en"),
    ]
    labels_df = frame(
        [(1, None), *((doc_id, 1) for doc_id in [*range(2, 40), 2, None])],
        LABELS_SCHEMA,
    )
    sample_df = jobs.sample_like_labelled(documents(rows), labels_df)
    log_weights = dict(collect_sorted_rows(sample_df, "doc_id", "log_weight"))
    assert len(log_weights) == sample_df.count() == 45
    assert [log_weights[doc_id] for doc_id in (50, 51, 53)] == pytest.approx(
        [0, 0, 0], abs=1e-9
    )
    assert collect_sorted_rows(sample_df.filter("not kept"), "doc_id") == [(1,)]


def test_target_selection_respects_max_documents(documents, frame):
    docs_df = documents((doc_id, "text") for doc_id in range(2000))
    labels_df = frame([(doc_id, 1) for doc_id in range(2000)], LABELS_SCHEMA)
    assert (
        90
        <= quality.select_target_documents(
            docs_df, labels_df, max_documents=100
        ).count()
        <= 100
    )


def test_handles_empty_input_or_labels(documents, frame):
    assert jobs.sample_like_labelled(
        documents([]), frame([(1, 1)], LABELS_SCHEMA)
    ).isEmpty()
    sample_df = jobs.sample_like_labelled(
        documents([(1, "ka $$$ " * 50)]), frame([], LABELS_SCHEMA)
    )
    assert collect_sorted_rows(sample_df, "doc_id", "kept") == [(1, True)]
