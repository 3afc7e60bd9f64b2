"""Test suffix arrays against naive sorting, and repeat removal against sliding window counts."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm import jobs
from clickloom.llm.repeats import remove_repeats
from clickloom.llm.suffix_array import suffix_array
from tests.llm.corpus import replace_random_words, generate_text, read_sample_rows
from tests.support import assert_same_rows, collect_sorted_rows, get_sample_dir


def brute_force_repeats(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [text[i : i + length] for i in range(len(text) - length + 1)] for text in texts
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows):
        repeat_mask = bytearray(len(text))
        for start, window in enumerate(doc_windows):
            if window_counts[window] > 1:
                repeat_mask[start : start + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", repeat_mask)]
        yield doc_id, len(text), spans, bytes(
            b for b, is_repeat in zip(text, repeat_mask) if not is_repeat
        )


def make_edge_case_rows(length):
    passage = "".join(f"{i:x}," for i in range(1000, 1100))
    original = generate_text("original", 400)
    texts = [
        original,
        *(replace_random_words(original, seed, seed) for seed in range(1, 12)),
    ]
    # Shared substrings near the length threshold, plus one repeated only across a text boundary.
    texts += [
        f"{generate_text(n, 30)}<{passage[:n]}>{n}"
        for n in range(length - 4, length + 3)
    ]
    unsplit_text = generate_text("split", 200)[:length]
    texts += [unsplit_text, unsplit_text[: length // 2], unsplit_text[length // 2 :]]
    texts += ["a" * length, "b" * (length + 1), "c" * 70_000]
    texts += ["ñé " * 500, "dé" * 300 + "!" + "dé" * 9]
    texts += [
        f"{generate_text(1, 80)} {generate_text(2, 15_000)} {generate_text(1, 80)}",
        None,
        "",
        "short",
        "short",
    ]
    duplicate_text = generate_text("twice", 90)
    return [
        *enumerate(texts),
        (0, generate_text("other", 90)),
        (99, duplicate_text),
        (99, duplicate_text),
        (None, original),
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.integers(1, 6).flatmap(
        lambda max_symbol: st.lists(st.integers(0, max_symbol), max_size=80)
    )
)
def test_suffix_array_matches_naive_sort(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, int)).tolist() == expected


@pytest.mark.parametrize(
    ("length", "max_anchor_pieces"), [(200, None), (200, 2), (37, None)]
)
def test_repeat_removal_matches_brute_force(documents, length, max_anchor_pieces):
    rows = make_edge_case_rows(length)
    cleaned = remove_repeats(documents(rows), length, max_anchor_pieces).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for row in cleaned
    ]
    assert_same_rows(actual, brute_force_repeats(rows, length))


def test_job_matches_brute_force_on_sample_data(spark):
    rows = read_sample_rows("sf0.001", "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_repeats(rows, 200)
    ]
    assert_same_rows(
        collect_sorted_rows(jobs.repeat_removal(spark, get_sample_dir("sf0.001"))),
        expected,
    )


def test_handles_empty_input(documents):
    assert remove_repeats(documents([])).isEmpty()
