"""Test temperature mixing: the exponent solver, per-source quotas and sample order."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickloom.llm.mixing import Mixture, mix_sources, solve_exponent
from tests.support import collect_sorted_rows

SIZES = np.array([9000.0, 900.0, 100.0])
ONE_EACH = np.ones(3)


def compute_mixing_weights(exponent):
    return SIZES**exponent / (SIZES**exponent).sum()


def test_exponent_meets_target_entropy():
    weights = compute_mixing_weights(
        solve_exponent(SIZES, ONE_EACH, 10_000, Mixture(0.9, max_epochs=100))
    )
    assert -weights @ np.log(weights) == pytest.approx(0.9 * math.log(3))


def test_default_target_gives_square_root_weights_for_similar_sizes():
    exponent = solve_exponent(np.array([99.0, 100.0, 101.0]), ONE_EACH, 300, Mixture())
    assert exponent == pytest.approx(0.5, abs=0.001)


def test_max_epochs_overrides_target_entropy():
    weights = compute_mixing_weights(
        solve_exponent(SIZES, ONE_EACH, 10_000, Mixture(0.9, max_epochs=3))
    )
    assert (10_000 * weights / SIZES).max() == pytest.approx(3)


def test_exponent_is_one_when_target_entropy_is_already_met():
    assert solve_exponent(SIZES, ONE_EACH, 10_000, Mixture(0.2)) == 1
    assert solve_exponent(np.array([50.0]), np.array([4.0]), 200, Mixture(1.0)) == 1


def test_each_source_fills_quota_with_full_epochs_first(documents):
    sources = ["big"] * 900 + ["middle"] * 90 + [None] * 10
    docs_df = documents(
        (i, "word " * 9, "en", source) for i, source in enumerate(sources)
    )
    mixture = Mixture(0.9, max_epochs=4.5, budget_tokens=8000)
    columns = ["position", "document.source", "document.doc_id", "epoch"]
    mixed_rows = sorted(
        collect_sorted_rows(mix_sources(docs_df, mixture), *columns),
        key=lambda row: row[0],
    )
    assert len({row[2:] for row in mixed_rows}) == len(mixed_rows)

    weights = compute_mixing_weights(solve_exponent(SIZES, ONE_EACH, 8000, mixture))
    for source, size, weight in zip(["big", "middle", None], SIZES, weights):
        copy_counts = Counter(
            doc_id for _, row_source, doc_id, _ in mixed_rows if row_source == source
        )
        assert 10 * copy_counts.total() == pytest.approx(8000 * weight, abs=5.5)
        epochs = 8000 * weight / size
        assert set(copy_counts.values()) <= {math.floor(epochs), math.ceil(epochs)}
        first_half_mask = [
            row_source == source
            for _, row_source, _, _ in mixed_rows[: len(mixed_rows) // 2]
        ]
        assert np.mean(first_half_mask) == pytest.approx(weight, abs=0.15)
    repartitioned_rows = collect_sorted_rows(
        mix_sources(docs_df.repartition(5), mixture), *columns
    )
    assert set(repartitioned_rows) == set(mixed_rows)


def test_proportional_mixture_samples_each_edge_case_row_once(documents):
    rows = [
        (1, None, None, None),
        (2, "", "en", "a"),
        *[(3, "two words", "en", "a")] * 2,
    ]
    docs_df = documents(
        [*rows, (None, "word " * 100_000, "en", "b"), (3, "other", "en", "b")]
    )
    mixed_df = mix_sources(docs_df, Mixture(target_entropy=0))
    assert collect_sorted_rows(mixed_df, "document.*") == collect_sorted_rows(docs_df)
    weights = dict(collect_sorted_rows(mixed_df, "document.source", "weight"))
    assert weights == pytest.approx(
        {None: 1 / 100_011, "a": 7 / 100_011, "b": 100_003 / 100_011}
    )


def test_max_epochs_caps_budget_with_explicit_token_counts(documents):
    docs_df = documents([(1, "", "en", "a"), (2, "", "en", "b")])
    mixed_df = mix_sources(
        docs_df, Mixture(budget_tokens=10**9, max_epochs=3), F.col("doc_id") * 100
    )
    assert collect_sorted_rows(mixed_df, "document.doc_id", "epoch") == [
        (i, epoch) for i in (1, 2) for epoch in range(3)
    ]


def test_handles_empty_input(documents):
    assert mix_sources(documents([])).isEmpty()
