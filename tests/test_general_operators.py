"""Compare the skew-resistant operators with naive reference implementations."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickloom.operators import graphs, joins, ranges, sequences
from clickloom.sources.literals import create_literal_df
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def series(spark):
    """Return skewed groups with a null key, gaps in the sort column and null values."""
    rng = random.Random(3)
    group_sizes = {"hot": 300, "sparse": 12, "single": 1, None: 40}
    rows = [
        (key, position, rng.choice([None, *range(position // 4 - 9, position // 4)]))
        for key, size in group_sizes.items()
        for position in rng.sample(range(-50, 400), size)
    ]
    return create_literal_df(spark, rows, "key string, position int, value int")


@pytest.mark.parametrize("width", [1, 3, 50, 1000])
def test_chunked_windows_match_native_windows(series, width):
    window_args = (["key"], F.floor(F.col("position") / width), ["position"])
    window = Window.partitionBy("key").orderBy("position")
    lags = {"one": ("value", 1), "two": ("value", 2)}
    cases = [
        (
            sequences.with_lags(series, *window_args, lags),
            [F.lag(*lag).over(window) for lag in lags.values()],
        ),
        (
            sequences.with_row_number(series, *window_args, "number"),
            [F.row_number().over(window)],
        ),
        (
            sequences.with_preceding_max(series, *window_args, "value", "peak"),
            [F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1))],
        ),
    ]
    for chunked_df, native_cols in cases:
        assert collect_sorted_rows(chunked_df) == collect_sorted_rows(
            series.select("*", *native_cols)
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_native_join(spark, series, how):
    lookup_df = create_literal_df(
        spark, [("hot", 1), ("hot", 2), (None, 3), ("x", 4)], "key string, n int"
    )
    assert collect_sorted_rows(
        joins.skew_join(series, lookup_df, ["key"], how)
    ) == collect_sorted_rows(series.join(lookup_df, "key", how))


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="id"):
        joins.skew_join(
            spark.range(3), spark.range(3).select(F.col("id").cast("int")), ["id"]
        )


@pytest.mark.parametrize("max_scanned", [0, 8, 1000])
def test_containment_join_finds_all_substring_matches(spark, max_scanned):
    rng = random.Random(5)

    def generate_rows(count, max_length):
        words = [
            "".join(rng.choices("ab,🙂", k=rng.randint(0, max_length)))
            for _ in range(count)
        ]
        keys = [1, 1, 1, 2, 3, None]
        return [(rng.choice(keys), word, rng.randrange(5)) for word in [None, *words]]

    texts = generate_rows(60, 7)
    substrings = generate_rows(30, 3)
    expected = []
    for key, text, shown in texts:
        matches = [
            (substring, seen)
            for right_key, substring, seen in substrings
            if None not in (key, text, substring)
            and key == right_key
            and substring in text
            and seen > shown
        ]
        expected += [(key, text, shown, *match) for match in matches or [(None, None)]]
    joined_df = joins.join_contained(
        create_literal_df(spark, texts, "key int, text string, shown int"),
        create_literal_df(spark, substrings, "key int, needle string, seen int"),
        ["key"],
        text="text",
        needle="needle",
        condition=F.col("seen") > F.col("shown"),
        max_scanned=max_scanned,
    )
    assert_same_rows(collect_sorted_rows(joined_df), expected)


@pytest.mark.parametrize("seconds", [1, 7, 60])
def test_window_totals_include_start_and_exclude_end(spark, seconds):
    rng = random.Random(seconds)
    width = timedelta(seconds=seconds)

    def generate_key_and_timestamp():
        timestamp = datetime(1969, 12, 31, 23, 59, 30) + timedelta(
            seconds=rng.randrange(160) / 2
        )
        return rng.choice([1, 1, 2, None]), timestamp

    window_starts = {generate_key_and_timestamp() for _ in range(120)}
    events = [
        (*generate_key_and_timestamp(), value, value)
        for value in rng.choices([None, *range(-5, 9)], k=200)
    ]
    expected = []
    for key, start in window_starts:
        window_values = [
            value
            for event_key, time, value, _ in events
            if None not in (key, value)
            and key == event_key
            and start <= time < start + width
        ]
        expected.append(
            (
                key,
                start,
                sum(window_values) if window_values else None,
                min(window_values, default=None),
            )
        )
    totals_df = ranges.with_window_totals(
        create_literal_df(spark, window_starts, "key int, start timestamp_ntz"),
        create_literal_df(
            spark, events, "key int, time timestamp_ntz, total int, least int"
        ),
        ["key"],
        start="start",
        width=width,
        event_time="time",
        totals={"total": F.sum, "least": F.min},
    )
    assert_same_rows(collect_sorted_rows(totals_df), expected)


def test_connected_components_handles_long_chain_star_and_loops(spark):
    chain = [(node, node + 1) for node in range(600)]
    star = [(-1, leaf) for leaf in range(1000, 1200)]
    edges_df = create_literal_df(
        spark, [*chain, *star, (5000, 5000), (7, 6), (7, 6)], "a bigint, b bigint"
    )
    nodes_by_component = {}
    for node, component in graphs.connected_components(edges_df).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        [-1, *range(1000, 1200)],
        [*range(601)],
        [5000],
    ]
    assert all(
        component in members for component, members in nodes_by_component.items()
    )


def test_pagerank_matches_exact_solution_with_cycles_and_dangling_nodes(spark):
    edges = [(0, 1, 1), (1, 0, 5), (2, 0, 3), (2, 3, 1), (4, 2, 1), (4, 3, 2)]
    num_nodes = 6
    transition_matrix = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        transition_matrix[source, target] = weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )
    scores_df = graphs.pagerank(
        spark.range(num_nodes).toDF("node"),
        create_literal_df(spark, edges, "source bigint, target bigint, weight bigint"),
    )
    assert [score for _, score in collect_sorted_rows(scores_df)] == pytest.approx(
        expected, rel=1e-8
    )
