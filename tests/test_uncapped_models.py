"""Model tests on inputs that break approximations: many states, low-ranked neighbours, outlier dates."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickloom.functions.clock import start_of_day
from clickloom.models import classifiers, markov, recommendations, reranking
from clickloom.sources.literals import create_literal_df
from tests.rows import at, cart_click, order_line, pageview, price, product_view, review
from tests.support import assert_same_rows, collect_sorted_rows


def test_removal_effects_match_direct_solve_for_1500_templates(spark):
    rng, num_templates = random.Random(1), 1500
    paths = [
        ([n, *rng.choices(range(num_templates), k=3)], rng.random() < 0.3)
        for n in range(num_templates)
    ]
    transitions = Counter()
    buyer_transitions = Counter()
    count_matrix = np.zeros((num_templates + 1, num_templates + 3))
    for steps, converted in paths:
        for source, target in pairwise([None, *map(str, steps)]):
            transitions[source, target] += 1
            buyer_transitions[source, target] += converted
        np.add.at(
            count_matrix,
            ([num_templates, *steps], [*steps, num_templates + 1 + converted]),
            1,
        )
    transition_matrix = count_matrix / count_matrix.sum(axis=1, keepdims=True)

    def solve_conversion_probability(removed_template):
        transient_matrix = transition_matrix[:, : num_templates + 1] * (
            np.arange(num_templates + 1) != removed_template
        )
        return np.linalg.solve(
            np.eye(num_templates + 1) - transient_matrix, transition_matrix[:, -1]
        )[num_templates]

    rows = [
        (*transition, count, buyer_transitions[transition])
        for transition, count in transitions.items()
    ]
    ddl = "source string, page_template string, moves long, buyer_moves long"
    effects_df = markov.removal_effects(create_literal_df(spark, rows, ddl))
    actual = {row[0]: row[1:] for row in collect_sorted_rows(effects_df)}
    assert len(actual) == num_templates
    for template in rng.sample(range(num_templates), 8):
        expected = solve_conversion_probability(-1), solve_conversion_probability(
            template
        )
        assert actual[str(template)][:2] == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("depth", [1, 20])
def test_recommendations_match_brute_force_scoring(table, depth):
    rng = random.Random(2)
    # Visitor 0 viewed 25 products. Each has 21 exclusive neighbours and one shared, low-weight neighbour.
    sessions = [[f"p{source}"] for source in range(25)]
    for source in range(25):
        sessions += [
            [f"p{source}", f"n{source}-{neighbour}"] for neighbour in range(21)
        ] * 2 + [[f"p{source}", "gem"]]
    sessions += [
        [f"r{int(60 * rng.random() ** 2)}" for _ in range(5)] for _ in range(80)
    ]
    visitors = [0] * 25 + [1 + i % 400 for i in range(len(sessions) - 25)]
    viewed_products = defaultdict(set)
    transitions = defaultdict(Counter)
    for visitor, session in zip(visitors, sessions):
        viewed_products[visitor].update(session)
        for a, b in pairwise(session):
            transitions[a][b] += a != b
            transitions[b][a] += a != b
    viewer_counts = Counter(
        product for products in viewed_products.values() for product in products
    )
    expected = []
    for visitor, products in viewed_products.items():
        scores = Counter(
            {
                product: 2 * n / viewer_counts.total()
                for product, n in viewer_counts.items()
            }
        )
        for neighbour_counts in (transitions[product] for product in products):
            scores.update(
                {
                    neighbour: n / (neighbour_counts.total() + 5)
                    for neighbour, n in neighbour_counts.items()
                }
            )
        ranked_scores = sorted(
            (score for product, score in scores.items() if product not in products)
        )[::-1]
        expected += [
            (visitor, rank, score) for rank, score in enumerate(ranked_scores[:2], 1)
        ]

    views = [
        product_view(
            at("10:00"), product, number=page_num, session_key=key, visitor_key=visitor
        )
        for key, (visitor, session) in enumerate(zip(visitors, sessions))
        for page_num, product in enumerate(session)
    ]
    actual = collect_sorted_rows(
        recommendations.recommend_products(table("session_pageview", views), 2, depth)
    )
    assert_same_rows(
        [(visitor, rank, score) for visitor, rank, _, score in actual], expected
    )
    assert actual[0][:3] == (0, 1, "gem")


@pytest.fixture
def browsing(table):
    """Return two to eight synthetic product views for each of 2,000 visitors, skewed to popular products."""
    rng = random.Random(3)
    views = [
        product_view(
            at("10:00"), product, number=page_num, session_key=key, visitor_key=key
        )
        for key in range(2000)
        for page_num, product in enumerate(
            str(int(200 * rng.random() ** 3)) for _ in range(2 + key % 7)
        )
    ]
    return table("session_pageview", views)


def test_candidates_are_not_shuffled_individually(browsing, shuffled_bytes):
    def run_recommendations():
        assert (
            len(collect_sorted_rows(recommendations.recommend_products(browsing)))
            == 20_000
        )

    # Each view generates up to 64 candidates. The total shuffle is under 8 bytes (one double) per candidate.
    assert 0 < shuffled_bytes(run_recommendations) < browsing.count() * 64 * 8


def test_splitting_long_histories_across_tasks_preserves_recommendations(
    browsing, monkeypatch
):
    expected = collect_sorted_rows(
        recommendations.recommend_products(browsing, depth=16)
    )
    monkeypatch.setattr(recommendations, "_CANDIDATES_PER_VISITOR", 80)
    assert_same_rows(
        collect_sorted_rows(recommendations.recommend_products(browsing, depth=16)),
        expected,
    )


def test_review_score_uses_all_review_texts(table):
    training_rows = [
        review(5 * key + 1, review_text=text, product_recommended_flag=key % 2)
        for key, text in enumerate(["awful", "lovely"] * 30)
    ]
    texts = {0: ["zzz"], 5: ["zzz", "lovely"], 10: ["zzz", "awful"]}
    scoring_rows = [
        review(key, review_text=text) for key in texts for text in texts[key]
    ]
    scores_df = classifiers.recommend_scores(
        table("sku_review", training_rows + scoring_rows)
    )
    scores = dict(collect_sorted_rows(scores_df, "sku_review_id", "recommend_score"))
    assert scores[10] < scores[0] < scores[5]


def test_carts_and_orders_are_counted_independently_and_only_after_a_view(table):
    views = [product_view(at("10:00"), visitor_key=key) for key in range(1, 6)]
    clicks = [
        cart_click(at(time_str), visitor_key=key)
        for key, time_str in [(1, "11:00"), (3, "09:00")]
    ]
    clicks += [cart_click(at("11:00"), visitor_key=key) for key in (4, 9)]
    order_times = {1: "12:00", 2: "12:00", 5: "09:00"}
    orders = [
        order_line(at(time_str), visitor_key=key)
        for key, time_str in order_times.items()
    ]
    input_dfs = table("session_pageview", views), table("hit_data", clicks)
    probabilities_df = reranking.estimate_purchase_probabilities(
        *input_dfs, table("checkout_lines", orders)
    )
    assert collect_sorted_rows(
        probabilities_df, "viewers", "carters", "cart_buyers", "direct_buyers"
    ) == [(5, 2, 1, 1)]


def test_far_future_pageview_does_not_affect_current_prices(table):
    views = [
        pageview(at("10:00")),
        pageview(at("11:00")),
        pageview(datetime(2100, 1, 1)),
    ]
    change_time = datetime(2020, 6, 1, 9)
    prices_df = table(
        "sku_price", [price("8.00", end=change_time), price("9.00", start=change_time)]
    )
    cutoff = reranking.traffic_cutoff(table("session_pageview", views))
    assert collect_sorted_rows(reranking.current_prices(prices_df, cutoff)) == [
        ("100001", 9.0)
    ]
    earlier_cutoff = start_of_day(F.lit(date(2020, 4, 1)))
    assert collect_sorted_rows(reranking.current_prices(prices_df, earlier_cutoff)) == [
        ("100001", 8.0)
    ]
