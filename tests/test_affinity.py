"""Tests for product affinity on data skewed by very large sessions or orders."""

import random

import pytest

from clickloom import Warehouse
from clickloom.operators import affinity, overlaps
from clickloom.plans.merchandise import (
    CO_VIEWED_PRODUCTS_SQL,
    FREQUENT_BASKETS_SQL,
    frequent_baskets,
)
from clickloom.sources.literals import create_literal_df
from tests.rows import at, order_line, product_view
from tests.support import assert_matches_sql, collect_sorted_rows


@pytest.mark.parametrize("max_paired", [0, 3, 20])
def test_long_sessions_are_not_truncated(spark, shop, max_paired):
    rng = random.Random(2)
    session_sizes = [70, 45, 45, 12, 8, *rng.choices([1, 2, 3, 5], k=40)]
    views = [
        product_view(at("10:00"), str(product), session_key=session)
        for session, size in enumerate(session_sizes)
        for product in rng.sample(range(80), size)
    ]
    data_dir = shop(session_pageview=views + views[:30])
    pageviews = Warehouse.in_folder(spark, data_dir).pageviews
    co_viewed = affinity.co_viewed_products(pageviews, max_paired=max_paired)
    assert_matches_sql(co_viewed, data_dir, CO_VIEWED_PRODUCTS_SQL)


def test_full_catalogue_session_is_not_expanded_into_pairs(spark):
    size = 100_000
    pageviews = spark.range(size).selectExpr(
        "1L as session_key",
        "'prod_page' as page_template",
        "lpad(id, 6, '0') as product",
    )
    counts = affinity.co_viewed_products(pageviews).groupBy("other_product").count()
    assert collect_sorted_rows(counts) == [
        *[(f"{rank:06}", size - 1) for rank in range(5)],
        ("000005", 5),
    ]


def test_full_catalogue_order_counts_once_per_itemset(spark, shop):
    baskets = [
        range(3000),
        *[(first, first + 1, first + 2) for first in range(0, 3000, 3)] * 2,
    ]
    data_dir = shop(checkout_lines=make_basket_order_lines(baskets))
    assert (
        assert_matches_sql(
            frequent_baskets(spark, data_dir), data_dir, FREQUENT_BASKETS_SQL
        )
        == 7000
    )


def test_materialized_rows_scale_linearly_for_distinct_long_sessions(
    spark, shop, materialized_rows
):
    total_rows = []
    for num_products in (600, 1200):
        rng, row_counts = random.Random(num_products), materialized_rows(
            affinity, overlaps
        )
        views = [
            product_view(at("10:00"), str(product), session_key=session)
            for session in range(20)
            for product in rng.sample(range(num_products), num_products // 2)
        ]
        data_dir = shop(session_pageview=views)
        co_viewed = affinity.co_viewed_products(
            Warehouse.in_folder(spark, data_dir).pageviews
        )
        assert_matches_sql(co_viewed, data_dir, CO_VIEWED_PRODUCTS_SQL)
        total_rows.append(sum(row_counts))
    assert total_rows[1] < 2.1 * total_rows[0] and total_rows[1] < 3 * len(views)


def test_block_pruning_preserves_top_k_overlaps(spark):
    rng = random.Random(5)
    sets = {
        f"{set_id:03}": {
            set_id % 6 * 30 + rng.randrange(45) for _ in range(rng.randint(1, 40))
        }
        for set_id in range(120)
    }
    rows = [(name, sorted(elements), True) for name, elements in sets.items()]
    df = create_literal_df(
        spark, rows, "name string, elements array<long>, asks boolean"
    )
    expected = [
        (name, other, len(elements & sets[other]))
        for name, elements in sets.items()
        for other in sorted(sets, key=lambda other: -len(elements & sets[other]))[:3]
        if elements & sets[other]
    ]
    assert collect_sorted_rows(
        overlaps.top_k_set_overlaps(df, 3, block_size=16)
    ) == sorted(expected)


def make_basket_order_lines(baskets):
    return [
        order_line(at("10:00"), product=f"{product:04}", order_id=order_id)
        for order_id, basket in enumerate(baskets)
        for product in basket
    ]


@pytest.mark.parametrize("max_paired", [0, 4])
def test_overlapping_large_orders_are_not_truncated(spark, shop, max_paired):
    rng = random.Random(3)
    baskets = [rng.sample(range(25), size) for size in [9] * 6 + [1, 2, 3, 4] * 8]
    data_dir = shop(checkout_lines=make_basket_order_lines(baskets))
    checkouts = Warehouse.in_folder(spark, data_dir).checkouts
    itemsets = affinity.frequent_baskets(checkouts, max_paired=max_paired)
    assert assert_matches_sql(itemsets, data_dir, FREQUENT_BASKETS_SQL) > 25


def test_disjoint_large_orders_generate_no_candidate_itemsets(spark, materialized_rows):
    # Each of the 150,000 products appears in one of 100 large orders and two single-item orders.
    checkouts = spark.range(450_000).selectExpr(
        "if(id < 150000, id div 1500, id) as order_id", "string(id % 150000) as product"
    )
    row_counts = materialized_rows(affinity)
    assert affinity.frequent_baskets(checkouts, one_in=10**6).count() == 150_000
    assert row_counts[-2:] == [0, 0]
