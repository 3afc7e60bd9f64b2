"""Boundary tests for time windows, inactivity gaps and thresholds, with hand-computed results."""

from datetime import date, timedelta

from clickloom.plans import (
    journeys,
    maintenance,
    merchandise,
    readouts,
    search,
    traffic,
)
from tests.rows import (
    TEST_DAY,
    at,
    cart_click,
    hit,
    order_line,
    pageview,
    price,
    product_view,
    results_page,
    session,
)
from tests.rows import search as search_row
from tests.support import assert_same_rows, collect_sorted_rows

NOON = at("12:00")
SECOND = timedelta(seconds=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def test_linear_attribution_lookback_is_one_week_inclusive(spark, shop):
    ages = {"now": 0 * SECOND, "fresh": SECOND, "old": WEEK, "stale": WEEK + SECOND}
    views = [
        product_view(NOON - age, after=f"nav_search:x:{term}")
        for term, age in ages.items()
    ]
    lines = [order_line(NOON, "30.00"), order_line(NOON, "5.00", visitor_key=None)]
    data_dir = shop(session_pageview=views * 2, checkout_lines=lines)
    attribution = collect_sorted_rows(
        journeys.linear_search_attribution(spark, data_dir)
    )
    assert attribution == [(None, 1, 5), ("fresh", 0.5, 15), ("old", 0.5, 15)]


def test_cart_is_abandoned_unless_ordered_within_one_week(spark, shop):
    lines = [
        order_line(NOON, product="at once"),
        order_line(NOON + WEEK, product="in time"),
        order_line(NOON + WEEK + SECOND, product="late"),
        order_line(NOON + DAY, product="left", order_id=None),
    ]
    clicks = [cart_click(NOON, line["product"]) for line in lines]
    carts = journeys.abandoned_carts(
        spark, shop(hit_data=clicks * 2, checkout_lines=lines)
    )
    assert collect_sorted_rows(carts, "product", "cart_clicks", "reached_checkout") == [
        ("at once", 1, False),
        ("late", 1, False),
        ("left", 1, True),
    ]


def test_daily_funnel_requires_strictly_ordered_same_day_steps(spark, shop):
    data_dir = shop(
        session_pageview=[
            results_page(NOON),
            product_view(NOON),
            product_view(at("12:02")),
        ],
        hit_data=[cart_click(at("12:01")), cart_click(at("12:04"))],
        checkout_lines=[order_line(at("12:03")), order_line(NOON + DAY)],
    )
    assert collect_sorted_rows(journeys.daily_ordered_funnel(spark, data_dir)) == [
        (TEST_DAY, 1, 1, 1, 0, None)
    ]


def test_price_periods_one_second_apart_are_contiguous(spark, shop):
    intervals = [(0, 10), (2, 3), (11, 20), (20, 30), (32, 40), (50, 49)]
    prices = [
        price(start=NOON + start * SECOND, end=NOON + end * SECOND)
        for start, end in intervals
    ]
    data_dir = shop(sku_price=[*prices, *prices, price(None, end=None)])
    assert collect_sorted_rows(merchandise.price_history_audit(spark, data_dir)) == [
        ("a", 7, 1, 1, 2, 1, 1)
    ]
    merged_periods = merchandise.price_spells(spark, data_dir)
    assert collect_sorted_rows(
        merged_periods, "spell_start", "spell_end", "period_count"
    ) == [
        (NOON, NOON + 30 * SECOND, 4),
        (NOON + 32 * SECOND, NOON + 40 * SECOND, 1),
    ]


def test_markdown_windows_include_start_and_exclude_end(spark, shop):
    offsets = {
        1: -2 * WEEK - SECOND,
        2: -2 * WEEK,
        4: -SECOND,
        8: 0 * SECOND,
        16: 2 * WEEK,
    }
    lines = [
        order_line(NOON + offset, customer_demand_line_qty=qty)
        for qty, offset in offsets.items()
    ]
    data_dir = shop(
        sku_price=[price("10.00"), price("8.00", start=NOON)], checkout_lines=lines
    )
    assert collect_sorted_rows(merchandise.markdown_response(spark, data_dir)) == [
        ("a", NOON, 10, 8, 6, 8)
    ]


def test_previous_price_applies_after_flash_sale_ends(spark, shop):
    prices = [
        price("10.00"),
        price("8.99", NOON, at("13:00")),
        price("9.93", NOON, at("14:00")),
    ]
    order_times = ["11:59:59", "12:00", "13:00", "13:00:01", "14:00:01"]
    lines = [
        *[order_line(at(time)) for time in order_times],
        order_line(NOON, sku=None),
    ]
    margins = merchandise.margin_by_price_class(
        spark, shop(sku_price=prices, checkout_lines=lines)
    )
    counts = dict(collect_sorted_rows(margins, "price_type", "line_count"))
    assert counts == {"Regular": 2, "Sale": 2, "Clearance": 1, "Unpriced": 1}


def test_inactivity_gap_of_exactly_30_minutes_does_not_split_visit(spark, shop):
    hits = [
        hit(at(time), hit_id=key)
        for key, time in enumerate(["12:00", "12:30", "13:00:01"])
    ]
    sessionized = traffic.sessionize_hits(spark, shop(hit_data=hits * 2))
    visits = collect_sorted_rows(sessionized, "hit_id", "visit_number", "hit_number")
    assert visits == [(0, 1, 1), (1, 1, 2), (2, 2, 1)]


def test_template_paths_ignore_page_number_gaps(spark, shop):
    steps = {-3: "a", 4095: "b", 4096: "c", 1_000_000: "d"}
    views = [
        pageview(NOON, number=number, page_template=name)
        for number, name in steps.items()
    ]
    paths = traffic.template_paths(spark, shop(session_pageview=views))
    assert collect_sorted_rows(paths) == [
        ("a", "b", "c", 1, 1, 0),
        ("b", "c", "d", 1, 1, 0),
    ]


def test_visitor_is_active_for_exactly_the_rolling_window(spark, shop):
    views = [
        pageview(NOON),
        pageview(NOON + 2 * DAY),
        pageview(NOON + 10 * DAY, visitor_key=None),
    ]
    daily_counts = collect_sorted_rows(
        traffic.rolling_active_visitors(spark, shop(session_pageview=views))
    )
    assert [row[0] for row in daily_counts] == [
        TEST_DAY + offset * DAY for offset in range(11)
    ]
    assert [row[1] for row in daily_counts] == [1, 0, 1] + [0] * 8
    assert [row[2] for row in daily_counts] == [1] * 9 + [0, 0]


def test_retention_weeks_start_on_sunday(spark, shop):
    saturday = date(2020, 10, 10)
    sunday = date(2020, 10, 11)
    sessions = [
        session(1, saturday),
        session(2, sunday),
        session(3, saturday, visitor_key=2),
    ]
    retention = collect_sorted_rows(
        traffic.visitor_retention(spark, shop(session_customer=sessions))
    )
    assert retention == [(date(2020, 10, 4), 0, 2, 1.0), (date(2020, 10, 4), 1, 1, 0.5)]


def test_visitor_and_account_with_same_key_value_are_not_linked(spark, shop):
    links = [(1, 9), (2, 9), (2, 8), (3, 8), (9, 1), (4, None), (None, 8)]
    sessions = [
        session(key, visitor_key=visitor, customer_key=account)
        for key, (visitor, account) in enumerate(links)
    ]
    groups = collect_sorted_rows(
        traffic.visitor_identity_groups(spark, shop(session_customer=sessions))
    )
    assert groups == [
        (1, 1, 3, 2),
        (2, 1, 3, 2),
        (3, 1, 3, 2),
        (4, 4, 1, 0),
        (9, 9, 1, 1),
    ]


def test_reformulations_normalize_terms_and_do_not_treat_null_results_as_zero(
    spark, shop
):
    queries = [("Tnet", 0), (" tnet ", 0), ("tent", 9), ("tnet", None), ("tent", 9)]
    searches = [
        search_row(
            results_page(NOON, number=number),
            user_search_term=term,
            user_search_results_returned_count=result_count,
        )
        for number, (term, result_count) in enumerate(queries)
    ]
    pairs = collect_sorted_rows(
        search.search_reformulations(spark, shop(session_search=searches))
    )
    assert pairs == [("tent", "tnet", 1, 0, 1.0), ("tnet", "tent", 2, 1, 1.0)]


def test_readout_includes_visitors_without_orders(spark, shop):
    arms = {1: "Control", 2: "Control", 3: "Test", 4: "Test"}
    hits = [
        hit(NOON, f"SkuAvailability{arm}", visitor_key=key) for key, arm in arms.items()
    ]
    orders = [
        (1, SECOND, "6.00"),
        (2, 0 * SECOND, "99.00"),
        (3, DAY, "10.00"),
        (4, DAY, "2.00"),
    ]
    lines = [
        order_line(NOON + delay, amount, visitor_key=key)
        for key, delay, amount in orders
    ]
    readout = readouts.experiment_readout(
        spark, shop(hit_data=hits, checkout_lines=lines)
    )
    demand = collect_sorted_rows(readout.filter("metric = 'demand'"))
    assert_same_rows(demand, [("demand", 2, 2, 3.0, 6.0, 1.0, 5.0, 0.6)])


def test_link_audit_distinguishes_null_keys_from_orphans(spark, shop):
    lines = [order_line(NOON, sku=sku) for sku in ("a", "b", "b", None)]
    audit = maintenance.input_link_audit(
        spark, shop(checkout_lines=lines, sku_price=[price()] * 2)
    )
    assert collect_sorted_rows(audit.filter("link = 'checkout_price'")) == [
        ("checkout_price", 4, 1, 2, 1)
    ]
