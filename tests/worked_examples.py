"""Synthetic inputs for individual jobs, with results calculated by hand from the job definitions.

Each example function is named after a job and returns the relevant input tables and expected rows.
"""

import math
from datetime import date, timedelta

from clickloom.sources.schemas import SLOT_FLAGS
from tests.messy_data import date_key
from tests.rows import (
    TEST_DAY,
    WINTER_DAY,
    at,
    cart_click,
    course,
    hit,
    order_line,
    page_key,
    pageview,
    price,
    product_view,
    results_page,
    review,
    search,
    session,
)

NOON = at("12:00")
WINTER_NOON = at("12:00", WINTER_DAY)
DAY = timedelta(days=1)


def calendar_day(day, month=1, week=2, year=2020):
    return dict(
        date_key=date_key(day), fiscal_year=year, fiscal_month=month, fiscal_week=week
    )


def make_exposure_hits(control=(), test=(), time=at("09:00")):
    arm_by_visitor = dict.fromkeys(control, "Control") | dict.fromkeys(test, "Test")
    return [
        hit(time, f"SkuAvailability{arm}", visitor_key=key)
        for key, arm in arm_by_visitor.items()
    ]


def searched(time=NOON, **overrides):
    return search(results_page(time), **overrides)


def visitor_key_map():
    times_and_keys = [("11:00", 7), ("10:00", None), ("12:00", 3), ("12:00", 3)]
    hits = [
        hit(at(time_str), visitor_id="a", visitor_key=key)
        for time_str, key in times_and_keys
    ]
    hits += [hit(NOON, visitor_id="", visitor_key=None), hit(NOON, visitor_id=None)]
    expected = [
        ("a", 0x0CC175B9C0F1B6A, 3, 2, at("10:00")),
        ("", 0xD41D8CD98F00B20, None, 0, NOON),
    ]
    return {"hit_data": hits}, expected


def typed_first_searches():
    def make_user_search(term, page_num, **overrides):
        defaults = {"page_template": "user_search", "navigation_category_type": "query"}
        search_fields = {
            "user_search_term": term,
            "clickstream_visit_page_num": page_num,
        }
        return searched(
            WINTER_NOON, page_name_key=9, **defaults | search_fields | overrides
        )

    searches = [
        make_user_search("Tents", 5),
        make_user_search("Tents", 3),
        make_user_search("Tents", 3),
        make_user_search("tents ", 4),
    ]
    searches += [
        make_user_search(None, 6),
        make_user_search("ignored", 7, page_template="nav_search"),
    ]
    searches += [
        make_user_search("Tents", 1, search_refinement_type=None),
        make_user_search("Tents", 1, navigation_category_type="brand"),
        make_user_search("Tents", 1, user_search_results_returned_count=0),
        make_user_search("Tents", 1, search_page_num=2),
    ]
    return {"session_search": searches}, [
        (1, 20200107, "user_search", "Tents", 9, 2, 3),
        (1, 20200107, "user_search", "tents ", 9, 1, 4),
        (1, 20200107, "user_search", None, 9, 1, 6),
        (1, 20200107, "nav_search", "tents", 9, 1, 7),
    ]


def experiment_adjusted_demand():
    # Demand is 0, 10 and 20 before the experiment and 0, 30 and 30 during it, so the regression slope is 1.5.
    order_lines = [
        order_line(WINTER_NOON, amount, visitor_key=key)
        for key, amount in [(2, 10), (3, 20)]
    ]
    order_lines += [order_line(NOON, "15", visitor_key=key) for key in (2, 2, 3, 3)]
    order_lines += [
        order_line(at("09:00"), "99"),
        order_line(NOON, "99", order_id=None),
    ]
    return {
        "hit_data": make_exposure_hits([1, 2], [3]),
        "checkout_lines": order_lines,
    }, [
        ("CONTROL", 2, 1.5, 15.0, 450.0, 22.5, 112.5),
        ("TEST", 1, 1.5, 30.0, None, 15.0, None),
    ]


def _make_two_visitor_tables():
    """Build input tables for two visitors who each search and view a product.

    The first adds it to the cart and orders it. The second has a null device type.
    """
    pages = [
        results_page(at("10:00"), visitor_key=key, session_key=key) for key in (1, 2)
    ]
    views = [
        product_view(at("10:01"), visitor_key=key, session_key=key) for key in (1, 2)
    ]
    return {
        "hit_data": [*make_exposure_hits([1, 2]), cart_click(at("10:02"))],
        "session_pageview": pages + views,
        "session_search": [search(pages[0]), search(pages[1], device_type=None)],
        "checkout_lines": [order_line(at("10:03"))],
    }


def experiment_segment_cube():
    segments_by_grouping_id = {
        0: ("cat", 0),
        1: ("cat", None),
        2: (None, 0),
        3: (None, None),
    }
    return _make_two_visitor_tables(), [
        row
        for grouping_id, segment in segments_by_grouping_id.items()
        for row in [
            ("CONTROL", grouping_id, "desktop", *segment, 1, 1, 1, 1, 10, 1),
            ("CONTROL", grouping_id, None, *segment, 1, 1, 0, 0, 0, 0),
            ("CONTROL", grouping_id + 4, None, *segment, 2, 2, 1, 1, 10, 1),
        ]
    ]


def experiment_step_rates():
    rates = dict(carted_per_viewed=0.5, ordered_per_viewed=0.5, exits_per_viewed=0.0)
    rates |= dict(demand_per_ordered=10.0)
    return _make_two_visitor_tables(), [
        (name, 2, 0, rate, *[None] * 4) for name, rate in rates.items()
    ]


def experiment_impact_readout():
    result_diff = dict(
        session_search_date=TEST_DAY, page_url="/browse", page_template="nav_search"
    )
    result_diff |= dict(search_term="tents", breadcrumb="camp", search_results_count=10)
    tables = {
        "hit_data": make_exposure_hits([1, 3], [2]),
        "session_search": [searched(visitor_key=1), searched(visitor_key=2)],
        "result_diffs": [
            result_diff | dict.fromkeys(["same_top_rows_flag", *SLOT_FLAGS], 0)
        ],
        "checkout_lines": [
            order_line(NOON),
            order_line(NOON, "15", visitor_key=2, order_id=2),
        ],
    }
    stats_by_metric = {
        "converted": (1.0, 1.0, 0.0),
        "orders": (1.0, 1.0, 0.0),
        "demand": (10.0, 15.0, 0.5),
    }
    return tables, [
        *[
            (1, metric, 1, 1, *stats, None, None)
            for metric, stats in stats_by_metric.items()
        ],
        *[(0, metric, 1, 0, 0.0, None, None, None, None) for metric in stats_by_metric],
    ]


def experiment_conversion_by_day():
    order_lines = [order_line(NOON + 2 * DAY), order_line(NOON + 5 * DAY)]
    return {"hit_data": make_exposure_hits([1], [2]), "checkout_lines": order_lines}, [
        (date(2020, 10, day), *stats, None, None)
        for days, stats in [
            (range(6, 10), (0, 0, None, None, None)),
            (range(10, 12), (1, 1, 0.0, 0.0, None)),
            (range(12, 22), (1, 1, 1.0, 0.0, -1.0)),
        ]
        for day in days
    ]


def experiment_overlap():
    tags_by_visitor = {
        1: ["AControl", "ATest", "BTest"],
        2: ["BTest", "Test", "Atest", "ATest "],
    }
    hits = [
        hit(NOON, tag, visitor_key=key)
        for key in tags_by_visitor
        for tag in tags_by_visitor[key]
    ]
    return {"hit_data": [*hits, hit(NOON, "CTest", hit_source=5)]}, [
        ("A", "BOTH", "A", "BOTH", 1),
        ("A", "BOTH", "B", "TEST", 1),
        ("B", "TEST", "B", "TEST", 2),
    ]


def sample_ratio_check():
    hits = make_exposure_hits([1, 99], [2]) + make_exposure_hits(
        range(3, 17), [2, 99], NOON + 2 * DAY
    )
    return {"hit_data": hits}, [
        (TEST_DAY, 1, 1, 1, 1, 0.0, False),
        (TEST_DAY + 2 * DAY, 14, 0, 15, 1, 12.25, True),
    ]


def price_class_exposure():
    page = results_page(WINTER_NOON, ";x,;y,;unpriced,;y")
    prices = [
        ("x", "a", "9.99"),
        ("x", "b", "5.49"),
        ("x", "c", "10.00"),
        ("y", "d", "10.00"),
    ]
    return {
        "session_pageview": [page],
        "session_search": [search(page)],
        "sku_price": [
            price(amount, product=product, sku=sku) for product, sku, amount in prices
        ],
        "fiscal_calendar": [calendar_day(WINTER_DAY)],
    }, [
        (2020, 2, 1, "Sale", 1, 1, 0.5),
        (2020, 2, 1, "Regular", 2, 2, 1.0),
        (2020, 2, 2, "Regular", 1, 1, 1.0),
    ]


def zero_result_terms():
    queries = [(1, " CAFÉ\xa0 Mug", 0), (1, "café mug", 5), (2, "café\tmug", 0)]
    searches = [
        searched(clickstream_visit_page_num=page_num, user_search_term=term)
        | {"user_search_results_returned_count": result_count}
        for page_num, term, result_count in [
            *queries,
            (3, "café mug", None),
            (4, " ", 0),
            (5, "cafe mug", 3),
        ]
    ]
    return {"session_search": searches}, [("café mug", 3, 2, 1, 2 / 3)]


def top_terms_by_week():
    calendar_rows = [
        calendar_day(WINTER_DAY, 12, 52, year=2019),
        calendar_day(TEST_DAY, week=1),
    ]
    searches = [
        searched(WINTER_NOON, navigation_search_term=term) for term in "kjihgfedcbaa"
    ]
    searches += [
        searched(navigation_search_term="z", session_key=key) for key in (1, 2)
    ]
    searches += [searched(navigation_search_term=term) for term in ("k", None)]
    return {"session_search": searches, "fiscal_calendar": calendar_rows}, [
        *[(2019, 52, term, 1, rank, 0) for rank, term in enumerate("abcdefghij", 1)],
        (2020, 1, "z", 2, 1, 0),
        (2020, 1, "k", 1, 2, 1),
    ]


def top_rows_churn():
    initial_pages = [results_page(NOON, ";b,,;c", session_key=key) for key in (1, 2)]
    later_pages = [
        results_page(NOON + 3 * DAY, product_list)
        for product_list in (";z", ";b,,;d,;c,;c,;e,;f")
    ]
    page_name = initial_pages[0]["page_name"]
    return {
        "session_pageview": initial_pages + later_pages + [results_page(NOON, ";a")] * 3
    }, [
        (page_name, TEST_DAY, "b,,c", None, None, None),
        (page_name, TEST_DAY + 3 * DAY, "b,,d,c,c,e", TEST_DAY, 1, 2),
    ]


def fiscal_demand_summary():
    calendar_rows = [
        calendar_day(TEST_DAY + n * DAY, month, n + 4)
        for n, month in enumerate([1, 1, 2])
    ]
    order_lines = [order_line(NOON), order_line(NOON), order_line(NOON, order_id=None)]
    order_lines += [
        order_line(NOON + DAY, customer_demand_line_qty=-1, visitor_key=None)
    ]
    order_lines += [
        order_line(NOON + 2 * DAY, enterprise_demand_net_amt=None),
        order_line(WINTER_NOON),
    ]
    return {"checkout_lines": order_lines, "fiscal_calendar": calendar_rows}, [
        (2020, 1, 4, 1, 1, 20, 2, 18, 20, 20),
        (2020, 1, 5, 1, 0, -10, -1, -9, 10, 10),
        (2020, 2, 6, 1, 1, 0, 1, -1, 0, 10),
    ]


def page_exit_rates():
    views = [pageview(NOON, session_key=key) for key in (1, 1, 2)]
    views += [pageview(NOON, None, 2, session_key=2)]
    views += [pageview(NOON, session_key=3, page_name="Home")]
    session_versions = [
        session(2, exit_page_key=page_key("home")),
        session(2, exit_page_key=5),
    ]
    tables = {"session_pageview": views, "session_customer": session_versions}
    return tables, [(page_key("home"), "Home", 3, 1, 2, 1 / 3)]


def market_scorecard():
    courses = [course("s", market_name="Denver", marketsizeid=3), course("t")]
    reviews = [
        review(1, sku=sku, review_rating_nbr=5, product_recommended_flag=1)
        for sku in "sst"
    ]
    reviews += [
        review(2, review_rating_nbr=2, product_recommended_flag=0),
        review(3, sku="t"),
    ]
    return {"sku_review": reviews, "course_sessions": courses}, [
        ("market", "Large", "Denver", 2, 1, 3.5, 0.5),
        ("market", None, None, 2, 1, 5.0, 1.0),
        ("size", "Large", None, 2, 1, 3.5, 0.5),
        ("size", None, None, 2, 1, 5.0, 1.0),
        ("total", None, None, 3, 2, 4.0, 2 / 3),
    ]


def course_ranking():
    ratings = [
        (1, "b", 5),
        (1, "b", 5),
        (2, "a", 5),
        (3, "c", 1),
        (4, "c", 1),
        (5, "c", None),
    ]
    reviews = [
        review(key, product=product, review_rating_nbr=rating)
        for key, product, rating in ratings
    ]
    reviews += [
        review(6, product="c", review_rating_nbr=5, moderation_status_desc="approved")
    ]
    return {"sku_review": reviews, "course_sessions": [course()]}, [
        (None, "a", 1, 5.0, 35 / 11, 1),
        (None, "b", 1, 5.0, 35 / 11, 2),
        (None, "c", 2, 1.0, 32 / 12, 3),
    ]


def tag_rating_profile():
    reviews = [
        review(key, review_rating_nbr=rating)
        for key, rating in [(1, 2), (1, 5), (2, 3), (3, 1)]
    ]
    tags = [
        (1, "Pros", " FUN"),
        (1, "Pros", "fun"),
        (2, "Pros", "Fun"),
        (3, "pros", "fun"),
    ]
    answers = [
        dict(sku_review_id=key, sku_review_tag_dimension_id=dimension, tag_text=text)
        for key, dimension, text in [*tags, (3, "Cons", " "), (4, "Cons", "unrated")]
    ]
    tables = {"sku_review": [*reviews, review(4)], "review_answers": answers}
    return tables, [("Pros", "fun", 2, 2 / 3, 4.0, 1.0)]


def review_response_rate():
    registrations = [
        dict(
            registrationid=key,
            coursesessionid=sku,
            seatstatusid=1,
            transaction_statusid=1,
        )
        for key, sku in [(1, "s"), (1, "s"), (2, "t"), (3, "undated")]
    ]
    dated_courses = [course(sku, start_date_key=20200107) for sku in "stu"]
    return {
        "course_sessions": [*dated_courses, course("undated")],
        "registrations": registrations,
        "sku_review": [*map(review, (1, 1, 2, 3)), review(4, sku="u")],
        "fiscal_calendar": [calendar_day(WINTER_DAY)],
    }, [(None, 2020, 1, 2, 2, 3, 1, 1.5), (None, None, None, 1, 1, 0, 1, 0.0)]


def price_sensitivity():
    # One of two sessions converts at a price of 1. The only session at a price of 10 does not convert.
    views = [
        product_view(NOON + (key == 3) * DAY, session_key=key) for key in (1, 1, 2, 3)
    ]
    prices = [
        price("1.00", end=NOON),
        price("10.00"),
        price("0.00"),
        price("0.50", end=None),
    ]
    order_lines = [
        order_line(NOON),
        order_line(NOON + DAY, session_key=3, order_id=None),
    ]
    tables = {
        "session_pageview": views,
        "sku_price": prices,
        "checkout_lines": order_lines,
    }
    return tables, [("100001", 2, 3, 1 / 3, -0.5 / math.log(10), 0.5)]


def late_arrival_profile():
    delays = [(1, 5), (1, 1), (1, 1), (2, 1), (3, -1), (4, 30)]
    views = [
        pageview(NOON, number=page_num, load_date=TEST_DAY + delay_days * DAY)
        for page_num, delay_days in delays
    ]
    return {"session_pageview": views, "session_search": [searched()]}, [
        ("pageview", -1, 1, 0, 0.25),
        ("pageview", 1, 2, 2, 0.75),
        ("pageview", 30, 1, 0, 1.0),
        ("search", 1, 1, 0, 1.0),
    ]


def search_term_conversion():
    views = [results_page(NOON, session_key=key) for key in (1, 1, 2, 3, 4)]
    views += [product_view(NOON, session_key=key) for key in (1, 2, 9)]
    order_lines = [order_line(NOON), order_line(NOON, product="other", session_key=2)]
    order_lines += [order_line(NOON, session_key=3)]
    return {"session_pageview": views, "checkout_lines": order_lines}, [
        ("tents", 4, 2, 1, 0.25)
    ]
