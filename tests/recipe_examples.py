"""Synthetic inputs for each recipe, with expected results hand-computed from its intended behavior.

Each public function is named after a recipe and returns its input tables and expected rows.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal

from clickloom.sources.schemas import SCHEMAS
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
from tests.worked_examples import (
    DAY,
    NOON,
    WINTER_NOON,
    calendar_day,
    make_exposure_hits,
    searched,
)

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
TENTS = "nav_search:results:tents"


def _to_full_row(table_name, row):
    return tuple(map(row.get, SCHEMAS[table_name]))


def _make_filter_example(table_name, kept, dropped, **other_tables):
    return {table_name: [*dropped, *kept], **other_tables}, [
        _to_full_row(table_name, row) for row in kept
    ]


def _abandoned_line(**changes):
    return order_line(NOON, order_id=None, **changes)


def _make_sales_tables():
    lines = [
        order_line(NOON),
        order_line(NOON),
        order_line(WINTER_NOON, "3.00", "p", sku="b"),
    ]
    return {"checkout_lines": [*lines, _abandoned_line()]}


def course_schedule():
    return _make_filter_example(
        "course_sessions", [course("a"), course("b", start_datetime=None)], []
    )


def season_checkouts():
    season_start = datetime(2019, 12, 29)
    season_end = datetime(2020, 3, 8, 23, 59, 59)
    dropped = [order_line(season_start - SECOND), order_line(season_end + SECOND)]
    return _make_filter_example(
        "checkout_lines", [order_line(season_start), order_line(season_end)], dropped
    )


def recent_product_demand():
    cutoff = NOON - 28 * DAY
    lines = [
        order_line(NOON, "1"),
        order_line(cutoff + SECOND, "2"),
        order_line(cutoff, "4"),
    ]
    lines += [order_line(cutoff, "8", "old"), order_line(NOON + 9 * DAY, order_id=None)]
    return {"checkout_lines": lines}, [("100001", 7, 3), ("old", 8, None)]


def daily_demand_view():
    return _make_sales_tables(), [(20201010, 20), (20200107, 3)]


def sku_demand_table():
    return _make_sales_tables(), [("a", 20), ("b", 3)]


def refreshed_product_demand():
    return _make_sales_tables(), [("100001", 20), ("p", 3)]


def valued_checkout_lines():
    lines = [
        order_line(NOON, "2.50", customer_demand_line_qty=units)
        for units in (4, -2, None)
    ]
    rows = [_to_full_row("checkout_lines", line) for line in lines]
    return {"checkout_lines": lines}, [
        (*row, value) for row, value in zip(rows, [10, -5, None])
    ]


def suspicious_checkout_lines():
    def make_line(units=1, amount="10.00", sku="100001-a"):
        return order_line(NOON, amount, sku=sku, customer_demand_line_qty=units)

    suspicious_lines = [
        make_line(0),
        make_line(10),
        make_line(amount="0"),
        make_line(None, "0.99"),
        make_line(sku="x100001"),
    ]
    normal_lines = [
        make_line(1),
        make_line(9),
        make_line(None),
        make_line(amount="1.00"),
        make_line(sku=None),
    ]
    return _make_filter_example("checkout_lines", suspicious_lines, normal_lines)


def mobile_bargain_searches():
    def make_search(device, facet, term):
        search_fields = {
            "search_refinement_type": facet,
            "navigation_search_term": term,
        }
        return searched(device_type=device, **search_fields)

    kept = [make_search("mobile", "deals", None), make_search("mobile", None, "deals")]
    dropped = [
        make_search("tablet", "", "deals"),
        make_search(None, "deals", ""),
        make_search("mobile", None, "x"),
    ]
    return _make_filter_example("session_search", kept, dropped)


def mid_priced_skus():
    as_of = datetime(2020, 10, 6)
    kept = [price("50.00", as_of), price("100.00", end=as_of)]
    dropped = [price("49.99"), price("100.01"), price(None), price("60", end=None)]
    dropped += [price("60", as_of + SECOND), price("60", end=as_of - SECOND)]
    return _make_filter_example("sku_price", kept, dropped)


def _make_hits_from_sources(*sources):
    return [hit(NOON, hit_source=source) for source in sources]


def imported_hits():
    return _make_filter_example(
        "hit_data",
        _make_hits_from_sources(5, 7, 8, 9, 9),
        _make_hits_from_sources(1, 6, None),
    )


def tracked_hits():
    return _make_filter_example(
        "hit_data",
        _make_hits_from_sources(1, 6, 10),
        _make_hits_from_sources(5, 7, 8, 9, None),
    )


def shopping_intent_clicks():
    def make_clicks(*names):
        return [hit(NOON, link_click_name=name) for name in names]

    kept = make_clicks("pdp_size chart", "pdp-add to cart (2)", "my wish list\nitem")
    dropped = make_clicks("pdp_size charts", "x pdp_add to cart", "Wish List", "", None)
    return _make_filter_example("hit_data", kept, dropped)


def recoverable_checkout_lines():
    dropped = [order_line(NOON), _abandoned_line(visitor_key=None)]
    return _make_filter_example("checkout_lines", [_abandoned_line()], dropped)


def reviews_with_programs():
    reviews = [review(1, review_rating_nbr=4)] * 2 + [
        review(2, sku="gear"),
        review(3, sku=None),
    ]
    courses = [course(program_name="Climb"), course("unreviewed")]
    return {"sku_review": reviews, "course_sessions": courses}, [
        (1, "s", 4, "Climb")
    ] * 2


def results_pages_with_counts():
    page = results_page(NOON)
    mismatched_keys = [
        {"session_key": 2},
        {"clickstream_visit_page_num": 2},
        {"page_name_key": 2},
    ]
    mismatched_keys += [{"search_page_num": None}, {"navigation_search_term": "Tents"}]
    searches = [
        search(page, user_search_results_returned_count=99, **changes)
        for changes in mismatched_keys
    ]
    searches += [search(page), search(page, user_search_results_returned_count=12)]
    pages = [page, results_page(NOON, search_page_num=None)]
    return {"session_pageview": pages, "session_search": searches}, [
        (1, NOON, "tents", 12)
    ]


def checkouts_with_fiscal_weeks():
    lines = [order_line(NOON), order_line(datetime(2020, 2, 29))]
    tables = {
        "checkout_lines": lines,
        "fiscal_calendar": [calendar_day(TEST_DAY, week=41)],
    }
    return tables, [(1, "a", 20201010, 2020, 41), (1, "a", 20200229, None, None)]


def seats_with_courses():
    registrations = enumerate(["s", "undated", "unknown", None])
    tables = {
        "registrations": [
            {"registrationid": key, "coursesessionid": sku}
            for key, sku in registrations
        ],
        "course_sessions": [
            course(product_name="Ski", start_date_key=20201010),
            course("undated"),
        ],
        "fiscal_calendar": [calendar_day(TEST_DAY)],
    }
    return tables, [(0, "s", "Ski", 20201010, 2020), (1, "undated", None, None, None)]


def enriched_order_lines():
    unmatched_line = order_line(NOON, product="p", sku="b", session_key=2, order_id=2)
    reviews = [
        review(rating, product="100001", review_rating_nbr=rating) for rating in (4, 5)
    ]
    tables = {
        "checkout_lines": [
            order_line(NOON),
            unmatched_line,
            order_line(WINTER_NOON),
            _abandoned_line(),
        ],
        "fiscal_calendar": [calendar_day(TEST_DAY, week=41)],
        "session_customer": [
            session(customer_key=7),
            session(customer_key=8, load_datetime=NOON),
        ],
        "sku_price": [price(start=NOON), price(start=WINTER_NOON)],
        "sku_review": [*reviews, reviews[0] | {"moderation_status_desc": "REJECTED"}],
    }
    return tables, [(1, "a", 41, 7, WINTER_NOON, 4.5), (2, "b", 41, None, None, None)]


def compared_searches():
    join_keys = dict(
        session_search_date=TEST_DAY, page_url="/browse", page_template="nav_search"
    )
    join_keys |= dict(search_term="tents", breadcrumb="camp", search_results_count=10)
    result_diffs = [join_keys | {"same_top_rows_flag": flag} for flag in (0, 0, 1)]
    unmatched_searches = [
        searched(breadcrumb=None),
        searched(user_search_results_returned_count=11),
    ]
    tables = {
        "session_search": [searched(), *unmatched_searches],
        "result_diffs": [*result_diffs, join_keys | {"breadcrumb": None}],
    }
    return tables, [(1, 1, "/browse", 0), (1, 1, "/browse", 1)]


def searchers_who_bought():
    searches = [searched(visitor_key=key) for key in (1, 1, 2, None)]
    lines = [order_line(NOON, visitor_key=key) for key in (1, 1, 3, None)]
    lines.append(_abandoned_line(visitor_key=2))
    return {"session_search": searches, "checkout_lines": lines}, [(1, 2)]


def viewed_but_unsold_products():
    views = [pageview(NOON), *(product_view(NOON, product) for product in "abb")]
    lines = [
        order_line(NOON, product="a"),
        order_line(NOON, product=None),
        _abandoned_line(product="b"),
    ]
    return {"session_pageview": views, "checkout_lines": lines}, [("b", 2)]


def sessions_with_order_flag():
    lines = [
        order_line(NOON),
        order_line(NOON, order_id=2),
        _abandoned_line(session_key=2),
    ]
    tables = {"session_customer": map(session, (1, 1, 2, 3)), "checkout_lines": lines}
    return tables, [(1, 1), (2, 0), (3, 0)]


def views_since_exposure():
    times = (NOON - SECOND, NOON, NOON + SECOND)
    views = [pageview(time, visitor_key=key) for time in times for key in (1, 2, 3, 4)]
    tables = {
        "hit_data": make_exposure_hits(control=[1, 2], test=[3], time=NOON),
        "session_pageview": views,
    }
    return tables, [("CONTROL", "home", 4), ("TEST", "home", 2)]


def orders_after_first_view():
    views = [
        product_view(NOON, "a"),
        product_view(NOON + DAY, "a"),
        product_view(NOON, "b"),
    ]
    lines = [order_line(NOON + hours * HOUR, product="a") for hours in (-1, 0, 1, 1, 2)]
    expected = [
        (1, "a", NOON, at("13:00")),
        (1, "a", NOON, at("14:00")),
        (1, "b", NOON, None),
    ]
    return {"session_pageview": views, "checkout_lines": lines}, expected


def orders_after_latest_view():
    first_view_time = at("10:00")
    last_order_time = at("14:00")
    views = [product_view(time, "a") for time in (first_view_time, NOON, NOON)] + [
        product_view(NOON, "b")
    ]
    lines = [
        order_line(time, product="a")
        for time in (at("11:00"), at("13:00"), last_order_time)
    ]
    lines.append(order_line(NOON, product="b"))
    expected = [
        (1, "a", NOON, 1, last_order_time),
        (1, "a", first_view_time, 2, None),
        (1, "b", NOON, 1, None),
    ]
    return {"session_pageview": views, "checkout_lines": lines}, expected


def views_from_first_results():
    pages = [
        results_page(NOON, ";11,;22,;33", number=2),
        results_page(NOON, ";44", number=3),
    ]
    viewed_products = [("11", 1), ("22", 4), ("22", 5), ("44", 6), ("3", 7)]
    pages += [
        product_view(NOON, product, number=page_num)
        for product, page_num in viewed_products
    ]
    pages.append(results_page(NOON, ";22", session_key=2))
    return {"session_pageview": pages}, [(1, 2, "22"), (1, 2, "3"), (2, 1, None)]


def opening_prices_of_sold_skus():
    midnight = at("00:00")
    prices = [
        price("1", end=midnight),
        price("2", midnight),
        price("3", at("09:00")),
        price("4", end=None),
    ]
    tables = {
        "checkout_lines": [order_line(NOON), order_line(NOON + HOUR)],
        "sku_price": prices,
    }
    return tables, [("a", TEST_DAY, 1), ("a", TEST_DAY, 2)]


def clicked_products():
    product_lists = enumerate([";a,,;b;;", None])
    hits = [
        hit(NOON, hit_id=key, product_list=products) for key, products in product_lists
    ]
    return {"hit_data": hits}, [(0, 1, "a"), (0, 2, ""), (0, 3, "b")]


def monthly_searches_by_device():
    searches = [
        searched(),
        searched(NOON + 21 * DAY),
        searched(WINTER_NOON, device_type=None),
    ]
    october = date(2020, 10, 1)
    january = date(2020, 1, 1)
    expected = [(october, "desktop", "default", 2), (january, None, "default", 1)]
    return {"session_search": searches}, expected


def page_directory():
    views = [
        pageview(time, name) for time in (NOON, WINTER_NOON) for name in ("a", None)
    ]
    return {"session_pageview": views}, [
        (page_key("a"), "a", "home"),
        (None, None, "home"),
    ]


def product_price_extremes():
    prices = [price("9", sku="a"), price("10", sku="B"), price(None, NOON)]
    prices.append(price(None, NOON, product=None))
    return {"sku_price": prices}, [
        ("100001", 9, 10, "B", NOON),
        (None, None, None, "a", NOON),
    ]


def product_sales():
    sales = [("a", 3), ("a", -1), ("a", None), ("b", None)]
    lines = [
        order_line(NOON, product=key, customer_demand_line_qty=units)
        for key, units in sales
    ]
    return {"checkout_lines": [*lines, _abandoned_line()]}, [
        ("a", 2, 20, 2),
        ("b", None, None, None),
    ]


def product_ratings():
    ratings = [("a", 2), ("a", 5), ("a", None), ("b", None)]
    reviews = [
        review(product=product, review_rating_nbr=rating) for product, rating in ratings
    ]
    reviews.append(reviews[0] | {"moderation_status_desc": "approved"})
    return {"sku_review": reviews}, [("a", 3.5), ("b", None)]


def daily_audience():
    session_visitors = [(1, 1), (1, 1), (2, 1), (3, None)]
    views = [
        pageview(NOON, session_key=key, visitor_key=visitor)
        for key, visitor in session_visitors
    ]
    views.append(pageview(WINTER_NOON, visitor_key=None))
    return {"session_pageview": views}, [(TEST_DAY, 3, 1), (WINTER_DAY, 1, 0)]


def daily_sessions_by_device():
    session_devices = [
        (1, "desktop"),
        (1, "desktop"),
        (1, "mobile"),
        (2, "mobile"),
        (3, None),
        (4, "tv"),
    ]
    searches = [
        searched(session_key=key, device_type=device) for key, device in session_devices
    ]
    return {"session_search": searches}, [(TEST_DAY, 1, 2, 0)]


def question_means_by_sku():
    ratings = [
        ("DidThisExperienceMeetYourExpectations", rating) for rating in (1, 2, None)
    ]
    ratings += [("HowWouldYouRateYourCourseLocation", 5), ("Other", 3)]
    answers = [
        dict(sku_review_id=1, sku="s", feature_id=key, rating=rating)
        for key, rating in ratings
    ]
    return {"review_answers": answers}, [("s", None, None, 1.5, 5.0)]


def product_statuses():
    prices = [
        price(sku_status_desc=status)
        for status in ("Retired", "Active", "Retired", None)
    ]
    prices.append(price(product="p", sku_status_desc=None))
    return {"sku_price": prices}, [("100001", "Active; Retired"), ("p", None)]


def multi_product_order_lines():
    multi_product_lines = [
        order_line(NOON, product=product) for product in ("a", "a", "b", None)
    ]
    single_product_lines = [
        order_line(NOON, product=product, order_id=2) for product in ("a", "a", None)
    ]
    return _make_filter_example(
        "checkout_lines",
        multi_product_lines,
        [*single_product_lines, _abandoned_line(), _abandoned_line(product="b")],
    )


def hits_by_recency():
    times = [at("10:00"), NOON, NOON, at("12:30")]
    hits = [hit(time, hit_id=key) for key, time in enumerate(times)]
    expected = [(1, times[key], key, rank) for rank, key in enumerate([3, 1, 2, 0], 1)]
    return {"hit_data": hits * 2}, expected


def visit_days_by_recency():
    views = [
        *map(pageview, (NOON, NOON + HOUR, WINTER_NOON)),
        pageview(NOON, visitor_key=None),
    ]
    return {"session_pageview": views}, [
        (1, TEST_DAY, 1),
        (1, WINTER_DAY, 2),
        (None, TEST_DAY, 1),
    ]


def readable_terms():
    searches = [
        searched(navigation_search_term=term)
        for term in ("a-b-c", "a b-c", "a.b", None)
    ]
    return {"session_search": searches}, [("a b c", 2), ("a.b", 1), (None, 1)]


def clicks_per_product():
    hits = [cart_click(NOON, product) for product in ("a", "a", "a,;b", "")]
    return {"hit_data": [*hits, hit(NOON, product_list=";a")]}, [
        ("a", 2),
        ("a,;b", 1),
        ("", 1),
    ]


def typed_term_matches():
    searches = [
        searched(user_search_term=term)
        for term in ("big tents!", "Tents", "tent", None)
    ]
    searches.append(searched(navigation_search_term="t%", user_search_term="tents"))
    return {"session_search": searches}, [("tents", 3, 1), ("t%", 1, 0)]


def click_lists_as_json():
    product_lists = enumerate([';a,,;"', "", None])
    hits = [
        hit(NOON, hit_id=key, product_list=products) for key, products in product_lists
    ]
    return {"hit_data": hits}, enumerate([r'[";a","",";\""]', '[""]', None])


def session_bot_flags():
    sessions = [
        session(key, session_bot_flag=flag) for key, flag in enumerate([0, 1, None])
    ]
    expected = [(key, at("23:00"), flag) for key, flag in enumerate([0, 1, 0])]
    return {"session_customer": sessions}, expected


def keyed_hits():
    hits = [
        hit(NOON, hit_id=key, visitor_id=visitor_id)
        for key, visitor_id in enumerate(["abc", None])
    ]
    return {"hit_data": hits}, [(0, 0x900150983CD24FB), (1, None)]


def courses_per_year():
    start_times = [datetime(2020, 1, 1) - SECOND, datetime(2020, 1, 1), NOON, None]
    courses = [
        course(str(start), start_datetime=start, program_name="p")
        for start in start_times
    ]
    return {"course_sessions": courses}, [
        ("p", 2019, 1),
        ("p", 2020, 2),
        ("p", None, 1),
    ]


def past_course_sessions():
    start_times = {"over": NOON, "ahead": datetime(2200, 1, 1), "open": None}
    courses = [course(sku, start_datetime=start) for sku, start in start_times.items()]
    return {"course_sessions": courses}, [
        ("over", True),
        ("ahead", False),
        ("open", None),
    ]


def human_searches():
    bot_flags = [(1, 0), (2, None), (4, 1), (5, 0)]
    sessions = [session(key, session_bot_flag=flag) for key, flag in bot_flags]
    sessions.append(session(5, session_bot_flag=1, load_datetime=NOON))
    searches = [searched(session_key=key) for key in range(1, 6)]
    return _make_filter_example(
        "session_search", searches[:3], searches[3:], session_customer=sessions
    )


def searches_with_exit_flag():
    sessions = [session(1, exit_page_key=page_key(TENTS))] * 2 + [
        session(2, exit_page_key=5)
    ]
    searches = [searched(session_key=key) for key in (1, 2, 3)]
    expected = [(1, 1, TENTS, 1), (2, 1, TENTS, 0), (3, 1, TENTS, 0)]
    return {"session_search": searches, "session_customer": sessions}, expected


def classed_prices():
    price_classes = {
        "10.49": "Sale",
        "10.93": "Clearance",
        "0.83": "Super Clearance",
        "1.73": "Outlet",
    }
    price_classes |= {"10.90": "Regular", "93.00": "Regular", None: "Regular"}
    expected = [
        ("a", NOON, amount and Decimal(amount), label)
        for amount, label in price_classes.items()
    ]
    return {"sku_price": [price(amount, NOON) for amount in price_classes]}, expected


def course_markets():
    market_fields = {"market_name": "Town", "marketsizeid": 4}
    courses = [
        course("a", **market_fields),
        course("b", sponsor_store_name="Shop", **market_fields),
    ]
    courses += [course("c", sponsor_store_name="Shop"), course("d", marketsizeid=5)]
    expected = [
        ("a", "Town", "X-Large"),
        ("b", "Town", "Small"),
        ("c", "Shop", "Small"),
    ]
    return {"course_sessions": courses}, [*expected, ("d", None, None)]


def page_name_parts():
    expected = [("a:b:c:d", "a", "c"), ("home", "home", ""), (None, None, None)]
    return {
        "session_pageview": [pageview(NOON, name) for name, _, _ in expected]
    }, expected


def result_list_sizes():
    views = [results_page(NOON, products) for products in (";a,,", "", ";a", None)]
    return {"session_pageview": views}, [(3, 1), (1, 2), (None, 1)]


def review_lengths():
    return {"sku_review": [review(1, review_text="é🙂"), review(2)]}, [
        (1, 2),
        (2, None),
    ]


def store_labels():
    courses = [
        course(sku, sponsor_store_name="Hub", storenbr=n)
        for sku, n in zip("st", [7, None])
    ]
    return {"course_sessions": courses}, [("s", "Hub (7)"), ("t", None)]


def price_tags():
    return {"sku_price": [price("10.9")]}, [("a", datetime(2019, 1, 1), "10.90")]


def overnight_views():
    times = [at("23:59:59"), at("00:00") + DAY]
    views = [pageview(time, session_start_date_key=20201010) for time in times]
    return {"session_pageview": views}, [(TEST_DAY, 1)]


def line_margins():
    lines = [order_line(NOON, customer_demand_line_qty=units) for units in (3, None)]
    return {"checkout_lines": lines}, [(1, "a", 27), (1, "a", None)]


def above_average_products():
    lines = [order_line(NOON, amount, product) for amount, product in zip("123", "abc")]
    return {"checkout_lines": [*lines, order_line(NOON, "99", order_id=None)]}, [
        ("c", 3)
    ]


def hit_kinds():
    hits = [cart_click(NOON, hit_id=1), hit(NOON, link_click_name="x", hit_id=2)]
    hits += [hit(NOON, hit_id=3), hit(NOON, "", hit_id=4)]
    return {"hit_data": hits}, enumerate(
        ["cart click", "other click", "test beacon", None], 1
    )


def checkout_attempt_numbers():
    lines = [order_line(at("10:00"), order_id=None), order_line(NOON), order_line(NOON)]
    return {"checkout_lines": lines}, [(1, at("10:00"), None, None), (1, NOON, 1, 2)]


def latest_prices():
    prices = [
        price("1.00"),
        *(price(amount, NOON) for amount in ("8.00", "7.00", None)),
    ]
    return {"sku_price": prices}, [("a", NOON, 7)]


def landing_pages():
    views = [
        pageview(NOON, name, page_num)
        for name, page_num in [("a", 2), ("b", 2), ("c", 3)]
    ]
    return {"session_pageview": views}, [(1, "a", None), (1, "b", None)]


def top_row_appearances():
    return {"session_pageview": [results_page(NOON, ";a,;b,;a,;c")]}, [
        ("a", 2),
        ("b", 1),
    ]


def daily_search_categories():
    deals_page = {"page_name": "nav_search:results:deals"}
    searches = [
        searched(),
        searched(**deals_page),
        searched(**deals_page, search_refinement_type="deals"),
    ]
    expected = [
        (TEST_DAY, category, 1) for category in ("cat", "Deals Search", "Deals Facet")
    ]
    return {"session_search": searches}, expected


def grid_occupancy():
    cells = [(row, column, 1) for row in range(1, 11) for column in (1, 2, 3)]
    page = results_page(NOON, ",".join([";a"] * 32))
    return {"session_pageview": [page]}, [*cells, (None, None, 2)]
