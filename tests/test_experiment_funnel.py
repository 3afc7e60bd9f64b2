"""Edge-case tests for the experiment funnel rules, with hand-computed results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from clickloom import Experiment, Period
from clickloom.functions.text import portable_key
from clickloom.operators import cohorts, funnel
from clickloom.plans import experiment
from clickloom.settings import AVAILABILITY_TEST
from clickloom.sources.schemas import SLOT_FLAGS
from tests.rows import (
    TEST_DAY,
    at,
    cart_click,
    hit,
    order_line,
    page_key,
    product_view,
    results_page,
    search,
    session,
)
from tests.support import collect_sorted_rows

SEARCH_PAGE_KEY = page_key("nav_search:results:tents")


@pytest.fixture
def journey(shop):
    """Return a table factory for a visitor exposed at 09:00, with a search row per results page."""

    def build_tables(*pageviews, clicks=(), **tables):
        searches = [
            search(page) for page in pageviews if page["page_template"] == "nav_search"
        ]
        defaults = {"session_search": searches, "hit_data": [hit(at("09:00")), *clicks]}
        return shop(session_pageview=pageviews, **defaults | tables)

    return build_tables


def test_cohort_ignores_unknown_tags_when_counting_arms(spark, shop):
    tags_by_visitor = {
        1: ["Control"],
        2: ["Control", "Test"],
        3: ["Control", "Holdout"],
        4: ["Test "],
    }
    hits = [
        hit(at("09:00"), f"SkuAvailability{tag}", visitor_key=visitor)
        for visitor, tags in tags_by_visitor.items()
        for tag in tags
    ]
    cohort = experiment.clean_cohort(spark, shop(hit_data=hits))
    assignments = collect_sorted_rows(cohort, "visitor_key", "experience")
    assert assignments == [(1, "CONTROL"), (3, None), (3, "CONTROL")]


def test_exposure_times_supports_derived_visitor_key(table):
    hits = table("hit_data", [hit(at("09:00"), visitor_id="a", visitor_key=None)])
    exposures = cohorts.exposure_times(
        hits, AVAILABILITY_TEST, key=portable_key("visitor_id")
    )
    assert collect_sorted_rows(exposures, "visitor_key") == [(57446577476672362,)]


def test_search_at_exposure_time_counts_but_next_steps_must_be_strictly_later(
    spark, journey
):
    data_dir = journey(
        results_page(at("08:59:59"), ";100002", number=1),
        results_page(at("09:00"), ";100001,;100003", number=2),
        product_view(at("09:00"), "100003"),
        product_view(at("09:01"), "100001"),
        product_view(at("09:01"), "100002"),
        clicks=[cart_click(at("09:01"))],
        checkout_lines=[order_line(at("09:01"))],
    )
    report = experiment.experiment_funnel(spark, data_dir)
    assert collect_sorted_rows(report, "pdp_count", "atc_count", "demand") == [
        (1, 0, None)
    ]


def test_underscore_in_page_name_pattern_is_a_wildcard(spark, journey):
    names = ["nav-search:x:tents", "Nav_Search:x:boots", "navsearch:x:packs"]
    data_dir = journey(*[results_page(at("10:00"), name=name) for name in names])
    assert collect_sorted_rows(
        experiment.exposed_searches(spark, data_dir), "search_term"
    ) == [("tents",)]


def test_bot_filter_applies_only_to_searches(spark, journey):
    data_dir = journey(
        results_page(at("10:00")),
        results_page(at("10:01"), ";100002", session_key=2),
        product_view(at("10:02"), "100001", session_key=2),
        product_view(at("10:03"), "100002", session_key=2),
        session_customer=[session(2, session_bot_flag=1)],
    )
    assert collect_sorted_rows(
        experiment.last_touch_search(spark, data_dir), "pdp_product"
    ) == [("100001",)]


def test_repeat_view_drops_cart_and_order_attribution(spark, journey):
    data_dir = journey(
        product_view(at("10:01")),
        product_view(at("10:04")),
        clicks=[cart_click(at("10:02"))],
        checkout_lines=[order_line(at("10:03"))],
    )
    ranked = experiment.view_to_cart(spark, data_dir)
    assert collect_sorted_rows(ranked, "atc_product", "recency") == [
        (None, 1),
        ("100001", 1),
    ]
    attribution = experiment.view_to_order(spark, data_dir)
    assert collect_sorted_rows(attribution, "atc_product", "demand") == [(None, None)]


def test_full_credit_sums_later_orders_and_matches_exact_ids(spark, journey):
    data_dir = journey(
        results_page(at("10:00"), ";100001,;912345"),
        product_view(at("10:01"), "100001"),
        product_view(at("10:01"), "123"),
        checkout_lines=[
            order_line(at("10:02"), "10.00"),
            order_line(at("10:03"), "30.00"),
        ],
    )
    standard = experiment.experiment_funnel(spark, data_dir)
    full_credit = experiment.experiment_funnel_full_credit(spark, data_dir)
    assert collect_sorted_rows(standard, "pdp_count", "demand") == [(2, 10)]
    assert collect_sorted_rows(full_credit, "pdp_count", "demand") == [(1, 40)]


def test_exit_counts_once_per_attribution_row_and_superseded_search_is_dropped(
    spark, journey
):
    data_dir = journey(
        results_page(at("10:00"), ";100001", number=1),
        results_page(at("10:01"), ";100001,;100002", number=2),
        product_view(at("10:02"), "100001"),
        product_view(at("10:03"), "100002"),
        results_page(at("10:04"), ";100001", number=5),
        session_customer=[session(exit_page_key=SEARCH_PAGE_KEY)] * 2,
    )
    attribution = collect_sorted_rows(
        experiment.last_touch_search(spark, data_dir), "search_datetime", "pdp_product"
    )
    assert attribution == [
        (at("10:01"), "100001"),
        (at("10:01"), "100002"),
        (at("10:04"), None),
    ]
    assert collect_sorted_rows(
        experiment.experiment_funnel(spark, data_dir), "exit_count"
    ) == [(3,)]


def test_order_is_counted_for_each_device_type(spark, journey):
    page = results_page(at("10:00"))
    data_dir = journey(
        page,
        product_view(at("10:01")),
        session_search=[search(page), search(page, device_type="mobile")],
        checkout_lines=[order_line(at("10:02"))],
    )
    report = experiment.experiment_funnel(spark, data_dir)
    assert collect_sorted_rows(report, "device_type", "demand") == [
        ("desktop", 10),
        ("mobile", 10),
    ]


@pytest.mark.parametrize("max_rows", [100, 6, 0], ids=["quiet", "one busy", "all busy"])
def test_null_and_duplicate_handling_is_independent_of_session_skew(
    spark, journey, monkeypatch, max_rows
):
    monkeypatch.setattr(experiment, "_MAX_SESSION_ROWS", max_rows)
    data_dir = journey(
        *[results_page(at("10:00"))] * 2,
        results_page(at("10:01"), None, number=2),
        results_page(at("10:02"), "", number=3, visitor_key=2),
        results_page(at("10:03"), number=4, visitor_key=None),
        results_page(at("10:04"), number=5, page_name_key=None),
        results_page(at("10:05"), ";100002", session_key=2),
        results_page(at("10:06"), session_key=3),
        product_view(at("10:07")),
        clicks=[hit(at("09:00"), visitor_key=2)],
        session_customer=[
            *[session(exit_page_key=SEARCH_PAGE_KEY)] * 2,
            session(2, session_bot_flag=None),
            session(3, session_bot_flag=1),
        ],
    )
    attribution = experiment.last_touch_search(spark, data_dir)
    assert collect_sorted_rows(
        attribution, "visitor_key", "search_datetime", "pdp_product", "search_exit_flag"
    ) == [
        (1, at("10:00"), "100001", 1),
        (1, at("10:01"), None, 1),
        (1, at("10:05"), None, 0),
        (2, at("10:02"), None, 1),
    ]


def test_impacted_visitors_require_a_differing_slot_and_no_null_flags(spark, shop):
    page = results_page(at("10:00"))
    flags = {1: [0, 1, 1, 1, 1, 1], 2: [1, 1, 1, 1, 1, 1], 3: [0, None, 1, 1, 1, 1]}
    base_diff = {
        "session_search_date": TEST_DAY,
        "page_url": "/browse",
        "page_template": "nav_search",
        "search_term": "tents",
        "search_results_count": 10,
        "same_top_rows_flag": 0,
    }
    data_dir = shop(
        session_search=[
            search(page, visitor_key=key, breadcrumb=str(key)) for key in flags
        ],
        result_diffs=[
            {**base_diff, "breadcrumb": str(key), **dict(zip(SLOT_FLAGS, values))}
            for key, values in flags.items()
        ],
    )
    assert collect_sorted_rows(experiment.impacted_visitors(spark, data_dir)) == [(1,)]


def test_rerun_for_another_experiment_replaces_the_view(spark, journey):
    day = date(2021, 3, 1)
    data_dir = journey(
        results_page(at("10:00", day)), clicks=[hit(at("09:00", day), "NudgeTest")]
    )
    assert experiment.experiment_funnel(spark, data_dir).isEmpty()
    experiment.experiment_funnel(
        spark, data_dir, Experiment.named("Nudge", Period(day, day))
    )
    published = spark.sql("select experience, pdp_count, demand from experiment_funnel")
    assert collect_sorted_rows(published) == [("TEST", 0, None)]


@pytest.mark.parametrize("match", ["substring", "token"])
def test_attribution_is_independent_of_scan_threshold(spark, messy_dir, match):
    exposed = experiment.exposed_searches(spark, messy_dir)
    searches = exposed.withColumn("search_exit_flag", F.lit(0))
    views = experiment.view_to_order(spark, messy_dir)
    baseline = collect_sorted_rows(funnel.last_touch_search(searches, views, match))
    assert (
        collect_sorted_rows(
            funnel.last_touch_search(searches, views, match, max_scanned=1)
        )
        == baseline
    )


@pytest.mark.parametrize(
    "searched, credited", [("10:00", 10), ("10:01", 30), ("10:03", None)]
)
def test_selects_minimum_post_search_outcome_across_page_names(
    spark, journey, searched, credited
):
    views = [
        product_view(at(time), page_name=f"alias:{time}")
        for time in ("10:01", "10:03", "10:05")
    ]
    orders = [order_line(at("10:02"), "10.00"), order_line(at("10:04"), "30.00")]
    data_dir = journey(results_page(at(searched)), *views, checkout_lines=orders)
    attribution = experiment.last_touch_search(spark, data_dir)
    assert collect_sorted_rows(attribution, "pdp_product", "demand") == [
        ("100001", credited)
    ]
