"""Tests for the slot report and its incremental update, with hand-computed results."""

from datetime import date, timedelta
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from clickloom import Grid, Period, Warehouse
from clickloom.operators import joins, slot_reports
from clickloom.plans import first_page
from clickloom.plans.search import grid_click_through
from tests.messy_data import calendar
from tests.rows import WINTER_DAY, at, price, product_view, results_page, search
from tests.support import collect_sorted_rows

NOON = at("12:00", WINTER_DAY)
MIDNIGHT = at("00:00", WINTER_DAY)
DAY = timedelta(days=1)


@pytest.fixture
def site(shop):
    """Return a table factory that adds a search row per results page, a calendar and one price."""

    def build_tables(*pageviews, **tables):
        searches = [
            search(page) for page in pageviews if page["page_template"] == "nav_search"
        ]
        defaults = dict(
            session_search=searches, fiscal_calendar=calendar(), sku_price=[price()]
        )
        return shop(session_pageview=pageviews, **defaults | tables)

    return build_tables


def test_empty_entries_keep_their_slots(spark, site):
    product_lists = {1: ";100001,,;1234567;;", 2: "", 3: None}
    data_dir = site(
        *[
            results_page(NOON, products, session_key=key)
            for key, products in product_lists.items()
        ]
    )
    impressions = first_page.slot_impressions(spark, data_dir)
    assert collect_sorted_rows(
        impressions, "session_key", "search_slot_number", "product"
    ) == [
        (1, 1, "100001"),
        (1, 2, ""),
        (1, 3, "1234567"),
        (2, 1, ""),
    ]


def test_offset_ordering_assigns_adjacent_slots_to_duplicates(spark, site):
    data_dir = site(results_page(NOON, ";100001,;100002,;100001"))
    slots = first_page.slots_by_offset(spark, data_dir)
    assert collect_sorted_rows(slots, "search_slot_number", "list_position") == [
        (1, 1),
        (2, 3),
        (3, 2),
    ]


def test_prices_must_be_effective_at_midnight(spark, site):
    prices = [
        price("1.00", start=at("09:00", WINTER_DAY)),
        price("2.00", end=MIDNIGHT),
        price("3.00", start=MIDNIGHT),
        price("4.00", end=None),
    ]
    effective_prices = first_page.effective_prices(
        spark, site(results_page(NOON), sku_price=prices)
    )
    assert collect_sorted_rows(effective_prices, "current_corp_price") == [(2,), (3,)]


def test_mean_price_is_row_weighted_and_rounds_half_up(spark, site):
    prices = [price("0.00")] * 31 + [price("0.01", sku="b")]
    price_mix = first_page.price_mix(spark, site(results_page(NOON), sku_price=prices))
    assert collect_sorted_rows(price_mix, "avg_sku_price", "total_sku") == [
        (Decimal("0.000313"), 2)
    ]


def test_site_sessions_are_summed_per_impression_or_per_day(spark, site):
    pages = [results_page(NOON, session_key=key) for key in (1, 2, 3, 3)]
    data_dir = site(*pages, *[product_view(NOON, session_key=key) for key in range(5)])
    per_impression = first_page.slot_performance(spark, data_dir)
    per_day = first_page.slot_performance_day_weighted(spark, data_dir)
    assert collect_sorted_rows(per_impression, "searches", "sessions_pdp") == [(3, 20)]
    assert collect_sorted_rows(per_day, "searches", "sessions_pdp") == [(3, 5)]


def test_price_change_splits_a_week_and_a_session_counts_once_per_row(spark, site):
    change_time = MIDNIGHT + 2 * DAY
    prices = [
        price("10.00", end=change_time - timedelta(seconds=1)),
        price("8.99", start=change_time),
    ]
    data_dir = site(
        *[results_page(NOON + days * DAY) for days in range(3)], sku_price=prices
    )
    report = first_page.slot_performance(spark, data_dir)
    assert collect_sorted_rows(report, "fiscal_week", "sale_sku", "searches") == [
        (2, 0, 1),
        (2, 1, 1),
    ]


@pytest.mark.parametrize(
    "max_rows, max_busy",
    [(100, 10), (4, 10), (4, 0)],
    ids=["quiet", "one busy", "too many busy"],
)
def test_null_and_duplicate_handling_is_independent_of_product_skew(
    spark, site, monkeypatch, max_rows, max_busy
):
    monkeypatch.setattr(
        slot_reports, "per_key", partial(joins.per_key, max_rows=max_rows)
    )
    monkeypatch.setattr(joins, "MAX_BUSY_KEYS", max_busy)
    page = results_page(NOON, ";100001,,;100002")
    data_dir = site(
        page,
        page,
        results_page(NOON + DAY),
        results_page(NOON, None, session_key=2),
        product_view(NOON),
        sku_price=[
            *[price()] * 2,
            price("4.00", sku=None),
            price(product=None),
            price(None, product="100002"),
        ],
    )
    report = first_page.slot_performance(spark, data_dir)
    assert collect_sorted_rows(
        report, "product", "avg_sku_price", "total_sku", "searches", "sessions_pdp"
    ) == [
        ("100001", 8, 1, 1, 2),
        ("100002", None, 1, 1, 0),
    ]


def test_period_and_grid_are_configurable(spark, site):
    june = date(2019, 6, 1)
    data_dir = site(
        results_page(at("12:00", june), ",".join([";100001"] * 4)), results_page(NOON)
    )
    warehouse = Warehouse.in_folder(spark, data_dir)
    report = first_page.build_slot_report(
        warehouse, Period(june, june), Grid(slots=3, columns=2)
    )
    assert collect_sorted_rows(report, "row_id", "column_id") == [
        (1, 1),
        (1, 2),
        (2, 1),
    ]


def test_every_dropped_impression_has_a_reason(spark, site):
    data_dir = site(
        results_page(NOON, ";100009,;100002,;100001"),
        results_page(at("12:00", date(2020, 2, 29))),
        sku_price=[price(), price(product="100002", end=None)],
    )
    assert collect_sorted_rows(
        first_page.slot_performance(spark, data_dir), "search_slot_number"
    ) == [(3,)]
    assert collect_sorted_rows(
        first_page.dropped_impressions(spark, data_dir), "product", "reason"
    ) == [
        ("100001", "no_calendar_day"),
        ("100002", "no_price_in_force"),
        ("100009", "unknown_product"),
    ]


def test_each_product_viewed_next_counts_as_clicked_in_all_its_slots(spark, site):
    next_views = [product_view(NOON, product, number=2) for product in ("1", "1", "3")]
    data_dir = site(
        results_page(NOON, ";1,;2,;1,;3"),
        *next_views,
        product_view(NOON, "2", number=3)
    )
    rates = grid_click_through(spark, data_dir)
    assert collect_sorted_rows(rates, "search_slot_number", "clicked") == [
        (1, 1),
        (2, 0),
        (3, 1),
        (4, 1),
    ]


def test_rebuild_overwrites_entire_table(spark, site, tmp_path):
    output_dir = str(tmp_path / "reports")
    first_page.slot_performance(spark, site(results_page(NOON)), output_dir=output_dir)
    next_week_dir = site(results_page(NOON + 7 * DAY))
    rebuilt = first_page.slot_performance(spark, next_week_dir, output_dir=output_dir)
    assert collect_sorted_rows(
        spark.table("slot_performance"), *rebuilt.columns
    ) == collect_sorted_rows(rebuilt)
    assert collect_sorted_rows(rebuilt, "fiscal_week") == [(3,)]


def test_update_rewrites_only_affected_partitions_and_drops_stale_rows(
    spark, site, tmp_path
):
    late_load_date = date(2020, 3, 1)
    cutoff = date(2020, 2, 26)
    data_dir = site(
        results_page(NOON, session_key=1),
        results_page(NOON + 7 * DAY, session_key=2),
        results_page(
            NOON + 7 * DAY, ";100001,;100001", session_key=3, load_date=late_load_date
        ),
        results_page(NOON + 14 * DAY, session_key=4, number=2),
        results_page(
            NOON + 14 * DAY, None, session_key=4, number=1, load_date=late_load_date
        ),
    )
    output_dir = str(tmp_path / "reports")
    updated = first_page.slot_performance_incremental(
        spark, data_dir, output_dir=output_dir
    )
    assert collect_sorted_rows(
        updated, "fiscal_week", "search_slot_number", "searches", "change_type"
    ) == [
        (2, 1, 1, "unchanged"),
        (3, 1, 2, "updated"),
        (3, 2, 1, "inserted"),
    ]

    report = first_page.get_slot_report_table(spark, output_dir)
    old_partitions = report.version(1).folders
    new_partitions = report.version(2).folders
    assert sorted(old_partitions.values()) == [2, 3, 4]
    assert [
        week for name, week in new_partitions.items() if name in old_partitions
    ] == [2]
    warehouse = Warehouse.in_folder(spark, data_dir)
    assert first_page.update_slot_report(report, warehouse, cutoff) == {3, 4}
    assert collect_sorted_rows(report.read()) == collect_sorted_rows(
        updated.drop("change_type")
    )


def test_report_satisfies_grid_and_price_invariants(spark, messy_dir):
    report = first_page.slot_performance(spark, messy_dir)
    slot_matches_grid = F.expr("search_slot_number = 3 * (row_id - 1) + column_id")
    avg_in_range = F.expr("avg_sku_price between min_sku_price and max_sku_price")
    assert collect_sorted_rows(
        report.agg(F.bool_and(slot_matches_grid), F.bool_and(avg_in_range))
    ) == [(True, True)]
