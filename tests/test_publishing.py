"""Tests for publishing reports from catalog tables with custom settings and stable view names."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from clickloom import ReportSettings
from clickloom.plans import experiment, maintenance, traffic
from clickloom.settings import AVAILABILITY_TEST
from clickloom.sources import catalog
from clickloom.sources.tables import VersionedTable
from tests.rows import (
    WINTER_DAY,
    at,
    course,
    hit,
    order_line,
    pageview,
    price,
    product_view,
    results_page,
    review,
    search,
    session,
)
from tests.support import collect_sorted_rows


def test_published_reports_use_custom_settings(spark, shop, tmp_path):
    pages = [
        results_page(at("10:00")),
        results_page(at("10:00", WINTER_DAY), session_key=2),
    ]
    registration = {"registrationid": 1, "coursesessionid": "s", "seatstatusid": 1}
    data_dir = shop(
        hit_data=[hit(at("09:00"), visitor_key=None, visitor_id="x", hit_source=5)],
        session_pageview=pages,
        session_search=map(search, pages),
        sku_price=[price("10.50")],
        fiscal_calendar=[
            dict(date_key=20200107, fiscal_year=2020, fiscal_month=1, fiscal_week=2)
        ],
        sku_review=[review()],
        course_sessions=[course(start_datetime=datetime(2018, 6, 1))],
        registrations=[registration | {"transaction_statusid": 1}],
    )
    settings = ReportSettings(
        experiment=replace(AVAILABILITY_TEST, excluded_sources=(7,)),
        visitor_key=F.length,
        price_endings={"50": "Outlet"},
        first_attendance_year=2018,
    )
    catalog.register_inputs(spark, data_dir, "raw")
    publish_args = (
        "catalog:spark_catalog.raw",
        "boards",
        str(tmp_path / "out"),
        settings,
    )
    totals_df = maintenance.publish_catalog_reports(spark, *publish_args)
    assert collect_sorted_rows(totals_df, "row_count") == [(1,)] * 75
    totals = dict(collect_sorted_rows(totals_df, "column_name", "total"))
    assert (
        totals["visitor_key"]
        == totals["outlet_sku"]
        == totals["registration_count"]
        == 1
    )

    reader_session = spark.newSession()
    for name in maintenance.get_report_tables(spark, str(tmp_path)):
        assert reader_session.catalog.getTable(f"boards.{name}").tableType == "VIEW"
        files = reader_session.table(f"boards.{name}").inputFiles()
        assert files and all(str(tmp_path / "out") in file for file in files)


@pytest.mark.parametrize(
    "failing", ["drop table", "create table", "alter table", "alter view"]
)
def test_view_returns_previous_version_until_publish_succeeds(
    spark, tmp_path, monkeypatch, failing
):
    view_name = f"live_{failing.replace(' ', '_')}"
    original_sql = spark.sql
    table = VersionedTable(spark, str(tmp_path), "id")

    def publish(num_rows):
        table.replace(spark.range(num_rows).withColumn("size", F.lit(num_rows)))
        return catalog.publish_table(table, view_name)

    def run_sql_with_failure(statement):
        assert spark.newSession().table(view_name).count() == 2
        if statement.startswith(failing):
            raise ConnectionError("catalog lost")
        return original_sql(statement)

    publish(1), publish(2)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(spark, "sql", run_sql_with_failure)
        publish(3)
    assert collect_sorted_rows(spark.table(view_name)) == [(0, 2), (1, 2)]
    assert publish(4).count() == 4


def test_human_pageviews_are_partitioned_by_day_and_overwritten(
    spark, shop, table, tmp_path
):
    human_views = [
        pageview(at("10:00")),
        pageview(at("10:00")),
        pageview(at("10:00", WINTER_DAY)),
    ]
    data_dir = shop(
        session_pageview=[*human_views, pageview(at("10:00"), session_key=2)],
        session_customer=[session(2), session(2, session_bot_flag=1)],
    )
    for _ in range(2):
        report_df = traffic.human_traffic(spark, data_dir, str(tmp_path))
    assert collect_sorted_rows(report_df) == [
        (20200107, "home", 1, 0, 1, 1),
        (20201010, "home", 2, 1, 1, 1),
    ]
    output_table = VersionedTable(spark, f"{tmp_path}/human_pageviews")
    assert collect_sorted_rows(output_table.read()) == collect_sorted_rows(
        table("session_pageview", human_views)
    )
    assert sorted(output_table.current().folders.values()) == [20200107, 20201010]


def test_session_facts_match_expected_rows(spark, shop, tmp_path):
    search_page = results_page(at("10:01"), number=2)
    data_dir = shop(
        session_pageview=[
            pageview(at("10:00"), None),
            pageview(at("10:00"), "zoo", visitor_key=None),
            search_page,
            *[product_view(at("10:02"), number=3)] * 2,
        ],
        session_search=[
            search(search_page, device_type=device)
            for device in ("tablet", None, "mobile")
        ],
        session_customer=[
            session(customer_key=7, session_bot_flag=1, load_datetime=at("12:00")),
            session(customer_key=None),
        ],
        checkout_lines=[
            *[order_line(at("10:03"), customer_demand_line_qty=2)] * 2,
            order_line(at("10:04"), order_id=None),
            order_line(
                at("10:00", WINTER_DAY), order_id=None, session_key=2, visitor_key=None
            ),
        ],
    )
    for _ in range(2):
        facts_df = traffic.session_fact_table(spark, data_dir, str(tmp_path))
    assert collect_sorted_rows(facts_df) == [
        (
            1,
            20201010,
            1,
            None,
            True,
            at("10:00"),
            at("10:02"),
            "zoo",
            "mobile",
            3,
            1,
            1,
            1,
            40,
            4,
        ),
        (2, 20200107, None, None, False, None, None, None, None, 0, 0, 0, 0, 0, 0),
    ]


def test_arm_comparison_matches_expected_and_can_replace_upstream_diffs(
    spark, shop, tmp_path
):
    def make_page(visitor_key, session_key, products, time="10:00"):
        return results_page(
            at(time), products, visitor_key=visitor_key, session_key=session_key
        )

    pages = [
        make_page(1, 1, ";b,;x"),
        make_page(1, 2, ";b,;x"),
        *[make_page(1, 3, ";a")] * 3,
    ]
    pages += [
        make_page(2, 4, ";b,,;y;z"),
        make_page(2, 5, ";c"),
        make_page(2, 6, ";a", "09:59:59"),
    ]
    tables = {
        "hit_data": [
            hit(at("09:00")),
            hit(at("10:00"), "SkuAvailabilityTest", visitor_key=2),
        ],
        "session_pageview": pages,
        "session_search": list(map(search, pages)),
    }
    comparison_df = experiment.arm_result_comparison(
        spark, shop(**tables), output_dir=str(tmp_path)
    )
    assert [row[6:] for row in collect_sorted_rows(comparison_df)] == [
        ("b,x,,,,", "b,,y,,,", 0, 1, 0, 0, 1, 1, 1)
    ]
    diffs = comparison_df.drop("control_top", "test_top").toArrow().to_pylist()
    impacted_df = experiment.impacted_visitors(
        spark, shop(**tables, result_diffs=diffs)
    )
    assert collect_sorted_rows(impacted_df) == [(1,), (2,)]
