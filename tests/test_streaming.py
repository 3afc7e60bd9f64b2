"""Tests for streaming jobs with late data, duplicate deliveries and crashes."""

import json
import os
import random
import re
import uuid
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from clickloom.functions.clock import DAY
from clickloom.jobs import get_reference_sql
from clickloom.operators import cohorts, funnel
from clickloom.plans import streams
from clickloom.settings import AVAILABILITY_TEST
from clickloom.sources.tables import VersionedTable
from clickloom.streaming import pageviews
from clickloom.streaming.backfill import get_feed_dir
from clickloom.streaming.commerce import ViewToCart
from clickloom.streaming.hits import CohortTracker, HitIngest, VisitBuilder
from clickloom.streaming.pageviews import FEED_OPTIONS, PageviewLoader
from tests.rows import (
    TEST_DAY,
    at,
    cart_click,
    hit,
    pageview,
    product_view,
    results_page,
    search,
)
from tests.support import (
    to_arrow_table,
    assert_matches_sql,
    feed_and_run_job,
    get_executed_plan,
    collect_sorted_rows,
)

NEXT_DAY = TEST_DAY + DAY


@pytest.fixture
def crash_after(monkeypatch):
    """Return a function that makes the second batch fail once, just after committing to a given table."""

    def inject_failure(table_name):
        original_commit = VersionedTable._commit
        pending_failures = [table_name]

        def commit_then_fail(table, rows, replaced, label):
            original_commit(table, rows, replaced, label)
            if (
                label == "batch 1"
                and pending_failures
                and table.path.endswith(f"/{table_name}")
            ):
                raise ConnectionError(f"lost after writing {pending_failures.pop()}")

        monkeypatch.setattr(VersionedTable, "_commit", commit_then_fail)

    return inject_failure


@pytest.mark.parametrize(
    "job, table",
    [
        (streams.stream_hit_ingest, "hits"),
        (streams.stream_cohort, "cohort"),
        (streams.stream_visits, "visit_pieces"),
        (streams.stream_search_windows, "search_windows"),
        (streams.stream_priced_impressions, "priced_impressions"),
        (streams.stream_view_to_cart, "views_and_clicks"),
        (streams.stream_product_demand, "product_demand"),
        (streams.stream_product_demand, "counted_sessions"),
    ],
)
def test_restart_after_mid_batch_crash_is_exactly_once(
    spark, messy_dir, tmp_path, crash_after, job, table
):
    crash_after(table)
    with pytest.raises(StreamingQueryException, match="lost after writing"):
        job(spark, messy_dir, str(tmp_path))
    assert_matches_sql(
        job(spark, messy_dir, str(tmp_path)), messy_dir, get_reference_sql(job)
    )


def test_hits_are_deduplicated_and_partitioned_by_date(spark, tmp_path):
    job = HitIngest(spark, str(tmp_path))
    valid_hit = hit(at("10:00"))
    imported_hit = hit(at("11:00"), hit_source=5)
    first_result = feed_and_run_job(job, hit_data=[valid_hit, valid_hit, imported_hit])
    assert first_result == [
        (20201010, "accepted", 1, at("10:00")),
        (20201010, "bad_source", 1, at("11:00")),
    ]
    assert feed_and_run_job(job, hit_data=[imported_hit, valid_hit]) == first_result
    assert [path.name for path in tmp_path.glob("hits/data/*/date_key=*")] == [
        "date_key=20201010"
    ]


def test_file_with_old_modification_time_is_ingested(spark, tmp_path):
    job = HitIngest(spark, str(tmp_path))
    feed_and_run_job(job, hit_data=[hit(at("10:00"))])
    restored_path = f"{get_feed_dir(job, 'hit_data')}/restored.parquet"
    pq.write_table(to_arrow_table("hit_data", [hit(at("09:00"))]), restored_path)
    os.utime(restored_path, (1e9, 1e9))
    assert feed_and_run_job(job) == [(20201010, "accepted", 2, at("10:00"))]


def test_late_hits_backdate_exposure_and_flag_visitor_in_both_arms(spark, tmp_path):
    job = CohortTracker(spark, str(tmp_path))
    assert feed_and_run_job(job, hit_data=[hit(at("10:00"))]) == [
        (1, at("10:00"), None, "CONTROL")
    ]
    late_hits = [hit(at("08:00")), hit(at("09:00"), "SkuAvailabilityTest")]
    assert feed_and_run_job(job, hit_data=late_hits) == [
        (1, at("08:00"), at("09:00"), "BOTH")
    ]


def test_late_hit_merges_visits_across_block_boundary(spark, tmp_path):
    job = VisitBuilder(spark, str(tmp_path), block=DAY)
    start = at("23:20")
    end = at("00:20", NEXT_DAY)
    next_start = at("00:50:01", NEXT_DAY)
    assert (
        len(
            feed_and_run_job(
                job, hit_data=[hit(start), cart_click(end), hit(next_start)]
            )
        )
        == 3
    )
    merged_visits = feed_and_run_job(job, hit_data=[hit(at("23:50")), hit(start)])
    assert merged_visits == [(1, start, end, 3, 1), (1, next_start, next_start, 1, 0)]


def test_visit_can_span_multiple_blocks(spark, tmp_path):
    timestamps = [at("00:00") + step * timedelta(minutes=30) for step in range(150)]
    visits = feed_and_run_job(
        VisitBuilder(spark, str(tmp_path), block=DAY), hit_data=map(hit, timestamps)
    )
    assert visits == [(1, timestamps[0], timestamps[-1], 150, 0)]


def test_views_and_clicks_join_regardless_of_arrival_order(spark, tmp_path):
    job = ViewToCart(spark, str(tmp_path), block=DAY)
    view_time = at("23:50")
    in_window, window_end, after_window = (
        at(time_str, NEXT_DAY) for time_str in ("00:05", "00:20", "00:20:01")
    )
    assert (
        feed_and_run_job(
            job, hit_data=map(cart_click, [view_time, window_end, after_window])
        )
        == []
    )
    assert feed_and_run_job(job, session_pageview=[product_view(view_time)]) == [
        (1, "100001", view_time, window_end, 1)
    ]
    updated = feed_and_run_job(job, hit_data=map(cart_click, [in_window, window_end]))
    assert updated == [(1, "100001", view_time, in_window, 2)]


@pytest.fixture
def load(spark, tmp_path):
    """Return a function that writes rows or raw lines to a feed file and runs a new loader."""

    def write_and_load(*rows):
        lines = [
            row if isinstance(row, str) else json.dumps(row, default=to_iso_string)
            for row in rows
        ]
        (tmp_path / "feed").mkdir(exist_ok=True)
        if lines:
            (tmp_path / "feed" / f"{uuid.uuid4()}.json").write_text("\n".join(lines))
        loader = PageviewLoader(spark, str(tmp_path / "store"))
        loader.load(str(tmp_path / "feed"))
        return loader

    def to_iso_string(value):
        return value.isoformat()

    return write_and_load


def test_loader_preserves_values_and_ingests_each_file_once(load, table):
    rows = [
        results_page(at("10:00:00.000123"), "", page_url='"quoted"\n\\ 🙂'),
        results_page(at("10:00:00.000124"), "", page_url='"quoted"\n\\ 🙂'),
        results_page(at("10:00"), None, page_url=""),
        results_page(at("10:00"), "", page_url=None),
    ]
    load(*rows)
    loader = load()
    assert collect_sorted_rows(loader.pageviews()) == collect_sorted_rows(
        table("session_pageview", rows)
    )
    assert collect_sorted_rows(
        loader.result(), "outcome", "row_count", "null_lists"
    ) == [("loaded", 4, 1)]


def test_funnel_prunes_pageview_partitions_by_session_start_date(
    configure, load, table
):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    page = results_page(at("10:00"))
    earlier_session = {"session_start_date_key": 20201005}
    views_df = load(
        page, product_view(at("10:01")), product_view(at("10:02"), **earlier_session)
    ).pageviews()
    period = AVAILABILITY_TEST.period
    searches_df = funnel.default_sort_searches(
        table("session_search", [search(page)]), period
    )
    cohort_df = cohorts.arm_members(
        table("hit_data", [hit(at("09:00"))]), AVAILABILITY_TEST
    )
    for step_df in (
        funnel.exposed_searches(views_df, searches_df, cohort_df, period),
        funnel.referred_views(views_df, table("session_customer", []), period),
    ):
        assert re.search(
            r"PartitionFilters: \[[^]]*session_start_date_key",
            get_executed_plan(step_df),
        )
        assert step_df.count() == 1


def test_loader_quarantines_rows_with_first_failure_reason(load):
    # This line is deliberately truncated JSON. Like the other rows, it is synthetic.
    truncated_line = '{"session_key": 1, "page_na'
    loader = load(
        truncated_line,
        pageview(at("10:00"), session_key=None),
        product_view(at("10:00"), "12", page_name_key=None),
        product_view(at("10:00"), "100001\n", product_list="junk"),
        results_page(at("10:00"), ";100001,"),
    )
    assert collect_sorted_rows(loader.quarantine.read(), "outcome", "raw_line") == [
        ("bad_list", None),
        ("bad_product", None),
        ("no_page", None),
        ("unreadable", None),
        ("unreadable", truncated_line),
    ]
    assert loader.pageviews().isEmpty()


@pytest.mark.parametrize("crashing", ["repeats", "pageviews"])
def test_loader_keeps_earliest_duplicate_across_loads_and_crash(
    load, crash_after, crashing
):
    def make_duplicate(load_day):
        return pageview(at("10:00"), load_date=date(2020, 11, load_day))

    load(make_duplicate(5), make_duplicate(5), pageview(at("11:00")))
    crash_after(crashing)
    with pytest.raises(StreamingQueryException, match="lost after writing"):
        load(make_duplicate(2), make_duplicate(3))
    assert collect_sorted_rows(
        load(make_duplicate(4)).result(), "outcome", "row_count", "last_load_date"
    ) == [
        ("loaded", 2, date(2020, 11, 2)),
        ("repeat", 4, date(2020, 11, 5)),
    ]


def test_loader_report_reads_only_pageview_parquet_footers(load, tmp_path):
    loader = load(results_page(at("10:00"), ",".join([";100001"] * 1000)))
    # Deliberately zero out the synthetic row so that only the Parquet footer is readable.
    (file,) = tmp_path.glob("store/pageviews/data/**/*.parquet")
    content = file.read_bytes()
    footer_size = pq.read_metadata(file).serialized_size + 8
    file.write_bytes(content[-footer_size:].rjust(len(content), b"\0"))
    file.with_name(f".{file.name}.crc").unlink()
    assert collect_sorted_rows(loader.result()) == [
        (20201010, "loaded", 1, 0, NEXT_DAY)
    ]


@pytest.mark.parametrize("with_statistics", [True, False])
def test_loader_report_handles_null_empty_and_long_product_lists(
    load, monkeypatch, with_statistics
):
    if not with_statistics:
        monkeypatch.setattr(pageviews, "_STATISTICS_BYTES", 2**31 - 1)
    product_lists = [None, None, "", ",".join([";100001"] * 1000)]
    late_load_date = date(2020, 12, 1)
    load(*[results_page(at("10:00"), product_list) for product_list in product_lists])
    loader = load(
        results_page(
            at("10:00"), None, session_start_date_key=20201009, load_date=late_load_date
        ),
        results_page(at("10:00", NEXT_DAY), None, load_date=NEXT_DAY),
    )
    assert collect_sorted_rows(loader.result()) == [
        (20201010, "loaded", 4, 2, late_load_date),
        (20201010, "repeat", 1, 1, NEXT_DAY),
        (20201011, "loaded", 1, 1, NEXT_DAY),
    ]


def test_loader_report_handles_feed_with_no_valid_rows(load):
    loader = load(pageview(at("10:00"), None))
    assert collect_sorted_rows(loader.result()) == [
        (20201010, "no_page", 1, 1, NEXT_DAY)
    ]


def test_loader_shuffles_each_pageview_once(load, shuffled_bytes):
    # The synthetic URLs are random hex digits, so shuffle compression cannot shrink them.
    rng = random.Random(1)
    rows = [
        pageview(at("10:00"), page_url=rng.randbytes(1000).hex()) for _ in range(750)
    ]
    for batch in (rows[:500], rows[250:]):
        url_bytes = sum(len(row["page_url"]) for row in batch)
        assert 0 < shuffled_bytes(lambda: load(*batch)) < 1.3 * url_bytes
    loader = load()
    assert collect_sorted_rows(loader.result(), "outcome", "row_count") == [
        ("loaded", 750),
        ("repeat", 250),
    ]
    assert len(loader.pageviews().inputFiles()) == 2


def test_initial_load_scans_data_at_most_seven_times(load, scanned_bytes):
    # The synthetic URLs are random hex digits, so cache compression cannot shrink them.
    rng = random.Random(1)
    rows = [
        pageview(at("10:00"), page_url=rng.randbytes(5000).hex()) for _ in range(100)
    ]
    url_bytes = sum(len(row["page_url"]) for row in rows)
    assert (
        0
        < scanned_bytes(lambda: load(*rows, pageview(at("10:00", NEXT_DAY))))
        < 7.5 * url_bytes
    )


def test_loader_preaggregates_duplicates_before_shuffle(
    load, table, shuffled_bytes, tmp_path
):
    rows = [pageview(at("10:00"), session_key=key) for key in (1, 2)]
    copy_ids = F.sequence(
        F.lit(1), F.when(F.col("session_key") == 1, 100_000).otherwise(2)
    )
    duplicates_df = (
        table("session_pageview", rows)
        .withColumn("copy", F.explode(copy_ids))
        .drop("copy")
    )
    duplicates_df.write.options(**FEED_OPTIONS).json(
        str(tmp_path / "feed"), compression="gzip"
    )
    assert 0 < shuffled_bytes(load) < 10_000
    outcomes = collect_sorted_rows(load().result(), "outcome", "row_count")
    assert outcomes == [("loaded", 2), ("repeat", 100_000)]
