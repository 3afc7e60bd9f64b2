"""Scalability tests for skew handling, scan pruning and reuse of intermediate results."""

import random
import re

import pytest
from pyspark.sql import functions as F

from clickloom import Warehouse
from clickloom.functions.clock import HOUR, time_block
from clickloom.operators import joins, sequences, visits
from clickloom.plans import experiment, first_page, merchandise, reviews, traffic
from clickloom.sources.schemas import SCHEMAS
from clickloom.sources.scratch import materialize, get_scratch_root
from clickloom.sources.tables import VersionedTable
from tests.rows import at, hit, results_page, search
from tests.support import assert_matches_sql, get_executed_plan, collect_sorted_rows

NUM_ROWS = 120_000

# Scale down the size thresholds so that small tables are treated as too large to broadcast.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}
DATE_KEY_COLUMNS = {
    "session_pageview": "session_pageview_date_key",
    "session_search": "session_search_date_key",
    "session_customer": "session_start_date_key",
    "hit_data": "date_key",
    "checkout_lines": "order_date_key",
}


@pytest.fixture
def kiosk_hits(spark, configure):
    """Return skewed hits where one continuously active visitor accounts for a third of the rows."""
    configure(CLUSTER_LIKE_SETTINGS)
    return spark.range(NUM_ROWS, numPartitions=12).selectExpr(
        "id as hit_id",
        "if(id % 3 = 0, 0, id % 20011 + 1) as visitor_key",
        "timestamp_ntz'2020-10-06' + make_dt_interval(0, 0, 0, id * 10) as date_time",
        "md5(string(id)) as link_click_name",
    )


@pytest.fixture(scope="module")
def partitioned_dir(spark, messy_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by-day")
    warehouse = Warehouse.in_folder(spark, messy_dir)
    for name in SCHEMAS:
        warehouse.table(name).write.parquet(
            f"{data_dir}/{name}.parquet", None, DATE_KEY_COLUMNS.get(name)
        )
    return str(data_dir)


def get_max_task_share(df):
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pandas()
    )
    assert len(partition_ids) == NUM_ROWS
    return partition_ids.value_counts(normalize=True).max()


def test_skew_join_splits_hot_key_unlike_native_join(kiosk_hits):
    counts_df = kiosk_hits.groupBy("visitor_key").count()
    assert get_max_task_share(kiosk_hits.join(counts_df, "visitor_key", "left")) > 1 / 3
    assert (
        get_max_task_share(
            joins.skew_join(kiosk_hits, counts_df, ["visitor_key"], "left")
        )
        < 0.15
    )


def test_hot_key_is_split_while_other_keys_share_a_shuffle(kiosk_hits, monkeypatch):
    monkeypatch.setattr(joins, "COLOCATED_ROWS", 10_000)
    counts_df = kiosk_hits.groupBy("visitor_key").count()

    def build_join(visitor_filter, join):
        return join(
            kiosk_hits.where(visitor_filter), counts_df, ["visitor_key"], "left"
        )

    assert (
        get_max_task_share(joins.per_key(build_join, kiosk_hits, "visitor_key", 10_000))
        < 0.15
    )


def test_slot_report_reuses_product_partitioning_for_pricing_and_totals(
    spark, configure, messy_dir
):
    configure(CLUSTER_LIKE_SETTINGS)
    report_df = first_page.build_slot_report(Warehouse.in_folder(spark, messy_dir))
    assert not re.search(
        r"Exchange hashpartitioning\(.*(sku|repeater)#", get_executed_plan(report_df)
    )


def test_result_lists_are_shuffled_once_for_search_and_cohort_joins(
    spark, configure, shop, shuffled_bytes
):
    configure(CLUSTER_LIKE_SETTINGS)
    # Use random hex strings as product lists so that shuffle compression cannot shrink them.
    rng = random.Random(1)
    pages = [
        results_page(at("10:00"), rng.randbytes(2000).hex(), number=n)
        for n in range(200)
    ]
    data_dir = shop(
        session_pageview=pages,
        session_search=map(search, pages),
        hit_data=[hit(at("09:00"))],
    )

    def run_job():
        assert len(
            collect_sorted_rows(experiment.exposed_searches(spark, data_dir))
        ) == len(pages)

    assert shuffled_bytes(run_job) < 1.5 * sum(
        len(page["product_list"]) for page in pages
    )


def test_chunked_windows_split_hot_key_across_tasks(kiosk_hits):
    window_args = (["visitor_key"], time_block("date_time", HOUR), ["date_time"])
    assert (
        get_max_task_share(
            sequences.with_row_number(kiosk_hits, *window_args, "number")
        )
        < 0.15
    )
    assert (
        get_max_task_share(
            sequences.with_lags(kiosk_hits, *window_args, {"a": ("hit_id", 1)})
        )
        < 0.15
    )


def test_sessionize_splits_long_visit_across_tasks(kiosk_hits):
    sessionized_df = visits.sessionize(kiosk_hits)
    assert get_max_task_share(sessionized_df) < 0.15
    is_misnumbered = (
        "visitor_key = 0 and (visit_number != 1 or hit_number != hit_id / 3 + 1)"
    )
    assert sessionized_df.where(is_misnumbered).isEmpty()


def test_top_n_applies_partial_limit_before_shuffle(kiosk_hits):
    plan = get_executed_plan(
        sequences.top_n_per_group(kiosk_hits, ["visitor_key"], ["date_time"], 30)
    )
    assert re.search(r"WindowGroupLimit .*, 30, Partial", plan)


def test_hot_partition_is_written_by_many_tasks(spark, kiosk_hits, tmp_path):
    VersionedTable(spark, str(tmp_path), "day").replace(
        kiosk_hits.withColumn("day", F.lit(1))
    )
    assert len(list(tmp_path.glob("data/*/day=1/*.parquet"))) > 4


def test_materialize_writes_to_shared_scratch_dir(spark):
    files = materialize(spark.range(10)).inputFiles()
    assert files and all(
        get_scratch_root(spark).removeprefix("file:") in file for file in files
    )


@pytest.mark.parametrize(
    "job, date_key",
    [
        (experiment.clean_cohort, "date_key"),
        (experiment.order_value, "order_date_key"),
        (first_page.slot_impressions, "session_pageview_date_key"),
        (first_page.slot_impressions, "session_search_date_key"),
    ],
)
def test_period_prunes_partitions_and_columns(
    spark, configure, partitioned_dir, job, date_key
):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    plan = get_executed_plan(job(spark, partitioned_dir))
    assert re.search(
        rf"PartitionFilters: \[[^]]*{date_key}#\d+ >= [^]]*{date_key}#\d+ <= ", plan
    )
    assert "page_url" not in plan and "visitor_id" not in plan


@pytest.mark.parametrize(
    "job, sql",
    [
        (experiment.experiment_funnel, experiment.EXPERIMENT_FUNNEL_SQL),
        (
            first_page.slot_performance_day_weighted,
            first_page.SLOT_PERFORMANCE_DAY_WEIGHTED_SQL,
        ),
        (reviews.review_dashboard, reviews.REVIEW_DASHBOARD_SQL),
    ],
    ids=["funnel", "slots", "reviews"],
)
def test_reports_on_partitioned_tables_too_large_to_broadcast(
    spark, configure, partitioned_dir, messy_dir, job, sql
):
    configure(CLUSTER_LIKE_SETTINGS)
    report_df = job(spark, partitioned_dir)
    assert not re.search(
        "Cartesian|NestedLoop|Python|SinglePartition", get_executed_plan(report_df)
    )
    assert_matches_sql(report_df, messy_dir, sql)


def test_comparison_date_filter_is_pushed_down_to_search_scan(
    spark, configure, messy_dir
):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    plan = get_executed_plan(experiment.impacted_visitors(spark, messy_dir))
    assert re.search(
        r"session_search\.parquet.*PushedFilters: \[.*In\(session_search_date", plan
    )


@pytest.mark.parametrize(
    "job, table",
    [
        (traffic.page_exit_rates, "session_pageview"),
        (merchandise.margin_by_price_class, "checkout_lines"),
    ],
)
def test_fact_table_is_not_rescanned_after_materializing_projection(
    spark, messy_dir, job, table
):
    assert not any(table in file for file in job(spark, messy_dir).inputFiles())
