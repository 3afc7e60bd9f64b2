"""Tests that incremental update cost scales with the changed rows and storage stays bounded."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickloom import Warehouse
from clickloom.plans import maintenance
from clickloom.sources.scratch import materialize, release
from clickloom.sources.tables import VersionedTable
from clickloom.streaming.backfill import backfill
from clickloom.streaming.commerce import ProductDemand, ViewToCart
from clickloom.streaming.hits import CohortTracker, VisitBuilder
from clickloom.streaming.search import SearchVolume
from tests.rows import (
    at,
    cart_click,
    hit,
    order_line,
    product_view,
    results_page,
    session,
)
from tests.support import feed_and_run_job, collect_sorted_rows


def count_stored_rows(base_dir):
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(base_dir).glob("**/data/**/part-*")
    )


def make_traffic_tables(keys):
    return {
        "hit_data": [
            row
            for key in keys
            for row in (
                hit(at("09:00"), visitor_key=key),
                cart_click(at("10:05"), visitor_key=key),
            )
        ],
        "session_pageview": [
            row
            for key in keys
            for row in (
                product_view(at("10:00"), visitor_key=key),
                results_page(at("09:30"), name=f"nav_search:results:{key}"),
            )
        ],
        "checkout_lines": [order_line(at("11:00"), product=str(key)) for key in keys],
    }


@pytest.mark.parametrize(
    "kind", [CohortTracker, VisitBuilder, SearchVolume, ViewToCart, ProductDemand]
)
def test_small_batch_writes_few_rows(spark, tmp_path, kind):
    job = kind(spark, str(tmp_path))
    initial_count = len(feed_and_run_job(job, **make_traffic_tables(range(500))))
    initial_stored_count = count_stored_rows(tmp_path)
    updated_count = len(feed_and_run_job(job, **make_traffic_tables([7, 500])))
    assert (
        updated_count * 500 == initial_count * 501
        and count_stored_rows(tmp_path) - initial_stored_count <= 6
    )


def test_upsert_with_hashed_keys_does_not_rewrite_unchanged_sessions(
    spark, table, tmp_path
):
    def make_sessions(count, load_time):
        keys = F.explode(F.sequence(F.lit(1), F.lit(count)))
        template_df = table("session_customer", [session(load_datetime=at(load_time))])
        return (
            template_df.withColumn("n", keys)
            .withColumn("session_key", F.xxhash64("n"))
            .drop("n")
        )

    session_table = maintenance.get_session_table(spark, str(tmp_path))
    session_table.max_folders, session_table.keep_versions = 3, 2
    maintenance.upsert_sessions(session_table, make_sessions(100_000, "01:00"))
    [initial_folder] = session_table.current().folders
    for hour in range(10, 17):
        maintenance.upsert_sessions(session_table, make_sessions(100, f"{hour}:00"))
        assert (
            initial_folder in session_table.current().folders
            and count_stored_rows(tmp_path) <= 100_300
        )
    load_counts_df = session_table.read().groupBy("load_datetime").count()
    assert collect_sorted_rows(load_counts_df) == [
        (at("01:00"), 99_900),
        (at("16:00"), 100),
    ]


def test_retention_preserves_data_from_earlier_runs(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).replace(spark.range(1))
    table = VersionedTable(spark, str(tmp_path), keep_versions=2)
    for row_count in (10, 100, 1000):
        table.replace(spark.range(row_count))
    assert count_stored_rows(tmp_path) == 1101


def test_only_intermediate_tables_can_be_released(spark):
    materialized_df = materialize(spark.range(3))
    file = Path(materialized_df.inputFiles()[0].removeprefix("file://"))
    with pytest.raises(KeyError):
        release(spark.read.parquet(str(file.parent)))
    release(materialized_df)
    assert not file.parent.exists()


def test_backfill_batches_are_bounded_by_bytes(spark, table, tmp_path):
    order_lines_df = table(
        "checkout_lines", make_traffic_tables(range(30))["checkout_lines"]
    ).repartition(3)
    job = ProductDemand(spark, str(tmp_path))
    result_df = backfill(
        job, Warehouse(spark, lambda _: order_lines_df), instalments=1, batch_bytes=1
    )
    assert result_df.count() == 30 and job.demand.current().label == "batch 2"
