"""Tests for input schema validation, versioned table storage and catalog publishing."""

import os
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clickloom import Warehouse
from clickloom.jobs import get_all_jobs
from clickloom.sources import scratch
from clickloom.sources.catalog import publish_table
from clickloom.sources.folders import Folder
from clickloom.sources.literals import create_literal_df
from clickloom.sources.schemas import SchemaError, enforce_schema
from clickloom.sources.tables import VersionedTable
from tests.support import collect_sorted_rows


@pytest.fixture
def days(spark):
    return lambda *rows: create_literal_df(spark, rows, "day bigint, note string")


@pytest.fixture
def stored(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"), partition_by="day")


def test_enforce_schema_reports_all_mismatches(spark):
    df = spark.sql("select '1' as date_key, 1 as fiscal_year, 1L as fiscal_month")
    with pytest.raises(
        SchemaError, match="date_key is string.*month is bigint.*week is missing"
    ):
        enforce_schema(df, "fiscal_calendar")


def test_enforce_schema_widens_integers_and_ignores_case_and_extra_columns(spark):
    df = spark.sql(
        "select 3Y fiscal_week, 2 FISCAL_MONTH, 1 fiscal_year, 9 date_key, 'x' extra"
    )
    conformed_df = enforce_schema(df, "fiscal_calendar")
    assert [dtype for _, dtype in conformed_df.dtypes] == [
        "bigint",
        "int",
        "int",
        "int",
    ]
    assert conformed_df.columns[2] == "fiscal_month"
    assert collect_sorted_rows(conformed_df) == [(9, 1, 2, 3)]


@pytest.mark.parametrize(
    "job, broken",
    [
        ("experiment_funnel", "checkout_lines"),
        ("slot_performance", "fiscal_calendar"),
        ("review_dashboard", "registrations"),
        ("input_link_audit", "registrations"),
        ("refresh_all_reports", "registrations"),
    ],
)
def test_reports_validate_input_schemas_first(spark, shop, job, broken):
    path = f"{shop()}/{broken}.parquet"
    pq.write_table(pq.read_table(path).remove_column(0), path)
    with pytest.raises(SchemaError, match=broken):
        get_all_jobs()[job](spark, str(Path(path).parent))


def test_partitions_are_replaced_appended_and_emptied(stored, days):
    stored.replace(days((1, "a"), (2, "b"), (3, "c")))
    stored.append(days((1, "d")))
    stored.replace_partitions(days((2, "e")), {2, 3})
    assert collect_sorted_rows(stored.read()) == [(1, "a"), (1, "d"), (2, "e")]
    assert collect_sorted_rows(stored.read({2, 9})) == [(2, "e")]
    assert collect_sorted_rows(stored.read(version=stored.version(1))) == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]
    assert stored.read({9}).dtypes == [("day", "bigint"), ("note", "string")]


def test_appends_beyond_max_folders_are_compacted(spark, stored, days):
    table = VersionedTable(spark, stored.path, "day", max_folders=2)
    for row in [(2, "quiet"), (1, "a"), (1, "b"), (1, "c")]:
        table.append(days(row))
    assert sorted(table.current().folders.values()) == [1, 2]
    assert collect_sorted_rows(table.read()) == [
        (1, "a"),
        (1, "b"),
        (1, "c"),
        (2, "quiet"),
    ]


def test_failed_write_preserves_previous_version(spark, stored, days):
    stored.replace(days((1, "a")))
    failing_col = (
        F.when(F.col("id") == 7, F.raise_error("disk full"))
        .otherwise("b")
        .alias("note")
    )
    with pytest.raises(PySparkException, match="disk full"):
        stored.replace(spark.range(8).select(F.col("id").alias("day"), failing_col))
    assert collect_sorted_rows(VersionedTable(spark, stored.path).read()) == [(1, "a")]


def test_append_with_same_label_is_idempotent(spark, stored, days):
    stored.append(days((1, "a")), "batch 0")
    VersionedTable(spark, stored.path, "day").append(days((1, "a")), "batch 0")
    VersionedTable(spark, stored.path, "day").append(days((1, "b")), "batch 1")
    assert collect_sorted_rows(stored.read()) == [(1, "a"), (1, "b")]


def test_new_reader_finds_latest_version(spark, stored, days):
    for version in range(1, 8):
        stored.replace(days((version, "a")))
        assert VersionedTable(spark, stored.path).latest().number == version
    obsolete = stored.obsolete_folders()
    assert len(obsolete) == 6 and all(Path(folder).exists() for folder in obsolete)


def test_append_rejects_schema_change(stored, days):
    stored.replace(days((1, "a")))
    with pytest.raises(ValueError, match="holds"):
        stored.append(days((1, "a")).withColumn("extra", F.lit(1)))


def test_version_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "é")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "other")
    assert folder.read_text("1.json") == "é"


@pytest.mark.parametrize("partition_by", [None, "fiscal_year"])
def test_catalog_table_reflects_each_published_version(
    spark, messy_dir, tmp_path, partition_by
):
    calendar_df = Warehouse.in_folder(spark, messy_dir).calendar
    spark.sql("create namespace if not exists shop")
    table = VersionedTable(
        spark, os.path.relpath(tmp_path / "the shop's days"), partition_by
    )
    for df in (
        calendar_df,
        calendar_df.filter("fiscal_week = 1"),
        calendar_df.filter("false"),
    ):
        table.replace(df)
        publish_table(table, "shop.fiscal_calendar")
        assert collect_sorted_rows(
            Warehouse.in_catalog(spark, "spark_catalog.shop").calendar
        ) == collect_sorted_rows(df)


@pytest.mark.parametrize("table, name", [("precious", "precious"), ("dear__a", "dear")])
def test_managed_table_is_not_dropped(spark, stored, days, table, name):
    spark.range(2).write.saveAsTable(table)
    stored.replace(days((1, "a")))
    with pytest.raises(ValueError, match=f"{table} exists and is not"):
        publish_table(stored, name)
    assert spark.table(table).count() == 2


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
