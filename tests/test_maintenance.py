"""Tests for report refreshes, session upserts and the CLI."""

import pytest
from pyspark.sql import functions as F

from clickloom import Warehouse, cli
from clickloom.jobs import get_all_jobs
from clickloom.plans import maintenance
from clickloom.plans.experiment import EXPERIMENT_FUNNEL_SQL
from clickloom.plans.first_page import SLOT_PERFORMANCE_SQL
from tests.rows import at, hit, session
from tests.support import assert_matches_sql, collect_sorted_rows


def test_refresh_resumes_after_failure(spark, messy_dir, tmp_path, monkeypatch):
    output_dir = str(tmp_path)
    reports = maintenance.get_report_tables(spark, output_dir)

    def fail(*_, **__):
        raise ConnectionError("cluster lost")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(maintenance, "build_slot_report", fail)
        maintenance.refresh_reports(spark, messy_dir, output_dir, "monday")
    assert [report.exists() for report in reports.values()] == [True, False, False]

    resumed_reports = maintenance.refresh_reports(
        spark, messy_dir, output_dir, "monday"
    )
    assert resumed_reports == ["slot_performance", "review_dashboard"]
    assert maintenance.refresh_reports(spark, messy_dir, output_dir, "monday") == []
    assert_matches_sql(
        reports["experiment_funnel"].read(), messy_dir, EXPERIMENT_FUNNEL_SQL
    )
    assert_matches_sql(
        reports["slot_performance"].read(), messy_dir, SLOT_PERFORMANCE_SQL
    )
    next_run_reports = maintenance.refresh_reports(
        spark, messy_dir, output_dir, "tuesday", at_most=1
    )
    assert next_run_reports == ["experiment_funnel"]


def test_session_upsert_is_order_independent_and_idempotent(spark, messy_dir, tmp_path):
    versions_df = Warehouse.in_folder(spark, messy_dir).sessions
    session_table = maintenance.get_session_table(spark, str(tmp_path))
    session_table.max_folders = 2
    for remainder in (2, 0, 1, 2):
        batch_df = versions_df.filter(F.dayofyear("load_datetime") % 3 == remainder)
        maintenance.upsert_sessions(session_table, batch_df)
    assert_matches_sql(session_table.read(), messy_dir, maintenance.SESSION_UPSERT_SQL)


def test_session_upsert_keeps_existing_files_and_can_set_value_to_null(
    spark, table, tmp_path
):
    session_table = maintenance.get_session_table(spark, str(tmp_path))
    initial_rows = [session(1, session_bot_flag=1), session(2**20)]
    updated_rows = [session(1, session_bot_flag=None, load_datetime=at("23:30"))]
    for batch in (initial_rows, updated_rows):
        maintenance.upsert_sessions(session_table, table("session_customer", batch))
    assert (
        len(
            session_table.version(1).folders.keys()
            & session_table.version(2).folders.keys()
        )
        == 1
    )
    current_rows = collect_sorted_rows(
        session_table.read(), "session_bot_flag", "ever_bot", "first_load_datetime"
    )
    assert current_rows == [(None, True, at("23:00")), (0, False, at("23:00"))]


@pytest.fixture
def command(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run(command_line):
        cli.main(command_line.split())
        return capsys.readouterr().out

    return run


def test_cli_lists_all_jobs(command):
    assert [line.split()[0] for line in command("list").splitlines()] == list(
        get_all_jobs()
    )


def test_cli_runs_job_with_options(spark, command, shop, tmp_path):
    data_dir = shop(hit_data=[hit(at("09:00"), "NudgeTest"), hit(at("09:00"))])
    options = f"--experiment Nudge 2020-10-01 2020-10-31 --save {tmp_path}/cohort"
    command(f"run clean_cohort --data-dir {data_dir} {options}")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/cohort")) == [
        (1, "TEST", at("09:00"))
    ]


def test_cli_rejects_unsupported_job_option(command, capsys):
    with pytest.raises(SystemExit):
        command("run review_tags --data-dir anywhere --period 2020-01-01 2020-01-02")
    assert "review_tags takes no period" in capsys.readouterr().err


def test_cli_refreshes_once_per_run_id(command, empty_dir, tmp_path):
    command_line = f"refresh --data-dir {empty_dir} --output-dir {tmp_path} --run-id 7"
    assert (
        command(command_line)
        == "stored experiment_funnel, slot_performance, review_dashboard\n"
    )
    assert command(command_line) == "run 7 is complete\n"
