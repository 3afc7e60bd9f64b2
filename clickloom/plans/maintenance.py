"""Warehouse maintenance jobs: report refreshes, session upserts and input audits."""

import uuid
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.clock import start_of_day
from clickloom.functions.events import PAGE_NUMBER
from clickloom.operators import quality
from clickloom.operators.joins import union_all
from clickloom.operators.sessions import versions_to_histories, merge_histories
from clickloom.plans.experiment import EXPERIMENT_FUNNEL_SQL, build_funnel
from clickloom.plans.first_page import (
    SLOT_PERFORMANCE_SQL,
    build_slot_report,
    get_slot_report_table,
)
from clickloom.plans.reviews import REVIEW_DASHBOARD_SQL, build_dashboard
from clickloom.settings import ReportSettings
from clickloom.sources.catalog import publish_table, register_inputs
from clickloom.sources.schemas import SCHEMAS
from clickloom.sources.scratch import new_scratch_path
from clickloom.sources.tables import VersionedTable
from clickloom.sources.warehouse import CATALOG_PREFIX, Warehouse

# Foreign key relationships: name -> (child table, parent table, {child column: parent column}).
LINKS = {
    "search_view": (
        "session_search",
        "session_pageview",
        {key: key for key in ("session_key", PAGE_NUMBER, "page_name_key")},
    ),
    "view_session": (
        "session_pageview",
        "session_customer",
        {"session_key": "session_key"},
    ),
    "view_calendar": (
        "session_pageview",
        "fiscal_calendar",
        {"session_pageview_date_key": "date_key"},
    ),
    "checkout_session": (
        "checkout_lines",
        "session_customer",
        {"session_key": "session_key"},
    ),
    "checkout_price": ("checkout_lines", "sku_price", {"sku": "sku"}),
    "review_course": ("sku_review", "course_sessions", {"sku": "sku"}),
    "answer_review": (
        "review_answers",
        "sku_review",
        {"sku_review_id": "sku_review_id"},
    ),
    "registration_course": (
        "registrations",
        "course_sessions",
        {"coursesessionid": "sku"},
    ),
}


def get_report_tables(
    spark: SparkSession, output_dir: str
) -> dict[str, VersionedTable]:
    """Return the three report tables under ``output_dir``, keyed by report name."""
    return {
        "experiment_funnel": VersionedTable(spark, f"{output_dir}/experiment_funnel"),
        "slot_performance": get_slot_report_table(spark, output_dir),
        "review_dashboard": VersionedTable(spark, f"{output_dir}/review_dashboard"),
    }


def refresh_reports(
    spark: SparkSession,
    inputs: str | Warehouse,
    output_dir: str,
    run_id: str,
    *,
    settings: ReportSettings = ReportSettings(),
    namespace: str | None = None,
    at_most: int | None = None,
) -> list[str]:
    """Write the reports still pending for ``run_id`` and return the names of those written.

    The commit that makes a report visible also marks it complete. If a run fails or reaches the
    ``at_most`` limit, calling again with the same ``run_id`` writes only the remaining reports.
    Once all three are written, they are published under their names in ``namespace``, if given.
    """
    tables = Warehouse.at(spark, inputs) if isinstance(inputs, str) else inputs
    tables.require(*SCHEMAS)
    builders = {
        "experiment_funnel": partial(
            build_funnel, tables, settings.experiment, visitor_key=settings.visitor_key
        ),
        "slot_performance": partial(
            build_slot_report, tables, settings.period, endings=settings.price_endings
        ),
        "review_dashboard": partial(
            build_dashboard, tables, first_year=settings.first_attendance_year
        ),
    }
    report_tables = get_report_tables(spark, output_dir)
    pending = [
        name for name, table in report_tables.items() if not table.has_label(run_id)
    ][:at_most]
    for name in pending:
        report_tables[name].replace(builders[name](), label=run_id)
    if namespace and all(table.has_label(run_id) for table in report_tables.values()):
        spark.sql(f"create namespace if not exists {namespace}")
        for name, table in report_tables.items():
            publish_table(table, f"{namespace}.{name}")
    return pending


def refresh_all_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Refresh all three reports and return their row and column counts.

    The refresh stops after one report, then resumes to write the rest. ``run_id`` defaults to
    today's date, so a second call on the same day only writes reports that are still pending.
    """
    output_dir, run_id = output_dir or new_scratch_path(
        spark, "reports"
    ), run_id or str(date.today())
    refresh_reports(spark, data_dir, output_dir, run_id, at_most=1)
    refresh_reports(spark, data_dir, output_dir, run_id)
    reports = {
        name: table.read()
        for name, table in get_report_tables(spark, output_dir).items()
    }
    return union_all(
        report_df.agg(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            F.lit(len(report_df.columns)).alias("column_count"),
        )
        for name, report_df in reports.items()
    )


REFRESH_ALL_REPORTS_SQL = f"""
select 'experiment_funnel' as report, count(*) as row_count, 12 as column_count
from ({EXPERIMENT_FUNNEL_SQL})
union all select 'slot_performance', count(*), 20 from ({SLOT_PERFORMANCE_SQL})
union all select 'review_dashboard', count(*), 43 from ({REVIEW_DASHBOARD_SQL})
"""


def publish_catalog_reports(
    spark: SparkSession,
    data_dir: str,
    namespace: str = "reports",
    output_dir: str | None = None,
    settings: ReportSettings = ReportSettings(),
    input_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build the three reports from catalog tables, publish them, and return their control totals.

    If ``data_dir`` is a directory, its tables are first registered in the catalog. ``input_names``
    overrides individual table names. Reports are written to ``output_dir``, which defaults to a
    path under the Spark warehouse directory. Totals are computed from the published tables in a
    new Spark session, to match how a dashboard would read them.
    """
    input_namespace = data_dir.removeprefix(CATALOG_PREFIX)
    if input_namespace == data_dir:
        input_namespace = f"inputs_{uuid.uuid5(uuid.NAMESPACE_URL, data_dir).hex}"
        register_inputs(spark, data_dir, input_namespace)
    tables = Warehouse.in_catalog(spark, input_namespace, input_names)
    output_dir = (
        output_dir or f"{spark.conf.get('spark.sql.warehouse.dir')}/{namespace}-data"
    )
    report_names = refresh_reports(
        spark,
        tables,
        output_dir,
        uuid.uuid4().hex,
        settings=settings,
        namespace=namespace,
    )

    reader_session = spark.newSession()
    totals = union_all(
        quality.compute_control_totals(
            name, reader_session.table(f"{namespace}.{name}")
        )
        for name in report_names
    )
    # Collect the totals (one row per report column) and recreate them in the caller's session.
    return spark.createDataFrame(totals.toArrow(), totals.schema)


def _control_totals_sql(name: str, report_sql: str) -> str:
    return f"""(
    with report as materialized ({report_sql})
    select '{name}' as report, column_name, column_position::int as column_position,
           count(name) as row_count, count(name) - count(value) as null_count,
           sum(try_cast(value as decimal(38, 6)))
               filter (regexp_matches(column_type, 'INT|DECIMAL')) as total
    from (select *, row_number() over () as column_position from (describe {report_sql}))
    left join (from (select columns(*)::varchar from report)
               unpivot include nulls (value for name in (columns(*)))) on name = column_name
    group by all
    )"""


PUBLISH_CATALOG_REPORTS_SQL = " union all ".join(
    [
        _control_totals_sql("experiment_funnel", EXPERIMENT_FUNNEL_SQL),
        _control_totals_sql("slot_performance", SLOT_PERFORMANCE_SQL),
        _control_totals_sql("review_dashboard", REVIEW_DASHBOARD_SQL),
    ]
)


def get_session_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the table that stores the latest version of each session."""
    return VersionedTable(
        spark, f"{output_dir}/current_sessions", merge=merge_histories
    )


def upsert_sessions(table: VersionedTable, versions: DataFrame) -> None:
    """Upsert a batch of session versions into ``table``, writing one row per batch session."""
    table.append(merge_histories(versions_to_histories(versions)))


def session_upsert(
    spark: SparkSession,
    data_dir: str,
    batch_starts: Sequence[date] = (date(2020, 10, 7), date(2020, 10, 14)),
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert sessions in batches by load time and return the latest version of each."""
    versions = Warehouse.at(spark, data_dir).sessions
    table = get_session_table(spark, output_dir or new_scratch_path(spark, "sessions"))
    for start, end in pairwise([None, *batch_starts, None]):
        batch = versions
        if start:
            batch = batch.filter(F.col("load_datetime") >= start_of_day(F.lit(start)))
        if end:
            batch = batch.filter(F.col("load_datetime") < start_of_day(F.lit(end)))
        upsert_sessions(table, batch)
    return table.read()


SESSION_UPSERT_SQL = """
select distinct on (session_key)
       session_key, visitor_key, customer_key, session_start_date_key, session_start_date,
       exit_page_key, session_bot_flag, load_datetime,
       min(load_datetime) over versions as first_load_datetime,
       count(*) filter (session_bot_flag = 1) over versions > 0 as ever_bot
from session_customer
window versions as (partition by session_key)
order by load_datetime desc
"""


def input_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null-key and orphan rows for each foreign key between the input tables."""
    tables = Warehouse.at(spark, data_dir)
    table_names = sorted(
        {table for child, parent, _ in LINKS.values() for table in (child, parent)}
    )
    tables.require(*table_names)
    return quality.audit_foreign_keys(
        {name: tables.table(name) for name in table_names}, LINKS
    )


def _foreign_key_audit_sql(
    name: str, child: str, parent: str, keys: dict[str, str]
) -> str:
    join_condition = " and ".join(
        f"child.{child_key} = parent.{parent_key}"
        for child_key, parent_key in keys.items()
    )
    return f"""
    select '{name}' as link, count(*) as child_rows, count(*) filter (has_null) as null_rows,
           count(*) filter (orphan) as orphan_rows,
           count(distinct link_key) filter (orphan) as orphan_keys
    from (select row({", ".join(keys)}) as link_key,
                 {" or ".join(f"{key} is null" for key in keys)} as has_null,
                 not has_null and not exists (from {parent} parent where {join_condition}) as orphan
          from {child} child)
    """


INPUT_LINK_AUDIT_SQL = "union all".join(
    _foreign_key_audit_sql(name, *link) for name, link in LINKS.items()
)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile page view and search arrival delays to help size the refresh lookback window."""
    tables = Warehouse.at(spark, data_dir)
    pageview_delays = quality.compute_arrival_delays(
        "pageview", tables.pageviews, "session_pageview_date"
    )
    return pageview_delays.union(
        quality.compute_arrival_delays("search", tables.searches, "session_search_date")
    )


LATE_ARRIVAL_PROFILE_SQL = """
with event as (
    select 'pageview' as feed, min(load_date) - session_pageview_date as delay, count(*) as copies
    from session_pageview group by session_key, clickstream_visit_page_num, session_pageview_date
    union all
    select 'search', min(load_date) - session_search_date, count(*)
    from session_search group by session_key, clickstream_visit_page_num, session_search_date
)
select feed, delay::int as delay_days, count(*) as event_count,
       (sum(copies) - count(*))::bigint as extra_rows,
       sum(count(*)) over (partition by feed order by delay)
           / sum(count(*)) over (partition by feed) as complete_share
from event
group by feed, delay
"""
