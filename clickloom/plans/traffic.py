"""Site traffic: bot filtering, sessionization, paths, retention and identity resolution."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import networks, sketches, traffic, visits
from clickloom.operators.sessions import exclude_bots, session_facts
from clickloom.sources.scratch import get_results_dir
from clickloom.sources.tables import VersionedTable
from clickloom.sources.warehouse import Warehouse

# Tables included in a visitor sample, keyed by their output row-count column.
_SAMPLED_TABLES = {
    "pageview_rows": "session_pageview",
    "hit_rows": "hit_data",
    "checkout_rows": "checkout_lines",
}


def human_traffic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write page views from non-bot sessions and return daily human and bot traffic counts."""
    tables = Warehouse.at(spark, data_dir)
    human_views = exclude_bots(tables.pageviews, tables.sessions)
    base_dir = output_dir or get_results_dir(spark, data_dir)
    VersionedTable(
        spark, f"{base_dir}/human_pageviews", "session_pageview_date_key"
    ).replace(human_views)
    return traffic.summarize_daily_traffic(tables.pageviews, tables.sessions)


IS_HUMAN = "session_key not in (select session_key from session_customer where session_bot_flag = 1)"
HAS_ORDERED = (
    "session_key in (select session_key from checkout_lines where order_id is not null)"
)

HUMAN_TRAFFIC_SQL = f"""
select session_pageview_date_key, page_template,
       count(*) filter (human) as human_views, count(*) filter (not human) as bot_views,
       count(distinct session_key) filter (human) as human_sessions,
       count(distinct visitor_key) filter (human) as human_visitors
from (select *, {IS_HUMAN} as human from session_pageview)
group by all
"""


def session_fact_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return ``session_facts``: entry page, device, browsing and orders per session."""
    tables = Warehouse.at(spark, data_dir)
    base_dir = output_dir or get_results_dir(spark, data_dir)
    facts = session_facts(
        tables.pageviews, tables.searches, tables.sessions, tables.checkouts
    )
    table = VersionedTable(spark, f"{base_dir}/session_facts", partition_by="date_key")
    table.replace(facts)
    return table.read()


SESSION_FACT_TABLE_SQL = """
with known as (
    select session_key, min(date_key) as date_key, min(visitor_key) as visitor_key
    from (select session_key, visitor_key,
                 unnest([session_start_date_key, session_pageview_date_key]) as date_key
          from session_pageview
          union all select session_key, visitor_key, session_search_date_key from session_search
          union all select session_key, visitor_key, session_start_date_key from session_customer
          union all select session_key, visitor_key, order_date_key from checkout_lines)
    group by all
), viewed as (
    select session_key, min(session_pageview_datetime) as start_datetime,
           max(session_pageview_datetime) as end_datetime,
           first(page_name order by clickstream_visit_page_num, page_name) as entry_page_name,
           count(distinct clickstream_visit_page_num) as pages,
           count(distinct product) filter (page_template = 'prod_page') as products_viewed
    from session_pageview group by all
), searched as (
    select session_key, count(distinct clickstream_visit_page_num) as searches,
           first(device_type order by clickstream_visit_page_num, device_type) as device_type
    from session_search group by session_key
), scored as (
    select session_key, first(customer_key order by load_datetime desc) as customer_key,
           bool_or(session_bot_flag = 1) as ever_bot
    from session_customer group by session_key
), bought as (
    select session_key, count(distinct order_id) as orders,
           sum(enterprise_demand_net_amt * customer_demand_line_qty) as demand,
           sum(customer_demand_cogs_amt * customer_demand_line_qty) as cogs
    from checkout_lines where order_id is not null group by all
)
select known.*, customer_key, coalesce(ever_bot, false) as ever_bot, start_datetime, end_datetime,
       entry_page_name, device_type, coalesce(pages, 0) as pages, coalesce(searches, 0) as searches,
       coalesce(products_viewed, 0) as products_viewed, coalesce(orders, 0) as orders,
       coalesce(demand, 0) as demand, coalesce(cogs, 0) as cogs
from known left join viewed using (session_key) left join searched using (session_key)
left join scored using (session_key) left join bought using (session_key)
"""


def page_exit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exit rate and bounce count (single-page sessions) for each page."""
    tables = Warehouse.at(spark, data_dir)
    return traffic.page_exit_rates(tables.pageviews, tables.sessions)


PAGE_EXIT_RATES_SQL = """
with marked as (
    select *, count(distinct clickstream_visit_page_num) over (partition by session_key) as pages,
           exists (from session_customer ending
                   where ending.session_key = page.session_key
                     and ending.exit_page_key = page.page_name_key) as exited
    from session_pageview page
)
select page_name_key, min(page_name) as page_name, count(distinct session_key) as sessions,
       count(distinct session_key) filter (exited) as exit_sessions,
       count(distinct session_key) filter (pages = 1) as bounce_sessions,
       exit_sessions / sessions as exit_rate
from marked
where page_name_key is not null
group by page_name_key
"""


def sessionize_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize raw hits into visits using a 30-minute inactivity timeout."""
    return visits.sessionize(Warehouse.at(spark, data_dir).hits)


NUMBERED_HITS = """(
    select *, 1 + count(*) filter (pause > interval 1800 seconds) over by_time as visit_number
    from (select *, date_time - lag(date_time) over (partition by visitor_key
                                                     order by date_time, hit_id) as pause
          from (select distinct * from hit_data where visitor_key is not null))
    window by_time as (partition by visitor_key order by date_time, hit_id))"""

SESSIONIZE_HITS_SQL = f"""
select hit_id, visitor_key, visit_number, row_number() over visit as hit_number,
       min(date_time) over visit as visit_start
from {NUMBERED_HITS}
window visit as (partition by visitor_key, visit_number order by date_time, hit_id)
"""


def template_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count three-step navigation paths and the converting sessions for each."""
    tables = Warehouse.at(spark, data_dir)
    return traffic.count_template_paths(tables.pageviews, tables.checkouts)


TEMPLATE_PATHS_SQL = f"""
with path as (
    select session_key, {HAS_ORDERED} as ordered, min(page_template) as first_template,
           lead(first_template) over steps as second_template,
           lead(first_template, 2) over steps as third_template
    from session_pageview where page_template is not null
    group by session_key, clickstream_visit_page_num
    window steps as (partition by session_key order by clickstream_visit_page_num)
)
select first_template, second_template, third_template, count(*) as occurrences,
       count(distinct session_key) as sessions,
       count(distinct session_key) filter (ordered) as ordering_sessions
from path
where third_template is not null
group by all
"""


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of dwell time per page template."""
    return sketches.estimate_dwell_quantiles(Warehouse.at(spark, data_dir).pageviews)


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's weighted PageRank in the site navigation graph."""
    return networks.page_importance(Warehouse.at(spark, data_dir).pageviews)


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for visitor cohorts defined by week of first visit."""
    return traffic.compute_weekly_retention(Warehouse.at(spark, data_dir).sessions)


VISITOR_RETENTION_SQL = f"""
with active as (
    select visitor_key, session_start_date - dayofweek(session_start_date)::int as week,
           min(week) over (partition by visitor_key) as cohort_week
    from session_customer where visitor_key is not null and {IS_HUMAN}
)
select cohort_week, ((week - cohort_week) // 7)::int as weeks_later,
       count(distinct visitor_key) as visitors,
       visitors / first(visitors) over (partition by cohort_week order by weeks_later) as retention
from active
group by cohort_week, weeks_later
"""


def rolling_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active visitor counts for every calendar day."""
    return traffic.count_rolling_active_visitors(
        Warehouse.at(spark, data_dir).pageviews
    )


ROLLING_ACTIVE_VISITORS_SQL = """
with visit as (select distinct visitor_key, session_pageview_date as day from session_pageview)
select activity_date,
       count(distinct visitor_key) filter (day = activity_date) as visitors_1d,
       count(distinct visitor_key) filter (day > activity_date - 7) as visitors_7d,
       count(distinct visitor_key) as visitors_28d
from (select unnest(generate_series(min(day), max(day), interval 1 day))::date as activity_date
      from visit)
left join visit on day between activity_date - 27 and activity_date
group by all
"""


def visitor_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stitch visitors into identity groups by shared accounts for cross-device analysis."""
    return networks.identity_groups(Warehouse.at(spark, data_dir).sessions)


VISITOR_IDENTITY_GROUPS_SQL = """
with recursive link as (
    select distinct visitor_key, customer_key from session_customer where visitor_key is not null
), reach(visitor_key, reached) as (
    select visitor_key, visitor_key from link
    union
    select b.visitor_key, reached
    from reach join link a using (visitor_key) join link b using (customer_key)
    where reached < b.visitor_key
)
select distinct visitor_key, group_key,
       count(distinct visitor_key) over (partition by group_key) as group_visitors,
       count(distinct customer_key) over (partition by group_key) as group_customers
from link join (select visitor_key, min(reached) as group_key from reach group by all)
using (visitor_key)
"""


def visitor_sample(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.1,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and count all page views, hits and checkouts for a deterministic visitor sample."""
    tables = Warehouse.at(spark, data_dir)
    sources = {
        table_name: tables.table(table_name) for table_name in _SAMPLED_TABLES.values()
    }
    base_dir = output_dir or get_results_dir(spark, data_dir)
    samples = {}
    for count_col, table_name in _SAMPLED_TABLES.items():
        sample_table = VersionedTable(spark, f"{base_dir}/{table_name}_sample")
        sample_table.replace(traffic.sample_visitors(sources[table_name], fraction))
        samples[count_col] = sample_table.read()
    return traffic.count_rows_per_visitor(samples)
