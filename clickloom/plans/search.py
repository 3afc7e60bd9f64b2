"""Search quality metrics for search terms, result pages and clicks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators import sketches, slots, terms
from clickloom.plans.first_page import list_entries_sql
from clickloom.sources.scratch import get_results_dir
from clickloom.sources.tables import VersionedTable
from clickloom.sources.warehouse import Warehouse


def zero_result_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user search terms that return no results and count the affected sessions."""
    return terms.find_zero_result_terms(Warehouse.at(spark, data_dir).searches)


_TYPED_SEARCHES = r"""(
    select session_key, clickstream_visit_page_num,
           trim(regexp_replace(lower(user_search_term), '[\t-\r \xa0]+', ' ', 'g'), ' ') as term,
           max(user_search_results_returned_count) as results,
           bool_or(user_search_results_returned_count = 0) as failed
    from session_search where term <> '' group by all)"""

ZERO_RESULT_TERMS_SQL = f"""
select term, count(*) as searches, count(*) filter (failed) as failed_searches,
       count(distinct session_key) filter (failed) as failed_sessions,
       failed_searches / searches as failure_rate
from {_TYPED_SEARCHES}
group by term
having failed_searches > 0
"""


def search_reformulations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count query reformulations to identify candidate synonyms and spelling corrections."""
    return terms.reformulations(Warehouse.at(spark, data_dir).searches)


SEARCH_REFORMULATIONS_SQL = f"""
with neighbours as (
    select term as from_term, lead(term) over visit as to_term,
           results = 0 and lead(results) over visit > 0 as helped
    from {_TYPED_SEARCHES}
    window visit as (partition by session_key order by clickstream_visit_page_num, term)
)
select from_term, to_term, count(*) as reformulations, count(*) filter (helped) as rescued,
       count(*) / sum(count(*)) over (partition by from_term) as from_share
from neighbours
where from_term <> to_term
group by from_term, to_term
"""


def top_terms_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten search terms per fiscal week with their prior-week session counts."""
    tables = Warehouse.at(spark, data_dir)
    return terms.top_terms_by_week(tables.searches, tables.calendar)


TOP_TERMS_BY_WEEK_SQL = """
with weekly as (
    select fiscal_year, fiscal_week, week_number, navigation_search_term as search_term,
           count(distinct session_key) as sessions
    from session_search
    join (select *, dense_rank() over (order by fiscal_year, fiscal_week) as week_number
          from fiscal_calendar) on date_key = session_search_date_key
    where search_term is not null
    group by all
)
select * exclude (week_number),
       (rank() over (partition by week_number order by sessions desc, search_term))::int
           as term_rank,
       coalesce((select sessions from weekly earlier
                 where earlier.search_term = weekly.search_term
                   and earlier.week_number = weekly.week_number - 1), 0) as previous_sessions
from weekly
qualify term_rank <= 10
"""


def grid_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click-through rate of each slot on the first results page."""
    return slots.compute_click_through_rate(Warehouse.at(spark, data_dir).pageviews)


_FIRST_PAGE_ENTRIES = list_entries_sql("""(
    select distinct session_key, clickstream_visit_page_num as page, page_template, product_list
    from session_pageview
    where page_template in ('nav_search', 'user_search') and search_page_num = 1)""")

CLICKED_IMPRESSIONS_SQL = f"""
select page_template, list_position as search_slot_number, listed as product,
       exists (from session_pageview opened
               where opened.session_key = shown.session_key and opened.product = listed
                 and opened.page_template = 'prod_page'
                 and opened.clickstream_visit_page_num = page::bigint + 1) as was_clicked
from {_FIRST_PAGE_ENTRIES} shown
where list_position <= 30 and listed <> ''
"""

GRID_CLICK_THROUGH_SQL = f"""
select page_template, search_slot_number, count(*) as impressions,
       count(*) filter (was_clicked) as clicked, clicked / impressions as click_rate
from ({CLICKED_IMPRESSIONS_SQL})
group by page_template, search_slot_number
"""


def top_rows_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-over-day product churn in the top two result rows of each category page."""
    return slots.compute_top_rows_churn(Warehouse.at(spark, data_dir).pageviews)


TOP_ROWS_CHURN_SQL = """
with seen as (
    select page_name, session_pageview_date,
           [split_part(entry, ';', 2) for entry in string_split(product_list, ',')[:6]] as top,
           count(distinct session_key) as sessions
    from session_pageview
    where page_template = 'nav_search' and search_page_num = 1
      and page_name is not null and product_list <> ''
    group by all
), daily as (
    select distinct on (page_name, session_pageview_date) *,
           array_to_string(top, ',') as top_products
    from seen order by sessions desc, top_products
), compared as (
    select *, lag(session_pageview_date) over days as previous_date, lag(top) over days as earlier
    from daily window days as (partition by page_name order by session_pageview_date)
)
select page_name, session_pageview_date, top_products, previous_date,
       len([id for id, slot in earlier if id <> '' and id = top[slot]])::int as same_slots,
       len(list_distinct([id for id in earlier if id <> '' and id in top]))::int as shared_products
from compared
"""


def approx_product_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily reach sketches and estimate distinct sessions per product and fiscal month."""
    tables = Warehouse.at(spark, data_dir)
    calendar = tables.calendar
    daily_reach = sketches.build_daily_reach_sketches(tables.pageviews)
    base_dir = output_dir or get_results_dir(spark, data_dir)
    reach_table = VersionedTable(
        spark, f"{base_dir}/daily_reach", partition_by="month_key"
    )
    reach_table.replace(
        daily_reach.withColumn("month_key", F.floor(F.col(slots.DATE_KEY) / 100))
    )
    return sketches.estimate_monthly_reach(reach_table.read(), calendar)


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter products (at least 0.5% of all result slots) using bounded memory."""
    return sketches.find_frequent_products(Warehouse.at(spark, data_dir).pageviews)


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise visitor overlap among the top twenty search terms."""
    return sketches.estimate_audience_overlap(Warehouse.at(spark, data_dir).searches)
