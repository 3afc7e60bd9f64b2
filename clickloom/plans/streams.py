"""Backfills of the streaming jobs from warehouse tables. Each returns the job's final state."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.plans.experiment import FIRST_EXPOSURE_SQL, ORDER_LINES
from clickloom.plans.first_page import list_entries_sql, price_class_sql
from clickloom.plans.journeys import CART_CLICKS
from clickloom.plans.traffic import NUMBERED_HITS
from clickloom.sources.scratch import new_scratch_path
from clickloom.sources.warehouse import Warehouse
from clickloom.streaming.backfill import backfill
from clickloom.streaming.commerce import ProductDemand, ViewToCart
from clickloom.streaming.hits import CohortTracker, HitIngest, VisitBuilder
from clickloom.streaming.search import PricedImpressions, SearchVolume


def stream_hit_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest and deduplicate hits, quarantine invalid ones, and count hits by day and outcome."""
    job = HitIngest(spark, output_dir or new_scratch_path(spark, "hit-ingest"))
    return backfill(job, Warehouse.at(spark, data_dir))


STREAM_HIT_INGEST_SQL = """
select date_key,
       case when exclude_hit is null or exclude_hit > 0 then 'excluded'
            when hit_source is null or hit_source in (5, 7, 8, 9) then 'bad_source'
            when visitor_key is null then 'no_visitor'
            else 'accepted' end as outcome,
       count(distinct hit_id) as hits, max(date_time) as last_date_time
from hit_data
group by all
"""


def stream_cohort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each visitor's experiment status, which becomes BOTH after exposure to both arms."""
    job = CohortTracker(spark, output_dir or new_scratch_path(spark, "cohort"))
    return backfill(job, Warehouse.at(spark, data_dir))


STREAM_COHORT_SQL = f"""
select visitor_key,
       min(first_test_date_time) filter (experience = 'CONTROL') as first_control,
       min(first_test_date_time) filter (experience = 'TEST') as first_test,
       if(count(*) = 2, 'BOTH', min(experience)) as status
from ({FIRST_EXPOSURE_SQL})
where experience is not null
group by visitor_key
"""


def stream_visits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize the hit stream into visit summaries, merging visits connected by late hits."""
    job = VisitBuilder(spark, output_dir or new_scratch_path(spark, "visits"))
    return backfill(job, Warehouse.at(spark, data_dir))


STREAM_VISITS_SQL = f"""
select visitor_key, min(date_time) as visit_start, max(date_time) as visit_end, count(*) as hits,
       count(link_click_name) as link_clicks
from {NUMBERED_HITS}
group by visitor_key, visit_number
"""


def stream_search_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count searches per term in one-hour sliding windows with a 30-minute slide."""
    job = SearchVolume(spark, output_dir or new_scratch_path(spark, "search-volume"))
    return backfill(job, Warehouse.at(spark, data_dir))


STREAM_SEARCH_WINDOWS_SQL = """
select time_bucket(interval 30 minutes, moment) - to_minutes(earlier) as window_start, search_term,
       count(*) as searches
from (select distinct session_key, clickstream_visit_page_num, session_pageview_datetime as moment,
             split_part(page_name, ':', 3) as search_term, unnest([0, 30]) as earlier
      from session_pageview where regexp_matches(page_name, '(?s)^(nav|user).search'))
group by all
"""


def stream_priced_impressions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count first-page impressions by day, grid row and price class using point-in-time prices."""
    tables = Warehouse.at(spark, data_dir)
    job = PricedImpressions(
        spark, output_dir or new_scratch_path(spark, "impressions"), tables.prices
    )
    return backfill(job, tables)


STREAM_PRICED_IMPRESSIONS_SQL = f"""
with priced as (
    select *, (select min(current_corp_price) from sku_price
               where sku_price.product = listed
                 and session_pageview_date between eff_start_datetime and eff_end_datetime) as price
    from {list_entries_sql("session_pageview")}
    where page_template = 'nav_search' and search_page_num = 1
      and list_position <= 30 and listed <> ''
)
select session_pageview_date, (list_position - 1) // 3 + 1 as row_id,
       if(price is null, 'Unpriced', {price_class_sql("price")}) as price_type,
       count(*) as impressions
from priced
group by all
"""


def stream_view_to_cart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the view and cart streams to find product views with an add-to-cart within 30 minutes."""
    job = ViewToCart(spark, output_dir or new_scratch_path(spark, "view-to-cart"))
    return backfill(job, Warehouse.at(spark, data_dir))


STREAM_VIEW_TO_CART_SQL = f"""
select visitor_key, product, session_pageview_datetime as view_datetime,
       min(date_time) as first_cart_datetime, count(distinct hit_id) as cart_clicks
from session_pageview join {CART_CLICKS} using (visitor_key, product)
where page_template = 'prod_page' and date_time > view_datetime
  and date_time <= view_datetime + interval 1800 seconds
group by all
"""


def stream_product_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate streamed checkouts into daily converting sessions, units and demand per product."""
    job = ProductDemand(spark, output_dir or new_scratch_path(spark, "product-demand"))
    return backfill(job, Warehouse.at(spark, data_dir))


STREAM_PRODUCT_DEMAND_SQL = f"""
select product, order_date_key, count(distinct session_key) as sessions_convert,
       coalesce(sum(units), 0)::bigint as units, coalesce(sum(line_demand), 0) as demand
from {ORDER_LINES}
group by all
"""
