"""Search-to-order query plans across all traffic: funnels, cart abandonment and attribution."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import journeys
from clickloom.plans.experiment import ORDER_LINES
from clickloom.sources.warehouse import Warehouse


def linear_search_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute order line demand to search terms, split evenly over 7 days of prior product views."""
    tables = Warehouse.at(spark, data_dir)
    return journeys.linear_search_attribution(tables.pageviews, tables.checkouts)


LINEAR_SEARCH_ATTRIBUTION_SQL = f"""
with touch as (
    select distinct visitor_key, product, session_pageview_datetime as seen, previous_page_name
    from session_pageview
    where page_template = 'prod_page'
      and regexp_matches(previous_page_name, '(?s)^(nav|user).search')
), credit as (
    select split_part(previous_page_name, ':', 3) as search_term, line_demand,
           1 / count(*) over (partition by line_id) as share
    from (select *, row_number() over () as line_id from {ORDER_LINES}) line
    left join touch on touch.visitor_key = line.visitor_key and touch.product = line.product
     and seen < order_datetime and seen >= order_datetime - interval 7 days
)
select search_term, sum(share) as credited_lines,
       sum(share * coalesce(line_demand, 0)) as credited_demand
from credit
group by all
"""


def search_term_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute search, click-through and purchase session counts and conversion rate per term."""
    tables = Warehouse.at(spark, data_dir)
    return journeys.term_conversion(tables.pageviews, tables.checkouts)


SEARCH_TERM_CONVERSION_SQL = f"""
with searched as (
    select distinct session_key, split_part(page_name, ':', 3) as search_term
    from session_pageview where regexp_matches(page_name, '(?s)^(nav|user).search')
), opened as (
    select session_key, split_part(previous_page_name, ':', 3) as search_term,
           count(order_id) > 0 as bought
    from session_pageview left join {ORDER_LINES} using (session_key, product)
    where page_template = 'prod_page'
      and regexp_matches(previous_page_name, '(?s)^(nav|user).search')
    group by all
)
select search_term, count(*) as sessions, count(bought) as clicking_sessions,
       count(*) filter (bought) as buying_sessions, buying_sessions / sessions as conversion_rate
from searched left join opened using (session_key, search_term)
group by search_term
"""


def daily_ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily visitors at each sequential step: search, product view, cart add, order."""
    tables = Warehouse.at(spark, data_dir)
    return journeys.daily_ordered_funnel(
        tables.pageviews, tables.hits, tables.checkouts
    )


CART_CLICKS = """(
    select visitor_key, product_list[2:] as product, date_time, hit_id
    from hit_data where link_click_name like 'pdp_add to cart%')"""


def _next_step_sql(events_sql: str, time_col: str, previous_step_col: str) -> str:
    return f"""(
        select min({time_col}) from {events_sql} step
        where step.visitor_key = visitor and {time_col}::date = event_date
          and {time_col} > {previous_step_col})"""


DAILY_ORDERED_FUNNEL_SQL = f"""
with product_view as (from session_pageview where page_template = 'prod_page'),
searching as (
    select visitor_key as visitor, session_pageview_datetime::date as event_date,
           min(session_pageview_datetime) as step_1
    from session_pageview
    where page_template in ('nav_search', 'user_search') and visitor_key is not null
    group by all
), viewing as (
    select *, {_next_step_sql("product_view", "session_pageview_datetime", "step_1")} as step_2
    from searching
), carting as (
    select *, {_next_step_sql(CART_CLICKS, "date_time", "step_2")} as step_3 from viewing
), ordering as (
    select *, {_next_step_sql(ORDER_LINES, "order_datetime", "step_3")} as step_4 from carting
)
select event_date, count(step_1) as searched, count(step_2) as viewed, count(step_3) as carted,
       count(step_4) as ordered, median(epoch(step_4 - step_1)) as median_seconds
from ordering
group by all
"""


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that a visitor did not order within 7 days of last adding them to the cart."""
    tables = Warehouse.at(spark, data_dir)
    return journeys.abandoned_carts(tables.hits, tables.checkouts)


ABANDONED_CARTS_SQL = f"""
with cart as (
    select visitor_key, product, max(date_time) as last_cart_datetime,
           count(distinct hit_id) as cart_clicks
    from {CART_CLICKS} where visitor_key is not null and product is not null group by all
)
select cart.*, count(order_datetime) > 0 as reached_checkout
from cart left join checkout_lines line
  on line.visitor_key = cart.visitor_key and line.product = cart.product
 and order_datetime > last_cart_datetime and order_datetime <= last_cart_datetime + interval 7 days
group by all
having count(order_id) = 0
"""
