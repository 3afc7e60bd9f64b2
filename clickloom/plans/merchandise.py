"""Pricing, sales and product affinity jobs."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import affinity, price_history, sales
from clickloom.operators.sessions import exclude_bots
from clickloom.plans.experiment import ORDER_LINES
from clickloom.plans.first_page import price_class_sql
from clickloom.plans.traffic import IS_HUMAN
from clickloom.sources.warehouse import Warehouse


def price_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open, reversed and overlapping price periods, gaps and null prices per SKU."""
    return price_history.audit_price_history(Warehouse.at(spark, data_dir).prices)


_PRICE_PERIODS = """(
    select distinct sku, current_corp_price as price, eff_start_datetime as starts,
           eff_end_datetime as ends
    from sku_price)"""

PRICE_HISTORY_AUDIT_SQL = f"""
with compared as (
    select *, ends >= starts as sound,
           max(ends) over (partition by sku, ends >= starts order by starts, ends
                           rows between unbounded preceding and 1 preceding) as latest_end
    from {_PRICE_PERIODS}
)
select sku, count(*) as period_count, count(*) filter (ends is null) as open_count,
       count(*) filter (not sound) as reversed_count,
       count(*) filter (sound and starts <= latest_end) as overlap_count,
       count(*) filter (sound and starts > latest_end + interval 1 second) as gap_count,
       count(*) filter (price is null) as null_price_count
from compared
group by sku
"""


def price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent or overlapping periods with the same SKU and price."""
    return price_history.merge_price_periods(Warehouse.at(spark, data_dir).prices)


PRICE_SPELLS_SQL = f"""
with compared as (
    select *, max(ends) over (partition by sku, price order by starts, ends
                              rows between unbounded preceding and 1 preceding) as latest_end
    from {_PRICE_PERIODS} where price is not null and ends >= starts
), numbered as (
    select *, count(*) filter (starts > latest_end + interval 1 second)
              over (partition by sku, price order by starts, ends) as spell
    from compared
)
select sku, price as current_corp_price, min(starts) as spell_start, max(ends) as spell_end,
       count(*) as period_count
from numbered
group by sku, price, spell
"""


def markdown_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each SKU's units ordered in the two weeks before and after each markdown."""
    tables = Warehouse.at(spark, data_dir)
    return price_history.compute_markdown_response(
        price_history.detect_markdowns(tables.prices), tables.checkouts
    )


MARKDOWN_RESPONSE_SQL = f"""
with cut as (
    select sku, starts as markdown_datetime,
           lag(min(price)) over (partition by sku order by starts) as old_price,
           min(price) as new_price
    from {_PRICE_PERIODS} where price is not null group by sku, starts qualify new_price < old_price
)
select cut.*,
       coalesce(sum(units) filter (order_datetime < markdown_datetime), 0)::bigint as units_before,
       coalesce(sum(units) filter (order_datetime >= markdown_datetime), 0)::bigint as units_after
from cut left join {ORDER_LINES} line
  on line.sku = cut.sku and order_datetime >= markdown_datetime - interval 14 days
 and order_datetime < markdown_datetime + interval 14 days
group by all
"""


def margin_by_price_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily units, demand, cost and list value by price class at order time."""
    tables = Warehouse.at(spark, data_dir)
    return sales.margin_by_price_class(tables.checkouts, tables.prices)


MARGIN_BY_PRICE_CLASS_SQL = f"""
with priced as (
    select *, (select price from {_PRICE_PERIODS} period
               where period.sku = line.sku and price is not null
                 and order_datetime between starts and ends
               order by starts desc, price limit 1) as list_price
    from {ORDER_LINES} line
)
select order_date_key,
       if(list_price is null, 'Unpriced', {price_class_sql("list_price")}) as price_type,
       count(*) as line_count, coalesce(sum(units), 0)::bigint as units,
       coalesce(sum(line_demand), 0) as demand, coalesce(sum(line_cogs), 0) as cogs,
       coalesce(sum(units * list_price), 0) as list_value, demand - cogs as margin
from priced
group by order_date_key, price_type
"""


def fiscal_demand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize weekly orders, demand and margin, with fiscal month- and year-to-date demand."""
    tables = Warehouse.at(spark, data_dir)
    return sales.summarize_fiscal_demand(tables.checkouts, tables.calendar)


FISCAL_DEMAND_SUMMARY_SQL = f"""
select fiscal_year, fiscal_month, fiscal_week,
       count(distinct order_id) as order_count, count(distinct visitor_key) as buyers,
       coalesce(sum(line_demand), 0) as demand, coalesce(sum(line_cogs), 0) as cogs,
       demand - cogs as margin,
       sum(demand) over (partition by fiscal_year, fiscal_month
                         order by fiscal_week) as month_to_date_demand,
       sum(demand) over (partition by fiscal_year
                         order by fiscal_month, fiscal_week) as year_to_date_demand
from {ORDER_LINES} join fiscal_calendar on date_key = order_date_key
group by fiscal_year, fiscal_month, fiscal_week
"""


def co_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-viewed products for each product, excluding bot sessions."""
    tables = Warehouse.at(spark, data_dir)
    return affinity.co_viewed_products(exclude_bots(tables.pageviews, tables.sessions))


CO_VIEWED_PRODUCTS_SQL = f"""
with viewed as (
    select session_key, product, count(*) over (partition by product) as sessions
    from session_pageview
    where page_template = 'prod_page' and product is not null and {IS_HUMAN}
    group by session_key, product
)
select a.product, b.product as other_product, count(*) as shared_sessions,
       count(*) / sqrt(a.sessions * b.sessions) as cosine,
       (rank() over (partition by a.product order by count(*) desc, b.product))::int as pair_rank
from viewed a join viewed b on a.session_key = b.session_key and a.product <> b.product
group by a.product, b.product, a.sessions, b.sessions
qualify pair_rank <= 5
"""


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of products ordered together, with their support and lift."""
    return affinity.frequent_baskets(Warehouse.at(spark, data_dir).checkouts)


FREQUENT_BASKETS_SQL = """
with recursive item as (
    select order_id, product, count(*) over (partition by product) as orders,
           count(distinct order_id) over () as total
    from checkout_lines where order_id is not null and product is not null
    group by order_id, product
), found as (
    select order_id, [product] as products, orders as baskets, total, orders / total as expected
    from item where orders >= greatest(3, total / 5000)
    union all
    select order_id, list_append(products, product), count(*) over (partition by products, product),
           item.total, expected * orders / item.total
    from found join item using (order_id)
    where product > products[-1]
    qualify count(*) over (partition by products, product) >= greatest(3, item.total / 5000)
)
select distinct products, len(products)::int as set_size, baskets, baskets / total as support,
       support / expected as lift
from found
"""
