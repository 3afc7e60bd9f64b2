"""Row numbering and top-N recipes that avoid processing a large group in a single task."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.functions.clock import HOUR, time_block
from clickloom.functions.events import PAGE_NUMBER, is_order_line
from clickloom.operators.joins import skew_join
from clickloom.operators.pricing import PRICE, START
from clickloom.operators.sequences import top_n_per_group, with_row_number
from clickloom.operators.slots import explode_product_slots
from clickloom.plans.first_page import list_entries_sql
from clickloom.settings import FIRST_PAGE
from clickloom.sources.warehouse import Warehouse


def hits_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each visitor's hits, newest first. Hourly buckets split skewed keys such as kiosks."""
    hits = Warehouse.at(spark, data_dir).hits.select(
        "visitor_key", "date_time", "hit_id"
    )
    hour_bucket_desc = -time_block("date_time", HOUR)
    order_by = [F.desc("date_time"), "hit_id"]
    return with_row_number(
        hits.distinct(), ["visitor_key"], hour_bucket_desc, order_by, "recency"
    )


HITS_BY_RECENCY_SQL = """
select *, row_number() over (partition by visitor_key order by date_time desc, hit_id) as recency
from (select distinct visitor_key, date_time, hit_id from hit_data)
"""


def visit_days_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each visitor's active days, newest first. A plain window is safe at daily grain."""
    pageviews = Warehouse.at(spark, data_dir).pageviews
    visit_days = pageviews.select("visitor_key", "session_pageview_date").distinct()
    recency_window = Window.partitionBy("visitor_key").orderBy(
        F.desc("session_pageview_date")
    )
    return visit_days.withColumn(
        "recency", F.row_number().over(recency_window).cast("bigint")
    )


VISIT_DAYS_BY_RECENCY_SQL = """
select visitor_key, session_pageview_date,
       row_number() over (partition by visitor_key order by session_pageview_date desc) as recency
from session_pageview group by visitor_key, session_pageview_date
"""


def checkout_attempt_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each visitor's checkout attempts. Abandoned ones are counted but get a null number."""
    checkout_lines = Warehouse.at(spark, data_dir).checkouts
    checkouts = checkout_lines.select(
        "visitor_key", "order_datetime", "order_id"
    ).distinct()
    hour_bucket = time_block("order_datetime", HOUR)
    order_by = ["order_datetime", "order_id"]
    numbered = with_row_number(
        checkouts, ["visitor_key"], hour_bucket, order_by, "attempt"
    )
    return numbered.withColumn("attempt", F.when(is_order_line(), F.col("attempt")))


CHECKOUT_ATTEMPT_NUMBERS_SQL = """
select *, if(order_id is null, null, row_number() over attempts) as attempt
from (select distinct visitor_key, order_datetime, order_id from checkout_lines)
window attempts as (partition by visitor_key order by order_datetime, order_id nulls first)
"""


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price for each SKU, breaking start time ties by lowest price."""
    prices = Warehouse.at(spark, data_dir).prices.select("sku", START, PRICE)
    return top_n_per_group(prices, ["sku"], [F.desc(START), F.asc_nulls_last(PRICE)])


LATEST_PRICES_SQL = """
select distinct on (sku) sku, eff_start_datetime, current_corp_price
from sku_price order by eff_start_datetime desc, current_corp_price
"""


def landing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's first views, ties included, by joining on its minimum page number."""
    pageviews = Warehouse.at(spark, data_dir).pageviews
    min_page_numbers = pageviews.groupBy("session_key").agg(
        F.min(PAGE_NUMBER).alias(PAGE_NUMBER)
    )
    landings = skew_join(
        pageviews, min_page_numbers, ["session_key", PAGE_NUMBER], "left_semi"
    )
    return landings.select("session_key", "page_name", "page_url")


LANDING_PAGES_SQL = """
select session_key, page_name, page_url from session_pageview
qualify rank() over (partition by session_key order by clickstream_visit_page_num) = 1
"""


def top_row_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each product's appearances in a list's top row. Only those slots are exploded."""
    top_row = explode_product_slots(
        Warehouse.at(spark, data_dir).pageviews, FIRST_PAGE.columns
    )
    return top_row.groupBy("product").agg(F.count("*").alias("appearances"))


TOP_ROW_APPEARANCES_SQL = f"""
select listed as product, count(*) as appearances from {list_entries_sql("session_pageview")}
where list_position <= 3 and listed <> '' group by listed
"""
