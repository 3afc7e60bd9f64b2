"""Aggregation recipes. Partial aggregation before the shuffle avoids skew from hot keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.events import is_order_line
from clickloom.functions.money import MONEY_TOTAL, line_cogs, line_demand
from clickloom.operators.joins import skew_join
from clickloom.operators.pricing import PRICE, START
from clickloom.operators.reviews import QUESTIONS, is_approved
from clickloom.plans.experiment import ORDER_LINES
from clickloom.plans.reviews import APPROVED
from clickloom.sources.warehouse import Warehouse

DEVICES = ("desktop", "mobile", "tablet")


def monthly_searches_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches by month, device and sort order.

    Grouping keys can be expressions, and null keys form their own group.
    """
    month = F.trunc("session_search_date", "month").alias("month")
    searches = Warehouse.at(spark, data_dir).searches
    grouped = searches.groupBy(month, "device_type", "search_sort_type")
    return grouped.agg(F.count("*").alias("searches"))


MONTHLY_SEARCHES_BY_DEVICE_SQL = """
select date_trunc('month', session_search_date)::date as month, device_type, search_sort_type,
       count(*) as searches
from session_search group by all
"""


def page_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of page key, name and template."""
    pageviews = Warehouse.at(spark, data_dir).pageviews
    return pageviews.select("page_name_key", "page_name", "page_template").distinct()


PAGE_DIRECTORY_SQL = (
    "select distinct page_name_key, page_name, page_template from session_pageview"
)


def product_price_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price range, lowest SKU and latest change time.

    Demonstrates min/max on decimal, string and timestamp columns.
    """
    per_product = Warehouse.at(spark, data_dir).prices.groupBy("product")
    return per_product.agg(
        F.min(PRICE).alias("lowest_price"),
        F.max(PRICE).alias("highest_price"),
        F.min("sku").alias("first_sku"),
        F.max(START).alias("last_change"),
    )


PRODUCT_PRICE_EXTREMES_SQL = """
select product, min(current_corp_price) as lowest_price, max(current_corp_price) as highest_price,
       min(sku) as first_sku, max(eff_start_datetime) as last_change
from sku_price group by all
"""


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units, demand and COGS per product. A sum is null if all its inputs are null."""
    lines = Warehouse.at(spark, data_dir).checkouts.filter(is_order_line())
    return lines.groupBy("product").agg(
        F.sum("customer_demand_line_qty").alias("units"),
        F.sum(line_demand()).cast(MONEY_TOTAL).alias("demand"),
        F.sum(line_cogs()).cast(MONEY_TOTAL).alias("cogs"),
    )


PRODUCT_SALES_SQL = f"""
select product, sum(units)::bigint as units, sum(line_demand) as demand, sum(line_cogs) as cogs
from {ORDER_LINES} group by product
"""


def product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's mean rating from approved reviews, ignoring null ratings."""
    approved = Warehouse.at(spark, data_dir).reviews.filter(is_approved())
    return approved.groupBy("product").agg(
        F.avg("review_rating_nbr").alias("mean_rating")
    )


PRODUCT_RATINGS_SQL = f"select product, avg(review_rating_nbr) as mean_rating from {APPROVED} group by all"


def daily_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct session and visitor counts per day."""
    per_day = Warehouse.at(spark, data_dir).pageviews.groupBy("session_pageview_date")
    return per_day.agg(
        F.count_distinct("session_key").alias("sessions"),
        F.count_distinct("visitor_key").alias("visitors"),
    )


DAILY_AUDIENCE_SQL = """
select session_pageview_date, count(distinct session_key) as sessions,
       count(distinct visitor_key) as visitors
from session_pageview group by all
"""


def daily_sessions_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct search sessions per day, pivoted by device, with 0 where there are none."""
    counts = [
        F.count_distinct(
            F.when(F.col("device_type") == device, F.col("session_key"))
        ).alias(device)
        for device in DEVICES
    ]
    return (
        Warehouse.at(spark, data_dir)
        .searches.groupBy("session_search_date")
        .agg(*counts)
    )


DAILY_SESSIONS_BY_DEVICE_SQL = """
from (select distinct session_search_date, device_type, session_key from session_search)
pivot (count(session_key) for device_type in ('desktop', 'mobile', 'tablet'))
"""


def question_means_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per SKU for each of the four review questions.

    Conditional aggregation performs the pivot in a single pass.
    """
    means = [
        F.avg(
            F.when(F.col("feature_id") == question.feature_id, F.col("rating"))
        ).alias(name)
        for name, question in QUESTIONS.items()
    ]
    return Warehouse.at(spark, data_dir).answers.groupBy("sku").agg(*means)


_QUESTION_LIST = ", ".join(
    f"'{q.feature_id}' as {name}" for name, q in QUESTIONS.items()
)

QUESTION_MEANS_BY_SKU_SQL = f"""
from (select sku, feature_id, rating from review_answers)
pivot (avg(rating) for feature_id in ({_QUESTION_LIST}))
"""


def product_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each product's distinct SKU statuses in sorted order.

    Deduplicating before the aggregation keeps each group small.
    """
    prices = Warehouse.at(spark, data_dir).prices
    status_list = F.expr(
        "listagg(sku_status_desc, '; ') within group (order by sku_status_desc)"
    )
    statuses = prices.select("product", "sku_status_desc").distinct()
    return statuses.groupBy("product").agg(status_list.alias("statuses"))


PRODUCT_STATUSES_SQL = """
select product, string_agg(distinct sku_status_desc, '; ' order by sku_status_desc) as statuses
from sku_price group by all
"""


def multi_product_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of orders with more than one distinct product.

    Unlike a window function, the skew join can split a large order across partitions.
    """
    lines = Warehouse.at(spark, data_dir).checkouts.filter(is_order_line())
    orders = lines.groupBy("order_id").agg(
        F.count_distinct("product").alias("products")
    )
    return skew_join(
        lines, orders.filter(F.col("products") > 1), ["order_id"], "left_semi"
    )


MULTI_PRODUCT_ORDER_LINES_SQL = """
from checkout_lines where order_id is not null
qualify count(distinct product) over (partition by order_id) > 1
"""
