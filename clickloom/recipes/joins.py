"""Join recipes. One side is pre-aggregated to a few rows per key, and skewed keys can be split."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.clock import HOUR, as_date, start_of_day, time_block
from clickloom.functions.events import (
    PAGE_NUMBER,
    is_order_line,
    is_product_page,
    search_term,
)
from clickloom.operators.cohorts import arm_members
from clickloom.operators.joins import join_contained, skew_join, with_fiscal_dates
from clickloom.operators.journeys import VISITOR_PRODUCT_KEYS
from clickloom.operators.pricing import PRICE, is_effective_at
from clickloom.operators.reviews import REVIEW_ID, is_approved
from clickloom.operators.sequences import top_n_per_group, with_row_number
from clickloom.operators.sessions import (
    versions_to_histories,
    flag_ordering_sessions,
    merge_histories,
)
from clickloom.operators.slots import SLOT, explode_slots
from clickloom.plans.experiment import CLEAN_COHORT_SQL, ORDER_LINES
from clickloom.plans.first_page import list_entries_sql
from clickloom.plans.maintenance import SESSION_UPSERT_SQL
from clickloom.plans.reviews import APPROVED
from clickloom.plans.traffic import HAS_ORDERED
from clickloom.settings import AVAILABILITY_TEST, Experiment
from clickloom.sources.warehouse import Warehouse

_VIEW_TIME = "session_pageview_datetime"


def reviews_with_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each course review to its program. The inner join drops gear reviews."""
    warehouse = Warehouse.at(spark, data_dir)
    joined = skew_join(warehouse.reviews, warehouse.courses, ["sku"])
    return joined.select(REVIEW_ID, "sku", "review_rating_nbr", "program_name")


REVIEWS_WITH_PROGRAMS_SQL = """
select sku_review_id, sku, review_rating_nbr, program_name
from sku_review join course_sessions using (sku)
"""


def results_pages_with_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each results page to its result count on five join keys, one of them derived."""
    warehouse = Warehouse.at(spark, data_dir)
    page_keys = ["session_key", PAGE_NUMBER, "page_name_key", "search_page_num"]
    join_keys = [*page_keys, "navigation_search_term"]
    result_count = F.max("user_search_results_returned_count").alias("results")
    pages = warehouse.pageviews.withColumn(
        "navigation_search_term", search_term("page_name")
    )
    joined = skew_join(
        pages, warehouse.searches.groupBy(*join_keys).agg(result_count), join_keys
    )
    return joined.select("session_key", _VIEW_TIME, "navigation_search_term", "results")


RESULTS_PAGES_WITH_COUNTS_SQL = """
select session_key, session_pageview_datetime, navigation_search_term, results
from (select *, split_part(page_name, ':', 3) as navigation_search_term from session_pageview)
natural join (select session_key, clickstream_visit_page_num, page_name_key, search_page_num,
                     navigation_search_term, max(user_search_results_returned_count) as results
              from session_search group by all)
"""


def checkouts_with_fiscal_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the fiscal week to each checkout line. The left join keeps dates not in the calendar."""
    warehouse = Warehouse.at(spark, data_dir)
    joined = with_fiscal_dates(
        warehouse.checkouts, warehouse.calendar, "order_date_key", "left"
    )
    return joined.select(
        "session_key", "sku", "order_date_key", "fiscal_year", "fiscal_week"
    )


CHECKOUTS_WITH_FISCAL_WEEKS_SQL = """
select session_key, sku, order_date_key, fiscal_year, fiscal_week
from checkout_lines left join fiscal_calendar on date_key = order_date_key
"""


def seats_with_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add course and fiscal year to booked seats. Joining by name avoids a duplicate key column."""
    warehouse = Warehouse.at(spark, data_dir)
    seats = warehouse.registrations.withColumnRenamed("coursesessionid", "sku")
    course_seats = skew_join(seats, warehouse.courses, ["sku"])
    joined = with_fiscal_dates(
        course_seats, warehouse.calendar, "start_date_key", "left"
    )
    return joined.select(
        "registrationid", "sku", "product_name", "start_date_key", "fiscal_year"
    )


SEATS_WITH_COURSES_SQL = """
select registrationid, sku, product_name, start_date_key, fiscal_year
from registrations join course_sessions on sku = coursesessionid
left join fiscal_calendar on date_key = start_date_key
"""


def enriched_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join order line facts to four dimensions: fiscal week, account, launch date and rating."""
    warehouse = Warehouse.at(spark, data_dir)
    accounts = merge_histories(versions_to_histories(warehouse.sessions)).select(
        "session_key", "customer_key"
    )
    launch_dates = warehouse.prices.groupBy("sku").agg(
        F.min("eff_start_datetime").alias("launched")
    )
    avg_rating = F.avg("review_rating_nbr").alias("rating")
    ratings = warehouse.reviews.filter(is_approved()).groupBy("product").agg(avg_rating)
    return (
        warehouse.checkouts.filter(is_order_line())
        .transform(with_fiscal_dates, warehouse.calendar, "order_date_key")
        .transform(skew_join, accounts, ["session_key"], "left")
        .transform(skew_join, launch_dates, ["sku"], "left")
        .transform(skew_join, ratings, ["product"], "left")
        .select("order_id", "sku", "fiscal_week", "customer_key", "launched", "rating")
    )


ENRICHED_ORDER_LINES_SQL = f"""
select order_id, sku, fiscal_week, customer_key, launched, rating
from {ORDER_LINES} join fiscal_calendar on date_key = order_date_key
left join ({SESSION_UPSERT_SQL}) using (session_key)
left join (select sku, min(eff_start_datetime) as launched from sku_price group by all) using (sku)
left join (select product, avg(review_rating_nbr) as rating from {APPROVED} group by all)
using (product)
"""


def compared_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join searches to their distinct top-row comparison flags, replacing a SQL comma join."""
    warehouse = Warehouse.at(spark, data_dir)
    column_mapping = {
        "search_term": "navigation_search_term",
        "search_results_count": "user_search_results_returned_count",
    }
    join_keys = [
        "session_search_date",
        "page_url",
        "page_template",
        "breadcrumb",
        *column_mapping.values(),
    ]
    flags = warehouse.result_diffs.withColumnsRenamed(column_mapping).select(
        *join_keys, "same_top_rows_flag"
    )
    joined = skew_join(warehouse.searches, flags.distinct(), join_keys)
    return joined.select("session_key", PAGE_NUMBER, "page_url", "same_top_rows_flag")


COMPARED_SEARCHES_SQL = """
select session_key, clickstream_visit_page_num, page_url, same_top_rows_flag
from session_search natural join (
    select distinct session_search_date, page_url, page_template, breadcrumb, same_top_rows_flag,
           search_term as navigation_search_term,
           search_results_count as user_search_results_returned_count
    from result_diffs)
"""


def searchers_who_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches per visitor who also ordered, using a semi join on distinct keys."""
    warehouse = Warehouse.at(spark, data_dir)
    searchers = warehouse.searches.groupBy("visitor_key").agg(
        F.count("*").alias("searches")
    )
    buyers = (
        warehouse.checkouts.filter(is_order_line()).select("visitor_key").distinct()
    )
    return searchers.join(buyers, "visitor_key", "left_semi")


SEARCHERS_WHO_BOUGHT_SQL = f"""
select visitor_key, count(*) as searches
from session_search semi join {ORDER_LINES} using (visitor_key) group by all
"""


def viewed_but_unsold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views of unsold products, using an anti join instead of a left join and null check."""
    warehouse = Warehouse.at(spark, data_dir)
    views = warehouse.pageviews.filter(F.col("product").isNotNull())
    sold = warehouse.checkouts.filter(is_order_line()).select("product").distinct()
    return (
        views.groupBy("product")
        .agg(F.count("*").alias("views"))
        .join(sold, "product", "anti")
    )


VIEWED_BUT_UNSOLD_PRODUCTS_SQL = f"""
select product, count(*) as views
from session_pageview anti join {ORDER_LINES} using (product) where product is not null group by all
"""


def sessions_with_order_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session with a 0/1 order flag, regardless of its order line count."""
    warehouse = Warehouse.at(spark, data_dir)
    sessions = warehouse.sessions.select("session_key").distinct()
    return flag_ordering_sessions(sessions, warehouse.checkouts, "ordered")


SESSIONS_WITH_ORDER_FLAG_SQL = f"select distinct session_key, ({HAS_ORDERED})::int as ordered from session_customer"


def views_since_exposure(
    spark: SparkSession, data_dir: str, experiment: Experiment = AVAILABILITY_TEST
) -> DataFrame:
    """Count page views per arm and template since first exposure, using a time-bounded join."""
    warehouse = Warehouse.at(spark, data_dir)
    is_exposed = F.col("first_test_date_time") <= F.col(_VIEW_TIME)
    members = arm_members(warehouse.hits, experiment)
    views = skew_join(
        warehouse.pageviews, members, ["visitor_key"], condition=is_exposed
    )
    return views.groupBy("experience", "page_template").agg(F.count("*").alias("views"))


VIEWS_SINCE_EXPOSURE_SQL = f"""
select experience, page_template, count(*) as views
from session_pageview join ({CLEAN_COHORT_SQL}) using (visitor_key)
where experience is not null and first_test_date_time <= session_pageview_datetime
group by all
"""


def orders_after_first_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each visitor's first view of a product to all their later orders of it."""
    warehouse = Warehouse.at(spark, data_dir)
    views = warehouse.pageviews.filter(is_product_page())
    first_views = views.groupBy(*VISITOR_PRODUCT_KEYS).agg(
        F.min(_VIEW_TIME).alias("viewed")
    )
    is_after_view = F.col("order_datetime") > F.col("viewed")
    return skew_join(
        first_views,
        _get_order_timestamps(warehouse),
        VISITOR_PRODUCT_KEYS,
        "left",
        condition=is_after_view,
    )


_ORDER_TIMES = (
    f"(select distinct visitor_key, product, order_datetime from {ORDER_LINES})"
)
_VISITOR_PRODUCT_JOIN_CONDITION = (
    "seen.visitor_key = bought.visitor_key and seen.product = bought.product"
)

ORDERS_AFTER_FIRST_VIEW_SQL = f"""
select seen.*, order_datetime
from (select visitor_key, product, min(session_pageview_datetime) as viewed
      from session_pageview where page_template = 'prod_page' group by all) seen
left join {_ORDER_TIMES} bought on {_VISITOR_PRODUCT_JOIN_CONDITION} and order_datetime > viewed
"""


def orders_after_latest_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank views per visitor and product, and join the latest to the last order placed after it.

    The recency check belongs in the join condition. As a filter it would drop the older views.
    """
    warehouse = Warehouse.at(spark, data_dir)
    product_views = warehouse.pageviews.filter(is_product_page())
    views = product_views.select(
        *VISITOR_PRODUCT_KEYS, F.col(_VIEW_TIME).alias("viewed")
    )
    hour_bucket_desc = -time_block("viewed", HOUR)
    ranked = with_row_number(
        views.distinct(),
        VISITOR_PRODUCT_KEYS,
        hour_bucket_desc,
        [F.desc("viewed")],
        "recency",
    )
    last_order_time = F.max("order_datetime").alias("ordered")
    last_orders = (
        _get_order_timestamps(warehouse)
        .groupBy(*VISITOR_PRODUCT_KEYS)
        .agg(last_order_time)
    )
    join_condition = (F.col("recency") == 1) & (F.col("ordered") > F.col("viewed"))
    return skew_join(
        ranked, last_orders, VISITOR_PRODUCT_KEYS, "left", condition=join_condition
    )


ORDERS_AFTER_LATEST_VIEW_SQL = f"""
select seen.*, max(order_datetime) as ordered
from (select distinct visitor_key, product, session_pageview_datetime as viewed,
             dense_rank() over (partition by visitor_key, product order by viewed desc) as recency
      from session_pageview where page_template = 'prod_page') seen
left join {_ORDER_TIMES} bought on {_VISITOR_PRODUCT_JOIN_CONDITION} and order_datetime > viewed and recency = 1
group by all
"""


def views_from_first_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each session's first results page to the listed products that were viewed later."""
    pageviews = Warehouse.at(spark, data_dir).pageviews
    results_pages = pageviews.filter(F.col("product_list").isNotNull())
    first_pages = top_n_per_group(
        results_pages, ["session_key"], [PAGE_NUMBER, "product_list"]
    )
    last_page_number = F.max(PAGE_NUMBER).alias("seen_at")
    last_views = pageviews.groupBy("session_key", "product").agg(last_page_number)
    return join_contained(
        first_pages.select("session_key", PAGE_NUMBER, "product_list"),
        last_views,
        ["session_key"],
        text="product_list",
        needle="product",
        condition=F.col("seen_at") > F.col(PAGE_NUMBER),
    ).select("session_key", PAGE_NUMBER, "product")


VIEWS_FROM_FIRST_RESULTS_SQL = """
select distinct shown.session_key, shown.clickstream_visit_page_num, later.product
from (select distinct on (session_key) * from session_pageview where product_list is not null
      order by clickstream_visit_page_num, product_list) shown
left join session_pageview later
  on later.session_key = shown.session_key and contains(shown.product_list, later.product)
 and later.clickstream_visit_page_num > shown.clickstream_visit_page_num
"""


def opening_prices_of_sold_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each SKU and order date, return every price in effect at the start of that day."""
    warehouse = Warehouse.at(spark, data_dir)
    order_lines = warehouse.checkouts.filter(is_order_line())
    sku_dates = order_lines.select(
        "sku", as_date("order_datetime").alias("order_date")
    ).distinct()
    joined = skew_join(
        sku_dates,
        warehouse.prices,
        ["sku"],
        condition=is_effective_at(start_of_day("order_date")),
    )
    return joined.select("sku", "order_date", PRICE)


OPENING_PRICES_OF_SOLD_SKUS_SQL = f"""
select sku, order_date, current_corp_price
from (select distinct sku, order_datetime::date as order_date from {ORDER_LINES})
join sku_price using (sku)
where order_date between eff_start_datetime and eff_end_datetime
"""


def clicked_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each hit's product list into products and positions. A null list yields no rows."""
    entries = explode_slots(Warehouse.at(spark, data_dir).hits)
    return entries.select("hit_id", F.col(SLOT).alias("list_position"), "product")


CLICKED_PRODUCTS_SQL = f"select hit_id, list_position, listed as product from {list_entries_sql('hit_data')}"


def _get_order_timestamps(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.checkouts.filter(is_order_line())
        .select(*VISITOR_PRODUCT_KEYS, "order_datetime")
        .distinct()
    )
