"""Recipes for individual business rules: bots, exits, categories, grid positions and labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.events import (
    PAGE_NUMBER,
    is_first_results_page,
    navigation_category,
)
from clickloom.functions.lists import grid_column, grid_row
from clickloom.functions.money import price_class
from clickloom.operators.pricing import PRICE, START
from clickloom.operators.reviews import market_label, market_size
from clickloom.operators.sessions import exclude_bots, flag_exits
from clickloom.operators.slots import SLOT, explode_product_slots
from clickloom.plans.first_page import list_entries_sql, price_class_sql
from clickloom.plans.reviews import LABELLED_COURSES
from clickloom.plans.traffic import IS_HUMAN
from clickloom.sources.warehouse import Warehouse


def human_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return searches, excluding sessions that were ever flagged as bots."""
    tables = Warehouse.at(spark, data_dir)
    return exclude_bots(tables.searches, tables.sessions)


HUMAN_SEARCHES_SQL = f"from session_search where {IS_HUMAN}"


def searches_with_exit_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each search with 1 if its page is an exit page of the session, otherwise 0."""
    tables = Warehouse.at(spark, data_dir)
    flagged = flag_exits(tables.searches, tables.sessions, "exit_flag")
    return flagged.select("session_key", PAGE_NUMBER, "page_name", "exit_flag")


SEARCHES_WITH_EXIT_FLAG_SQL = """
select session_key, clickstream_visit_page_num, page_name,
       exists (from session_customer ending where ending.session_key = page.session_key
                                              and exit_page_key = page_name_key)::int as exit_flag
from session_search page
"""


def daily_search_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches by day and navigation category, breaking out Deals Facet and Deals Search."""
    searches = Warehouse.at(spark, data_dir).searches
    grouped = searches.groupBy(
        "session_search_date", navigation_category().alias("category")
    )
    return grouped.agg(F.count("*").alias("searches"))


DAILY_SEARCH_CATEGORIES_SQL = """
select session_search_date,
       case when search_refinement_type = 'deals' then 'Deals Facet'
            when contains(page_name, 'deals') then 'Deals Search'
            else navigation_category_type end as category,
       count(*) as searches
from session_search group by all
"""


def grid_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first-page impressions per grid cell. Slots beyond the grid have null coordinates."""
    pages = Warehouse.at(spark, data_dir).pageviews.filter(is_first_results_page())
    cell_keys = [grid_row(SLOT).alias("row_id"), grid_column(SLOT).alias("column_id")]
    return (
        explode_product_slots(pages)
        .groupBy(*cell_keys)
        .agg(F.count("*").alias("impressions"))
    )


GRID_OCCUPANCY_SQL = f"""
select if(list_position <= 30, (list_position - 1) // 3 + 1, null) as row_id,
       if(list_position <= 30, (list_position - 1) % 3 + 1, null) as column_id,
       count(*) as impressions
from {list_entries_sql("session_pageview")}
where page_template in ('nav_search', 'user_search') and search_page_num = 1 and listed <> ''
group by all
"""


def classed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each price period with a price class based on the price ending (cents)."""
    prices = Warehouse.at(spark, data_dir).prices
    return prices.select("sku", START, PRICE, price_class(PRICE).alias("price_type"))


CLASSED_PRICES_SQL = f"""
select sku, eff_start_datetime, current_corp_price,
       {price_class_sql("current_corp_price")} as price_type
from sku_price
"""


def course_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each course session with the name and size of the market or store that sells it."""
    labels = [
        market_label().alias("market_store_combo"),
        market_size().alias("market_size"),
    ]
    return Warehouse.at(spark, data_dir).courses.select("sku", *labels)


COURSE_MARKETS_SQL = (
    f"select sku, market_store_combo, market_size from {LABELLED_COURSES}"
)
