"""Filter and projection recipes. As in SQL, a predicate that evaluates to null drops the row."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.clock import start_of_day
from clickloom.functions.events import (
    IMPORTED_SOURCES,
    is_cart_click,
    is_order_line,
    is_tracked_hit,
)
from clickloom.functions.money import MONEY_TOTAL, line_demand
from clickloom.operators.pricing import PRICE, is_effective_at
from clickloom.plans.experiment import ORDER_LINES
from clickloom.settings import AVAILABILITY_TEST
from clickloom.sources.warehouse import Warehouse


def valued_checkout_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checkout lines with all columns plus a derived ``demand`` column."""
    return Warehouse.at(spark, data_dir).checkouts.select(
        "*", line_demand().alias("demand")
    )


VALUED_CHECKOUT_LINES_SQL = """
select *, customer_demand_line_qty * enterprise_demand_net_amt as demand from checkout_lines
"""


def above_average_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with above-average demand. A DataFrame variable replaces the SQL CTE."""
    lines = Warehouse.at(spark, data_dir).checkouts.filter(is_order_line())
    sales = lines.groupBy("product").agg(
        F.sum(line_demand()).cast(MONEY_TOTAL).alias("demand")
    )
    return sales.filter(F.col("demand") > sales.agg(F.avg("demand")).scalar())


ABOVE_AVERAGE_PRODUCTS_SQL = f"""
with sales as (select product, sum(line_demand) as demand from {ORDER_LINES} group by all)
from sales where demand > (select avg(demand) from sales)
"""


def suspicious_checkout_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines with an out-of-range quantity, zero or below-cost price, or SKU/product mismatch."""
    quantity = F.col("customer_demand_line_qty")
    price = F.col("enterprise_demand_net_amt")
    return Warehouse.at(spark, data_dir).checkouts.filter(
        (quantity <= 0)
        | (quantity >= 10)
        | (price == 0)
        | (price < F.col("customer_demand_cogs_amt"))
        | (F.left("sku", F.length("product")) != F.col("product"))
    )


SUSPICIOUS_CHECKOUT_LINES_SQL = """
from checkout_lines
where customer_demand_line_qty not between 1 and 9 or enterprise_demand_net_amt = 0
   or customer_demand_cogs_amt > enterprise_demand_net_amt or not starts_with(sku, product)
"""


def mobile_bargain_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mobile searches with the deals facet or search term, nesting ``|`` inside ``&``."""
    is_deals_facet = F.col("search_refinement_type") == "deals"
    is_deals_term = F.col("navigation_search_term") == "deals"
    searches = Warehouse.at(spark, data_dir).searches
    return searches.filter(
        (F.col("device_type") == "mobile") & (is_deals_facet | is_deals_term)
    )


MOBILE_BARGAIN_SEARCHES_SQL = """
from session_search
where device_type = 'mobile' and 'deals' in (search_refinement_type, navigation_search_term)
"""


def mid_priced_skus(
    spark: SparkSession, data_dir: str, as_of: date = AVAILABILITY_TEST.period.start
) -> DataFrame:
    """Return prices between 50 and 100 that are effective at the start of the ``as_of`` date.

    Both the price range and the effective period are inclusive.
    """
    prices = Warehouse.at(spark, data_dir).prices
    return prices.filter(
        F.col(PRICE).between(50, 100) & is_effective_at(start_of_day(F.lit(as_of)))
    )


MID_PRICED_SKUS_SQL = """
from sku_price
where current_corp_price between 50 and 100
  and timestamp '2020-10-06' between eff_start_datetime and eff_end_datetime
"""


def imported_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hits imported from other systems, using an ``isin`` filter."""
    hits = Warehouse.at(spark, data_dir).hits
    return hits.filter(F.col("hit_source").isin(*IMPORTED_SOURCES))


IMPORTED_HITS_SQL = "from hit_data where hit_source in (5, 7, 8, 9)"


def tracked_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hits tracked by the site. Hits with a null source are neither tracked nor imported."""
    return Warehouse.at(spark, data_dir).hits.filter(is_tracked_hit())


TRACKED_HITS_SQL = "from hit_data where hit_source not in (5, 7, 8, 9)"


def shopping_intent_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return size chart, cart and wish list clicks using exact, prefix and substring patterns."""
    link_name = F.col("link_click_name")
    hits = Warehouse.at(spark, data_dir).hits
    return hits.filter(
        link_name.like("pdp_size chart")
        | is_cart_click()
        | link_name.like("%wish list%")
    )


SHOPPING_INTENT_CLICKS_SQL = """
from hit_data
where regexp_matches(link_click_name, '(?s)^pdp.size chart$|^pdp.add to cart|wish list')
"""


def recoverable_checkout_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use null checks to find abandoned checkout lines with a known visitor for cart recovery."""
    checkouts = Warehouse.at(spark, data_dir).checkouts
    return checkouts.filter(
        F.col("order_id").isNull() & F.col("visitor_key").isNotNull()
    )


RECOVERABLE_CHECKOUT_LINES_SQL = (
    "from checkout_lines where order_id is null and visitor_key is not null"
)


def hit_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each hit by the first matching condition. ``kind`` is null if none match."""
    kind = (
        F.when(is_cart_click(), "cart click")
        .when(F.col("link_click_name").isNotNull(), "other click")
        .when(F.col("post_evar43") != "", "test beacon")
    )
    return Warehouse.at(spark, data_dir).hits.select("hit_id", kind.alias("kind"))


HIT_KINDS_SQL = """
select hit_id, case when link_click_name like 'pdp_add to cart%' then 'cart click'
                    when link_click_name is not null then 'other click'
                    when post_evar43 <> '' then 'test beacon' end as kind
from hit_data
"""
