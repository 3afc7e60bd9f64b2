"""String, numeric and date expression recipes, noting where Spark differs from warehouse SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.clock import as_date, start_of_day
from clickloom.functions.lists import clicked_product, list_entries
from clickloom.functions.money import line_cogs, line_demand
from clickloom.functions.text import field, portable_key
from clickloom.operators.pricing import PRICE, START
from clickloom.operators.reviews import REVIEW_ID
from clickloom.sources.schemas import MONEY
from clickloom.sources.warehouse import Warehouse


def page_name_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the section and term from each page name. Missing fields are empty, not null."""
    page_names = Warehouse.at(spark, data_dir).pageviews.select("page_name").distinct()
    return page_names.withColumns(
        {"section": field("page_name", ":", 1), "term": field("page_name", ":", 3)}
    )


PAGE_NAME_PARTS_SQL = """
select distinct page_name, split_part(page_name, ':', 1) as section,
       split_part(page_name, ':', 3) as term
from session_pageview
"""


def result_list_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views by product list size. Splitting preserves empty entries."""
    size = F.array_size(list_entries("product_list")).alias("entries")
    pageviews = Warehouse.at(spark, data_dir).pageviews
    return pageviews.groupBy(size).agg(F.count("*").alias("views"))


RESULT_LIST_SIZES_SQL = """
select len(string_split(product_list, ','))::int as entries, count(*) as views
from session_pageview group by all
"""


def readable_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches per term after replacing hyphens with spaces.

    ``replace`` matches a literal string, not a regex.
    """
    term = F.replace("navigation_search_term", F.lit("-"), F.lit(" ")).alias("term")
    searches = Warehouse.at(spark, data_dir).searches
    return searches.groupBy(term).agg(F.count("*").alias("searches"))


READABLE_TERMS_SQL = """
select replace(navigation_search_term, '-', ' ') as term, count(*) as searches
from session_search group by all
"""


def clicks_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count link clicks per product ID, which is ``product_list`` without its first character."""
    clicks = Warehouse.at(spark, data_dir).hits.filter(
        F.col("link_click_name").isNotNull()
    )
    return clicks.groupBy(clicked_product().alias("product")).agg(
        F.count("*").alias("clicks")
    )


CLICKS_PER_PRODUCT_SQL = """
select product_list[2:] as product, count(*) as clicks
from hit_data where link_click_name is not null group by all
"""


def review_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each review in characters, not bytes."""
    reviews = Warehouse.at(spark, data_dir).reviews
    return reviews.select(REVIEW_ID, F.length("review_text").alias("characters"))


REVIEW_LENGTHS_SQL = (
    "select sku_review_id, length(review_text)::int as characters from sku_review"
)


def typed_term_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user searches per navigation term, and those containing it as a literal substring."""
    contains_term = F.col("user_search_term").contains(F.col("navigation_search_term"))
    per_term = Warehouse.at(spark, data_dir).searches.groupBy("navigation_search_term")
    return per_term.agg(
        F.count("user_search_term").alias("typed"),
        F.count_if(contains_term).alias("verbatim"),
    )


TYPED_TERM_MATCHES_SQL = """
select navigation_search_term, count(user_search_term) as typed,
       count(*) filter (contains(user_search_term, navigation_search_term)) as verbatim
from session_search group by all
"""


def store_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each course session's store as ``name (number)``.

    Like SQL ``||``, ``concat`` propagates nulls.
    """
    store_number = F.col("storenbr").cast("string")
    label = F.concat("sponsor_store_name", F.lit(" ("), store_number, F.lit(")"))
    return Warehouse.at(spark, data_dir).courses.select("sku", label.alias("store"))


STORE_LABELS_SQL = "select sku, sponsor_store_name || ' (' || storenbr || ')' as store from course_sessions"


def price_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each price to a string. Decimal scale is preserved, so 10.90 keeps its trailing zero."""
    price_str = F.col(PRICE).cast(MONEY).cast("string").alias("price_tag")
    return Warehouse.at(spark, data_dir).prices.select("sku", START, price_str)


PRICE_TAGS_SQL = "select sku, eff_start_datetime, current_corp_price::varchar as price_tag from sku_price"


def click_lists_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each hit's product list as a JSON array. A string cast would omit the quotes."""
    entries_json = F.to_json(list_entries("product_list")).alias("entries")
    return Warehouse.at(spark, data_dir).hits.select("hit_id", entries_json)


CLICK_LISTS_AS_JSON_SQL = "select hit_id, to_json(string_split(product_list, ','))::varchar as entries from hit_data"


def overnight_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each session start date, count the page views on later dates. All casts are explicit."""
    start_date = F.try_to_date(
        F.col("session_start_date_key").cast("string"), "yyyyMMdd"
    )
    is_overnight = F.col("session_pageview_datetime") >= start_of_day(
        F.date_add(start_date, 1)
    )
    per_day = Warehouse.at(spark, data_dir).pageviews.groupBy(
        start_date.alias("started")
    )
    return per_day.agg(F.sum(is_overnight.cast("int")).alias("overnight_views"))


OVERNIGHT_VIEWS_SQL = """
select started, count(*) filter (session_pageview_datetime >= started + 1) as overnight_views
from (select *, strptime(session_start_date_key::varchar, '%Y%m%d')::date as started
      from session_pageview)
group by all
"""


def session_bot_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session version's bot flag, replacing nulls with 0."""
    flag = F.coalesce("session_bot_flag", F.lit(0)).alias("bot_flag")
    sessions = Warehouse.at(spark, data_dir).sessions
    return sessions.select("session_key", "load_datetime", flag)


SESSION_BOT_FLAGS_SQL = """
select session_key, load_datetime, coalesce(session_bot_flag, 0) as bot_flag from session_customer
"""


def line_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each checkout line's exact margin, or null if price, cost or quantity is null."""
    margin = (line_demand() - line_cogs()).alias("margin")
    return Warehouse.at(spark, data_dir).checkouts.select("order_id", "sku", margin)


LINE_MARGINS_SQL = """
select order_id, sku,
       (enterprise_demand_net_amt - customer_demand_cogs_amt) * customer_demand_line_qty as margin
from checkout_lines
"""


def keyed_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each hit's cookie ID into a surrogate key.

    Spark's 32-bit ``hash`` is too collision-prone to use as a key.
    """
    hits = Warehouse.at(spark, data_dir).hits
    return hits.select("hit_id", portable_key("visitor_id").alias("portable_key"))


KEYED_HITS_SQL = "select hit_id, ('0x' || left(md5(visitor_id), 15))::bigint as portable_key from hit_data"


def courses_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count course sessions by program and calendar year."""
    courses = Warehouse.at(spark, data_dir).courses
    grouped = courses.groupBy(
        "program_name", F.year("start_datetime").alias("start_year")
    )
    return grouped.agg(F.count("*").alias("sessions"))


COURSES_PER_YEAR_SQL = """
select program_name, year(start_datetime)::int as start_year, count(*) as sessions
from course_sessions group by all
"""


def past_course_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag course sessions that began before today. ``current_date`` is evaluated once per query."""
    is_past = (as_date("start_datetime") < F.current_date()).alias("is_past")
    return Warehouse.at(spark, data_dir).courses.select("sku", is_past)


PAST_COURSE_SESSIONS_SQL = (
    "select sku, start_datetime::date < current_date as is_past from course_sessions"
)
