"""Extract searches, product lists and slot impressions from the first results page."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.events import (
    PAGE_NUMBER,
    is_first_results_page,
    is_product_page,
)
from clickloom.functions.lists import entry_product, grid_column, grid_row, list_entries
from clickloom.operators.joins import flag_matches, skew_join
from clickloom.operators.sequences import top_n_per_group
from clickloom.settings import FIRST_PAGE, Grid, Period

SLOT = "search_slot_number"
DATE_KEY = "session_pageview_date_key"
DATE = "session_pageview_date"


def get_first_searches(
    searches: DataFrame,
    period: Period,
    templates: Sequence[str] = ("nav_search",),
    categories: Sequence[str] = ("cat",),
) -> DataFrame:
    """Return the earliest page number and count of unrefined first-page searches.

    Searches are grouped by session, day, template, term and page. The term is the navigation term
    on ``nav_search`` pages and the user-entered term on any other template.
    """
    is_nav = F.col("page_template") == "nav_search"
    term = F.when(is_nav, F.col("navigation_search_term")).otherwise(
        F.col("user_search_term")
    )
    return (
        searches.filter(
            period.has_key("session_search_date_key")
            & is_first_results_page(*templates)
            & F.col("navigation_category_type").isin(*categories)
            & (F.col("search_refinement_type") == "")
            & (F.col("user_search_results_returned_count") > 0)
        )
        .groupBy(
            "session_key",
            "session_search_date_key",
            F.col("page_template").alias("search_type"),
            term.alias("search_term"),
            "page_name_key",
        )
        .agg(
            F.count_distinct(PAGE_NUMBER).alias("count_times"),
            F.min(PAGE_NUMBER).alias("first_time"),
        )
    )


def get_first_pages(
    pageviews: DataFrame, first_searches: DataFrame, period: Period
) -> DataFrame:
    """Return page views matching ``get_first_searches``, without exploding or deduplicating."""
    join_keys = ["session_key", PAGE_NUMBER, DATE_KEY, "page_name_key"]
    views = pageviews.filter(
        period.has_key("session_start_date_key") & period.has_key(DATE_KEY)
    )
    searches = first_searches.withColumnsRenamed(
        {"first_time": PAGE_NUMBER, "session_search_date_key": DATE_KEY}
    )
    return skew_join(views, searches, join_keys).select(
        "session_key",
        PAGE_NUMBER,
        DATE_KEY,
        DATE,
        "page_name_key",
        "search_type",
        "search_term",
        "product_list",
    )


def explode_slots(pages: DataFrame, max_slots: int | None = None) -> DataFrame:
    """Explode ``product_list`` into one row per entry, with its ``product`` and slot number.

    An entry without a product id keeps its slot, with an empty product.
    """
    entries = F.posexplode(list_entries("product_list", max_slots)).alias(
        "_index", "_entry"
    )
    page_cols = [column for column in pages.columns if column != "product"]
    # Spark does not infer this filter, which keeps pages without a list out of upstream shuffles.
    pages_with_list = pages.filter(F.col("product_list").isNotNull())
    return pages_with_list.select("*", entries).select(
        *page_cols,
        entry_product("_entry").alias("product"),
        (F.col("_index") + 1).alias(SLOT),
    )


def explode_product_slots(pages: DataFrame, max_slots: int | None = None) -> DataFrame:
    """Apply ``explode_slots`` and drop entries without a product id."""
    return explode_slots(pages, max_slots).filter(F.col("product") != "")


def build_slot_impressions(pages: DataFrame, grid: Grid = FIRST_PAGE) -> DataFrame:
    """Return one row per slot of each page, with its grid row and column."""
    return (
        explode_slots(pages, grid.slots)
        .drop("product_list")
        .withColumns(
            {"row_id": grid_row(SLOT, grid), "column_id": grid_column(SLOT, grid)}
        )
    )


def number_slots_by_offset(pages: DataFrame, grid: Grid = FIRST_PAGE) -> DataFrame:
    """Number slots by each id's first offset in the list string, making duplicates adjacent."""
    page_keys = ["session_key", PAGE_NUMBER, DATE_KEY, "page_name_key", "search_term"]
    entries = explode_slots(pages).select(
        *page_keys,
        "product",
        F.col(SLOT).alias("list_position"),
        F.position("product", "product_list").alias("offset"),
    )
    ranked = top_n_per_group(
        entries, page_keys, ["offset", "list_position", "product"], grid.slots, SLOT
    )
    return ranked.select(*page_keys, SLOT, "product", "list_position")


def count_slot_clicks(
    result_pages: DataFrame,
    pageviews: DataFrame,
    by: Sequence[str] = (),
    grid: Grid = FIRST_PAGE,
) -> DataFrame:
    """Count first-page impressions and clicks in ``result_pages`` per slot, product and ``by``.

    An impression is clicked if the session's next page is a view of its product. There is nearly
    always at most one such product, so it is joined before the list is exploded and impressions
    are counted without being shuffled. Only pages followed by several products keep their session
    key, for a second join.
    """
    page_keys = ["session_key", PAGE_NUMBER]
    product_views = (
        pageviews.filter(is_product_page() & F.col("product").isNotNull())
        .select(
            "session_key",
            F.try_subtract(PAGE_NUMBER, F.lit(1)).alias(PAGE_NUMBER),
            "product",
        )
        .distinct()
    )
    next_page = product_views.groupBy(*page_keys).agg(
        F.min("product").alias("opened"), (F.count("*") > 1).alias("several")
    )
    page_cols = dict.fromkeys([*page_keys, "page_template", "product_list", *by])
    pages = result_pages.filter(is_first_results_page()).select(*page_cols).distinct()
    group_keys = [*by, SLOT, "product"]
    counts = (
        explode_product_slots(
            skew_join(pages, next_page, page_keys, "left"), grid.slots
        )
        .groupBy(
            *group_keys,
            *[F.when(F.col("several"), F.col(k)).alias(k) for k in page_keys],
        )
        .agg(
            F.count("*").alias("impressions"),
            F.count_if(F.col("product") == F.col("opened")).alias("clicked"),
        )
    )
    click_count = F.greatest("clicked", F.col("impressions") * F.col("among_several"))
    return (
        flag_matches(counts, product_views, [*page_keys, "product"], "among_several")
        .groupBy(*group_keys)
        .agg(
            F.sum("impressions").alias("impressions"),
            F.sum(click_count).alias("clicked"),
        )
    )


def compute_click_through_rate(
    pageviews: DataFrame, grid: Grid = FIRST_PAGE
) -> DataFrame:
    """Compute the click-through rate per results template and slot."""
    return (
        count_slot_clicks(pageviews, pageviews, ["page_template"], grid)
        .groupBy("page_template", SLOT)
        .agg(
            F.sum("impressions").alias("impressions"), F.sum("clicked").alias("clicked")
        )
        .withColumn("click_rate", F.col("clicked") / F.col("impressions"))
    )


def compute_top_rows_churn(
    pageviews: DataFrame, max_slots: int = 2 * FIRST_PAGE.columns
) -> DataFrame:
    """Compare each category page's most viewed top rows per day with its previous observed day."""
    top_ids = F.array_join(
        F.transform(list_entries("product_list", max_slots), entry_product), ","
    )
    counts = (
        pageviews.filter(is_first_results_page("nav_search"))
        .filter(F.col("page_name").isNotNull() & (F.col("product_list") != ""))
        .groupBy("page_name", DATE, top_ids.alias("top_products"))
        .agg(F.count_distinct("session_key").alias("sessions"))
    )
    daily_top = top_n_per_group(
        counts, ["page_name", DATE], [F.desc("sessions"), "top_products"]
    )
    page_window = Window.partitionBy("page_name").orderBy(DATE)
    curr = F.split("top_products", ",")
    prev = F.split("previous_top", ",")
    unchanged_slots = F.zip_with(
        curr, prev, lambda a, b: F.when((a == b) & (a != ""), a)
    )
    return daily_top.withColumn(
        "previous_top", F.lag("top_products").over(page_window)
    ).select(
        "page_name",
        DATE,
        "top_products",
        F.lag(DATE).over(page_window).alias("previous_date"),
        F.array_size(F.array_compact(unchanged_slots)).alias("same_slots"),
        F.array_size(F.array_remove(F.array_intersect(curr, prev), "")).alias(
            "shared_products"
        ),
    )
