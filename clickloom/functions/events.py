"""Column expressions that classify events such as searches, cart clicks and orders."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickloom.functions import ColumnOrName, as_column
from clickloom.functions.text import field

PAGE_NUMBER = "clickstream_visit_page_num"

# Search results page templates, and hit sources that mark data imported from other systems.
SEARCH_TEMPLATES = ("nav_search", "user_search")
IMPORTED_SOURCES = (5, 7, 8, 9)


def _like_prefix(text: ColumnOrName, prefix: str) -> Column:
    """Match ``LIKE 'prefix%'``, leaving ``_`` as a wildcard because trackers vary the separator.

    Parquet cannot evaluate wildcards, so the literal prefix is also tested for predicate pushdown.
    """
    text = as_column(text)
    return text.startswith(prefix.partition("_")[0]) & text.like(f"{prefix}%")


def is_search_page(page_name: ColumnOrName) -> Column:
    return _like_prefix(page_name, "nav_search") | _like_prefix(
        page_name, "user_search"
    )


def search_term(page_name: ColumnOrName) -> Column:
    """The term in a name like ``nav_search:results:tents``; empty if there is none."""
    return field(page_name, ":", 3)


def is_product_page() -> Column:
    return F.col("page_template") == "prod_page"


def is_search_referred_view() -> Column:
    return is_product_page() & is_search_page("previous_page_name")


def is_first_results_page(*templates: str) -> Column:
    matches_template = F.col("page_template").isin(*(templates or SEARCH_TEMPLATES))
    return matches_template & (F.col("search_page_num") == 1)


def is_cart_click() -> Column:
    return _like_prefix("link_click_name", "pdp_add to cart")


def is_order_line() -> Column:
    """Check that a checkout line has an order ID; lines without one are abandoned checkouts."""
    return F.col("order_id").isNotNull()


def is_included_hit() -> Column:
    return F.col("exclude_hit") <= 0


def is_tracked_hit(imported_sources: tuple[int, ...] = IMPORTED_SOURCES) -> Column:
    return ~F.col("hit_source").isin(*imported_sources)


def navigation_category(
    refinement: ColumnOrName = "search_refinement_type",
    page_name: ColumnOrName = "page_name",
    category: ColumnOrName = "navigation_category_type",
) -> Column:
    """Return a search's stored category, with overrides for deals facets and deals searches."""
    return (
        F.when(as_column(refinement) == "deals", "Deals Facet")
        .when(as_column(page_name).contains("deals"), "Deals Search")
        .otherwise(as_column(category))
    )
