"""The steps of the experiment funnel: search, product view, cart and order.

Steps are joined by visitor, so a journey may span sessions. A search must occur at or after first
exposure; every later step must occur strictly after the previous one.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.clock import HOUR, time_block
from clickloom.functions.events import (
    PAGE_NUMBER,
    is_cart_click,
    is_order_line,
    is_search_page,
    is_search_referred_view,
    navigation_category,
    search_term,
)
from clickloom.functions.lists import clicked_product
from clickloom.functions.money import MONEY_TOTAL, line_cogs, line_demand
from clickloom.operators.joins import (
    MAX_SCANNED_NEEDLES,
    Join,
    join_contained,
    skew_join,
)
from clickloom.operators.sequences import top_n_per_group, with_row_number
from clickloom.operators.sessions import flag_exits
from clickloom.settings import Period

CreditMode = Literal["first", "all"]
MatchMode = Literal["substring", "token"]

_RESULTS_PAGE_KEYS = [
    "session_key",
    PAGE_NUMBER,
    "page_name_key",
    "search_page_num",
    "search_term",
]
_PRODUCT_PAGE_KEYS = ["visitor_key", "page_name", "pdp_product"]
_VIEW_DETAIL_COLUMNS = ["previous_page_name", "previous_page_name_key", "pdp_exit_flag"]
_SEARCH_COLUMNS = [
    "visitor_key",
    "session_start_date_key",
    "search_datetime",
    "search_page_num",
    "page_name",
    "page_name_key",
    "experience",
    "first_test_date_time",
    "device_type",
    "navigation_category_type",
    "prod_list",
]
_ORDER_COLUMNS = ["order_datetime", "order_date_key", "demand", "cogs"]
_OUTCOME_COLUMNS = [
    "pdp_product",
    "pdp_exit_flag",
    "atc_product",
    "ordered_product",
    "demand",
    "cogs",
]


def default_sort_searches(searches: DataFrame, period: Period) -> DataFrame:
    """Return distinct results pages that use the default sort order, with device and category."""
    return (
        searches.filter(period.has_key("session_search_date_key"))
        .filter(F.col("search_sort_type") == "default")
        .withColumnRenamed("navigation_search_term", "search_term")
        .withColumn("navigation_category_type", navigation_category())
        .select(*_RESULTS_PAGE_KEYS, "device_type", "navigation_category_type")
        .distinct()
    )


def exposed_searches(
    pageviews: DataFrame,
    searches: DataFrame,
    cohort: DataFrame,
    period: Period,
    join: Join = skew_join,
) -> DataFrame:
    """Return cohort visitors' page views of ``searches`` at or after exposure. Keeps duplicates.

    ``searches`` comes from ``default_sort_searches``, and any extra columns are passed through. It
    is the narrow side of the join, so session-level filters and flags are cheapest to apply there.

    The cohort is joined to the sessions first to avoid shuffling the long result lists by visitor.
    With a ``join`` that co-partitions by session, the lists are shuffled only once.
    """
    views = pageviews.filter(
        period.has_key("session_start_date_key") & is_search_page("page_name")
    ).select(
        "visitor_key",
        "session_key",
        PAGE_NUMBER,
        "page_name_key",
        "search_page_num",
        search_term("page_name").alias("search_term"),
        "session_start_date_key",
        F.col("session_pageview_datetime").alias("search_datetime"),
        "page_name",
        "page_url",
        F.replace("product_list", F.lit(";")).alias("prod_list"),
    )
    is_exposed = F.col("first_test_date_time") <= F.col("search_datetime")
    session_keys = ["session_key", "visitor_key"]
    cohort_sessions = skew_join(
        views.select(*session_keys).distinct(), cohort, ["visitor_key"]
    )
    exposed_views = join(
        join(views, searches, _RESULTS_PAGE_KEYS),
        cohort_sessions,
        session_keys,
        condition=is_exposed,
    )
    passthrough_columns = [
        column for column in searches.columns if column not in _RESULTS_PAGE_KEYS
    ]
    return exposed_views.select(
        *views.columns, "experience", "first_test_date_time", *passthrough_columns
    )


def referred_views(
    pageviews: DataFrame, sessions: DataFrame, period: Period
) -> DataFrame:
    """Return product views referred by a results page, with an exit flag. Keeps duplicates."""
    views = pageviews.filter(
        period.has_key("session_start_date_key") & is_search_referred_view()
    )
    return (
        flag_exits(views, sessions, "pdp_exit_flag", period)
        .withColumnRenamed("product", "pdp_product")
        .withColumnRenamed("session_pageview_datetime", "view_datetime")
        .select(*_PRODUCT_PAGE_KEYS, "view_datetime", *_VIEW_DETAIL_COLUMNS)
    )


def mark_carted(views: DataFrame, hits: DataFrame, period: Period) -> DataFrame:
    """Add ``atc_product``: the viewed product if the visitor later added it to the cart.

    Only the latest click per visitor and product matters, so each view joins to at most one row.
    """
    last_clicks = (
        hits.filter(period.has_key("date_key") & is_cart_click())
        .groupBy("visitor_key", clicked_product().alias("pdp_product"))
        .agg(F.max("date_time").alias("last_click"))
    )
    carted_product = F.when(
        F.col("last_click") > F.col("view_datetime"), F.col("pdp_product")
    )
    joined = skew_join(views, last_clicks, ["visitor_key", "pdp_product"], "left")
    return joined.select(*views.columns, carted_product.alias("atc_product"))


def view_to_cart(views: DataFrame, hits: DataFrame, period: Period) -> DataFrame:
    """Add ``atc_product`` to ``referred_views``, deduplicate and number the rows newest first."""
    marked_views = mark_carted(views, hits, period).select(
        "visitor_key",
        "view_datetime",
        "previous_page_name",
        "previous_page_name_key",
        "page_name",
        "pdp_product",
        "atc_product",
        "pdp_exit_flag",
    )
    keys = [*_PRODUCT_PAGE_KEYS, "atc_product"]
    descending_hour_bucket = -time_block("view_datetime", HOUR)
    return with_row_number(
        marked_views.distinct(),
        keys,
        descending_hour_bucket,
        _newest_first(),
        "recency",
    )


def last_views(views: DataFrame) -> DataFrame:
    """Return each visitor's latest view per product page, the only one eligible for attribution."""
    return top_n_per_group(views, _PRODUCT_PAGE_KEYS, _newest_first())


def order_value(checkouts: DataFrame, period: Period) -> DataFrame:
    """Sum demand and cost of goods per visitor, order time and product."""
    return (
        checkouts.filter(is_order_line() & period.has_key("order_date_key"))
        .withColumnRenamed("product", "ordered_product")
        .groupBy("visitor_key", "order_date_key", "order_datetime", "ordered_product")
        .agg(
            F.sum(line_demand()).cast(MONEY_TOTAL).alias("demand"),
            F.sum(line_cogs()).cast(MONEY_TOTAL).alias("cogs"),
        )
    )


def attribute_orders_to_views(
    views: DataFrame, orders: DataFrame, credit: CreditMode = "first"
) -> DataFrame:
    """Attribute the first subsequent order of a product, or all subsequent orders, to each view.

    Uses a reverse-chronological window over the union of views and orders instead of a join. The
    inputs come from ``last_views`` and ``order_value``, so each visitor and product has one view
    per page name and one order row per timestamp.
    """
    later_events_window = (
        Window.partitionBy("visitor_key", "pdp_product")
        .orderBy(
            F.coalesce("view_datetime", "order_datetime").desc(),
            F.isnull("view_datetime"),
        )
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    if credit == "first":
        next_order = F.min(
            F.when(F.isnull("view_datetime"), F.struct(*_ORDER_COLUMNS))
        ).over(later_events_window)
        value_columns = {"demand": next_order["demand"], "cogs": next_order["cogs"]}
    elif credit == "all":
        value_columns = {
            "demand": F.sum("demand").over(later_events_window),
            "cogs": F.sum("cogs").over(later_events_window),
        }
    else:
        raise ValueError(f"credit must be 'first' or 'all', not {credit!r}")
    valid_orders = orders.withColumnRenamed("ordered_product", "pdp_product").dropna(
        subset=["visitor_key", "pdp_product"]
    )
    ordered_product = F.when(
        F.count("order_datetime").over(later_events_window) > 0, F.col("pdp_product")
    )
    return (
        views.unionByName(valid_orders, allowMissingColumns=True)
        .withColumns({"ordered_product": ordered_product, **value_columns})
        .filter(F.col("view_datetime").isNotNull())
        .select(*views.columns, "ordered_product", *value_columns)
    )


def last_touch_search(
    searches: DataFrame,
    views: DataFrame,
    match: MatchMode = "substring",
    max_scanned: int = MAX_SCANNED_NEEDLES,
) -> DataFrame:
    """Attribute each viewed product to the latest prior search that referred and listed it.

    A product is attributed once per visitor, arm and device. A search with no matching view keeps
    one row with null outcomes; a search whose views are all attributed to later searches is
    dropped. With ``match="substring"``, product 123 matches a list containing 912345; ``"token"``
    requires the whole entry to match.
    """
    product_list, product = F.col("prod_list"), F.col("pdp_product")
    if match == "token":
        views = views.filter(~product.contains(","))
        product_list, product = (
            F.concat(F.lit(","), text, F.lit(",")) for text in (product_list, product)
        )
    elif match != "substring":
        raise ValueError(f"match must be 'substring' or 'token', not {match!r}")
    search_time = F.col("search_datetime")
    is_superseded = (search_time < F.col("outdone_until")).eqNullSafe(True)
    candidates = join_contained(
        searches.select(
            *_SEARCH_COLUMNS, "search_exit_flag", product_list.alias("listed")
        ),
        _select_candidate_views(views).withColumn("sought", product),
        ["visitor_key", "page_name_key"],
        text="listed",
        needle="sought",
        condition=(search_time < F.col("view_datetime")) & ~is_superseded,
        max_scanned=max_scanned,
    ).select(*_SEARCH_COLUMNS, *_OUTCOME_COLUMNS, "search_exit_flag")

    # An unmatched search is grouped only with its duplicates, so the ranking also deduplicates it.
    attribution_keys = ["visitor_key", "experience", "device_type", "pdp_product"]
    unmatched_key = F.when(
        F.isnull("pdp_product"), F.struct(*_SEARCH_COLUMNS, "search_exit_flag")
    )
    tiebreakers = [
        F.asc_nulls_last(column)
        for column in candidates.columns
        if column not in attribution_keys
    ]
    return top_n_per_group(
        candidates,
        [*attribution_keys, unmatched_key],
        [F.desc("search_datetime"), *tiebreakers],
    )


def _select_candidate_views(views: DataFrame) -> DataFrame:
    """Return the views eligible for attribution, keyed by their referring results page.

    A product viewed under several page names can match a search several times, in which case the
    outcome that sorts first is kept. ``outdone_until`` is the time of the latest higher-ranked
    view, and a view is only a candidate for searches at or after that time. Each search therefore
    matches at most one view per product.
    """
    higher_ranked_window = (
        Window.partitionBy("visitor_key", "pdp_product", "previous_page_name_key")
        .orderBy(*map(F.asc_nulls_last, _OUTCOME_COLUMNS[1:]), F.desc("view_datetime"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return views.select(
        "visitor_key",
        F.col("previous_page_name_key").alias("page_name_key"),
        "view_datetime",
        *_OUTCOME_COLUMNS,
        F.max("view_datetime").over(higher_ranked_window).alias("outdone_until"),
    ).filter(
        F.isnull("outdone_until") | (F.col("outdone_until") < F.col("view_datetime"))
    )


def visitor_scorecard(
    attributed_searches: DataFrame, impacted_visitors: DataFrame
) -> DataFrame:
    """Aggregate the output of ``last_touch_search`` per visitor, arm, device and category.

    A product is attributed once per visitor, arm and device, so distinct counts are unnecessary.
    """
    group_keys = [
        "visitor_key",
        "experience",
        "device_type",
        "navigation_category_type",
    ]
    metrics = {
        "pdp_count": F.count("pdp_product"),
        "atc_count": F.count("atc_product"),
        "ordered_product_count": F.count("ordered_product"),
        "exit_count": F.sum("search_exit_flag"),
        "pdp_exit_count": F.sum("pdp_exit_flag"),
        "demand": F.sum("demand"),
        "cogs": F.sum("cogs"),
    }
    totals = attributed_searches.groupBy(*group_keys).agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    # Both sides have only a few rows per visitor, so the join cannot be skewed.
    flagged = totals.join(
        impacted_visitors.withColumn("impacted", F.lit(1)), "visitor_key", "left"
    )
    impact_flag = F.zeroifnull("impacted").alias("top_two_rows_impact_flag")
    return flagged.select(*group_keys, impact_flag, *metrics)


def _newest_first() -> list[Column]:
    return [F.desc("view_datetime"), *map(F.asc_nulls_last, _VIEW_DETAIL_COLUMNS)]
