"""Attribution and conversion from searches and views to carts and orders, across all traffic."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.clock import MICROSECOND, WEEK, as_date, seconds_between
from clickloom.functions.events import (
    SEARCH_TEMPLATES,
    is_cart_click,
    is_order_line,
    is_product_page,
    is_search_page,
    is_search_referred_view,
    search_term,
)
from clickloom.functions.lists import clicked_product
from clickloom.functions.money import line_demand
from clickloom.functions.stats import sum_or_zero
from clickloom.operators.joins import skew_join, union_all
from clickloom.operators.ranges import with_window_totals
from clickloom.operators.sessions import flag_ordered_products
from clickloom.sources.scratch import materialize

VISITOR_PRODUCT_KEYS = ["visitor_key", "product"]
FUNNEL_STEPS = ("searched", "viewed", "carted", "ordered")


def cart_clicks(hits: DataFrame) -> DataFrame:
    """Return add-to-cart clicks with a non-null visitor and product. Keeps duplicates."""
    clicks = hits.filter(is_cart_click()).withColumn("product", clicked_product())
    return clicks.select(*VISITOR_PRODUCT_KEYS, "date_time", "hit_id").dropna(
        subset=VISITOR_PRODUCT_KEYS
    )


def linear_search_attribution(
    pageviews: DataFrame, checkouts: DataFrame, lookback: timedelta = WEEK
) -> DataFrame:
    """Attribute each order line equally to its product's search-referred views in ``lookback``.

    Credit is summed per search term; lines without such views are attributed to a null term. Two
    passes avoid joining every line to every view: the first counts the views preceding each line,
    and the second sums the shares of the lines following each view.
    """
    touchpoints = materialize(
        pageviews.filter(is_search_referred_view())
        .select(
            *VISITOR_PRODUCT_KEYS, "session_pageview_datetime", "previous_page_name"
        )
        .distinct()
        .transform(
            skew_join,
            checkouts.filter(is_order_line()).select(*VISITOR_PRODUCT_KEYS).distinct(),
            VISITOR_PRODUCT_KEYS,
            "semi",
        )
    )
    purchases = (
        checkouts.filter(is_order_line())
        .groupBy(*VISITOR_PRODUCT_KEYS, "order_datetime")
        .agg(
            F.count("*").cast("double").alias("lines"),
            sum_or_zero(line_demand()).cast("double").alias("demand"),
        )
    )
    purchases_with_counts = materialize(
        with_window_totals(
            purchases,
            touchpoints.withColumn("touches", F.lit(1)),
            VISITOR_PRODUCT_KEYS,
            start=F.col("order_datetime") - lookback,
            width=lookback,
            event_time="session_pageview_datetime",
            totals={"touches": F.sum},
        )
    )
    shares = purchases_with_counts.filter(F.col("touches").isNotNull()).withColumns(
        {name: F.col(name) / F.col("touches") for name in ("lines", "demand")}
    )
    touchpoint_credits = with_window_totals(
        touchpoints,
        shares,
        VISITOR_PRODUCT_KEYS,
        start=F.col("session_pageview_datetime") + MICROSECOND,
        width=lookback,
        event_time="order_datetime",
        totals={"lines": F.sum, "demand": F.sum},
    )
    attributed = touchpoint_credits.filter(F.col("lines").isNotNull()).select(
        search_term("previous_page_name").alias("search_term"), "lines", "demand"
    )
    unattributed = purchases_with_counts.filter(F.isnull("touches")).select(
        "lines", "demand"
    )
    return (
        attributed.unionByName(unattributed, allowMissingColumns=True)
        .groupBy("search_term")
        .agg(
            F.sum("lines").alias("credited_lines"),
            F.sum("demand").alias("credited_demand"),
        )
    )


def term_conversion(pageviews: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Count the sessions that searched for each term, clicked a result and purchased it."""
    search_events = pageviews.filter(is_search_page("page_name")).select(
        "session_key",
        search_term("page_name").alias("search_term"),
        F.lit(0).alias("step"),
    )
    views = flag_ordered_products(
        pageviews.filter(is_search_referred_view()), checkouts, "bought"
    )
    view_events = views.select(
        "session_key", search_term("previous_page_name"), 1 + F.col("bought")
    )
    return (
        search_events.union(view_events)
        .groupBy("session_key", "search_term")
        .agg(F.min("step").alias("entered"), F.max("step").alias("reached"))
        .filter(F.col("entered") == 0)
        .groupBy("search_term")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(F.col("reached") >= 1).alias("clicking_sessions"),
            F.count_if(F.col("reached") == 2).alias("buying_sessions"),
        )
        .withColumn("conversion_rate", F.col("buying_sessions") / F.col("sessions"))
    )


def daily_ordered_funnel(
    pageviews: DataFrame, hits: DataFrame, checkouts: DataFrame
) -> DataFrame:
    """Count daily visitors reaching each funnel step in sequence: search, view, cart and order.

    Events are deduplicated first, leaving at most one row per visitor, step and timestamp.
    """

    def select_events(df: DataFrame, time_column: str, step: Column) -> DataFrame:
        return df.select(
            "visitor_key", F.col(time_column).alias("time"), step.alias("step")
        ).dropna()

    page_step = F.when(F.col("page_template").isin(*SEARCH_TEMPLATES), 0).when(
        is_product_page(), 1
    )
    events = union_all(
        [
            select_events(pageviews, "session_pageview_datetime", page_step),
            select_events(hits.filter(is_cart_click()), "date_time", F.lit(2)),
            select_events(
                checkouts.filter(is_order_line()), "order_datetime", F.lit(3)
            ),
        ]
    )
    funnel = events.distinct().withColumn("event_date", as_date("time"))
    visitor_day_window = Window.partitionBy("visitor_key", "event_date")
    in_sequence = F.lit(True)
    for step_index, name in enumerate(FUNNEL_STEPS):
        candidate_time = F.when(
            (F.col("step") == step_index) & in_sequence, F.col("time")
        )
        funnel = funnel.withColumn(name, F.min(candidate_time).over(visitor_day_window))
        in_sequence = F.col("time") > F.col(name)
    return (
        funnel.filter((F.col("step") == 0) & (F.col("time") == F.col("searched")))
        .groupBy("event_date")
        .agg(
            *[F.count(name).alias(name) for name in FUNNEL_STEPS],
            F.median(seconds_between("searched", "ordered")).alias("median_seconds"),
        )
    )


def abandoned_carts(
    hits: DataFrame, checkouts: DataFrame, conversion_window: timedelta = WEEK
) -> DataFrame:
    """Return products not ordered within ``conversion_window`` of a visitor's last add-to-cart."""
    carts = (
        cart_clicks(hits)
        .distinct()
        .groupBy(*VISITOR_PRODUCT_KEYS)
        .agg(
            F.max("date_time").alias("last_cart_datetime"),
            F.count("*").alias("cart_clicks"),
        )
    )
    delay = F.col("order_datetime") - F.col("last_cart_datetime")
    checkout_outcomes = (
        skew_join(
            checkouts,
            carts,
            VISITOR_PRODUCT_KEYS,
            condition=(delay > timedelta(0)) & (delay <= conversion_window),
        )
        .groupBy(*VISITOR_PRODUCT_KEYS)
        .agg(F.bool_or(is_order_line()).alias("ordered"))
    )
    return (
        carts.join(checkout_outcomes, VISITOR_PRODUCT_KEYS, "left")
        .filter(~F.col("ordered").eqNullSafe(True))
        .select(*carts.columns, F.col("ordered").isNotNull().alias("reached_checkout"))
    )


def views_with_cart_clicks(
    views: DataFrame, clicks: DataFrame, conversion_window: timedelta
) -> DataFrame:
    """Return views followed by ``cart_clicks`` within ``conversion_window``.

    Adds the first click time and the click count. Both inputs must already be deduplicated.
    """
    click_metrics = clicks.selectExpr(
        "*", "date_time as first_cart_datetime", "1 as cart_clicks"
    )
    views_with_totals = with_window_totals(
        views,
        click_metrics,
        VISITOR_PRODUCT_KEYS,
        start=F.col("view_datetime") + MICROSECOND,
        width=conversion_window,
        event_time="date_time",
        totals={"first_cart_datetime": F.min, "cart_clicks": F.sum},
    )
    return views_with_totals.filter(F.col("cart_clicks").isNotNull())
