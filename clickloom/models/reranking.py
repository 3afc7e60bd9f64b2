"""Rerank each search term's first results page by expected demand per examined impression."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.clock import start_of_day
from clickloom.functions.events import (
    PAGE_NUMBER,
    is_order_line,
    is_product_page,
    search_term,
)
from clickloom.models.position_bias import fit_attention
from clickloom.operators.joins import skew_join, union_all
from clickloom.operators.journeys import VISITOR_PRODUCT_KEYS, cart_clicks
from clickloom.operators.pricing import PRICE, is_effective_at
from clickloom.operators.sequences import top_n_per_group
from clickloom.operators.slots import SLOT, count_slot_clicks
from clickloom.settings import FIRST_PAGE, Grid
from clickloom.sources.scratch import materialize

# Number of pseudo-trials used to smooth each rate towards that of its parent group.
PRIOR_TRIALS = 20


def estimate_attractiveness(
    pageviews: DataFrame, searches: DataFrame, grid: Grid = FIRST_PAGE
) -> DataFrame:
    """Estimate P(click | examined) as ``click_chance`` per term and product, on default-sorted pages.

    Raw click-through rates have position bias, so impressions are weighted by their slot's
    examination probability. Sparse estimates shrink towards the product's rate across all terms.
    """
    default_sort_searches = (
        searches.filter(F.col("search_sort_type") == "default")
        .select(
            "session_key",
            PAGE_NUMBER,
            F.col("navigation_search_term").alias("search_term"),
        )
        .distinct()
    )
    views_with_terms = pageviews.withColumn("search_term", search_term("page_name"))
    result_pages = skew_join(
        views_with_terms,
        default_sort_searches,
        default_sort_searches.columns,
        "left_semi",
    )
    clicks = materialize(
        count_slot_clicks(result_pages, pageviews, ["search_term"], grid)
    )

    estimates = fit_attention(clicks, grid)
    examination_by_slot = {
        estimate.slot: estimate.examination for estimate in estimates
    }
    examination_probs = F.lit(
        [examination_by_slot.get(slot, 0.0) for slot in range(1, grid.slots + 1)]
    )
    total_examinations = sum(
        estimate.impressions * estimate.examination for estimate in estimates
    )
    site_rate = sum(estimate.clicked for estimate in estimates) / (
        total_examinations or 1
    )

    examinations = F.sum(F.col("impressions") * examination_probs[F.col(SLOT) - 1])
    product_rates = clicks.groupBy("product").agg(
        _smoothed_rate(F.sum("clicked"), examinations, F.lit(site_rate)).alias(
            "product_rate"
        )
    )
    term_stats = clicks.groupBy("search_term", "product").agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicked").alias("clicked"),
        (F.sum(F.col("impressions") * F.col(SLOT)) / F.sum("impressions")).alias(
            "mean_slot"
        ),
        examinations.alias("looks"),
    )
    click_prob = _smoothed_rate(F.col("clicked"), F.col("looks"), F.col("product_rate"))
    attractiveness = skew_join(term_stats, product_rates, ["product"]).withColumn(
        "click_chance", click_prob
    )
    return attractiveness.drop("looks", "product_rate")


def estimate_purchase_probabilities(
    pageviews: DataFrame, hits: DataFrame, checkouts: DataFrame
) -> DataFrame:
    """Count each product's viewers and the funnel steps they reached after their first view.

    ``carters`` counts viewers who clicked add-to-cart, and ``cart_buyers`` those who also ordered.
    ``direct_buyers`` counts viewers who ordered without an add-to-cart click.
    """
    steps = {
        "viewed": (pageviews.filter(is_product_page()), "session_pageview_datetime"),
        "carted": (cart_clicks(hits), "date_time"),
        "ordered": (checkouts.filter(is_order_line()), "order_datetime"),
    }
    events = union_all(
        df.select(
            *VISITOR_PRODUCT_KEYS,
            F.lit(step).alias("step"),
            F.col(time_column).alias("time")
        )
        for step, (df, time_column) in steps.items()
    )
    viewed_at, carted_at, ordered_at = (
        F.when(F.col("step") == step, F.col("time")) for step in steps
    )
    return (
        events.dropna()
        .groupBy(*VISITOR_PRODUCT_KEYS)
        .agg(
            F.min(viewed_at).alias("viewed"),
            (F.max(carted_at) > F.min(viewed_at)).eqNullSafe(True).alias("carted"),
            (F.max(ordered_at) > F.min(viewed_at)).alias("ordered"),
        )
        .filter(F.isnotnull("viewed"))
        .groupBy("product")
        .agg(
            F.count("*").alias("viewers"),
            F.count_if("carted").alias("carters"),
            F.count_if(F.col("ordered") & F.col("carted")).alias("cart_buyers"),
            F.count_if(F.col("ordered") & ~F.col("carted")).alias("direct_buyers"),
        )
    )


def traffic_cutoff(pageviews: DataFrame) -> Column:
    """Return the start of the day at the 99.9th percentile of page view dates.

    At least one view is always excluded, so a single outlier date cannot shift the cutoff.
    """
    daily_counts = pageviews.groupBy("session_pageview_date").count()
    remaining_views = F.sum("count").over(
        Window.orderBy(F.desc("session_pageview_date"))
    )
    max_outliers = F.ceil(F.sum("count").over(Window.partitionBy()) / 1000)
    eligible_days = daily_counts.withColumn(
        "busy", remaining_views > max_outliers
    ).filter("busy")
    return eligible_days.agg(start_of_day(F.max("session_pageview_date"))).scalar()


def current_prices(prices: DataFrame, as_of: Column) -> DataFrame:
    """Return each product's mean SKU ``price`` as of the given timestamp."""
    effective_prices = prices.withColumn("now", as_of).filter(
        is_effective_at(F.col("now")) & (F.col(PRICE) > 0)
    )
    sku_prices = effective_prices.select("product", "sku", PRICE).distinct()
    return sku_prices.groupBy("product").agg(F.avg(PRICE).cast("double").alias("price"))


def rerank(
    attractiveness: DataFrame,
    purchases: DataFrame,
    prices: DataFrame,
    grid: Grid = FIRST_PAGE,
) -> DataFrame:
    """Assign each term's slots by ``score``: click probability * order probability * price.

    Products without a current price score zero and rank last, ordered by attractiveness.
    """
    purchases = materialize(purchases)

    def estimate_rate(successes: str, trials: Column) -> Column:
        site_rate = purchases.agg(
            F.try_divide(F.sum(successes), F.sum(trials))
        ).scalar()
        return _smoothed_rate(*map(F.zeroifnull, (successes, trials, site_rate)))

    viewers = F.col("viewers")
    cart_visitors = F.col("carters")
    cart_order_prob = estimate_rate("carters", viewers) * estimate_rate(
        "cart_buyers", cart_visitors
    )
    direct_order_prob = (1 - estimate_rate("carters", viewers)) * estimate_rate(
        "direct_buyers", viewers - cart_visitors
    )
    scored = (
        skew_join(
            attractiveness,
            purchases.join(prices, "product", "full"),
            ["product"],
            "left",
        )
        .withColumn("order_chance", cart_order_prob + direct_order_prob)
        .withColumn("score", F.expr("click_chance * order_chance * zeroifnull(price)"))
    )
    sort_order = [
        F.round("score", 9).desc(),
        F.round("click_chance", 9).desc(),
        "product",
    ]
    return top_n_per_group(
        scored, ["search_term"], sort_order, grid.slots, "new_slot"
    ).select(
        "search_term",
        "new_slot",
        "product",
        "mean_slot",
        "impressions",
        "clicked",
        "click_chance",
        "order_chance",
        "price",
        "score",
    )


def _smoothed_rate(successes: Column, trials: Column, prior_rate: Column) -> Column:
    return F.least(
        (successes + PRIOR_TRIALS * prior_rate) / (trials + PRIOR_TRIALS), F.lit(1.0)
    )
