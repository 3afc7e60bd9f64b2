"""Approximate aggregations using fixed-size sketches, where exact results need a large shuffle."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.operators.joins import with_fiscal_dates
from clickloom.operators.slots import DATE_KEY, explode_product_slots
from clickloom.operators.traffic import compute_dwell_times

# Sketches have 2 ** 13 registers, for a relative standard error of about 1.1%.
SKETCH_LG_K = 13
DWELL_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def build_daily_reach_sketches(pageviews: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the ``sessions`` shown each product on each day.

    Product lists are first rebalanced by day and page. Such lists share the same few products, so
    each task builds a few dense sketches instead of a sparse one for every product on the site.
    """
    product_lists = (
        pageviews.filter(F.col("product_list") != "")
        .select(DATE_KEY, "page_name_key", "session_key", "product_list")
        .hint("rebalance", DATE_KEY, "page_name_key")
    )
    sketch = F.hll_sketch_agg("session_key", SKETCH_LG_K).alias("sessions")
    return explode_product_slots(product_lists).groupBy(DATE_KEY, "product").agg(sketch)


def estimate_monthly_reach(sketches: DataFrame, calendar: DataFrame) -> DataFrame:
    """Merge daily reach sketches to estimate distinct sessions per fiscal month and product."""
    return (
        with_fiscal_dates(sketches, calendar, DATE_KEY)
        .groupBy("fiscal_year", "fiscal_month", "product")
        .agg(
            F.count("*").alias("days_shown"),
            F.hll_sketch_estimate(F.hll_union_agg("sessions")).alias(
                "sessions_estimate"
            ),
        )
    )


def find_frequent_products(
    pageviews: DataFrame, min_share: float = 0.005, shards: int = 64
) -> DataFrame:
    """Find products that fill at least ``min_share`` of all slots, using a frequent-items sketch.

    There are no false negatives, and counts are overestimated by less than a tenth of the
    threshold. Products are hash-partitioned into ``shards`` with one sketch each, to avoid merging
    all partial sketches in one task. Only a shard's top ``1 / min_share`` products can qualify.
    """
    k = math.ceil(1.25 / min_share)
    max_tracked = math.ceil(40 / min_share)
    top_k = F.call_function(
        "approx_top_k", F.col("product"), F.lit(k), F.lit(max_tracked)
    )
    return (
        explode_product_slots(pageviews.select("product_list"))
        .groupBy(F.pmod(F.xxhash64("product"), F.lit(shards)))
        .agg(top_k.alias("top"), F.count("*").alias("impressions"))
        .withColumn(
            "total_impressions", F.sum("impressions").over(Window.partitionBy())
        )
        .select(
            F.inline("top").alias("product", "impressions_estimate"),
            "total_impressions",
        )
        .filter(F.col("impressions_estimate") / F.col("total_impressions") >= min_share)
    )


def estimate_dwell_quantiles(pageviews: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate dwell time percentiles per template, with rank error at most ``1 / accuracy``."""
    quantiles = F.percentile_approx("seconds", list(DWELL_QUANTILES.values()), accuracy)
    estimates = [
        quantiles[index].alias(name) for index, name in enumerate(DWELL_QUANTILES)
    ]
    per_template = compute_dwell_times(pageviews).groupBy("page_template")
    return per_template.agg(F.count("*").alias("dwell_count"), *estimates)


def estimate_audience_overlap(searches: DataFrame, top_n: int = 20) -> DataFrame:
    """Estimate visitor union and intersection sizes for each pair of the most searched terms.

    Only ``top_n`` rows are broadcast, and only that many fixed-size theta sketches are compared.
    """
    term_visitors = searches.selectExpr(
        "navigation_search_term as term", "visitor_key"
    ).dropna()
    top_terms = (
        term_visitors.groupBy("term")
        .count()
        .orderBy(F.desc("count"), "term")
        .limit(top_n)
    )
    audiences = (
        term_visitors.join(F.broadcast(top_terms), "term", "left_semi")
        .groupBy("term")
        .agg(F.theta_sketch_agg("visitor_key", SKETCH_LG_K).alias("visitors"))
        .agg(F.sort_array(F.collect_list(F.struct("term", "visitors"))).alias("all"))
    )
    subsequent_audiences = F.slice("all", F.col("position") + 2, F.size("all"))
    union_sketch = F.theta_union("a.visitors", "b.visitors", SKETCH_LG_K)
    intersection_sketch = F.theta_intersection("a.visitors", "b.visitors")
    return (
        audiences.select("all", F.posexplode("all").alias("position", "a"))
        .select("a", F.explode(subsequent_audiences).alias("b"))
        .select(
            F.col("a.term").alias("term_a"),
            F.col("b.term").alias("term_b"),
            F.theta_sketch_estimate(union_sketch).alias("union_estimate"),
            F.theta_sketch_estimate(intersection_sketch).alias("shared_estimate"),
        )
    )
