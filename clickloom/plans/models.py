"""Model training jobs, tested against brute-force results or on held-out data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.clock import start_of_day
from clickloom.models import (
    classifiers,
    markov,
    position_bias,
    recommendations,
    regressions,
    reranking,
    segments,
    uplift,
)
from clickloom.operators.slots import DATE_KEY, count_slot_clicks
from clickloom.plans.readouts import build_outcomes
from clickloom.settings import AVAILABILITY_TEST, Experiment
from clickloom.sources.warehouse import Warehouse


def bot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict bot probability for held-out and unlabeled sessions from browsing behavior."""
    tables = Warehouse.at(spark, data_dir)
    return classifiers.bot_scores(tables.pageviews, tables.sessions)


def order_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict order probability for each held-out session from its first three page views."""
    tables = Warehouse.at(spark, data_dir)
    return classifiers.order_scores(tables.pageviews, tables.checkouts)


def review_recommend_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict recommendation probability for held-out and unlabeled reviews from their text."""
    return classifiers.recommend_scores(Warehouse.at(spark, data_dir).reviews)


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster visitors into five segments by session, page, product and order activity."""
    tables = Warehouse.at(spark, data_dir)
    return segments.segment_visitors(
        segments.visitor_activity(tables.pageviews, tables.checkouts)
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff_date_key: int = 20201014
) -> DataFrame:
    """Recommend ten unseen products per visitor, training on views before ``cutoff_date_key``."""
    pageviews = Warehouse.at(spark, data_dir).pageviews
    return recommendations.recommend_products(
        pageviews.filter(F.col(DATE_KEY) < cutoff_date_key)
    )


def slot_position_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the position bias of each result slot, controlling for product attractiveness."""
    pageviews = Warehouse.at(spark, data_dir).pageviews
    return position_bias.position_bias(count_slot_clicks(pageviews, pageviews))


def search_reranker(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Rerank each search term's first page of results by expected demand per examination.

    Uses prices effective at the start of ``as_of``, by default the last day with significant
    traffic.
    """
    tables = Warehouse.at(spark, data_dir)
    purchase_probs = reranking.estimate_purchase_probabilities(
        tables.pageviews, tables.hits, tables.checkouts
    )
    as_of_timestamp = (
        start_of_day(F.lit(as_of))
        if as_of
        else reranking.traffic_cutoff(tables.pageviews)
    )
    prices = reranking.current_prices(tables.prices, as_of_timestamp)
    attractiveness = reranking.estimate_attractiveness(
        tables.pageviews, tables.searches
    )
    return reranking.rerank(attractiveness, purchase_probs, prices)


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute orders to page templates using Markov chain removal effects."""
    tables = Warehouse.at(spark, data_dir)
    return markov.removal_effects(
        markov.count_transitions(tables.pageviews, tables.checkouts)
    )


def experiment_uplift_model(
    spark: SparkSession, data_dir: str, experiment: Experiment = AVAILABILITY_TEST
) -> DataFrame:
    """Estimate the test arm's demand uplift per exposed visitor, with a rollout recommendation."""
    tables = Warehouse.at(spark, data_dir)
    history = (tables.pageviews, tables.searches, tables.checkouts)
    visitors = uplift.add_covariates(
        build_outcomes(tables, experiment), *history, experiment.period
    )
    return uplift.estimate_uplift(visitors)


def rating_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the overall rating on instructor, skill level, expectations and location ratings."""
    tables = Warehouse.at(spark, data_dir)
    return regressions.rating_drivers(tables.reviews, tables.answers)


def price_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each product's daily conversion rate on its log price."""
    tables = Warehouse.at(spark, data_dir)
    return regressions.price_sensitivity(
        tables.pageviews, tables.checkouts, tables.prices
    )


PRICE_SENSITIVITY_SQL = """
with daily as (
    select product, session_pageview_date as day, count(distinct session_key) as v,
           count(distinct session_key) filter (order_id is not null) as c
    from session_pageview left join checkout_lines using (session_key, product)
    group by all
), priced as (
    select product, day, v, c, ln(min(current_corp_price)) as x
    from daily join sku_price using (product)
    where current_corp_price > 0 and day between eff_start_datetime and eff_end_datetime
    group by all
)
select product, count(distinct day) as day_count, count(*) as viewing_sessions,
       avg(c / v) as conversion_rate, round(regr_slope(c / v, x), 9) as slope,
       round(regr_intercept(c / v, x), 9) as intercept
from (select *, unnest(range(v)) as once_per_session from priced)
group by product
having count(distinct x) > 1
"""
