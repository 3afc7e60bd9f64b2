"""Search term analytics: top terms, zero-result searches and query reformulations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.events import PAGE_NUMBER
from clickloom.functions.text import normalize_search_term
from clickloom.operators.joins import skew_join, with_fiscal_dates
from clickloom.operators.sequences import top_n_per_group
from clickloom.operators.traffic import with_session_lags
from clickloom.sources.scratch import materialize


def get_typed_searches(searches: DataFrame) -> DataFrame:
    """Return ``results`` and ``failed`` per session, page and normalized user-entered ``term``."""
    result_count = F.col("user_search_results_returned_count")
    return (
        searches.filter(F.col("user_search_term").isNotNull())
        .groupBy(
            "session_key",
            PAGE_NUMBER,
            normalize_search_term("user_search_term").alias("term"),
        )
        .agg(
            F.max(result_count).alias("results"),
            F.bool_or(result_count == 0).alias("failed"),
        )
        .filter(F.col("term") != "")
    )


def find_zero_result_terms(searches: DataFrame) -> DataFrame:
    """Count failed searches and sessions for user-entered terms that ever returned no results."""
    failed_session = F.when(F.col("failed"), F.col("session_key"))
    return (
        get_typed_searches(searches)
        .groupBy("term")
        .agg(
            F.count("*").alias("searches"),
            F.count_if("failed").alias("failed_searches"),
            F.count_distinct(failed_session).alias("failed_sessions"),
        )
        .filter(F.col("failed_searches") > 0)
        .withColumn("failure_rate", F.col("failed_searches") / F.col("searches"))
    )


def reformulations(searches: DataFrame) -> DataFrame:
    """Count consecutive pairs of different user-entered terms and their zero-result recoveries."""
    lags = {"from_term": ("term", 1), "from_results": ("results", 1)}
    is_recovery = (F.col("from_results") == 0) & (F.col("results") > 0)
    pairs = (
        with_session_lags(get_typed_searches(searches), lags, "term")
        .filter(F.col("from_term") != F.col("term"))
        .groupBy("from_term", F.col("term").alias("to_term"))
        .agg(
            F.count("*").alias("reformulations"),
            F.count_if(is_recovery).alias("rescued"),
        )
        .transform(materialize)
    )
    totals = pairs.groupBy("from_term").agg(F.sum("reformulations").alias("total"))
    share = (F.col("reformulations") / F.col("total")).alias("from_share")
    return skew_join(pairs, totals, ["from_term"]).select(*pairs.columns, share)


def top_terms_by_week(
    searches: DataFrame, calendar: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each fiscal week's top terms by session count, with the previous week's count."""
    week_keys = ["fiscal_year", "fiscal_week"]
    numbered = calendar.withColumn(
        "week_number", F.dense_rank().over(Window.orderBy(*week_keys))
    )
    prev_week = (
        Window.partitionBy("search_term").orderBy("week_number").rangeBetween(-1, -1)
    )
    weekly = (
        searches.filter(F.col("navigation_search_term").isNotNull())
        .transform(with_fiscal_dates, numbered, "session_search_date_key")
        .groupBy(
            *week_keys,
            "week_number",
            F.col("navigation_search_term").alias("search_term")
        )
        .agg(F.count_distinct("session_key").alias("sessions"))
        .withColumn(
            "previous_sessions", F.coalesce(F.max("sessions").over(prev_week), F.lit(0))
        )
    )
    ranked = top_n_per_group(
        weekly, week_keys, [F.desc("sessions"), "search_term"], top_n, "term_rank"
    )
    return ranked.select(
        *week_keys, "search_term", "sessions", "term_rank", "previous_sessions"
    )
