"""Summaries of course reviews by market, course, tag and program."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.stats import sum_or_zero
from clickloom.operators.joins import skew_join, with_fiscal_dates
from clickloom.operators.reviews import (
    TAG_DIMENSION_ID,
    REVIEW_ID,
    TAG_DIMENSIONS,
    is_approved,
)
from clickloom.operators.sequences import top_n_per_group


def get_overall_ratings(reviews: DataFrame) -> DataFrame:
    """Return the maximum rating of each approved, rated review as ``overall_rating``."""
    return (
        reviews.filter(is_approved() & F.col("review_rating_nbr").isNotNull())
        .groupBy(REVIEW_ID)
        .agg(F.max("review_rating_nbr").alias("overall_rating"))
    )


def build_market_scorecard(approved_reviews: DataFrame) -> DataFrame:
    """Aggregate the output of ``get_approved_reviews`` by market, by market size and overall.

    The ``level`` column identifies each row's aggregation level.
    """
    size, market = "market_size", "market_store_combo"
    ratings = approved_reviews.select(
        size,
        market,
        REVIEW_ID,
        "sessionid",
        "review_rating_nbr",
        "product_recommended_flag",
    ).distinct()
    metrics = [
        F.count_distinct(REVIEW_ID).alias("reviews"),
        F.count_distinct("sessionid").alias("reviewed_sessions"),
        F.avg("review_rating_nbr").alias("mean_rating"),
        F.avg((F.col("product_recommended_flag") == "True").cast("int")).alias(
            "recommend_share"
        ),
    ]
    level = F.when(F.grouping(market) == 0, "market").otherwise("size").alias("level")
    subtotals = ratings.groupingSets([[size, market], [size]], size, market).agg(
        level, *metrics
    )
    # Spark's rollup omits the grand total on empty input; a global aggregate always returns a row.
    null_string = F.lit(None).cast("string")
    labels = [
        F.lit("total").alias("level"),
        null_string.alias(size),
        null_string.alias(market),
    ]
    grand_total = ratings.agg(*labels, *metrics)
    return grand_total.unionByName(subtotals)


def rank_courses(
    approved_reviews: DataFrame, top_n: int = 10, prior_weight: int = 10
) -> DataFrame:
    """Return each program's ``top_n`` courses by Bayesian average rating.

    Each course's score is smoothed with ``prior_weight`` pseudo-ratings at the program mean.
    """
    courses = (
        approved_reviews.select("program", "courseid", REVIEW_ID, "review_rating_nbr")
        .filter(F.col("courseid").isNotNull() & F.col("review_rating_nbr").isNotNull())
        .distinct()
        .groupBy("program", "courseid")
        .agg(F.count("*").alias("votes"), F.sum("review_rating_nbr").alias("points"))
    )
    programs = courses.groupBy("program").agg(
        (F.sum("points") / F.sum("votes")).alias("prior")
    )
    rating_sum = F.col("points")
    rating_count = F.col("votes")
    scored_courses = skew_join(courses, programs, ["program"], nulls_match=True).select(
        "program",
        "courseid",
        "votes",
        (rating_sum / rating_count).alias("mean_rating"),
        (
            (rating_sum + prior_weight * F.col("prior")) / (rating_count + prior_weight)
        ).alias("score"),
    )
    rank_order = [F.round("score", 9).desc(), "courseid"]
    return top_n_per_group(
        scored_courses, ["program"], rank_order, top_n, "course_rank"
    )


def summarize_ratings_by_tag(reviews: DataFrame, answers: DataFrame) -> DataFrame:
    """For each pro or con tag, compute its review count and the mean rating with and without it."""
    ratings = get_overall_ratings(reviews)
    totals = [F.count("*").alias("reviews"), F.sum("overall_rating").alias("points")]
    global_totals = ratings.agg(F.struct(*totals)).scalar()
    tags = (
        answers.filter(
            F.col(TAG_DIMENSION_ID).isin(TAG_DIMENSIONS["pros"], TAG_DIMENSIONS["cons"])
        )
        .withColumn("tag", F.trim(F.lower("tag_text")))
        .select(REVIEW_ID, F.col(TAG_DIMENSION_ID).alias("dimension"), "tag")
        .filter(F.col("tag") != "")
        .distinct()
    )
    rating_count = F.col("reviews")
    rating_sum = F.col("points")
    global_count = F.col("everyone.reviews")
    global_sum = F.col("everyone.points")
    return (
        skew_join(tags, ratings, [REVIEW_ID])
        .groupBy("dimension", "tag")
        .agg(*totals)
        .withColumn("everyone", global_totals)
        .select(
            "dimension",
            "tag",
            "reviews",
            (rating_count / global_count).alias("review_share"),
            (rating_sum / rating_count).alias("mean_rating"),
            F.try_divide(global_sum - rating_sum, global_count - rating_count).alias(
                "mean_rating_without"
            ),
        )
    )


def response_rate(
    attended_courses: DataFrame, reviews: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute approved reviews per attendee by program and fiscal month.

    ``attended_courses`` is the output of ``get_attended_courses``.
    """
    review_counts = (
        reviews.filter(is_approved())
        .groupBy("sku")
        .agg(F.count_distinct(REVIEW_ID).alias("written"))
    )
    return (
        with_fiscal_dates(
            attended_courses.join(review_counts, "sku", "left"),
            calendar,
            "start_date_key",
            "left",
        )
        .groupBy("program_name", "fiscal_year", "fiscal_month")
        .agg(
            F.count("*").alias("attended_sessions"),
            F.sum("registration_count").alias("attendees"),
            sum_or_zero("written").alias("reviews"),
            F.count_if(F.isnull("written")).alias("unreviewed_sessions"),
        )
        .withColumn("response_rate", F.col("reviews") / F.col("attendees"))
    )
