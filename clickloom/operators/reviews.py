"""Transformations for the course review dashboard: reviews, ratings, tags and attendance."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.clock import start_of_day
from clickloom.operators.joins import skew_join
from clickloom.settings import FIRST_ATTENDANCE_YEAR

REVIEW_ID = "sku_review_id"
TAG_DIMENSION_ID = "sku_review_tag_dimension_id"


@dataclass(frozen=True)
class Question:
    """A rating question. If ``anchors`` is unset, the scale's end labels come from the answers."""

    feature_id: str
    anchors: tuple[str, str] | None = None


# Question and tag dimension IDs used by the review form.
QUESTIONS = {
    "instructor": Question(
        "HowWouldYouRateYourInstructorguideForThisClassactivity", ("Poor", "Excellent")
    ),
    "skill": Question("WhatSkillLevelIsThisExperienceAppropriateFor"),
    "expectations": Question("DidThisExperienceMeetYourExpectations"),
    "location": Question("HowWouldYouRateYourCourseLocation", ("Poor", "Excellent")),
}
TAG_DIMENSIONS = {
    "pros": "Pros",
    "cons": "Cons",
    "why_attend": "WhyDidYouChooseToTakeAClassattendAnEvent",
}

# Booking system codes.
MARKET_SIZES = {1: "Small", 2: "Medium", 3: "Large", 4: "X-Large"}
SESSION_CANCELLED = 4
SEAT_HELD = 1
TRANSACTION_PAID = 1


def is_approved() -> Column:
    return F.col("moderation_status_desc") == "APPROVED"


def market_label() -> Column:
    """Return a course session's market name, falling back to its sponsoring store."""
    return F.coalesce("market_name", "sponsor_store_name")


def market_size() -> Column:
    """Return a session's market size label. Store-sponsored sessions are always small."""
    size = F.when(F.col("sponsor_store_name").isNotNull(), MARKET_SIZES[1])
    for code, name in MARKET_SIZES.items():
        size = size.when(F.col("marketsizeid") == code, name)
    return size


def recommendation_label() -> Column:
    flag = F.col("product_recommended_flag")
    return F.when(flag == 1, "True").when(flag == 0, "False")


def get_approved_reviews(
    reviews: DataFrame, courses: DataFrame, *extra_columns: str
) -> DataFrame:
    """Enrich approved reviews with session attributes and any ``extra_columns`` of ``courses``."""
    return skew_join(reviews.filter(is_approved()), courses, ["sku"]).select(
        REVIEW_ID,
        "start_date_key",
        "start_datetime",
        F.col("product").alias("courseid"),
        F.col("product_name").alias("course_name"),
        F.col("sku").alias("sessionid"),
        F.col("sku_name").alias("session_name"),
        "review_title",
        "review_text",
        "review_pre_class_additional_info_text",
        "review_class_change_suggestion_text",
        "review_rating_nbr",
        recommendation_label().alias("product_recommended_flag"),
        "review_class_instructor_feedback_text",
        F.col("review_deep_linked_url").alias("course_url"),
        F.col("program_name").alias("program"),
        "sponsor_store_id",
        "storenbr",
        "sponsor_store_name",
        "meeting_location_id",
        "meeting_location_name",
        "market_id",
        "market_name",
        market_label().alias("market_store_combo"),
        "marketsizeid",
        market_size().alias("market_size"),
        "district_id",
        "district_name",
        "program_type_code",
        "program_type_desc",
        *extra_columns,
    )


def aggregate_review_ratings(
    answers: DataFrame, questions: Mapping[str, Question] = QUESTIONS
) -> DataFrame:
    """Per rated review, each question's mean and a scale label such as ``Poor(1)-Excellent(5)``.

    The parts of a label may come from different answers; if one is missing, the label is null.
    """
    columns = []
    for name, question in questions.items():
        matches_question = F.col("feature_id") == question.feature_id
        if question.anchors:
            low, high = map(F.lit, question.anchors)
        else:
            low = F.min(F.when(matches_question, F.col("low_range_desc")))
            high = F.max(F.when(matches_question, F.col("high_range_desc")))
        scale_max = F.max(F.when(matches_question, F.col("rating_range"))).cast(
            "string"
        )
        label = F.concat(low, F.lit("(1)-"), high, F.lit("("), scale_max, F.lit(")"))
        mean = F.avg(F.when(matches_question, F.col("rating")))
        columns += [mean.alias(f"{name}_rating"), label.alias(f"{name}_rating_range")]
    return (
        answers.filter(F.col("feature_id").isNotNull()).groupBy(REVIEW_ID).agg(*columns)
    )


def aggregate_review_tags(
    answers: DataFrame,
    dimensions: Mapping[str, str] = TAG_DIMENSIONS,
    separator: str = "; ",
) -> DataFrame:
    """Concatenate each dimension's sorted tags per tagged review. Empty dimensions are null.

    Rows are deduplicated before ``collect_list``, so each group buffers only the tags it outputs.
    The same tag under two different SKUs is not a duplicate.
    """

    def concat_tags(dimension: str) -> Column:
        tags = F.collect_list(
            F.when(F.col(TAG_DIMENSION_ID) == dimension, F.col("tag_text"))
        )
        return F.when(F.size(tags) > 0, F.array_join(F.sort_array(tags), separator))

    return (
        answers.filter(
            F.col(TAG_DIMENSION_ID).isin(*dimensions.values())
            & F.col("tag_text").isNotNull()
        )
        .select(REVIEW_ID, TAG_DIMENSION_ID, "sku", "tag_text")
        .distinct()
        .groupBy(REVIEW_ID)
        .agg(
            *[
                concat_tags(dimension).alias(name)
                for name, dimension in dimensions.items()
            ]
        )
    )


def review_tags(
    reviews: DataFrame,
    answers: DataFrame,
    dimensions: Mapping[str, str] = TAG_DIMENSIONS,
) -> DataFrame:
    """Return the ``aggregate_review_tags`` columns for every review, including untagged ones."""
    return (
        reviews.select(REVIEW_ID)
        .distinct()
        .join(aggregate_review_tags(answers, dimensions), REVIEW_ID, "left")
    )


def with_attendance(
    courses: DataFrame,
    registrations: DataFrame,
    first_year: int = FIRST_ATTENDANCE_YEAR,
) -> DataFrame:
    """Add ``registration_count``, the number of distinct paid registrations with a held seat.

    It is null for sessions that have none, are cancelled or start before ``first_year``.
    """
    registration_counts = (
        registrations.filter(F.col("seatstatusid") == SEAT_HELD)
        .filter(F.col("transaction_statusid") == TRANSACTION_PAID)
        .groupBy("coursesessionid")
        .agg(F.count_distinct("registrationid").alias("registration_count"))
    )
    join_condition = (
        (F.col("sku") == F.col("coursesessionid"))
        & (F.col("start_datetime") >= start_of_day(F.lit(date(first_year, 1, 1))))
        & (F.col("statusid") != SESSION_CANCELLED)
    )
    return courses.join(registration_counts, join_condition, "left").drop(
        "coursesessionid"
    )


def get_attended_courses(courses: DataFrame, registrations: DataFrame) -> DataFrame:
    """Return the course sessions with a non-null ``registration_count``."""
    return with_attendance(courses, registrations).filter(
        F.col("registration_count").isNotNull()
    )


def review_dashboard(
    reviews: DataFrame,
    answers: DataFrame,
    courses: DataFrame,
    registrations: DataFrame,
    questions: Mapping[str, Question] = QUESTIONS,
    dimensions: Mapping[str, str] = TAG_DIMENSIONS,
    as_of: date | None = None,
    first_year: int = FIRST_ATTENDANCE_YEAR,
) -> DataFrame:
    """Build one wide row per approved course review, with ``as_of`` or today as ``refresh_date``.

    The narrow rating and tag tables are joined first, so long review text is shuffled only twice.
    """
    approved_reviews = get_approved_reviews(
        reviews,
        with_attendance(courses, registrations, first_year),
        "registration_count",
    )
    ratings = aggregate_review_ratings(answers, questions)
    tags = aggregate_review_tags(answers, dimensions)
    dashboard = skew_join(
        approved_reviews, ratings.join(tags, REVIEW_ID, "full"), [REVIEW_ID], "left"
    )
    return dashboard.select(
        (F.lit(as_of) if as_of else F.current_date()).alias("refresh_date"), "*"
    )
