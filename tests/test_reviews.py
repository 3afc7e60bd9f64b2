"""Tests for the review dashboard with hand-computed expected results."""

from datetime import date, datetime

from clickloom.operators.reviews import QUESTIONS
from clickloom.plans import reviews
from tests.rows import course, review
from tests.support import collect_sorted_rows


def rating(question, value, max_rating, low_label=None, high_label=None):
    return {
        "sku_review_id": 1,
        "feature_id": QUESTIONS[question].feature_id,
        "rating": value,
        "rating_range": max_rating,
        "low_range_desc": low_label,
        "high_range_desc": high_label,
    }


def tag(text, sku="1", dimension="Pros"):
    return dict(
        sku_review_id=1, sku=sku, sku_review_tag_dimension_id=dimension, tag_text=text
    )


def make_registration(registration_id, session_id, transaction_status_id=1):
    return {
        "registrationid": registration_id,
        "coursesessionid": session_id,
        "seatstatusid": 1,
        "transaction_statusid": transaction_status_id,
    }


def test_scale_label_can_combine_multiple_answers(spark, shop):
    answers = [
        rating("skill", 2, 5, "Easy", "Hard"),
        rating("skill", 7, 7, "Basic", "Expert"),
        rating("instructor", None, 5),
        rating("expectations", 3, 5, None, "Beyond"),
    ]
    ratings_df = reviews.review_ratings(spark, shop(review_answers=answers))
    assert collect_sorted_rows(ratings_df) == [
        (
            1,
            None,
            "Poor(1)-Excellent(5)",
            4.5,
            "Basic(1)-Hard(7)",
            3.0,
            None,
            None,
            None,
        )
    ]


def test_tags_are_deduplicated_per_sku(spark, shop):
    answers = [
        tag("fun"),
        tag("fun"),
        tag("fun", "2"),
        tag("clear"),
        tag("", dimension="Cons"),
    ]
    data_dir = shop(sku_review=[review(1), review(2)], review_answers=answers)
    tags_df = reviews.review_tags(spark, data_dir)
    assert collect_sorted_rows(tags_df) == [
        (1, "clear; fun; fun", "", None),
        (2, None, None, None),
    ]


def test_attendance_is_null_without_qualifying_registration(spark, shop):
    courses = [
        course("attended"),
        course("cancelled", statusid=4),
        course("old", start_datetime=datetime(2018, 12, 31, 23, 59)),
        course("unknown", statusid=None),
        course("unpaid"),
    ]
    skus = [row["sku"] for row in courses]
    data_dir = shop(
        course_sessions=courses,
        sku_review=[review(sku=sku) for sku in skus],
        registrations=[
            make_registration(1, sku, None if sku == "unpaid" else 1) for sku in skus
        ]
        * 2,
    )
    dashboard_df = reviews.review_dashboard(spark, data_dir)
    expected = [("attended", 1), *[(sku, None) for sku in skus[1:]]]
    assert (
        collect_sorted_rows(dashboard_df, "sessionid", "registration_count") == expected
    )


def test_sponsor_store_overrides_market_size_to_small(spark, shop):
    courses = [
        course("1", marketsizeid=4, market_name="North", sponsor_store_name="Harbour"),
        course("2", marketsizeid=4, market_name="North"),
        course("3", marketsizeid=5, sponsor_store_name="Harbour"),
        course("4", marketsizeid=5),
    ]
    data_dir = shop(
        course_sessions=courses, sku_review=[review(sku=row["sku"]) for row in courses]
    )
    approved_df = reviews.approved_reviews(spark, data_dir)
    assert collect_sorted_rows(
        approved_df, "sessionid", "market_store_combo", "market_size"
    ) == [
        ("1", "North", "Small"),
        ("2", "North", "X-Large"),
        ("3", "Harbour", "Small"),
        ("4", None, None),
    ]


def test_joining_answers_preserves_dashboard_row_count(spark, shop):
    excluded_reviews = [
        review(2, moderation_status_desc="approved"),
        review(3, sku="gear"),
    ]
    all_reviews = [review(), review(), *excluded_reviews]
    answers = [tag("fun"), tag("calm"), rating("skill", 2, 5), rating("skill", 4, 5)]
    data_dir = shop(
        course_sessions=[course()], sku_review=all_reviews, review_answers=answers
    )
    refresh_date = date(2021, 1, 2)
    dashboard_df = reviews.review_dashboard(spark, data_dir, as_of=refresh_date)
    assert len(dashboard_df.columns) == 43
    actual = collect_sorted_rows(dashboard_df, "refresh_date", "skill_rating", "pros")
    assert actual == [(refresh_date, 3.0, "calm; fun")] * 2
