"""Jobs for the course review dashboard, its intermediate stages and review summaries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators import review_insights, reviews
from clickloom.settings import FIRST_ATTENDANCE_YEAR
from clickloom.sources.warehouse import Warehouse


def build_dashboard(
    tables: Warehouse,
    as_of: date | None = None,
    first_year: int = FIRST_ATTENDANCE_YEAR,
) -> DataFrame:
    """Enrich each approved course review with its course, market, attendance, ratings and tags."""
    tables.require("sku_review", "review_answers", "course_sessions", "registrations")
    inputs = tables.reviews, tables.answers, tables.courses, tables.registrations
    return reviews.review_dashboard(*inputs, as_of=as_of, first_year=first_year)


def approved_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approved course reviews with their course, store and market labels."""
    tables = Warehouse.at(spark, data_dir)
    return reviews.get_approved_reviews(tables.reviews, tables.courses)


APPROVED = "(from sku_review where moderation_status_desc = 'APPROVED')"

LABELLED_COURSES = """(
    select *, coalesce(market_name, sponsor_store_name) as market_store_combo,
           map {1: 'Small', 2: 'Medium', 3: 'Large', 4: 'X-Large'}
               [if(sponsor_store_name is null, marketsizeid, 1)] as market_size
    from course_sessions)"""

APPROVED_REVIEWS_SQL = f"""
select sku_review_id, start_date_key, start_datetime, product as courseid,
       product_name as course_name, sku as sessionid, sku_name as session_name,
       review_title, review_text, review_pre_class_additional_info_text,
       review_class_change_suggestion_text, review_rating_nbr,
       map {{0: 'False', 1: 'True'}}[product_recommended_flag] as product_recommended_flag,
       review_class_instructor_feedback_text, review_deep_linked_url as course_url,
       program_name as program, sponsor_store_id, storenbr, sponsor_store_name,
       meeting_location_id, meeting_location_name, market_id, market_name, market_store_combo,
       marketsizeid, market_size, district_id, district_name, program_type_code, program_type_desc
from {APPROVED} join {LABELLED_COURSES} using (sku)
"""


def review_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per review with the mean rating and scale label for each of four questions."""
    return reviews.aggregate_review_ratings(Warehouse.at(spark, data_dir).answers)


REVIEW_RATINGS_SQL = """
with question(name, feature_id) as (values
    ('instructor', 'HowWouldYouRateYourInstructorguideForThisClassactivity'),
    ('skill', 'WhatSkillLevelIsThisExperienceAppropriateFor'),
    ('expectations', 'DidThisExperienceMeetYourExpectations'),
    ('location', 'HowWouldYouRateYourCourseLocation')
), answered as (
    select sku_review_id, name, avg(rating) as mean,
           if(name in ('instructor', 'location'),
              format('Poor(1)-Excellent({})', max(rating_range)),
              format('{}(1)-{}({})', min(low_range_desc), max(high_range_desc), max(rating_range))
           ) as scale
    from review_answers left join question using (feature_id)
    where feature_id is not null
    group by sku_review_id, name
)
from answered pivot (min(mean) as rating, min(scale) as rating_range
                     for name in ('instructor', 'skill', 'expectations', 'location'))
"""


def review_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each review's pros, cons and reasons for attending into three sorted lists."""
    tables = Warehouse.at(spark, data_dir)
    return reviews.review_tags(tables.reviews, tables.answers)


REVIEW_TAGS_SQL = """
with listed as (
    select sku_review_id, dimension, string_agg(tag_text, '; ' order by tag_text) as tags
    from (select distinct sku_review_id, sku_review_tag_dimension_id as dimension, sku, tag_text
          from review_answers)
    group by all
)
select sku_review_id,
       min(tags) filter (dimension = 'Pros') as pros,
       min(tags) filter (dimension = 'Cons') as cons,
       min(tags) filter (dimension = 'WhyDidYouChooseToTakeAClassattendAnEvent') as why_attend
from (select distinct sku_review_id from sku_review) left join listed using (sku_review_id)
group by all
"""


def course_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reserved, paid registrations for each non-cancelled course session since 2019."""
    tables = Warehouse.at(spark, data_dir)
    attended_courses = reviews.get_attended_courses(
        tables.courses, tables.registrations
    )
    return attended_courses.select(
        F.col("sku").alias("coursesessionid"), "registration_count"
    )


COURSE_ATTENDANCE_SQL = """
select coursesessionid, count(distinct registrationid) as registration_count
from registrations
where seatstatusid = 1 and transaction_statusid = 1 and coursesessionid in (
    select sku from course_sessions where year(start_datetime) >= 2019 and statusid <> 4)
group by all
"""


def review_dashboard(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return one denormalized row per approved course review, with the refresh date."""
    return build_dashboard(Warehouse.at(spark, data_dir), as_of)


REVIEW_DASHBOARD_SQL = f"""
select current_date as refresh_date, * exclude (coursesessionid)
from ({APPROVED_REVIEWS_SQL})
left join ({COURSE_ATTENDANCE_SQL}) on coursesessionid = sessionid
left join ({REVIEW_RATINGS_SQL}) using (sku_review_id)
left join ({REVIEW_TAGS_SQL}) using (sku_review_id)
"""


def market_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up review scores by market size and market, with subtotals and a grand total."""
    return review_insights.build_market_scorecard(approved_reviews(spark, data_dir))


MARKET_SCORECARD_SQL = f"""
select case grouping(market_size, market_store_combo)
           when 0 then 'market' when 1 then 'size' else 'total' end as level,
       market_size, market_store_combo,
       count(distinct sku_review_id) as reviews, count(distinct sessionid) as reviewed_sessions,
       avg(review_rating_nbr) as mean_rating,
       avg((product_recommended_flag = 'True')::int) as recommend_share
from (select distinct on (sku_review_id, sessionid, review_rating_nbr, product_recommended_flag) *
      from ({APPROVED_REVIEWS_SQL}))
group by rollup (market_size, market_store_combo)
"""


def course_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten courses per program by Bayesian average rating.

    Scores for courses with few reviews shrink toward the program mean.
    """
    return review_insights.rank_courses(approved_reviews(spark, data_dir))


COURSE_RANKING_SQL = f"""
with vote as (
    select *, avg(rating) over (partition by program) as program_mean
    from (select distinct program, courseid, sku_review_id, review_rating_nbr as rating
          from ({APPROVED_REVIEWS_SQL}))
    where courseid is not null and rating is not null
), course as (
    select program, courseid, count(*) as votes, avg(rating) as mean_rating,
           (sum(rating) + 10 * min(program_mean)) / (count(*) + 10) as score
    from vote group by all
)
select *, (row_number() over (partition by program
                              order by round(score, 9) desc, courseid))::int as course_rank
from course
qualify course_rank <= 10
"""


def tag_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and mean review rating of each pro and con tag."""
    tables = Warehouse.at(spark, data_dir)
    return review_insights.summarize_ratings_by_tag(tables.reviews, tables.answers)


TAG_RATING_PROFILE_SQL = f"""
with review as (
    select sku_review_id, max(review_rating_nbr) as rating
    from {APPROVED} where review_rating_nbr is not null group by all
), named as (
    select sku_review_tag_dimension_id as dimension, trim(lower(tag_text), ' ') as tag,
           list(distinct sku_review_id) as ids
    from review_answers semi join review using (sku_review_id)
    where dimension in ('Pros', 'Cons') and tag <> ''
    group by all
)
select dimension, tag, len(ids) as reviews, reviews / (select count(*) from review) as review_share,
       (select avg(rating) from review where sku_review_id in ids) as mean_rating,
       (select avg(rating) from review where sku_review_id not in ids) as mean_rating_without
from named
"""


def review_response_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approved reviews per attendee, by program and fiscal month."""
    tables = Warehouse.at(spark, data_dir)
    attended_courses = reviews.get_attended_courses(
        tables.courses, tables.registrations
    )
    return review_insights.response_rate(
        attended_courses, tables.reviews, tables.calendar
    )


REVIEW_RESPONSE_RATE_SQL = f"""
with attended as (
    select *, (select count(distinct sku_review_id) from {APPROVED} review
               where review.sku = coursesessionid) as written
    from course_sessions join ({COURSE_ATTENDANCE_SQL}) on coursesessionid = sku
)
select program_name, fiscal_year, fiscal_month, count(*) as attended_sessions,
       sum(registration_count)::bigint as attendees, sum(written)::bigint as reviews,
       count(*) filter (written = 0) as unreviewed_sessions, reviews / attendees as response_rate
from attended left join fiscal_calendar on date_key = start_date_key
group by program_name, fiscal_year, fiscal_month
"""
