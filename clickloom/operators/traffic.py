"""Site traffic metrics: human and bot volume, navigation paths and visitor retention."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.clock import seconds_between, week_start
from clickloom.functions.events import PAGE_NUMBER
from clickloom.functions.stats import sum_or_zero
from clickloom.operators.joins import flag_matches, skew_join, union_all
from clickloom.operators.sequences import with_lags
from clickloom.operators.sessions import (
    get_bot_sessions,
    exclude_bots,
    flag_exits,
    flag_ordering_sessions,
)
from clickloom.sources.scratch import materialize

# A session longer than this many pages is sorted across several tasks.
PAGES_PER_CHUNK = 4096


def with_session_lags(
    pages: DataFrame, lags: Mapping[str, tuple[str, int]], *tiebreakers: str
) -> DataFrame:
    """Apply ``with_lags`` per session, ordered by page number and then ``tiebreakers``.

    A session's first chunk has no preceding rows, so a standard window is enough. Only the rare
    sessions that extend beyond it incur a second shuffle.
    """
    order = [PAGE_NUMBER, *tiebreakers]
    chunk = F.floor(F.col(PAGE_NUMBER) / PAGES_PER_CHUNK)
    in_first_chunk = F.col(PAGE_NUMBER) < PAGES_PER_CHUNK
    session_window = Window.partitionBy("session_key").orderBy(*order)
    first_chunk = pages.filter(in_first_chunk).withColumns(
        {name: F.lag(*lag).over(session_window) for name, lag in lags.items()}
    )
    long_sessions = materialize(
        pages.filter(~in_first_chunk).select("session_key").distinct()
    )
    if long_sessions.isEmpty():
        return first_chunk
    long_session_pages = skew_join(pages, long_sessions, ["session_key"], "left_semi")
    return first_chunk.unionByName(
        with_lags(long_session_pages, ["session_key"], chunk, order, lags).filter(
            ~in_first_chunk
        )
    )


def summarize_daily_traffic(pageviews: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count human and bot views, human sessions and human visitors per day and template."""
    group_keys = ["session_pageview_date_key", "page_template"]
    per_session = pageviews.groupBy(*group_keys, "session_key", "visitor_key").count()
    is_human = F.col("bot") == 0
    return (
        flag_matches(per_session, get_bot_sessions(sessions), ["session_key"], "bot")
        .groupBy(*group_keys)
        .agg(
            sum_or_zero(F.when(is_human, F.col("count"))).alias("human_views"),
            sum_or_zero(F.when(~is_human, F.col("count"))).alias("bot_views"),
            F.count_distinct(F.when(is_human, F.col("session_key"))).alias(
                "human_sessions"
            ),
            F.count_distinct(F.when(is_human, F.col("visitor_key"))).alias(
                "human_visitors"
            ),
        )
    )


def page_exit_rates(pageviews: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute session, exit and bounce counts and the exit rate per page."""
    pages = materialize(
        pageviews.select("session_key", PAGE_NUMBER, "page_name_key", "page_name")
    )
    bounces = (
        pages.groupBy("session_key")
        .agg((F.min(PAGE_NUMBER) == F.max(PAGE_NUMBER)).alias("single_page"))
        .filter("single_page")
    )
    valid_pages = pages.filter(F.col("page_name_key").isNotNull())
    # A string minimum needs a sort-based aggregate, so deduplicate first to keep its input small.
    # With a plain ``min`` the optimizer would remove the ``distinct`` as redundant.
    page_names = (
        valid_pages.select("page_name_key", "page_name")
        .distinct()
        .groupBy("page_name_key")
        .agg(F.min_by("page_name", "page_name").alias("page_name"))
    )
    rates = (
        valid_pages.select("session_key", "page_name_key")
        .distinct()
        .transform(flag_exits, sessions, "exited")
        .transform(flag_matches, bounces, ["session_key"], "bounced")
        .groupBy("page_name_key")
        .agg(
            F.count("*").alias("sessions"),
            F.sum("exited").alias("exit_sessions"),
            F.sum("bounced").alias("bounce_sessions"),
            F.avg("exited").alias("exit_rate"),
        )
    )
    return page_names.join(rates, "page_name_key")


def count_template_paths(pageviews: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Count occurrences, sessions and ordering sessions per path of three consecutive templates."""
    path_cols = ["first_template", "second_template", "third_template"]
    pages = (
        pageviews.filter(F.col("page_template").isNotNull())
        .groupBy("session_key", PAGE_NUMBER)
        .agg(F.min("page_template").alias("third_template"))
    )
    lags = {
        "first_template": ("third_template", 2),
        "second_template": ("third_template", 1),
    }
    return (
        with_session_lags(pages, lags)
        .filter(F.col("first_template").isNotNull())
        .groupBy("session_key", *path_cols)
        .count()
        .transform(flag_ordering_sessions, checkouts, "ordered")
        .groupBy(*path_cols)
        .agg(
            F.sum("count").alias("occurrences"),
            F.count("*").alias("sessions"),
            F.sum("ordered").alias("ordering_sessions"),
        )
    )


def compute_dwell_times(pageviews: DataFrame) -> DataFrame:
    """Compute the ``seconds`` between consecutive pages of a session, dropping negative values.

    Views with the same page number are deduplicated to the earliest one.
    """
    view = F.struct(
        F.col("session_pageview_datetime").alias("time"),
        F.isnull("page_template").alias("unknown"),
        "page_template",
    )
    pages = pageviews.groupBy("session_key", PAGE_NUMBER).agg(F.min(view).alias("view"))
    return (
        with_session_lags(pages, {"left": ("view", 1)})
        .select(
            "session_key",
            "left.page_template",
            seconds_between("left.time", "view.time").alias("seconds"),
        )
        .filter(F.col("seconds") >= 0)
    )


def compute_weekly_retention(sessions: DataFrame) -> DataFrame:
    """Compute weekly retention of human visitors, with cohorts defined by first active week."""
    weeks = (
        exclude_bots(sessions.filter(F.col("visitor_key").isNotNull()), sessions)
        .select("visitor_key", week_start("session_start_date").alias("week"))
        .distinct()
    )
    week_offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    cohort_size = F.max("visitors").over(Window.partitionBy("cohort_week"))
    return (
        weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("visitor_key"))
        )
        .groupBy("cohort_week", week_offset.alias("weeks_later"))
        .agg(F.count("*").alias("visitors"))
        .withColumn("retention", F.col("visitors") / cohort_size)
    )


def count_rolling_active_visitors(
    pageviews: DataFrame, spans: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count exact distinct visitors for every day over rolling windows of ``spans`` days.

    A visit keeps its visitor active until the span ends or the next visit, whichever is first.
    Each visitor-day emits +1 on its start date and -1 on its end date, and a running sum by date
    gives the counts, at a cost that does not grow with the span.
    """
    day = F.col("activity_date")
    visits = pageviews.select(
        "visitor_key", F.col("session_pageview_date").alias("activity_date")
    )
    next_visit = F.lead(day).over(Window.partitionBy("visitor_key").orderBy(day))
    # Span 0 marks the start date, which all spans share.
    boundary_dates = [
        day,
        *[F.least("next_visit", F.date_add(day, span)) for span in spans],
    ]
    changes = F.explode(F.map_from_arrays(F.lit([0, *spans]), F.array(*boundary_dates)))
    per_date = (
        visits.distinct()
        .withColumn("next_visit", next_visit)
        .select("visitor_key", changes.alias("span", "date"))
        .groupBy("date")
        .agg(
            F.bool_or(F.col("span") == 0).alias("has_views"),
            *[
                F.count(F.when(F.col("span") == span, F.col("visitor_key"))).alias(
                    f"span_{span}"
                )
                for span in (0, *spans)
            ],
        )
    )
    date_window = Window.orderBy("date")
    active_cols = {
        f"visitors_{span}d": F.sum(F.col("span_0") - F.col(f"span_{span}")).over(
            date_window
        )
        for span in spans
    }
    last_day = F.max(F.when(F.col("has_views"), F.col("date"))).over(
        Window.partitionBy()
    )
    valid_until = F.least(F.date_sub(F.lead("date").over(date_window), 1), last_day)
    return (
        per_date.withColumns({"holds_until": valid_until, **active_cols})
        .filter(F.col("date") <= F.col("holds_until"))
        .select(
            F.explode(F.sequence("date", "holds_until")).alias("activity_date"),
            *active_cols,
        )
    )


def sample_visitors(events: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Return all events for a ``fraction`` of visitors, hash-sampled consistently across tables."""
    num_buckets = 1_000_000
    bucket = F.pmod(F.xxhash64(F.lit(seed), "visitor_key"), F.lit(num_buckets))
    return events.filter(
        F.col("visitor_key").isNotNull() & (bucket < round(fraction * num_buckets))
    )


def count_rows_per_visitor(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per visitor in each of ``tables``, with one column per table name."""
    tagged = [
        df.select("visitor_key", F.lit(name).alias("table"))
        for name, df in tables.items()
    ]
    counts = [F.count_if(F.col("table") == name).alias(name) for name in tables]
    return union_all(tagged).groupBy("visitor_key").agg(*counts)
