"""Session-level operators: bot filtering, exit and order flags, and per-session aggregates."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.events import PAGE_NUMBER, is_order_line, is_product_page
from clickloom.functions.money import MONEY_TOTAL, line_cogs, line_demand
from clickloom.functions.stats import sum_or_zero
from clickloom.operators.joins import Join, flag_matches, skew_join
from clickloom.settings import Period


def get_bot_sessions(sessions: DataFrame, period: Period | None = None) -> DataFrame:
    """Return keys of sessions flagged as bots in any version, starting in ``period`` if given."""
    bots = sessions.filter(F.col("session_bot_flag") == 1)
    if period:
        bots = bots.filter(period.has_date("session_start_date"))
    return bots.select("session_key").distinct()


def exclude_bots(
    events: DataFrame,
    sessions: DataFrame,
    period: Period | None = None,
    join: Join = skew_join,
) -> DataFrame:
    """Drop the events of bot sessions. Unscored and unknown sessions count as human."""
    return join(
        events, get_bot_sessions(sessions, period), ["session_key"], "left_anti"
    )


def flag_exits(
    events: DataFrame,
    sessions: DataFrame,
    flag: str,
    period: Period | None = None,
    join: Join = skew_join,
) -> DataFrame:
    """Add ``flag``: 1 if the event's page is an exit page of its session, else 0.

    The match is by page, so every view of that page in the session is flagged, not only the last.
    """
    if period:
        sessions = sessions.filter(period.has_key("session_start_date_key"))
    exits = sessions.withColumnRenamed("exit_page_key", "page_name_key")
    return flag_matches(events, exits, ["session_key", "page_name_key"], flag, join)


def flag_ordering_sessions(
    events: DataFrame, checkouts: DataFrame, flag: str
) -> DataFrame:
    """Add ``flag``: 1 if the event's session placed an order, else 0."""
    return flag_matches(
        events, checkouts.filter(is_order_line()), ["session_key"], flag
    )


def flag_ordered_products(
    events: DataFrame, checkouts: DataFrame, flag: str
) -> DataFrame:
    """Add ``flag``: 1 if the event's session ordered the event's product, else 0."""
    return flag_matches(
        events, checkouts.filter(is_order_line()), ["session_key", "product"], flag
    )


def versions_to_histories(versions: DataFrame) -> DataFrame:
    """Convert each session version to the history schema expected by ``merge_histories``."""
    return versions.withColumns(
        {
            "first_load_datetime": F.col("load_datetime"),
            "ever_bot": F.col("session_bot_flag").eqNullSafe(1),
        }
    )


def merge_histories(histories: DataFrame) -> DataFrame:
    """Merge to one row per session with its latest values, first load time and ``ever_bot`` flag.

    The merge is order-independent and idempotent, so batches can be reordered or replayed.
    """
    agg_funcs = {"first_load_datetime": F.min, "ever_bot": F.bool_or}
    latest_value = partial(F.max_by, ord="load_datetime")
    agg_exprs = [
        agg_funcs.get(name, latest_value)(name).alias(name)
        for name in histories.columns
        if name != "session_key"
    ]
    return histories.groupBy("session_key").agg(*agg_exprs)


def session_facts(
    pageviews: DataFrame, searches: DataFrame, sessions: DataFrame, checkouts: DataFrame
) -> DataFrame:
    """Build one row per session in any input, with identity, time, entry, browsing and order facts.

    Each input is pre-aggregated by session, so a very long session cannot overload a task.
    """
    time_col = "session_pageview_datetime"
    is_order = is_order_line()
    pageview_agg = _aggregate_by_session(
        pageviews,
        F.least("session_start_date_key", "session_pageview_date_key"),
        start_datetime=F.min(time_col),
        end_datetime=F.max(time_col),
        entry_page_name=_first_page_value("page_name"),
        pages=F.count_distinct(PAGE_NUMBER),
        products_viewed=F.count_distinct(F.when(is_product_page(), F.col("product"))),
    )
    search_agg = _aggregate_by_session(
        searches,
        F.col("session_search_date_key"),
        device_type=_first_page_value("device_type"),
        searches=F.count_distinct(PAGE_NUMBER),
    )
    session_agg = _aggregate_by_session(
        sessions,
        F.col("session_start_date_key"),
        customer_key=F.max_by("customer_key", "load_datetime"),
        ever_bot=F.bool_or(F.col("session_bot_flag") == 1),
    )
    checkout_agg = _aggregate_by_session(
        checkouts,
        F.col("order_date_key"),
        orders=F.count_distinct("order_id"),
        demand=F.sum(F.when(is_order, line_demand())),
        cogs=F.sum(F.when(is_order, line_cogs())),
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        [pageview_agg, search_agg, session_agg, checkout_agg],
    )
    attribute_cols = [
        "start_datetime",
        "end_datetime",
        "entry_page_name",
        "device_type",
    ]
    count_cols = ["pages", "searches", "products_viewed", "orders"]
    return combined.groupBy("session_key").agg(
        *[
            F.min(name).alias(name)
            for name in ("date_key", "visitor_key", "customer_key")
        ],
        F.bool_or("ever_bot").eqNullSafe(True).alias("ever_bot"),
        *[F.min(name).alias(name) for name in attribute_cols],
        *[sum_or_zero(name).alias(name) for name in count_cols],
        *[
            sum_or_zero(name).cast(MONEY_TOTAL).alias(name)
            for name in ("demand", "cogs")
        ],
    )


def _aggregate_by_session(df: DataFrame, date_key: Column, **aggs: Column) -> DataFrame:
    aggs |= {"date_key": F.min(date_key), "visitor_key": F.min("visitor_key")}
    return df.groupBy("session_key").agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )


def _first_page_value(column: str) -> Column:
    """Return the minimum value at the lowest page number, preferring non-null values."""
    return F.min(F.struct(PAGE_NUMBER, F.isnull(column), column))[column]
