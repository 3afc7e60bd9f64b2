"""Weekly reports on the first results page, built from ``slots.get_first_pages``."""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions import ColumnOrName
from clickloom.functions.events import is_order_line
from clickloom.functions.lists import grid_column, grid_row
from clickloom.functions.money import PRICE_ENDINGS
from clickloom.functions.stats import sum_or_zero
from clickloom.operators.joins import (
    Join,
    flag_matches,
    per_key,
    skew_join,
    with_fiscal_dates,
)
from clickloom.operators.pricing import (
    PRICE_MIX_COLUMNS,
    PRODUCT_DAY_KEYS,
    get_effective_prices,
    compute_price_mix,
)
from clickloom.operators.slots import DATE_KEY, SLOT, explode_slots
from clickloom.settings import FIRST_PAGE, Grid, Period
from clickloom.sources.scratch import materialize, release

Weight = Literal["impression", "day"]

_SEARCH = ["search_type", "search_term"]
_PLACEMENT = ["fiscal_week", "fiscal_month", *_SEARCH, "product", SLOT]
_DAY_AND_PRODUCT = [DATE_KEY, "product"]
_SITE_TOTALS = ["sessions_pdp", "sessions_convert"]

REPORT_KEY = [*_PLACEMENT, *PRICE_MIX_COLUMNS]
REPORT_FIGURES = ["searches", *_SITE_TOTALS]


def count_product_day_sessions(
    pageviews: DataFrame, checkouts: DataFrame, period: Period
) -> DataFrame:
    """Count viewing sessions (on any template) and ordering sessions per product and day."""

    def select_events(events: DataFrame, date_key: str, ordered: bool) -> DataFrame:
        return events.filter(
            period.has_key(date_key) & F.col("product").isNotNull()
        ).select(
            "product",
            F.col(date_key).alias("date_key"),
            "session_key",
            F.lit(ordered).alias("ordered"),
        )

    return (
        select_events(pageviews, DATE_KEY, ordered=False)
        .union(
            select_events(
                checkouts.filter(is_order_line()), "order_date_key", ordered=True
            )
        )
        .distinct()
        .groupBy("product", "date_key")
        .agg(
            F.count_if(~F.col("ordered")).alias("sessions_pdp"),
            F.count_if("ordered").alias("sessions_convert"),
        )
    )


def count_impressions(
    pages: DataFrame, by: Sequence[ColumnOrName] = (), grid: Grid = FIRST_PAGE
) -> DataFrame:
    """Count ``impressions`` per product-day and ``by``.

    Pages for the same term and day list mostly the same products. Rebalancing before the explode
    lets each task pre-aggregate before the shuffle; a skewed term is split across several tasks.
    """
    rebalanced = pages.hint("rebalance", DATE_KEY, "search_term")
    impressions = explode_slots(rebalanced, grid.slots)
    return impressions.groupBy(*PRODUCT_DAY_KEYS, *by).agg(
        F.count("*").alias("impressions")
    )


def slot_performance(
    pages: DataFrame,
    prices: DataFrame,
    site_sessions: DataFrame,
    calendar: DataFrame,
    period: Period,
    grid: Grid = FIRST_PAGE,
    weight: Weight = "impression",
    endings: Mapping[str, str] = PRICE_ENDINGS,
) -> DataFrame:
    """Report searches, price mix and site-wide sessions per fiscal week, term, product and slot.

    The price mix is part of the key, so a price change splits a week. Impressions without a price
    or a calendar day are dropped. ``site_sessions`` comes from ``count_product_day_sessions``; its
    metrics are added once per impression, or once per day with ``weight="day"``.

    ``searches`` counts distinct sessions, which would normally require joining every impression.
    A session that searched a term only once has at most one impression in any report row, so those
    sessions are simply summed. Only the few that repeated a term keep their session key.

    Each step from price lookup to aggregation is independent per product, so they use ``per_key``.
    """
    if weight == "impression":
        totals = [
            sum_or_zero(F.col(name) * F.col("impressions")) for name in _SITE_TOTALS
        ]
    elif weight == "day":
        daily_totals = F.collect_set(F.struct(DATE_KEY, *_SITE_TOTALS))
        zero = F.lit(0).cast("bigint")
        totals = [
            F.aggregate(
                daily_totals[name], zero, lambda acc, x: acc + F.coalesce(x, zero)
            )
            for name in _SITE_TOTALS
        ]
    else:
        raise ValueError(f"weight must be 'impression' or 'day', not {weight!r}")

    pages = materialize(pages)
    session_search_keys = ["session_key", *_SEARCH]
    repeat_searches = (
        pages.groupBy(*session_search_keys)
        .count()
        .filter(F.col("count") > 1)
        .select(*session_search_keys, F.col("session_key").alias("repeater"))
    )
    flagged = skew_join(
        pages, repeat_searches, session_search_keys, "left", nulls_match=True
    )
    impression_counts = materialize(
        count_impressions(flagged, [*_SEARCH, SLOT, "repeater"], grid)
    )
    release(pages)

    def build_report(predicate: Column, join: Join) -> DataFrame:
        counts = impression_counts.filter(predicate)
        daily_prices = get_effective_prices(
            counts, prices.filter(predicate), period, endings, join
        )
        sessions = site_sessions.filter(predicate).withColumnRenamed(
            "date_key", DATE_KEY
        )
        product_days = compute_price_mix(daily_prices).join(
            sessions, _DAY_AND_PRODUCT, "left"
        )
        fiscal_product_days = with_fiscal_dates(product_days, calendar, DATE_KEY)
        priced_counts = join(counts, fiscal_product_days, ["product", DATE_KEY])
        single_search_count = sum_or_zero(
            F.when(F.isnull("repeater"), F.col("impressions"))
        )
        return priced_counts.groupBy(*REPORT_KEY).agg(
            (single_search_count + F.count_distinct("repeater")).alias("searches"),
            *[total.alias(name) for total, name in zip(totals, _SITE_TOTALS)],
        )

    report = per_key(
        build_report,
        impression_counts.select("product").union(prices.select("product")),
        "product",
    )
    grid_cols = [
        grid_row(SLOT, grid).alias("row_id"),
        grid_column(SLOT, grid).alias("column_id"),
    ]
    return report.select(*_PLACEMENT, *grid_cols, *PRICE_MIX_COLUMNS, *REPORT_FIGURES)


def with_change_type(report: DataFrame, previous_report: DataFrame) -> DataFrame:
    """Add ``change_type``: inserted, updated or unchanged relative to ``previous_report``."""
    metrics = F.struct(*REPORT_FIGURES)
    previous_metrics = previous_report.select(*REPORT_KEY, metrics.alias("before"))
    change_type = (
        F.when(F.isnull("before"), "inserted")
        .when(F.col("before") == metrics, "unchanged")
        .otherwise("updated")
    )
    joined = skew_join(report, previous_metrics, REPORT_KEY, "left", nulls_match=True)
    return joined.select(*report.columns, change_type.alias("change_type"))


def count_dropped_impressions(
    pages: DataFrame,
    prices: DataFrame,
    calendar: DataFrame,
    period: Period,
    grid: Grid = FIRST_PAGE,
) -> DataFrame:
    """Count the impressions that ``slot_performance`` drops, per product and reason."""
    pages = materialize(pages)
    counts = materialize(count_impressions(pages, grid=grid))
    daily_prices = get_effective_prices(counts, prices, period)
    flagged = (
        with_fiscal_dates(
            counts.select(*_DAY_AND_PRODUCT).distinct(), calendar, DATE_KEY, "left"
        )
        .transform(flag_matches, prices, ["product"], "known")
        .transform(flag_matches, daily_prices, _DAY_AND_PRODUCT, "priced")
    )
    reason = (
        F.when(F.isnull("fiscal_week"), "no_calendar_day")
        .when(F.col("known") == 0, "unknown_product")
        .when(F.col("priced") == 0, "no_price_in_force")
    )
    dropped_keys = flagged.select(*_DAY_AND_PRODUCT, reason.alias("reason")).dropna(
        subset="reason"
    )
    return (
        skew_join(explode_slots(pages, grid.slots), dropped_keys, _DAY_AND_PRODUCT)
        .groupBy("product", "reason")
        .agg(
            F.count("*").alias("impressions"),
            F.count_distinct("session_key").alias("sessions"),
            F.min(DATE_KEY).alias("first_date_key"),
            F.max(DATE_KEY).alias("last_date_key"),
        )
    )


def compute_price_class_exposure(
    pages: DataFrame,
    prices: DataFrame,
    calendar: DataFrame,
    period: Period,
    grid: Grid = FIRST_PAGE,
) -> DataFrame:
    """Compute the share of priced impressions with a SKU in each class, by fiscal week and row."""
    counts = materialize(
        count_impressions(pages, [grid_row(SLOT, grid).alias("row_id")], grid)
    )
    price_classes = (
        get_effective_prices(counts, prices, period)
        .groupBy(*_DAY_AND_PRODUCT)
        .agg(F.collect_set("price_type").alias("classes"))
    )
    # Each impression also counts once under a null class, which yields the shares' denominator.
    class_or_total = F.explode(F.array_append("classes", F.lit(None).cast("string")))
    week_row_keys = ["fiscal_year", "fiscal_week", "row_id"]
    total_impressions = F.max("impressions").over(Window.partitionBy(*week_row_keys))
    return (
        skew_join(
            with_fiscal_dates(counts, calendar, DATE_KEY),
            price_classes,
            _DAY_AND_PRODUCT,
        )
        .withColumn("price_type", class_or_total)
        .groupBy(*week_row_keys, "price_type")
        .agg(
            F.sum("impressions").alias("impressions"),
            F.count_distinct("product").alias("products"),
        )
        .withColumn("impression_share", F.col("impressions") / total_impressions)
        .filter(F.col("price_type").isNotNull())
    )
