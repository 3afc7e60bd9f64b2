"""Price history auditing, compaction and markdown detection."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.clock import WEEK, time_block
from clickloom.functions.events import is_order_line
from clickloom.functions.stats import sum_or_zero
from clickloom.operators.pricing import END, PRICE, START
from clickloom.operators.ranges import with_window_totals
from clickloom.operators.sequences import with_lags, with_preceding_max
from clickloom.sources.scratch import materialize

# End timestamps are inclusive, so a period starting this long after another ends is contiguous.
ADJACENCY_TOLERANCE = timedelta(seconds=1)


def audit_price_history(prices: DataFrame) -> DataFrame:
    """Count each SKU's distinct periods that are open-ended, reversed, overlapping or after a gap."""
    is_valid = F.col(END) >= F.col(START)
    periods = with_preceding_max(
        prices.select("sku", START, END, PRICE).distinct(),
        keys=["sku"],
        chunk=time_block(START, WEEK),
        order=[START, END],
        value=F.when(is_valid, F.col(END)),
        name="covered_until",
    )
    gap = F.col(START) - F.col("covered_until")
    return periods.groupBy("sku").agg(
        F.count("*").alias("period_count"),
        F.count_if(F.isnull(END)).alias("open_count"),
        F.count_if(~is_valid).alias("reversed_count"),
        F.count_if(is_valid & (gap <= timedelta(0))).alias("overlap_count"),
        F.count_if(is_valid & (gap > ADJACENCY_TOLERANCE)).alias("gap_count"),
        F.count_if(F.isnull(PRICE)).alias("null_price_count"),
    )


def merge_price_periods(prices: DataFrame) -> DataFrame:
    """Merge overlapping or contiguous periods that have the same SKU and price."""
    keys = ["sku", PRICE]
    order = [START, END]
    week = time_block(START, WEEK)
    periods = (
        prices.filter(F.col(PRICE).isNotNull() & (F.col(END) >= F.col(START)))
        .select(*keys, START, END)
        .distinct()
    )
    is_continuation = F.col(START) - F.col("covered_until") <= ADJACENCY_TOLERANCE
    flagged_periods = with_preceding_max(
        periods, keys, week, order, END, "covered_until"
    ).select(
        *periods.columns,
        F.when(is_continuation, None).otherwise(F.col(START)).alias("opens")
    )
    return (
        with_preceding_max(
            materialize(flagged_periods), keys, week, order, "opens", "opened"
        )
        .groupBy(*keys, F.coalesce("opens", "opened").alias("spell_start"))
        .agg(F.max(END).alias("spell_end"), F.count("*").alias("period_count"))
    )


def detect_markdowns(prices: DataFrame) -> DataFrame:
    """Return each SKU's price decreases, using the lowest price when periods share a start time."""
    price_points = (
        prices.filter(F.col(PRICE).isNotNull())
        .groupBy("sku", START)
        .agg(F.min(PRICE).alias("new_price"))
    )
    lags = {"old_price": ("new_price", 1)}
    return (
        with_lags(price_points, ["sku"], time_block(START, WEEK), [START], lags)
        .filter(F.col("new_price") < F.col("old_price"))
        .select(
            "sku", F.col(START).alias("markdown_datetime"), "old_price", "new_price"
        )
    )


def compute_markdown_response(
    markdowns: DataFrame, checkouts: DataFrame, window_size: timedelta = 2 * WEEK
) -> DataFrame:
    """Add the units ordered within ``window_size`` before and after each markdown.

    Orders placed exactly at the markdown time count as after.
    """
    is_after = F.col("after")
    markdown_time = F.col("markdown_datetime")
    windows = with_window_totals(
        markdowns.withColumn("after", F.explode(F.lit([False, True]))),
        checkouts.filter(is_order_line()).withColumnRenamed(
            "customer_demand_line_qty", "units"
        ),
        ["sku"],
        start=F.when(is_after, markdown_time).otherwise(markdown_time - window_size),
        width=window_size,
        event_time="order_datetime",
        totals={"units": F.sum},
    )
    return windows.groupBy(*markdowns.columns).agg(
        sum_or_zero(F.when(~is_after, F.col("units"))).alias("units_before"),
        sum_or_zero(F.when(is_after, F.col("units"))).alias("units_after"),
    )
