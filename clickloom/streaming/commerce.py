"""Streaming jobs for view-to-cart conversion and product demand."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.clock import WEEK
from clickloom.functions.events import is_order_line, is_product_page
from clickloom.functions.money import MONEY_TOTAL, line_demand
from clickloom.functions.stats import sum_or_zero
from clickloom.operators.joins import skew_join
from clickloom.operators.journeys import (
    VISITOR_PRODUCT_KEYS,
    cart_clicks,
    views_with_cart_clicks,
)
from clickloom.streaming.job import (
    TIME_BLOCK_COLUMN,
    StreamingJob,
    cached,
    make_sum_merge,
)


class ViewToCart(StreamingJob):
    """Maintains ``carted_views``: product views followed by a cart click ``within`` a time window.

    Views and clicks share one events table, so they can arrive in any order. Each batch recomputes
    matches only for its own visitors and products, in the time blocks it can affect.
    """

    inputs = {
        "session_pageview": [
            *VISITOR_PRODUCT_KEYS,
            "session_pageview_datetime",
            "page_template",
        ],
        "hit_data": [
            "hit_id",
            "visitor_key",
            "date_time",
            "link_click_name",
            "product_list",
        ],
    }

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        block: timedelta = WEEK,
        within: timedelta = timedelta(minutes=30),
    ) -> None:
        if block < within:
            raise ValueError(
                "a block must be at least as long as the time to the click"
            )
        super().__init__(spark, output_dir, block)
        self.within = within
        self.events = self.table("views_and_clicks")
        self.matches = self.table("carted_views", merge=_get_latest_matches)

    def prepare(self, pageviews: DataFrame, hits: DataFrame) -> DataFrame:
        views = pageviews.filter(is_product_page()).select(
            *VISITOR_PRODUCT_KEYS, F.col("session_pageview_datetime").alias("date_time")
        )
        events = cart_clicks(hits).unionByName(views.dropna(), allowMissingColumns=True)
        return events.select("*", self.block_of("date_time"))

    def apply(self, batch: DataFrame, label: str) -> None:
        self.events.append(batch.distinct(), label)
        is_view = F.isnull("hit_id")
        event_time = F.col("date_time")
        affected_block = F.explode(
            F.array(TIME_BLOCK_COLUMN, self.block_of(event_time - self.within))
        ).alias(TIME_BLOCK_COLUMN)
        view_blocks = self.events.partitions_of(batch.select(affected_block))
        candidates = self.events.read(
            view_blocks | {block + 1 for block in view_blocks}
        )
        events = skew_join(
            candidates,
            batch.select(*VISITOR_PRODUCT_KEYS).distinct(),
            VISITOR_PRODUCT_KEYS,
            "semi",
        ).distinct()
        views = events.filter(
            is_view & F.col(TIME_BLOCK_COLUMN).isin(view_blocks)
        ).select(
            *VISITOR_PRODUCT_KEYS, event_time.alias("view_datetime"), TIME_BLOCK_COLUMN
        )
        matched = views_with_cart_clicks(views, events.filter(~is_view), self.within)
        self.matches.append(
            self.matches.unseen(matched, matched.columns, view_blocks), label
        )

    def result(self) -> DataFrame:
        return self.matches.read().drop(TIME_BLOCK_COLUMN)


def _get_latest_matches(matches: DataFrame) -> DataFrame:
    """Return the latest match for each view.

    Clicks are only ever added, so the latest match has the highest count and earliest click time.
    """
    return matches.groupBy(
        *VISITOR_PRODUCT_KEYS, "view_datetime", TIME_BLOCK_COLUMN
    ).agg(
        F.min("first_cart_datetime").alias("first_cart_datetime"),
        F.max("cart_clicks").alias("cart_clicks"),
    )


class ProductDemand(StreamingJob):
    """Maintains converting sessions, units and demand per product and day in ``product_demand``.

    A second table tracks the sessions already counted, so the distinct session count stays exact.
    """

    inputs = {
        "checkout_lines": [
            "session_key",
            "order_id",
            "order_date_key",
            "product",
            "enterprise_demand_net_amt",
            "customer_demand_line_qty",
        ]
    }

    def __init__(
        self, spark: SparkSession, output_dir: str, block: timedelta = WEEK
    ) -> None:
        super().__init__(spark, output_dir, block)
        self.demand = self.table(
            "product_demand", merge=make_sum_merge("product", "order_date_key")
        )
        self.counted = self.table("counted_sessions")

    def prepare(self, checkouts: DataFrame) -> DataFrame:
        return checkouts.filter(is_order_line()).select(
            "product",
            "order_date_key",
            "session_key",
            F.col("customer_demand_line_qty").alias("units"),
            line_demand().alias("demand"),
            # Bucketing date keys gives ranges of consecutive days, truncated at month boundaries.
            F.floor(F.col("order_date_key") / max(self.block.days, 1)).alias(
                TIME_BLOCK_COLUMN
            ),
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        keys = ["product", "order_date_key"]
        sessions = batch.select(*keys, "session_key", TIME_BLOCK_COLUMN).distinct()
        partitions = self.counted.partitions_of(batch)
        with cached(
            self.counted.unseen(sessions, sessions.columns, partitions)
        ) as new_sessions:
            increments = (
                batch.drop("session_key")
                .unionByName(new_sessions, allowMissingColumns=True)
                .groupBy(*keys, TIME_BLOCK_COLUMN)
                .agg(
                    F.count("session_key").alias("sessions_convert"),
                    sum_or_zero("units").alias("units"),
                    sum_or_zero("demand").cast(MONEY_TOTAL).alias("demand"),
                )
            )
            # Mark sessions as counted last, so a retry still treats them as new.
            self.demand.append(increments, label)
            self.counted.append(new_sessions, label)

    def result(self) -> DataFrame:
        return self.demand.read().drop(TIME_BLOCK_COLUMN)
