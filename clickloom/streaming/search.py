"""Streaming jobs over page views: search volume and first-page impressions by price class."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.clock import WEEK, start_of_day
from clickloom.functions.events import (
    PAGE_NUMBER,
    is_first_results_page,
    is_search_page,
    search_term,
)
from clickloom.functions.lists import grid_row
from clickloom.functions.money import UNPRICED, price_class
from clickloom.operators.pricing import get_lowest_daily_prices
from clickloom.operators.slots import DATE, SLOT, explode_product_slots
from clickloom.settings import FIRST_PAGE, Grid
from clickloom.streaming.job import (
    TIME_BLOCK_COLUMN,
    StreamingJob,
    cached,
    make_sum_merge,
)

_merge_impression_totals = make_sum_merge(DATE, "row_id", "price_type")


class SearchVolume(StreamingJob):
    """Maintains distinct search counts per term and sliding window in ``search_windows``."""

    inputs = {
        "session_pageview": [
            "session_key",
            PAGE_NUMBER,
            "session_pageview_datetime",
            "page_name",
        ]
    }

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        block: timedelta = WEEK,
        window_duration: str = "60 minutes",
        slide_duration: str = "30 minutes",
    ) -> None:
        super().__init__(spark, output_dir, block)
        self.length = window_duration
        self.slide = slide_duration
        self.windows = self.table(
            "search_windows", merge=make_sum_merge("window_start", "search_term")
        )
        self.counted = self.table("counted_searches")

    def prepare(self, pageviews: DataFrame) -> DataFrame:
        return pageviews.filter(is_search_page("page_name")).select(
            "session_key",
            PAGE_NUMBER,
            "session_pageview_datetime",
            search_term("page_name").alias("search_term"),
            self.block_of("session_pageview_datetime"),
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        partitions = self.counted.partitions_of(batch)
        with cached(
            self.counted.unseen(batch.distinct(), batch.columns, partitions)
        ) as new_searches:
            window = F.window("session_pageview_datetime", self.length, self.slide)
            counts = (
                new_searches.groupBy(window, "search_term")
                .agg(F.count("*").alias("searches"))
                .withColumn("window_start", F.col("window.start"))
                .select(
                    "window_start",
                    "search_term",
                    "searches",
                    self.block_of("window_start"),
                )
            )
            # Mark searches as counted last, so a retry still treats them as new.
            self.windows.append(counts, label)
            self.counted.append(new_searches, label)

    def result(self) -> DataFrame:
        return self.windows.read().drop(TIME_BLOCK_COLUMN)


class PricedImpressions(StreamingJob):
    """Maintains category page impression counts per day, grid row and price class.

    Products are classified by their lowest price of the day. Each batch is pre-aggregated by day,
    grid row and product before the join with the static ``prices`` table.
    """

    inputs = {
        "session_pageview": [DATE, "page_template", "search_page_num", "product_list"]
    }

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        prices: DataFrame,
        grid: Grid = FIRST_PAGE,
    ) -> None:
        # A day adds a few dozen rows at most, so a partition can hold a year.
        super().__init__(spark, output_dir, block=52 * WEEK)
        self.prices = prices
        self.grid = grid
        self.impressions = self.table(
            "priced_impressions", merge=_merge_impression_totals
        )

    def prepare(self, pageviews: DataFrame) -> DataFrame:
        return pageviews.filter(is_first_results_page("nav_search")).select(
            DATE, "product_list"
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        row_id = grid_row(SLOT, self.grid).alias("row_id")
        counts = (
            explode_product_slots(batch, self.grid.slots)
            .groupBy(DATE, row_id, "product")
            .count()
        )
        with cached(counts):
            lowest_prices = get_lowest_daily_prices(counts, self.prices)
            priced_impressions = counts.join(
                lowest_prices, ["product", DATE], "left"
            ).select(
                DATE,
                "row_id",
                price_class("lowest_price", missing=UNPRICED).alias("price_type"),
                F.col("count").alias("impressions"),
                self.block_of(start_of_day(DATE)),
            )
            self.impressions.append(_merge_impression_totals(priced_impressions), label)

    def result(self) -> DataFrame:
        return self.impressions.read().drop(TIME_BLOCK_COLUMN)
