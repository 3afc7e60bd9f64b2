"""Point-in-time price lookups by date or timestamp.

Price periods are inclusive at both ends. A period with a null end is invalid and never matches.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.clock import as_date, start_of_day
from clickloom.functions.money import PRICE_ENDINGS, price_class
from clickloom.operators.joins import Join, skew_join
from clickloom.operators.slots import DATE, DATE_KEY
from clickloom.settings import Period

PRICE = "current_corp_price"
START = "eff_start_datetime"
END = "eff_end_datetime"
PRODUCT_DAY_KEYS = [DATE_KEY, DATE, "product"]

# Maps each SKU count column to its price class.
PRICE_CLASS_COUNT_COLUMNS = {
    "sale_sku": "Sale",
    "super_clearance_sku": "Super Clearance",
    "clearance_sku": "Clearance",
    "regular_sku": "Regular",
    "outlet_sku": "Outlet",
}
PRICE_MIX_COLUMNS = [
    "min_sku_price",
    "max_sku_price",
    "avg_sku_price",
    "total_sku",
    *PRICE_CLASS_COUNT_COLUMNS,
]


def is_effective_at(timestamp: Column) -> Column:
    return timestamp.between(F.col(START), F.col(END))


def get_effective_prices(
    impressions: DataFrame,
    prices: DataFrame,
    period: Period,
    endings: Mapping[str, str] = PRICE_ENDINGS,
    join: Join = skew_join,
) -> DataFrame:
    """Return the prices and price classes effective at midnight per product-day in ``impressions``.

    Impressions are deduplicated to product-days first, so each price row joins to at most one row
    per day of the period, regardless of the product's traffic.
    """
    unexpired_prices = prices.filter(F.col(END) >= start_of_day(F.lit(period.start)))
    product_days = impressions.select(*PRODUCT_DAY_KEYS).distinct()
    return join(
        product_days,
        unexpired_prices,
        ["product"],
        condition=is_effective_at(start_of_day(DATE)),
    ).select(
        *PRODUCT_DAY_KEYS,
        "sku",
        "sku_status_desc",
        PRICE,
        price_class(PRICE, endings).alias("price_type"),
        START,
        END,
    )


def compute_price_mix(effective_prices: DataFrame) -> DataFrame:
    """Compute price statistics and SKU counts by price class for each product-day.

    Expects the output of ``get_effective_prices``. Every row contributes to the mean.
    Pre-aggregating by SKU avoids six distinct counts, for which Spark would expand each row into
    seven.
    """
    price_type = F.col("price_type")
    per_sku = effective_prices.groupBy(*PRODUCT_DAY_KEYS, "sku").agg(
        F.min(PRICE).alias("lowest"),
        F.max(PRICE).alias("highest"),
        F.sum((F.col(PRICE) * 100).cast("bigint")).alias("cents"),
        F.count(PRICE).alias("prices"),
        *[
            F.bool_or(price_type == label).alias(name)
            for name, label in PRICE_CLASS_COUNT_COLUMNS.items()
        ],
    )
    mean = F.try_divide(F.sum("cents").cast("decimal(20,0)"), F.sum("prices") * 100)
    return per_sku.groupBy(*PRODUCT_DAY_KEYS).agg(
        F.min("lowest").alias("min_sku_price"),
        F.max("highest").alias("max_sku_price"),
        mean.cast("decimal(16,6)").alias("avg_sku_price"),
        F.count("sku").alias("total_sku"),
        *[F.count_if(name).alias(name) for name in PRICE_CLASS_COUNT_COLUMNS],
    )


def get_lowest_daily_prices(impressions: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the ``lowest_price`` at midnight for each priced product-day in ``impressions``."""
    product_days = impressions.select("product", DATE).distinct()
    non_null_prices = prices.filter(F.col(PRICE).isNotNull())
    daily_prices = skew_join(
        product_days,
        non_null_prices,
        ["product"],
        condition=is_effective_at(start_of_day(DATE)),
    )
    return daily_prices.groupBy("product", DATE).agg(F.min(PRICE).alias("lowest_price"))


def get_list_prices(order_lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the ``list_price`` for each SKU and order time in ``order_lines``, where one exists.

    Overlapping periods are resolved by latest start, then lowest price. Joining a high-volume
    SKU's orders to its full price history would fan out, so candidates are first narrowed per SKU
    and day to the highest-priority period covering all of that day's orders, plus any periods that
    start or end between the first and last order.
    """
    sku_day_keys = ["sku", "day"]
    order_times = order_lines.select(
        "sku", "order_datetime", as_date("order_datetime").alias("day")
    )
    daily_bounds = order_times.groupBy(*sku_day_keys).agg(
        F.min("order_datetime").alias("first_order"),
        F.max("order_datetime").alias("last_order"),
    )
    periods = prices.filter(F.col(PRICE).isNotNull()).select(
        "sku",
        START,
        END,
        F.struct(START, (-F.col(PRICE)).alias("negated")).alias("preference"),
    )
    overlaps_orders = (F.col(START) <= F.col("last_order")) & (
        F.col(END) >= F.col("first_order")
    )
    candidates = (
        skew_join(daily_bounds, periods, ["sku"], condition=overlaps_orders)
        .groupBy(
            *sku_day_keys,
            F.greatest(START, "first_order").alias(START),
            F.least(END, "last_order").alias(END),
        )
        .agg(F.max("preference").alias("preference"))
    )
    is_effective = is_effective_at(F.col("order_datetime"))
    return (
        skew_join(
            order_times.distinct(), candidates, sku_day_keys, condition=is_effective
        )
        .groupBy("sku", "order_datetime")
        .agg((-F.max("preference")["negated"]).alias("list_price"))
    )
