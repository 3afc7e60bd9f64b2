"""Demand, cost and margin aggregations over order lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.events import is_order_line
from clickloom.functions.money import (
    MONEY_TOTAL,
    UNPRICED,
    line_cogs,
    line_demand,
    price_class,
)
from clickloom.functions.stats import sum_or_zero
from clickloom.operators.joins import skew_join, with_fiscal_dates
from clickloom.operators.pricing import get_list_prices
from clickloom.sources.scratch import materialize


def margin_by_price_class(checkouts: DataFrame, prices: DataFrame) -> DataFrame:
    """Aggregate daily sales and margin by price class, using the list price at order time."""
    order_lines = materialize(
        checkouts.filter(is_order_line()).select(
            "sku",
            "order_datetime",
            "order_date_key",
            F.col("customer_demand_line_qty").alias("units"),
            line_demand().alias("demand"),
            line_cogs().alias("cogs"),
        )
    )
    quantity = F.col("units")
    demand = sum_or_zero("demand")
    cogs = sum_or_zero("cogs")
    return (
        skew_join(
            order_lines,
            get_list_prices(order_lines, prices),
            ["sku", "order_datetime"],
            "left",
        )
        .groupBy(
            "order_date_key",
            price_class("list_price", missing=UNPRICED).alias("price_type"),
        )
        .agg(
            F.count("*").alias("line_count"),
            sum_or_zero(quantity).alias("units"),
            demand.cast(MONEY_TOTAL).alias("demand"),
            cogs.cast(MONEY_TOTAL).alias("cogs"),
            sum_or_zero(quantity * F.col("list_price"))
            .cast(MONEY_TOTAL)
            .alias("list_value"),
            (demand - cogs).cast(MONEY_TOTAL).alias("margin"),
        )
    )


def summarize_fiscal_demand(checkouts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate orders, buyers, demand and margin by fiscal week, with MTD and YTD demand."""
    demand = sum_or_zero(line_demand())
    cogs = sum_or_zero(line_cogs())
    mtd_window = Window.partitionBy("fiscal_year", "fiscal_month").orderBy(
        "fiscal_week"
    )
    ytd_window = Window.partitionBy("fiscal_year").orderBy(
        "fiscal_month", "fiscal_week"
    )
    return (
        with_fiscal_dates(checkouts.filter(is_order_line()), calendar, "order_date_key")
        .groupBy("fiscal_year", "fiscal_month", "fiscal_week")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.count_distinct("visitor_key").alias("buyers"),
            demand.cast(MONEY_TOTAL).alias("demand"),
            cogs.cast(MONEY_TOTAL).alias("cogs"),
            (demand - cogs).cast(MONEY_TOTAL).alias("margin"),
        )
        .withColumn("month_to_date_demand", F.sum("demand").over(mtd_window))
        .withColumn("year_to_date_demand", F.sum("demand").over(ytd_window))
    )
