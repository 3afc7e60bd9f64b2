"""Recipes for reading tables and publishing results as views and tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.clock import WEEK
from clickloom.functions.events import is_order_line
from clickloom.functions.money import MONEY_TOTAL, line_demand
from clickloom.plans.experiment import ORDER_LINES
from clickloom.plans.first_page import SEASON_FILTER_SQL
from clickloom.settings import WINTER_SEASON, Period
from clickloom.sources.catalog import publish_table, publish_view
from clickloom.sources.scratch import get_results_dir
from clickloom.sources.tables import VersionedTable
from clickloom.sources.warehouse import Warehouse


def course_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all course sessions by catalog name instead of by path."""
    publish_view(Warehouse.at(spark, data_dir).courses, "`course schedule`")
    return Warehouse.in_catalog(
        spark, names={"course_sessions": "`course schedule`"}
    ).courses


COURSE_SCHEDULE_SQL = "from course_sessions"


def season_checkouts(
    spark: SparkSession, data_dir: str, period: Period = WINTER_SEASON
) -> DataFrame:
    """Return the checkout lines in a period. The date key filter enables partition pruning."""
    return Warehouse.at(spark, data_dir).checkouts.filter(
        period.has_key("order_date_key")
    )


SEASON_CHECKOUTS_SQL = f"from checkout_lines where order_date_key {SEASON_FILTER_SQL}"


def recent_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and trailing four-week demand per product. The cutoff is a scalar subquery."""
    order_lines = _read_order_lines(spark, data_dir)
    cutoff = order_lines.agg(F.max("order_datetime") - 4 * WEEK).scalar()
    recent_demand = F.when(F.col("order_datetime") > cutoff, line_demand())
    return (
        order_lines.withColumn("recent", recent_demand)
        .groupBy("product")
        .agg(_total_demand(), F.sum("recent").cast(MONEY_TOTAL).alias("recent_demand"))
    )


RECENT_PRODUCT_DEMAND_SQL = f"""
with cutoff as (select max(order_datetime) - interval 4 weeks as since from {ORDER_LINES})
select product, sum(line_demand) as demand,
       sum(line_demand) filter (order_datetime > (select since from cutoff)) as recent_demand
from {ORDER_LINES}
group by product
"""


def daily_demand_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish demand per day as the temporary view ``daily_demand``."""
    daily_demand = (
        _read_order_lines(spark, data_dir)
        .groupBy("order_date_key")
        .agg(_total_demand())
    )
    return publish_view(daily_demand, "daily_demand")


DAILY_DEMAND_VIEW_SQL = (
    f"select order_date_key, sum(line_demand) as demand from {ORDER_LINES} group by all"
)


def sku_demand_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write demand per SKU and publish it in the catalog as ``sku_demand``."""
    table = VersionedTable(
        spark, f"{output_dir or get_results_dir(spark, data_dir)}/sku_demand"
    )
    table.replace(
        _read_order_lines(spark, data_dir).groupBy("sku").agg(_total_demand())
    )
    return publish_table(table, "sku_demand")


SKU_DEMAND_TABLE_SQL = (
    f"select sku, sum(line_demand) as demand from {ORDER_LINES} group by all"
)


def refreshed_product_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish demand per product as ``product_totals``, with a full refresh on every run."""
    table = VersionedTable(
        spark, f"{output_dir or get_results_dir(spark, data_dir)}/product_totals"
    )
    table.replace(
        _read_order_lines(spark, data_dir).groupBy("product").agg(_total_demand())
    )
    return publish_table(table, "product_totals")


REFRESHED_PRODUCT_DEMAND_SQL = (
    f"select product, sum(line_demand) as demand from {ORDER_LINES} group by all"
)


def _read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse.at(spark, data_dir).checkouts.filter(is_order_line())


def _total_demand() -> Column:
    return F.sum(line_demand()).cast(MONEY_TOTAL).alias("demand")
