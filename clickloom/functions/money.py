"""Prices and order values. Amounts use decimal types so totals do not depend on row order."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickloom.functions import ColumnOrName, as_column

MONEY_TOTAL = "decimal(38,2)"

# The last digits of a price encode its markdown type. The first match takes precedence.
PRICE_ENDINGS = {
    "9": "Sale",
    "93": "Clearance",
    "83": "Super Clearance",
    "73": "Outlet",
}
REGULAR = "Regular"
UNPRICED = "Unpriced"


def price_class(
    price: ColumnOrName,
    endings: Mapping[str, str] = PRICE_ENDINGS,
    missing: str = REGULAR,
) -> Column:
    """Classify a price by its cents: 10.49 is a sale, 10.90 is not. Null maps to ``missing``."""
    price = as_column(price)
    cents = F.abs(price.cast("decimal(12,2)") * 100).cast("bigint")
    label = F.when(price.isNull(), missing)
    for digits, name in endings.items():
        label = label.when(cents % 10 ** len(digits) == int(digits), name)
    return label.otherwise(REGULAR)


def line_demand() -> Column:
    """Return the net revenue of a checkout line."""
    return F.col("enterprise_demand_net_amt") * F.col("customer_demand_line_qty")


def line_cogs() -> Column:
    """Return the cost of goods sold (COGS) of a checkout line."""
    return F.col("customer_demand_cogs_amt") * F.col("customer_demand_line_qty")
